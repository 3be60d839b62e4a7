-- uses: cleaned_lists
SELECT cleaned_lists.*, corp_order FROM cleaned_lists JOIN carriers USING (corp)
