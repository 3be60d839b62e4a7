-- uses: knock_on_delays
WITH RECURSIVE late AS (
    SELECT link, delay, CASE WHEN inbound_delay > 15 THEN inbound_link END AS parent
    FROM knock_on_delays
    WHERE delay > 15
), traced AS (
    SELECT link, link AS root_link, 0 AS depth, delay AS root_delay FROM late WHERE parent IS NULL
    UNION ALL
    SELECT late.link, root_link, depth + 1, root_delay FROM traced JOIN late ON late.parent = traced.link
)
SELECT link, root_link, depth, root_delay, tree_flights
FROM late LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY root_link) AS tree_flights FROM traced) USING (link)
