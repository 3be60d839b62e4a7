"""Parsing of CSV content stored in a string column, where Spark's file reader cannot be used."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

BYTE_ORDER_MARK = "\ufeff"

# Exact field values that represent null in archived files.
NULL_MARKERS = ["", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan"]

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = (
    rf"(?!\r?\n|\z|\A{BYTE_ORDER_MARK}){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
)


def split_csv_records(text: Column | str) -> Column:
    """Split CSV content into records, including the header. Skips blank lines and a leading byte order mark."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 0)


def parse_csv_fields(record: Column | str) -> Column:
    """Split a CSV record into fields and unquote them."""

    def unquote(field):
        unescaped = replace(
            regexp_replace(field, rf'\A"({_QUOTED_CONTENT_PATTERN})"?', "$1"),
            lit('""'),
            lit('"'),
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    return transform(
        regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1),
        unquote,
    )
