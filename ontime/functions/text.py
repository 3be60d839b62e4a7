"""Expressions for cleaning crawled text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    lit,
    nullif,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
)

# Space, tab, carriage return, line feed, no-break space and ideographic space.
WHITE_SPACE = " \t\r\n\u00a0\u3000"
NO_BREAK_SPACE = "\u00a0"


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def trim(text: Column | str) -> Column:
    """Strip ``WHITE_SPACE`` characters from both ends. Spark's built-in ``trim`` only strips spaces."""
    return btrim(text, lit(WHITE_SPACE))


def squeeze(text: Column | str) -> Column:
    """Trim the text and collapse consecutive whitespace into a single space."""
    return regexp_replace(trim(text), f"[{WHITE_SPACE}]+", " ")


def without(text: Column | str, characters: str) -> Column:
    """Remove all occurrences of the given characters."""
    for character in characters:
        text = replace(text, lit(character))
    return text


def replace_no_break_spaces(text: Column | str) -> Column:
    """Replace no-break spaces with regular spaces."""
    return replace(text, lit(NO_BREAK_SPACE), lit(" "))


def words(text: Column | str) -> Column:
    """Tokenize the text on ASCII whitespace. Unlike ``split``, this compiles its pattern only once."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def before(text: Column | str, delimiter: str) -> Column:
    """Return the text before the first ``delimiter``, or the whole text if there is none."""
    return substring_index(text, delimiter, 1)


def empty_to_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def nullify_markers(text: Column | str, null_markers: Sequence[str]) -> Column:
    """Replace values that exactly match one of the source's null markers with null."""
    text = as_column(text)
    return when(~text.isin(*null_markers), text)


def percent_decode(text: Column | str) -> Column:
    """Decode ``%XX`` escapes in a path. Unlike in a query string, plus signs are preserved."""
    return url_decode(replace(text, lit("+"), lit("%2B")))


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether the whole text matches. Unlike ``$``, this does not ignore a trailing newline."""
    return regexp_like(text, lit(rf"\A(?:{pattern})\z"))
