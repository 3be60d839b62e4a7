"""Opening hours, given as one entry per weekday such as ``星期一: 09:00 – 12:00, 22:00 – 02:00``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    concat,
    flatten,
    from_json,
    greatest,
    instr,
    lit,
    lower,
    nanvl,
    pmod,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from ontime.functions.clocks import MINUTES_PER_DAY
from ontime.functions.text import WHITE_SPACE, as_column, matches, trim

# Entry values meaning "closed all day" and "open 24 hours".
CLOSED = "休息"
ALWAYS_OPEN = "24 小時營業"

# Stored values meaning "no opening hours", matched case-insensitively.
NO_HOURS_MARKERS = ["", "0", "nan", "na", "null", "none"]

_WHITESPACE_PATTERN = f"[{WHITE_SPACE}]*+"
_TIME_PATTERN = "(?:[01]?[0-9]|2[0-3]):[0-5][0-9]"
_TIME_RANGE_PATTERN = f"{_WHITESPACE_PATTERN}{_TIME_PATTERN}{_WHITESPACE_PATTERN}[-–]{_WHITESPACE_PATTERN}{_TIME_PATTERN}{_WHITESPACE_PATTERN}"
_STRING_PATTERN = r"""(?s:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')"""
_STRING_LIST_PATTERN = rf"{_WHITESPACE_PATTERN}\[{_WHITESPACE_PATTERN}(?:{_STRING_PATTERN}{_WHITESPACE_PATTERN}(?:,{_WHITESPACE_PATTERN}|(?=\])))*+\]{_WHITESPACE_PATTERN}"


def entry_value(entry: Column | str) -> Column:
    """Return the text after the weekday name, or null if the entry has no ``": "``."""
    separator_pos = instr(entry, ": ")
    return when(separator_pos > 0, trim(substr(entry, separator_pos + 2)))


def day_periods(value: Column) -> Column:
    """Parse a day's periods into ``start_minute``, ``end_minute`` and ``minutes``, all null for a malformed period."""

    def build_period(start, end, minutes):
        return struct(
            start.alias("start_minute"),
            end.alias("end_minute"),
            minutes.alias("minutes"),
        )

    def extract_time_parts(time_range):
        return when(
            matches(time_range, _TIME_RANGE_PATTERN),
            regexp_extract_all(time_range, lit("[0-9]+"), 0).cast("array<int>"),
        )

    def to_period(parts):
        start = parts[0] * 60 + parts[1]
        end = parts[2] * 60 + parts[3]
        return build_period(start, end, pmod(end - start, MINUTES_PER_DAY))

    periods = transform(transform(split(value, ","), extract_time_parts), to_period)
    whole_day = build_period(lit(0), lit(0), lit(MINUTES_PER_DAY))
    return (
        when(value == CLOSED, array())
        .when(value == ALWAYS_OPEN, array(whole_day))
        .otherwise(periods)
    )


def sum_weekly_hours(entries: Column | str) -> Column:
    """Sum a week's opening hours. Returns 0 if there are no non-null entries, and null if any entry is malformed."""
    periods = flatten(transform(transform(entries, entry_value), day_periods))
    minutes = aggregate(
        periods, lit(0.0), lambda total, period: total + period["minutes"]
    )
    return when(size(array_compact(entries)) > 0, minutes / 60).otherwise(0.0)


def is_no_hours_marker(text: Column | str) -> Column:
    return lower(text).isin(NO_HOURS_MARKERS)


def parse_string_list(text: Column | str) -> Column:
    """Parse a list serialized as a Python literal or JSON; null if it is not a list of strings."""
    items = array_join(regexp_extract_all(text, lit(_STRING_PATTERN), 0), ",")
    json_text = concat(
        lit("["), regexp_replace(items, r"\\x(?=\p{XDigit}{2})", r"\\u00"), lit("]")
    )
    json_options = {
        "allowUnquotedControlChars": "true",
        "allowBackslashEscapingAnyCharacter": "true",
    }
    return when(is_no_hours_marker(text), array()).when(
        matches(text, _STRING_LIST_PATTERN),
        from_json(json_text, "array<string>", json_options),
    )


def normalize_numeric_hours(hours: Column | str) -> Column:
    """Replace null, NaN and negative hours with 0."""
    return greatest(nanvl(as_column(hours), lit(0.0)), lit(0.0))
