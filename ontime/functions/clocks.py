"""Date, time and time zone expressions.

Times are wall-clock values (``timestamp_ntz``) or whole minutes and hours since the Unix epoch, so results never
depend on the session time zone.
"""

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    col,
    expr,
    floor,
    from_utc_timestamp,
    hour,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substring,
    timestamp_add,
    timestamp_seconds,
    to_date,
    to_utc_timestamp,
    try_reflect,
    unix_date,
    unix_seconds,
    when,
)

from ontime.functions.text import (
    WHITE_SPACE,
    as_column,
    before,
    empty_to_null,
    matches,
    replace_no_break_spaces,
    trim,
    without,
)

MINUTES_PER_DAY = 1440

_CLOCK_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_TWO_WORDS_PATTERN = "([^ ]+) ([^ ]+)"
_YEAR_PATTERN = "(?!0000)[0-9]{4}"
# Matches a detail page date such as 2025年 11月 02日, excluding the day suffix.
_PAGE_DATE_PATTERN = f"{_YEAR_PATTERN}年 [0-9]{{1,2}}月 [0-9]{{1,2}}"
_EPOCH = datetime(1970, 1, 1)
_DST_MARGIN_SECONDS = 3 * 3600


def is_clock_time(text: Column | str) -> Column:
    """Check whether the text is exactly HH:MM, from 00:00 to 23:59."""
    return matches(text, _CLOCK_TIME_PATTERN)


def parse_clock_hour(text: Column | str) -> Column:
    """Return the hour of an HH:MM time, or null if it is invalid."""
    return when(is_clock_time(text), substring(text, 1, 2).try_cast("int"))


def parse_minute_of_day(text: Column | str) -> Column:
    """Return the minutes since midnight of an HH:MM time, or null if it is invalid."""
    return parse_clock_hour(text) * 60 + substring(text, 4, 2).try_cast("int")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed minutes between two HH:MM times, wrapped to (-720, 720]: 23:50 to 00:20 is 30."""
    half_day = MINUTES_PER_DAY // 2
    return half_day - pmod(
        parse_minute_of_day(start) - parse_minute_of_day(end) + half_day,
        MINUTES_PER_DAY,
    )


def page_date(text: Column | str) -> Column:
    """The date in ``2025年 11月 02日 (星期日)``; null unless it reads like that and names a real day."""
    date_text = regexp_extract(
        text, rf"\A[{WHITE_SPACE}]*({_PAGE_DATE_PATTERN})日[{WHITE_SPACE}]*(?:\(|\z)", 1
    )
    for suffix in ["年 ", "月 "]:
        date_text = replace(date_text, lit(suffix), lit("-"))
    return date_text.try_cast("date")


def parse_compact_date(text: Column | str) -> Column:
    """Parse a ``yyyyMMdd`` date such as ``20251102``; null if it is invalid."""
    iso_date = regexp_replace(text, "(....)(..)(..)", "$1-$2-$3")
    return when(matches(text, f"{_YEAR_PATTERN}[0-9]{{4}}"), iso_date.try_cast("date"))


def format_compact_date(day: Column | str) -> Column:
    """Format a date as ``yyyyMMdd``."""
    return without(as_column(day).cast("string"), "-")


def parse_strict_timestamp(text: Column | str) -> Column:
    """Parse a timestamp such as ``2025-11-02 13:05:00``; null for other formats and invalid timestamps."""
    is_well_formed = matches(
        text, f"{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}} {_CLOCK_TIME_PATTERN}:[0-5][0-9]"
    )
    return when(is_well_formed, as_column(text).try_cast("timestamp_ntz"))


def bare_time_text(text: Column | str) -> Column:
    """Strip layout whitespace and any parenthesized suffix: ``00:20 CST (+1)`` becomes ``00:20 CST``."""
    return trim(before(without(replace_no_break_spaces(text), "\n\t"), "("))


def is_clock_and_zone(cleaned_text: Column | str) -> Column:
    return matches(cleaned_text, _TWO_WORDS_PATTERN)


def split_clock_and_zone(cleaned_text: Column | str) -> tuple[Column, Column]:
    """Split ``00:20 CST`` into time and zone; both are null unless there are exactly two tokens."""
    clock_time, zone = (
        regexp_extract(cleaned_text, rf"\A{_TWO_WORDS_PATTERN}\z", group)
        for group in (1, 2)
    )
    return empty_to_null(clock_time), empty_to_null(zone)


def wall_time_literal(value: date | datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit`` would interpret a datetime in the system time zone."""
    return lit(value and value.isoformat()).cast("timestamp_ntz")


def to_epoch_minutes(date_text: Column | str, clock_time: Column | str) -> Column:
    """Convert a page date and an HH:MM time to wall-clock epoch minutes; null if either is invalid."""
    return unix_date(page_date(date_text)).cast(
        "long"
    ) * MINUTES_PER_DAY + parse_minute_of_day(clock_time)


def to_epoch_hours(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole hours since the epoch."""
    return unix_date(to_date(timestamp)).cast("long") * 24 + hour(timestamp)


def time_of_minute(minute: Column | str) -> Column:
    """Convert epoch minutes to a wall-clock timestamp."""
    return timestamp_add("MINUTE", minute, wall_time_literal(_EPOCH))


def parse_local_time(date_text: Column | str, clock_time: Column | str) -> Column:
    """Parse a page date and an HH:MM time into a wall-clock timestamp; null if either is invalid."""
    return time_of_minute(to_epoch_minutes(date_text, clock_time))


def is_valid_timezone(zone_id: Column | str) -> Column:
    """Check whether Spark recognizes the time zone. Spark accepts three IANA names that ``ZoneId.of`` rejects."""
    java_zone = try_reflect(lit("java.time.ZoneId"), lit("of"), zone_id)
    return java_zone.isNotNull() | as_column(zone_id).isin("EST", "HST", "MST")


def to_utc_minutes(local_minute: Column | str, zone_id: Column | str) -> Column:
    """Convert local epoch minutes to UTC, treating times in a DST gap or overlap as standard time.

    Spark already does this for gaps, but resolves an overlap to the earlier instant. The offset in effect a few
    hours later gives the later instant, which is correct whenever it round-trips to the same local time.
    """
    local_seconds, zone_id = as_column(local_minute) * 60, as_column(zone_id)

    def convert_zone(seconds: Column, converter) -> Column:
        return unix_seconds(converter(timestamp_seconds(seconds), zone_id))

    candidate_utc = (
        convert_zone(local_seconds + _DST_MARGIN_SECONDS, to_utc_timestamp)
        - _DST_MARGIN_SECONDS
    )
    round_trips = convert_zone(candidate_utc, from_utc_timestamp) == local_seconds
    return floor(
        when(round_trips, candidate_utc).otherwise(
            convert_zone(local_seconds, to_utc_timestamp)
        )
        / 60
    )


def date_range(start: date, end: date) -> list[date]:
    """Return every date from ``start`` to ``end``, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def date_array_literal(days: Collection[date]) -> Column:
    """Build an ``array<date>`` column from a single literal."""
    return array_remove(split(lit(" ".join(map(str, days))), " "), "").cast(
        "array<date>"
    )


def on_days(time_col: str, days: Collection[date]) -> Column:
    """Check whether a date or timestamp column falls on one of the days, adding bounds for predicate pushdown."""
    if not days:
        return lit(False)
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return _in_time_range(time_col, min(days), max(days) + timedelta(days=1)) & expr(
        f"date({time_col}) IN ({date_literals})"
    )


def in_hours(time_col: str, hours: Collection[datetime]) -> Column:
    """Check whether a timestamp column falls in one of the hourly buckets, adding bounds for predicate pushdown."""
    if not hours:
        return lit(False)
    one_hour = timedelta(hours=1)
    epoch_hours = [(timestamp - _EPOCH) // one_hour for timestamp in hours]
    bounds = _in_time_range(
        time_col,
        _EPOCH + min(epoch_hours) * one_hour,
        _EPOCH + (max(epoch_hours) + 1) * one_hour,
    )
    return bounds & expr(
        f"unix_date(date({time_col})) * 24 + hour({time_col}) IN ({', '.join(map(str, epoch_hours))})"
    )


def _in_time_range(
    time_col: str, start: date | datetime, end: date | datetime
) -> Column:
    return (col(time_col) >= wall_time_literal(start)) & (
        col(time_col) < wall_time_literal(end)
    )
