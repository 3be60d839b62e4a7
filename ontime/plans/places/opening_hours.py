"""Parse opening hours into daily periods and weekly totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    posexplode,
    transform,
    when,
)

from ontime.functions.hours import (
    day_periods,
    entry_value,
    sum_weekly_hours,
    normalize_numeric_hours,
    parse_string_list,
)
from ontime.operators.columns import repartition_if_needed
from ontime.sources.tables import read_table


def flag_malformed(df: DataFrame, hours_col: str) -> DataFrame:
    """Replace null (unparseable) hours with 0 and flag those rows as ``malformed``."""
    return df.withColumns(
        {hours_col: coalesce(hours_col, lit(0.0)), "malformed": isnull(hours_col)}
    )


def with_entries(places: DataFrame) -> DataFrame:
    """Add ``form``, the first available format (list, text or number), and ``entries`` if the hours parse as a list."""
    hours_format = (
        when(isnotnull("weekday_text"), "list")
        .when(isnotnull("hours_text"), "text")
        .when(isnotnull("hours_number"), "number")
        .otherwise("none")
    )
    return places.withColumns(
        {
            "form": hours_format,
            "entries": coalesce("weekday_text", parse_string_list("hours_text")),
        }
    )


def weekly_hours(places: DataFrame) -> DataFrame:
    """Add weekly ``hours`` and a ``malformed`` flag, using whichever input format is available."""
    numeric_hours = when(col("form") != "text", normalize_numeric_hours("hours_number"))
    hours = when(isnotnull("entries"), sum_weekly_hours("entries")).otherwise(
        numeric_hours
    )
    return flag_malformed(
        with_entries(repartition_if_needed(places, "entry_id")).withColumn(
            "hours", hours
        ),
        "hours",
    ).drop("entries")


def parse_opening_periods(places: DataFrame) -> DataFrame:
    """Return one row per opening period of each listed day. Start, end and duration are null if unparseable."""
    day_values = posexplode(transform("weekday_text", entry_value)).alias(
        "day", "value"
    )
    days = repartition_if_needed(places, "entry_id").select("entry_id", day_values)
    periods = days.select(
        "entry_id", "day", posexplode(day_periods(col("value"))).alias("at", "period")
    )
    return periods.selectExpr(
        "entry_id",
        "day + 1 AS day_no",
        "at + 1 AS period_no",
        "period.start_minute",
        "period.end_minute",
        "period.minutes / 60 AS hours",
    )


def open_hours_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each place's weekly opening hours from a list, a serialized list or a number."""
    return weekly_hours(read_table(spark, data_dir, "place_hours")).select(
        "entry_id", "hours", "malformed"
    )


def open_hours_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual opening periods for each place and day."""
    return parse_opening_periods(read_table(spark, data_dir, "place_hours"))
