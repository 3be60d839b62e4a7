"""Check detail records for validity, coverage and consistency with the flight lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    max_by,
    min_by,
    size,
    when,
)

from ontime.functions.clocks import is_clock_time, page_date
from ontime.operators.columns import with_pushdown_barrier
from ontime.operators.dedup import deduplicate_by_id, keep_first
from ontime.operators.lookup import lookup_join
from ontime.plans.delays.flights import (
    LATE_THRESHOLD_MINUTES,
    ROUTE,
    with_landing_delay,
)
from ontime.plans.loads.details import count_crawl_attempts
from ontime.plans.loads.lists import with_poll_date
from ontime.plans.loads.utc import LOCAL_COLUMNS
from ontime.plans.network.airports import airport_identity
from ontime.schemas import MOMENTS
from ontime.session import run_concurrently
from ontime.sources.tables import read_table, read_tables
from ontime.sources.warehouse import Warehouse

REQUIRED_FIELDS = ["link", "flight_no", *ROUTE, *LOCAL_COLUMNS]
DATE_FIELDS = ["departure_date", "arrival_date"]
CLOCK_FIELDS = [
    f"{event}_{kind}" for event in MOMENTS for kind in ["estimate", "actual"]
]


def with_validation_errors(records: DataFrame) -> DataFrame:
    """Add ``faults``: the ``column_name``, ``problem`` and ``value`` of each missing or malformed field."""
    checks = [
        *((name, "missing", isnull(name)) for name in REQUIRED_FIELDS),
        *(
            (name, "bad_date", isnotnull(name) & isnull(page_date(name)))
            for name in DATE_FIELDS
        ),
        *((name, "bad_clock", ~is_clock_time(name)) for name in CLOCK_FIELDS),
    ]
    errors = (
        when(
            is_invalid,
            expr(
                f"struct('{name}' AS column_name, '{error_type}' AS problem, {name} AS value)"
            ),
        )
        for name, error_type, is_invalid in checks
    )
    return with_pushdown_barrier(records, "faults", array_compact(array(*errors)))


def validate_records(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write deduplicated records to the valid or quarantine table and return one row per validation error."""
    validated = with_validation_errors(records)
    is_valid = size("faults") == 0
    _, quarantined = run_concurrently(
        warehouse.spark,
        lambda: warehouse.save(
            "valid_records",
            deduplicate_by_id(validated.filter(is_valid), "record_id").drop("faults"),
        ),
        lambda: warehouse.save(
            "quarantine/records",
            deduplicate_by_id(validated.filter(~is_valid), "record_id"),
        ),
    )
    return quarantined.select("record_id", inline("faults"))


def reconcile_arrivals(list_rows: DataFrame, records: DataFrame) -> DataFrame:
    """Compare each link's listed destination with its actual arrival airport and assign a reconciliation status."""
    listed_arrivals = keep_first(
        list_rows.filter("link IS NOT NULL"), ["link"], ["row_id"]
    ).selectExpr(
        "link",
        "row_id",
        "arrival_airport_code_1 AS listed_arrival",
        "arrival_airport_code_2 AS listed_long_code",
    )
    records_with_link = records.filter("link IS NOT NULL").withColumn(
        "unfinished", isnull("landing_time_actual")
    )
    actual_arrivals = keep_first(
        records_with_link, ["link"], ["unfinished", "record_id"]
    ).selectExpr(
        "link",
        "unfinished",
        "if(unfinished, NULL, arrival_airport_code) AS actual_arrival",
    )
    status = (
        when(isnull("row_id"), "not_listed")
        .when(isnull("unfinished"), "no_detail")
        .when(col("unfinished"), "unfinished")
        .when(isnull("listed_arrival") | isnull("actual_arrival"), "unknown")
        .when(expr("actual_arrival IN (listed_arrival, listed_long_code)"), "match")
        .otherwise("different")
    )
    joined = listed_arrivals.join(actual_arrivals, "link", "full")
    return joined.select(
        "link", "listed_arrival", "actual_arrival", status.alias("status")
    )


def count_diversions_by_destination(
    reconciled: DataFrame, code_groups: DataFrame
) -> DataFrame:
    """Count flights with a known arrival airport and how many were diverted, per listed destination.

    Airport codes are compared by group, so a retired code for the same destination does not count as a diversion.
    """
    code_cols = ["listed_arrival", "actual_arrival"]
    landing_counts = (
        reconciled.filter("status IN ('match', 'different')")
        .groupBy(*code_cols, "status")
        .count()
    )
    for code_col in code_cols:
        joined = lookup_join(
            landing_counts,
            code_groups.select(col("code").alias(code_col), "group_code"),
            [code_col],
        )
        landing_counts = joined.withColumn(
            code_col, coalesce("group_code", code_col)
        ).drop("group_code")
    flight_count = F.sum("count")
    diverted_count = expr(
        "sum(if(status = 'different' AND listed_arrival <> actual_arrival, count, 0))"
    )
    return landing_counts.groupBy(col("listed_arrival").alias("airport_code")).agg(
        flight_count.alias("flights"),
        diverted_count.alias("diverted"),
        (diverted_count / flight_count).alias("diversion_rate"),
    )


def compute_daily_coverage(list_rows: DataFrame, records: DataFrame) -> DataFrame:
    """Count listed flights with a finished record, only unfinished records or no record, per date and carrier."""
    listed_flights = (
        with_poll_date(list_rows.filter("link IS NOT NULL"))
        .select("dt", "corp", "link")
        .distinct()
    )
    crawl_status = listed_flights.join(count_crawl_attempts(records), "link", "left")
    is_finished = col("finished")
    return crawl_status.groupBy("dt", "corp").agg(
        count("*").alias("listed"),
        count_if(is_finished).alias("finished"),
        count_if(~is_finished).alias("unfinished"),
        count_if(is_finished.isNull()).alias("uncrawled"),
        (count_if(is_finished) / count("*")).alias("coverage"),
    )


def find_revised_delays(
    records: DataFrame, late_after: int = LATE_THRESHOLD_MINUTES
) -> DataFrame:
    """Find flights whose landing delay differs between their first and last valid records."""
    records_with_delay = with_landing_delay(records.filter("link IS NOT NULL"))
    deduplicated = records_with_delay.select(
        "link", "corp", "record_id", "delay"
    ).distinct()
    first_delay = col("first_delay")
    last_delay = col("last_delay")
    flights = deduplicated.groupBy("link").agg(
        min_by("corp", "record_id").alias("corp"),
        count("*").alias("records"),
        min_by("delay", "record_id").alias("first_delay"),
        max_by("delay", "record_id").alias("last_delay"),
    )
    late_status_changed = (first_delay > late_after) != (last_delay > late_after)
    return flights.filter(first_delay != last_delay).withColumn(
        "verdict_changed", late_status_changed
    )


def flight_info_validation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report missing and malformed fields in the detail records."""
    return validate_records(
        read_table(spark, data_dir, "flight_info"), Warehouse.at(spark, warehouse_dir)
    )


def list_detail_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile list entries with detail records to find diversions, missing details and unlisted flights."""
    return reconcile_arrivals(
        *read_tables(spark, data_dir, "flight_list", "flight_info")
    )


def diversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the diversion rate per listed destination airport."""
    return count_diversions_by_destination(
        list_detail_reconcile(spark, data_dir), airport_identity(spark, data_dir)
    )


def detail_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraction of listed flights with a finished record, per date and carrier."""
    return compute_daily_coverage(
        *read_tables(spark, data_dir, "flight_list", "flight_info")
    )


def delay_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report flights whose delay changed between crawls, flagging changes in late/on-time status."""
    return find_revised_delays(read_table(spark, data_dir, "flight_info"))
