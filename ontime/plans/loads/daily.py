"""Daily batch job: load the previous day's lists into the airport, route and flight tables, and convert the
detail records from two days before the run date to UTC.
"""

import json
import logging
from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    explode,
    expr,
    from_json,
    lit,
    to_date,
    zeroifnull,
)

from ontime.functions.clocks import (
    format_compact_date,
    date_array_literal,
    date_range,
    on_days,
)
from ontime.operators.columns import union_by_name
from ontime.plans.loads.dimensions import NewRowFinder, DimensionTable
from ontime.plans.loads.flights import LIST_LOADS
from ontime.plans.loads.lists import prepare_lists
from ontime.plans.loads.utc import UTC_COLUMNS, find_conversion_errors, convert_to_utc
from ontime.schemas import DATE, LONG, schema_of
from ontime.session import run_concurrently
from ontime.sources.tables import read_table, read_tables
from ontime.sources.warehouse import Warehouse, distinct_days

log = logging.getLogger(__name__)

# Number of days by which the input lists and detail records lag the run date.
LIST_LAG_DAYS = 1
DETAIL_LAG_DAYS = 2

_TABLE_SIZE_COLUMNS = [table.name for table, _ in LIST_LOADS]
_COUNT_COLUMNS = [
    "missing_carriers",
    *(f"new_{name}" for name in _TABLE_SIZE_COLUMNS),
    *_TABLE_SIZE_COLUMNS,
    "utc_records",
    "utc_complete",
]
RUN_LOG = schema_of(
    ("run_date", DATE),
    "list_day",
    "detail_day",
    *((name, LONG) for name in _COUNT_COLUMNS),
)


def get_input_days(run_date: Column | str) -> dict[str, Column]:
    """Return ``list_day`` and ``detail_day`` for a run date, in the date format used in file names."""
    lags = {"list_day": LIST_LAG_DAYS, "detail_day": DETAIL_LAG_DAYS}
    return {
        name: format_compact_date(date_sub(run_date, lag)) for name, lag in lags.items()
    }


def get_run_date_range(lists: DataFrame) -> DataFrame:
    """Return one row with the ``first`` and ``last`` run dates needed to process these lists."""
    poll_date = to_date("query_date")
    start_date = date_add(F.min(poll_date), LIST_LAG_DAYS)
    end_date = date_add(F.max(poll_date), DETAIL_LAG_DAYS)
    return lists.agg(start_date.alias("first"), end_date.alias("last"))


def run_daily_loads(
    data_dir: str,
    warehouse: Warehouse,
    start_date: date,
    end_date: date,
    dates_per_pass: int = 92,
) -> DataFrame:
    """Process every date from ``start_date`` to ``end_date`` that is missing from the run log, and return the log.

    Loading many days at once assigns the same ids as loading them one by one, so backfills run in batches.
    A date is logged only after all its tables are committed. Loads are idempotent and the logged counts are
    derived from the tables, so an interruption at any point does not affect the results.
    """
    run_log = warehouse.table("run_log", RUN_LOG)
    pending_dates = sorted(
        set(date_range(start_date, end_date))
        - set(distinct_days(run_log.read(), "run_date"))
    )
    for offset in range(0, len(pending_dates), dates_per_pass):
        run_dates = pending_dates[offset : offset + dates_per_pass]
        run_log.append(_run_batch(data_dir, warehouse, run_dates))
        log.info("finished the runs from %s to %s", run_dates[0], run_dates[-1])
    return run_log.read()


def _run_batch(
    data_dir: str, warehouse: Warehouse, run_dates: Sequence[date]
) -> DataFrame:
    """Commit all loads for the run dates and return their run log entries."""
    table_names = ["flight_list", "flight_info", "carriers", "airport_zones"]
    lists, records, carriers, zones = read_tables(
        warehouse.spark, data_dir, *table_names
    )
    prepared_lists = prepare_lists(
        lists.filter(on_days("query_date", _subtract_days(run_dates, LIST_LAG_DAYS))),
        carriers,
    )
    exploded_run_dates = explode(date_array_literal(run_dates))

    def load_dimension(
        dimension: DimensionTable, find_new_rows: NewRowFinder
    ) -> DataFrame:
        counts_json = json.dumps(
            dimension.extend(
                dimension.open(warehouse, data_dir), find_new_rows, prepared_lists
            )
        )
        count_entries = explode(from_json(lit(counts_json), "map<string, long>")).alias(
            "listed", "count"
        )
        loaded_on = date_add(col("listed").try_cast("date"), LIST_LAG_DAYS)
        insert_counts = (
            warehouse.spark.range(1)
            .select(count_entries)
            .withColumn("loaded_on", loaded_on)
        )
        return insert_counts.withColumn("run_date", exploded_run_dates).selectExpr(
            "run_date",
            f"if(loaded_on = run_date, count, 0) AS new_{dimension.name}",
            f"if(loaded_on > run_date, 0, count) AS {dimension.name}",
        )

    load_counts = run_concurrently(
        warehouse.spark,
        *(partial(load_dimension, *load) for load in LIST_LOADS),
        partial(
            _convert_days_to_utc,
            records,
            zones,
            _subtract_days(run_dates, DETAIL_LAG_DAYS),
            warehouse,
        ),
    )
    configured_counts = carriers.agg(count("*").alias("configured")).withColumn(
        "run_date", exploded_run_dates
    )
    polled_counts = prepared_lists.groupBy(_run_date(LIST_LAG_DAYS)).agg(
        count_distinct("corp").alias("polled")
    )
    counts = union_by_name(*load_counts, configured_counts, polled_counts)
    aggregates = (
        zeroifnull(F.sum(name)).alias(name)
        for name in counts.columns
        if name != "run_date"
    )
    log_entries = counts.groupBy("run_date").agg(*aggregates)
    return log_entries.withColumns(
        {"missing_carriers": expr("configured - polled"), **get_input_days("run_date")}
    )


def _convert_days_to_utc(
    records: DataFrame, zones: DataFrame, days: Sequence[date], warehouse: Warehouse
) -> DataFrame:
    """Overwrite the given days in the UTC table and return their row counts by run date."""
    batch_records = records.filter(on_days("dt", days))
    utc_records = convert_to_utc(batch_records, zones)
    table = warehouse.table("daily_flight_info_utc", utc_records.schema, day="dt")
    run_concurrently(
        warehouse.spark,
        lambda: table.replace_days(utc_records, days),
        lambda: warehouse.quarantine(
            "utc_fields",
            find_conversion_errors(batch_records, zones),
            ["record_id", "column_name"],
        ),
    )
    is_complete = expr(" AND ".join(f"{name} IS NOT NULL" for name in UTC_COLUMNS))
    aggregates = count("*").alias("utc_records"), count_if(is_complete).alias(
        "utc_complete"
    )
    return table.read(days).groupBy(_run_date(DETAIL_LAG_DAYS)).agg(*aggregates)


def _subtract_days(run_dates: Sequence[date], lag_days: int) -> list[date]:
    return [run_date - timedelta(days=lag_days) for run_date in run_dates]


def _run_date(lag_days: int) -> Column:
    return date_add("dt", lag_days).alias("run_date")


def daily_runs(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the daily loads over the lists' full date range and return the log of inserted and total row counts."""
    start_date, end_date = get_run_date_range(
        read_table(spark, data_dir, "flight_list")
    ).first()
    warehouse = Warehouse.at(spark, warehouse_dir)
    if start_date is None:
        return warehouse.table("run_log", RUN_LOG).read()
    return run_daily_loads(data_dir, warehouse, start_date, end_date)
