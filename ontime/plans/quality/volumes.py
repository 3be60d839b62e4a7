"""Crawl volume metrics: distinct flights per period and the most frequently listed routes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    date_sub,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    try_divide,
    weekday,
    xxhash64,
)

from ontime.operators.columns import union_by_name, unpivot
from ontime.operators.lookup import rows_not_in
from ontime.plans.loads.lists import with_poll_date
from ontime.sources.tables import read_table
from ontime.sources.warehouse import Warehouse

# A sketch has 2 ** 14 registers, which takes at most 16 KiB and gives a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def build_daily_sketches(flight_list_df: DataFrame) -> DataFrame:
    """Count the rows with a link and build a HyperLogLog sketch of the links, per carrier and day."""
    # Sketches ignore empty strings, so hash first to count empty links too.
    link_sketch = hll_sketch_agg(xxhash64("link"), HLL_LG_CONFIG_K)
    linked_df = with_poll_date(flight_list_df.filter("link IS NOT NULL"))
    return linked_df.groupBy("corp", "dt").agg(
        count("*").alias("row_count"), link_sketch.alias("links")
    )


def store_daily_sketches(flight_list_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert sketches by carrier and day and return all stored sketches. The input must hold complete daily lists."""
    sketches_df = build_daily_sketches(flight_list_df)
    table = warehouse.table("daily_link_sketches", sketches_df.schema)
    table.replace(
        union_by_name(
            rows_not_in(table.read(), sketches_df, ["corp", "dt"]), sketches_df
        )
        if table.version
        else sketches_df
    )
    return table.read()


def estimate_distinct_flights_by_period(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct flights per carrier by day, by week (starting Monday) and overall."""
    periods = {
        "day": ["dt"],
        "week": [date_sub("dt", weekday("dt"))],
        "all": [lit(None).cast("date")],
    }
    periods_df = unpivot(
        sketches_df, ["corp", "row_count", "links"], "level", ["period_start"], periods
    )
    return periods_df.groupBy("corp", "level", "period_start").agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("links")).alias("flights"),
    )


def find_busiest_routes(
    flight_list_df: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of the observations with a route.

    Route cardinality is low relative to the row count, so each task's partial counts are as small as a sketch
    would be. Counting directly takes one scan and is exact.
    """
    route_keys = ["departure_airport_code_1", "arrival_airport_code_1"]
    route_counts_df = (
        flight_list_df.dropna(subset=route_keys)
        .groupBy(*route_keys)
        .agg(count("*").alias("sightings"))
    )
    with_total_df = route_counts_df.withColumn(
        "total_sightings", route_counts_df.agg(F.sum("sightings")).scalar()
    )
    return with_total_df.filter(try_divide("sightings", "total_sightings") >= min_share)


def approx_distinct_flights(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct flights per carrier by day, week and overall from stored daily HyperLogLog sketches."""
    flight_list_df = read_table(spark, data_dir, "flight_list")
    return estimate_distinct_flights_by_period(
        store_daily_sketches(flight_list_df, Warehouse.at(spark, warehouse_dir))
    )


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that each account for at least 0.2% of the observations with a route."""
    return find_busiest_routes(read_table(spark, data_dir, "flight_list"))
