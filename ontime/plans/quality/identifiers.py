"""ID quality checks for the stored tables: sequence gaps and airports with multiple IDs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from ontime.functions.airports import clean_airport_name
from ontime.functions.ids import IdFormat, extract_id_number
from ontime.operators.columns import union_by_name
from ontime.operators.dedup import deduplicate_by_id
from ontime.operators.lookup import lookup_join
from ontime.operators.ordering import with_lag
from ontime.plans.loads.flights import LIST_LOADS
from ontime.plans.loads.lists import unpivot_airports
from ontime.schemas import AIRPORT_COLUMNS
from ontime.sources.tables import read_table, read_tables
from ontime.sources.warehouse import Warehouse


def audit_ids(tables: Mapping[str, tuple[DataFrame, IdFormat]]) -> DataFrame:
    """Return one row per table with its row count, maximum ID number, sequence gap statistics and next ID."""
    number_dfs, next_ids = [], []
    for name, (stored_df, id_format) in tables.items():
        # Start each sequence with a sentinel zero, which also ensures that an empty table gets an output row.
        numbers_df = stored_df.select(
            zeroifnull(extract_id_number(id_format.column))
        ).union(stored_df.sparkSession.range(0, 1, 1, 1))
        number_dfs.append(numbers_df.toDF("number").withColumn("table_name", lit(name)))
        next_ids.append(
            when(
                col("table_name") == name,
                id_format.spell(F.max("number").cast("decimal(20)") + 1),
            )
        )
    lagged_df = with_lag(
        union_by_name(*number_dfs), ["table_name"], ["number"], "number", "previous"
    )
    gap = expr("greatest(number - previous - 1, 0)")
    return lagged_df.groupBy("table_name").agg(
        count("previous").alias("row_count"),
        F.max("number").alias("max_number"),
        F.sum(gap).alias("unused_numbers"),
        F.max(gap).alias("longest_gap"),
        coalesce(*next_ids).alias("next_id"),
    )


def airport_id_mapping(airports_df: DataFrame) -> DataFrame:
    """Map each airport to the lowest ID among airports with the same cleaned name and codes."""
    cleaned_df = airports_df.withColumn("clean_airport", clean_airport_name("airport"))
    airport_keys = ["clean_airport", "code_1", "code_2"]
    id_number = extract_id_number("apt_id")
    canonical_ids_df = cleaned_df.groupBy(*airport_keys).agg(
        min_by("apt_id", struct(id_number.isNull(), id_number, "apt_id")).alias(
            "kept_apt_id"
        ),
        count("*").alias("group_size"),
    )
    return lookup_join(cleaned_df, canonical_ids_df, airport_keys)


def publish_airport_merges(
    airports_df: DataFrame, flight_list_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write the mapping from old to canonical airport IDs, with each old spelling's count in the flight list."""
    listed_airports_df = unpivot_airports(deduplicate_by_id(flight_list_df, "row_id"))
    mentions_df = listed_airports_df.groupBy(*AIRPORT_COLUMNS).agg(
        count("*").alias("list_mentions")
    )
    mapping_df = (
        airport_id_mapping(airports_df)
        .join(mentions_df, AIRPORT_COLUMNS, "left")
        .fillna(0, ["list_mentions"])
    )
    return warehouse.save("airport_id_mapping", mapping_df.drop(*AIRPORT_COLUMNS))


def id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ID sequence gaps and the next available ID for the stored airports, routes and flights."""
    id_formats = {table.earlier_loads: table.ids for table, _ in LIST_LOADS}
    return audit_ids(
        {
            name: (read_table(spark, data_dir, name), id_format)
            for name, id_format in id_formats.items()
        }
    )


def airport_id_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Map stored airports that are duplicates after name cleaning to one canonical ID."""
    airports_df, flight_list_df = read_tables(
        spark, data_dir, "stored_airports", "flight_list"
    )
    return publish_airport_merges(
        airports_df, flight_list_df, Warehouse.at(spark, warehouse_dir)
    )
