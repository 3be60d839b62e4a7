"""Airport graph analysis: entity resolution of airport codes, PageRank and shortest paths."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from ontime.functions.text import empty_to_null
from ontime.operators.columns import union_by_name, unpivot
from ontime.operators.graph import (
    find_best_shortest_paths,
    find_connected_components,
    page_rank,
)
from ontime.operators.lookup import lookup_join
from ontime.plans.delays.flights import (
    ROUTE,
    compute_late_rates,
    filter_known_routes,
    read_flights,
    read_timed_flights,
)
from ontime.plans.loads.lists import unpivot_airports
from ontime.sources.scratch import materialize
from ontime.sources.tables import read_tables


def group_airport_codes(flight_lists: DataFrame, airports: DataFrame) -> DataFrame:
    """Group codes into connected components of short/long code pairs, each identified by its lowest code."""
    code_cols = ["code_1", "code_2"]
    pairs = (
        union_by_name(unpivot_airports(flight_lists, columns=code_cols), airports)
        .select(*code_cols)
        .distinct()
    )
    short, long = map(empty_to_null, code_cols)
    edges = pairs.select(
        coalesce(short, long).alias("source"), coalesce(long, short).alias("target")
    ).dropna()
    components = materialize(find_connected_components(edges))
    component_stats = components.groupBy("group").agg(
        F.min("node").alias("group_code"), count("*").alias("group_size")
    )
    return lookup_join(components, component_stats, ["group"]).selectExpr(
        "node AS code", "group_code", "group_size"
    )


def rank_airports(flights: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each airport's departures, arrivals and PageRank, weighting edges by finished flight count."""
    routes = (
        filter_known_routes(flights)
        .groupBy(*ROUTE)
        .count()
        .toDF("source", "target", "weight")
    )
    edges = materialize(routes.filter("source <> target"))
    endpoints = unpivot(
        edges, ["weight"], "leaves", ["node"], {True: ["source"], False: ["target"]}
    )
    traffic = endpoints.groupBy("node").agg(
        expr("sum(if(leaves, weight, 0)) AS departures"),
        expr("sum(if(leaves, 0, weight)) AS arrivals"),
    )
    return traffic.join(page_rank(edges, damping), "node").withColumnRenamed(
        "node", "airport_code"
    )


def find_reliable_paths(flights: DataFrame) -> DataFrame:
    """Find the fewest legs between each airport pair and the highest probability that all those legs are on time.

    Route probabilities use Laplace smoothing (one extra on-time flight and one extra late flight), so a route
    with a single timed flight does not get a probability of 0 or 1.
    """
    routes = compute_late_rates(filter_known_routes(flights), ROUTE).selectExpr(
        *ROUTE, "(flights - late_flights + 1) / (flights + 2)"
    )
    paths = find_best_shortest_paths(routes.toDF("source", "target", "weight"))
    return paths.selectExpr(
        "source AS origin", "target AS destination", "legs", "weight AS reliability"
    )


def airport_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the short, long and retired codes that refer to the same airport."""
    return group_airport_codes(
        *read_tables(spark, data_dir, "flight_list", "stored_airports")
    )


def airport_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airports by network centrality, which indicates how widely their delays would propagate."""
    return rank_airports(read_flights(spark, data_dir))


def most_reliable_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leg count and on-time probability of the most reliable shortest path for each airport pair."""
    return find_reliable_paths(read_timed_flights(spark, data_dir))
