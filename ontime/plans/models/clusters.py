"""Cluster routes by their delay distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, expr, lit

from ontime.plans.delays.flights import ROUTE, filter_known_routes, read_timed_flights
from ontime.sources.scratch import materialize
from ontime.sources.warehouse import Warehouse

# Route profile features. Each is the fraction of a route's flights that match the condition.
PROFILE_FEATURES = {
    "early_share": "delay <= 0",
    "slight_share": "delay BETWEEN 1 AND 15",
    "late_share": "delay BETWEEN 16 AND 60",
    "severe_share": "delay > 60",
}


def build_route_profiles(flights: DataFrame, min_flights: int = 10) -> DataFrame:
    """Compute ``PROFILE_FEATURES`` for every route with at least ``min_flights`` timed flights."""
    shares = (
        expr(f"count_if({condition}) / count(*) AS {name}")
        for name, condition in PROFILE_FEATURES.items()
    )
    routes = (
        filter_known_routes(flights)
        .groupBy(*ROUTE)
        .agg(*shares, count("*").alias("flights"))
    )
    return routes.filter(col("flights") >= min_flights).drop("flights")


def cluster_routes(
    flights: DataFrame, warehouse: Warehouse, num_clusters: int = 4
) -> DataFrame:
    """Assign each route profile to a k-means ``cluster``, and write each cluster's size and mean profile."""
    profiles = materialize(build_route_profiles(flights))
    if profiles.isEmpty():
        clustered = profiles.withColumn("cluster", lit(0))
    else:
        features = profiles.withColumn(
            "features", array_to_vector(array(*PROFILE_FEATURES))
        )
        model = KMeans(k=num_clusters, seed=0, tol=1e-3, predictionCol="cluster").fit(
            features
        )
        clustered = model.transform(features).drop("features")
    means = (avg(name).alias(name) for name in PROFILE_FEATURES)
    warehouse.save(
        "reports/route_clusters",
        clustered.groupBy("cluster").agg(count("*").alias("routes"), *means),
    )
    return clustered


def route_delay_clusters(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Group routes into four clusters by their shares of early, slightly late, late and severely late flights."""
    return cluster_routes(
        read_timed_flights(spark, data_dir), Warehouse.at(spark, warehouse_dir)
    )
