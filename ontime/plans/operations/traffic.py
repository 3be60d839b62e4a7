"""Ground and airborne traffic reports. All reports expect completed flights.

Movements are pre-aggregated by minute or hour before window functions run, to avoid data skew at hub airports.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    expr,
    greatest,
    least,
    row_number,
    when,
    zeroifnull,
)

from ontime.functions.clocks import MINUTES_PER_DAY, minutes_between, time_of_minute
from ontime.operators.columns import unpivot
from ontime.operators.lookup import Salting, lookup_join
from ontime.operators.percentiles import (
    FREQUENCY,
    build_histogram,
    histogram_percentile,
)
from ontime.operators.timeline import TIME_BUCKET, get_time_bucket, explode_time_buckets
from ontime.plans.delays.flights import (
    DESTINATION,
    LATE_THRESHOLD_MINUTES,
    ORIGIN,
    delay_at,
    landing_minute,
    read_flights,
    takeoff_minute,
)
from ontime.plans.loads.utc import with_airborne_span
from ontime.schemas import TAKEOFF
from ontime.sources.scratch import materialize
from ontime.sources.tables import read_table


def compute_taxi_stats(flights: DataFrame) -> DataFrame:
    """Compute the mean, median and 90th percentile taxi time in minutes per airport and direction."""
    cols_by_direction = {
        "out": [ORIGIN, minutes_between("leave_gate_actual", "departure_time_actual")],
        "in": [
            DESTINATION,
            minutes_between("landing_time_actual", "arrive_gate_actual"),
        ],
    }
    taxi_durations = unpivot(
        flights, [], "direction", ["airport_code", "minutes"], cols_by_direction
    )
    group_keys = ["airport_code", "direction"]
    histogram = build_histogram(
        taxi_durations.filter("airport_code IS NOT NULL AND minutes >= 0"),
        group_keys,
        "minutes",
    )
    return histogram.groupBy(*group_keys).agg(
        F.sum(FREQUENCY).alias("movements"),
        (F.sum(col("minutes") * col(FREQUENCY)) / F.sum(FREQUENCY)).alias(
            "mean_minutes"
        ),
        histogram_percentile("minutes", 0.5).alias("p50"),
        histogram_percentile("minutes", 0.9).alias("p90"),
    )


def count_traffic_before_takeoff(
    flights: DataFrame, lookback_minutes: int = 60
) -> DataFrame:
    """Return each takeoff's delay and its airport's takeoff and landing counts in the prior ``lookback_minutes``."""
    flight_times = materialize(
        flights.select(
            "link",
            col(ORIGIN).alias("airport"),
            takeoff_minute().alias("minute"),
            delay_at(TAKEOFF).alias("takeoff_delay"),
            DESTINATION,
            landing_minute().alias("landing"),
        )
    )
    join_keys = ["airport", "minute"]
    movement_cols = {True: join_keys, False: [DESTINATION, "landing"]}
    counts_per_minute = (
        unpivot(flight_times, [], "is_takeoff", join_keys, movement_cols)
        .dropna()
        .groupBy(*join_keys)
        .agg(
            count_if("is_takeoff").alias("takeoffs"),
            count_if(~col("is_takeoff")).alias("landings"),
        )
    )
    minute = col("minute")
    lookback_window = (
        Window.partitionBy("airport", TIME_BUCKET)
        .orderBy(minute)
        .rangeBetween(-lookback_minutes, -1)
    )
    rolling_counts = {
        f"recent_{kind}": zeroifnull(F.sum(kind).over(lookback_window))
        for kind in ["takeoffs", "landings"]
    }
    traffic = (
        explode_time_buckets(counts_per_minute, minute, minute + lookback_minutes)
        .withColumns(rolling_counts)
        .filter((col(TIME_BUCKET) == get_time_bucket(minute)) & (col("takeoffs") > 0))
        .select(*join_keys, *rolling_counts)
    )
    takeoffs = flight_times.dropna(subset=join_keys)
    return lookup_join(
        takeoffs, traffic, join_keys, salting=Salting.of(takeoffs, join_keys, "link")
    ).select(
        "link",
        col("airport").alias(ORIGIN),
        time_of_minute(minute).alias("takeoff_local"),
        *rolling_counts,
        "takeoff_delay",
    )


def compute_airborne_peaks(flights: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute peak concurrent flights, earliest peak time and total airborne minutes per carrier and UTC day."""
    spans = with_airborne_span(flights, zones)
    takeoff = col("takeoff")
    landing = col("landing")
    day_start = col(TIME_BUCKET) * MINUTES_PER_DAY
    has_valid_duration = (landing - takeoff).between(1, MINUTES_PER_DAY)
    bounds = {
        1: [greatest(takeoff, day_start)],
        -1: [least(landing, day_start + MINUTES_PER_DAY)],
    }
    airborne_counts = (
        unpivot(
            explode_time_buckets(spans, when(has_valid_duration, takeoff), landing - 1),
            ["corp", TIME_BUCKET],
            "change",
            ["minute"],
            bounds,
        )
        .groupBy("corp", TIME_BUCKET, "minute")
        .agg(F.sum("change").alias("change"))
        .withColumn(
            "airborne",
            F.sum("change").over(
                Window.partitionBy("corp", TIME_BUCKET).orderBy("minute")
            ),
        )
    )
    daily_peaks = airborne_counts.groupBy("corp", TIME_BUCKET).agg(
        F.max("airborne").alias("peak_flights"),
        time_of_minute(expr("min_by(minute, struct(-airborne, minute))")).alias(
            "peak_at"
        ),
        expr("sum(-change * minute)").alias("airborne_minutes"),
    )
    return daily_peaks.withColumn(
        TIME_BUCKET, date_from_unix_date(TIME_BUCKET)
    ).withColumnRenamed(TIME_BUCKET, "utc_day")


def find_disruption_episodes(
    flights: DataFrame,
    min_lost_minutes: int = 120,
    late_after: int = LATE_THRESHOLD_MINUTES,
) -> DataFrame:
    """Find runs of consecutive hours in which most takeoffs from an airport were late."""
    takeoff_delays = flights.select(
        ORIGIN, get_time_bucket(takeoff_minute(), 60), delay_at(TAKEOFF)
    )
    takeoffs = takeoff_delays.toDF("airport_code", "hour", "delay").dropna()
    late_delay = when(col("delay") > late_after, col("delay"))
    hourly_stats = takeoffs.groupBy("airport_code", "hour").agg(
        count("*").alias("takeoffs"),
        count(late_delay).alias("late_takeoffs"),
        F.sum(late_delay).alias("lost_minutes"),
        F.max("delay").alias("max_delay"),
    )
    episode_id = col("hour") - row_number().over(
        Window.partitionBy("airport_code").orderBy("hour")
    )
    disrupted_hours = hourly_stats.filter("2 * late_takeoffs > takeoffs").withColumn(
        "episode", episode_id
    )
    episodes = disrupted_hours.groupBy("airport_code", "episode").agg(
        time_of_minute(F.min("hour") * 60).alias("started_at"),
        count("*").cast("int").alias("hours"),
        *(
            F.sum(name).alias(name)
            for name in ["takeoffs", "late_takeoffs", "lost_minutes"]
        ),
        F.max("max_delay").alias("max_delay"),
    )
    return episodes.filter(col("lost_minutes") >= min_lost_minutes).drop("episode")


def taxi_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report taxi-out and taxi-in times per airport."""
    return compute_taxi_stats(read_flights(spark, data_dir))


def airport_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each takeoff's delay and the traffic at its airport in the preceding hour."""
    return count_traffic_before_takeoff(read_flights(spark, data_dir))


def peak_airborne(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report peak concurrent airborne flights per carrier and UTC day."""
    return compute_airborne_peaks(
        read_flights(spark, data_dir), read_table(spark, data_dir, "airport_zones")
    )


def airport_disruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report disruption episodes, such as storms, in which most takeoffs from an airport were late."""
    return find_disruption_episodes(read_flights(spark, data_dir))
