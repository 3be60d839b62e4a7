"""Batch earliest-arrival routing over a timetable. Times are whole minutes.

Iteration ``n`` finds the earliest arrival at every stop with at most ``n`` legs, as in RAPTOR (Delling, Pajor and
Werneck, 2012). Each trip keeps one row per stop, so journeys are never enumerated. Joining on stop and day matches
one row per outgoing route, which limits join fan-out for hubs and long timetables.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    floor,
    lead,
    lit,
    struct,
)

from ontime.functions.clocks import MINUTES_PER_DAY
from ontime.operators.columns import union_by_name
from ontime.operators.dedup import keep_first
from ontime.sources.scratch import write_through

TRIP_KEY = ["origin", "destination", "start"]


def find_earliest_arrivals(
    trips: DataFrame, legs: DataFrame, min_transfer: int
) -> DataFrame:
    """Return the earliest ``arrival`` for each feasible ``TRIP_KEY``, and the fewest ``legs`` that achieve it.

    A leg goes from ``stop`` at ``departure`` to ``next_stop`` at a later ``arrival``. A journey has at least one leg.
    """
    frontier = (
        trips.select(*TRIP_KEY)
        .distinct()
        .selectExpr(*TRIP_KEY, "origin AS stop", "start AS ready")
    )
    ready_times = union_by_name(
        frontier.select("ready"),
        legs.select((col("arrival") + min_transfer).alias("ready")),
    )
    days = [day for (day,) in ready_times.select(_day("ready")).distinct().collect()]
    boards = write_through(_build_departure_boards(legs, days))
    best_labels = []
    first_arrival = expr(
        "least(array_min(filter(board, leg -> leg.departure >= ready).arrival), on_later_days)"
    )
    arrival_bound = F.min(expr("if(stop = destination, arrival, NULL)")).over(
        Window.partitionBy(*TRIP_KEY)
    )
    for num_legs in count(1):
        outgoing = frontier.withColumn("day", _day("ready")).join(
            boards, ["stop", "day"]
        )
        candidates = outgoing.groupBy(*TRIP_KEY, col("next_stop").alias("stop")).agg(
            F.min(first_arrival).alias("arrival")
        )
        labels = union_by_name(
            *best_labels, candidates.dropna().withColumn("legs", lit(num_legs))
        ).repartition(*TRIP_KEY)
        earliest = keep_first(
            labels, [*TRIP_KEY, "stop"], ["arrival", "legs"]
        ).withColumn("bound", arrival_bound)
        # Target pruning: drop stops reached too late to improve the best known arrival at the destination.
        pruned = earliest.filter(
            f"stop = destination OR bound IS NULL OR arrival + {min_transfer} < bound"
        )
        best_labels = [write_through(pruned.drop("bound"))]
        improved = best_labels[0].filter(f"legs = {num_legs} AND stop <> destination")
        if improved.isEmpty():
            return best_labels[0].filter("stop = destination").drop("stop")
        frontier = improved.select(
            *TRIP_KEY, "stop", (col("arrival") + min_transfer).alias("ready")
        )


def _build_departure_boards(legs: DataFrame, days: list[int]) -> DataFrame:
    """Build a departure ``board`` for each route and requested day, from the first service day on or after it.

    Also adds the earliest arrival over later service days. A board has one leg per departure minute, bounding its size.
    """
    route_keys = ["stop", "next_stop"]
    fastest_legs = legs.groupBy(*route_keys, "departure").agg(
        F.min("arrival").alias("arrival")
    )
    daily = fastest_legs.groupBy(*route_keys, _day("departure").alias("served")).agg(
        collect_list(struct("departure", "arrival")).alias("board"),
        F.min("arrival").alias("arrival"),
    )
    latest_first = Window.partitionBy(*route_keys).orderBy(desc("served"))
    window_columns = {
        "on_later_days": F.min("arrival").over(
            latest_first.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "served_before": lead("served").over(latest_first),
    }
    query_days = f"cast(array({', '.join(map(str, days))}) AS array<bigint>)"
    covered_days = f"filter({query_days}, day -> day <= served AND (served_before IS NULL OR day > served_before))"
    return daily.withColumns(window_columns).selectExpr(
        *route_keys, "board", "on_later_days", f"explode({covered_days}) AS day"
    )


def _day(minute_column: str) -> Column:
    return floor(col(minute_column) / MINUTES_PER_DAY)
