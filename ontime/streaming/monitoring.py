"""Streaming jobs that monitor the crawl: poll volume, overdue flight details and listing sessions."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    when,
)

from ontime.functions.clocks import (
    to_epoch_hours,
    in_hours,
    time_of_minute,
    wall_time_literal,
)
from ontime.operators.columns import union_by_name
from ontime.schemas import LONG, TIMESTAMP, schema_of
from ontime.sources.changes import Changes
from ontime.sources.scratch import materialize
from ontime.sources.warehouse import StoredTable, Warehouse, distinct_days
from ontime.streaming.job import StreamJob
from ontime.streaming.link_days import LinkedBatch, with_link_days

WINDOW_HOURS = 3
DETAIL_DEADLINE = timedelta(hours=72)
SESSION_GAP = timedelta(minutes=90)

SIGHTINGS = schema_of(("row_id", LONG), "corp", ("query_date", TIMESTAMP), "link")
WINDOW_COUNTS = schema_of(
    "corp",
    ("window_start", TIMESTAMP),
    ("window_end", TIMESTAMP),
    ("sightings", LONG),
    ("polls", LONG),
    ("links", LONG),
)
DETAIL_STATUSES = schema_of(
    "link", ("first_seen", TIMESTAMP), ("finished_at", TIMESTAMP), "status"
)
COUNTED_ROWS = schema_of(("row_id", LONG), ("query_date", TIMESTAMP))
SESSIONS = schema_of(
    "link", ("first_seen", TIMESTAMP), ("last_seen", TIMESTAMP), ("sightings", LONG)
)


def _filter_uncounted_sightings(
    sightings: DataFrame, counted_table: StoredTable
) -> DataFrame:
    """Deduplicate sightings and drop those already counted, reading only the matching day partitions."""
    counted_df = counted_table.read(distinct_days(sightings, "query_date"))
    return materialize(sightings.distinct().join(counted_df, "row_id", "left_anti"))


class PollCounts(StreamJob):
    """Maintains exact counts of sightings, polls and links per carrier in windows that slide hourly.

    Distinct counts are not additive, so deduplicated sightings are kept as state and windows with new sightings
    are recomputed. State is written last, so an interrupted batch is reprocessed and produces the same counts.
    """

    name = "poll_counts"
    inputs = {"flight_list": SIGHTINGS.names}

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.sightings = warehouse.table(
            f"state/{self.name}", SIGHTINGS, day="query_date"
        )
        self.counts = warehouse.table(self.name, WINDOW_COUNTS, day="window_start")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_sightings = _filter_uncounted_sightings(batch, self.sightings)
        hours = (
            new_sightings.select(time_of_minute(to_epoch_hours("query_date") * 60))
            .distinct()
            .collect()
        )
        if not hours:
            return
        offsets = [timedelta(hours=offset) for offset in range(WINDOW_HOURS)]
        window_starts = {hour - offset for (hour,) in hours for offset in offsets}
        covered_hours = {
            start + offset for start in window_starts for offset in offsets
        }
        existing_sightings = self.sightings.read(
            {hour.date() for hour in covered_hours}
        ).filter(in_hours("query_date", covered_hours))
        is_stale = in_hours("window_start", window_starts)
        existing_counts = self.counts.read(
            {start.date() for start in window_starts}
        ).filter(is_stale)
        Changes.between(
            self.counts,
            existing_counts,
            compute_window_counts(
                union_by_name(existing_sightings, new_sightings)
            ).filter(is_stale),
        ).commit()
        self.sightings.append(new_sightings)

    def result(self) -> DataFrame:
        return self.counts.read()


def compute_window_counts(sightings: DataFrame) -> DataFrame:
    """Count distinct sightings, polls and links per carrier and sliding window.

    Each sighting and poll belongs to one hour, so their hourly counts are additive. A link can span hours, so its
    windows are encoded as a daily bitmask, which limits the shuffle to one row per link and day.
    """
    hourly_sightings = sightings.withColumn("hour", to_epoch_hours("query_date"))
    window_starts = explode(sequence(col("hour") - (WINDOW_HOURS - 1), "hour"))
    polls = (
        hourly_sightings.groupBy("corp", "hour", "query_date")
        .agg(count_distinct("row_id").alias("rows"))
        .withColumn("start", window_starts)
    )
    links = (
        hourly_sightings.filter("link IS NOT NULL")
        .withColumn("start", window_starts)
        .groupBy("corp", "link", expr("start - pmod(start, 24) AS midnight"))
        .agg(expr("bit_or(shiftleft(1, int(pmod(start, 24)))) AS windows"))
        .withColumn("start", explode(expr("sequence(midnight, midnight + 23)")))
        .filter("bit_get(windows, int(start - midnight)) = 1")
    )
    start = col("start")
    bounds = time_of_minute(start * 60), time_of_minute((start + WINDOW_HOURS) * 60)
    counts = (
        union_by_name(polls, links)
        .groupBy("corp", start)
        .agg(*bounds, F.sum("rows"), count("rows"), count("link"))
    )
    return counts.drop("start").toDF(*WINDOW_COUNTS.names)


class OverdueDetails(StreamJob):
    """Tracks whether each listed flight's final detail record was on time, was late, is overdue or is pending.

    Both streams are merged into one row per link, so a detail record may arrive before its sighting. Deadlines
    are checked against event time (the latest poll), never the system clock.
    """

    name = "detail_statuses"
    inputs = {
        "flight_list": ["link", "query_date"],
        "flight_info": ["link", "fetched_at", "landing_time_actual"],
    }

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.table = warehouse.table(
            self.name, DETAIL_STATUSES, day="coalesce(first_seen, finished_at)"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_link_days(stream, "coalesce(query_date, fetched_at)")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        linked_batch = LinkedBatch.of(batch)
        updates_df = materialize(
            linked_batch.rows.groupBy("link").agg(
                F.min("query_date").alias("first_seen"),
                F.max("query_date").alias("last_seen"),
                expr(
                    "min(fetched_at) FILTER (WHERE landing_time_actual IS NOT NULL)"
                ).alias("finished_at"),
            )
        )
        previous_event_time = datetime.fromisoformat(
            self.table.notes.get("time", str(datetime.min + DETAIL_DEADLINE))
        )
        event_time = max(
            previous_event_time,
            updates_df.agg(F.max("last_seen")).first()[0] or previous_event_time,
        )
        existing_df = union_by_name(
            linked_batch.held_in(self.table),
            self._falling_due(previous_event_time, event_time),
        ).distinct()
        combined_df = union_by_name(
            existing_df,
            updates_df.filter(f"link IS NOT NULL AND {self.table.day} IS NOT NULL"),
        )
        earliest_df = combined_df.groupBy("link").agg(
            *(F.min(name).alias(name) for name in ["first_seen", "finished_at"])
        )
        Changes.between(
            self.table,
            existing_df,
            earliest_df.withColumn("status", detail_status(event_time)),
        ).commit(time=str(event_time))

    def result(self) -> DataFrame:
        return self.table.read().filter("first_seen IS NOT NULL")

    def _falling_due(
        self, previous_event_time: datetime, event_time: datetime
    ) -> DataFrame:
        """Return stored flights whose deadline expired between the previous and current event times."""
        first_day = (previous_event_time - DETAIL_DEADLINE).date()
        last_day = (event_time - DETAIL_DEADLINE).date()
        days = [
            day
            for day in self.table.days()
            if first_day <= day <= last_day and previous_event_time < event_time
        ]
        return self.table.read(days).filter(col("status") != detail_status(event_time))


def detail_status(event_time: datetime) -> Column:
    """Derive the status as of ``event_time`` from the ``first_seen`` and ``finished_at`` columns."""
    deadline = col("first_seen") + lit(DETAIL_DEADLINE)
    finished_at = col("finished_at")
    return (
        when(isnull("first_seen"), "not_listed")
        .when(finished_at <= deadline, "in_time")
        .when(finished_at > deadline, "slow")
        .when(deadline < wall_time_literal(event_time), "overdue")
        .otherwise("waiting")
    )


class ListingSessions(StreamJob):
    """Sessionizes each flight's sightings, starting a new session after a gap longer than ``SESSION_GAP``."""

    name = "listing_sessions"
    inputs = {"flight_list": ["row_id", "query_date", "link"]}

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.counted = warehouse.table(
            f"state/{self.name}", COUNTED_ROWS, day="query_date"
        )
        self.sessions = warehouse.table(self.name, SESSIONS, day="last_seen")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_link_days(stream.filter("link IS NOT NULL"), "query_date")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        linked_batch = LinkedBatch.of(batch)
        new_sightings = _filter_uncounted_sightings(linked_batch.rows, self.counted)
        if new_sightings.isEmpty():
            return
        # Summing sightings is not idempotent, so the batch ID is committed with the sessions. Rows are marked as
        # counted afterwards; if the job stops in between, the retry skips the merge and only runs the append.
        if self.sessions.notes.get("batch") != batch_id:
            existing_sessions = self._sessions_near(new_sightings, linked_batch.links)
            merged_sessions = merge_sessions(
                union_by_name(existing_sessions, build_hourly_sessions(new_sightings))
            )
            Changes.between(self.sessions, existing_sessions, merged_sessions).commit(
                batch=batch_id
            )
        self.counted.append(new_sightings)

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _sessions_near(self, sightings: DataFrame, links: DataFrame) -> DataFrame:
        """Return stored sessions that the sightings may merge into. Each ends on a day its link was seen."""
        gap = lit(SESSION_GAP)
        time_bounds = sightings.groupBy("link").agg(
            (F.min("query_date") - gap).alias("reach_from"),
            (F.max("query_date") + gap).alias("reach_to"),
        )
        candidate_end_days = time_bounds.join(links, "link").selectExpr(
            "explode(filter(seen_days, day -> day >= date(reach_from)))"
        )
        existing_sessions = self.sessions.read(
            distinct_days(candidate_end_days, "col")
        ).join(time_bounds, "link")
        return existing_sessions.filter(
            "last_seen >= reach_from AND first_seen <= reach_to"
        ).select(*SESSIONS.names)


def build_hourly_sessions(sightings: DataFrame) -> DataFrame:
    """Pre-aggregate deduplicated sightings into one partial session per link and hour.

    Sightings in the same clock hour always share a session. Aggregating them first limits skew: even the
    placeholder link shared by all hidden flights enters the window in ``merge_sessions`` with one row per hour.
    """
    return sightings.groupBy("link", to_epoch_hours("query_date").alias("hour")).agg(
        F.min("query_date").alias("first_seen"),
        F.max("query_date").alias("last_seen"),
        count("*").alias("sightings"),
    )


def merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge each link's partial sessions that overlap or are at most ``SESSION_GAP`` apart."""
    link_window = Window.partitionBy("link").orderBy("first_seen", "last_seen")
    previous_max_end = F.max("last_seen").over(
        link_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "after_gap", col("first_seen") > previous_max_end + lit(SESSION_GAP)
        )
        .withColumn("session", count_if("after_gap").over(link_window))
        .groupBy("link", "session")
        .agg(F.min("first_seen"), F.max("last_seen"), F.sum("sightings"))
        .drop("session")
        .toDF(*SESSIONS.names)
    )


def stream_poll_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the flight list to count sightings, polls and flights per carrier in sliding three-hour windows."""
    return PollCounts.over_history(spark, data_dir)


def stream_overdue_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream listings and details to report whether each listed flight's final record arrived within three days."""
    return OverdueDetails.over_history(spark, data_dir)


def stream_flight_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the flight list stream to show when each flight was listed, dropped off and reappeared."""
    return ListingSessions.over_history(spark, data_dir)
