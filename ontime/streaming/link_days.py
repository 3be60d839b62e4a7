"""Look up a micro-batch's links in a table partitioned by day, without a full table scan.

A streaming aggregation tracks the days on which each link was seen in Spark's state store. In update mode it
emits only the links in the current batch, and those rows are unioned with the input rows passed to the job.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_overlap,
    concat,
    explode,
    expr,
    reverse,
    sort_array,
)

from ontime.functions.clocks import date_array_literal
from ontime.operators.columns import union_by_name
from ontime.sources.changes import Changes
from ontime.sources.warehouse import StoredTable, distinct_days


def with_link_days(stream: DataFrame, time_expr: str) -> DataFrame:
    """Union the stream with one row per link holding ``seen_days``, the distinct dates of the SQL ``time_expr``."""
    link_days_df = (
        stream.filter("link IS NOT NULL")
        .groupBy("link")
        .agg(expr(f"collect_set(date({time_expr})) AS seen_days"))
    )
    return union_by_name(stream, link_days_df)


@dataclass(frozen=True)
class LinkedBatch:
    """A micro-batch from ``with_link_days``, split into input ``rows`` and aggregated ``links``."""

    rows: DataFrame
    links: DataFrame

    @classmethod
    def of(cls, batch_df: DataFrame) -> "LinkedBatch":
        links_df = batch_df.filter("seen_days IS NOT NULL").select("link", "seen_days")
        return cls(batch_df.filter("seen_days IS NULL").drop("seen_days"), links_df)

    def held_in(self, table: StoredTable) -> DataFrame:
        """Return the existing rows for this batch's links. Assumes one row per link, in one of its ``seen_days``.

        The row is almost always in one of the earliest or latest of those partitions, so the search probes inward
        from both ends and stops once a link is found. This avoids a full scan for links that are seen every day.
        """
        pending_df = self.links
        scanned_days = set()
        remaining_days = set(table.days())
        while remaining_days:
            candidate_days = sort_array(
                array_intersect("seen_days", date_array_literal(remaining_days))
            )
            boundary_days = concat(
                F.slice(candidate_days, 1, 2), F.slice(reverse(candidate_days), 1, 2)
            )
            probe_days = set(
                distinct_days(
                    pending_df.select(explode(boundary_days).alias("day")), "day"
                )
            )
            if not probe_days:
                break
            scanned_days = scanned_days | probe_days
            remaining_days = remaining_days - probe_days
            searchable_df = pending_df.filter(
                arrays_overlap("seen_days", date_array_literal(remaining_days))
            )
            pending_df = searchable_df.join(table.read(probe_days), "link", "left_anti")
        return table.read(scanned_days).join(self.links, "link", "left_semi")

    def changes_to(
        self,
        table: StoredTable,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> Changes:
        """Compute the changes to upsert ``updates_df``. ``merge_fn`` yields one row per link, independent of order."""
        existing_df = self.held_in(table)
        return Changes.between(
            table, existing_df, merge_fn(union_by_name(existing_df, updates_df))
        )

    def firsts_in(
        self,
        table: StoredTable,
        updates_df: DataFrame,
        order_by: Sequence[Column | str],
    ) -> Changes:
        """Compute the changes to upsert ``updates_df``, keeping the first row per link according to ``order_by``."""
        return Changes.keeping_first(
            table, self.held_in(table), updates_df, ["link"], order_by
        )
