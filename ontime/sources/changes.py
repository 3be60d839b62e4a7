"""Incremental updates to date-partitioned tables. A partition is rewritten only if a row is deleted from it."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, row_number

from ontime.operators.columns import union_by_name
from ontime.operators.dedup import keep_top_n
from ontime.operators.lookup import lookup_join
from ontime.sources.scratch import materialize
from ontime.sources.warehouse import StoredTable


@dataclass(frozen=True)
class Changes:
    """A table's pending inserts (``sign`` 1) and deletes (``sign`` -1), and the date partitions they affect."""

    table: StoredTable
    rows: DataFrame
    days: list[date]
    losing_days: list[date]

    @classmethod
    def between(
        cls, table: StoredTable, existing_df: DataFrame, new_df: DataFrame
    ) -> "Changes":
        """Compute the changes that replace ``existing_df``, a subset of the table, with ``new_df``. Assumes distinct rows."""
        net_changes_df = (
            _union_with_sign(table, existing_df, new_df)
            .groupBy(*table.schema.names)
            .agg(F.sum("sign").alias("sign"))
        )
        return cls._of(table, net_changes_df.filter("sign <> 0"))

    @classmethod
    def keeping_first(
        cls,
        table: StoredTable,
        existing_df: DataFrame,
        new_df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[Column | str],
    ) -> "Changes":
        """Compute the changes that upsert ``new_df`` into a table that keeps the first row per key.

        ``existing_df`` holds the table's rows for the keys in ``new_df``. Existing rows take precedence on ties.
        Requires one shuffle, to which each task sends at most two rows per key.
        """
        candidates_df = keep_top_n(
            _union_with_sign(table, existing_df, new_df),
            keys,
            ["sign", *order_by],
            2,
            "_place",
        ).drop("_place")
        is_first = (
            row_number().over(Window.partitionBy(*keys).orderBy(*order_by, "sign")) == 1
        )
        return cls._of(
            table,
            candidates_df.withColumn("_wins", is_first)
            .filter("_wins = (sign > 0)")
            .drop("_wins"),
        )

    @classmethod
    def _of(cls, table: StoredTable, signed_df: DataFrame) -> "Changes":
        changes_df = materialize(signed_df)
        min_sign_by_day = dict(
            changes_df.groupBy(expr(f"date({table.day})")).min("sign").collect()
        )
        return cls(
            table,
            changes_df,
            sorted(min_sign_by_day),
            [day for day, sign in min_sign_by_day.items() if sign < 0],
        )

    def commit(self, **metadata) -> None:
        """Apply all changes in a single commit. If there are none, only the metadata is written."""
        if not self.days:
            self.table.note(**metadata)
            return
        existing_df = self.table.read(self.losing_days)
        deletes_df = self.rows.filter("sign < 0")
        retained_dfs = (
            [lookup_join(existing_df, deletes_df, self.table.schema.names, "left_anti")]
            if self.losing_days
            else []
        )
        self.table.replace_days(
            union_by_name(*retained_dfs, self.rows.filter("sign > 0")),
            self.losing_days,
            **metadata,
        )


def _union_with_sign(
    table: StoredTable, existing_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    return union_by_name(
        *(
            df.select(*table.schema.names, lit(sign).alias("sign"))
            for df, sign in [(existing_df, -1), (new_df, 1)]
        )
    )
