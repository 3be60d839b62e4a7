"""Hive-style ``dt=YYYY-MM-DD[/corp=CODE]`` partitions, the layout used to export lists to downstream tools."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ontime.operators.dedup import keep_first
from ontime.operators.ordering import range_partition
from ontime.session import setting
from ontime.sources import csv_files, filesystem
from ontime.sources.publishing import publish
from ontime.sources.tables import empty_table, read_paths

MAX_ROWS_PER_FILE = 2_000_000


def write_partitioned(
    df: DataFrame,
    root: str,
    partition_by: Sequence[str],
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
    grouped: bool = False,
    once_by: Sequence[str] = (),
) -> None:
    """Append ``df`` under ``root``. Set ``grouped`` to skip the shuffle if it is already clustered by ``partition_by``.

    Rebalancing writes a small partition as one file and splits a large one across tasks. Opening a file is
    expensive regardless of its size, so even small inputs stay spread over several tasks.

    If ``once_by`` is given, each partition is deduplicated on those columns and sorted by them.
    Deduplication and clustering then share a single shuffle.
    """
    if once_by:
        keys = [*partition_by, *once_by]
        df = keep_first(range_partition(df, keys), keys, once_by[-1:])
        grouped = True
    with setting(
        df.sparkSession, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k"
    ):
        writer = (df if grouped else df.hint("rebalance", *partition_by)).write.option(
            "maxRecordsPerFile", MAX_ROWS_PER_FILE
        )
        writer.save(root, file_format, "append", list(partition_by), **(options or {}))


@dataclass(frozen=True)
class DatePartitionedTable:
    """A Parquet or CSV dataset under one root, partitioned by date and, by default, by carrier."""

    spark: SparkSession
    root: str
    schema: StructType
    file_format: str = "parquet"
    by_carrier: bool = True
    byte_order_mark: bool = False

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the partitions for ``days`` (default: all). Missing partitions are treated as empty."""
        existing = {
            name
            for name in filesystem.names_in(self.spark, self.root)
            if name.startswith("dt=")
        }
        selected = (
            existing if days is None else existing & {f"dt={day}" for day in days}
        )
        if not selected:
            return empty_table(self.spark, self.schema)
        options = {"basePath": self.root} | (
            csv_files.READ_OPTIONS if self.file_format == "csv" else {}
        )
        paths = [f"{self.root}/{name}" for name in sorted(selected)]
        df = read_paths(
            self.spark, paths, self.schema, self.file_format, options
        ).select(*self.schema.names)
        # Partition paths and CSV both read an empty carrier code back as null. Codes are never null, so restore it.
        return df.fillna({"corp": ""})

    def replace(
        self,
        df: DataFrame,
        days: Collection[date] = (),
        grouped: bool = False,
        once_by: Sequence[str] = (),
    ) -> None:
        """Overwrite each date partition present in ``df``, and clear any of ``days`` for which it has no rows."""
        partitions = [f"dt={day}" for day in days]
        publish(
            self.spark,
            self.root,
            lambda path: self._write(df, path, grouped, once_by),
            partitions,
        )

    def append(self, df: DataFrame) -> None:
        """Append the rows to their partitions."""
        self._write(df, self.root, grouped=False)

    def _write(
        self, df: DataFrame, path: str, grouped: bool, once_by: Sequence[str] = ()
    ) -> None:
        partition_by = ["dt", "corp"] if self.by_carrier else ["dt"]
        df = df.select(
            *(name for name in self.schema.names if name not in partition_by),
            *partition_by,
        )
        if self.byte_order_mark:
            df = csv_files.with_byte_order_mark(df)
        options = csv_files.WRITE_OPTIONS if self.file_format == "csv" else None
        write_partitioned(
            df, path, partition_by, self.file_format, options, grouped, once_by
        )
