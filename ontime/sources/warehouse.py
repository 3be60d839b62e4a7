"""Versioned Parquet tables with atomic commits, maintained by the jobs.

Spark's overwrite mode deletes before it writes, so a crash in between loses the table, and it cannot overwrite
a path it is reading. Instead, each change is written to a new directory and committed with a small version
manifest that lists the active directories. Nothing is ever deleted. Assumes a single writer per table.
"""

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from ontime.operators.columns import select_columns
from ontime.operators.lookup import rows_not_in
from ontime.sources import filesystem
from ontime.sources.day_folders import write_partitioned
from ontime.sources.scratch import new_scratch_path
from ontime.sources.tables import UnknownTableError, empty_table, read_paths

_DAY_PARTITION_COLUMN = "day"
_MAX_FOLDERS_PER_DAY = 8
_MAX_QUARANTINE_FOLDERS = 32


def distinct_days(rows: DataFrame, time_expr: str) -> list[date]:
    """Collect the sorted distinct dates of a column or SQL expression. Bounded by date range, not row count."""
    return sorted(
        day for (day,) in rows.selectExpr(f"date({time_expr})").distinct().collect()
    )


class StoredTable:
    """A versioned table, opened at its latest version.

    If ``day`` is given (a non-null date or timestamp column or SQL expression), the table is partitioned by day.
    Writes accept ``notes``: small JSON metadata values that are committed atomically with the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        day: str | None = None,
    ):
        self.spark = spark
        self.path = filesystem.qualify_path(spark, path)
        self.version = self._latest_version()
        if not self.version and schema is None:
            root, _, name = path.rpartition("/")
            raise UnknownTableError(name, root)
        manifest = (
            json.loads(filesystem.read_text(spark, self._version_file(self.version)))
            if self.version
            else {}
        )
        self.schema = schema or StructType.fromJson(manifest["schema"])
        self.day = manifest.get("day", day)
        self.notes: dict = manifest.get("notes", {})
        # Paths inside the table are stored relative to its root, so that a warehouse can be moved or copied.
        self.folders = [
            name if ":" in name else f"{self.path}/{name}"
            for name in manifest.get("folders", [])
        ]

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to ``days``. Later commits do not affect the result."""
        folders = self.folders if days is None else self._folders_of(days)
        if not folders:
            return empty_table(self.spark, self.schema)
        return read_paths(self.spark, folders, self.schema)

    def days(self) -> list[date]:
        """Return the sorted dates of the non-empty partitions in a table partitioned by day."""
        return sorted(self._folders_per_day())

    def start_from(self, parquet_path: str) -> "StoredTable":
        """Initialize the table from existing Parquet data without copying it. No-op if already initialized."""
        if self.day is not None:
            raise ValueError(
                "a table that is laid out by day has to be written, not taken over"
            )
        if not self.version:
            self._commit([filesystem.qualify_path(self.spark, parquet_path)], {})
        return self

    def replace(self, rows: DataFrame, once_by: Sequence[str] = (), **notes) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself.

        A table partitioned by day can deduplicate on ``once_by`` during the write; see ``write_partitioned``.
        """
        if once_by and self.day is None:
            raise ValueError(
                "only a table that is laid out by day drops copies as it is written"
            )
        self._commit(self._write(rows, once_by=once_by), notes)

    def append(self, rows: DataFrame, **notes) -> None:
        """Append rows to the table."""
        self.replace_days(rows, [], **notes)

    def add_missing(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append only the rows whose keys are not in the table yet, so that retries are idempotent."""
        self.append(rows_not_in(rows, self.read(), keys) if self.folders else rows)

    def replace_days(
        self, rows: DataFrame, days: Collection[date], grouped: bool = False, **notes
    ) -> None:
        """Overwrite the partitions for ``days``. Rows for other days are appended to their partitions.

        Partitions fragmented by repeated appends are compacted in the same commit. Set ``grouped`` to skip the
        shuffle if the rows are already clustered by day.
        """
        fragmented_days = {
            day
            for day, count in self._folders_per_day().items()
            if count >= _MAX_FOLDERS_PER_DAY
        } - set(days)
        if fragmented_days:
            rows = select_columns(rows, self.schema.names).unionByName(
                self.read(fragmented_days)
            )
        unchanged_folders = sorted(
            set(self.folders) - set(self._folders_of({*days, *fragmented_days}))
        )
        self._commit(unchanged_folders + self._write(rows, grouped), notes)

    def note(self, **notes) -> None:
        """Make a metadata-only commit if ``notes`` differ from the stored values."""
        if self.notes | notes != self.notes:
            self._commit(self.folders, notes)

    def compact(self) -> None:
        """Compact the small directories created by appends into one."""
        self.replace(
            self.read() if self.day is not None else self.read().hint("rebalance")
        )

    def unused_folders(self) -> list[str]:
        """List directories orphaned by old versions and aborted runs. Delete them only while no job is running."""
        folders = [
            f"{self.path}/data/{name}"
            for name in filesystem.names_in(self.spark, f"{self.path}/data")
        ]
        leaf_folders = (
            leaf for folder in folders for leaf in self._days_in(folder) or [folder]
        )
        return sorted(set(leaf_folders) - set(self.folders))

    def _latest_version(self) -> int:
        """Find the latest version by binary search. Versions are contiguous, so no directory listing is needed."""

        def is_missing(version: int) -> bool:
            return not filesystem.exists(self.spark, self._version_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _folders_per_day(self) -> Counter[date]:
        return Counter(
            date.fromisoformat(folder.rpartition("=")[2])
            for folder in self.folders
            if self.day
        )

    def _folders_of(self, days: Collection[date]) -> list[str]:
        partition_names = {f"{_DAY_PARTITION_COLUMN}={day}" for day in days}
        return [
            folder
            for folder in self.folders
            if folder.rpartition("/")[2] in partition_names
        ]

    def _days_in(self, folder: str) -> list[str]:
        names = filesystem.names_in(self.spark, folder)
        return [
            f"{folder}/{name}"
            for name in names
            if name.startswith(f"{_DAY_PARTITION_COLUMN}=")
        ]

    def _write(
        self, rows: DataFrame, grouped: bool = False, once_by: Sequence[str] = ()
    ) -> list[str]:
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        rows = select_columns(rows, self.schema.names).to(self.schema.toNullable())
        if self.day is None:
            rows.write.parquet(folder)
            return [folder]
        with_day_df = rows.withColumn(_DAY_PARTITION_COLUMN, expr(f"date({self.day})"))
        write_partitioned(
            with_day_df,
            folder,
            [_DAY_PARTITION_COLUMN],
            grouped=grouped,
            once_by=once_by,
        )
        return self._days_in(folder)

    def _commit(self, folders: list[str], notes: dict) -> None:
        paths = [folder.removeprefix(f"{self.path}/") for folder in folders]
        manifest = {
            "schema": self.schema.jsonValue(),
            "day": self.day,
            "folders": paths,
            "notes": self.notes | notes,
        }
        filesystem.publish_text(
            self.spark, self._version_file(self.version + 1), json.dumps(manifest)
        )
        self.version, self.folders, self.notes = (
            self.version + 1,
            folders,
            manifest["notes"],
        )

    def _version_file(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}.json"


@dataclass(frozen=True)
class Warehouse:
    """Versioned tables and export directories under one root, on any file system that Spark can access."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> "Warehouse":
        """Open the warehouse at ``root``, defaulting to an empty one in the shared scratch directory."""
        return cls(spark, root or new_scratch_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(
        self, name: str, schema: StructType | None = None, day: str | None = None
    ) -> StoredTable:
        """Open a table. A missing table is empty if ``schema`` is given, and raises ``UnknownTableError`` otherwise."""
        return StoredTable(self.spark, self.path(name), schema, day)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Create or replace a table and read it back."""
        table = self.table(name, rows.schema)
        table.replace(rows)
        return table.read()

    def quarantine(self, name: str, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append invalid rows to the table ``quarantine/<name>``, skipping keys that are already quarantined.

        The first key is an ID that increases with arrival order, so a range filter on it lets the scan skip old files.
        """
        table = self.table(f"quarantine/{name}", rows.schema)
        if table.version:
            min_id, max_id = rows.agg(F.min(keys[0]), F.max(keys[0])).first()
            if min_id is None:
                return
            rows = rows_not_in(
                rows, table.read().filter(col(keys[0]).between(min_id, max_id)), keys
            )
        table.append(rows)
        if len(table.folders) > _MAX_QUARANTINE_FOLDERS:
            table.compact()
