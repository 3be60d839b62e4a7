"""Read and write SQL tables by name, in the session catalog or in a database registered as a JDBC catalog."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.sources.tables import UnknownTableError

_JDBC_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"


@dataclass(frozen=True)
class Database:
    """Access to the tables in ``namespace`` (default: the session's current one). Assumes a single writer per table.

    ``connections`` limits the number of concurrent JDBC connections.
    """

    spark: SparkSession
    namespace: str | None = None
    connections: int = 16

    @classmethod
    def over_jdbc(
        cls, spark: SparkSession, options: Mapping[str, str], schema: str | None = None
    ) -> "Database":
        """Register a catalog from Spark JDBC ``options`` (url, user, password, etc.) and return its database."""
        catalog = f"jdbc_{uuid.uuid4().hex}"
        spark.conf.set(f"spark.sql.catalog.{catalog}", _JDBC_CATALOG)
        for option, value in options.items():
            spark.conf.set(f"spark.sql.catalog.{catalog}.{option}", value)
        return cls(spark, f"{catalog}.{schema}" if schema else catalog)

    def read(self, name: str, partition_column: str | None = None) -> DataFrame:
        """Read a full table. For a parallel JDBC read, pass a numeric, date or timestamp ``partition_column``."""
        table = next(filter(self._exists, [name, _staging_table_name(name)]), None)
        if table is None:
            raise UnknownTableError(name, self.namespace or "the catalog")
        df = self.spark.table(self._qualified(table))
        lower, upper = (
            df.agg(F.min(partition_column), F.max(partition_column)).first()
            if partition_column
            else (None, None)
        )
        if lower is None:
            return df
        options = {
            "partitionColumn": partition_column,
            "lowerBound": lower,
            "upperBound": upper,
            "numPartitions": self.connections,
        }
        return self.spark.read.options(**options).table(self._qualified(table))

    def replace(self, name: str, df: DataFrame) -> None:
        """Create or replace a table. ``df`` may be derived from the table being replaced.

        The data is written to a staging table, which is renamed to the target only after the write completes. A
        failed write leaves the old table intact, and after a crash between the renames ``read`` falls back to the
        staging table. The old table is not dropped; it is kept as ``<name>__old_<id>`` for a retention job.
        """
        temp_table = f"{name}__draft_{uuid.uuid4().hex[:12]}"
        df.write.option("numPartitions", self.connections).saveAsTable(
            self._qualified(temp_table)
        )
        if self._exists(_staging_table_name(name)):
            self._hand_over(name)
        self._rename(temp_table, _staging_table_name(name))
        self._hand_over(name)

    def _hand_over(self, name: str) -> None:
        if self._exists(name):
            self._rename(name, f"{name}__old_{uuid.uuid4().hex[:12]}")
        self._rename(_staging_table_name(name), name)

    def _rename(self, name: str, new_name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self._qualified(name)} RENAME TO {_quote_identifier(new_name)}"
        )

    def _exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._qualified(name))

    def _qualified(self, name: str) -> str:
        return (
            f"{self.namespace}.{_quote_identifier(name)}"
            if self.namespace
            else _quote_identifier(name)
        )


def _staging_table_name(name: str) -> str:
    return f"{name}__next"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
