"""Shared start and resume logic for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ontime.operators.columns import union_by_name
from ontime.session import run_concurrently
from ontime.sources.warehouse import Warehouse
from ontime.streaming.arrivals import replay_copy


class StreamJob(ABC):
    """Base class for jobs that merge micro-batches into a warehouse's tables and checkpoint to the same warehouse."""

    name: ClassVar[str]
    # Required columns by input table, in the order in which the streams are passed.
    inputs: ClassVar[Mapping[str, Sequence[str]]]

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before its micro-batches are passed to ``apply``."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the tables. Must be idempotent, as Spark can replay the last batch on restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with trigger interval ``every`` (e.g. ``1 hour``), or ``availableNow`` if unset."""
        projected = (
            stream.select(*columns)
            for stream, columns in zip(streams, self.inputs.values(), strict=True)
        )
        writer = (
            self.prepare(union_by_name(*projected))
            .writeStream.outputMode("update")
            .foreachBatch(self._apply_cached)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.start(
            checkpointLocation=self.warehouse.path(f"progress/{self.name}")
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()

    @classmethod
    def over_history(cls, spark: SparkSession, data_dir: str) -> DataFrame:
        """Replay copies of the input tables through the job in a new warehouse and return the result."""
        streams = run_concurrently(
            spark,
            *(
                partial(replay_copy, spark, data_dir, *spec)
                for spec in cls.inputs.items()
            ),
        )
        return cls.starting_from(Warehouse.at(spark), data_dir).catch_up(*streams)

    @classmethod
    def starting_from(cls, warehouse: Warehouse, data_dir: str | None) -> "StreamJob":
        """Create the job. Jobs that build on earlier loads override this to seed their tables from ``data_dir``."""
        return cls(warehouse)

    def _apply_cached(self, batch_df: DataFrame, batch_id: int) -> None:
        """Cache the full batch so ``apply`` does not recompute it. Full evaluation also updates the state store."""
        try:
            batch_df.persist().count()
            self.apply(batch_df, batch_id)
        finally:
            batch_df.unpersist()
