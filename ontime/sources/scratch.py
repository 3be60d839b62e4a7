"""Store intermediate results on the cluster's shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def get_app_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="ontime-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_app_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage with a reliable checkpoint."""
    get_app_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def write_through(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing to Parquet and reading it back. Intended for iterative joins.

    A checkpoint inherits the optimizer's size estimate, and each join multiplies estimates, so after a few
    iterations computing them would take longer than the job itself. A file scan reports its actual size.
    """
    path = new_scratch_path(rows.sparkSession, "pass")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
