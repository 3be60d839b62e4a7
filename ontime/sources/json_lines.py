"""Read and write tables in JSON Lines format."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, struct, to_json
from pyspark.sql.types import StructType

_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "ignoreNullFields": "false",
}


def to_json_record(*columns: str) -> Column:
    """Serialize the columns as a single-line JSON object with full-precision ISO 8601 timestamps."""
    return to_json(struct(*columns), _OPTIONS)


def write_json_lines(rows: DataFrame, folder: str) -> None:
    rows.select(to_json_record(*rows.columns)).write.text(folder)


def read_json_lines(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Return each raw line as ``record``, followed by its parsed columns. A malformed line fails the read."""
    lines_df = spark.read.text(folder).toDF("record")
    parsed = from_json("record", schema, _OPTIONS | {"mode": "FAILFAST"})
    return lines_df.withColumn("typed", parsed).select("record", "typed.*")
