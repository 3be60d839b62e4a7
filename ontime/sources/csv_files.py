"""Read and write UTF-8 CSV files with a header, in a dialect that round-trips every value except the empty string."""

import csv
import re
from collections.abc import Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, min_by, to_json
from pyspark.sql.types import ArrayType, MapType, StructType

from ontime.functions.csv_text import BYTE_ORDER_MARK
from ontime.functions.text import percent_decode, nullify_markers
from ontime.operators.columns import union_by_name
from ontime.schemas import STRING, schema_of
from ontime.sources import filesystem
from ontime.sources.tables import empty_table, read_paths

# Numeric-looking columns (matched case-insensitively) that must be read as strings to preserve leading zeros.
TEXT_COLUMNS = ["phone"]

_COMMON_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
WRITE_OPTIONS = _COMMON_OPTIONS | {"lineSep": "\n", "emptyValue": ""}
READ_OPTIONS = _COMMON_OPTIONS | {
    "multiLine": "true",
    "mode": "FAILFAST",
    "enforceSchema": "false",
}


def with_byte_order_mark(rows: DataFrame) -> DataFrame:
    """Prefix the first column name with a byte order mark so that spreadsheets detect each output file as UTF-8."""
    return rows.withColumnRenamed(rows.columns[0], BYTE_ORDER_MARK + rows.columns[0])


def write_csv(rows: DataFrame, folder: str, byte_order_mark: bool = False) -> None:
    """Write CSV files to a new directory. Array, map and struct columns are serialized as JSON."""
    nested_columns = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, ArrayType | MapType | StructType)
    ]
    rows = rows.withColumns({name: to_json(name) for name in nested_columns})
    (with_byte_order_mark(rows) if byte_order_mark else rows).write.options(
        **WRITE_OPTIONS
    ).csv(folder)


def write_named_csv(rows: DataFrame, folder: str) -> None:
    """Write one file per ``file_name`` value, percent-encoding characters that are invalid in a path.

    Each file is written by a single task. If one name may have very many rows, use ``DatePartitionedTable`` instead.
    """
    spark = rows.sparkSession
    staging_dir = f"{folder}/_parts"
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = rows.repartition(num_partitions, "file_name").write.partitionBy(
        "file_name"
    )
    writer.options(maxRecordsPerFile=0, **WRITE_OPTIONS).csv(staging_dir)
    part_files = read_paths(spark, staging_dir, schema_of("value"), "text").inputFiles()
    target_paths = {
        file: f"{folder}/{file.split('/')[-2].removeprefix('file_name=')}"
        for file in map(unquote, part_files)
    }
    filesystem.move(spark, target_paths)


def cast_fields_to_string(
    schema: StructType, names: Collection[str] = TEXT_COLUMNS
) -> StructType:
    """Return the schema with the named columns (matched case-insensitively) changed to string type."""
    lowercase_names = {name.lower() for name in names}
    return schema_of(
        *(
            field.name if field.name.lower() in lowercase_names else field
            for field in schema
        )
    )


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType,
    null_markers: Sequence[str] = (),
    with_file_name: bool = False,
) -> DataFrame:
    """Read the columns of ``schema`` by matching each file's header names, ignoring order and case.

    Missing columns are filled with null and extra columns are ignored. Empty fields and ``null_markers`` are read
    as null. If ``with_file_name`` is set, a ``file_name`` column holds each row's source file.
    """
    schema = cast_fields_to_string(schema)
    header_group_dfs = (
        _read_files_with_header(spark, files, header, schema)
        for header, files in _group_files_by_header(spark, paths).items()
    )
    rows = union_by_name(
        empty_table(spark, schema_of(*schema, "_file_name")), *header_group_dfs
    )
    string_columns = [
        field.name for field in schema if field.dataType == STRING and null_markers
    ]
    rows = rows.withColumns(
        {name: nullify_markers(name, null_markers) for name in string_columns}
    )
    return (
        rows.withColumnRenamed("_file_name", "file_name")
        if with_file_name
        else rows.drop("_file_name")
    )


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def _group_files_by_header(
    spark: SparkSession, paths: str | list[str]
) -> dict[str, list[str]]:
    """Group file paths by header line. Collects only the headers and the paths, which Spark has already listed."""
    lines_df = read_paths(spark, paths, schema_of("value"), "text").filter(
        "_metadata.file_block_start = 0 AND value <> ''"
    )
    indexed_df = lines_df.selectExpr(
        "_metadata.file_path AS file", "value", "monotonically_increasing_id() AS place"
    )
    headers_df = indexed_df.groupBy("file").agg(
        min_by("value", "place").alias("header")
    )
    header_groups = headers_df.groupBy("header").agg(collect_list("file")).collect()
    return {
        header: [escape_glob_path(unquote(file)) for file in files]
        for header, files in header_groups
    }


def _read_files_with_header(
    spark: SparkSession, files: list[str], header: str, schema: StructType
) -> DataFrame:
    header_names = next(csv.reader([header.removeprefix(BYTE_ORDER_MARK)]))
    fields_by_name = {field.name.lower(): field for field in schema}
    rows = read_paths(
        spark,
        files,
        schema_of(*(fields_by_name.get(name.lower(), name) for name in header_names)),
        "csv",
        READ_OPTIONS,
    )
    file_name = percent_decode("_metadata.file_name").alias("_file_name")
    return rows.select(
        *(name for name in schema.names if name in rows.columns), file_name
    )


def read_csv_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Like ``read_csv``, but return an empty DataFrame with the expected schema if the path does not exist."""
    return (
        read_csv(spark, path, schema)
        if filesystem.exists(spark, path)
        else empty_table(spark, cast_fields_to_string(schema))
    )
