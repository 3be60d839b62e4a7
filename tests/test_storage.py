"""Test the warehouse, file formats, databases and the shared scratch directory."""

import json
import shutil
from datetime import date
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit

from ontime.schemas import DATE, LONG, schema_of
from ontime.sources import filesystem
from ontime.sources.csv_files import read_csv, read_csv_or_empty, write_csv
from ontime.sources.database import Database
from ontime.sources.day_folders import DatePartitionedTable
from ontime.sources.publishing import complete_pending_publish
from ontime.sources.scratch import new_scratch_path, get_app_scratch_dir
from ontime.sources.tables import UnknownTableError, read_table
from ontime.sources.warehouse import Warehouse
from tests.support.datasets import assert_same_rows, select_columns

NUMBERS_SCHEMA = schema_of(("id", LONG), ("dt", DATE))
MONDAY = date(2025, 10, 6)
TUESDAY = date(2025, 10, 7)


def numbers(spark, start, end):
    """Return a DataFrame of IDs in [start, end), with `dt` set to Monday for even IDs and Tuesday for odd IDs."""
    return spark.range(start, end).withColumn(
        "dt", expr(f"date_add(DATE '{MONDAY}', int(id % 2))")
    )


def ids(df):
    return sorted(row.id for row in df.collect())


def test_new_table_is_empty_with_declared_schema(warehouse):
    df = warehouse.table("t", NUMBERS_SCHEMA).read()
    assert (df.schema, df.count()) == (NUMBERS_SCHEMA, 0)


def test_unknown_table_error_includes_table_name(spark, warehouse):
    for read in (
        warehouse.read,
        Database(spark).read,
        lambda name: read_table(spark, "anywhere", name),
    ):
        with pytest.raises(UnknownTableError, match="no_such_table"):
            read("no_such_table")


def test_table_supports_self_overwrite(spark, warehouse):
    original_df = warehouse.save("t", numbers(spark, 0, 4))
    warehouse.save("t", original_df.filter("id > 1"))
    assert (ids(original_df), ids(warehouse.read("t"))) == ([0, 1, 2, 3], [2, 3])


def test_failed_write_preserves_existing_table(spark, warehouse):
    warehouse.save("t", numbers(spark, 0, 4))
    with pytest.raises(PySparkException, match="disk full"):
        warehouse.save(
            "t",
            numbers(spark, 0, 100).filter(
                "if(id = 99, raise_error('disk full'), true)"
            ),
        )
    assert ids(warehouse.read("t")) == [0, 1, 2, 3]


def test_partition_overwrite_preserves_other_partitions_and_old_files(spark, warehouse):
    table = warehouse.table("t", NUMBERS_SCHEMA, day="dt")
    table.replace(numbers(spark, 0, 4))
    monday_dir, tuesday_dir = table.folders
    table.replace_days(numbers(spark, 0, 0), [MONDAY])
    assert (table.folders, table.days(), ids(warehouse.read("t"))) == (
        [tuesday_dir],
        [TUESDAY],
        [1, 3],
    )
    assert {monday_dir, tuesday_dir} & set(table.unused_folders()) == {monday_dir}
    assert ids(spark.read.parquet(monday_dir)) == [0, 2]


def test_compaction_preserves_rows(spark, warehouse):
    table = warehouse.table("t", NUMBERS_SCHEMA)
    for start in (0, 2):
        table.add_missing(numbers(spark, start, start + 3), ["id"])
    table.compact()
    assert (len(table.folders), ids(warehouse.read("t"))) == (1, [0, 1, 2, 3, 4])


def test_repeated_appends_trigger_compaction_and_open_skips_version_listing(
    spark, warehouse, monkeypatch
):
    for version in range(1, 11):
        warehouse.table("t", NUMBERS_SCHEMA, day="dt").append(
            numbers(spark, 2 * version, 2 * version + 1)
        )
        with monkeypatch.context() as patch:
            patch.delattr(filesystem, "names_in")
            assert warehouse.table("t").version == version
    assert (len(warehouse.table("t").folders), ids(warehouse.read("t"))) == (
        2,
        list(range(2, 21, 2)),
    )


def test_copied_warehouse_is_self_contained_and_preserves_partitioning(
    spark, warehouse, tmp_path
):
    warehouse.table("t", NUMBERS_SCHEMA, day="dt").replace(numbers(spark, 0, 4))
    table = Warehouse(
        spark, str(shutil.copytree(warehouse.root, tmp_path / "copy"))
    ).table("t")
    assert all("/copy/" in file for file in table.read().inputFiles())
    table.compact()
    assert ids(table.read([MONDAY])) == [0, 2]


def test_append_rejects_missing_column(spark, warehouse):
    with pytest.raises(ValueError, match="no column dt"):
        warehouse.table("t", NUMBERS_SCHEMA).append(spark.range(1))


def test_conflicting_write_fails_and_preserves_first_commit(spark, warehouse):
    first_writer = warehouse.table("t", NUMBERS_SCHEMA)
    second_writer = warehouse.table("t", NUMBERS_SCHEMA)
    first_writer.append(numbers(spark, 0, 1))
    with pytest.raises(FileExistsError):
        second_writer.append(numbers(spark, 1, 2))
    assert ids(warehouse.read("t")) == [0]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text(alphabet="a ,\"'\\#\r\n\t\u00a0\u2028機😀", min_size=1, max_size=6),
        min_size=60,
        max_size=200,
    )
)
@example(
    [
        "\r",
        "\r\n",
        "\n",
        " ",
        '"',
        '""',
        '"a"',
        "\\",
        '\\"',
        "null",
        "\ufeffa",
        "x" * 100_000,
    ]
)
def test_csv_round_trip_preserves_strings(spark, texts):
    df = spark.createDataFrame(pa.table({"first": texts, "last": texts[::-1]}))
    csv_dir = new_scratch_path(spark, "csv")
    write_csv(df, csv_dir, byte_order_mark=True)
    assert_same_rows(read_csv(spark, csv_dir, df.schema), df)


def test_csv_reads_phones_as_strings_and_parses_null_markers(spark, tmp_path):
    (tmp_path / "places.csv").write_text(
        "\ufeffname,PHONE,seats\nNA,007,007\n", encoding="utf-8"
    )
    schema = schema_of("name", ("PHONE", LONG), ("seats", LONG))
    assert_same_rows(
        read_csv(spark, str(tmp_path), schema, ["NA"]),
        [{"name": None, "PHONE": "007", "seats": 7}],
    )
    assert read_csv_or_empty(spark, str(tmp_path / "absent"), schema).count() == 0


def test_csv_supports_crlf_line_endings(spark, tmp_path):
    (tmp_path / "list.csv").write_bytes(b"a,b\r\nx,y\r\n")
    assert_same_rows(
        read_csv(spark, str(tmp_path), schema_of("a", "b")), [{"a": "x", "b": "y"}]
    )


def test_csv_resolves_columns_by_header_per_file(spark, tmp_path):
    files = {
        "moved.csv": "link,seats,flight_no\n/1,7,AA1\n",
        "extra [100%].csv": '\ufeff"FLIGHT_NO",note,link,seats\nAA2,"a\nb",/2,8\n',
        "absent.csv": "\nlink\n/3\n",
        "empty.csv": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    df = read_csv(
        spark,
        str(tmp_path),
        schema_of("flight_no", "link", ("seats", LONG)),
        with_file_name=True,
    )
    assert set(df.collect()) == {
        ("AA1", "/1", 7, "moved.csv"),
        ("AA2", "/2", 8, "extra [100%].csv"),
        (None, "/3", None, "absent.csv"),
    }


def test_interrupted_publish_is_completed_on_next_run(spark, tmp_path, monkeypatch):
    table = DatePartitionedTable(
        spark, str(tmp_path), schema_of(*NUMBERS_SCHEMA, "corp"), by_carrier=False
    )
    original_move = filesystem.move

    def move_first_only(spark, new_paths):
        original_move(spark, dict([next(iter(new_paths.items()))]))

    table.replace(numbers(spark, 0, 4).withColumn("corp", lit("AAA")))
    with monkeypatch.context() as patch:
        patch.setattr(filesystem, "move", move_first_only)
        table.replace(table.read([MONDAY]).filter("id > 0"), [TUESDAY])
    complete_pending_publish(spark, table.root)
    assert ids(table.read()) == [2]


def test_json_round_trip_preserves_stored_flights(dataset):
    stored = dataset.rows("stored_flights")
    loaded = dataset.answer("flight_records_json")
    expected = [
        {**row, "query_date": row["query_date"].isoformat(timespec="microseconds")}
        for row in stored
    ]
    assert_same_rows(select_columns(loaded, *stored[0]), stored)
    assert_same_rows([json.loads(row["record"]) for row in loaded], expected)


def test_json_records_preserve_nulls_and_special_characters(awkward):
    expected = [
        {
            **row,
            "dt": str(row["dt"]),
            "fetched_at": row["fetched_at"].isoformat(timespec="microseconds"),
        }
        for row in awkward.rows("flight_info")
    ]
    assert_same_rows(
        [json.loads(row["record"]) for row in awkward.answer("records_as_json")],
        expected,
    )


def test_catalog_table_supports_self_overwrite(spark):
    catalog = Database(spark)
    catalog.replace("numbers", numbers(spark, 0, 4))
    catalog.replace("numbers", catalog.read("numbers").filter("id > 1"))
    assert ids(catalog.read("numbers")) == [2, 3]


def test_failed_write_preserves_existing_catalog_table(spark):
    catalog = Database(spark)
    catalog.replace("kept", numbers(spark, 0, 4))
    with pytest.raises(PySparkException, match="disk full"):
        catalog.replace(
            "kept",
            numbers(spark, 0, 100).filter(
                "if(id = 99, raise_error('disk full'), true)"
            ),
        )
    assert ids(catalog.read("kept")) == [0, 1, 2, 3]


@pytest.mark.parametrize("renames, expected", [(1, [0, 1]), (2, [2, 3])])
def test_interrupted_replace_leaves_old_or_new_catalog_table_intact(
    spark, monkeypatch, renames, expected
):
    catalog = Database(spark)
    name = f"stopped_{renames}"
    allowed_renames = iter([Database._rename] * renames)
    catalog.replace(name, numbers(spark, 0, 2))
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(Database, "_rename", lambda *args: next(allowed_renames)(*args))
        catalog.replace(name, numbers(spark, 2, 4))
    assert ids(catalog.read(name)) == expected
    catalog.replace(name, catalog.read(name).union(numbers(spark, 9, 10)))
    assert ids(spark.table(name)) == [*expected, 9]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_app_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_uses_configured_checkpoint_dir(tmp_path):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    get_app_scratch_dir(
        SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": str(tmp_path)}
        )
    )
    assert checkpoint_dirs == [str(tmp_path)]
