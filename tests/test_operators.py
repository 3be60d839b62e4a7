"""Test the generic operators against single-task reference implementations."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, lag, min_by, row_number

from ontime.functions.ids import IdFormat
from ontime.operators import columns, ordering
from ontime.operators.dedup import keep_first
from ontime.operators.numbering import assign_ids
from tests.support.datasets import assert_same_rows


@pytest.fixture(params=[1, 4, 37])
def skewed(request, cluster_like):
    """Build a skewed DataFrame (50% one hot key, 25% null keys) with runs of equal values spanning whole partitions."""
    cluster_like.conf.set("spark.sql.shuffle.partitions", request.param)
    return cluster_like.range(0, 2000, numPartitions=5).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN NULL ELSE id % 101 END AS key",
        "pmod(id * 7919, 2003) AS time",
        "if(pmod(id * 7919, 2003) BETWEEN 500 AND 1500, 0, pmod(hash(id), 2)) AS value",
    )


@pytest.fixture
def timeline(spark):
    return Window.partitionBy("key").orderBy("time")


def test_with_row_number(skewed):
    order_by = [desc("key"), "time"]
    expected_df = skewed.withColumn("n", row_number().over(Window.orderBy(*order_by)))
    assert_same_rows(ordering.with_row_number(skewed, order_by, "n"), expected_df)


def test_with_lag(skewed, timeline):
    with_nulls_df = skewed.withColumn("value", expr("if(time % 3 = 0, NULL, time)"))
    expected_df = with_nulls_df.withColumn("before", lag("value").over(timeline))
    assert_same_rows(
        ordering.with_lag(with_nulls_df, ["key"], ["time"], "value", "before"),
        expected_df,
    )


def test_with_running_totals(skewed, timeline):
    expected_df = skewed.withColumn("total", F.sum("value").over(timeline))
    assert_same_rows(
        ordering.with_running_totals(
            skewed, ["key"], ["time"], {"total": col("value")}
        ),
        expected_df,
    )


def test_with_run_number(skewed, timeline):
    change_flags_df = skewed.withColumn(
        "run", lag("value").over(timeline) != col("value")
    )
    expected_df = change_flags_df.withColumn("run", count_if("run").over(timeline) + 1)
    assert_same_rows(
        ordering.with_run_number(skewed, ["key"], ["time"], "value", "run"), expected_df
    )


def test_keep_first_treats_null_as_one_key(skewed):
    expected_df = skewed.groupBy("key").agg(
        F.min("time").alias("time"), min_by("value", "time").alias("value")
    )
    assert_same_rows(keep_first(skewed.union(skewed), ["key"], ["time"]), expected_df)


@pytest.mark.parametrize(
    "stored, expected",
    [("'A007', 'A12', 'A'", ["A0013", "A0014"]), ("'A'", ["A0001", "A0002"])],
)
def test_assign_ids_continues_from_max_existing_id(spark, stored, expected):
    existing_df = spark.sql(f"SELECT explode(array({stored})) AS code")
    result_df = assign_ids(
        spark.range(2), ["id"], IdFormat("code", "A", width=4), existing_df
    )
    assert [row.code for row in result_df.orderBy("id").collect()] == expected


def test_column_operators_raise_descriptive_errors(spark):
    df = spark.sql("SELECT 1 AS a, 2 AS b")
    for transform in (columns.select_columns, columns.drop_columns):
        with pytest.raises(ValueError, match="no column c"):
            transform(df, ["a", "c"])
    with pytest.raises(ValueError, match="2 columns cannot take the 1 names"):
        columns.rename_columns(df, ["x"])
    with pytest.raises(ValueError, match="1 columns cannot take the 2 names"):
        columns.unpivot(df, [], "side", ["x", "y"], {0: ["a", "b"], 1: ["b"]})


def test_union_by_name_fills_missing_columns_with_null(spark):
    union_df = columns.union_by_name(
        spark.sql("SELECT 1 AS a, 2 AS b"), spark.sql("SELECT 3 AS b")
    )
    assert_same_rows(union_df, [{"a": 1, "b": 2}, {"a": None, "b": 3}])
