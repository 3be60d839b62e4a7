"""Helpers for inspecting every physical plan a query executes, including those of checkpoints and writes."""

import re
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame

_RECORDING_PROPERTY = "tests.recording"
_ACTIONS = {
    DataFrame: ["checkpoint", "collect", "count", "isEmpty"],
    DataFrameWriter: ["csv", "parquet", "save", "saveAsTable", "text"],
}
_UNSCALABLE_OPERATORS = re.compile(
    "EvalPython|InPandas|InArrow|CartesianProduct|BroadcastNestedLoopJoin"
    r"|Window(?= .*\n(?:.*(?:Sort|QueryStage|AQEShuffleRead).*\n)*.*Exchange SinglePartition)"
)
_recorded = defaultdict(list)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_operator_input_columns(df, operator: str) -> list[set[str]]:
    """Return the input column names for each occurrence of a plan operator, such as ``Exchange``."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(rf"\d\) {operator}\b.*\nInput (.*)", plan)
    ]


def patch_actions_with_plan_checks(monkeypatch: pytest.MonkeyPatch) -> None:
    """Patch actions to check their plans while recording is active. Spark propagates the label to a query's threads."""

    def with_plan_check(action):
        def wrapper(self, *args, **kwargs):
            df = self._df if isinstance(self, DataFrameWriter) else self
            if label := df.sparkSession.sparkContext.getLocalProperty(
                _RECORDING_PROPERTY
            ):
                _recorded[label].extend(
                    _UNSCALABLE_OPERATORS.findall(get_executed_plan(df))
                )
            return action(self, *args, **kwargs)

        return wrapper

    for cls, action_names in _ACTIONS.items():
        for name in action_names:
            monkeypatch.setattr(cls, name, with_plan_check(getattr(cls, name)))


@contextmanager
def unscalable_steps(spark: SparkSession, label: str | None) -> Iterator[list[str]]:
    """Record the Python UDFs, cross joins and unpartitioned windows executed in the block, if ``label`` is set."""
    spark.sparkContext.setLocalProperty(_RECORDING_PROPERTY, label)
    try:
        yield _recorded[label]
    finally:
        spark.sparkContext.setLocalProperty(_RECORDING_PROPERTY, None)
