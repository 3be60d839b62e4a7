import os
from concurrent.futures import ThreadPoolExecutor
from threading import Event, Thread

import pytest

from ontime.session import build_session
from ontime.sources.warehouse import Warehouse
from tests.support.awkward import make_edge_case_tables
from tests.support.datasets import Dataset, write_tables
from tests.support.plans import patch_actions_with_plan_checks


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # A time zone with DST exposes results that incorrectly depend on the session time zone.
        "spark.sql.session.timeZone": "Australia/Sydney",
    }
    with pytest.MonkeyPatch.context() as patch:
        patch_actions_with_plan_checks(patch)
        yield build_session(f"local[{os.environ.get('TEST_CORES', '*')}]", spark_conf)


@pytest.fixture(scope="session")
def pool():
    with ThreadPoolExecutor(4) as executor:
        yield executor
        executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def sample(spark, pool):
    return Dataset(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.01", pool)


@pytest.fixture(scope="session")
def large_sample(spark, pool):
    return Dataset(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.1", pool)


@pytest.fixture(scope="session")
def awkward(spark, pool, tmp_path_factory):
    return Dataset(
        spark,
        write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables()),
        pool,
        watch_plans=True,
    )


@pytest.fixture(scope="session")
def empty(spark, pool, tmp_path_factory):
    return Dataset(spark, write_tables(tmp_path_factory.mktemp("empty"), {}), pool)


@pytest.fixture(params=["sample", "awkward"])
def dataset(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def cluster_like(spark):
    """Return a session with partition coalescing and automatic broadcast joins disabled to mimic large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def losing_shuffles(spark):
    """Simulate repeated loss of all shuffle output to force Spark to recompute stages."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    stop_event = Event()

    def drop_shuffle_outputs():
        # Spark aborts a stage on its fourth failure.
        for _ in range(3):
            if stop_event.wait(1):
                return
            tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))

    fault_injector = Thread(target=drop_shuffle_outputs)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()


@pytest.fixture
def selected_queries(request):
    """Return the ``name`` parameter of each selected case of the current test so the queries can start concurrently."""
    cases = (
        item
        for item in request.session.items
        if getattr(item, "function", None) is request.function
    )
    return [case.callspec.params["name"] for case in cases]
