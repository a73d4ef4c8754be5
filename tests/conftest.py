import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cellwave.sinks.destination import Destination
from tests.support.awkward import generate_edge_case_tables
from tests.support.session import assert_scalable, override_conf
from tests.support.tables import write_tables

# The tests run many short jobs that do not benefit from the JVM's optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
OUTCOME = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "2g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(folder / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(folder / "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-data code paths: no broadcast joins, many partitions, salted hot keys."""
    monkeypatch.setattr("cellwave.operators.joins.MIN_ROWS_PER_SALT", 20)
    with (
        override_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        override_conf(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        yield


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the plan of each DataFrame the test writes and check it with ``assert_scalable``."""
    df_class, plans = type(spark.range(0)), []
    original_write = df_class.write.fget

    def write_with_plan_check(df):
        plans.append(assert_scalable(df))
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(write_with_plan_check))
    return plans


@pytest.fixture
def destination(spark, tmp_path):
    return Destination(spark, str(tmp_path / "output"))


@pytest.fixture
def check_query(request, name):
    """Run a check on the query ``name`` in a test that is parametrized by query name.

    Small jobs spend most of their time waiting, so the first test case runs the check for all
    selected queries concurrently. Each case then reports its own result.
    """

    def run_check(check):
        if OUTCOME not in request.node.stash:
            with ThreadPoolExecutor(6) as pool:
                for item in request.session.items:
                    if item.function is request.function:
                        item.stash[OUTCOME] = pool.submit(
                            check, item.callspec.params["name"]
                        )
        request.node.stash[OUTCOME].result()

    return run_check
