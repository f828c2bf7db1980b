import os
from functools import partial
from pathlib import Path

import duckdb
import pytest

from shelfspark import build_session
from shelfspark.sources.schemas import SCHEMAS
from tests.support.awkward_rows import EDGE_CASE_ROWS
from tests.support.small_shop import SMALL_SHOP
from tests.support.tables import LazyTables, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01+awkward",
        help="input of the whole-table comparisons: folders in TEST_DATA_DIR, 'awkward' or 'empty', joined by '+'",
    )
    parser.addoption(
        "--conf", action="append", default=[], help="a Spark setting, as name=value"
    )


@pytest.fixture(scope="session", autouse=True)
def spark(pytestconfig, tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        # The tests run many small plans once each, so the JVM's optimising JIT compiler never pays off.
        "spark.driver.defaultJavaOptions": "-XX:TieredStopAtLevel=1",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Results must not depend on the time zone, so use one with a UTC offset and daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
        **dict(setting.split("=", 1) for setting in pytestconfig.getoption("conf")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(spark, pytestconfig, test_data, tmp_path_factory) -> str:
    """Return the directory of input tables used to compare full queries with their reference implementations."""
    builtin_datasets = {"awkward": EDGE_CASE_ROWS, "empty": dict.fromkeys(SCHEMAS, [])}
    datasets = [
        builtin_datasets.get(name) or LazyTables(test_data / name)
        for name in pytestconfig.getoption("tables").split("+")
    ]
    rows_by_table = {
        name: [row for dataset in datasets for row in dataset[name]] for name in SCHEMAS
    }
    return write_tables(tmp_path_factory.mktemp("tables"), **rows_by_table)


@pytest.fixture(scope="session")
def tables(data_dir) -> LazyTables:
    return LazyTables(data_dir)


@pytest.fixture(scope="session")
def sql(data_dir):
    """Yield a function that runs a DuckDB statement on the tables in `data_dir` and returns the rows as dicts."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)

        def run_query(statement: str) -> list[dict]:
            result = connection.sql(statement)
            return [dict(zip(result.columns, row)) for row in result.fetchall()]

        yield run_query


@pytest.fixture(scope="session")
def small_shop(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("small_shop"), **SMALL_SHOP)


@pytest.fixture
def spark_setting(spark, request):
    """Return a function that overrides a Spark setting for the duration of the test."""

    def set_conf(name: str, value: str) -> None:
        request.addfinalizer(partial(spark.conf.set, name, spark.conf.get(name)))
        spark.conf.set(name, value)

    return set_conf


@pytest.fixture
def no_broadcast(spark_setting):
    """Disable automatic broadcast joins to simulate cluster-scale tables."""
    spark_setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def as_if_large(no_broadcast, spark_setting):
    """Disable adaptive query execution and plan as if tables were too large to broadcast or repartition."""
    spark_setting("spark.sql.files.openCostInBytes", "1")
    spark_setting("spark.sql.adaptive.enabled", "false")


@pytest.fixture
def tiny_filters(monkeypatch):
    """Shrink Bloom filters so they saturate at a few dozen keys instead of hundreds of millions."""
    monkeypatch.setattr("shelfspark.operators.joins._FILTER_CELLS", 1)


@pytest.fixture
def checkpoint_dir(spark_setting, tmp_path_factory) -> Path:
    """Configure and return a fresh checkpoint directory for this test."""
    directory = tmp_path_factory.mktemp("own_checkpoints")
    spark_setting("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    spark_setting("spark.checkpoint.dir", str(directory))
    return directory
