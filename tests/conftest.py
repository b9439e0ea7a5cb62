"""Shared pytest fixtures for the Spark session and test data directories."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from candlemill.plans.warehouse import Warehouse
from candlemill.session import build_session
from candlemill.settings import Limit
from candlemill.sources import partitioned, scratch, tables
from tests import odd_market
from tests.support import data_dir, write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        # The suite runs thousands of jobs too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Results must not depend on the time zone, so test in one with daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session(local_cores=4, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[Limit | str, object], None]]:
    """Yield a function that overrides a limit or Spark setting for the current test."""
    original_conf = {}

    def set_conf(setting: Limit | str, value: object) -> None:
        key = setting.key if isinstance(setting, Limit) else setting
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each DataFrame written to a partitioned or scratch table."""
    plans = []

    def parquet_writer_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return tables.parquet_writer(df)

    for module in (partitioned, scratch):
        monkeypatch.setattr(module, "parquet_writer", parquet_writer_spy)
    return plans


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the sample data directory, which covers about 60 tickers."""
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    """Create a small market data directory with invalid records and edge cases."""
    return write_data_dir(tmp_path_factory.mktemp("odd"), odd_market.tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Create a data directory in which every input table is empty."""
    return write_data_dir(tmp_path_factory.mktemp("empty"), {})
