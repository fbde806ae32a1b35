"""Shared Spark session and table store fixtures."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from histmart import TableStore, build_session
from histmart.operators.joins import MIN_SPLIT_SIZE_SETTING

# The tests run many short jobs, which end before the JVM's optimizing compiler would pay off.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"

# Forces the large-data code paths on small tables: no broadcast joins, and hot keys are split.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    MIN_SPLIT_SIZE_SETTING: "20",
}


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local session in a time zone with daylight saving, which must not affect results."""
    session = build_session(
        "histmart-tests",
        {
            "spark.master": "local[8]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.buffer.pageSize": "1m",
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Run a test with ``LARGE_DATA_CONF`` applied."""
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def new_store(spark, tmp_path) -> Callable[[str], TableStore]:
    """Return a factory that creates table stores in the test's temporary directory."""
    return lambda name: TableStore(spark, str(tmp_path / name))


@pytest.fixture
def store(new_store) -> TableStore:
    """Return an empty table store."""
    return new_store("store")
