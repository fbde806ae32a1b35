"""Staging tables for jobs that shuffle the corpus in several phases."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from histmart.sources.staging import Staging

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class PhasedStaging(Staging):
    """Staging that lets Spark delete a phase's shuffle files as soon as its table is written.

    Otherwise the files remain until the next garbage collection, and a job needs disk space for
    all phases at once. Deleting them is safe because failed tasks restart from the staged table.
    """

    def write(self, df: DataFrame, compression: str | None = "zstd") -> DataFrame:
        with _shuffle_cleanup_enabled(df.sparkSession):
            return super().write(df, compression)


def write_result(df: DataFrame) -> DataFrame:
    """Materialize an operator's result in a table retained for the duration of the caller's job."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return Staging.current(df.sparkSession).write(df)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
