"""Staging tables for intermediate results shared by several steps of a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from histmart.runtime import get_shared_folder
from histmart.sources.folders import Folder, SubfolderAllocator

_ACTIVE_STAGING: ContextVar["Staging | None"] = ContextVar("staging", default=None)


class Staging:
    """Manages temporary Parquet tables in the cluster's shared folder.

    Unlike cached DataFrames, staging tables truncate lineage, survive executor loss and provide
    accurate size statistics for joins. Unless discarded, a table lasts until the application
    exits, so it can back a lazily evaluated result.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders = SubfolderAllocator(Folder(spark, get_shared_folder(spark)))
        self._names: dict[DataFrame, str] = {}

    @classmethod
    @contextmanager
    def for_job(cls, spark: SparkSession) -> Iterator[Self]:
        """Yield a staging area that is ``current`` within the block and cleaned up on exit."""
        staging = cls(spark)
        token = _ACTIVE_STAGING.set(staging)
        try:
            yield staging
        finally:
            _ACTIVE_STAGING.reset(token)
            staging.discard_all()

    @staticmethod
    def current(spark: SparkSession) -> "Staging":
        """Return the active job's staging area, or a new one if no job is active."""
        return _ACTIVE_STAGING.get() or Staging(spark)

    def write(self, df: DataFrame, compression: str | None = None) -> DataFrame:
        """Materialize ``df`` as a staging table and return a DataFrame that reads from it."""
        name = self._folders.new("histmart-stage-")
        path = self._folders.parent / name
        df.write.parquet(path, compression=compression)
        self._folders.remove_at_exit(name)
        staged_df = self._spark.read.schema(df.schema).parquet(path)
        self._names[staged_df] = name
        return staged_df

    def discard(self, staged_df: DataFrame) -> None:
        """Delete a staging table returned by ``write``."""
        self._folders.remove(self._names.pop(staged_df))

    def discard_all(self) -> None:
        """Delete all staging tables created by ``write``, including partial writes."""
        self._names.clear()
        self._folders.remove_all()
