"""Helpers that count a job's file scans by inspecting its query plans."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


class ScanCounter(Counter):
    """Scan counts keyed by file path."""

    def add(self, df: DataFrame) -> None:
        """Count the file scans in the optimized plan of ``df``."""
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName() == "LogicalRelation":
                self.update(
                    [urlparse(uri).path for uri in leaf.relation().inputFiles()]
                )

    def most(self, directory: str) -> int:
        """Return the highest scan count of any file under ``directory``."""
        return max(
            (n for path, n in self.items() if path.startswith(f"{directory}/")),
            default=0,
        )


@contextmanager
def recorded_scans(spark: SparkSession) -> Iterator[ScanCounter]:
    """Record the file scans of every Parquet write and ``collect()`` call within the context."""
    scans = ScanCounter()
    df_class = type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_collect = df_class.collect

    def record_and_write(writer, *args, **kwargs):
        scans.add(writer._df)
        original_write(writer, *args, **kwargs)

    def record_and_collect(df):
        scans.add(df)
        return original_collect(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        patch.setattr(df_class, "collect", record_and_collect)
        yield scans
