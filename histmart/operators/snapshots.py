"""Prepare full snapshots: compute fingerprints, cast columns and validate business keys."""

from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from histmart.errors import RunOrderError, refusing
from histmart.functions.dates import timestamp_literal
from histmart.functions.fingerprint import fingerprint
from histmart.functions.predicates import all_not_null
from histmart.operators.joins import join_lookup, materialize_lookup, prefilter_by_keys
from histmart.operators.rows import cast_columns
from histmart.sources.files import require_columns
from histmart.spec import HistorySpec

CONFLICTING = "_conflicting"
REASON = "reject_reason"
PREVIOUS_RUN = "_previous_run"
NEXT_RUN = "_next_run"

MISSING_RUN_MESSAGE = "a snapshot row names no run"

_RUNS_PER_PAGE = 1000


def scan_snapshot(
    snapshot_df: DataFrame, spec: HistorySpec, carry: Sequence[str] = ()
) -> DataFrame:
    """Select the ``carry`` columns, the tracked columns cast to storage types, and a fingerprint.

    The fingerprint uses the raw values, so a change masked by a cast still opens a new version.
    """
    require_columns(snapshot_df.schema, spec.source)
    row_hash = fingerprint(spec.source, spec.separator, spec.null_text)
    hashed_df = snapshot_df.select(*carry, *spec.tracked, row_hash.alias(spec.row_hash))
    return cast_columns(hashed_df, spec.casts)


def deduplicate_snapshot(
    snapshot_df: DataFrame, spec: HistorySpec, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return one raw row per business key and ``group_by`` columns, dropping null keys.

    ``CONFLICTING`` flags keys whose rows differ in a tracked column; their attribute values must
    not be used. Comparing the minimum and maximum rows detects conflicts exactly, and partial
    aggregation reduces a skewed key to one row per task before the shuffle.
    """
    require_columns(snapshot_df.schema, spec.source)
    values = F.struct(*spec.attributes)
    has_conflict = F.col("_least") != F.col("_greatest")
    return (
        snapshot_df.filter(all_not_null(spec.key))
        .groupBy(*group_by, *spec.key)
        .agg(F.min(values).alias("_least"), F.max(values).alias("_greatest"))
        .select(*group_by, *spec.key, "_least.*", has_conflict.alias(CONFLICTING))
    )


def quarantined_rows(
    snapshot_df: DataFrame,
    conflicts_df: DataFrame,
    spec: HistorySpec,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return the rejected snapshot rows with their ``reject_reason``.

    The reason is ``null_key``, or ``conflict`` for keys in ``conflicts_df``, which must contain
    at most one row per key.
    """
    join_keys = [*group_by, *spec.key]
    conflict_keys_df = materialize_lookup(conflicts_df.select(join_keys)).withColumn(
        REASON, F.lit("conflict")
    )
    reason = F.when(all_not_null(spec.key), F.col(REASON)).otherwise("null_key")
    candidates_df = prefilter_by_keys(
        snapshot_df, conflict_keys_df, join_keys, also=~all_not_null(spec.key)
    )
    return (
        join_lookup(candidates_df, conflict_keys_df, join_keys, keys_like=snapshot_df)
        .select(*snapshot_df.columns, reason.alias(REASON))
        .filter(F.isnotnull(REASON))
    )


def distinct_runs(archive_df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return the archive's distinct run timestamps. Fails on evaluation if any is null."""
    run_ts = F.coalesce(spec.run_column, F.raise_error(MISSING_RUN_MESSAGE)).alias(
        spec.run_column
    )
    return archive_df.select(run_ts).distinct()


def run_table(
    spark: SparkSession, runs: Iterable[datetime], column_name: str
) -> DataFrame:
    """Create a single-column DataFrame of run timestamps."""
    arrow_table = pa.table({column_name: pa.array(list(runs), pa.timestamp("us"))})
    return spark.createDataFrame(arrow_table, f"`{column_name}` timestamp_ntz")


def iter_sorted_runs(runs_df: DataFrame) -> Iterator[datetime]:
    """Yield timestamps from a DataFrame of distinct runs in order, fetching a page at a time."""
    remaining_df = runs_df
    while True:
        with refusing(MISSING_RUN_MESSAGE, RunOrderError):
            page = [
                run_ts
                for (run_ts,) in remaining_df.orderBy(runs_df.columns).take(
                    _RUNS_PER_PAGE
                )
            ]
        yield from page
        if len(page) < _RUNS_PER_PAGE:
            return
        remaining_df = runs_df.filter(runs_df[0] > timestamp_literal(page[-1]))


def get_median_run(archive_df: DataFrame, spec: HistorySpec) -> datetime | None:
    """Return the archive's upper median run timestamp, or ``None`` if there are no runs."""
    runs_df = distinct_runs(archive_df, spec)
    median_row = runs_df.orderBy(spec.run_column).offset(runs_df.count() // 2).first()
    return median_row and median_row[0]


def get_run_snapshot(
    archive_df: DataFrame, spec: HistorySpec, run_ts: datetime
) -> DataFrame:
    """Return the archived snapshot rows for the run at ``run_ts``."""
    return archive_df.filter(
        F.col(spec.run_column) == timestamp_literal(spec.local_time(run_ts))
    )


def run_calendar(runs_df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Add ``PREVIOUS_RUN`` and ``NEXT_RUN`` columns to a DataFrame of distinct runs.

    The unpartitioned window holds only one narrow row per run, and spills to disk if needed.
    """
    run_column = spec.run_column
    window = Window.orderBy(spec.run_column)
    adjacent_runs = {
        PREVIOUS_RUN: F.lag(run_column).over(window),
        NEXT_RUN: F.lead(run_column).over(window),
    }
    return runs_df.toDF(run_column).withColumns(adjacent_runs)
