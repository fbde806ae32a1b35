"""Repair an inconsistent history table, or migrate one to fewer tracked columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from histmart.functions.dates import interval_literal
from histmart.functions.fingerprint import fingerprint
from histmart.functions.predicates import all_not_null
from histmart.operators.snapshots import REASON
from histmart.operators.timeline import (
    MERGED_ROWS,
    NEXT,
    merge_consecutive_rows,
    with_next,
)
from histmart.operators.versions import select_version_columns, deduplicate_by_start
from histmart.spec import HistorySpec

REPAIRED = "repaired"
MERGED_VERSIONS = "merged_versions"


def find_unrepairable_rows(history_df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return unrepairable rows, with ``reject_reason`` set to ``null_key`` or ``inverted``."""
    return history_df.withColumn(REASON, _reject_reason(spec)).filter(
        F.isnotnull(REASON)
    )


def repair_intervals(history_df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Resolve duplicate start times, overlapping intervals and multiple open versions per key.

    Rows reported by ``find_unrepairable_rows`` are dropped, and the rest are deduplicated by key
    and start time. A version that overlaps its successor is closed as the successor's run would
    have closed it, and flagged as ``repaired``. Gaps are preserved, since they record deletions.
    """
    deduplicated_df = deduplicate_by_start(
        history_df.filter(_reject_reason(spec).isNull()), spec
    )
    next_start = F.col(f"{NEXT}.{spec.valid_from}")
    repaired_end = F.greatest(
        next_start - interval_literal(spec.close_offset), F.col(spec.valid_from)
    )
    return (
        with_next(deduplicated_df, spec.key, spec.valid_from, spec.valid_from)
        .withColumn(REPAIRED, overlaps_next(spec, next_start))
        .withColumn(
            spec.valid_to,
            F.when(F.col(REPAIRED), repaired_end).otherwise(F.col(spec.valid_to)),
        )
        .drop(NEXT)
    )


def overlaps_next(spec: HistorySpec, next_start: Column) -> Column:
    """Build a predicate for versions that have a successor and are open or end after it starts."""
    return next_start.isNotNull() & (
        F.isnull(spec.valid_to) | (F.col(spec.valid_to) > next_start)
    )


def migrate_tracked_columns(history_df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Migrate a history table to a ``spec`` that tracks fewer columns.

    Adjacent versions that no longer differ are merged, with their count in ``merged_versions``.
    Versions separated by a deletion are not merged. Fingerprints are recomputed so that the next
    run under ``spec`` does not detect spurious changes.
    """
    if spec.casts:
        raise ValueError(
            f"the raw values of {sorted(spec.casts)} are not stored; backfill instead"
        )
    versions_df = deduplicate_by_start(
        select_version_columns(history_df, spec, *spec.attributes), spec
    )
    merged_df = merge_consecutive_rows(
        versions_df,
        spec.key,
        spec.valid_from,
        spec.attributes,
        spec.valid_to,
        spec.close_offset,
    )
    row_hash = fingerprint(spec.source, spec.separator, spec.null_text)
    return merged_df.withColumn(spec.row_hash, row_hash).select(
        *spec.history_schema.fieldNames(), F.col(MERGED_ROWS).alias(MERGED_VERSIONS)
    )


def _reject_reason(spec: HistorySpec) -> Column:
    is_inverted = F.col(spec.valid_to) < F.col(spec.valid_from)
    return F.when(~all_not_null(spec.key), "null_key").when(is_inverted, "inverted")
