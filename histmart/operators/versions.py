"""Operators for SCD Type 2 tables: history tables and versioned fact tables.

A version is open while its end timestamp is null. It is identified by its key and start time,
never by its fingerprint alone, which repeats when values revert. Once set, an end never changes.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from histmart.functions.dates import is_on_date, timestamp_literal
from histmart.functions.predicates import all_not_null
from histmart.operators.joins import (
    fits_broadcast,
    join_lookup,
    materialize_lookup,
    apply_with_prefilter,
    split_by_keys,
)
from histmart.operators.rows import greatest_per_key
from histmart.operators.snapshots import REASON
from histmart.spec import HistorySpec

LATEST_START = "latest_start"

_LISTED = "_listed"


def open_versions(versions_df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return versions with a null end timestamp."""
    return versions_df.filter(F.isnull(spec.valid_to))


def closed_versions(versions_df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return versions with a non-null end timestamp."""
    return versions_df.filter(F.isnotnull(spec.valid_to))


def opened_on(versions_df: DataFrame, spec: HistorySpec, day: date) -> DataFrame:
    """Return versions that started on ``day`` and are still open."""
    return open_versions(versions_df, spec).filter(is_on_date(spec.valid_from, day))


def latest_versions(versions_df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return the latest version per key by start time, breaking ties by greatest fingerprint."""
    return greatest_per_key(versions_df, spec.key, [spec.valid_from, spec.row_hash])


def current_versions(
    versions_df: DataFrame, spec: HistorySpec, assume_valid: bool = False
) -> DataFrame:
    """Return the latest open version per key. ``assume_valid`` skips deduplication."""
    candidates_df, unique_df = _split_duplicate_candidates(
        open_versions(versions_df, spec), spec.key, assume_valid
    )
    return latest_versions(candidates_df, spec).union(unique_df)


def find_rejected_open_versions(
    versions_df: DataFrame, spec: HistorySpec, assume_valid: bool = False
) -> DataFrame:
    """Return open versions that are not current, with the reason ``null_key`` or ``outranked``."""
    candidates_df, _ = _split_duplicate_candidates(
        open_versions(versions_df, spec), spec.key, assume_valid
    )
    sort_key = F.struct(spec.valid_from, spec.row_hash)
    conflicts_df = (
        candidates_df.groupBy(*spec.key)
        .agg(F.min(sort_key).alias("_least"), F.max(sort_key).alias("_chosen"))
        .filter(F.col("_least") != F.col("_chosen"))
        .drop("_least")
    )
    reason = F.when(~all_not_null(spec.key), "null_key").when(
        sort_key != F.col("_chosen"), "outranked"
    )
    joined_df = join_lookup(candidates_df, materialize_lookup(conflicts_df), spec.key)
    return joined_df.select(*versions_df.columns, reason.alias(REASON)).filter(
        F.isnotnull(REASON)
    )


def deduplicate_by_start(versions_df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Deduplicate versions by key and start time, keeping the greatest fingerprint."""
    candidates_df, unique_df = _split_duplicate_candidates(
        versions_df, spec.version_key
    )
    return greatest_per_key(candidates_df, spec.version_key, [spec.row_hash]).union(
        unique_df
    )


def select_version_columns(
    versions_df: DataFrame, spec: HistorySpec, *attributes: str
) -> DataFrame:
    """Select the key, validity interval, fingerprint and the given attributes.

    Spark cannot prune columns through version deduplication, so callers that need only a few
    attributes should apply this projection first.
    """
    return versions_df.select(*spec.version_identity, spec.valid_to, *attributes)


def stamp_validity(df: DataFrame, spec: HistorySpec, run_ts: datetime) -> DataFrame:
    """Convert fingerprinted rows to open versions starting at ``run_ts``, in the history schema."""
    validity = {
        spec.valid_from: timestamp_literal(spec.local_time(run_ts)),
        spec.valid_to: timestamp_literal(None),
    }
    return df.withColumns(validity).select(spec.history_schema.fieldNames())


def latest_starts(
    versions_df: DataFrame, spec: HistorySpec, *aggregates: Column
) -> DataFrame:
    """Compute ``latest_start`` and any extra aggregates per key, over open and closed versions."""
    latest_start = F.max(spec.valid_from).alias(LATEST_START)
    return (
        versions_df.filter(all_not_null(spec.key))
        .groupBy(*spec.key)
        .agg(latest_start, *aggregates)
    )


def find_superseded(versions_df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return versions that start before their key's latest start. Ties are not superseded."""
    joined_df = join_lookup(
        versions_df,
        _find_superseding_starts(versions_df, spec, F.col(spec.valid_from)),
        spec.key,
    )
    return joined_df.filter(F.col(spec.valid_from) < F.col(LATEST_START)).select(
        versions_df.columns
    )


def close_superseded(
    versions_df: DataFrame,
    spec: HistorySpec,
    run_ts: datetime,
    to_close_df: DataFrame | None = None,
    successors_df: DataFrame | None = None,
    assume_valid: bool = False,
) -> DataFrame:
    """Close open versions whose key has a later version, and return the full table.

    ``to_close_df`` applies ``close_listed`` in the same pass. If ``successors_df`` is given, only
    its versions can supersede others, which avoids aggregating the full table. ``assume_valid``
    skips skew detection, since a valid table has no skewed keys among its open versions.
    """
    if successors_df is None:
        open_start = F.when(F.isnull(spec.valid_to), F.col(spec.valid_from))
        starts_df = _find_superseding_starts(versions_df, spec, open_start)
    else:
        starts_df = latest_starts(successors_df, spec)
    key_sets = [(starts_df, spec.key)]
    match_columns = [spec.row_hash, spec.valid_from]
    should_close = F.col(spec.valid_from) < F.col(LATEST_START)
    if to_close_df is not None:
        key_sets.append((to_close_df, match_columns))
        should_close |= F.isnotnull(_LISTED)

    def mark_candidates(candidates_df: DataFrame) -> DataFrame:
        marked_df = join_lookup(
            candidates_df, starts_df, spec.key, balanced=assume_valid
        )
        if to_close_df is None:
            return marked_df
        return _mark_listed(
            marked_df, to_close_df, match_columns, candidates_df, balanced=assume_valid
        )

    marked_df = apply_with_prefilter(
        mark_candidates, open_versions(versions_df, spec), *key_sets
    )
    return _apply_end_timestamps(versions_df, marked_df, spec, run_ts, should_close)


def close_listed(
    versions_df: DataFrame, to_close_df: DataFrame, spec: HistorySpec, run_ts: datetime
) -> DataFrame:
    """Close open versions matching ``to_close_df`` on fingerprint and start; return all rows."""
    marked_df = _mark_listed(
        open_versions(versions_df, spec), to_close_df, [spec.row_hash, spec.valid_from]
    )
    return _apply_end_timestamps(
        versions_df, marked_df, spec, run_ts, F.isnotnull(_LISTED)
    )


def close_absent(
    versions_df: DataFrame, snapshot_df: DataFrame, spec: HistorySpec, run_ts: datetime
) -> DataFrame:
    """Close open versions whose key is missing from the snapshot, and return the full table."""
    marked_df = _mark_listed(open_versions(versions_df, spec), snapshot_df, spec.key)
    return _apply_end_timestamps(
        versions_df, marked_df, spec, run_ts, F.isnull(_LISTED)
    )


def is_retained(spec: HistorySpec, as_of: datetime | None) -> Column:
    """Build a predicate for versions that are open or end after the retention cutoff."""
    cutoff = spec.cutoff(as_of)
    if cutoff is None:
        return F.lit(True)
    return F.isnull(spec.valid_to) | (F.col(spec.valid_to) > timestamp_literal(cutoff))


def purge_expired(
    versions_df: DataFrame, spec: HistorySpec, as_of: datetime | None
) -> DataFrame:
    """Drop versions that end at or before the retention cutoff. Open versions are always kept."""
    return versions_df.filter(is_retained(spec, as_of))


def roll_back(versions_df: DataFrame, spec: HistorySpec, run_ts: datetime) -> DataFrame:
    """Roll back the run at ``run_ts`` and all later runs. Purged versions are not restored."""
    end = F.col(spec.valid_to)
    restored_end = F.when(end < timestamp_literal(spec.close_time(run_ts)), end)
    retained_df = versions_df.filter(
        F.col(spec.valid_from) < timestamp_literal(spec.local_time(run_ts))
    )
    return retained_df.withColumn(spec.valid_to, restored_end)


def _split_duplicate_candidates(
    versions_df: DataFrame, on: Sequence[str], assume_valid: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split versions into those whose ``on`` key may be duplicated or null, and the unique rest.

    Duplicate and null keys occur only in inconsistent tables, so only the key columns are
    shuffled to find them. ``assume_valid`` skips the check and treats all versions as unique.
    """
    if assume_valid:
        return versions_df.filter(F.lit(False)), versions_df
    if fits_broadcast(versions_df):
        return versions_df, versions_df.filter(F.lit(False))
    non_null_df = versions_df.filter(all_not_null(on))
    duplicate_keys_df = (
        non_null_df.groupBy(*on).agg(F.count("*").alias("_rows")).filter("_rows > 1")
    )
    candidates_df, unique_df = split_by_keys(
        non_null_df, (materialize_lookup(duplicate_keys_df), on)
    )
    return candidates_df.union(versions_df.filter(~all_not_null(on))), unique_df


def _find_superseding_starts(
    versions_df: DataFrame, spec: HistorySpec, candidate_start: Column
) -> DataFrame:
    """Return ``latest_start`` for the (usually few) keys where it exceeds a candidate's start."""
    starts_df = latest_starts(
        versions_df, spec, F.min(candidate_start).alias("_earliest")
    )
    superseding_df = starts_df.filter(F.col("_earliest") < F.col(LATEST_START)).drop(
        "_earliest"
    )
    return materialize_lookup(superseding_df)


def _mark_listed(
    df: DataFrame,
    keys_df: DataFrame,
    on: Sequence[str],
    keys_like: DataFrame | None = None,
    balanced: bool = False,
) -> DataFrame:
    markers_df = keys_df.select(*on).distinct().withColumn(_LISTED, F.lit(True))
    return join_lookup(df, markers_df, on, keys_like=keys_like, balanced=balanced)


def _apply_end_timestamps(
    versions_df: DataFrame,
    marked_df: DataFrame,
    spec: HistorySpec,
    run_ts: datetime,
    should_close: Column,
) -> DataFrame:
    """Close the open versions in ``marked_df`` that satisfy ``should_close``.

    Versions that were already closed bypass the joins and are unioned back unchanged.
    """
    updated_df = marked_df.withColumn(
        spec.valid_to, F.when(should_close, timestamp_literal(spec.close_time(run_ts)))
    )
    return closed_versions(versions_df, spec).union(
        updated_df.select(versions_df.columns)
    )
