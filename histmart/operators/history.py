"""Merge a full snapshot into an SCD Type 2 history table.

A run has three steps. ``detect_changes`` reduces the snapshot and the history to one row per key
each, compares them, and keeps the few keys that need action. ``close_outdated`` closes those keys'
outdated versions, and ``build_new_versions`` creates their new ones. ``apply_snapshot`` combines
all three in one plan; the history job materializes each step's result to avoid recomputation.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from histmart.functions.dates import timestamp_literal
from histmart.functions.predicates import all_not_null
from histmart.operators.joins import join_lookup, apply_with_prefilter, without_keys
from histmart.operators.rows import union_all
from histmart.operators.snapshots import (
    CONFLICTING,
    deduplicate_snapshot,
    scan_snapshot,
)
from histmart.operators.versions import (
    LATEST_START,
    closed_versions,
    latest_starts,
    open_versions,
    purge_expired,
    stamp_validity,
)
from histmart.spec import HistorySpec

CHANGE = "_change"
NEW = "new"
CHANGED = "changed"
DELETED = "deleted"
CONFLICT = "conflict"
SEVERAL_OPEN = "several_open"

VERSION_OUTCOME = "_fate"
CONFIRMED = "confirmed"

INVERTED_INTERVAL = "the run would end a version before its start"


def initial_versions(
    deduplicated: DataFrame, spec: HistorySpec, run_ts: datetime
) -> DataFrame:
    """Build the initial history: an open version per non-conflicting ``deduplicate_snapshot`` row."""
    return stamp_validity(
        scan_snapshot(deduplicated.filter(~F.col(CONFLICTING)), spec), spec, run_ts
    )


def detect_new_or_changed(
    hashed_snapshot: DataFrame, history: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return ``scan_snapshot`` rows whose row hash matches no open version. Keys are not validated."""
    return without_keys(hashed_snapshot, open_versions(history, spec), [spec.row_hash])


def detect_deleted(
    history: DataFrame, snapshot: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return the key, start time and row hash of open versions whose key is not in the snapshot."""
    candidates = open_versions(history, spec).select(spec.version_identity)
    return without_keys(candidates, snapshot, spec.key)


def versions_to_insert(
    history: DataFrame, snapshot: DataFrame, spec: HistorySpec, run_ts: datetime
) -> DataFrame:
    """Build an open version for every new or changed snapshot row (the insert step only)."""
    new_or_changed = detect_new_or_changed(scan_snapshot(snapshot, spec), history, spec)
    return stamp_validity(new_or_changed, spec, run_ts)


def find_candidate_changed_keys(
    history: DataFrame, snapshot: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return a superset of the ``detect_changes`` keys, assuming at most one open version per key.

    Excluded keys have a single snapshot row whose row hash matches their open version. They make up
    most of a snapshot, and only keys and binary hashes are shuffled to filter them out.
    """
    hex_hash = F.col(spec.row_hash)
    # Decode only canonical hex: any other encoding of the same bytes counts as a different hash.
    canonical_digest = F.when(
        (F.octet_length(hex_hash) % 2 == 0) & (hex_hash == F.lower(hex_hash)),
        F.unhex(hex_hash),
    )

    def select_digests(df: DataFrame, digest: Column, sign: int) -> DataFrame:
        valid_rows = df.filter(all_not_null(spec.key))
        return valid_rows.select(
            *spec.key, digest.alias("_digest"), F.lit(sign).alias("_sign")
        )

    return (
        select_digests(scan_snapshot(snapshot, spec), F.unhex(hex_hash), 1)
        .union(select_digests(open_versions(history, spec), canonical_digest, -1))
        .groupBy(*spec.key, "_digest")
        .agg(F.count("*").alias("_rows"), F.sum("_sign").alias("_balance"))
        .filter("_rows != 2 OR _balance != 0")
        .select(*spec.key)
        .distinct()
    )


def detect_changes(
    history: DataFrame, snapshot: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return one row per key that needs action, with its snapshot row and its ``latest_start``.

    ``CHANGE`` is one of:

    * ``new``: the key has no open version.
    * ``changed``: no open version matches both the key's latest start time and the row hash.
    * ``several_open``: one of the key's open versions may match both, but not all of them do.
    * ``deleted``: the key has open versions and is missing from the snapshot.
    * ``conflict``: the key's snapshot rows differ, so no version is opened or closed for it.
    """
    # Closed versions make up most of the history, so read only their keys and start times.
    open_version = F.struct(spec.valid_from, spec.row_hash).alias("_open")
    version_starts = [
        open_versions(history, spec).select(*spec.version_key, open_version),
        closed_versions(history, spec).select(spec.version_key),
    ]
    open_bounds = F.min("_open").alias("_first"), F.max("_open").alias("_last")
    existing = latest_starts(
        union_all(version_starts, fill_missing=True), spec, *open_bounds
    )
    incoming = scan_snapshot(
        deduplicate_snapshot(snapshot, spec), spec, carry=[CONFLICTING]
    )

    first_open = F.col("_first")
    last_open = F.col("_last")
    expected = _version_to_keep(spec)
    change_type = (
        F.when(F.col(CONFLICTING), CONFLICT)
        .when(F.isnull(spec.row_hash), F.when(last_open.isNotNull(), DELETED))
        .when(last_open.isNull(), NEW)
        .when(~expected.between(first_open, last_open), CHANGED)
        .when(first_open != last_open, SEVERAL_OPEN)
    )
    return (
        incoming.join(existing, list(spec.key), "full_outer")
        .select(change_type.alias(CHANGE), LATEST_START, *spec.tracked, spec.row_hash)
        .filter(F.isnotnull(CHANGE))
    )


def filter_changes_by_type(changes: DataFrame, *change_types: str) -> DataFrame:
    """Return the ``detect_changes`` rows whose ``CHANGE`` is one of ``change_types``."""
    return changes.filter(F.col(CHANGE).isin(*change_types))


def close_outdated(
    history: DataFrame,
    changes: DataFrame,
    spec: HistorySpec,
    run_ts: datetime,
    assume_valid: bool = False,
) -> DataFrame:
    """Close outdated versions and return all retained versions with their ``VERSION_OUTCOME``.

    The outcome is ``deleted`` if a version closes because its key was deleted, ``confirmed`` if one
    of a key's multiple open versions stays open, and null otherwise. An open version with a null
    key counts as deleted. Evaluating the result fails if a version would end before it starts.
    ``assume_valid`` assumes one open version per key and skips hot key detection.
    """
    to_keep = filter_changes_by_type(changes, CHANGED, SEVERAL_OPEN, DELETED).select(
        *spec.key, _version_to_keep(spec).alias("_keep")
    )
    has_null_key = ~all_not_null(spec.key)
    is_outdated = has_null_key | (
        F.struct(spec.valid_from, spec.row_hash) != F.col("_keep")
    )
    is_deleted = is_outdated & F.col("_keep")[spec.row_hash].isNull()
    updates = {
        spec.valid_to: F.when(
            is_outdated, validated_end(spec, timestamp_literal(spec.close_time(run_ts)))
        ),
        VERSION_OUTCOME: F.when(is_deleted, DELETED).when(~is_outdated, CONFIRMED),
    }
    updated = apply_with_prefilter(
        lambda df: join_lookup(df, to_keep, spec.key, balanced=assume_valid),
        open_versions(history, spec),
        (to_keep, spec.key),
    ).withColumns(updates)
    combined = union_all(
        [closed_versions(history, spec), updated.drop("_keep")], fill_missing=True
    )
    return purge_expired(combined, spec, run_ts)


def build_new_versions(
    changes: DataFrame, with_outcomes: DataFrame, spec: HistorySpec, run_ts: datetime
) -> DataFrame:
    """Build an open version for each new or changed snapshot row with no confirmed version."""
    confirmed_keys = (
        with_outcomes.filter(F.col(VERSION_OUTCOME) == CONFIRMED)
        .select(*spec.key)
        .distinct()
    )
    unmatched = filter_changes_by_type(changes, SEVERAL_OPEN).join(
        confirmed_keys, list(spec.key), "left_anti"
    )
    to_insert = filter_changes_by_type(changes, NEW, CHANGED).unionByName(unmatched)
    return stamp_validity(to_insert, spec, run_ts)


def deleted_versions(with_outcomes: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return the same rows as ``detect_deleted``, using ``VERSION_OUTCOME`` to avoid another join."""
    return with_outcomes.filter(F.col(VERSION_OUTCOME) == DELETED).select(
        spec.version_identity
    )


def apply_snapshot(
    history: DataFrame, snapshot: DataFrame, spec: HistorySpec, run_ts: datetime
) -> DataFrame:
    """Return the full history after one run: insert, close and purge. The merge is idempotent."""
    changes = detect_changes(history, snapshot, spec)
    with_outcomes = close_outdated(history, changes, spec, run_ts)
    return with_outcomes.drop(VERSION_OUTCOME).unionByName(
        build_new_versions(changes, with_outcomes, spec, run_ts)
    )


def validated_end(spec: HistorySpec, end: Column) -> Column:
    """Return ``end`` as an expression that raises an error if it precedes the version's start."""
    is_inverted = end < F.col(spec.valid_from)
    return F.when(is_inverted, F.raise_error(INVERTED_INTERVAL)).otherwise(end)


def _version_to_keep(spec: HistorySpec) -> Column:
    """Return the start time and row hash of the only version of a key that may stay open."""
    return F.struct(F.col(LATEST_START).alias(spec.valid_from), spec.row_hash)
