"""SCD2 history jobs: initial load, daily run, backlog processing and retroactive changes.

Each job publishes its tables atomically, so a failed job leaves the previous history readable.
"""

from collections.abc import Iterator
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from histmart.errors import InvertedIntervalError, RunOrderError, SchemaError, refusing
from histmart.functions.dates import timestamp_literal
from histmart.functions.predicates import all_not_null
from histmart.operators import history as scd2
from histmart.operators import repair, replay, snapshots, versions
from histmart.operators.joins import (
    fits_broadcast,
    match_keys,
    split_by_keys,
    without_keys,
)
from histmart.plans import layout
from histmart.plans.layout import (
    DELETED_VERSIONS,
    HISTORY,
    QUARANTINE,
    expire_run_logs,
    write_versions,
)
from histmart.runtime import run_concurrently
from histmart.sources.files import conform_to_schema
from histmart.sources.store import Draft, Release, TableStore, run_label, run_label_expr
from histmart.spec import HistorySpec

# Progress flag, set when every version in the history comes from one of its recorded runs.
_FROM_EMPTY = "from_empty"

_raise_on_inverted_intervals = partial(
    refusing, scd2.INVERTED_INTERVAL, InvertedIntervalError
)


def is_history_empty(history: Release) -> bool:
    """Return whether the store has no history yet, or all of it was rolled back."""
    fully_rolled_back = history.progress.get(_FROM_EMPTY) and not layout.finished_runs(
        history
    )
    return HISTORY not in history or bool(fully_rolled_back)


def load_history(
    snapshot: DataFrame, store: TableStore, spec: HistorySpec, run_ts: datetime
) -> bool:
    """Run the initial load via ``run_history``, failing if the store has another run's history."""
    release = store.latest()
    if not is_history_empty(release) and not layout.has_finished(
        release, spec.local_time(run_ts)
    ):
        raise RunOrderError(f"{store.path} already holds a history")
    return run_history(snapshot, store, spec, run_ts)


def run_history(
    snapshot: DataFrame, store: TableStore, spec: HistorySpec, run_ts: datetime
) -> bool:
    """Merge one full snapshot into the stored history, or initialize the history from it.

    The run also appends rows with null or conflicting keys to ``quarantine``, and the versions
    of keys missing from the snapshot to ``deleted_versions``, which the mart refresh reads.
    An empty snapshot means that every entity was deleted.

    Returns:
        False if the run has already finished, in which case the call is a no-op.

    Raises:
        RunOrderError: A later run has already finished.
        InvertedIntervalError: A version would end before it starts.
    """
    run_ts = spec.local_time(run_ts)
    snapshot = conform_to_schema(snapshot, spec.source)
    with _raise_on_inverted_intervals(), store.publish() as draft:
        if not layout.begin_run(draft, run_ts):
            return False
        validated = HISTORY not in draft or layout.is_validated(draft)
        apply_snapshot = _merge_snapshot if HISTORY in draft else _start_history
        apply_snapshot(draft, snapshot, spec, run_ts)
        expire_run_logs(draft, spec)
        if validated:
            layout.mark_validated(draft)
    return True


def run_backlog(
    archive: DataFrame, store: TableStore, spec: HistorySpec
) -> list[datetime]:
    """Apply and publish each of the archive's pending runs in order, and return their timestamps."""
    applied_runs = []
    for run_ts in pending_runs(archive, store, spec):
        run_history(
            snapshots.get_run_snapshot(archive, spec, run_ts), store, spec, run_ts
        )
        applied_runs.append(run_ts)
    return applied_runs


def pending_runs(
    archive: DataFrame, store: TableStore, spec: HistorySpec
) -> Iterator[datetime]:
    """Return the archived runs that the store has not finished, in chronological order."""
    finished = layout.all_runs(store.latest(), spec.run_column)
    runs = snapshots.distinct_runs(archive, spec)
    return snapshots.iter_sorted_runs(runs.join(finished, spec.run_column, "left_anti"))


def backfill_history(
    archive: DataFrame,
    store: TableStore,
    spec: HistorySpec,
    runs: DataFrame | None = None,
) -> None:
    """Rebuild the history from all snapshots in an archive, in a single pass.

    Pass a table of all ``runs`` if some may be missing from the archive. Missing runs are treated
    as empty snapshots.
    """
    archive = conform_to_schema(archive, spec.archive_schema)
    run_source = archive if runs is None else runs.toDF(spec.run_column)
    with _raise_on_inverted_intervals(), store.publish() as draft:
        with refusing(snapshots.MISSING_RUN_MESSAGE, RunOrderError):
            states, _ = run_concurrently(
                store.spark,
                partial(
                    draft.stage,
                    snapshots.deduplicate_snapshot(archive, spec, [spec.run_column]),
                ),
                partial(
                    layout.record_runs, draft, snapshots.distinct_runs(run_source, spec)
                ),
            )
        history, quarantined = _replay(draft, archive, states, spec)
        run_concurrently(
            store.spark,
            partial(write_versions, draft, HISTORY, history, spec),
            partial(
                draft.replace, QUARANTINE, quarantined, run_label_expr(spec.run_column)
            ),
        )
        draft.drop_partitions(DELETED_VERSIONS, lambda run: True)
        draft.progress[_FROM_EMPTY] = True
        expire_run_logs(draft, spec)
        layout.mark_revised(draft)
        layout.mark_validated(draft)


def restate_history(
    archive: DataFrame, late_rows: DataFrame, store: TableStore, spec: HistorySpec
) -> None:
    """Restate the history for late-arriving rows whose run has already been applied.

    Only the keys in ``late_rows`` are replayed from ``archive``, which must contain all rows of all
    finished runs, including the late ones. The corrections are published as ``restatements``.
    """
    with _raise_on_inverted_intervals(), store.publish() as draft:
        if not draft.progress.get(_FROM_EMPTY):
            raise RunOrderError(
                "this history is older than its recorded runs; roll back instead"
            )
        run_col = spec.run_column
        runs = layout.all_runs(draft, run_col)
        archived_runs = snapshots.distinct_runs(archive, spec)
        if missing_run := next(
            snapshots.iter_sorted_runs(runs.join(archived_runs, run_col, "left_anti")),
            None,
        ):
            raise RunOrderError(f"the archive lacks the finished run of {missing_run}")
        archive = match_keys(
            conform_to_schema(archive, spec.archive_schema), runs, [run_col]
        )
        keys = draft.stage(late_rows.select(*spec.key).distinct())
        affected = match_keys(archive, keys, spec.key).union(
            archive.filter(~all_not_null(spec.key))
        )
        states = draft.stage(snapshots.deduplicate_snapshot(affected, spec, [run_col]))
        replayed, quarantined = _replay(draft, affected, states, spec)
        replayed = draft.stage(replayed)

        stored = draft.read(HISTORY)
        corrections = replay.restatements(
            match_keys(stored, keys, spec.key), replayed, spec
        )
        restated = without_keys(stored, keys, spec.key).unionByName(replayed)
        stored_conflicts = draft.read(QUARANTINE).filter(all_not_null(spec.key))
        quarantined = without_keys(stored_conflicts, keys, spec.key).unionByName(
            quarantined
        )
        run_concurrently(
            store.spark,
            partial(draft.replace, layout.RESTATEMENTS, corrections),
            partial(write_versions, draft, HISTORY, restated, spec),
            partial(
                draft.replace, QUARANTINE, quarantined, run_label_expr(spec.run_column)
            ),
        )
        expire_run_logs(draft, spec)
        layout.mark_revised(draft, keys)
        if layout.is_validated(draft):
            layout.mark_validated(draft)


def roll_back_history(store: TableStore, spec: HistorySpec, run_ts: datetime) -> None:
    """Roll back the run at ``run_ts`` and all later runs so that they can be rerun.

    If there is nothing to roll back, nothing is published.
    """
    run_ts = spec.local_time(run_ts)
    opened_since = F.col(spec.valid_from) >= timestamp_literal(run_ts)
    closed_since = F.col(spec.valid_to) >= timestamp_literal(spec.close_time(run_ts))
    with store.publish() as draft:
        stored = draft.read(HISTORY)
        validated = layout.is_validated(draft)
        has_runs_to_undo = any(run >= run_ts for run in layout.finished_runs(draft))
        if (
            not has_runs_to_undo
            and stored.filter(opened_since | closed_since).isEmpty()
        ):
            return
        # An inverted interval opened by a rolled-back run may be in any monthly partition.
        can_prune = (
            validated
            or stored.filter(
                opened_since & ~layout.in_affected_partitions(spec, run_ts)
            ).isEmpty()
        )
        pruning_runs = [run_ts] if can_prune else []
        rolled_back = versions.roll_back(stored, spec, run_ts)
        write_versions(draft, HISTORY, rolled_back, spec, *pruning_runs, as_stored=True)
        for log_table in (QUARANTINE, DELETED_VERSIONS):
            draft.drop_partitions(log_table, lambda run: run >= run_label(run_ts))
        layout.record_runs(
            draft,
            layout.all_runs(draft).filter(F.col("run") < timestamp_literal(run_ts)),
        )
        layout.mark_revised(draft, undone=run_ts)
        if validated:
            layout.mark_validated(draft)


def repair_history(store: TableStore, spec: HistorySpec) -> DataFrame:
    """Repair each key's validity intervals, moving unrepairable rows to the ``set_aside`` table.

    Returns the new history with a ``repaired`` column that flags versions whose end time changed.
    """
    with store.publish() as draft:
        stored = draft.read(HISTORY)
        repaired = repair.repair_intervals(stored, spec)
        annotated, _ = run_concurrently(
            store.spark,
            partial(
                write_versions, draft, HISTORY, repaired, spec, notes=[repair.REPAIRED]
            ),
            partial(
                draft.append,
                layout.SET_ASIDE_ROWS,
                repair.find_unrepairable_rows(stored, spec),
            ),
        )
        layout.mark_revised(draft)
        layout.mark_validated(draft)
    return annotated


def migrate_history_columns(store: TableStore, spec: HistorySpec) -> DataFrame:
    """Migrate the history to ``spec``, which tracks fewer columns. Later runs use that spec.

    Returns the new history with ``merged_versions``, the number of versions merged into each row.
    """
    with store.publish() as draft:
        merged = repair.migrate_tracked_columns(draft.read(HISTORY), spec)
        annotated = write_versions(
            draft, HISTORY, merged, spec, notes=[repair.MERGED_VERSIONS]
        )
        if QUARANTINE in draft:
            retained_columns = {*spec.tracked, spec.run_column, snapshots.REASON}
            fields = [
                field
                for field in draft.schema(QUARANTINE)
                if field.name in retained_columns
            ]
            draft.redeclare(QUARANTINE, StructType(fields))
        layout.mark_revised(draft)
        if layout.is_validated(draft):
            layout.mark_validated(draft)
    return annotated


def _start_history(
    draft: Draft, snapshot: DataFrame, spec: HistorySpec, run_ts: datetime
) -> None:
    states = draft.stage(snapshots.deduplicate_snapshot(snapshot, spec))
    new_versions = scd2.initial_versions(states, spec, run_ts)
    run_concurrently(
        draft.spark,
        lambda: draft.replace(HISTORY, new_versions, layout.OPEN_PARTITION),
        lambda: _quarantine(
            draft, snapshot, states.filter(snapshots.CONFLICTING), spec, run_ts
        ),
    )
    draft.declare(DELETED_VERSIONS, new_versions.select(spec.version_identity).schema)
    draft.progress[_FROM_EMPTY] = True


def _merge_snapshot(
    draft: Draft, snapshot: DataFrame, spec: HistorySpec, run_ts: datetime
) -> None:
    stored = draft.read(HISTORY)
    if set(stored.columns) != set(spec.history_schema.fieldNames()):
        raise SchemaError(
            f"the spec does not fit the stored history's columns {stored.columns}"
        )
    incoming, validated = snapshot, layout.is_validated(draft)
    if validated:
        # No closed version starts after its key's open version, so only open versions are needed.
        stored = layout.read_split_by_status(
            draft, HISTORY, spec, [layout.OPEN_PARTITION]
        )
        if not fits_broadcast(stored):
            candidate_keys = (
                draft.stage(scd2.find_candidate_changed_keys(stored, snapshot, spec)),
                spec.key,
            )
            stored, _ = split_by_keys(stored, candidate_keys)
            # Conflicting keys are always candidates, so these rows also cover the quarantine.
            incoming, _ = split_by_keys(
                snapshot, candidate_keys, also=~all_not_null(spec.key)
            )
            incoming = draft.stage(incoming)
    changes = draft.stage(scd2.detect_changes(stored, incoming, spec))

    def write_history() -> None:
        affected = layout.read_affected_partitions(
            draft, HISTORY, spec, run_ts, apart=True
        )
        with_outcomes = scd2.close_outdated(affected, changes, spec, run_ts, validated)
        with_outcomes = write_versions(
            draft,
            HISTORY,
            with_outcomes,
            spec,
            run_ts,
            notes=[scd2.VERSION_OUTCOME],
            as_stored=True,
        )
        new_versions = scd2.build_new_versions(changes, with_outcomes, spec, run_ts)
        deleted = scd2.deleted_versions(with_outcomes, spec)
        run_concurrently(
            draft.spark,
            partial(draft.append, HISTORY, new_versions, layout.OPEN_PARTITION),
            partial(draft.append, DELETED_VERSIONS, deleted, run_label(run_ts)),
        )

    def write_quarantine() -> None:
        _quarantine(
            draft,
            incoming,
            scd2.filter_changes_by_type(changes, scd2.CONFLICT),
            spec,
            run_ts,
        )

    run_concurrently(draft.spark, write_history, write_quarantine)


def _quarantine(
    draft: Draft,
    snapshot: DataFrame,
    conflicts: DataFrame,
    spec: HistorySpec,
    run_ts: datetime,
) -> None:
    with_run_ts = snapshot.withColumn(spec.run_column, timestamp_literal(run_ts))
    rejected = snapshots.quarantined_rows(with_run_ts, conflicts, spec)
    draft.append(QUARANTINE, rejected, run_label(run_ts))


def _replay(
    draft: Draft, archive: DataFrame, states: DataFrame, spec: HistorySpec
) -> tuple[DataFrame, DataFrame]:
    """Replay the draft's runs over an archive, returning unexpired versions and quarantined rows."""
    history = replay.replay_runs(states, spec, layout.all_runs(draft))
    if runs := layout.finished_runs(draft):
        history = versions.purge_expired(history, spec, runs[-1])
    conflicts = states.filter(snapshots.CONFLICTING)
    return history, snapshots.quarantined_rows(
        archive, conflicts, spec, [spec.run_column]
    )
