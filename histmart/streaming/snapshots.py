"""Streaming jobs for full snapshots whose rows arrive incrementally and possibly out of order."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from histmart.errors import RunOrderError
from histmart.functions.dates import floor_time
from histmart.functions.predicates import all_not_null
from histmart.operators import snapshots, versions
from histmart.operators.joins import match_keys, materialize_lookup
from histmart.operators.replay import replay_runs
from histmart.plans import layout
from histmart.plans.layout import HISTORY, QUARANTINE, SNAPSHOTS
from histmart.runtime import run_concurrently
from histmart.sources.files import require_columns
from histmart.sources.store import (
    Draft,
    Release,
    TableStore,
    labelled_run,
    run_label,
    run_label_expr,
)
from histmart.spec import HistorySpec
from histmart.streaming import runner

LANDING_COUNTS = "landing_counts"


def stream_snapshot_history(
    stream: DataFrame,
    store: TableStore,
    spec: HistorySpec,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``history`` so that it matches a backfill of all snapshot rows received so far.

    While a snapshot is incomplete, its missing keys are treated as deleted; the deletion is
    reverted when their rows arrive. Rows are archived in ``snapshots``, and those with null or
    conflicting keys are written to ``quarantine``. A batch containing only late rows for known
    runs writes just the changed versions and marks their keys as revised for the mart.
    """

    def merge_batch(batch: DataFrame, draft: Draft) -> None:
        _require_all_rows_archived(draft)
        draft.declare(HISTORY, spec.history_schema)
        base = store.release(draft.number - 1)
        batch = draft.append(SNAPSHOTS, batch, run_label_expr(spec.run_column))
        if landed := list(
            snapshots.iter_sorted_runs(snapshots.distinct_runs(batch, spec))
        ):
            _merge_rows(batch, landed, base, draft, spec)
        layout.mark_validated(draft)

    require_columns(stream.schema, spec.archive_schema)
    projected = runner.select_stream_columns(stream, spec.archive_schema.fieldNames())
    return runner.start_merge_query(
        projected, store, HISTORY, merge_batch, trigger_interval
    )


def stream_landing_monitor(
    stream: DataFrame,
    store: TableStore,
    spec: HistorySpec,
    landed_at_column: str,
    window_duration: timedelta = timedelta(minutes=10),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Count total, null-key and late rows per run and landing window in ``landing_counts``."""
    run_column = spec.run_column
    metrics = {
        "row_count": F.lit(True),
        "null_keys": ~all_not_null(spec.key),
        "late_rows": F.col(landed_at_column) > F.col(run_column),
    }
    window_start = floor_time(landed_at_column, window_duration).alias("window_start")

    def merge_batch(batch: DataFrame, draft: Draft) -> None:
        agg_exprs = [
            F.count_if(condition).alias(name) for name, condition in metrics.items()
        ]
        batch_counts = draft.stage(
            batch.groupBy(run_column, window_start).agg(*agg_exprs)
        )
        draft.declare(LANDING_COUNTS, batch_counts.schema)
        partition_expr = run_label_expr(run_column)
        partitions = runner.get_affected_partitions(batch_counts, partition_expr)
        combined = draft.read(LANDING_COUNTS, partitions).unionByName(batch_counts)
        totals = combined.groupBy(run_column, "window_start").agg(
            *(F.sum(n).alias(n) for n in metrics)
        )
        runner.rewrite_partitions(
            draft, LANDING_COUNTS, totals, partition_expr, partitions
        )

    projected = runner.select_stream_columns(
        stream, [run_column, landed_at_column, *spec.key]
    )
    return runner.start_merge_query(
        projected, store, LANDING_COUNTS, merge_batch, trigger_interval
    )


def _merge_rows(
    batch: DataFrame,
    landed: Sequence[datetime],
    base: Release,
    draft: Draft,
    spec: HistorySpec,
) -> None:
    """Roll the history back to before the batch's earliest run, and replay from there.

    A new run affects every key, because a key missing from it counts as deleted. Late rows for
    runs already in ``base``, the release before the batch, affect only their own keys.
    """
    known_runs = _list_archived_runs(base)
    all_runs = sorted({*known_runs, *landed})
    replay_start = _get_replay_start(known_runs, landed[0], spec)
    runs_to_replay = [run for run in all_runs if run >= replay_start]
    late_rows = draft.read_added(SNAPSHOTS, base, base.partitions(SNAPSHOTS))
    late_keys = late_rows.select(*spec.key).distinct()
    if all_runs == known_runs:
        late_keys = draft.stage(late_keys)

    def filter_affected_keys(df: DataFrame) -> DataFrame:
        return match_keys(df, late_keys, spec.key) if all_runs == known_runs else df

    snapshot_rows = filter_affected_keys(
        draft.read(SNAPSHOTS, {run_label(run) for run in runs_to_replay})
    )
    states = draft.stage(
        snapshots.deduplicate_snapshot(snapshot_rows, spec, [spec.run_column])
    )

    def write_history() -> None:
        if all_runs == known_runs:
            existing = draft.stage(filter_affected_keys(draft.read(HISTORY)))
        else:
            existing = layout.read_affected_partitions(
                draft, HISTORY, spec, replay_start, all_runs[-1], apart=True
            )
        rolled_back = versions.roll_back(existing, spec, replay_start)
        runs_df = snapshots.run_table(draft.spark, runs_to_replay, spec.run_column)
        replayed = replay_runs(
            states, spec, runs_df, versions.open_versions(rolled_back, spec)
        )
        rebuilt = versions.closed_versions(rolled_back, spec).unionByName(replayed)
        retained = versions.purge_expired(rebuilt, spec, all_runs[-1])
        if all_runs == known_runs:
            draft.patch(
                HISTORY,
                spec.version_key,
                existing,
                retained,
                layout.version_partition(spec),
            )
        else:
            layout.write_versions(
                draft, HISTORY, retained, spec, replay_start, all_runs[-1]
            )

    write_quarantine = partial(
        _quarantine_rejects, batch, landed, states, base, draft, spec
    )
    run_concurrently(draft.spark, write_history, write_quarantine)
    layout.record_runs(draft, all_runs)
    layout.expire_run_logs(draft, spec)
    if known_runs and all_runs[: len(known_runs)] == known_runs:
        layout.mark_revised(draft, late_keys)
    else:
        layout.mark_revised(draft)


def _quarantine_rejects(
    batch: DataFrame,
    landed: Sequence[datetime],
    states: DataFrame,
    base: Release,
    draft: Draft,
    spec: HistorySpec,
) -> None:
    """Quarantine the batch's rejected rows and any earlier rows that now conflict with it.

    New rows can never resolve a conflict, so nothing needs to be removed from the quarantine.
    """
    run_columns = [spec.run_column]
    labels = {run_label(run) for run in landed}
    join_keys = [*run_columns, *spec.key]
    conflicts = materialize_lookup(
        states.filter(snapshots.CONFLICTING).select(join_keys)
    )
    rejects = snapshots.quarantined_rows(batch, conflicts, spec, run_columns)
    draft.declare(QUARANTINE, rejects.schema)

    if labels & base.partitions(SNAPSHOTS):
        quarantined_keys = draft.read(QUARANTINE, labels).select(join_keys).distinct()
        new_conflicts = draft.stage(
            conflicts.join(quarantined_keys, join_keys, "left_anti")
        )
        earlier_rows = match_keys(
            base.read(SNAPSHOTS, labels), new_conflicts, join_keys
        )
        rejects = rejects.unionByName(
            earlier_rows.withColumn(snapshots.REASON, F.lit("conflict"))
        )
    draft.append(QUARANTINE, rejects, run_label_expr(spec.run_column))


def _list_archived_runs(release: Release) -> list[datetime]:
    """List the runs that have archived rows, using the release's partitions (one per run)."""
    return sorted(map(labelled_run, release.partitions(SNAPSHOTS)))


def _get_replay_start(
    known_runs: Sequence[datetime], earliest: datetime, spec: HistorySpec
) -> datetime:
    """Return ``earliest``, or the first run if versions open before it may have been purged."""
    cutoff = spec.cutoff(known_runs[-1]) if known_runs else None
    if cutoff is not None and spec.close_time(earliest) <= cutoff:
        return min(known_runs[0], earliest)
    return earliest


def _require_all_rows_archived(release: Release) -> None:
    """Reject a history with runs loaded by other jobs; replaying those would delete their keys."""
    finished = layout.finished_runs(release)
    archived = _list_archived_runs(release)
    if layout.EARLIER_RUNS in release:
        archived = archived[-len(finished) :]
    if HISTORY in release and (SNAPSHOTS not in release or finished != archived):
        raise RunOrderError(
            "the stream can only continue a history that it has built itself"
        )
