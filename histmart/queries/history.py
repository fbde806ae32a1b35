"""Queries that load, update and repair the SCD2 history table."""

from contextlib import suppress
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histmart.operators import history as scd2
from histmart.operators import snapshots, versions
from histmart.plans import archive, layout
from histmart.plans import history as jobs
from histmart.plans.drills import InjectedFailure, with_injected_failure
from histmart.queries import tables
from histmart.sales import HISTORY

BAD_RUN = datetime(2026, 3, 1, 6)
NEXT_RUN_INSTANT = datetime(2026, 3, 3, 5, tzinfo=UTC)


def scan_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot row's run timestamp, tracked columns in stored form, and row hash."""
    archive_df = tables.archive(spark, data_dir)
    return snapshots.scan_snapshot(archive_df, HISTORY, carry=[HISTORY.run_column])


def scd2_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the initial history from the earliest snapshot."""
    snapshot_df, run_ts = tables.read_first_snapshot(spark, data_dir)
    store = tables.create_store(spark, "history")
    jobs.load_history(snapshot_df, store, HISTORY, run_ts)
    return store.read(layout.HISTORY)


def scd2_apply_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the earliest snapshot into the stored history using the daily job."""
    snapshot_df, run_ts = tables.read_first_snapshot(spark, data_dir)
    store = tables.copy_history_store(spark, data_dir)
    jobs.run_history(snapshot_df, store, HISTORY, run_ts)
    return store.read(layout.HISTORY)


def scd2_resume_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all snapshots to the stored history, resuming after an injected failure.

    The median run fails after writing its tables. The restart recovers from the store path alone.
    """
    archive_df = tables.archive(spark, data_dir)
    store = tables.copy_history_store(spark, data_dir)
    with suppress(InjectedFailure):
        jobs.run_backlog(
            archive_df,
            with_injected_failure(
                store, [snapshots.get_median_run(archive_df, HISTORY)]
            ),
            HISTORY,
        )
    jobs.run_backlog(archive_df, store, HISTORY)
    return store.read(layout.HISTORY)


def scd2_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty history from all snapshots."""
    store = tables.create_store(spark, "history")
    jobs.backfill_history(tables.archive(spark, data_dir), store, HISTORY)
    return store.read(layout.HISTORY)


def snapshot_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined rows of all snapshots with their run timestamp and reject reason."""
    archive_df = tables.archive(spark, data_dir)
    run_columns = [HISTORY.run_column]
    conflicts_df = snapshots.deduplicate_snapshot(
        archive_df, HISTORY, run_columns
    ).filter(snapshots.CONFLICTING)
    return snapshots.quarantined_rows(archive_df, conflicts_df, HISTORY, run_columns)


def scd2_restate_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply late-arriving rows to a history built from on-time rows and return the restatements."""
    archive_df = tables.archive(spark, data_dir, "landed_at")
    is_late = F.col("landed_at") > F.col(HISTORY.run_column)
    spec = replace(HISTORY, retention=None)
    store = tables.create_store(spark, "history")
    jobs.backfill_history(
        archive_df.filter(~is_late),
        store,
        spec,
        snapshots.distinct_runs(archive_df, spec),
    )
    jobs.restate_history(archive_df, archive_df.filter(is_late), store, spec)
    return store.read(layout.RESTATEMENTS)


def scd2_insert_versions(
    spark: SparkSession, data_dir: str, run_ts: datetime = NEXT_RUN_INSTANT
) -> DataFrame:
    """Run only the insert step on the earliest snapshot and return the appended versions."""
    snapshot_df, _ = tables.read_first_snapshot(spark, data_dir)
    with tables.copy_history_store(spark, data_dir).publish() as draft:
        history_df = draft.read(layout.HISTORY)
        inserts_df = scd2.versions_to_insert(history_df, snapshot_df, HISTORY, run_ts)
        return draft.append(layout.HISTORY, inserts_df)


def scd2_close_superseded(
    spark: SparkSession, data_dir: str, run_ts: datetime = tables.NEXT_RUN
) -> DataFrame:
    """Close open versions superseded by a later version and return the history."""
    updated_df = versions.close_superseded(
        tables.history(spark, data_dir), HISTORY, run_ts
    )
    return tables.publish_and_read(updated_df, layout.HISTORY)


def detect_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the staging table with open versions whose key is not in the earliest snapshot."""
    snapshot_df, _ = tables.read_first_snapshot(spark, data_dir)
    store = tables.copy_history_store(spark, data_dir, with_deleted=True)
    with store.publish() as draft:
        deleted_df = scd2.detect_deleted(
            draft.read(layout.HISTORY), snapshot_df, HISTORY
        )
        draft.refill(layout.DELETED_VERSIONS, deleted_df)
    return store.read(layout.DELETED_VERSIONS)


def scd2_close_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close open versions whose key is not in the earliest snapshot and return the history."""
    snapshot_df, run_ts = tables.read_first_snapshot(spark, data_dir)
    updated_df = versions.close_absent(
        tables.history(spark, data_dir), snapshot_df, HISTORY, run_ts
    )
    return tables.publish_and_read(updated_df, layout.HISTORY)


def scd2_purge_expired(
    spark: SparkSession, data_dir: str, as_of: datetime = tables.NEXT_RUN
) -> DataFrame:
    """Purge versions closed at least 365 days before ``as_of`` and return the history."""
    retained_df = versions.purge_expired(
        tables.history(spark, data_dir), HISTORY, as_of
    )
    return tables.publish_and_read(retained_df, layout.HISTORY)


def scd2_rollback_run(
    spark: SparkSession, data_dir: str, run_ts: datetime = BAD_RUN
) -> DataFrame:
    """Roll the history back to its state before a run that loaded a bad snapshot."""
    store = tables.copy_history_store(spark, data_dir)
    jobs.roll_back_history(store, HISTORY, run_ts)
    return store.read(layout.HISTORY)


def history_repair_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each entity's validity intervals and flag rows whose ``valid_to`` changed."""
    return jobs.repair_history(tables.copy_history_store(spark, data_dir), HISTORY)


def history_retrack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the phone-check columns and merge adjacent versions that differed only in them."""
    spec = HISTORY.without("ping_result", "ping_date")
    return jobs.migrate_history_columns(
        tables.copy_history_store(spark, data_dir), spec
    )


def snapshot_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive snapshots."""
    store = tables.create_store(spark, "feed")
    archive.publish_change_feed(tables.archive(spark, data_dir), store, HISTORY)
    return store.read(layout.CHANGE_FEED)
