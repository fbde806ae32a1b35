"""Tests for the history jobs: published output, validation and failure recovery."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql.types import StringType

from histmart import HistorySpec, schema_of
from histmart.errors import InvertedIntervalError, RunOrderError, SchemaError
from histmart.plans import history as jobs
from histmart.plans import layout
from histmart.plans.drills import InjectedFailure, with_injected_failure
from histmart.plans.layout import DELETED_VERSIONS, HISTORY, QUARANTINE, finished_runs
from tests import by_hand
from tests.comparison import assert_same_rows
from tests.samples import ITEMS, at, digest, make_df, item_version

RUNS = [at(f"{day} 06:00") for day in ("2025-01-06", "2025-03-03", "2025-06-02")]
SNAPSHOTS = by_hand.random_snapshots(RUNS)


def snapshot(spark, rows, spec=ITEMS):
    return make_df(spark, rows, spec.source)


def archive(spark, snapshots=SNAPSHOTS):
    return make_df(
        spark, by_hand.expected_archive_rows(snapshots), ITEMS.archive_schema
    )


def seed_history(store, rows):
    with store.publish() as draft:
        layout.write_versions(
            draft, HISTORY, make_df(store.spark, rows, ITEMS.history_schema), ITEMS
        )


def test_initial_load_quarantines_invalid_rows_and_runs_once(spark, store):
    initial_snapshots = {RUNS[0]: SNAPSHOTS[RUNS[0]]}
    snapshot_df = snapshot(spark, initial_snapshots[RUNS[0]])
    assert jobs.load_history(snapshot_df, store, ITEMS, RUNS[0])
    assert not jobs.load_history(snapshot_df, store, ITEMS, RUNS[0])
    with pytest.raises(RunOrderError):
        jobs.load_history(snapshot_df, store, ITEMS, RUNS[1])
    with pytest.raises(RunOrderError):
        jobs.run_history(snapshot_df, store, ITEMS, RUNS[0] - timedelta(hours=1))
    assert store.latest().number == 1
    assert_same_rows(
        store.read(HISTORY), by_hand.expected_history_after_runs(initial_snapshots)
    )
    assert_same_rows(
        store.read(QUARANTINE), by_hand.expected_quarantine_rows(initial_snapshots)
    )


def test_interrupted_backlog_resumes_at_unfinished_run(spark, store):
    with pytest.raises(InjectedFailure):
        jobs.run_backlog(archive(spark), with_injected_failure(store, RUNS[1:]), ITEMS)
    assert finished_runs(store.latest()) == RUNS[:1]
    assert_same_rows(
        store.read(HISTORY),
        by_hand.expected_history_after_runs({RUNS[0]: SNAPSHOTS[RUNS[0]]}),
    )

    assert jobs.run_backlog(archive(spark), store, ITEMS) == RUNS[1:]
    assert jobs.run_backlog(archive(spark), store, ITEMS) == []
    expected = by_hand.expected_history_after_runs(SNAPSHOTS)
    expected_deleted = [
        (key, start, row_hash)
        for key, _, _, start, end, row_hash in expected
        if end and all(row[0] != key for row in SNAPSHOTS[end + ITEMS.close_offset])
    ]
    assert_same_rows(store.read(HISTORY), expected)
    assert_same_rows(
        store.read(QUARANTINE), by_hand.expected_quarantine_rows(SNAPSHOTS)
    )
    assert_same_rows(store.read(DELETED_VERSIONS), expected_deleted)


def test_rolled_back_run_can_be_rerun(spark, store):
    jobs.backfill_history(
        archive(spark, {**SNAPSHOTS, RUNS[2]: [(None, "", "")]}), store, ITEMS
    )
    jobs.roll_back_history(store, ITEMS, RUNS[2])
    assert jobs.run_backlog(archive(spark), store, ITEMS) == RUNS[2:]
    assert_same_rows(
        store.read(HISTORY), by_hand.expected_history_after_runs(SNAPSHOTS)
    )
    assert_same_rows(
        store.read(QUARANTINE), by_hand.expected_quarantine_rows(SNAPSHOTS)
    )


def test_rollback_removes_inverted_version_from_older_partition(store):
    closed_version = item_version(1, "red", RUNS[0], RUNS[1])
    seed_history(store, [closed_version, item_version(2, "red", RUNS[2], RUNS[1])])
    jobs.roll_back_history(store, ITEMS, RUNS[2])
    assert_same_rows(store.read(HISTORY), [closed_version])


def test_restating_late_rows_matches_full_rebuild(spark, store):
    rows = by_hand.expected_archive_rows(SNAPSHOTS)
    late_rows = rows[::5]
    on_time_rows = [row for index, row in enumerate(rows) if index % 5]
    jobs.backfill_history(
        make_df(spark, on_time_rows, ITEMS.archive_schema), store, ITEMS
    )
    late_df = make_df(spark, late_rows, ITEMS.archive_schema)
    with pytest.raises(RunOrderError, match="lacks the finished run of 2025-01-06"):
        jobs.restate_history(
            archive(spark).filter("month(run_ts) > 1"), late_df, store, ITEMS
        )
    jobs.restate_history(archive(spark), late_df, store, ITEMS)
    assert_same_rows(
        store.read(HISTORY), by_hand.expected_history_after_runs(SNAPSHOTS)
    )
    assert_same_rows(
        store.read(QUARANTINE), by_hand.expected_quarantine_rows(SNAPSHOTS)
    )


def test_restate_rejects_history_predating_recorded_runs(spark, store):
    seed_history(store, [item_version(1, "red", RUNS[0])])
    with pytest.raises(RunOrderError):
        jobs.restate_history(archive(spark), archive(spark), store, ITEMS)


def test_empty_snapshot_closes_all_open_versions(spark, store):
    seed_history(
        store, [item_version(1, "red", RUNS[0]), item_version(None, "red", RUNS[0])]
    )
    jobs.run_history(snapshot(spark, []), store, ITEMS, RUNS[1])
    assert_same_rows(
        store.read(HISTORY).select("valid_to"), [(at("2025-03-03 05:59"),)] * 2
    )
    assert_same_rows(store.read(DELETED_VERSIONS).select("id"), [(1,), (None,)])


def test_rejects_run_that_would_invert_interval(spark, store):
    stored = [item_version(1, "red", RUNS[0])]
    next_run_ts = RUNS[0] + timedelta(seconds=30)
    seed_history(store, stored)
    changed_df = snapshot(spark, [(1, "blue", None)])
    with pytest.raises(InvertedIntervalError):
        jobs.run_history(changed_df, store, ITEMS, next_run_ts)
    assert_same_rows(store.read(HISTORY), stored)

    jobs.run_history(
        changed_df, store, replace(ITEMS, close_offset=timedelta(0)), next_run_ts
    )
    gapless_versions = [
        item_version(1, "red", RUNS[0], next_run_ts),
        item_version(1, "blue", next_run_ts),
    ]
    assert_same_rows(store.read(HISTORY), gapless_versions)


def test_reports_missing_tracked_column(spark, store):
    with pytest.raises(SchemaError, match="column owner is missing"):
        jobs.run_history(snapshot(spark, []).drop("owner"), store, ITEMS, RUNS[0])


def test_rejects_schema_mismatch_between_spec_and_history(spark, store):
    seed_history(store, [item_version(1, "red", RUNS[0])])
    with pytest.raises(SchemaError, match="does not fit"):
        jobs.run_history(snapshot(spark, []), store, ITEMS.without("owner"), RUNS[1])


def test_run_rewrites_only_affected_monthly_partitions(spark, store):
    end_dates = [
        "2025-02-10",
        "2025-03-01",
        "2025-03-20",
        "2025-04-01",
        "2026-02-28",
        "2026-03-01",
    ]
    stored = [
        item_version(key, "red", RUNS[0], at(end)) for key, end in enumerate(end_dates)
    ]
    seed_history(store, stored)
    previous_release = store.latest()
    jobs.run_history(snapshot(spark, []), store, ITEMS, at("2026-03-09 06:00"))
    reused_paths = set(previous_release.paths(HISTORY)) & set(
        store.latest().paths(HISTORY)
    )
    assert reused_paths == set(
        previous_release.paths(HISTORY, ["2025-04-01", "2026-02-01"])
    )
    assert_same_rows(store.read(HISTORY), stored[2:])


def test_retention_applies_to_quarantined_rows(spark, store):
    for run_ts in (RUNS[0], RUNS[0] + timedelta(days=365)):
        jobs.run_history(snapshot(spark, [(None, "red", None)]), store, ITEMS, run_ts)
    assert_same_rows(store.read(QUARANTINE).select("run_ts"), [(run_ts,)])


def test_repair_moves_unrepairable_versions_to_separate_table(store):
    valid_version = item_version(1, "red", RUNS[0])
    null_key_version = item_version(None, "red", RUNS[0])
    inverted_version = item_version(2, "red", RUNS[1], RUNS[0])
    seed_history(store, [valid_version, null_key_version, inverted_version])
    jobs.repair_history(store, ITEMS)
    assert_same_rows(store.read(HISTORY), [valid_version])
    expected_rejected = [
        (*null_key_version, "null_key"),
        (*inverted_version, "inverted"),
    ]
    assert_same_rows(store.read(layout.SET_ASIDE_ROWS), expected_rejected)


def test_run_after_column_migration_creates_no_new_versions(spark, store):
    snapshots = {
        run_ts: [(1, "red", f"owner {run_ts}"), (None, "", "")] for run_ts in RUNS[:2]
    }
    jobs.backfill_history(archive(spark, snapshots), store, ITEMS)
    migrated_spec = ITEMS.without("owner")
    jobs.migrate_history_columns(store, migrated_spec)
    jobs.run_history(
        snapshot(spark, [(1, "red")], migrated_spec), store, migrated_spec, RUNS[2]
    )
    assert_same_rows(store.read(HISTORY), [(1, "red", RUNS[0], None, digest(1, "red"))])


def test_key_only_source_with_custom_column_names(spark, store):
    column_names = {
        "valid_from": "Début",
        "valid_to": "Date de fin",
        "row_hash": "Empreinte",
    }
    spec = replace(ITEMS.without("owner"), key=("id", "colour"), **column_names)
    jobs.run_history(
        snapshot(spark, [(1, "red"), (1, "blue")], spec), store, spec, RUNS[0]
    )
    jobs.run_history(
        snapshot(spark, [(1, "red"), (1, None)], spec), store, spec, RUNS[1]
    )
    actual = store.read(HISTORY).select("colour", "Date de fin")
    assert_same_rows(actual, [("red", None), ("blue", at("2025-03-03 05:59"))])


def test_tracked_columns_do_not_collide_with_internal_names(spark, store):
    column_names = [
        "change",
        "conflicting",
        "count",
        "event",
        "fate",
        "next",
        "next_run",
        "reason",
    ]
    spec = HistorySpec(
        schema_of(**dict.fromkeys(column_names, StringType())), key=("change",)
    )
    snapshots = {run_ts: [("key", *[str(run_ts)] * 7), (None,) * 8] for run_ts in RUNS}
    archive_df = make_df(
        spark, by_hand.expected_archive_rows(snapshots), spec.archive_schema
    )
    jobs.backfill_history(archive_df.filter("month(run_ts) < 6"), store, spec)
    jobs.run_backlog(archive_df, store, spec)
    jobs.repair_history(store, spec)
    assert_same_rows(
        store.read(HISTORY), by_hand.expected_history_after_runs(snapshots)
    )
    assert_same_rows(
        store.read(QUARANTINE), by_hand.expected_quarantine_rows(snapshots)
    )
