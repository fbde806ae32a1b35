"""Tests that streaming output is independent of arrival order, batching and restarts."""

import random
from collections import Counter
from datetime import timedelta
from itertools import count, groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from histmart import TableStore, sales
from histmart.plans.layout import (
    CUSTOMERS,
    FACT,
    HISTORY,
    QUARANTINE,
    SNAPSHOTS,
    revised_keys,
)
from histmart.sources.store import run_label
from histmart.streaming import changes, facts, snapshots
from histmart.streaming.runner import read_landing
from tests import by_hand
from tests.comparison import assert_same_rows
from tests.reads import recorded_scans
from tests.samples import (
    COLOUR,
    ITEM_MART,
    ITEMS,
    arrow_table,
    at,
    make_df,
    item_version,
)

START = at("2025-03-09 02:00")
KEY = ["entity_id"]


@pytest.fixture
def land(spark, tmp_path):
    """Provide a helper that writes a new landing file and returns a new stream over all files."""
    landing_dir = tmp_path / "landing"
    file_counter = count()
    landing_dir.mkdir()

    def land_rows(rows, schema):
        pq.write_table(
            arrow_table(rows, schema), landing_dir / f"{next(file_counter)}.parquet"
        )
        return read_landing(spark, str(landing_dir), schema, files_per_batch=1)

    return land_rows


def make_correction_batches(seed: int) -> list[list[tuple]]:
    """Generate three correction batches with ties and duplicates; the last has a single key."""
    choose = random.Random(seed).choice
    timestamps = [START + timedelta(seconds=20 * step) for step in range(25)]
    return [
        [
            (choose(keys), choose([None, "a", "a", "b"]), choose(timestamps))
            for _ in range(size)
        ]
        for keys, size in [([None, *range(9)], 60), ([None, *range(12)], 40), ([3], 4)]
    ]


def deduplicate_corrections(batches: list[list[tuple]]) -> list[tuple]:
    """Return one correction per non-null key and timestamp, sorted, keeping the greatest email."""
    rows = [row for batch in batches for row in batch if row[0] is not None]
    rows.sort(key=lambda row: (row[0], row[2], row[1] or ""))
    return list({(key, ts): (key, email, ts) for key, email, ts in rows}.values())


def test_late_changes_are_merged_into_history_by_event_time(store, land, monkeypatch):
    monkeypatch.setattr(changes, "MOST_LOG_FOLDERS", 1)
    batches = make_correction_batches(1)
    for batch in batches:
        stream = land(batch, sales.CORRECTION_SCHEMA)
        query = changes.stream_change_history(
            stream, store, "emails", KEY, "changed_at"
        )
        query.awaitTermination()
    versions = [
        next(group)
        for _, group in groupby(deduplicate_corrections(batches), lambda row: row[:2])
    ]
    expected = [
        (*row, next_row[2] if next_row[0] == row[0] else None)
        for row, next_row in zip(versions, [*versions[1:], (None,)], strict=True)
    ]
    assert_same_rows(store.read("emails"), expected)
    assert len(store.latest().paths("emails_changes")) == 1


def test_snapshot_history_is_correct_after_each_batch(store, land):
    runs = [START + timedelta(days=days) for days in (0, 1, 200, 300, 400)]
    rows = by_hand.expected_archive_rows(by_hand.random_snapshots(runs))
    late_rows = rows[::4]
    on_time_rows = [row for index, row in enumerate(rows) if index % 4]
    batches = [
        [row for row in on_time_rows if row[-1] != runs[3]],
        [row for row in on_time_rows if row[-1] == runs[3]],
        [row for row in late_rows if row[-1] >= runs[2]],
        [row for row in late_rows if row[-1] == runs[1]],
    ]
    landed = {}
    for batch in batches:
        stream = land(batch, ITEMS.archive_schema)
        snapshots.stream_snapshot_history(stream, store, ITEMS).awaitTermination()
        for *row, run_ts in batch:
            landed.setdefault(run_ts, []).append(tuple(row))
        assert_same_rows(
            store.read(HISTORY), by_hand.expected_history_after_runs(landed)
        )
        unexpired = {run_ts: landed[run_ts] for run_ts in landed if run_ts >= runs[2]}
        assert_same_rows(
            store.read(QUARANTINE), by_hand.expected_quarantine_rows(unexpired)
        )


def test_batch_scans_only_required_run_and_month_partitions(spark, store, land):
    runs = [START + timedelta(days=days) for days in (0, 1, 70, 71)]
    landed = by_hand.random_snapshots(runs[:3])
    landed[runs[2]] += [
        (50, None, None),
        (50, None, None),
        (51, "red", None),
        (51, "blue", None),
    ]
    # A new conflict with a duplicate row, another row for an existing conflict, a new key
    # and a null key.
    late = [
        (50, None, None),
        (50, "", None),
        (51, "red", None),
        (52, "red", None),
        (None, "", ""),
    ]
    next_batch = {runs[2]: late, runs[3]: landed[runs[0]]}

    def process_batch(rows_by_run):
        stream = land(by_hand.expected_archive_rows(rows_by_run), ITEMS.archive_schema)
        with recorded_scans(spark) as scans:
            snapshots.stream_snapshot_history(stream, store, ITEMS).awaitTermination()
        return scans, store.latest()

    # A new run's rows are scanned three times: for the run timestamp, states and rejected rows.
    scans, first_release = process_batch(landed)
    assert max(map(scans.most, first_release.paths(SNAPSHOTS))) == 3
    process_batch({})
    scans, second_release = process_batch(next_batch)
    assert (
        max(map(scans.most, second_release.paths(SNAPSHOTS, [run_label(runs[3])]))) == 3
    )
    assert max(map(scans.most, first_release.paths(HISTORY, ["2025-03-01"]))) == 0

    landed |= {runs[2]: landed[runs[2]] + late, runs[3]: next_batch[runs[3]]}
    assert_same_rows(store.read(HISTORY), by_hand.expected_history_after_runs(landed))
    assert_same_rows(store.read(QUARANTINE), by_hand.expected_quarantine_rows(landed))
    assert_same_rows(
        revised_keys(second_release, first_release), [(50,), (51,), (52,), (None,)]
    )


def count_rows_written(store: TableStore) -> int:
    """Count the rows in all files written by the store's latest release."""
    folders = Path(store.path).glob(f"*/{store.latest().number:08d}-*")
    return sum(
        pq.read_metadata(f).num_rows
        for path in folders
        for f in path.rglob("*.parquet")
    )


@pytest.mark.parametrize(
    ("stream", "rows_per_key"),
    [(changes.stream_upsert, 1), (changes.stream_change_history, 3)],
)
def test_correction_batch_writes_only_affected_keys(store, land, stream, rows_per_key):
    for email, keys, day in (("a", range(2000), 0), ("b", range(0, 2000, 200), 1)):
        rows = [(key, email, START + timedelta(days=day)) for key in keys]
        corrections_df = land(rows, sales.CORRECTION_SCHEMA)
        stream(corrections_df, store, "t", KEY, "changed_at").awaitTermination()
    assert count_rows_written(store) == 10 * rows_per_key
    assert store.read("t").filter("email = 'b'").count() == 10


def test_landing_file_missing_tracked_column_is_rejected(spark, store, land, tmp_path):
    land([(1, "red", None, START)], ITEMS.archive_schema)
    land([(2, "red", START)], ITEMS.without("owner").archive_schema)
    stream = read_landing(spark, str(tmp_path / "landing"), ITEMS.archive_schema)
    with pytest.raises(
        StreamingQueryException, match="column owner is missing in .*1.parquet"
    ):
        snapshots.stream_snapshot_history(stream, store, ITEMS).awaitTermination()
    assert store.latest().number == 0


def test_snapshot_stream_rejects_externally_built_history(spark, store, land):
    with store.publish() as draft:
        draft.replace(
            HISTORY, make_df(spark, [item_version(1, "a", START)], ITEMS.history_schema)
        )
    stream = land([(2, "b", None, START)], ITEMS.archive_schema)
    with pytest.raises(StreamingQueryException, match="built itself"):
        snapshots.stream_snapshot_history(stream, store, ITEMS).awaitTermination()


def test_stale_checkpoint_fails_instead_of_skipping_batches(store, land):
    with store.publish() as draft:
        draft.progress["last_batch:dim"] = 7
    stream = land(make_correction_batches(0)[0], sales.CORRECTION_SCHEMA)
    with pytest.raises(
        StreamingQueryException, match="does not follow published batch 7"
    ):
        changes.stream_upsert(
            stream, store, "dim", KEY, "changed_at"
        ).awaitTermination()


def test_fact_load_keeps_max_row_hash_regardless_of_arrival_order(spark, store, land):
    tied = sorted((item_version(1, c, START) for c in "abc"), key=lambda row: row[-1])
    existing = item_version(2, "a", START)
    new = item_version(3, "a", at("2025-07-01"))
    with store.publish() as draft:
        draft.replace(
            FACT, make_df(spark, [(2, START)], "id long, valid_from timestamp_ntz")
        )
        draft.replace(COLOUR.table, make_df(spark, [], "colour_id long, colour string"))
    for batch in (
        [tied[1], existing, new],
        [tied[2], item_version(None, "a", START)],
        [tied[0]],
    ):
        stream = land(batch, ITEMS.history_schema)
        facts.stream_fact_load(stream, store, ITEM_MART).awaitTermination()
    additions_df = store.read(facts.FACT_ADDITIONS).select("id", "row_hash")
    assert_same_rows(additions_df, [(1, tied[2][-1]), (3, new[-1])])

    with store.publish() as draft:
        draft.replace(FACT, draft.read(facts.FACT_ADDITIONS).filter("id = 3"))
    combined_df = facts.fact_with_additions(store.latest(), ITEM_MART)
    assert_same_rows(combined_df.select("id", "row_hash"), additions_df)


def test_batches_are_counted_exactly_once_across_restarts(spark, store, land):
    def run_monitor(target, stream):
        query = snapshots.stream_landing_monitor(
            stream, target, sales.HISTORY, "landed_at"
        )
        query.awaitTermination()

    def failing_audit(draft):
        raise OSError("stopped before publishing")

    minutes = [-11, -10, -1, 0, 0, 9, 45]
    rows = [
        {"run_ts": START, "landed_at": START + timedelta(minutes=n)} for n in minutes
    ]
    run_monitor(store, land(rows, sales.DELIVERY_SCHEMA))
    stream = land(rows, sales.DELIVERY_SCHEMA)
    with pytest.raises(StreamingQueryException, match="stopped before publishing"):
        run_monitor(TableStore(spark, store.path, audit=failing_audit), stream)
    run_monitor(store, stream)
    # Simulate a crash after publishing but before Spark records the batch in its commit log.
    for commit_file in ("1", ".1.crc"):
        Path(
            store.path, "_streams", snapshots.LANDING_COUNTS, "commits", commit_file
        ).unlink()
    run_monitor(store, stream)

    expected_counts = Counter(
        START + timedelta(minutes=n // 10 * 10) for n in minutes * 2
    )
    actual_df = store.read(snapshots.LANDING_COUNTS).select("window_start", "row_count")
    assert_same_rows(actual_df, list(expected_counts.items()))
