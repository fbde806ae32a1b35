"""Tests for the history operators against a reference implementation of the SCD2 rules."""

from dataclasses import replace
from datetime import timedelta
from itertools import combinations, islice, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from histmart import sales
from histmart.errors import RunOrderError
from histmart.operators import versions
from histmart.operators.history import apply_snapshot, versions_to_insert
from histmart.operators.repair import repair_intervals, migrate_tracked_columns
from histmart.operators.snapshots import (
    distinct_runs,
    iter_sorted_runs,
    deduplicate_snapshot,
    run_calendar,
    run_table,
)
from histmart.plans import layout
from histmart.plans.history import run_history
from tests import by_hand
from tests.comparison import assert_same_rows
from tests.samples import ITEMS, at, make_df, item_version

RUNS = [
    at(f"{day} 06:00")
    for day in ("2025-01-06", "2025-03-03", "2025-06-02", "2026-03-09")
]

GAPLESS = replace(ITEMS, close_offset=timedelta(0), retention=None)

# Possible snapshot contents for a key: no rows, one row, duplicate rows, or conflicting rows.
SNAPSHOT_CASES = [
    [],
    ["red"],
    ["blue"],
    ["red", "red"],
    ["red", "blue"],
    [None, "NULL"],
]


def make_history_df(spark, rows):
    return make_df(spark, rows, ITEMS.history_schema)


@pytest.mark.usefixtures("as_if_large")
def test_run_on_corrupt_histories_matches_reference(spark, store):
    version_pool = list(product(["red", "blue", "green"], RUNS[:2], [None, RUNS[1]]))
    history_cases = [
        subset for size in range(4) for subset in combinations(version_pool, size)
    ]
    cases = [
        (None, (version_pool, ["red"])),
        *enumerate(product(history_cases, [*SNAPSHOT_CASES, ["green"]])),
    ]
    history = [
        item_version(key, *version) for key, (rows, _) in cases for version in rows
    ]
    history += history[::7] + [
        item_version(-1, f"shade {n}", RUNS[1]) for n in range(100)
    ]
    snapshot = [
        (key, colour, None) for key, (_, colours) in cases for colour in colours
    ]
    snapshot.append((-1, "shade 50", None))

    snapshot_df = make_df(spark, snapshot, ITEMS.source)
    actual = apply_snapshot(
        make_history_df(spark, history), snapshot_df, ITEMS, RUNS[2]
    ).collect()
    assert_same_rows(
        actual, by_hand.expected_history_after_run(history, snapshot, RUNS[2])
    )
    assert_same_rows(
        apply_snapshot(make_history_df(spark, actual), snapshot_df, ITEMS, RUNS[2]),
        actual,
    )

    with store.publish() as draft:
        layout.write_versions(
            draft, layout.HISTORY, make_history_df(spark, history), ITEMS
        )
    run_history(snapshot_df, store, ITEMS, RUNS[2])
    assert_same_rows(store.read(layout.HISTORY), actual)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.dictionaries(
            st.integers(0, 30), st.none() | st.text("ab ", max_size=1), min_size=12
        ),
        min_size=len(RUNS),
        max_size=len(RUNS),
    )
)
def test_apply_snapshot_matches_stepwise_operators(spark, colours_by_run):
    *earlier_snapshots, latest_rows = (
        [(k, c, None) for k, c in colours.items()] for colours in colours_by_run
    )
    history = make_history_df(
        spark,
        by_hand.expected_history_after_runs(
            dict(zip(RUNS[:-1], earlier_snapshots, strict=True))
        ),
    )
    snapshot = make_df(spark, latest_rows, ITEMS.source)
    run_ts = RUNS[-1]

    stepwise_df = history.union(versions_to_insert(history, snapshot, ITEMS, run_ts))
    stepwise_df = versions.close_superseded(
        make_history_df(spark, stepwise_df.collect()), ITEMS, run_ts
    )
    stepwise_df = versions.close_absent(stepwise_df, snapshot, ITEMS, run_ts)
    actual = apply_snapshot(history, snapshot, ITEMS, run_ts).collect()

    assert_same_rows(versions.purge_expired(stepwise_df, ITEMS, run_ts), actual)
    assert_same_rows([row[:3] for row in actual if row.valid_to is None], latest_rows)


def test_close_superseded_keeps_latest_version_open_when_fingerprint_repeats(spark):
    close_ts = ITEMS.close_time(RUNS[2])
    stored = [
        item_version(1, colour, run_ts)
        for colour, run_ts in zip(["red", "blue", "red"], RUNS)
    ]
    actual = versions.close_superseded(make_history_df(spark, stored), ITEMS, RUNS[2])
    expected_intervals = [(RUNS[0], close_ts), (RUNS[1], close_ts), (RUNS[2], None)]
    assert_same_rows(actual.select("valid_from", "valid_to"), expected_intervals)


def test_second_deletion_preserves_earlier_valid_to(spark):
    closed_version = item_version(1, "red", RUNS[0], RUNS[1])
    open_version = item_version(1, "red", RUNS[2])
    history = make_history_df(spark, [closed_version, open_version])
    empty_snapshot = make_df(spark, [], ITEMS.source)
    expected = [
        closed_version,
        item_version(1, "red", RUNS[2], ITEMS.close_time(RUNS[3])),
    ]
    assert_same_rows(
        versions.close_absent(history, empty_snapshot, ITEMS, RUNS[3]), expected
    )
    assert_same_rows(versions.close_listed(history, history, ITEMS, RUNS[3]), expected)


def test_purge_includes_retention_cutoff_and_keeps_open_versions(spark):
    cutoff = RUNS[3] - timedelta(days=365)
    end_times = [cutoff, cutoff + timedelta(microseconds=1), None]
    stored = [
        item_version(key, "red", RUNS[0], end) for key, end in enumerate(end_times)
    ]
    assert_same_rows(
        versions.purge_expired(make_history_df(spark, stored), ITEMS, RUNS[3]),
        stored[1:],
    )


def test_rejects_snapshot_row_with_null_run_timestamp(spark):
    archive = make_df(spark, [(1, "red", None, None)], ITEMS.archive_schema)
    with pytest.raises(RunOrderError):
        list(iter_sorted_runs(distinct_runs(archive, ITEMS)))


def test_supports_large_number_of_runs(spark, store):
    first_run_ts = at("2025-01-01")
    run_count = 120_000
    runs = spark.range(run_count).selectExpr(
        f"TIMESTAMP_NTZ '{first_run_ts}' + make_dt_interval(0, 0, id)"
    )
    gaps_df = run_calendar(runs, ITEMS).selectExpr(
        "run_ts - _previous_run", "_next_run - run_ts"
    )
    minute = timedelta(minutes=1)
    expected = [(None, minute, 1), (minute, minute, run_count - 2), (minute, None, 1)]
    assert_same_rows(gaps_df.toDF("back", "on").groupBy("back", "on").count(), expected)

    with store.publish() as draft:
        layout.record_runs(draft, runs)
        assert not layout.begin_run(draft, first_run_ts)
        assert layout.begin_run(draft, first_run_ts + run_count * minute)
    recorded_runs = layout.all_runs(store.latest())
    assert len(layout.finished_runs(store.latest())) == layout.RECENT_RUNS + 1
    assert recorded_runs.count() == run_count + 1
    assert list(islice(iter_sorted_runs(recorded_runs), 2500)) == [
        first_run_ts + n * minute for n in range(2500)
    ]


def test_fingerprints_are_not_recomputed_from_cast_values(spark):
    with pytest.raises(ValueError, match="ping_result"):
        migrate_tracked_columns(
            make_df(spark, [], sales.HISTORY.history_schema),
            sales.HISTORY.without("ping_date"),
        )


def test_repair_never_inverts_intervals_and_is_idempotent(spark):
    next_run_ts = RUNS[0] + timedelta(seconds=20)
    stored = [item_version(1, "red", RUNS[0]), item_version(1, "blue", next_run_ts)]
    repaired_rows = [item_version(1, "red", RUNS[0], RUNS[0]), stored[1]]
    first_pass_df = repair_intervals(make_history_df(spark, stored), ITEMS)
    assert_same_rows(
        first_pass_df, [(*repaired_rows[0], True), (*repaired_rows[1], False)]
    )
    second_pass_df = repair_intervals(make_history_df(spark, repaired_rows), ITEMS)
    assert_same_rows(second_pass_df, [(*row, False) for row in repaired_rows])
