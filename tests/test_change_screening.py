"""Tests that a run compares full rows only for keys that fingerprints flag as possibly changed."""

import pytest

from histmart.operators import history as scd2
from histmart.plans.history import run_history
from histmart.plans.layout import HISTORY, QUARANTINE
from tests.comparison import assert_same_rows
from tests.conftest import session_settings
from tests.samples import ITEMS, at, digest, make_df

FIRST = at("2025-01-06 06:00")
SECOND = at("2025-01-07 06:00")


@pytest.mark.parametrize("threshold", ["-1", "10k"], ids=["filter", "keys"])
def test_unchanged_keys_skip_full_row_comparison(spark, store, monkeypatch, threshold):
    rows = [(key, "red", None) for key in range(2000)]
    # Key 0 is updated, 1 is deleted, 2 is duplicated, and 3 has different rows with the same hash.
    conflicting_rows = [(3, "red", None), (3, "red", "NULL")]
    null_key_row = (None, "red", None)
    next_rows = [
        (0, "blue", None),
        rows[2],
        rows[2],
        *conflicting_rows,
        *rows[4:],
        (-1, "red", None),
        null_key_row,
    ]
    snapshot = make_df(spark, next_rows, ITEMS.source)
    run_history(make_df(spark, rows, ITEMS.source), store, ITEMS, FIRST)
    expected = scd2.apply_snapshot(store.read(HISTORY), snapshot, ITEMS, SECOND)
    detect_changes = scd2.detect_changes
    compared_counts = []

    def detect_changes_spy(history, incoming, spec):
        compared_counts.extend([history.count(), incoming.count()])
        return detect_changes(history, incoming, spec)

    monkeypatch.setattr(scd2, "detect_changes", detect_changes_spy)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        run_history(snapshot, store, ITEMS, SECOND)
    assert max(compared_counts) < 20
    assert_same_rows(store.read(HISTORY), expected)
    assert_same_rows(
        store.read(QUARANTINE).select(ITEMS.tracked), [*conflicting_rows, null_key_row]
    )


def test_non_canonical_fingerprint_marks_key_as_candidate(spark):
    hash_formatters = [
        str,
        str.upper,
        lambda text: text[1:],
        lambda text: "not hex",
        lambda text: None,
    ]
    stored = [
        (key, "red", None, FIRST, None, format_hash(digest(key, "red", None)))
        for key, format_hash in enumerate(hash_formatters)
    ]
    snapshot = make_df(spark, [row[:3] for row in stored], ITEMS.source)
    actual = scd2.find_candidate_changed_keys(
        make_df(spark, stored, ITEMS.history_schema), snapshot, ITEMS
    )
    assert_same_rows(actual, [(1,), (2,), (3,), (4,)])
