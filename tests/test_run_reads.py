"""Tests for the reads a run uses to avoid redundant scans of the snapshot and stored versions."""

from dataclasses import replace

import pytest
from histmart.plans import layout
from histmart.plans.history import run_history
from histmart.plans.layout import CUSTOMERS, FACT, HISTORY
from tests import by_hand
from tests.comparison import assert_same_rows
from tests.samples import ITEMS, at, make_df, item_version

pytestmark = pytest.mark.usefixtures("as_if_large")

DAYS = [at(f"2025-01-0{day} 06:00") for day in (6, 7, 8)]
# Includes null keys and strings, duplicates, conflicts, and keys that are deleted and reinserted.
SNAPSHOTS = by_hand.random_snapshots(DAYS, seed=3)


@pytest.mark.parametrize("stored", ["by month", "patched", "without partitions"])
def test_read_split_by_status_preserves_valid_to(spark, store, stored):
    rows = [
        item_version(key, None, DAYS[0], end) for key, end in enumerate([None, *DAYS])
    ]
    versions_df = make_df(spark, rows, ITEMS.history_schema)
    month_partition = layout.version_partition(ITEMS)
    with store.publish() as draft:
        draft.replace(
            HISTORY,
            versions_df,
            None if stored == "without partitions" else month_partition,
        )
        if stored == "patched":
            rows = [
                item_version(0, None, DAYS[0], DAYS[1]),
                item_version(1, None, DAYS[0]),
            ]
            updated_df = make_df(spark, rows, ITEMS.history_schema)
            draft.patch(
                HISTORY, ITEMS.version_key, versions_df, updated_df, month_partition
            )
    release = store.latest()
    assert_same_rows(
        layout.read_split_by_status(
            release, HISTORY, ITEMS, release.partitions(HISTORY)
        ),
        rows,
    )
