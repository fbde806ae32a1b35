"""Row-by-row Python reference implementation of the history load, used to verify the jobs."""

import random
from collections import defaultdict
from datetime import datetime

from histmart.spec import HistorySpec
from tests.samples import ITEMS, digest


def expected_history_after_run(
    history: list, snapshot: list, run_ts: datetime, spec: HistorySpec = ITEMS
) -> list:
    """Return the history after one snapshot. Rows are tuples starting with a single-column key."""
    rows_by_key = defaultdict(set)
    for row in snapshot:
        if row[0] is not None:
            rows_by_key[row[0]].add(row)

    result, unchanged_keys = [], set()
    for *values, valid_from, valid_to, row_hash in history:
        key = values[0]
        if valid_to is None and len(rows_by_key[key]) <= 1:
            latest_start = max(other[-3] for other in history if other[0] == key)
            if valid_from == latest_start and any(
                digest(*row) == row_hash for row in rows_by_key[key]
            ):
                unchanged_keys.add(key)
            else:
                valid_to = run_ts - spec.close_offset
        result.append((*values, valid_from, valid_to, row_hash))
    for key, rows in rows_by_key.items():
        if len(rows) == 1 and key not in unchanged_keys:
            result += [(*row, run_ts, None, digest(*row)) for row in rows]

    cutoff = run_ts - spec.retention if spec.retention else datetime.min
    return [row for row in result if row[-2] is None or row[-2] > cutoff]


def expected_history_after_runs(
    snapshots: dict[datetime, list], spec: HistorySpec = ITEMS
) -> list:
    """Apply all snapshots in run order to an empty history and return the result."""
    history = []
    for run_ts in sorted(snapshots):
        history = expected_history_after_run(history, snapshots[run_ts], run_ts, spec)
    return history


def random_snapshots(
    runs: list[datetime], seed: int = 0, keys: int = 40
) -> dict[datetime, list]:
    """Generate ``ITEMS`` snapshots with deletes, reinserts, duplicates, conflicts and reverts."""
    choose = random.Random(seed).choice
    return {
        run_ts: [
            (
                key,
                choose(["red", "red", "blue", None, "NULL"]),
                choose(["ann"] * 5 + [None]),
            )
            for key in [None, *range(keys)]
            for _ in range(choose([0, 1, 1, 1, 2]))
        ]
        for run_ts in runs
    }


def expected_archive_rows(snapshots: dict[datetime, list]) -> list[tuple]:
    """Return all snapshot rows with their run timestamp appended."""
    return [(*row, run_ts) for run_ts, rows in snapshots.items() for row in rows]


def expected_quarantine_rows(snapshots: dict[datetime, list]) -> list[tuple]:
    """Return the ``expected_archive_rows`` with null or conflicting keys, appending the reason."""
    return [
        (*row, run_ts, "null_key" if row[0] is None else "conflict")
        for run_ts, rows in snapshots.items()
        for row in rows
        if row[0] is None or any(other[0] == row[0] and other != row for other in rows)
    ]
