"""Table names, partitioning and job progress tracking for the history and mart stores."""

import logging
from collections.abc import Collection, Sequence
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from histmart.errors import RunOrderError
from histmart.functions.dates import month_start, next_month_start, timestamp_literal
from histmart.operators.snapshots import run_table
from histmart.sources.store import Draft, Release, run_label
from histmart.spec import HistorySpec

_log = logging.getLogger(__name__)

# History store tables.
HISTORY = "history"
QUARANTINE = "quarantine"
DELETED_VERSIONS = "deleted_versions"
RESTATEMENTS = "restatements"
REVISED_KEYS = "revised_keys"

# Mart store tables, in addition to the mart's lookups and its own quarantine table.
FACT = "fact_versions"
CUSTOMERS = "dim_customer"
CALENDAR = "dim_date"
CUSTOMER_CHANGES = "customer_changes"
CUSTOMER_LOG = "customer_log"
PURGED_CUSTOMERS = "purged_customers"
RESOLVED_KEYS = "resolved_keys"
KEY_VIOLATIONS = "key_violations"

# Snapshot archive tables.
SNAPSHOTS = "snapshots"
BROKEN_RECORDS = "broken_records"
CHANGE_FEED = "change_feed"

# Tables that any store may contain.
EARLIER_RUNS = "earlier_runs"
ERASURES = "erasures"
SET_ASIDE_ROWS = "set_aside"

OPEN_PARTITION = "open"

# Release metadata lists the latest runs, one to two times this many. Older runs move to a table.
RECENT_RUNS = 1000
# A mart that is more than this many revisions behind is fully rebuilt.
_REVISIONS_WITH_KEYS = 1000


def finished_runs(release: Release) -> list[datetime]:
    """Return a release's most recent finished runs, in order. Use ``all_runs`` for the full set."""
    return [datetime.fromisoformat(run) for run in release.progress.get("runs", [])]


def all_runs(release: Release, column_name: str = "run") -> DataFrame:
    """Return all of a release's finished runs as a DataFrame with one column, ``column_name``."""
    recent = run_table(release.spark, finished_runs(release), column_name)
    return (
        recent.union(release.read(EARLIER_RUNS)) if EARLIER_RUNS in release else recent
    )


def has_finished(release: Release, run_ts: datetime) -> bool:
    """Return whether the release contains the results of the run at ``run_ts``."""
    recent = finished_runs(release)
    if EARLIER_RUNS in release and run_ts < recent[0]:
        return (
            not all_runs(release)
            .filter(F.col("run") == timestamp_literal(run_ts))
            .isEmpty()
        )
    return run_ts in recent


def record_runs(draft: Draft, runs: DataFrame | Sequence[datetime]) -> None:
    """Set the draft's finished runs. The timestamps in ``runs`` must be distinct."""
    if not isinstance(runs, DataFrame):
        runs = run_table(draft.spark, runs, "run")
    runs = runs.toDF("run")
    recent = sorted(run for (run,) in runs.orderBy(F.desc("run")).take(RECENT_RUNS))
    if len(recent) == RECENT_RUNS:
        draft.replace(
            EARLIER_RUNS, runs.filter(F.col("run") < timestamp_literal(recent[0]))
        )
    else:
        draft.drop(EARLIER_RUNS)
    draft.progress["runs"] = [run.isoformat() for run in recent]


def begin_run(draft: Draft, run_ts: datetime) -> bool:
    """Record a run in the draft. Returns False if the run has already finished."""
    finished = finished_runs(draft)
    if has_finished(draft, run_ts):
        _log.info("the run of %s has been finished before", run_ts)
        return False
    if finished and run_ts < finished[-1]:
        raise RunOrderError(
            f"the run of {run_ts} lies before the finished run of {finished[-1]}"
        )
    if len(finished) >= 2 * RECENT_RUNS:
        record_runs(draft, all_runs(draft))
    draft.progress.setdefault("runs", []).append(run_ts.isoformat())
    return True


def expire_run_logs(draft: Draft, spec: HistorySpec) -> None:
    """Drop the log table partitions of runs that are past the retention period."""
    runs = finished_runs(draft)
    if runs and (cutoff := spec.cutoff(runs[-1])):
        for log_table in (QUARANTINE, DELETED_VERSIONS, CUSTOMER_LOG):
            draft.drop_partitions(log_table, lambda run: run <= run_label(cutoff))


def is_validated(release: Release) -> bool:
    """Return whether a release, or a draft's base release, was marked validated when published.

    In a validated history or fact table, every key has consistent validity intervals. In a
    validated mart, all key constraints hold. Jobs can then skip unaffected monthly partitions.
    Any release published without ``mark_validated`` loses this guarantee.
    """
    return release.progress.get("sound_in") == release.number - isinstance(
        release, Draft
    )


def mark_validated(draft: Draft) -> None:
    """Mark the draft as validated. Call this as the last step of a job."""
    draft.progress["sound_in"] = draft.number


def revision(release: Release) -> int:
    """Return a history's count of retroactive changes, or the revision a mart is synced to."""
    return release.progress.get("revision", 0)


def mark_revised(
    draft: Draft, keys: DataFrame | None = None, undone: datetime | None = None
) -> None:
    """Record that the draft changes the history retroactively, so marts must reprocess it.

    Args:
        keys: The affected keys, if the revision is limited to them.
        undone: The earliest run that the draft rolls back.
    """
    new_revision = draft.progress["revision"] = revision(draft) + 1
    oldest_label = _revision_label(new_revision - _REVISIONS_WITH_KEYS)
    draft.drop_partitions(
        REVISED_KEYS, lambda label: keys is None or label < oldest_label
    )
    if keys is not None:
        draft.append(REVISED_KEYS, keys, _revision_label(new_revision))
    if undone:
        draft.progress.setdefault("rollbacks", []).append(
            [new_revision, undone.isoformat()]
        )


def revised_keys(history: Release, mart: Release) -> DataFrame | None:
    """Return the keys revised since the mart's last sync, if every pending revision lists them."""
    pending = {_revision_label(n + 1) for n in range(revision(mart), revision(history))}
    if pending and pending <= history.partitions(REVISED_KEYS):
        return history.read(REVISED_KEYS, pending).distinct()
    return None


def first_undone_run(history: Release, mart: Release) -> datetime | None:
    """Return the earliest run rolled back since the mart's last sync, if any."""
    rollbacks = history.progress.get("rollbacks", [])
    pending = [
        datetime.fromisoformat(run) for rev, run in rollbacks if rev > revision(mart)
    ]
    return min(pending, default=None)


def record_synced_revision(draft: Draft, history: Release) -> None:
    """Record that the mart draft is in sync with the given history release."""
    if finished_runs(draft) != finished_runs(history):
        draft.drop(EARLIER_RUNS)
        if EARLIER_RUNS in history:
            draft.replace(EARLIER_RUNS, history.read(EARLIER_RUNS))
    draft.progress["runs"] = list(history.progress.get("runs", []))
    draft.progress["revision"] = revision(history)


def version_partition(spec: HistorySpec) -> Column:
    """Return a version's partition value: its end month if closed, else ``OPEN_PARTITION``."""
    return F.coalesce(month_start(spec.valid_to).cast("string"), F.lit(OPEN_PARTITION))


def write_versions(
    draft: Draft,
    table: str,
    versions: DataFrame,
    spec: HistorySpec,
    *runs: datetime,
    notes: Sequence[str] = (),
    as_stored: bool = False,
) -> DataFrame:
    """Write a history or fact table, partitioned by ``version_partition``.

    Pass ``runs`` if ``versions`` differs from the stored table only by those runs' changes. Only
    versions matching ``in_affected_partitions`` are then written, and other partitions are left
    untouched. See ``Draft.replace`` for ``notes`` and the return value.

    Args:
        as_stored: Whether most versions are read directly from the table's files. If those files
            are already partitioned, the versions are written without a shuffle.
    """
    unaffected = _unaffected_partitions(draft, table, spec, runs)
    if unaffected:
        versions = versions.filter(in_affected_partitions(spec, *runs))
    rebalance = not as_stored or None in draft.partitions(table)
    return draft.replace(
        table, versions, version_partition(spec), unaffected, notes, rebalance
    )


def read_split_by_status(
    release: Release, table: str, spec: HistorySpec, partitions: Collection[str]
) -> DataFrame:
    """Read like ``Release.read``, for steps that process open and closed versions separately.

    Spark cannot tell which files contain open versions and would scan all of them for either
    status. Encoding the status in the query plan lets a filter on one prune the scan of the other.
    """
    if None in release.partitions(table) or release.patched(table):
        return release.read(table, partitions)
    end = spec.valid_to
    months = set(partitions) - {OPEN_PARTITION}
    open_df = release.read(table, set(partitions) - months).withColumn(
        end, timestamp_literal(None)
    )
    # Monthly partitions contain only closed versions. The coalesce just makes the end non-nullable.
    closed_df = release.read(table, months).withColumn(
        end, F.coalesce(end, timestamp_literal(datetime.max))
    )
    return open_df.union(closed_df)


def read_affected_partitions(
    release: Release,
    table: str,
    spec: HistorySpec,
    *runs: datetime,
    apart: bool = False,
) -> DataFrame:
    """Read only the partitions that ``write_versions`` would overwrite for ``runs``.

    If ``apart`` is set, they are read with ``read_split_by_status``.
    """
    affected = release.partitions(table) - _unaffected_partitions(
        release, table, spec, runs
    )
    return (
        read_split_by_status(release, table, spec, affected)
        if apart
        else release.read(table, affected)
    )


def in_affected_partitions(spec: HistorySpec, *runs: datetime) -> Column:
    """Return a predicate for versions that are open or end in a month the runs close or purge in."""
    lower, upper = (
        timestamp_literal(datetime.combine(d, time()))
        for d in _unaffected_month_range(spec, runs)
    )
    end = F.col(spec.valid_to)
    return end.isNull() | (end < lower) | (end >= upper)


def _revision_label(number: int) -> str:
    return f"{number:010d}"


def _unaffected_partitions(
    release: Release, table: str, spec: HistorySpec, runs: Sequence[datetime]
) -> set[str]:
    """Return the partitions the runs do not modify; empty until the table is fully partitioned."""
    partitions = release.partitions(table)
    if not runs or None in partitions:
        return set()
    lower, upper = _unaffected_month_range(spec, runs)
    unaffected = {
        month for month in partitions if lower.isoformat() <= month < upper.isoformat()
    }
    return unaffected if unaffected.isdisjoint(release.patched(table)) else set()


def _unaffected_month_range(
    spec: HistorySpec, runs: Sequence[datetime]
) -> tuple[date, date]:
    """Return the months between the latest retention cutoff and the earliest close time.

    The range is half-open and excludes the months that contain those two timestamps.
    """
    cutoff = spec.cutoff(max(runs))
    lower = next_month_start(cutoff) if cutoff else date.min
    return lower, spec.close_time(min(runs)).date().replace(day=1)
