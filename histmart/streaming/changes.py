"""Maintain dimension and history tables from a stream of out-of-order change events.

Ties between events with the same key and timestamp are broken by the greatest values, so
results are independent of arrival order, duplicates and batch boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from histmart.functions.dates import timestamp_literal
from histmart.functions.predicates import all_not_null
from histmart.operators.joins import join_lookup
from histmart.operators.rows import greatest_per_key, union_all
from histmart.operators.timeline import NEXT, merge_consecutive_rows, with_next
from histmart.sources.store import Draft, TableStore
from histmart.streaming import runner

# Each batch adds a folder to the change log. Above this count, the log is compacted and sorted
# by event time, which also lets later batches skip old files.
MOST_LOG_FOLDERS = 200

# The earliest event time for each key in a batch.
_SINCE_COL = "_since"


def stream_upsert(
    changes: DataFrame,
    store: TableStore,
    table: str,
    key: Sequence[str],
    at: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the latest change for each key into ``table``, by event-time column ``at``.

    If the table starts as a dimension without that column, any change overrides an existing row.
    Each batch writes only the rows that it changes.
    """

    def upsert_batch(batch_df: DataFrame, draft: Draft) -> None:
        batch_df = draft.stage(greatest_per_key(batch_df, key, [at]))
        if table not in draft:
            draft.replace(table, batch_df)
            return
        draft.redeclare(
            table, union_all([draft.read(table), batch_df], fill_missing=True).schema
        )
        existing_df = draft.stage(
            draft.read(table).join(batch_df, list(key), "left_semi")
        )
        latest_df = greatest_per_key(
            union_all([existing_df, batch_df], fill_missing=True), key, [at]
        )
        draft.patch(table, key, existing_df, latest_df)

    return runner.start_merge_query(changes, store, table, upsert_batch, every)


def stream_change_history(
    changes: DataFrame,
    store: TableStore,
    table: str,
    key: Sequence[str],
    at: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``table`` as an SCD Type 2 history of all changes, per ``versions_from_changes``.

    Events are retained in ``<table>_changes``, because one that repeats the previous values
    opens no version until a late event arrives between the two. Each batch recomputes a key's
    history only from that key's earliest event in the batch, and writes only the versions that
    change.
    """
    log_table = f"{table}_changes"

    def merge_batch(batch_df: DataFrame, draft: Draft) -> None:
        draft.declare(log_table, batch_df.schema)
        batch_df = draft.append(log_table, batch_df.filter(all_not_null([*key, at])))
        if table in draft:
            (min_event_ts,) = batch_df.select(F.min(at)).first()
            recent_log_df = draft.read(log_table).filter(
                F.col(at) >= timestamp_literal(min_event_ts)
            )
            first_changes_df = draft.stage(
                batch_df.groupBy(*key).agg(F.min(at).alias(_SINCE_COL))
            )
            affected_df = draft.stage(
                _get_affected_versions(draft.read(table), first_changes_df, key)
            )
            rebuilt_df = _rebuild_versions(
                affected_df,
                join_lookup(recent_log_df, first_changes_df, key, "inner"),
                key,
                at,
            )
            draft.patch(
                table, [*key, "valid_from"], affected_df.drop(_SINCE_COL), rebuilt_df
            )
        else:
            draft.replace(table, versions_from_changes(batch_df, key, at))
        if len(draft.paths(log_table)) > MOST_LOG_FOLDERS:
            draft.replace(log_table, draft.read(log_table).orderBy(at))

    return runner.start_merge_query(changes, store, table, merge_batch, every)


def versions_from_changes(changes: DataFrame, key: Sequence[str], at: str) -> DataFrame:
    """Build a gapless history in which each value change closes a version and opens the next."""
    value_cols = [name for name in changes.columns if name not in (*key, at)]
    versions_df = merge_consecutive_rows(
        greatest_per_key(changes, [*key, at], value_cols), key, at, value_cols
    )
    return with_next(versions_df, key, at, at).select(
        *key,
        *value_cols,
        F.col(at).alias("valid_from"),
        F.col(f"{NEXT}.{at}").alias("valid_to"),
    )


def _get_affected_versions(
    history: DataFrame, first_changes_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the versions that had not ended before their key's earliest change in the batch."""
    matched_df = join_lookup(history, first_changes_df, key, "inner")
    return matched_df.filter(
        F.isnull("valid_to") | (F.col("valid_to") >= F.col(_SINCE_COL))
    )


def _rebuild_versions(
    affected_df: DataFrame, log_df: DataFrame, key: Sequence[str], at: str
) -> DataFrame:
    """Recompute the affected versions by replaying the change log, including the current batch."""
    initial_state_df = affected_df.filter(F.col("valid_from") < F.col(_SINCE_COL)).drop(
        "valid_to"
    )
    replay_df = log_df.filter(F.col(at) >= F.col(_SINCE_COL))
    changes_df = replay_df.unionByName(
        initial_state_df.withColumnRenamed("valid_from", at)
    )
    return versions_from_changes(changes_df.drop(_SINCE_COL), key, at)
