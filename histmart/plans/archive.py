"""Snapshot archive jobs: ingest delimited files and derive a change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from histmart.operators.replay import change_feed
from histmart.operators.snapshots import distinct_runs, deduplicate_snapshot
from histmart.plans.layout import BROKEN_RECORDS, CHANGE_FEED, SNAPSHOTS
from histmart.sources.files import RAW_RECORD, read_delimited
from histmart.sources.folders import Folder
from histmart.sources.store import TableStore, run_label_expr
from histmart.spec import HistorySpec


def ingest_deliveries(
    landing_path: str,
    store: TableStore,
    schema: StructType,
    run_column: str,
    **options: str
) -> list[str]:
    """Append new deliveries in ``landing_path`` to ``snapshots``, partitioned by run.

    A delivery is a subfolder of delimited text files. It must be complete when it appears and is
    ingested only once; late-arriving rows need a new delivery. Records that violate the schema or
    have no run timestamp are quarantined in ``broken_records``, with their source file and any
    fields that could be parsed.

    Args:
        options: Overrides for ``DELIMITED_OPTIONS``, such as a different ``sep``.

    Returns:
        The names of the deliveries ingested by this call.
    """
    folder = Folder(store.spark, landing_path)
    with store.publish() as draft:
        draft.declare(SNAPSHOTS, schema)
        ingested = draft.progress.get("deliveries", [])
        pending = sorted(set(folder.names()) - set(ingested))
        if pending:
            records_df = read_delimited(
                store.spark, [folder / name for name in pending], schema, **options
            )
            is_valid = F.isnull(RAW_RECORD) & F.isnotnull(run_column)
            run_label = run_label_expr(run_column)
            draft.append_sorted_out(
                SNAPSHOTS, records_df, run_label, BROKEN_RECORDS, accepted=is_valid
            )
            draft.progress["deliveries"] = ingested + pending
    return pending


def publish_change_feed(
    archive_df: DataFrame, store: TableStore, spec: HistorySpec
) -> None:
    """Publish the changes between consecutive snapshots to ``change_feed``, partitioned by run."""
    snapshots_df = deduplicate_snapshot(archive_df, spec, [spec.run_column])
    with store.publish() as draft:
        changes_df = change_feed(snapshots_df, spec, distinct_runs(archive_df, spec))
        draft.replace(CHANGE_FEED, changes_df, run_label_expr(spec.run_column))
