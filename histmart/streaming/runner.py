"""Exactly-once micro-batch writes to a table store."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from histmart.errors import RunOrderError
from histmart.sources.files import FILE_COL, validate_source_files, with_file_path
from histmart.sources.store import Draft, TableStore

Merge = Callable[[DataFrame, Draft], None]


def read_landing(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that land in ``path``, using an explicit schema.

    Each row carries its file path so ``start_merge_query`` can reject files with missing columns.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return with_file_path(reader.parquet(path))


def select_stream_columns(stream: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` from a stream, keeping the source file column if present."""
    return stream.select(*columns, *({FILE_COL} & set(stream.columns)))


def start_merge_query(
    stream: DataFrame,
    store: TableStore,
    name: str,
    merge_batch: Merge,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that merges each batch into a draft with ``merge_batch`` and publishes it.

    The batch ID is published together with the batch's changes. If the query stops after that but
    before Spark commits the batch, the batch is skipped on restart. The Spark checkpoint is kept
    inside the store so that the two stay in sync.

    Args:
        trigger_interval: The time between batches, such as ``"5 minutes"``. If omitted, the query
            processes all available data and stops.
    """
    progress_key = f"last_batch:{name}"

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        with store.publish() as draft:
            last_batch_id = draft.progress.get(progress_key, -1)
            if batch_id not in (last_batch_id, last_batch_id + 1):
                raise RunOrderError(
                    f"batch {batch_id} does not follow published batch {last_batch_id}"
                )
            if batch_id > last_batch_id:
                merge_batch(validate_source_files(batch), draft)
                draft.progress[progress_key] = batch_id

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(publish_batch)
        .option("checkpointLocation", f"{store.path}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )


def get_affected_partitions(df: DataFrame, partition_expr: Column) -> set[str]:
    """Collect the distinct partition values in ``df``, bounded by the table's partition count."""
    return {
        label
        for (label,) in df.select(partition_expr.cast("string")).distinct().collect()
    }


def rewrite_partitions(
    draft: Draft,
    table: str,
    df: DataFrame,
    partition_expr: Column,
    partitions: set[str],
) -> None:
    """Overwrite the rows returned by ``draft.read(table, partitions)`` with ``df``."""
    draft.replace(
        table, df, partition_expr, keep=draft.partitions(table) - partitions - {None}
    )
