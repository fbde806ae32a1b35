"""Shuffle large numbers of small records as compressed Arrow batches.

A corpus yields one record every few bytes of text. As individual rows, they would need several
times the corpus size in shuffle space, so records with the same target partition are packed into
the binary ``parcel`` column of a single row.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from histmart.llm.arrays import mix64, find_runs
from histmart.llm.columns import map_batches

# Maximum number of target partitions per task, to avoid tiny batches. Larger partition counts
# use a multi-stage shuffle.
FAN_OUT = 1024

_BUFFER_BYTES = 8 * 2**20

Batches = Iterable[pa.RecordBatch]


def shuffle_records(
    df: DataFrame,
    to_records: Callable[[Batches], Batches],
    schema: pa.Schema,
    key: str,
    partitions: int,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Apply ``to_records`` to ``df`` and return compressed batches partitioned by a 64-bit key.

    A record's target partition depends only on its key and source partition, so partitioning is
    deterministic across task retries.
    """
    stride = 1
    while stride * fan_out < partitions:
        stride *= fan_out
    shuffled_df = _shuffle_stage(df, to_records, schema, key, partitions, stride)
    while stride := stride // fan_out:
        shuffled_df = _shuffle_stage(
            shuffled_df,
            lambda b: _deserialize_batches(b, schema),
            schema,
            key,
            partitions,
            stride,
        )
    return shuffled_df


def read_partition(packed_batches: Batches, schema: pa.Schema) -> pa.RecordBatch:
    """Deserialize a shuffled partition into a single record batch."""
    return pa.concat_batches(
        [
            pa.RecordBatch.from_pylist([], schema),
            *_deserialize_batches(packed_batches, schema),
        ]
    )


def _shuffle_stage(
    df: DataFrame,
    to_records: Callable[[Batches], Batches],
    schema: pa.Schema,
    key: str,
    partitions: int,
    stride: int,
) -> DataFrame:
    """Shuffle each record into the range of ``stride`` partitions containing its final one."""

    def pack_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        source_id = TaskContext.get().partitionId()
        compressor = zstandard.ZstdCompressor(level=1)
        for records in _coalesce_batches(
            batch.cast(schema) for batch in to_records(batches)
        ):
            final_ids = (
                mix64(records[key].to_numpy().view(np.uint64)) % partitions
            ).astype(np.int32)
            range_starts = final_ids - final_ids % stride
            target_ids = range_starts + source_id % np.minimum(
                stride, partitions - range_starts
            )
            order = np.argsort(
                target_ids.astype(np.min_scalar_type(partitions)), kind="stable"
            )
            records = records.take(order)
            target_ids = target_ids[order]
            starts, sizes = find_runs(target_ids)
            chunks = map(records.slice, starts, sizes)
            payloads = pa.array(
                [compressor.compress(chunk.serialize()) for chunk in chunks]
            )
            yield pa.record_batch(
                [target_ids[starts], payloads], ["partition", "parcel"]
            )

    packed_df = map_batches(df, pack_batches, "partition int, parcel binary")
    return packed_df.repartitionById(partitions, "partition")


def _coalesce_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BUFFER_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _deserialize_batches(
    packed_batches: Batches, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor()
    for batch in packed_batches:
        for payload in batch["parcel"]:
            message = pa.py_buffer(decompressor.decompress(payload.as_py()))
            yield pa.ipc.read_record_batch(message, schema)
