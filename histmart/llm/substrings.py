"""Exact substring deduplication across documents, using a distributed suffix array.

Only suffixes with the same first ``width`` bytes need to be sorted together, and those share an
anchor (see ``fragments``). Spark therefore partitions the suffixes by anchor, and each task sorts
its partition with the difference-cover algorithm and compares adjacent prefixes:

1. Shuffle only the anchors. A suffix whose anchor appears in no other document cannot match, and
   is filtered out before any text is shuffled.
2. Shuffle the remaining suffixes as fragments and sort them. Among equal prefixes, keep those
   from the earliest document and mark the rest as duplicates.
3. Sort the suffixes of a hot anchor in separate splits first, then compare the survivors in
   further passes. A passage that occurs in a billion documents needs three passes.
4. Merge the duplicate ranges into spans and join them back to their documents.

Hashes only determine which suffixes are compared. Matching uses the bytes, so the result is exact.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from histmart.llm import fragments
from histmart.llm.arrays import text_slices
from histmart.llm.columns import (
    BATCH_BYTES,
    let,
    map_batches,
    quoted_col,
    stashed_name,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from histmart.llm.fragments import (
    FRAGMENT_SCHEMA,
    COMPARISON_SCHEMA,
    LOCATION_LIST_SCHEMA,
    LOCATION_SCHEMA,
    SPAN_LIST_SCHEMA,
    SPAN_SCHEMA,
)
from histmart.llm.parcels import Batches, read_partition, shuffle_records
from histmart.llm.phases import PhasedStaging, write_result
from histmart.operators.joins import join_lookup

# Skew detection: sample one in _SAMPLE_STEP documents and broadcast up to _MAX_HOT_ANCHORS anchors
# seen at least _HOT_ANCHOR_THRESHOLD times. This affects partitioning only, not the result.
_SAMPLE_STEP = 64
_HOT_ANCHOR_THRESHOLD = 32
_MAX_HOT_ANCHORS = 1_000_000
# Anchor hash bits kept in addition to those needed to select a partition.
_ANCHOR_BITS = 30

# Matches a truncated UTF-8 sequence at the start or end of a byte string.
_PARTIAL_UTF8_CHAR = (
    r"\A[\x80-\xBF]+|([\xC0-\xFF]|[\xE0-\xFF][\x80-\xBF]|[\xF0-\xFF][\x80-\xBF]{2})\z"
)


@dataclass(frozen=True)
class PartitionConfig:
    """Partition sizing options. These do not affect the result.

    Attributes:
        task_bytes: Approximate bytes of text whose anchors or fragments one task processes.
        group_size: Approximate maximum number of fragments compared together; must be at least 2.
    """

    task_bytes: int = 16 * 2**20
    group_size: int = 256


def find_repeated_passages(
    docs: DataFrame,
    width: int = 50,
    key: str = "doc_id",
    text: str = "text",
    sizes: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Add the repeated ``spans`` of each text's UTF-8 bytes, and the remaining ``kept_bytes``.

    A byte is repeated if it lies in a ``width``-byte substring that also occurs in a document with
    a smaller integer key. Spans are maximal runs of such bytes, with zero-based ``start`` and
    exclusive ``end`` offsets. Matching uses the original text and never crosses document boundaries.

    Null text is treated as empty. Repeats within a document, or among rows with the same key, are
    kept. Rows with a null key are excluded from matching.
    """
    annotated_df = _with_spans(docs, width, key, text, sizes)
    kept_bytes = F.array_join("kept_parts", "").cast("binary")
    return restore_columns(
        docs, annotated_df.withColumn("kept_bytes", kept_bytes), ["spans", "kept_bytes"]
    )


def remove_repeated_passages(
    docs: DataFrame,
    width: int = 50,
    key: str = "doc_id",
    text: str = "text",
    sizes: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Remove the ``find_repeated_passages`` spans from each text, preserving all rows and columns.

    Characters partially covered by a span are removed entirely. Texts without spans are unchanged.
    """
    annotated_df = _with_spans(docs, width, key, text, sizes)

    def trim_partial_chars(part: Column) -> Column:
        trimmed = F.regexp_replace(
            F.decode(part.cast("binary"), "ISO-8859-1"), _PARTIAL_UTF8_CHAR, ""
        )
        return F.coalesce(
            F.try_validate_utf8(part), F.encode(trimmed, "ISO-8859-1").cast("string")
        )

    remaining_text = F.array_join(F.transform("kept_parts", trim_partial_chars), "")
    stashed_text_col = stashed_name(docs, text)
    deduped_text = F.when(F.size("spans") > 0, remaining_text).otherwise(
        F.col(stashed_text_col)
    )
    return restore_columns(
        docs, annotated_df.withColumn(stashed_text_col, deduped_text), []
    )


def _with_spans(
    docs: DataFrame, width: int, key: str, text: str, sizes: PartitionConfig
) -> DataFrame:
    """Stash the input columns and add the repeated ``spans`` and the ``kept_parts`` around them."""
    if width < 1 or sizes.group_size < 2:
        raise ValueError("the width must be at least 1 and the group size at least 2")
    doc_id = quoted_col(key).cast("long")
    content = text_or_empty(text).cast("binary")
    stashed_df = stash_columns(
        docs, doc=doc_id, text=content, row=F.xxhash64(doc_id, content)
    )
    eligible_df = stashed_df.select("doc", "row", "text").where(
        F.col("doc").isNotNull() & (F.length("text") >= width)
    )
    staging = PhasedStaging(docs.sparkSession)
    try:
        spans_df = write_result(
            _RepeatedSpanJob(eligible_df, width, sizes, staging).spans()
        )
    finally:
        staging.discard_all()

    annotated_df = join_lookup(stashed_df, spans_df, ["doc", "row"])
    annotated_df = annotated_df.withColumn("spans", F.coalesce("spans", F.array()))
    starts = F.concat(F.array(F.lit(0)), "spans.end")
    ends = F.concat("spans.start", F.array(F.length("text")))

    def extract_kept_parts(data: Column) -> Column:
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )

    return annotated_df.withColumn("kept_parts", let(F.col("text"), extract_kept_parts))


class _RepeatedSpanJob:
    """Multi-phase job that finds repeated spans in ``docs`` (``doc``, ``row``, binary ``text``)."""

    def __init__(
        self, docs: DataFrame, width: int, sizes: PartitionConfig, phases: PhasedStaging
    ):
        self.docs = docs
        self.width = width
        self.sizes = sizes
        self.phases = phases
        self.partitions = self._partitions_for(docs, F.length("text"))
        self.anchor_bits = min(63, _ANCHOR_BITS + self.partitions.bit_length())

    def spans(self) -> DataFrame:
        """Return the list of repeated spans for each row that has any."""
        width = self.width
        locations_df = self.phases.write(self._shared_places())
        fragment_bytes = F.aggregate(
            "windows", F.lit(0).cast("long"), lambda acc, n: acc + n + width
        )

        def to_fragments(batches: Batches) -> Iterator[pa.RecordBatch]:
            for docs in _distinct_rows(batches):
                yield from fragments.extract_fragments(docs, width)

        # Materialize the join so its shuffle files are deleted before the fragment shuffle.
        candidates_df = self.phases.write(
            join_lookup(self.docs, locations_df, ["row"], "inner")
        )
        self.phases.discard(locations_df)
        passes = [
            self._sort(
                candidates_df,
                to_fragments,
                self._partitions_for(candidates_df, fragment_bytes),
            )
        ]
        self.phases.discard(candidates_df)
        while not (pending_df := passes[-1].where("text IS NOT NULL")).isEmpty():
            num_partitions = self._partitions_for(
                pending_df, width + 4 * F.size("starts")
            )
            passes.append(
                self._sort(
                    pending_df.select(FRAGMENT_SCHEMA.names), iter, num_partitions
                )
            )

        spans_df = (
            reduce(DataFrame.union, passes)
            .where("start IS NOT NULL")
            .select(SPAN_SCHEMA.names)
        )
        by_row_df = shuffle_records(
            spans_df,
            iter,
            SPAN_SCHEMA,
            "row",
            self._partitions_for(spans_df, F.lit(32)),
        )
        return map_batches(
            by_row_df,
            lambda batches: [
                fragments.merge_spans_by_row(read_partition(batches, SPAN_SCHEMA))
            ],
            from_arrow_schema(SPAN_LIST_SCHEMA),
        )

    def _partitions_for(self, df: DataFrame, row_bytes: Column) -> int:
        (total_bytes,) = df.agg(F.sum(row_bytes)).first()
        min_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return max(min_partitions, ceil((total_bytes or 0) / self.sizes.task_bytes))

    def _shared_places(self) -> DataFrame:
        """Return, per row, the locations of fragments whose anchor also occurs in another row."""
        width = self.width
        anchor_bits = self.anchor_bits
        group_size = self.sizes.group_size
        hot_anchors = self.docs.sparkSession.sparkContext.broadcast(self._hot_anchors())

        def extract_locations(batches: Batches) -> Iterator[pa.RecordBatch]:
            for docs in _distinct_rows(batches):
                locations = fragments.find_fragment_locations(docs, width, anchor_bits)
                split_counts = hot_anchors.value.reindex(
                    locations["group"].to_numpy(), fill_value=1
                )
                yield fragments.split_groups(locations, split_counts.to_numpy())

        def filter_shared(batches: Batches) -> Batches:
            return [
                fragments.filter_candidate_locations(
                    read_partition(batches, LOCATION_SCHEMA), group_size
                )
            ]

        by_anchor_df = shuffle_records(
            self.docs, extract_locations, LOCATION_SCHEMA, "group", self.partitions
        )
        by_row_df = shuffle_records(
            by_anchor_df, filter_shared, LOCATION_SCHEMA, "row", self.partitions
        )
        return map_batches(
            by_row_df,
            lambda batches: [
                fragments.group_locations_by_row(
                    read_partition(batches, LOCATION_SCHEMA)
                )
            ],
            from_arrow_schema(LOCATION_LIST_SCHEMA),
        )

    def _hot_anchors(self) -> pd.Series:
        """Estimate how many splits each hot anchor needs before the shuffle, indexed by anchor."""
        width = self.width
        anchor_bits = self.anchor_bits
        group_size = self.sizes.group_size

        def extract_anchors(batches: Batches) -> Iterator[pa.RecordBatch]:
            for docs in _distinct_rows(batches):
                yield fragments.find_fragment_locations(
                    docs, width, anchor_bits
                ).select(["group", "row"])

        sample_df = self.docs.where(F.pmod("row", _SAMPLE_STEP) == 0)
        grouped = map_batches(
            sample_df, extract_anchors, "group long, row long"
        ).groupBy("group")
        anchor_stats_df = grouped.agg(
            F.ceil(F.count("*") * _SAMPLE_STEP / group_size).alias("pieces"),
            (
                (F.count("*") >= _HOT_ANCHOR_THRESHOLD) & (F.min("row") < F.max("row"))
            ).alias("is_hot"),
        )
        hot_anchors_df = (
            anchor_stats_df.where("is_hot")
            .orderBy(F.desc("pieces"))
            .limit(_MAX_HOT_ANCHORS)
        )
        return hot_anchors_df.toArrow().to_pandas().set_index("group")["pieces"]

    def _sort(
        self,
        df: DataFrame,
        to_fragments: Callable[[Batches], Batches],
        num_partitions: int,
    ) -> DataFrame:
        """Run one suffix-sorting pass and stage the result as a ``COMPARISON_SCHEMA`` table."""
        width = self.width
        group_size = self.sizes.group_size
        comparisons_df = map_batches(
            shuffle_records(df, to_fragments, FRAGMENT_SCHEMA, "group", num_partitions),
            lambda batches: fragments.compare_fragments(
                read_partition(batches, FRAGMENT_SCHEMA), width, group_size
            ),
            from_arrow_schema(COMPARISON_SCHEMA),
        )
        return self.phases.write(comparisons_df)


def _distinct_rows(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield a partition's documents in small batches, deduplicated by ``row`` hash."""
    seen: set[int] = set()
    for batch in batches:
        row_hashes = batch["row"].to_pylist()
        unseen = {
            row_hash: i for i, row_hash in enumerate(row_hashes) if row_hash not in seen
        }
        seen.update(unseen)
        if len(unseen) < len(batch):
            batch = batch.take(np.fromiter(unseen.values(), np.int64))
        for batch_slice in text_slices(batch["text"], BATCH_BYTES):
            yield batch[batch_slice]
