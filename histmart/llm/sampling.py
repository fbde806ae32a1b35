"""Size-bounded, class-balanced sampling of labelled texts for classifier training."""

from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from histmart.operators.joins import join_lookup
from histmart.sources.staging import Staging


@dataclass(frozen=True)
class Sample:
    """Untruncated texts, their labels, and the sampling rate for each label."""

    texts: pa.Array
    labels: list
    rates: dict


def text_metadata_columns(text: Column) -> list[Column]:
    """Return the ``digest`` and ``bytes`` columns used in place of the text during sampling."""
    return [F.xxhash64(text).alias("digest"), F.octet_length(text).alias("bytes")]


def draw_sample(
    examples_df: DataFrame,
    docs: DataFrame,
    text: Column,
    max_rows: int,
    max_bytes: int,
    seed: int,
) -> Sample:
    """Sample up to ``max_rows`` distinct examples with at most ``max_bytes`` of text in total.

    ``examples_df`` has a ``label`` and the ``text_metadata_columns`` of texts in ``docs``. Each
    label gets about the same number of rows, or all of its rows if it has fewer. The sample depends
    on the seed and the texts, not on partitioning, and only the selected texts are shuffled.
    """
    selected, remaining_bytes = [], max_bytes
    for example in _take_round_robin(examples_df, max_rows, seed):
        if example.bytes <= remaining_bytes:
            selected.append(example)
            remaining_bytes -= example.bytes
    if not selected:
        return Sample(pa.array([], pa.string()), [], {})

    digests = pa.array([example.digest for example in selected], pa.int64())
    digests_df = F.broadcast(
        docs.sparkSession.createDataFrame(pa.table({"digest": digests}))
    )
    texts_df = docs.select(
        *text_metadata_columns(text), F.make_valid_utf8(text).alias("text")
    )
    matched = (
        texts_df.join(digests_df, "digest", "left_semi")
        .dropDuplicates(["digest"])
        .toArrow()
    )
    texts = (
        matched["text"].take(pc.index_in(digests, matched["digest"])).combine_chunks()
    )

    labels = [example.label for example in selected]
    label_counts = Counter(labels)
    return Sample(
        texts, labels, {e.label: label_counts[e.label] / e.class_size for e in selected}
    )


def _take_round_robin(examples_df: DataFrame, max_rows: int, seed: int) -> list:
    """Collect up to ``max_rows`` examples in seeded order, interleaving labels roughly evenly."""
    staging = Staging(examples_df.sparkSession)
    try:
        labelled_df = examples_df.select("label", "digest", "bytes").filter(
            "label IS NOT NULL"
        )
        distinct_df = staging.write(labelled_df.distinct())
        class_sizes_df = staging.write(
            distinct_df.groupBy("label").agg(F.count("*").alias("class_size"))
        )
        uniform = F.pmod(F.xxhash64(F.lit(seed), "digest"), 2**52) / 2**52
        ranked_df = join_lookup(distinct_df, class_sizes_df, ["label"]).withColumn(
            "place", uniform * F.col("class_size")
        )
        candidates_df = ranked_df.filter(F.col("place") <= max_rows)
        return (
            candidates_df.orderBy("place", "digest", "label").limit(max_rows).collect()
        )
    finally:
        staging.discard_all()
