"""Near-duplicate clustering by weighted Jaccard similarity of word shingles.

1. Identical texts are collapsed into one node with a DartMinHash signature (see ``darts``).
2. Nodes that share an LSH band and match in enough signature coordinates are grouped into
   candidate clusters. The cutoff is low enough that false negatives are negligible.
3. Within each candidate cluster, exact similarity is computed on the texts to verify every match.

Both comparison steps use ``linking``, which bounds the group size in each task.
"""

from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from histmart.llm.arrays import binary_array, flatten_texts
from histmart.llm.columns import (
    map_texts,
    quoted_col,
    stashed_name,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from histmart.llm.darts import WeightedSets
from histmart.llm.linking import SimilarityClusterer
from histmart.llm.phases import PhasedStaging, write_result
from histmart.operators.joins import fits_broadcast, join_lookup, prefilter_by_keys

_COORDINATE_BYTES = 4
# Keep candidate pairs whose estimate is up to this many standard deviations below the threshold.
_MARGIN = 5


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the false negative rate is about two in a million for pairs at the
    threshold, and less than one in a billion for pairs with similarity 0.85.

    Attributes:
        shingle_words, threshold: Words per shingle, and the minimum weighted Jaccard similarity
            for two texts to match. Case and whitespace differences are ignored.
        bands, band_size: Number of LSH bands per signature, and coordinates per band.
        cell_rows, cell_bytes: Approximate row count and text size of each chunk of a group.
            These do not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 4
    seed: int = 0
    cell_rows: int = 128
    cell_bytes: int = 2 * 2**20

    @property
    def coordinates(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_size

    @property
    def fewest_agreements(self) -> int:
        """The minimum number of matching signature coordinates for a candidate pair."""
        expected = self.threshold * self.coordinates
        return ceil(expected - _MARGIN * sqrt(expected * (1 - self.threshold)))

    def sign(self, texts: pa.Array) -> list[pa.Array]:
        """Compute each text's MinHash signature as a single binary value."""
        shingle_sets = WeightedSets.of_shingles(texts, self.shingle_words)
        matrix = (
            shingle_sets.signatures(self.coordinates, self.seed)
            .astype("<u4")
            .view(np.uint8)
        )
        return [
            binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
        ]

    def match_signatures(self, signatures: pa.Array):
        """Return a predicate that tests whether pairs match in enough signature coordinates."""
        matrix = flatten_texts(signatures)[0].view("<u4").reshape(-1, self.coordinates)
        return (
            lambda a, b: (matrix[a] == matrix[b]).sum(axis=1) >= self.fewest_agreements
        )

    def match_texts(self, texts: pa.Array):
        """Return a predicate that tests whether pairs of texts meet the similarity threshold."""
        shingle_sets = WeightedSets.of_shingles(texts, self.shingle_words)
        return lambda a, b: shingle_sets.similarity(a, b) >= self.threshold


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``class_id``, the smallest key in each row's cluster, and ``class_size``, its row count.

    Clusters are the connected components of matching texts. A text shorter than one shingle only
    matches texts with the same words, so null, empty and blank texts form a single cluster. Rows
    with null or duplicate keys are clustered like any other; a cluster with only null keys has a
    null id.
    """
    stashed_df = _stash_doc_columns(docs, key, text)
    clusters_df = _cluster_texts(stashed_df, similarity).select(
        "digest", "class_id", "class_size"
    )
    return restore_columns(
        docs,
        join_lookup(stashed_df, clusters_df, ["digest"]),
        ["class_id", "class_size"],
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row per ``find_near_duplicates`` cluster.

    The row with the smallest key is kept, nulls last. Ties are broken deterministically.
    """
    stashed_df = _stash_doc_columns(docs, key, text)

    def dedup_key(id_col: str) -> Column:
        return F.concat_ws(" ", F.hex("digest"), F.col(id_col).cast("string")).alias(
            "identity"
        )

    canonical_df = (
        _cluster_texts(stashed_df, similarity)
        .filter("is_kept")
        .select(dedup_key("class_id"))
    )
    tiebreak_cols = (stashed_name(docs, name) for name in docs.columns if name != text)
    window = Window.partitionBy("identity").orderBy(F.to_json(F.struct(*tiebreak_cols)))
    ranked_df = stashed_df.select("*", dedup_key("id")).withColumn(
        "copy", F.row_number().over(window)
    )
    return restore_columns(
        docs,
        ranked_df.filter("copy = 1").join(canonical_df, "identity", "left_semi"),
        [],
    )


def _stash_doc_columns(docs: DataFrame, key: str, text: str) -> DataFrame:
    content = text_or_empty(text)
    digest = F.unhex(F.left(F.sha2(content, 256), F.lit(32)))
    return stash_columns(docs, id=quoted_col(key), text=content, digest=digest)


def _cluster_texts(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``class_id``, ``class_size`` and ``is_kept`` for each text ``digest``."""
    staging = PhasedStaging(docs.sparkSession)
    try:
        nodes_df = staging.write(_build_nodes(docs, similarity))
        candidates_df = _with_roots(
            _find_candidate_clusters(nodes_df, similarity, staging)
        )
        load = F.least(F.col("bytes") / similarity.cell_bytes, F.lit(1.0))
        members_df = candidates_df.join(nodes_df, "node").select(
            F.col("root").alias("group"),
            F.greatest(load, F.lit(1 / similarity.cell_rows)).alias("load"),
            *("node", "digest"),
        )
        members_df = staging.write(members_df)

        texts_df = staging.write(_fetch_member_texts(members_df, docs))
        clusters_df = SimilarityClusterer(
            texts_df, similarity.match_texts, staging
        ).classes(members_df)
        return write_result(_assign_cluster_ids(nodes_df, clusters_df))
    finally:
        staging.discard_all()


def _build_nodes(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build one node per distinct text. MinHashing duplicates is cheaper than shuffling texts."""
    texts_df = docs.select(
        "id", "digest", "text", F.octet_length("text").alias("bytes")
    )
    signatures_df = map_texts(
        texts_df, "text", similarity.sign, pa.schema({"signature": pa.binary()})
    )
    nodes_df = signatures_df.groupBy("digest", "bytes", "signature").agg(
        F.min("id").alias("id"), F.count("*").alias("rows")
    )
    return nodes_df.withColumn("node", F.monotonically_increasing_id())


def _fetch_member_texts(members_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the text of each candidate cluster member as ``payload``.

    Most texts are not candidates, so they are filtered out before the shuffle: with a semi join if
    the members fit the broadcast threshold, otherwise approximately with a bounded Bloom filter.
    """
    texts_df = docs.select("digest", F.make_valid_utf8("text").alias("payload"))
    if fits_broadcast(members_df):
        texts_df = texts_df.join(members_df, "digest", "left_semi")
    else:
        texts_df = prefilter_by_keys(texts_df, members_df, ["digest"])
    return (
        texts_df.dropDuplicates(["digest"])
        .join(members_df, "digest")
        .select("node", "payload")
    )


def _parts(slice_size: int, num_slices: int) -> Column:
    """Explode the signature into one hash per slice of ``slice_size`` coordinates."""
    slice_bytes = slice_size * _COORDINATE_BYTES
    return F.explode(
        F.transform(
            F.sequence(F.lit(0), F.lit(num_slices - 1)),
            lambda i: F.xxhash64(
                i, F.substring("signature", i * slice_bytes + 1, F.lit(slice_bytes))
            ),
        )
    )


def _find_candidate_clusters(
    nodes_df: DataFrame, similarity: SimilarityConfig, staging: PhasedStaging
) -> DataFrame:
    """Return the connected components of the LSH candidate pairs."""

    def prune_candidates(assignments_df: DataFrame) -> DataFrame:
        """Drop nodes that share too few signature coordinates with other clusters, in linear time.
        Documents that only have a passage in common would otherwise skew the LSH buckets.
        """
        assigned_nodes_df = assignments_df.join(nodes_df, "node")
        darts_df = assigned_nodes_df.select(
            "node", "class", _parts(1, similarity.coordinates).alias("dart")
        )
        flagged_df = darts_df.groupBy("dart").agg(
            (F.min("class") < F.max("class")).alias("is_shared")
        )
        shared_df = staging.write(flagged_df.filter("is_shared").select("dart"))
        counts_df = (
            join_lookup(darts_df, shared_df, ["dart"], "left_semi")
            .groupBy("node", "class")
            .count()
        )
        return counts_df.filter(F.col("count") >= similarity.fewest_agreements).drop(
            "count"
        )

    buckets_df = nodes_df.select(
        _parts(similarity.band_size, similarity.bands).alias("group"),
        F.lit(1 / similarity.cell_rows).alias("load"),
        "node",
    )
    signatures_df = nodes_df.select("node", F.col("signature").alias("payload"))
    return SimilarityClusterer(
        signatures_df, similarity.match_signatures, staging, prune_candidates
    ).classes(buckets_df)


def _with_roots(clusters_df: DataFrame) -> DataFrame:
    return clusters_df.union(
        clusters_df.select(F.col("root").alias("node"), "root").distinct()
    )


def _assign_cluster_ids(nodes_df: DataFrame, clusters_df: DataFrame) -> DataFrame:
    assignments_df = nodes_df.join(clusters_df, "node", "left").select(
        "digest", "id", "rows", F.coalesce("root", "node").alias("root")
    )
    canonical = F.min(F.struct(F.isnull("id").alias("is_null"), "id", "digest")).alias(
        "first"
    )
    summary_df = assignments_df.groupBy("root").agg(
        canonical, F.sum("rows").alias("class_size")
    )
    return join_lookup(assignments_df, summary_df, ["root"], "inner").selectExpr(
        "digest",
        "first.id AS class_id",
        "class_size",
        "digest = first.digest AS is_kept",
    )
