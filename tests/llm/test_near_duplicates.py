"""Tests for near-duplicate clustering against exact pairwise weighted Jaccard similarity."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from histmart.llm import near_duplicates, queries
from histmart.llm.darts import WeightedSets
from histmart.llm.linking import SimilarityClusterer
from histmart.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from histmart.sources.staging import Staging
from tests.comparison import data_folder
from tests.conftest import LARGE_DATA_CONF, session_settings
from tests.llm.corpus import (
    collect_by_key,
    make_documents_df,
    replace_random_words,
    get_physical_plan,
    prose,
)


def shingles(text: str | None) -> Counter:
    words = (text or "").lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def similarity(a: Counter, b: Counter) -> float:
    intersection = sum(min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys())
    return intersection / (a.total() + b.total() - intersection)


def brute_force_clusters(texts: dict[int, str | None]) -> dict[int, int]:
    shingle_counts, clusters = {
        doc_id: shingles(text) for doc_id, text in texts.items()
    }, {i: i for i in texts}
    for a, b in combinations(texts, 2):
        if (
            clusters[a] != clusters[b]
            and similarity(shingle_counts[a], shingle_counts[b]) >= 0.8
        ):
            min_id, max_id = sorted((clusters[a], clusters[b]))
            clusters = {
                doc_id: min_id if c == max_id else c for doc_id, c in clusters.items()
            }
    return clusters


@pytest.mark.parametrize(
    ("left", "right"),
    [
        (prose(0, 400), replace_random_words(prose(0, 400), 1, 20)),
        ("a b c d e " * 30, "a b c d e " * 11),
        ("a b c d e f", "a b c d e g"),
        (prose(0, 20_000), prose(0, 15_000)),
        (prose(0, 50), prose(1, 50)),
    ],
    ids=["edited", "weighted", "light", "heavy", "disjoint"],
)
def test_signature_match_rate_approximates_jaccard_similarity(left, right):
    shingle_sets = WeightedSets.of_shingles(pa.array([left, "", right]), 5)
    expected = similarity(shingles(left), shingles(right))
    signatures = shingle_sets.signatures(4096)
    assert shingle_sets.similarity(np.array([0]), np.array([2])) == pytest.approx(
        [expected]
    )
    assert np.mean(signatures[0] == signatures[2]) == pytest.approx(expected, abs=0.03)


def test_signatures_are_independent_of_batching():
    texts = [prose(seed, seed * 3) for seed in range(60)]
    batched = WeightedSets.of_shingles(pa.array(texts), 5).signatures(128)
    unbatched = [
        WeightedSets.of_shingles(pa.array([text]), 5).signatures(128)[0]
        for text in texts
    ]
    assert np.array_equal(batched, unbatched) and batched.all()


@pytest.mark.parametrize("cell_rows", [8, 128])
def test_clusters_match_brute_force(spark, as_if_large, cell_rows):
    base_text = prose(0, 200)
    shared_passage = prose(1, 60)
    chain_words = prose(2, 400).split()
    texts = [replace_random_words(base_text, seed, seed % 8) for seed in range(70)]
    texts += [
        f"{shared_passage} {prose(seed, 4 + seed % 40)}" for seed in range(10, 70)
    ]
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 200, 18)]
    texts += [
        prose(3, 104),
        prose(3, 84),
        prose(4, 104),
        prose(4, 83),
        prose(3, 104).upper(),
    ]
    texts += [None, "", " \n", "two words", "Two\twords", "two other words"]
    texts_by_id = {(i * 37) % 1009: text for i, text in enumerate(texts)}

    result_df = find_near_duplicates(
        make_documents_df(spark, texts_by_id.items()),
        SimilarityConfig(cell_rows=cell_rows),
    )
    expected = brute_force_clusters(texts_by_id)
    cluster_sizes = Counter(expected.values())
    assert collect_by_key(result_df, "class_id", "class_size") == {
        i: (c, cluster_sizes[c]) for i, c in expected.items()
    }


def test_finds_isolated_edges_across_chunks_of_large_group(spark):
    def make_matcher(payloads: pa.Array):
        node_ids = payloads.cast(pa.int64()).to_numpy()
        return lambda a, b: abs(node_ids[a] - node_ids[b]) == 40

    nodes_df = spark.range(80).selectExpr("id AS node", "string(id) AS payload")
    members_df = nodes_df.select(
        "node", F.lit(1).alias("group"), F.lit(0.1).alias("load")
    )
    clusters_df = SimilarityClusterer(nodes_df, make_matcher, Staging(spark)).classes(
        members_df
    )
    assert collect_by_key(clusters_df, "root", key="node") == {
        node + 40: node for node in range(40)
    }


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF], ids=["broadcast", "sieved"])
def test_filters_out_non_candidate_texts_before_shuffle(spark, settings):
    docs_df = spark.range(1000).selectExpr(
        "id % 500 AS digest", "string(id % 500) AS text"
    )
    members_df = spark.range(3).selectExpr("id + 10 AS node", "id AS digest")
    with session_settings(spark, settings):
        texts_df = near_duplicates._fetch_member_texts(members_df, docs_df)
        plan_after_scan, _ = get_physical_plan(texts_df).split("Range (0, 1000")
        assert (
            "BroadcastHashJoin"
            in plan_after_scan.rpartition("Exchange hashpartitioning")[2]
        )
        assert sorted(map(tuple, texts_df.collect())) == [
            (10, "0"),
            (11, "1"),
            (12, "2"),
        ]


def test_keeps_exactly_one_row_per_cluster(spark):
    text_a, text_b, text_c = (prose(seed, 100) for seed in range(3))
    rows = [
        (4, text_a),
        (2, replace_random_words(text_a, 1, 1)),
        (None, text_a),
        (2, text_b),
        (2, text_b),
    ]
    rows += [(None, text_c), (None, text_c), (7, None), (8, "")]
    docs_df = make_documents_df(spark, rows).withColumn(
        "copy", F.create_map(F.lit("a"), F.lit(1))
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(rows[1::2])


def test_query_clusters_match_brute_force(spark):
    data_dir = data_folder("sf0.001")
    expected = brute_force_clusters(
        collect_by_key(queries.read(spark, data_dir, "documents"), "text")
    )
    actual = collect_by_key(
        queries.near_duplicate_classes(spark, data_dir), "class_id", "kept"
    )
    assert actual == {
        doc_id: (cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in expected.items()
    }
