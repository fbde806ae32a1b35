"""Tests for repeated-passage deduplication against a brute-force index of all byte windows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from histmart.llm import parcels, queries, substrings
from histmart.llm.fragments import SPAN_SCHEMA
from histmart.llm.substrings import (
    PartitionConfig,
    find_repeated_passages,
    remove_repeated_passages,
)
from histmart.llm.suffix_array import suffix_array
from tests.comparison import data_folder
from tests.llm.corpus import (
    collect_by_key,
    make_documents_df,
    replace_random_words,
    prose,
)


def brute_force_deduplicate(rows: list[tuple], width: int) -> list[tuple]:
    """Return the document ID, duplicate spans and remaining bytes for each row."""
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window: dict[bytes, int] = {}
    for doc_id, data in sorted(row for row in encoded_rows if row[0] is not None):
        for start in range(len(data) - width + 1):
            min_id_by_window.setdefault(data[start : start + width], doc_id)
    results = []
    for doc_id, data in encoded_rows:
        mask = bytearray(len(data))
        for start in range(len(data) - width + 1 if doc_id is not None else 0):
            if min_id_by_window[data[start : start + width]] < doc_id:
                mask[start : start + width] = b"x" * width
        kept_bytes = bytes(
            byte
            for byte, is_duplicate in zip(data, mask, strict=True)
            if not is_duplicate
        )
        results.append(
            (
                doc_id,
                tuple(match.span() for match in re.finditer(b"x+", mask)),
                kept_bytes,
            )
        )
    return results


def assert_matches_brute_force(
    spark, rows: list[tuple], width: int, config: PartitionConfig = PartitionConfig()
) -> None:
    result_rows = find_repeated_passages(
        make_documents_df(spark, rows), width, sizes=config
    ).collect()
    actual = [
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept_bytes))
        for row in result_rows
    ]
    assert Counter(actual) == Counter(brute_force_deduplicate(rows, width))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 4),
    st.sampled_from([1, 2**28]),
)
def test_suffix_array_sorts_suffixes(symbols, repeats, scale):
    text = [symbol * scale for symbol in symbols] * repeats
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert suffix_array(np.array(text, np.int64)).tolist() == expected


def test_edge_cases_match_brute_force(spark):
    passage_a, passage_b = prose(0, 40), prose(1, 40)
    rows = [
        (5, f"{passage_a} and again {passage_a}"),
        (7, f"A{passage_a[:50]}B{passage_a[60:109]}C"),
        (6, passage_a[:49]),
        (-3, passage_b[:30]),
        (-2, passage_b[30:60]),
        (8, passage_b),
        (8, passage_b),
        (8, f"same id {passage_b}"),
        (9, f"{passage_b[:60]}{passage_a[:60]}"),
        (9, f"{passage_b[:60]}{passage_a[:60]}"),
        (None, passage_a + prose(2, 20)),
        (10, prose(2, 20)),
        (11, None),
        (12, ""),
        (2**62, "é" * 40),
        (2**62 + 1, "è" + "é" * 30 + "ê"),
    ]
    assert_matches_brute_force(spark, rows, 50)


@pytest.mark.parametrize("width", [1, 9, 21])
def test_dense_repeats_with_small_group_size(spark, as_if_large, width):
    rng = random.Random(width)
    texts = [
        "".join(rng.choices("abé", [9, 2, 1], k=rng.randrange(120))) for _ in range(150)
    ]
    rows = [(rng.randrange(100), text) for text in texts]
    assert_matches_brute_force(
        spark, rows, width, PartitionConfig(task_bytes=40_000, group_size=6)
    )


def test_splits_hot_anchors_before_shuffle(spark, monkeypatch):
    hot_anchors = []
    find_hot_anchors = substrings._RepeatedSpanJob._hot_anchors
    monkeypatch.setattr(
        substrings._RepeatedSpanJob,
        "_hot_anchors",
        lambda job: hot_anchors.append(find_hot_anchors(job)) or hot_anchors[0],
    )
    rows = [
        (-i, f"{prose(i, 3)} {prose(0, 14)} {prose(-i - 1, 2)}") for i in range(1, 4000)
    ]
    assert_matches_brute_force(spark, rows, 50, PartitionConfig(group_size=32))
    assert hot_anchors[0].min() > 32


def test_long_and_periodic_texts(spark):
    long_text = prose(0, 30_000)
    rows = [
        (1, long_text),
        (0, replace_random_words(long_text, 1, 500)),
        (3, "ab" * 100_000),
        (2, "ab" * 90_000 + "c"),
    ]
    assert_matches_brute_force(spark, rows, 50)


def test_removal_respects_utf8_boundaries_and_preserves_clean_rows(spark):
    passage = prose(0, 20)
    rows = [
        (0, f"ä{passage}🙂"),
        (1, f"left Ĥ{passage}🙃 right"),
        (2, None),
        (3, passage),
    ]
    result_df = remove_repeated_passages(make_documents_df(spark, rows))
    assert result_df.columns == ["doc_id", "text"]
    assert collect_by_key(result_df, "text") == {
        0: rows[0][1],
        1: "left  right",
        2: None,
        3: "",
    }


def test_multi_stage_shuffle_preserves_rows_and_colocates_keys(spark):
    spans_df = spark.range(500).selectExpr(
        "id AS doc", "id % 50 AS row", "0 AS start", "1 AS end"
    )
    shuffled_df = parcels.shuffle_records(
        spans_df, iter, SPAN_SCHEMA, "row", partitions=7, fan_out=2
    )
    decoded_df = shuffled_df.mapInArrow(
        lambda batches: [parcels.read_partition(batches, SPAN_SCHEMA)], spans_df.schema
    )
    assignments = decoded_df.selectExpr("doc", "row", "spark_partition_id()").collect()
    assert sorted(doc_id for doc_id, *_ in assignments) == list(range(500))
    assert len({tuple(assignment[1:]) for assignment in assignments}) == 50


def test_query_digests_match_brute_force(spark):
    data_dir = data_folder("sf0.001")
    texts = collect_by_key(queries.read(spark, data_dir, "documents"), "text")
    expected = set()
    for doc_id, spans, kept_bytes in brute_force_deduplicate(list(texts.items()), 50):
        n_bytes = len(texts[doc_id].encode())
        expected.add(
            (
                doc_id,
                n_bytes,
                n_bytes - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert (
        set(map(tuple, queries.repeated_passages(spark, data_dir).collect()))
        == expected
    )
