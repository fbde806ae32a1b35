"""Tests for byte-pair encoding against the ``tokenizers`` library and a naive merge algorithm."""

import hashlib
import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from histmart.llm import bpe, queries
from histmart.llm.arrays import sizes_to_offsets
from histmart.llm.merge_tree import MergeTable
from tests.comparison import data_folder
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_key, make_documents_df, prose

TOKENIZER_DIR = os.environ["TOKENIZER_DIR"]
CODEC = queries.load_codec()
REFERENCE_TOKENIZER = Tokenizer.from_file(
    os.path.join(TOKENIZER_DIR, queries.VOCABULARY_FILE)
)

EDGE_CASE_FRAGMENTS = [
    "'s",
    "'ll",
    "'S",
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    " ",
    "<|endoftext|>",
    "a",
    "1",
]
# A letter added in Unicode 16, and one assigned in a later version.
EDGE_CASE_FRAGMENTS += ["Ᲊ", "꟎"]


def assert_matches_reference(texts: list[str]) -> None:
    ids = CODEC.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        REFERENCE_TOKENIZER.encode(t, add_special_tokens=False).ids for t in texts
    ]
    assert CODEC.decode(ids).to_pylist() == texts


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text()).map("".join),
        min_size=1,
    )
)
def test_encoding_matches_reference_for_arbitrary_text(texts):
    assert_matches_reference(texts)


def test_encoding_matches_reference_for_long_pretokens_and_ties():
    repeated_chars = [
        char * length for char in "a=0 é" for length in (*range(1, 70), 1000)
    ]
    assert_matches_reference(
        [*repeated_chars, prose(0, 10_000).replace(" ", ""), *EDGE_CASE_TEXTS[1:]]
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 1), max_size=30), max_size=5), st.integers(1, 6)
)
def test_merge_table_applies_leftmost_lowest_rank_merge_first(pretokens, repeats):
    merge_rules = [((2, 0), 4), ((0, 0), 2), ((0, 1), 3), ((3, 3), 5), ((1, 2), 0)]
    pairs = pd.Index([a << 32 | b for (a, b), _ in merge_rules])
    merge_table = MergeTable(
        pairs, np.array([merged_id for _, merged_id in merge_rules])
    )

    def naive_merge(pretoken: list[int]) -> list[int]:
        for pair, merged_id in merge_rules:
            for i in range(len(pretoken) - 1):
                if tuple(pretoken[i : i + 2]) == pair:
                    return naive_merge([*pretoken[:i], merged_id, *pretoken[i + 2 :]])
        return pretoken

    pretokens = [pretoken * repeats for pretoken in pretokens]
    symbols, offsets = merge_table.apply(
        np.array(sum(pretokens, [])), sizes_to_offsets([*map(len, pretokens)])
    )
    merged = [symbols[a:b].tolist() for a, b in zip(offsets, offsets[1:], strict=False)]
    assert merged == [*map(naive_merge, pretokens)]


def test_dataframe_encode_decode_round_trip(spark):
    encoded = bpe.encode_texts(
        make_documents_df(spark, enumerate(EDGE_CASE_TEXTS)), CODEC
    )
    decoded = collect_by_key(bpe.decode_ids(encoded, CODEC), "decoded")
    assert decoded == {i: text or "" for i, text in enumerate(EDGE_CASE_TEXTS)}


def test_decoding_matches_reference_for_edge_case_ids(spark):
    partial_emoji_ids = REFERENCE_TOKENIZER.encode("🙂").ids[:1]
    id_lists = [[], [*partial_emoji_ids, 64], [64, 10**6, 50256]]
    rows = list(enumerate([*id_lists, None, [None, -1]]))
    df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    expected = [
        REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False) for ids in id_lists
    ] + ["", ""]
    assert collect_by_key(bpe.decode_ids(df, CODEC), "decoded") == dict(
        enumerate(expected)
    )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairCodec.from_file(os.path.join(TOKENIZER_DIR, "word_bpe_49k.json"))


def test_token_digests_query_matches_reference(spark):
    def expected_digests(text: str) -> tuple:
        ids = REFERENCE_TOKENIZER.encode(text, add_special_tokens=False).ids
        parts = ",".join(map(str, ids)), REFERENCE_TOKENIZER.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(hashlib.sha256(part.encode()).hexdigest() for part in parts)

    data_dir = data_folder("sf0.001")
    texts = collect_by_key(queries.read(spark, data_dir, "documents"), "text")
    actual = collect_by_key(
        queries.token_digests(spark, data_dir),
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    assert actual == {doc_id: expected_digests(text) for doc_id, text in texts.items()}
