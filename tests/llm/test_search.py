"""Tests for Hamming nearest-neighbour search against a brute-force reference."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from histmart.llm import multi_index, queries, queries_sql
from histmart.llm.search import find_nearest_codes, sign_code
from tests.comparison import assert_matches_sql, data_folder
from tests.llm.corpus import collect_by_key

SCHEMA = "vec_id long, code binary"


def brute_force_top_k(
    rows: list, query_rows: list, k: int, skip_self: bool
) -> list[tuple]:
    def hamming_distance(a: bytes, b: bytes) -> int:
        return (int.from_bytes(a, "little") ^ int.from_bytes(b, "little")).bit_count()

    results = []
    for query_id, code in query_rows:
        candidates = [
            (hamming_distance(code, c), vec_id)
            for vec_id, c in rows
            if not (skip_self and vec_id == query_id)
        ]
        results += [
            (query_id, rank, vec_id, d)
            for rank, (d, vec_id) in enumerate(sorted(candidates)[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(("size", "skip_self"), [(1, False), (8, True), (19, False)])
def test_top_k_matches_brute_force(spark, size, skip_self):
    rng = np.random.default_rng(size)
    codes = rng.integers(0, 256, (900, size), np.uint8)
    codes[::3] = codes[0]
    codes[1::9] = codes[0] ^ (rng.random((100, size)) < 0.2)
    rows = [(i - 50, code.tobytes()) for i, code in enumerate(codes)]
    input_dfs = (spark.createDataFrame(data, SCHEMA) for data in (rows, rows[::20]))
    result_df = find_nearest_codes(
        *input_dfs, 7, skip_self=skip_self, shard_rows=200, block_rows=16
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        rows, rows[::20], 7, skip_self
    )


def test_query_with_close_neighbours_verifies_few_candidates(monkeypatch):
    codes = np.random.default_rng(0).integers(0, 2**64, (50_000, 1), np.uint64)
    codes[1:4] = codes[0] ^ np.array([[1], [6], [2**40 + 24]], np.uint64)
    candidates = []
    original_probe = multi_index._Table.probe

    def probe_and_record(*args):
        for query_indices, rows in original_probe(*args):
            candidates.extend(rows)
            yield query_indices, rows

    monkeypatch.setattr(multi_index._Table, "probe", probe_and_record)
    distances, rows = multi_index.search(codes, codes[:1], 64, 4)
    assert (
        distances.tolist() == rows.tolist() == [[0, 1, 2, 3]] and len(candidates) < 50
    )


def test_handles_edge_case_rows_and_empty_inputs(spark):
    rows = [
        (1, b"\x03"),
        (1, b"\x07"),
        (1, b"\x03"),
        (2, b"\x03\x01"),
        (3, None),
        (None, b"\x03"),
    ]
    codes_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"id": F.lit(0), "shard": F.lit("x")}
    )
    valid_rows = [rows[0], rows[3]]
    result_rows = find_nearest_codes(codes_df, codes_df, 5).collect()
    assert sorted(map(tuple, result_rows)) == brute_force_top_k(
        valid_rows, valid_rows, 5, False
    )
    empty_df = codes_df.filter("vec_id > 9")
    assert (
        find_nearest_codes(empty_df, codes_df).isEmpty()
        and find_nearest_codes(codes_df, empty_df).isEmpty()
    )


def test_sign_code_sets_one_bit_per_positive_component(spark):
    vectors = [[1.0, -1.0, 0.0, None, float("nan"), 2.0, -0.0, 0.5, 3.0], [], None]
    vectors_df = spark.createDataFrame(
        [*enumerate(vectors)], "id long, vector array<float>"
    )
    codes = collect_by_key(
        vectors_df.withColumn("code", sign_code(F.col("vector"))), "code", key="id"
    )
    assert codes == {0: bytes([0b10100001, 1]), 1: None, 2: None}


def test_query_matches_reference_sql(spark):
    data_dir = data_folder("sf0.01")
    result_df = queries.nearest_embeddings(spark, data_dir)
    assert_matches_sql(result_df, queries_sql.NEAREST_EMBEDDINGS, data_dir)
