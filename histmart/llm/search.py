"""Exact top-k search by Hamming distance, over sharded multi-index hash tables.

Rows are hash-partitioned into shards and queries into blocks by id, so duplicate codes do not
cause skew. Each block is searched against each shard, and the per-shard results are merged.
"""

from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from histmart.llm import multi_index
from histmart.llm.arrays import flatten_texts, segment_ids, concat_ranges, find_runs
from histmart.llm.columns import quoted_col


def sign_code(vector: Column) -> Column:
    """Return a binary code with a bit set per positive component; null for a null or empty vector.

    Null and NaN components are treated as non-positive. The fraction of bits that differ between
    two codes estimates the angle between their vectors.
    """

    def encode_byte(byte_index: Column) -> Column:
        components = (
            F.nanvl(F.get(vector, byte_index * 8 + i), F.lit(0.0)) for i in range(8)
        )
        value = sum(F.when(c > 0, 2**i).otherwise(0) for i, c in enumerate(components))
        return F.lpad(F.hex(value), 2, "0")

    byte_indices = F.sequence(F.lit(0), F.shiftright(F.size(vector) - 1, 3))
    return F.when(
        F.size(vector) > 0,
        F.unhex(F.array_join(F.transform(byte_indices, encode_byte), "")),
    )


def find_nearest_codes(
    df: DataFrame,
    queries_df: DataFrame,
    k: int = 10,
    key: str = "vec_id",
    code: str = "code",
    skip_self: bool = False,
    shard_rows: int = 1_000_000,
    block_rows: int = 100_000,
) -> DataFrame:
    """Find the ``k`` nearest neighbors in ``df`` for each query.

    Both inputs need an integer ``key`` and a binary ``code`` column. Ties go to the smaller id, and
    a query gets fewer than ``k`` neighbors only if no more exist. Rows and queries with a null key
    or code are dropped, duplicate ids keep their smallest code, and shorter codes are zero-padded
    to the length of the longest.

    Args:
        skip_self: Whether to exclude the row with the same id as the query.
        shard_rows, block_rows: Approximate maximum number of rows and queries per task.

    Returns:
        A DataFrame of ``query_id``, ``rank``, ``neighbor_id`` and ``distance``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    index_df, unique_queries_df = (
        _deduplicate_by_id(input_df, key, code) for input_df in (df, queries_df)
    )
    (row_count, row_bytes), (query_count, query_bytes) = (
        input_df.agg(F.count("*"), F.max(F.length("code"))).first()
        for input_df in (index_df, unique_queries_df)
    )
    num_bits = 8 * max(row_bytes or 1, query_bytes or 1)
    min_splits = isqrt(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    num_shards = max(min_splits, ceil(row_count / shard_rows))
    num_blocks = max(min_splits, ceil(query_count / block_rows))

    def bucket_and_replicate(
        input_df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        bucketed_df = input_df.withColumn(
            bucket_col, F.pmod(F.xxhash64("id"), num_buckets).cast("int")
        )
        replicated_df = bucketed_df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        return replicated_df.groupBy("shard", "block")

    def search_group(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, num_bits, k + skip_self)

    cogrouped = bucket_and_replicate(
        index_df, "shard", num_shards, "block", num_blocks
    ).cogroup(
        bucket_and_replicate(
            unique_queries_df, "block", num_blocks, "shard", num_shards
        )
    )
    neighbors_df = cogrouped.applyInArrow(
        search_group, "query_id long, neighbor_id long, distance long"
    )
    if skip_self:
        neighbors_df = neighbors_df.filter("query_id != neighbor_id")
    window = Window.partitionBy("query_id").orderBy("distance", "neighbor_id")
    ranked_df = neighbors_df.withColumn("rank", F.row_number().over(window))
    return ranked_df.filter(F.col("rank") <= k).select(
        "query_id", "rank", "neighbor_id", "distance"
    )


def _deduplicate_by_id(df: DataFrame, key: str, code: str) -> DataFrame:
    codes_df = df.select(
        quoted_col(key).cast("long").alias("id"), quoted_col(code).alias("code")
    )
    return codes_df.dropna().groupBy("id").agg(F.min("code").alias("code"))


def _search_shard(shard: pa.Table, block: pa.Table, num_bits: int, k: int) -> pa.Table:
    """Find each query's nearest neighbors in one shard, searching once per distinct query code."""
    column_names = ["query_id", "neighbor_id", "distance"]
    if not (len(shard) and len(block)):
        return pa.table([np.zeros(0, np.int64)] * 3, column_names)
    shard = shard.sort_by("id")
    codes = _codes_to_uint64(shard["code"], num_bits)
    candidates = _first_k_per_code(codes, k)
    k = min(k, len(candidates))
    unique_queries, inverse = np.unique(
        _codes_to_uint64(block["code"], num_bits), axis=0, return_inverse=True
    )
    distances, indices = multi_index.search(
        codes[candidates], unique_queries, num_bits, k
    )
    neighbor_ids = shard["id"].to_numpy()[candidates][indices]
    query_ids = np.repeat(block["id"].to_numpy(), k)
    return pa.table(
        [query_ids, neighbor_ids[inverse].ravel(), distances[inverse].ravel()],
        column_names,
    )


def _codes_to_uint64(codes: pa.ChunkedArray, num_bits: int) -> np.ndarray:
    """Convert binary codes to zero-padded rows of 64-bit words."""
    data, offsets = flatten_texts(codes.combine_chunks())
    lengths = np.diff(offsets)
    matrix = np.zeros((len(codes), 8 * ceil(num_bits / 64)), np.uint8)
    matrix[segment_ids(lengths), concat_ranges(0, lengths)] = data
    return matrix.view("<u8")


def _first_k_per_code(codes: np.ndarray, k: int) -> np.ndarray:
    """Return sorted indices of the first ``k`` rows per code; later ones cannot reach the top k."""
    order = np.lexsort(codes.T)
    starts, sizes = find_runs(*codes[order].T)
    return np.sort(order[concat_ranges(starts, np.minimum(sizes, k))])
