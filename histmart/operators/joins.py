"""Skew-aware many-to-one joins and key-based filters."""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructType, TimestampNTZType

from histmart.sources.files import require_columns
from histmart.sources.staging import Staging

# Lower bound on the target number of rows per split when salting a skewed key.
MIN_SPLIT_SIZE_SETTING = "spark.histmart.join.smallestPiece"
DEFAULT_MIN_SPLIT_SIZE = 20_000

# Rows are counted per hash bucket rather than per key. This bounds the shuffle output of each
# task during the count, as well as the amount of data collected and broadcast.
_NUM_HASH_BUCKETS = 2**16
# A bucket is skewed if its row count exceeds this multiple of the average.
_SKEW_FACTOR = 4
# Maximum number of non-key columns hashed into a row's salt.
_MAX_SALT_COLUMNS = 2

# Maximum Bloom filter size in 64-bit words, enough for tens of millions of keys.
_BLOOM_FILTER_WORDS = 2**22

_JOIN_TYPES = ("left", "inner", "left_semi", "left_anti")

# A DataFrame of keys and the columns to join it on.
KeySet = tuple[DataFrame, Sequence[str]]


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
    balanced: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup table with at most one row per key, salting skewed keys.

    A plain join is used if either side is estimated to fit the broadcast threshold: Spark
    broadcasts a small lookup, and a small ``rows`` has no significant skew. Otherwise the keys
    are counted eagerly. Each skewed key, including the null key, is salted across tasks and its
    lookup row is replicated per salt. The result always equals ``rows.join(lookup_df, on, how)``.

    Adaptive query execution does not replace this: it splits a skewed join only if both sides
    come straight from a shuffle, and most lookups here are aggregates.

    Args:
        keys_like: A DataFrame with the same keys as ``rows`` that is cheaper to count, such as
            the input of a chain of joins.
        balanced: Skip skew detection. The caller guarantees that each key has only a few rows.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"a {how} join would repeat the lookup rows of hot keys")
    on = list(on)
    require_columns(lookup_df.schema, StructType([rows.schema[name] for name in on]))
    keys_df = rows if keys_like is None else keys_like
    if balanced or fits_broadcast(lookup_df) or fits_broadcast(keys_df):
        return rows.join(lookup_df, on, how)
    bucket = F.pmod(F.xxhash64(*on), _NUM_HASH_BUCKETS)
    skewed_buckets = _find_skewed_buckets(keys_df, bucket)
    if not skewed_buckets:
        return rows.join(lookup_df, on, how)

    values_sql = ", ".join(
        f"({bucket_id}L, {num_splits})"
        for bucket_id, num_splits in skewed_buckets.items()
    )
    splits_df = F.broadcast(
        rows.sparkSession.sql(f"VALUES {values_sql} AS cuts(_slot, _pieces)")
    )
    num_splits = F.coalesce("_pieces", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        bucketed_df = df.withColumn("_slot", bucket).join(splits_df, "_slot", "left")
        return bucketed_df.withColumn("_salt", salt).drop("_slot", "_pieces")

    salted_df = add_salt(rows, F.pmod(_deterministic_salt(rows, on), num_splits))
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_splits - 1)))
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def match_keys(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Semi-join ``rows`` to ``keys``, which may contain duplicates. Null keys never match."""
    return join_lookup(rows, keys.select(*on).distinct(), on, "left_semi").select(
        rows.columns
    )


def without_keys(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Anti-join ``rows`` to ``keys``, returning the complement of ``match_keys``."""
    return join_lookup(rows, keys.select(*on).distinct(), on, "left_anti").select(
        rows.columns
    )


def prefilter_by_keys(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], also: Column | None = None
) -> DataFrame:
    """Keep rows that may match ``keys`` or that satisfy ``also``, without shuffling ``rows``.

    This avoids most of a selective join's shuffle when ``keys`` is too large to broadcast. A
    bounded-size Bloom filter (two bits in one word per key) is broadcast instead, so false
    positives are possible. If either side can be broadcast, ``rows`` is returned unfiltered.
    """
    if fits_broadcast(keys) or fits_broadcast(rows):
        return rows
    probed_df, might_match = _probe_bloom_filter(rows, keys, on)
    return probed_df.filter(might_match if also is None else might_match | also).select(
        rows.columns
    )


def split_by_keys(
    rows: DataFrame, *key_sets: KeySet, also: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that may match any key set and the rest, without shuffling them.

    A key set that is too large to broadcast is replaced by a Bloom filter, as in
    ``prefilter_by_keys``, so false positives are possible. Matching depends only on the key, so
    DataFrames split by the same key sets are split consistently.

    Args:
        also: A non-null predicate that selects additional rows for the first DataFrame.
    """
    flagged_df = rows.withColumn("_near", F.lit(False) if also is None else also)
    for keys, on in key_sets:
        keys = keys.select(*on)
        require_columns(keys.schema, StructType([rows.schema[name] for name in on]))
        probe = _probe_broadcast_keys if fits_broadcast(keys) else _probe_bloom_filter
        probed_df, might_match = probe(flagged_df, keys, on)
        is_candidate = F.col("_near") | F.coalesce(might_match, F.lit(False))
        flagged_df = probed_df.select(*rows.columns, is_candidate.alias("_near"))
    return flagged_df.filter("_near").drop("_near"), flagged_df.filter(
        "NOT _near"
    ).drop("_near")


def apply_with_prefilter(
    transform: Callable[[DataFrame], DataFrame], rows: DataFrame, *key_sets: KeySet
) -> DataFrame:
    """Apply ``transform`` to ``rows``, letting rows that cannot match bypass its shuffle joins.

    ``transform`` must join on ``key_sets`` and only add null columns to unmatched rows.
    """
    if fits_broadcast(rows) or all(fits_broadcast(keys) for keys, _ in key_sets):
        return transform(rows)
    candidates_df, unmatched_df = split_by_keys(rows, *key_sets)
    return transform(candidates_df).unionByName(unmatched_df, allowMissingColumns=True)


def materialize_lookup(lookup_df: DataFrame) -> DataFrame:
    """Stage a lookup table to get an accurate size estimate, unless it can already be broadcast.

    Spark estimates a filtered DataFrame to be as large as its source. Writing it to the staging
    folder reveals whether it can be broadcast, which avoids shuffling the other side of the join.
    """
    if fits_broadcast(lookup_df):
        return lookup_df
    # Rebalance first: one nearly empty file per task would inflate the size estimate.
    return Staging.current(lookup_df.sparkSession).write(lookup_df.hint("rebalance"))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes))
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _probe_broadcast_keys(
    rows: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return ``rows`` joined to the broadcast keys, and a predicate that is true for matches."""
    markers_df = F.broadcast(keys.distinct().withColumn("_found", F.lit(True)))
    return rows.join(markers_df, list(on), "left"), F.col("_found")


def _probe_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return ``rows`` joined to a Bloom filter of the keys, and the membership predicate."""
    key_hash = F.xxhash64(*on)
    word_index = F.pmod(F.shiftright(key_hash, 12), _BLOOM_FILTER_WORDS).alias("_word")
    first_bit, second_bit = (
        F.call_function("shiftleft", F.lit(1).cast("long"), shift.cast("int"))
        for shift in (key_hash.bitwiseAND(63), F.shiftright(key_hash, 6).bitwiseAND(63))
    )
    bitmask = first_bit.bitwiseOR(second_bit)
    bloom_filter_df = F.broadcast(
        keys.groupBy(word_index).agg(F.bit_or(bitmask).alias("_bits"))
    )
    might_match = F.col("_bits").bitwiseAND(bitmask) == bitmask
    return (
        rows.select("*", word_index).join(bloom_filter_df, "_word", "left"),
        might_match,
    )


def _deterministic_salt(rows: DataFrame, on: Sequence[str]) -> Column:
    """Build a salt that varies across the rows of a key but is stable across task retries.

    The partition ID spreads even identical rows. Hashing a few fixed-width columns, which are
    cheap to read, also spreads the rows of a single very large input partition.
    """
    salt_types = LongType | DateType | TimestampNTZType
    salt_columns = [
        c.name
        for c in rows.schema
        if isinstance(c.dataType, salt_types) and c.name not in on
    ]
    return F.spark_partition_id() + F.hash(*on, *salt_columns[:_MAX_SALT_COLUMNS]).cast(
        "long"
    )


def _find_skewed_buckets(rows: DataFrame, bucket: Column) -> dict[int, int]:
    """Map each skewed hash bucket to the number of splits it needs."""
    min_split_size = int(
        rows.sparkSession.conf.get(MIN_SPLIT_SIZE_SETTING, str(DEFAULT_MIN_SPLIT_SIZE))
    )
    # The rollup's grand total has a null bucket ID. Buckets too small to split are not collected.
    counts_df = rows.select(bucket.alias("_slot")).rollup("_slot").count()
    counts = dict(counts_df.filter(F.col("count") > min_split_size).collect())
    split_size = max(
        min_split_size, _SKEW_FACTOR * counts.pop(None, 0) / _NUM_HASH_BUCKETS
    )
    return {
        bucket_id: ceil(count / split_size)
        for bucket_id, count in counts.items()
        if count > split_size
    }
