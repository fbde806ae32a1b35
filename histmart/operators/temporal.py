"""Point-in-time queries and as-of joins on history tables.

Validity intervals are inclusive at both ends. If several versions of a key are valid at the same
time, the one with the latest start is selected, with ties broken by the greatest fingerprint.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from histmart.functions.dates import microseconds, timestamp_literal
from histmart.functions.predicates import changed_fields, all_not_null
from histmart.operators.joins import join_lookup, materialize_lookup
from histmart.operators.rows import greatest_per_key
from histmart.operators.versions import latest_versions
from histmart.spec import HistorySpec

INSTANT = "instant"

# Keys with at most this many versions are looked up by scanning an array of their versions.
MAX_VERSION_ARRAY_SIZE = 200

# Time is divided into aligned blocks of 1, 10, 100, ... microseconds. A few blocks of the
# largest size span the entire timestamp range.
_FAN_OUT = 10
_BLOCK_SIZES = [_FAN_OUT**level for level in range(18)]
_END_OF_TIME = (_FAN_OUT - 1) * _BLOCK_SIZES[-1]
_EXPLODE_BLOCK_SIZES = (
    f"explode(array({', '.join(f'{size}L' for size in _BLOCK_SIZES)})) AS _size"
)


def covers(spec: HistorySpec, timestamp: Column) -> Column:
    """Build a predicate for versions that are valid at ``timestamp``."""
    not_ended = F.isnull(spec.valid_to) | (F.col(spec.valid_to) >= timestamp)
    return (F.col(spec.valid_from) <= timestamp) & not_ended


def as_of(history_df: DataFrame, spec: HistorySpec, timestamp: datetime) -> DataFrame:
    """Return the version valid at ``timestamp`` for each key that has one."""
    return latest_versions(
        history_df.filter(covers(spec, timestamp_literal(spec.local_time(timestamp)))),
        spec,
    )


def as_of_each(
    history_df: DataFrame, spec: HistorySpec, timestamps: Sequence[datetime]
) -> DataFrame:
    """Evaluate ``as_of`` for several timestamps in one scan, identified by the ``instant`` column.

    Versions are exploded by timestamp only after the last shuffle. Before that, each key is
    reduced to one version per set of covered timestamps, which bounds the rows of a skewed key.
    """
    order_by = [spec.valid_from, spec.row_hash]
    timestamp_array = F.array(
        [timestamp_literal(spec.local_time(ts)) for ts in timestamps]
    )
    coverage_df = history_df.withColumn(
        INSTANT, F.filter(timestamp_array, lambda ts: covers(spec, ts))
    )
    latest_df = greatest_per_key(
        coverage_df.filter(F.size(INSTANT) > 0), [*spec.key, INSTANT], order_by
    )
    exploded_df = latest_df.repartition(*spec.key).withColumn(
        INSTANT, F.explode(INSTANT)
    )
    return greatest_per_key(exploded_df, [*spec.key, INSTANT], order_by)


def diff_between(
    history_df: DataFrame, spec: HistorySpec, from_ts: datetime, to_ts: datetime
) -> DataFrame:
    """Return the keys that were ``added``, ``removed`` or ``changed`` between two timestamps.

    Only the stored values at the two timestamps are compared, so reverted changes are ignored.
    """
    is_old, is_new = (
        covers(spec, timestamp_literal(spec.local_time(ts))) for ts in (from_ts, to_ts)
    )
    version = F.struct(spec.valid_from, spec.row_hash, *spec.attributes)
    change_type = (
        F.when(F.isnull("_old"), "added")
        .when(F.isnull("_new"), "removed")
        .when(F.col("_names") != "", "changed")
    )
    return (
        history_df.filter(all_not_null(spec.key) & (is_old | is_new))
        .groupBy(*spec.key)
        .agg(
            F.max(F.when(is_old, version)).alias("_old"),
            F.max(F.when(is_new, version)).alias("_new"),
        )
        .withColumn("_names", changed_fields("_old", "_new", spec.attributes))
        .withColumn("change", change_type)
        .filter(F.isnotnull("change"))
        .select(
            *spec.key,
            "change",
            F.col(f"_old.{spec.valid_from}").alias(f"old_{spec.valid_from}"),
            F.col(f"_new.{spec.valid_from}").alias(f"new_{spec.valid_from}"),
            F.when(F.col("change") == "changed", F.col("_names")).alias(
                "changed_columns"
            ),
        )
    )


def lookup_as_of(
    records_df: DataFrame,
    history_df: DataFrame,
    spec: HistorySpec,
    ts_column: str,
    column_mapping: Mapping[str, str],
    max_array_size: int = MAX_VERSION_ARRAY_SIZE,
) -> DataFrame:
    """Join each record to the version of its key that is valid at the time in ``ts_column``.

    ``column_mapping`` maps history columns to output names; these columns are null for unmatched
    records. No record is dropped or duplicated.

    A range join would pair every record of a skewed key with every one of its versions.
    Instead, keys with at most ``max_array_size`` versions use an array scan, and all others use
    a segment tree of time blocks, at a fixed cost per record and per version. Both strategies
    are exact, even when versions overlap.
    """
    key = list(spec.key)
    order_by = [spec.valid_from, spec.row_hash, spec.valid_to]
    fields = order_by + [name for name in column_mapping if name not in order_by]
    versions_df = history_df.filter(all_not_null(key)).select(
        *key, F.struct(*fields).alias("_version")
    )
    counts_df = versions_df.groupBy(key).count()
    skewed_keys_df = materialize_lookup(
        counts_df.filter(F.col("count") > max_array_size).select(key)
    )

    version_arrays_df = (
        join_lookup(versions_df, skewed_keys_df, key, "left_anti")
        .groupBy(key)
        .agg(F.collect_list("_version").alias("_versions"))
    )
    timestamps_df = join_lookup(
        records_df.select(*key, ts_column), skewed_keys_df, key, "left_semi"
    ).distinct()
    tree_matches_df = _lookup_by_segment_tree(
        timestamps_df,
        join_lookup(versions_df, skewed_keys_df, key, "left_semi"),
        spec,
        ts_column,
    )

    def covers_timestamp(version: Column) -> Column:
        end = F.coalesce(version[spec.valid_to], F.col(ts_column))
        return F.col(ts_column).between(version[spec.valid_from], end)

    array_matches_df = join_lookup(records_df, version_arrays_df, key).select(
        *records_df.columns,
        F.array_max(F.filter("_versions", covers_timestamp)).alias("_listed"),
    )
    matched_version = F.coalesce("_listed", "_version")
    return join_lookup(
        array_matches_df, tree_matches_df, [*key, ts_column], keys_like=records_df
    ).select(
        *records_df.columns,
        *(matched_version[name].alias(alias) for name, alias in column_mapping.items()),
    )


def _lookup_by_segment_tree(
    timestamps_df: DataFrame, versions_df: DataFrame, spec: HistorySpec, ts_column: str
) -> DataFrame:
    """Find the latest valid version per key and timestamp with an equi-join on a segment tree.

    Each interval is decomposed into the fewest aligned blocks, and each block keeps only its
    latest version. A timestamp falls in one block of each size, and the latest version across
    those blocks is returned.
    """
    latest_version = F.max("_version").alias("_version")
    start = microseconds(f"_version.{spec.valid_from}")
    stop = F.coalesce(
        microseconds(f"_version.{spec.valid_to}") + 1, F.lit(_END_OF_TIME)
    )
    intervals_df = versions_df.groupBy(
        *spec.key, start.alias("_start"), stop.alias("_stop")
    ).agg(latest_version)

    block_key = [*spec.key, "_size", "_block"]
    blocks_df = _split_into_blocks(intervals_df).groupBy(block_key).agg(latest_version)
    probes_df = (
        timestamps_df.withColumn("_moment", microseconds(ts_column))
        .selectExpr("*", _EXPLODE_BLOCK_SIZES)
        .withColumn("_block", F.expr("_moment DIV _size"))
    )
    return (
        join_lookup(probes_df, blocks_df, block_key, "inner")
        .groupBy(*spec.key, ts_column)
        .agg(latest_version)
    )


def _split_into_blocks(intervals_df: DataFrame) -> DataFrame:
    """Return one row per block contained in ``[_start, _stop)`` whose parent block is not."""
    parent_size = f"(_size * {_FAN_OUT})"
    return (
        intervals_df.selectExpr("*", _EXPLODE_BLOCK_SIZES)
        .selectExpr(
            "*",
            "(_start + _size - 1) DIV _size AS _first",
            "_stop DIV _size AS _limit",
            f"(_start + {parent_size} - 1) DIV {parent_size} * {_FAN_OUT} AS _larger_first",
            f"_stop DIV {parent_size} * {_FAN_OUT} AS _larger_limit",
        )
        .filter("_first < _limit")
        .selectExpr(
            "*",
            "stack(2, _first, least(_larger_first, _limit),"
            " greatest(_larger_first, _larger_limit), _limit) AS (_from, _until)",
        )
        .filter("_from < _until")
        .selectExpr("*", "explode(sequence(_from, _until - 1)) AS _block")
    )
