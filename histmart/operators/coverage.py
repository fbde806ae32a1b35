"""Distinct key counts at a series of time points, without exploding to a row per key and point.

Time points are indexed from 0. The points covered by a key's versions are stored as bitmasks in a
few integers, so overlapping versions are merged with ``bit_or`` before the shuffle and hot keys
need no sort.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POSITION = "position"

# Time points per bitmask word. One extra bit duplicates the first point of the next word.
_BITS_PER_WORD = 62


def build_coverage_masks(
    versions: DataFrame,
    key_col: str,
    first_position: Column,
    last_position: Column,
    num_positions: int,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Build one bitmask per key and word for each of the named ``conditions``.

    A bit is set if a version that meets the condition covers that time point. A version covers
    ``first_position`` to ``last_position`` inclusive, clipped to ``[0, num_positions)``. A null
    ``last_position`` means the version is open-ended.
    """
    spans = versions.filter(F.isnotnull(key_col)).select(
        key_col,
        F.greatest(first_position, F.lit(0)).alias("_first"),
        F.least(last_position, F.lit(num_positions - 1)).alias("_last"),
        *(condition.alias(name) for name, condition in conditions.items()),
    )
    low_bit = f"int(greatest(_first - _word * {_BITS_PER_WORD}, 0))"
    high_bit = f"int(least(_last - _word * {_BITS_PER_WORD}, {_BITS_PER_WORD}))"
    return (
        spans.filter("_first <= _last")
        .selectExpr(
            "*",
            f"explode(sequence((_first - 1) DIV {_BITS_PER_WORD}, _last DIV {_BITS_PER_WORD})) AS _word",
        )
        .selectExpr(
            "*",
            f"shiftleft(-1L, {low_bit}) & shiftrightunsigned(-1L, 63 - {high_bit}) AS _bits",
        )
        .groupBy(key_col, "_word")
        .agg(
            *(F.expr(f"bit_or(if({name}, _bits, 0L)) AS {name}") for name in conditions)
        )
    )


def lead_mask(mask_col: str) -> Column:
    """Shift a mask so that each bit holds the state at the next time point."""
    return F.shiftright(mask_col, 1)


def count_keys(
    masks: DataFrame, num_positions: int, measures: Mapping[str, Column]
) -> DataFrame:
    """Count the keys whose bit is set in each measure, per ``position`` below ``num_positions``."""
    mask_counts = masks.groupBy(
        "_word", *(mask.alias(name) for name, mask in measures.items())
    ).count()
    bit_counts = mask_counts.selectExpr(
        "*", f"explode(sequence(0, {_BITS_PER_WORD - 1})) AS _bit"
    ).selectExpr(
        f"_word * {_BITS_PER_WORD} + _bit AS {POSITION}",
        *(f"bit_get({name}, _bit) * count AS {name}" for name in measures),
    )
    zero_counts = masks.sparkSession.range(
        0, num_positions, numPartitions=1
    ).selectExpr(f"id AS {POSITION}", *(f"0L AS {name}" for name in measures))
    return (
        bit_counts.filter(F.col(POSITION) < num_positions)
        .unionByName(zero_counts)
        .groupBy(POSITION)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
