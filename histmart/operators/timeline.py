"""Skew-resistant window operations over each key's rows in time order.

A window partitioned only by key sorts all rows of a skewed key in a single task. These functions
use two passes instead. The first partitions by key and minute. Only the first and last rows of a
minute can be adjacent to other minutes, so the second pass brings only those rows together. A
window partition therefore holds at most one minute of a key's rows, or two rows per minute.

All functions require non-null timestamps and at most one row per key and timestamp.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from histmart.functions.dates import interval_literal, minute_number

PREVIOUS = "_previous"
NEXT = "_next"
MERGED_ROWS = "_merged_rows"

_MINUTE = "_minute"
_GROUP = "_group"


def with_previous(
    df: DataFrame, key: Sequence[str], ts_column: str, *columns: str
) -> DataFrame:
    """Add a ``PREVIOUS`` struct with ``columns`` from the key's previous row, or null if none."""
    return _with_neighbour(df, key, ts_column, PREVIOUS, F.lag(F.struct(*columns)))


def with_next(
    df: DataFrame, key: Sequence[str], ts_column: str, *columns: str
) -> DataFrame:
    """Add a ``NEXT`` struct with ``columns`` from the key's next row, or null if none."""
    return _with_neighbour(df, key, ts_column, NEXT, F.lead(F.struct(*columns)))


def merge_consecutive_rows(
    df: DataFrame,
    key: Sequence[str],
    start_column: str,
    value_columns: Sequence[str],
    end_column: str | None = None,
    max_gap: timedelta = timedelta(0),
) -> DataFrame:
    """Merge each key's consecutive rows with equal ``value_columns`` (gaps and islands).

    The result contains the key, the values, the first row's start and the ``MERGED_ROWS`` count.
    If ``end_column`` is given, it also contains the last row's end, and a row that starts more
    than ``max_gap`` after the previous row ends begins a new island.
    """
    window = Window.partitionBy(*key, _GROUP).orderBy(start_column)
    values = F.struct(*value_columns)
    continues_previous = F.lag(values).over(window) == values
    aggregates = [
        F.min(start_column).alias(start_column),
        F.sum(MERGED_ROWS).alias(MERGED_ROWS),
    ]
    if end_column:
        previous_end = F.lag(end_column).over(window)
        continues_previous &= previous_end.isNull() | (
            F.col(start_column) - previous_end <= interval_literal(max_gap)
        )
        aggregates.append(F.max_by(end_column, start_column).alias(end_column))

    def merge_islands(intervals_df: DataFrame, merge_condition: Column) -> DataFrame:
        return (
            intervals_df.withColumn("_spell", F.when(merge_condition, 0).otherwise(1))
            .withColumn("_spell", F.sum("_spell").over(window))
            .groupBy(*key, _GROUP, "_spell", *value_columns)
            .agg(*aggregates)
        )

    bucketed_df = df.withColumns(
        {_GROUP: minute_number(start_column), MERGED_ROWS: F.lit(1)}
    )
    minute_islands_df = merge_islands(bucketed_df, continues_previous)
    regrouped_df = minute_islands_df.withColumns(
        {_MINUTE: F.col(_GROUP), _GROUP: _inner_group(start_column, window)}
    )
    continues_across_minutes = continues_previous & (
        F.lag(_MINUTE).over(window) != F.col(_MINUTE)
    )
    return merge_islands(regrouped_df, continues_across_minutes).drop(_GROUP, "_spell")


def _with_neighbour(
    df: DataFrame,
    key: Sequence[str],
    ts_column: str,
    output_column: str,
    offset_expr: Column,
) -> DataFrame:
    window = Window.partitionBy(*key, _GROUP).orderBy(ts_column)
    neighbour = offset_expr.over(window)
    return (
        df.withColumn(_GROUP, minute_number(ts_column))
        .withColumns(
            {output_column: neighbour, _GROUP: _inner_group(ts_column, window)}
        )
        .withColumn(output_column, F.coalesce(output_column, neighbour))
        .drop(_GROUP)
    )


def _inner_group(ts_column: str, window: WindowSpec) -> Column:
    """Return the minute for interior rows, and null for boundary rows so they share a group."""
    is_interior = (
        F.lag(ts_column).over(window).isNotNull()
        & F.lead(ts_column).over(window).isNotNull()
    )
    return F.when(is_interior, F.col(_GROUP))
