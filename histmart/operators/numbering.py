"""Dense surrogate keys for tables of any size."""

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histmart.runtime import checkpoint

# monotonically_increasing_id stores a row's position within its partition in this many low
# bits, and the partition ID in the upper bits.
_POSITION_BITS = 33


def assign_surrogate_keys(
    df: DataFrame,
    order_by: Sequence[str],
    id_column: str,
    start: int = 1,
    per: str | None = None,
) -> DataFrame:
    """Assign consecutive IDs from ``start``, in ascending ``order_by`` order with nulls first.

    The ID becomes the first column. Rows that are unique on ``order_by`` always get the same
    IDs, regardless of partitioning. ``per`` optionally names a low-cardinality, non-null string
    column; numbering restarts for each of its values.

    A global ``row_number`` would run in a single task. Instead, rows are range-partitioned and
    numbered within each partition, and only the row counts are collected to compute partition
    offsets. The sorted rows are checkpointed first, because recomputing them could produce
    different partition boundaries.
    """
    group = F.col(per) if per else F.lit("")
    sorted_df = df.orderBy(group, *order_by)
    indexed_df = checkpoint(
        sorted_df.withColumn(id_column, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(id_column, _POSITION_BITS).cast("int")
    position = F.col(id_column).bitwiseAND(2**_POSITION_BITS - 1)

    partition_sizes = Counter()
    group_sizes = Counter()
    for partition, group_value, size in (
        indexed_df.groupBy(partition_id, group).count().collect()
    ):
        partition_sizes[partition] += size
        group_sizes[group_value] += size
    preceding_sizes = (
        partition_sizes[partition]
        for partition in range(max(partition_sizes, default=0))
    )
    offsets_sql = ", ".join(
        f"{offset}L" for offset in accumulate(preceding_sizes, initial=start)
    )
    surrogate_key = F.get(F.expr(f"array({offsets_sql})"), partition_id) + position
    for group_value in sorted(group_sizes)[:-1]:
        surrogate_key -= F.when(
            group > group_value, group_sizes[group_value]
        ).otherwise(0)
    return indexed_df.select(surrogate_key.alias(id_column), *df.columns)
