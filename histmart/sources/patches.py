"""Compute and apply row-level diffs for tables with a unique key.

A streaming micro-batch changes a few rows spread across many files. Storing only those rows as
a *patch* (merge-on-read) avoids rewriting every affected file.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OLD_COL = "_old"
NEW_COL = "_new"
ORDER_COL = "_order"


def diff_by_key(
    before_df: DataFrame, after_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return changed keys with their rows in ``OLD_COL`` and ``NEW_COL`` (null if absent)."""
    row_struct = F.struct(*before_df.columns)
    old_df = before_df.select(*key, row_struct.alias(OLD_COL))
    new_df = after_df.select(*key, row_struct.alias(NEW_COL))
    return old_df.join(new_df, list(key), "full_outer").filter(
        ~F.equal_null(OLD_COL, NEW_COL)
    )


def latest(patches_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge patches into one, keeping the change with the highest ``ORDER_COL`` for each key."""
    return patches_df.groupBy(*key).agg(
        F.max_by(NEW_COL, ORDER_COL).alias(NEW_COL), F.max(ORDER_COL).alias(ORDER_COL)
    )


def apply_patches(
    df: DataFrame, patches_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply the upserts and deletes in ``patches_df`` to ``df``."""
    unchanged_df = df.join(patches_df.select(*key), list(key), "left_anti").select(
        df.columns
    )
    return unchanged_df.union(
        latest(patches_df, key).filter(F.isnotnull(NEW_COL)).select(f"{NEW_COL}.*")
    )
