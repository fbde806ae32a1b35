"""General-purpose DataFrame projection, filtering and reshaping."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from histmart.functions.casts import convert
from histmart.functions.predicates import all_not_null, differs


def project_layout(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select, order and rename columns using a mapping of source names to target names."""
    return df.select([F.col(old).alias(new) for old, new in column_mapping.items()])


def cast_columns(
    df: DataFrame, target_types: Mapping[str, DataType], strict: bool = False
) -> DataFrame:
    """Cast columns to ``target_types``. Invalid values become null, or raise if ``strict``."""
    cast_exprs = {
        field.name: convert(
            F.col(field.name), field.dataType, target_types[field.name], strict
        )
        for field in (df.schema[name] for name in target_types)
        if field.dataType != target_types[field.name]
    }
    return df.withColumns(cast_exprs) if cast_exprs else df


def filter_changed(df: DataFrame, column_pairs: Iterable[tuple[str, str]]) -> DataFrame:
    """Return rows where any (old, new) column pair differs, using null-safe comparison."""
    return df.filter(
        reduce(operator.or_, [differs(old, new) for old, new in column_pairs])
    )


def greatest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row that sorts last by ``order_by`` (nulls first) for each non-null key.

    The remaining columns break ties, so the result does not depend on input order. Using an
    aggregate instead of a window reduces a skewed key to one row per task before the shuffle.
    """
    tiebreakers = [name for name in df.columns if name not in (*key, *order_by)]
    return (
        df.filter(all_not_null(key))
        .groupBy(*key)
        .agg(F.max(F.struct(*order_by, *tiebreakers)).alias("_row"))
        .select([name if name in key else f"_row.{name}" for name in df.columns])
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and a string ``value``, keeping ``id_columns``."""
    string_columns = [F.col(name).cast("string").alias(name) for name in columns]
    return df.unpivot(list(id_columns), string_columns, "column_name", "value")


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)
