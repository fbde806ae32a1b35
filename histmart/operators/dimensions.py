"""Lookup dimensions and the calendar dimension."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histmart.functions.dates import (
    calendar_attributes,
    date_literal,
    date_key,
    weekend_flag,
)
from histmart.functions.predicates import all_not_null
from histmart.operators.joins import join_lookup
from histmart.operators.numbering import assign_surrogate_keys
from histmart.operators.rows import cast_columns
from histmart.spec import Lookup

DATE_ID = "date_id"
ROWS = "_rows"

_LOOKUP = "_lookup"
_ID = "_id"

Dimensions = Mapping[Lookup, DataFrame]


def distinct_members(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``columns`` by exact match, treating null as a value."""
    return df.select(*columns).distinct()


def build_dimension(df: DataFrame, lookup: Lookup) -> DataFrame:
    """Build a dimension of distinct values with surrogate keys from 1, ascending with nulls first."""
    members = distinct_members(df, lookup.columns)
    return assign_surrogate_keys(members, lookup.columns, lookup.id_column)


def members_by_lookup(
    df: DataFrame, lookups: Sequence[Lookup], *group_cols: str
) -> DataFrame:
    """Return the distinct members of several lookups per ``group_cols``, in one scan of ``df``.

    ``ROWS`` holds each member's row count. Use ``members_of`` to select a single lookup.
    """
    columns = list(dict.fromkeys(name for lookup in lookups for name in lookup.columns))

    def build_stack_row(lookup: Lookup) -> str:
        values = (f"`{name}`" if name in lookup.columns else "NULL" for name in columns)
        return f"'{lookup.name}', {', '.join(values)}"

    aliases = ", ".join(f"`{name}`" for name in (_LOOKUP, *columns))
    stacked = F.expr(
        f"stack({len(lookups)}, {', '.join(map(build_stack_row, lookups))}) AS ({aliases})"
    )
    return (
        df.select(*group_cols, stacked)
        .groupBy(*group_cols, _LOOKUP, *columns)
        .agg(F.count("*").alias(ROWS))
    )


def members_of(members: DataFrame, lookup: Lookup) -> DataFrame:
    """Filter the output of ``members_by_lookup`` to one lookup."""
    return members.filter(F.col(_LOOKUP) == lookup.name)


def build_dimensions(df: DataFrame, lookups: Sequence[Lookup]) -> Dimensions:
    """Build several dimensions as in ``build_dimension``, sharing one scan and one sort."""
    if not lookups:
        return {}
    members = members_by_lookup(df, lookups).drop(ROWS)
    with_ids = assign_surrogate_keys(members, members.columns[1:], _ID, per=_LOOKUP)
    return {
        lookup: members_of(with_ids, lookup).select(
            F.col(_ID).alias(lookup.id_column), *lookup.columns
        )
        for lookup in lookups
    }


def build_new_members(df: DataFrame, dimension: DataFrame, lookup: Lookup) -> DataFrame:
    """Build members for values in ``df`` missing from the dimension, with ids after its maximum.

    Values containing a null are excluded, because no fact row could reference them.
    """
    incoming = distinct_members(df.filter(all_not_null(lookup.columns)), lookup.columns)
    new_members = incoming.join(
        member_ids(dimension, lookup), list(lookup.columns), "left_anti"
    )
    (max_id,) = dimension.select(F.max(lookup.id_column)).first()
    next_id = 1 if max_id is None else max_id + 1
    return assign_surrogate_keys(new_members, lookup.columns, lookup.id_column, next_id)


def member_ids(dimension: DataFrame, lookup: Lookup) -> DataFrame:
    """Return one id per member without nulls, keeping the smallest id for duplicate members."""
    non_null_members = dimension.filter(all_not_null(lookup.columns))
    return non_null_members.groupBy(*lookup.columns).agg(
        F.min(lookup.id_column).alias(lookup.id_column)
    )


def lookup_keys(
    df: DataFrame, dimensions: Dimensions, unique: bool = False
) -> DataFrame:
    """Add each dimension's surrogate key. Null, partially null or unmatched values get a null key.

    Values are first cast to the dimension's column types. No rows are dropped or duplicated.

    Args:
        unique: Assume no dimension has duplicate members, which saves one shuffle per dimension.
    """
    for lookup, dimension in dimensions.items():
        df = cast_columns(
            df, {name: dimension.schema[name].dataType for name in lookup.columns}
        )
    with_ids = df
    for lookup, dimension in dimensions.items():
        if unique:
            ids = dimension.select(*lookup.columns, lookup.id_column)
        else:
            ids = member_ids(dimension, lookup)
        with_ids = join_lookup(with_ids, ids, lookup.columns, keys_like=df)
    return with_ids


def lookup_values(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add the dimension attributes for each surrogate key. Null or unmatched keys yield nulls."""
    denormalized = fact
    for lookup, dimension in dimensions.items():
        denormalized = join_lookup(
            denormalized, dimension, [lookup.id_column], keys_like=fact
        )
    return denormalized


def build_calendar(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Build a calendar with one row per day from ``start_date`` to ``end_date``, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"the calendar cannot end on {end_date}, before it starts on {start_date}"
        )
    calendar_date = F.date_add(date_literal(start_date), F.col("id").cast("int"))
    day_offsets = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return day_offsets.select(calendar_date.alias("calendar_date")).withColumns(
        {
            DATE_ID: date_key("calendar_date"),
            **calendar_attributes("calendar_date"),
            "is_weekend": weekend_flag("calendar_date"),
        }
    )
