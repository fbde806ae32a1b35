"""Null-safe predicates over multiple columns."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(columns: Iterable[str]) -> Column:
    """Return whether all of the columns are non-null."""
    return reduce(operator.and_, [F.isnotnull(name) for name in columns])


def differs(old: Column | str, new: Column | str) -> Column:
    """Return whether two values differ. The comparison is null-safe, so no sentinel is needed."""
    return ~F.equal_null(old, new)


def changed_fields(old: str, new: str, fields: Iterable[str]) -> Column:
    """Return the comma-separated names of the fields that differ between two struct columns."""
    names = [F.when(differs(f"{old}.{name}", f"{new}.{name}"), name) for name in fields]
    return F.concat_ws(",", *names)


def is_set(flag_col: str) -> Column:
    """Return whether a flag column equals 1, treating null as unset."""
    return F.col(flag_col).eqNullSafe(1)
