"""Build fact tables from denormalized rows and keep versioned facts in sync with their history."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histmart.functions.dates import date_key, is_on_date
from histmart.functions.predicates import all_not_null
from histmart.operators import versions
from histmart.operators.dimensions import Dimensions, lookup_keys
from histmart.operators.joins import join_lookup
from histmart.operators.rows import union_all
from histmart.spec import HistorySpec, Lookup, MartSpec, StarSpec


def build_fact(
    df: DataFrame, dimensions: Dimensions, star: StarSpec, unique: bool = False
) -> DataFrame:
    """Build one fact row per input row, replacing values with surrogate keys and adding date keys.

    See ``lookup_keys`` for ``unique``.
    """
    date_keys = {name: date_key(source) for name, source in star.date_keys.items()}
    return (
        lookup_keys(df, dimensions, unique)
        .withColumns(date_keys)
        .select(*star.fact_columns)
    )


def daily_delta(history: DataFrame, spec: HistorySpec, load_date: date) -> DataFrame:
    """Return the mart's daily increment: the latest open version per key starting on ``load_date``."""
    return versions.latest_versions(versions.opened_on(history, spec, load_date), spec)


def find_missing_versions(
    candidates: DataFrame, fact: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return the ``candidates`` (one per key and start time) not yet loaded into the fact table."""
    loaded_keys = fact.select(spec.version_key).distinct()
    return candidates.join(loaded_keys, spec.version_key, "left_anti")


def rows_to_append(
    fact: DataFrame,
    delta: DataFrame,
    dimensions: Dimensions,
    mart: MartSpec,
    load_date: date,
    unique: bool = False,
) -> DataFrame:
    """Build fact rows for a ``daily_delta``, skipping versions loaded by an earlier attempt.

    See ``lookup_keys`` for ``unique``.
    """
    already_loaded = fact.filter(is_on_date(mart.history.valid_from, load_date))
    missing = find_missing_versions(delta, already_loaded, mart.history)
    return build_fact(missing, dimensions, mart.star, unique)


def set_end_keys(
    fact: DataFrame, mart: MartSpec, end_date: date | None = None
) -> DataFrame:
    """Recompute the end date key for rows ending on ``end_date``, or for all rows if it is None."""
    end_col = mart.history.valid_to
    end_key = date_key(end_col)
    if end_date is not None:
        end_key = F.when(is_on_date(end_col, end_date), end_key).otherwise(
            F.col(mart.end_key)
        )
    return fact.withColumn(mart.end_key, end_key)


def refresh_fact(
    fact: DataFrame,
    new_rows: DataFrame,
    deleted: DataFrame,
    mart: MartSpec,
    run_ts: datetime,
    assume_valid: bool = False,
) -> DataFrame:
    """Return the full fact table after one run: append, close superseded and deleted rows, purge.

    End date keys are set for the date of the close time, which is the previous day for a run that
    starts just after midnight. With ``assume_valid``, only ``new_rows`` can supersede an open row.
    """
    spec = mart.history
    successors = new_rows if assume_valid else None
    combined = fact.unionByName(new_rows)
    combined = versions.close_superseded(
        combined, spec, run_ts, deleted, successors, assume_valid
    )
    with_end_keys = set_end_keys(combined, mart, spec.close_time(run_ts).date())
    return versions.purge_expired(with_end_keys, spec, run_ts)


def catch_up_fact(
    fact: DataFrame,
    history: DataFrame,
    dimensions: Dimensions,
    mart: MartSpec,
    as_of: datetime | None,
) -> DataFrame:
    """Return the full fact table with missing versions and end times backfilled from the history."""
    spec = mart.history
    missing = find_missing_versions(
        versions.deduplicate_by_start(history, spec), fact, spec
    )
    end_times = (
        versions.closed_versions(history, spec)
        .groupBy(spec.version_identity)
        .agg(F.max(spec.valid_to).alias(spec.valid_to))
    )
    open_rows = versions.open_versions(fact, spec).drop(spec.valid_to)
    parts = [
        versions.closed_versions(fact, spec),
        join_lookup(open_rows, end_times, spec.version_identity),
        build_fact(missing, dimensions, mart.star),
    ]
    return versions.purge_expired(set_end_keys(union_all(parts), mart), spec, as_of)


def find_late_arriving_keys(
    fact: DataFrame,
    history: DataFrame,
    dimension: DataFrame,
    lookup: Lookup,
    spec: HistorySpec,
) -> DataFrame:
    """Find versions with a null surrogate key in the fact whose dimension member now exists.

    Each version is returned once, with its surrogate key and dimension attributes.
    """
    identity_cols = spec.version_identity
    unresolved = (
        fact.filter(F.isnull(lookup.id_column)).select(identity_cols).distinct()
    )
    attributes = (
        history.filter(all_not_null(lookup.columns))
        .select(*identity_cols, *lookup.columns)
        .distinct()
    )
    with_ids = lookup_keys(
        attributes.join(unresolved, identity_cols, "left_semi"), {lookup: dimension}
    )
    resolved = with_ids.filter(F.isnotnull(lookup.id_column))
    return resolved.select(*identity_cols, lookup.id_column, *lookup.columns)


def backfill_keys(
    fact: DataFrame, resolved: DataFrame, lookup: Lookup, spec: HistorySpec
) -> DataFrame:
    """Return the full fact table with null surrogate keys filled from ``find_late_arriving_keys``."""
    ids = resolved.select(*spec.version_identity, lookup.id_column)
    unresolved = fact.filter(F.isnull(lookup.id_column)).drop(lookup.id_column)
    backfilled = join_lookup(unresolved, ids, spec.version_identity)
    return fact.filter(F.isnotnull(lookup.id_column)).unionByName(backfilled)


def find_expired_customers(
    customers: DataFrame,
    fact: DataFrame,
    history: DataFrame,
    spec: HistorySpec,
    as_of: datetime,
) -> DataFrame:
    """Return customers with no retained version in either table, and their last end time, if any."""
    key_cols = list(spec.key)
    last_end_col = f"last_{spec.valid_to}"
    end_times = union_all(
        table.select(*key_cols, spec.valid_to) for table in (fact, history)
    )
    retention_status = end_times.groupBy(key_cols).agg(
        F.max(spec.valid_to).alias(last_end_col),
        F.bool_or(versions.is_retained(spec, as_of)).alias("_retained"),
    )
    joined = customers.select(key_cols).join(retention_status, key_cols, "left")
    return joined.filter(~F.col("_retained").eqNullSafe(True)).drop("_retained")
