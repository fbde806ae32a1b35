"""Entity and version lifecycle reports that work on any history table."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from histmart.functions import dates
from histmart.functions.predicates import all_not_null, differs
from histmart.operators.timeline import (
    NEXT,
    PREVIOUS,
    merge_consecutive_rows,
    with_next,
    with_previous,
)
from histmart.operators.versions import (
    closed_versions,
    select_version_columns,
    deduplicate_by_start,
)
from histmart.spec import HistorySpec

_MICROSECONDS_PER_DAY = timedelta(days=1) // timedelta(microseconds=1)


def summarize_lifecycles(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Summarize each key's first appearance, versions, recurring states, absences and deletion.

    An absence is a gap between consecutive versions that exceeds ``spec.close_offset``.
    """
    start, end = spec.valid_from, spec.valid_to
    versions_df = with_next(
        deduplicate_by_start(select_version_columns(history, spec), spec),
        spec.key,
        start,
        start,
    )
    next_start = F.col(f"{NEXT}.{start}")
    has_gap = next_start - F.col(end) > dates.interval_literal(spec.close_offset)
    gap_seconds = F.when(has_gap, dates.seconds_between(F.col(end), next_start))
    return versions_df.groupBy(*spec.key).agg(
        F.min(start).alias("first_seen"),
        F.count("*").alias("versions"),
        (F.count("*") - F.count_distinct(spec.row_hash)).alias("recurrences"),
        F.count(gap_seconds).alias("absences"),
        F.max(gap_seconds).alias("longest_absence_seconds"),
        F.max_by(end, start).alias("deleted_at"),
    )


def compute_change_rates(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Count the changes between a key's consecutive versions, by month and attribute.

    ``sole_cause`` counts the versions that would not exist if the attribute weren't tracked.
    """
    start = spec.valid_from
    versions_df = deduplicate_by_start(history.drop(spec.valid_to), spec)
    pairs_df = with_previous(versions_df, spec.key, start, *spec.attributes).filter(
        F.isnotnull(PREVIOUS)
    )

    def detect_change(name: str) -> Column:
        prev_col = f"{PREVIOUS}.{name}"
        flags = [F.isnull(name).alias("to_null"), F.isnull(prev_col).alias("from_null")]
        return F.when(
            differs(prev_col, name), F.struct(F.lit(name).alias("column_name"), *flags)
        )

    changes = F.array_compact(
        F.array([detect_change(name) for name in spec.attributes])
    )
    month = dates.month_start(start).alias("month_start")
    return (
        pairs_df.select(*spec.key, month, changes.alias("_all"))
        .select(
            *spec.key,
            "month_start",
            F.size("_all").alias("_causes"),
            F.inline_outer("_all"),
        )
        .filter(F.isnotnull("column_name"))
        .groupBy("month_start", "column_name")
        .agg(
            F.count("*").alias("changes"),
            F.count_if("to_null").alias("to_null"),
            F.count_if("from_null").alias("from_null"),
            F.count_if(F.col("_causes") == 1).alias("sole_cause"),
            F.count_distinct(*spec.key).alias("entities"),
        )
    )


def compute_transitions(
    history: DataFrame, spec: HistorySpec, attribute: str
) -> DataFrame:
    """Count an attribute's value transitions, with the mean days spent in the previous value."""
    start = spec.valid_from
    from_col = f"from_{attribute}"
    to_col = f"to_{attribute}"
    versions_df = deduplicate_by_start(
        history.select(*spec.version_identity, attribute), spec
    )
    periods_df = merge_consecutive_rows(versions_df, spec.key, start, [attribute])
    duration_micros = dates.microseconds(start) - dates.microseconds(
        f"{PREVIOUS}.{start}"
    )
    # Sum as decimals: the result is exact in any order, and a long could overflow.
    total_days = (
        F.sum(duration_micros.cast("decimal(28,0)")).cast("double")
        / _MICROSECONDS_PER_DAY
    )
    share = F.col("transitions") / F.sum("transitions").over(
        Window.partitionBy(from_col)
    )
    return (
        with_previous(periods_df, spec.key, start, start, attribute)
        .filter(F.isnotnull(PREVIOUS))
        .groupBy(
            F.col(f"{PREVIOUS}.{attribute}").alias(from_col),
            F.col(attribute).alias(to_col),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct(*spec.key).alias("entities"),
            (total_days / F.count("*")).alias("mean_days"),
        )
        .select(
            from_col,
            to_col,
            "transitions",
            "entities",
            share.alias("share"),
            "mean_days",
        )
    )


def find_most_changed_keys(
    history: DataFrame, spec: HistorySpec, places: int = 10
) -> DataFrame:
    """Return each month's top keys by new version count, a sign of a flapping or shared key."""
    rank_window = Window.partitionBy("month_start").orderBy(
        F.desc("versions"), *spec.key
    )
    month = dates.month_start(spec.valid_from).alias("month_start")
    return (
        history.filter(all_not_null(spec.key))
        .select(spec.version_identity)
        .distinct()
        .groupBy(month, *spec.key)
        .agg(
            F.count("*").alias("versions"),
            F.count_distinct(spec.row_hash).alias("distinct_states"),
        )
        # Spark applies the row_number limit within each task, before shuffling by month.
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select("month_start", "place", *spec.key, "versions", "distinct_states")
    )


def build_retention_schedule(
    history: DataFrame, spec: HistorySpec, as_of: datetime
) -> DataFrame:
    """Count expiring rows, overdue rows and keys whose last version expires, by month."""
    if spec.retention is None:
        raise ValueError("this history keeps its versions for ever")
    expires_at = F.col(spec.valid_to) + dates.interval_literal(spec.retention)
    month = dates.month_start(expires_at).alias("month_start")
    is_overdue = expires_at <= dates.timestamp_literal(spec.local_time(as_of))
    due_df = (
        closed_versions(history, spec)
        .groupBy(month)
        .agg(
            F.count("*").alias("due_rows"), F.count_if(is_overdue).alias("overdue_rows")
        )
    )
    expiring_keys_df = (
        history.filter(all_not_null(spec.key))
        .groupBy(*spec.key)
        .agg(
            F.max(spec.valid_to).alias(spec.valid_to),
            F.bool_and(F.isnotnull(spec.valid_to)).alias("_all_closed"),
        )
        .filter("_all_closed")
        .groupBy(month)
        .count()
    )
    key_count = F.zeroifnull("count").alias("vanishing_entities")
    return due_df.join(expiring_keys_df, "month_start", "left").select(
        *due_df.columns, key_count
    )


def compute_survival_curves(
    history: DataFrame, spec: HistorySpec, per: str, as_of: date
) -> DataFrame:
    """Compute the Kaplan-Meier probability that a version outlasts ``days``, grouped by ``per``.

    Open versions are right-censored at ``as_of``. The windows process one row per duration.
    """
    end = F.coalesce(F.to_date(spec.valid_to), dates.date_literal(as_of))
    durations_df = (
        select_version_columns(history, spec, per)
        .filter(all_not_null(spec.key))
        .distinct()
        .groupBy(per, dates.days_between(spec.valid_from, end).alias("days"))
        .agg(F.count("*").alias("_versions"), F.count(spec.valid_to).alias("ended"))
        .filter("days >= 0")
    )
    window = Window.partitionBy(per)
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(
        window.orderBy("days")
    )
    return (
        durations_df.withColumn(
            "at_risk", F.sum("_versions").over(window.orderBy(F.desc("days")))
        )
        .filter("ended > 0")
        .select(per, "days", "at_risk", "ended", survival.alias("survival"))
    )
