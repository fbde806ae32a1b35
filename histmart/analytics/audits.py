"""Data quality audits that detect defects from unvalidated or interrupted loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histmart.functions.predicates import all_not_null
from histmart.operators.constraints import PROBLEM, ROW_COUNT
from histmart.operators.dimensions import (
    ROWS,
    Dimensions,
    lookup_keys,
    members_by_lookup,
    members_of,
)
from histmart.operators.joins import join_lookup
from histmart.operators.repair import overlaps_next
from histmart.operators.rows import union_all
from histmart.operators.timeline import NEXT, with_next
from histmart.runtime import checkpoint
from histmart.spec import HistorySpec, Lookup


def find_snapshot_key_violations(archive: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return each run's null (``null_key``), duplicate (``repeat``) and ``conflict`` keys.

    ``variants`` counts a key's distinct combinations of raw tracked values.
    """
    run_col = spec.run_column
    violation_type = (
        F.when(~all_not_null(spec.key), "null_key")
        .when(F.col("variants") > 1, "conflict")
        .when(F.col(ROW_COUNT) > 1, "repeat")
    )
    return (
        archive.groupBy(run_col, *spec.tracked)
        .agg(F.count("*").alias("_copies"))
        .groupBy(run_col, *spec.key)
        .agg(F.sum("_copies").alias(ROW_COUNT), F.count("*").alias("variants"))
        .select(
            run_col, *spec.key, violation_type.alias(PROBLEM), ROW_COUNT, "variants"
        )
        .filter(F.isnotnull(PROBLEM))
    )


def find_interval_violations(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return the keys with invalid validity intervals, with a count per violation type.

    Checks for duplicate rows, tied start times, multiple open versions, inverted intervals and
    overlaps. All counts except ``repeated_rows`` are over distinct rows. Gaps are allowed.
    """
    keyed_df = history.filter(all_not_null(spec.key))
    start, end = spec.valid_from, spec.valid_to
    deduped_df = keyed_df.groupBy(*spec.version_identity, end).agg(
        F.count("*").alias("_copies")
    )
    starts_df = with_next(
        keyed_df.select(spec.version_key).distinct(), spec.key, start, start
    )
    metrics = {
        "repeated_rows": F.sum("_copies") - F.count("*"),
        "tied_starts": (F.count("*") > 1).cast("long"),
        "open_versions": F.count_if(F.isnull(end)),
        "inverted": F.count_if(F.col(end) < F.col(start)),
        "overlapping": F.count_if(overlaps_next(spec, F.col(f"{NEXT}.{start}"))),
    }
    return (
        join_lookup(
            deduped_df, starts_df, spec.version_key, "inner", keys_like=keyed_df
        )
        .groupBy(spec.version_key)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .groupBy(*spec.key)
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .filter(
            "open_versions > 1 OR repeated_rows + tied_starts + inverted + overlapping > 0"
        )
    )


def find_duplicate_members(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return dimension members with duplicate values, which would cause join fan-out.

    Each row includes the smallest id for its value (``kept_id``) and the number of fact rows
    that reference the member (``fact_rows``).
    """

    def find_duplicates(lookup: Lookup, dimension: DataFrame) -> DataFrame:
        member_id = F.col(lookup.id_column).alias("member_id")
        members_df = dimension.select(
            member_id, F.struct(*lookup.columns).alias("_value")
        )
        duplicates_df = (
            members_df.groupBy("_value")
            .agg(F.min("member_id").alias("kept_id"), F.count("*").alias("_members"))
            .filter("_members > 1")
        )
        reference_counts_df = fact.groupBy(member_id).count()
        return (
            join_lookup(members_df, duplicates_df, ["_value"], "inner")
            .join(reference_counts_df, "member_id", "left")
            .withColumn("dimension", F.lit(lookup.name))
            .select(
                "dimension",
                "member_id",
                "kept_id",
                F.zeroifnull("count").alias("fact_rows"),
            )
        )

    return union_all(find_duplicates(*item) for item in dimensions.items())


def count_lookup_misses(df: DataFrame, dimensions: Dimensions, per: str) -> DataFrame:
    """Count rows with null, matched and unmatched lookup values, by ``per`` and dimension."""
    member_counts_df = checkpoint(members_by_lookup(df, list(dimensions), per))

    def count_outcomes(lookup: Lookup, dimension: DataFrame) -> DataFrame:
        values_df = members_of(member_counts_df, lookup)
        non_null = all_not_null(lookup.columns)
        matched = F.isnotnull(lookup.id_column)
        masks = {
            "null_rows": ~non_null,
            "matched_rows": matched,
            "unseen_rows": non_null & ~matched,
        }
        return (
            lookup_keys(values_df, {lookup: dimension})
            .groupBy(per, F.lit(lookup.name).alias("dimension"))
            .agg(
                *(
                    F.sum(F.col(ROWS) * mask.cast("int")).alias(n)
                    for n, mask in masks.items()
                ),
                F.count_if(masks["unseen_rows"]).alias("unseen_values"),
            )
        )

    return union_all(count_outcomes(*item) for item in dimensions.items())


def reconcile(
    fact: DataFrame, history: DataFrame, spec: HistorySpec, attributes: Sequence[str]
) -> DataFrame:
    """Return the versions that differ between fact and history, with the first ``problem`` found.

    A version's fact rows all match the history if and only if their minimum and maximum do,
    so both tables are aggregated to one row per version before the join.
    """

    def aggregate_by_version(df: DataFrame, side: str) -> DataFrame:
        structs = {"ends": F.struct(spec.valid_to), "values": F.struct(*attributes)}
        bounds = [
            F.array(F.min(c), F.max(c)).alias(f"{side}_{n}") for n, c in structs.items()
        ]
        grouped = df.filter(all_not_null(spec.key)).groupBy(spec.version_identity)
        return grouped.agg(F.count("*").alias(f"{side}_rows"), *bounds)

    mismatch_type = (
        F.when(F.isnull("fact_rows"), "missing_in_fact")
        .when(F.isnull("history_rows"), "missing_in_history")
        .when(F.col("fact_ends") != F.col("history_ends"), "end_differs")
        .when(F.col("fact_values") != F.col("history_values"), "values_differ")
        .when(F.col("fact_rows") != F.col("history_rows"), "count_differs")
    )
    row_counts = [
        F.zeroifnull(name).alias(name) for name in ("history_rows", "fact_rows")
    ]
    return (
        aggregate_by_version(history, "history")
        .join(aggregate_by_version(fact, "fact"), spec.version_identity, "full_outer")
        .select(*spec.version_identity, mismatch_type.alias(PROBLEM), *row_counts)
        .filter(F.isnotnull(PROBLEM))
    )
