"""Estimates from mergeable sketches, which shuffle a few kilobytes per task instead of rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from histmart.functions.dates import seconds_between
from histmart.functions.predicates import all_not_null
from histmart.operators.numbering import assign_surrogate_keys
from histmart.operators.rows import unpivot_columns
from histmart.runtime import checkpoint
from histmart.spec import HistorySpec

# 2**14 registers or entries give a standard error of about 0.8%.
_SKETCH_LG_K = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def estimate_cardinalities(
    df: DataFrame, attributes: Mapping[str, Sequence[str]], per: str
) -> DataFrame:
    """Estimate the distinct count of each named column group, excluding values with any null.

    Returns an ``estimate`` for each value of ``per``, plus an overall one where ``per`` is null.
    """
    hll_sketches = [
        F.hll_sketch_agg(
            F.when(all_not_null(columns), F.xxhash64(*columns)), _SKETCH_LG_K
        ).alias(name)
        for name, columns in attributes.items()
    ]
    return (
        df.groupBy(per)
        .agg(*hll_sketches)
        .unpivot(per, list(attributes), "attribute", "_sketch")
        .groupingSets([[per, "attribute"], ["attribute"]], per, "attribute")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("_sketch")).alias("estimate"))
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return the values that occur in at least ``min_share`` of all rows, with their row counts.

    A frequent-items sketch yields at most ``2 / min_share`` candidates per column, with no false
    negatives. A second scan counts only those, so the full columns are never shuffled.
    """
    strings_df = df.select([F.col(name).cast("string") for name in columns])
    candidates = strings_df.freqItems(list(columns), min_share / 2).first()
    candidate_cols = [
        F.when(F.col(name).isin(values), F.col(name)).alias(name)
        for name, values in zip(columns, candidates, strict=True)
    ]
    # Non-candidates are counted under null, so each column's counts sum to the total row count.
    counts_df = (
        unpivot_columns(strings_df.select(candidate_cols), columns)
        .groupBy("column_name", "value")
        .count()
    )
    return (
        counts_df.withColumn(
            "_rows", F.sum("count").over(Window.partitionBy("column_name"))
        )
        .filter(F.isnotnull("value") & (F.col("count") / F.col("_rows") >= min_share))
        .select("column_name", "value", F.col("count").alias("estimate"))
    )


def estimate_snapshot_overlaps(archive: DataFrame, spec: HistorySpec) -> DataFrame:
    """Estimate the distinct raw row counts of the union and intersection of each pair of runs.

    A single scan builds one theta sketch per run; only the sketches are joined.
    """
    run_col = spec.run_column
    # xxhash64 skips nulls, so include a null flag for each column in the hash.
    row_hash = F.xxhash64(*spec.tracked, *(F.isnull(name) for name in spec.tracked))
    per_run_df = archive.groupBy(run_col).agg(
        F.theta_sketch_agg(row_hash, _SKETCH_LG_K).alias("_sketch")
    )
    sketches_df = assign_surrogate_keys(checkpoint(per_run_df), [run_col], "_number")
    union_size = F.theta_sketch_estimate(
        F.theta_union("_earlier", "_later", _SKETCH_LG_K)
    )
    overlap = F.theta_sketch_estimate(F.theta_intersection("_earlier", "_later"))
    return (
        sketches_df.toDF("_number", "later_run", "_later")
        .filter("_number > 1")
        .withColumn("_number", F.expr("explode(sequence(1L, _number - 1))"))
        .join(sketches_df.toDF("_number", "earlier_run", "_earlier"), "_number")
        .select(
            "earlier_run",
            "later_run",
            union_size.alias("union_states"),
            overlap.alias("_both"),
        )
        .withColumn("shared_states", F.least("_both", "union_states"))
        .drop("_both")
    )


def estimate_lifetime_percentiles(
    history: DataFrame,
    spec: HistorySpec,
    per: str,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Count closed ``versions`` and estimate their lifetime percentiles in seconds, by ``per``."""
    start = F.col(spec.valid_from)
    end = F.col(spec.valid_to)
    quantiles = [p / 100 for p in percentiles]
    lifetimes = F.percentile_approx(
        seconds_between(start, end), quantiles, _PERCENTILE_ACCURACY
    )
    output_cols = [
        F.col("_found")[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)
    ]
    return (
        history.filter(end >= start)
        .groupBy(per)
        .agg(F.count("*").alias("versions"), lifetimes.alias("_found"))
        .select(per, "versions", *output_cols)
    )
