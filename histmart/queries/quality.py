"""Data quality checks for keys, validity intervals and source extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histmart.analytics import audits, profiles
from histmart.operators.constraints import (
    PROBLEM,
    ROW_COUNT,
    find_foreign_key_violations,
    find_primary_key_violations,
)
from histmart.operators.rows import cast_columns, union_all
from histmart.queries import tables
from histmart.sales import FLAGS, HISTORY, LOOKUPS

# Primary key of each stored dimension. The fact table's foreign keys use the same names.
DIMENSION_KEYS = {"dim_customer": "entity_id"} | {
    lookup.table: lookup.id_column for lookup in LOOKUPS
}


def check_snapshot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null, duplicate and conflicting business keys in each snapshot."""
    return audits.find_snapshot_key_violations(tables.archive(spark, data_dir), HISTORY)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in the history, fact and dimension tables."""
    primary_keys = dict.fromkeys(
        ["entity_history", "fact_versions"], HISTORY.version_key
    )
    primary_keys |= {table: [column] for table, column in DIMENSION_KEYS.items()}
    table_violations = [
        find_primary_key_violations(tables.read(spark, data_dir, table), key_columns)
        .withColumnRenamed(key_columns[0], "key_id")
        .withColumn("table_name", F.lit(table))
        for table, key_columns in primary_keys.items()
    ]
    violations_df = union_all(table_violations, fill_missing=True)
    return violations_df.select(
        "table_name", "key_id", "valid_from", PROBLEM, ROW_COUNT
    )


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys for all five dimensions in a single fact table scan."""
    join_keys = ["column_name", "missing_id"]
    fact_keys_df = tables.read_fact(spark, data_dir).unpivot(
        "valid_to", [*DIMENSION_KEYS.values()], *join_keys
    )
    dimension_keys_df = union_all(
        tables.read(spark, data_dir, table)
        .select(F.lit(column), column)
        .toDF(*join_keys)
        for table, column in DIMENSION_KEYS.items()
    )
    open_row_count = F.count_if(F.isnull("valid_to")).alias("open_rows")
    violations_df = find_foreign_key_violations(
        fact_keys_df, dimension_keys_df, join_keys, open_row_count
    )
    return violations_df.withColumnRenamed(ROW_COUNT, "fact_rows")


def check_natural_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate natural keys in the lookups and count the fact rows per surrogate key."""
    return audits.find_duplicate_members(
        tables.read_fact(spark, data_dir), tables.lookups(spark, data_dir)
    )


def check_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities with duplicate, same-start, overlapping, inverted or multiple open versions."""
    return audits.find_interval_violations(tables.history(spark, data_dir), HISTORY)


def reconcile_fact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find versions that differ between the fact and history tables."""
    fact_df = tables.read_fact(spark, data_dir)
    history_df = tables.history(spark, data_dir)
    return audits.reconcile(fact_df, history_df, HISTORY, ["status", *FLAGS])


def lookup_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unmatched snapshot rows per run and lookup, broken down by cause."""
    typed_df = cast_columns(tables.archive(spark, data_dir), HISTORY.casts)
    return audits.count_lookup_misses(
        typed_df, tables.lookups(spark, data_dir), per=HISTORY.run_column
    )


def ping_cast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which raw phone-check results cast to numbers and which become null."""
    return profiles.cast_outcomes(
        tables.archive(spark, data_dir), HISTORY, "ping_result"
    )


def snapshot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count and top value frequency per run and tracked column."""
    return profiles.snapshot_profiles(tables.archive(spark, data_dir), HISTORY)


def snapshot_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, returning, changed and deleted keys per run, starting from an empty history."""
    return profiles.run_summaries(tables.archive(spark, data_dir), HISTORY)
