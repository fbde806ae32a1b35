"""Erase specified entities from all tables atomically, before the retention period ends."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histmart.errors import SchemaError
from histmart.functions.predicates import all_not_null
from histmart.operators.joins import join_lookup, without_keys
from histmart.operators.rows import union_all
from histmart.plans import layout
from histmart.runtime import run_concurrently
from histmart.sources.store import TableStore


def erase_entities(
    entities: DataFrame,
    store: TableStore,
    key: Sequence[str],
    locations: Mapping[str, str] | None = None,
) -> list[str]:
    """Delete the rows of ``entities`` from every table in the store that has the ``key`` columns.

    ``entities`` may be any size, contain duplicate keys and be read from one of those tables. All
    tables are published atomically, so an interrupted erasure leaves them unchanged. The audit
    table ``erasures`` records each table's ``rows_before`` and ``rows_after`` per requested key,
    with all other rows counted under a null key.

    Args:
        locations: Paths of Parquet tables to import during the erasure, by table name. Their
            erased rows are never written to the store, and the source files are not modified.

    Returns:
        The folders of earlier releases, which may still contain erased rows. The erasure is
        complete once their owner has removed them.
    """
    key = list(key)
    with store.publish() as draft:
        for table, path in (locations or {}).items():
            draft.attach(
                table, path, store.spark.read.parquet(path, mergeSchema=True).schema
            )
        tables_with_key = [
            t for t in draft.tables if set(key) <= set(draft.schema(t).names)
        ]
        tables = [table for table in tables_with_key if table != layout.ERASURES]
        if not tables or set(locations or ()) - set(tables):
            raise SchemaError(f"a table to erase from lacks the key {key}")

        keys = draft.stage(entities.filter(all_not_null(key)).select(key).distinct())
        before = {table: draft.read(table) for table in tables}
        erase = partial(without_keys, keys=keys, on=key)
        run_concurrently(
            store.spark, *(partial(draft.filter, table, erase) for table in tables)
        )
        audits = (
            _build_erasure_audit(t, before[t], draft.read(t), keys) for t in tables
        )
        draft.replace(layout.ERASURES, union_all(audits))
        # This report may contain erased keys as strings. The next mart job regenerates it.
        draft.drop(layout.KEY_VIOLATIONS)
        if layout.is_validated(draft) and not locations:
            layout.mark_validated(draft)
    return store.unused_folders()


def _build_erasure_audit(
    table: str, before: DataFrame, after: DataFrame, keys: DataFrame
) -> DataFrame:
    key, side = keys.columns, F.col("_side")
    tagged_dfs = (
        df.select(*key, F.lit(i).alias("_side")) for i, df in enumerate((before, after))
    )
    flagged = join_lookup(
        union_all(tagged_dfs), keys.withColumn("_listed", F.lit(True)), key
    )
    rows = flagged.select(
        *(F.when(F.col("_listed"), F.col(c)).alias(c) for c in key), "_side"
    )
    # Every requested key and the null key get an audit row, even if no rows match.
    audit_inputs = [rows, keys, keys.sparkSession.range(1).drop("id")]
    return (
        union_all(audit_inputs, fill_missing=True)
        .groupBy(F.lit(table).alias("table_name"), *key)
        .agg(
            F.count_if(side == 0).alias("rows_before"),
            F.count_if(side == 1).alias("rows_after"),
        )
    )
