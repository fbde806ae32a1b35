"""Repair primary and foreign key violations in an imported mart."""

import operator
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histmart.functions.predicates import all_not_null, differs
from histmart.operators import versions
from histmart.operators.joins import join_lookup, match_keys
from histmart.operators.repair import REPAIRED
from histmart.operators.rows import greatest_per_key, union_all
from histmart.operators.snapshots import REASON
from histmart.plans import layout, star
from histmart.plans.layout import CUSTOMERS, FACT, HISTORY
from histmart.plans.mart import mart_violations
from histmart.runtime import run_concurrently
from histmart.sources.store import Draft, TableStore
from histmart.spec import Lookup, MartSpec


def repair_keys(history: TableStore, mart: TableStore, spec: MartSpec) -> DataFrame:
    """Repair the mart's key violations without renumbering ids. The repair is idempotent.

    * Lookup members with equal values are merged into the one with the smallest id.
    * Fact rows are deduplicated by key, keeping the greatest in column order. Duplicates and rows
      with a null key are moved to the ``set_aside`` table.
    * Foreign keys are remapped to the surviving member, or set to null if missing from the lookup.
    * A missing customer is added from its latest version, or with nulls if it has none.

    Returns:
        The new fact table with a ``repaired`` column that flags the rows whose ids changed.
    """
    lookups = spec.star.lookups
    with mart.publish() as draft:
        deduplicated, *id_mappings = run_concurrently(
            mart.spark,
            partial(_deduplicate_fact, draft, spec),
            *(partial(_merge_members, draft, lookup) for lookup in lookups),
        )
        joined = deduplicated
        for lookup, mapping in zip(lookups, id_mappings, strict=True):
            joined = join_lookup(
                joined, mapping, [lookup.id_column], keys_like=deduplicated
            )
        new_ids = {
            lookup.id_column: F.col(f"_{lookup.id_column}") for lookup in lookups
        }
        repaired = reduce(
            operator.or_, map(differs, new_ids, new_ids.values()), F.lit(False)
        )
        fact = joined.withColumns({**new_ids, REPAIRED: repaired}).select(
            *deduplicated.columns, REPAIRED
        )

        annotated, _ = run_concurrently(
            mart.spark,
            partial(
                layout.write_versions, draft, FACT, fact, spec.history, notes=[REPAIRED]
            ),
            partial(
                _add_missing_customers, draft, deduplicated, history.read(HISTORY), spec
            ),
        )
        star.require_no_violations(mart_violations(draft, spec), "broken keys")
        draft.drop(layout.KEY_VIOLATIONS)
    return annotated


def _deduplicate_fact(draft: Draft, spec: MartSpec) -> DataFrame:
    """Return one fact row per key, appending duplicate and null-key rows to ``set_aside``."""
    fact, key = draft.read(FACT), spec.star.fact_key
    deduplicated = draft.stage(greatest_per_key(fact, key, []))
    reason = F.when(all_not_null(key), "duplicate").otherwise("null_key")
    draft.append(
        layout.SET_ASIDE_ROWS, fact.exceptAll(deduplicated).withColumn(REASON, reason)
    )
    return deduplicated


def _merge_members(draft: Draft, lookup: Lookup) -> DataFrame:
    """Deduplicate a lookup by value and return the mapping from original ids to surviving ids."""
    id_col = lookup.id_column
    new_id_col = f"_{lookup.id_column}"
    members = draft.read(lookup.table)
    # Wrap the value columns in a struct to make the join null-safe.
    with_join_key = members.withColumn("_value", F.struct(*lookup.columns))
    min_ids = with_join_key.groupBy("_value").agg(F.min(id_col).alias(new_id_col))
    merged = draft.stage(join_lookup(with_join_key, min_ids, ["_value"]))
    draft.replace(
        lookup.table,
        merged.filter(F.col(id_col) == F.col(new_id_col)).select(members.columns),
    )
    return merged.select(id_col, new_id_col)


def _add_missing_customers(
    draft: Draft, fact: DataFrame, history: DataFrame, spec: MartSpec
) -> None:
    key = list(spec.history.key)
    customers = draft.read(CUSTOMERS)
    missing_keys = draft.stage(
        fact.select(key).distinct().join(customers, key, "left_anti")
    )
    customer_versions = versions.select_version_columns(
        history, spec.history, *spec.customer_attributes
    )
    latest = versions.latest_versions(
        match_keys(customer_versions, missing_keys, key), spec.history
    )
    new_customers = missing_keys.join(latest, key, "left").select(spec.customer_columns)
    draft.append(
        CUSTOMERS,
        union_all([customers.filter(F.lit(False)), new_customers], fill_missing=True),
    )
