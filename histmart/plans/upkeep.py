"""Jobs that maintain the mart's dimensions between refreshes."""

from datetime import datetime

from pyspark.sql import DataFrame

from histmart.operators import facts, overwrite
from histmart.operators.rows import greatest_per_key, project_layout
from histmart.plans import layout
from histmart.plans.layout import CUSTOMER_CHANGES, CUSTOMERS, FACT, HISTORY
from histmart.plans.star import extend_lookups
from histmart.sources.store import TableStore
from histmart.spec import Lookup, MartSpec


def upsert_customers(incoming: DataFrame, mart: TableStore, spec: MartSpec) -> None:
    """Upsert ``incoming``, which must have one row per key, into the customer dimension.

    The ``customer_changes`` table is overwritten with this upsert's old and new values.
    """
    key = spec.history.key
    attributes = spec.customer_attributes
    with mart.publish() as draft:
        customers = draft.read(CUSTOMERS)
        changes = overwrite.member_changes(incoming, customers, key, attributes)
        draft.declare(CUSTOMER_CHANGES, changes.schema)
        draft.refill(CUSTOMER_CHANGES, changes)
        column_mapping = {name: name for name in key} | {
            f"new_{name}": name for name in attributes
        }
        new_values = project_layout(draft.read(CUSTOMER_CHANGES), column_mapping)
        draft.replace(CUSTOMERS, overwrite.upsert(customers, new_values, key))


def correct_customers(
    corrections: DataFrame, mart: TableStore, spec: MartSpec, at: str
) -> DataFrame:
    """Update existing customers with their latest correction, ordered by the time column ``at``.

    Returns the updated dimension with a ``corrected`` column.
    """
    key = spec.history.key
    attributes = spec.customer_attributes
    latest = greatest_per_key(corrections, key, [at, *attributes])
    with mart.publish() as draft:
        corrected = overwrite.apply_corrections(
            draft.read(CUSTOMERS), latest, key, attributes
        )
        return draft.replace(CUSTOMERS, corrected, notes=[overwrite.CORRECTED])


def purge_customers(
    history: TableStore, mart: TableStore, spec: MartSpec, as_of: datetime
) -> None:
    """Delete customers whose versions have all expired, so no address is kept past retention.

    Their keys and latest end times are published as ``purged_customers``.
    """
    history_df = history.read(HISTORY)
    with mart.publish() as draft:
        customers = draft.read(CUSTOMERS)
        expired = facts.find_expired_customers(
            customers, draft.read(FACT), history_df, spec.history, as_of
        )
        draft.replace(layout.PURGED_CUSTOMERS, expired)
        purged = draft.read(layout.PURGED_CUSTOMERS)
        draft.replace(
            CUSTOMERS, customers.join(purged, list(spec.history.key), "left_anti")
        )


def resolve_late_keys(
    history: TableStore, mart: TableStore, spec: MartSpec, lookup: Lookup
) -> None:
    """Extend a lookup with the history's values, then backfill the fact table's null foreign keys.

    The backfilled versions are published as ``resolved_keys``.
    """
    history_df = history.read(HISTORY)
    with mart.publish() as draft:
        extend_lookups(draft, history_df, [lookup])
        fact = draft.read(FACT)
        resolved = facts.find_late_arriving_keys(
            fact, history_df, draft.read(lookup.table), lookup, spec.history
        )
        draft.replace(layout.RESOLVED_KEYS, resolved)
        backfilled = facts.backfill_keys(
            fact, draft.read(layout.RESOLVED_KEYS), lookup, spec.history
        )
        layout.write_versions(draft, FACT, backfilled, spec.history)
