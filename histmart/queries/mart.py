"""Queries that build and refresh the fact table, alone or together with the history."""

from contextlib import suppress
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histmart.operators import facts, versions
from histmart.operators.dimensions import DATE_ID, lookup_values
from histmart.operators.joins import join_lookup
from histmart.operators.snapshots import get_median_run
from histmart.plans import layout, star, upkeep
from histmart.plans import mart as jobs
from histmart.plans.drills import InjectedFailure, with_injected_failure
from histmart.plans.erasure import erase_entities
from histmart.plans.history import repair_history
from histmart.plans.layout import FACT
from histmart.plans.mending import repair_keys
from histmart.queries import tables
from histmart.queries.tables import LAST_RUN
from histmart.sales import FLAGS, HISTORY, LOOKUPS, MART, PING
from histmart.spec import Lookup, StarSpec

DAY_WITHOUT_END_KEYS = date(2026, 3, 1)

ENTITY_TABLES = (
    "source_snapshots",
    "entity_history",
    "fact_versions",
    "dim_customer",
    "email_corrections",
    "deleted_stage",
)

ORDER_STAR = StarSpec(
    fact_key=("o_orderkey",),
    fact_columns=(
        "o_orderkey",
        "buyer_id",
        "state_id",
        "order_date_id",
        "o_totalprice",
    ),
    lookups=(
        Lookup("buyer", ("o_custkey",)),
        Lookup("state", ("o_orderstatus", "o_orderpriority")),
    ),
    date_keys={"order_date_id": "o_orderdate"},
)


def mart_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new mart from the open versions and return its fact table with customer emails."""
    mart_store = tables.create_store(spark, "mart")
    jobs.load_mart(tables.copy_history_store(spark, data_dir), mart_store, MART)
    return tables.fact_with_emails(mart_store.latest())


def mart_refresh(
    spark: SparkSession, data_dir: str, run_ts: datetime = LAST_RUN
) -> DataFrame:
    """Run the pending mart refresh and return the fact table with customer emails."""
    history_store = tables.copy_history_store(spark, data_dir, with_deleted=True)
    mart_store = tables.copy_mart_store(spark, data_dir)
    jobs.refresh_mart(history_store, mart_store, MART, run_ts)
    return tables.fact_with_emails(mart_store.latest())


def mart_catch_up(
    spark: SparkSession, data_dir: str, as_of: datetime = LAST_RUN
) -> DataFrame:
    """Update the fact table with the versions and end timestamps from skipped refreshes."""
    mart_store = tables.copy_mart_store(spark, data_dir)
    jobs.catch_up_mart(
        tables.copy_history_store(spark, data_dir), mart_store, MART, as_of
    )
    return mart_store.read(FACT)


def mart_rebuild(
    spark: SparkSession, data_dir: str, as_of: datetime = LAST_RUN
) -> DataFrame:
    """Repair the history and rebuild the fact table using the existing lookup IDs."""
    history_store = tables.copy_history_store(spark, data_dir)
    mart_store = tables.copy_mart_store(spark, data_dir)
    repair_history(history_store, HISTORY)
    jobs.catch_up_mart(history_store, mart_store, MART, as_of, strict=True)
    return mart_store.read(FACT)


def mart_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored mart's primary and foreign key violations, as reported by its jobs."""
    return jobs.mart_violations(tables.copy_mart_store(spark, data_dir).latest(), MART)


def mart_repair_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair key violations and return the fact table with emails, flagging remapped rows."""
    mart_store = tables.copy_mart_store(spark, data_dir)
    fact_df = repair_keys(tables.copy_history_store(spark, data_dir), mart_store, MART)
    *fact_columns, repaired_column = fact_df.columns
    return tables.fact_with_emails(mart_store.latest(), fact_df).select(
        *fact_columns, "email", repaired_column
    )


def warehouse_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new warehouse from the earliest snapshot and return its denormalized fact table."""
    warehouse = tables.create_warehouse(spark)
    warehouse.first_load(*tables.read_first_snapshot(spark, data_dir))
    release = warehouse.mart.latest()
    calendar_df = release.read(layout.CALENDAR)
    weekdays_df = calendar_df.select(
        F.col(DATE_ID).alias("valid_from_id"), "weekday_name"
    )
    denormalized_df = lookup_values(
        tables.fact_with_emails(release), star.read_lookups(release, LOOKUPS)
    )
    lookup_columns = [
        name for lookup in LOOKUPS for name in (lookup.id_column, *lookup.columns)
    ]
    version_columns = [
        "entity_id",
        "row_hash",
        "email",
        "status",
        *lookup_columns,
        *FLAGS,
        "valid_from",
    ]
    return join_lookup(denormalized_df, weekdays_df, ["valid_from_id"]).select(
        *version_columns, *weekdays_df.columns
    )


def warehouse_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every snapshot into a new warehouse and return its fact table with emails.

    A failure is injected into the median run after its history update but before its mart
    refresh finishes. A restart then completes the run.
    """
    archive_df = tables.archive(spark, data_dir)
    warehouse = tables.create_warehouse(spark)
    failing_warehouse = replace(
        warehouse,
        mart=with_injected_failure(
            warehouse.mart, [get_median_run(archive_df, HISTORY)]
        ),
    )
    with suppress(InjectedFailure):
        failing_warehouse.run_all(archive_df)
    warehouse.run_all(archive_df)
    return tables.fact_with_emails(warehouse.mart.latest())


def warehouse_erase_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase entities staged as deleted from all tables and return row counts before and after."""
    table_paths = {table: tables.table_path(data_dir, table) for table in ENTITY_TABLES}
    store = tables.create_store(spark, "erased")
    erase_entities(
        tables.read(spark, data_dir, "deleted_stage"), store, HISTORY.key, table_paths
    )
    return store.read(layout.ERASURES)


def star_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an orders star schema with buyer and state dimensions and return its fact table."""
    store = tables.create_store(spark, "orders")
    star.load_star(
        tables.read(spark, data_dir, "orders"), store, ORDER_STAR, "fact_orders"
    )
    return store.read("fact_orders")


def fact_build(
    spark: SparkSession, data_dir: str, day: date = tables.LAST_DAY
) -> DataFrame:
    """Build a fact row for each version that was opened on ``day`` and is still open."""
    opened_df = versions.opened_on(tables.history(spark, data_dir), HISTORY, day)
    return facts.build_fact(opened_df, tables.lookups(spark, data_dir), MART.star)


def fact_append(
    spark: SparkSession, data_dir: str, day: date = tables.LAST_DAY
) -> DataFrame:
    """Append the versions from ``day`` that are not yet loaded and return the fact table."""
    delta_df = facts.daily_delta(tables.history(spark, data_dir), HISTORY, day)
    mart_store = tables.copy_mart_store(spark, data_dir)
    with mart_store.publish() as draft:
        lookups = star.read_lookups(draft, LOOKUPS)
        draft.append(
            FACT, facts.rows_to_append(draft.read(FACT), delta_df, lookups, MART, day)
        )
    return mart_store.read(FACT)


def fact_close_superseded(
    spark: SparkSession, data_dir: str, run_ts: datetime = LAST_RUN
) -> DataFrame:
    """Close open rows superseded by a later version and return the fact table."""
    updated_df = versions.close_superseded(
        tables.read_fact(spark, data_dir), HISTORY, run_ts
    )
    return tables.publish_and_read(updated_df, FACT)


def fact_close_deleted(
    spark: SparkSession, data_dir: str, run_ts: datetime = LAST_RUN
) -> DataFrame:
    """Close open rows staged as deleted by the last history run and return the fact table."""
    deleted_df = tables.read(spark, data_dir, "deleted_stage")
    updated_df = versions.close_listed(
        tables.read_fact(spark, data_dir), deleted_df, HISTORY, run_ts
    )
    return tables.publish_and_read(updated_df, FACT)


def fact_backfill_end_key(
    spark: SparkSession, data_dir: str, day: date = DAY_WITHOUT_END_KEYS
) -> DataFrame:
    """Backfill the end date key for rows closed on ``day`` and return the fact table."""
    updated_df = facts.set_end_keys(tables.read_fact(spark, data_dir), MART, day)
    return tables.publish_and_read(updated_df, FACT)


def fact_purge_expired(
    spark: SparkSession, data_dir: str, as_of: datetime = LAST_RUN
) -> DataFrame:
    """Purge rows closed at least 365 days before ``as_of`` and return the fact table."""
    retained_df = versions.purge_expired(
        tables.read_fact(spark, data_dir), HISTORY, as_of
    )
    return tables.publish_and_read(retained_df, FACT)


def fact_resolve_late_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add late-arriving phone-check members and return the versions whose key they resolve."""
    mart_store = tables.copy_mart_store(spark, data_dir)
    upkeep.resolve_late_keys(
        tables.copy_history_store(spark, data_dir), mart_store, MART, PING
    )
    return mart_store.read(layout.RESOLVED_KEYS)
