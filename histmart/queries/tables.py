"""Readers for the queries' input tables, and helpers that build scratch stores from them."""

from contextlib import AbstractContextManager, nullcontext
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from histmart import sales
from histmart.errors import RunOrderError
from histmart.operators.dimensions import Dimensions
from histmart.operators.joins import join_lookup
from histmart.operators.snapshots import get_run_snapshot
from histmart.plans import layout
from histmart.plans.warehouse import Warehouse
from histmart.runtime import new_scratch_path
from histmart.sources.files import read_declared
from histmart.sources.jdbc import Database, embedded_database
from histmart.sources.store import Release, TableStore
from histmart.spec import Lookup, schema_of

# Default run times. The stored history ends at LAST_RUN, whose mart refresh is still pending.
LAST_RUN = datetime(2026, 3, 2, 6)
NEXT_RUN = datetime(2026, 3, 3, 6)
LAST_DAY = LAST_RUN.date()

SCHEMAS = {
    "source_snapshots": sales.DELIVERY_SCHEMA,
    "entity_history": sales.HISTORY.history_schema,
    "deleted_stage": sales.DELETED_SCHEMA,
    "fact_versions": sales.FACT_SCHEMA,
    "dim_customer": sales.CUSTOMER_SCHEMA,
    **{lookup.table: sales.MART.lookup_schema(lookup) for lookup in sales.LOOKUPS},
    "email_corrections": sales.CORRECTION_SCHEMA,
    "events": schema_of(
        event_id=LongType(),
        ts=TimestampNTZType(),
        user_id=LongType(),
        event_type=StringType(),
        value=DoubleType(),
        props=StringType(),
    ),
    "orders": schema_of(
        o_orderkey=LongType(),
        o_custkey=LongType(),
        o_orderstatus=StringType(),
        o_totalprice=DoubleType(),
        o_orderdate=TimestampNTZType(),
        o_orderpriority=StringType(),
    ),
}


def table_path(data_dir: str, table: str) -> str:
    """Return the Parquet path of a table."""
    return f"{data_dir}/{table}.parquet"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the history table."""
    return read(spark, data_dir, "entity_history")


def read_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table."""
    return read(spark, data_dir, layout.FACT)


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer dimension."""
    return read(spark, data_dir, layout.CUSTOMERS)


def lookups(spark: SparkSession, data_dir: str, *specs: Lookup) -> Dimensions:
    """Read the lookup dimensions in ``specs``, or all four by default."""
    return {
        lookup: read(spark, data_dir, lookup.table) for lookup in specs or sales.LOOKUPS
    }


def archive(spark: SparkSession, data_dir: str, *untracked_columns: str) -> DataFrame:
    """Read the run timestamp, tracked columns and ``untracked_columns`` of all snapshots.

    Fails if any source file is missing one of these columns.
    """
    extra_fields = (sales.DELIVERY_SCHEMA[name] for name in untracked_columns)
    schema = StructType([*sales.HISTORY.archive_schema, *extra_fields])
    return read_declared(spark, table_path(data_dir, "source_snapshots"), schema)


def read_first_snapshot(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, datetime]:
    """Return the earliest snapshot and its run timestamp."""
    snapshots_df = archive(spark, data_dir)
    (run_ts,) = snapshots_df.select(F.min(sales.HISTORY.run_column)).first()
    if run_ts is None:
        raise RunOrderError(f"there is no snapshot in {data_dir}")
    return get_run_snapshot(snapshots_df, sales.HISTORY, run_ts), run_ts


def create_store(spark: SparkSession, label: str) -> TableStore:
    """Create an empty table store in the shared folder."""
    return TableStore(spark, new_scratch_path(spark, label))


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty sales warehouse in the shared folder."""
    return Warehouse(
        create_store(spark, "history"), create_store(spark, "mart"), sales.MART
    )


def fact_with_emails(mart: Release, fact_df: DataFrame | None = None) -> DataFrame:
    """Join customer emails to ``fact_df``, which defaults to the mart's fact table."""
    df = mart.read(layout.FACT) if fact_df is None else fact_df
    customers_df = mart.read(layout.CUSTOMERS)
    return join_lookup(df, customers_df, sales.HISTORY.key).select(*df.columns, "email")


def database_context(
    spark: SparkSession, database: Database | None
) -> AbstractContextManager[Database]:
    """Return a context manager for ``database``, or for a temporary embedded one if it is None."""
    return nullcontext(database) if database else embedded_database(spark)


def copy_history_store(
    spark: SparkSession, data_dir: str, with_deleted: bool = False
) -> TableStore:
    """Create a working copy of the history table, optionally with its staged deletions."""
    source_tables = {layout.HISTORY: "entity_history"}
    if with_deleted:
        source_tables[layout.DELETED_VERSIONS] = "deleted_stage"
    return _copy_tables(create_store(spark, "history"), data_dir, source_tables)


def copy_mart_store(spark: SparkSession, data_dir: str) -> TableStore:
    """Create a working copy of the mart tables."""
    names = [layout.FACT, layout.CUSTOMERS, *(lookup.table for lookup in sales.LOOKUPS)]
    return _copy_tables(
        create_store(spark, "mart"), data_dir, {name: name for name in names}
    )


def publish_and_read(versions_df: DataFrame, table: str) -> DataFrame:
    """Publish an updated history or fact table to a new store and read it back."""
    store = create_store(versions_df.sparkSession, table)
    with store.publish() as draft:
        layout.write_versions(draft, table, versions_df, sales.HISTORY)
    return store.read(table)


def _copy_tables(
    store: TableStore, data_dir: str, source_tables: dict[str, str]
) -> TableStore:
    with store.publish() as draft:
        for target, source in source_tables.items():
            draft.attach(target, table_path(data_dir, source), SCHEMAS[source])
    return store
