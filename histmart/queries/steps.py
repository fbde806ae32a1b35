"""Individual steps of the history and mart jobs, each run as a standalone full-table query."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, TimestampNTZType

from histmart.functions import dates
from histmart.functions.fingerprint import fingerprint
from histmart.operators import (
    dimensions,
    history,
    joins,
    overwrite,
    rows,
    snapshots,
    versions,
)
from histmart.queries import tables
from histmart.sales import ADDRESS, FLAGS, HISTORY, MART, PING

CONTACT_LAYOUT = {
    "entity_id": "customer_number",
    "status": "sales_status",
    "email": "contact",
    "valid_from": "since",
    "valid_to": "until",
}


def row_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row hash of each event, including its timestamp and double columns."""
    events_df = tables.read(spark, data_dir, "events")
    return events_df.select("event_id", fingerprint(events_df.schema).alias("row_hash"))


def project_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rename history columns to match the contact list schema."""
    return rows.project_layout(tables.history(spark, data_dir), CONTACT_LAYOUT)


def filter_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open versions (``valid_to`` is null)."""
    return versions.open_versions(tables.history(spark, data_dir), HISTORY)


def filter_opened_on(
    spark: SparkSession, data_dir: str, day: date = tables.LAST_DAY
) -> DataFrame:
    """Return the versions that were opened on ``day`` and are still open."""
    return versions.opened_on(tables.history(spark, data_dir), HISTORY, day)


def filter_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrections for existing customers that differ from the stored email."""
    corrections_df = tables.read(spark, data_dir, "email_corrections")
    customers_df = tables.customers(spark, data_dir).withColumnRenamed(
        "email", "stored_email"
    )
    joined_df = joins.join_lookup(corrections_df, customers_df, HISTORY.key, "inner")
    return rows.filter_changed(joined_df, [("stored_email", "email")])


def stamp_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each row of the earliest snapshot to an open version, without validating keys."""
    snapshot_df, run_ts = tables.read_first_snapshot(spark, data_dir)
    return versions.stamp_validity(
        snapshots.scan_snapshot(snapshot_df, HISTORY), HISTORY, run_ts
    )


def detect_new_or_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot rows, across all runs, whose row hash matches no open version."""
    hashed_df = snapshots.scan_snapshot(
        tables.archive(spark, data_dir), HISTORY, carry=["run_ts"]
    )
    return history.detect_new_or_changed(
        hashed_df, tables.history(spark, data_dir), HISTORY
    )


def dim_new_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current entities missing from the customer dimension, with their emails."""
    emails_df = versions.select_version_columns(
        tables.history(spark, data_dir), HISTORY, "email"
    )
    incoming_df = versions.current_versions(emails_df, HISTORY).select(
        MART.customer_columns
    )
    return overwrite.new_members(
        incoming_df, tables.customers(spark, data_dir), HISTORY.key
    )


def lookup_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the address surrogate key for each version."""
    address_dims = tables.lookups(spark, data_dir, ADDRESS)
    keyed_df = dimensions.lookup_keys(tables.history(spark, data_dir), address_dims)
    return keyed_df.select(*HISTORY.version_key, *ADDRESS.columns, ADDRESS.id_column)


def lookup_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each snapshot row's ping ID, casting its result and date to the stored types."""
    ping_dims = tables.lookups(spark, data_dir, PING)
    keyed_df = dimensions.lookup_keys(tables.archive(spark, data_dir), ping_dims)
    return keyed_df.select("run_ts", "entity_id", *PING.columns, PING.id_column)


def find_superseded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions that start before their entity's latest ``valid_from``."""
    return versions.find_superseded(tables.history(spark, data_dir), HISTORY)


def match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Semi-join the fact table to the staging table of deleted versions."""
    deleted_df = tables.read(spark, data_dir, "deleted_stage")
    return joins.match_keys(
        tables.read_fact(spark, data_dir), deleted_df, ["row_hash", "valid_from"]
    )


def distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots' distinct address class, phone type and route category combinations."""
    columns = ["address_class", "phone_type", "route_category"]
    return dimensions.distinct_members(tables.archive(spark, data_dir), columns)


def latest_version_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ``valid_from`` for each entity."""
    return versions.latest_starts(tables.history(spark, data_dir), HISTORY)


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the snapshots' ``ping_result`` to double (lenient) and their flags to long (strict)."""
    raw_df = tables.archive(spark, data_dir).select(
        "run_ts", "entity_id", "ping_result", *FLAGS
    )
    parsed_df = rows.cast_columns(raw_df, {"ping_result": DoubleType()})
    return rows.cast_columns(parsed_df, dict.fromkeys(FLAGS, LongType()), strict=True)


def cast_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the snapshots' run timestamp to a date and their ``ping_date`` to a timestamp."""
    run_day = F.col("run_ts").alias("run_day")
    raw_df = tables.archive(spark, data_dir).select(run_day, "entity_id", "ping_date")
    return rows.cast_columns(
        raw_df, {"run_day": DateType(), "ping_date": TimestampNTZType()}
    )


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the date keys for each version's ``valid_from`` and ``valid_to``."""
    keys = [
        dates.date_key(source).alias(name)
        for name, source in MART.star.date_keys.items()
    ]
    return tables.history(spark, data_dir).select(
        "entity_id", "valid_from", "valid_to", *keys
    )


def calendar_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the year, month, day and weekday from each version's ``valid_from``."""
    version_keys_df = tables.history(spark, data_dir).select(HISTORY.version_key)
    return version_keys_df.withColumns(dates.calendar_attributes("valid_from"))


def weekend_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each version's ``ping_date`` falls on a weekend."""
    pings_df = tables.history(spark, data_dir).select(*HISTORY.version_key, "ping_date")
    return pings_df.withColumn("is_weekend", dates.weekend_flag("ping_date"))
