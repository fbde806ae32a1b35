"""Queries that build, extend and maintain dimensions."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histmart.operators import dimensions, numbering, overwrite, versions
from histmart.operators.dimensions import DATE_ID
from histmart.operators.facts import daily_delta
from histmart.operators.rows import cast_columns, union_all
from histmart.plans import layout, star, upkeep
from histmart.queries import tables
from histmart.sales import ADDRESS, HISTORY, LOOKUPS, MART, PHONE, PING, ROUTE
from histmart.spec import Lookup


def dim_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the address, phone and route lookups from open versions and return their members."""
    lookup_dfs = _build_lookups(spark, data_dir, ADDRESS, PHONE, ROUTE)
    return union_all(_members(lookup, df) for lookup, df in lookup_dfs.items())


def dim_build_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the phone-check lookup from the (result, date) pairs in the open versions."""
    return _build_lookups(spark, data_dir, PING)[PING]


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign dense ids to (entity, email) pairs, a dimension as large as the customer base."""
    current = versions.open_versions(tables.history(spark, data_dir), HISTORY)
    pairs = dimensions.distinct_members(current, MART.customer_columns)
    return numbering.assign_surrogate_keys(pairs, MART.customer_columns, "customer_id")


def dim_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the four lookups with new values from the snapshots and return all their members."""
    archive = cast_columns(tables.archive(spark, data_dir), HISTORY.casts)
    with tables.copy_mart_store(spark, data_dir).publish() as draft:
        stored = star.read_lookups(draft, LOOKUPS)
        added = star.extend_lookups(draft, archive, LOOKUPS)
    members = [
        _members(lookup, lookup_dfs[lookup]).withColumn(
            "is_new", F.lit(lookup_dfs is added)
        )
        for lookup in LOOKUPS
        for lookup_dfs in (stored, added)
    ]
    all_members = union_all(members, fill_missing=True)
    return all_members.select(
        "dimension", "member_id", "member", *PING.columns, "is_new"
    )


def dim_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension with the number of fact rows opened and closed on each day."""
    store = tables.create_store(spark, "calendar")
    with store.publish() as draft:
        draft.replace(layout.CALENDAR, dimensions.build_calendar(spark, *MART.calendar))
    daily_counts = (
        tables.read_fact(spark, data_dir)
        .selectExpr(
            f"stack(2, valid_from_id, true, valid_to_id, false) AS ({DATE_ID}, opens)"
        )
        .groupBy(DATE_ID)
        .agg(
            F.count_if("opens").alias("opened"),
            F.count_if(~F.col("opens")).alias("closed"),
        )
    )
    calendar = store.read(layout.CALENDAR)
    count_cols = [F.zeroifnull(name).alias(name) for name in ("opened", "closed")]
    return calendar.join(daily_counts, DATE_ID, "left").select(
        *calendar.columns, *count_cols
    )


def lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four lookup ids for every snapshot row."""
    with_ids = dimensions.lookup_keys(
        tables.archive(spark, data_dir), tables.lookups(spark, data_dir)
    )
    return with_ids.select(
        "run_ts", "entity_id", *(lookup.id_column for lookup in LOOKUPS)
    )


def dim_scd1_upsert(
    spark: SparkSession, data_dir: str, day: date = tables.LAST_DAY
) -> DataFrame:
    """Upsert the versions for ``day`` and return all customers with the action applied to each."""
    delta = daily_delta(_contacts(spark, data_dir), HISTORY, day)
    mart = tables.copy_mart_store(spark, data_dir)
    upkeep.upsert_customers(delta, mart, MART)
    release = mart.latest()
    action = F.when(F.col(overwrite.CHANGE) == "new", "inserted").otherwise("updated")
    actions = release.read(layout.CUSTOMER_CHANGES).select(
        "entity_id", action.alias("action")
    )
    customers = release.read(layout.CUSTOMERS).join(actions, "entity_id", "left")
    return customers.fillna({"action": "unchanged"})


def dim_changed_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current entities that are missing from the customer dimension or changed email."""
    current = versions.current_versions(_contacts(spark, data_dir), HISTORY)
    stored = tables.customers(spark, data_dir)
    return overwrite.member_changes(
        current, stored, HISTORY.key, MART.customer_attributes
    )


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers with each one's latest email correction applied, even if it is null."""
    corrections = tables.read(spark, data_dir, "email_corrections")
    mart = tables.copy_mart_store(spark, data_dir)
    return upkeep.correct_customers(corrections, mart, MART, at="changed_at")


def dim_customer_purge(
    spark: SparkSession, data_dir: str, as_of: datetime = tables.NEXT_RUN
) -> DataFrame:
    """Purge and return the customers whose versions have all expired."""
    mart = tables.copy_mart_store(spark, data_dir)
    upkeep.purge_customers(
        tables.copy_history_store(spark, data_dir), mart, MART, as_of
    )
    return mart.read(layout.PURGED_CUSTOMERS)


def _build_lookups(
    spark: SparkSession, data_dir: str, *lookups: Lookup
) -> dimensions.Dimensions:
    current = versions.open_versions(tables.history(spark, data_dir), HISTORY)
    store = tables.create_store(spark, "lookups")
    with store.publish() as draft:
        star.write_lookups(draft, current, lookups)
    return star.read_lookups(store.latest(), lookups)


def _members(lookup: Lookup, df: DataFrame) -> DataFrame:
    """Rename a lookup's columns to a common schema; a single value column becomes ``member``."""
    value_cols = ["member"] if len(lookup.columns) == 1 else lookup.columns
    return df.toDF("member_id", *value_cols).select(
        F.lit(lookup.name).alias("dimension"), "*"
    )


def _contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.select_version_columns(
        tables.history(spark, data_dir), HISTORY, *MART.customer_attributes
    )
