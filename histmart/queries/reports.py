"""Reports for sales and marketing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histmart.analytics import reporting
from histmart.queries import tables
from histmart.sales import PHONE, ROUTE

FIRST_MONTH = date(2025, 1, 1)
SECOND_MONTH = date(2025, 2, 1)
LAST_FULL_MONTH = date(2026, 2, 1)


def star_current_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a denormalized view of open fact rows with all their dimension attributes."""
    fact_df = tables.read_fact(spark, data_dir)
    customers_df = tables.customers(spark, data_dir)
    return reporting.current_view(
        fact_df, customers_df, tables.lookups(spark, data_dir)
    )


def marketable_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the email addresses currently eligible for marketing."""
    audience_df = reporting.audience(
        tables.read_fact(spark, data_dir), tables.customers(spark, data_dir)
    )
    store = tables.create_store(spark, "reports")
    with store.publish() as draft:
        draft.replace("audience", audience_df)
    return store.read("audience")


def segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current entities by route distance, phone type and status, with all subtotals."""
    lookups = tables.lookups(spark, data_dir, ROUTE, PHONE)
    group_columns = ["route_category", "phone_type", "status"]
    return reporting.segment_totals(
        tables.read_fact(spark, data_dir), lookups, group_columns
    )


def daily_stock(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_MONTH,
    last: date = tables.LAST_DAY,
) -> DataFrame:
    """The number of entities, customers, marketable and blocked entities on every day."""
    fact_df = tables.read_fact(spark, data_dir)
    return reporting.stock_by_day(fact_df, first, last)


def month_end_snapshot(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_MONTH,
    last: date = LAST_FULL_MONTH,
) -> DataFrame:
    """Build a periodic snapshot table of each entity's month-end state, partitioned by month."""
    history_df = tables.history(spark, data_dir)
    month_end_df = reporting.month_end_states(history_df, first, last)
    store = tables.create_store(spark, "reports")
    with store.publish() as draft:
        draft.replace("month_end_states", month_end_df, partition=F.col("date_id"))
    return store.read("month_end_states")


def monthly_customer_movements(
    spark: SparkSession,
    data_dir: str,
    first: date = SECOND_MONTH,
    last: date = LAST_FULL_MONTH,
) -> DataFrame:
    """Return each month's opening and closing customer counts, with gains and losses."""
    fact_df = tables.read_fact(spark, data_dir)
    return reporting.customer_movements(fact_df, first, last)


def cohort_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report prospect-to-customer conversion time by first-seen month cohort."""
    return reporting.conversion_by_cohort(tables.read_fact(spark, data_dir))


def ping_freshness(
    spark: SparkSession, data_dir: str, today: date = tables.LAST_DAY
) -> DataFrame:
    """Report the age of current entities' phone checks, for planning rechecks."""
    return reporting.ping_ages(tables.history(spark, data_dir), today)
