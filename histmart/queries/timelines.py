"""Point-in-time and entity lifecycle queries over the history table."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from histmart.analytics import lifecycles
from histmart.analytics.clusters import cluster_by_email
from histmart.operators import temporal
from histmart.queries import tables
from histmart.sales import HISTORY

AUDIT_INSTANT = datetime(2025, 10, 15, 12)
MID_YEAR = datetime(2025, 6, 30, 12)
YEAR_END = datetime(2025, 12, 31, 12)


def history_as_of(
    spark: SparkSession, data_dir: str, instant: datetime = AUDIT_INSTANT
) -> DataFrame:
    """Reconstruct the state of the source as of ``instant``."""
    return temporal.as_of(tables.history(spark, data_dir), HISTORY, instant)


def point_in_time_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each email correction to the version that was valid at its ``changed_at``."""
    corrections_df = tables.read(spark, data_dir, "email_corrections")
    records_df = corrections_df.select("entity_id", "changed_at", "email")
    column_mapping = {
        name: name for name in ("valid_from", "row_hash", "status", "is_blacklisted")
    }
    column_mapping["email"] = "email_then"
    history_df = tables.history(spark, data_dir)
    return temporal.lookup_as_of(
        records_df, history_df, HISTORY, "changed_at", column_mapping
    )


def history_diff_between(
    spark: SparkSession,
    data_dir: str,
    earlier: datetime = MID_YEAR,
    later: datetime = YEAR_END,
) -> DataFrame:
    """Return the net change per entity between two reporting timestamps."""
    return temporal.diff_between(
        tables.history(spark, data_dir), HISTORY, earlier, later
    )


def entity_lifecycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each entity's first appearance, versions, recurring states, gaps and deletion."""
    return lifecycles.summarize_lifecycles(tables.history(spark, data_dir), HISTORY)


def attribute_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each tracked column triggers a new version, per month."""
    return lifecycles.compute_change_rates(tables.history(spark, data_dir), HISTORY)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales funnel's status transitions and compute the mean time to each."""
    return lifecycles.compute_transitions(
        tables.history(spark, data_dir), HISTORY, "status"
    )


def most_changed_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten entities with the most new versions in each month."""
    return lifecycles.find_most_changed_keys(
        tables.history(spark, data_dir), HISTORY, places=10
    )


def retention_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = tables.NEXT_RUN
) -> DataFrame:
    """Forecast when closed versions expire and how many entities will be fully purged."""
    history_df = tables.history(spark, data_dir)
    return lifecycles.build_retention_schedule(history_df, HISTORY, as_of)


def version_survival(
    spark: SparkSession, data_dir: str, today: date = tables.LAST_DAY
) -> DataFrame:
    """Estimate, per status, the probability that a version survives beyond each number of days."""
    history_df = tables.history(spark, data_dir)
    return lifecycles.compute_survival_curves(history_df, HISTORY, "status", today)


def entity_clusters_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster entities linked directly or transitively by a shared email address."""
    return cluster_by_email(tables.history(spark, data_dir))
