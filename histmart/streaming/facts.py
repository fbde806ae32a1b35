"""Streaming fact load from newly written history rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from histmart.functions.dates import month_start, timestamp_literal
from histmart.operators.facts import build_fact, find_missing_versions
from histmart.operators.versions import deduplicate_by_start
from histmart.plans.layout import FACT
from histmart.plans.star import read_lookups
from histmart.sources.store import Draft, Release, TableStore
from histmart.spec import MartSpec
from histmart.streaming import runner

FACT_ADDITIONS = "fact_additions"


def stream_fact_load(
    versions: DataFrame,
    mart: TableStore,
    spec: MartSpec,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert versions missing from the mart's fact table into ``fact_additions``.

    The fact table itself is not modified. Versions are deduplicated by key and start time, keeping
    the greatest row hash regardless of arrival order. The additions are partitioned by start
    month, so a batch of recent versions rewrites only the current month.
    """
    history = spec.history
    valid_from = history.valid_from

    def merge_batch(batch: DataFrame, draft: Draft) -> None:
        batch = draft.stage(deduplicate_by_start(batch, history))
        month = month_start(valid_from).cast("string")
        months, min_valid_from = batch.select(
            F.collect_set(month), F.min(valid_from)
        ).first()
        recent_facts = draft.read(FACT).filter(
            F.col(valid_from) >= timestamp_literal(min_valid_from)
        )
        missing = find_missing_versions(
            batch, recent_facts.filter(month.isin(months)), history
        )
        additions = build_fact(
            missing, read_lookups(draft, spec.star.lookups), spec.star
        )
        if draft.paths(FACT_ADDITIONS, months):
            combined = draft.read(FACT_ADDITIONS, months).unionByName(additions)
            additions = deduplicate_by_start(combined, history)
        runner.rewrite_partitions(draft, FACT_ADDITIONS, additions, month, set(months))

    return runner.start_merge_query(
        versions, mart, FACT_ADDITIONS, merge_batch, trigger_interval
    )


def fact_with_additions(release: Release, spec: MartSpec) -> DataFrame:
    """Return the fact table plus any streamed rows that a refresh has not yet loaded into it."""
    fact = release.read(FACT)
    if FACT_ADDITIONS not in release:
        return fact
    return fact.unionByName(
        find_missing_versions(release.read(FACT_ADDITIONS), fact, spec.history)
    )
