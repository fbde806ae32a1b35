"""Fault injection: fail a job just before it publishes, to verify that a restart recovers."""

from collections.abc import Collection
from datetime import datetime

from histmart.errors import WarehouseError
from histmart.plans.layout import finished_runs
from histmart.sources.store import Draft, TableStore


class InjectedFailure(WarehouseError):
    """Raised to fail a job deliberately during a recovery drill."""


def with_injected_failure(
    store: TableStore, runs: Collection[datetime | None]
) -> TableStore:
    """Return a store at the same path that fails between writing and publishing any of ``runs``."""

    def fail_before_publish(draft: Draft) -> None:
        if matched_runs := set(finished_runs(draft)) & set(runs):
            raise InjectedFailure(
                f"stopped before publishing the run of {min(matched_runs)}"
            )

    return TableStore(store.spark, store.path, audit=fail_before_publish)
