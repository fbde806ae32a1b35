"""Build an SCD Type 2 history and a star-schema mart from recurring full snapshots on Spark."""

from histmart.plans.history import (
    backfill_history,
    load_history,
    run_backlog,
    run_history,
)
from histmart.plans.star import load_star
from histmart.runtime import build_session
from histmart.sources.files import read_declared
from histmart.sources.store import TableStore
from histmart.spec import HistorySpec, Lookup, MartSpec, StarSpec, schema_of

__all__ = [
    "HistorySpec",
    "Lookup",
    "MartSpec",
    "StarSpec",
    "TableStore",
    "backfill_history",
    "build_session",
    "load_history",
    "load_star",
    "read_declared",
    "run_backlog",
    "run_history",
    "schema_of",
]
