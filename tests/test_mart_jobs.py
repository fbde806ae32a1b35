"""Tests for the mart jobs: lookup tables and star schema constraints."""

from dataclasses import replace

import pytest
from histmart.errors import ConstraintError
from histmart.operators.constraints import find_star_schema_violations
from histmart.plans import star
from histmart.plans.layout import CUSTOMERS, FACT, HISTORY, finished_runs
from histmart.spec import StarSpec
from tests.comparison import assert_same_rows
from tests.samples import COLOUR, ITEMS, at, make_df

RUNS = [at("2025-01-06 06:00"), at("2025-03-03 00:00:30"), at("2025-03-03 14:30")]
FACT_SCHEMA = """
    id long, colour_id long, valid_from timestamp_ntz, valid_to timestamp_ntz, valid_to_id int,
    row_hash string"""


def test_extend_lookups_is_idempotent(spark, store):
    df = make_df(spark, [("b",), (None,), ("a",), ("b",)], "colour string")
    for _ in range(2):
        with store.publish() as draft:
            draft.declare(
                COLOUR.table, make_df(spark, [], "colour_id long, colour string").schema
            )
            star.extend_lookups(draft, df, [COLOUR])
    assert store.latest().number == 1
    assert_same_rows(store.read(COLOUR.table), [(1, "a"), (2, "b")])


def test_star_schema_with_duplicate_fact_keys_is_not_published(spark, store):
    df = make_df(spark, [(key // 2, "red", None) for key in range(24)], ITEMS.source)
    with pytest.raises(ConstraintError, match="12 listed in .*duplicate") as exc_info:
        star.load_star(
            df, store, StarSpec(("id",), ("id", "colour_id"), (COLOUR,)), "items"
        )
    assert store.latest().tables == []
    assert spark.read.parquet(exc_info.value.findings).count() == 12


def test_detects_duplicate_null_and_orphaned_keys(spark):
    fact_rows = [(1, 1), (1, 1), (None, 1), (2, 7), (3, 7), (4, None)]
    tables = {
        "fact": make_df(spark, fact_rows, "id long, colour_id long"),
        "colours": make_df(spark, [(1,), (2,), (2,), (None,)], "colour_id long"),
    }
    actual = find_star_schema_violations(
        tables, {"fact": ["id"], "colours": ["colour_id"]}, "fact", ["colours"]
    )
    expected = [
        ("fact", '{"id":1}', "duplicate", 2),
        ("fact", "{}", "null_key", 1),
        ("colours", '{"colour_id":2}', "duplicate", 2),
        ("colours", "{}", "null_key", 1),
        ("colours", '{"colour_id":7}', "missing", 2),
    ]
    assert_same_rows(actual, expected)
