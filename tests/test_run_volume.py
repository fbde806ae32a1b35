"""Tests for the operators that let a run shuffle only the rows it changes."""

import pyarrow.parquet as pq
import pytest
from histmart.operators import versions
from histmart.operators.constraints import find_interval_mismatches
from histmart.operators.joins import join_lookup, apply_with_prefilter
from histmart.plans.layout import FACT
from tests.comparison import assert_same_rows
from tests.conftest import session_settings
from tests.samples import ITEMS, at, make_df, item_version

DAYS = [at(f"2025-01-0{day} 06:00") for day in (6, 7, 8)]


@pytest.mark.parametrize("threshold", ["-1", "1k"], ids=["filters", "filter and keys"])
def test_prefilter_skips_joins_for_unmatched_rows(spark, threshold):
    df = spark.range(20_000).selectExpr("nullif(id, 7) AS id", "id % 5000 AS part")
    large_lookup_df = spark.range(0, 20_000, 50).selectExpr("id", "-id AS value")
    small_lookup_df = spark.range(3).selectExpr("id AS part", "id AS mark")
    join_input_counts = []

    def apply_lookups(candidate_df):
        join_input_counts.append(candidate_df.count())
        return join_lookup(
            join_lookup(candidate_df, large_lookup_df, ["id"]),
            small_lookup_df,
            ["part"],
        )

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        actual = apply_with_prefilter(
            apply_lookups, df, (large_lookup_df, ["id"]), (small_lookup_df, ["part"])
        )
        assert_same_rows(
            actual,
            df.join(large_lookup_df, "id", "left").join(
                small_lookup_df, "part", "left"
            ),
        )
    assert join_input_counts[0] < 450


@pytest.mark.usefixtures("as_if_large")
def test_resolves_conflicting_versions_and_keeps_unique_ones(spark):
    unique = item_version(1, "red", DAYS[0])
    null_key_version = item_version(None, "red", DAYS[0])
    older = item_version(2, "red", DAYS[0])
    newer = item_version(2, "blue", DAYS[1])
    duplicate = item_version(3, "red", DAYS[0])
    history_df = make_df(
        spark,
        [unique, null_key_version, older, newer, duplicate, duplicate],
        ITEMS.history_schema,
    )
    assert_same_rows(
        versions.current_versions(history_df, ITEMS), [unique, newer, duplicate]
    )
    assert_same_rows(
        versions.deduplicate_by_start(history_df, ITEMS),
        [unique, older, newer, duplicate],
    )
    expected_rejected = [(*null_key_version, "null_key"), (*older, "outranked")]
    assert_same_rows(
        versions.find_rejected_open_versions(history_df, ITEMS), expected_rejected
    )


def test_detects_interval_mismatches_when_row_counts_match(spark):
    first, second, third = DAYS
    shared_rows = [(key, first, "a", None) for key in (None, *range(200))]
    fact_rows = [
        (1, first, "b", second),
        (1, second, "b", third),
        (2, first, "b", None),
    ]
    history_rows = [
        (1, first, "b", third),
        (1, second, "b", second),
        (2, first, "c", None),
    ]
    fact_rows += [(3, first, None, None), (None, first, "a", None)]
    history_rows += [(3, None, None, first), (4, first, "a", None)]
    schema = (
        "id long, valid_from timestamp_ntz, row_hash string, valid_to timestamp_ntz"
    )
    fact_df, history_df = (
        make_df(spark, shared_rows + extra_rows, schema)
        for extra_rows in (fact_rows, history_rows)
    )
    expected = [(*row, 1) for row in fact_rows] + [(*row, -1) for row in history_rows]
    assert_same_rows(find_interval_mismatches(fact_df, history_df, ITEMS), expected)
