"""Tests for the reports, using examples small enough to verify manually."""

from datetime import date, timedelta

import pytest
from pyspark.sql.types import LongType, StringType

from histmart import HistorySpec, sales, schema_of
from histmart.analytics import audits, lifecycles
from histmart.operators import temporal
from tests.comparison import assert_same_rows
from tests.samples import at, make_df

# A source with a composite key and custom column names.
SEATS = HistorySpec(
    schema_of(hall=StringType(), seat=LongType(), state=StringType()),
    key=("hall", "seat"),
    close_offset=timedelta(0),
    valid_from="since",
    valid_to="until",
    row_hash="digest",
)
DAYS = [at("2025-01-01") + timedelta(days) for days in range(10)]


@pytest.fixture
def seats(spark):
    """Return a history: A1 is free, sold, absent for two days, then free; B1 is free, then sold."""
    rows = [
        ("A", 1, "free", DAYS[0], DAYS[1], "a-free"),
        ("A", 1, "sold", DAYS[1], DAYS[3], "a-sold"),
        ("A", 1, "free", DAYS[5], None, "a-free"),
        ("B", 1, "free", DAYS[0], DAYS[4], "b-free"),
        ("B", 1, "sold", DAYS[4], DAYS[6], "b-sold"),
        (None, 1, "free", DAYS[0], None, "no-hall"),
    ]
    return make_df(spark, rows, SEATS.history_schema)


def make_fact_df(spark, *rows):
    """Build a fact DataFrame from (entity_id, valid_from, valid_to, extra_columns) tuples."""
    records = [
        {
            "entity_id": key,
            "valid_from": at(start),
            "valid_to": end and at(end),
            **extra_columns,
        }
        for key, start, end, extra_columns in rows
    ]
    return make_df(spark, records, sales.FACT_SCHEMA)


def test_summarize_lifecycles(seats):
    expected = [
        ("A", 1, DAYS[0], 3, 1, 1, 2 * 86_400, None),
        ("B", 1, DAYS[0], 2, 0, 0, None, DAYS[6]),
    ]
    assert_same_rows(lifecycles.summarize_lifecycles(seats, SEATS), expected)
    assert_same_rows(audits.find_interval_violations(seats, SEATS), [])


def test_compute_transitions(seats):
    expected = [("free", "sold", 2, 2, 1.0, 2.5), ("sold", "free", 1, 1, 1.0, 4.0)]
    assert_same_rows(lifecycles.compute_transitions(seats, SEATS, "state"), expected)


def test_survival_curves_treat_open_versions_as_right_censored(seats):
    actual = lifecycles.compute_survival_curves(seats, SEATS, "state", DAYS[7].date())
    expected = [("free", 1, 3, 1, 2 / 3), ("free", 4, 1, 1, 0.0)]
    assert_same_rows(actual.filter("state = 'free'"), expected)


def test_diff_excludes_reverted_changes(seats):
    actual = temporal.diff_between(seats, SEATS, DAYS[0], DAYS[5])
    assert_same_rows(actual, [("B", 1, "changed", DAYS[0], DAYS[4], "state")])


def test_as_of_returns_new_version_at_gapless_boundary(seats):
    actual = temporal.as_of_each(seats, SEATS, [DAYS[1], DAYS[4]]).select(
        "instant", "hall", "state"
    )
    expected = [(DAYS[1], "A", "sold"), (DAYS[1], "B", "free"), (DAYS[4], "B", "sold")]
    assert_same_rows(actual, expected)
