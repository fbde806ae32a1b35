"""Tests for fingerprints, casts, date functions and spec validation."""

import random
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from histmart.errors import SchemaError
from histmart.functions import dates
from histmart.functions.fingerprint import to_canonical_string, fingerprint
from histmart.operators.rows import cast_columns, filter_changed
from histmart.spec import schema_of
from tests.awkward_tables import PING_RESULTS
from tests.comparison import assert_same_rows
from tests.samples import ITEMS, at, digest, make_df


def evaluate(spark, values, data_type, expression):
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(expression).collect()]


def test_fingerprint_matches_known_value(spark):
    schema = "id long, name string, score double, day date, flag boolean"
    df = make_df(spark, [(2, "Müller", 1.0, date(2025, 1, 2), True)], schema)
    (actual,) = df.select(fingerprint(df.schema)).first()
    assert actual == "d9f96ca96840d83b77f25dae2130540cba69fd2d82f0cdd2e7596da9817786ba"


def test_null_collides_with_null_string_unless_null_text_is_overridden(spark):
    df = make_df(
        spark, [(1, "a@x", None), (1, "a@x", "NULL")], "id long, a string, b string"
    )
    shared_hash = "493949d3dc2394826beeac4b3d8c8671ac0c28a3f2545ae41ba3c9267c529fd9"
    assert_same_rows(
        df.select(fingerprint(df.schema)), [(shared_hash,), (shared_hash,)]
    )
    assert df.select(fingerprint(df.schema, null_text="\0")).distinct().count() == 2


def test_canonical_doubles_match_python_str(spark):
    rng = random.Random(0)
    values = [
        0.0,
        -0.0,
        5.0,
        6.55,
        1e-3,
        1e-4,
        9.5e-5,
        1e7,
        12345678.0,
        -1.5e15,
        1e16,
        2.5e-300,
    ]
    values += [float("inf"), float("-inf"), float("nan")]
    values += [rng.choice([1, -1]) * 10 ** rng.uniform(-9, 16) for _ in range(2000)]
    actual = evaluate(
        spark,
        [*values, None],
        "double",
        to_canonical_string(F.col("value"), DoubleType()),
    )
    assert actual == [*map(str, values), None]


def test_timestamp_fingerprints_are_timezone_independent(spark):
    # These timestamps fall in the session time zone's daylight saving gap.
    timestamps = [at("2025-03-09 02:30"), at("2025-03-09 02:30:05.12")]
    utc_timestamps = [ts.replace(tzinfo=UTC) for ts in timestamps]
    df = make_df(
        spark,
        zip(timestamps, utc_timestamps, strict=True),
        "plain timestamp_ntz, zoned timestamp",
    )
    assert_same_rows(
        df.select(fingerprint(df.schema)), [(digest(ts, ts),) for ts in timestamps]
    )


def test_fingerprint_rejects_nested_columns(spark):
    with pytest.raises(SchemaError, match="flatten"):
        fingerprint(make_df(spark, [], "tags array<string>").schema)


def test_lenient_cast_accepts_only_finite_decimal_numbers(spark):
    df = make_df(
        spark, [(raw, raw) for raw in PING_RESULTS], "raw string, value string"
    )
    assert_same_rows(
        cast_columns(df, {"value": DoubleType()}), list(PING_RESULTS.items())
    )


def test_strict_cast_reports_invalid_value(spark):
    def cast_strict(*values):
        df = make_df(spark, [(value,) for value in values], "value string")
        return cast_columns(df, {"value": DoubleType()}, strict=True).collect()

    assert_same_rows(cast_strict("2", None), [(2.0,), (None,)])
    with pytest.raises(PySparkException, match="not a valid double: 1d"):
        cast_strict("2", "1d")


def test_filter_changed_is_null_safe_without_sentinel(spark):
    changed_rows = [("a", None), (None, "-777"), ("", None), ("a", "A")]
    df = make_df(
        spark, [(None, None), ("a", "a"), *changed_rows], "old string, new string"
    )
    assert_same_rows(filter_changed(df, [("old", "new")]), changed_rows)


def test_weekend_flags_and_date_keys(spark):
    days = [date(2025, 1, day) for day in (3, 4, 5, 6)] + [None]
    flags = evaluate(spark, days, "date", dates.weekend_flag("value"))
    assert flags == ["Nein", "Ja", "Ja", "Nein", None]
    keys = evaluate(spark, days, "date", dates.date_key("value"))
    assert keys == [20250103, 20250104, 20250105, 20250106, None]


def test_floor_time_ignores_daylight_saving(spark):
    timestamps = [at("2025-03-09 02:39:59.999999"), at("1969-12-31 23:59:59")]
    floored = dates.floor_time("value", timedelta(minutes=10))
    starts = evaluate(spark, timestamps, "timestamp_ntz", floored)
    assert starts == [at("2025-03-09 02:30"), at("1969-12-31 23:50")]


def test_run_times_are_converted_to_warehouse_timezone():
    assert ITEMS.local_time(datetime(2026, 3, 3, 5, tzinfo=UTC)) == at(
        "2026-03-03 06:00"
    )
    assert ITEMS.close_time(datetime(2026, 7, 3, 5, tzinfo=UTC)) == at(
        "2026-07-03 06:59"
    )
    tokyo_spec = replace(ITEMS, zone="Asia/Tokyo")
    assert tokyo_spec.local_time(datetime(2026, 3, 3, 5, tzinfo=UTC)) == at(
        "2026-03-03 14:00"
    )


@pytest.mark.parametrize(
    "change",
    [
        {"key": ()},
        {"key": ("size",)},
        {"casts": {"id": StringType()}},
        {"valid_from": "colour"},
        {"source": schema_of(id=StringType(), _change=StringType())},
        {"close_offset": timedelta(seconds=-1)},
        {"retention": timedelta(0)},
    ],
)
def test_rejects_invalid_specs(change):
    with pytest.raises(ValueError):
        replace(ITEMS, **change)
