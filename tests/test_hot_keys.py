"""Tests for the operators that handle data skew (hot keys), checked against brute-force results."""

import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from histmart.errors import SchemaError
from histmart.operators.components import connected_components
from histmart.operators.joins import join_lookup, prefilter_by_keys
from histmart.operators.numbering import assign_surrogate_keys
from histmart.operators.temporal import lookup_as_of
from histmart.operators.timeline import merge_consecutive_rows, with_next, with_previous
from tests.comparison import assert_same_rows
from tests.samples import ITEMS, at, make_df, item_version

pytestmark = pytest.mark.usefixtures("as_if_large")

START_TS = at("2025-03-09 01:58")


def max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def make_skewed_events(seed: int) -> list[tuple]:
    """Return sorted (key, time, value) rows for one hot key and several sparse keys."""
    rng = random.Random(seed)
    return [
        (key, START_TS + timedelta(seconds=second), rng.choice(values))
        for key, count, values in [
            (0, 400, "aaab"),
            (1, 9, [None, "a"]),
            (2, 1, "a"),
            (3, 99, "a"),
        ]
        for second in sorted(rng.sample(range(900), count))
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = [*[(1, "a")] * 90, *[(1, None)] * 70, *[(2, "a")] * 50, (3, "a"), (4, "b")]
    df = make_df(spark, keys, "id long, part string")
    lookup_rows = [(1, "a", "x"), (1, None, "y"), (3, "a", None), (9, "a", "z")]
    lookup_df = make_df(spark, lookup_rows, "id long, part string, value string")
    join_keys = ["id", "part"]
    assert_same_rows(
        join_lookup(df, lookup_df, join_keys, how), df.join(lookup_df, join_keys, how)
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_identical_hot_key_rows_are_spread_across_partitions(spark, hot_key):
    df = spark.range(0, 20_000, 1, 32).selectExpr(
        f"if(id % 10 = 0, id, {hot_key}) AS id"
    )
    lookup_df = spark.range(1000).groupBy("id").count()
    assert (
        max_partition_fraction(
            df.join(lookup_df, "id", "left").filter("count IS NULL OR count > 0")
        )
        > 0.9
    )
    assert (
        max_partition_fraction(
            join_lookup(df, lookup_df, ["id"]).filter("count IS NULL OR count > 0")
        )
        < 0.45
    )


def test_hot_key_from_single_input_partition_is_spread_across_partitions(spark):
    df = spark.range(0, 20_000, 1, 1).selectExpr("if(id % 10 = 0, id, 7) AS key", "id")
    lookup_df = spark.range(1000).toDF("key").groupBy("key").count()
    assert (
        max_partition_fraction(
            join_lookup(df, lookup_df, ["key"]).filter("count IS NULL OR count > 0")
        )
        < 0.45
    )


def test_only_hot_key_counts_are_collected_to_driver(spark, monkeypatch):
    df = spark.range(20_000).selectExpr("if(id % 2 = 0, id, 7) AS id")
    collect, collected_rows = type(df).collect, []

    def collect_spy(self):
        rows = collect(self)
        collected_rows.extend(rows)
        return rows

    monkeypatch.setattr(type(df), "collect", collect_spy)
    assert join_lookup(df, spark.range(10), ["id"], "inner").count() == 10_005
    assert 0 < len(collected_rows) < 10


def test_join_lookup_rejects_full_join_and_mismatched_key_types(spark):
    df = spark.range(3)
    with pytest.raises(ValueError, match="full"):
        join_lookup(df, df, ["id"], "full")
    with pytest.raises(SchemaError):
        join_lookup(df, df.selectExpr("int(id) AS id"), ["id"])


def test_finds_previous_and_next_rows_across_minute_boundaries(spark):
    rows = make_skewed_events(0)
    expected = []
    for key, group in groupby(rows, lambda row: row[0]):
        times = [None, *(row[1] for row in group), None]
        expected += [(key, *times[i : i + 3]) for i in range(len(times) - 2)]
    df = make_df(spark, rows, "id long, time timestamp_ntz, value string")
    df = with_next(with_previous(df, ["id"], "time", "time"), ["id"], "time", "time")
    assert_same_rows(df.select("id", "_previous.time", "time", "_next.time"), expected)


def test_merges_consecutive_rows_across_minute_boundaries(spark):
    rows = make_skewed_events(1)
    consecutive_groups = [
        list(group) for _, group in groupby(rows, lambda row: (row[0], row[2]))
    ]
    df = make_df(spark, rows, "id long, time timestamp_ntz, value string")
    actual = merge_consecutive_rows(df, ["id"], "time", ["value"])
    expected = [(*group[0], len(group)) for group in consecutive_groups]
    assert_same_rows(actual.select("id", "time", "value", "_merged_rows"), expected)


def test_surrogate_keys_follow_code_point_order_with_nulls_first(spark):
    names = [
        "",
        "B",
        "a",
        "\uff5e",
        "\U0001f4de",
        *(f"n{index}" for index in range(500)),
    ]
    shuffled = random.Random(0).sample([None, *names], len(names) + 1)
    members_df = make_df(spark, zip(shuffled), "name string")
    actual = assign_surrogate_keys(members_df, ["name"], "id", start=10)
    assert_same_rows(actual, list(enumerate([None, *sorted(names)], start=10)))
    assert max_partition_fraction(actual) < 0.45


@pytest.mark.parametrize("longest_list", [0, 1000], ids=["blocks", "lists"])
def test_as_of_lookup_strategies_match_brute_force(spark, longest_list):
    rng = random.Random(2)

    def random_timestamp():
        magnitude = 10 ** rng.randrange(1, 15)
        return START_TS + timedelta(microseconds=rng.randrange(magnitude))

    starts = {
        (rng.choice([0, 0, 0, 1, 2, None]), random_timestamp()) for _ in range(150)
    }
    history = [
        item_version(
            key, f"shade {index}", start, rng.choice([None, *[random_timestamp()] * 9])
        )
        for index, (key, start) in enumerate(sorted(starts, key=str) * 2)
    ]
    boundaries = [time for version in history for time in version[3:5] if time]
    records = [(None, START_TS), (0, None), (5, START_TS)] + [
        (key, time + timedelta(microseconds=rng.choice([-1, 0, 1])))
        for time in boundaries
        for key in (0, 1)
    ]

    def find_versions_valid_at(key, time):
        return [
            (start, row_hash, colour)
            for history_key, colour, _, start, end, row_hash in history
            if key is not None
            and key == history_key
            and time
            and start <= time <= (end or time)
        ]

    actual = lookup_as_of(
        make_df(spark, records, "id long, time timestamp_ntz"),
        make_df(spark, history, ITEMS.history_schema),
        ITEMS,
        "time",
        {"colour": "colour_then"},
        longest_list,
    )
    assert_same_rows(
        actual,
        [(*r, max(find_versions_valid_at(*r), default=[None])[-1]) for r in records],
    )


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(3).sample(range(100, 160), 60)
    groups = [chain, list(range(200, 300)), [1, 2, 3]]
    edges = [*zip(chain, chain[1:]), *((299, node) for node in groups[1])]
    edges += [(1, 2), (2, 3), (3, 1), (2, 1), (9, 9)]
    actual = connected_components(make_df(spark, edges, "a long, b long"))
    assert_same_rows(
        actual, [(n, min(group)) for group in groups for n in group if n != min(group)]
    )


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(200_000)
    keys_df = spark.range(0, 200_000, 100)
    candidate_ids = {
        id_
        for (id_,) in prefilter_by_keys(
            df, keys_df, ["id"], also=F.col("id") == 7
        ).collect()
    }
    assert candidate_ids >= {7, *range(0, 200_000, 100)} and len(candidate_ids) < 2100


def test_surrogate_keys_can_restart_per_group(spark):
    df = spark.range(300).selectExpr(
        "id", "elt(int(id % 3) + 1, 'b', 'ä', 'Z') AS series"
    )
    actual = assign_surrogate_keys(df, ["id"], "number", per="series")
    assert_same_rows(
        actual.select("id", "number"), [(n, n // 3 + 1) for n in range(300)]
    )
