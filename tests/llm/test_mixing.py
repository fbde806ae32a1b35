"""Tests for source mixing against a water-filling reference that uses exact fractions."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from histmart.llm.mixing import mix_sources, plan_mix
from tests.llm.corpus import collect_by_key

SCHEMA = "doc_id long, text string, source string"


def make_corpus(doc_counts: dict) -> list[tuple]:
    rng = random.Random(0)
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return [(i, "w " * rng.randrange(40), source) for i, source in enumerate(sources)]


def expected_targets(sizes: dict, weights, budget: Fraction, max_epochs: int) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped = {
        source: weights[i % len(weights)] for i, source in enumerate(sorted_sources)
    }
    targets, remaining = {}, budget * sum(sizes.values())
    while uncapped:
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = [
            source for source in uncapped if shares[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return targets | shares
        for source in over_cap:
            targets[source] = max_epochs * sizes[source]
            remaining -= targets[source]
            del uncapped[source]
    return targets


@pytest.mark.parametrize("budget", ["1/2", "3/2", "19/10", "3"])
def test_samples_each_source_to_target_size(spark, as_if_large, budget):
    doc_counts = {
        "hot": 3000,
        "Z": 700,
        "a": 5,
        "ä": 400,
        "￿": 90,
        "🙂": 800,
        "": 30,
        None: 300,
    }
    rows = [*make_corpus(doc_counts), (-1, None, "mute")]
    docs_df = spark.createDataFrame(rows, SCHEMA)
    plan = plan_mix(docs_df, (3, 1, 2), float(Fraction(budget)), 2).collect()

    source_sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        assert (
            row.size == len((row.text or "").split())
            and row.taken == row.size * row.copies
        )
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = expected_targets(source_sizes, (3, 1, 2), Fraction(budget), 2)
    assert len(plan) == len(rows)
    for row in plan:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(float(targets[row.source]), rel=1e-12)
        assert abs(sampled_sizes[row.source] - row.target) <= 20
        assert (
            abs(row.copies - row.target / max(row.source_size, 1)) < 1
            and row.copies <= 2
        )


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs_df = spark.createDataFrame(make_corpus({"a": 200, "b": 200}), SCHEMA)
    baseline = collect_by_key(plan_mix(docs_df, [1], 0.5), "copies")
    assert (
        collect_by_key(plan_mix(docs_df.repartition(7), [1], 0.5), "copies") == baseline
    )
    assert collect_by_key(plan_mix(docs_df, [1], 0.5, seed=1), "copies") != baseline


def test_mix_repeats_rows_by_named_source_weights(spark):
    rows = [
        (1, "a b", "web"),
        (1, "a b", "web"),
        (2, "c d", None),
        (3, "e f g h i j", "spam"),
    ]
    docs_df = spark.createDataFrame(rows, SCHEMA)
    mixed_df = mix_sources(docs_df, {"web": 1, None: 2}, budget=1, max_epochs=4)
    assert Counter(map(tuple, mixed_df.collect())) == {rows[0]: 2, rows[2]: 4}


@pytest.mark.parametrize("weights", [[], [1, -1]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weight"):
        plan_mix(spark.createDataFrame([], SCHEMA), weights)
