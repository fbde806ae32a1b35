"""Tests for quality rules against a pure-Python reference implementation of the metrics."""

import random
import re
from collections import Counter

import pytest

from histmart.llm import queries
from histmart.llm.quality import Rule, apply_quality_rules
from tests.comparison import data_folder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    make_documents_df,
    get_physical_plan,
    prose,
)

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_sentence(seed: int, n_words: int) -> str:
    return " the ".join(prose(seed, n_words // 2 + 1).split())


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    alphabet = [
        "a",
        "a",
        "b",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\x0b",
        "\x1c",
        " ",
        "#",
        "🙂",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(200))) for _ in range(200)]
    texts += [" ".join(rng.choices("ab", k=length)) for length in range(40)]
    texts += [*EDGE_CASE_TEXTS, "same " * 30_000]
    result_df = apply_quality_rules(make_documents_df(spark, enumerate(texts)))
    assert collect_by_key(result_df, *BASE_METRICS) == dict(
        enumerate(map(by_hand, texts))
    )


def test_each_default_rule_flags_its_violation(spark):
    # Synthetic texts, deliberately corrupted to trigger each rule.
    lines = [make_sentence(seed, 12) for seed in range(8)]
    cases = {
        "\n".join(lines): [],
        "the end": ["too_short"],
        " ".join(lines[:2] * 2): ["repeated_words"],
        " the ".join(word * 8 for word in prose(0, 20).split()): ["word_length"],
        lines[0].replace(" ", "### "): ["symbols"],
        lines[0].upper(): ["shouting"],
        prose(0, 80): ["few_stop_words"],
        "\nmore\n\nless\n".join(lines): ["repeated_lines"],
        "\n".join(f"- {line}" for line in lines): ["bullet_lines"],
        "\n".join(f"{line}... " for line in lines): ["cut_lines"],
    }
    actual = collect_by_key(
        apply_quality_rules(make_documents_df(spark, enumerate(cases))),
        "failed_rules",
        "kept",
    )
    assert actual == {
        i: (failed_rules, not failed_rules)
        for i, failed_rules in enumerate(cases.values())
    }


def test_value_at_threshold_passes(spark):
    repeated_prefix = "the b c d e f the b c d e "
    texts = [
        repeated_prefix + make_sentence(0, 38),
        repeated_prefix + make_sentence(0, 36) + " x",
    ]
    result_df = apply_quality_rules(make_documents_df(spark, enumerate(texts)))
    expected = {0: (50, 10, True), 1: (49, 10, False)}
    assert collect_by_key(result_df, "n_words", "n_repeat_words", "kept") == expected


def test_supports_custom_rules(spark):
    docs_df = make_documents_df(spark, enumerate(["one", "one two", None]))
    custom_rules = [Rule("long", "n_words", most=1)]
    assert collect_by_key(apply_quality_rules(docs_df, custom_rules), "kept") == {
        0: True,
        1: False,
        2: True,
    }
    assert all(collect_by_key(apply_quality_rules(docs_df, []), "kept").values())
    with pytest.raises(ValueError, match="unknown"):
        Rule("typo", "n_wrods")


def test_query_keeps_high_quality_documents_without_shuffle(spark):
    data_dir = data_folder("sf0.01")
    result_df = queries.quality_verdicts(spark, data_dir)
    assert "Exchange" not in get_physical_plan(result_df.filter("kept"))

    texts = collect_by_key(queries.read(spark, data_dir, "documents"), "text")
    actual = collect_by_key(result_df, *BASE_METRICS, "base_failed", "kept")
    for doc_id, (*metrics, base_failed, is_kept) in actual.items():
        assert tuple(metrics) == by_hand(texts[doc_id]) and not (
            base_failed and is_kept
        )
        assert base_failed == (metrics[0] < 10 or 100 * metrics[4] > 20 * metrics[0])
    labels = collect_by_key(queries.read(spark, data_dir, "labels"), "quality")
    assert sum(
        actual[doc_id][-1] == label for doc_id, label in labels.items()
    ) > 0.97 * len(labels)
