"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from histmart.llm.columns import (
    WORD,
    let,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from histmart.llm.stop_words import STOP_WORDS

# The counts that a rule can name.
MEASURES = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_capitals": "upper-case letters",
    "n_stop_words": "words that are stop words, in lower case or with a capital",
    "n_repeat_words": "words in a five-word window that occurs twice or more in the text",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_bullet_lines": "lines that start with a bullet",
    "n_cut_lines": "lines that end with an ellipsis",
}

_SYMBOLS = r"[#*$%&|<>]"
_BULLET = r"^\s*[-*•‣◦]\s"
_WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on a measure, or on its ratio to the measure ``per``.

    A ratio is judged only once ``per`` reaches ``evidence``, since a few words or lines can have
    any ratio by chance.
    """

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None
    evidence: int = 1

    def __post_init__(self):
        if unknown := {self.measure, self.per or self.measure} - set(MEASURES):
            raise ValueError(
                f"rule {self.name} names unknown measures: {sorted(unknown)}"
            )

    def is_broken(self) -> Column:
        """Whether a row with the columns of ``MEASURES`` breaks the rule."""
        value = (
            F.try_divide(self.measure, self.per) if self.per else F.col(self.measure)
        )
        below = F.lit(False) if self.least is None else value < self.least
        above = F.lit(False) if self.most is None else value > self.most
        judged = F.col(self.per) >= max(self.evidence, 1) if self.per else F.lit(True)
        return judged & (below | above)


BASE_RULES = (
    Rule("too_short", "n_words", least=10),
    Rule("repeated_words", "n_repeat_words", "n_words", most=0.2),
)

DEFAULT_RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", "n_words", least=2, most=15),
    Rule("symbols", "n_symbols", "n_words", most=0.25),
    Rule("shouting", "n_capitals", "word_chars", most=0.4),
    Rule("few_stop_words", "n_stop_words", "n_words", least=0.04, evidence=50),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=0.4, evidence=5),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", most=0.9, evidence=5),
    Rule("cut_lines", "n_cut_lines", "n_lines", most=0.3, evidence=5),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    text: str = "text",
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``MEASURES`` of each whole text, the names of its ``failed_rules``, and ``kept``.

    A null text counts as empty, so all its measures are 0. Nothing is shuffled, and the work on a
    text of n words grows as n log n.
    """
    measures = _compute_measures(F.col("text"), stop_words)
    # As a generator's output, the measures are not computed anew for each filter on them.
    measured = stash_columns(docs, text=text_or_empty(text)).select(
        "*", F.inline(F.array(measures))
    )
    verdicts = F.array(*(F.when(rule.is_broken(), rule.name) for rule in rules))
    failed = F.array_compact(verdicts.cast("array<string>"))
    judged = measured.withColumns({"failed_rules": failed, "kept": F.size(failed) == 0})
    return restore_columns(docs, judged, [*MEASURES, "failed_rules", "kept"])


def _compute_measures(text: Column, stop_words: Collection[str]) -> Column:
    spellings = sorted({*stop_words, *(word.capitalize() for word in stop_words)})

    def count(items: Column, test: Callable[[Column], Column]) -> Column:
        return F.size(F.filter(items, test))

    def is_cut(line: Column) -> Column:
        return F.rtrim(line).endswith("...") | F.rtrim(line).endswith("…")

    def measure(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOLS)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_stop_words": count(words, lambda word: word.isin(spellings)),
            "n_repeat_words": F.when(
                F.size(words) > _WINDOW, _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": count(lines, lambda line: line.rlike(_BULLET)),
            "n_cut_lines": count(lines, is_cut),
        }
        return F.struct(*(counts[name].cast("long").alias(name) for name in MEASURES))

    all_words = F.regexp_extract_all(text, F.lit(WORD), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        all_words, lambda words: let(all_lines, lambda lines: measure(words, lines))
    )


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a repeated window. Sorting brings equal windows side by side."""
    starts = F.sequence(F.lit(0), F.size(words) - _WINDOW)

    def window_at(start: Column) -> Column:
        return F.concat_ws(" ", *(F.get(words, start + i) for i in range(_WINDOW)))

    def covered(ordered: Column) -> Column:
        def has_twin(item: Column, i: Column) -> Column:
            before = F.get(ordered, i - 1)
            after = F.get(ordered, i + 1)
            return (item["window"] == before["window"]) | (
                item["window"] == after["window"]
            )

        repeated = F.filter(ordered, has_twin)["start"]
        places = F.transform(
            repeated, lambda start: F.sequence(start, start + _WINDOW - 1)
        )
        return F.size(F.array_distinct(F.flatten(places)))

    def count(windows: Column) -> Column:
        placed = F.transform(
            windows, lambda w, i: F.struct(w.alias("window"), i.alias("start"))
        )
        all_differ = F.size(F.array_distinct(windows)) == F.size(windows)
        return F.when(all_differ, 0).otherwise(let(F.sort_array(placed), covered))

    return let(F.transform(starts, window_at), count)
