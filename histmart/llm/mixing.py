"""Mixing the sources of a corpus to target weights, with built-in functions only.

Sources share a budget of words by weight. None may be repeated more than a set number of epochs,
and what a capped source cannot take is shared among the others. Documents are then repeated
whole epochs, and a seeded choice of them once more for the remaining fraction.

The sources stay a table throughout, so there may be any number of them, and the documents are
only scanned: the plan that is joined to them has one row per source.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from histmart.llm.columns import (
    WORD,
    quoted_col,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from histmart.operators.joins import join_lookup
from histmart.operators.numbering import assign_surrogate_keys
from histmart.sources.staging import Staging

# By source name; or a pattern that repeats over the sources in code point order, null last.
Weights = Mapping[str | None, float] | Sequence[float]

# How many leading bits of a draw make its slot, from the coarsest pass to the last.
_SLOT_BITS = (8, 16, 64)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Add how often the mix takes each document.

    The columns are ``size`` (words; 0 for a null text), ``source_size``, the source's ``target``
    in words, ``copies`` and ``taken`` (size times copies). What a source gives differs from its
    target by at most half a document, where rows equal in key and text count as one document and
    get the same number of copies. Null is a source like any other. A source without weight or
    without words gives nothing. If the caps do not allow the whole budget, every source stops at
    its cap.

    Args:
        budget: The size of the mix as a multiple of the size of the corpus.
        max_epochs: The largest target as a multiple of the source's size.
    """
    planned = _with_copy_counts(
        docs, weights, budget, max_epochs, seed, key, text, source
    )
    taken = planned.withColumn("taken", F.col("size") * F.col("copies"))
    return restore_columns(
        docs, taken, ["size", "source_size", "target", "copies", "taken"]
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """The mix itself: every row, unchanged, as often as ``plan_mix`` says."""
    planned = _with_copy_counts(
        docs, weights, budget, max_epochs, seed, key, text, source
    )
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return restore_columns(docs, planned.select("*", repeats), [])


def _with_copy_counts(
    docs: DataFrame,
    weights: Weights,
    budget: float,
    max_epochs: float,
    seed: int,
    key: str,
    text: str,
    source: str,
) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(*values, budget, max_epochs) < 0:
        raise ValueError(
            "weights are needed, and no weight, budget or epoch limit may be negative"
        )
    working = stash_columns(
        docs,
        source=_source_key(quoted_col(source)),
        size=F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long"),
        draw=F.xxhash64(F.lit(seed), quoted_col(key), quoted_col(text)),
    )
    staging = Staging(docs.sparkSession)
    try:
        draws = staging.write(working.select("source", "size", "draw"))
        sizes = draws.groupBy("source").agg(F.sum("size").alias("source_size"))
        sources = staging.write(_assign_weights(sizes, weights))
        targets = _allocate_budget(sources, budget, max_epochs)
        plan = Staging.current(docs.sparkSession).write(
            _plan_epochs(targets, draws, staging)
        )
        planned = join_lookup(working, plan, ["source"], keys_like=draws)
    finally:
        staging.discard_all()
    once_more = F.when(F.col("draw") <= F.col("last_draw"), 1).otherwise(0)
    return planned.withColumn("copies", F.col("epochs") + once_more)


def _source_key(source: Column) -> Column:
    """A text that is never null and sorts like the source, with null last."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        names = F.array(*(_source_key(F.lit(name)) for name in weights))
        by_name = F.map_from_arrays(names, F.lit([float(w) for w in weights.values()]))
        weight = F.coalesce(F.try_element_at(by_name, F.col("source")), F.lit(0.0))
        return sources.withColumn("weight", weight)
    numbered = assign_surrogate_keys(sources, ["source"], "number", start=0)
    turn = (F.col("number") % len(weights)).cast("int")
    return numbered.withColumn(
        "weight", F.get(F.lit([float(w) for w in weights]), turn)
    )


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` by raising a common level of words per unit of weight.

    Each pass clamps the sources that the level has reached and shares the rest of the budget
    among the others. The level only rises, and is final once a pass clamps no further source.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    level, clamped_before = 0.0, -1
    while True:
        full = weight * level >= cap
        words, clamped, clamped_words, free_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(full),
            F.sum(F.when(full, F.col("source_size")).otherwise(0)),
            # A sum of decimals does not depend on the order of the rows.
            F.sum(F.when(~full, weight).cast("decimal(38,18)")),
        ).first()
        if clamped == clamped_before or not free_weight:
            return sources.withColumn("target", F.least(weight * level, cap))
        level = max(
            level, (budget * words - max_epochs * clamped_words) / float(free_weight)
        )
        clamped_before = clamped


def _plan_epochs(targets: DataFrame, draws: DataFrame, staging: Staging) -> DataFrame:
    """Add each source's whole ``epochs``, and the ``last_draw`` that is taken once more.

    Documents are taken in the order of their draws until the fraction of an epoch is used up.
    One running sum per source would put a large source in one task. So the sum runs over slots of
    draws, and each further pass cuts only the slot in which the fraction ends into finer ones.
    """
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = targets.withColumn("epochs", epochs)
    earlier = F.sum("size").over(Window.partitionBy("source").orderBy("slot")) - F.col(
        "size"
    )

    slot = F.lit(0)
    borders = targets.selectExpr(
        "source", "0 AS slot", "target - epochs * source_size AS wanted"
    )
    for bits in _SLOT_BITS:
        slotted = draws.withColumn("slot", slot)
        inside = join_lookup(slotted, borders.drop("size"), ["source", "slot"], "inner")
        slot = F.shiftright("draw", 64 - bits).alias("slot")
        finer = inside.groupBy("source", "wanted", slot).agg(
            F.sum("size").alias("size")
        )
        finer = finer.withColumn("wanted", F.col("wanted") - earlier)
        borders = staging.write(finer.filter("wanted > 0 AND wanted <= size"))

    # The document on the border is taken if at least half of it is wanted.
    cuts = borders.selectExpr(
        "source", "try_subtract(slot, int(wanted < size / 2)) AS last_draw"
    )
    plan = targets.join(cuts, "source", "left").hint("rebalance")
    return plan.select("source", "source_size", "target", "epochs", "last_draw")
