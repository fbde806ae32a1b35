"""Toxicity scoring with sparse logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the
Trenches", 2013). Per-feature learning rates let it learn a rare insult from a few examples, and
L1 regularization leaves nearly all weights at exactly zero.

Labels are scarce and abusive words have many forms, so word stems are also used as features. Each
feature is scaled by its association with the label (G statistic), which limits overfitting to
words that appear in the few examples by chance.
"""

from dataclasses import dataclass
from math import ceil, log, tanh

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histmart.llm.arrays import (
    GOLDEN_GAMMA,
    find_words,
    hash_spans,
    utf8_prefix_lengths,
    segment_ids,
    find_runs,
    text_slices,
)
from histmart.llm.columns import (
    BATCH_BYTES,
    map_texts,
    quoted_col,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from histmart.llm.sampling import Sample, text_metadata_columns, draw_sample
from histmart.operators.joins import join_lookup

# Word separators: all non-alphanumeric ASCII characters, plus the Unicode blocks for
# punctuation, symbols and emoji.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_WIDE_SEPARATORS = (
    r"[\x{80}-\x{BF}\x{2000}-\x{2BFF}\x{3000}-\x{303F}\x{1F000}-\x{1FAFF}]"
)

# Stems are prefixes of this many characters, so stemming needs no language-specific rules.
_STEM_LENGTHS = (4, 6)
# Distances between the words of a pair: bigrams, then skip-grams over one and two words.
_PAIR_DISTANCES = (1, 2, 3)
# Pairs far outnumber words, so they are scaled down and need more evidence to get a weight.
_PAIR_VALUE = 0.25
# Reference text length, in words, for length normalization of feature values.
_TYPICAL_WORD_COUNT = 200
_FILTER_BITS = 20

_OUTPUTS = pa.schema([("score", pa.float64()), ("predicted", pa.int32())])


@dataclass(frozen=True)
class Training:
    """Training hyperparameters.

    Attributes:
        max_rows, max_bytes: Size limits for the class-balanced sample of labelled texts.
        alpha, beta: A feature's learning rate is alpha / (beta + sqrt(sum of squared gradients)).
        l1, l2: Regularization strengths, per pass over the sample.
        updates: Target number of examples to process, capped at ``max_passes`` passes over the
            sample.
        min_texts, min_evidence: Minimum document frequency in the sample and minimum G statistic
            (testing independence from the label) for a feature to be selected.
        full_evidence, full_scale: A feature's scale grows with its G statistic, saturating at
            ``full_scale`` when the statistic reaches ``full_evidence``.
    """

    max_rows: int = 10_000
    max_bytes: int = 32 * 2**20
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.001
    updates: int = 30_000
    max_passes: int = 40
    min_texts: int = 2
    min_evidence: float = 4.0
    full_evidence: float = 45.0
    full_scale: float = 3.0
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model: sorted 32-bit feature hashes, their nonzero weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        text_ids, feature_ids, values = _build_feature_matrix(texts, self.features)
        margins = (
            np.bincount(text_ids, self.weights[feature_ids] * values, len(texts))
            + self.bias
        )
        return 0.5 + 0.5 * np.tanh(margins / 2)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: Training = Training(),
    key_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a model on a bounded sample of the documents labelled 0 or 1 in ``labels``.

    Labels with a null key or value are ignored. A key with multiple labels is toxic if any of
    them is positive. With no labels, the model predicts every text as non-toxic.
    """
    binary_labels = labels.select(
        quoted_col(key_col).alias("key"),
        (quoted_col(label_col).cast("int") > 0).alias("label"),
    )
    labels_by_key = binary_labels.groupBy("key").agg(F.max("label").alias("label"))
    doc_metadata = docs.select(
        quoted_col(key_col).alias("key"),
        *text_metadata_columns(text_or_empty(text_col)),
    )
    examples = join_lookup(doc_metadata, labels_by_key, ["key"], "inner")
    sample = draw_sample(
        examples,
        docs,
        text_or_empty(text_col),
        config.max_rows,
        config.max_bytes,
        config.seed,
    )
    return fit(sample, config)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Add a document-level ``score`` in [0, 1] and ``predicted`` (1 if ``score >= threshold``).

    Null and empty texts have no features, so their score depends only on the bias. The weights
    are broadcast; their number is bounded by the size limits of the training sample.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        scores = ToxicityModel(**broadcast_model.value).scores(texts)
        return scores, (scores >= threshold).astype(np.int32)

    return map_texts(docs, text_col, score_batch, _OUTPUTS)


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Drop the rows that ``score_toxicity`` predicts as toxic, leaving the rest unchanged."""
    scored = score_toxicity(
        stash_columns(docs, text=quoted_col(text_col)), model, threshold=threshold
    )
    return restore_columns(docs, scored.filter("predicted = 0"), [])


def fit(sample: Sample, config: Training) -> ToxicityModel:
    """Run FTRL-Proximal over a sample and correct the bias for the per-class sampling rates."""
    if len(sample.rates) < 2:
        odds = (sum(sample.labels) + 0.5) / (sample.labels.count(False) + 1)
        return ToxicityModel(np.zeros(0, np.uint32), np.zeros(0), log(odds))

    batches = list(text_slices(sample.texts, BATCH_BYTES))
    vocabulary, g_stats = _select_features(sample, batches, config)
    scales = config.full_scale * np.minimum(g_stats / config.full_evidence, 1)
    examples = []
    for texts in (sample.texts[batch] for batch in batches):
        text_ids, feature_ids, values = _build_feature_matrix(texts, vocabulary)
        values *= scales[feature_ids]
        splits = np.searchsorted(text_ids, np.arange(1, len(texts)))
        examples += zip(
            np.split(feature_ids, splits), np.split(values, splits), strict=True
        )

    weights, bias = _ftrl_proximal(examples, sample.labels, len(vocabulary), config)
    nonzero = np.flatnonzero(weights)
    bias += log(sample.rates[False] / sample.rates[True])
    return ToxicityModel(vocabulary[nonzero], (weights * scales)[nonzero], bias)


def _ftrl_proximal(
    examples: list[tuple[np.ndarray, np.ndarray]],
    labels: list,
    num_features: int,
    config: Training,
) -> tuple[np.ndarray, float]:
    """Fit and return the weights and bias. The bias is the last coordinate and has no L1 penalty."""
    passes = min(config.max_passes, ceil(config.updates / len(examples)))
    z = np.zeros(num_features + 1)
    grad_sq_sum = np.zeros(num_features + 1)

    def compute_weights(z_values: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        l1_shrinkage = np.clip(z_values, -passes * config.l1, passes * config.l1)
        l1_shrinkage[-1] = 0
        denominator = (config.beta + grad_norms) / config.alpha + passes * config.l2
        return (l1_shrinkage - z_values) / denominator

    rng = np.random.default_rng(config.seed)
    for _ in range(passes):
        for i in rng.permutation(len(examples)):
            feature_ids, values = examples[i]
            indices = np.append(feature_ids, num_features)
            values = np.append(values, 1.0)
            active_z = z[indices]
            active_sq_sum = grad_sq_sum[indices]
            grad_norms = np.sqrt(active_sq_sum)
            weights = compute_weights(active_z, grad_norms)
            gradient = (
                0.5 + 0.5 * tanh((weights * values).sum() / 2) - labels[i]
            ) * values
            active_sq_sum += gradient**2
            grad_sq_sum[indices] = active_sq_sum
            z[indices] = (
                active_z
                + gradient
                - (np.sqrt(active_sq_sum) - grad_norms) / config.alpha * weights
            )

    weights = compute_weights(z, np.sqrt(grad_sq_sum))
    return weights[:-1], float(weights[-1])


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and hash of every feature occurrence, and each text's word count.

    The lowest bit of a hash is set for pairs and clear for single words and stems.
    """
    normalized = pc.replace_substring_regex(texts, _WIDE_SEPARATORS, " ")
    data, starts, sizes, word_counts = find_words(normalized, _SEPARATORS)
    word_hashes = hash_spans(data, starts, sizes)
    text_ids = segment_ids(word_counts).astype(np.uint32)
    features = [(text_ids, (word_hashes >> 32).astype(np.uint32) << 1)]
    for stem_length in _STEM_LENGTHS:
        stem_sizes = utf8_prefix_lengths(data, starts, stem_length)
        in_bounds = stem_sizes <= sizes
        # Use the low 32 bits of the hash to distinguish a stem from an identically spelled word.
        stem_hashes = hash_spans(data, starts[in_bounds], stem_sizes[in_bounds]).astype(
            np.uint32
        )
        features.append((text_ids[in_bounds], stem_hashes << 1))
    for distance in _PAIR_DISTANCES:
        pair_hashes = (
            word_hashes[:-distance] * GOLDEN_GAMMA + word_hashes[distance:] + distance
        ) * GOLDEN_GAMMA
        in_bounds = text_ids[:-distance] == text_ids[distance:]
        features.append(
            (
                text_ids[distance:][in_bounds],
                (pair_hashes >> 32).astype(np.uint32)[in_bounds] | 1,
            )
        )
    return *map(np.concatenate, zip(*features, strict=True)), word_counts


def _count_pairs(text_ids: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct (text index, feature hash) pairs and their counts."""
    packed = np.sort(text_ids.astype(np.int64) << 32 | hashes)
    starts, counts = find_runs(packed)
    return packed[starts] >> 32, packed[starts].astype(np.uint32), counts


def _select_features(
    sample: Sample, batches: list[slice], config: Training
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and G statistics of features that meet the selection thresholds."""
    clean, toxic = [], []
    for batch in batches:
        text_ids, hashes, _ = _count_pairs(*_extract_features(sample.texts[batch])[:2])
        is_toxic = np.array(sample.labels[batch], bool)[text_ids]
        clean.append(np.sort(hashes[~is_toxic]))
        toxic.append(np.sort(hashes[is_toxic]))
    toxic_rate = (sum(map(len, toxic)) + 0.5) / (sum(map(len, clean + toxic)) + 1)

    # Merge one hash range at a time to avoid holding a second copy of all hashes.
    bounds = np.arange(1, 32, dtype=np.uint32) << 27
    partitioned = (
        np.split(hashes, np.searchsorted(hashes, bounds)) for hashes in clean + toxic
    )
    selected = []
    for chunks in zip(*partitioned, strict=True):
        hashes, doc_freq = np.unique(np.concatenate(chunks), return_counts=True)
        hashes, doc_freq = (
            values[doc_freq >= config.min_texts] for values in (hashes, doc_freq)
        )
        toxic_hashes = np.sort(np.concatenate(chunks[len(clean) :]))
        toxic_freq = np.searchsorted(toxic_hashes, hashes, "right") - np.searchsorted(
            toxic_hashes, hashes
        )
        g_stats = _g_statistic(toxic_freq, doc_freq, toxic_rate)
        is_significant = g_stats >= config.min_evidence
        selected.append((hashes[is_significant], g_stats[is_significant]))
    return tuple(map(np.concatenate, zip(*selected, strict=True)))


def _g_statistic(
    successes: np.ndarray, trials: np.ndarray, expected_rate: float
) -> np.ndarray:
    """Return twice the log-likelihood ratio of each observed success rate to ``expected_rate``."""
    outcomes = (successes, expected_rate), (trials - successes, 1 - expected_rate)
    return 2 * sum(
        observed * np.log(np.maximum(observed, 1) / (trials * rate))
        for observed, rate in outcomes
    )


def _build_feature_matrix(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build the sparse feature matrix in COO form: text indices, ``vocabulary`` indices and values.

    Values increase with term frequency and are normalized by text length, so a single profanity
    does not flag a long document as toxic.
    """
    text_ids, hashes, word_counts = _extract_features(texts)
    prefilter = np.zeros(2**_FILTER_BITS, bool)
    prefilter[vocabulary >> (32 - _FILTER_BITS)] = True
    is_candidate = prefilter.take(hashes >> (32 - _FILTER_BITS))
    text_ids, hashes, counts = _count_pairs(
        text_ids[is_candidate], hashes[is_candidate]
    )

    feature_ids = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    in_vocab = vocabulary[feature_ids] == hashes
    length_norm = np.sqrt(0.5 + 0.5 * word_counts / _TYPICAL_WORD_COUNT)
    values = (
        np.sqrt(counts) / length_norm[text_ids] * np.where(hashes & 1, _PAIR_VALUE, 1.0)
    )
    return (
        text_ids[in_vocab],
        feature_ids[in_vocab].astype(np.int32),
        values[in_vocab].astype(np.float32),
    )
