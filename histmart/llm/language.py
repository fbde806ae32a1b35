"""Language identification with a small byte-level convolutional network.

Each text is split into fixed-length windows. Filters of several widths are convolved over each
window's one-hot encoded bytes, followed by global max pooling and a softmax layer. A text's
probabilities are the length-weighted mean over all its windows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from histmart.llm.arrays import flatten_texts, segment_ids, concat_ranges
from histmart.llm.columns import map_texts, quoted_col, text_or_empty
from histmart.llm.sampling import Sample, text_metadata_columns, draw_sample

UNDETERMINED = "und"

_LETTER = r"\p{L}"
# This byte never occurs in UTF-8, so it is safe for padding a text's last window.
_PADDING = 0xFF
# Small enough for a batch's feature maps to fit in the CPU cache.
_WINDOWS_PER_BATCH = 32
# Decay rates for Adam's first and second moment estimates.
_ADAM_BETAS = 0.9, 0.999

_OUTPUTS = pa.schema([("lang_pred", pa.string()), ("score", pa.float64())])


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters.

    Attributes:
        max_rows, max_bytes: Size limits for the class-balanced sample of labelled texts.
        window: The window length in bytes.
        widths, filters: The kernel widths and the number of filters per width.
        steps, batch, rate: The number of Adam steps, the batch size in windows, and the
            initial learning rate.
    """

    max_rows: int = 6_000
    max_bytes: int = 24 * 2**20
    window: int = 128
    widths: tuple[int, ...] = (2, 3, 5)
    filters: int = 16
    steps: int = 800
    batch: int = 64
    rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class Windows:
    """Sliding byte windows over texts, each with a text index, start offset and unpadded length."""

    data: np.ndarray
    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    size: int

    @classmethod
    def cover(cls, texts: pa.Array, size: int, overlap: int) -> "Windows":
        """Lowercase each text, add a space at both ends, and split it into overlapping windows."""
        data, offsets = flatten_texts(
            pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
        )
        stride = size - overlap
        counts = np.maximum(1, -((overlap - np.diff(offsets)) // stride))
        text_idx = segment_ids(counts)
        starts = offsets[text_idx] + concat_ranges(0, counts) * stride
        return cls(
            data,
            text_idx,
            starts,
            np.minimum(size, offsets[text_idx + 1] - starts),
            size,
        )

    def read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the padded bytes of the given windows, one window per column."""
        positions = np.arange(self.size)[:, None]
        window_bytes = self.data.take(starts + positions, mode="clip")
        return np.where(positions < lengths, window_bytes, _PADDING).astype(np.intp)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification network.

    Attributes:
        kernels: Convolution weights for each width, indexed by kernel position, byte and filter.
        dense, bias: The weights and bias of the softmax layer.
    """

    languages: tuple[str, ...]
    window: int
    kernels: tuple[np.ndarray, ...]
    dense: np.ndarray
    bias: np.ndarray

    def cover(self, texts: pa.Array) -> Windows:
        """Split texts into windows with enough overlap to apply every filter at every position."""
        return Windows.cover(texts, self.window, max(map(len, self.kernels)) - 1)

    def classify(self, pooled: np.ndarray) -> np.ndarray:
        """Return language probabilities from each window's max-pooled features."""
        logits = np.maximum(pooled, 0) @ self.dense + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the most likely language of each text and its probability."""
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        windows = self.cover(texts)
        scores = np.zeros((len(texts), len(self.languages)))
        for offset in range(0, len(windows.text), _WINDOWS_PER_BATCH):
            chunk = slice(offset, offset + _WINDOWS_PER_BATCH)
            batch = windows.read(windows.start[chunk], windows.length[chunk])
            pooled = np.hstack(
                [_convolve(batch, kernel).max(axis=0) for kernel in self.kernels]
            )
            np.add.at(
                scores,
                windows.text[chunk],
                self.classify(pooled) * windows.length[chunk, None],
            )

        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        label_idx = np.where(has_letter, scores.argmax(axis=1), len(self.languages))
        return labels.take(label_idx), np.where(
            has_letter, scores.max(axis=1) / scores.sum(axis=1), 0.0
        )


def train_language_model(
    docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Train a model on a bounded sample of labelled documents containing at least one letter."""
    text = text_or_empty(text_col)
    examples = docs.filter(text.rlike(_LETTER)).select(
        quoted_col(label_col).cast("string").alias("label"),
        *text_metadata_columns(text),
    )
    limits = config.max_rows, config.max_bytes
    return fit(draw_sample(examples, docs, text, *limits, config.seed), config)


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each full text, and its probability ``score``.

    Null texts and texts without letters get ``und`` and 0, as do all texts if the model was
    trained on an empty sample. Ties are broken alphabetically by language.
    """
    return map_texts(docs, text_col, model.predict, _OUTPUTS)


def fit(sample: Sample, config: TrainingConfig) -> LanguageModel:
    """Minimize cross-entropy on random windows using Adam with linear learning rate decay."""
    rng = np.random.default_rng(config.seed)
    languages, targets = np.unique(np.array(sample.labels, object), return_inverse=True)
    model = _init_model(tuple(languages), config, rng)
    if len(languages) < 2:
        return model

    windows = model.cover(sample.texts)
    bounds = np.searchsorted(windows.text, np.arange(len(targets) + 1))
    params = [*model.kernels, model.dense, model.bias]
    moments = [np.zeros((2, *param.shape), np.float32) for param in params]
    for step in range(1, config.steps + 1):
        text_idx = rng.integers(len(targets), size=config.batch)
        window_idx = rng.integers(bounds[text_idx], bounds[text_idx + 1])
        # Truncate about half the windows so the model generalizes to texts of only a few words.
        max_lengths = rng.integers(config.window // 16, 2 * config.window, config.batch)
        batch = windows.read(
            windows.start[window_idx],
            np.minimum(windows.length[window_idx], max_lengths),
        )
        learning_rate = config.rate * (1 - (step - 1) / config.steps)
        grads = compute_gradients(model, batch, targets[text_idx])
        for param, grad, (first_moment, second_moment) in zip(
            params, grads, moments, strict=True
        ):
            first_moment += (1 - _ADAM_BETAS[0]) * (grad - first_moment)
            second_moment += (1 - _ADAM_BETAS[1]) * (grad**2 - second_moment)
            denom = np.sqrt(second_moment / (1 - _ADAM_BETAS[1] ** step)) + 1e-8
            param -= learning_rate * first_moment / (1 - _ADAM_BETAS[0] ** step) / denom
    return model


def compute_gradients(
    model: LanguageModel, batch: np.ndarray, targets: np.ndarray
) -> list[np.ndarray]:
    """Return mean cross-entropy gradients with respect to the kernels, dense weights and bias."""
    feature_maps = [_convolve(batch, kernel) for kernel in model.kernels]
    pooled = np.hstack([feature_map.max(axis=0) for feature_map in feature_maps])
    window_idx = np.arange(len(targets))
    logit_grad = model.classify(pooled)
    logit_grad[window_idx, targets] -= 1
    logit_grad /= len(targets)

    kernel_grads = []
    pooled_grads = np.hsplit(
        logit_grad @ model.dense.T * (pooled > 0), len(model.kernels)
    )
    for kernel, feature_map, pooled_grad in zip(
        model.kernels, feature_maps, pooled_grads, strict=True
    ):
        # Max pooling backpropagates the gradient only to the argmax position.
        max_positions = feature_map.argmax(axis=0)
        kernel_grad = np.zeros_like(kernel)
        for offset, offset_grad in enumerate(kernel_grad):
            input_bytes = batch[max_positions + offset, window_idx[:, None]]
            np.add.at(
                offset_grad, (input_bytes, np.arange(kernel.shape[2])), pooled_grad
            )
        kernel_grads.append(kernel_grad)
    return [*kernel_grads, np.maximum(pooled, 0).T @ logit_grad, logit_grad.sum(axis=0)]


def _init_model(
    languages: tuple[str, ...], config: TrainingConfig, rng: np.random.Generator
) -> LanguageModel:
    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.1, shape).astype(np.float32)

    kernels = tuple(init_weights(width, 256, config.filters) for width in config.widths)
    dense = init_weights(len(kernels) * config.filters, len(languages))
    return LanguageModel(
        languages, config.window, kernels, dense, init_weights(len(languages))
    )


def _convolve(batch: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    """Return the feature map, indexed by position, window and filter.

    The input is one-hot, so multiplying by the weights reduces to a lookup.
    """
    output_length = len(batch) - len(kernel) + 1
    feature_map = kernel[0].take(batch[:output_length], axis=0)
    for offset in range(1, len(kernel)):
        feature_map += kernel[offset].take(
            batch[offset : offset + output_length], axis=0
        )
    return feature_map
