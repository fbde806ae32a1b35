"""Tests for language identification."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from histmart.llm import language, queries
from histmart.llm.language import TrainingConfig, Windows
from histmart.llm.sampling import Sample
from tests.comparison import data_folder
from tests.llm.corpus import collect_by_key, make_documents_df, prose

TO_GREEK = str.maketrans("abcdefghilmnoprstu", "αβγδεζηθικλμνξπρστ")
FAST_TRAINING = TrainingConfig(steps=60)


def greek(seed: int, words: int) -> str:
    return prose(seed, words).translate(TO_GREEK)


@pytest.fixture(scope="module")
def model(spark):
    texts = [(greek if i % 2 else prose)(i, 40) for i in range(40)] + [None, "123"]
    label = F.get(
        F.lit([None, None, *["la", "el"] * 19, "xx", "xx"]), F.col("doc_id").cast("int")
    )
    docs_df = make_documents_df(spark, enumerate(texts)).withColumn("lang", label)
    return language.train_language_model(docs_df, FAST_TRAINING)


def test_trains_only_on_labelled_texts_with_letters(model):
    assert model.languages == ("el", "la")


def test_prediction_uses_full_text(spark, model):
    texts = [
        prose(1, 200) + greek(2, 9000),
        greek(3, 200) + prose(4, 9000),
        greek(5, 2).upper(),
    ]
    result_df = language.identify_language(
        make_documents_df(spark, enumerate(texts)), model
    )
    assert collect_by_key(result_df, "lang_pred") == {0: "el", 1: "la", 2: "el"}


def test_text_without_letters_is_undetermined(spark, model):
    docs_df = make_documents_df(spark, enumerate([None, "", " \n", "12,5 % 🙂"]))
    actual = collect_by_key(
        language.identify_language(docs_df, model), "lang_pred", "score"
    )
    assert set(actual.values()) == {("und", 0.0)}


def test_model_trained_without_labels_predicts_undetermined(spark):
    unlabelled_df = make_documents_df(spark, [(0, "text")]).withColumn(
        "lang", F.lit(None).cast("string")
    )
    result_df = language.identify_language(
        unlabelled_df, language.train_language_model(unlabelled_df)
    )
    assert collect_by_key(result_df, "lang_pred", "score") == {0: ("und", 0.0)}


@pytest.mark.parametrize("length", [0, 1, 13, 14, 15, 26, 27, 200])
def test_windows_cover_every_receptive_field(length):
    text = prose(0, 40)[:length]
    windows = Windows.cover(pa.array(["other", text]), size=16, overlap=4)
    mask = windows.text == 1
    window_bytes = windows.read(windows.start[mask], windows.length[mask]).T.astype(
        np.uint8
    )
    padded = f" {text} ".encode()
    assert all(
        any(padded[i : i + 5] in w.tobytes() for w in window_bytes)
        for i in range(len(padded))
    )


def test_gradients_match_finite_differences():
    sample = Sample(pa.array([prose(1, 5), prose(2, 5)]), ["a", "b"], {})
    base_model = language.fit(sample, TrainingConfig(steps=1, filters=3, window=32))
    model = replace(
        base_model,
        kernels=tuple(kernel.astype(float) for kernel in base_model.kernels),
        dense=base_model.dense.astype(float),
        bias=base_model.bias.astype(float),
    )
    windows = model.cover(sample.texts)
    gradients = language.compute_gradients(
        model, windows.read(windows.start, windows.length), np.arange(2)
    )

    def compute_loss() -> float:
        predictions, scores = model.predict(sample.texts)
        is_correct = np.array(predictions.to_pylist()) == sample.labels
        return -np.log(np.where(is_correct, scores, 1 - scores)).mean()

    for params, gradient in zip(
        [*model.kernels, model.dense, model.bias], gradients, strict=True
    ):
        delta = np.random.default_rng(0).normal(0, 1e-7, params.shape)
        loss_before = compute_loss()
        params += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_accuracy_on_held_out_documents(spark):
    data_dir = data_folder("sf0.01")
    predictions_df = queries.document_languages(spark, data_dir).filter("held_out")
    labelled_df = predictions_df.join(
        queries.read(spark, data_dir, "documents"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
