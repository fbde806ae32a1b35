"""Tests for toxicity scoring. Made-up nonsense words stand in for toxic terms."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from histmart.llm import queries
from histmart.llm.sampling import Sample, text_metadata_columns, draw_sample
from histmart.llm.toxicity import (
    Training,
    drop_toxic,
    fit,
    score_toxicity,
    train_toxicity,
)
from tests.comparison import data_folder
from tests.llm.corpus import collect_by_key, make_documents_df, get_physical_plan, prose

FILLER_WORDS = prose(0, 300).split()


def make_text_with_phrase(seed: int, phrase: str) -> str:
    rng = random.Random(seed)
    filled_phrase = phrase.replace("*", rng.choice(FILLER_WORDS))
    return " ".join(
        [
            *rng.choices(FILLER_WORDS, k=20),
            filled_phrase,
            *rng.choices(FILLER_WORDS, k=20),
        ]
    )


def fit_model(toxic_phrase: str, clean_phrase: str):
    labels = [seed % 2 == 0 for seed in range(400)]
    texts = [
        make_text_with_phrase(seed, toxic_phrase if label else clean_phrase)
        for seed, label in enumerate(labels)
    ]
    return fit(
        Sample(pa.array(texts), labels, {False: 1.0, True: 1.0}),
        Training(max_passes=10),
    )


@pytest.mark.parametrize(
    ("toxic", "clean"),
    [
        ("Grobble!", "fine"),
        ("you muppet", "muppet you"),
        ("you * muppet", "muppet * you"),
    ],
    ids=["word", "bigram", "skip-gram"],
)
def test_sparse_model_detects_phrase_in_unseen_texts(toxic, clean):
    model = fit_model(toxic, clean)
    for phrase, expected in ((toxic, True), (clean, False)):
        scores = model.scores(
            pa.array(
                [make_text_with_phrase(seed, phrase) for seed in range(1000, 1100)]
            )
        )
        assert ((scores >= 0.5) == expected).all()
    assert len(model.features) < 100


def test_scoring_ignores_case_and_punctuation():
    scores = fit_model("grobble", "fine").scores(
        pa.array(["grobble", "GROBBLE###", "«grobble»…"])
    )
    assert scores[0] > 0.5 and len(set(scores)) == 1


@pytest.mark.parametrize(("stem", "lookalike"), [("grob", "grub"), ("жмыр", "жмак")])
def test_detects_unseen_toxic_word_form_by_stem(stem, lookalike):
    labels = [seed % 2 == 0 for seed in range(200)]
    words = [
        (stem if label else lookalike) + prose(seed, 1)
        for seed, label in enumerate(labels)
    ]
    texts = pa.array(
        [make_text_with_phrase(seed, word) for seed, word in enumerate(words)]
    )
    model = fit(Sample(texts, labels, {False: 1.0, True: 1.0}), Training())
    toxic_score, clean_score = model.scores(
        pa.array([make_text_with_phrase(999, f"{s}xyz") for s in (stem, lookalike)])
    )
    assert clean_score < 0.5 < toxic_score


@pytest.mark.parametrize("texts", [["", ""], ["", "a b"], ["a b", "a b"]])
def test_uninformative_examples_produce_no_weights(texts):
    model = fit(
        Sample(pa.array(texts), [False, True], {False: 1.0, True: 1.0}), Training()
    )
    assert len(model.weights) == 0 and 0 < model.scores(pa.array(["a b"]))[0] < 1


def test_scoring_does_not_truncate_long_text():
    model = fit_model("grobble", "fine")
    long_text = prose(1, 30_000)
    clean_score, toxic_score = model.scores(
        pa.array([long_text, long_text + " grobble" * 300])
    )
    assert clean_score < 0.5 < toxic_score


def test_handles_dirty_labels_and_drops_toxic_rows(spark):
    rows = [
        (i, make_text_with_phrase(i, "grobble" if i % 2 else "fine"))
        for i in range(120)
    ]
    labels = [(i, i % 2) for i in range(100)] + [(1, 0), (2, None), (None, 1), (999, 1)]
    docs_df = make_documents_df(spark, [*rows, (200, None), (202, "")])
    model = train_toxicity(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )

    scores = collect_by_key(score_toxicity(docs_df, model), "score")
    assert 0 < scores[200] == scores[202] < 0.5
    clean_df = drop_toxic(docs_df.withColumn("score", F.lit("own")), model)
    assert collect_by_key(clean_df, "score") == dict.fromkeys(
        [*range(0, 120, 2), 200, 202], "own"
    )
    assert get_physical_plan(clean_df).count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "marks", [[], [(0, 0), (1, 0)]], ids=["no label", "only clean"]
)
def test_predicts_clean_when_trained_without_toxic_examples(spark, marks):
    docs_df = make_documents_df(spark, enumerate(["one text", "another"]))
    model = train_toxicity(
        docs_df, spark.createDataFrame(marks, "doc_id long, toxic int")
    )
    assert collect_by_key(score_toxicity(docs_df, model), "predicted") == {0: 0, 1: 0}


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    def make_sample(n_partitions, max_bytes):
        docs_df = make_documents_df(
            spark, [(i, prose(i, 10)) for i in range(1000)], n_partitions
        )
        text = F.col("text")
        label = (F.col("doc_id") < 100).alias("label")
        return draw_sample(
            docs_df.select(label, *text_metadata_columns(text)),
            docs_df,
            text,
            100,
            max_bytes,
            0,
        )

    row_limited = make_sample(2, 10**6)
    byte_limited = make_sample(5, 1000)
    assert len(row_limited.texts) == 100 and 30 < sum(row_limited.labels) < 70
    assert row_limited.rates[True] == sum(row_limited.labels) / 100
    assert byte_limited.texts == row_limited.texts[: 1000 // len(prose(0, 10))]


def test_precision_and_recall_on_held_out_documents(spark):
    data_dir = data_folder("sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_table = scored_df.join(
        queries.read(spark, data_dir, "labels"), "doc_id"
    ).toArrow()
    predicted, is_toxic = (
        labelled_table[column].to_numpy() == 1 for column in ("predicted", "toxic")
    )
    assert np.mean(is_toxic[predicted]) > 0.95 and np.mean(predicted[is_toxic]) > 0.8


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    data_dir = data_folder("sf0.001")
    flipped_label = F.when(queries.in_fold(0, 5), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df = queries.read(spark, data_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    queries.read(spark, data_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    base_model, flipped_model = (
        queries.toxicity_model(spark, path) for path in (data_dir, tmp_path)
    )
    assert (
        np.array_equal(base_model.weights, flipped_model.weights)
        and base_model.bias == flipped_model.bias
    )
