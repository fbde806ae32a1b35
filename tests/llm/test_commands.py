"""Tests for the corpus CLI and model persistence. All texts and insults are synthetic."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from histmart.llm import language, queries, toxicity
from histmart.llm.cli import main
from histmart.llm.model_files import load_model, save_model
from histmart.llm.sampling import Sample
from histmart.runtime import get_shared_folder
from histmart.sources.folders import Folder
from tests.llm.corpus import collect_by_key, prose

SCHEMA = "doc_id long, text string, lang string, source string, toxic int"
ROWS = [
    (i, f"{prose(i, 12)} {'grobble' * (i % 2)}", "xx", "ab"[i % 2], i % 2)
    for i in range(60)
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ~ to a directory holding ``docs`` and any given ``rows``."""
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(f"{tmp_path}/docs")

    def run_command(
        command: str, rows: list | None = None, schema: str | None = None
    ) -> int:
        if rows:
            spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/rows")
        return main([arg.replace("~", str(tmp_path)) for arg in command.split()])

    return run_command


@pytest.fixture
def output(spark, tmp_path):
    return lambda: spark.read.parquet(f"{tmp_path}/out")


def test_saved_toxicity_model_scores_new_data(run, output):
    assert run("fit-toxicity --source ~/docs --labels ~/docs --output ~/model") == 0
    rows = [(0, "a grobble"), (1, "a word"), (2, None)]
    run(
        "toxicity --source ~/rows --model ~/model --output ~/out",
        rows,
        "doc_id long, text string",
    )
    assert collect_by_key(output(), "predicted") == {0: 1, 1: 0, 2: 0}


def test_saved_language_model_predicts_language(run, output):
    run("fit-language --source ~/docs --output ~/model")
    run("language --source ~/docs --model ~/model --output ~/out")
    assert set(collect_by_key(output(), "lang_pred").values()) == {"xx"}


def test_existing_output_is_not_overwritten(run, output, capsys):
    assert run("quality --source ~/docs --output ~/out") == 0
    assert run("drop-copies --source ~/docs --output ~/out") == 1
    assert "is in use" in capsys.readouterr().err
    assert collect_by_key(output(), "kept") == dict.fromkeys(range(60), True)


def test_mix_respects_options_and_cleans_up_temp_tables(spark, run, output):
    shared_folder = Folder(spark, get_shared_folder(spark))
    names_before = shared_folder.names()
    run(
        'mix --source ~/docs --output ~/out --weights {"a":1} --budget 5 --max-epochs 3'
    )
    assert Counter(row.doc_id for row in output().collect()) == dict.fromkeys(
        range(0, 60, 2), 3
    )
    assert shared_folder.names() == names_before


def test_pipeline_extracts_deduplicates_and_tokenizes_pages(run, output):
    first, second = prose(0, 40), prose(1, 40)
    texts = [first, first, f"{second}#{first[:35]}"]
    pages = [
        (i, f"<nav>Home</nav><article><p>{t}</p></article>")
        for i, t in enumerate(texts)
    ]
    vocabulary_option = f"--vocabulary {queries.vocabulary_path()}"
    run("extract --source ~/rows --output ~/texts", pages, "doc_id long, html string")
    run("drop-copies --source ~/texts --output ~/distinct")
    run("cut-passages --source ~/distinct --output ~/cut --width 30")
    run(f"encode --source ~/cut --output ~/ids {vocabulary_option}")
    run(f"decode --source ~/ids --output ~/out {vocabulary_option}")
    assert output().columns == ["doc_id", "n_blocks", "decoded"]
    assert collect_by_key(output(), "decoded") == {0: first, 2: f"{second}#"}


def test_search_returns_nearest_neighbors(run, output):
    rows = [(0, [1.0, 1.0, 1.0]), (1, [1.0, 1.0, -1.0]), (2, [-1.0, -1.0, -1.0])]
    command = "search --source ~/rows --queries ~/rows --output ~/out --k 2"
    run(command, rows, "vec_id long, embedding array<double>")
    assert collect_by_key(
        output().filter("rank = 2"), "neighbor_id", key="query_id"
    ) == {0: 1, 1: 0, 2: 1}


def test_licenses_command_detects_license_per_file(run, output):
    rows = [
        ("a/LICENSE", "SPDX-License-Identifier: MIT"),
        ("a/b.txt", "words"),
        ("c.txt", ""),
    ]
    run("licenses --source ~/rows --output ~/out", rows, "path string, text string")
    actual = collect_by_key(output(), "license", key="path")
    assert actual == {"a/LICENSE": "MIT", "a/b.txt": "MIT", "c.txt": None}


@pytest.mark.parametrize("labels", [["en", "de"], []], ids=["fitted", "empty"])
def test_saved_model_round_trips_and_cannot_be_overwritten(spark, tmp_path, labels):
    texts = pa.array(["one two", "drei vier"][: len(labels)], pa.string())
    model = language.fit(Sample(texts, labels, {}), language.TrainingConfig(steps=2))
    save_model(spark, model, tmp_path)

    loaded = load_model(spark, language.LanguageModel, tmp_path)
    np.testing.assert_equal(vars(loaded), vars(model))
    assert loaded.dense.dtype == model.dense.dtype
    with pytest.raises(FileExistsError):
        save_model(spark, model, tmp_path)
    with pytest.raises(ValueError, match="not a ToxicityModel"):
        load_model(spark, toxicity.ToxicityModel, tmp_path)
