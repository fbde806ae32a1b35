"""Contract tests for all operators: edge-case rows, empty input and pass-through columns."""

import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from histmart.llm import bpe, language, mixing, near_duplicates, substrings, toxicity
from histmart.llm.extraction import extract_main_text
from histmart.llm.licenses import scan_licenses
from histmart.llm.quality import apply_quality_rules
from histmart.llm.queries import load_codec
from histmart.llm.sampling import Sample
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    INTERNAL_COLUMN_NAMES,
    make_documents_df,
    get_physical_plan,
    with_internal_name_columns,
)

SAMPLE = Sample(
    pa.array(["one two", "drei vier"]), [False, True], {False: 1.0, True: 1.0}
)
LANGUAGE_SAMPLE = Sample(SAMPLE.texts, ["en", "de"], {})

# Maps each name to the operator and one of the columns it adds.
OPERATORS = {
    "toxicity": (
        lambda df: toxicity.score_toxicity(
            df, toxicity.fit(SAMPLE, toxicity.Training())
        ),
        "score",
    ),
    "extraction": (lambda df: extract_main_text(df, html="text"), "n_blocks"),
    "quality": (apply_quality_rules, "kept"),
    "passages": (substrings.find_repeated_passages, "spans"),
    "language": (
        lambda df: language.identify_language(
            df, language.fit(LANGUAGE_SAMPLE, language.TrainingConfig(steps=2))
        ),
        "lang_pred",
    ),
    "mixing": (lambda df: mixing.plan_mix(df, [1, 2]), "size"),
    "licenses": (scan_licenses, "inherited"),
    "near_duplicates": (near_duplicates.find_near_duplicates, "class_size"),
    "tokens": (lambda df: bpe.round_trip(df, load_codec()), "ids"),
}
NATIVE_OPERATORS = ("quality", "mixing", "licenses")


def make_edge_case_df(spark, rows):
    path_col = F.when(F.col("doc_id") % 2 == 0, F.concat(F.lit("a/"), "doc_id"))
    return with_internal_name_columns(
        make_documents_df(spark, rows).withColumns(
            {"source": path_col, "path": path_col}
        )
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_edge_case_rows_and_passthrough_columns(spark, name):
    operator, output_column = OPERATORS[name]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, EDGE_CASE_TEXTS[3]),
        (3, "again"),
        (None, "x y"),
        (None, None),
    ]
    result_df = operator(
        make_edge_case_df(spark, rows).withColumn(output_column.upper(), F.lit("stale"))
    )

    result_rows = result_df.collect()
    assert Counter(row["doc_id"] for row in result_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(
        row[column] == column for row in result_rows for column in INTERNAL_COLUMN_NAMES
    )
    assert output_column.upper() not in result_df.columns
    assert all(row[output_column] not in (None, "stale") for row in result_rows)
    assert name not in NATIVE_OPERATORS or not re.search(
        "Python|Pandas|Arrow", get_physical_plan(result_df)
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output(spark, name):
    operator, output_column = OPERATORS[name]
    result_df = operator(make_edge_case_df(spark, []))
    assert result_df.collect() == [] and output_column in result_df.columns
