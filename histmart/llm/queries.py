"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from histmart.llm import bpe, language, mixing, quality, search, toxicity
from histmart.llm.extraction import extract_main_text
from histmart.llm.near_duplicates import find_near_duplicates
from histmart.llm.substrings import find_repeated_passages

# Training mix: weights assigned to the sources in order, size budget, and epoch limit per source.
MIX = {"weights": (3, 1, 2), "budget": 1.5, "max_epochs": 2}

VOCABULARY_FILE = "byte_bpe_50k.json"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model, holding out a fifth of the labels for evaluation."""
    labels_df = read(spark, data_dir, "labels").filter(~in_fold(0, 5))
    return toxicity.train_toxicity(read(spark, data_dir, "documents"), labels_df)


def vocabulary_path(tokenizer_dir: str | None = None) -> str:
    """Return the production vocabulary path. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def load_codec(tokenizer_dir: str | None = None) -> bpe.BytePairCodec:
    """Load the BPE codec from the production vocabulary."""
    return bpe.BytePairCodec.from_file(vocabulary_path(tokenizer_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those held out from training."""
    model = toxicity_model(spark, data_dir)
    scored_df = toxicity.score_toxicity(read(spark, data_dir, "documents"), model)
    return scored_df.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = extract_main_text(read(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return pages_df.select("page_id", "url", "text", n_chars, "n_blocks")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality measures and failed rules."""
    evaluated_df = quality.apply_quality_rules(read(spark, data_dir, "documents"))
    base_rules = F.lit([rule.name for rule in quality.BASE_RULES])
    return evaluated_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        *("kept", "failed_rules"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal stats for passages of 50+ bytes found in an earlier document."""
    spans_df = find_repeated_passages(read(spark, data_dir, "documents"))
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return spans_df.select(
        "doc_id",
        (F.length("kept_bytes") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the ``k`` nearest neighbors of every twentieth embedding by sign-bit Hamming distance.

    Results include the query itself, unless ``k`` others with the same code have smaller ids.
    """
    embeddings_df = read(spark, data_dir, "embeddings")
    codes_df = embeddings_df.select(
        "vec_id", search.sign_code(F.col("embedding")).alias("code")
    )
    return search.find_nearest_codes(codes_df, codes_df.filter("vec_id % 20 = 0"), k)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag the third of documents held out from training."""
    docs = read(spark, data_dir, "documents")
    is_held_out = in_fold(1, 3)
    model = language.train_language_model(docs.filter(~is_held_out))
    predictions_df = language.identify_language(docs, model)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    plan_df = mixing.plan_mix(read(spark, data_dir, "documents"), **MIX)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the canonical document."""
    clusters_df = find_near_duplicates(read(spark, data_dir, "documents"))
    return clusters_df.selectExpr(
        "doc_id", "class_id", "class_size", "doc_id <=> class_id AS kept"
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    tokenized_df = bpe.round_trip(
        read(spark, data_dir, "documents"), load_codec(tokenizer_dir)
    )
    return tokenized_df.select("doc_id", *token_summary())


def token_summary() -> list[Column]:
    """Return token count and checksum columns for a round trip's ``ids`` and ``decoded`` text."""
    joined_ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]
