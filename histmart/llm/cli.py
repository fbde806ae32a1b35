"""Command-line interface for the corpus operators: read one Parquet table and write another.

Commands never overwrite existing data: output tables and models must go to a new folder.
"""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from histmart.llm import bpe
from histmart.llm.extraction import extract_main_text
from histmart.llm.language import LanguageModel, identify_language, train_language_model
from histmart.llm.licenses import scan_licenses
from histmart.llm.mixing import Weights, mix_sources
from histmart.llm.model_files import load_model, save_model
from histmart.llm.near_duplicates import drop_near_duplicates
from histmart.llm.quality import apply_quality_rules
from histmart.llm.search import find_nearest_codes, sign_code
from histmart.llm.substrings import remove_repeated_passages
from histmart.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from histmart.runtime import build_session
from histmart.sources.folders import Folder
from histmart.sources.staging import Staging

OPTIONS = {
    "source": {"required": True, "help": "the input table"},
    "output": {"required": True, "help": "a new folder for the result"},
    "labels": {
        "required": True,
        "help": "a table of doc_id and toxic, which is 0 or 1",
    },
    "model": {"required": True, "help": "the output of the matching fit command"},
    "queries": {
        "required": True,
        "help": "a table of vec_id and embedding to search for",
    },
    "k": {"type": int, "default": 10, "help": "neighbours per query (default: 10)"},
    "width": {
        "type": int,
        "default": 50,
        "help": "bytes of the shortest passage (default: 50)",
    },
    "weights": {
        "required": True,
        "type": json.loads,
        "help": 'such as {"web": 1, "books": 3}',
    },
    "budget": {
        "type": float,
        "default": 1.0,
        "help": "mix size over corpus size (default: 1)",
    },
    "max_epochs": {
        "type": float,
        "default": 2.0,
        "help": "most passes of a source (default: 2)",
    },
    "vocabulary": {
        "required": True,
        "help": "a local JSON file of a byte-level BPE vocabulary",
    },
}

Command = Callable[..., DataFrame | LanguageModel | ToxicityModel]
COMMANDS: dict[str, Command] = {}


def command(function: Command) -> Command:
    """Register a subcommand that takes the source table, then parameters named in ``OPTIONS``."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def extract(pages: DataFrame) -> DataFrame:
    """Replace each page's html with its main text."""
    return extract_main_text(pages).drop("html")


@command
def quality(docs: DataFrame) -> DataFrame:
    """Add each text's quality metrics, failed rules and keep flag."""
    return apply_quality_rules(docs)


@command
def fit_toxicity(docs: DataFrame, labels: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents."""
    return train_toxicity(docs, docs.sparkSession.read.parquet(labels))


@command
def toxicity(docs: DataFrame, model: str) -> DataFrame:
    """Add each text's toxicity score and the predicted label."""
    return score_toxicity(docs, load_model(docs.sparkSession, ToxicityModel, model))


@command
def fit_language(docs: DataFrame) -> LanguageModel:
    """Fit a language identifier on the documents that have a lang label."""
    return train_language_model(docs)


@command
def language(docs: DataFrame, model: str) -> DataFrame:
    """Add each text's predicted language and its probability."""
    return identify_language(docs, load_model(docs.sparkSession, LanguageModel, model))


@command
def licenses(files: DataFrame) -> DataFrame:
    """Add each file's own or inherited licence, given its path and text."""
    return scan_licenses(files)


@command
def drop_copies(docs: DataFrame) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


@command
def cut_passages(docs: DataFrame, width: int) -> DataFrame:
    """Remove passages that also appear in a document with a smaller doc_id."""
    return remove_repeated_passages(docs, width)


@command
def mix(
    docs: DataFrame, weights: Weights, budget: float, max_epochs: float
) -> DataFrame:
    """Upsample and downsample documents to match the given source weights."""
    return mix_sources(docs, weights, budget, max_epochs)


@command
def search(vectors: DataFrame, queries: str, k: int) -> DataFrame:
    """Find each query's nearest embeddings by the Hamming distance of their sign bits."""
    dfs = vectors, vectors.sparkSession.read.parquet(queries)
    return find_nearest_codes(
        *(df.withColumn("code", sign_code(df["embedding"])) for df in dfs), k
    )


@command
def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Replace each text with its token ids."""
    return bpe.encode_texts(docs, bpe.BytePairCodec.from_file(vocabulary)).drop("text")


@command
def decode(rows: DataFrame, vocabulary: str) -> DataFrame:
    """Replace each list of token ids with the decoded text."""
    return bpe.decode_ids(rows, bpe.BytePairCodec.from_file(vocabulary)).drop("ids")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand for each entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser(prog="histmart.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        summary = function.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(function=function)
        _, *options = inspect.signature(function).parameters
        for option in ("source", "output", *options):
            subparser.add_argument(f"--{option.replace('_', '-')}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    function, source, output = map(options.pop, ("function", "source", "output"))
    spark = SparkSession.getActiveSession() or build_session()
    # Fail fast: Spark's writer would only reject the path after the earlier phases of a long job.
    if Folder(spark, output).names():
        print(f"histmart.llm: {output} is in use", file=sys.stderr)
        return 1
    with Staging.for_job(spark):
        result = function(spark.read.parquet(source), **options)
        if isinstance(result, DataFrame):
            result.write.parquet(output)
        else:
            save_model(spark, result, output)
    return 0
