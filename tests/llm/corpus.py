"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Null, empty and blank texts, unusual whitespace and scripts, and one very long text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "12 345 !?",
    "ein Wort\x0bund\x00noch eins",
    "日本語のテキスト 🙂🙂 é",
    " ".join(f"w{i}" for i in range(40_000)),
]

# Column names used internally by the operators and their helpers.
INTERNAL_COLUMN_NAMES = (
    "_own0 _own1 _salt _slot _pieces a.b `c` above class col content copy digest doc draw epochs "
    "folder group id identity key kept_parts label last_draw node own result root row"
).split()


def prose(seed: int, words: int) -> str:
    """Generate random text from a vocabulary large enough to avoid accidental passage overlap."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghilmnoprstu", k=5)) for _ in range(words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs."""
    rows = list(rows)
    columns = {"doc_id": [row[0] for row in rows], "text": [row[1] for row in rows]}
    table = pa.table(columns, pa.schema({"doc_id": pa.int64(), "text": pa.string()}))
    return spark.createDataFrame(table).repartition(num_partitions)


def with_internal_name_columns(docs: DataFrame) -> DataFrame:
    """Add a literal column for each of ``INTERNAL_COLUMN_NAMES``, with its name as the value."""
    return docs.select(
        "*", *(F.lit(name).alias(name) for name in INTERNAL_COLUMN_NAMES)
    )


def collect_by_key(df: DataFrame, *columns: str, key: str = "doc_id") -> dict:
    """Collect a dict mapping each key to its column value, or to a tuple for multiple columns."""
    rows = df.select(key, *columns).collect()
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
