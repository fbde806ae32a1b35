"""Helpers for adding operator outputs to a DataFrame without column name collisions."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from histmart.llm.arrays import text_slices

# A word is a run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

# Bytes of text processed per batch in Python. A longer text gets a batch of its own.
BATCH_BYTES = 2**20


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(quoted_col(name), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def stash_columns(source_df: DataFrame, **inputs: Column) -> DataFrame:
    """Alias the existing columns to temporary names to avoid collisions, then add ``inputs``."""
    stashed_cols = (
        quoted_col(name).alias(f"_own{i}") for i, name in enumerate(source_df.columns)
    )
    return source_df.select(
        *stashed_cols, *(value.alias(name) for name, value in inputs.items())
    )


def stashed_name(source_df: DataFrame, name: str) -> str:
    """Return the temporary name that ``stash_columns`` gives a column of ``source_df``."""
    return f"_own{[column.lower() for column in source_df.columns].index(name.lower())}"


def restore_columns(
    source_df: DataFrame, working_df: DataFrame, outputs: Sequence[str]
) -> DataFrame:
    """Undo ``stash_columns``: select the original columns, followed by the ``outputs`` columns."""
    replaced_names = {name.lower() for name in outputs}
    restored_cols = (
        F.col(f"_own{i}").alias(name)
        for i, name in enumerate(source_df.columns)
        if name.lower() not in replaced_names
    )
    return working_df.select(*restored_cols, *outputs)


def map_texts(
    df: DataFrame,
    text_col: str,
    func: Callable[[pa.Array], Sequence],
    output_schema: pa.Schema,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of texts and add the results as columns.

    ``func`` receives valid, non-null UTF-8 and returns one array per field of ``output_schema``.
    Only the text column is sent to the Python workers, and no shuffle is required.
    """

    @F.arrow_udf(from_arrow_schema(output_schema))
    def batch_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in text_slices(texts, batch_bytes):
                yield pa.record_batch(
                    list(func(texts[chunk])), schema=output_schema
                ).to_struct_array()
        _release_memory()

    # Prevent Spark from evaluating the UDF again for a downstream filter on an output column.
    nondeterministic_udf = batch_udf.asNondeterministic()
    working_df = stash_columns(
        df, result=nondeterministic_udf(F.make_valid_utf8(text_or_empty(text_col)))
    )
    return restore_columns(df, working_df.select("*", "result.*"), output_schema.names)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, releasing unused Arrow memory at the end of each task."""

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        _release_memory()

    return df.mapInArrow(map_partition, schema)


def _release_memory() -> None:
    """Release unused Arrow buffers, which Spark's idle Python workers would otherwise retain."""
    pa.default_memory_pool().release_unused()
