"""Read source files with an explicit schema instead of schema inference."""

import operator
import re
import uuid
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from histmart.errors import SchemaError

RAW_RECORD = "raw_record"
SOURCE_FILE = "source_file"
FILE_COL = "_file"

# Lossless CSV options: null is an empty field and an empty string is a pair of quotes.
# Embedded quotes are doubled, and backslashes and whitespace are treated literally.
DELIMITED_OPTIONS = {
    "header": "true",
    "sep": ";",
    "lineSep": "\n",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

_SELF_DESCRIBING_FORMATS = ("parquet", "orc")

# Sentinel value per data type, chosen to fall outside the min/max statistics of almost any file.
_SENTINEL_DEFAULTS = {
    "bigint": "-9223372036854775807L",
    "int": "-2147483647",
    "double": "-1.7E308",
    "string": "'\U0010fffd'",
    "date": "DATE '9999-12-29'",
}


def require_columns(actual: StructType, expected: StructType) -> None:
    """Raise ``SchemaError`` if an expected column is missing or has the wrong type."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    errors = []
    for field in expected:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError("; ".join(errors))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate ``df`` with ``require_columns`` and select the schema's columns in order."""
    require_columns(df.schema, schema)
    return df if df.columns == schema.fieldNames() else df.select(schema.fieldNames())


def read_declared(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read the declared columns from Parquet or ORC files, failing if any are missing.

    By default Spark fills a missing column with nulls, which a history run would record as a
    change to every entity. Every file is therefore validated, usually from its footer alone.
    """
    if file_format not in _SELF_DESCRIBING_FORMATS:
        raise ValueError(
            f"{file_format} files don't describe their columns; ingest them first"
        )
    df = conform_to_schema(spark.read.load(path, file_format), schema)
    if len(df._jdf.inputFiles()) > 1:
        # Spark appends partition columns to any read schema. Skip them, as no file stores them.
        partition_cols = spark.read.load(
            path, file_format, f"{FILE_COL} string"
        ).columns
        file_schema = StructType(
            [field for field in schema if field.name not in partition_cols]
        )
        _validate_footer_schemas(
            _find_suspect_files(spark, path, file_schema, file_format),
            file_schema,
            file_format,
        )
    return df


def with_file_path(df: DataFrame) -> DataFrame:
    """Add each row's file path as ``FILE_COL``. ``df`` must come directly from a file source."""
    return df.withColumn(FILE_COL, F.col("_metadata.file_path"))


def validate_source_files(df: DataFrame, file_format: str = "parquet") -> DataFrame:
    """Check that each file from ``with_file_path`` has all data columns, then drop ``FILE_COL``."""
    if FILE_COL not in df.columns:
        return df
    _validate_footer_schemas(
        _find_files_with_null_columns(df), df.drop(FILE_COL).schema, file_format
    )
    return df.drop(FILE_COL)


def read_delimited(
    spark: SparkSession, paths: list[str], schema: StructType, **options: str
) -> DataFrame:
    """Read delimited text files in permissive mode, preserving malformed records.

    ``raw_record`` holds the text of a malformed record and is null for valid ones. The read
    fails if a file's header does not match the schema. Multiline fields make files
    non-splittable (one task per file), so large deliveries should be split into many files.
    """
    # Spark substitutes nullValue for empty fields and reads any field equal to it as null.
    # A random value that cannot occur in the data ensures that only empty fields become null.
    options = {**DELIMITED_OPTIONS, "nullValue": uuid.uuid4().hex, **options}
    return (
        spark.read.schema(StructType([*schema, StructField(RAW_RECORD, StringType())]))
        .options(**options, multiLine=True, enforceSchema=False)
        .options(mode="PERMISSIVE", columnNameOfCorruptRecord=RAW_RECORD)
        .csv(paths)
        .withColumn(SOURCE_FILE, F.col("_metadata.file_path"))
    )


def _find_suspect_files(
    spark: SparkSession, path: str, schema: StructType, file_format: str
) -> DataFrame:
    """Return a superset of the files that are missing a column.

    Missing columns default to a sentinel value, so filtering on it lets Spark skip complete
    files using their statistics. Columns whose type has no sentinel require a full scan.
    """
    defaults = {
        c.name: _SENTINEL_DEFAULTS.get(c.dataType.simpleString()) for c in schema
    }
    fields = [
        StructField(
            c.name, c.dataType, True, {"EXISTS_DEFAULT": default} if default else None
        )
        for c, default in zip(schema, defaults.values(), strict=True)
    ]
    df = with_file_path(spark.read.load(path, file_format, StructType(fields)))
    predicates = [
        F.col(name) == F.expr(default) for name, default in defaults.items() if default
    ]
    suspects_df = (
        df.filter(reduce(operator.or_, predicates, F.lit(False)))
        .select(FILE_COL)
        .distinct()
    )
    if scan_cols := [name for name, default in defaults.items() if not default]:
        suspects_df = suspects_df.union(
            _find_files_with_null_columns(df.select(FILE_COL, *scan_cols))
        )
    return suspects_df


def _find_files_with_null_columns(df: DataFrame) -> DataFrame:
    non_null_counts = F.array(
        *(F.count(name) for name in df.columns if name != FILE_COL)
    )
    min_counts_df = df.groupBy(FILE_COL).agg(
        F.array_min(non_null_counts).alias("_values")
    )
    return min_counts_df.filter("_values = 0").select(FILE_COL)


def _validate_footer_schemas(
    files_df: DataFrame, schema: StructType, file_format: str
) -> None:
    for (uri,) in files_df.toLocalIterator():
        try:
            require_columns(
                _read_footer_schema(files_df.sparkSession, uri, file_format), schema
            )
        except SchemaError as exc:
            raise SchemaError(f"{exc} in {uri}") from None


def _read_footer_schema(spark: SparkSession, uri: str, file_format: str) -> StructType:
    escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))
    return spark.read.load(escaped_path, file_format).schema
