"""Row fingerprints: a single SHA-256 hash over all tracked columns of a row.

Values are formatted to match Python's ``str``, so other tools can recompute a stored
fingerprint from the raw row.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from histmart.errors import SchemaError
from histmart.functions.dates import to_wall_clock
from histmart.spec import HASH_NULL_TEXT, HASH_SEPARATOR

_TIMESTAMP_WIDTH = len("yyyy-MM-dd HH:mm:ss.SSSSSS")


def fingerprint(
    fields: Iterable[StructField],
    separator: str = HASH_SEPARATOR,
    null_text: str = HASH_NULL_TEXT,
) -> Column:
    """Return the lowercase hex SHA-256 of the columns, concatenated in order as UTF-8 strings.

    A null hashes the same as a string equal to ``null_text``, so choose a ``null_text`` that
    cannot occur in the source data.
    """
    sentinel = F.lit(null_text)
    values = [
        F.coalesce(to_canonical_string(F.col(f.name), f.dataType), sentinel)
        for f in fields
    ]
    return F.sha2(F.concat_ws(separator, *values), 256)


def to_canonical_string(value: Column, data_type: DataType) -> Column:
    """Convert a value to the canonical string used for fingerprinting, preserving nulls.

    Timezone-aware timestamps are formatted in UTC, regardless of the session time zone.
    """
    match data_type:
        case StringType():
            return value
        case BooleanType():
            return F.when(value, "True").when(~value, "False")
        case TimestampNTZType():
            return _format_timestamp(value)
        case TimestampType():
            return _format_timestamp(to_wall_clock(value, "UTC"))
        case DoubleType() | FloatType():
            return _format_double(value.cast("double"))
        case BinaryType():
            return F.hex(value)
        case ArrayType() | MapType() | StructType():
            raise SchemaError(
                f"flatten {data_type.simpleString()} before fingerprinting it"
            )
    return value.cast("string")


def _format_timestamp(value: Column) -> Column:
    """Format a timestamp with six fractional digits, omitting the fraction when it is zero."""
    text = value.cast("string")
    return F.when(text.contains("."), F.rpad(text, _TIMESTAMP_WIDTH, "0")).otherwise(
        text
    )


def _format_double(value: Column) -> Column:
    """Format a double as fixed-point for magnitudes in [1e-4, 1e16), otherwise like ``1.5e+16``.

    Spark's cast supplies the digits, but switches to scientific notation at 1e-3 and 1e7.
    """
    text = value.cast("string")
    magnitude = F.abs(value)
    padded = text.try_cast("decimal(38,21)").cast("string")
    fixed_point = F.regexp_replace(padded, r"(?<=[0-9])0+$", "")
    mantissa = F.regexp_replace(text, r"(\.0)?E.*", "")
    exponent = F.substring_index(text, "E", -1).try_cast("int")
    return (
        F.when((magnitude == 0) | ((magnitude >= 1e-3) & (magnitude < 1e7)), text)
        .when((magnitude >= 1e-4) & (magnitude < 1e16), fixed_point)
        .when(magnitude < float("inf"), F.format_string("%se%+03d", mantissa, exponent))
        .when(F.isnan(value), "nan")
        .when(value > 0, "inf")
        .when(value < 0, "-inf")
    )
