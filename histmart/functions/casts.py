"""Casts between source and stored column types."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
)

INEXACT_CAST_PREFIX = "no exact value for"

_SIGNIFICANT_BITS = {FloatType: 24, DoubleType: 53}

# Matches only if the entire string is a decimal number. Spark's cast also accepts padding, "NaN",
# hexadecimal and type suffixes such as "1d", which would turn result codes into numbers.
_DECIMAL_NUMERAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def convert(
    value: Column, from_type: DataType, to_type: DataType, strict: bool = False
) -> Column:
    """Cast ``value`` to ``to_type``. Invalid values become null, or raise an error if ``strict``.

    A string is cast to a number only if the entire string is a finite decimal number. A date is
    cast to midnight at the start of that day, and a timestamp is truncated to its date.
    """
    converted = value.try_cast(to_type)
    if isinstance(from_type, StringType) and isinstance(to_type, NumericType):
        is_valid = value.rlike(_DECIMAL_NUMERAL)
        if isinstance(to_type, DoubleType | FloatType):
            is_valid &= F.abs(converted) < float("inf")
        converted = F.when(is_valid, converted)
    if not strict:
        return converted
    error_message = F.concat(
        F.lit(f"not a valid {to_type.simpleString()}: "), value.cast("string")
    )
    return F.when(
        value.isNotNull(), F.coalesce(converted, F.raise_error(error_message))
    )


def cast_lossless(
    value: Column, from_type: DataType, to_type: DataType, name: str
) -> Column:
    """Cast ``value`` to ``to_type``, raising an error if the cast would lose information.

    For example, 7.0 is cast to the id 7, but 7.5 fails, as does a floating-point number too large
    to distinguish adjacent integers. The error message starts with ``INEXACT_CAST_PREFIX``.
    """
    if from_type == to_type:
        return value
    converted = value.try_cast(to_type)
    is_lossless = converted.try_cast(from_type) == value
    if isinstance(from_type, StringType):
        is_lossless |= convert(value, from_type, to_type).isNotNull()
    elif isinstance(to_type, IntegralType) and type(from_type) in _SIGNIFICANT_BITS:
        is_lossless &= F.abs(value) < 2 ** _SIGNIFICANT_BITS[type(from_type)]
    error_message = F.concat(
        F.lit(f"{INEXACT_CAST_PREFIX} {name}: "), value.cast("string")
    )
    return F.when(value.isNull() | is_lossless, converted).otherwise(
        F.raise_error(error_message)
    )
