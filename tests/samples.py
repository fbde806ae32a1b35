"""Builders for small test tables. All addresses and other test values are synthetic."""

import hashlib
from collections.abc import Iterable, Mapping
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructType

from histmart import sales
from histmart.spec import (
    HASH_SEPARATOR,
    HistorySpec,
    Lookup,
    MartSpec,
    StarSpec,
    schema_of,
)

# A source with one key column and two attributes, and a mart built on it.
ITEMS = HistorySpec(
    schema_of(id=LongType(), colour=StringType(), owner=StringType()), key=("id",)
)
COLOUR = Lookup("colour", ("colour",))
ITEM_MART = MartSpec(
    history=ITEMS,
    star=StarSpec(
        fact_key=("id", "valid_from"),
        fact_columns=(
            "id",
            "colour_id",
            "valid_from",
            "valid_to",
            "valid_to_id",
            "row_hash",
        ),
        lookups=(COLOUR,),
        date_keys={"valid_to_id": "valid_to"},
    ),
    customer_attributes=("owner",),
    calendar=(date(2025, 1, 1), date(2026, 12, 31)),
)


def at(timestamp: str) -> datetime:
    """Parse an ISO 8601 string into a wall-clock datetime."""
    return datetime.fromisoformat(timestamp)


def digest(*values: object) -> str:
    """Compute the SHA-256 row hash of raw values without Spark."""
    strings = ("NULL" if value is None else str(value) for value in values)
    return hashlib.sha256(HASH_SEPARATOR.join(strings).encode()).hexdigest()


def item_version(
    item_id, colour, start: datetime, end: datetime | None = None, owner=None
) -> tuple:
    """Build an ``ITEMS`` history row."""
    return item_id, colour, owner, start, end, digest(item_id, colour, owner)


def sales_version(
    entity_id, start: datetime, end: datetime | None = None, **attributes
) -> dict:
    """Build a sales history row. Omitted attributes are treated as null."""
    row = {"entity_id": entity_id, **attributes}
    row_hash = digest(*map(row.get, sales.HISTORY.tracked))
    return {**row, "valid_from": start, "valid_to": end, "row_hash": row_hash}


def arrow_table(rows: Iterable[tuple | Mapping], schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples in schema order or mappings (missing keys become null)."""
    columns = schema.fieldNames()
    records = [
        r if isinstance(r, Mapping) else dict(zip(columns, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Iterable, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from rows in any format accepted by ``arrow_table``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(rows, schema), schema)
