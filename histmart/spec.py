"""Specifications for SCD Type 2 history tables and the star schemas built from them.

Operators and jobs take their column names, types and rules from these objects, so the same
code works for any flat source. ``histmart.sales`` defines the specs for the sales warehouse.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from histmart.functions.dates import WAREHOUSE_ZONE, to_local_datetime

# The value separator and null placeholder used to compute row hashes. Stored hashes depend on
# the exact spelling of both.
HASH_SEPARATOR = "|DM_NULL_SEPERATOR|"
HASH_NULL_TEXT = "NULL"


def schema_of(**types: DataType) -> StructType:
    """Build a schema of nullable columns in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True)
class HistorySpec:
    """Configuration for building an SCD Type 2 history from full source snapshots.

    Attributes:
        source: The raw schema of the tracked columns, including the key. Column order and types
            determine the row hash, so changing either opens a new version of every entity.
        key: The business key.
        casts: Target types for the columns that are cast after hashing.
        close_offset: Offset subtracted from the run timestamp to close superseded versions.
            Zero gives gapless intervals.
        retention: How long a version is retained after it ends. ``None`` retains it forever.
        zone: The time zone in which local timestamps are stored.
        run_column: The column that identifies each snapshot in an archive.
    """

    source: StructType
    key: tuple[str, ...]
    casts: Mapping[str, DataType] = field(default_factory=dict)
    close_offset: timedelta = timedelta(minutes=1)
    retention: timedelta | None = timedelta(days=365)
    zone: str = WAREHOUSE_ZONE
    separator: str = HASH_SEPARATOR
    null_text: str = HASH_NULL_TEXT
    valid_from: str = "valid_from"
    valid_to: str = "valid_to"
    row_hash: str = "row_hash"
    run_column: str = "run_ts"

    def __post_init__(self) -> None:
        if not self.key:
            raise ValueError("a history needs at least one key column")
        if unknown_cols := {*self.key, *self.casts} - set(self.tracked):
            raise ValueError(f"not among the tracked columns: {sorted(unknown_cols)}")
        if set(self.key) & set(self.casts):
            raise ValueError(
                "a cast could merge business keys; convert the key in the source"
            )
        reserved_cols = {self.valid_from, self.valid_to, self.row_hash, self.run_column}
        if conflicts := reserved_cols & set(self.tracked):
            raise ValueError(
                f"tracked columns clash with the history's own: {sorted(conflicts)}"
            )
        if invalid_cols := [
            name for name in self.tracked if name.startswith("_") or "." in name
        ]:
            raise ValueError(
                f"rename columns with a dot or a leading underscore: {invalid_cols}"
            )
        if self.close_offset < timedelta(0):
            raise ValueError("a negative close offset would make versions overlap")
        if self.retention is not None and self.retention <= self.close_offset:
            raise ValueError(
                "a version must outlast the run that closes it, for the mart to see"
            )

    @property
    def tracked(self) -> list[str]:
        """The tracked column names, in hashing order."""
        return self.source.fieldNames()

    @property
    def attributes(self) -> list[str]:
        """The tracked non-key columns."""
        return [name for name in self.tracked if name not in self.key]

    @property
    def version_key(self) -> list[str]:
        """The primary key of a well-formed history table."""
        return [*self.key, self.valid_from]

    @property
    def version_identity(self) -> list[str]:
        """The columns that identify a version even if several share a key and ``valid_from``."""
        return [*self.key, self.valid_from, self.row_hash]

    @property
    def history_schema(self) -> StructType:
        """The schema of the history table."""
        types = {f.name: self.casts.get(f.name, f.dataType) for f in self.source}
        types[self.valid_from] = types[self.valid_to] = TimestampNTZType()
        types[self.row_hash] = StringType()
        return schema_of(**types)

    @property
    def archive_schema(self) -> StructType:
        """The read schema for an archive of snapshots from multiple runs."""
        return StructType(
            [*self.source, StructField(self.run_column, TimestampNTZType())]
        )

    def local_time(self, timestamp: datetime) -> datetime:
        """Convert ``timestamp`` to its stored form, a naive local datetime in ``zone``."""
        return to_local_datetime(timestamp, self.zone)

    def close_time(self, run_ts: datetime) -> datetime:
        """Return the ``valid_to`` timestamp for versions closed by a run."""
        return self.local_time(run_ts) - self.close_offset

    def cutoff(self, as_of: datetime | None) -> datetime | None:
        """Return the inclusive ``valid_to`` expiry cutoff, or ``None`` if nothing can expire."""
        if self.retention is None or as_of is None:
            return None
        return self.local_time(as_of) - self.retention

    def without(self, *columns: str) -> "HistorySpec":
        """Return a copy of this spec that no longer tracks ``columns``."""
        return replace(
            self,
            source=StructType([f for f in self.source if f.name not in columns]),
            casts={
                name: dtype for name, dtype in self.casts.items() if name not in columns
            },
        )


@dataclass(frozen=True)
class Lookup:
    """A dimension that assigns surrogate keys to the distinct values of one or more columns."""

    name: str
    columns: tuple[str, ...]

    @property
    def table(self) -> str:
        """The name of the dimension table."""
        return f"dim_{self.name}"

    @property
    def id_column(self) -> str:
        """The surrogate key column, shared by the dimension and fact tables."""
        return f"{self.name}_id"


@dataclass(frozen=True)
class StarSpec:
    """Configuration for splitting a flat table into lookup dimensions and a fact table.

    Attributes:
        fact_key: The primary key of the fact table.
        fact_columns: The fact table's columns in order: source columns, lookup ids and date keys.
        date_keys: Maps each ``yyyyMMdd`` date key in the fact table to its source column.
    """

    fact_key: tuple[str, ...]
    fact_columns: tuple[str, ...]
    lookups: tuple[Lookup, ...]
    date_keys: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        required_cols = {
            *self.fact_key,
            *self.date_keys,
            *(lookup.id_column for lookup in self.lookups),
        }
        if missing_cols := required_cols - set(self.fact_columns):
            raise ValueError(f"not among the fact columns: {sorted(missing_cols)}")


@dataclass(frozen=True)
class MartSpec:
    """A star schema with one fact row per history version.

    Attributes:
        customer_attributes: SCD Type 1 columns, stored per business key and overwritten on change.
        calendar: The inclusive date range of the calendar dimension.
    """

    history: HistorySpec
    star: StarSpec
    customer_attributes: tuple[str, ...]
    calendar: tuple[date, date]

    def __post_init__(self) -> None:
        required_cols = {*self.history.version_identity, self.history.valid_to}
        if missing_cols := required_cols - set(self.star.fact_columns):
            raise ValueError(
                f"a versioned fact needs the columns {sorted(missing_cols)}"
            )
        if self.history.valid_to not in self.star.date_keys.values():
            raise ValueError(
                f"a versioned fact needs a date key for {self.history.valid_to}"
            )

    @property
    def customer_columns(self) -> list[str]:
        """The column names of the customer dimension."""
        return [*self.history.key, *self.customer_attributes]

    @property
    def customer_schema(self) -> StructType:
        """The schema of the customer dimension."""
        return self._schema_of(self.customer_columns)

    @property
    def fact_schema(self) -> StructType:
        """The schema of the fact table."""
        return self._schema_of(self.star.fact_columns)

    def lookup_schema(self, lookup: Lookup) -> StructType:
        """Return a lookup's schema: its surrogate key, then its columns typed as in the history."""
        return self._schema_of([lookup.id_column, *lookup.columns])

    @property
    def end_key(self) -> str:
        """The fact column that holds the date key for ``valid_to``."""
        date_keys = self.star.date_keys.items()
        return next(
            name for name, source in date_keys if source == self.history.valid_to
        )

    def _schema_of(self, columns: Iterable[str]) -> StructType:
        types = {column.name: column.dataType for column in self.history.history_schema}
        types |= {lookup.id_column: LongType() for lookup in self.star.lookups}
        types |= dict.fromkeys(self.star.date_keys, IntegerType())
        return schema_of(**{name: types[name] for name in columns})
