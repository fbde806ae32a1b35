"""Exceptions that abort a job before it publishes its result."""

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException


class WarehouseError(Exception):
    """Base class for this library's exceptions."""


class SchemaError(WarehouseError):
    """A declared column is missing from an input or has the wrong type."""


class ConversionError(WarehouseError):
    """A value in an imported table cannot be cast losslessly to its declared type."""


class MissingTableError(WarehouseError):
    """A required table has not been published."""


class ConcurrentPublishError(WarehouseError):
    """Another job published to the same store first."""


class RunOrderError(WarehouseError):
    """A run is out of sequence with the store's completed runs."""


class InvertedIntervalError(WarehouseError):
    """A run would close a version before its start time."""


class ConstraintError(WarehouseError):
    """Tables about to be published violate a key constraint or are inconsistent with each other.

    Attributes:
        findings: Path to a Parquet table of all violations, if the check writes one.
    """

    def __init__(self, message: str, findings: str | None = None):
        super().__init__(message)
        self.findings = findings


@contextmanager
def refusing(complaint: str, refusal: type[WarehouseError]) -> Iterator[None]:
    """Re-raise a task's ``raise_error`` as ``refusal`` if its message starts with ``complaint``."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as exc:
        _, matched, details = str(exc).partition(f"[USER_RAISED_EXCEPTION] {complaint}")
        if matched:
            raise refusal(complaint + details.partition(" SQLSTATE")[0]) from exc
        raise
