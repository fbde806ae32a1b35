"""Helpers for wall-clock timestamps and calendar attributes.

Validity intervals are stored as ``timestamp_ntz``. Spark's ``date_format``, ``date_trunc`` and
``timestampdiff`` convert such values through the session time zone, which shifts those that
fall in a daylight-saving gap. These helpers avoid that, so results do not depend on that zone.
"""

from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

WAREHOUSE_ZONE = "Europe/Berlin"
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
# Weekend flag labels in the date dimension, as (weekend, weekday).
WEEKEND_LABELS = ("Ja", "Nein")


def to_local_datetime(timestamp: datetime, zone: str = WAREHOUSE_ZONE) -> datetime:
    """Convert ``timestamp`` to naive local time in ``zone``. Naive input is returned unchanged."""
    if timestamp.tzinfo is None:
        return timestamp
    return timestamp.astimezone(ZoneInfo(zone)).replace(tzinfo=None)


def timestamp_sql(timestamp: datetime | None) -> str:
    """Return the SQL for a ``timestamp_ntz`` literal, or a typed null for ``None``."""
    if timestamp is None:
        return "CAST(NULL AS TIMESTAMP_NTZ)"
    return f"TIMESTAMP_NTZ '{to_local_datetime(timestamp).isoformat(sep=' ')}'"


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal. ``lit`` would depend on the system time zone."""
    return F.expr(timestamp_sql(timestamp))


def date_literal(day: date) -> Column:
    """Return a date literal."""
    return F.expr(f"DATE '{day.isoformat()}'")


def interval_literal(delta: timedelta) -> Column:
    """Return a day-time interval literal."""
    return F.expr(
        f"make_dt_interval({delta.days}, 0, 0, {delta.seconds}.{delta.microseconds:06d})"
    )


def to_wall_clock(instant: Column, zone: str) -> Column:
    """Convert a ``timestamp_ltz`` to local time in ``zone``, as a ``timestamp_ntz``."""
    epoch = timestamp_literal(datetime(1970, 1, 1))
    utc_ts = F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_ts)


def to_instant(local_ts: Column, zone: str) -> Column:
    """Invert ``to_wall_clock``, raising an error for local times that do not exist in ``zone``."""
    ts_string = F.concat(local_ts.cast("string"), F.lit(f" {zone}"))
    instant = ts_string.cast("timestamp_ltz")
    error = F.raise_error(F.concat(F.lit("there is no such time as "), ts_string))
    return F.when(to_wall_clock(instant, zone) != local_ts, error).otherwise(instant)


def is_on_date(column: str, day: date) -> Column:
    """Check whether a timestamp falls on ``day``, using a range to allow predicate pushdown."""
    midnight = datetime.combine(day, time())
    ts = F.col(column)
    return (ts >= timestamp_literal(midnight)) & (
        ts < timestamp_literal(midnight + timedelta(days=1))
    )


def microseconds(column: str) -> Column:
    """Return wall-clock microseconds since 0001-01-01; the result is never negative."""
    elapsed_seconds = (F.col(column) - timestamp_literal(datetime.min)).cast(
        "decimal(18,6)"
    )
    return (elapsed_seconds * 1_000_000).cast("long")


def minute_number(column: str) -> Column:
    """Return whole wall-clock minutes since 0001-01-01."""
    return F.floor(seconds_between(timestamp_literal(datetime.min), F.col(column)) / 60)


def floor_time(column: str, bucket_size: timedelta) -> Column:
    """Round a timestamp down to the start of its time bucket."""
    remainder = microseconds(column) % (bucket_size // timedelta(microseconds=1))
    return F.timestamp_add("MICROSECOND", -remainder, column)


def seconds_between(start: Column, end: Column) -> Column:
    """Return wall-clock seconds from ``start`` to ``end``, truncating fractional seconds."""
    return (end - start).cast("long")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return calendar days from ``start`` to ``end``, ignoring the time of day."""
    return F.datediff(F.to_date(end), F.to_date(start))


def month_start(column: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(column), "month")


def date_key(column: Column | str) -> Column:
    """Return the date as a ``yyyyMMdd`` integer key, preserving nulls."""
    day = F.to_date(column)
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def calendar_attributes(column: Column | str) -> dict[str, Column]:
    """Return year, month, day and English weekday name expressions, keyed by column name."""
    day = F.to_date(column)
    return {
        "year": F.year(day),
        "month": F.month(day),
        "day": F.dayofmonth(day),
        "weekday_name": F.get(F.lit(list(WEEKDAY_NAMES)), F.weekday(day)),
    }


def weekend_flag(
    column: Column | str, labels: tuple[str, str] = WEEKEND_LABELS
) -> Column:
    """Return the first label for Saturday and Sunday and the second otherwise, preserving nulls."""
    is_weekend = F.weekday(F.to_date(column)) >= WEEKDAY_NAMES.index("Saturday")
    return F.when(is_weekend, labels[0]).when(~is_weekend, labels[1])


def next_month_start(day: date) -> date:
    """Return the first day of the month following ``day``."""
    return date(day.year + day.month // 12, day.month % 12 + 1, 1)
