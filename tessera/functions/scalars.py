"""Column functions shared by the jobs.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation. Values that must not depend on the session
time zone (UTC dates, load timestamps, ISO text) are computed from epoch
microseconds.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Wire format of event timestamps: UTC, six fraction digits, no offset.
ISO_MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _as_utc_datetime(value: datetime | date | str) -> datetime:
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    elif isinstance(value, date) and not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def epoch_micros(value: datetime | date | str) -> int:
    """Microseconds since the epoch of a UTC instant (naive values are UTC)."""
    delta = _as_utc_datetime(value) - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def ts_literal(value: datetime | date | str) -> Column:
    """A TIMESTAMP literal for a UTC instant, independent of the session zone."""
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def load_time(as_of: datetime | date | str | None = None) -> Column:
    """The run's load timestamp: ``as_of`` if given, else the query's clock.

    ``current_timestamp`` is evaluated once per query, so every row of one
    write gets the same value; pass ``as_of`` to make reruns reproducible.
    """
    return ts_literal(as_of) if as_of is not None else F.current_timestamp()


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("int"))


def date_parts(ts: Column | str) -> tuple[Column, Column, Column]:
    """``date``, ``year`` and ``month`` of a timestamp, in UTC."""
    day = utc_date(ts)
    return day.alias("date"), F.year(day).alias("year"), F.month(day).alias("month")


def line_total(quantity: Column | str, price: Column | str, scale: int | None = None) -> Column:
    """Quantity times unit price, exact in decimal; rounded only when ``scale`` is given."""
    quantity = F.col(quantity) if isinstance(quantity, str) else quantity
    price = F.col(price) if isinstance(price, str) else price
    total = quantity * price
    return F.round(total, scale) if scale is not None else total


def whole_seconds(ts: Column | str) -> Column:
    """Epoch seconds of a timestamp, truncated toward the earlier second."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_seconds(ts)


def duration_hours(start: Column | str, end: Column | str) -> Column:
    """(end - start) in hours over whole seconds; negative if reversed, null if either is."""
    return ((whole_seconds(end) - whole_seconds(start)) / F.lit(3600.0)).cast("double")


def iso_timestamp(ts: Column | str) -> Column:
    """Format a timestamp as UTC ISO-8601 text with six fraction digits and no offset."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), ISO_MICROS_FORMAT)
