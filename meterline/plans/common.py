"""Parameters shared by the billing jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from meterline.sources.tables import read_daily_usage


def billing_clock(spark: SparkSession, tables_dir: str, as_of=None) -> dt.datetime:
    """The instant a month-to-date invoice is computed as of.

    An explicit ``as_of`` wins. Otherwise the clock is the start of the latest
    day, up to now, that has stored daily usage: at that instant every earlier day of the
    month is closed, and the open day is left out as billing always does.
    Replaying stored tables therefore bills the month they cover rather than
    the wall-clock month, and a row with a date still to come moves nobody's
    bill. Falls back to now for an empty table.
    """
    if as_of is not None:
        return _to_datetime(as_of)
    text = (
        read_daily_usage(spark, tables_dir)
        .where(F.col("window_start") <= F.current_timestamp())
        .agg(F.date_format(F.max("window_start"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("m"))
        .first()["m"]
    )
    return dt.datetime.fromisoformat(text) if text else dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def month_bounds(as_of: dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """First instant of ``as_of``'s UTC month, and ``as_of``."""
    return as_of.replace(day=1, hour=0, minute=0, second=0, microsecond=0), as_of


def next_month(start: dt.datetime) -> dt.datetime:
    return start.replace(year=start.year + 1, month=1) if start.month == 12 else start.replace(month=start.month + 1)


def _to_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    text = str(value).replace("Z", "+00:00")
    return _to_datetime(dt.datetime.fromisoformat(text))


def lit_ts(value: dt.datetime):
    """A UTC timestamp literal (the session zone is UTC)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")
