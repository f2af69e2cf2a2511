"""Calendar expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The calendar dimension covers 3,500 days starting on 2012-01-01.
CALENDAR_START = dt.date(2012, 1, 1)
CALENDAR_DAYS = 3500


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c) -> Column:
    """A date as the integer yyyyMMdd."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_key(c) -> Column:
    """A date as the integer yyyyMM."""
    d = _col(c)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def date_spine(spark: SparkSession, start: dt.date = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """One row per day from ``start``: date_id, date, year, month, monthname, day."""
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(days).select(
        date_key(d).alias("date_id"),
        d.alias("date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.monthname(d).alias("monthname"),
        F.dayofmonth(d).alias("day"),
    )


def time_literal(moment: dt.datetime | None) -> Column:
    """A timestamp without time zone that reads exactly as ``moment`` does.

    ``F.lit`` takes a datetime for local time of the Python process and shows it in the
    session's time zone, which moves it where the two differ.
    """
    return F.lit(None if moment is None else moment.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
