"""The calendar dimension: a fixed day spine with the picked holiday of each day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import CALENDAR_DAYS, CALENDAR_START, date_spine
from starmart.functions.text import fill_text
from starmart.plans.clean import HOLIDAY_TEXT

CALENDAR_COLUMNS = ["date_id", "date", "year", "month", "monthname", "day", *HOLIDAY_TEXT]


def attach_holidays(spine: DataFrame, holidays: DataFrame) -> DataFrame:
    """Left-join one holiday per date onto every calendar day, NULL shown as '-'.

    Holidays outside the spine or with a NULL date drop out; the row count is
    the spine's.  ``holidays`` must hold at most one row per date.
    """
    h = holidays.where(F.col("date").isNotNull()).select("date", *HOLIDAY_TEXT)
    joined = spine.join(h, "date", "left")
    return joined.select(
        "date_id", "date", "year", "month", "monthname", "day", *[fill_text(c).alias(c) for c in HOLIDAY_TEXT]
    )


def calendar(spark: SparkSession, holidays: DataFrame, start: dt.date = CALENDAR_START,
             days: int = CALENDAR_DAYS) -> DataFrame:
    """Calendar days from ``start`` with the holidays of one snapshot."""
    return attach_holidays(date_spine(spark, start, days), holidays)
