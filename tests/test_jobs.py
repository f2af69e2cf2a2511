"""Jobs over small folders of tables that the tests write themselves."""

import datetime as dt
import os
import time

import pytest

from starmart import jobs
from starmart.functions import csv_fields
from starmart.functions.dates import time_literal
from starmart.sources.feeds import split_last

HOLIDAYS = ("date date, type string, locale string, locale_name string, description string, transferred string,"
            " delivery_id bigint, received_at timestamp_ntz")
TRANSACTIONS = "date date, store_nbr bigint, transactions string, delivery_id bigint, received_at timestamp_ntz"
SALES = ("id bigint, date date, store_nbr bigint, item_nbr bigint, unit_sales decimal(15,5), onpromotion string,"
         " delivery_id bigint, received_at timestamp_ntz")


def test_first_holiday_snapshot_inserts_the_calendar(spark, tmp_path):
    row = (dt.date(2012, 1, 1), "Holiday", "National", "Nation", "New year", "False", 1, dt.datetime(2012, 1, 1))
    spark.createDataFrame([row], HOLIDAYS).write.parquet(f"{tmp_path}/holiday_feed.parquet")
    actions = {r["action"]: r["count"] for r in jobs.load_dim_date(spark, str(tmp_path)).groupBy("action").count().collect()}
    assert actions == {"insert": 3500}


def test_stage_keeps_the_deliveries_whose_load_fails(spark, tmp_path):
    rows = [(dt.date(2012, 3, d), 1, str(d), d, dt.datetime(2012, 3, d)) for d in (1, 2, 3)]
    spark.createDataFrame(rows, TRANSACTIONS).write.parquet(f"{tmp_path}/transaction_feed.parquet")
    left = jobs.stage_append_truncate(spark, str(tmp_path), failing=[3])
    assert [r["delivery_id"] for r in left.collect()] == [3]
    assert jobs.stage_append_truncate(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("line, fields", [
    ('1,"' + "long, " * 170_000 + '",2,0', 4),
    ("1," + '"' * 1001 + ",2,0", None),
    ('1,"A ""B"", C",,0', 4),
])
def test_long_and_badly_quoted_lines(spark, line, fields):
    """Made-up lines, two of them deliberately damaged or huge."""
    began = time.time()
    got = spark.createDataFrame([(line,)], "line string").select(csv_fields("line").alias("f")).first()["f"]
    assert (got and len(got)) == fields and time.time() - began < 20


def test_times_do_not_move_with_the_time_zone_of_python(spark, monkeypatch):
    zone = os.environ.get("TZ")
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        moment = dt.datetime(2020, 7, 1, 12, 30, 0, 250)
        assert spark.range(1).select(time_literal(moment).cast("string").alias("t")).first()["t"] == "2020-07-01 12:30:00.00025"
        rows = spark.sql("SELECT id AS delivery_id, timestamp_ntz'2020-07-01 00:00:00' + make_dt_interval(id) AS received_at FROM range(3)")
        earlier, last = split_last(rows)
        assert earlier.count() == 2 and [r["delivery_id"] for r in last.collect()] == [2]
    finally:
        monkeypatch.setenv("TZ", zone) if zone else monkeypatch.delenv("TZ")
        time.tzset()
