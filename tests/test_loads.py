"""Whole jobs over tiny made-up feeds, with the expected rows written out."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans.mart import Mart, default_stamp
from starmart.session import Workspace

FEEDS = {
    "item_feed": "delivery_id bigint, line_no int, line string, received_at timestamp_ntz",
    "store_csv_feed": "delivery_id bigint, line_no int, line string, received_at timestamp_ntz",
    "store_feed": "delivery_id bigint, element_no int, doc string, received_at timestamp_ntz",
    "holiday_feed": "date date, type string, locale string, locale_name string, description string, "
                    "transferred string, delivery_id bigint, received_at timestamp_ntz",
    "transaction_feed": "date date, store_nbr bigint, transactions string, delivery_id bigint, received_at timestamp_ntz",
    "unit_sale_feed": "id bigint, date date, store_nbr bigint, item_nbr string, unit_sales string, "
                      "onpromotion string, delivery_id bigint, received_at timestamp_ntz",
}


def at(day):
    return dt.datetime(2020, 1, day)


def sale(number, units, delivery, date=dt.date(2020, 1, 5), store=1):
    return number, date, store, "10", units, None, delivery, at(delivery)


ROWS = {
    "item_feed": [(1, 1, "ITEM_NBR,FAMILY,CLASS,PERISHABLE", at(1)), (1, 2, '10,"SNACKS, SALTY",c-7,1', at(1))],
    "store_feed": [(3, 0, '{"store_nbr": "#1", "city": "lomi"}', at(3)), (3, 1, '{"store_nbr": 2, "city": "ava"}', at(3))],
    "store_csv_feed": [(3, 1, "store_nbr,city,state,type,cluster", at(3)), (3, 2, '1,"port, north",nana,a,c4,extra', at(3)),
                       (3, 3, "none,x", at(3)), (3, 4, "7", at(3)), (2, 1, "store_nbr,city,state,type,cluster", at(2)),
                       (2, 2, "2,old", at(2)), (2, 3, "9,one", at(2)), (2, 4, "9,two", at(2))],
    "holiday_feed": [(dt.date(2020, 1, 6), "Holiday", "National", "Nation", "Kings", "False", 1, at(1))],
    "transaction_feed": [(dt.date(2020, 1, 5), 1, "9" * 13, 1, at(1)), (dt.date(2020, 1, 5), 1, "9" * 13, 1, at(1)),
                         (dt.date(2020, 1, 5), 2, "5", 1, at(1)), (dt.date(2020, 1, 6), 2, "6", 2, at(2))],
    # delivery 2 is blocked by two versions of sale 3, delivery 4 by two of sale 1
    "unit_sale_feed": [sale(1, "1", 1), sale(2, "1", 1), sale(2, "2", 2), sale(3, "1", 2), sale(3, "2", 2), sale(5, "5", 2),
                       sale(6, "6", 2), sale(5, "50", 3), sale(1, "8", 4), sale(1, "9", 4), sale(6, "60", 4), sale(4, "4", 4)],
}


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("feeds"))
    for name, schema in FEEDS.items():
        spark.createDataFrame(ROWS[name], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_both_kinds_of_store_file_load_in_order(spark, feeds):
    """The file with two versions of store 9 is blocked, so store 2 only comes from the JSON file."""
    got = jobs.store_files_to_mart(spark, feeds, run_ts=at(9)).orderBy("stores_id").drop("t_timestamp", "t_job_id")
    assert [tuple(r) for r in got.collect()] == [
        (1, 1, "Port, North", "Nana", "A", Decimal("4.0")), (2, 2, "Ava", "-", "-", None), (3, 7, "-", "-", "-", None)]


def test_good_sales_of_blocked_deliveries_are_recovered_once(spark, feeds):
    """Sale 5 was corrected by a later delivery; sales 1 and 3 stay in quarantine."""
    got = jobs.blocked_sales_salvage(spark, feeds).select("action", "events_id", "src_id", "unit_sales").orderBy("src_id")
    assert [(r[0], r[1], r[2], int(r[3])) for r in got.collect()] == [
        ("update", 2, 2, 2), ("insert", 4, 4, 4), ("insert", 5, 6, 60)]


def test_total_that_does_not_fit_blocks_its_delivery(spark, feeds):
    m = Mart(Workspace(spark))
    m.run("transactions", spark.read.parquet(f"{feeds}/transaction_feed.parquet"), default_stamp("transactions"))
    totals = {(r["date_id"], r["store_nbr"]): r["transactions"] for r in m.table("fact_transactions").collect()}
    assert totals == {(20200106, 2): 6}
    assert [(r["delivery_id"], r["reason"], r["value"]) for r in m.rejects().collect()] == [(1, "out_of_range", "19999999999998.00")]


def test_a_killed_load_stays_open_until_its_retry_ends(spark, feeds):
    got = jobs.interrupted_load_log(spark, feeds).collect()
    assert sorted((r["feed"], r["attempt"], r["open_at_stop"]) for r in got) == sorted(
        (feed, attempt, attempt == 1) for feed in jobs.FEED_TABLES for attempt in (1, 2))
    ends = {(r["feed"], r["t_end_timestamp"]) for r in got}
    assert len(ends) == 5 and all(end is not None for _, end in ends)


def test_sales_shifted_by_a_month(spark, tmp_path):
    for name in ("item_feed", "store_feed"):
        spark.createDataFrame(ROWS[name], FEEDS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    sales = [sale(1, "1", 1, dt.date(2019, 12, 1)), sale(7, "1", 1), sale(8, "1", 1), sale(9, "1", 1, dt.date(2020, 3, 1))]
    spark.createDataFrame(sales, FEEDS["unit_sale_feed"]).write.parquet(f"{tmp_path}/unit_sale_feed.parquet")
    got = jobs.load_fact_events_partitioned_replay(spark, str(tmp_path)).orderBy("month")
    assert [tuple(r) for r in got.collect()] == [(201912, 1, 1, 0, 0), (202001, 2, 1, 1, 2), (202002, 0, 0, 1, 1)]


def test_profile_counts_every_column(spark):
    table = spark.sql("SELECT * FROM VALUES (1, 'é '), (1, 'e'), (2, NULL) AS t(n, s)")
    got = jobs.Q.column_profile("t", table).orderBy("position")
    assert [tuple(r) for r in got.collect()] == [("t", "n", 1, "int", 3, 0, 2, None), ("t", "s", 2, "string", 3, 1, 2, 2)]
    none = jobs.Q.column_profile("t", table.where(F.lit(False))).orderBy("position")
    assert [tuple(r)[4:] for r in none.collect()] == [(0, 0, 0, None)] * 2
