"""Reports over time, compared with plain Python over made-up sales."""

import datetime as dt
import random
from decimal import Decimal

from starmart import jobs
from starmart.plans.quality import KEYS, constraint_report

START = dt.date(2012, 1, 1)


def test_every_constraint_can_be_broken(spark):
    """Each made-up table breaks all of its rules a different number of times."""
    table = lambda name, rows: spark.createDataFrame(rows, ", ".join(f"{key} bigint" for key in KEYS[name]))
    got = constraint_report(
        table("dim_date", [(1,), (2,), (2,), (None,)]),
        table("dim_items", [(1, 10), (2, 10), (3, None), (3, None), (3, 11), (None, 12)]),
        table("dim_stores", [(1, 1), (None, 1), (None, 1)]),
        table("fact_transactions", [(1, 1, 1), (1, 9, 9), (None, 2, -1)]),
        table("fact_events", [(1, 1, 1, 7), (2, 9, 8, 8), (3, 9, 9, 9), (4, 2, -1, -1), (5, 2, 1, -1)]))
    assert {(r["table_name"], r["check_name"]): r["violations"] for r in got.collect()} == {
        ("dim_date", "pk_duplicate"): 2, ("dim_date", "pk_null"): 1, ("dim_items", "pk_duplicate"): 3, ("dim_items", "pk_null"): 1,
        ("dim_items", "nk_duplicate"): 2, ("dim_stores", "pk_duplicate"): 0, ("dim_stores", "pk_null"): 2, ("dim_stores", "nk_duplicate"): 3,
        ("fact_transactions", "pk_duplicate"): 2, ("fact_transactions", "pk_null"): 1, ("fact_transactions", "fk_date"): 1,
        ("fact_transactions", "fk_store"): 1, ("fact_transactions", "unknown_store"): 1, ("fact_events", "pk_duplicate"): 0,
        ("fact_events", "pk_null"): 0, ("fact_events", "fk_date"): 2, ("fact_events", "fk_store"): 2, ("fact_events", "unknown_store"): 1,
        ("fact_events", "fk_item"): 3, ("fact_events", "unknown_item"): 2}


def test_correction_that_breaks_off(spark, tmp_path):
    """December's only sale moves to January, one of January's to February."""
    received = dt.datetime(2020, 4, 1)
    sales = [(i, day, 1, "10", "2", None, 1, received) for i, day in
             ((1, dt.date(2019, 12, 1)), (7, dt.date(2020, 1, 5)), (8, dt.date(2020, 1, 5)), (9, dt.date(2020, 3, 1)))]
    spark.createDataFrame(sales, "id bigint, date date, store_nbr bigint, item_nbr string, unit_sales string, onpromotion string, "
                                 "delivery_id bigint, received_at timestamp_ntz").write.parquet(f"{tmp_path}/unit_sale_feed.parquet")
    spark.createDataFrame([(1, 2, "10,BREAD,1,1", received)], "delivery_id bigint, line_no int, line string, received_at timestamp_ntz"
                          ).write.parquet(f"{tmp_path}/item_feed.parquet")
    spark.createDataFrame([(1, 0, '{"store_nbr": 1}', received)], "delivery_id bigint, element_no int, doc string, received_at timestamp_ntz"
                          ).write.parquet(f"{tmp_path}/store_feed.parquet")
    got = sorted(tuple(r) for r in jobs.monthly_load_after_crash(spark, str(tmp_path)).collect())
    assert got == [
        ("finished", 202001, 2, Decimal(4), 1), ("finished", 202002, 1, Decimal(2), 1), ("finished", 202003, 1, Decimal(2), 0),
        ("stopped", 201912, 1, Decimal(2), 0), ("stopped", 202001, 2, Decimal(4), 0), ("stopped", 202003, 1, Decimal(2), 0)]
