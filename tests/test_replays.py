"""Corrections, replays and retries over tiny made-up feeds, with the expected facts written out."""

import datetime as dt

import pytest

from starmart import jobs
from tests.test_loads import FEEDS, at, sale

DAY, NEXT = dt.date(2020, 1, 5), dt.date(2020, 1, 6)
ROWS = {
    "item_feed": [(1, 1, "ITEM_NBR,FAMILY,CLASS,PERISHABLE", at(1)), (1, 2, "10,BREAD,7,1", at(1))],
    "store_feed": [(1, 0, '{"store_nbr": 1, "city": "lomi"}', at(1)), (1, 1, '{"store_nbr": 2, "city": "ava"}', at(1))],
    # stores 9 and 20 to 23 are in no store file
    "transaction_feed": [(DAY, 1, "5", 1, at(1)), (DAY, 1, "6", 1, at(1)), (DAY, 2, "7", 1, at(1)), (DAY, 9, "1", 1, at(1)),
                         *((DAY, store, "1", 1, at(1)) for store in range(20, 24)),
                         (DAY, 1, "12", 2, at(2)), (NEXT, 1, "3", 2, at(2)), (DAY, 2, "8", 13, at(3))],
    "unit_sale_feed": [sale(7, "1", 1), sale(8, "2", 1), sale(8, "2", 2), sale(107, "3", 2, store=9)],
}
UNKNOWN = [(3, 20200105, 9, -1, 1), *((store - 16, 20200105, store, -1, 1) for store in range(20, 24))]
TOTALS = sorted([(1, 20200105, 1, 1, 12), (2, 20200105, 2, 2, 8), (8, 20200106, 1, 1, 3), *UNKNOWN])


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("replays"))
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, FEEDS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def totals(fact):
    """The rows of a transactions fact, and the keys that each run wrote last."""
    rows = fact.orderBy("transactions_id").collect()
    written = {}
    for row in rows:
        written.setdefault(row["t_timestamp"], []).append(row["transactions_id"])
    return [(r["transactions_id"], r["date_id"], r["store_nbr"], r["stores_id"], int(r["transactions"])) for r in rows], written


def sales(fact):
    return [(r["events_id"], r["src_id"], r["stores_id"], r["items_id"], float(r["unit_sales"]), r["t_timestamp"])
            for r in fact.orderBy("events_id").collect()]


def test_deliveries_applied_twice_change_nothing(spark, feeds):
    assert totals(jobs.unchanged_replay(spark, feeds)) == (TOTALS, {jobs.FIRST_TS: list(range(1, 9))})
    assert sales(jobs.sales_unchanged_replay(spark, feeds)) == [
        (1, 7, 1, 1, 1.0, jobs.FIRST_TS), (2, 8, 1, 1, 2.0, jobs.FIRST_TS), (3, 107, -1, 1, 3.0, jobs.FIRST_TS)]


def test_a_correction_restamps_only_what_it_changes(spark, feeds):
    rows, written = totals(jobs.transactions_correction_replay(spark, feeds))
    assert rows == [(*row[:4], row[4] + (row[0] == 7)) for row in TOTALS]
    assert written == {jobs.FIRST_TS: [1, 2, 3, 4, 5, 6, 8], jobs.REPLAY_TS: [7]}
    assert sales(jobs.correction_replay(spark, feeds)) == [
        (1, 7, 1, 1, 2.0, jobs.REPLAY_TS), (2, 8, 1, 1, 2.0, jobs.FIRST_TS), (3, 107, -1, 1, 4.0, jobs.REPLAY_TS)]


def test_stores_that_come_late_repair_their_totals(spark, feeds):
    """Unknown stores stay as they were first loaded."""
    assert totals(jobs.late_store_repair(spark, feeds)) == (
        TOTALS, {jobs.REPLAY_TS: [1, 2, 8], jobs.FIRST_TS: [3, 4, 5, 6, 7]})


@pytest.mark.parametrize("failing", [None, [1, 2], []])
def test_a_retry_gives_the_totals_of_an_undisturbed_load(spark, feeds, failing):
    assert totals(jobs.failed_load_retry(spark, feeds, failing, run_ts=at(9))) == (TOTALS, {at(9): list(range(1, 9))})


def test_rows_after_a_cut_are_merged_into_those_before(spark, feeds):
    assert [row["src_id"] for row in jobs.changed_rows(spark, feeds, cut=at(2)).collect()] == [107]
    merged = jobs.upsert_with_audit(spark, feeds, cut=at(2), old_ts=at(5), run_ts=at(9))
    assert totals(merged) == (TOTALS, {at(9): [1, 2, 8], at(5): [3, 4, 5, 6, 7]})


def test_the_last_delivery_writes_only_what_it_changes(spark, feeds):
    def changes(job, *columns):
        return sorted(map(tuple, job(spark, feeds).select("action", *columns).collect()))

    assert changes(jobs.load_fact_transactions, "transactions_id", "store_nbr") == [("update", 2, 2)]
    assert changes(jobs.load_fact_events, "events_id", "src_id") == [("insert", 3, 107)]
    assert changes(jobs.load_dim_stores, "stores_id", "store_nbr") == [("insert", 1, 1), ("insert", 2, 2)]
    assert changes(jobs.load_dim_items, "items_id", "item_nbr") == [("insert", 1, 10)]
