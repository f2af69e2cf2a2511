import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.operators.audit import ProcessLog
from starmart.plans import loads as L
from starmart.plans.mart import LoadFailed, Mart, default_stamp
from starmart.session import Workspace

TX = "date date, store_nbr bigint, transactions string, delivery_id bigint, received_at timestamp_ntz"
STORES = "delivery_id bigint, element_no int, doc string, received_at timestamp_ntz"
DAY = dt.date(2012, 3, 1)


def tx_batch(spark, delivery, rows, day=1):
    ts = dt.datetime(2012, 3, day, 1, 0, 0)
    return spark.createDataFrame([(DAY, s, v, delivery, ts) for s, v in rows], TX)


def stores(spark, delivery, nbrs, day=1):
    ts = dt.datetime(2012, 2, day)
    return spark.createDataFrame([(delivery, i, f'{{"store_nbr": {n}, "city": "c{n}"}}', ts) for i, n in enumerate(nbrs)],
                                 STORES)


def fact(m):
    return {r["store_nbr"]: (r["transactions_id"], r["stores_id"], str(r["transactions"]), r["t_timestamp"])
            for r in m.table("fact_transactions").collect()}


def test_transactions_replace_replay_and_late_store(spark):
    m = Mart(Workspace(spark))
    m.run("stores", stores(spark, 1, [1, 2]), default_stamp("stores"))
    t1, t2, t3 = (dt.datetime(2022, 1, d) for d in (1, 2, 3))
    batch = tx_batch(spark, 10, [(1, "1,200"), (1, "30 tx"), (2, "-5"), (98, "7"), (99, "7")])
    m.run("transactions", batch, L.Stamp(t1, "j"))
    first = fact(m)
    assert {k: v[1:3] for k, v in first.items()} == {1: (1, "1230.00"), 2: (2, "5.00"), 98: (-1, "7.00"),
                                                     99: (-1, "7.00")}
    m.run("transactions", batch, L.Stamp(t2, "j"))
    assert fact(m) == first
    m.run("transactions", tx_batch(spark, 11, [(1, "40")], day=2), L.Stamp(t2, "j"))
    after = fact(m)
    assert after[1][2] == "40.00" and after[1][0] == first[1][0] and after[1][3] == t2
    assert after[2] == first[2]
    m.run("stores", stores(spark, 2, [98], day=2), default_stamp("stores"))
    m.run("transactions", tx_batch(spark, 12, [(98, "7")], day=3), L.Stamp(t3, "j"))
    final = fact(m)
    assert len(final) == 4 and final[98][0] == first[98][0] and final[98][1] == 3


def test_failed_load_keeps_stage_and_retry_does_not_double(spark):
    m = Mart(Workspace(spark))
    batch = tx_batch(spark, 10, [(1, "5"), (1, "6")])
    stamp = default_stamp("transactions")
    m.stage_step("transactions", batch)
    with pytest.raises(LoadFailed):
        m.target_step("transactions", stamp, fail="made-up failure for the test")
    assert m.staged("transactions").count() == 2
    m.stage_step("transactions", batch)  # the delivery is still staged, so it is not appended again
    assert m.staged("transactions").count() == 2
    m.target_step("transactions", stamp)
    assert m.staged("transactions").count() == 0
    assert {k: v[2] for k, v in fact(m).items()} == {1: "11.00"}
    steps = {(r["job_name"], r["status"]) for r in m.log.steps().collect()}
    assert ("target_fact_transactions", "failed") in steps and ("target_fact_transactions", "succeeded") in steps


def test_end_closes_every_open_step(spark):
    ws = Workspace(spark)
    log = ProcessLog(spark, ws.meta)
    log.start("1.0.0.0.DTM_ITEMS", "target_dim_items")
    log.start("1.0.0.0.DTM_ITEMS", "target_dim_items")
    log.end("1.0.0.0.DTM_ITEMS", "target_dim_items")
    rows = spark.table(log.view).collect()
    assert len(rows) == 2 and all(r["t_end_timestamp"] is not None and r["status"] == "succeeded" for r in rows)
    assert len({r["log_id"] for r in rows}) == 2


def test_calendar_empty_load_keeps_holidays(spark):
    m = Mart(Workspace(spark))
    hol = spark.createDataFrame(
        [(dt.date(2012, 1, 1), "Holiday", "National", "Nation", "New year", "False", 1, dt.datetime(2012, 1, 1))],
        "date date, type string, locale string, locale_name string, description string, transferred string, "
        "delivery_id bigint, received_at timestamp_ntz")
    loaded = dt.datetime(2022, 1, 1)
    m.run("holidays", hol, default_stamp("holidays", loaded))
    m.run("holidays", hol.where(F.lit(False)), default_stamp("holidays", dt.datetime(2023, 1, 1)))
    cal = m.table("dim_date")
    assert cal.count() == 3500
    day = cal.where(F.col("date_id") == 20120101).first()
    assert day["description"] == "New year" and day["t_timestamp"] == loaded


def test_blocked_delivery_waits_for_its_correction(spark):
    """Made-up store files; the second one has two versions of store 2."""
    def batch(delivery, cities, day):
        docs = [f'{{"store_nbr": {n}, "city": "{city}"}}' for n, city in cities]
        return spark.createDataFrame([(delivery, i, doc, dt.datetime(2012, 2, day)) for i, doc in enumerate(docs)], STORES)

    def cities(m):
        return {r["store_nbr"]: r["city"] for r in m.table("dim_stores").collect()}

    m = Mart(Workspace(spark))
    m.run("stores", batch(1, [(1, "Lomi")], 1).union(batch(2, [(2, "Ava"), (2, "Eva"), (3, "Port")], 2)), default_stamp("stores"))
    assert cities(m) == {1: "Lomi"}
    assert sorted(r["store_nbr"] for r in m.staged("stores").collect()) == [2, 2, 3]
    m.run("stores", batch(4, [(4, "Ona")], 3), default_stamp("stores"))
    assert cities(m) == {1: "Lomi", 4: "Ona"} and m.staged("stores").count() == 3
    m.run("stores", batch(2, [(2, "Eva"), (3, "Port")], 4), default_stamp("stores"))
    assert cities(m) == {1: "Lomi", 2: "Eva", 3: "Port", 4: "Ona"}
