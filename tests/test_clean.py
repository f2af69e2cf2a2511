import datetime as dt
from decimal import Decimal

from starmart.plans import clean as C

T0 = dt.datetime(2012, 1, 1, 1, 0, 0)


def item_feed(spark, lines):
    rows = [(1, 1, "ITEM_NBR,FAMILY,CLASS,PERISHABLE", T0)] + [(1, i + 2, l, T0) for i, l in enumerate(lines)]
    return spark.createDataFrame(rows, "delivery_id bigint, line_no int, line string, received_at timestamp_ntz")


def test_items(spark):
    # made-up item lines: repeats, empty fields, bad keys, wrong field counts, over-long family
    lines = ["10,DAIRY,c-2104,1", "10,DAIRY,c-2104,1", "11,,n/a,", "0,DAIRY,1,1", "-4,DAIRY,1,1", "x9,DAIRY,1,1",
             "1.5,DAIRY,1,1", " ,DELI,1,1", "12,DAIRY", "13,DAIRY,1,1,extra", "14," + "F" * 201 + ",1,1",
             ' 15 ,"SNACKS, SALTY",p1,0']
    out = C.clean_items(item_feed(spark, lines))
    rows = sorted(tuple(r)[2:6] for r in out.rows.collect())
    assert rows == [(10, "DAIRY", "2104", "1"), (10, "DAIRY", "2104", "1"), (11, None, "", None),
                    (15, "SNACKS, SALTY", "1", "0")]
    reasons = sorted((r["reason"], r["column_name"]) for r in out.rejects.collect())
    assert reasons == [("malformed", None)] * 7 + [("too_long", "family")]


def test_stores(spark):
    # made-up store documents
    docs = ['{"store_nbr":"#1","city":"PORT ROYAL","state":"north-east","type":"a","cluster":"c13"}',
            '{"store_nbr":2}', '{"store_nbr":"3","cluster":"1.5"}', '{"store_nbr":"none"}',
            '{"store_nbr":4,"City":"X","extra":1,"cluster":13}', "[1,2]"]
    feed = spark.createDataFrame([(1, i, d, T0) for i, d in enumerate(docs)],
                                 "delivery_id bigint, element_no int, doc string, received_at timestamp_ntz")
    out = C.clean_stores(feed)
    rows = sorted(tuple(r)[2:7] for r in out.rows.collect())
    assert rows == [(1, "Port Royal", "North-east", "A", Decimal("13.0")), (2, None, None, None, None),
                    (3, None, None, None, Decimal("15.0")), (4, None, None, None, Decimal("13.0"))]
    assert sorted(r["reason"] for r in out.rejects.collect()) == ["null_key", "null_key"]


def test_holiday_pick(spark):
    d = dt.date
    rows = [(d(2012, 1, 1), "Holiday", "Local", "x", "A", None), (d(2012, 1, 1), "Holiday", "National", "x", "B", None),
            (d(2012, 1, 2), "Work Day", "National", "x", "A", None), (d(2012, 1, 2), "Holiday", "Local", "x", "B", None),
            (d(2012, 1, 3), "Holiday", "Local", "x", "B", None), (d(2012, 1, 3), "Holiday", "Local", "x", "A", None),
            (d(2012, 1, 4), None, "National", "x", "A", None),
            (d(2012, 1, 5), "Holiday", "national", "x", "A", None), (d(2012, 1, 5), "Holiday", "Local", "x", "B", None),
            (None, "Event", "Local", "x", "N", "True")]
    feed = spark.createDataFrame([(*r, 7, T0) for r in rows],
                                 "date date, type string, locale string, locale_name string, description string, "
                                 "transferred string, delivery_id bigint, received_at timestamp_ntz")
    got = {r["date"]: r["description"] for r in C.pick_holidays(feed).collect()}
    assert got == {d(2012, 1, 1): "B", d(2012, 1, 3): "A", d(2012, 1, 5): "B", None: "N"}


def test_transactions_and_sales(spark):
    tx = spark.createDataFrame(
        [(dt.date(2012, 1, 1), 1, v, 1, T0) for v in ["1,532", "-5", "30 tx", " 87 ", "", None, "9" * 14]],
        "date date, store_nbr bigint, transactions string, delivery_id bigint, received_at timestamp_ntz")
    out = C.clean_transactions(tx)
    vals = sorted((r["transactions"] for r in out.rows.collect()), key=lambda v: (v is None, v))
    assert vals == [Decimal("5.00"), Decimal("30.00"), Decimal("87.00"), Decimal("1532.00"), None, None]
    assert [r["reason"] for r in out.rejects.collect()] == ["out_of_range"]

    sales = spark.createDataFrame(
        [(1, "10", "-2.5", None), (2, " 11", "1.234565", "True"), (3, "12", "abc", None), (None, "13", "1", None),
         (4, "x13", "1", None), (5, None, None, None), (6, "14", "12345678901", None), (7, "15", "1", "Truthfully!!")],
        "id bigint, item_nbr string, unit_sales string, onpromotion string",
    ).selectExpr("id", "date'2012-01-01' AS date", "1L AS store_nbr", "item_nbr", "unit_sales", "onpromotion",
                 "1L AS delivery_id", "timestamp_ntz'2012-01-01 00:00:00' AS received_at")
    out = C.clean_unit_sales(sales)
    rows = sorted((r["id"], r["item_nbr"], r["unit_sales"]) for r in out.rows.collect())
    assert rows == [(1, 10, Decimal("-2.50000")), (2, 11, Decimal("1.23457")), (5, None, None)]
    reasons = sorted(r["reason"] for r in out.rejects.collect())
    assert reasons == ["not_a_number", "not_a_number", "null_key", "out_of_range", "too_long"]
