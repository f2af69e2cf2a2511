"""The versions of mart tables over made-up sales."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starmart.plans import loads as L
from starmart.plans.mart import Mart
from starmart.session import Workspace
from starmart.sources import versions

SALES = ("id bigint, date date, store_nbr bigint, item_nbr string, unit_sales string, onpromotion string,"
         " delivery_id bigint, received_at timestamp_ntz")


def load(m, delivery, sales, **options):
    received = dt.datetime(2021, 1, delivery)
    rows = m.spark.createDataFrame([(i, day, 1, "1", units, None, delivery, received) for i, day, units in sales], SALES)
    m.run("unit_sales", rows, L.Stamp(received, "job"), **options)


def stored(m):
    return sorted((r["src_id"], r["date_id"] // 100, r["events_id"], int(r["unit_sales"])) for r in m.table("fact_events").collect())


def test_only_months_with_changes_are_rewritten(spark, monkeypatch):
    monkeypatch.setattr(versions, "KEY_BLOCK", 2)
    m = Mart(Workspace(spark))
    fact = m.tables["fact_events"]
    assert stored(m) == [] and fact.version()["number"] == 0
    load(m, 1, [(5, dt.date(2020, 2, 3), "1"), (6, dt.date(2020, 4, 1), "1"), (7, dt.date(2020, 4, 2), "1"), (90, dt.date(2020, 6, 2), "1")])
    first = fact.version()["parts"]
    assert sorted(first) == ["202002", "202004", "202006"]
    assert fact.parts_of(m.table("fact_events").where("src_id = 90")) == [202006]
    # sale 5 leaves its month empty, sale 6 is sent again unchanged, sale 8 is new
    load(m, 2, [(5, dt.date(2020, 3, 3), "1"), (6, dt.date(2020, 4, 1), "1"), (8, dt.date(2020, 3, 4), "2")])
    second = fact.version()["parts"]
    assert sorted(second) == ["202003", "202004", "202006"]
    assert all(second[month] == first[month] for month in ("202004", "202006"))
    assert stored(m) == [(5, 202003, 1, 1), (6, 202004, 2, 1), (7, 202004, 3, 1), (8, 202003, 5, 2), (90, 202006, 4, 1)]
    by_name = spark.table(m.mart_name("fact_events"))
    assert sorted(map(tuple, by_name.collect())) == sorted(map(tuple, m.table("fact_events").collect()))


def test_readers_see_nothing_of_a_load_that_breaks_off(spark, monkeypatch):
    m = Mart(Workspace(spark))
    load(m, 1, [(1, dt.date(2020, 1, 1), "1"), (2, dt.date(2020, 2, 1), "1")])
    fact = m.tables["fact_events"]

    def broken(version):
        raise OSError("made-up failure after the data is written")

    monkeypatch.setattr(fact, "_register", broken)
    with pytest.raises(OSError):
        load(m, 2, [(1, dt.date(2020, 2, 2), "5")])
    assert stored(m) == [(1, 202001, 1, 1), (2, 202002, 2, 1)]
    monkeypatch.undo()
    m.target_step("unit_sales", L.Stamp(dt.datetime(2021, 2, 1), "job"))
    assert stored(m) == [(1, 202002, 1, 5), (2, 202002, 2, 1)]


def test_old_versions_are_deleted(spark):
    m = Mart(Workspace(spark))
    for day in range(1, 7):
        load(m, day, [(1, dt.date(2020, 1, 1), str(day)), (2, dt.date(2020, 2, 1), "1")])
    folder = m.tables["fact_events"].path.removeprefix("file:")
    data = [name for name in os.listdir(folder) if name not in ("register", "keys")]
    # the first load's folder still holds February
    assert len(data) == versions.KEPT_VERSIONS + 2 and len(m.tables["fact_events"]._versions()) == versions.KEPT_VERSIONS + 1
    assert stored(m) == [(1, 202001, 1, 6), (2, 202002, 2, 1)]


def test_two_loads_of_one_table_at_once_are_refused(spark):
    table = Mart(Workspace(spark)).tables["fact_events"]
    table._register({"number": 1, "parts": {}, "batches": {}, "last_id": 0})
    with pytest.raises(RuntimeError):
        table._register({"number": 1, "parts": {}, "batches": {}, "last_id": 0})


def test_tables_follow_their_declaration(spark):
    m = Mart(Workspace(spark))
    load(m, 1, [(1, dt.date(2020, 1, 1), "1"), (2, dt.date(2020, 1, 1), "x")])
    spark.sql(f"CREATE TABLE {m.stage_name('items')} (old string) USING parquet")
    m.create_tables()
    assert m.staged("items").columns == L.columns_of(L.STAGE_ITEMS)
    assert [m.table("fact_events").count(), m.rejects().count(), m.log.events().count()] == [0, 0, 0]
    assert spark.table(m.mart_name("fact_events")).select(F.count("*")).first()[0] == 0


@pytest.mark.parametrize("least", [1, 100])
def test_new_sales_are_written_where_they_lie_unless_files_get_small(spark, monkeypatch, least):
    monkeypatch.setattr(versions, "FILE_ROWS", least)
    written = []
    write = versions.VersionedTable.write_parts
    monkeypatch.setattr(versions.VersionedTable, "write_parts",
                        lambda self, rows, in_place=False: written.append(in_place) or write(self, rows, in_place))
    m = Mart(Workspace(spark))
    load(m, 1, [(5, dt.date(2020, 2, 3), "1"), (6, dt.date(2020, 4, 1), "1")])
    load(m, 2, [(5, dt.date(2020, 3, 3), "2"), (7, dt.date(2020, 4, 2), "1")])
    assert written == [least == 1, False]
    assert stored(m) == [(5, 202003, 1, 2), (6, 202004, 2, 1), (7, 202004, 3, 1)]
