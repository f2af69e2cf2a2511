"""Jobs compared with independently written DuckDB SQL over the same tables."""

import datetime as dt
import decimal
import glob
import inspect
import os

import duckdb
import pytest

from starmart import jobs
from starmart.duckdb_sql import LOAD_SQL, ORACLE_SQL

SQL = ORACLE_SQL | LOAD_SQL
LOADED = dt.datetime(2022, 1, 1)


def norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, float):
        return round(v, 6)
    return v


def rows(seq):
    return sorted((tuple(norm(x) for x in r) for r in seq), key=repr)


def duck(folder):
    con = duckdb.connect()
    for p in glob.glob(os.path.join(folder, "*.parquet")):
        con.sql(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM '{p}'")
    return con


FAST = ["clean_items", "clean_stores", "clean_transactions", "clean_unit_sales", "clean_holidays", "table_preview",
        "daily_store_transactions", "sales_key_lookup", "surrogate_keys", "arrival_routing", "moved_sales",
        "unknown_key_report", "calendar_holidays", "stores_to_mart", "holidays_to_mart"]
MART = ["items_to_mart", "transactions_to_mart", "unit_sales_to_mart", "backfill_fact_transactions",
        "backfill_fact_events"]


def run(spark, folder, name):
    """The job's rows; loads are stamped with the time that the SQL has."""
    job = getattr(jobs, name)
    return rows((job(spark, folder, run_ts=LOADED) if "run_ts" in inspect.signature(job).parameters else job(spark, folder)).collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", FAST)
def test_job_matches_sql(spark, data_dir, name, scale):
    folder = os.path.join(data_dir, scale)
    assert run(spark, folder, name) == rows(duck(folder).sql(SQL[name]).fetchall())


@pytest.mark.parametrize("name", MART)
def test_mart_job_matches_sql(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.001")
    assert run(spark, folder, name) == rows(duck(folder).sql(SQL[name]).fetchall())
