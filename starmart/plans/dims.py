"""Dimensions and facts computed directly from whole feeds, without a workspace.

These build the same rows as loading every delivery through the stage, in
one pass: the merge operator folds all deliveries in order.  Reports use
them when they need a dimension but no stored mart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.audit import STEPS, now
from starmart.operators.materialize import materialize
from starmart.plans import clean as C
from starmart.plans import loads as L


def stamp_for(feed: str, run_ts: dt.datetime | None = None, job_id: str | None = None) -> L.Stamp:
    _, (job, _) = STEPS[feed]
    return L.Stamp(run_ts or now(), job_id or L.job_id_of(job))


def empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def items_dimension(item_feed: DataFrame, stamp: L.Stamp | None = None) -> DataFrame:
    spark = item_feed.sparkSession
    applied, _ = L.load_items(empty(spark, L.DIM_ITEMS), C.clean_items(item_feed).rows, stamp or stamp_for("items"))
    return applied.merged


def stores_dimension(store_feed: DataFrame, stamp: L.Stamp | None = None) -> DataFrame:
    spark = store_feed.sparkSession
    applied, _ = L.load_stores(empty(spark, L.DIM_STORES), C.clean_stores(store_feed).rows,
                               stamp or stamp_for("stores"))
    return applied.merged


def calendar_dimension(holiday_feed: DataFrame, stamp: L.Stamp | None = None) -> DataFrame:
    spark = holiday_feed.sparkSession
    return L.load_calendar(empty(spark, L.DIM_DATE), C.clean_holidays(holiday_feed).rows,
                           stamp or stamp_for("holidays")).merged


def transactions_fact(transaction_feed: DataFrame, stores: DataFrame, stamp: L.Stamp | None = None) -> DataFrame:
    spark = transaction_feed.sparkSession
    applied, _ = L.load_transactions(empty(spark, L.FACT_TRANSACTIONS), C.clean_transactions(transaction_feed).rows,
                                     stores, stamp or stamp_for("transactions"))
    return applied.merged


def sales_fact(unit_sale_feed: DataFrame, stores: DataFrame, items: DataFrame,
               stamp: L.Stamp | None = None) -> DataFrame:
    spark = unit_sale_feed.sparkSession
    rows = materialize(C.clean_unit_sales(unit_sale_feed).rows)  # the load reads them several times
    applied, _ = L.load_sales(empty(spark, L.FACT_EVENTS), rows,
                              stores, items, stamp or stamp_for("unit_sales"))
    return applied.merged
