"""Recovering the good sales of deliveries that a few conflicting rows block."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.materialize import materialize
from starmart.plans import loads as L
from starmart.plans.mart import Mart
from starmart.plans.partitioned import SALE_VALUES, merge_into, store_changes
from starmart.sources.feeds import ORDER, batch_order, with_order
from starmart.sources.tables import append_managed, truncate


def salvage_sales(mart: Mart, delivered: DataFrame, stamp: L.Stamp) -> DataFrame:
    """Load the sales of blocked deliveries that have no conflict, and return the changes.

    Blocked deliveries wait in the stage.  Of each sale id, the row of the
    latest blocked delivery counts, unless a delivery that came later and was
    not blocked has the id; ``delivered`` holds the cleaned rows of all
    deliveries.  The conflicting rows go to the table
    ``conflicting_unit_sales_rows``, and the stage is emptied.
    """
    waiting = mart.staged("unit_sales")
    listed = mart.conflicts().where("feed = 'unit_sales'").select("delivery_id", F.col("natural_key").alias("id"))
    append_managed(waiting.join(listed, ["delivery_id", "id"], "left_semi"),
                   f"{mart.ws.stage}.conflicting_unit_sales_rows")
    good = with_order(waiting.join(listed, ["delivery_id", "id"], "left_anti"))
    latest = good.groupBy("id").agg(
        F.max(ORDER).alias("_at"), F.max_by(F.struct(*L.SALE_CLEAN_VALUES), ORDER).alias("_row"))
    loaded = delivered.join(waiting.select("delivery_id").distinct(), "delivery_id", "left_anti")
    newest = with_order(loaded).groupBy("id").agg(F.max(ORDER).alias("_loaded"))
    rows = latest.join(newest, "id", "left").where(F.col("_loaded").isNull() | (F.col("_loaded") < F.col("_at")))
    # one order for all: new sales are numbered by their id alone
    sales = rows.select(batch_order(stamp.run_ts).alias(ORDER), "id", "_row.*")
    keyed = L.key_sales(sales, mart.table("dim_stores"), mart.table("dim_items"))
    fact = mart.tables["fact_events"]
    applied = merge_into(fact, keyed.select("*", *stamp.columns()), ["src_id"], SALE_VALUES)
    changes = materialize(applied.changes)
    store_changes(fact, applied)
    truncate(mart.spark, mart.stage_name("unit_sales"))
    return changes
