"""Facts stored by month, of which a load reads and rewrites only the months it touches.

A batch may change rows in the months of its own dates, and in those where its keys were stored
before (a corrected sale may move to another month).  Only these months are read and merged, and
of them only those where a row really changed are written again.  All of them change at once (see
:mod:`starmart.sources.versions`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_key
from starmart.operators.materialize import materialize
from starmart.operators.merge import Applied, apply_versions
from starmart.plans import loads as L
from starmart.sources.feeds import ORDER, batch_order
from starmart.sources.versions import VersionedTable

SALE_VALUES = ["date_id", "stores_id", "items_id", "unit_sales", "onpromotion"]
TOTAL_VALUES = ["stores_id", "transactions"]


def month_of(date_id: str = "date_id") -> Column:
    return (F.col(date_id) / 100).cast("int")


def merge_into(table: VersionedTable, versions: DataFrame, keys: list[str], values: list[str]) -> Applied:
    """Apply versions (see :func:`starmart.operators.merge.apply_versions`) to the parts of a table they can touch."""
    stored = table.version()
    target = table.read(table.parts_of(versions)) if stored["parts"] else table.read()
    return apply_versions(target, versions, table.id_col, keys, values, base=stored["last_id"])


def store_changes(table: VersionedTable, applied: Applied, batch: tuple[str, int] | None = None) -> list[int]:
    """Write the parts in which a row changed, and return them."""
    if applied.replaced is None:  # new rows alone, which lie in order of arrival
        rows, (touched, in_place) = applied.merged, table.held_parts(applied.changes)
    else:
        parts = applied.changes.select(table.part).union(applied.replaced.select(table.part))
        touched, in_place = [row[0] for row in parts.distinct().collect()], False
        rows = applied.merged.where(table.part.isin(touched))
    if touched or batch or not table.version()["number"]:
        table.replace(rows, touched, batch, in_place)
    return touched


def shift_sales(table: VersionedTable, chosen: Column, days: int, stamp: L.Stamp) -> DataFrame:
    """Move the ``chosen`` sales of a fact by ``days`` and report the months that change.

    One row per month that loses or gains a sale: month, rows_before,
    moved_out, moved_in, rows_after.
    """
    moved = materialize(shifted(table.read(), chosen, days))
    per_month = lambda name: table.read().groupBy(month_of().alias("month")).agg(F.count(F.lit(1)).alias(name))
    before = materialize(per_month("rows_before"))
    store_changes(table, merge_into(table, correction(moved, stamp), ["src_id"], SALE_VALUES))
    crossing = moved.where(F.col("old_month") != month_of())
    left = crossing.groupBy(F.col("old_month").alias("month")).agg(F.count(F.lit(1)).alias("moved_out"))
    came = crossing.groupBy(month_of().alias("month")).agg(F.count(F.lit(1)).alias("moved_in"))
    counts = ["rows_before", "moved_out", "moved_in", "rows_after"]
    return (left.join(came, "month", "full").join(before, "month", "left").join(per_month("rows_after"), "month", "left")
            .select("month", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts]))


def shifted(fact: DataFrame, chosen: Column, days: int) -> DataFrame:
    """The chosen sales with a date ``days`` later, and the month they were in."""
    day = F.date_add(F.to_date(F.col("date_id").cast("string"), "yyyyMMdd"), days)
    return fact.where(chosen).withColumn("old_month", month_of()).withColumn("date_id", date_key(day))


def correction(sales: DataFrame, stamp: L.Stamp) -> DataFrame:
    """Rows of the sales fact as one batch of new versions."""
    return sales.select(batch_order(stamp.run_ts).alias(ORDER), "src_id", *SALE_VALUES, *stamp.columns())
