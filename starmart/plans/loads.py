"""Dimension and fact loads: from staged deliveries to merged mart tables.

Each feed has a :class:`FeedSpec` describing its stage table, mart table,
merge key and how staged rows become versions of mart rows.  The loads apply
every delivery waiting in the stage, in delivery order, with the semantics of
:mod:`starmart.operators.merge`: identical resends change nothing, a later
delivery replaces a key's values, surrogate keys never change, and a
delivery holding two different versions of one key is blocked whole.

Dimension lookups in the facts use the dimension tables as passed in; a
missing key becomes -1.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import CALENDAR_DAYS, CALENDAR_START, date_key, date_spine, time_literal
from starmart.functions.text import fill_text
from starmart.operators.lookup import lookup_key
from starmart.operators.materialize import materialize
from starmart.operators.merge import REPEATED, STAMP_COLUMNS, Applied, Versions, apply_versions, collapse_versions
from starmart.plans import clean as C
from starmart.sources.feeds import ORDER, with_order


def job_id_of(step: str) -> str:
    return "1.0.0.0." + step


@dataclass
class Stamp:
    """Audit values written on changed rows: a run time and a job id.

    ``replay`` optionally gives another stamp to second applications of a
    delivery (rep = 1).
    """

    run_ts: dt.datetime
    job_id: str
    replay: "Stamp | None" = None

    def columns(self) -> list[Column]:
        ts = time_literal(self.run_ts)
        job = F.lit(self.job_id)
        if self.replay is not None:
            again = F.col(ORDER)["rep"] == 1
            ts = F.when(again, time_literal(self.replay.run_ts)).otherwise(ts)
            job = F.when(again, F.lit(self.replay.job_id)).otherwise(job)
        return [ts.alias("t_timestamp"), job.alias("t_job_id")]


# ------------------------------------------------------------------ schemas
DIM_ITEMS = ("items_id bigint, item_nbr bigint, family string, class string, perishable string, "
             "t_timestamp timestamp_ntz, t_job_id string")
DIM_STORES = ("stores_id bigint, store_nbr bigint, city string, state string, type string, "
              "cluster decimal(10,1), t_timestamp timestamp_ntz, t_job_id string")
DIM_DATE = ("date_id int, date date, year int, month int, monthname string, day int, type string, "
            "locale string, locale_name string, description string, transferred string, "
            "t_timestamp timestamp_ntz, t_job_id string")
FACT_TRANSACTIONS = ("transactions_id bigint, date_id int, store_nbr bigint, stores_id bigint, "
                     "transactions decimal(15,2), t_timestamp timestamp_ntz, t_job_id string")
FACT_EVENTS = ("events_id bigint, src_id bigint, date_id int, stores_id bigint, items_id bigint, "
               "unit_sales decimal(15,5), onpromotion string, t_timestamp timestamp_ntz, t_job_id string")

STAGE_ITEMS = ("delivery_id bigint, line_no int, item_nbr bigint, family string, class string, "
               "perishable string, received_at timestamp_ntz")
STAGE_STORES = ("delivery_id bigint, element_no int, store_nbr bigint, city string, state string, "
                "type string, cluster decimal(10,1), received_at timestamp_ntz")
STAGE_HOLIDAYS = ("delivery_id bigint, date date, type string, locale string, locale_name string, "
                  "description string, transferred string, received_at timestamp_ntz")
STAGE_TRANSACTIONS = ("delivery_id bigint, date date, store_nbr bigint, transactions decimal(15,2), "
                      "received_at timestamp_ntz")
STAGE_SALES = ("delivery_id bigint, id bigint, date date, store_nbr bigint, item_nbr bigint, "
               "unit_sales decimal(15,5), onpromotion string, received_at timestamp_ntz")


def columns_of(schema: str) -> list[str]:
    return [c.strip().split(" ")[0] for c in schema.split(", ")]


# ------------------------------------------------------------ versions
def item_versions(staged: DataFrame, stamp: Stamp) -> Versions:
    rows = with_order_if_missing(staged).select(
        ORDER, "delivery_id", "item_nbr",
        *[fill_text(c).alias(c) for c in ("family", "class", "perishable")],
    )
    vs = collapse_versions(rows, ["item_nbr"], ["family", "class", "perishable"])
    return Versions(vs.versions.select("*", *stamp.columns()), vs.conflicts)


def store_versions(staged: DataFrame, stamp: Stamp) -> Versions:
    rows = with_order_if_missing(staged).select(
        ORDER, "delivery_id", "store_nbr",
        *[fill_text(c).alias(c) for c in ("city", "state", "type")], "cluster",
    )
    vs = collapse_versions(rows, ["store_nbr"], ["city", "state", "type", "cluster"])
    return Versions(vs.versions.select("*", *stamp.columns()), vs.conflicts)


SALE_CLEAN_VALUES = ["date", "store_nbr", "item_nbr", "unit_sales", "onpromotion"]


def sale_versions(staged: DataFrame, stores: DataFrame, items: DataFrame, stamp: Stamp,
                  as_of: bool = False, copies: bool = False) -> Versions:
    """Keyed sale versions: src_id, date_id, stores_id, items_id, unit_sales, onpromotion.

    Conflicts are judged on the cleaned columns.  With ``as_of`` the
    dimensions carry ``_known_from`` (the order from which a key exists) and
    a lookup only hits keys known before the sale's delivery.  ``copies`` as in
    :func:`starmart.operators.merge.collapse_versions`.
    """
    rows = with_order_if_missing(staged).select(ORDER, "delivery_id", "id", *SALE_CLEAN_VALUES)
    vs = collapse_versions(rows, ["id"], SALE_CLEAN_VALUES, copies)
    keyed = key_sales(vs.versions, stores, items, as_of)
    return Versions(keyed.select("*", *stamp.columns()), vs.conflicts)


def key_sales(sales: DataFrame, stores: DataFrame, items: DataFrame, as_of: bool = False) -> DataFrame:
    """Give cleaned sales their date key and store and item surrogate keys (-1 on a miss)."""
    s = lookup_dim(sales, stores, "store_nbr", "stores_id", as_of)
    s = lookup_dim(s, items, "item_nbr", "items_id", as_of)
    keep = [c for c in (ORDER, "delivery_id", "received_at", REPEATED) if c in sales.columns]
    return s.select(
        *keep,
        F.col("id").alias("src_id"),
        date_key("date").alias("date_id"),
        "stores_id", "items_id", "unit_sales",
        fill_text("onpromotion").alias("onpromotion"),
    )


def lookup_dim(fact: DataFrame, dim: DataFrame, natural: str, surrogate: str, as_of: bool) -> DataFrame:
    """Surrogate key of ``fact[natural]`` from ``dim``, -1 on a miss.

    With ``as_of`` the dimension also has ``_known_from``, the delivery order
    at which the key was loaded, and only keys loaded before the fact row's
    own delivery (its ORDER) are hits.
    """
    if not as_of:
        return lookup_key(fact, dim.select(natural, surrogate), natural, surrogate)
    d = dim.select(F.col(natural).alias("_nat"), F.col(surrogate).alias("_sur"), "_known_from")
    j = fact.join(d, fact[natural] == F.col("_nat"), "left")
    hit = F.col("_sur").isNotNull() & (F.col("_known_from") < F.col(ORDER))
    return j.withColumn(surrogate, F.when(hit, F.col("_sur")).otherwise(F.lit(-1)).cast("bigint")).drop(
        "_nat", "_sur", "_known_from"
    )


def transaction_versions(staged: DataFrame, stores: DataFrame, stamp: Stamp, as_of: bool = False) -> Versions:
    """Per delivery, the sum of each (date, store) pair, keyed by date_id and store_nbr.

    Repeated rows count each time; an all-NULL group sums to NULL; a NULL
    store number is a pair of its own.  A sum of more than 13 digits doesn't fit
    the fact and blocks its delivery: ``conflicts`` has a row for each, which is
    a reject row, too.
    """
    rows = with_order_if_missing(staged)
    sums = materialize(rows.groupBy(ORDER, "delivery_id", "date", "store_nbr")
                       .agg(F.sum("transactions").alias("_sum"), F.count(F.lit(1)).alias("row_count"))
                       .withColumn("transactions", F.col("_sum").try_cast("decimal(15,2)")))
    too_large = sums.where("_sum IS NOT NULL AND transactions IS NULL")
    keyed = lookup_dim(sums.join(too_large.select(ORDER).distinct(), ORDER, "left_anti"), stores, "store_nbr", "stores_id", as_of)
    out = keyed.select(
        ORDER, "delivery_id", date_key("date").alias("date_id"), "store_nbr", "stores_id", "transactions",
        *stamp.columns(),
    )
    return Versions(out, too_large.select(
        F.lit("transactions.csv").alias("feed"), "delivery_id", "store_nbr", F.lit(1).cast("bigint").alias("versions"), "row_count",
        F.lit(None).cast("int").alias("row_no"), F.lit("transactions").alias("column_name"),
        F.col("_sum").cast("string").alias("value"), F.lit("out_of_range").alias("reason")))


def with_order_if_missing(df: DataFrame) -> DataFrame:
    return df if ORDER in df.columns else with_order(df)


# ------------------------------------------------------------ loads
def load_items(target: DataFrame, staged: DataFrame, stamp: Stamp, base: int | None = None) -> tuple[Applied, Versions]:
    vs = item_versions(staged, stamp)
    return apply_versions(target, vs.versions, "items_id", ["item_nbr"], ["family", "class", "perishable"], base=base), vs


def load_stores(target: DataFrame, staged: DataFrame, stamp: Stamp, base: int | None = None) -> tuple[Applied, Versions]:
    vs = store_versions(staged, stamp)
    return apply_versions(target, vs.versions, "stores_id", ["store_nbr"], ["city", "state", "type", "cluster"], base=base), vs


def load_transactions(target: DataFrame, staged: DataFrame, stores: DataFrame, stamp: Stamp,
                      as_of: bool = False) -> tuple[Applied, Versions]:
    vs = transaction_versions(staged, stores, stamp, as_of)
    applied = apply_versions(
        target, vs.versions, "transactions_id", ["date_id", "store_nbr"], ["stores_id", "transactions"],
    )
    return applied, vs


def load_sales(target: DataFrame, staged: DataFrame, stores: DataFrame, items: DataFrame, stamp: Stamp,
               as_of: bool = False) -> tuple[Applied, Versions]:
    vs = sale_versions(staged, stores, items, stamp, as_of, copies=True)
    applied = apply_versions(
        target, vs.versions, "events_id", ["src_id"],
        ["date_id", "stores_id", "items_id", "unit_sales", "onpromotion"],
    )
    return applied, vs


def calendar_versions(staged: DataFrame, stamp: Stamp, start: dt.date = CALENDAR_START,
                      days: int = CALENDAR_DAYS) -> DataFrame:
    """Every calendar day of every staged holiday snapshot.

    Each delivery is a full snapshot: a day takes the delivery's holiday, or
    '-' in the five holiday columns.  The day grid is generated per snapshot
    with ``sequence``, bounded by the calendar length times the number of
    snapshots (the holiday feed is small and does not grow with the data).
    """
    rows = with_order_if_missing(staged)
    snapshots = rows.select(ORDER, "delivery_id").distinct()
    end = start + dt.timedelta(days=days - 1)
    grid = snapshots.select(
        ORDER, "delivery_id", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date")
    )
    picks = rows.where(F.col("date").isNotNull()).select(ORDER, "date", *C.HOLIDAY_TEXT)
    joined = grid.join(picks, [ORDER, "date"], "left")
    return joined.select(
        ORDER, "delivery_id", date_key("date").alias("date_id"), "date",
        F.year("date").alias("year"), F.month("date").alias("month"),
        F.monthname("date").alias("monthname"), F.dayofmonth("date").alias("day"),
        *[fill_text(c).alias(c) for c in C.HOLIDAY_TEXT],
        *stamp.columns(),
    )


CALENDAR_VALUES = ["date", "year", "month", "monthname", "day", *C.HOLIDAY_TEXT]


def load_calendar(target: DataFrame, staged: DataFrame, stamp: Stamp, start: dt.date = CALENDAR_START,
                  days: int = CALENDAR_DAYS) -> Applied:
    """Apply staged holiday snapshots to the calendar dimension.

    Calendar days still missing afterwards (an empty stage over an empty
    calendar) are added with '-' holidays, so an empty load only adds days.
    """
    spark = staged.sparkSession
    versions = calendar_versions(staged, stamp, start, days)
    applied = apply_versions(target, versions, None, ["date_id"], CALENDAR_VALUES)
    spine = date_spine(spark, start, days)
    missing = spine.join(applied.merged.select("date_id"), "date_id", "left_anti")
    filler = missing.select(
        "date_id", "date", "year", "month", "monthname", "day",
        *[F.lit("-").alias(c) for c in C.HOLIDAY_TEXT], *Stamp(stamp.run_ts, stamp.job_id).columns(),
    )
    cols = ["date_id", *CALENDAR_VALUES, *STAMP_COLUMNS]
    merged = applied.merged.select(*cols).unionByName(filler.select(*cols))
    changes = applied.changes.select("action", *cols).unionByName(
        filler.select(F.lit("insert").alias("action"), *cols)
    )
    return Applied(merged, changes, applied.row_actions)
