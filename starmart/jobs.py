"""Ready-to-run jobs over a folder of feed tables.

Every function here takes a SparkSession and the folder that holds the
feed tables (``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs
that write tables create a fresh :class:`~starmart.session.Workspace` under
the session's checkpoint folder and return what they read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import time_literal
from starmart.operators import merge as MG
from starmart.operators.audit import STEPS, now
from starmart.operators.materialize import materialize
from starmart.operators.sequence import assign_sequence
from starmart.plans import clean as C
from starmart.plans import dims as D
from starmart.plans import loads as L
from starmart.plans import quality as Q
from starmart.plans import reports as R
from starmart.plans.calendar import calendar
from starmart.plans.mart import LoadFailed, Mart, default_stamp
from starmart.plans.partitioned import (
    SALE_VALUES, TOTAL_VALUES, correction, merge_into, month_of, shift_sales, shifted, store_changes)
from starmart.plans.salvage import salvage_sales
from starmart.session import Workspace
from starmart.sources.feeds import ORDER, batch_order, read_table, split_last, with_order
from starmart.streaming.routing import route


def _feed(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


# ------------------------------------------------------------------ cleaning
def clean_items(spark: SparkSession, base: str) -> DataFrame:
    """Typed item rows of every items.csv line that passes cleaning."""
    return C.clean_items(_feed(spark, base, "item_feed")).rows.drop("received_at")


def clean_stores(spark: SparkSession, base: str) -> DataFrame:
    """Typed store rows of every stores.json element that passes cleaning."""
    return C.clean_stores(_feed(spark, base, "store_feed")).rows.drop("received_at")


def clean_holidays(spark: SparkSession, base: str) -> DataFrame:
    """The picked holiday of each (delivery, date), work days dropped."""
    return C.pick_holidays(_feed(spark, base, "holiday_feed")).drop("received_at")


def clean_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Every transactions row with the ticket count typed as decimal(15,2)."""
    return C.clean_transactions(_feed(spark, base, "transaction_feed")).rows.drop("received_at")


def clean_unit_sales(spark: SparkSession, base: str) -> DataFrame:
    """Typed item-sales rows that pass cleaning."""
    return C.clean_unit_sales(_feed(spark, base, "unit_sale_feed")).rows.select(
        "delivery_id", "id", "date", "store_nbr", "item_nbr", "unit_sales", "onpromotion"
    )


def conform_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Every failed type or length check of the five feeds, with its reason."""
    return C.all_rejects([
        C.clean_items(_feed(spark, base, "item_feed")).rejects,
        C.clean_stores(_feed(spark, base, "store_feed")).rejects,
        C.clean_holidays(_feed(spark, base, "holiday_feed")).rejects,
        C.clean_transactions(_feed(spark, base, "transaction_feed")).rejects,
        C.clean_unit_sales(_feed(spark, base, "unit_sale_feed")).rejects,
    ])


def table_preview(spark: SparkSession, base: str, n: int = 2) -> DataFrame:
    """The n customers with the smallest key: name, market segment, balance."""
    return (_feed(spark, base, "customer").orderBy("c_custkey").limit(n)
            .select("c_name", "c_mktsegment", "c_acctbal"))


# ------------------------------------------------------------ dimensions


def _stores(spark, base):
    return D.stores_dimension(_feed(spark, base, "store_feed"))


def _items(spark, base):
    return D.items_dimension(_feed(spark, base, "item_feed"))


def items_to_mart(spark: SparkSession, base: str, run_ts=None, job_id=None) -> DataFrame:
    """Stage and load every items.csv delivery; the item dimension afterwards."""
    m = Mart(Workspace(spark))
    m.run("items", _feed(spark, base, "item_feed"), default_stamp("items", run_ts, job_id))
    return m.table("dim_items")


def stores_to_mart(spark: SparkSession, base: str, run_ts=None, job_id=None) -> DataFrame:
    """Stage and load every stores.json delivery; the store dimension afterwards."""
    m = Mart(Workspace(spark))
    m.run("stores", _feed(spark, base, "store_feed"), default_stamp("stores", run_ts, job_id))
    return m.table("dim_stores")


def holidays_to_mart(spark: SparkSession, base: str, run_ts=None, job_id=None) -> DataFrame:
    """Stage and load every holiday snapshot; the calendar dimension afterwards."""
    m = Mart(Workspace(spark))
    m.run("holidays", _feed(spark, base, "holiday_feed"), default_stamp("holidays", run_ts, job_id))
    return m.table("dim_date")


def transactions_to_mart(spark: SparkSession, base: str, run_ts=None, job_id=None) -> DataFrame:
    """Load the stores, then every transactions delivery; the transactions fact afterwards."""
    m = Mart(Workspace(spark))
    m.run("stores", _feed(spark, base, "store_feed"), default_stamp("stores", run_ts))
    m.run("transactions", _feed(spark, base, "transaction_feed"), default_stamp("transactions", run_ts, job_id))
    return m.table("fact_transactions")


def unit_sales_to_mart(spark: SparkSession, base: str, run_ts=None, job_id=None) -> DataFrame:
    """Load stores and items, then every item-sales delivery; the sales fact afterwards."""
    m = Mart(Workspace(spark))
    m.run("stores", _feed(spark, base, "store_feed"), default_stamp("stores", run_ts))
    m.run("items", _feed(spark, base, "item_feed"), default_stamp("items", run_ts))
    m.run("unit_sales", _feed(spark, base, "unit_sale_feed"), default_stamp("unit_sales", run_ts, job_id))
    return m.table("fact_events")


def _load_last(spark, base, feed, table, run_ts, job_id, before=()):
    """Load all deliveries but the last, then the last; the changes of that last load."""
    m = Mart(Workspace(spark))
    for f, t in before:
        m.run(f, _feed(spark, base, t), default_stamp(f, run_ts))
    earlier, last = split_last(_feed(spark, base, table))
    stamp = default_stamp(feed, run_ts, job_id)
    if not earlier.isEmpty():  # an empty load would already fill the calendar
        m.run(feed, earlier, stamp)
    result = m.run(feed, last, stamp)
    return result.applied.changes


def load_dim_items(spark: SparkSession, base: str, run_ts=None, job_id=None) -> DataFrame:
    """Changes written by loading the last items delivery onto the earlier ones."""
    return _load_last(spark, base, "items", "item_feed", run_ts, job_id)


def load_dim_stores(spark: SparkSession, base: str, run_ts=None, job_id=None) -> DataFrame:
    """Changes written by loading the last stores delivery onto the earlier ones."""
    return _load_last(spark, base, "stores", "store_feed", run_ts, job_id)


def load_dim_date(spark: SparkSession, base: str, run_ts=None, job_id=None) -> DataFrame:
    """Calendar days written by loading the last holiday snapshot onto the earlier ones."""
    return _load_last(spark, base, "holidays", "holiday_feed", run_ts, job_id)


def load_fact_transactions(spark: SparkSession, base: str, run_ts=None, job_id=None) -> DataFrame:
    """Changes written by loading the last transactions delivery."""
    return _load_last(spark, base, "transactions", "transaction_feed", run_ts, job_id,
                      before=[("stores", "store_feed")])


def load_fact_events(spark: SparkSession, base: str, run_ts=None, job_id=None) -> DataFrame:
    """Changes written by loading the last item-sales delivery."""
    return _load_last(spark, base, "unit_sales", "unit_sale_feed", run_ts, job_id,
                      before=[("stores", "store_feed"), ("items", "item_feed")])


# ---------------------------------------------------------------- reports
def calendar_holidays(spark: SparkSession, base: str) -> DataFrame:
    """Every calendar day with the picked holiday of the latest snapshot, '-' elsewhere."""
    _, last = split_last(_feed(spark, base, "holiday_feed"))
    return calendar(spark, C.pick_holidays(last))


def daily_store_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Daily ticket totals per store over the whole feed, with the store key or -1."""
    rows = C.clean_transactions(_feed(spark, base, "transaction_feed")).rows
    return R.daily_store_transactions(rows, _stores(spark, base))


def sales_key_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Every cleaned sale with its date key and store and item surrogate keys."""
    sales = C.clean_unit_sales(_feed(spark, base, "unit_sale_feed")).rows
    return L.key_sales(sales, _stores(spark, base), _items(spark, base)).select(
        "src_id", "date_id", "stores_id", "items_id", "unit_sales", "onpromotion"
    )


def unknown_key_report(spark: SparkSession, base: str) -> DataFrame:
    """Store and item numbers used by facts but missing from the dimensions."""
    sales = C.clean_unit_sales(_feed(spark, base, "unit_sale_feed")).rows
    tx = C.clean_transactions(_feed(spark, base, "transaction_feed")).rows
    return R.unknown_keys(sales, tx, _stores(spark, base), _items(spark, base))


def delivery_conflict_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Deliveries offering two or more versions of one key; they are written to quarantine."""
    cleaned = {
        "items": (C.clean_items(_feed(spark, base, "item_feed")).rows, "item_nbr"),
        "stores": (C.clean_stores(_feed(spark, base, "store_feed")).rows, "store_nbr"),
        "unit_sales": (C.clean_unit_sales(_feed(spark, base, "unit_sale_feed")).rows, "id"),
    }
    report = R.conflict_report(*[rows for rows, _ in cleaned.values()])
    ws = Workspace(spark)
    name = f"{ws.stage}.conflicts"
    report.write.format("parquet").saveAsTable(name)
    found = spark.table(name)
    for feed, (rows, key) in cleaned.items():
        hits = found.where(F.col("feed") == feed).select("delivery_id", F.col("natural_key").alias(key))
        rows.join(hits, ["delivery_id", key], "left_semi").write.format("parquet").saveAsTable(
            f"{ws.stage}.conflicting_{feed}_rows")
    return found


def moved_sales(spark: SparkSession, base: str) -> DataFrame:
    """Sales that a later delivery moved to another day."""
    return R.moved_sales(C.clean_unit_sales(_feed(spark, base, "unit_sale_feed")).rows)


def surrogate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Gap-free keys for sale ids in order of first delivery, then id."""
    return R.first_arrival_keys(_feed(spark, base, "unit_sale_feed"))


def mart_full_refresh(spark: SparkSession, base: str, run_ts=None) -> DataFrame:
    """Load all five feeds, dimensions first, and report the mart tables."""
    m = full_refresh(spark, base, run_ts)
    return R.mart_summary(*[m.table(t) for t in ("dim_date", "dim_items", "dim_stores",
                                                   "fact_transactions", "fact_events")])


# The feeds in loading order, dimensions before facts, and their tables.
FEED_TABLES = {"holidays": "holiday_feed", "items": "item_feed", "stores": "store_feed",
               "transactions": "transaction_feed", "unit_sales": "unit_sale_feed"}


def full_refresh(spark: SparkSession, base: str, run_ts=None, summarize: bool = False, mart: Mart | None = None) -> Mart:
    """Run the five feed jobs in dependency order, in a new workspace unless ``mart`` is given."""
    m = mart or Mart(Workspace(spark))
    run_ts = run_ts or now()
    m.results = {}
    for feed, table in FEED_TABLES.items():
        m.results[feed] = m.run(feed, _feed(spark, base, table), default_stamp(feed, run_ts), summarize=summarize)
    return m


def mart_rebuild_profile(spark: SparkSession, base: str, run_ts=None) -> DataFrame:
    """Create all tables anew, load all feeds and profile every column of the mart."""
    m = Mart(Workspace(spark))
    m.create_tables()
    full_refresh(spark, base, run_ts, mart=m)
    return reduce(DataFrame.unionByName, [
        Q.column_profile(t, m.table(t)) for t in ("dim_date", "dim_items", "dim_stores", "fact_transactions", "fact_events")])


class _Killed(BaseException):
    """Ends a load the way a killed process does: no error handler runs."""


def _kill(_) -> None:
    raise _Killed


def interrupted_load_log(spark: SparkSession, base: str, run_ts=None) -> DataFrame:
    """Both attempts of each feed's last load, whose first attempt dies before it writes the mart table."""
    m = Mart(Workspace(spark))
    run_ts = run_ts or now()
    parts = []
    for feed, table in FEED_TABLES.items():
        earlier, last = split_last(_feed(spark, base, table))
        stamp = default_stamp(feed, run_ts)
        if not earlier.isEmpty():
            m.run(feed, earlier, stamp)
        m.stage_step(feed, last)
        try:
            m.target_step(feed, stamp, before_write=_kill)
        except _Killed:
            pass
        still_open = materialize(m.log.steps().where("t_end_timestamp IS NULL").select("log_id"))
        m.target_step(feed, stamp)
        attempts = (m.log.steps().where(F.col("job_name") == STEPS[feed][1][1])
                    .join(last.select("delivery_id").distinct(), "delivery_id", "left_semi")
                    .join(still_open.withColumn("_open", F.lit(True)), "log_id", "left"))
        # written now: one query over the log of several moments would read only its first state
        parts.append(materialize(attempts.select(
            F.lit(feed).alias("feed"), "delivery_id",
            F.row_number().over(Window.partitionBy("delivery_id").orderBy("log_id")).alias("attempt"), "job_id", "job_name",
            F.coalesce("_open", F.lit(False)).alias("open_at_stop"), "t_start_timestamp", "t_end_timestamp")))
    return reduce(DataFrame.unionByName, parts)


# ------------------------------------------------------- merges and replays


DEFAULT_CUT = dt.datetime(2020, 1, 1)
# Stamps of the two passes of a replay, a day apart so that the result shows which pass wrote a row.
FIRST_TS = dt.datetime(2022, 1, 1)
REPLAY_TS = dt.datetime(2022, 1, 2)
SALE_COLUMNS = ["src_id", *SALE_VALUES]


def _keyed_sales(spark, base):
    sales = C.clean_unit_sales(_feed(spark, base, "unit_sale_feed")).rows
    return L.key_sales(sales, _stores(spark, base), _items(spark, base))


def changed_rows(spark: SparkSession, base: str, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """Keyed sale rows received at or after ``cut`` that differ from every earlier row."""
    keyed = _keyed_sales(spark, base)
    target = keyed.where(F.col("received_at") < time_literal(cut))
    incoming = keyed.where(F.col("received_at") >= time_literal(cut))
    return MG.changed_rows(incoming, target, SALE_COLUMNS)


def upsert_with_audit(spark: SparkSession, base: str, cut: dt.datetime = DEFAULT_CUT,
                      old_ts: dt.datetime = DEFAULT_CUT, run_ts: dt.datetime | None = None,
                      job_id: str = "1.0.0.0.DTM_TRANSACTIONS") -> DataFrame:
    """Merge the daily totals received after ``cut`` into the table of those received before."""
    run_ts = run_ts or now()
    tx = C.clean_transactions(_feed(spark, base, "transaction_feed")).rows
    stores = _stores(spark, base)
    old = R.daily_store_transactions(tx.where(F.col("received_at") < time_literal(cut)), stores)
    target = assign_sequence(old, [F.col("date_id"), F.col("store_nbr").asc_nulls_first()], "transactions_id")
    target = target.select(
        "transactions_id", "date_id", "store_nbr", "stores_id", "transactions",
        time_literal(old_ts).alias("t_timestamp"), F.lit("initial").alias("t_job_id"),
    )
    m = Mart(Workspace(spark))
    m.write("fact_transactions", target)
    changes = R.daily_store_transactions(tx.where(F.col("received_at") >= time_literal(cut)), stores).select(
        batch_order(run_ts).alias(ORDER), "date_id", "store_nbr", "stores_id", "transactions",
        *L.Stamp(run_ts, job_id).columns(),
    )
    store_changes(m.tables["fact_transactions"],
                  merge_into(m.tables["fact_transactions"], changes, ["date_id", "store_nbr"], TOTAL_VALUES))
    return m.table("fact_transactions")


def backfill_fact_transactions(spark: SparkSession, base: str, run_ts=None, job_id=None) -> DataFrame:
    """Rebuild the transactions fact from all deliveries in one pass and store it."""
    fact = D.transactions_fact(_feed(spark, base, "transaction_feed"), _stores(spark, base),
                               default_stamp("transactions", run_ts, job_id))
    m = Mart(Workspace(spark))
    m.write("fact_transactions", fact)
    return m.table("fact_transactions")


def backfill_fact_events(spark: SparkSession, base: str, run_ts=None, job_id=None) -> DataFrame:
    """Rebuild the sales fact from all deliveries in one pass and store it."""
    fact = D.sales_fact(_feed(spark, base, "unit_sale_feed"), _stores(spark, base), _items(spark, base),
                        default_stamp("unit_sales", run_ts, job_id))
    m = Mart(Workspace(spark))
    m.write("fact_events", fact)
    return m.table("fact_events")


def _twice(rows: DataFrame) -> DataFrame:
    """Every delivery applied twice in a row (rep 0, then rep 1)."""
    return with_order(rows, 0).unionByName(with_order(rows, 1))


def unchanged_replay(spark: SparkSession, base: str, run_ts1=None, run_ts2=REPLAY_TS,
                     job_id: str = "1.0.0.0.DTM_TRANSACTIONS") -> DataFrame:
    """Transactions fact after applying every delivery twice; the second pass changes nothing."""
    tx = C.clean_transactions(_feed(spark, base, "transaction_feed")).rows
    stamp = L.Stamp(run_ts1 or FIRST_TS, job_id, replay=L.Stamp(run_ts2, job_id))
    applied, _ = L.load_transactions(D.empty(spark, L.FACT_TRANSACTIONS), _twice(tx), _stores(spark, base), stamp)
    return applied.merged


def sales_unchanged_replay(spark: SparkSession, base: str, run_ts1=None, run_ts2=REPLAY_TS,
                           job_id: str = "1.0.0.0.DTM_EVENTS") -> DataFrame:
    """Sales fact after applying every delivery twice; the second pass changes nothing."""
    sales = materialize(C.clean_unit_sales(_feed(spark, base, "unit_sale_feed")).rows)
    stamp = L.Stamp(run_ts1 or FIRST_TS, job_id, replay=L.Stamp(run_ts2, job_id))
    applied, _ = L.load_sales(D.empty(spark, L.FACT_EVENTS), _twice(sales), _stores(spark, base),
                              _items(spark, base), stamp)
    return applied.merged


def correction_replay(spark: SparkSession, base: str, run_ts1=None, run_ts2=REPLAY_TS,
                      job_id: str = "1.0.0.0.DTM_EVENTS") -> DataFrame:
    """Full sales load, then a 1% correction (unit_sales + 1 where src_id mod 100 = 7)."""
    m = Mart(Workspace(spark))
    ts1 = run_ts1 or FIRST_TS
    m.run("stores", _feed(spark, base, "store_feed"), default_stamp("stores", ts1))
    m.run("items", _feed(spark, base, "item_feed"), default_stamp("items", ts1))
    m.run("unit_sales", _feed(spark, base, "unit_sale_feed"), L.Stamp(ts1, job_id))
    fact = m.table("fact_events")
    batch = fact.where(F.col("src_id") % 100 == 7).select(
        batch_order(run_ts2).alias(ORDER), "src_id", "date_id", "stores_id", "items_id",
        (F.col("unit_sales") + 1).cast("decimal(15,5)").alias("unit_sales"), "onpromotion",
        *L.Stamp(run_ts2, job_id).columns(),
    )
    store_changes(m.tables["fact_events"], merge_into(m.tables["fact_events"], batch, ["src_id"], SALE_VALUES))
    return m.table("fact_events")


def transactions_correction_replay(spark: SparkSession, base: str, run_ts1=None, run_ts2=REPLAY_TS,
                                   job_id: str = "1.0.0.0.DTM_TRANSACTIONS") -> DataFrame:
    """Full transactions load, then a staged correction of 1% of the pairs (total + 1)."""
    m = Mart(Workspace(spark))
    ts1 = run_ts1 or FIRST_TS
    m.run("stores", _feed(spark, base, "store_feed"), default_stamp("stores", ts1))
    m.run("transactions", _feed(spark, base, "transaction_feed"), L.Stamp(ts1, job_id))
    fact = m.table("fact_transactions")
    staged = fact.where(F.col("transactions_id") % 100 == 7).select(
        F.lit(None).cast("bigint").alias("delivery_id"),
        F.to_date(F.col("date_id").cast("string"), "yyyyMMdd").alias("date"), "store_nbr",
        (F.col("transactions") + 1).cast("decimal(15,2)").alias("transactions"),
        time_literal(run_ts2).alias("received_at"),
    )
    vs = L.transaction_versions(staged, m.table("dim_stores"), L.Stamp(run_ts2, job_id))
    store_changes(m.tables["fact_transactions"],
                  merge_into(m.tables["fact_transactions"], vs.versions, ["date_id", "store_nbr"], TOTAL_VALUES))
    return m.table("fact_transactions")


def late_store_repair(spark: SparkSession, base: str, run_ts1=None, run_ts2=REPLAY_TS) -> DataFrame:
    """Transactions loaded before any store, then stores, then the transactions again."""
    m = Mart(Workspace(spark))
    ts1 = run_ts1 or FIRST_TS
    tx = _feed(spark, base, "transaction_feed")
    m.run("transactions", tx, default_stamp("transactions", ts1), dims={"stores": D.empty(spark, L.DIM_STORES)})
    m.run("stores", _feed(spark, base, "store_feed"), default_stamp("stores", ts1))
    m.run("transactions", tx, default_stamp("transactions", run_ts2))
    return m.table("fact_transactions")


def failed_load_retry(spark: SparkSession, base: str, failing: Iterable[int] | None = None, run_ts=None) -> DataFrame:
    """Transactions load in which the first attempt of some deliveries fails after staging.

    ``failing`` holds their ids (default: those that end in 3).  The retry loads the kept stage.
    """
    m = Mart(Workspace(spark))
    m.run("stores", _feed(spark, base, "store_feed"), default_stamp("stores", run_ts))
    tx = _feed(spark, base, "transaction_feed")
    chosen = F.col("delivery_id") % 10 == 3 if failing is None else F.col("delivery_id").isin(list(failing))
    fails = tx.where(chosen).select("delivery_id").distinct()
    stamp = default_stamp("transactions", run_ts)
    m.stage_step("transactions", tx)
    if not fails.isEmpty():
        try:
            m.target_step("transactions", stamp, fail="injected failure of a staged delivery", failing=fails)
        except LoadFailed:
            pass
    m.target_step("transactions", stamp)
    return m.table("fact_transactions")


def stage_append_truncate(spark: SparkSession, base: str, failing: Iterable[int] = ()) -> DataFrame:
    """The transactions stage after every delivery was staged and loaded; loads of the ``failing`` ids keep their rows.

    The next load that succeeds takes the rows of failed ones along, so only those after the
    last success are left.
    """
    m = Mart(Workspace(spark))
    tx = _feed(spark, base, "transaction_feed").withColumn("_o", F.struct("received_at", "delivery_id"))
    stamp = default_stamp("transactions")
    last = tx.where(~F.col("delivery_id").isin(list(failing))).agg(F.max("_o").alias("m")).first()["m"]
    after = F.lit(True) if last is None else F.col("_o") > F.struct(
        time_literal(last["received_at"]).alias("received_at"), F.lit(last["delivery_id"]).alias("delivery_id"))
    if last is not None:
        m.run("transactions", tx.where(~after).drop("_o"), stamp)
    left = tx.where(after).drop("_o")
    if not left.isEmpty():
        m.stage_step("transactions", left)
        try:
            m.target_step("transactions", stamp, fail="injected failure of the last deliveries")
        except LoadFailed:
            pass
    return m.staged("transactions").drop("received_at")


def constraint_report(spark: SparkSession, base: str, run_ts=None) -> DataFrame:
    """Key checks over the mart loaded from all five feeds."""
    m = full_refresh(spark, base, run_ts)
    return Q.constraint_report(*[m.table(t) for t in ("dim_date", "dim_items", "dim_stores",
                                                       "fact_transactions", "fact_events")])


def process_log(spark: SparkSession, base: str, run_ts=None) -> DataFrame:
    """The process log of a full load: one row per step with its end, status and error."""
    m = full_refresh(spark, base, run_ts)
    return spark.table(m.log.view).select(
        "log_id", "job_id", "job_name", "t_start_timestamp", "t_end_timestamp", "status", "error"
    )


def load_change_summary(spark: SparkSession, base: str, run_ts=None) -> DataFrame:
    """Per feed delivery: rows read and rejected, keys inserted, updated and unchanged, status."""
    m = full_refresh(spark, base, run_ts, summarize=True)
    parts = []
    for feed, res in m.results.items():
        blocked = res.blocked.select("delivery_id", F.lit(True).alias("_blocked"))
        j = res.read_counts.join(res.summary, "delivery_id", "left").join(blocked, "delivery_id", "left")
        failed = F.col("_blocked").isNotNull()
        parts.append(j.select(
            F.lit(feed).alias("feed"), "delivery_id", "rows_read", "rows_rejected",
            *[F.when(failed, F.lit(0)).otherwise(F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c)
              for c in ("keys_inserted", "keys_updated", "keys_unchanged")],
            F.when(failed, F.lit("failed")).otherwise(F.lit("loaded")).alias("status"),
        ))
    return reduce(DataFrame.unionByName, parts)


# --------------------------------------------------------------- arrivals


def arrival_routing(spark: SparkSession, base: str) -> DataFrame:
    """Each storage notification with its file name, feed, delivery and decision."""
    return route(_feed(spark, base, "file_arrivals")).select(
        "arrival_id", "object_key", "file_name", "feed", "delivery_id", "decision"
    )


def stores_csv_feed(spark: SparkSession, base: str, run_ts=None) -> DataFrame:
    """Load the stores.csv files that notifications announce into the store dimension.

    Returns one row per announced file with rows staged, rows rejected and
    'loaded', 'rejected' (conflicting rows) or 'empty' (no such file).
    """
    routed = route(_feed(spark, base, "file_arrivals")).where(
        (F.col("feed") == "stores_csv") & (F.col("decision") == "route")
    )
    lines = _feed(spark, base, "store_csv_feed").join(routed.select("delivery_id"), "delivery_id", "left_semi")
    result = Mart(Workspace(spark)).run("stores", lines, default_stamp("stores", run_ts), clean=C.clean_store_lines)
    counts = result.read_counts.select("delivery_id", "rows_staged", "rows_rejected")
    blocked = result.blocked.withColumn("_blocked", F.lit(True))
    return routed.join(counts, "delivery_id", "left").join(blocked, "delivery_id", "left").select(
        "object_key", "feed", "delivery_id", "arrival_id",
        F.coalesce("rows_staged", F.lit(0)).cast("bigint").alias("rows_staged"),
        F.coalesce("rows_rejected", F.lit(0)).cast("bigint").alias("rows_rejected"),
        F.when(F.col("_blocked"), "rejected").when(F.col("rows_staged").isNull(), "empty").otherwise("loaded")
        .alias("status"),
    )


def store_files_to_mart(spark: SparkSession, base: str, run_ts=None, job_id=None) -> DataFrame:
    """Load stores.json and stores.csv files in order of arrival; the store dimension afterwards."""
    m = Mart(Workspace(spark))
    files = C.store_files(C.store_docs(_feed(spark, base, "store_feed")), C.store_lines(_feed(spark, base, "store_csv_feed")))
    m.run("stores", files, default_stamp("stores", run_ts, job_id), clean=C.clean_store_files)
    return m.table("dim_stores")


# ------------------------------------------------------- monthly sales fact


def _load_by_month(spark: SparkSession, base: str, stamp: L.Stamp) -> Mart:
    """Load the sales fact in batches of four years of arrivals."""
    m = Mart(Workspace(spark))
    m.run("stores", _feed(spark, base, "store_feed"), default_stamp("stores", stamp.run_ts))
    m.run("items", _feed(spark, base, "item_feed"), default_stamp("items", stamp.run_ts))
    sales = _feed(spark, base, "unit_sale_feed").withColumn("_batch", F.floor((F.year("received_at") - 2011) / 4))
    for batch in sorted(r["_batch"] for r in sales.select("_batch").distinct().collect()):
        m.run("unit_sales", sales.where(F.col("_batch") == batch).drop("_batch"), stamp)
    return m


def monthly_partitioned_fact_events(spark: SparkSession, base: str, run_ts=None, job_id=None) -> DataFrame:
    """The sales fact stored by month, loaded in batches of deliveries by arrival period."""
    m = _load_by_month(spark, base, default_stamp("unit_sales", run_ts, job_id))
    return m.table("fact_events").select(month_of().alias("month"), "*")


def _january_correction(m: Mart) -> F.Column:
    """Every sale of the earliest month, which a correction leaves empty, and January sales whose id ends in 7."""
    first = m.table("fact_events").agg(F.min(month_of()).alias("m")).first()["m"]
    return (month_of() == F.lit(first)) | ((month_of() % 100 == 1) & (F.abs("src_id") % 10 == 7))


def load_fact_events_partitioned_replay(spark: SparkSession, base: str, run_ts1=None, run_ts2=None,
                                        job_id: str = "1.0.0.0.DTM_EVENTS") -> DataFrame:
    """Move some sales of the monthly fact by 31 days and list the months rewritten."""
    m = _load_by_month(spark, base, L.Stamp(run_ts1 or FIRST_TS, job_id))
    return shift_sales(m.tables["fact_events"], _january_correction(m), 31, L.Stamp(run_ts2 or REPLAY_TS, job_id))


def blocked_sales_salvage(spark: SparkSession, base: str, run_ts=None, job_id=None) -> DataFrame:
    """Load the good sales of deliveries that conflicting rows block; the changes this makes."""
    m = Mart(Workspace(spark))
    feed = _feed(spark, base, "unit_sale_feed")
    stamp = default_stamp("unit_sales", run_ts, job_id)
    m.run("stores", _feed(spark, base, "store_feed"), default_stamp("stores", run_ts))
    m.run("items", _feed(spark, base, "item_feed"), default_stamp("items", run_ts))
    m.run("unit_sales", feed, stamp)
    return salvage_sales(m, C.clean_unit_sales(feed).rows, stamp)


def store_day_performance(spark: SparkSession, base: str) -> DataFrame:
    """Load both facts, then compare units sold with tickets for every store and day."""
    m = Mart(Workspace(spark))
    for feed, table in (("stores", "store_feed"), ("items", "item_feed"), ("unit_sales", "unit_sale_feed"),
                        ("transactions", "transaction_feed")):
        m.run(feed, _feed(spark, base, table), default_stamp(feed))
    return R.store_day_performance(m.table("fact_events"), m.table("fact_transactions"), m.table("dim_stores"))


def holiday_sales_lift(spark: SparkSession, base: str) -> DataFrame:
    """Load sales and calendar, then compare each item family's sales on holidays with ordinary days."""
    m = Mart(Workspace(spark))
    for feed, table in (("stores", "store_feed"), ("items", "item_feed"), ("holidays", "holiday_feed"),
                        ("unit_sales", "unit_sale_feed")):
        m.run(feed, _feed(spark, base, table), default_stamp(feed))
    return R.holiday_sales_lift(m.table("fact_events"), m.table("dim_date"), m.table("dim_items"))


def month_close_restatement(spark: SparkSession, base: str, close_days: int = 10) -> DataFrame:
    """How late, corrected and moved sales changed each month's figures after it was closed."""
    sales = C.clean_unit_sales(_feed(spark, base, "unit_sale_feed")).rows
    versions = L.sale_versions(sales, _stores(spark, base), _items(spark, base), default_stamp("unit_sales")).versions
    return R.month_close_restatement(versions, close_days)


def weekly_sales_trend(spark: SparkSession, base: str) -> DataFrame:
    """Load the sales, then follow each item family's weekly sales in every store."""
    m = Mart(Workspace(spark))
    for feed in ("stores", "items", "unit_sales"):
        m.run(feed, _feed(spark, base, FEED_TABLES[feed]), default_stamp(feed))
    return R.weekly_sales_trend(m.table("fact_events"), m.table("dim_items"))


def load_fact_transactions_overflow(spark: SparkSession, base: str, run_ts=None, job_id=None) -> DataFrame:
    """Load the counts of ticket machines; a delivery with a daily total over 13 digits fails whole."""
    m = Mart(Workspace(spark))
    m.run("stores", _feed(spark, base, "store_feed"), default_stamp("stores", run_ts))
    m.run("transactions", _feed(spark, base, "large_count_feed"), default_stamp("transactions", run_ts, job_id))
    return m.table("fact_transactions")


def monthly_load_after_crash(spark: SparkSession, base: str, run_ts1=None, run_ts2=None,
                             job_id: str = "1.0.0.0.DTM_EVENTS") -> DataFrame:
    """Break off a correction of the monthly fact halfway, then finish it; the months as readers see them both times."""
    m = _load_by_month(spark, base, L.Stamp(run_ts1 or FIRST_TS, job_id))
    fact, stamp, name = m.tables["fact_events"], L.Stamp(run_ts2 or REPLAY_TS, job_id), STEPS["unit_sales"][1][1]
    moved = materialize(shifted(m.table("fact_events"), _january_correction(m), 31))
    load = lambda: merge_into(fact, correction(moved, stamp), ["src_id"], SALE_VALUES)

    def seen(phase: str, came: DataFrame) -> DataFrame:
        months = m.table("fact_events").groupBy(month_of().alias("month")).agg(
            F.count(F.lit(1)).alias("sale_rows"), F.coalesce(F.sum("unit_sales"), F.lit(0)).cast("decimal(25,5)").alias("units"))
        moved_in = came.where(F.col("old_month") != month_of()).groupBy(month_of().alias("month")).agg(F.count(F.lit(1)).alias("moved_in"))
        return materialize(months.join(moved_in, "month", "left").select(
            F.lit(phase).alias("phase"), "month", "sale_rows", "units", F.coalesce("moved_in", F.lit(0)).alias("moved_in")))

    m.log.start(job_id, name)
    fact.write_parts(load().merged.where(month_of() % 2 == 0))  # the process dies here: the even months are written
    stopped = seen("stopped", moved.where(F.lit(False)))
    m.log.start(job_id, name)
    store_changes(fact, load())
    m.log.end(job_id, name)
    return stopped.unionByName(seen("finished", moved))
