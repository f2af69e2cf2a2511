"""Running the feed jobs against a workspace: stage, load, quarantine and log.

A feed job takes raw delivered rows of one feed and

1. *stage step* -- cleans them, appends the typed rows to the feed's managed
   stage table and the rejects to the quarantine table;
2. *target step* -- applies every delivery waiting in the stage to the mart
   table in delivery order (see :mod:`starmart.plans.loads`), writes the
   months of a fact in which rows changed (or the whole dimension), lists
   conflicting versions in the conflict quarantine and empties the stage but
   for the deliveries that those versions block.

Each step logs a start for every delivery before its work begins, and an end
after it.  If the target step raises, the stage is kept, the steps are logged
as failed with the error text, and the error propagates; a retry loads from
the kept stage without appending the batch again.  A process that dies leaves
its steps open until the retry ends them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.audit import EVENT_SCHEMA, STEPS, ProcessLog, now
from starmart.operators.materialize import materialize
from starmart.operators.merge import Applied
from starmart.plans import clean as C
from starmart.plans import loads as L
from starmart.plans.partitioned import SALE_VALUES, TOTAL_VALUES, merge_into, month_of, store_changes
from starmart.session import Workspace
from starmart.sources.feeds import deliveries
from starmart.sources.tables import append_managed, read_or_empty, table_exists, truncate
from starmart.sources.versions import VersionedTable


class LoadFailed(RuntimeError):
    """A target step that failed; the stage was kept."""


@dataclass
class FeedSpec:
    feed: str
    stage_table: str
    stage_schema: str
    mart_table: str
    mart_schema: str
    keys: list[str]
    clean: Callable[[DataFrame], C.Cleaned]


FEEDS = {
    "items": FeedSpec("items", "tmp_items", L.STAGE_ITEMS, "dim_items", L.DIM_ITEMS, ["item_nbr"], C.clean_items),
    "stores": FeedSpec("stores", "tmp_stores", L.STAGE_STORES, "dim_stores", L.DIM_STORES, ["store_nbr"],
                       C.clean_stores),
    "holidays": FeedSpec("holidays", "tmp_holidays_events", L.STAGE_HOLIDAYS, "dim_date", L.DIM_DATE,
                         ["date_id"], C.clean_holidays),
    "transactions": FeedSpec("transactions", "tmp_transactions", L.STAGE_TRANSACTIONS, "fact_transactions",
                             L.FACT_TRANSACTIONS, ["date_id", "store_nbr"], C.clean_transactions),
    "unit_sales": FeedSpec("unit_sales", "tmp_all_events", L.STAGE_SALES, "fact_events", L.FACT_EVENTS,
                           ["src_id"], C.clean_unit_sales),
}
MART_ORDER = ["holidays", "items", "stores", "transactions", "unit_sales"]
SURROGATES = {"dim_items": "items_id", "dim_stores": "stores_id", "fact_transactions": "transactions_id", "fact_events": "events_id"}
BLOCKED = {"transactions": "a daily total has more than 13 digits"}  # other feeds: see target_step

REJECTS_SCHEMA = ("feed string, delivery_id bigint, row_no int, column_name string, value string, "
                  "reason string")
CONFLICTS_SCHEMA = "feed string, delivery_id bigint, natural_key bigint, versions bigint, row_count bigint"


@dataclass
class LoadResult:
    feed: str
    applied: Applied | None
    blocked: DataFrame          # delivery_id of deliveries blocked by conflicts
    read_counts: DataFrame | None     # delivery_id, rows_read, rows_rejected, rows_staged
    summary: DataFrame | None = None  # delivery_id, keys_inserted, keys_updated, keys_unchanged


class Mart:
    """The stage, mart and log tables of one workspace, and the feed jobs over them."""

    def __init__(self, ws: Workspace):
        self.ws = ws
        self.spark: SparkSession = ws.spark
        self.log = ProcessLog(self.spark, ws.meta)
        self._read: dict[str, DataFrame] = {}  # per feed, the deliveries of the last stage step
        self.tables: dict[str, VersionedTable] = {}
        for spec in FEEDS.values():
            name = spec.mart_table
            # a sale's id doesn't tell its month, a total's date does
            self.tables[name] = VersionedTable(
                self.spark, ws.path("mart", name), spec.mart_schema, SURROGATES.get(name),
                part=month_of() if name.startswith("fact_") else None, key="src_id" if name == "fact_events" else None,
                view=self.mart_name(name))

    def create_tables(self) -> None:
        """Create every stage, quarantine, mart and log table with its declared columns, or empty those that exist."""
        for spec in FEEDS.values():
            self._create(f"{self.ws.stage}.{spec.stage_table}", spec.stage_schema)
            self.tables[spec.mart_table].replace(self.spark.createDataFrame([], spec.mart_schema))
        self._create(f"{self.ws.stage}.rejects", REJECTS_SCHEMA)
        self._create(f"{self.ws.stage}.conflicts", CONFLICTS_SCHEMA)
        self._create(self.log.table, EVENT_SCHEMA)

    def _create(self, name: str, schema: str) -> None:
        """An empty table; one that was declared with other columns is given up for a new one."""
        declared = self.spark.createDataFrame([], schema).schema
        if table_exists(self.spark, name) and [(f.name, f.dataType) for f in self.spark.table(name).schema] != [
                (f.name, f.dataType) for f in declared]:
            self.spark.sql(f"DROP TABLE {name}")
        truncate(self.spark, name)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet")

    # -- table access ---------------------------------------------------
    def mart_name(self, table: str) -> str:
        return f"{self.ws.mart}.{table}"

    def stage_name(self, feed: str) -> str:
        return f"{self.ws.stage}.{FEEDS[feed].stage_table}"

    def table(self, table: str) -> DataFrame:
        """A mart table, empty when not loaded yet."""
        return self.tables[table].read()

    def staged(self, feed: str) -> DataFrame:
        return read_or_empty(self.spark, self.stage_name(feed), FEEDS[feed].stage_schema)

    def rejects(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.ws.stage}.rejects", REJECTS_SCHEMA)

    def conflicts(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.ws.stage}.conflicts", CONFLICTS_SCHEMA)

    def write(self, table: str, df: DataFrame) -> None:
        """Make ``df`` the whole content of a mart table."""
        self.tables[table].replace(df, in_place=self.tables[table].held_parts(df)[1])

    # -- the two steps ----------------------------------------------------
    def stage_step(self, feed: str, raw: DataFrame, clean: Callable[[DataFrame], C.Cleaned] | None = None) -> DataFrame:
        """Clean ``raw``, append it to the stage and quarantine its rejects.

        ``clean`` replaces the feed's own cleaning for files of another
        format.  Returns per-delivery counts: delivery_id, received_at,
        rows_read, rows_rejected, rows_staged.
        """
        spec = FEEDS[feed]
        job, name = STEPS[feed][0]
        header = F.col("line_no").eqNullSafe(1) if "line_no" in raw.columns else F.lit(False)
        read = materialize(raw.groupBy("delivery_id", "received_at").agg(F.count(F.when(~header, 1)).alias("rows_read")))
        self._read[feed] = read
        self.log.start_steps(read, L.job_id_of(job), name)
        if table_exists(self.spark, self.stage_name(feed)):
            raw = self._not_waiting(feed, raw, read)
        cleaned = (clean or spec.clean)(raw)
        append_managed(cleaned.rows.select(*L.columns_of(spec.stage_schema)), self.stage_name(feed))
        append_managed(cleaned.rejects.select(*L.columns_of(REJECTS_SCHEMA)), f"{self.ws.stage}.rejects")
        staged = self.staged(feed).groupBy("delivery_id").agg(F.count(F.lit(1)).alias("_staged"))
        rows_staged = F.coalesce("_staged", F.lit(0))
        counts = materialize(read.join(staged, "delivery_id", "left").select(
            "delivery_id", "received_at", "rows_read", (F.col("rows_read") - rows_staged).alias("rows_rejected"),
            rows_staged.alias("rows_staged")))
        self.log.end_steps(read, L.job_id_of(job), name)
        return counts

    def _not_waiting(self, feed: str, raw: DataFrame, read: DataFrame) -> DataFrame:
        """Leave out deliveries whose rows still wait in the stage because their load failed.

        A new version of a delivery that conflicting rows blocked replaces the staged one.
        """
        staged = self.staged(feed)
        blocked = self.conflicts().where(F.col("feed") == feed).select("delivery_id")
        waiting = materialize(deliveries(staged).join(read, "delivery_id", "left_semi"))
        resent = waiting.join(blocked, "delivery_id", "left_semi")
        if not resent.isEmpty():
            self._keep_staged(feed, staged.join(resent, "delivery_id", "left_anti"))
            waiting = waiting.join(blocked, "delivery_id", "left_anti")
        return raw.join(waiting, "delivery_id", "left_anti")

    def _keep_staged(self, feed: str, rows: DataFrame) -> None:
        """Empty the stage of a feed but for ``rows``, which are read from it."""
        kept = materialize(rows.select(*L.columns_of(FEEDS[feed].stage_schema)))
        truncate(self.spark, self.stage_name(feed))
        append_managed(kept, self.stage_name(feed))

    def target_step(self, feed: str, stamp: L.Stamp, fail: str | None = None,
                    as_of: bool = False, dims: dict | None = None, summarize: bool = False,
                    before_write: Callable[[Applied], None] | None = None, failing: DataFrame | None = None,
                    batch: tuple[str, int] | None = None) -> LoadResult:
        """Apply the stage to the mart table; see the module doc for failure handling.

        ``fail`` makes the load of the ``failing`` deliveries (default: all) fail with this text.
        ``batch`` is the stream and micro-batch to note in the table's new version.
        """
        spec = FEEDS[feed]
        job, name = STEPS[feed][1]
        job = L.job_id_of(job)
        staged = self.staged(feed)
        pending = deliveries(staged)
        if feed in self._read:  # also the deliveries whose rows were all rejected
            pending = pending.union(deliveries(self._read[feed])).distinct()
        if failing is not None:
            pending = pending.join(failing.select("delivery_id"), "delivery_id", "left_semi")
        pending = materialize(pending)
        self.log.start_steps(pending, job, name)
        try:
            if fail:
                raise LoadFailed(fail)
            applied, conflicts, rejects = self._apply(feed, staged, stamp, as_of, dims or {})
            summary = None
            if summarize:
                summary = materialize(applied.row_actions.groupBy("delivery_id").agg(
                    *[F.count(F.when(F.col("action") == a, 1)).alias(f"keys_{n}")
                      for a, n in (("insert", "inserted"), ("update", "updated"), ("unchanged", "unchanged"))]
                ))
            if before_write is not None:
                before_write(applied)
            store_changes(self.tables[spec.mart_table], applied, batch)
            blocked = materialize(conflicts.select("delivery_id").distinct())
            if blocked.isEmpty():
                truncate(self.spark, self.stage_name(feed))
            else:
                listed = self.conflicts().where(F.col("feed") == feed)
                if rejects is not None:
                    append_managed(rejects.join(listed, "delivery_id", "left_anti").select(*L.columns_of(REJECTS_SCHEMA)),
                                   f"{self.ws.stage}.rejects")
                append_managed(conflicts.join(listed, ["delivery_id", "natural_key"], "left_anti")
                               .select(*L.columns_of(CONFLICTS_SCHEMA)), f"{self.ws.stage}.conflicts")
                self._keep_staged(feed, staged.join(blocked, "delivery_id", "left_semi"))
        except Exception as exc:  # the stage is kept; log and re-raise
            self.log.end_steps(pending, job, name, "failed", f"{type(exc).__name__}: {exc}")
            raise
        self._read.pop(feed, None)
        ended = pending.join(blocked.withColumn("_blocked", F.lit(True)), "delivery_id", "left")
        is_blocked = F.col("_blocked").isNotNull()
        self.log.end_steps(ended, job, name, F.when(is_blocked, "failed").otherwise("succeeded"),
                           F.when(is_blocked, BLOCKED.get(feed, "conflicting rows for one merge key")))
        return LoadResult(feed, applied, blocked, None, summary)

    def _apply(self, feed: str, staged: DataFrame, stamp: L.Stamp, as_of: bool, dims: dict):
        """The applied versions, the keys that block their delivery, and rejects to list with them."""
        table = self.tables[FEEDS[feed].mart_table]
        none, rejects = self.spark.createDataFrame([], CONFLICTS_SCHEMA), None
        if feed == "holidays":
            return L.load_calendar(table.read(), staged, stamp), none, None
        stores = dims.get("stores", self.table("dim_stores")) if feed in ("transactions", "unit_sales") else None
        if feed == "items":
            applied, vs = L.load_items(table.read(), staged, stamp, table.version()["last_id"])
        elif feed == "stores":
            applied, vs = L.load_stores(table.read(), staged, stamp, table.version()["last_id"])
        elif feed == "transactions":
            vs = L.transaction_versions(staged, stores, stamp, as_of)
            applied, rejects = merge_into(table, vs.versions, ["date_id", "store_nbr"], TOTAL_VALUES), vs.conflicts
        else:
            vs = L.sale_versions(staged, stores, dims.get("items", self.table("dim_items")), stamp, as_of, copies=True)
            applied = merge_into(table, vs.versions, ["src_id"], SALE_VALUES)
        key = {"items": "item_nbr", "stores": "store_nbr", "transactions": "store_nbr", "unit_sales": "id"}[feed]
        conflicts = vs.conflicts.select(
            F.lit(feed).alias("feed"), "delivery_id", F.col(key).alias("natural_key"), "versions", "row_count")
        return applied, conflicts, rejects

    # -- whole feed jobs ----------------------------------------------------
    def run(self, feed: str, raw: DataFrame, stamp: L.Stamp, clean: Callable[[DataFrame], C.Cleaned] | None = None,
            **kw) -> LoadResult:
        """Stage step then target step for the deliveries in ``raw``."""
        counts = self.stage_step(feed, raw, clean)
        result = self.target_step(feed, stamp, **kw)
        result.read_counts = counts
        return result


def default_stamp(feed: str, run_ts: dt.datetime | None = None, job_id: str | None = None) -> L.Stamp:
    """The stamp of a feed's load: the current time unless ``run_ts`` is given."""
    _, (job, _) = STEPS[feed]
    return L.Stamp(run_ts or now(), job_id or L.job_id_of(job))
