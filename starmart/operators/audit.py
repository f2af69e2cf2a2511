"""Process log: append-only step events and a view that pairs starts with ends.

Every step appends a 'start' event and later an 'end' event with a status
and, on failure, the error text.  Events are never updated in place.  An end closes every
step of its job id and name that is still open, also those of other deliveries whose process
died: it appends one event for each, which names the start that it ``closes``.  Pairing
starts with ends is then a join on the number of the start.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import time_literal
from starmart.sources.tables import append_managed, read_or_empty

EVENT_SCHEMA = (
    "log_id bigint, job_id string, job_name string, event string, event_ts timestamp_ntz, "
    "status string, error string, delivery_id bigint, closes bigint"
)
LEFT_OPEN = "the process ended before this step did"
EVENTS_TABLE = "process_log_events"
LOG_VIEW = "process_logs"
LOG_COLUMNS = ["log_id", "job_id", "job_name", "t_start_timestamp", "t_end_timestamp", "status", "error"]

# Job ids and names of the stage and target steps of each feed.
JOB_PREFIX = "1.0.0.0."
STEPS = {
    "items": (("STG_ITEMS", "stage_tmp_items"), ("DTM_ITEMS", "target_dim_items")),
    "stores": (("STG_STORES", "stage_tmp_stores"), ("DTM_STORES", "target_dim_stores")),
    "holidays": (("STG_HOLIDAYS_EVENTS", "stage_tmp_holidays_events"), ("DTM_DATE", "target_dim_date")),
    "transactions": (("STG_TRANSACTIONS", "stage_tmp_transactions"), ("DTM_TRANSACTIONS", "target_fact_transactions")),
    "unit_sales": (("STG_EVENTS", "stage_tmp_events"), ("DTM_EVENTS", "target_fact_events")),
}


def now() -> dt.datetime:
    """The current UTC time without a zone, at microsecond precision."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class ProcessLog:
    """The log of one workspace database."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.table = f"{database}.{EVENTS_TABLE}"
        self.view = f"{database}.{LOG_VIEW}"

    def events(self) -> DataFrame:
        return read_or_empty(self.spark, self.table, EVENT_SCHEMA)

    def append(self, events: DataFrame) -> None:
        """Append events, which have the event columns except log_id.

        Ids are unique and grow from one append to the next, with gaps.
        """
        last = self.events().select(F.coalesce(F.max("log_id"), F.lit(0)).alias("m")).first()["m"]
        cols = [c.split(" ")[0] for c in EVENT_SCHEMA.split(", ")]
        numbered = events.withColumn("log_id", F.lit(last + 1).cast("bigint") + F.monotonically_increasing_id())
        append_managed(numbered.select(*cols), self.table)
        if not self.spark.catalog.tableExists(self.view):
            self._define_view()

    def start_steps(self, deliveries: DataFrame, job_id: str, job_name: str) -> None:
        """Open one step for each row of ``deliveries`` (delivery_id); call it before the work begins."""
        none = F.lit(None).cast("string")
        self.append(_events(deliveries, job_id, job_name, "start", none, none))

    def end_steps(self, deliveries: DataFrame, job_id: str, job_name: str, status: Column | str = "succeeded",
                  error: Column | str | None = None) -> None:
        """Close every open step of this job id and name.

        Steps of ``deliveries`` get ``status`` and ``error``, which may depend on the row.  Any others
        were left behind by a process that died, and have failed.
        """
        status, error = (c if isinstance(c, Column) else F.lit(c).cast("string") for c in (status, error))
        events = self.events().where((F.col("job_id") == job_id) & (F.col("job_name") == job_name))
        still_open = events.where("event = 'start'").join(
            events.where("event = 'end'").select(F.col("closes").alias("log_id")), "log_id", "left_anti")
        ended = deliveries.select(F.col("delivery_id").alias("_ended"), status.alias("_status"), error.alias("_error"))
        own = F.col("_status").isNotNull()
        rows = still_open.select("delivery_id", F.col("log_id").alias("closes")).join(
            ended, F.col("delivery_id").eqNullSafe(F.col("_ended")), "left").select(
            "delivery_id", "closes", F.when(own, F.col("_status")).otherwise("failed").alias("_status"),
            F.when(own, F.col("_error")).otherwise(LEFT_OPEN).alias("_error"))
        self.append(_events(rows, job_id, job_name, "end", F.col("_status"), F.col("_error"), F.col("closes")))

    def start(self, job_id: str, job_name: str) -> None:
        """Open a step that belongs to no delivery."""
        self.start_steps(self._no_delivery(), job_id, job_name)

    def end(self, job_id: str, job_name: str, status: str = "succeeded", error: str | None = None) -> None:
        """Close every open step of this job id and name; those that belong to no delivery get the status."""
        self.end_steps(self._no_delivery(), job_id, job_name, status, error)

    def _no_delivery(self) -> DataFrame:
        return self.spark.range(1).select(F.lit(None).cast("bigint").alias("delivery_id"))

    def _define_view(self) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.view} AS {log_view_sql(self.table)}")

    def steps(self) -> DataFrame:
        """One row per started step with its closing end, status and error."""
        return pair_steps(self.events())


def _events(deliveries: DataFrame, job_id: str, job_name: str, event: str, status: Column, error: Column,
            closes: Column | None = None) -> DataFrame:
    return deliveries.select(
        F.lit(job_id).alias("job_id"), F.lit(job_name).alias("job_name"), F.lit(event).alias("event"),
        time_literal(now()).alias("event_ts"), status.alias("status"), error.alias("error"), "delivery_id",
        (F.lit(None).cast("bigint") if closes is None else closes).alias("closes"),
    )


def pair_steps(events: DataFrame) -> DataFrame:
    """Each start event with the end event that closes it."""
    ends = events.where("event = 'end'").select(
        F.col("closes").alias("log_id"), F.col("event_ts").alias("t_end_timestamp"), F.col("status").alias("_status"),
        F.col("error").alias("_error"))
    return events.where("event = 'start'").join(ends, "log_id", "left").select(
        "log_id", "job_id", "job_name", F.col("event_ts").alias("t_start_timestamp"), "t_end_timestamp",
        F.col("_status").alias("status"), F.col("_error").alias("error"), "delivery_id")


def log_view_sql(events_table: str) -> str:
    """SQL of the log view over the events table."""
    return f"""
    SELECT s.log_id, s.job_id, s.job_name, s.event_ts AS t_start_timestamp, e.event_ts AS t_end_timestamp,
           e.status, e.error, s.delivery_id
    FROM {events_table} s LEFT JOIN {events_table} e ON e.closes = s.log_id AND e.event = 'end'
    WHERE s.event = 'start'
    """
