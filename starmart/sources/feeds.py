"""The five raw retail feeds and the storage notifications, as Spark tables.

Each feed is a table of delivered rows: every row carries the ``delivery_id``
of the file it came from and the file's ``received_at``.  Deliveries apply in
``received_at`` order, ties broken by ``delivery_id``; :func:`with_order` adds
that order as one sortable column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import time_literal

FEED_TABLES = ("item_feed", "store_feed", "holiday_feed", "transaction_feed", "unit_sale_feed")
ARRIVALS_TABLE = "file_arrivals"

ORDER = "_ord"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def batch_order(moment: dt.datetime) -> Column:
    """The order value of a batch that is built from the mart itself, not delivered."""
    return F.struct(F.lit(1).alias("phase"), time_literal(moment).alias("received_at"),
                    F.lit(None).cast("bigint").alias("delivery_id"), F.lit(0).alias("rep"))


def with_order(df: DataFrame, rep: int | Column = 0) -> DataFrame:
    """Add the delivery order column to rows that carry received_at and delivery_id."""
    r = rep if isinstance(rep, Column) else F.lit(rep)
    return df.withColumn(
        ORDER,
        F.struct(
            F.lit(1).alias("phase"),
            F.col("received_at").alias("received_at"),
            F.col("delivery_id").alias("delivery_id"),
            r.cast("int").alias("rep"),
        ),
    )


def target_order() -> Column:
    """The order value of rows already in a target: before every delivery."""
    return F.struct(
        F.lit(0).alias("phase"),
        F.lit(None).cast("timestamp_ntz").alias("received_at"),
        F.lit(None).cast("bigint").alias("delivery_id"),
        F.lit(0).alias("rep"),
    )


def deliveries(df: DataFrame) -> DataFrame:
    """Distinct (delivery_id, received_at) of a feed, one row per delivery."""
    return df.select("delivery_id", "received_at").distinct()


def last_delivery(df: DataFrame):
    """The (received_at, delivery_id) of the latest delivery, as a Row, or None."""
    row = df.select(F.max(F.struct("received_at", "delivery_id")).alias("m")).first()
    return None if row is None or row["m"] is None else row["m"]


def split_last(df: DataFrame):
    """(earlier deliveries, the last delivery) of a feed."""
    last = last_delivery(df)
    if last is None:
        return df, df.where(F.lit(False))
    is_last = (F.col("received_at") == time_literal(last["received_at"])) & (F.col("delivery_id") == F.lit(last["delivery_id"]))
    return df.where(~is_last), df.where(is_last)
