"""Integrity checks the mart's keys are meant to satisfy.

Parquet tables enforce no primary, unique, NOT NULL or foreign keys, so the
declared constraints are checked here as a report: one row per (table,
check) with the number of violating rows, zero included.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.lookup import UNKNOWN_KEY
from starmart.operators.materialize import materialize


# Keys of each table: its primary key, then other keys and what is checked of them.
KEYS = {
    "dim_date": {"date_id": ("pk_duplicate", "pk_null")},
    "dim_items": {"items_id": ("pk_duplicate", "pk_null"), "item_nbr": ("nk_duplicate",)},
    "dim_stores": {"stores_id": ("pk_duplicate", "pk_null"), "store_nbr": ("nk_duplicate",)},
    "fact_transactions": {"transactions_id": ("pk_duplicate", "pk_null"), "date_id": ("fk_date",),
                          "stores_id": ("fk_store", "unknown_store")},
    "fact_events": {"events_id": ("pk_duplicate", "pk_null"), "date_id": ("fk_date",),
                    "stores_id": ("fk_store", "unknown_store"), "items_id": ("fk_item", "unknown_item")},
}


def constraint_report(*tables: DataFrame) -> DataFrame:
    """Violations of every check in ``KEYS``; the tables come in its order.

    Each table is read once: the values of all its keys are counted together, which combines
    repeated values before the shuffle, and every check follows from these counts.  A foreign key
    has the name of the primary key it refers to; -1 stands for an unknown store or item.
    """
    spark = tables[0].sparkSession
    counts = materialize(reduce(DataFrame.unionByName, [
        table.select(F.inline(F.array(*[
            F.struct(F.lit(key).alias("key"), F.col(key).cast("bigint").alias("value")) for key in keys])))
        .groupBy("key", "value").agg(F.count(F.lit(1)).alias("n")).withColumn("table_name", F.lit(name))
        for (name, keys), table in zip(KEYS.items(), tables, strict=True)]))
    primary = counts.where(F.col("table_name").startswith("dim_") & F.col("value").isNotNull()).select(
        "key", "value", F.lit(True).alias("_known"))
    value, rows = F.col("value"), lambda which: F.sum(F.when(which, F.col("n")).otherwise(0))
    repeated, unknown = rows(value.isNotNull() & (F.col("n") > 1)), rows(value == UNKNOWN_KEY)
    orphans = lambda which: rows(F.col("_known").isNull() & which)
    found = counts.join(primary, ["key", "value"], "left").groupBy("table_name", "key").agg(F.map_from_arrays(
        F.array(*map(F.lit, ("pk_duplicate", "nk_duplicate", "pk_null", "fk_date", "fk_store", "fk_item", "unknown_store", "unknown_item"))),
        F.array(repeated, repeated, rows(value.isNull()), orphans(F.lit(True)), orphans(value != UNKNOWN_KEY),
                orphans(value != UNKNOWN_KEY), unknown, unknown)).alias("violations"))
    checks = spark.createDataFrame([(name, key, check) for name, keys in KEYS.items() for key, found in keys.items() for check in found],
                                   "table_name string, key string, check_name string")
    return checks.join(found, ["table_name", "key"], "left").select(
        "table_name", "check_name", F.coalesce(F.col("violations")[F.col("check_name")], F.lit(0)).cast("bigint").alias("violations"))


def column_profile(name: str, table: DataFrame) -> DataFrame:
    """Rows, NULLs, distinct values and longest text of every column of a table.

    The table is read once: its cells are counted by (column, value), which
    combines repeated values before the shuffle, and the counts by column.
    """
    fields = table.schema.fields
    texts = [i + 1 for i, f in enumerate(fields) if f.dataType.typeName() == "string"]
    columns = table.sparkSession.createDataFrame(
        [(name, f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(fields)],
        "table_name string, column_name string, position int, data_type string")
    cells = table.select(F.posexplode(F.array(*[F.col(f.name).cast("string") for f in fields])).alias("_at", "_value"))
    values = cells.groupBy((F.col("_at") + 1).alias("position"), "_value").agg(F.count(F.lit(1)).alias("_rows"))
    counts = values.groupBy("position").agg(
        F.sum("_rows").alias("row_count"),
        F.sum(F.when(F.col("_value").isNull(), F.col("_rows"))).alias("null_count"),
        F.count("_value").alias("distinct_count"),
        F.max(F.when(F.col("position").isin(texts), F.length("_value"))).alias("max_length"),
    )
    return columns.join(counts, "position", "left").select(
        "table_name", "column_name", "position", "data_type",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("row_count", "null_count", "distinct_count")], "max_length")
