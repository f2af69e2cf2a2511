"""Gap-free integer keys in a given order, without a single-partition window.

A global ``row_number()`` moves every row into one task.  Instead the rows
are range-partitioned by the sort order (Spark samples the boundaries, so a
hot value of the leading column is split over many tasks as long as the full
order is unique), the position inside each partition is read from
``monotonically_increasing_id`` (partition index in the upper bits, record
number in the lower 33 bits), and each partition adds the row count of all
partitions before it.  The sorted rows are written once first so that a lost
executor re-reads the same numbering instead of recomputing it.  Only one row per partition reaches
the broadcast offset table, so its size is bounded by the partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.materialize import materialize

_RECORD_BITS = 33


def assign_sequence(df: DataFrame, order: list, name: str, base: Column | int = 0) -> DataFrame:
    """Add ``name`` = base + 1..n following ``order`` (which must be a total order).

    ``base`` may be an integer or a one-row aggregate column expression
    evaluated separately by the caller; pass an int for clarity.
    """
    sorted_rows = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    frozen = materialize(sorted_rows)
    part = F.shiftright(F.col("_mid"), _RECORD_BITS)
    counts = frozen.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    local = F.col("_mid").bitwiseAND(F.lit((1 << _RECORD_BITS) - 1))
    base_col = base if isinstance(base, Column) else F.lit(base)
    return (
        frozen.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (base_col + F.col("_offset") + local + 1).cast("bigint"))
        .drop("_part", "_offset", "_mid")
    )
