"""Joins on keys that a large share of all rows may have."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is common if it has more than one in so many rows, so there are fewer common keys than this.
COMMON_KEYS = 4096
#: Keys of fewer rows are never split.
LEAST_ROWS = 256


def join_common(rows: DataFrame, table: DataFrame, counts: DataFrame, keys: list[str], total: int, by: list[str]) -> DataFrame:
    """Inner join of ``rows`` with ``table`` on ``keys``, with the rows of common keys dealt over many tasks.

    ``counts`` says how ``often`` each key occurs in ``rows``, and ``total`` is the sum of that or
    more.  The rows of a common key are split into parts by the hash of the columns ``by``, and its
    rows in ``table`` are copied once for each part.  Only the common keys are broadcast.
    """
    part = max(LEAST_ROWS, total // COMMON_KEYS)
    common = F.broadcast(counts.where(F.col("often") > part).select(*keys, F.ceil(F.col("often") / part).cast("int").alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    dealt = rows.join(common, keys, "left").withColumn("_part", F.pmod(F.xxhash64(*by), parts).cast("int")).drop("_parts")
    copied = table.join(common, keys, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts")
    return dealt.join(copied, [*keys, "_part"]).drop("_part")
