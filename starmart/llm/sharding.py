"""Rendezvous hashing of record keys over weighted shards, in DataFrame functions alone.

Every shard draws a score from the hash of the record's key and the shard's number, and the
best score wins.  A shard's scores do not depend on the other shards, so one more shard takes
over the rows that it wins and moves none between the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _score(key: Column, shard: int, weight: float) -> Column:
    """-ln(u) / weight with u uniform in (0, 1): the smallest wins with a chance in proportion to the weight."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(1 << 53)
    return F.struct((-F.log(uniform) / weight).alias("score"), F.lit(shard).alias("shard"))


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) that wins ``key``.  All null keys go to one shard."""
    if not weights or min(weights) <= 0:
        raise ValueError("Every shard needs a weight above 0.")
    scores = [_score(key, shard, weight) for shard, weight in enumerate(weights)]
    return (F.least(*scores) if len(scores) > 1 else scores[0])["shard"]


def number_slots(rows: DataFrame, shard: str, key: str, slot: str = "slot", blocks: int = 512) -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    A shard's rows are first numbered inside ``blocks`` parts picked by the key's hash, so no
    task has to sort a whole shard; the parts' row counts, at most shards x blocks numbers,
    then shift the parts behind each other.
    """
    block = f"_{slot}_block"
    rows = rows.withColumn(block, F.pmod(F.xxhash64(F.col(key), F.lit(-1)), F.lit(blocks)).cast("int"))
    before = Window.partitionBy(shard).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(shard, block).agg(F.count(F.lit(1)).alias("_rows"))
    starts = counts.select(shard, block, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(shard, block).orderBy(key)) - 1
    return (rows.withColumn("_inside", inside)
            .join(F.broadcast(starts), [shard, block])
            .withColumn(slot, (F.col("_start") + F.col("_inside")).cast("bigint"))
            .drop(block, "_start", "_inside"))


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Put documents into shards of equal weight by ``doc_id``, with each row's place in its shard.

    ``size`` is the text's UTF-8 bytes plus the 8 bytes of the key; a null text has none and
    the checksum of an empty one.  Repeated rows share a shard and get slots of their own; an
    empty table gives no rows.  ``grown_shard`` is the shard after one more has been added.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    weights = [1.0] * shards
    key = F.col("doc_id")
    best = F.least(*(_score(key, shard, weight) for shard, weight in enumerate(weights)))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
        best.alias("_best"),
    ).select(
        "doc_id", "size", "text_crc32", "law", F.col("_best.shard").alias("shard"),
        F.least("_best", _score(key, shards, 1.0))["shard"].alias("grown_shard"),
    )
    return number_slots(rows, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
