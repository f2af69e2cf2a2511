import math
import struct
import zlib
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from starmart.llm.sharding import rendezvous_shard, shard_documents


def test_documents_keep_their_shard_when_one_is_added(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "repeat('é', id % 9) AS text", "5 AS shard")
    rows = shard_documents(docs, 24).collect()
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {24}
    grown = {row.doc_id: row.shard for row in shard_documents(docs, 25).collect()}
    for row in rows:
        text = ("é" * (row.doc_id % 9)).encode()
        assert (row.size, row.text_crc32, row.grown_shard) == (len(text) + 8, zlib.crc32(text), grown[row.doc_id])
    for shard, n in Counter(row.shard for row in rows).items():
        assert 70 < n < 190
        assert sorted(row.slot for row in rows if row.shard == shard) == list(range(n))


def test_the_best_score_wins(spark):
    """Every shard's score of every key, worked out apart from Spark."""
    weights = [1.0, 2.5, 0.5, 1.0]

    def score(key, shard):
        drawn = xxhash.xxh64_intdigest(struct.pack("<i", shard), xxhash.xxh64_intdigest(struct.pack("<q", key), 42))
        return -math.log(((drawn >> 11) + 0.5) / 2**53) / weights[shard]

    rows = spark.range(-500, 500).select("id", rendezvous_shard(F.col("id"), weights).alias("shard")).collect()
    assert all(row.shard == min(range(4), key=lambda shard: score(row.id, shard)) for row in rows)


def test_weights_set_the_shares(spark):
    shards = spark.range(20_000).select(rendezvous_shard(F.col("id"), [1.0, 3.0]).alias("s")).groupBy("s").count()
    assert 2.7 < (sizes := {row["s"]: row["count"] for row in shards.collect()})[1] / sizes[0] < 3.3


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (2, "")], "doc_id bigint, text string")
    rows = shard_documents(docs, 3).collect()
    assert [(row.size, row.text_crc32) for row in rows] == [(8, 0)] * 3
    assert len({(row.shard, row.slot) for row in rows}) == 3
    assert shard_documents(docs.limit(0)).count() == 0
