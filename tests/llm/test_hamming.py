import random

from pyspark.sql import functions as F

from starmart.llm import hamming


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hamming, "SHARD_ROWS", 100)
    monkeypatch.setattr(hamming, "BLOCK_QUERIES", 7)
    rng = random.Random(4)
    codes = [rng.getrandbits(64) - (1 << 63) for _ in range(8)]
    codes = [codes[i % 8] ^ (rng.getrandbits(62) & rng.getrandbits(62) & rng.getrandbits(62) if i % 3 else 0) for i in range(400)]
    signed = lambda word: word - (1 << 64) if word >> 63 else word
    codes = [[signed(code & ((1 << 64) - 1)), rng.getrandbits(3)] for code in codes]
    rows = list(enumerate(codes))
    table = spark.createDataFrame([*rows, (900, None)], "id bigint, code array<bigint>")
    got = {}
    for row in hamming.nearest_codes(table, table.where("id % 20 = 0"), k=6).orderBy("rank").collect():
        got.setdefault(row.query_id, []).append((row.distance, row.id))
    far = lambda a, b: sum(((x ^ y) & ((1 << 64) - 1)).bit_count() for x, y in zip(a, b))
    assert got == {i: sorted((far(code, other), j) for j, other in rows if j != i)[:6] for i, code in rows if i % 20 == 0}


def test_few_rows_and_codes(spark):
    rows = [(1, [1.0, -1.0] * 32), (2, [1.0, float("nan")] * 32), (3, None), (4, [None, 2.0])]
    table = spark.createDataFrame(rows, "id bigint, v array<double>").select("id", hamming.sign_code(F.col("v"), 64).alias("code"))
    assert [row.code for row in table.orderBy("id").collect()] == [[0x5555555555555555], [0x5555555555555555], None, [2]]
    got = hamming.nearest_codes(table, table, k=5).where("query_id = 1").orderBy("rank").collect()
    assert [(row.id, row.distance) for row in got] == [(2, 0), (4, 33)]
    assert hamming.nearest_codes(table.limit(0), table.limit(0)).count() == 0


def test_components_after_the_first_word_count(spark):
    """Vectors that are equal up to component 64 and differ behind it."""
    rows = [(i, [1.0] * 64 + [1.0 if j < i else -1.0 for j in range(30)]) for i in range(30)]
    table = spark.createDataFrame(rows, "id bigint, v array<double>").select("id", hamming.sign_code(F.col("v"), 94).alias("code"))
    got = hamming.nearest_codes(table, table.where("id % 10 = 0"), k=1).collect()
    assert {row.query_id: (row.id, row.distance) for row in got} == {0: (1, 1), 10: (9, 1), 20: (19, 1)}
