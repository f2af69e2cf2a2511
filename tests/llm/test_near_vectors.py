import numpy as np

from pyspark.sql import functions as F

from starmart.llm.near_vectors import deal_vectors, link_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def brute_force(rows, cosine):
    """n_links and component_id of every row, by comparing all pairs."""
    good = [(i, np.array(v, dtype=float), label) for i, v, label in rows
            if label is not None and v is not None and None not in v and np.isfinite(v).all() and any(v)]
    links = {i: set() for i, *_ in rows}
    for i, v, label in good:
        for j, w, other in good:
            if i != j and label == other and len(v) == len(w) and v @ w / np.sqrt((v @ v) * (w @ w)) >= cosine:
                links[i].add(j)
    found = {}
    for i in sorted(links):
        todo = [i]
        while todo:
            j = todo.pop()
            if j not in found:
                found[j] = i
                todo += links[j]
    return {i: (len(links[i]), found[i], found[i] == i) for i in links}


def test_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    rows = []
    for i in range(420):
        spread = [0.0, 0.05, 0.15, 0.3][i % 4]
        rows.append((i, (centres[i % 12 if i % 3 else 0] + rng.normal(size=16) * spread).astype("f4").tolist(), [1, 1, 2, None][i % 7 % 4]))
    rows += [(500, None, 1), (501, [0.0] * 16, 1), (502, [float("nan")] + [1.0] * 15, 1), (503, [None] + [1.0] * 15, 1),
             (504, [float("inf")] * 16, 1), (505, [1.0, 2.0], 1), (506, [1.0, 2.0], 1), (507, [], 1), (-3, rows[0][1], 1)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    want = brute_force(rows, 0.93)
    for block_rows in (4096, 50):
        got = link_vectors(vectors, 0.93, block_rows).collect()
        assert {row[0]: tuple(row[1:]) for row in got} == want and len(got) == len(rows)


def test_repeated_and_missing_rows(spark):
    twice = spark.createDataFrame([(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [1.0, 0.01], 1)], SCHEMA)
    assert sorted(map(tuple, link_vectors(twice).collect())) == [(1, 1, 1, True), (2, 1, 1, False)]
    assert link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_groups_that_lie_apart_do_not_meet(spark):
    """Each vector goes to the blocks of its own group, however many groups its label has."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(24, 64))
    rows = [(i, (centres[i % 24] + rng.normal(size=64) * 0.1).astype("f4").tolist(), 1) for i in range(1200)]
    vectors = spark.createDataFrame(rows, SCHEMA).withColumn("size", F.size("embedding"))
    assert deal_vectors(vectors, 0.93, 60).count() == 1200
    linked = link_vectors(vectors, 0.93, 60).collect()
    assert {row["n_links"] for row in linked} == {49} and sum(row["kept"] for row in linked) == 24


def test_loose_groups_equal_brute_force(spark):
    """Vectors at all distances from the centres, so that many visit other balls and some belong to none."""
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(5, 6))
    rows = [(i, (centres[i % 5] * (i % 3) + rng.normal(size=6)).astype("f4").tolist(), 1) for i in range(500)]
    got = link_vectors(spark.createDataFrame(rows, SCHEMA), 0.93, 20).collect()
    assert {row[0]: tuple(row[1:]) for row in got} == brute_force(rows, 0.93)
