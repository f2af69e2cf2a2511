import random
from collections import Counter

import pytest

from starmart.llm import common_keys
from starmart.llm.common_keys import join_common
from starmart.llm.components import smallest_reachable


def test_join_equals_a_plain_join_and_splits_the_common_key(spark):
    rows = spark.range(4000).selectExpr("id", "IF(id % 3 = 0, 7, id % 500) AS key")
    table = spark.range(0, 600, 2).selectExpr("id + 1 AS key", "id * 10 AS value")
    counts = rows.groupBy("key").count().withColumnRenamed("count", "often")
    joined = join_common(rows, table, counts, ["key"], 4000, ["id"])
    assert sorted(joined.collect()) == sorted(rows.join(table, "key").collect())
    assert joined.columns == ["key", "id", "value"]


@pytest.mark.parametrize("least", [256, 3])
def test_components_around_a_hub(spark, monkeypatch, least):
    """A made-up graph: one node with 1,500 neighbours, chains and loose pairs."""
    monkeypatch.setattr(common_keys, "LEAST_ROWS", least)
    rng = random.Random(5)
    edges = [(900, 10_000 + i) for i in range(1500)] + [(i, i + 1) for i in range(20_000, 20_040)]
    edges += [(rng.randrange(30_000, 31_000), rng.randrange(30_000, 31_000)) for _ in range(400)] + [(5, 5), (None, 3)]
    lowest = {node: node for edge in edges for node in edge}
    while True:
        before = dict(lowest)
        for a, b in edges:
            if None not in (a, b):
                lowest[a] = lowest[b] = min(lowest[a], lowest[b])
        if before == lowest:
            break
    rng.shuffle(edges)
    found = smallest_reachable(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert max(Counter(row.id for row in found).values()) == 1
    assert {row.id: row.component for row in found} == {node: low for node, low in lowest.items() if node != low}
