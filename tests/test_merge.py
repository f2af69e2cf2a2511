import datetime as dt

from pyspark.sql import functions as F

from starmart.operators import merge
from starmart.operators.materialize import materialize
from starmart.operators.merge import apply_versions, changed_rows, collapse_versions
from starmart.operators.sequence import assign_sequence
from starmart.sources.feeds import ORDER, with_order

OLD = dt.datetime(2020, 1, 1)
RUN = dt.datetime(2022, 1, 1)
TARGET = "id bigint, k bigint, v string, t_timestamp timestamp_ntz, t_job_id string"
STAGED = "delivery_id bigint, received_at timestamp_ntz, k bigint, v string"


def stamped(df, ts=RUN, job="job"):
    return df.withColumn("t_timestamp", F.lit(ts).cast("timestamp_ntz")).withColumn("t_job_id", F.lit(job))


def versions(spark, rows):
    staged = with_order(spark.createDataFrame(rows, STAGED))
    return collapse_versions(staged.select(ORDER, "delivery_id", "k", "v"), ["k"], ["v"])


def test_upsert_keeps_keys_and_stamps(spark):
    target = spark.createDataFrame([(1, 1, "a", OLD, "old"), (2, 2, "b", OLD, "old"), (3, 3, "c", OLD, "old")], TARGET)
    t = dt.datetime(2021, 1, 1)
    vs = versions(spark, [(10, t, 1, "a"), (10, t, 2, "B"), (10, t, 4, "d"), (10, t, 4, "d")])
    out = apply_versions(target, stamped(vs.versions), "id", ["k"], ["v"])
    got = {r["k"]: (r["id"], r["v"], r["t_job_id"]) for r in out.merged.collect()}
    assert got == {1: (1, "a", "old"), 2: (2, "B", "job"), 3: (3, "c", "old"), 4: (4, "d", "job")}
    assert sorted((r["action"], r["k"]) for r in out.changes.collect()) == [("insert", 4), ("update", 2)]


def test_conflicting_delivery_is_blocked_whole(spark):
    t1, t2 = dt.datetime(2021, 1, 1), dt.datetime(2021, 1, 2)
    vs = versions(spark, [(1, t1, 1, "a"), (2, t2, 1, "x"), (2, t2, 1, "y"), (2, t2, 5, "z")])
    assert [r["delivery_id"] for r in vs.conflicts.collect()] == [2]
    empty = spark.createDataFrame([], TARGET)
    got = {r["k"]: r["v"] for r in apply_versions(empty, stamped(vs.versions), "id", ["k"], ["v"]).merged.collect()}
    assert got == {1: "a"}


def test_latest_delivery_wins_and_ids_follow_first_arrival(spark):
    t1, t2 = dt.datetime(2021, 1, 1), dt.datetime(2021, 1, 2)
    vs = versions(spark, [(2, t2, 1, "late"), (1, t1, 9, "first"), (1, t1, 1, "early"), (2, t2, 3, "x")])
    empty = spark.createDataFrame([], TARGET)
    got = {r["k"]: (r["id"], r["v"]) for r in apply_versions(empty, stamped(vs.versions), "id", ["k"], ["v"]).merged.collect()}
    assert got == {1: (1, "late"), 9: (2, "first"), 3: (3, "x")}


def test_replay_changes_nothing(spark):
    t1 = dt.datetime(2021, 1, 1)
    staged = spark.createDataFrame([(1, t1, 1, "a"), (1, t1, 2, None)], STAGED)
    twice = with_order(staged, 0).unionByName(with_order(staged, 1))
    vs = collapse_versions(twice.select(ORDER, "delivery_id", "k", "v"), ["k"], ["v"])
    stamp = F.when(F.col(ORDER)["rep"] == 1, F.lit(dt.datetime(2023, 1, 1))).otherwise(F.lit(RUN))
    v = vs.versions.withColumn("t_timestamp", stamp.cast("timestamp_ntz")).withColumn("t_job_id", F.lit("j"))
    out = apply_versions(spark.createDataFrame([], TARGET), v, "id", ["k"], ["v"]).merged.collect()
    assert {r["t_timestamp"] for r in out} == {RUN}


def test_null_keys_match_null(spark):
    target = spark.createDataFrame([(1, None, "a", OLD, "old")], TARGET)
    vs = versions(spark, [(1, dt.datetime(2021, 1, 1), None, "b")])
    out = apply_versions(target, stamped(vs.versions), "id", ["k"], ["v"]).merged.collect()
    assert [(r["id"], r["k"], r["v"]) for r in out] == [(1, None, "b")]


def test_changed_rows_is_null_safe_and_distinct(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x"), (3, "y")], "k bigint, v string")
    b = spark.createDataFrame([(1, None), (3, "z")], "k bigint, v string")
    assert sorted(tuple(r) for r in changed_rows(a, b, ["k", "v"]).collect()) == [(2, "x"), (3, "y")]


def test_sequence_is_gap_free_and_partition_independent(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k"), (F.col("id") % 3).alias("g"))
    one = assign_sequence(df.repartition(1), [F.col("g"), F.col("k")], "sk", 10)
    many = assign_sequence(df.repartition(13), [F.col("g"), F.col("k")], "sk", 10)
    a = {(r["g"], r["k"]): r["sk"] for r in one.collect()}
    b = {(r["g"], r["k"]): r["sk"] for r in many.collect()}
    assert a == b
    assert sorted(a.values()) == list(range(11, 5011))
    assert a[(0, 0)] == 11


def test_new_keys_are_numbered_without_folding_the_batch_again(spark, monkeypatch):
    plans = []

    def numbered(df, *args):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return assign_sequence(df, *args)

    monkeypatch.setattr(merge, "assign_sequence", numbered)
    vs = versions(spark, [(1, OLD, 1, "a"), (2, RUN, 1, "b"), (2, RUN, 2, "c")])
    merged = apply_versions(spark.createDataFrame([], TARGET), stamped(vs.versions), "id", ["k"], ["v"]).merged
    assert {r["k"]: (r["id"], r["v"]) for r in merged.collect()} == {1: (1, "b"), 2: (2, "c")}
    assert len(plans) == 1 and "Window" not in plans[0] and "Join" not in plans[0]


def test_fold_needs_no_aggregation_and_takes_copies_as_one(spark, monkeypatch):
    plans = []

    def kept(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return materialize(df)

    t1, t2, t3 = (dt.datetime(2021, 1, day) for day in (1, 2, 3))
    staged = with_order(spark.createDataFrame([(1, t1, 1, "a"), (1, t1, 1, "a"), (2, t2, 1, "b"), (3, t3, 1, "b"), (3, t3, 1, "b"), (3, t3, 2, None)], STAGED))
    vs = collapse_versions(staged.select(ORDER, "delivery_id", "k", "v"), ["k"], ["v"], copies=True)
    monkeypatch.setattr(merge, "materialize", kept)
    stamp = F.concat(F.lit("job "), F.col("delivery_id"))
    target = spark.createDataFrame([(7, 1, "a", OLD, "old")], TARGET)
    out = apply_versions(target, stamped(vs.versions).withColumn("t_job_id", stamp), "id", ["k"], ["v"])
    assert {r["k"]: (r["id"], r["v"], r["t_job_id"]) for r in out.merged.collect()} == {1: (7, "b", "job 2"), 2: (8, None, "job 3")}
    assert sorted((r["delivery_id"], r["k"], r["action"]) for r in out.row_actions.collect()) == [
        (1, 1, "unchanged"), (2, 1, "update"), (3, 1, "unchanged"), (3, 2, "insert")]
    folds = [plan for plan in plans if "Window" in plan]
    assert len(folds) == 1 and "Aggregate" not in folds[0].split("Window")[0]


def test_conflicts_between_missing_values_are_counted(spark):
    """Both versions hold one 5, in different columns."""
    rows = spark.createDataFrame([(1, OLD, 1, 5, None), (1, OLD, 1, None, 5), (1, OLD, 1, None, 5), (2, OLD, 1, 5, None), (2, OLD, 1, 5, None)],
                                 "delivery_id bigint, received_at timestamp_ntz, k bigint, a bigint, b bigint")
    vs = collapse_versions(with_order(rows).select(ORDER, "delivery_id", "k", "a", "b"), ["k"], ["a", "b"])
    assert [(r["delivery_id"], r["versions"], r["row_count"]) for r in vs.conflicts.collect()] == [(1, 2, 3)]
    assert [(r["delivery_id"], r["a"], r["b"]) for r in vs.versions.collect()] == [(2, 5, None)]


def test_changes_are_told_without_reading_the_target_again(spark, tmp_path):
    rows = [(1, 1, "a", OLD, "old"), (2, 2, "b", OLD, "old"), (3, None, "c", OLD, "old")]
    spark.createDataFrame(rows, TARGET).write.parquet(f"{tmp_path}/target")
    target = spark.read.parquet(f"{tmp_path}/target")
    vs = versions(spark, [(1, dt.datetime(2021, 1, 1), k, v) for k, v in [(1, "a"), (2, "B"), (None, None), (4, "d")]])
    out = apply_versions(target, stamped(vs.versions), "id", ["k"], ["v"])
    assert {(r["action"], r["id"], r["k"], r["v"]) for r in out.changes.collect()} == {
        ("update", 2, 2, "B"), ("update", 3, None, None), ("insert", 4, 4, "d")}
    assert {(r["k"], r["v"]) for r in out.replaced.collect()} == {(2, "b"), (None, "c")}
    assert not set(target.inputFiles()) & set(out.changes.inputFiles() + out.replaced.inputFiles())


def test_only_keys_with_several_rows_are_folded(spark, monkeypatch):
    folded = []

    def kept(df):
        if "Window" in df._jdf.queryExecution().optimizedPlan().toString():
            folded.append(df.count())
        return materialize(df)

    rows = [(d, dt.datetime(2021, 1, d), k, v) for d, k, v in [(1, 0, "a"), (2, 0, "b"), (2, 1, "x"), (2, 1, "x")]]
    rows += [(1 + k % 2, dt.datetime(2021, 1, 1 + k % 2), k, "once") for k in range(2, 2000)]
    staged = with_order(spark.createDataFrame(rows, STAGED)).select(ORDER, "delivery_id", "k", "v")
    monkeypatch.setattr(merge, "materialize", kept)
    vs = collapse_versions(staged, ["k"], ["v"], copies=True)
    out = apply_versions(spark.createDataFrame([], TARGET), stamped(vs.versions), "id", ["k"], ["v"])
    got = {r["k"]: (r["id"], r["v"]) for r in out.merged.collect()}
    assert got == {k: (1 + k // 2 if k % 2 == 0 else 1001 + k // 2, {0: "b", 1: "x"}.get(k, "once")) for k in range(2000)}
    assert len(folded) == 1 and 2 <= folded[0] < 500  # a few other keys may share the marks of these two


def test_marks_hold_every_chosen_key_also_with_few_bits(spark, monkeypatch):
    rows = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).alias("a"), (F.col("id") % 7).cast("string").alias("b"))
    chosen = rows.where("a IS NULL OR a % 10 = 0")
    for bits, most in ((merge.MARK_BITS, 4000), (4096, 20_000)):
        monkeypatch.setattr(merge, "MARK_BITS", bits)
        marked = merge.mark_keys(rows, chosen, "found")
        assert marked.count() == 20_000 and marked.where("found AND (a IS NULL OR a % 10 = 0)").count() == 2000
        assert marked.where("found").count() <= most
    assert merge.mark_keys(rows, chosen.limit(0), "found").where("found").isEmpty()
