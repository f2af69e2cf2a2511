import random

import pytest

import corpus_pipeline


def test_one_row_of_each_class_is_kept(spark):
    texts = [" ".join(f"{word}{i}" for i in range(40)) for word in ("apple", "pear", "plum")]
    rows = [(1, texts[0]), (1, texts[0]), (None, texts[1]), (2, texts[2]), (3, texts[2]), (None, texts[2])]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    assert kept.columns == ["doc_id", "text"] and sorted(row.text for row in kept.collect()) == sorted(texts)


@pytest.mark.parametrize("quality", [None, 0])
def test_all_documents_stay_without_usable_quality_labels(spark, tmp_path, quality):
    docs = spark.range(50).selectExpr("id AS doc_id", "concat('Plain text number ', id) AS text")
    labels = spark.createDataFrame([(i, quality) for i in range(50)], "doc_id bigint, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.keep_good(spark, docs, str(tmp_path)).count() == 50


def test_whole_pipeline(spark, tmp_path):
    """Made-up documents: a clean text in two copies, an insulting one, junk, and texts that are null or empty."""
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    rows, labels = [], []
    for i in range(600):
        kind = ("clean", "clean", "toxic", "junk")[i % 4]
        words = [word() for _ in range(60)]
        if kind == "toxic":
            words = [w if j % 6 else "zugglemop" for j, w in enumerate(words)]
        text = " ".join(words) + "." if kind != "junk" else "$$ >> 0 0 0 | | " * 20
        rows.append((i, text, kind))
        labels.append((i, int(kind != "junk"), int(kind == "toxic")))
    rows += [(1000, rows[0][1], "clean"), (1001, None, "none"), (1002, "", "none")]
    spark.createDataFrame(rows, "doc_id bigint, text string, row_number string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = {row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    clean = {i for i, _, kind in rows if kind == "clean"}
    assert len(packed & clean) == len(clean) - 1 and len(packed & {0, 1000}) == 1
    assert not packed & {i for i, _, kind in rows if kind in ("toxic", "junk")}
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and kept.where("row_number = 'clean'").count() == len(clean) - 1
    assert not corpus_pipeline.drop_toxic(spark, docs.limit(0), str(tmp_path)).count()
