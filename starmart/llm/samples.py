"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASHES = 1_000_000

def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of an id's decimal text falls in one of ``folds`` folds."""
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % folds == fold


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, held_out: Column, rows: int) -> DataFrame:
    """(doc_id, text, label, weight) of about ``rows`` labelled documents, or all if there are fewer.

    Rows that are held out, without a label or without a text are left out.  Each class gets
    half of the sample if it has that many.  A row's weight is the number of labelled documents
    it stands for, so weighted rows have the class mix of all labels whatever the sample's size.
    Ids are picked by their hash, so a run repeats.  The picked ids are few enough to be sent
    to every task, so the documents aren't shuffled.
    """
    usable = labels.where(F.col(label).isin(0, 1) & ~held_out).select("doc_id", F.col(label).alias("label"))
    sizes = {row["label"]: row["count"] for row in usable.groupBy("label").count().collect()}
    smaller = min(sizes.values(), default=0)
    share = max(rows // 2, rows - smaller)
    limits = {value: min(_HASHES, max(1, round(_HASHES * share / size))) for value, size in sizes.items()}
    limit = F.lit(_HASHES)
    for value, hashes in limits.items():
        limit = F.when(F.col("label") == value, hashes).otherwise(limit)
    picked = (usable.withColumn("limit", limit).where(F.pmod(F.xxhash64("doc_id"), F.lit(_HASHES)) < F.col("limit"))
              .select("doc_id", "label", (_HASHES / F.col("limit")).alias("weight")))
    return docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(picked), "doc_id")
