"""From raw documents to packed training sequences, in stages that each write their result.

A stage takes (spark, docs, folder), with ``docs`` the documents that the stage before it kept
and ``folder`` the tables it may also read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import near_texts, quality, toxicity
from starmart.llm.packing import pack_documents
from starmart.llm.queries import DECISION, tokenizer_path
from starmart.llm.samples import in_fold
from starmart.operators.materialize import materialize
from starmart.session import checkpoint_root
from starmart.sources.feeds import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that aren't judged toxic; null and empty texts aren't, and an empty table stays empty."""
    labels = read_table(spark, folder, "labels")
    model = toxicity.fit_toxicity(docs, labels, in_fold(F.col("doc_id"), 3, 1))
    return docs.where(model.score(F.col("text")) < DECISION)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that are judged to be of good quality; all, if no labels tell good from bad."""
    labels = read_table(spark, folder, "labels")
    model = quality.fit_quality(docs, labels, in_fold(F.col("doc_id"), 4, 2))
    return docs.where(model.score(F.col("text")) >= DECISION) if model.trained else docs


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, also where ids are repeated or missing."""
    number = "_".join(["row_number", *docs.columns])  # no column of the documents has this name
    rows = materialize(docs.withColumn(number, F.monotonically_increasing_id()))
    classes = near_texts.near_duplicate_classes(rows.select(F.col(number).alias("doc_id"), "text"))
    kept = classes.where("kept").select(F.col("doc_id").alias(number))
    return rows.join(kept, number, "left_semi").drop(number)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 1,024 tokens; a null or empty text is its end mark alone."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", keep_good),
    ("MinHash near-dedup", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables and return the packed pieces."""
    docs = read_table(spark, folder, "documents")
    base = f"{checkpoint_root(spark)}/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return docs
