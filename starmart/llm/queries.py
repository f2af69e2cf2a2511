"""Ready-to-run jobs over a folder of tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import archive, filter_audit, hamming, near_texts, near_vectors, page_text, quality, repeated_passages, sharding, toxicity
from starmart.llm.bpe import token_digests
from starmart.llm.packing import pack_documents
from starmart.llm.samples import in_fold
from starmart.session import checkpoint_root
from starmart.sources.feeds import read_table

#: Documents are rejected below or above this score.
DECISION = 0.7


def tokenizer_path(name: str) -> str:
    """The path of a tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens; a row for each piece with its ids' checksum."""
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Link embeddings of equal labels with a cosine of 0.93 or more, and group what is linked."""
    return near_vectors.link_vectors(read_table(spark, folder, "embeddings"), cosine=0.93)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose weighted shingles are at least 0.8 alike."""
    return near_texts.near_duplicate_classes(read_table(spark, folder, "documents"), similarity=0.8)


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document into token ids and back; digests of both."""
    return token_digests(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_multi_50k.tiktoken"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 embeddings whose sign codes are nearest to those of every hundredth embedding."""
    vectors = read_table(spark, folder, "embeddings")
    longest = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    codes = vectors.select(F.col("vec_id").alias("id"), hamming.sign_code(F.col("embedding"), longest).alias("code"))
    return hamming.nearest_codes(codes, codes.where("id % 100 = 0"), k=10)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages into a web archive that stores equal payloads once, and read its records back."""
    path = f"{checkpoint_root(spark)}/archives/{uuid.uuid4().hex}"
    archive.write_archive(read_table(spark, folder, "pages"), path, date="2024-01-01T00:00:00Z")
    return archive.read_archive(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def shard_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into 24 shards by rendezvous hashing of their ids."""
    return sharding.shard_documents(read_table(spark, folder, "documents"), shards=24)


def _scored(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= DECISION).cast("int"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity with a model that never saw a third of the labels."""
    docs, held_out = read_table(spark, folder, "documents"), in_fold(F.col("doc_id"), 3, 1)
    model = toxicity.fit_toxicity(docs, read_table(spark, folder, "labels"), held_out)
    return _scored(docs, held_out, model.score(F.col("text")))


def extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all web pages."""
    return page_text.extract_pages(read_table(spark, folder, "pages"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for quality with a model that never saw a fourth of the labels."""
    docs, held_out = read_table(spark, folder, "documents"), in_fold(F.col("doc_id"), 4, 2)
    model = quality.fit_quality(docs, read_table(spark, folder, "labels"), held_out)
    return _scored(docs, held_out, model.score(F.col("text")))


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove at every step of every order, for each source."""
    return filter_audit.audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every string of 400 bytes that occurs more than once from all documents; digests of the rest."""
    cut = repeated_passages.remove_repeats(read_table(spark, folder, "documents"), length=400, keep_first=False)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
