"""A content-addressed web archive: exact record headers beside payloads that are stored once.

The archive folder holds two Parquet tables.  ``headers`` has the full header block of every
WARC record, in the exact bytes of a WARC file, and ``payloads`` has every distinct payload
under its SHA-256, with the number of records that have it.  The header names the digest of the
record's payload, so a join of both tables gives back the original records; reading checks each
stored payload against its name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common_keys import join_common
from starmart.operators.materialize import materialize

_END = "\r\n"
_HTTP = "HTTP/1.1 200 OK" + _END + "Content-Type: text/html; charset=utf-8" + _END + _END
_RECORD = "urn:page:"


def _line(name: str, value: Column) -> Column:
    """One header line, or nothing for a null value; line ends inside a value are percent-encoded."""
    safe = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(name + ": "), safe, F.lit(_END)), F.lit(""))


def _field(name: str, pattern: str) -> Column:
    """A header field of a record, null if the header has no such line."""
    found = F.regexp_extract(F.decode("header", "UTF-8"), f"\r\n{name}: {pattern}\r\n", 1)
    return F.when(found != "", found)


def write_archive(pages: DataFrame, path: str, date: str, smallest_shared: int = 100) -> None:
    """Write one WARC record for each page (page_id, url, html) into a new archive at ``path``.

    Of equal payloads of at least ``smallest_shared`` bytes, the page with the smallest id is a
    response and the others are revisits of it; smaller ones are all responses.  A null html
    is an empty payload, a null url or page id leaves out its line.  Repeated rows give repeated
    records, and pages without an id are responses.  ``date`` is the records' WARC-Date.
    """
    payload = F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8")
    stored = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    keyed = stored.select("page_id", "url", "digest", F.octet_length("payload").alias("bytes"))
    first = materialize(keyed.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("often")))
    total = first.agg(F.sum("often")).first()[0] or 0

    revisit = (F.col("bytes") >= smallest_shared) & (F.col("page_id") != F.col("first_id"))
    header = F.concat(
        F.lit("WARC/1.1" + _END),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response"), F.lit(_END)),
        _line("WARC-Record-ID", F.concat(F.lit(f"<{_RECORD}"), F.col("page_id"), F.lit(">"))),
        _line("WARC-Date", F.lit(date)),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Refers-To", F.when(revisit, F.concat(F.lit(f"<{_RECORD}"), F.col("first_id"), F.lit(">")))),
        _line("WARC-Profile", F.when(
            revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _line("Content-Type", F.lit("application/http; msgtype=response")),
        _line("Content-Length", F.when(revisit, 0).otherwise(F.col("bytes")) + len(_HTTP)),
        F.lit(_END + _HTTP),
    )
    (join_common(keyed, first.drop("often"), first, ["digest"], total, ["page_id", "url"])
     .select("page_id", F.encode(header, "UTF-8").alias("header"))
     .write.parquet(f"{path}/headers"))
    (stored.groupBy("digest").agg(F.first("payload").alias("payload"), F.count(F.lit(1)).alias("records"))
     .write.parquet(f"{path}/payloads"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive: header fields, the full payload and the exact ``record`` bytes.

    A payload that does not match the digest it is stored under fails the query.
    """
    digest = F.sha2("payload", 256)
    stored = spark.read.parquet(f"{path}/payloads")
    counts = stored.select(F.col("digest").alias("payload_digest"), F.col("records").alias("often"))
    payloads = stored.select(
        F.when(digest == F.col("digest"), digest)
        .otherwise(F.raise_error(F.concat(F.lit("Damaged payload "), F.col("digest")))).alias("payload_digest"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        "payload",
    )
    written = spark.read.parquet(f"{path}/headers")
    headers = written.select(
        _field("WARC-Record-ID", f"<{_RECORD}(-?[0-9]+)>").cast("bigint").alias("page_id"),
        _field("WARC-Target-URI", "([^\r]*)").alias("url"),
        _field("WARC-Type", "([a-z]+)").alias("record_type"),
        _field("WARC-Refers-To", f"<{_RECORD}(-?[0-9]+)>").cast("bigint").alias("refers_to"),
        _field("WARC-Payload-Digest", "sha256:([0-9a-f]+)").alias("payload_digest"),
        "header",
    )
    body = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    records = join_common(headers, payloads, counts, ["payload_digest"], written.count(), ["page_id", "url"])
    return records.withColumn(
        "record", F.concat("header", body, F.lit((_END * 2).encode())))
