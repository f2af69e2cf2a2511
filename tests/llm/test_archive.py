import hashlib

from starmart.llm.archive import read_archive, write_archive


def test_records_come_back(spark, tmp_path):
    long = "<p>é</p>" * 50
    rows = [(7, "http://a/", long), (3, "http://b/\r\nX: y", long), (9, None, long), (1, "http://c/", "short"),
            (2, "http://c/", "short"), (4, "http://d/", None), (5, "http://e/", long + "x")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").selectExpr("*", "'z' AS digest", "0 AS bytes")
    write_archive(pages, str(tmp_path / "archive"), date="2024-01-01T00:00:00Z")
    records = {row.page_id: row for row in read_archive(spark, str(tmp_path / "archive")).collect()}
    assert len(records) == len(rows)
    for page_id, url, html in rows:
        record, payload = records[page_id], (html or "").encode()
        revisit = page_id in (7, 9)
        assert (record.record_type, record.refers_to) == (("revisit", 3) if revisit else ("response", None))
        assert bytes(record.payload) == payload and record.payload_bytes == len(payload)
        assert record.payload_digest == hashlib.sha256(payload).hexdigest()
        assert record.url == (url and url.replace("\r\n", "%0D%0A"))
        head, block = bytes(record.record).split(b"\r\n\r\n", 1)
        length = int(head.split(b"Content-Length: ")[1].split(b"\r\n")[0])
        assert block[length:] == b"\r\n\r\n" and block[:length].split(b"\r\n\r\n", 1)[1] == (b"" if revisit else payload)
    assert spark.read.parquet(str(tmp_path / "archive/payloads")).count() == 4


def test_empty_table(spark, tmp_path):
    write_archive(spark.createDataFrame([], "page_id bigint, url string, html string"), str(tmp_path / "none"), date="2024-01-01T00:00:00Z")
    assert read_archive(spark, str(tmp_path / "none")).count() == 0


def test_repeated_rows_and_missing_ids(spark, tmp_path):
    rows = [(1, "http://a/", "one page"), (1, "http://a/", "one page"), (None, "http://b/", "a page of its own"), (2, "http://c/", "one page")]
    write_archive(spark.createDataFrame(rows, "page_id bigint, url string, html string"), str(tmp_path / "odd"), date="2024-01-01T00:00:00Z")
    records = read_archive(spark, str(tmp_path / "odd")).collect()
    assert sorted((row.url, row.page_id, bytes(row.payload).decode()) for row in records) == sorted((url, page_id, html) for page_id, url, html in rows)
    assert spark.read.parquet(str(tmp_path / "odd/payloads")).count() == 2
