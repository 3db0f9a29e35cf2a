"""Archives written and read back, with pages made up for the test."""

import gzip
import hashlib
import os
import random
from base64 import b32encode

import pytest
from pyspark.sql import functions as F

from skyjoin.llm import web_archive
from skyjoin.llm.web_archive import archived_pages, read_archives, to_chunks, write_archives
from skyjoin.session import new_run_dir


def digest(body):
    return b32encode(hashlib.sha1(body).digest()).decode()


@pytest.fixture(scope="module")
def pages():
    rng = random.Random(9)
    texts = [f"<p>page {i} äé漢</p>\r\n\r\nWARC/1.1\r\n" * rng.randint(1, 40) for i in range(60)]
    texts += ["x" * (3 * web_archive.CHUNK_BYTES + 5), "y" * web_archive.CHUNK_BYTES, "", None, None, *texts[:9], *texts[:4]]
    return [(i, None if i % 9 == 0 else f"http://h.example/a b\r\n?é={i}", t) for i, t in enumerate(texts)]


def records(spark, pages):
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4)
    return df.select(F.col("page_id").cast("string").alias("record_id"), F.col("page_id").alias("rank"), "url", F.col("html").cast("binary").alias("payload"))


def test_archives_hold_every_payload_once(spark, pages):
    files = write_archives(to_chunks(records(spark, pages)), new_run_dir(spark, "test"), file_bytes=100_000)
    assert files.count() > 4 and files.agg(F.sum("records")).first()[0] == len(pages)
    found = {}
    for row in read_archives(files).orderBy("record_id", "chunk").collect():
        assert len(row.data) <= web_archive.CHUNK_BYTES
        found.setdefault(int(row.record_id), []).append(row)
    bodies = {i: (t or "").encode() for i, _, t in pages}
    last = {body: i for i, body in bodies.items()}
    for i, body in bodies.items():
        rows = found[i]
        assert [r.last for r in rows] == [False] * (len(rows) - 1) + [True] and [r.chunk for r in rows] == list(range(len(rows)))
        assert {(r.payload_bytes, r.payload_digest) for r in rows} == {(len(body), digest(body))}
        if last[body] == i:
            assert rows[0].record_type == "response" and b"".join(r.data for r in rows) == body
            assert rows[0].sha1 == hashlib.sha1(rows[0].data).hexdigest() and rows[-1].sha1 == hashlib.sha1(body).hexdigest()
        else:
            assert (rows[0].record_type, int(rows[0].refers_to), rows[0].data) == ("revisit", last[body], b"")


def test_small_payloads_and_equal_ranks_stay_responses(spark):
    rows = [(1, None, "long enough"), (2, None, "long enough"), (2, None, "long enough"), (3, None, "ab"), (4, None, "ab"), (None, None, "long enough")]
    found = to_chunks(records(spark, rows), least_bytes=5).select("record_id", "refers_to").collect()
    assert sorted((r.record_id or "", r.refers_to) for r in found if r.refers_to) == [("", "2"), ("1", "2")] and len(found) == 6


def test_headers_are_plain_warc(spark):
    files = write_archives(to_chunks(records(spark, [(7, "http://h.example/", "<p>")])), new_run_dir(spark, "test"))
    text = gzip.open(files.first().path.removeprefix("file:")).read().decode()
    head, http, body = text.split("\r\n\r\n", 2)
    assert head.startswith("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:record:7>\r\n") and body == "<p>\r\n\r\n"
    assert f"Content-Length: {len(http) + 4 + 3}" in head and "Content-Length: 3" in http


def test_damaged_archives_are_an_error(spark):
    files = write_archives(to_chunks(records(spark, [(7, None, "some text" * 99)])), new_run_dir(spark, "test"))
    packed = open(files.first().path.removeprefix("file:"), "rb").read()
    whole = gzip.decompress(packed)
    folder = new_run_dir(spark, "test")

    os.makedirs(folder)
    for name, body in (("cut", packed[:-20]), ("changed", gzip.compress(whole.replace(b"some", b"same", 1)))):
        with open(f"{folder}/{name}", "wb") as out:
            out.write(body)
        with pytest.raises(Exception, match="archive ends within|does not have its digest"):
            read_archives(spark.createDataFrame([(f"{folder}/{name}",)], "path string")).count()


def test_pages_of_a_folder(spark, pages, tmp_path):
    spark.createDataFrame([*pages, (None, None, "<p>one")], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: r for r in archived_pages(spark, str(tmp_path)).collect()}
    assert len(found) == len(pages) + 1 and found[None].record_type == "response" and found[None].payload_bytes == 6
    assert (found[0].record_type, found[0].refers_to) == ("revisit", 74) and found[74].record_type == "response"
    assert found[62].refers_to == found[63].refers_to == 64 and found[64].payload_digest == digest(b"")
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/none/pages.parquet")
    assert archived_pages(spark, f"{tmp_path}/none").count() == 0
