"""Archives are read back byte for byte."""

from __future__ import annotations

import base64
import glob
import hashlib

import pytest
from pyspark.sql import functions as F

from ccikit.llm.warc import export_warc, page_archive, read_index, read_records, write_archive

HTML = ["<p>one</p>", "<p>two</p>\r\n\r\nWARC/1.1\r\n", None, "", "<p>é\x00\U0001F600</p>", "x" * 300_000]


def expected_rows(rows, least=0):
    first = {}
    for page, _, html in rows:
        if page is not None:
            first[html or ""] = min(page, first.get(html or "", page))
    for page, _, html in rows:
        data = (html or "").encode()
        again = page is not None and page != first[html or ""] and len(data) >= least
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        yield page, len(data), digest, "revisit" if again else "response", first[html or ""] if again else None


def test_round_trip(spark, tmp_path):
    rows = [(i, f"http://a.example/{i}" if i % 4 else None, HTML[i * 5 % 6]) for i in range(40, 0, -1)]
    rows += [(None, "http://no.id", "<p>one</p>"), (40, "http://again\r\nX: y", HTML[40 * 5 % 6])]
    spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, payload string").write.parquet(f"{tmp_path}/pages.parquet")
    got = page_archive(spark, str(tmp_path))
    assert sorted((tuple(r)[:5] for r in got.collect()), key=str) == sorted(expected_rows(rows), key=str)
    assert got.where("NOT digest_agrees").isEmpty()


def test_records_files_and_damage(spark, tmp_path):
    rows = [(i, f"http://a.example/{i}", HTML[i % 6]) for i in range(12)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    write_archive(pages, f"{tmp_path}/archive", least_revisit_bytes=11)
    got = read_index(spark, f"{tmp_path}/archive").collect()
    assert sorted(tuple(r)[:5] for r in got) == sorted(expected_rows(rows, 11))
    records = read_records(spark, f"{tmp_path}/archive").collect()
    assert {(r.page_id, bytes(r.payload)) for r in records} == {(p, (h or "").encode()) for p, _, h in rows}
    export_warc(spark, f"{tmp_path}/archive", f"{tmp_path}/warc")
    data = b"".join(open(f, "rb").read() for f in glob.glob(f"{tmp_path}/warc/part-*"))
    seen = {}
    while data:  # a reader that trusts Content-Length alone
        header, _, data = data.partition(b"\r\n\r\n")
        fields = dict(x.split(b": ", 1) for x in header.split(b"\r\n")[1:])
        size = int(fields[b"Content-Length"])
        seen[fields[b"WARC-Record-ID"]] = data[:size]
        assert data[size:size + 4] == b"\r\n\r\n"
        data = data[size + 4:]
    assert seen == {f"<urn:page:{p}>".encode(): (h or "").encode() if kind == "response" else b""
                    for (p, _, h), (*_, kind, _) in zip(rows, expected_rows(rows, 11))}
    stored = spark.read.parquet(f"{tmp_path}/archive/payloads")
    stored.withColumn("payload", F.concat("payload", F.lit(b"!"))).write.parquet(f"{tmp_path}/damaged/payloads")
    spark.read.parquet(f"{tmp_path}/archive/headers").write.parquet(f"{tmp_path}/damaged/headers")
    with pytest.raises(Exception, match="does not match its digest"):
        read_index(spark, f"{tmp_path}/damaged").collect()


def test_empty_table(spark, tmp_path):
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/none")
    assert read_index(spark, f"{tmp_path}/none").count() == 0
