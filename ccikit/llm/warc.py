"""A content-addressed web archive.

Each page becomes a WARC record. Its header block is stored exactly as written; its
payload goes to a separate table, once for all records with the same SHA-256 digest. The
first record of a payload is a ``response``, later ones are ``revisit`` records that refer
to it. Joining headers and payloads gives the original records back, byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .workspace import Workspace

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
HEX32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
CRLF = "\r\n"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest in upper-case base 32, as WARC headers carry it."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*groups), HEX32, BASE32)


def _header_block(kind: Column, date: str) -> Column:
    """The WARC header lines of a record, ended by an empty line."""
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("unknown")), F.lit(">"))
    revisit = kind == "revisit"
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), kind),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("page_id"))),
        F.lit(f"WARC-Date: {date}"),
        # A line break inside an address would end the header line.
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name(F.col("first_page")))),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit(0)).otherwise(F.col("payload_bytes")).cast("string")),
    ]
    return F.concat(F.concat_ws(CRLF, *lines), F.lit(CRLF + CRLF))


def write_archive(pages: DataFrame, path: str, least_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Store ``pages`` (page_id, url, html) as the tables ``headers`` and ``payloads`` under the new folder ``path``.

    Null html is an empty payload and a null address leaves its line out. Payloads shorter
    than ``least_revisit_bytes`` always stay responses. Of rows with the smallest page_id
    of a payload, repeats included, all are responses; without any page_id all are.
    """
    content = pages.select(F.col("page_id").cast("long"), "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    (content.groupBy(F.sha2("payload", 256).alias("sha256")).agg(F.any_value("payload").alias("payload"), F.min("page_id").alias("first_page"))
     .write.option("compression", "zstd").parquet(f"{path}/payloads"))
    spark = pages.sparkSession
    first = spark.read.parquet(f"{path}/payloads").select("sha256", "first_page")
    records = (content.select("page_id", "url", F.sha2("payload", 256).alias("sha256"), base32_sha1(F.col("payload")).alias("sha1"),
                              F.octet_length("payload").cast("long").alias("payload_bytes"))
               .join(first, "sha256"))
    again = (F.col("payload_bytes") >= least_revisit_bytes) & (F.col("page_id") != F.col("first_page"))
    kind = F.when(again, "revisit").otherwise("response")
    records.select("page_id", "sha256", _header_block(kind, date).alias("header")).write.parquet(f"{path}/headers")


def _field(name: str) -> Column:
    """A header field's value; null if the header has no such line."""
    found = F.regexp_extract("header", rf"(?:^|\r\n){name}: ([^\r\n]*)", 1)
    return F.when(found != "", found)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The archive's original records: page_id, header, payload (the full one, for revisits too)."""
    payloads = spark.read.parquet(f"{path}/payloads").select("sha256", "payload")
    return spark.read.parquet(f"{path}/headers").join(payloads, "sha256").select("page_id", "header", "payload")


def export_warc(spark: SparkSession, path: str, to: str) -> None:
    """Write the archive's records as standard WARC files into the new folder ``to``."""
    kept = F.when(_field("WARC-Type") == "response", F.col("payload").cast("string")).otherwise("")
    (read_records(spark, path).select(F.concat("header", kept).alias("value"))
     .write.option("lineSep", CRLF + CRLF).text(to))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per record, from its header and its stored payload, whose digests are checked.

    Length and digests are computed once for each stored payload, before the join, so no
    payload is shuffled. A payload that does not match the digest it is stored under fails.
    """
    damaged = F.raise_error(F.concat(F.lit("payload does not match its digest "), "sha256")).cast("string")
    facts = spark.read.parquet(f"{path}/payloads").select(
        F.when(F.sha2("payload", 256) == F.col("sha256"), F.col("sha256")).otherwise(damaged).alias("sha256"),
        F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"))
    return (spark.read.parquet(f"{path}/headers").join(facts, "sha256")
            .select("page_id", "payload_bytes", "payload_digest", _field("WARC-Type").alias("record_type"),
                    F.regexp_extract(_field("WARC-Refers-To"), r"^<urn:page:(-?\d+)>$", 1).cast("long").alias("refers_to"),
                    (_field("WARC-Payload-Digest") == F.concat(F.lit("sha1:"), "payload_digest")).alias("digest_agrees"),
                    _field("WARC-Target-URI").alias("url")))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the ``pages`` table and list the records read back."""
    path = Workspace(spark, "warc").root
    write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    return read_index(spark, path)
