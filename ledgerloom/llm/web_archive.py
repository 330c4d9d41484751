"""A content-addressed archive of web pages that gives back the original WARC records.

Folder layout (Parquet): ``headers`` has the exact header block of every record with the
SHA-256 of its payload, as 32 bytes; ``payloads`` has each distinct payload once.  Joining the two on
the digest restores every record, copies included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Stands in for a missing page_id, so that such pages sort after all others.
NO_ID = (1 << 63) - 1
COMPACT = ("compression", "zstd")


def write_page_archive(
    pages: DataFrame, path: str, shared_from: int = 100, captured: str = "1970-01-01T00:00:00Z"
) -> None:
    """Store one WARC record per page under ``path``.

    The payload is the html in UTF-8; null html is an empty payload.  Of pages with equal
    payloads of at least ``shared_from`` bytes, the one with the smallest page_id is a response
    and the others revisit it; smaller payloads are always responses.  Pages without a page_id
    come after all others.  Repeated page_ids keep a record each.  Line ends in a url, which
    would break the header, are dropped.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    records = pages.select(
        F.coalesce(F.col("page_id").cast("long"), F.lit(NO_ID)).alias("page_id"), "url", payload.alias("payload")
    ).withColumn("digest", _digest())
    brief = records.select(
        "page_id", "url", "digest", F.length("payload").alias("size"), F.xxhash64("payload").alias("check")
    )
    first = brief.groupBy("digest").agg(
        F.min("page_id").alias("first_id"),
        # Equal digests must mean equal bytes.
        F.assert_true(
            (F.min("size") == F.max("size")) & (F.min("check") == F.max("check")), F.lit("payload digests collide")
        ).alias("checked"),
    )
    linked = brief.join(first.where("checked is null").drop("checked"), "digest")
    revisits = (F.col("size") >= shared_from) & (F.col("page_id") != F.col("first_id"))
    linked = linked.withColumn("refers_to", F.when(revisits, F.col("first_id")))
    linked.select("page_id", _header(captured).alias("header"), "digest").write.option(*COMPACT).parquet(f"{path}/headers")

    keepers = first.select(F.col("first_id").alias("page_id"), "digest")
    payloads = records.drop("url").join(keepers, ["page_id", "digest"], "left_semi")
    payloads.dropDuplicates(["page_id", "digest"]).select("digest", "payload").write.option(*COMPACT).parquet(
        f"{path}/payloads"
    )


def _digest() -> F.Column:
    return F.unhex(F.sha2("payload", 256))


def _header(captured: str) -> F.Column:
    """The record's header block, up to and with the empty line that ends it."""
    revisit = F.col("refers_to").isNotNull()
    urn = lambda column: F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    fields = [
        F.lit("WARC/1.1"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", urn("page_id")),
        field("WARC-Date", F.lit(captured)),
        field("WARC-Target-URI", F.regexp_replace("url", "[\r\n]", "")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.lower(F.hex("digest")))),
        F.when(revisit, field("WARC-Refers-To", urn("refers_to"))),
        F.when(revisit, field("WARC-Profile", F.lit(REVISIT_PROFILE))),
        field("Content-Type", F.lit("text/html; charset=utf-8")),
        field("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("size")).cast("string")),
    ]
    return F.concat(F.concat_ws(LINE, *fields), F.lit(LINE * 2))


def read_page_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record: page_id, record_type, refers_to, url, header, digest and its full payload.

    Revisits get the payload they refer to.  A payload whose bytes don't match its digest
    stops the job.
    """
    headers, payloads = (spark.read.parquet(f"{path}/{part}") for part in ("headers", "payloads"))
    field = lambda name: F.regexp_extract("header", f"\r\n{name}: ([^\r]*)\r", 1)
    number = lambda name: F.regexp_extract(field(name), "([0-9-]+)>$", 1)
    known = lambda value: F.when((value != "") & (value != str(NO_ID)), value.cast("long"))
    sound = F.when(_digest() == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.hex("digest"))).cast("binary")
    )
    return headers.join(payloads.select("digest", sound.alias("payload")), "digest").select(
        known(number("WARC-Record-ID")).alias("page_id"),
        field("WARC-Type").alias("record_type"),
        known(number("WARC-Refers-To")).alias("refers_to"),
        F.when(F.col("header").contains("\r\nWARC-Target-URI: "), field("WARC-Target-URI")).alias("url"),
        "header",
        "digest",
        "payload",
    )


def export_warc(records: DataFrame, path: str) -> None:
    """Write the records of ``read_page_archive`` as gzipped WARC files for other tools."""
    block = F.when(F.col("record_type") == "response", F.col("payload").cast("string")).otherwise("")
    record = F.concat("header", block)
    records.select(record).write.option("lineSep", LINE * 2).option("compression", "gzip").text(path)
