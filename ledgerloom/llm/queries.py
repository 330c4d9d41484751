"""Jobs over a folder of tables: each takes (spark, folder) and returns one row per item.

The folder holds ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html),
``embeddings`` (vec_id, embedding, label) and ``benchmark`` (item_id, text) as Parquet.  The vocabulary comes from the
folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import (
    curriculum,
    fluency,
    infilling,
    near_text,
    near_vectors,
    outliers,
    packing,
    page_text,
    placement,
    ranked_search,
    secret_scan,
    token_archive,
    web_archive,
)
from ledgerloom.llm.tokens import tokenizer_path
from ledgerloom.session import work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as a WARC record and describe what the archive gives back."""
    path = work_dir(spark, "page-archive")
    web_archive.write_page_archive(_table(spark, folder, "pages"), path)
    return web_archive.read_page_archive(spark, path).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_path())


def placed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard, of 256, that each document belongs to."""
    shards = [f"shard-{number:03d}" for number in range(256)]
    return placement.place_documents(_table(spark, folder, "documents"), shards)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_text.near_text_classes(_table(spark, folder, "documents"))


def archived_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Store the token ids of every document and describe what the store gives back."""
    path = work_dir(spark, "token-archive")
    token_archive.write_token_archive(_table(spark, folder, "documents"), path, tokenizer_path())
    n_tokens = (F.length("ids") / 4).cast("long").alias("n_tokens")
    read = token_archive.read_token_archive(spark, path)
    return read.select("doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often, and when in the training run, each document is used."""
    return curriculum.plan_mix(_table(spark, folder, "documents")).drop("row_key")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether it passes the quality rules."""
    return outliers.judge_quality(_table(spark, folder, "documents")).drop("row_key")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """How many embeddings each one nearly equals, and its component."""
    return near_vectors.near_vector_links(_table(spark, folder, "embeddings"))


def extracted_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return page_text.page_texts(_table(spark, folder, "pages"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How usual each document's word sequences are in the other documents."""
    return fluency.score_documents(_table(spark, folder, "documents"))


def infilling_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is cut to train filling in its middle, with digests of the result and of the way back."""
    return infilling.rearrange(_table(spark, folder, "documents")).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restored("output", "form"), 256).alias("restored_sha256"),
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, with counts and a digest of those that patterns alone find."""
    by_pattern = F.filter("spans", lambda span: span["kind"].isin("assign", "access", "hex"))

    def listed(spans: F.Column) -> F.Column:
        written = F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]))
        return F.array_join(written, ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return secret_scan.find_secrets(_table(spark, folder, "documents")).select(
        "doc_id",
        *map(count, ("assign", "access", "hex")),
        F.sha2(listed(by_pattern), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
