"""A compact store of token ids with quick access to single documents.

The documents lie in ascending doc_id order in segments.  A segment holds the compressed
ids of some hundred documents end to end, with the offset of each, so one document is
read by fetching one segment and decompressing only its own bytes.  Short documents
compress well alone because all share one zstandard dictionary, trained on id arrays of
the corpus and named in every segment by its SHA-256.

Folder layout (Parquet): ``dictionary`` (dictionary_hash, dictionary), ``segments`` and
``parts`` (ids that precede each range of segments).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.tokens import encoded

DICTIONARY_BYTES = 64 * 1024
SAMPLE_DOCS = 1000
SAMPLE_CHARS = 20_000
SEGMENT_DOCS = 256
SEGMENT_BYTES = 1 << 20
SEGMENT_SCHEMA = (
    "part int, first_doc long, last_doc long, start_in_part long, n_tokens long, dictionary_hash string, "
    "doc_ids array<long>, lengths array<long>, offsets array<long>, frames binary"
)


def write_token_archive(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode every whole text, add ``end_id``, and store the ids under ``path``.

    A null text counts as empty.  Rows are kept one for one: repeated doc_ids lie next to each
    other, rows without a doc_id come first.  The dictionary is fitted on at most SAMPLE_DOCS
    texts of at most SAMPLE_CHARS characters, picked by hash; it changes the size of the files,
    never their content.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    dictionary = _train(texts, tokenizer, end_id)
    name = hashlib.sha256(dictionary).hexdigest()
    spark = docs.sparkSession
    spark.createDataFrame([(name, dictionary)], "dictionary_hash string, dictionary binary").write.parquet(
        f"{path}/dictionary"
    )
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    packer = _packer(tokenizer, end_id, dictionary, name)
    ordered.mapInArrow(packer, SEGMENT_SCHEMA).write.parquet(f"{path}/segments")
    # One row per written partition.
    parts = spark.read.parquet(f"{path}/segments").groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_token_archive(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """doc_id, start (ids of all documents before it) and ``ids``, little-endian unsigned 32-bit.

    With ``doc_ids`` only the segments that can hold them are read.
    """
    found = spark.read.schema(SEGMENT_SCHEMA).parquet(f"{path}/segments")
    if doc_ids is not None:
        ranges = [F.lit(i).between(F.col("first_doc"), F.col("last_doc")) for i in doc_ids]
        found = found.where(_any(ranges))
    [(name, dictionary)] = spark.read.parquet(f"{path}/dictionary").collect()
    found = found.join(spark.read.parquet(f"{path}/parts"), "part")
    start = F.col("part_start") + F.col("start_in_part")
    columns = found.select("doc_ids", "lengths", "offsets", "frames", "dictionary_hash", start.alias("start"))
    wanted = None if doc_ids is None else frozenset(doc_ids)
    return columns.mapInArrow(_unpacker(bytes(dictionary), name, wanted), "doc_id long, start long, ids binary")


def _any(conditions: list) -> F.Column:
    out = F.lit(False)
    for condition in conditions:
        out = out | condition
    return out


def _train(texts: DataFrame, tokenizer: str, end_id: int) -> bytes:
    """Dictionary bytes; empty for an empty corpus."""
    short = texts.where(F.length("text").between(1, SAMPLE_CHARS)).withColumn("key", F.xxhash64("doc_id", "text"))
    # Keys alone find the sample, so no task sends more than a few kilobytes to find it.
    keys = [row["key"] for row in short.select("key").distinct().orderBy("key").limit(SAMPLE_DOCS).collect()]
    sample = short.where(F.col("key") <= max(keys, default=0)).dropDuplicates(["key"]).orderBy("key").collect()
    arrays = list(encoded([row["text"] for row in sample], tokenizer, end_id))
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
    except zstandard.ZstdError:
        # Too few texts to train on: their ids themselves serve as the dictionary.
        return b"".join(arrays)[:DICTIONARY_BYTES]


def _shared(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _packer(tokenizer: str, end_id: int, dictionary: bytes, name: str):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(dict_data=_shared(dictionary))
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            held: list[tuple[int | None, int, bytes]] = []
            size = 0
            for doc_id, tokens in zip(ids, encoded(batch.column("text").to_pylist(), tokenizer, end_id)):
                held.append((doc_id, len(tokens) // 4, compressor.compress(tokens)))
                size += len(held[-1][2])
                if len(held) == SEGMENT_DOCS or size >= SEGMENT_BYTES:
                    yield _segment(part, start, name, held)
                    start += sum(length for _, length, _ in held)
                    held, size = [], 0
            if held:
                yield _segment(part, start, name, held)
                start += sum(length for _, length, _ in held)

    return pack


def _segment(part: int, start: int, name: str, held: list[tuple[int | None, int, bytes]]) -> pa.RecordBatch:
    doc_ids, lengths, frames = zip(*held)
    known = [i for i in doc_ids if i is not None]
    row = {
        "part": part,
        "first_doc": min(known, default=None),
        "last_doc": max(known, default=None),
        "start_in_part": start,
        "n_tokens": sum(lengths),
        "dictionary_hash": name,
        "doc_ids": list(doc_ids),
        "lengths": list(lengths),
        "offsets": [0, *np.cumsum([len(frame) for frame in frames]).tolist()],
        "frames": b"".join(frames),
    }
    longs = pa.list_(pa.int64())
    kinds = [pa.int32(), *[pa.int64()] * 4, pa.string(), longs, longs, longs, pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], list(row))


def _unpacker(dictionary: bytes, name: str, wanted: frozenset | None):
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(dict_data=_shared(dictionary))
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary_hash"] != name:
                    raise ValueError(f"segment needs dictionary {row['dictionary_hash']}, the archive has {name}")
                starts = row["start"] + np.cumsum([0, *row["lengths"][:-1]])
                found = [
                    (doc_id, int(start), decompressor.decompress(row["frames"][a:b]))
                    for doc_id, start, a, b in zip(row["doc_ids"], starts, row["offsets"], row["offsets"][1:])
                    if wanted is None or doc_id in wanted
                ]
                columns = zip(*found) if found else ([], [], [])
                kinds = [pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "start", "ids"]
                )

    return unpack
