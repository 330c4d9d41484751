"""Scoring texts by how usual their word sequences are in the rest of the corpus.

The n-gram counts are a table spread over tasks by hash.  Documents are taken in blocks of a
few megabytes; a block asks the table for each of its distinct n-grams once, however often
they occur in it, and sums the answers per document.  N-grams and counts travel packed, and
each length is counted and stored before the next one starts, so the corpus-wide exchange
stays near the size of the text however long the n-grams get.

A word's stupid-backoff score is the count of the n-gram that ends in it, divided by the
count of the n-gram's beginning.  If the n-gram is unknown it is 0.4 times the score with
one word of context less.  Counts leave out the document itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import shuffles_removed, stored
from ledgerloom.llm.words import mix, slices, word_hashes

ORDER = 3
BACKOFF = 0.4
# What a word that no other document has counts as.
UNSEEN = 0.5
BLOCK_BYTES = 1 << 22
GRAMS_TOGETHER = 1_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def score_documents(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """One row per document: doc_id, n_words, log_score (sum over words), mean_log_score.

    Null, empty and blank texts have no words, a sum of 0 and a null mean.  Repeated rows are
    scored one by one and count as other documents of each other.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    schema = "block long, n_words long, doc_ids array<long>, offsets array<long>, data binary"
    blocks = stored(texts.mapInArrow(_gather, schema), "text-blocks")
    total = blocks.agg(F.coalesce(F.sum("n_words"), F.lit(0))).first()[0]
    parts = total // GRAMS_TOGETHER + 16
    counted = [_counted(blocks, n, parts).withColumn("n", F.lit(n)) for n in range(1, order + 1)]
    # As many entries as a block has distinct n-grams, at most.
    answer = F.sort_array(F.collect_list(F.struct("n", "part", "totals")))
    answers = reduce(DataFrame.unionByName, counted).groupBy("block").agg(answer.alias("answers"))
    schema = "doc_id long, n_words long, log_score double, mean_log_score double"
    return blocks.drop("n_words").join(answers, "block", "left").mapInArrow(_score(order, total), schema)


def _counted(blocks: DataFrame, n: int, parts: int) -> DataFrame:
    """For each block and part of the count table: corpus-wide counts of the block's n-grams of ``n`` words."""
    asked = blocks.select("block", "offsets", "data").mapInArrow(
        _ask(n, parts), "part int, block long, grams binary, counts binary"
    )
    answers = asked.groupBy("part").applyInArrow(_count, "part int, block long, totals binary")
    with shuffles_removed(blocks.sparkSession):
        return stored(answers, "gram-counts")


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of whole documents; a block's number is unique among all tasks."""
    block = TaskContext.get().partitionId() << 32
    pack = zstandard.ZstdCompressor()
    for batch in batches:
        for first, data, offsets in slices(batch.column("text"), BLOCK_BYTES):
            doc_ids = batch.column("doc_id").slice(first, len(offsets) - 1).to_pylist()
            values = [block, len(word_hashes(data, offsets)[0]), doc_ids, offsets.tolist(), pack.compress(data.tobytes())]
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            columns = [pa.array([value], kind) for value, kind in zip(values, kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["block", "n_words", "doc_ids", "offsets", "data"])
            block += 1


def _grams(batch: pa.RecordBatch, row: int, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the n-gram of each length (rows) that ends at each word; 0 where the text is too short.

    Also returns the number of words of each text.
    """
    data = np.frombuffer(zstandard.decompress(batch.column("data")[row].as_py()), dtype=np.uint8)
    words, offsets = word_hashes(data, batch.column("offsets")[row].values.to_numpy())
    place = np.arange(len(words)) - np.repeat(offsets[:-1], np.diff(offsets))
    out = np.zeros((order, len(words)), dtype=np.uint64)
    out[0] = words
    for n in range(1, order):
        out[n, n:] = mix(out[n - 1, n - 1 : -1] * _STEP + words[n:])
        out[n, place < n] = 0
    # 56 bits tell n-grams apart and travel in less space than 64.
    return out & ~np.uint64(0xFF), np.diff(offsets)


def _parts(grams: np.ndarray, parts: int) -> np.ndarray:
    """The part of the count table, in the order of the hashes, that each n-gram belongs to."""
    return ((grams >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def _ask(n: int, parts: int):
    """For each block and part of the count table: distinct n-grams and their counts in the block."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in enumerate(batch.column("block").to_pylist()):
                grams, counts = np.unique(_grams(batch, row, n)[0][-1], return_counts=True)
                part, first = np.unique(_parts(grams, parts), return_index=True)
                ends = np.append(first[1:], len(grams))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(part.astype(np.int32)),
                        pa.array(np.full(len(part), block, dtype=np.int64)),
                        pa.array([_by_byte(grams[a:b]) for a, b in zip(first, ends)], pa.binary()),
                        pa.array([_by_byte(counts[a:b].astype("<u4")) for a, b in zip(first, ends)], pa.binary()),
                    ],
                    ["part", "block", "grams", "counts"],
                )

    return ask


def _by_byte(values: np.ndarray) -> bytes:
    """All first bytes, then all second ones, and so on, compressed; sorted or small numbers shrink most so."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), 1)


def _from_bytes(data: bytes, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    data = zstandard.decompress(data)
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(width, -1).T).view(kind).reshape(-1)


def _count(table: pa.Table) -> pa.Table:
    """One part of the count table: totals for each block, in the order it asked."""
    grams = [_from_bytes(data, "<u8") for data in table.column("grams").to_pylist()]
    counts = np.concatenate([_from_bytes(data, "<u4") for data in table.column("counts").to_pylist()])
    _, place = np.unique(np.concatenate(grams), return_inverse=True)
    totals = np.bincount(place, counts)[place].astype("<u8")
    ends = np.cumsum([len(one) for one in grams])[:-1]
    answers = pa.array([_by_byte(one) for one in np.split(totals, ends)], pa.binary())
    return pa.table({"part": table.column("part"), "block": table.column("block"), "totals": answers})


def _score(order: int, total: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                grams, words = _grams(batch, row, order)
                sums = np.zeros(len(words))
                if len(grams[0]):
                    answers = batch.column("answers")[row].as_py()
                    counts = np.zeros_like(grams)
                    for n, same_length in enumerate(grams, 1):
                        totals = np.concatenate([_from_bytes(one["totals"], "<u8") for one in answers if one["n"] == n])
                        _, place = np.unique(same_length, return_inverse=True)
                        counts[n - 1] = totals[place] - _own_counts(same_length, words)
                    counts[grams == 0] = 0
                    logs = _log_scores(counts, grams != 0, np.repeat(total - words, words))
                    sums = np.bincount(np.repeat(np.arange(len(words)), words), logs, minlength=len(words))
                means = pa.array(np.divide(sums, words, where=words > 0, out=np.zeros(len(words))), mask=words == 0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[row].values, pa.array(words.astype(np.int64)), pa.array(sums), means],
                    ["doc_id", "n_words", "log_score", "mean_log_score"],
                )

    return score


def _own_counts(grams: np.ndarray, words: np.ndarray) -> np.ndarray:
    """How often the n-gram that ends at each word occurs in that word's own text."""
    owner = np.repeat(np.arange(len(words), dtype=np.uint64), words)
    _, place, counts = np.unique(mix(grams + mix(owner + _STEP)), return_inverse=True, return_counts=True)
    return counts[place].astype(np.uint64)


def _log_scores(counts: np.ndarray, whole: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Natural logarithm of each word's score.

    Row n of ``counts`` has the n-grams of n + 1 words; ``whole`` is false where a text begins too late
    for one.
    """
    scores = np.maximum(counts[0], UNSEEN) / np.maximum(others, 1)
    for n in range(1, len(counts)):
        beginning = np.append(0, counts[n - 1][:-1])
        known = counts[n] > 0
        longer = np.divide(counts[n], beginning, where=known, out=np.zeros(len(scores)))
        scores = np.where(known, longer, np.where(whole[n], BACKOFF * scores, scores))
    return np.log(scores)
