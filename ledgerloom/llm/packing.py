"""Packing documents into training sequences of a fixed number of tokens.

Which document lands where depends only on lengths, so the plan is made on counts per
length: at most ``room`` numbers, however many documents there are.  Each kind of
sequence in the plan says which lengths share a sequence and how often.  Documents then
take the places made for their length by their rank among documents of that length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.running import add_before
from ledgerloom.llm.storage import stored
from ledgerloom.llm.tokens import ID_BYTES, encoded

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pack_documents(docs: DataFrame, tokenizer: str, room: int = 1024, end_id: int = 2) -> DataFrame:
    """Every document's tokens placed in sequences of at most ``room`` tokens.

    Returns per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.  Only
    documents longer than ``room`` are cut; their first piece takes the odd length.  A null
    or empty text is one end token.  Repeated doc_ids, null ones too, are packed once per row.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    pieces = stored(texts.mapInArrow(cutter(tokenizer, room, end_id), PIECE_SCHEMA), "pieces")
    return pack(pieces, room)


def pack(pieces: DataFrame, room: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with doc_id, piece and ``length`` (1 to ``room``)."""
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = best_two_fit(counts, room)
    places, taken, first_sequence = [], Counter(), 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            # Places number taken[length] and on, one in each of the sequences of this kind.
            places.append((length, taken[length], taken[length] + times, first_sequence, offset))
            taken[length] += times
            offset += length
        first_sequence += times
    schema = "length long, from_rank long, to_rank long, first_sequence long, offset long"
    # At most a few places per length and kind of sequence: bounded by ``room``, not by the data.
    table = pieces.sparkSession.createDataFrame(places, schema)
    in_kind = (F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank"))
    counted = pieces.withColumn("one", F.lit(1))
    ranked = add_before(counted, ["length"], ["doc_id", "piece", "start"], "one", sum(counts.values()))
    ranked = ranked.withColumnRenamed("before", "rank")
    sequence = F.col("first_sequence") + F.col("rank") - F.col("from_rank")
    joined = ranked.alias("piece").join(F.broadcast(table).alias("place"), ["length"]).where(in_kind)
    return joined.select(*pieces.columns, sequence.alias("sequence_id"), "offset")


def best_two_fit(counts: dict[int, int], room: int) -> list[tuple[list[int], int]]:
    """Kinds of sequence as (lengths in it, how many such sequences), covering ``counts``.

    A sequence starts with the longest length left and is filled greedily with the longest
    that fits.  Then its shortest document gives way to two unpacked ones that together fill
    the widened gap more tightly, as long as that helps.  A kind is repeated while the
    counts allow, so the work depends on the number of lengths.
    """
    left = {length: n for length, n in counts.items() if n > 0}
    plan = []
    while left:
        lengths = _filled(left, room)
        used = Counter(lengths)
        times = min(left[length] // n for length, n in used.items())
        for length, n in used.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
        plan.append((lengths, times))
    return plan


def _filled(left: dict[int, int], room: int) -> list[int]:
    free = Counter(left)
    order = sorted(left, reverse=True)
    lengths: list[int] = []
    gap = room
    for length in order:
        n = min(gap // length, free[length])
        lengths += [length] * n
        free[length] -= n
        gap -= n * length
    while gap and len(lengths) > 1:
        shortest = lengths[-1]
        pair = _tightest_pair(free, gap + shortest, shortest)
        if pair is None:
            break
        lengths.pop()
        free[shortest] += 1
        free.subtract(pair)
        gap += shortest - sum(pair)
        lengths = sorted([*lengths, *pair], reverse=True)
    return lengths


def _tightest_pair(free: Counter, gap: int, least: int) -> tuple[int, int] | None:
    """Two unpacked lengths with the largest sum over ``least`` that is at most ``gap``."""
    lengths = sorted(length for length, n in free.items() if n > 0 and length < gap)
    best, pair = least, None
    low, high = 0, len(lengths) - 1
    while low <= high:
        short, long = lengths[low], lengths[high]
        if short + long > gap or (low == high and free[short] < 2):
            high -= 1
            continue
        if short + long > best:
            best, pair = short + long, (long, short)
        low += 1
    return pair


def cutter(tokenizer: str, room: int, end_id: int, carried: tuple = ("doc_id",)):
    """Token ids of each text, cut into pieces of at most ``room`` ids, each with its text's ``carried`` numbers."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners = zip(*[batch.column(name).to_pylist() for name in carried])
            rows = []
            for owner, tokens in zip(owners, encoded(batch.column("text").to_pylist(), tokenizer, end_id)):
                n = len(tokens) // ID_BYTES
                starts = [0, *range(n % room or room, n, room)]
                for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], n])):
                    crc = zlib.crc32(tokens[start * ID_BYTES : stop * ID_BYTES])
                    rows.append((*owner, piece, start, stop - start, crc))
            kinds = [*[pa.int64()] * len(carried), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = [*carried, "piece", "start", "length", "ids_crc32"]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return cut
