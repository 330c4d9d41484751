"""Packing documents into sequences without losing the order they are trained in.

The order is cut into stretches of a few hundred sequences, and each stretch is packed on its
own.  A document thus stays near its moment, at the cost of one sequence per stretch that may
not be full.  No step needs more than one stretch in one place.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.packing import best_two_fit, cutter
from ledgerloom.llm.storage import stored, with_place
from ledgerloom.operators.ranking import with_position

PIECES = "doc_id long, place long, piece int, start long, length long, ids_crc32 long"
STRETCH = ["block", "stretch"]
# Documents are counted off in blocks of 2^16, so that running totals need no single task.
BLOCK_BITS = 16


def pack_in_order(
    docs: DataFrame, tokenizer: str, room: int = 1024, end_id: int = 2, together: int = 200
) -> DataFrame:
    """Every document's tokens in sequences of at most ``room`` tokens, in the order in which ``docs`` is stored.

    Returns per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.  Sequences are
    numbered from 0 in training order; each stretch holds about ``together`` of them.  Only documents
    longer than ``room`` are cut; their first piece takes the odd length.  A null or empty text is one
    end token.  Repeated documents are packed once per row, each where it stands; no rows give none.
    """
    texts = with_place(docs, "place").select(F.col("doc_id").cast("long"), "place", "text")
    pieces = stored(texts.mapInArrow(cutter(tokenizer, room, end_id, ("doc_id", "place")), PIECES), "pieces")
    earlier = Window.partitionBy("block").orderBy("place", "piece", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    tokens_before = F.coalesce(F.sum("length").over(earlier), F.lit(0))
    stretches = pieces.withColumn("block", F.shiftright("place", BLOCK_BITS)).withColumn(
        "stretch", F.floor(tokens_before / (together * room))
    )
    columns = f"{PIECES}, block long, stretch long, number long, offset long"
    packed = stored(stretches.groupBy(*STRETCH).applyInPandas(_packer(room), columns), "packed")

    middle = F.sum((F.col("place") - F.shiftleft("block", BLOCK_BITS)) * F.col("length")) / F.sum("length")
    sequences = packed.groupBy(*STRETCH, "number").agg(middle.alias("middle"))
    placed = with_position(sequences, [*STRETCH, "middle", "number"], "n_sequences")
    return packed.join(placed, [*STRETCH, "number"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", F.col("position").cast("long").alias("sequence_id"), "offset"
    )


def _packer(room: int):
    """The ``number`` of its sequence and the ``offset`` there for each piece of one stretch."""

    def pack(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["place", "piece", "doc_id"], ascending=False, ignore_index=True)
        waiting = defaultdict(list)
        for row, length in enumerate(pieces["length"]):
            waiting[length].append(row)
        number, offset, n = [0] * len(pieces), [0] * len(pieces), 0
        for lengths, times in best_two_fit({length: len(rows) for length, rows in waiting.items()}, room):
            for n in range(n, n + times):
                end = 0
                for length in lengths:
                    row = waiting[length].pop()
                    number[row], offset[row] = n, end
                    end += length
            n += 1
        return pieces.assign(number=number, offset=offset)

    return pack
