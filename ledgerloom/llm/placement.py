"""Placing documents on shards through a fixed lookup table.

Each shard prefers the table's slots in an order of its own, and the shards take turns
claiming their next free one until the table is full.  A document's hash picks a slot in
constant time.  Shards get almost equal shares, and when one is added or removed few
documents of the others move.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Prime, so that every step size visits all slots; over 100 slots for each of 600 shards.
SLOTS = 65_537


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The shard (its place in ``shards``) that owns each slot; ``slots`` must be prime."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct, at least one, and no more than slots")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("slots must be prime")
    seeds = [hashlib.sha256(name.encode()).digest() for name in shards]
    place = [int.from_bytes(seed[:8], "big") % slots for seed in seeds]
    step = [int.from_bytes(seed[8:16], "big") % (slots - 1) + 1 for seed in seeds]
    owner = [-1] * slots
    claimed = 0
    while claimed < slots:
        for shard in range(len(shards)):
            while owner[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % slots
            owner[place[shard]] = shard
            claimed += 1
            if claimed == slots:
                break
    return owner


def place_documents(docs: DataFrame, shards: list[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """doc_id, slot and shard for every row; equal keys always share a shard, null ones too."""
    table = docs.sparkSession.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(lookup_table(shards, slots))], "slot long, shard string"
    )
    keyed = docs.select("doc_id", F.pmod(F.xxhash64(key), F.lit(slots)).cast("long").alias("slot"))
    # ``slots`` rows, whatever the number of documents.
    return keyed.join(F.broadcast(table), "slot").select("doc_id", "slot", "shard")
