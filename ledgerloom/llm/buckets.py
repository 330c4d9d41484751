"""Comparing the members of hash buckets without ever gathering a large bucket in one task.

A bucket is cut into blocks of bounded size and every pair of blocks becomes a group of
its own, so one bucket that holds much of the data spreads over many tasks.  Groups are
laid out in sorted runs and many small ones are compared in one vectorised step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import stored

GROUP = ["bucket", "block_a", "block_b"]
PAIRS_AT_ONCE = 1 << 18


def block_pairs(rows: DataFrame, details: DataFrame, member: str, block_rows: int) -> DataFrame:
    """Members of every bucket with two or more, repeated for each pair of the bucket's blocks.

    ``rows`` has ``bucket`` and ``member``.  ``details``, with one row per member, is joined only
    to what is left of them.  Adds block_a <= block_b and ``second`` (the row stands on the second
    side of the pair), and sorts each partition so that groups are contiguous.
    """
    rows = rows.select("bucket", member)
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    own = F.pmod(F.xxhash64(member), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    paired = (
        rows.join(sizes, "bucket")
        .withColumn("blocks", F.ceil(F.col("members") / block_rows).cast("int"))
        .withColumn("own", own)
        .withColumn("other", other)
        .select(
            *rows.columns,
            F.least("own", "other").alias("block_a"),
            F.greatest("own", "other").alias("block_b"),
            (F.col("own") > F.col("other")).alias("second"),
        )
    )
    return _in_groups(paired, details, member)


def bucket_links(
    rows: DataFrame, details: DataFrame, member: str, block_rows: int, link: Callable[[Iterator], Iterator]
) -> DataFrame:
    """Links (a long, b long) that join the members of every bucket as comparing all of them would.

    ``link`` joins each member of a group to the first one it is linked to.  A bucket's smallest
    member goes into each of its blocks, so a first round, which sends every row once, joins to
    it most of a large bucket of near copies.  Only members left apart are then compared with the
    other blocks; those already joined need no comparing among themselves.
    """
    rows = rows.select("bucket", member)
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("members"), F.min(member).alias("lead"))
    blocks = F.ceil(F.col("members") / block_rows).cast("int").alias("blocks")
    sizes = stored(sizes.where("members > 1").select("bucket", "lead", "members", blocks), "buckets")
    own = F.pmod(F.xxhash64(member), F.col("blocks")).cast("int")
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    block = F.explode(F.when(F.col(member) == F.col("lead"), everywhere).otherwise(F.array(own)))
    placed = rows.join(sizes, "bucket").select("bucket", member, block.alias("block_a"))
    placed = placed.withColumn("block_b", F.col("block_a")).withColumn("second", F.lit(False))
    links = stored(_in_groups(placed, details, member).mapInArrow(link, "a long, b long"), "links")

    large = sizes.where("blocks > 1")
    if large.isEmpty():
        return links
    members = rows.join(large, "bucket").where(F.col(member) != F.col("lead"))
    joined = links.select(F.col("a").alias(member), F.col("b").alias("lead"), F.lit(True).alias("joined")).distinct()
    members = stored(members.join(joined, [member, "lead"], "left"), "members")
    apart = members.where("joined is null").groupBy("bucket").agg(
        F.ceil(F.count("*") / block_rows).cast("int").alias("apart")
    )
    if apart.isEmpty():
        return links
    # Blocks of members left apart come first and meet all blocks; the others meet only those.
    is_apart = F.col("joined").isNull()
    own = F.when(is_apart, F.pmod(F.xxhash64(member), F.col("apart"))).otherwise(
        F.col("apart") + F.pmod(F.xxhash64(member), F.col("blocks"))
    )
    last = F.when(is_apart, F.col("apart") + F.col("blocks")).otherwise(F.col("apart")) - 1
    met = (
        members.join(apart, "bucket")
        .withColumn("own", own.cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), last)))
        .select(
            "bucket",
            member,
            F.least("own", "other").alias("block_a"),
            F.greatest("own", "other").alias("block_b"),
            (F.col("own") > F.col("other")).alias("second"),
        )
    )
    return links.unionByName(_in_groups(met, details, member).mapInArrow(link, "a long, b long"))


def _in_groups(rows: DataFrame, details: DataFrame, member: str) -> DataFrame:
    """The rows with their details, each partition sorted so that groups are contiguous."""
    return rows.join(details, member).repartition(*GROUP).sortWithinPartitions(*GROUP, "second", member)


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables made of complete groups, with the row at which each row's group ends."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.flatnonzero(_changes(pa.Table.from_batches([batch])))
        if held and _same_group(held[-1], batch):
            cut = int(ends[0]) + 1 if len(ends) else batch.num_rows
            if not len(ends):
                held.append(batch)
                continue
            held.append(batch.slice(0, cut))
            yield _with_ends(held)
            held, batch = [], batch.slice(cut)
            ends = ends[1:] - cut
        elif held:
            yield _with_ends(held)
            held = []
        last = int(ends[-1]) + 1 if len(ends) else 0
        if last:
            yield _with_ends([batch.slice(0, last)])
        held = [batch.slice(last)]
    if held:
        yield _with_ends(held)


def _changes(table: pa.Table) -> np.ndarray:
    """True at each row whose successor belongs to another group."""
    out = np.zeros(max(table.num_rows - 1, 0), dtype=bool)
    for name in GROUP:
        values = table.column(name).to_numpy()
        out |= values[1:] != values[:-1]
    return out


def _same_group(before: pa.RecordBatch, after: pa.RecordBatch) -> bool:
    last = before.num_rows - 1
    return all(before.column(name)[last].as_py() == after.column(name)[0].as_py() for name in GROUP)


def _with_ends(batches: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches)
    last = np.append(np.flatnonzero(_changes(table)), table.num_rows - 1)
    return table, np.repeat(last + 1, np.diff(last, prepend=-1))


def pairs_in(table: pa.Table, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of the pairs to compare, in slices of bounded size.

    Within one block each pair comes once; of two blocks, only pairs across them.
    """
    rows = np.arange(len(ends))
    second = table.column("second").to_numpy()
    across = table.column("block_a").to_numpy() != table.column("block_b").to_numpy()
    # The first row of the second side, for each row of the first side.
    running = np.append(0, np.cumsum(second))
    begins = np.where(across, ends - (running[ends] - running[rows]), rows + 1)
    counts = np.where(across & second, 0, ends - begins)
    total = np.append(0, np.cumsum(counts))
    start = 0
    while start < len(rows):
        stop = max(int(np.searchsorted(total, total[start] + PAIRS_AT_ONCE, "right")) - 1, start + 1)
        part = counts[start:stop]
        left = np.repeat(rows[start:stop], part)
        if len(left):
            step = np.arange(len(left)) - np.repeat(np.cumsum(part) - part, part)
            yield left, begins[left] + step
        start = stop


def lowest_linked(n: int, left: np.ndarray, right: np.ndarray, labels: np.ndarray | None = None) -> np.ndarray:
    """For each of ``n`` rows the smallest row reachable over the links left-right."""
    labels = np.arange(n) if labels is None else labels.copy()
    while True:
        low = np.minimum(labels[left], labels[right])
        before = labels.copy()
        for side in (left, right):
            np.minimum.at(labels, before[side], low)
            np.minimum.at(labels, side, low)
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
        if np.array_equal(labels, before):
            return labels
