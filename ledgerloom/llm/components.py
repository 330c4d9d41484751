"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(member, root) for every id in ``links`` (a long, b long); root is the smallest id reachable.

    Alternates two steps until nothing changes: every id points its larger neighbours,
    then its smaller ones, at the smallest id it knows.  The links shrink to one star per
    component in a number of rounds that grows with the logarithm of the longest chain.
    Minima are aggregated before the shuffle, so an id with very many links stays cheap.
    Links with a null end and links from an id to itself are ignored.
    """
    pairs = links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")
    )
    pairs = stored(pairs.distinct(), "links")
    state = None
    while state != (state := _fingerprint(pairs)):
        both = pairs.unionByName(pairs.select(F.col("near").alias("node"), F.col("node").alias("near")))
        larger = _lowest(both).where("near > node").select(F.col("near").alias("node"), F.col("low").alias("near"))
        larger = larger.distinct()
        known = _lowest(larger)
        smaller = known.where("near <> low").select(F.col("near").alias("node"), F.col("low").alias("near"))
        own = known.select("node", F.col("low").alias("near"))
        pairs = stored(smaller.unionByName(own).distinct(), "links")
    roots = pairs.select(F.col("near").alias("member"), F.col("near").alias("root")).distinct()
    return pairs.select(F.col("node").alias("member"), F.col("near").alias("root")).unionByName(roots)


def lowest_names(links: DataFrame, names: DataFrame) -> DataFrame:
    """(id, lowest): the smallest ``name`` in the component of every id in ``links``.

    ``names`` gives each id a ``name``, which several ids may share.
    """
    roots = components(links).withColumnRenamed("member", "id").join(names.select("id", "name"), "id")
    lowest = roots.groupBy("root").agg(F.min("name").alias("lowest"))
    return roots.select("id", "root").join(lowest, "root").select("id", "lowest")


def _lowest(pairs: DataFrame) -> DataFrame:
    """Each pair with the smallest id among its node and the node's neighbours."""
    low = pairs.groupBy("node").agg(F.min("near").alias("low"))
    return pairs.join(low, "node").withColumn("low", F.least("low", "node"))


def _fingerprint(pairs: DataFrame) -> tuple:
    mixed = F.pmod(F.xxhash64("node", "near"), F.lit(1 << 40))
    return tuple(pairs.agg(F.count("*"), F.sum(mixed)).first())
