"""Near-duplicate embeddings: vectors of one label that point in almost the same direction.

Cross-polytope hashing brings close vectors into common buckets; each vector goes to several
buckets per table, so few tables are enough.  Vectors are compared only within buckets, by
their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.buckets import block_pairs, lowest_linked, pairs_in, whole_groups
from ledgerloom.llm.components import lowest_names
from ledgerloom.llm.rotations import probe_keys
from ledgerloom.llm.storage import stored

# At a cosine of 0.98 in 64 dimensions two vectors share a bucket of one table in 95 of 100
# cases, so five tables miss fewer than one pair in a million.
TABLES = 5
PROBES = 3
BLOCK_ROWS = 1024


def near_vector_links(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Vectors link when their labels are equal and their cosine, in double precision, is at least
    ``cosine``.  ``n_links`` counts the vectors linked directly, ``component_id`` is the smallest
    vec_id reachable over links and ``kept`` marks it.  Vectors without a label, null, empty or
    zero ones and those with a null or non-finite component link with nothing, as do vectors of
    different lengths.  Equal vectors are folded into one before hashing.  Repeated rows count
    once; a vec_id with several vectors gives a row for each.  Rows without a vec_id are left out.
    """
    known = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long"), "label", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    sound = F.coalesce(sound, F.lit(False))
    usable = known.where(sound).distinct()
    folded = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("name"), F.count("*").alias("copies"))
    # Each distinct vector has an id of its own, as vec_ids may repeat.
    folded = stored(folded.withColumn("id", F.monotonically_increasing_id()), "vectors")
    members = usable.join(folded, ["label", "embedding"]).select("vec_id", "id", "name", "copies")

    space = F.xxhash64("label", F.size("embedding")).alias("space")
    hashed = folded.select("id", "embedding", space).mapInArrow(_hash, "id long, keys array<long>, unit array<double>")
    hashed = stored(hashed, "vector-keys").join(folded.select("id", "copies"), "id")
    buckets = hashed.select(F.explode("keys").alias("bucket"), "id")
    compared = block_pairs(buckets, hashed, "id", BLOCK_ROWS)
    found = stored(compared.mapInArrow(_compare(cosine), "id long, near long, links long"), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    lowest = lowest_names(found.select(F.col("id").alias("a"), F.col("near").alias("b")), folded)

    component = F.coalesce("lowest", "name")
    linked = members.join(links, "id", "left").join(lowest, "id", "left")
    linked = linked.select(
        "vec_id",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).cast("long").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )
    alone = known.where(~sound).select("vec_id").distinct()
    none = [F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")]
    return linked.unionByName(alone.select("vec_id", *none))


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vector and bucket keys, which take in the label, for each vector."""
    for batch in batches:
        rows = [np.array(values, dtype=np.float64) for values in batch.column("embedding").to_pylist()]
        space = batch.column("space").to_numpy().view(np.uint64)
        ids = batch.column("id").to_numpy()
        for width in {len(row) for row in rows}:
            own = [i for i, row in enumerate(rows) if len(row) == width]
            matrix = np.stack([rows[i] for i in own])
            # Scaling first keeps the squares of very large and very small numbers finite.
            matrix /= np.abs(matrix).max(axis=1, keepdims=True)
            units = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
            keys = (probe_keys(units, TABLES, PROBES) ^ space[own][:, None, None]).view(np.int64)
            ends = np.arange(len(own) + 1, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids[own]),
                    pa.ListArray.from_arrays(ends * TABLES * PROBES, pa.array(keys.reshape(-1))),
                    pa.ListArray.from_arrays(ends * width, pa.array(units.reshape(-1))),
                ],
                ["id", "keys", "unit"],
            )


def _compare(cosine: float):
    """Links counted for each vector, and one link that joins it to the rest of its group."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, ends in whole_groups(batches):
            n = table.num_rows
            bucket, ids, copies = (table.column(name).to_numpy() for name in ("bucket", "id", "copies"))
            keys = table.column("keys").combine_chunks().flatten().to_numpy().reshape(n, TABLES, PROBES)
            units = table.column("unit").combine_chunks()
            width = np.diff(units.offsets.to_numpy())
            flat, start = units.flatten().to_numpy(), np.cumsum(width) - width
            roots, links = np.arange(n), np.zeros(n)
            for left, right in pairs_in(table, ends):
                # All vectors of a bucket have one length, but buckets can differ.
                near = np.zeros(len(left), dtype=bool)
                for size in np.unique(width[left]):
                    own = np.flatnonzero((width[left] == size) & (width[right] == size))
                    near[own] = _cosines(flat, start[left[own]], start[right[own]], size) >= cosine
                left, right = left[near], right[near]
                # A pair that meets in several buckets counts in the smallest.
                shared = keys[left][:, :, :, None] == keys[right][:, :, None, :]
                common = np.where(shared.any(axis=3), keys[left], np.iinfo(np.int64).max).min(axis=(1, 2))
                here = common == bucket[left]
                left, right = left[here], right[here]
                links += np.bincount(left, copies[right], minlength=n) + np.bincount(right, copies[left], minlength=n)
                roots = lowest_linked(n, left, right, roots)
            hit = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[hit]), pa.array(ids[roots[hit]]), pa.array(links[hit].astype(np.int64))],
                ["id", "near", "links"],
            )

    return compare


def _cosines(flat: np.ndarray, left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
    out = np.empty(len(left))
    place = np.arange(width)
    for start in range(0, len(left), 1 << 15):
        part = slice(start, start + (1 << 15))
        out[part] = np.einsum(
            "ij,ij->i", flat[left[part, None] + place], flat[right[part, None] + place]
        )
    return out
