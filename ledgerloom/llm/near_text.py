"""Near-duplicate texts: classes of documents linked by similar word shingles.

Two texts are linked when the Jaccard similarity of their sets of five-word shingles is at
least 0.8.  Signatures only propose: bands of a dart signature bring texts into buckets,
signatures pick the plausible pairs there, and the shingles themselves decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.buckets import bucket_links, lowest_linked, pairs_in, whole_groups
from ledgerloom.llm.components import components
from ledgerloom.llm.darts import dart_signatures
from ledgerloom.llm.storage import stored
from ledgerloom.llm.words import mix, shingles, slices, word_hashes

BANDS = 24
BAND_ROWS = 6
# Four standard errors of the estimate below the similarity that links texts.
ESTIMATE_SLACK = 4 * (0.8 * 0.2 / (BANDS * BAND_ROWS)) ** 0.5


def near_text_classes(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row per document: doc_id, class_id (smallest doc_id linked to it), kept.

    Links chain: a class holds every document reachable over linked texts.  Exact copies are
    folded into one text first, so thousands of copies cost no comparisons.  Null, empty and
    blank texts have no shingles; each is a class of its own.  A text of fewer than ``width``
    words counts as one shingle, and one of any length is compared whole.  Repeated rows give one
    row; a doc_id with several texts gives one for each.  Rows without a doc_id can't be referred
    to and are left out.  ``kept`` marks one text per class.
    """
    return _classes(docs, width, similarity).drop("digest")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of every near-duplicate class; rows without a doc_id stay."""
    kept = _classes(docs).where("kept").select("doc_id", "digest").alias("kept")
    doc = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    named = docs.where("doc_id is not null").select(doc, "doc_id", F.sha2("text", 256).alias("digest")).alias("all")
    same = (F.col("all.doc_id") == F.col("kept.doc_id")) & F.col("all.digest").eqNullSafe(F.col("kept.digest"))
    once = named.join(kept, same, "left_semi").dropDuplicates(["doc_id", "digest"])
    return once.select("doc.*").unionByName(docs.where("doc_id is null"))


def _classes(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """``near_text_classes`` with the ``digest`` of each text."""
    digest = F.sha2("text", 256).alias("digest")
    known = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text", digest)
    has_words = F.coalesce(F.col("text").rlike("[^\\x20\\x09-\\x0D]"), F.lit(False))
    texts = known.where(has_words)
    schema = "doc_id long, digest string, bands array<long>, signature binary"
    signed = stored(texts.mapInArrow(_signer(width), schema), "signatures")
    # Each distinct text has an id of its own, as doc_ids may repeat.
    first = signed.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    first = stored(first.withColumn("id", F.monotonically_increasing_id()), "texts")

    distinct = signed.join(first, ["digest", "doc_id"]).dropDuplicates(["id"])
    buckets = distinct.select(F.explode("bands").alias("bucket"), "id")
    short = distinct.select("id", "signature")
    plausible = bucket_links(buckets, short, "id", 1024, _plausible_links(similarity))

    groups = stored(components(plausible).select(F.col("root").alias("bucket"), F.col("member").alias("id")), "groups")
    related = first.join(groups.select("id"), "id", "left_semi")
    related = texts.join(related, ["digest", "doc_id"]).select("id", "text").dropDuplicates(["id"])
    # Stored, so that finding these texts among all others happens once.
    related = stored(related, "related").join(short, "id")
    links = bucket_links(groups, related, "id", 256, _proven_links(width, similarity))

    roots = components(links).withColumnRenamed("member", "id")
    by_text = first.join(roots, "id", "left").withColumn("class", F.coalesce("root", "id"))
    keeper = by_text.groupBy("class").agg(F.min(F.struct("doc_id", "digest")).alias("keeper"))
    by_text = by_text.select("digest", "class").join(keeper, "class")
    class_id = F.col("keeper.doc_id").alias("class_id")
    kept = (F.struct("doc_id", "digest") == F.col("keeper")).alias("kept")
    with_class = signed.select("doc_id", "digest").distinct().join(by_text, "digest")
    blank = known.where(~has_words).select("doc_id", "digest").distinct()
    return with_class.select("doc_id", class_id, kept, "digest").unionByName(
        blank.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(True).alias("kept"), "digest")
    )


def _shingle_sets(texts: pa.ChunkedArray, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per slice of texts: number of the first, distinct sorted shingles, their owners."""
    for start, data, offsets in slices(texts):
        words, words_at = word_hashes(data, offsets)
        values, at = shingles(words, words_at, width)
        owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
        order = np.lexsort((values, owner))
        values, owner = values[order], owner[order]
        new = np.ones(len(values), dtype=bool)
        new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
        yield start, values[new], owner[new]


def _signer(width: int):
    """Band keys and a short signature for each text."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = BANDS * BAND_ROWS
        place = np.arange(1, size + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15 | 1)
        for batch in batches:
            for start, values, owner in _shingle_sets(batch.column("text"), width):
                # Every text has a word, so the last one has a shingle too.
                n = int(owner[-1]) + 1
                darts = dart_signatures(values, np.ones(len(values)), owner, n, size)
                bands = mix(darts * place).reshape(n * BANDS, BAND_ROWS).sum(axis=1, dtype=np.uint64)
                short = (darts >> np.uint64(16)).astype("<u2")
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(start, n),
                        batch.column("digest").slice(start, n),
                        pa.ListArray.from_arrays(
                            np.arange(n + 1, dtype=np.int32) * BANDS, pa.array(mix(bands).view(np.int64))
                        ),
                        pa.array([row.tobytes() for row in short], pa.binary()),
                    ],
                    ["doc_id", "digest", "bands", "signature"],
                )

    return sign


def _signatures(table: pa.Table) -> np.ndarray:
    data = b"".join(table.column("signature").to_pylist())
    return np.frombuffer(data, dtype="<u2").reshape(table.num_rows, -1)


def _links(ids: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """A link from each id to its root, where they differ."""
    moved = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[roots[moved]])], ["a", "b"])


def _plausible_links(similarity: float):
    """Links that join, in each bucket, the texts with signatures close enough to be compared."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, ends in whole_groups(batches):
            signature, roots = _signatures(table), np.arange(len(ends))
            for left, right in pairs_in(table, ends):
                apart = roots[left] != roots[right]
                left, right = left[apart], right[apart]
                alike = (signature[left] == signature[right]).mean(axis=1) >= similarity - ESTIMATE_SLACK
                roots = lowest_linked(len(roots), left[alike], right[alike], roots)
            yield _links(table.column("id").to_numpy(), roots)

    return link


def _proven_links(width: int, similarity: float):
    """Links that join the texts whose shingle sets are similar enough."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, ends in whole_groups(batches):
            sets: list[np.ndarray] = []
            for _, values, owner in _shingle_sets(table.column("text"), width):
                sets += np.split(values, np.flatnonzero(np.diff(owner)) + 1)
            signature, roots = _signatures(table), np.arange(len(ends))
            for left, right in pairs_in(table, ends):
                alike = (signature[left] == signature[right]).mean(axis=1)
                likely = alike >= similarity - ESTIMATE_SLACK
                order = np.argsort(-alike[likely], kind="stable")
                roots = _join_similar(sets, left[likely][order], right[likely][order], roots, similarity)
            yield _links(table.column("id").to_numpy(), roots)

    return link


def _join_similar(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, roots: np.ndarray, similarity: float
) -> np.ndarray:
    """Join rows over pairs that prove similar, testing only pairs not yet joined, likeliest first."""
    while True:
        apart = roots[left] != roots[right]
        left, right = left[apart], right[apart]
        if not len(left):
            return roots
        # The first remaining pair of every row on the left.
        _, first = np.unique(left, return_index=True)
        proven = np.array([_jaccard(sets[a], sets[b]) >= similarity for a, b in zip(left[first], right[first])])
        roots = lowest_linked(len(roots), left[first][proven], right[first][proven], roots)
        left, right = np.delete(left, first), np.delete(right, first)


def _jaccard(a: np.ndarray, b: np.ndarray) -> float:
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    at = np.minimum(np.searchsorted(large, small), len(large) - 1)
    shared = int((large[at] == small).sum())
    return shared / (len(a) + len(b) - shared)
