"""The best documents for each query text, by summed term weights in whole numbers.

A document's *impact vector* holds, for every query term in it, how much that term counts
there.  A document's score for a query is the inner product of its impacts with the query's
term weights.  Vectors are searched longest first, in buckets:

* a bucket whose longest vector can't reach a query's tenth-best score so far is passed over
  (Cauchy-Schwarz), and so is everything after it;
* inside a bucket, the query's heaviest coordinates bound each document's score: their exact
  share, plus at most the product of what is left of both lengths;
* only documents that pass are scored, exactly, in integers.

Queries are taken in blocks whose terms fit in memory; every block is held against all
documents, and each task hands on only its best documents per query.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.arrow_parts import text_parts
from ledgerloom.llm.storage import stored

# ASCII letters and digits and everything beyond ASCII make terms; only A-Z change case.
_APART = {i: " " for i in range(128) if not chr(i).isalnum()}
_LOWER = {i: chr(i + 32) for i in range(ord("A"), ord("Z") + 1)}
FOLDED = bytes(ord((_APART | _LOWER).get(i, chr(i))) for i in range(256))

BLOCK_TERMS = 20_000
BUCKET_ROWS = 512
HEAVY_TERMS = 8
COUNTS_SCHEMA = "doc_id long, n long, terms array<int>, counts array<long>"
FOUND_SCHEMA = "item int, doc_id long, score long"


@dataclass
class Block:
    """Some queries: their ids, their terms as places in ``vocabulary``, and that vocabulary."""

    ids: list
    terms: list[np.ndarray]
    vocabulary: pa.LargeStringArray


@dataclass
class Query:
    """A query's terms, heaviest first, with their weights, and the length of the weight vector."""

    terms: np.ndarray
    weights: np.ndarray
    length: float


def best_documents(docs: DataFrame, queries: DataFrame, best: int = 10) -> DataFrame:
    """item_id, rank, doc_id and score of the ``best`` documents with a score above 0 per query.

    ``queries`` holds (item_id, text) and ``docs`` (doc_id, text); other columns play no part.
    Equal scores rank by ascending doc_id, a missing one first.  Null and empty texts have no
    terms: such queries get no rows.  Repeated rows count each by itself, in both tables.
    Texts of any length are read whole.
    """
    spark = docs.sparkSession
    results = [_search(docs, block, best) for block in query_blocks(queries)]
    if not results:
        item_type = queries.schema["item_id"].dataType.simpleString()
        return spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    out = results[0]
    for result in results[1:]:
        out = out.unionByName(result)
    return out


def terms_of(text: str | None) -> list[str]:
    """All terms of one text, in order."""
    return re.sub(r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]", " ", text or "").translate(_LOWER).split(" ")


def query_blocks(queries: DataFrame, block_terms: int = BLOCK_TERMS) -> Iterator[Block]:
    """The queries in blocks of up to ``block_terms`` distinct terms; one query is never cut."""
    held: list[tuple[object, set[str]]] = []
    known: set[str] = set()
    for row in queries.select("item_id", "text").toLocalIterator():
        terms = {term for term in terms_of(row["text"]) if term}
        if held and len(known | terms) > block_terms:
            yield _block(held, known)
            held, known = [], set()
        if terms:
            held.append((row["item_id"], terms))
            known |= terms
    if held:
        yield _block(held, known)


def _block(held: list[tuple[object, set[str]]], known: set[str]) -> Block:
    vocabulary = sorted(known)
    place = {term: i for i, term in enumerate(vocabulary)}
    terms = [np.array(sorted(place[term] for term in one)) for _, one in held]
    return Block([item_id for item_id, _ in held], terms, pa.array(vocabulary, pa.large_string()))


def _search(docs: DataFrame, block: Block, best: int) -> DataFrame:
    counted = stored(count_terms(docs, block.vocabulary), "term-counts")
    n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    # One row per term of the block.
    holders = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    queries = [_weighted(terms, holders, n_docs) for terms in block.terms]

    damping = f"8 * (10 + (90 * n * {n_docs}L) div {max(n_terms or 0, 1)}L)"
    impacts = f"transform(counts, count -> (1000000000L * count) div (1000L * count + {damping}))"
    vectors = (
        counted.where(F.size("terms") > 0)
        .select("doc_id", "terms", F.expr(impacts).alias("impacts"))
        .withColumn("length", F.expr("sqrt(aggregate(impacts, 0D, (sum, x) -> sum + double(x) * x))"))
        .sortWithinPartitions(F.desc("length"), "doc_id")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _best_of_task(batches, queries, len(block.vocabulary), best)

    by_score = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    found = vectors.mapInArrow(search, FOUND_SCHEMA).withColumn("rank", F.row_number().over(by_score))
    names = docs.sparkSession.createDataFrame(
        list(enumerate(block.ids)), f"item int, item_id {_type_of(block.ids)}"
    )
    return found.where(F.col("rank") <= best).join(names, "item").select("item_id", "rank", "doc_id", "score")


def _type_of(ids: list) -> str:
    return "string" if any(isinstance(one, str) for one in ids) else "long"


def count_terms(docs: DataFrame, vocabulary: pa.LargeStringArray) -> DataFrame:
    """Per document: ``n``, its number of terms with repeats, and how often it holds each of ``vocabulary``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_parts(batches):
            lists = pc.split_pattern(_folded(texts), " ")
            terms, row = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
            n = np.bincount(row[pc.not_equal(terms, "").to_numpy(zero_copy_only=False)], minlength=len(texts))
            known = pc.index_in(terms, value_set=vocabulary)
            held = known.is_valid().to_numpy(zero_copy_only=False)
            pairs = row[held] * len(vocabulary) + known.drop_null().to_numpy()
            pairs, counts = np.unique(pairs, return_counts=True)
            ends = pa.array(np.searchsorted(pairs, np.arange(len(texts) + 1) * len(vocabulary)), pa.int32())
            places = pa.array(pairs % len(vocabulary), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, values) for values in (places, pa.array(counts, pa.int64()))]
            columns = [rows.column("doc_id"), pa.array(n, pa.int64()), *lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, COUNTS_SCHEMA)


def _folded(texts: pa.LargeStringArray) -> pa.LargeStringArray:
    """The texts in lower case with a space for every character that is in no term."""
    texts = pa.concat_arrays([texts])
    _, places, data = texts.buffers()
    start, stop = (np.frombuffer(places, np.int64)[texts.offset + i] for i in (0, len(texts)))
    offsets = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1] - start
    folded = data[start:stop].to_pybytes().translate(FOLDED) if data is not None else b""
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.tobytes()), pa.py_buffer(folded))


def _weighted(terms: np.ndarray, holders: dict[int, int], n_docs: int) -> Query:
    rare = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders.get(int(t), 0) + 1))) for t in terms]
    weights = np.array(rare, dtype=np.int64)
    order = np.argsort(-weights, kind="stable")
    return Query(terms[order], weights[order], float(np.linalg.norm(weights.astype(float))))


def _best_of_task(
    batches: Iterator[pa.RecordBatch], queries: list[Query], n_terms: int, best: int
) -> Iterator[pa.RecordBatch]:
    """The task's best documents per query, from vectors that come longest first."""
    lengths = np.array([query.length for query in queries])
    least = np.ones(len(queries))
    kept = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)) for _ in queries]
    for batch in batches:
        for start in range(0, batch.num_rows, BUCKET_ROWS):
            bucket = batch.slice(start, BUCKET_ROWS)
            size = bucket.column("length").to_numpy()
            open_queries = np.flatnonzero(lengths * size[0] * (1 + 1e-9) >= least)
            if not len(open_queries):
                continue
            impacts = _dense(bucket, n_terms)
            ids = pc.fill_null(bucket.column("doc_id"), 0).to_numpy()
            named = bucket.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
            for i in open_queries:
                passed = _may_reach(queries[i], impacts, size, least[i])
                scores = queries[i].weights @ impacts[queries[i].terms][:, passed].astype(np.int64)
                passed, scores = passed[scores > 0], scores[scores > 0]
                scores, found, known = (
                    np.concatenate(pair) for pair in zip(kept[i], (scores, ids[passed], named[passed]))
                )
                order = np.lexsort((found, known, -scores))[:best]
                kept[i] = scores[order], found[order], known[order]
                if len(order) == best:
                    least[i] = scores[order[-1]]
    for i, (scores, found, known) in enumerate(kept):
        doc_ids = pa.array(found, pa.int64(), mask=~known)
        items = pa.array(np.full(len(scores), i), pa.int32())
        yield pa.RecordBatch.from_arrays([items, doc_ids, pa.array(scores)], ["item", "doc_id", "score"])


def _dense(bucket: pa.RecordBatch, n_terms: int) -> np.ndarray:
    """Impacts by term and document.  They stay below a million, so 32-bit floats hold them exactly."""
    terms = bucket.column("terms")
    out = np.zeros((n_terms, bucket.num_rows), dtype=np.float32)
    out[terms.flatten().to_numpy(), pc.list_parent_indices(terms).to_numpy()] = (
        bucket.column("impacts").flatten().to_numpy()
    )
    return out


def _may_reach(query: Query, impacts: np.ndarray, size: np.ndarray, least: float) -> np.ndarray:
    """Places of the documents whose score may be ``least`` or more."""
    heavy, weights = query.terms[:HEAVY_TERMS], query.weights[:HEAVY_TERMS].astype(np.float64)
    known = impacts[heavy].astype(np.float64)
    rest_of_query = max(query.length**2 - weights @ weights, 0.0)
    rest_of_docs = np.maximum(size**2 - np.einsum("ij,ij->j", known, known), 0.0)
    bound = weights @ known + np.sqrt(rest_of_query * rest_of_docs)
    return np.flatnonzero(bound * (1 + 1e-9) + 1 >= least)
