"""Ranked search against a plain scoring of every document for every query."""

import math
import random
import re
from collections import Counter

from ledgerloom.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    small = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return TERM.findall(small)


def plainly(docs, queries, best):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs = sum(bool(c) for _, c in counts)
    total = sum(sum(c.values()) for _, c in counts)
    holders = Counter(term for _, c in counts for term in c)
    out = set()
    for item_id, text in queries:
        scored = []
        for doc_id, c in counts:
            damping = 10 + 90 * sum(c.values()) * n_docs // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                * (10**9 * c[t] // (1000 * c[t] + 8 * damping))
                for t in set(terms(text))
                if c[t]
            )
            if score > 0:
                scored.append((-score, doc_id is not None, doc_id))
        ranked = sorted(scored)[:best]
        out |= {(item_id, rank + 1, doc_id, -score) for rank, (score, _, doc_id) in enumerate(ranked)}
    return out


def compare(spark, docs, queries, best=10):
    found = ranked_search.best_documents(
        spark.createDataFrame([(*row, "x") for row in docs], "doc_id long, text string, score string"),
        spark.createDataFrame([(*row, "x") for row in queries], "item_id long, text string, rank string"),
        best,
    )
    assert {tuple(row) for row in found.collect()} == plainly(docs, queries, best)


def made_up(n, seed):
    """Texts of 0 to 300 words, few of them common and many rare."""
    draw = random.Random(seed)
    words = [f"{'ÄbCé'[i % 4]}w{i}" for i in range(800)]
    common = [1 / (i + 1) for i in range(800)]
    return [(i, "-".join(draw.choices(words, common, k=draw.randrange(300)))) for i in range(n)]


def test_rankings_equal_a_plain_scoring(spark):
    docs = made_up(1500, 1)
    queries = [(i, text[:200]) for i, text in made_up(25, 2)] + [(100, docs[7][1]), (101, docs[8][1][:90])]
    compare(spark, docs, queries)
    compare(spark, docs, queries, best=3)


def test_ties_nulls_and_repeats(spark):
    docs = [(i, "same words here") for i in range(30, 0, -1)] + [(50, None), (51, ""), (52, "...")]
    docs += [(None, "Same words"), (60, "other"), (61, "word " * 40_000), (62, "K K k")]
    queries = [(1, "words"), (2, None), (3, "!"), (4, "unknown"), (5, "SAME, same word k"), (None, "other")]
    compare(spark, docs, queries)


def test_queries_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranked_search.query_blocks, "__defaults__", (40,))
    queries = [(i, text[:100]) for i, text in made_up(8, 3)]
    blocks = ranked_search.query_blocks(spark.createDataFrame(queries, "item_id long, text string"))
    assert len(list(blocks)) > 1
    compare(spark, made_up(60, 4), queries)


def test_empty_tables(spark):
    docs, queries = (spark.createDataFrame([], f"{name} long, text string") for name in ("doc_id", "item_id"))
    filled = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.best_documents(docs, queries).collect() == []
    assert ranked_search.best_documents(docs, filled).collect() == []
