"""Every operator on empty tables, odd rows and clashing extra columns, and exact round trips."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerloom.llm import (
    curriculum,
    fluency,
    near_text,
    near_vectors,
    outliers,
    packing,
    page_text,
    placement,
    token_archive,
    web_archive,
)
from ledgerloom.llm.storage import stored
from ledgerloom.llm.tokens import encoder, tokenizer_path
from ledgerloom.session import work_dir

DOCUMENT = "doc_id long, text string, lang string, source string"
# Names that the operators use for columns of their own.
CLASHING = "text_key kept size digest moment before class_id bucket count peers distance passes one length".split()


def sentence(seed, words=80):
    """Made-up words, different for every seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(3, 8))) for _ in range(words))


def archive_tokens(docs):
    path = work_dir(docs.sparkSession, "test-tokens")
    token_archive.write_token_archive(docs, path, tokenizer_path())
    return token_archive.read_token_archive(docs.sparkSession, path)


def archive_pages(pages):
    path = work_dir(pages.sparkSession, "test-pages")
    web_archive.write_page_archive(pages, path)
    return web_archive.read_page_archive(pages.sparkSession, path)


TEXT_OPERATORS = {
    "near copies": near_text.near_text_classes,
    "quality": outliers.judge_quality,
    "good": outliers.keep_good,
    "plan": curriculum.plan_mix,
    "mix": curriculum.mix,
    "packing": lambda docs: packing.pack_documents(docs, tokenizer_path()),
    "placement": lambda docs: placement.place_documents(docs, ["a", "b"], slots=101),
    "scores": fluency.score_documents,
    "tokens": archive_tokens,
}


@pytest.mark.parametrize("name", TEXT_OPERATORS)
def test_no_documents_give_no_rows(spark, name):
    assert TEXT_OPERATORS[name](spark.createDataFrame([], DOCUMENT)).collect() == []


@pytest.mark.parametrize("name", TEXT_OPERATORS)
def test_documents_of_nulls_only(spark, name):
    docs = spark.createDataFrame([(None, None, None, None), (1, None, None, None)], DOCUMENT)
    expected = {"near copies": 1, "good": 0}.get(name, 2)
    if name != "mix":
        assert TEXT_OPERATORS[name](docs).count() == expected
    else:
        TEXT_OPERATORS[name](docs).collect()


def test_no_pages_or_vectors_give_no_rows(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert page_text.page_texts(pages).collect() == []
    assert archive_pages(pages).collect() == []
    assert near_vectors.near_vector_links(vectors).collect() == []


def test_stages_keep_extra_columns_with_names_of_their_own(spark):
    rows = [(i, sentence(i), "en", "ab"[i % 2]) for i in range(12)]
    docs = spark.createDataFrame([*rows, (12, rows[0][1], "en", "a")], DOCUMENT)
    for name in CLASHING:
        docs = docs.withColumn(name, F.concat(F.lit(name), "doc_id"))
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, ""), "test-stage")
        assert docs.columns == columns
        for row in docs.collect():
            assert all(row[name] == f"{name}{row.doc_id}" for name in CLASHING)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "").select("doc_id").distinct().collect()
    assert {row.doc_id for row in packed} == {row.doc_id for row in docs.collect()}
    assert 12 not in {row.doc_id for row in packed}


def test_token_archive_gives_back_every_document(spark):
    texts = [sentence(1, 30_000), None, "", " ", "a  b\n\n c", "é\U0001f600 中", *map(sentence, range(20))]
    docs = spark.createDataFrame([(i * 3, text) for i, text in enumerate(texts)], "doc_id long, text string")
    path = work_dir(spark, "test-tokens")
    token_archive.write_token_archive(docs, path, tokenizer_path())
    plain = encoder(tokenizer_path()).tokenizer
    found = {row.doc_id: row for row in token_archive.read_token_archive(spark, path).collect()}
    start = 0
    for i, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert found[i * 3].start == start
        assert bytes(found[i * 3].ids) == b"".join(one.to_bytes(4, "little") for one in ids)
        start += len(ids)
    [one] = token_archive.read_token_archive(spark, path, [15]).collect()
    assert (one.doc_id, one.ids) == (15, found[15].ids)


def test_page_archive_gives_back_every_payload(spark):
    long = "<p>" + "ä" * 60
    pages = [(1, "http://a/1", "x"), (2, None, "x"), (5, "http://a/5", long), (3, "u\r\nv", long), (4, "u", None), (None, "u", long)]
    out = archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    got = {row.page_id: (row.record_type, row.refers_to, bytes(row.payload).decode()) for row in out}
    assert got == {
        1: ("response", None, "x"),
        2: ("response", None, "x"),
        3: ("response", None, long),
        5: ("revisit", 3, long),
        4: ("response", None, ""),
        None: ("revisit", 3, long),
    }


def test_near_classes_equal_brute_force(spark):
    """Texts with a growing share of changed words, around the similarity that links them."""
    texts = []
    for seed in range(12):
        words = sentence(seed, 200).split()
        for changes in range(8):
            copy = list(words)
            for i in range(changes):
                copy[17 + 23 * i] = f"new{seed}x{changes}x{i}"
            texts.append(" ".join(copy))
    sets = [{tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in map(str.split, texts)]
    expected = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((expected[a], expected[b]))
                expected = [low if one == high else one for one in expected]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_text.near_text_classes(docs).collect()} == dict(enumerate(expected))


def test_small_unusual_source_has_its_own_norm(spark):
    """A few tables of figures, made up here, beside many plain texts of the same language."""
    table = lambda seed: " ".join(f"{word} | 1" for word in sentence(seed, 60).split())
    rows = [(i, sentence(i), "en", ["prose", "letters"][i % 2]) for i in range(180)]
    rows += [(1000 + i, table(i), "en", "tables") for i in range(40)]
    rows += [(2000, table(99), "en", "prose")]
    docs = spark.createDataFrame(rows, DOCUMENT)
    assert {row.doc_id for row in outliers.judge_quality(docs).where("not kept").collect()} == {2000}


def test_vector_links_equal_brute_force(spark):
    draw = random.Random(5)
    vectors = []
    for _ in range(25):
        centre = [draw.gauss(0, 1) for _ in range(32)]
        vectors += [[x + draw.gauss(0, spread) for x in centre] for spread in (0, 0, 0.05, 0.1, 0.15, 0.2)]
    rows = [(i, vector, i % 2) for i, vector in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    expected = Counter()
    for i, a, label in rows:
        for j, b, other in rows[:i]:
            cosine = sum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b)
            if label == other and cosine >= 0.98:
                expected.update([i, j])
    links = {row.vec_id: row.n_links for row in near_vectors.near_vector_links(table).collect()}
    assert links == {i: expected[i] for i, _, _ in rows}


def test_scores_equal_a_plain_count(spark):
    texts = ["a b a b c", "a b", "c a b d", "", None, "e", "b a b c", "b c a b"]
    words = [(text or "").split() for text in texts]
    grams = [Counter([*zip(one), *zip(one, one[1:]), *zip(one, one[1:], one[2:])]) for one in words]
    every = sum(grams, Counter())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in fluency.score_documents(docs).collect():
        own, text = grams[row.doc_id], words[row.doc_id]
        known = lambda gram: every[gram] - own[gram]

        def score(gram):
            if len(gram) == 1:
                return max(known(gram), 0.5) / (sum(map(len, words)) - len(text))
            return known(gram) / known(gram[:-1]) if known(gram) else 0.4 * score(gram[1:])

        expected = sum(math.log(score(tuple(text[max(0, i - 2) : i + 1]))) for i in range(len(text)))
        assert row.log_score == pytest.approx(expected)
        assert (row.mean_log_score is None) == (not text)


def test_usual_pairs_in_an_unusual_order_score_lower(spark):
    """All adjacent pairs of both last texts are equally common; only the first one's triples are."""
    texts = ["a b c", "a b c", "d b e", "d b e", "a b c", "a b e"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {row.doc_id: row.log_score for row in fluency.score_documents(docs).collect()}
    assert scores[4] > scores[5] + 0.5
