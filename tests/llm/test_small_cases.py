"""Each operator on small tables with nulls, empty texts, repeats and ties."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import (
    buckets,
    components,
    curriculum,
    near_text,
    near_vectors,
    ordered_packing,
    outliers,
    packing,
    page_blocks,
    page_text,
    placement,
)
from ledgerloom.llm.storage import stored
from ledgerloom.llm.tokens import encoder, tokenizer_path

DOCUMENT = "doc_id long, text string, lang string, source string"
LONG = " ".join(f"word{i}" for i in range(100))


def documents(spark, texts):
    rows = [(i, text, "en", "a" if i % 2 else None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


def test_near_copies_share_a_class(spark):
    docs = documents(spark, [LONG, LONG, LONG + " end", None, "", " \n", "other words entirely"])
    rows = near_text.near_text_classes(docs).collect()
    assert {r.doc_id: r.class_id for r in rows} == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 6}


def test_vectors_link_within_a_label(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.01], 1), (3, [1.0, 0.0], 2), (4, [0.0, 0.0], 1), (5, None, 1), (6, [1.0, None], 1)]
    out = near_vectors.near_vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    links = {r.vec_id: (r.n_links, r.component_id) for r in out.collect()}
    assert links == {1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (0, 4), 5: (0, 5), 6: (0, 6)}


def test_vectors_that_share_an_id_are_kept_apart(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [0.0, 1.0], 1), (2, [0.0, 1.0], 1), (3, [0.01, 1.0], 1), (1, None, 1)]
    out = near_vectors.near_vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in out.collect()) == [
        (1, 0, 1), (1, 0, 1), (1, 2, 1), (2, 2, 1), (3, 2, 1)
    ]


def test_large_buckets_are_joined_as_if_all_were_compared(spark):
    """Numbers are linked when close: one dense run, stragglers that only chain to it, and others."""
    values = {i: 1000 + i % 7 for i in range(60)} | {60: 1009, 61: 1012, 62: 1015, 63: 2000, 64: 2001, 65: 3000}
    rows = spark.createDataFrame([(5, i) for i in values] + [(6, 63), (6, 65)], "bucket long, id long")
    details = spark.createDataFrame(list(values.items()), "id long, value long")
    seen = spark.sparkContext.accumulator(0)

    def link(batches):
        for table, ends in buckets.whole_groups(batches):
            seen.add(table.num_rows)
            value, ids, roots = table.column("value").to_numpy(), table.column("id").to_numpy(), np.arange(len(ends))
            for left, right in buckets.pairs_in(table, ends):
                close = abs(value[left] - value[right]) <= 3
                roots = buckets.lowest_linked(len(roots), left[close], right[close], roots)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[roots])], ["a", "b"])

    links = buckets.bucket_links(rows, details, "id", 8, link)
    roots = {r.member: r.root for r in components.components(links).collect()}
    assert roots == {i: 0 for i in range(63)} | {63: 63, 64: 63}
    # Comparing all blocks with each other would send every row nine times.
    assert seen.value < 4 * len(values)


def test_plan_covers_all_lengths_and_is_tight():
    counts = {length: 1 + length % 7 for length in range(1, 1025)}
    used = Counter()
    sequences = 0
    for lengths, times in packing.best_two_fit(counts, 1024):
        assert sum(lengths) <= 1024
        sequences += times
        for length in lengths:
            used[length] += times
    assert used == counts
    assert sequences <= 1.01 * sum(k * n for k, n in counts.items()) / 1024 + 1


def test_packed_sequences_have_no_gaps(spark):
    rows = packing.pack_documents(documents(spark, [LONG * 9, "a b", None, "", "a b"]), tokenizer_path()).collect()
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024


def test_sequences_keep_the_order_of_the_documents(spark):
    """Documents of many lengths, and one that returns at even distances."""
    draw = random.Random(3)
    texts = ["again " * 40 if i % 100 == 50 else "word " * draw.randint(5, 400) for i in range(600)]
    rows = [(0 if i % 100 == 50 else i + 1, text) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    for given in (docs, stored(docs, "test-order")):
        packed = ordered_packing.pack_in_order(given, tokenizer_path(), together=10).collect()
        n_sequences = len({r.sequence_id for r in packed})
        assert {r.sequence_id for r in packed} == set(range(n_sequences))
        assert n_sequences <= 1.15 * sum(r.length for r in packed) / 1024 + 1
        assert Counter(r.doc_id for r in packed) == Counter(doc_id for doc_id, _ in rows)
        moves = sorted(abs(r.sequence_id / n_sequences - r.doc_id / 600) for r in packed if r.doc_id)
        assert moves[len(moves) // 2] < 0.05 and moves[-1] < 0.15
        returns = sorted(r.sequence_id / n_sequences for r in packed if r.doc_id == 0)
        assert all(later - earlier > 0.05 for earlier, later in zip(returns, returns[1:]))


def test_pieces_hold_every_token_once(spark):
    """Against the tokenizer's own ids, with a text of many sequences, odd texts and a repeated id."""
    texts = [LONG * 60, "a b", None, "", " \n", "é\U0001f600 中", LONG, LONG]
    docs = spark.createDataFrame([(min(i, 6), text) for i, text in enumerate(texts)], "doc_id long, text string")
    plain = encoder(tokenizer_path()).tokenizer
    expected = []
    for i, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        cuts = [0, *range(len(ids) % 1024 or 1024, len(ids), 1024), len(ids)]
        for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
            packed = b"".join(one.to_bytes(4, "little") for one in ids[start:stop])
            expected.append((min(i, 6), piece, start, stop - start, zlib.crc32(packed)))
    got = packing.pack_documents(docs, tokenizer_path()).collect()
    assert sorted(tuple(r)[:5] for r in got) == sorted(expected)


def test_word_cache_gives_the_same_ids():
    texts = ["", " ", "a  b", "a \n b\n\nc", "don't it's 'll", "a b ", "x  y", LONG]
    tool = encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain = [one.ids for one in tool.tokenizer.encode_batch(texts, add_special_tokens=False)]
    packed = [b"".join(i.to_bytes(4, "little") for i in ids) for ids in plain]
    assert [zlib.crc32(x) for x in tool.encode(texts)] == [zlib.crc32(x) for x in packed]


def test_shares_respect_the_cap(spark):
    schema = "source_size long, weight double"
    sources = spark.createDataFrame([(10, 5.0), (100, 1.0), (0, 1.0)], schema)
    shares = {row.source_size: row.target for row in curriculum.share_out(sources, 3).collect()}
    assert shares == {10: 30.0, 100: 80.0, 0: 0.0}


def test_taken_words_come_near_their_targets(spark):
    """Sources of every kind of sizes: less is missing than the smallest unused document has."""
    draw = random.Random(2)
    sizes = {"few": [2000, 900, 40, 7], "many": [draw.randint(1, 300) for _ in range(200)], "one": [500]}
    sizes |= {"equal": [10] * 90, "none": [0, 0], None: [draw.randint(1, 3000) for _ in range(30)]}
    rows = [(source, "w " * n) for source, all_sizes in sizes.items() for n in all_sizes]
    docs = spark.createDataFrame([(i, text, "en", source) for i, (source, text) in enumerate(rows)], DOCUMENT)
    plan = curriculum.plan_mix(docs).collect()
    assert len(plan) == len(rows)
    assert sum({r.source: r.target for r in plan}.values()) == pytest.approx(sum(map(sum, sizes.values())))
    for source, own in sizes.items():
        used = [r for r in plan if r.source == source]
        assert sorted(r.size for r in used) == sorted(own)
        gap = used[0].target - sum(r.taken for r in used)
        fewest = min(r.passes for r in used)
        spare = [r.size for r in used if r.size and r.passes == fewest < 3]
        assert -1e-6 <= gap < min(spare, default=1)
        assert all(len(r.moments) == r.passes and r.passes - fewest <= 1 for r in used)
        assert all(0 <= moment <= 1 for r in used for moment in r.moments)


def test_rows_that_share_an_id_are_kept_apart(spark):
    """One doc_id on other texts, and one text with its id in two sources."""
    texts = [LONG, " ".join(f"other{i}" for i in range(100))]
    rows = [(1, texts[0], "en", "a"), (1, texts[1], "en", "a"), (1, texts[0], "en", "b"), (2, "few words", "en", "a")]
    docs = spark.createDataFrame([*rows, (2, texts[0], "en", "c")], DOCUMENT)
    good = outliers.keep_good(docs)
    assert sorted(map(tuple, good.collect())) == sorted([*rows[:3], (2, texts[0], "en", "c")])
    mixed = {tuple(row) for row in curriculum.mix(good).collect()}
    planned = [r for r in curriculum.plan_mix(good).collect() if r.passes]
    assert len(mixed) == len(planned) and {row[3] for row in mixed} == {r.source for r in planned}
    assert {row.text for row in near_text.drop_near_copies(docs).collect()} == {*texts, "few words"}


def test_short_and_repetitive_texts_fail(spark):
    rows = outliers.judge_quality(documents(spark, [LONG, "few words", None, "a b c " * 50])).collect()
    assert {r.doc_id: r.kept for r in rows} == {0: True, 1: False, 2: False, 3: False}


def test_removing_a_shard_moves_few_slots():
    names = [f"s{i}" for i in range(10)]
    before, after = placement.lookup_table(names, 1009), placement.lookup_table(names[:-1], 1009)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    assert sum(a != b for a, b in zip(before, after) if a != 9) < 0.15 * 1009


def test_article_is_cut_from_the_page(spark):
    html = "<nav>menu</nav><article><h1>T</h1><p>One &amp;\n two<p>Three</article><div class='comments'>me</div>"
    pages = spark.createDataFrame([(1, "http://h/a", html), (2, None, None)], "page_id long, url string, html string")
    assert {r.page_id: (r.text, r.n_chars) for r in page_text.page_texts(pages).collect()} == {
        1: ("T\nOne & two\nThree", 17),
        2: ("", 0),
    }


def test_head_may_lack_its_closing_tag():
    head = "<html><head><meta charset='utf-8'><title>T</title><style>p {}</style>"
    for body in ("<body><p>One<p>Two", "<p>One<p>Two", "<b>One</b><p>Two"):
        assert [text for _, text, _, _ in page_blocks.page_blocks(head + body)] == ["One", "Two"]


TWO = "<p>One long article text here.</p><p>And its second paragraph follows.</p>"
TWO_TEXT = ["One long article text here.", "And its second paragraph follows."]


def test_names_that_only_sound_like_menus_keep_their_text():
    texts = lambda html: [text for _, text, _, _ in page_blocks.page_blocks(html)]
    assert texts(f"<div class='elementor-widget-container'>{TWO}</div>") == TWO_TEXT
    assert texts(f"<form>{TWO}<button>Send</button></form>") == TWO_TEXT
    assert texts(f"<div class='page nav'>{TWO}<ul class='menu'><li>Home</ul></div>") == TWO_TEXT
    inside = "<h2 id='related-work'>Before</h2><section id='discussion'><p>Talk</section><p class='share-price'>Up"
    assert texts(f"<article>{TWO}{inside}</article>") == [*TWO_TEXT, "Before", "Talk", "Up"]
    assert texts("<head><title>T</title>Bare text<p>Two") == ["Bare text", "Two"]


def test_adverts_and_comments_go_at_any_length():
    texts = lambda html: [text for _, text, _, _ in page_blocks.page_blocks(html)]
    ad = "<p>x <span class='ad'><span>Buy</span> now cheap</span> y</p>"
    assert texts(f"<article>{TWO}{ad}</article>") == [*TWO_TEXT, "x y"]
    long = "<p>" + "me too " * 100
    assert texts(f"{TWO}<section class='comments-area'>{long}</section><div class='ad'>{long}</div>") == TWO_TEXT
    assert texts(f"{TWO}<p class='ad'>Buy</p><div class='sidebar'>Side</div>") == TWO_TEXT


def test_deeply_nested_pages_take_time_in_proportion():
    for opened, closed in (("<div>", "</b>"), ("<div class='ad'>", "</div>"), ("<p><b id='x'>", "</i>")):
        [*found] = page_blocks.page_blocks("first" + opened * 50_000 + closed * 50_000 + "<p>last")
        assert found[0][1] == "first"
