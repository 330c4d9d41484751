"""All stages in one run, and text statistics against a plain count."""

import random
import re
from collections import Counter

import corpus_pipeline
from ledgerloom.llm import outliers

DOCUMENT = "doc_id long, text string, lang string, source string"


def sentence(seed, words=80):
    """Made-up words, different for every seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(3, 8))) for _ in range(words))


def test_all_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    rows = [(i, sentence(i), "en", "a") for i in range(60)]
    rows += [(60, rows[0][1], "en", "a"), (61, "few words", "en", "a"), (62, None, None, None)]
    spark.createDataFrame(rows, DOCUMENT).write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    found = Counter(row.doc_id for row in packed)
    # The only source left is used whole, once.
    assert found == Counter(range(60))
    ends = Counter()
    for row in sorted(packed, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
    assert sorted(ends) == list(range(len(ends))) and max(ends.values()) <= 1024


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    counts = sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
    return len(words), *counts, len(words) < 50 or 100 * len(repeated) > 50 * len(words)


def test_statistics_equal_a_plain_count(spark):
    draw = random.Random(4)
    pieces = ["a", "b", "cd", "é\U0001f600", " ", "#", "*x|", " ", "  ", "\t", "\n", "\n\n", "\r\n", "\x0b", "\x1c"]
    texts = [" ".join(draw.choices(pieces, k=draw.randint(0, 150))) for _ in range(80)]
    texts += ["", " ", None, "a b c", "a b c a b c", "a a a a", sentence(1, 50_000), "x\n" * 60, texts[0]]
    docs = spark.createDataFrame([(i, text, "en", "a") for i, text in enumerate(texts)], DOCUMENT)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    found = {row.doc_id: tuple(row[name] for name in names) for row in outliers.judge_quality(docs).collect()}
    assert found == {i: plain_statistics(text or "") for i, text in enumerate(texts)}
