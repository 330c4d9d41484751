"""Fill-in-the-middle documents against a plain version, and the way back."""

import hashlib
import re

from ledgerloom.llm.infilling import Infilling, rearrange, restored

TEXTS = [
    None,
    "",
    "\n",
    "one line",
    "a\nb\nc\n",
    "a\n\n\nb",
    "\r\nü 😀\n中文 x\n",
    "a <P> in the text\nb",
    "ends in <\nS><",
    "line\n" * 20_000 + "last",
]


def plainly(doc_id, text, how):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{how.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(s in text for s in (how.prefix, how.suffix, how.middle)) or h3 % 100 >= how.rearranged:
        return len(units), "plain", text, None, None
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    form = "spm" if h4 % 100 < how.spm else "psm"
    first, second = how.prefix + prefix, how.suffix + suffix
    output = (second + first if form == "spm" else first + second) + how.middle + middle
    return len(units), form, output, len(prefix), len(middle)


def check(spark, how):
    rows = [(i, text, "kept out") for i, text in enumerate(TEXTS * 5)]
    rows += [(None, "a\nb", ""), (1, "", ""), (4, TEXTS[4], "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    out = rearrange(docs, how).withColumn("restored", restored("output", "form", how)).collect()
    got = sorted(((r.doc_id, r.n, r.form, r.output, r.prefix_chars, r.middle_chars, r.restored) for r in out), key=str)
    assert got == sorted(((i, *plainly(i, text, how), text or "") for i, text, _ in rows), key=str)
    return {r.form for r in out}


def test_documents_equal_a_plain_version_and_come_back(spark):
    assert check(spark, Infilling()) == {"plain", "psm", "spm"}


def test_share_and_sentinels_can_be_chosen(spark):
    how = Infilling(seed=1, rearranged=60, spm=0, prefix="[a]", suffix="(b|", middle="\\c")
    assert check(spark, how) == {"plain", "psm"}


def test_no_documents(spark):
    assert rearrange(spark.createDataFrame([], "doc_id long, text string")).collect() == []
