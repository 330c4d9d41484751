"""Counts over the words and lines of a text, as Spark expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words are runs of anything but ASCII white space.
SPACE = "[\\x20\\x09-\\x0D]"
WORD = "[^\\x20\\x09-\\x0D]"
SYMBOLS = "[#*$%&|<>]"


def add_text_stats(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of the whole ``text``.

    n_repeat_words counts the words in three-word windows found twice or more.  A null text
    counts as empty.
    """
    empty = F.array().cast("array<string>")
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, f"{SPACE}+"), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    with_lists = docs.withColumn("words", F.coalesce(words, empty)).withColumn("lines", F.coalesce(lines, empty))
    positions = F.sequence(F.lit(0), F.size("words") - 3)
    windows = F.when(F.size("words") > 3, F.transform(positions, _window))
    return (
        with_lists.withColumn("windows", windows)
        # Equal windows lie side by side once sorted; most texts have none and skip the sort.
        .withColumn("windows", F.when(~_all_differ("windows"), F.sort_array("windows")))
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("words", "")).cast("long"))
        .withColumn("n_symbols", (F.size(F.split(text, SYMBOLS, -1)) - 1).cast("long"))
        .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
        .withColumn("n_repeat_words", _covered_words().cast("long"))
        .drop("words", "lines", "windows")
    )


def _window(i: F.Column) -> F.Column:
    words = F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))
    return F.struct(words.alias("hash"), i.alias("at"))


def _all_differ(windows: str) -> F.Column:
    return F.size(F.array_distinct(F.transform(windows, lambda window: window["hash"]))) == F.size(windows)


def _covered_words() -> F.Column:
    """Words covered by the windows that occur more than once in the sorted ``windows``."""

    def place_if_repeated(window: F.Column, i: F.Column) -> F.Column:
        same = [F.coalesce(F.get("windows", j)["hash"] == window["hash"], F.lit(False)) for j in (i - 1, i + 1)]
        return F.when(same[0] | same[1], window["at"])

    def add(sofar: F.Column, at: F.Column) -> F.Column:
        new = F.least(F.lit(3), at - sofar["last"])
        return F.struct((sofar["words"] + new).alias("words"), at.alias("last"))

    places = F.array_sort(F.array_compact(F.transform("windows", place_if_repeated)))
    start = F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last"))
    return F.coalesce(F.aggregate(places, start, add)["words"], F.lit(0))
