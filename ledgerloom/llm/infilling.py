"""Rearrange documents so that a model learns to fill in their middle.

A document is cut between two of its lines into prefix, middle and suffix, and written with
a sentinel before each: prefix, suffix, middle (``psm``) or suffix, prefix, middle (``spm``).
All choices come from a hash of doc_id, so every run gives the same output.

Whole columns are cut and joined at once with Arrow: the texts split into lists of lines,
the lists flattened with the row each line came from, every line given its place and with
it its role, and the lines of one role put back into lists and joined.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrow_parts import text_parts

SCHEMA = "doc_id long, n long, form string, output string, prefix_chars long, middle_chars long"
EMPTY = pa.scalar("", pa.large_string())


@dataclass(frozen=True)
class Infilling:
    """How many of 100 documents are rearranged, how many of those as ``spm``, and the sentinels."""

    seed: int = 7
    rearranged: int = 100
    spm: int = 50
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


def rearrange(docs: DataFrame, how: Infilling = Infilling()) -> DataFrame:
    """Each document's ``output``, its ``form``, its number ``n`` of lines and the lengths of its pieces.

    Texts that are null, empty or hold a sentinel stay as they are (form ``plain``, lengths null).
    A text of any length is handled whole.  Rows are kept one for one, so repeated documents give
    equal rows; one without a doc_id is cut by the hash of an empty id.  Other columns are left out.
    """
    digest = F.sha2(F.concat(F.lit(f"{how.seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]
    rows = docs.select(F.col("doc_id").cast("long"), "text", *draws)

    def rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_parts(batches):
            yield _rearranged(rows, texts, how)

    return rows.mapInArrow(rearranged, SCHEMA)


def restored(output: str, form: str, how: Infilling = Infilling()) -> Column:
    """The document's own text, from the columns ``output`` and ``form``."""
    sentinels = "|".join(map(re.escape, (how.prefix, how.suffix, how.middle)))
    pieces = F.split(output, sentinels)
    in_order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    text = F.when(F.col(form) == "plain", F.col(output))
    for name, places in in_order.items():
        text = text.when(F.col(form) == name, F.concat(*[F.get(pieces, F.lit(i)) for i in places]))
    return text


def _rearranged(rows: pa.RecordBatch, texts: pa.LargeStringArray, how: Infilling) -> pa.RecordBatch:
    draws = [rows.column(f"draw{i}").to_numpy() for i in range(4)]
    lists = pc.split_pattern(texts, "\n")
    sizes = pc.list_value_length(lists).to_numpy().astype(np.int64)
    lines, row = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    place = np.arange(len(lines)) - (np.cumsum(sizes) - sizes)[row]
    last = place == sizes[row] - 1
    line_end = pc.if_else(pa.array(last), EMPTY, pa.scalar("\n", pa.large_string()))
    lines = pc.binary_join_element_wise(lines, line_end, EMPTY)
    # What follows a text's last line end is a line only if it isn't empty.
    n = sizes - pc.or_(pc.ends_with(texts, "\n"), pc.equal(texts, "")).to_numpy(zero_copy_only=False)

    cuts = np.sort([draws[0] % (n + 1), draws[1] % (n + 1)], axis=0)
    role = (place >= cuts[0][row]).astype(np.int8) + (place >= cuts[1][row])
    counts = [cuts[0], cuts[1] - cuts[0], sizes - cuts[1]]
    prefix, middle, suffix = (_joined(lines.filter(pa.array(role == i)), counts[i]) for i in range(3))

    plain = pc.equal(texts, "")
    for sentinel in (how.prefix, how.suffix, how.middle):
        plain = pc.or_(plain, pc.match_substring(texts, sentinel))
    plain = pc.or_(plain, pa.array(draws[2] % 100 >= how.rearranged))
    spm = pa.array(draws[3] % 100 < how.spm)
    start, gap, end = (pa.scalar(s, pa.large_string()) for s in (how.prefix, how.suffix, how.middle))
    psm_text = pc.binary_join_element_wise(start, prefix, gap, suffix, end, middle, EMPTY)
    spm_text = pc.binary_join_element_wise(gap, suffix, start, prefix, end, middle, EMPTY)
    nothing = pa.scalar(None, pa.int64())
    columns = {
        "doc_id": rows.column("doc_id"),
        "n": pa.array(n, pa.int64()),
        "form": pc.if_else(plain, "plain", pc.if_else(spm, "spm", "psm")),
        "output": pc.if_else(plain, texts, pc.if_else(spm, spm_text, psm_text)).cast(pa.string()),
        "prefix_chars": pc.if_else(plain, nothing, pc.utf8_length(prefix).cast(pa.int64())),
        "middle_chars": pc.if_else(plain, nothing, pc.utf8_length(middle).cast(pa.int64())),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _joined(lines: pa.LargeStringArray, counts: np.ndarray) -> pa.LargeStringArray:
    """The lines put back together, ``counts`` of them for each row."""
    ends = np.append(0, np.cumsum(counts))
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), lines), EMPTY)
