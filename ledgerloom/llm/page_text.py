"""The main text of web pages, found by what the pages of a host agree on.

Every page names the element that most likely holds its article.  The pages of a host vote,
and each page is then cut by the winning path, so one odd page doesn't lose its text to a
long list of teasers.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.page_blocks import best_container, inside, page_blocks
from ledgerloom.llm.storage import stored


def page_texts(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text, n_chars.

    The text is the article without menus, headers, footers, sidebars, notices, adverts, forms
    and comments: its blocks in page order, one to a line.  A page without the element its host
    agrees on is cut by its own best one.  Null, empty and textless pages give an empty text.
    Pages without a readable host vote together.  Repeated pages give a row each.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    known = pages.select(F.col("page_id").cast("long"), "url", host.alias("host"), "html")
    chosen = stored(known.mapInArrow(_choose, "page_id long, host string, best string"), "page-votes")
    votes = chosen.where("best <> ''").groupBy("host", "best").count()
    winners = votes.groupBy("host").agg(F.max_by("best", F.struct("count", "best")).alias("agreed"))
    # The agreed path reaches the pages by page_id, so a host with very many pages stays spread out.
    agreed = chosen.select("page_id", "host").distinct().join(winners, "host", "left").alias("vote")
    same = [F.col(f"page.{name}").eqNullSafe(F.col(f"vote.{name}")) for name in ("page_id", "host")]
    joined = known.alias("page").join(agreed, same).select("page.page_id", "url", "html", "agreed")
    texts = joined.mapInArrow(_cut, "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The element that each page by itself would be cut by."""
    for batch in batches:
        best = [best_container(page_blocks(html or "")) for html in batch.column("html").to_pylist()]
        columns = [batch.column("page_id"), batch.column("host"), pa.array(best, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["page_id", "host", "best"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each page inside the agreed element, or its own best one if it has none such."""
    for batch in batches:
        texts = []
        for html, agreed in zip(batch.column("html").to_pylist(), batch.column("agreed").to_pylist()):
            blocks = page_blocks(html or "")
            found = [text for path, text, *_ in blocks if agreed and inside(path, agreed)]
            if not found:
                best = best_container(blocks)
                found = [text for path, text, *_ in blocks if inside(path, best)]
            texts.append("\n".join(found))
        columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text"])
