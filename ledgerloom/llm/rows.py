"""Telling rows apart, and joining them with small tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tables of at most this many short rows are sent to every task.
BROADCAST_ROWS = 100_000


def row_key(df: DataFrame) -> Column:
    """A hash of the whole row.

    Together with its doc_id it tells a row from others that share the id; only rows that are
    equal in every column have both in common.
    """
    own = [c for c, field in zip(df.columns, df.schema) if not isinstance(field.dataType, T.MapType)]
    # Hashes of null and of no value are the same, so which columns are null is hashed too.
    return F.xxhash64(*[F.col(f"`{c}`") for c in own], *[F.col(f"`{c}`").isNull() for c in own])


def near(table: DataFrame, n_rows: int) -> DataFrame:
    """``table`` marked for broadcast if it has few rows; otherwise Spark chooses the join."""
    return F.broadcast(table) if n_rows <= BROADCAST_ROWS else table


def keyed(docs: DataFrame) -> DataFrame:
    """``doc`` (the whole row), doc_id and row_key of every row."""
    doc = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    return docs.select(doc, "doc_id", row_key(docs).alias("row_key"))


def without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``docs`` without those named by doc_id and row_key in ``rows``."""
    all_docs, named = keyed(docs).alias("all"), rows.alias("named")
    return all_docs.join(named, same_row("all", "named"), "left_anti").select("doc.*")


def same_row(left: str, right: str) -> Column:
    same_id = F.col(f"{left}.doc_id").eqNullSafe(F.col(f"{right}.doc_id"))
    return same_id & (F.col(f"{left}.row_key") == F.col(f"{right}.row_key"))
