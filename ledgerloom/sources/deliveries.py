"""Append delivered CSV files to loaded tables, never loading a key twice.

Each feed has a store that grows by one entry per delivery.  An entry holds the delivery's
``lines`` with what became of each, the ``records`` it added to the feed's typed table, and
one row per file in ``files``, by which a file that comes again is known and passed over.

Any number of files can come in one delivery: the outcome is that of appending them one by
one in the order of their names.  A key's first valid line is loaded unless the table has
the key already; every other valid line either repeats what is loaded or conflicts with it.
That first line is the smallest of (file, line) per key, which aggregates before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom import schemas
from ledgerloom.sources import landing, sinks
from ledgerloom.sources.entries import EntryStore

OUTCOMES = ["appended", "repeated", "conflicting", "rejected"]
FILES_SCHEMA = "file_name string, data_lines long, appended long, repeated long, conflicting long, rejected long"
LINES_SCHEMA = "file_name string, line_number int, line string, outcome string, reason string"


def record_schema(feed: landing.Feed) -> T.StructType:
    table = schemas.CARD_ISSUANCE if feed.name == "issuance" else schemas.CARD_REDEMPTION
    return T.StructType([table[name] for name in feed.columns])


def append_files(lines: DataFrame, feed: landing.Feed, store: EntryStore, cards: DataFrame | None = None) -> None:
    """Append the files in ``lines`` (landing rows) that ``store`` has not taken yet.

    With ``cards``, a record whose card_id equals none of theirs exactly is rejected as
    unknown_card.  Loaded records are never changed, and rejected and conflicting lines are
    kept with their reason.
    """
    taken = store.read("files", FILES_SCHEMA).select("file_name")
    lines = lines.join(taken, "file_name", "left_anti")
    if lines.isEmpty():
        return
    entry = sinks.new_version()
    parsed = landing.parsed_lines(lines, feed)
    if cards is not None:
        parsed = _with_known_cards(parsed, cards)
    parsed = store.add(entry, "parsed", parsed.select("file_name", "line_number", "line", "reason", *feed.columns))
    judged = store.add(entry, "lines", _judged(parsed, feed, store.read("records", record_schema(feed))))
    appended = judged.where(F.col("outcome") == "appended").select("record.*")
    store.add(entry, "records", appended)
    store.add(entry, "files", _file_counts(lines, judged))
    store.commit(entry)


def loaded_records(feed: landing.Feed, store: EntryStore) -> DataFrame:
    """The feed's typed table: one record per key, as first delivered."""
    return store.read("records", record_schema(feed))


def file_outcomes(store: EntryStore) -> DataFrame:
    """Per delivered file, its data lines and how many were appended, repeated, conflicting and rejected."""
    return store.read("files", FILES_SCHEMA)


def quarantined_lines(store: EntryStore) -> DataFrame:
    """Every line that was rejected or conflicts with a loaded record, with its reason."""
    lines = store.read("lines", LINES_SCHEMA)
    return lines.where(F.col("outcome").isin("rejected", "conflicting"))


def _with_known_cards(parsed: DataFrame, cards: DataFrame) -> DataFrame:
    known = cards.select("card_id", F.lit(True).alias("_known"))
    unknown = F.col("reason").isNull() & F.col("_known").isNull()
    return parsed.join(known, "card_id", "left").withColumn(
        "reason", F.when(unknown, F.lit("unknown_card")).otherwise(F.col("reason"))
    )


def _judged(parsed: DataFrame, feed: landing.Feed, loaded: DataFrame) -> DataFrame:
    """Each line with its ``record``, its ``outcome`` and, where it is kept out, the ``reason``."""
    record = F.struct(*feed.columns)
    place = F.struct("file_name", "line_number")
    firsts = (
        parsed.where(F.col("reason").isNull())
        .groupBy(feed.key)
        .agg(F.min(F.struct(place.alias("place"), record.alias("record"))).alias("first"))
    )
    loaded = loaded.select(feed.key, record.alias("loaded"))
    kept = firsts.join(loaded, feed.key, "left").select(
        F.col(feed.key).alias("_key"),
        F.coalesce("loaded", "first.record").alias("_kept"),
        F.when(F.col("loaded").isNull(), F.col("first.place")).alias("_place"),
    )
    outcome = (
        F.when(F.col("reason").isNotNull(), "rejected")
        .when(F.coalesce(F.col("_place") == place, F.lit(False)), "appended")
        .when(_same(feed.columns), "repeated")
        .otherwise("conflicting")
    )
    judged = parsed.join(kept, F.col("reason").isNull() & (F.col(feed.key) == F.col("_key")), "left")
    reason = F.when(F.col("outcome") == "conflicting", "conflicting_key").otherwise(F.col("reason"))
    columns = ["file_name", "line_number", "line", "outcome", reason.alias("reason"), record.alias("record")]
    return judged.withColumn("outcome", outcome).select(*columns)


def _same(columns: list[str]) -> Column:
    same = F.lit(True)
    for name in columns:
        same = same & F.col(name).eqNullSafe(F.col(f"_kept.{name}"))
    return same


def _file_counts(lines: DataFrame, judged: DataFrame) -> DataFrame:
    counts = judged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        *[F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES],
    )
    # A file may hold no data line at all.
    counts = lines.select("file_name").distinct().join(counts, "file_name", "left")
    return counts.na.fill(0, ["data_lines", *OUTCOMES])
