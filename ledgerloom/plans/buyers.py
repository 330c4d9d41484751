"""Distinct buyers over any span of issue months, from stored sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.plans import ledger
from ledgerloom.session import work_dir
from ledgerloom.sources import sinks
from ledgerloom.sources.entries import EntryStore

# 2^15 registers: counts are off by about 0.6%, and a sketch takes 32 KB at most.
SKETCH_SIZE = 15
SKETCHES_SCHEMA = "cohort_month date, sketch binary"


def add_sketches(cards: DataFrame, store: EntryStore) -> None:
    """Store a sketch of the buyers of each cohort month that has none yet."""
    known = store.read("sketches", SKETCHES_SCHEMA).select("cohort_month")
    # A hash keeps the empty text apart from null; the sketch itself ignores both.
    buyer = F.when(F.col("customer_id").isNotNull(), F.xxhash64("customer_id"))
    sketches = (
        cards.join(known, "cohort_month", "left_anti")
        .groupBy("cohort_month")
        .agg(F.hll_sketch_agg(buyer, SKETCH_SIZE).alias("sketch"))
    )
    entry = sinks.new_version()
    if not store.add(entry, "sketches", sketches).isEmpty():
        store.commit(entry)


def buyers_by_span(sketches: DataFrame) -> DataFrame:
    """Approximate distinct buyers for every pair of a first and a last cohort month.

    Months are few, so each one's sketch is sent once to every span that starts by then and
    merged there month by month.
    """
    starts = F.collect_list("cohort_month").over(Window.orderBy("cohort_month"))
    merged = F.hll_union_agg("sketch").over(Window.partitionBy("from_month").orderBy("cohort_month"))
    return (
        sketches.withColumn("starts", starts)
        .withColumn("from_month", F.explode("starts"))
        .withColumn("merged", merged)
        .select(
            "from_month",
            F.col("cohort_month").alias("to_month"),
            F.hll_sketch_estimate("merged").cast("double").alias("buyers"),
        )
    )


def buyers_by_cohort_span(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buyers of the folder's active cards over every span of cohort months."""
    store = EntryStore(spark, work_dir(spark, "buyer_sketches"))
    add_sketches(ledger.active_cards(spark, folder), store)
    return buyers_by_span(store.read("sketches", SKETCHES_SCHEMA))
