"""Keyed tables maintained from a stream of arriving records.

``merge_latest`` keeps, per key, the latest version of a record as batches
arrive.  Each batch is reduced to one row per key with the bounds that settle
its current record: the largest (arrival, record) and, to spot disagreeing
records at the same latest arrival, the smallest (-arrival, record).  Bounds of
batches combine in any order, so replays and out-of-order batches change nothing.

``foreachBatch`` writes them under ``changes/batch_id=N`` with an overwrite of
that one partition, so re-running a batch after a failure is idempotent.
Reading the table combines each key's bounds: merge on read, with no rewrite of
untouched keys.  A batch costs what its own records cost, however many keys the
table holds, and no key is held in memory between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators.resolve import settled_record, version_bounds


def merge_latest(
    stream: DataFrame,
    key: str,
    root: str,
    checkpoint: str,
    arrival: str = "received_at",
    available_now: bool = True,
) -> StreamingQuery:
    """Start the query that merges ``stream`` into the keyed table under ``root``."""
    latest, other = version_bounds([c for c in stream.columns if c not in (key, arrival)], arrival)

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        bounds = batch.groupBy(key).agg(latest.alias("latest"), other.alias("other"))
        bounds.write.mode("overwrite").parquet(f"{root}/changes/batch_id={batch_id}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_changes)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_latest(
    spark: SparkSession, root: str, key: str, columns: list[str], arrival: str = "received_at"
) -> DataFrame:
    """The keyed table: each key's latest record over all batches, keys whose latest conflicts left out."""
    bounds = spark.read.parquet(f"{root}/changes").groupBy(key).agg(
        F.max("latest").alias("latest"), F.min("other").alias("other")
    )
    table = bounds.select(key, F.col("latest.at").alias(arrival), settled_record("latest", "other").alias("r"))
    return table.where(F.col("r").isNotNull()).select(
        *[F.col(c if c in (key, arrival) else f"r.{c}").alias(c) for c in columns]
    )
