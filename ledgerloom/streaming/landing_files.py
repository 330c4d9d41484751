"""Ingest redemption CSV files continuously as they land.

The landing lines arrive as a stream in which every file comes whole.  Each
micro-batch parses its files with the batch parser, then writes the
accepted-looking records and the rejected lines under ``batch_id=N``
partitions; a re-run of a batch overwrites its own partition, and the
checkpoint records which files were processed, so a restart neither loses
nor repeats a file.  Key conflicts span files, so they are resolved when the
table is read: a redemption_id whose accepted records differ is left out and
its lines are reported as conflicting_key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.sources import landing


def ingest_landing_stream(stream: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Start the query that parses landing lines into ``root/records`` and ``root/rejects``."""
    feed = landing.REDEMPTION

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        lines = landing.parsed_lines(batch, feed).cache()
        lines.where(F.col("reason").isNull()).select(
            "file_name", "line_number", "line", *feed.columns
        ).write.mode("overwrite").parquet(f"{root}/records/batch_id={batch_id}")
        lines.where(F.col("reason").isNotNull()).select(
            "file_name", "line_number", "reason", "line"
        ).write.mode("overwrite").parquet(f"{root}/rejects/batch_id={batch_id}")
        lines.unpersist()

    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )


def _records_with_conflicts(spark: SparkSession, root: str) -> DataFrame:
    records = spark.read.parquet(f"{root}/records")
    conflicts = landing.key_conflicts(records, landing.REDEMPTION)
    return records.join(conflicts, landing.REDEMPTION.key, "left").withColumn(
        "_conflict", F.coalesce(F.col("_conflict"), F.lit(False))
    )


def read_ingested(spark: SparkSession, root: str) -> DataFrame:
    """One row per accepted redemption_id across every processed file."""
    feed = landing.REDEMPTION
    return (
        _records_with_conflicts(spark, root)
        .where(~F.col("_conflict"))
        .select(*feed.columns)
        .dropDuplicates(feed.columns)
    )


def read_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines across every processed file, key conflicts included."""
    conflicts = (
        _records_with_conflicts(spark, root)
        .where(F.col("_conflict"))
        .select("file_name", "line_number", F.lit("conflicting_key").alias("reason"), "line")
    )
    return (
        spark.read.parquet(f"{root}/rejects")
        .select("file_name", "line_number", "reason", "line")
        .unionByName(conflicts)
    )
