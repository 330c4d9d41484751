"""Streaming jobs over the live transaction feed.

* ``dedupe_first_arrival``: pass each redemption_id on once, with its
  earliest-received record.
* ``monthly_nets``: net redeemed per calendar month with a close 35 days
  after month end; records received after the close are counted as late.
* ``card_totals``: live per-card running totals.

Every query checkpoints its progress and writes each batch to a partition of
its own, which a re-run overwrites.  What a query must know of earlier batches
it reads from those partitions, with joins and sums that Spark spreads and
spills, so memory does not grow with the number of ids and cards ever seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerloom import schemas
from ledgerloom.functions.columns import month_floor
from ledgerloom.sources.tables import read_if_written

# A month closes at midnight UTC this many days after it ends.
CLOSE_DAYS = 35
DAY_MICROS = 24 * 60 * 60 * 1_000_000


CONTENT = [c for c in schemas.CARD_REDEMPTION.names if c not in ("redemption_id", "received_at")]
# What the dedupe query writes: a record, and the other one where the id's earliest deliveries disagree.
EMITTED = T.StructType(
    [*schemas.CARD_REDEMPTION, T.StructField("rival", T.StructType([schemas.CARD_REDEMPTION[c] for c in CONTENT]))]
)


def _first_records(rows: DataFrame) -> DataFrame:
    """Per redemption_id: the earliest record ``first``, and ``rival`` where the earliest deliveries disagree.

    The two are the smallest and the largest record of the earliest arrival
    (largest negated time), so each task reduces an id to one row before the shuffle.
    """
    bounds = rows.groupBy("redemption_id").agg(
        F.min(F.struct("received_at", F.struct(*CONTENT).alias("record"))).alias("lo"),
        F.max(F.struct(-F.unix_micros("received_at"), F.struct(*CONTENT).alias("record"))).alias("hi"),
    )
    return bounds.select(
        "redemption_id",
        F.col("lo.received_at").alias("received_at"),
        F.col("lo.record").alias("first"),
        F.when(~F.col("lo.record").eqNullSafe(F.col("hi.record")), F.col("hi.record")).alias("rival"),
    )


def dedupe_first_arrival(stream: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Start the dedupe query: pass each redemption_id on once, with its earliest record.

    A batch writes the ids that no earlier batch has passed on, under
    ``root/emitted/batch_id=N``, so an id that arrives late or at the very
    instant another batch ended is passed on too.  Ids whose earliest
    deliveries disagree lie there with the other record as their ``rival``;
    they are not passed on but join the next batch, where an earlier record may
    settle the id.  That one table tells all there is to know of earlier
    batches, so no id is held in memory between them.

    A re-run of batch N looks only at earlier batches and overwrites its own
    partition, so restarts neither repeat nor lose an id.  A batch noted as
    complete under ``root/complete`` is not written again, so its files keep
    their names and a stream that reads them counts each id once.
    """

    def emit(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if read_if_written(spark, f"{root}/complete/batch_id={batch_id}") is not None:
            return
        written = read_if_written(spark, f"{root}/emitted")
        if written is not None:
            disputed = written.where((F.col("batch_id") == batch_id - 1) & F.col("rival").isNotNull())
            both = F.explode(F.array(F.struct(*CONTENT), "rival")).alias("record")
            batch = batch.unionByName(
                disputed.select("redemption_id", "received_at", both).select("redemption_id", "record.*", "received_at")
            )
        new = _first_records(batch)
        if written is not None:
            earlier = written.where((F.col("batch_id") < batch_id) & F.col("rival").isNull())
            new = new.join(earlier.select("redemption_id"), "redemption_id", "left_anti")
        new.select("redemption_id", "first.*", "received_at", "rival").write.mode("overwrite").parquet(
            f"{root}/emitted/batch_id={batch_id}"
        )
        spark.range(1).write.mode("overwrite").parquet(f"{root}/complete/batch_id={batch_id}")

    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(emit)
        .trigger(availableNow=True)
        .start()
    )


def read_emitted(spark: SparkSession, root: str) -> DataFrame:
    """Every record the dedupe query has passed on."""
    return _passed_on(spark.read.schema(EMITTED).parquet(f"{root}/emitted"))


def stream_emitted(spark: SparkSession, root: str, max_files: int = 1000) -> DataFrame:
    """The records the dedupe query passes on, as a stream for further jobs."""
    files = spark.readStream.schema(EMITTED).option("maxFilesPerTrigger", max_files)
    return _passed_on(files.parquet(f"{root}/emitted"))


def _passed_on(written: DataFrame) -> DataFrame:
    return written.where(F.col("rival").isNull()).select(*schemas.CARD_REDEMPTION.names)


def close_time(month: str = "activity_month"):
    """Midnight UTC starting the day ``CLOSE_DAYS`` after the month ends."""
    day = F.date_add(F.add_months(F.col(month), 1), CLOSE_DAYS)
    # Whole days since 1970 make this plain arithmetic, which is worked out for every record.
    return F.timestamp_micros(F.unix_date(day).cast("long") * DAY_MICROS)


def monthly_nets(stream: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Start the month-close query: per batch, per-month partial totals under ``root/partials``.

    Once arrivals pass a month's close, its final total is written, once, under
    ``root/closed``; records that come later count only towards its late totals.
    """

    def write_partials(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(
            F.col("card_id").isNotNull()
            & F.col("redemption_date").isNotNull()
            & F.col("redemption_amount").isNotNull()
        ).withColumn("activity_month", month_floor("redemption_date"))
        on_time = F.col("received_at") < close_time()
        amount = F.col("redemption_amount")
        partial = rows.groupBy("activity_month").agg(
            F.sum(F.when(on_time, amount)).alias("net_amount"),
            F.count_if(on_time).alias("counted_rows"),
            F.count_if(~on_time).alias("late_rows"),
            F.sum(F.when(~on_time, amount)).alias("late_amount"),
        )
        partial.write.mode("overwrite").parquet(f"{root}/partials/batch_id={batch_id}")
        batch.agg(F.max("received_at").alias("seen_until")).write.mode("overwrite").parquet(
            f"{root}/progress/batch_id={batch_id}"
        )
        spark = batch.sparkSession
        closed = read_monthly_nets(spark, root, closed_only=True, last_batch=batch_id)
        published = read_if_written(spark, f"{root}/closed")
        if published is not None:
            earlier = published.where(F.col("batch_id") < batch_id).select("activity_month")
            closed = closed.join(earlier, "activity_month", "left_anti")
        closed.select("activity_month", "net_amount", "counted_rows").write.mode("overwrite").parquet(
            f"{root}/closed/batch_id={batch_id}"
        )

    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write_partials)
        .trigger(availableNow=True)
        .start()
    )


def read_closed_months(spark: SparkSession, root: str) -> DataFrame:
    """The final total of every closed month: activity_month, net_amount, counted_rows."""
    return spark.read.parquet(f"{root}/closed").drop("batch_id")


def read_monthly_nets(
    spark: SparkSession, root: str, closed_only: bool = False, last_batch: int | None = None
) -> DataFrame:
    """Totals per month over every batch, or those up to ``last_batch``; zero where nothing counted.

    With ``closed_only`` only months whose close has passed, judged by the
    latest arrival processed so far, are returned: the months a live report
    can publish as final (late records still add to their late totals).
    """
    zero = F.lit(0).cast(schemas.TOTAL_MONEY)
    wanted = F.lit(True) if last_batch is None else F.col("batch_id") <= last_batch
    totals = (
        spark.read.parquet(f"{root}/partials")
        .where(wanted)
        .groupBy("activity_month")
        .agg(
            F.coalesce(F.sum("net_amount").cast(schemas.TOTAL_MONEY), zero).alias("net_amount"),
            F.sum("counted_rows").alias("counted_rows"),
            F.sum("late_rows").alias("late_rows"),
            F.coalesce(F.sum("late_amount").cast(schemas.TOTAL_MONEY), zero).alias("late_amount"),
        )
    )
    if not closed_only:
        return totals
    seen = spark.read.parquet(f"{root}/progress").where(wanted).agg(F.max("seen_until")).scalar()
    return totals.where(close_time() <= seen)


def card_totals(stream: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Start the per-card totals query: per batch, what it adds to each card, under ``root/sums``."""

    def write_sums(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("card_id").isNotNull() & F.col("redemption_amount").isNotNull())
        sums = rows.groupBy("card_id").agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("redemption_amount").alias("net_redeemed"),
            F.max("redemption_date").alias("last_redemption_date"),
        )
        sums.write.mode("overwrite").parquet(f"{root}/sums/batch_id={batch_id}")

    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write_sums)
        .trigger(availableNow=True)
        .start()
    )


def read_card_totals(spark: SparkSession, root: str, current: DataFrame) -> DataFrame:
    """Each card's totals so far, with the balance left on cards that have a current record."""
    totals = spark.read.parquet(f"{root}/sums").groupBy("card_id").agg(
        F.sum("transactions").alias("transactions"),
        F.sum("net_redeemed").cast(schemas.TOTAL_MONEY).alias("net_redeemed"),
        F.max("last_redemption_date").alias("last_redemption_date"),
    )
    faces = current.select("card_id", "issued_amount")
    return totals.join(faces, "card_id", "left").select(
        *totals.columns,
        (F.col("issued_amount") - F.col("net_redeemed")).cast(schemas.TOTAL_MONEY).alias("live_balance"),
    )
