"""Positions of rows in one total order, without bringing all rows to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import work_dir


def with_position(rows: DataFrame, order: list[str], count: str) -> DataFrame:
    """Add ``position``, from 0 in ascending ``order``, and the number of rows as ``count``.

    Rows are written once in ranges of the order; a row's position is the size of the
    earlier ranges plus its place in its own.  ``order`` must tell rows apart, so that
    ranges stay even.
    """
    spark = rows.sparkSession
    path = work_dir(spark, "ranges")
    ranges = rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    ranges.write.parquet(path)
    stored = spark.read.schema(ranges.schema).parquet(path)
    # One row per range.
    sizes = stored.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "_range",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"),
        F.sum("_rows").over(Window.partitionBy()).alias(count),
    )
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    placed = stored.withColumn("_place", place).join(F.broadcast(starts), "_range")
    return placed.withColumn("position", F.col("_start") + F.col("_place") - 1).drop(
        "_range", "_start", "_place"
    )
