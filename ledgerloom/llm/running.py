"""Running totals within groups of any size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_TOGETHER = 50_000


def add_before(rows: DataFrame, group: list[str], key: list[str], amount: str, n_rows: int) -> DataFrame:
    """Add ``before``: the sum of ``amount`` over the group's earlier rows, in hash order of ``key``.

    A group's rows are cut by hash into parts of about ROWS_TOGETHER rows of ``n_rows`` in all;
    only sums per part meet in one place, so one group may hold most of the data.  ``rows``
    should be stored, as it is read twice.
    """
    bits = max(6, math.ceil(math.log2(n_rows / ROWS_TOGETHER + 1)))
    marked = rows.withColumn("_hash", F.xxhash64(*key)).withColumn("_part", F.shiftright("_hash", 64 - bits))
    earlier = (Window.unboundedPreceding, -1)
    parts = marked.groupBy(*group, "_part").agg(F.sum(amount).alias("_sum"))
    over_parts = Window.partitionBy(*group).orderBy("_part").rowsBetween(*earlier)
    parts = parts.select(*group, "_part", F.coalesce(F.sum("_sum").over(over_parts), F.lit(0)).alias("_parts_before"))
    in_part = Window.partitionBy(*group, "_part").orderBy("_hash", *key).rowsBetween(*earlier)
    summed = marked.withColumn("_rows_before", F.coalesce(F.sum(amount).over(in_part), F.lit(0)))
    same = [F.col(f"row.{name}").eqNullSafe(F.col(f"part.{name}")) for name in [*group, "_part"]]
    before = F.col("_parts_before") + F.col("_rows_before")
    return summed.alias("row").join(parts.alias("part"), same).select(
        *[F.col(f"row.{name}") for name in rows.columns], before.alias("before")
    )
