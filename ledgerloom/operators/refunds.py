"""Match refunds to the earlier spends they take back, oldest first.

Lay a card's spends end to end on a line, in order.  Its refunds, as far as earlier spends
cover them, then take the same line from its start, one after the other.  Where a refund ends
follows from running totals alone: what a refund can't take is lost for good, so the covered
total lags the refunded one by the lowest balance so far.  A match is an overlap of a refund
and a spend on the line.

Running totals are formed per card and day and then within the day, and overlaps are found
within one day of spends, so a card with a large share of all transactions is spread over as
many groups as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.functions.columns import from_cents, to_cents


def _card_days(transactions: DataFrame) -> DataFrame:
    """Per card and day: what was spent and refunded before it and through it, and ``lag``.

    ``lag`` is the lowest balance of spends less refunds before the day, 0 at most: the part of
    earlier refunds that nothing covered.
    """
    cents = F.col("cents")
    days = transactions.groupBy("card_id", "day").agg(
        F.sum(F.greatest(cents, F.lit(0))).alias("spent"), F.sum(F.greatest(-cents, F.lit(0))).alias("refunded")
    )
    by_day = Window.partitionBy("card_id").orderBy("day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    return (
        days.withColumn("spent_through", F.sum("spent").over(by_day))
        .withColumn("refunded_through", F.sum("refunded").over(by_day))
        .withColumn("lowest", F.min(F.col("spent_through") - F.col("refunded_through")).over(earlier))
        .select(
            "card_id",
            "day",
            (F.col("spent_through") - F.col("spent")).alias("spent_before"),
            "spent_through",
            (F.col("refunded_through") - F.col("refunded")).alias("refunded_before"),
            "refunded_through",
            F.least("lowest", F.lit(0)).alias("lag"),
        )
    )


def _on_the_line(transactions: DataFrame, days: DataFrame) -> DataFrame:
    """Each transaction with ``start`` and ``end`` of the stretch it has on its card's line."""
    size = F.abs("cents")
    in_day = Window.partitionBy("card_id", "day", F.col("cents") > 0).orderBy("redemption_id")
    placed = transactions.withColumn("in_day", F.sum(size).over(in_day) - size).join(days, ["card_id", "day"])
    refund_start = F.col("refunded_before") + F.col("in_day") + F.col("lag")
    covered = F.col("spent_through")
    spend_start = F.col("spent_before") + F.col("in_day")
    is_spend = F.col("cents") > 0
    return placed.select(
        "card_id",
        "redemption_id",
        "day",
        "cents",
        F.when(is_spend, spend_start).otherwise(F.least(refund_start, covered)).alias("start"),
        F.when(is_spend, spend_start + size).otherwise(F.least(refund_start + size, covered)).alias("end"),
    )


def _day_matches(days: DataFrame) -> DataFrame:
    """Which days' refunds take from which days' spends: card_id, day, and the ``spends`` of one day.

    A day's spends and a day's refunds each have one stretch on the card's line, so there are at
    most twice as many matches as days.
    """
    spends = F.struct("day", "spent_before", "spent_through")
    nothing = F.lit(None).cast("struct<day: date, spent_before: long, spent_through: long>")
    covered = F.col("spent_through")
    start = F.least(F.col("refunded_before") + F.col("lag"), covered)
    end = F.least(F.col("refunded_through") + F.col("lag"), covered)
    stretches = days.where(F.col("spent_through") > F.col("spent_before")).select(
        "card_id", F.col("spent_before").alias("at"), spends.alias("spends"), F.lit(None).cast("date").alias("day"),
        F.lit(None).cast("long").alias("end"),
    ).unionByName(
        days.where(end > start).select("card_id", start.alias("at"), nothing.alias("spends"), "day", end.alias("end"))
    )
    along = Window.partitionBy("card_id").orderBy("at")
    so_far = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        stretches.withColumn("next", F.lead("at").over(along))
        .withColumn("spends", F.last("spends", ignorenulls=True).over(so_far))
        .withColumn("day", F.last("day", ignorenulls=True).over(so_far))
        .withColumn("end", F.last("end", ignorenulls=True).over(so_far))
        .where(F.least("next", "end", "spends.spent_through") > F.col("at"))
        .select("card_id", "day", "spends")
    )


def _cut_by_spend_day(refunds: DataFrame, days: DataFrame) -> DataFrame:
    """Refunds cut into one piece for each day whose spends they take from, ``on``.

    Days are matched first, so a refund meets only the spend days that its own day's refunds reach.
    """
    touched = (F.col("on.spent_through") > F.col("start")) & (F.col("on.spent_before") < F.col("end"))
    return refunds.join(_day_matches(days).withColumnRenamed("spends", "on"), ["card_id", "day"]).where(touched)


def refund_matching(clean: DataFrame) -> DataFrame:
    """One row per refund and spend it takes value from, and one per refund that spends don't cover.

    Per card, transactions count by date, spends before refunds within a day, then by
    redemption_id.  Cards need not have been issued; zero amounts take no part.
    """
    transactions = clean.where(F.col("redemption_amount") != 0).select(
        "card_id", "redemption_id", F.col("redemption_date").alias("day"), to_cents("redemption_amount").alias("cents")
    )
    days = _card_days(transactions)
    placed = _on_the_line(transactions, days)
    refunds = placed.where(F.col("cents") < 0)
    stretch = F.struct("redemption_id", "day", "end")
    nothing = F.lit(None).cast("struct<redemption_id: string, day: date, end: long>")
    spends = placed.where(F.col("cents") > 0).select(
        "card_id", "day", "start", stretch.alias("spend"), nothing.alias("refund")
    )
    pieces = _cut_by_spend_day(refunds.where(F.col("end") > F.col("start")), days).select(
        "card_id",
        F.col("on.day").alias("day"),
        F.greatest("start", "on.spent_before").alias("start"),
        nothing.alias("spend"),
        stretch.alias("refund"),
    )
    # Both fill the line without gaps, so the latest of each kind is the one in force.
    along = Window.partitionBy("card_id", "day").orderBy("start")
    so_far = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    taken = (
        spends.unionByName(pieces)
        .withColumn("next", F.lead("start").over(along))
        .withColumn("spend", F.last("spend", ignorenulls=True).over(so_far))
        .withColumn("refund", F.last("refund", ignorenulls=True).over(so_far))
        .where(F.col("spend").isNotNull() & F.col("refund").isNotNull())
        .withColumn("cents", F.least("next", "spend.end", "refund.end") - F.col("start"))
    )
    matched = taken.select(
        F.col("refund.redemption_id").alias("refund_id"),
        F.col("spend.redemption_id").alias("spend_id"),
        "card_id",
        F.col("refund.day").alias("refund_date"),
        F.col("spend.day").alias("spend_date"),
        "cents",
    )
    uncovered = refunds.select(
        F.col("redemption_id").alias("refund_id"),
        F.lit(None).cast("string").alias("spend_id"),
        "card_id",
        F.col("day").alias("refund_date"),
        F.lit(None).cast("date").alias("spend_date"),
        (-F.col("cents") - (F.col("end") - F.col("start"))).alias("cents"),
    )
    rows = matched.unionByName(uncovered).where(F.col("cents") > 0)
    return rows.select(*rows.columns[:-1], from_cents("cents", schemas.MONEY).alias("matched_amount"))
