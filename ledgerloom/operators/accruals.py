"""Estimates of what is still to come: late transactions, and next year's redemptions."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.functions.columns import month_distance, month_floor
from ledgerloom.operators.resolve import clean_redemptions

# A transaction that seems to arrive later than this has a wrong date, not a long delay.
LONGEST_DELAY_DAYS = 730


def _arrived_shares(days: DataFrame, last_day: Column) -> DataFrame:
    """Per number of days ``waited``, the share of a day's transactions that have arrived by then.

    ``days`` counts records by redemption_date and ``delay``.  Recent days have had no time for
    long delays, so each delay is compared only with records of days that could have shown it:
    of those that arrived within x days, the part that took exactly x is what was missing a day
    before.  The shares are the products of what these parts leave.
    """
    waited = F.datediff(last_day, "redemption_date")
    real = days.where(F.col("delay") <= LONGEST_DELAY_DAYS)
    took = real.groupBy(F.col("delay").alias("waited")).agg(F.sum("records").alias("took"))
    longest = F.least(waited, F.lit(LONGEST_DELAY_DAYS))
    could = real.groupBy(longest.alias("waited")).agg(F.sum("records").alias("could"))
    spine = days.sparkSession.range(LONGEST_DELAY_DAYS + 1).select(F.col("id").cast("int").alias("waited"))
    onward = Window.orderBy("waited").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    later = Window.orderBy("waited").rowsBetween(1, Window.unboundedFollowing)
    within = F.sum("could").over(onward) - F.coalesce(F.sum("took").over(later), F.lit(0))
    part = F.when(F.col("within") > F.col("took"), F.col("took") / F.col("within")).otherwise(0.0)
    return (
        spine.join(took, "waited", "left")
        .join(could, "waited", "left")
        .na.fill(0)
        .withColumn("within", within)
        .withColumn("part", part)
        .select("waited", F.exp(F.coalesce(F.sum(F.log1p(-F.col("part"))).over(later), F.lit(0.0))).alias("share"))
    )


def late_arrival_estimate(card_redemption: DataFrame, cutoff: datetime) -> DataFrame:
    """Per month that ended by ``cutoff``: value received by then, its expected and its actual final value.

    The estimate uses only rows received before the cut-off.
    """
    seen_rows = card_redemption.where(F.col("received_at") < F.lit(cutoff))
    last_day = F.lit((cutoff - timedelta(microseconds=1)).date())
    arrived = seen_rows.groupBy("redemption_id").agg(F.min("received_at").alias("arrived"))
    delay = F.greatest(F.datediff("arrived", "redemption_date"), F.lit(0))
    days = (
        clean_redemptions(seen_rows)
        .join(arrived, "redemption_id")
        .where(F.col("redemption_date") <= last_day)
        .groupBy("redemption_date", delay.alias("delay"))
        .agg(F.count(F.lit(1)).alias("records"), F.sum("redemption_amount").alias("amount"))
    )
    waited = F.least(F.datediff(last_day, "redemption_date"), F.lit(LONGEST_DELAY_DAYS))
    month = month_floor("redemption_date").alias("redemption_month")
    estimated = (
        days.withColumn("waited", waited)
        .join(_arrived_shares(days, last_day), "waited")
        .groupBy(month)
        .agg(
            F.sum("amount").cast(schemas.TOTAL_MONEY).alias("received_amount"),
            F.sum(F.col("amount").cast("double") / F.col("share")).alias("estimated_amount"),
        )
        .where(F.add_months("redemption_month", 1) <= F.lit(cutoff))
    )
    final = clean_redemptions(card_redemption).groupBy(month).agg(F.sum("redemption_amount").alias("final"))
    return estimated.join(final, "redemption_month", "left").select(
        "redemption_month",
        "received_amount",
        "estimated_amount",
        F.coalesce("final", F.lit(0)).cast(schemas.TOTAL_MONEY).alias("final_amount"),
    )


def redemption_forecast(mart: DataFrame, horizon: Column, months_ahead: int = 12) -> DataFrame:
    """Value expected to be redeemed in each coming month on cards already issued.

    Made at the horizon and, to show how well it holds, also ``months_ahead`` months earlier,
    there beside what was redeemed.  A card is expected to redeem at each age what cards on
    average did at that age so far.  The mart has one row per cohort and age, so all of this is small.
    """
    made = F.explode(F.array(horizon, F.add_months(horizon, -months_ahead))).alias("made_at")
    rows = mart.select(made, "*")
    redeemed = F.col("redeemed_amount_this_month")
    rates = (
        rows.where(F.col("activity_month") <= F.col("made_at"))
        .groupBy("made_at", F.col("months_since_issuance").cast("int").alias("age"))
        .agg((F.sum(redeemed).cast("double") / F.sum("cards_issued_in_cohort")).alias("per_card"))
    )
    cohorts = (
        rows.where(F.col("cohort_month") <= F.col("made_at"))
        .groupBy("made_at", "cohort_month")
        .agg(F.max("cards_issued_in_cohort").alias("cards"))
    )
    ahead = cohorts.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(months_ahead)))).select(
        "made_at", "cohort_month", "cards", F.add_months("made_at", F.col("step")).alias("activity_month")
    )
    actual = rows.select("made_at", "cohort_month", "activity_month", redeemed.alias("redeemed"))
    age = month_distance("activity_month", "cohort_month")
    return (
        ahead.withColumn("age", age)
        .join(rates, ["made_at", "age"], "left")
        .join(actual, ["made_at", "cohort_month", "activity_month"], "left")
        .groupBy("made_at", "activity_month")
        .agg(
            F.coalesce(F.sum(F.col("cards") * F.col("per_card")), F.lit(0.0)).alias("forecast"),
            F.coalesce(F.sum("redeemed"), F.lit(0)).alias("actual"),
        )
        .select(
            "made_at",
            "activity_month",
            "forecast",
            F.when(F.col("activity_month") <= horizon, F.col("actual")).cast(schemas.TOTAL_MONEY).alias("actual"),
        )
    )
