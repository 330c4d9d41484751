"""Breakage as the books show it: booked at month-end closes, corrected in later ones.

A calendar month closes CLOSE_DAYS after the first day of the month that follows.  What a
record changes is posted at the first close after its arrival, so a close never depends on
what arrives later.

All closes come from one pass.  A card's breakage changes only when its own record or one of
its transactions does, so each card gives a few points in time with the value that lapses from
then on; the postings are the sums of the differences between those points.  Nothing is built
once per close, and a card with any number of transactions brings one amount per month and
close.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.functions.columns import from_cents, month_distance, month_floor, to_cents
from ledgerloom.operators.history import state_periods
from ledgerloom.operators.lifecycle import is_active

CLOSE_DAYS = 35


def first_close(arrival: str = "received_at") -> Column:
    """The month whose close is the first after a record's arrival."""
    return month_floor((F.col(arrival) - F.make_interval(days=F.lit(CLOSE_DAYS))).cast("date"))


def breakage_postings(
    card_issuance: DataFrame, card_redemption: DataFrame, term_months: int = schemas.TERM_MONTHS
) -> DataFrame:
    """close_month, activity_month, posted_amount and booked_to_date of every posting that isn't 0.

    activity_month is the month in which the cards lapse.  Its first posting books the breakage;
    later ones are what late, corrected or voided records change.
    """
    cards = (
        state_periods(card_issuance, "card_id", first_close())
        .where(is_active())
        .withColumn("cohort", month_floor("issuance_date"))
        .withColumn("activity_month", F.add_months("cohort", term_months - 1))
        .join(_bookable_from(card_issuance, card_redemption, term_months), "activity_month")
        .join(_net_changes(card_redemption), "card_id", "left")
    )
    values = _lapsing_values(cards, term_months)
    start = F.greatest("at", "bookable")
    until = F.col("next")
    held = F.struct(start.alias("close_month"), F.col("value").alias("cents"))
    given_up = F.struct(until.alias("close_month"), (-F.col("value")).alias("cents"))
    changes = F.when(until.isNull(), F.array(held)).when(start < until, F.array(held, given_up))
    posted = (
        values.select("activity_month", F.inline(changes))
        .groupBy("close_month", "activity_month")
        .agg(F.sum("cents").alias("posted"))
        .where(F.col("posted") != 0)
    )
    to_date = Window.partitionBy("activity_month").orderBy("close_month")
    return posted.withColumn("booked", F.sum("posted").over(to_date)).select(
        "close_month",
        "activity_month",
        from_cents("posted", schemas.TOTAL_MONEY).alias("posted_amount"),
        from_cents("booked", schemas.TOTAL_MONEY).alias("booked_to_date"),
    )


def _bookable_from(card_issuance: DataFrame, card_redemption: DataFrame, term_months: int) -> DataFrame:
    """Per month in which cards lapse, ``bookable``: the first close at which the data reach it.

    One row per calendar month, so the window over all of them stays small.
    """
    issued = card_issuance.select(month_floor("issuance_date").alias("month"), first_close().alias("close"))
    spent = card_redemption.select(month_floor("redemption_date").alias("month"), first_close().alias("close"))
    reached = issued.unionByName(spent).groupBy("month").agg(F.min("close").alias("close"))
    unknown = F.lit(None).cast("date").alias("close")
    lapsing = issued.select(F.add_months("month", term_months - 1).alias("month"), unknown)
    months = reached.unionByName(lapsing.distinct()).groupBy("month").agg(F.min("close").alias("close"))
    later = Window.orderBy(F.desc("month"))
    return (
        months.where(F.col("month").isNotNull())
        .withColumn("reached", F.min("close").over(later))
        .where(F.col("reached").isNotNull())
        .select(F.col("month").alias("activity_month"), F.greatest("month", "reached").alias("bookable"))
    )


def _net_changes(card_redemption: DataFrame) -> DataFrame:
    """Per card, ``changes``: by how many cents the net of a month changes at a close."""
    cents = to_cents("redemption_amount")
    counted = F.struct(F.col("since").alias("at"), cents.alias("cents"))
    withdrawn = F.struct(F.col("until").alias("at"), (-cents).alias("cents"))
    both = F.when(F.col("until").isNull(), F.array(counted)).otherwise(F.array(counted, withdrawn))
    return (
        state_periods(card_redemption, "redemption_id", first_close())
        .na.drop(subset=["card_id", "redemption_date", "redemption_amount"])
        .select("card_id", month_floor("redemption_date").alias("month"), F.inline(both))
        .groupBy("card_id", "month", "at")
        .agg(F.sum("cents").alias("cents"))
        .groupBy("card_id")
        .agg(F.collect_list(F.struct("month", "at", "cents")).alias("changes"))
    )


def _lapsing_values(cards: DataFrame, term_months: int) -> DataFrame:
    """activity_month, bookable, and the ``value`` in cents that lapses from close ``at`` to ``next``.

    All steps after the join are by card, so none of them shuffles.
    """

    def in_term(change: Column) -> Column:
        age = month_distance(change["month"], F.col("cohort"))
        in_time = F.col("until").isNull() | (change["at"] < F.col("until"))
        return age.between(0, term_months - 1) & in_time

    def point(change: Column) -> Column:
        return F.struct(F.greatest(change["at"], F.col("since")).alias("at"), change["cents"].alias("cents"))

    start = F.array(F.struct(F.col("since").alias("at"), F.lit(0).cast("long").alias("cents")))
    points = F.concat(start, F.coalesce(F.transform(F.filter("changes", in_term), point), F.array()))
    state = ["card_id", "since", "until", "activity_month", "bookable", "issued"]
    sums = (
        cards.withColumn("issued", to_cents("issued_amount"))
        .select(*state, F.inline(points))
        .groupBy(*state, "at")
        .agg(F.sum("cents").alias("cents"))
    )
    over_time = Window.partitionBy("card_id", "since").orderBy("at")
    spent = F.sum("cents").over(over_time)
    return sums.select(
        "activity_month",
        "bookable",
        "at",
        F.coalesce(F.lead("at").over(over_time), "until").alias("next"),
        (F.col("issued") - F.least(F.greatest(spent, F.lit(0)), F.col("issued"))).alias("value"),
    )
