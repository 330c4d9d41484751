"""How cards end: used up or lapsed, with open cards counted only as far as they were seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom import schemas

AGE = "months_since_issuance"
LAST_AGE = schemas.TERM_MONTHS - 1


def card_life_curve(balances: DataFrame) -> DataFrame:
    """Per age, the cards still open and how many end there, and the chance to have ended by it.

    The two shares are cumulative incidences: the chance to reach an age open, times the part of
    the open cards that end there in one way, summed over ages.  Cards without a positive face
    value are left out.
    """
    ends = (
        balances.where(F.col("issued_amount") > 0)
        .groupBy("card_id")
        .agg(F.min(F.when(F.col("remaining_balance") == 0, F.col(AGE))).alias("used_at"), F.max(AGE).alias("last"))
    )
    used = F.col("used_at").isNotNull()
    by_age = ends.groupBy(F.coalesce("used_at", "last").alias(AGE)).agg(
        F.count(F.lit(1)).alias("ended"),
        F.count_if(used).alias("used_up"),
        F.count_if(~used & (F.col("last") == LAST_AGE)).alias("lapsed"),
    )
    ages = balances.sparkSession.range(schemas.TERM_MONTHS).select(F.col("id").cast("short").alias(AGE))
    # One row per age from here on.
    onward = Window.orderBy(AGE).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    earlier = Window.orderBy(AGE).rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.orderBy(AGE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stays = 1 - (F.col("used_up") + F.col("lapsed")) / F.col("at_risk")
    reached = F.aggregate(F.collect_list("stays").over(earlier), F.lit(1.0), lambda product, stay: product * stay)
    return (
        ages.join(by_age, AGE, "left")
        .na.fill(0)
        .withColumn("at_risk", F.sum("ended").over(onward))
        .where(F.col("at_risk") > 0)
        .withColumn("stays", stays)
        .withColumn("reached", reached)
        .select(
            AGE,
            "at_risk",
            "used_up",
            "lapsed",
            F.sum(F.col("reached") * F.col("used_up") / F.col("at_risk")).over(so_far).alias("used_up_share"),
            F.sum(F.col("reached") * F.col("lapsed") / F.col("at_risk")).over(so_far).alias("lapsed_share"),
        )
    )
