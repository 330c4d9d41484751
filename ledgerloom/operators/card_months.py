"""Card-month summaries of resolved transactions.

Operators that classify transactions by card (behaviours, reconciliations,
first-use ages) first fold the transactions to one row per (card_id, month)
with a map-side partial aggregate.  A card carrying a large share of all
transactions then costs one row per month instead of one per transaction, and
the following join on card_id stays balanced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.functions.columns import month_distance, month_floor


def card_month_summary(clean: DataFrame) -> DataFrame:
    """Per (card_id, activity_month): counts, positive and negative counts, net and totals."""
    amount = F.col("redemption_amount")
    return clean.groupBy("card_id", month_floor("redemption_date").alias("activity_month")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(amount > 0).alias("positives"),
        F.count_if(amount < 0).alias("negatives"),
        F.sum(amount).cast(schemas.MONEY_SUM).alias("net"),
        F.max(amount).alias("largest"),
    )


def with_card_state(summary: DataFrame, current: DataFrame, cards: DataFrame) -> DataFrame:
    """Attach to each card-month whether the card exists, is active, its cohort and age.

    ``reason`` is the first that applies: no_card, inactive_card,
    before_cohort, after_expiry, else counted.
    """
    known = current.select("card_id", F.lit(True).alias("_known"))
    active = cards.select("card_id", "cohort_month", "issued_amount", F.lit(True).alias("_active"))
    joined = summary.join(known, "card_id", "left").join(active, "card_id", "left")
    age = month_distance("activity_month", "cohort_month")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("no_card"))
        .when(F.col("_active").isNull(), F.lit("inactive_card"))
        .when(age < 0, F.lit("before_cohort"))
        .when(age > schemas.TERM_MONTHS - 1, F.lit("after_expiry"))
        .otherwise(F.lit("counted"))
    )
    return joined.withColumn("age", age).withColumn("reason", reason).drop("_known", "_active")
