"""Tag each card with the ledger behaviours it shows, and their observed mix.

Behaviours: used once in full, used in several partial spends, never used,
used up in the issue month, dormant for a year before first use, voided,
overdrawn, refunded, and lapsed with value partly used.  They describe a real
ledger the way a card programme's scenarios would, and flags may overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.functions.columns import month_distance, month_floor
from ledgerloom.operators.card_months import card_month_summary
from ledgerloom.operators.lifecycle import is_active

FLAGS = [
    "full_single",
    "multi_partial",
    "never_redeemed",
    "same_month",
    "long_dormancy",
    "voided",
    "overdraft",
    "refund",
    "expired_partial",
]

MONTH_FIGURES = ["transactions", "positives", "negatives", "net", "largest"]
LAST_AGE = schemas.TERM_MONTHS - 1


def card_behaviours(current: DataFrame, clean: DataFrame, horizon: Column) -> DataFrame:
    """One row per current card with nine behaviour flags.

    Only transactions at ages 0..23 of an active card count.  A card that is
    not active carries only ``voided`` (status exactly VOIDED).  Each card's
    transactions arrive as one array with an entry per month, so cards and
    transactions are read once and joined once.
    """
    months = card_month_summary(clean).groupBy("card_id").agg(
        F.sort_array(F.collect_list(F.struct("activity_month", *MONTH_FIGURES))).alias("_months")
    )
    age_of = lambda m: month_distance(m["activity_month"], F.col("cohort_month"))
    in_term = F.filter("_months", lambda m: age_of(m).between(0, LAST_AGE))
    joined = (
        current.withColumn("cohort_month", month_floor("issuance_date"))
        .join(months, "card_id", "left")
        .withColumn("_months", F.coalesce(in_term, F.array().cast(months.schema["_months"].dataType)))
    )

    face = F.col("issued_amount")
    zero = F.lit(0).cast(schemas.MONEY_SUM)
    total = lambda months, name: F.aggregate(
        months, F.lit(0).cast("long"), lambda sofar, m: sofar + m[name]
    )
    net = lambda months: F.aggregate(
        months, zero, lambda sofar, m: (sofar + m["net"]).cast(schemas.MONEY_SUM)
    )
    spends = F.filter("_months", lambda m: m["positives"] > 0)
    # The running total after each month with transactions; before the first one it is zero.
    running = F.transform("_months", lambda _, i: net(F.slice("_months", F.lit(1), i + 1)))
    idle_at_first = F.coalesce(age_of(F.get("_months", F.lit(0))) > 0, F.lit(True))
    expired = month_distance(horizon, F.col("cohort_month")) >= LAST_AGE
    flags = {
        "full_single": (total("_months", "transactions") == 1)
        & (F.get("_months", F.lit(0))["largest"] == face),
        "multi_partial": total("_months", "positives") >= 2,
        "never_redeemed": F.size("_months") == 0,
        "same_month": net(F.filter("_months", lambda m: age_of(m) == 0)) >= face,
        "long_dormancy": age_of(F.get(spends, F.lit(0))) >= 12,
        "overdraft": F.exists(running, lambda r: r > face) | (idle_at_first & (face < 0)),
        "refund": total("_months", "negatives") > 0,
        "expired_partial": expired & (net("_months") > 0) & (net("_months") < face),
    }
    flags = {name: F.coalesce(is_active() & flag, F.lit(False)) for name, flag in flags.items()}
    flags["voided"] = F.coalesce(F.col("status") == schemas.VOIDED_STATUS, F.lit(False))
    return joined.select("card_id", *[flags[name].alias(name) for name in FLAGS])


def behaviour_mix(tags: DataFrame) -> DataFrame:
    """Nine rows: cards showing each behaviour and their share of all tagged cards."""
    totals = tags.agg(
        F.count(F.lit(1)).alias("_all"), *[F.count_if(F.col(f)).alias(f) for f in FLAGS]
    )
    rows = F.array(
        *[
            F.struct(F.lit(f).alias("behaviour"), F.col(f).alias("cards"))
            for f in FLAGS
        ]
    )
    return totals.select("_all", F.inline(rows)).select(
        "behaviour",
        "cards",
        F.when(F.col("_all") > 0, F.col("cards") / F.col("_all")).alias("share"),
    )
