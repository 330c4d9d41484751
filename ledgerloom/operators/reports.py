"""Reports over the cohort mart and the card-month balances.

The mart holds one row per (cohort_month, activity_month), a few thousand
rows whatever the ledger size, so these reports are cheap aggregates.  Reports
that read card-level data (``customer_rollup``, ``card_latest_balance``,
``currency_breakdown``) aggregate with a map-side partial step before their
shuffle, which keeps a buyer holding a large share of the cards from loading
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom import schemas
from ledgerloom.functions.columns import fraction, month_distance, percent_half_up
from ledgerloom.operators.card_months import card_month_summary

TOTAL = schemas.TOTAL_MONEY
AGE = "months_since_issuance"


def _sum_money(c: Column | str) -> Column:
    return F.sum(c).cast(TOTAL)


def lifecycle_summary(mart: DataFrame) -> DataFrame:
    """Value issued (age-0 rows), all breakage, and breakage as a percentage to 2 places.

    The divisor includes cohorts too young to expire; the rate is null when
    nothing was issued.
    """
    summed = mart.agg(
        _sum_money(F.when(F.col(AGE) == 0, F.col("cohort_issued_amount"))).alias("total_issued"),
        _sum_money("breakage_amount").alias("total_breakage"),
    )
    return summed.select(
        "total_issued",
        "total_breakage",
        percent_half_up("total_breakage", "total_issued").alias("breakage_rate_pct"),
    )


def redemption_curve(mart: DataFrame) -> DataFrame:
    """Unweighted mean over cohorts of the percentage redeemed, per age, to 2 places.

    Every cohort weighs the same; rows with no issued value give no ratio.
    """
    ratio = F.try_divide(F.col("cumulative_redeemed_amount") * 100, F.col("cohort_issued_amount"))
    return (
        mart.groupBy(AGE)
        .agg(F.round(F.avg(ratio), 2).cast(T.DoubleType()).alias("avg_pct_redeemed"))
        .orderBy(AGE)
    )


def weighted_redemption_curve(mart: DataFrame) -> DataFrame:
    """Share of issued value redeemed by each age, weighting cohorts by their value."""
    return (
        mart.groupBy(AGE)
        .agg(
            fraction(F.sum("cumulative_redeemed_amount"), F.sum("cohort_issued_amount")).alias(
                "redemption_rate"
            )
        )
        .orderBy(AGE)
    )


def breakage_by_cohort(mart: DataFrame) -> DataFrame:
    """Issued value and breakage per cohort; breakage is zero until a cohort expires."""
    return (
        mart.groupBy("cohort_month")
        .agg(
            # The same on every row of a cohort.
            F.max("cohort_issued_amount")
            .cast(schemas.MART_MONEY)
            .alias("cohort_issued_amount"),
            _sum_money("breakage_amount").alias("breakage_amount"),
        )
        .orderBy("cohort_month")
    )


def slowest_cohorts(mart: DataFrame, age: int = 6, k: int = 10) -> DataFrame:
    """The k cohorts with the lowest percentage redeemed at ``age``.

    Ties on the rounded percentage go to the earlier cohort; cohorts with no
    issued value sort last; cohorts younger than ``age`` are absent.
    """
    pct_name = f"pct_redeemed_by_month_{age}"
    return (
        mart.where(F.col(AGE) == age)
        .select(
            "cohort_month",
            percent_half_up("cumulative_redeemed_amount", "cohort_issued_amount").alias(pct_name),
        )
        .orderBy(F.asc_nulls_last(pct_name), F.asc("cohort_month"))
        .limit(k)
    )


def redemption_velocity(mart: DataFrame) -> DataFrame:
    """Net value redeemed per calendar month across all cohorts (refunds subtract)."""
    return (
        mart.groupBy("activity_month")
        .agg(_sum_money("redeemed_amount_this_month").alias("redeemed_this_month"))
        .orderBy("activity_month")
    )


def control_totals(mart: DataFrame) -> DataFrame:
    """Row count, issued value (age 0) and breakage of a built mart; zeros when empty."""
    zero = F.lit(0).cast(TOTAL)
    return mart.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(
            _sum_money(F.when(F.col(AGE) == 0, F.col("cohort_issued_amount"))), zero
        ).alias("total_issued"),
        F.coalesce(_sum_money("breakage_amount"), zero).alias("total_breakage"),
    )


def active_card_count(current: DataFrame) -> Column:
    """Number of current cards with status exactly ACTIVE, as a scalar subquery."""
    return current.where(F.col("status") == schemas.ACTIVE_STATUS).agg(F.count(F.lit(1))).scalar()


def kpi_summary(mart: DataFrame, current: DataFrame) -> DataFrame:
    """Five headline figures: issued, redeemed, breakage, breakage rate, active cards.

    Redeemed is each cohort's cumulative on its latest activity month, summed
    over cohorts; the rate is an unrounded percentage.
    """
    per_cohort = mart.groupBy("cohort_month").agg(
        F.sum(F.when(F.col(AGE) == 0, F.col("cohort_issued_amount"))).alias("issued"),
        F.max_by("cumulative_redeemed_amount", "activity_month").alias("redeemed"),
        F.sum("breakage_amount").alias("breakage"),
    )
    totals = per_cohort.agg(
        _sum_money("issued").alias("total_issued"),
        _sum_money("redeemed").alias("total_redeemed"),
        _sum_money("breakage").alias("total_breakage"),
    )
    return totals.select(
        "total_issued",
        "total_redeemed",
        "total_breakage",
        (fraction("total_breakage", "total_issued") * 100).alias("breakage_rate"),
        active_card_count(current).cast(T.LongType()).alias("active_cards"),
    )


def kpi_labels(summary: DataFrame) -> DataFrame:
    """The headline figures as tile labels: "$1,234", "26.3%", "1,440".

    Amounts round half to even to whole units, the rate to one decimal; a
    negative amount reads "$-1,234"; a missing figure gives a null value.
    """

    def dollars(c: str) -> Column:
        return F.concat(F.lit("$"), F.format_number(F.col(c), 0))

    labelled = summary.select(
        F.array(
            F.struct(F.lit("Total Issued").alias("label"), dollars("total_issued").alias("value")),
            F.struct(
                F.lit("Total Redeemed").alias("label"), dollars("total_redeemed").alias("value")
            ),
            F.struct(
                F.lit("Total Breakage").alias("label"), dollars("total_breakage").alias("value")
            ),
            F.struct(
                F.lit("Breakage Rate").alias("label"),
                F.concat(F.format_number("breakage_rate", 1), F.lit("%")).alias("value"),
            ),
            F.struct(
                F.lit("Active Cards").alias("label"),
                F.format_number("active_cards", 0).alias("value"),
            ),
        ).alias("tiles")
    )
    return labelled.select(F.inline("tiles"))


def _triangle(mart: DataFrame, ages: int) -> DataFrame:
    """cohort_month and m0..m{ages-1}: cumulative as a percentage of age-0 issued value."""
    issued0 = F.sum(F.when(F.col(AGE) == 0, F.col("cohort_issued_amount"))).cast(T.DoubleType())
    cells = [
        F.sum(F.when(F.col(AGE) == a, F.col("cumulative_redeemed_amount")))
        .cast(T.DoubleType())
        .alias(f"c{a}")
        for a in range(ages)
    ]
    grouped = mart.groupBy("cohort_month").agg(issued0.alias("issued0"), *cells)
    return grouped.select(
        "cohort_month",
        *[
            F.when(F.col("issued0") != 0, F.col(f"c{a}") / F.col("issued0") * 100).alias(f"m{a}")
            for a in range(ages)
        ],
    )


def cohort_matrix(mart: DataFrame, cohorts: int = 14, ages: int = 13) -> DataFrame:
    """Dashboard triangle: latest ``cohorts`` cohorts, ages 0..ages-1, unrounded percentages.

    All age columns are always present; a cell is null where the cohort has
    not reached that age or issued nothing.
    """
    latest = _triangle(mart, ages).orderBy(F.desc("cohort_month")).limit(cohorts)
    return latest.orderBy("cohort_month").select(
        F.date_format("cohort_month", "yyyy-MM").alias("cohort"),
        *[f"m{a}" for a in range(ages)],
    )


def cohort_matrix_full(mart: DataFrame, ages: int = schemas.TERM_MONTHS) -> DataFrame:
    """Full triangle: every cohort and every age of the term."""
    return _triangle(mart, ages).orderBy("cohort_month")


def breakage_trend(mart: DataFrame) -> DataFrame:
    """Breakage per issue cohort (not per expiry month), zero cohorts kept."""
    return (
        mart.groupBy("cohort_month")
        .agg(_sum_money("breakage_amount").alias("breakage_amount"))
        .orderBy("cohort_month")
    )


def breakage_by_recognition_month(mart: DataFrame) -> DataFrame:
    """Breakage per calendar month in which cards expire, as finance books it."""
    return (
        mart.where(F.col(AGE) == schemas.TERM_MONTHS - 1)
        .groupBy("activity_month")
        .agg(
            _sum_money("breakage_amount").alias("breakage_amount"),
            F.count_distinct("cohort_month").alias("cohorts"),
        )
        .orderBy("activity_month")
    )


def currency_breakdown(current: DataFrame) -> DataFrame:
    """Issued value of active cards per currency (exact codes), largest first."""
    return (
        current.where(
            (F.col("status") == schemas.ACTIVE_STATUS) & F.col("currency").isNotNull()
        )
        .groupBy("currency")
        .agg(F.coalesce(_sum_money("issued_amount"), F.lit(0).cast(TOTAL)).alias("issued_amount"))
        .orderBy(F.desc("issued_amount"), F.asc("currency"))
    )


def bi_measures(mart: DataFrame, by: tuple[str, ...] = ("cohort_month",)) -> DataFrame:
    """Redemption rate, breakage rate and net redeemed for any slice of the mart.

    Rates are fractions of the summed issued value; because issued value
    repeats on every month of a cohort, this breakage rate is not the
    portfolio rate of ``lifecycle_summary``.
    """
    issued = F.sum("cohort_issued_amount")
    measures = [
        fraction(F.sum("cumulative_redeemed_amount"), issued).alias("redemption_rate"),
        fraction(F.sum("breakage_amount"), issued).alias("breakage_rate"),
        _sum_money("redeemed_amount_this_month").alias("redeemed_this_month"),
    ]
    if not by:
        return mart.agg(*measures)
    return mart.groupBy(*by).agg(*measures).orderBy(*by)


def liability_by_activity_month(mart: DataFrame) -> DataFrame:
    """Outstanding value per calendar month: remaining balances of unexpired cohorts."""
    open_row = F.col(AGE) < schemas.TERM_MONTHS - 1
    return (
        mart.groupBy("activity_month")
        .agg(
            F.coalesce(
                _sum_money(F.when(open_row, F.col("remaining_balance"))), F.lit(0).cast(TOTAL)
            ).alias("outstanding"),
            F.coalesce(
                F.sum(F.when(open_row, F.col("cards_issued_in_cohort"))), F.lit(0)
            ).cast(T.LongType()).alias("cards"),
        )
        .orderBy("activity_month")
    )


def upcoming_breakage_schedule(mart: DataFrame) -> DataFrame:
    """For cohorts not yet expired: expiry month, age now, and the balance that would lapse."""
    latest = mart.groupBy("cohort_month").agg(
        F.max_by(F.struct(AGE, "remaining_balance"), F.col(AGE)).alias("latest")
    )
    return (
        latest.where(F.col(f"latest.{AGE}") < schemas.TERM_MONTHS - 1)
        .select(
            "cohort_month",
            F.add_months("cohort_month", schemas.TERM_MONTHS - 1).alias("expiry_month"),
            F.col(f"latest.{AGE}").alias("age_now"),
            F.col("latest.remaining_balance").alias("open_balance"),
        )
        .orderBy("cohort_month")
    )


def card_latest_balance(balances: DataFrame) -> DataFrame:
    """Each active card's latest row at the horizon: redeemed so far, balance left, expiry."""
    latest = balances.groupBy("card_id").agg(
        F.max_by(
            F.struct(
                "customer_id",
                "cohort_month",
                "issued_amount",
                "activity_month",
                AGE,
                "cumulative_redeemed",
                "remaining_balance",
            ),
            F.col(AGE),
        ).alias("r")
    )
    return latest.select(
        "card_id",
        "r.customer_id",
        "r.cohort_month",
        "r.issued_amount",
        F.col("r.activity_month").alias("last_activity_month"),
        F.col(f"r.{AGE}").alias(AGE),
        "r.cumulative_redeemed",
        "r.remaining_balance",
        (F.col(f"r.{AGE}") == schemas.TERM_MONTHS - 1).alias("is_expired"),
    )


def customer_rollup(balances: DataFrame) -> DataFrame:
    """Per buyer over active cards: cards, value issued, redeemed so far, breakage.

    Buyer ids are compared exactly; cards without a buyer form one null row.
    """
    # A card has one buyer and face value; as keys they leave only numbers to sum up, which needs no sort.
    per_card = balances.groupBy("card_id", "customer_id", "issued_amount").agg(
        F.max_by("cumulative_redeemed", AGE).alias("redeemed"),
        F.sum("breakage_amount").alias("breakage"),
    )
    return per_card.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("cards"),
        _sum_money("issued_amount").alias("issued"),
        _sum_money("redeemed").alias("redeemed"),
        _sum_money("breakage").alias("breakage"),
    )


def top_breakage_customers(rollup: DataFrame, k: int = 10) -> DataFrame:
    """The k buyers with the most lapsed value; ties go to the smaller buyer id."""
    return (
        rollup.where(F.col("customer_id").isNotNull())
        .orderBy(F.desc("breakage"), F.asc("customer_id"))
        .limit(k)
        .select("customer_id", "cards", "breakage")
    )


def issuance_volume_by_month(current: DataFrame) -> DataFrame:
    """Cards and value issued per month and exact currency, any status, with voided counts."""
    return (
        current.where(F.col("issuance_date").isNotNull())
        .groupBy(F.trunc("issuance_date", "month").alias("issue_month"), "currency")
        .agg(
            F.count(F.lit(1)).alias("cards"),
            _sum_money("issued_amount").alias("issued_amount"),
            F.count_if(F.col("status") == schemas.VOIDED_STATUS).alias("voided_cards"),
        )
        .orderBy("issue_month", "currency")
    )


def clamp_exceptions(balances: DataFrame) -> DataFrame:
    """Card-months whose raw running net fell below 0 (floor) or rose above face value (cap)."""
    clamp = F.when(F.col("running") < 0, F.lit("floor")).when(
        F.col("running") > F.col("issued_amount"), F.lit("cap")
    )
    return (
        balances.withColumn("clamp", clamp)
        .where(F.col("clamp").isNotNull())
        .select(
            "card_id",
            AGE,
            "activity_month",
            "running",
            "issued_amount",
            "cumulative_redeemed",
            "clamp",
        )
    )


def approx_distinct_customers_by_cohort(cards: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buyers per issue cohort of active cards (HyperLogLog++)."""
    return (
        cards.groupBy("cohort_month")
        .agg(F.approx_count_distinct("customer_id", rsd).cast(T.DoubleType()).alias("customers"))
        .orderBy("cohort_month")
    )


def redemption_amount_quantiles(cards: DataFrame, clean: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of spends per card currency.

    Spends are resolved transactions with a positive amount on an active card
    (exact card id).  A percentile is the smallest amount that at least that
    share of the spends doesn't exceed.
    """
    # Spends travel as counts of equal amounts.  Ranks add up in two steps, over amount
    # ranges and then inside each, so no task holds all amounts of a currency.
    per_card = (
        clean.where(F.col("redemption_amount") > 0)
        .groupBy("card_id", "redemption_amount")
        .agg(F.count(F.lit(1)).alias("times"))
    )
    amounts = (
        per_card.join(cards.select("card_id", "currency"), "card_id")
        .groupBy("currency", "redemption_amount")
        .agg(F.sum("times").alias("times"))
        .withColumn("range", F.floor(F.col("redemption_amount") / 100))
    )
    below = Window.partitionBy("in").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        amounts.groupBy(F.col("currency").alias("in"), F.col("range").alias("part"))
        .agg(F.sum("times").alias("times"))
        .select(
            "in",
            "part",
            F.coalesce(F.sum("times").over(below), F.lit(0)).alias("before"),
            F.sum("times").over(Window.partitionBy("in")).alias("n"),
        )
    )
    inside = (
        Window.partitionBy("currency", "range")
        .orderBy("redemption_amount")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Some cards have no currency; they form a group too.
    same = F.col("currency").eqNullSafe(F.col("in")) & (F.col("range") == F.col("part"))
    ranked = amounts.withColumn("upto", F.sum("times").over(inside)).join(ranges, same)

    def percentile(percent: int) -> Column:
        reached = (F.col("before") + F.col("upto")) * 100 >= F.col("n") * percent
        return F.min(F.when(reached, F.col("redemption_amount"))).cast(schemas.MONEY)

    return ranked.groupBy("currency").agg(
        F.max("n").alias("n"),
        percentile(50).alias("p50"),
        percentile(90).alias("p90"),
        percentile(99).alias("p99"),
    )


def time_to_first_redemption(cards: DataFrame, clean: DataFrame) -> DataFrame:
    """Cards per cohort by the age of their first spend in term; never used counts under null.

    Spends fold to card-months first, so a busy card adds one row per month.
    """
    spend_months = (
        card_month_summary(clean)
        .where(F.col("positives") > 0)
        .select("card_id", "activity_month")
    )
    first = (
        cards.select("card_id", "cohort_month")
        .join(spend_months, "card_id", "left")
        .withColumn("age", month_distance("activity_month", "cohort_month"))
        .groupBy("card_id", "cohort_month")
        .agg(
            F.min(
                F.when((F.col("age") >= 0) & (F.col("age") <= schemas.TERM_MONTHS - 1), F.col("age"))
            ).alias("first_age")
        )
    )
    return (
        first.groupBy("cohort_month", F.col("first_age").cast(T.ShortType()).alias("first_age"))
        .agg(F.count(F.lit(1)).alias("cards"))
        .orderBy("cohort_month", "first_age")
    )


def liability_rollforward(mart: DataFrame) -> DataFrame:
    """Card liability per currency and month, from opening to closing balance.

    ``mart`` is the mart split by currency.  ``adjustment`` is what the floor at
    zero and the cap at face value changed, so that opening + issued - redeemed -
    adjustment - breakage = closing.  Currencies are compared exactly; null is one too.
    """
    open_row = F.col(AGE) < schemas.TERM_MONTHS - 1
    total = lambda c: F.coalesce(_sum_money(c), F.lit(0).cast(TOTAL))
    months = mart.groupBy("currency", "activity_month").agg(
        total(F.when(F.col(AGE) == 0, F.col("cohort_issued_amount"))).alias("issued"),
        total("redeemed_amount_this_month").alias("redeemed"),
        total("breakage_amount").alias("breakage"),
        total(F.when(open_row, F.col("remaining_balance"))).alias("closing_balance"),
        total("cumulative_redeemed_amount").alias("used"),
        total(F.when(open_row, F.col("cumulative_redeemed_amount"))).alias("used_by_open"),
    )
    # One row per month: a currency's window stays as small as its number of months.
    by_month = Window.partitionBy("currency").orderBy("activity_month")
    follows = F.lag("activity_month").over(by_month) == F.add_months("activity_month", -1)
    before = lambda c: F.when(follows, F.lag(c).over(by_month)).otherwise(F.lit(0).cast(TOTAL))
    return months.select(
        "currency",
        "activity_month",
        before("closing_balance").alias("opening_balance"),
        "issued",
        "redeemed",
        (F.col("used") - before("used_by_open") - F.col("redeemed")).cast(TOTAL).alias("adjustment"),
        "breakage",
        "closing_balance",
    )


def buyer_retention(cards: DataFrame) -> DataFrame:
    """Of the buyers of active cards who started in a month, how many buy again in each later one.

    Buyer ids are compared exactly; cards without a buyer are left out.  Cards are
    counted per buyer and month first, so a buyer of very many cards stays cheap.
    """
    purchases = (
        cards.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "cohort_month")
        .agg(F.count(F.lit(1)).alias("cards"), _sum_money("issued_amount").alias("issued_amount"))
    )
    first = F.min("cohort_month").over(Window.partitionBy("customer_id"))
    since = month_distance("cohort_month", "first_month").cast(T.IntegerType())
    cohorts = (
        purchases.withColumn("first_month", first)
        .groupBy("first_month", since.alias("months_since_first"))
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.sum("cards").alias("cards"),
            _sum_money("issued_amount").alias("issued_amount"),
        )
    )
    starters = F.max(F.when(F.col("months_since_first") == 0, F.col("buyers"))).over(
        Window.partitionBy("first_month")
    )
    return cohorts.withColumn("retention_rate", fraction("buyers", starters))
