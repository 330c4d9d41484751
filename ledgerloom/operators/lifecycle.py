"""The card lifecycle stages and the monthly cohort mart.

Stages, in order:

1. ``active_cards``: current cards whose status is exactly ACTIVE, with their
   issue cohort (the first day of the issue month).
2. ``data_horizon``: the last calendar month present in either raw table.
3. ``card_month_spine``: each active card expanded to ages 0..23, cut at the
   horizon.
4. ``monthly_redemption``: net redeemed per active card and calendar month.
5. ``card_month_activity``: the monthly nets on the spine, zero when idle.
6. ``card_balances``: running net per card, clamped to [0, face value]
   without feedback, remaining balance, expiry flag and breakage.
7. ``cohort_mart``: card-months rolled up to (cohort_month, activity_month).

Plan shape.  The transaction table is aggregated to card-months before any
join, so a card with a huge number of transactions shrinks to one row per
month in the map-side partial aggregate.  Each card's monthly nets are then
gathered into a small month -> amount map, joined to the cards on card_id
alone, and looked up while the ages are generated.  Running nets are summed
from the same map, so card-months are never sorted, shuffled or held: they pass
from the explode straight into the map-side partial aggregates of the rollup,
which alone are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom import schemas
from ledgerloom.functions.columns import from_cents, month_distance, month_floor, to_cents
from ledgerloom.operators.resolve import clean_redemptions, current_cards, records_then_and_now

MONEY_SUM = schemas.MONEY_SUM
MART_MONEY = schemas.MART_MONEY


def is_active() -> Column:
    """Whether a current card enters the mart."""
    return (
        (F.col("status") == schemas.ACTIVE_STATUS)
        & F.col("issuance_date").isNotNull()
        & F.col("issued_amount").isNotNull()
    )


def active_cards(current: DataFrame) -> DataFrame:
    """Current cards with status exactly ACTIVE and a known issue date and face value.

    Status is compared without trimming or case folding.  Any face value is
    kept, zero and negatives included.  Spent and expired cards are active.
    """
    return current.where(is_active()).select(
        "card_id",
        "customer_id",
        "issuance_date",
        "issued_amount",
        "currency",
        month_floor("issuance_date").alias("cohort_month"),
    )


def _all_months(card_issuance: DataFrame, card_redemption: DataFrame) -> DataFrame:
    return card_issuance.select(F.col("issuance_date").alias("d")).unionByName(
        card_redemption.select(F.col("redemption_date").alias("d"))
    )


def data_horizon(card_issuance: DataFrame, card_redemption: DataFrame) -> DataFrame:
    """One row: max_month, the first day of the latest month in either raw table.

    Every raw row counts, whatever its status, version or later fate; null
    when neither table holds a date.
    """
    return _all_months(card_issuance, card_redemption).agg(
        month_floor(F.max("d")).alias("max_month")
    )


def horizon_month(card_issuance: DataFrame, card_redemption: DataFrame) -> Column:
    """The horizon as a scalar subquery, computed once and used as a constant."""
    return data_horizon(card_issuance, card_redemption).scalar()


def _expand_ages(
    cards: DataFrame,
    horizon: Column,
    term_months: int,
    carry: tuple[str, ...] = (),
    values: Callable[[Column], list[Column]] = lambda age: [],
    latest_only: bool = False,
) -> DataFrame:
    """Explode each card into ages 0..min(term-1, months to the horizon), with the ``values`` of each age.

    With ``latest_only`` a card has one row, for the last of these ages.
    """
    last_age = F.least(F.lit(term_months - 1), month_distance(horizon, F.col("cohort_month")))
    ages = F.array("last_age") if latest_only else F.sequence(F.lit(0), F.col("last_age"))
    exploded = cards.withColumn("last_age", last_age).where(F.col("last_age") >= 0).select(
        "card_id",
        "customer_id",
        "cohort_month",
        "issued_amount",
        *carry,
        F.inline(
            F.transform(ages, lambda age: F.struct(age.alias("age"), *values(age)))
        ),
    )
    columns = ["card_id", "customer_id", "cohort_month", "issued_amount", "age"]
    return exploded.select(
        "card_id",
        "customer_id",
        "cohort_month",
        "issued_amount",
        F.add_months("cohort_month", F.col("age")).alias("activity_month"),
        F.col("age").cast(T.ShortType()).alias("months_since_issuance"),
        *[c for c in exploded.columns if c not in columns],
    )


def card_month_spine(
    cards: DataFrame, horizon: Column, term_months: int = schemas.TERM_MONTHS
) -> DataFrame:
    """One row per active card and age 0..term-1 whose month is on or before the horizon.

    Only the ages up to the horizon are generated, never a full term that is
    filtered afterwards.
    """
    return _expand_ages(cards, horizon, term_months)


def card_month_cents(clean: DataFrame) -> DataFrame:
    """Net signed cents per (card_id, activity_month) over resolved transactions.

    A map-side partial aggregate runs before the shuffle, so a card with many
    transactions sends one row per month and partition.
    """
    return clean.groupBy(
        "card_id", month_floor("redemption_date").alias("activity_month")
    ).agg(F.sum(to_cents("redemption_amount")).alias("net_cents"))


def monthly_redemption(cards: DataFrame, clean: DataFrame) -> DataFrame:
    """Net redeemed per active card and calendar month with any transaction.

    Months outside the card's term or before its cohort are still listed.
    """
    return (
        card_month_cents(clean)
        .join(cards.select("card_id"), "card_id", "left_semi")
        .select("card_id", "activity_month", from_cents("net_cents", MONEY_SUM).alias("month_redeemed"))
    )


def _card_month_maps(clean: DataFrame) -> DataFrame:
    """card_id -> map of activity_month to net cents; one small map per card."""
    return card_month_cents(clean).groupBy("card_id").agg(
        F.map_from_entries(F.collect_list(F.struct("activity_month", "net_cents"))).alias(
            "_months"
        )
    )


def _card_spend_maps(clean: DataFrame) -> DataFrame:
    """``_card_month_maps`` with ``_spends``: the months in which the card was spent from."""
    months = clean.groupBy("card_id", month_floor("redemption_date").alias("activity_month")).agg(
        F.sum(to_cents("redemption_amount")).alias("net_cents"),
        F.max(F.col("redemption_amount") > 0).alias("spent"),
    )
    return months.groupBy("card_id").agg(
        F.map_from_entries(F.collect_list(F.struct("activity_month", "net_cents"))).alias("_months"),
        F.collect_list(F.when(F.col("spent"), F.col("activity_month"))).alias("_spends"),
    )


def spend_ages(term_months: int = schemas.TERM_MONTHS) -> Column:
    """The ages at which a card was spent from (``_spends``), as the bits of one number, age 0 lowest."""
    def with_month(ages: Column, month: Column) -> Column:
        age = month_distance(month, F.col("cohort_month"))
        bit = F.when(age.between(0, term_months - 1), F.pow(F.lit(2), age).cast(T.LongType()))
        return ages + F.coalesce(bit, F.lit(0).cast(T.LongType()))

    none = F.lit(0).cast(T.LongType())
    return F.coalesce(F.aggregate("_spends", none, with_month), none)


def activity_cents(
    cards: DataFrame,
    clean: DataFrame,
    horizon: Column,
    term_months: int = schemas.TERM_MONTHS,
    latest_only: bool = False,
    spends: bool = False,
) -> DataFrame:
    """The spine with face value and each card-month's net and running net in cents (0 when idle).

    The running net adds up the card's months from its cohort month on.  Carries the card's currency for currency-split rollups.
    With ``latest_only`` only each card's latest month is worked out; with ``spends`` the rows carry the card's ``spend_ages``.
    """
    carry = ("currency",)
    if spends:
        with_maps = cards.join(_card_spend_maps(clean), "card_id", "left").withColumn("spend_ages", spend_ages(term_months))
        carry = ("currency", "spend_ages")
    else:
        with_maps = cards.join(_card_month_maps(clean), "card_id", "left")
    return _with_nets(with_maps, horizon, term_months, carry, latest_only)


def _with_nets(
    cards: DataFrame, horizon: Column, term_months: int, carry: tuple[str, ...], latest_only: bool = False
) -> DataFrame:
    """The card-months of cards that hold their monthly nets as a map (``_months``)."""
    def nets(age: Column) -> list[Column]:
        month = F.add_months("cohort_month", age)
        zero = F.lit(0).cast(T.LongType())
        running = F.aggregate(
            F.map_entries("_months"),
            zero,
            lambda total, net: total + F.when(net["key"].between(F.col("cohort_month"), month), net["value"]).otherwise(zero),
        )
        return [
            F.coalesce(F.try_element_at("_months", month), zero).alias("month_cents"),
            F.coalesce(running, zero).alias("running_cents"),
        ]

    spine = _expand_ages(cards, horizon, term_months, carry, nets, latest_only)
    return spine.withColumn("issued_cents", to_cents("issued_amount"))


SPINE_COLUMNS = [
    "card_id",
    "customer_id",
    "cohort_month",
    "issued_amount",
    "activity_month",
    "months_since_issuance",
]


def card_month_activity(activity: DataFrame) -> DataFrame:
    """Public view of ``activity_cents``: the spine plus month_redeemed.

    Transactions in months outside the spine appear nowhere; one before the
    issue day but in the issue month counts at age 0.
    """
    return activity.select(
        *SPINE_COLUMNS, from_cents("month_cents", MONEY_SUM).alias("month_redeemed")
    )


def balance_cents(activity: DataFrame, term_months: int = schemas.TERM_MONTHS) -> DataFrame:
    """Clamped cumulative, remaining and breakage per card-month of ``activity_cents``, in cents.

    The clamp to [0, face value] applies to the raw running sum and never
    feeds back, so the cumulative can fall from one month to the next.
    """
    cumulative = F.least(F.greatest(F.col("running_cents"), F.lit(0)), F.col("issued_cents"))
    expiring = F.col("months_since_issuance") == term_months - 1
    remaining = F.col("issued_cents") - F.col("cumulative_cents")
    return (
        activity.withColumn("cumulative_cents", cumulative)
        .withColumn("is_expiration_month", expiring)
        .withColumn("remaining_cents", remaining)
        .withColumn(
            "breakage_cents",
            F.when(F.col("is_expiration_month"), F.col("remaining_cents")).otherwise(F.lit(0)),
        )
    )


def card_balances(balances: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Public view of ``balance_cents`` in the ledger's money types."""
    return balances.select(
        *SPINE_COLUMNS,
        *carry,
        from_cents("month_cents", MONEY_SUM).alias("month_redeemed"),
        from_cents("running_cents", MONEY_SUM).alias("running"),
        from_cents("cumulative_cents", MONEY_SUM).alias("cumulative_redeemed"),
        "is_expiration_month",
        from_cents("remaining_cents", MONEY_SUM).alias("remaining_balance"),
        from_cents("breakage_cents", MONEY_SUM).alias("breakage_amount"),
    )


def cohort_mart(balances: DataFrame, group_by: tuple[str, ...] = ()) -> DataFrame:
    """Roll card-months (``balance_cents``) up to one row per (cohort_month, activity_month).

    Currencies are summed without conversion unless ``group_by`` names the
    currency.  A plain row count gives the cards per group, because a card
    has one row per age.
    """
    keys = [*group_by, "cohort_month", "activity_month"]
    sums = balances.groupBy(*keys).agg(
        F.min("months_since_issuance").alias("months_since_issuance"),
        F.count(F.lit(1)).cast(T.IntegerType()).alias("cards_issued_in_cohort"),
        F.sum("issued_cents").alias("issued"),
        F.sum("month_cents").alias("redeemed"),
        F.sum("cumulative_cents").alias("cumulative"),
        F.sum("remaining_cents").alias("remaining"),
        F.bool_or("is_expiration_month").alias("is_expired"),
        F.sum("breakage_cents").alias("breakage"),
    )
    return sums.select(
        *keys,
        "months_since_issuance",
        "cards_issued_in_cohort",
        from_cents("issued", MART_MONEY).alias("cohort_issued_amount"),
        from_cents("redeemed", MART_MONEY).alias("redeemed_amount_this_month"),
        from_cents("cumulative", MART_MONEY).alias("cumulative_redeemed_amount"),
        from_cents("remaining", MART_MONEY).alias("remaining_balance"),
        "is_expired",
        from_cents("breakage", MART_MONEY).alias("breakage_amount"),
    )


@dataclass
class Stages:
    """Every lazy stage of one mart build, sharing one lineage."""

    current_cards: DataFrame
    clean_redemptions: DataFrame
    active_cards: DataFrame
    horizon: Column
    data_horizon: DataFrame
    card_month_spine: DataFrame
    monthly_redemption: DataFrame
    card_month_activity: DataFrame
    card_balances: DataFrame
    balance_cents: DataFrame
    cohort_mart: DataFrame
    term_months: int = schemas.TERM_MONTHS

    def balances_with_spends(self, latest_only: bool = False) -> DataFrame:
        """``card_balances`` with each card's ``spend_ages``, from one pass over the transactions.

        With ``latest_only`` a card has one row, for its latest month.
        """
        activity = activity_cents(
            self.active_cards, self.clean_redemptions, self.horizon, self.term_months, latest_only, spends=True
        )
        return card_balances(balance_cents(activity, self.term_months), carry=("spend_ages",))


def build_stages(
    card_issuance: DataFrame,
    card_redemption: DataFrame,
    term_months: int = schemas.TERM_MONTHS,
    resolve: bool = True,
) -> Stages:
    """Plan every stage from the raw extracts.

    With ``resolve`` the extracts are first reduced to current records; pass
    False for tables already keyed (one record per card and per transaction).
    The horizon always comes from the tables as given.
    """
    if resolve:
        current = current_cards(card_issuance)
        clean = clean_redemptions(card_redemption)
    else:
        current = card_issuance
        clean = card_redemption.where(
            F.col("card_id").isNotNull()
            & F.col("redemption_date").isNotNull()
            & F.col("redemption_amount").isNotNull()
        )
    cards = active_cards(current)
    horizon = horizon_month(card_issuance, card_redemption)
    activity = activity_cents(cards, clean, horizon, term_months)
    balances = balance_cents(activity, term_months)
    return Stages(
        current_cards=current,
        clean_redemptions=clean,
        active_cards=cards,
        horizon=horizon,
        data_horizon=data_horizon(card_issuance, card_redemption),
        card_month_spine=card_month_spine(cards, horizon, term_months),
        monthly_redemption=monthly_redemption(cards, clean),
        card_month_activity=card_month_activity(activity),
        card_balances=card_balances(balances),
        balance_cents=balances,
        cohort_mart=cohort_mart(balances),
        term_months=term_months,
    )


def build_mart(
    card_issuance: DataFrame,
    card_redemption: DataFrame,
    term_months: int = schemas.TERM_MONTHS,
) -> DataFrame:
    """The monthly cohort mart from the raw extracts."""
    return build_stages(card_issuance, card_redemption, term_months).cohort_mart


def marts_then_and_now(
    card_issuance: DataFrame, card_redemption: DataFrame, then: Column, term_months: int = schemas.TERM_MONTHS
) -> DataFrame:
    """Two marts in one pass: from the rows where ``then`` is true (``build`` "then") and from all ("now").

    Both equal what ``build_mart`` makes of those rows.  Each table is shuffled once, with both
    current records of a key side by side, and a card's two histories part only where they are rolled up.
    """
    once = F.col("then").eqNullSafe(F.col("now"))

    def version(record: str, in_then: bool, in_now: bool) -> Column:
        return F.struct(F.col(record).alias("r"), F.lit(in_then).alias("in_then"), F.lit(in_now).alias("in_now"))

    versions = F.when(once, F.array(version("now", True, True))).otherwise(
        F.array(version("then", True, False), version("now", False, True))
    )
    cents = to_cents("r.redemption_amount")
    nets = (
        records_then_and_now(card_redemption, "redemption_id", then)
        .select(F.inline(versions))
        .where("r.card_id is not null and r.redemption_date is not null and r.redemption_amount is not null")
        .groupBy(F.col("r.card_id").alias("card_id"), month_floor("r.redemption_date").alias("month"))
        .agg(F.sum(F.when(F.col("in_then"), cents)).alias("then"), F.sum(F.when(F.col("in_now"), cents)).alias("now"))
        .groupBy("card_id")
        .agg(F.collect_list(F.struct("month", "then", "now")).alias("nets"))
    )

    def build(name: str) -> Column:
        months = F.map_from_entries(
            F.transform("nets", lambda n: F.struct(n["month"], F.coalesce(n[name], F.lit(0).cast(T.LongType()))))
        )
        return F.struct(F.lit(name).alias("build"), F.col(name).alias("r"), months.alias("_months"))

    cards = (
        records_then_and_now(card_issuance, "card_id", then)
        .join(nets, "card_id", "left")
        .select("card_id", F.inline(F.array(build("then"), build("now"))))
        .select("card_id", "build", "_months", "r.*")
        .where(is_active())
        .withColumn("cohort_month", month_floor("issuance_date"))
    )
    horizon = F.when(
        F.col("build") == "then", horizon_month(card_issuance.where(then), card_redemption.where(then))
    ).otherwise(horizon_month(card_issuance, card_redemption))
    card_months = _with_nets(cards, horizon, term_months, carry=("currency", "build"))
    return cohort_mart(balance_cents(card_months, term_months), group_by=("build",))
