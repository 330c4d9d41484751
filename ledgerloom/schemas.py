"""Schemas, keys, limits and defaults of the ledger and the cohort mart."""

from __future__ import annotations

from pyspark.sql import types as T

# A card lives 24 calendar months: ages 0 to 23 counted from its issue month.
TERM_MONTHS = 24

MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(20, 2)
MART_MONEY = T.DecimalType(14, 2)
TOTAL_MONEY = T.DecimalType(38, 2)

ISSUANCE_COLUMNS = ["card_id", "customer_id", "issuance_date", "issued_amount", "currency", "status"]
REDEMPTION_COLUMNS = ["redemption_id", "card_id", "redemption_date", "redemption_amount"]

CARD_ISSUANCE = T.StructType(
    [
        T.StructField("card_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("issuance_date", T.DateType()),
        T.StructField("issued_amount", MONEY),
        T.StructField("currency", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

CARD_REDEMPTION = T.StructType(
    [
        T.StructField("redemption_id", T.StringType()),
        T.StructField("card_id", T.StringType()),
        T.StructField("redemption_date", T.DateType()),
        T.StructField("redemption_amount", MONEY),
        T.StructField("received_at", T.TimestampType()),
    ]
)

LANDING = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

MART_KEY = ["cohort_month", "activity_month"]
MART_COLUMNS = [
    "cohort_month",
    "activity_month",
    "months_since_issuance",
    "cards_issued_in_cohort",
    "cohort_issued_amount",
    "redeemed_amount_this_month",
    "cumulative_redeemed_amount",
    "remaining_balance",
    "is_expired",
    "breakage_amount",
]
MART_MEASURES = MART_COLUMNS[2:]

MART = T.StructType(
    [
        T.StructField("cohort_month", T.DateType()),
        T.StructField("activity_month", T.DateType()),
        T.StructField("months_since_issuance", T.ShortType()),
        T.StructField("cards_issued_in_cohort", T.IntegerType()),
        T.StructField("cohort_issued_amount", MART_MONEY),
        T.StructField("redeemed_amount_this_month", MART_MONEY),
        T.StructField("cumulative_redeemed_amount", MART_MONEY),
        T.StructField("remaining_balance", MART_MONEY),
        T.StructField("is_expired", T.BooleanType()),
        T.StructField("breakage_amount", MART_MONEY),
    ]
)

# Longest text each raw column may hold, in characters.
ISSUANCE_LENGTHS = {"card_id": 20, "customer_id": 20, "currency": 3, "status": 10}
REDEMPTION_LENGTHS = {"redemption_id": 30, "card_id": 20}

# Values a delivered issuance file gets when its header omits the column.
ISSUANCE_DEFAULTS = {"currency": "USD", "status": "ACTIVE"}

# The only status whose cards enter the mart, compared exactly.
ACTIVE_STATUS = "ACTIVE"
VOIDED_STATUS = "VOIDED"

# Amounts must stay below this size once rounded to cents (NUMERIC(10,2)).
AMOUNT_LIMIT = 10**8
