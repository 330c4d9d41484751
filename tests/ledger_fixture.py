"""A hand-worked ten-card ledger covering the documented edge cases.

The cards and transactions are made up for the tests.  C06 is voided yet its
transaction sets the horizon (2024-02); C07 overdraws then refunds; C08 is
refunded before any spend; C09 spends at ages 6, 23 and 24; C10 spends in the
month before its issue month and on the day before its issue day.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ledgerloom import schemas

ARRIVAL = datetime(2024, 3, 1, tzinfo=timezone.utc)

CARDS = [
    ("C01", "U1", "2022-01-15", "100.00", "USD", "ACTIVE"),
    ("C02", "U1", "2022-01-31", "100.00", "USD", "ACTIVE"),
    ("C03", "U2", "2022-01-10", "50.00", "EUR", "ACTIVE"),
    ("C04", "U3", "2022-01-05", "25.00", "GBP", "ACTIVE"),
    ("C05", "U4", "2022-01-20", "75.00", "USD", "ACTIVE"),
    ("C06", "U5", "2022-01-08", "200.00", "USD", "VOIDED"),
    ("C07", "U6", "2022-01-12", "100.00", "USD", "ACTIVE"),
    ("C08", "U7", "2022-01-03", "100.00", "EUR", "ACTIVE"),
    ("C09", "U8", "2022-01-28", "150.00", "USD", "ACTIVE"),
    ("C10", "U2", "2023-08-15", "80.00", "USD", "ACTIVE"),
]

TRANSACTIONS = [
    ("C01-R1", "C01", "2022-03-15", "100.00"),
    ("C02-R1", "C02", "2022-02-28", "30.00"),
    ("C02-R2", "C02", "2022-05-10", "20.00"),
    ("C02-R3", "C02", "2022-05-20", "50.00"),
    ("C04-R1", "C04", "2022-01-20", "25.00"),
    ("C05-R1", "C05", "2023-03-20", "75.00"),
    ("C06-R1", "C06", "2024-02-10", "10.00"),
    ("C07-R1", "C07", "2022-02-12", "120.00"),
    ("C07-R2", "C07", "2022-04-02", "-30.00"),
    ("C08-R1", "C08", "2022-01-25", "-20.00"),
    ("C08-R2", "C08", "2022-03-03", "50.00"),
    ("C09-R1", "C09", "2022-07-28", "60.00"),
    ("C09-R2", "C09", "2023-12-31", "15.00"),
    ("C09-R3", "C09", "2024-01-02", "40.00"),
    ("C10-R1", "C10", "2023-07-30", "5.00"),
    ("C10-R2", "C10", "2023-08-01", "20.00"),
]


def issuance_rows(rows=CARDS, arrival=ARRIVAL):
    return [
        (c, u, date.fromisoformat(d), Decimal(a), cur, st, arrival) for c, u, d, a, cur, st in rows
    ]


def redemption_rows(rows=TRANSACTIONS, arrival=ARRIVAL):
    return [(r, c, date.fromisoformat(d), Decimal(a), arrival) for r, c, d, a in rows]


def ledger(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    issuance = spark.createDataFrame(issuance_rows(), schemas.CARD_ISSUANCE)
    redemption = spark.createDataFrame(redemption_rows(), schemas.CARD_REDEMPTION)
    return issuance, redemption


def expected_mart() -> list[tuple]:
    """(cohort, age, cards, issued, this month, cumulative, remaining, expired, breakage)."""
    rows = []
    flows = {0: 5, 1: 150, 2: 150, 3: -30, 4: 70, 6: 60, 14: 75, 23: 15}
    cumulative = {0: 25, 1: 155, 2: 285, 3: 275, 4: 345, 5: 345}
    for age in range(24):
        if age in cumulative:
            cum = cumulative[age]
        elif age < 14:
            cum = 405
        elif age < 23:
            cum = 480
        else:
            cum = 495
        rows.append(
            (date(2022, 1, 1), age, 8, 700, flows.get(age, 0), cum, 700 - cum, age == 23,
             205 if age == 23 else 0)
        )
    for age in range(7):
        rows.append((date(2023, 8, 1), age, 1, 80, 20 if age == 0 else 0, 20, 60, False, 0))
    return rows
