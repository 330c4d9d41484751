"""The mart checks find faults that are put in on purpose, and only those."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F
from ledgerloom.operators import lifecycle
from tests.ledger_fixture import ledger


@pytest.fixture(scope="module")
def mart(spark):
    issuance, redemption = ledger(spark)
    return lifecycle.build_mart(issuance, redemption).cache()


def test_reconciliation_laws_on_stored_tables(spark, data_dir):
    from ledgerloom.plans import ledger as jobs

    folder = str(data_dir / "odd")
    recon = {r.reason: (r.rows, r.amount) for r in jobs.ledger_to_mart_reconciliation(spark, folder).collect()}
    left_out = (
        jobs.unattributed_redemptions(spark, folder)
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("redemption_amount").alias("amount"))
        .collect()
    )
    assert {r.reason: (r.rows, r.amount) for r in left_out} == {
        k: v for k, v in recon.items() if k != "counted"
    }
    mart_total = jobs.cohort_mart(spark, folder).agg(F.sum("redeemed_amount_this_month")).first()[0]
    assert recon["counted"][1] == mart_total
    clean_rows = jobs.clean_redemptions(spark, folder).count()
    assert sum(rows for rows, _ in recon.values()) == clean_rows


def test_card_and_buyer_views_agree(spark, data_dir):
    from ledgerloom.plans import ledger as jobs

    folder = str(data_dir / "odd")
    latest = jobs.card_latest_balance(spark, folder).agg(
        F.count(F.lit(1)).alias("cards"),
        F.sum("issued_amount").alias("issued"),
        F.sum("cumulative_redeemed").alias("redeemed"),
    ).first()
    buyers = jobs.customer_rollup(spark, folder).agg(
        F.sum("cards").alias("cards"),
        F.sum("issued").alias("issued"),
        F.sum("redeemed").alias("redeemed"),
        F.sum("breakage").alias("breakage"),
    ).first()
    assert (latest.cards, latest.issued, latest.redeemed) == (buyers.cards, buyers.issued, buyers.redeemed)
    mart_breakage = jobs.cohort_mart(spark, folder).agg(F.sum("breakage_amount")).first()[0]
    assert buyers.breakage == mart_breakage
    assert latest.cards == jobs.active_cards(spark, folder).count()


def test_first_use_counts_every_active_card_once(spark, data_dir):
    from ledgerloom.plans import ledger as jobs

    folder = str(data_dir / "odd")
    per_cohort = {
        r.cohort_month: r.cards
        for r in jobs.time_to_first_redemption(spark, folder)
        .groupBy("cohort_month")
        .agg(F.sum("cards").alias("cards"))
        .collect()
    }
    active = {
        r.cohort_month: r["count"]
        for r in jobs.active_cards(spark, folder).groupBy("cohort_month").count().collect()
    }
    assert per_cohort == active
