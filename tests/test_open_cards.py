"""Cards and cohorts whose history is short or empty.  All rows are made up for the tests."""

from __future__ import annotations

import re
from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from ledgerloom.operators import behaviours, lifecycle
from ledgerloom.plans import ledger as jobs
from tests.ledger_fixture import ledger


def test_card_without_value_or_spend_is_used_up_at_once(spark):
    issuance, redemption = ledger(spark)
    free = issuance.where("card_id = 'C01'").withColumn("card_id", F.lit("C99"))
    free = free.withColumn("issued_amount", F.lit(0).cast("decimal(10,2)"))
    st = lifecycle.build_stages(issuance.unionByName(free), redemption)
    tags = behaviours.card_behaviours(st.current_cards, st.clean_redemptions, st.horizon)
    assert {r.card_id for r in tags.where("same_month").collect()} == {"C04", "C99"}


def test_mart_at_a_cut_off_ignores_later_arrivals(spark, tmp_path):
    issuance, redemption = ledger(spark)
    late = redemption.where("redemption_id = 'C01-R1'").select(
        F.lit("late").alias("redemption_id"), "card_id", "redemption_date", "redemption_amount",
        F.lit(datetime(2024, 6, 1, tzinfo=timezone.utc)).alias("received_at"),
    )
    issuance.write.parquet(str(tmp_path / "card_issuance.parquet"))
    redemption.unionByName(late).write.parquet(str(tmp_path / "card_redemption.parquet"))
    mart = jobs.mart_as_of_received(spark, str(tmp_path), datetime(2024, 4, 1, tzinfo=timezone.utc))
    built = lifecycle.build_mart(issuance, redemption)
    assert mart.exceptAll(built).count() == 0 and built.exceptAll(mart).count() == 0
