"""Approximate reports stay inside their error bounds; the CSV export has its exact shape."""

from __future__ import annotations

import math
import tempfile

from ledgerloom.operators import lifecycle, reports
from ledgerloom.plans import ledger
from ledgerloom.sources import sinks
from tests.ledger_fixture import ledger as hand_ledger


def test_distinct_customers_within_five_percent(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    cards = ledger.active_cards(spark, folder).toPandas()
    exact = cards.dropna(subset=["customer_id"]).groupby("cohort_month").customer_id.nunique()
    got = {r.cohort_month: r.customers for r in ledger.approx_distinct_customers_by_cohort(spark, folder).collect()}
    assert set(got) == set(cards.cohort_month)
    for month, value in got.items():
        truth = exact.get(month, 0)
        assert abs(value - truth) <= 0.05 * truth


def test_quantiles_within_one_percent_of_rank(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    st = ledger.stages(spark, folder)
    cards = st.active_cards.select("card_id", "currency").toPandas()
    spends = st.clean_redemptions.toPandas()
    spends = spends[spends.redemption_amount > 0].merge(cards, on="card_id")
    rows = reports.redemption_amount_quantiles(st.active_cards, st.clean_redemptions).collect()
    assert len(rows) == spends.currency.fillna("<null>").nunique()
    for r in rows:
        group = spends[spends.currency.isna()] if r.currency is None else spends[spends.currency == r.currency]
        values = sorted(group.redemption_amount)
        assert r.n == len(values)
        for q, got in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, f"{got} is not a spend of {r.currency}"
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(values))


def test_export_lines(spark):
    issuance, redemption = hand_ledger(spark)
    mart = lifecycle.build_mart(issuance, redemption)
    out = tempfile.mkdtemp(prefix="export-") + "/mart"
    sinks.export_mart_csv(mart, out)
    lines = [r.line for r in sinks.read_csv_lines(spark, out).orderBy("line_number").collect()]
    assert len(lines) == 32
    assert lines[0] == (
        "cohort_month,activity_month,months_since_issuance,cards_issued_in_cohort,"
        "cohort_issued_amount,redeemed_amount_this_month,cumulative_redeemed_amount,"
        "remaining_balance,is_expired,breakage_amount"
    )
    assert lines[1] == "2022-01-01,2022-01-01,0,8,700.00,5.00,25.00,675.00,False,0.00"
    assert lines[4] == "2022-01-01,2022-04-01,3,8,700.00,-30.00,275.00,425.00,False,0.00"
    assert lines[24] == "2022-01-01,2023-12-01,23,8,700.00,15.00,495.00,205.00,True,205.00"
    assert lines[-1] == "2023-08-01,2024-02-01,6,1,80.00,0.00,20.00,60.00,False,0.00"
