"""Forecast and behaviour tags agree with plain pandas versions of their rules."""

from __future__ import annotations

import math

import pytest

from ledgerloom.plans import ledger

LAST = 23


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "odd")


def test_breakage_forecast_matches_pandas(spark, folder):
    mart = ledger.cohort_mart(spark, folder).toPandas()
    mart["c"] = mart.cumulative_redeemed_amount.astype(float)
    mart["a"] = mart.months_since_issuance.astype(int)
    c = mart.set_index(["cohort_month", "a"]).c
    factors = {}
    for a in range(LAST):
        pairs = [(k, a) for k, age in c.index if age == a and (k, a + 1) in c.index]
        den = sum(c[p] for p in pairs)
        num = sum(c[(k, a + 1)] for k, _ in pairs)
        factors[a] = num / den if pairs and den != 0 else None
    expected = {}
    for k, group in mart.groupby("cohort_month"):
        latest = group.loc[group.a.idxmax()]
        if latest.a >= LAST:
            continue
        needed = [factors.get(a) for a in range(int(latest.a), LAST)]
        issued = float(latest.cohort_issued_amount)
        if any(f is None for f in needed):
            expected[k] = (None, None)
            continue
        projected = latest.c * math.prod(needed)
        projected = min(max(projected, 0.0), issued)
        expected[k] = (projected, issued - projected)
    got = {
        r.cohort_month: (r.projected_redeemed, r.forecast_breakage)
        for r in ledger.breakage_forecast(spark, folder).collect()
    }
    assert set(got) == set(expected)
    for k, (p, b) in expected.items():
        if p is None:
            assert got[k] == (None, None)
        else:
            assert got[k][0] == pytest.approx(p, rel=1e-9, abs=1e-6)
            assert got[k][1] == pytest.approx(b, rel=1e-9, abs=1e-6)


def test_card_behaviours_match_pandas(spark, folder):
    st = ledger.stages(spark, folder)
    current = st.current_cards.toPandas()
    cards = st.active_cards.toPandas().set_index("card_id")
    tx = st.clean_redemptions.toPandas()
    bal = st.card_balances.toPandas()
    tx = tx[tx.card_id.isin(cards.index)].copy()
    tx["cohort"] = tx.card_id.map(cards.cohort_month)
    tx["age"] = [
        (d.year - c.year) * 12 + (d.month - c.month) for d, c in zip(tx.redemption_date, tx.cohort)
    ]
    tx = tx[(tx.age >= 0) & (tx.age <= LAST)]
    by_card = dict(tuple(tx.groupby("card_id")))
    bal_by_card = dict(tuple(bal.groupby("card_id")))
    expected = {}
    for r in current.itertuples():
        if r.card_id not in cards.index:
            expected[r.card_id] = {"voided"} if r.status == "VOIDED" else set()
            continue
        face = cards.loc[r.card_id].issued_amount
        t = by_card.get(r.card_id, tx.iloc[0:0])
        b = bal_by_card[r.card_id]
        flags = set()
        if len(t) == 1 and t.redemption_amount.iloc[0] == face:
            flags.add("full_single")
        if (t.redemption_amount > 0).sum() >= 2:
            flags.add("multi_partial")
        if len(t) == 0:
            flags.add("never_redeemed")
        if t[t.age == 0].redemption_amount.sum() >= face:
            flags.add("same_month")
        pos = t[t.redemption_amount > 0]
        if len(pos) and pos.age.min() >= 12:
            flags.add("long_dormancy")
        if (b.running > face).any():
            flags.add("overdraft")
        if (t.redemption_amount < 0).any():
            flags.add("refund")
        last = b[b.months_since_issuance == LAST]
        if len(last) and 0 < last.cumulative_redeemed.iloc[0] < face:
            flags.add("expired_partial")
        expected[r.card_id] = flags
    flags = [
        "full_single", "multi_partial", "never_redeemed", "same_month", "long_dormancy",
        "voided", "overdraft", "refund", "expired_partial",
    ]
    got = {r.card_id: {f for f in flags if r[f]} for r in ledger.card_behaviours(spark, folder).collect()}
    assert got == expected
