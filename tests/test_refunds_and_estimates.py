"""Refund matching, card ends, buyer sketches and estimates against plain versions."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest

from ledgerloom.operators.refunds import refund_matching
from ledgerloom.plans import buyers, ledger
from ledgerloom.sources.entries import EntryStore


def queue_matches(transactions):
    """Each refund taken from a plain queue of what is left of earlier spends."""
    cards = defaultdict(list)
    for r in transactions:
        cards[r.card_id].append(r)
    out = set()
    for card_id, rows in cards.items():
        rows.sort(key=lambda r: (r.redemption_date, r.redemption_amount < 0, r.redemption_id.encode()))
        queue = []
        for r in rows:
            if r.redemption_amount > 0:
                queue.append([r.redemption_id, r.redemption_date, r.redemption_amount])
            left = -r.redemption_amount
            while left > 0 and queue:
                taken = min(left, queue[0][2])
                out.add((r.redemption_id, queue[0][0], card_id, r.redemption_date, queue[0][1], taken))
                left -= taken
                queue[0][2] -= taken
                if not queue[0][2]:
                    queue.pop(0)
            if left > 0:
                out.add((r.redemption_id, None, card_id, r.redemption_date, None, left))
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_refunds_equal_a_queue(spark, data_dir, scale):
    folder = str(data_dir / scale)
    found = [tuple(r) for r in ledger.refund_matching(spark, folder).collect()]
    assert len(found) == len(set(found))
    assert set(found) == queue_matches(ledger.clean_redemptions(spark, folder).collect())


def test_what_no_spend_covers_stays_uncovered(spark):
    """Made-up transactions of one card: a refund before any spend, then two that share spends."""
    rows = [("a", 1, -5), ("b", 2, 3), ("c", 2, 4), ("d", 2, -4), ("e", 3, -9), ("f", 4, 10), ("g", 4, -1), ("h", 5, 0)]
    clean = spark.createDataFrame(
        [(name, "VC-1", date(2024, 1, day), Decimal(amount)) for name, day, amount in rows],
        "redemption_id string, card_id string, redemption_date date, redemption_amount decimal(10,2)",
    )
    found = {(r.refund_id, r.spend_id, int(r.matched_amount)) for r in refund_matching(clean).collect()}
    assert found == {
        ("a", None, 5), ("d", "b", 3), ("d", "c", 1), ("e", "c", 3), ("e", None, 6), ("g", "f", 1)
    }


def test_life_curve_equals_a_plain_count(spark, data_dir):
    folder = str(data_dir / "odd")
    ages = defaultdict(dict)
    for r in ledger.card_balances(spark, folder).collect():
        if r.issued_amount > 0:
            ages[r.card_id][r.months_since_issuance] = r.remaining_balance
    ends = []
    for balances in ages.values():
        used = [age for age, left in balances.items() if left == 0]
        ends.append((min(used), "used") if used else (max(balances), "lapsed" if max(balances) == 23 else "open"))
    stays, used_share, lapsed_share, expected = 1.0, 0.0, 0.0, []
    for age in range(24):
        at_risk = sum(end >= age for end, _ in ends)
        used, lapsed = (sum(end == (age, how) for end in ends) for how in ("used", "lapsed"))
        if at_risk:
            used_share += stays * used / at_risk
            lapsed_share += stays * lapsed / at_risk
            stays *= 1 - (used + lapsed) / at_risk
            expected.append((age, at_risk, used, lapsed, pytest.approx(used_share), pytest.approx(lapsed_share)))
    assert sorted(map(tuple, ledger.card_life_curve(spark, folder).collect())) == expected


def test_buyers_of_every_span_are_close(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    months = defaultdict(set)
    for r in ledger.active_cards(spark, folder).select("cohort_month", "customer_id").distinct().collect():
        months[r.cohort_month] |= {r.customer_id} - {None}
    found = {(r.from_month, r.to_month): r.buyers for r in buyers.buyers_by_cohort_span(spark, folder).collect()}
    assert len(found) == len(months) * (len(months) + 1) // 2
    for (first, last), estimate in found.items():
        exact = len(set().union(*(ids for month, ids in months.items() if first <= month <= last)))
        assert estimate == pytest.approx(exact, rel=0.05)


def test_a_new_cohort_leaves_stored_sketches_alone(spark, tmp_path):
    store = EntryStore(spark, str(tmp_path))
    rows = [(date(2024, 1, 1), "a"), (date(2024, 1, 1), ""), (date(2024, 2, 1), "a"), (date(2024, 3, 1), None)]
    cards = spark.createDataFrame(rows, "cohort_month date, customer_id string")
    buyers.add_sketches(cards.where("cohort_month < '2024-02-01'"), store)
    [first] = store.names()
    buyers.add_sketches(cards, store)
    buyers.add_sketches(cards, store)
    assert len(store.names()) == 2 and store.names()[0] == first
    spans = buyers.buyers_by_span(store.read("sketches", buyers.SKETCHES_SCHEMA)).collect()
    found = {(r.from_month.month, r.to_month.month): r.buyers for r in spans}
    assert found == pytest.approx({(1, 1): 2, (1, 2): 2, (1, 3): 2, (2, 2): 1, (2, 3): 1, (3, 3): 0}, abs=0.01)


def test_estimates_hold_on_what_came_later(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    months = ledger.late_arrival_estimate(spark, folder).collect()
    missed = sum(abs(float(r.received_amount - r.final_amount)) for r in months)
    assert sum(abs(r.estimated_amount - float(r.final_amount)) for r in months) <= missed / 2
    rows = ledger.redemption_forecast(spark, folder).collect()
    known = [r for r in rows if r.actual is not None]
    assert (len(rows), len(known)) == (24, 12)
    assert sum(abs(r.forecast - float(r.actual)) for r in known) <= 0.1 * sum(float(r.actual) for r in known)


def test_refunds_meet_only_the_days_they_take_from(spark):
    # Made up for the test: one card with a spend and an equal refund on each of 40 days.
    days = [date(2024, 1 + n // 20, 1 + n % 20) for n in range(40)]
    rows = [(f"{n:02}{kind}", "VC-1", day, Decimal(f"{kind}5")) for n, day in enumerate(days) for kind in "+-"]
    clean = spark.createDataFrame(
        rows, "redemption_id string, card_id string, redemption_date date, redemption_amount decimal(10,2)"
    )
    out = refund_matching(clean)
    assert sorted((r.refund_id, r.spend_id) for r in out.collect()) == [(f"{n:02}-", f"{n:02}+") for n in range(40)]
    # A list of all a card's days beside each of its refunds would grow with their product.
    assert "collect_list" not in out._jdf.queryExecution().optimizedPlan().toString()
