"""The mart and its reports on the hand-worked ledger, value by value."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from ledgerloom.operators import behaviours, lifecycle, reports
from tests.ledger_fixture import expected_mart, ledger


@pytest.fixture(scope="module")
def stages(spark):
    issuance, redemption = ledger(spark)
    return lifecycle.build_stages(issuance, redemption)


@pytest.fixture(scope="module")
def mart(stages):
    return stages.cohort_mart.cache()


def test_horizon_uses_voided_card(stages):
    assert stages.data_horizon.collect()[0]["max_month"] == date(2024, 2, 1)


def test_mart_rows(mart):
    got = sorted(
        (
            r.cohort_month,
            r.months_since_issuance,
            r.cards_issued_in_cohort,
            r.cohort_issued_amount,
            r.redeemed_amount_this_month,
            r.cumulative_redeemed_amount,
            r.remaining_balance,
            r.is_expired,
            r.breakage_amount,
        )
        for r in mart.collect()
    )
    want = sorted(
        (c, a, n, Decimal(i), Decimal(f), Decimal(cum), Decimal(rem), e, Decimal(b))
        for c, a, n, i, f, cum, rem, e, b in expected_mart()
    )
    assert got == want
    assert [f.dataType.simpleString() for f in mart.schema.fields] == [
        "date", "date", "smallint", "int", "decimal(14,2)", "decimal(14,2)",
        "decimal(14,2)", "decimal(14,2)", "boolean", "decimal(14,2)",
    ]


def test_clamp_without_feedback(stages):
    rows = {
        (r.card_id, r.months_since_issuance): r.cumulative_redeemed
        for r in stages.card_balances.where("card_id in ('C07', 'C08')").collect()
    }
    assert rows[("C07", 1)] == Decimal("100.00")
    assert rows[("C07", 3)] == Decimal("90.00")
    assert rows[("C08", 0)] == Decimal("0.00")
    assert rows[("C08", 2)] == Decimal("30.00")


def test_lifecycle_summary(mart):
    r = reports.lifecycle_summary(mart).collect()[0]
    assert (r.total_issued, r.total_breakage, r.breakage_rate_pct) == (
        Decimal("780.00"), Decimal("205.00"), 26.28,
    )


def test_redemption_curve(mart):
    curve = {r[0]: r[1] for r in reports.redemption_curve(mart).collect()}
    assert len(curve) == 24
    assert (curve[0], curve[6], curve[7], curve[23]) == (14.29, 41.43, 57.86, 70.71)


def test_slowest_cohorts(mart):
    rows = [tuple(r) for r in reports.slowest_cohorts(mart).collect()]
    assert rows == [(date(2023, 8, 1), 25.0), (date(2022, 1, 1), 57.86)]


def test_velocity_and_totals(mart):
    velocity = reports.redemption_velocity(mart).collect()
    assert len(velocity) == 26
    assert sum(r[1] for r in velocity) == Decimal("515.00")
    assert {r[0]: r[1] for r in velocity}[date(2022, 4, 1)] == Decimal("-30.00")
    totals = reports.control_totals(mart).collect()[0]
    assert tuple(totals) == (31, Decimal("780.00"), Decimal("205.00"))


def test_kpis(stages, mart):
    summary = reports.kpi_summary(mart, stages.current_cards)
    r = summary.collect()[0]
    assert (r.total_issued, r.total_redeemed, r.total_breakage, r.active_cards) == (
        Decimal("780.00"), Decimal("515.00"), Decimal("205.00"), 9,
    )
    labels = {x.label: x.value for x in reports.kpi_labels(summary).collect()}
    assert labels == {
        "Total Issued": "$780",
        "Total Redeemed": "$515",
        "Total Breakage": "$205",
        "Breakage Rate": "26.3%",
        "Active Cards": "9",
    }


def test_cohort_matrix(mart):
    rows = {r.cohort: r for r in reports.cohort_matrix(mart).collect()}
    assert set(rows) == {"2022-01", "2023-08"}
    young = rows["2023-08"]
    assert [young[f"m{a}"] for a in range(7)] == [25.0] * 7
    assert all(young[f"m{a}"] is None for a in range(7, 13))


def test_currency_breakdown(stages):
    rows = [tuple(r) for r in reports.currency_breakdown(stages.current_cards).collect()]
    assert rows == [("USD", Decimal("605.00")), ("EUR", Decimal("150.00")), ("GBP", Decimal("25.00"))]


def test_bi_measures_unsliced(mart):
    r = reports.bi_measures(mart, by=()).collect()[0]
    assert round(r.redemption_rate, 6) == 0.554435
    assert round(r.breakage_rate, 6) == 0.011809
    assert r.redeemed_this_month == Decimal("515.00")


def test_customer_rollup(stages):
    rows = {r.customer_id: r for r in reports.customer_rollup(stages.card_balances).collect()}
    assert len(rows) == 7
    u2 = rows["U2"]
    assert (u2.cards, u2.issued, u2.redeemed, u2.breakage) == (
        2, Decimal("130.00"), Decimal("20.00"), Decimal("50.00"),
    )


def test_behaviours(stages):
    tags = behaviours.card_behaviours(stages.current_cards, stages.clean_redemptions, stages.horizon)
    flags = {
        r.card_id: {f for f in behaviours.FLAGS if r[f]} for r in tags.collect()
    }
    assert flags == {
        "C01": {"full_single"},
        "C02": {"multi_partial"},
        "C03": {"never_redeemed"},
        "C04": {"full_single", "same_month"},
        "C05": {"full_single", "long_dormancy"},
        "C06": {"voided"},
        "C07": {"overdraft", "refund", "expired_partial"},
        "C08": {"refund", "expired_partial"},
        "C09": {"multi_partial", "expired_partial"},
        "C10": set(),
    }
    mix = {r.behaviour: (r.cards, r.share) for r in behaviours.behaviour_mix(tags).collect()}
    assert len(mix) == 9
    assert mix["expired_partial"] == (3, 0.3)


def test_mart_plan_stays_in_the_jvm_without_cross_joins(stages, capsys):
    stages.cohort_mart.explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "Generate" in plan
    # A window would sort every card-month.
    assert "Window" not in plan
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert operator not in plan


def test_resolution_aggregates_map_side(stages, capsys):
    stages.clean_redemptions.explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "partial_max" in plan and "partial_min" in plan
    assert "Window" not in plan


def test_card_months_are_not_sorted_or_held(stages):
    for df in (stages.card_balances, stages.cohort_mart):
        assert "Window" not in df._jdf.queryExecution().optimizedPlan().toString()
