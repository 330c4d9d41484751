"""Jobs over a folder holding the raw ledger tables.

Each job takes a SparkSession and the folder with ``card_issuance.parquet``
and ``card_redemption.parquet``, plans the stages it needs and returns the
result as a lazy DataFrame.  Jobs over the same folder plan the same stages,
so their results agree by construction.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import accruals, audits, behaviours, forecast, lifecycle, refunds, reports, survival
from ledgerloom.operators.ranking import with_position
from ledgerloom.session import work_dir
from ledgerloom.sources.tables import read_card_issuance, read_ledger


def stages(spark: SparkSession, folder: str) -> lifecycle.Stages:
    """All lifecycle stages planned from the folder's raw tables."""
    card_issuance, card_redemption = read_ledger(spark, folder)
    return lifecycle.build_stages(card_issuance, card_redemption)


def current_cards(spark: SparkSession, folder: str) -> DataFrame:
    return stages(spark, folder).current_cards


def clean_redemptions(spark: SparkSession, folder: str) -> DataFrame:
    return stages(spark, folder).clean_redemptions


def active_cards(spark: SparkSession, folder: str) -> DataFrame:
    return stages(spark, folder).active_cards


def data_horizon(spark: SparkSession, folder: str) -> DataFrame:
    return stages(spark, folder).data_horizon


def card_month_spine(spark: SparkSession, folder: str) -> DataFrame:
    return stages(spark, folder).card_month_spine


def monthly_redemption(spark: SparkSession, folder: str) -> DataFrame:
    return stages(spark, folder).monthly_redemption


def card_month_activity(spark: SparkSession, folder: str) -> DataFrame:
    return stages(spark, folder).card_month_activity


def card_balances(spark: SparkSession, folder: str) -> DataFrame:
    return stages(spark, folder).card_balances


def cohort_mart(spark: SparkSession, folder: str) -> DataFrame:
    return stages(spark, folder).cohort_mart


def cohort_mart_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """The mart split by exact card currency, so no value is summed across currencies."""
    return lifecycle.cohort_mart(stages(spark, folder).balance_cents, group_by=("currency",))


def lifecycle_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.lifecycle_summary(cohort_mart(spark, folder))


def redemption_curve(spark: SparkSession, folder: str) -> DataFrame:
    return reports.redemption_curve(cohort_mart(spark, folder))


def weighted_redemption_curve(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weighted_redemption_curve(cohort_mart(spark, folder))


def breakage_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return reports.breakage_by_cohort(cohort_mart(spark, folder))


def slowest_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.slowest_cohorts(cohort_mart(spark, folder))


def redemption_velocity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.redemption_velocity(cohort_mart(spark, folder))


def control_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.control_totals(cohort_mart(spark, folder))


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    st = stages(spark, folder)
    return reports.kpi_summary(st.cohort_mart, st.current_cards)


def kpi_labels(spark: SparkSession, folder: str) -> DataFrame:
    return reports.kpi_labels(kpi_summary(spark, folder))


def cohort_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cohort_matrix(cohort_mart(spark, folder))


def cohort_matrix_full(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cohort_matrix_full(cohort_mart(spark, folder))


def breakage_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.breakage_trend(cohort_mart(spark, folder))


def breakage_by_recognition_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.breakage_by_recognition_month(cohort_mart(spark, folder))


def currency_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return reports.currency_breakdown(current_cards(spark, folder))


def bi_measures(spark: SparkSession, folder: str) -> DataFrame:
    return reports.bi_measures(cohort_mart(spark, folder), by=("cohort_month",))


def bi_measures_unsliced(spark: SparkSession, folder: str) -> DataFrame:
    return reports.bi_measures(cohort_mart(spark, folder), by=())


def liability_by_activity_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.liability_by_activity_month(cohort_mart(spark, folder))


def upcoming_breakage_schedule(spark: SparkSession, folder: str) -> DataFrame:
    return reports.upcoming_breakage_schedule(cohort_mart(spark, folder))


def card_latest_balance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.card_latest_balance(card_balances(spark, folder))


def customer_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_rollup(card_balances(spark, folder))


def top_breakage_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_breakage_customers(customer_rollup(spark, folder))


def issuance_volume_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.issuance_volume_by_month(current_cards(spark, folder))


def clamp_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.clamp_exceptions(card_balances(spark, folder))


def time_to_first_redemption(spark: SparkSession, folder: str) -> DataFrame:
    st = stages(spark, folder)
    return reports.time_to_first_redemption(st.active_cards, st.clean_redemptions)


def approx_distinct_customers_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_customers_by_cohort(active_cards(spark, folder))


def redemption_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    st = stages(spark, folder)
    return reports.redemption_amount_quantiles(st.active_cards, st.clean_redemptions)


def card_behaviours(spark: SparkSession, folder: str) -> DataFrame:
    st = stages(spark, folder)
    return behaviours.card_behaviours(st.current_cards, st.clean_redemptions, st.horizon)


def behaviour_mix(spark: SparkSession, folder: str) -> DataFrame:
    return behaviours.behaviour_mix(card_behaviours(spark, folder))


def breakage_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.breakage_forecast(cohort_mart(spark, folder))


def breakage_propensity(spark: SparkSession, folder: str) -> DataFrame:
    st = stages(spark, folder)
    return forecast.breakage_propensity(st.balances_with_spends(), None)


def dormant_balances(spark: SparkSession, folder: str) -> DataFrame:
    st = stages(spark, folder)
    return forecast.dormant_balances(st.balances_with_spends(latest_only=True), None)


def breakage_propensity_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """How well last year's lapse chances foretold which cards then lapsed, by tenth of the scores.

    The states to learn from and to score are stored once, as several steps read them.
    """
    st = stages(spark, folder)
    states = forecast.held_out_states(st.balances_with_spends(), None, st.horizon)
    path = work_dir(spark, "held_out")
    states.write.parquet(path)
    scored = forecast.score_held_out_states(spark.read.schema(states.schema).parquet(path))
    return forecast.calibration(with_position(scored, ["lapse_probability", "card_id"], "cards"))


def liability_rollforward(spark: SparkSession, folder: str) -> DataFrame:
    return reports.liability_rollforward(cohort_mart_by_currency(spark, folder))


def buyer_retention(spark: SparkSession, folder: str) -> DataFrame:
    return reports.buyer_retention(active_cards(spark, folder))


def audit_duplicate_cards(spark: SparkSession, folder: str) -> DataFrame:
    return audits.audit_duplicate_cards(read_card_issuance(spark, folder))


def audit_duplicate_redemptions(spark: SparkSession, folder: str) -> DataFrame:
    _, card_redemption = read_ledger(spark, folder)
    return audits.audit_duplicate_redemptions(card_redemption)


def audit_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    return audits.audit_foreign_key(*read_ledger(spark, folder))


def audit_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return audits.audit_not_null(*read_ledger(spark, folder))


def audit_lengths(spark: SparkSession, folder: str) -> DataFrame:
    return audits.audit_lengths(*read_ledger(spark, folder))


def audit_status_values(spark: SparkSession, folder: str) -> DataFrame:
    return audits.audit_status_values(current_cards(spark, folder))


def mart_invariants(spark: SparkSession, folder: str) -> DataFrame:
    return audits.mart_invariants(cohort_mart(spark, folder))


def ledger_to_mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    st = stages(spark, folder)
    return audits.ledger_to_mart_reconciliation(
        st.current_cards, st.active_cards, st.clean_redemptions
    )


def unattributed_redemptions(spark: SparkSession, folder: str) -> DataFrame:
    st = stages(spark, folder)
    return audits.unattributed_redemptions(st.current_cards, st.active_cards, st.clean_redemptions)


# Month-end close used when no arrival cut-off is given: the start of 2026, UTC.
DEFAULT_CUTOFF = datetime(2026, 1, 1, tzinfo=timezone.utc)


def mart_as_of_received(
    spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """The mart as it stood at an arrival cut-off: every stage sees only rows received before it.

    The cut-off filter reaches the Parquet scans, so row groups received
    later are skipped.
    """
    card_issuance, card_redemption = read_ledger(spark, folder)
    before = F.col("received_at") < F.lit(cutoff)
    return lifecycle.build_mart(card_issuance.where(before), card_redemption.where(before))


def mart_reconcile(
    spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Differences between the mart at an arrival cut-off (left) and over all rows (right)."""
    marts = lifecycle.marts_then_and_now(*read_ledger(spark, folder), F.col("received_at") < F.lit(cutoff))
    return audits.builds_reconcile(marts, "then", "now")


def late_arrival_estimate(
    spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Each month's final redeemed value as estimated at an arrival cut-off, beside what came."""
    return accruals.late_arrival_estimate(read_ledger(spark, folder)[1], cutoff)


def redemption_forecast(spark: SparkSession, folder: str) -> DataFrame:
    st = stages(spark, folder)
    return accruals.redemption_forecast(st.cohort_mart, st.horizon)


def refund_matching(spark: SparkSession, folder: str) -> DataFrame:
    return refunds.refund_matching(clean_redemptions(spark, folder))


def card_life_curve(spark: SparkSession, folder: str) -> DataFrame:
    return survival.card_life_curve(card_balances(spark, folder))
