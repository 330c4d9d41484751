"""Reports and audits agree with independently written SQL on the stored tables."""

from __future__ import annotations

import pytest

from ledgerloom.operators import reports_sql
from ledgerloom.plans import ledger
from tests.compare import assert_same, duckdb_rows

TABLES = ["card_issuance", "card_redemption"]

CASES = [
    ("breakage_by_cohort", reports_sql.BREAKAGE_BY_COHORT_SQL),
    ("redemption_velocity", reports_sql.REDEMPTION_VELOCITY_SQL),
    ("control_totals", reports_sql.CONTROL_TOTALS_SQL),
    ("breakage_trend", reports_sql.BREAKAGE_TREND_SQL),
    ("breakage_by_recognition_month", reports_sql.BREAKAGE_BY_RECOGNITION_MONTH_SQL),
    ("liability_by_activity_month", reports_sql.LIABILITY_BY_ACTIVITY_MONTH_SQL),
    ("currency_breakdown", reports_sql.CURRENCY_BREAKDOWN_SQL),
    ("issuance_volume_by_month", reports_sql.ISSUANCE_VOLUME_BY_MONTH_SQL),
    ("audit_status_values", reports_sql.AUDIT_STATUS_VALUES_SQL),
    ("audit_duplicate_cards", reports_sql.AUDIT_DUPLICATE_CARDS_SQL),
    ("audit_foreign_key", reports_sql.AUDIT_FOREIGN_KEY_SQL),
    ("customer_rollup", reports_sql.CUSTOMER_ROLLUP_SQL),
    ("clamp_exceptions", reports_sql.CLAMP_EXCEPTIONS_SQL),
    ("lifecycle_summary", reports_sql.LIFECYCLE_SUMMARY_SQL),
    ("slowest_cohorts", reports_sql.SLOWEST_COHORTS_SQL),
    ("weighted_redemption_curve", reports_sql.WEIGHTED_REDEMPTION_CURVE_SQL),
    ("bi_measures", reports_sql.BI_MEASURES_SQL),
    ("bi_measures_unsliced", reports_sql.BI_MEASURES_UNSLICED_SQL),
    ("kpi_summary", reports_sql.KPI_SUMMARY_SQL),
    ("cohort_mart_by_currency", reports_sql.COHORT_MART_BY_CURRENCY_SQL),
    ("card_latest_balance", reports_sql.CARD_LATEST_BALANCE_SQL),
    ("upcoming_breakage_schedule", reports_sql.UPCOMING_BREAKAGE_SCHEDULE_SQL),
    ("ledger_to_mart_reconciliation", reports_sql.LEDGER_TO_MART_RECONCILIATION_SQL),
    ("unattributed_redemptions", reports_sql.UNATTRIBUTED_REDEMPTIONS_SQL),
    ("time_to_first_redemption", reports_sql.TIME_TO_FIRST_REDEMPTION_SQL),
    ("audit_not_null", reports_sql.AUDIT_NOT_NULL_SQL),
    ("audit_lengths", reports_sql.AUDIT_LENGTHS_SQL),
    ("audit_duplicate_redemptions", reports_sql.AUDIT_DUPLICATE_REDEMPTIONS_SQL),
    ("top_breakage_customers", reports_sql.TOP_BREAKAGE_CUSTOMERS_SQL),
    ("redemption_curve", reports_sql.REDEMPTION_CURVE_SQL),
    ("cohort_matrix_full", reports_sql.COHORT_MATRIX_FULL_SQL),
    ("cohort_matrix", reports_sql.COHORT_MATRIX_SQL),
    ("liability_rollforward", reports_sql.LIABILITY_ROLLFORWARD_SQL),
    ("buyer_retention", reports_sql.BUYER_RETENTION_SQL),
    ("breakage_propensity_calibration", reports_sql.BREAKAGE_PROPENSITY_CALIBRATION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, data_dir, name, sql):
    folder = data_dir / "odd"
    df = getattr(ledger, name)(spark, str(folder))
    assert_same(df.collect(), duckdb_rows(folder, sql, TABLES))
