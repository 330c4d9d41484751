"""Published tables switch atomically: reruns are identical, failed writes change nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import lifecycle
from ledgerloom.sources import sinks
from tests.ledger_fixture import ledger


def test_rerun_and_failed_run(spark, tmp_path):
    issuance, redemption = ledger(spark)
    mart = lifecycle.build_mart(issuance, redemption)
    root = str(tmp_path / "mart")
    first = sinks.publish_table(mart, root)
    second = sinks.publish_table(mart, root)
    assert first != second
    assert sinks.current_version(spark, root) == second
    current = sinks.read_table(spark, root)
    assert current.exceptAll(spark.read.parquet(first)).count() == 0
    assert spark.read.parquet(first).exceptAll(current).count() == 0

    # A build that fails while writing (ANSI division by zero) must leave the
    # published version in place.
    failing = mart.withColumn("months_since_issuance", (F.col("months_since_issuance") / F.lit(0)).cast("smallint"))
    with pytest.raises(Exception):
        sinks.publish_table(failing, root)
    assert sinks.current_version(spark, root) == second
    assert sinks.read_table(spark, root).count() == 31


def test_append_rows_binds_by_name(spark, tmp_path):
    from datetime import date, datetime, timezone
    from decimal import Decimal

    from ledgerloom import schemas

    path = str(tmp_path / "card_redemption")
    when = datetime(2024, 1, 1, tzinfo=timezone.utc)
    # Made-up transactions delivered with their columns in another order plus an extra one.
    first = spark.createDataFrame(
        [("VC-1", "T1", Decimal("5.00"), date(2024, 1, 2), when, "term-9")],
        "card_id string, redemption_id string, redemption_amount decimal(10,2), "
        "redemption_date date, received_at timestamp, terminal_id string",
    )
    sinks.append_rows(first, path, schemas.CARD_REDEMPTION)
    sinks.append_rows(first.withColumn("redemption_id", F.lit("T2")), path, schemas.CARD_REDEMPTION)
    stored = spark.read.parquet(path)
    assert stored.columns == schemas.CARD_REDEMPTION.names
    assert sorted(r.redemption_id for r in stored.collect()) == ["T1", "T2"]


def test_stage_views_and_dashboard(spark, data_dir):
    from ledgerloom.plans import ledger, publish

    folder = str(data_dir / "sf0.001")
    views = {r.view_name: r.row_count for r in publish.sql_stage_views(spark, folder).collect()}
    st = ledger.stages(spark, folder)
    assert views["cohort_monthly"] == st.cohort_mart.count()
    assert views["card_month_capped"] == st.card_balances.count()
    assert views["horizon"] == 1
    assert spark.sql("SELECT count(*) FROM card_month_spine").first()[0] == views["card_month_spine"]
    charts = {r.chart: r.rows for r in publish.dashboard_refresh(spark, folder).collect()}
    assert charts["kpi_labels"] == 5
    assert charts["cohort_matrix"] == min(14, st.cohort_mart.select("cohort_month").distinct().count())
    assert charts["currency_breakdown"] == ledger.currency_breakdown(spark, folder).count()


def test_mart_refresh_returns_the_mart(spark, data_dir):
    from ledgerloom.plans import ledger, publish

    folder = str(data_dir / "sf0.001")
    stored = publish.mart_refresh(spark, folder)
    built = ledger.cohort_mart(spark, folder)
    assert stored.columns == built.columns
    assert stored.exceptAll(built).count() == 0 and built.exceptAll(stored).count() == 0
