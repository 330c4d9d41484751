"""Scheduled jobs that store their results: mart refresh, CSV export, views, dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import audits, reports
from ledgerloom.plans.ledger import stages
from ledgerloom.session import target_dir, work_dir
from ledgerloom.sources import sinks
from ledgerloom.sources.tables import read_ledger


def refresh_mart(spark: SparkSession, folder: str, mart_root: str, export_folder: str | None = None):
    """Rebuild the mart from the raw tables, publish it atomically, export it, report totals.

    Returns (stored mart, control totals).  The previous mart stays current
    until the new version is fully written.
    """
    mart = stages(spark, folder).cohort_mart
    sinks.publish_table(mart, mart_root)
    stored = sinks.read_table(spark, mart_root)
    if export_folder:
        sinks.export_mart_csv(stored, export_folder)
    return stored, reports.control_totals(stored)


def mart_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The stored mart after a refresh run, read back from its published version.

    Every run on one folder replaces the mart that the run before it published.
    """
    root = target_dir(spark, "mart_refresh", folder)
    stored, totals = refresh_mart(spark, folder, f"{root}/mart", f"{root}/export")
    totals.collect()
    return stored


def mart_export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of the single exported mart CSV file, numbered from 1."""
    out = work_dir(spark, "mart_export")
    sinks.export_mart_csv(stages(spark, folder).cohort_mart, out)
    return sinks.read_csv_lines(spark, out)


# View names under which the stages are exposed to SQL.
STAGE_VIEWS = [
    ("active_cards", "active_cards"),
    ("horizon", "data_horizon"),
    ("card_month_spine", "card_month_spine"),
    ("card_month_redemption", "monthly_redemption"),
    ("card_month_joined", "card_month_activity"),
    ("card_month_capped", "card_balances"),
    ("cohort_monthly", "cohort_mart"),
]


def register_stage_views(spark: SparkSession, folder: str) -> list[str]:
    """Register every mart stage as a temporary SQL view; return the view names."""
    st = stages(spark, folder)
    for view, stage in STAGE_VIEWS:
        getattr(st, stage).createOrReplaceTempView(view)
    return [v for v, _ in STAGE_VIEWS]


def sql_stage_views(spark: SparkSession, folder: str) -> DataFrame:
    """view_name and row_count of each registered stage view, counted in SQL."""
    views = register_stage_views(spark, folder)
    sql = " UNION ALL ".join(
        f"SELECT '{v}' AS view_name, count(*) AS row_count FROM {v}" for v in views
    )
    return spark.sql(sql)


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the mart once, store it, and write the four chart tables from the stored copy.

    Returns one row per chart table: chart, rows and the folder written.
    Storing the mart cuts the lineage, so the four tables do not rebuild it.
    """
    root = work_dir(spark, "dashboard")
    st = stages(spark, folder)
    sinks.publish_table(st.cohort_mart, f"{root}/mart")
    mart = sinks.read_table(spark, f"{root}/mart")
    current = st.current_cards
    charts = {
        "kpi_labels": reports.kpi_labels(reports.kpi_summary(mart, current)),
        "cohort_matrix": reports.cohort_matrix(mart),
        "breakage_trend": reports.breakage_trend(mart),
        "currency_breakdown": reports.currency_breakdown(current),
    }
    rows = []
    for name, df in charts.items():
        path = f"{root}/{name}"
        df.write.mode("overwrite").parquet(path)
        rows.append((name, path))
    listing = spark.createDataFrame(rows, "chart string, path string")
    counts = [
        spark.read.parquet(path).select(F.lit(name).alias("chart"), F.count(F.lit(1)).alias("rows"))
        .groupBy("chart").agg(F.max("rows").alias("rows"))
        for name, path in rows
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.join(listing, "chart")


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Split both raw extracts into clean and quarantined tables; return the quarantine.

    Labelled card rows are written first and read back, so the transaction
    check against current cards and the three outputs reuse them instead of
    recomputing the version resolution.  Writes ``clean_card_issuance``,
    ``clean_card_redemption`` and ``quarantine`` under a fresh work folder;
    every raw row lands in exactly one of them.
    """
    root = work_dir(spark, "quarantine")
    card_issuance, card_redemption = read_ledger(spark, folder)
    audits.label_cards(card_issuance).write.parquet(f"{root}/labelled/card_issuance")
    cards = spark.read.parquet(f"{root}/labelled/card_issuance")
    audits.label_redemptions(card_redemption, cards).write.parquet(
        f"{root}/labelled/card_redemption"
    )
    reds = spark.read.parquet(f"{root}/labelled/card_redemption")
    clean_cards, clean_reds, quarantine = audits.split_labelled(cards, reds)
    clean_cards.write.parquet(f"{root}/clean_card_issuance")
    clean_reds.write.parquet(f"{root}/clean_card_redemption")
    quarantine.write.parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")
