"""The breakage journal against marts built as of single closes, and card states over time."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import closing, lifecycle, reports
from ledgerloom.plans import closing as closes
from ledgerloom.plans import ledger
from ledgerloom.sources.entries import EntryStore
from ledgerloom.sources.tables import read_ledger


def booked(rows, close_month=None):
    """Non-zero breakage per activity month after a close (by default the last)."""
    out = {}
    for r in sorted(rows, key=lambda r: r.close_month):
        if close_month is None or r.close_month <= close_month:
            out[r.activity_month] = r.booked_to_date
    return {month: amount for month, amount in out.items() if amount}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_postings_equal_marts_built_as_of_a_close(spark, data_dir, scale):
    tables = read_ledger(spark, str(data_dir / scale))
    rows = closing.breakage_postings(*tables).collect()
    total = ledger.breakage_by_recognition_month(spark, str(data_dir / scale)).collect()
    assert booked(rows) == {r.activity_month: r.breakage_amount for r in total if r.breakage_amount}
    for month in (date(2023, 12, 1), date(2025, 3, 1), date(2026, 1, 1)):
        end = datetime(month.year + month.month // 12, month.month % 12 + 1, 1) + timedelta(days=35)
        seen = [table.where(F.col("received_at") < F.lit(f"{end} UTC").cast("timestamp")) for table in tables]
        mart = lifecycle.build_mart(*seen)
        as_of = reports.breakage_by_recognition_month(mart).where(F.col("activity_month") <= F.lit(month))
        assert booked(rows, month) == {r.activity_month: r.breakage_amount for r in as_of.collect() if r.breakage_amount}
    assert all(r.posted_amount and r.close_month >= r.activity_month for r in rows)


def test_closes_are_posted_once(spark, data_dir, tmp_path):
    tables = read_ledger(spark, str(data_dir / "sf0.001"))
    journal = EntryStore(spark, str(tmp_path / "journal"))
    read = lambda: sorted(map(tuple, journal.read("postings", closes.POSTINGS_SCHEMA).collect()))
    closes.post_closes(*tables, journal, date(2024, 6, 1))
    first = read()
    closes.post_closes(*tables, journal, date(2024, 6, 1))
    assert read() == first and {row[0] for row in first} and max(row[0] for row in first) <= date(2024, 6, 1)
    for _ in range(2):
        closes.post_closes(*tables, journal)
        assert read() == sorted(map(tuple, closing.breakage_postings(*tables).collect()))
    assert set(first) < set(read())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_card_history_equals_a_walk_over_the_arrivals(spark, data_dir, scale):
    records = defaultdict(lambda: defaultdict(set))
    for row in pq.read_table(data_dir / scale / "card_issuance.parquet").to_pylist():
        arrived = row.pop("received_at").replace(tzinfo=None)
        records[row["card_id"]][arrived].add(tuple(row.values()))
    expected = []
    for arrivals in records.values():
        state = None
        for arrived in sorted(arrivals):
            new = next(iter(arrivals[arrived])) if len(arrivals[arrived]) == 1 else None
            if new != state:
                if state is not None:
                    expected[-1] = (*expected[-1][:-1], arrived)
                if new is not None:
                    expected.append((*new, arrived, None))
            state = new
    history = closes.card_history(spark, str(data_dir / scale)).selectExpr(
        "* except (valid_from, valid_to)", "cast(valid_from as timestamp_ntz)", "cast(valid_to as timestamp_ntz)"
    )
    assert sorted(map(tuple, history.collect()), key=str) == sorted(expected, key=str)
