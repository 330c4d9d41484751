"""Resolve delivered extracts to one current record per key.

Extracts are delivered more than once: identical repeats, re-deliveries and
later corrections of the same id.  The current record of an id is its latest
delivery by arrival time.  When several records share that latest arrival and
disagree, the id is ambiguous and left out rather than guessed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def version_bounds(
    content: list[str], arrival: str = "received_at", among: Column | None = None
) -> tuple[Column, Column]:
    """Aggregates (latest, other) that tell a key's current record and whether it is in doubt.

    Both hold a ``record`` from the latest arrival, the largest and the smallest there, so the
    key is settled where the two are equal.  They come from a maximum and a minimum, so bounds
    of parts of the records combine into those of all: max of ``latest``, min of ``other``.
    With ``among`` only the records for which it is true count.
    """
    record = F.struct(*content).alias("record")
    latest = F.struct(F.col(arrival).alias("at"), record)
    other = F.struct((-F.unix_micros(arrival)).alias("neg"), record)
    if among is not None:
        latest, other = F.when(among, latest), F.when(among, other)
    return F.max(latest), F.min(other)


def settled_record(latest: str, other: str) -> Column:
    """The record that both bounds agree on, or null."""
    record = F.col(f"{latest}.record")
    return F.when(record.eqNullSafe(F.col(f"{other}.record")), record)


def records_then_and_now(df: DataFrame, key: str, then: Column, arrival: str = "received_at") -> DataFrame:
    """Per key: the current record among the rows where ``then`` is true, and among all (null where in doubt)."""
    content = [c for c in df.columns if c not in (key, arrival)]
    latest, other = version_bounds(content, arrival)
    latest_then, other_then = version_bounds(content, arrival, then)
    bounds = df.groupBy(key).agg(
        latest.alias("latest"), other.alias("other"), latest_then.alias("latest_then"), other_then.alias("other_then")
    )
    return bounds.select(
        key, settled_record("latest_then", "other_then").alias("then"), settled_record("latest", "other").alias("now")
    )


def _version_summary(df: DataFrame, key: str, arrival: str, latest: bool) -> DataFrame:
    """Per key: the winning arrival's largest and smallest record.

    For the latest version, ``hi`` is the greatest (arrival, record) and
    ``lo`` the smallest (-arrival, record): both sit at the latest arrival,
    and their records differ exactly when the deliveries there disagree.  For
    the earliest version the signs swap.  min and max aggregate partially on
    the map side, so a key delivered a huge number of times is reduced to one
    row per task before the shuffle; no group is ever gathered whole.
    """
    content = [c for c in df.columns if c not in (key, arrival)]
    micros = F.unix_micros(arrival)
    first = F.struct(F.col(arrival).alias("_at"), *content)
    other = F.struct((-micros).alias("_neg"), *content)
    if latest:
        hi, lo = F.max(first), F.min(other)
    else:
        hi, lo = F.min(first), F.max(other)
    return df.groupBy(key).agg(hi.alias("_hi"), lo.alias("_lo"))


def _resolved(df: DataFrame, key: str, arrival: str, latest: bool) -> DataFrame:
    content = [c for c in df.columns if c not in (key, arrival)]
    agreed = F.lit(True)
    for c in content:
        agreed = agreed & F.col(f"_hi.{c}").eqNullSafe(F.col(f"_lo.{c}"))
    summary = _version_summary(df, key, arrival, latest)
    return summary.where(agreed).select(
        key, *[F.col(f"_hi.{c}").alias(c) for c in content], F.col("_hi._at").alias(arrival)
    ).select(df.columns)


def latest_version(df: DataFrame, key: str, arrival: str = "received_at") -> DataFrame:
    """One row per key: its record with the greatest arrival.

    Identical records at that arrival count once; differing ones drop the key.
    """
    return _resolved(df, key, arrival, latest=True)


def earliest_version(df: DataFrame, key: str, arrival: str = "received_at") -> DataFrame:
    """One row per key: its record with the smallest arrival, dropped on a tie that disagrees."""
    return _resolved(df, key, arrival, latest=False)


def current_cards(card_issuance: DataFrame) -> DataFrame:
    """One current record per card_id, values copied unchanged (nulls included)."""
    return latest_version(card_issuance, "card_id")


def clean_redemptions(card_redemption: DataFrame) -> DataFrame:
    """One usable record per redemption_id: the latest version, if complete.

    Re-deliveries collapse and corrections replace earlier values; the chosen
    record is dropped when its card, date or amount is missing.
    """
    return latest_version(card_redemption, "redemption_id").where(
        F.col("card_id").isNotNull()
        & F.col("redemption_date").isNotNull()
        & F.col("redemption_amount").isNotNull()
    )
