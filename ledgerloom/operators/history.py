"""What was known about each card and transaction, and from when until when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.resolve import settled_record, version_bounds


def state_periods(df: DataFrame, key: str, since: Column, arrival: str = "received_at") -> DataFrame:
    """Each key's current record over time: the key, ``since``, ``until`` and the record's columns.

    ``since`` gives the moment from which a delivered record counts, and must never fall as
    ``arrival`` rises.  A period lasts as long as the record stays the same; ``until`` is null for
    the last one.  While a key's latest records conflict it has no period.  Deliveries fold to
    one row per key and moment before their shuffle, however often a key comes.
    """
    content = [c for c in df.columns if c not in (key, arrival)]
    latest, other = version_bounds(content, arrival)
    states = df.groupBy(key, since.alias("since")).agg(latest.alias("latest"), other.alias("other"))
    over_time = Window.partitionBy(key).orderBy("since")
    return (
        states.select(key, "since", settled_record("latest", "other").alias("state"))
        .withColumn("before", F.lag("state").over(over_time))
        .where(~F.col("state").eqNullSafe(F.col("before")))
        .withColumn("until", F.lead("since").over(over_time))
        .where(F.col("state").isNotNull())
        .select(key, "since", "until", *[F.col(f"state.{c}").alias(c) for c in content])
    )


def card_history(card_issuance: DataFrame) -> DataFrame:
    """Every state a card's record has been in, with the period in which it was the current one."""
    states = state_periods(card_issuance, "card_id", F.col("received_at"))
    columns = [c for c in card_issuance.columns if c != "received_at"]
    return states.select(*columns, F.col("since").alias("valid_from"), F.col("until").alias("valid_to"))
