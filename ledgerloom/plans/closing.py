"""Month-end closes: post breakage to a journal that only grows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import closing, history
from ledgerloom.session import work_dir
from ledgerloom.sources import sinks
from ledgerloom.sources.entries import EntryStore
from ledgerloom.sources.tables import read_card_issuance, read_ledger

POSTINGS_SCHEMA = (
    "close_month date, activity_month date, posted_amount decimal(38,2), booked_to_date decimal(38,2)"
)


def post_closes(
    card_issuance: DataFrame, card_redemption: DataFrame, journal: EntryStore, through: date | None = None
) -> None:
    """Post every close after the last one in ``journal``, up to and including ``through``.

    A close counts as posted even if it changes nothing, so running it again adds nothing.
    Without ``through`` the records are taken as complete and all their closes are posted.
    """
    closed = journal.read("closes", "closed_through date").agg(F.max("closed_through")).first()[0]
    postings = closing.breakage_postings(card_issuance, card_redemption)
    if closed is not None:
        postings = postings.where(F.col("close_month") > F.lit(closed))
    if through is not None:
        if closed is not None and through <= closed:
            return
        postings = postings.where(F.col("close_month") <= F.lit(through))
    entry = sinks.new_version()
    posted = journal.add(entry, "postings", postings)
    last = posted.select(F.coalesce(F.lit(through), F.max("close_month")).alias("closed_through"))
    if not journal.add(entry, "closes", last).where(F.col("closed_through").isNotNull()).isEmpty():
        journal.commit(entry)


def breakage_journal(spark: SparkSession, folder: str) -> DataFrame:
    """All postings of the journal after every close the folder's records have a part in."""
    journal = EntryStore(spark, work_dir(spark, "breakage_journal"))
    post_closes(*read_ledger(spark, folder), journal)
    return journal.read("postings", POSTINGS_SCHEMA)


def card_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every state of every card with the period in which it was current."""
    return history.card_history(read_card_issuance(spark, folder))
