"""Cohort analytics for stored-value ledgers (gift cards, vouchers) on Spark.

The library turns a card issue extract and a signed transaction extract into a
monthly cohort fact table (the "mart") and the reports built on it: redemption
curves, cohort triangles, breakage (value that lapses unused at expiry),
liability, audits and reconciliations.  Every operator is a function from
DataFrames to a DataFrame built from Spark built-ins, so Catalyst plans the
whole job and the work scales with the cluster.
"""

from ledgerloom.schemas import TERM_MONTHS

__all__ = ["TERM_MONTHS"]
