"""Read the raw ledger tables stored as Parquet.

Each reader selects the schema's columns by name and casts them to the ledger
types, so a scan reads only those columns and later stages see fixed types.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_card_issuance(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered card records, one row per record as delivered."""
    return _typed(spark.read.parquet(table_path(folder, "card_issuance")), schemas.CARD_ISSUANCE)


def read_card_redemption(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered transaction records, one row per record as delivered."""
    return _typed(spark.read.parquet(table_path(folder, "card_redemption")), schemas.CARD_REDEMPTION)


def read_issuance_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the delivered issuance CSV files."""
    return _typed(spark.read.parquet(table_path(folder, "issuance_landing")), schemas.LANDING)


def read_redemption_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the delivered redemption CSV files."""
    return _typed(spark.read.parquet(table_path(folder, "redemption_landing")), schemas.LANDING)


def read_ledger(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(card_issuance, card_redemption) from one folder."""
    return read_card_issuance(spark, folder), read_card_redemption(spark, folder)


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was ever written there.

    Any other failure is raised: a storage error must not pass for an empty history.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
