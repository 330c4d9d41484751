"""Write results: versioned tables with an atomic switch, a single CSV export, JDBC.

A stored table lives under a root folder as immutable versions.  Each write
goes to a new version folder; only after Spark commits it is a small pointer
dataset appended under ``_published``.  Readers take the newest published
version, so a failed write leaves the previous version current and readable,
and a rerun on the same input publishes an identical table.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom import schemas
from ledgerloom.sources.tables import read_if_written


def new_version() -> str:
    """Name of a new version; names sort by the time they were made."""
    return f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def publish_version(spark: SparkSession, root: str, version: str) -> None:
    """Make a fully written version under ``root`` the current one."""
    pointer = spark.createDataFrame([(version,)], "version string").coalesce(1)
    pointer.write.mode("append").parquet(f"{root.rstrip('/')}/_published")


def publish_table(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new version under ``root`` and make it current; return its path."""
    version = new_version()
    path = f"{root.rstrip('/')}/{version}"
    df.write.mode("errorifexists").parquet(path)
    publish_version(df.sparkSession, root, version)
    return path


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest published version under ``root``, or None."""
    root = root.rstrip("/")
    published = read_if_written(spark, f"{root}/_published")
    row = published.agg(F.max("version")).first() if published is not None else None
    return f"{root}/{row[0]}" if row and row[0] else None


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """The current version of a published table."""
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no published table under {root}")
    return spark.read.parquet(path)


def append_rows(df: DataFrame, path: str, schema: T.StructType) -> None:
    """Append rows to a raw Parquet table, bound to ``schema`` by column name.

    Columns are selected and cast by name, so a source with another column
    order or extra columns still lands in the table's layout; a cast that
    cannot hold a value fails the append instead of storing a wrong value.
    """
    df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]).write.mode(
        "append"
    ).parquet(path)


def export_mart_csv(mart: DataFrame, folder: str) -> str:
    """Write the mart as exactly one CSV file with a header, sorted by cohort and month.

    Dates are yyyy-MM-dd, money has two decimals, is_expired is True or False and
    a null is an empty field.  The mart has one row per cohort and age, a few
    thousand rows at any ledger size, so a single task writes the file.
    """
    fields = []
    for f in schemas.MART.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.BooleanType):
            c = F.when(c, F.lit("True")).when(~c, F.lit("False"))
        elif isinstance(f.dataType, T.DecimalType):
            c = c.cast(T.DecimalType(38, 2))
        fields.append(c.alias(f.name))
    (
        mart.select(fields)
        .repartition(1)
        .sortWithinPartitions("cohort_month", "activity_month")
        .write.mode("overwrite")
        .options(header=True, lineSep="\n", dateFormat="yyyy-MM-dd")
        .csv(folder)
    )
    return folder


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of a small exported CSV file with their 1-based line numbers."""
    whole = spark.read.text(folder, wholetext=True)
    lines = whole.select(
        F.posexplode(F.split(F.regexp_replace("value", r"\n\z", ""), "\n")).alias("pos", "line")
    )
    return lines.select((F.col("pos") + 1).cast(T.IntegerType()).alias("line_number"), "line")


@dataclass(frozen=True)
class JdbcSettings:
    """Connection settings of a relational database reached over JDBC."""

    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None

    @classmethod
    def postgres(cls, host: str, port: int, database: str, user: str, password: str):
        return cls(f"jdbc:postgresql://{host}:{port}/{database}", user, password, "org.postgresql.Driver")

    def options(self) -> dict[str, str]:
        opts = {"url": self.url}
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        if self.driver is not None:
            opts["driver"] = self.driver
        return opts


def write_jdbc(df: DataFrame, settings: JdbcSettings, table: str) -> None:
    """Replace ``table`` in the database with ``df``; money keeps its declared precision."""
    (
        df.write.format("jdbc")
        .options(**settings.options())
        .option("dbtable", table)
        .mode("overwrite")
        .save()
    )


def read_jdbc(spark: SparkSession, settings: JdbcSettings, table: str, schema: T.StructType) -> DataFrame:
    """Read ``table`` back, with columns cast to ``schema`` by name."""
    df = spark.read.format("jdbc").options(**settings.options()).option("dbtable", table).load()
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
