"""Intermediate tables on shared storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps then start from files every executor can reach, so a lost executor
    costs a few tasks and never a rerun of the whole lineage.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_place(df: DataFrame, name: str) -> DataFrame:
    """Add a number that grows in the order in which the rows of ``df`` were written to its Parquet files.

    Spark numbers the files it writes; files with other names come in the order of a hash.  Rows
    that do not come straight from files are stored first.
    """
    try:
        file = df.metadataColumn("_metadata")
        number = F.regexp_extract(file["file_name"], r"^part-(\d+)", 1).try_cast("long")
        row_index = file["row_index"]
        by_hash = F.pmod(F.xxhash64(file["file_name"]), F.lit(1 << 20))
        # A file has fewer than 2^36 rows.
        return df.withColumn(name, F.shiftleft(F.coalesce(number, by_hash), 36) + row_index)
    except AnalysisException:
        return with_place(stored(df, "rows"), name)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each query that ends in here, not at some later garbage collection."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
