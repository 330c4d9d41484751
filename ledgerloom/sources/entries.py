"""Tables that only grow, by whole entries.

An entry is a folder with one Parquet table per name.  It counts from the moment it is
committed, which happens after all its tables are written, so a stopped run leaves nothing
that a reader sees and can simply be run again.  Committed entries are never changed.  One
run at a time may add to a store.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerloom.sources import sinks
from ledgerloom.sources.tables import read_if_written


@dataclass(frozen=True)
class EntryStore:
    """The entries under ``root``."""

    spark: SparkSession
    root: str

    def names(self) -> list[str]:
        """The committed entries, oldest first; one name per entry ever added."""
        committed = read_if_written(self.spark, f"{self.root}/_published")
        return [] if committed is None else sorted(row["version"] for row in committed.distinct().collect())

    def add(self, entry: str, table: str, rows: DataFrame) -> DataFrame:
        """Write a table of an entry that is not committed yet and read it back."""
        path = f"{self.root}/{entry}/{table}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def commit(self, entry: str) -> None:
        sinks.publish_version(self.spark, self.root, entry)

    def read(self, table: str, schema: T.StructType | str) -> DataFrame:
        """One table over all committed entries."""
        paths = [f"{self.root}/{name}/{table}" for name in self.names()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
