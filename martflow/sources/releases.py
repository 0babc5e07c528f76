"""Releases: sets of tables that are replaced together.

A release is written to a folder of its own.  Readers see it only once all its tables are
complete, and until then, or if its run fails, they go on reading the release before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.sources.tables import folder_names

_FOLDER = "release_"


def _numbers(spark: SparkSession, path: str) -> list[int]:
    return [int(name.removeprefix(_FOLDER)) for name in folder_names(spark, path) if name.startswith(_FOLDER)]


class Release:
    """A new release under `root`: `write` its tables, then `complete` it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Folders of failed runs keep their number, so nothing is ever written over.
        self.number = max(_numbers(spark, self.root), default=0) + 1

    def write(self, name: str, table: DataFrame) -> DataFrame:
        """Writes a table and returns it as stored, for tables that build on it."""
        path = f"{self.root}/{_FOLDER}{self.number}/{name}"
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)

    def complete(self) -> None:
        """Puts the release in place of the one before."""
        mark = self.spark.range(self.number, self.number + 1)
        mark.write.parquet(f"{self.root}/_complete/{_FOLDER}{self.number}")


def released(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the newest complete release."""
    marks = f"{root.rstrip('/')}/_complete"
    # The mark itself is written like a table: it counts once Spark has committed it.
    done = [n for n in _numbers(spark, marks) if "_SUCCESS" in folder_names(spark, f"{marks}/{_FOLDER}{n}")]
    if not done:
        raise FileNotFoundError(f"no complete release under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/{_FOLDER}{max(done)}/{name}")
