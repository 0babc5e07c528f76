"""Helpers shared by the operators of this subpackage."""

from __future__ import annotations

import ctypes
import gc
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.sources.tables import fresh_dir


def store(df: DataFrame, job: str) -> DataFrame:
    """Writes an intermediate table to the shared folder and reads it back.

    Cuts the lineage: a lost executor makes Spark read the files again, and
    branches that share the table don't compute it twice.
    """
    return _written(df, fresh_dir(df.sparkSession, job))


def _written(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a `store` for tables that only the `with` block reads; they are removed at its end."""
    made: list[str] = []

    def store_for_now(df: DataFrame, job: str) -> DataFrame:
        made.append(fresh_dir(spark, job))
        return _written(df, made[-1])

    try:
        yield store_for_now
    finally:
        for folder in made:
            place = spark._jvm.org.apache.hadoop.fs.Path(folder)
            place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def fraction(key: Column, seed: int = 0) -> Column:
    """A number from 0 to 1 that depends on the key alone, so a sample is the same on every attempt."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what a worker makes of one stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
    release_memory()


def release_memory() -> None:
    """Gives back freed memory.

    Spark keeps Python workers for later tasks, of other jobs too, and their allocators keep
    what a task has freed; so an executor would hold the largest need of each worker at once.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        ctypes.CDLL(None).malloc_trim(0)
