"""What the searches over vectors share: which rows take part, and which meet in a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.tables import store

# Vectors of a shard, and queries of a block: what one task holds at a time.
SHARD_ROWS = 8192
BLOCK_ROWS = 4096


def searchable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """`vec_id` and `vector` (doubles) of the rows that take part, one row per id.

    Vectors that are null or empty, or hold null or non-finite components, take no
    part.  Of rows that repeat an id, the one with the smallest vector counts.
    """
    real = F.col("vector")
    whole = (F.size(real) > 0) & F.forall(real, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
        .where(F.col("vec_id").isNotNull() & whole)
        .groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )


def least_copies(vectors: DataFrame, k: int) -> DataFrame:
    """Without the copies of a vector that no list of k can hold.

    Copies tie with each other in every search, and ties go to the smaller id; so
    only the k + 1 smallest ids count, one more as a query is no candidate of its own.
    """
    in_turn = Window.partitionBy("vector").orderBy("vec_id")
    return vectors.withColumn("nth", F.row_number().over(in_turn)).where(F.col("nth") <= k + 1).drop("nth")


def meet(candidates: DataFrame, queries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Gives both sides `shard`, `block` and `size`, so that each query meets each candidate of its size once.

    Rows are dealt by their ids: shards and blocks stay even, whatever the vectors.
    """
    rows, asked = candidates.count(), queries.count()
    shards, blocks = max(1, -(-rows // SHARD_ROWS)), max(1, -(-asked // BLOCK_ROWS))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    size = F.size("vector").alias("size")
    return (
        candidates.select("*", size, dealt(shards).alias("shard")).select("*", every(blocks).alias("block")),
        queries.select("*", size, dealt(blocks).alias("block")).select("*", every(shards).alias("shard")),
    )


def matrix(column: pa.ChunkedArray, rows: int, kind: type = np.float64) -> np.ndarray:
    """A column of lists of one length as a matrix."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(kind, copy=False).reshape(rows, -1)


def best(found: DataFrame, k: int, *more: Column) -> DataFrame:
    """Each query's k highest scores in turn; ties go to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score", *more)


def split_queries(vectors: DataFrame, k: int, every: int, job: str) -> tuple[DataFrame, DataFrame]:
    """Candidates and queries (every id divisible by `every`) from one stored table."""
    stored = store(vectors, job)
    return store(least_copies(stored, k), f"{job}_candidates"), stored.where(F.col("vec_id") % every == 0)
