"""Approximate search for the nearest vectors with one-bit codes.

Each vector is taken relative to the nearest of a few hundred centres, turned by a
random rotation into more dimensions, and kept as the signs of its components, eight
to a byte, with two numbers: its length, and how well the signs show its direction.
From these the inner product with a query can be estimated, with a bound on the
error.  Only vectors that may belong to a query's k nearest by their upper bounds are
then compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.tables import fraction, store
from martflow.llm.vectors import best, matrix, meet, searchable, split_queries

CODES = "vec_id long, size int, near int, length float, shown float, bits binary"
CHOSEN = "query_id long, vec_id long, score double"
#: Signs kept for each dimension of a vector; more make the estimates sharper.
SIGNS = 8
#: Half the width of an error bound, in standard deviations of the estimate.
CERTAINTY = 1.9


def rotation(size: int, seed: int = 0) -> np.ndarray:
    """A random map into SIGNS times as many dimensions that keeps all inner products."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((size * SIGNS, size)))[0].T


def fit_centres(sample: np.ndarray, most: int, turns: int = 5) -> np.ndarray:
    """At most `most` centres of a sample, by k-means."""
    centres = sample[:most].copy()
    for _ in range(turns):
        near = nearest(sample, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, sample)
        counts = np.bincount(near, minlength=len(centres))
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (vectors @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)


def encode(vectors: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each vector its centre, the length of the rest, how well the signs show that rest, and the signs."""
    near = nearest(vectors, centres)
    rest = vectors - centres[near]
    length = np.sqrt((rest**2).sum(axis=1))
    turned = rest @ rotation(vectors.shape[1])
    shown = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1]) / np.where(length > 0, length, 1)
    return near, length, np.where(length > 0, shown, 1), np.packbits(turned > 0, axis=1)


def estimate(
    near: np.ndarray, length: np.ndarray, shown: np.ndarray, bits: np.ndarray, centres: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of all queries with all codes, and how far each may be off."""
    size = queries.shape[1] * SIGNS
    signs = np.unpackbits(bits, axis=1, count=size).astype(np.float32) * 2 - 1
    turned = (queries @ rotation(queries.shape[1]) / np.sqrt(size)).astype(np.float32)
    guess = (queries @ centres.T)[:, near] + turned @ signs.T * (length / shown)
    spread = length * np.sqrt(np.maximum(0, 1 - shown**2)) / shown / np.sqrt(max(1, size - 1))
    return guess, CERTAINTY * np.sqrt((queries**2).sum(axis=1))[:, None] * spread


def index(vectors: DataFrame, centres: dict[int, np.ndarray]) -> DataFrame:
    """The codes of all vectors; `centres` are by the vectors' size."""

    def run(batches):
        for batch in batches:
            sizes = batch.column(2).to_numpy()
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                near, length, shown, bits = encode(matrix(pa.chunked_array([rows.column(1)]), rows.num_rows), centres[size])
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(2), pa.array(near, pa.int32()), pa.array(length, pa.float32()), pa.array(shown, pa.float32()), pa.array(map(bytes, bits), pa.binary())],
                    ["vec_id", "size", "near", "length", "shown", "bits"],
                )

    return vectors.select("vec_id", "vector", F.size("vector")).mapInArrow(run, CODES)


def _choose(k: int, centres: dict[int, np.ndarray], surest: bool):
    """A shard's k surest neighbours of each query by their lower bounds; or else all whose upper bounds reach its floor."""

    def run(codes: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]]
        if codes.num_rows and queries.num_rows:
            ids, asked = codes["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
            vectors, floors = matrix(queries["vector"], queries.num_rows), queries["floor"].to_numpy()
            near, length, shown = (codes[c].to_numpy() for c in ("near", "length", "shown"))
            bits = np.frombuffer(b"".join(codes["bits"].to_pylist()), np.uint8).reshape(len(ids), -1)
            for at in range(0, len(asked), 256):
                rows = slice(at, at + 256)
                guess, off = estimate(near, length, shown, bits, centres[vectors.shape[1]], vectors[rows])
                bound = guess - off if surest else guess + off
                bound[asked[rows, None] == ids] = -np.inf
                floor = floors[rows]
                if surest and len(ids) > k:
                    floor = np.partition(bound, -k, axis=1)[:, -k]
                query, found = np.nonzero((bound >= floor[:, None]) & (bound > -np.inf))
                for column, values in zip(out, (asked[rows][query], ids[found], bound[query, found])):
                    column.append(values)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, out))))

    return run


def nearest_vectors(
    vectors: DataFrame, k: int = 20, every: int = 20, key: str = "vec_id", vector: str = "embedding", sample: int = 8192, most_centres: int = 256
) -> DataFrame:
    """The k nearest found for every query, by inner product, among all other vectors.

    Queries are the rows whose id is divisible by `every`.  Centres are fitted on about
    `sample` vectors; all vectors are indexed.  Returns query_id, rank (from 1), vec_id
    and the exact score; ties go to the smaller id.  Zero vectors take no part, and
    vectors that differ in size never meet.
    """
    real = searchable(vectors, key, vector).where(F.exists("vector", lambda x: x != 0))
    candidates, queries = split_queries(real, k, every, "nearest")
    share = sample / max(1, candidates.count())
    # Only the sample for the centres goes through the driver.
    fitted = [r.vector for r in candidates.where(fraction(F.col("vec_id")) < share).select("vector").collect()]
    sizes = [r.size for r in candidates.select(F.size("vector").alias("size")).distinct().collect()]
    centres = {n: fit_centres(np.array([v for v in fitted if len(v) == n] or [[0.0] * n]), most_centres) for n in sizes}
    codes = store(index(candidates, centres), "codes")
    shards, asked = meet(codes.withColumn("vector", F.array_repeat(F.lit(0), F.col("size"))).drop("size"), queries)
    shards, cell = shards.drop("vector").groupBy("size", "shard", "block"), ["size", "shard", "block"]
    lowest = F.lit(float("-inf"))
    surest = shards.cogroup(asked.withColumn("floor", lowest).groupBy(cell)).applyInArrow(_choose(k, centres, True), CHOSEN)
    # No vector whose upper bound is below the k-th lower bound of all shards can be among the k nearest.
    kth = best(surest, k).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("kth"))
    asked = asked.join(kth, "vec_id", "left").withColumn("floor", F.coalesce("kth", lowest)).drop("kth")
    likely = shards.cogroup(asked.groupBy(cell)).applyInArrow(_choose(k, centres, False), CHOSEN)
    pairs = (
        likely.select("query_id", "vec_id").join(candidates, "vec_id")
        .join(queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("asked")), "query_id")
    )
    product = F.aggregate(F.zip_with("vector", "asked", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    return best(pairs.select("query_id", "vec_id", product.alias("score")), k)
