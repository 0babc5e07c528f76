"""Exact search for the highest inner products, by branch and bound on ball trees.

Each shard of the vectors has a ball tree.  No vector in a ball can have a higher
inner product with a query than the ball's bound: the centre's, plus the query's
length times the radius.  A query visits leaves in the order of their bounds and
stops at the first that can't beat its k-th best score so far.  That score is shared:
a first pass finds one for every query in one shard, and all shards start from it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.vectors import best, matrix, meet, searchable, split_queries

FOUND = "query_id long, vec_id long, score long"
LEAF_ROWS = 128


class Ball(NamedTuple):
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    parent: int


def ball_tree(vectors: np.ndarray) -> tuple[list[Ball], list[int]]:
    """All balls, parents first, and which of them are leaves.

    A ball is halved across the line between two of its vectors that lie far apart.
    """
    balls: list[Ball] = []
    leaves: list[int] = []
    waiting = [(np.arange(len(vectors)), -1)]
    while waiting:
        rows, parent = waiting.pop()
        inside = vectors[rows]
        centre = inside.mean(axis=0)
        away = np.sqrt(((inside - centre) ** 2).sum(axis=1))
        balls.append(Ball(rows, centre, away.max(), parent))
        if len(rows) <= LEAF_ROWS:
            leaves.append(len(balls) - 1)
            continue
        one = inside[away.argmax()]
        other = inside[((inside - one) ** 2).sum(axis=1).argmax()]
        side = np.argsort(inside @ (other - one), kind="stable")
        waiting += [(rows[half], len(balls) - 1) for half in np.array_split(side, 2)]
    return balls, leaves


def upper_bounds(balls: list[Ball], queries: np.ndarray) -> np.ndarray:
    """For each query and ball, what no inner product inside exceeds; no ball's is above its parent's."""
    lengths = np.sqrt((queries**2).sum(axis=1))
    centres, radii = np.stack([b.centre for b in balls]), np.array([b.radius for b in balls])
    bounds = queries @ centres.T + np.outer(lengths, radii)
    bounds += 1e-9 * (1 + np.abs(bounds))  # for rounding
    for i, ball in enumerate(balls):
        if ball.parent >= 0:
            np.minimum(bounds[:, i], bounds[:, ball.parent], out=bounds[:, i])
    return bounds


LOWEST = np.iinfo(np.int64).min


def whole_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact as far as 64 bits hold them; beyond, the nearest that they hold."""
    products = queries @ vectors.T
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * vectors.shape[1]
    if largest < 2**53:  # so every sum on the way is exact
        return products.astype(np.int64)
    # Whole-number arithmetic wraps around, which is right wherever the result itself fits.
    with np.errstate(over="ignore", invalid="ignore"):
        exact = queries.astype(np.int64) @ vectors.astype(np.int64).T
    return np.where(products >= 2**63, -(LOWEST + 1), np.where(products <= -(2**63), LOWEST + 1, exact))


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of each query's k best in a shard that reach its floor; elsewhere the id is -1.

    Ids must ascend.  A query is no candidate of its own.
    """
    balls, leaves = ball_tree(vectors)
    bounds = upper_bounds(balls, queries)[:, leaves]
    order = np.argsort(-bounds, axis=1)
    top_ids = np.full((len(queries), k), -1)
    top = np.full((len(queries), k), LOWEST)
    active = np.arange(len(queries))
    for turn in range(len(leaves)):
        leaf = order[active, turn]
        kth = np.maximum(top[active, -1], floors[active])
        going = bounds[active, leaf] >= kth
        active, leaf = active[going], leaf[going]
        if not len(active):
            break
        for one in np.unique(leaf):
            asked, rows = active[leaf == one], np.sort(balls[leaves[one]].rows)
            scores = whole_products(queries[asked], vectors[rows])
            scores[query_ids[asked][:, None] == ids[rows]] = LOWEST
            scores = np.hstack([top[asked], scores])
            found = np.hstack([top_ids[asked], np.broadcast_to(ids[rows], (len(asked), len(rows)))])
            kept = np.lexsort((found, ~scores), axis=1)[:, :k]
            top[asked], top_ids[asked] = np.take_along_axis(scores, kept, 1), np.take_along_axis(found, kept, 1)
    top_ids[(top < floors[:, None]) | (top == LOWEST)] = -1
    return top_ids, top


def _search_shard(k: int):
    def run(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found, scores, asked = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
        if candidates.num_rows and queries.num_rows:
            candidates = candidates.sort_by("vec_id")
            asked = queries["vec_id"].to_numpy()
            found, scores = search(
                candidates["vec_id"].to_numpy(), matrix(candidates["vector"], candidates.num_rows),
                asked, matrix(queries["vector"], queries.num_rows), queries["floor"].to_numpy(), k,
            )
            asked, found, scores = np.repeat(asked, k), found.ravel(), scores.ravel()
            asked, found, scores = asked[found >= 0], found[found >= 0], scores[found >= 0]
        return pa.table({"query_id": asked, "vec_id": found, "score": scores})

    return run


def whole_numbers(vectors: DataFrame, steps: int) -> DataFrame:
    """Each component times `steps`, rounded down."""
    return vectors.withColumn("vector", F.transform("vector", lambda x: F.floor(x * steps).cast("double")))


def top_products(vectors: DataFrame, k: int = 20, every: int = 20, steps: int = 64, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k highest inner products of every query with all other vectors.

    Vectors are scaled by `steps` and rounded down to whole numbers.  Queries are the
    rows whose id is divisible by `every`.  Returns query_id, rank (from 1), vec_id,
    score; ties go to the smaller id.  Vectors that differ in size never meet.  Scores are
    exact; one that takes more than 64 bits counts as the largest number that they hold.
    """
    candidates, queries = split_queries(whole_numbers(searchable(vectors, key, vector), steps), k, every, "top_products")
    shards, asked = meet(candidates, queries.withColumn("floor", F.lit(int(LOWEST))))
    cell = ["size", "shard", "block"]
    # Each block's first shard gives every query a k-th score that all other shards must reach.
    first = F.col("shard") == 0
    seeds = shards.where(first).groupBy(cell).cogroup(asked.where(first).groupBy(cell)).applyInArrow(_search_shard(k), FOUND)
    seeds = best(seeds, k)
    floor = seeds.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("reached"))
    others = (
        asked.where(~first).join(floor, "vec_id", "left")
        .withColumn("floor", F.coalesce("reached", "floor")).drop("reached")
    )
    rest = shards.where(~first).groupBy(cell).cogroup(others.groupBy(cell)).applyInArrow(_search_shard(k), FOUND)
    return best(seeds.select("query_id", "vec_id", "score").unionByName(rest), k)
