"""Connected groups of a graph given by its edges."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(edges: DataFrame, job: str, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """(id, group) of every id in `edges` (a, b); a group is named by one of its ids.

    In each turn every id joins its smallest neighbour, and edges within the new groups
    go; chains and stars shrink fast.  No step gathers a group in one place.  `store`
    writes the tables of each turn, and the result.
    """
    edges = store(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), job)
    groups = None
    while not edges.isEmpty():
        ends = edges.select(F.col("a").alias("id"), F.col("b").alias("other")).unionByName(edges.select(F.col("b").alias("id"), F.col("a").alias("other")))
        joined = store(ends.groupBy("id").agg(F.min("other").alias("other")).select("id", F.least("id", "other").alias("group")), job)
        if groups is None:
            groups = joined
        else:
            moved = joined.select(F.col("id").alias("group"), F.col("group").alias("next"))
            groups = store(groups.join(moved, "group", "left").select("id", F.coalesce("next", "group").alias("group")), job)
        to = lambda end: joined.select(F.col("id").alias(end), F.col("group").alias(f"{end}_group"))
        shorter = edges.join(to("a"), "a").join(to("b"), "b").where("a_group <> b_group")
        edges = store(shorter.select(F.least("a_group", "b_group").alias("a"), F.greatest("a_group", "b_group").alias("b")).distinct(), job)
    return edges.select(F.col("a").alias("id"), F.col("b").alias("group")) if groups is None else groups
