"""Lookup joins of facts against dimensions.

A dimension is broadcast only after its row count has been measured and is
within a bound; otherwise the join is left to the planner (sort-merge with
adaptive skew splitting), so a dimension that outgrows memory still works.
Facts keep their row when a lookup misses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast to every task, in rows.  Dimension rows here
# are a few narrow columns, so this stays in the tens of megabytes.
DEFAULT_BROADCAST_ROWS = 200_000


# Pass as `rows` to leave the choice to the planner: adaptive execution
# broadcasts the side at run time only if its shuffled size is under
# spark.sql.adaptive.autoBroadcastJoinThreshold, and otherwise keeps a
# sort-merge join whose skewed partitions it can split.
PLANNER = -1


def sized(dim: DataFrame, rows: int | None = None, limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The dimension with a broadcast hint when its measured size is within `limit`.

    `rows` is a count already known to the caller; otherwise it is measured.
    """
    if rows == PLANNER:
        return dim
    n = dim.count() if rows is None else rows
    return F.broadcast(dim) if n <= limit else dim


def lookup(fact: DataFrame, dim: DataFrame, on: str | Sequence[str], rows: int | None = None,
           limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Left join keeping every fact row; misses give nulls."""
    return fact.join(sized(dim, rows, limit), on, "left")
