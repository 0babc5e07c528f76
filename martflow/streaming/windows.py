"""Arrival windows of orders and lines: what a join by window could bring together.

Each message falls into every window of 20 seconds that covers its arrival; a new window
starts every 8 seconds.  A window's members are stored once each, so counts are exact
however often a message is repeated, and messages that come late are added to their
window: each micro-batch counts the windows that it touched again and replaces them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martflow.functions import json as J
from martflow.operators import cdc
from martflow.sources import sinks
from martflow.streaming.dau import maybe_compact
from martflow.streaming.orders import arrival_windows

MEMBER = ["window_start", "is_order", "id", "order_id"]
ARRIVALS = "arrival_ts timestamp, is_order boolean, id bigint, order_id bigint"
# Arrivals whose windows one task takes in, so a large batch means more tasks, not larger ones.
ARRIVALS_A_TASK = 250_000


def arrivals(messages: DataFrame) -> DataFrame:
    """(arrival_ts, is_order, id, order_id) of each message on an order or a line; an order names itself."""
    rows = cdc.table_rows(cdc.parse_envelopes(messages), keep=("arrival_ts",)).where(F.col("table_name").isin("order_info", "order_detail"))
    is_order = F.col("table_name") == "order_info"
    order_id = F.when(is_order, F.col("id")).otherwise(J.whole_number(F.col("data"), "$.order_id"))
    return rows.select("arrival_ts", is_order.alias("is_order"), "id", order_id.alias("order_id"))


def window_members(named: DataFrame) -> DataFrame:
    """(window_start, is_order, id, order_id): the orders and lines of each window, from `arrivals`."""
    return arrival_windows(named).select(F.col("window.start").alias("window_start"), "is_order", "id", "order_id").distinct()


def count_windows(members: DataFrame) -> DataFrame:
    """(window_start, orders, lines, pairs) from distinct members."""
    line = F.when(~F.col("is_order"), F.col("id"))
    per_order = members.groupBy("window_start", "order_id").agg(
        F.max(F.col("is_order").cast("int")).alias("orders"), F.count(line).alias("pairs"))
    pairs = per_order.groupBy("window_start").agg(
        F.sum("orders").cast("bigint").alias("orders"), F.sum(F.col("pairs") * F.col("orders")).cast("bigint").alias("pairs"))
    # A line that was given another order is one line, but a pair with each.
    lines = members.groupBy("window_start").agg(F.count_distinct(line).alias("lines"))
    return pairs.join(lines, "window_start").select("window_start", "orders", "lines", "pairs")


def _tables(spark: SparkSession, root: str) -> tuple[sinks.KeyedTable, sinks.KeyedTable]:
    return sinks.KeyedTable(spark, f"{root}/members", keys=MEMBER), sinks.KeyedTable(spark, f"{root}/windows", keys=["window_start"])


@contextmanager
def _tasks(spark: SparkSession, least: int) -> Iterator[None]:
    """Within the block, shuffles deal rows to `least` tasks or more, and a task reads few files."""
    held = {
        "spark.sql.shuffle.partitions": max(least, int(spark.conf.get("spark.sql.shuffle.partitions"))),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
        "spark.sql.files.maxPartitionBytes": "8m",
    }
    before = {name: spark.conf.get(name) for name in held}
    try:
        for name, value in held.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def arrival_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    spark = batch.sparkSession
    members, windows = _tables(spark, root)
    # Typed rows are stored before anything is grouped: their number says how many tasks the groups need.
    stored = f"{root}/arrivals/batch_id={batch_id}"
    arrivals(batch).write.mode("overwrite").parquet(stored)
    named = spark.read.schema(ARRIVALS).parquet(stored)
    with _tasks(spark, named.count() // ARRIVALS_A_TASK):
        # The stored value beside the keys says nothing but that the member was there.
        members.upsert(window_members(named).withColumn("seen", F.lit(True)), batch_id)
        touched = members.read(before=batch_id + 1, keys=members.written(batch_id), on=["window_start"])
        windows.upsert(count_windows(touched), batch_id)
        for table in (members, windows):
            maybe_compact(table, batch_id)


def start_arrival_windows(messages: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Counts arrival windows over a stream of change messages; goes on from where an earlier run under `root` stopped."""
    writer = messages.writeStream.option("checkpointLocation", f"{root}/checkpoint").trigger(**(trigger or {"availableNow": True}))
    return writer.foreachBatch(lambda batch, batch_id: arrival_batch(batch, batch_id, root)).start()


def arrival_result(spark: SparkSession, root: str) -> DataFrame:
    return _tables(spark, root)[1].read().select("window_start", "orders", "lines", "pairs")
