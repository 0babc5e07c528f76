"""Continuous routing of the change feeds to one topic per source table.

Each feed is a stream of its own with its own position, so a slow or stopped feed doesn't
hold up the other.  A batch writes to a folder that its number names, and Spark saves the
position afterwards: a batch that is run again replaces its own messages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martflow.operators import cdc
from martflow.sources import sinks

# Envelope format of each feed, and what makes (record_id, pos, topic, data) of its messages.
FEEDS = {
    "maxwell": lambda raw: cdc.maxwell_route(raw).withColumn("pos", F.lit(0)),
    "canal": cdc.canal_route,
}


def route_batch(batch: DataFrame, batch_id: int, root: str, feed: str) -> None:
    """Publishes the rows of one batch; rows without a table have no topic and are left out."""
    rows = FEEDS[feed](batch).where("topic is not null")
    key = F.to_json(F.struct("record_id", "pos")).alias("key")
    sinks.write_topic(rows.select("topic", key, F.col("data").alias("value")), f"{root}/{feed}/topics", batch_id)


def start_feed(source: DataFrame, root: str, feed: str, trigger: dict | None = None) -> StreamingQuery:
    """Routes a stream of messages of the format `feed`, going on from where it stopped under `root`."""
    writer = source.writeStream.option("checkpointLocation", f"{root}/{feed}/checkpoint").trigger(**(trigger or {"availableNow": True}))
    return writer.foreachBatch(lambda batch, batch_id: route_batch(batch, batch_id, root, feed)).start()


def routed(spark: SparkSession, root: str) -> DataFrame:
    """(source, record_id, pos, topic, data): all that the feeds have published under `root`."""
    key = F.from_json("key", "record_id bigint, pos int")
    parts = [
        sinks.read_topic(spark, f"{root}/{feed}/topics").select(
            F.lit(feed).alias("source"), key["record_id"].alias("record_id"), key["pos"].alias("pos"), "topic", F.col("value").alias("data"))
        for feed in FEEDS
    ]
    return reduce(DataFrame.unionByName, parts)
