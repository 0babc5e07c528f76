"""The log collector job: archive every raw line, route parsed lines to topics.

Every line is archived unchanged under its UTC arrival day; lines with a
non-null `start` go to the launch topic, other parsed lines to the event
topic, and unparseable lines to quarantine.  A ledger records each line's
route.  Copies of a line (same record_id) are routed once: within a batch by
de-duplication, across batches by the ledger of earlier batches, of which only the
arrival days of the batch are read, since copies share their arrival time.  However
late a line is read, it is archived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martflow.operators import logs
from martflow.sources import sinks
from martflow.sources.tables import path_exists

LAUNCH_TOPIC = "app_start"
EVENT_TOPIC = "app_event"
LEDGER_SCHEMA = "record_id bigint, route string, batch_id int, ingest_date date"


def collect_batch(batch: DataFrame, root: str, batch_id: int) -> None:
    """Archives, routes and records one batch of raw lines (idempotent per batch id)."""
    spark = batch.sparkSession
    routed = logs.route_lines(batch)
    if batch_id and path_exists(spark, f"{root}/ledger"):
        days = [r.ingest_date for r in routed.select("ingest_date").distinct().collect()]
        earlier = ledger(spark, root, before=batch_id).where(F.col("ingest_date").isin(days))
        routed = routed.join(earlier.select("record_id"), "record_id", "left_anti")
    routed = routed.persist()
    try:
        sinks.write_archive(routed, f"{root}/archive", batch_id)
        topics = routed.where(F.col("route") != logs.ROUTE_REJECT).select(
            F.when(F.col("route") == logs.ROUTE_START, LAUNCH_TOPIC).otherwise(EVENT_TOPIC).alias("topic"),
            F.col("record_id").cast("string").alias("key"),
            "value",
        )
        sinks.write_topic(topics, f"{root}/topics", batch_id)
        rejects = routed.where(F.col("route") == logs.ROUTE_REJECT).select("record_id", "ingest_date", "value")
        sinks.write_quarantine(rejects, f"{root}/quarantine/batch_id={batch_id}")
        rows = routed.select("record_id", "ingest_date", "route")
        rows.write.mode("overwrite").partitionBy("ingest_date").parquet(f"{root}/ledger/batch_id={batch_id}")
    finally:
        routed.unpersist()


def ledger(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """(record_id, ingest_date, route): one row per line collected under `root`, or only by batches before `before`."""
    rows = spark.read.schema(LEDGER_SCHEMA).parquet(f"{root}/ledger")
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    return rows.select("record_id", "ingest_date", "route")


def start_collector(source: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Runs the collector on a stream of raw lines; returns the running query."""
    writer = source.writeStream.option("checkpointLocation", f"{root}/checkpoint").trigger(
        **(trigger or {"availableNow": True})
    )
    return writer.foreachBatch(lambda batch, batch_id: collect_batch(batch, root, batch_id)).start()
