"""Streaming daily active devices.

* `start_daily_job`: the DAU table job.  Each micro-batch quarantines its
  rejects and upserts each device's first launch of the batch into the keyed
  DAU table; the table keeps the earliest launch per (dt, mid) across
  batches, so the table *is* the state and a late earlier launch still wins.
  Writes are per batch id, so a replayed batch replaces itself, and Spark
  commits the source position only after the batch returns.
* `start_hourly_stream`: Spark-managed state.  An update-mode aggregate
  keeps the first launch per (day, device), evicted 48 hours after the day
  starts by an event-time watermark; changed devices are upserted into a
  device table from which the hourly counts are read.
* `start_batch_count`: the first DAU version: how many devices are newly
  active in each micro-batch, from a watermarked de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martflow.functions import time as T
from martflow.operators import logs, reports
from martflow.sources import sinks

DAY_STATE_DELAY = "48 hours"
DAU_TABLE_KEYS = ["dt", "mid"]
# Keyed tables are compacted into a snapshot every this many batches.
COMPACT_EVERY = 50


def maybe_compact(table: sinks.KeyedTable, batch_id: int, every: int = COMPACT_EVERY) -> None:
    """Snapshots a keyed table every `every` batches so reads stay bounded."""
    if every and batch_id > 0 and batch_id % every == 0:
        table.compact(batch_id)


def _writer(df: DataFrame, root: str, name: str, trigger: dict | None):
    w = df.writeStream.queryName(f"{name}_{abs(hash(root)) % 10_000_000}").option(
        "checkpointLocation", f"{root}/checkpoint"
    )
    return w.trigger(**(trigger or {"availableNow": True}))


def dau_table(spark: SparkSession, root: str) -> sinks.KeyedTable:
    """The keyed DAU table written by `start_daily_job` under `root`."""
    return sinks.KeyedTable(spark, f"{root}/dau", keys=DAU_TABLE_KEYS, order=["ts", "record_id"], keep="first",
                            partition_by=["dt"])


def daily_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """One micro-batch of the DAU job: quarantine rejects, upsert first launches.

    Everything it writes is keyed by `batch_id`, so running it again for the
    same batch id leaves the stored tables as they were.
    """
    spark = batch.sparkSession
    checked = logs.checked_lines(batch).persist()
    sinks.write_quarantine(logs.rejects_from(checked), f"{root}/quarantine/batch_id={batch_id}")
    first = logs.first_launches(logs.launches_from(checked).where(~F.col("late")).drop("late"))
    rows = logs.dau_rows(first, keep=("record_id",))
    table = dau_table(spark, root)
    table.upsert(rows, batch_id)
    checked.unpersist()
    maybe_compact(table, batch_id)


def start_daily_job(source: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Runs the DAU job on a stream of log lines; returns the running query."""
    writer = _writer(source, root, "dau_daily_job", trigger)
    return writer.foreachBatch(lambda batch, batch_id: daily_batch(batch, batch_id, root)).start()


def daily_result(spark: SparkSession, root: str) -> DataFrame:
    return dau_table(spark, root).read().drop("record_id")


def _with_day(launches: DataFrame) -> DataFrame:
    """Adds `day_start`, which drives the watermark: the day of the launch, but none after its arrival.

    So a device whose clock runs ahead doesn't make other devices' launches late.
    """
    arrived = T.day_start_ms(F.unix_millis("arrival_ts"))
    return launches.withColumn("day_start", F.timestamp_millis(F.least(T.day_start_ms(F.col("ts")), arrived)))


def first_launch_state(lines: DataFrame) -> DataFrame:
    """Update-mode aggregate: current first launch per (day, device)."""
    return (
        _with_day(logs.counted_launches(lines)).withWatermark("day_start", DAY_STATE_DELAY)
        .groupBy("day_start", "dt", "mid")
        .agg(F.min(F.struct("ts", "record_id")).alias("f"))
        .select("dt", "mid", "f.ts", "f.record_id")
    )


def device_table(spark: SparkSession, root: str) -> sinks.KeyedTable:
    return sinks.KeyedTable(spark, f"{root}/devices", keys=DAU_TABLE_KEYS, order=["ts", "record_id"], keep="first")


def start_hourly_stream(source: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    spark = source.sparkSession

    def each_batch(changed: DataFrame, batch_id: int) -> None:
        table = device_table(spark, root)
        table.upsert(changed, batch_id)
        maybe_compact(table, batch_id)

    state = first_launch_state(source)
    return _writer(state, root, "dau_hourly", trigger).outputMode("update").foreachBatch(each_batch).start()


def hourly_result(spark: SparkSession, root: str) -> DataFrame:
    """(dt, hr, dau) from the device table kept by `start_hourly_stream`."""
    return reports.dau_by_hour(device_table(spark, root).read().select("dt", "mid", "ts"))


def start_batch_count(source: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Counts devices seen for the first time that day, per micro-batch."""
    keyed = _with_day(logs.counted_launches(source))
    firsts = keyed.withWatermark("day_start", DAY_STATE_DELAY).dropDuplicates(["day_start", "dt", "mid"])

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.agg(F.count(F.lit(1)).alias("new_devices")).select(
            F.lit(batch_id).cast("bigint").alias("batch_id"), "new_devices"
        )
        counts.write.mode("overwrite").parquet(f"{root}/counts/batch={batch_id}")

    return _writer(firsts, root, "dau_batch_count", trigger).foreachBatch(each_batch).start()


def batch_count_result(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/counts/batch=*").select("batch_id", "new_devices")
