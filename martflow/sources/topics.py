"""Message topics as streaming sources.

In production a topic is a Kafka topic; offline, a topic is a folder of
Parquet segments with the message schema, read in arrival order one or more
segments per micro-batch.  Either way the job receives a streaming DataFrame
(record_id, kafka_partition, arrival_ts, value) and keeps its position in its
own checkpoint, so a restarted job resumes exactly where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.sources.tables import MESSAGE_SCHEMA, SCHEMAS, SPREAD_MAX, is_file, table_path


# Bits of a record's position that hold the offset; the partition stands above them.
OFFSET_BITS = 44
# Most that one micro-batch reads, so that the first run of a job takes a backlog in parts.
BATCH_BYTES = 512 << 30
BATCH_RECORDS = 500_000_000


def topic_stream(spark: SparkSession, path: str, schema: str = MESSAGE_SCHEMA,
                 segments_per_batch: int | None = None) -> DataFrame:
    """A folder of Parquet segments as a stream, oldest segment first."""
    reader = spark.readStream.schema(schema)
    if segments_per_batch:
        reader = reader.option("maxFilesPerTrigger", segments_per_batch)
    return reader.parquet(path)


def table_stream(spark: SparkSession, path: str, table: str, segments_per_batch: int | None = None) -> DataFrame:
    """A landed table's segment folder as a stream, with the table's schema."""
    return topic_stream(spark, path, SCHEMAS.get(table, MESSAGE_SCHEMA), segments_per_batch)


def landed_stream(spark: SparkSession, data_dir: str, table: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A landed table as a stream: the files of its folder, or the one file that it is.

    A micro-batch ends with the file that reaches `batch_bytes`.  A single file has few splits,
    so its rows are dealt over the cores.
    """
    path = table_path(data_dir, table)
    reader = spark.readStream.schema(SCHEMAS.get(table, MESSAGE_SCHEMA)).option("maxBytesPerTrigger", batch_bytes)
    if not is_file(spark, path):
        return reader.parquet(path)
    rows = reader.option("pathGlobFilter", f"{table}.parquet").parquet(data_dir)
    return rows.repartition(min(spark.sparkContext.defaultParallelism, SPREAD_MAX))


def kafka_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest",
                 batch_records: int = BATCH_RECORDS) -> DataFrame:
    """A Kafka topic as a stream of messages (needs the Kafka connector).

    A record's position joins its partition and its offset, as offsets repeat across
    partitions.  The checkpoint, not an external store,
    remembers how far the job has read.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("maxOffsetsPerTrigger", batch_records)
        .load()
    )
    return raw.select(
        F.shiftleft(F.col("partition").cast("long"), OFFSET_BITS).bitwiseOR(F.col("offset")).alias("record_id"),
        F.col("partition").alias("kafka_partition"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("value").cast("string").alias("value"),
    )
