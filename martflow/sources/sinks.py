"""Sinks: keyed upsert tables, topics, archives, quarantine and JDBC append.

All file sinks are idempotent per batch: a micro-batch writes into its own
`batch_id=<n>` folder with overwrite, so a replayed batch replaces what it
wrote before instead of adding to it.  Together with a streaming checkpoint
(progress is committed after the sink returns) this gives each row exactly
once in the stored table, even when an executor or the whole job is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from martflow.sources.tables import folder_names, path_exists


class KeyedTable:
    """A table of whole rows keyed by `keys`, written as per-batch folders.

    `upsert(df, batch_id)` inserts or replaces rows by key.  Among the stored
    versions of a key the one read back is chosen by `order` (columns, largest
    wins unless `keep="first"`), then by the later batch.  Dimensions keep
    the latest source version; the daily device table keeps the earliest
    launch, so late redeliveries cannot replace a day's first launch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
        keep: str = "last",
        partition_by: Sequence[str] = (),
    ):
        if keep not in ("first", "last"):
            raise ValueError("keep must be 'first' or 'last'")
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order = list(order)
        self.keep = keep
        self.partition_by = list(partition_by)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        if self.partition_by and not path_exists(self.spark, f"{self.path}/_schema"):
            # A partitioned write of no rows leaves no file to tell the schema from.
            df.limit(0).write.mode("overwrite").parquet(f"{self.path}/_schema")
        self._write(df, f"{self.path}/batch_id={int(batch_id)}")

    def _write(self, df: DataFrame, path: str) -> None:
        writer = df.write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(path)

    def _rows(self, *folders: str) -> DataFrame:
        """Stored rows of some of the table's folders."""
        reader = self.spark.read.option("basePath", self.path)
        if self.partition_by:
            schema = self.spark.read.parquet(f"{self.path}/_schema").schema
            reader = reader.schema(StructType(schema.fields).add(folders[0].split("=")[0], "integer"))
        return reader.parquet(*[f"{self.path}/{f}" for f in folders])

    def _numbers(self, folder: str, prefix: str, before: int | None) -> list[int]:
        """Numbers below `before` in the names of a folder's parts."""
        found = [int(n.removeprefix(prefix)) for n in folder_names(self.spark, folder) if n.startswith(prefix)]
        return [n for n in found if before is None or n < before]

    def written(self, batch_id: int) -> DataFrame:
        """The rows that one batch wrote."""
        return self._rows(f"batch_id={int(batch_id)}").drop("batch_id")

    def read(self, before: int | None = None, keys: DataFrame | None = None,
             on: Sequence[str] | None = None, where: Column | None = None) -> DataFrame | None:
        """The current row per key; with `before`, as of the batches before it.

        With `keys` (rows holding the key columns, or those in `on`), only those keys are
        looked up, before any version is picked; files whose values of a single number column
        lie outside the range of `keys` are not read.  `where` is a condition on columns that all
        versions of a key share, such as the part of a partitioned table.  Reads the newest compacted
        snapshot (if any) and only the batches written after it.  Returns None when no
        batch before `before` has been written.
        """
        upto = max(self._numbers(f"{self.path}/_snapshots", "upto_", before), default=None)
        later = [n for n in self._numbers(self.path, "batch_id=", before) if upto is None or n > upto]
        parts = [] if upto is None else [self._rows(f"snapshot_upto={upto}").withColumnRenamed("snapshot_upto", "batch_id")]
        if later:
            parts.append(self._rows(*[f"batch_id={n}" for n in later]))
        if not parts:
            if before is None:
                raise FileNotFoundError(f"nothing written to {self.path}")
            return None
        versions = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1], allowMissingColumns=True)
        if where is not None:
            versions = versions.where(where)
        if keys is not None:
            on = list(on or self.keys)
            keys = keys.select(*on).distinct()
            if len(on) == 1 and isinstance(keys.schema[0].dataType, IntegralType):
                low, high = keys.agg(F.min(on[0]), F.max(on[0])).first()
                versions = versions.where(F.col(on[0]).between(F.lit(low), F.lit(high)))
            versions = versions.join(keys, on, "left_semi")
        return self._resolve(versions)

    def _resolve(self, versions: DataFrame) -> DataFrame:
        value_cols = [c for c in versions.columns if c not in self.keys and c != "batch_id"]
        rank = [F.col(c) for c in self.order] + [F.col("batch_id")]
        if self.keep == "first":
            # Earliest order wins, unknown ones last; among equal orders the later batch replaces.
            rank = [x for c in self.order for x in (F.col(c).isNull(), F.col(c))] + [-F.col("batch_id")]
            pick = F.min_by(F.struct(*value_cols), F.struct(*rank))
        else:
            pick = F.max_by(F.struct(*value_cols), F.struct(*rank))
        return versions.groupBy(*self.keys).agg(pick.alias("_row")).select(*self.keys, "_row.*")

    def compact(self, upto: int) -> None:
        """Stores the current rows as of batch `upto` as a snapshot.

        Later reads start from the newest snapshot, so their cost follows
        the table's size, not the number of batches ever written.  Writing
        the same snapshot again replaces it.
        """
        current = self.read(before=upto + 1)
        if current is None:
            return
        self._write(current, f"{self.path}/snapshot_upto={int(upto)}")
        mark = self.spark.createDataFrame([(int(upto),)], "upto bigint")
        mark.write.mode("overwrite").parquet(f"{self.path}/_snapshots/upto_{int(upto)}")


def write_quarantine(rejects: DataFrame, path: str) -> None:
    """Keeps rejected rows with their reason, so bad input is counted, not fatal."""
    rejects.write.mode("overwrite").parquet(path)


def write_topic(df: DataFrame, path: str, batch_id: int, topic_col: str = "topic",
                key_col: str = "key", value_col: str = "value") -> None:
    """Publishes (key, value) messages into per-topic folders, idempotent per batch."""
    out = df.select(F.col(topic_col).alias("topic"), F.col(key_col).alias("key"), F.col(value_col).alias("value"))
    out.write.mode("overwrite").partitionBy("topic").parquet(f"{path.rstrip('/')}/batch_id={int(batch_id)}")


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """All messages published under a topic root: topic, key, value, batch_id."""
    schema = "key string, value string, batch_id int, topic string"
    return spark.read.schema(schema).option("basePath", path).parquet(f"{path.rstrip('/')}/batch_id=*")


def kafka_writer(df: DataFrame, servers: str, topic_col: str = "topic", key_col: str = "key",
                 value_col: str = "value"):
    """Writer for a real Kafka cluster (needs the Kafka connector on the classpath)."""
    out = df.select(
        F.col(topic_col).alias("topic"),
        F.col(key_col).cast("string").alias("key"),
        F.col(value_col).cast("string").alias("value"),
    )
    return out.write.format("kafka").option("kafka.bootstrap.servers", servers)


def write_archive(lines: DataFrame, path: str, batch_id: int, date_col: str = "ingest_date") -> None:
    """Archives raw lines unchanged, one folder per arrival day.

    Stored as Parquet rather than text so that null lines and lines holding
    newlines survive byte for byte.
    """
    (
        lines.select(date_col, "record_id", "value")
        .write.mode("overwrite")
        .partitionBy(date_col)
        .parquet(f"{path.rstrip('/')}/batch_id={int(batch_id)}")
    )


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 100, max_partitions: int = 4,
               isolation: str = "NONE", properties: dict | None = None, mode: str = "append") -> None:
    """Writes rows over JDBC in batches over at most `max_partitions` connections.

    Spark narrows to `numPartitions` without a shuffle, which also narrows the last
    stage of the work before it; store costly results first.
    """
    (
        df.write.mode(mode)
        .option("batchsize", batch_size)
        .option("isolationLevel", isolation)
        .option("numPartitions", max_partitions)
        .jdbc(url, table, properties=properties or {})
    )


def replace_jdbc_batch(df: DataFrame, url: str, table: str, batch_id: int, properties: dict | None = None,
                       connect: Callable | None = None, **options) -> None:
    """Appends a batch over JDBC so that writing it again adds no rows.

    `table` needs a whole-number column `batch_id` beside those of `df`.  Spark writes the rows
    to a table of their own, `<table>_incoming`; then one transaction removes what the batch
    wrote before and takes them over.  A job that is stopped in between leaves
    the old rows or the new ones, never both.  `connect` opens the connection for that
    transaction, by default with the driver class that Spark has loaded.
    """
    incoming = f"{table}_incoming"
    properties = properties or {}
    named = df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
    write_jdbc(named, url, incoming, mode="overwrite", properties=properties, **options)
    connection = connect() if connect else _jdbc_connection(df.sparkSession, url, properties)
    columns = ", ".join(named.columns)
    try:
        connection.setAutoCommit(False)
        statement = connection.createStatement()
        statement.executeUpdate(f"DELETE FROM {table} WHERE batch_id = {int(batch_id)}")
        statement.executeUpdate(f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {incoming}")
        connection.commit()
    finally:
        connection.close()


def _jdbc_connection(spark: SparkSession, url: str, properties: dict):
    held = spark._jvm.java.util.Properties()
    for name, value in properties.items():
        held.setProperty(name, value)
    return spark._jvm.java.sql.DriverManager.getConnection(url, held)
