"""Reading the landed message tables, and where jobs keep their own files.

A message table is Parquet with `record_id` (position in the topic),
`kafka_partition`, `arrival_ts` and the message text.  Tables are read with
declared schemas, so nothing is inferred from the data.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

MESSAGE_SCHEMA = "record_id bigint, kafka_partition int, arrival_ts timestamp, value string"

SCHEMAS = {
    "app_log": MESSAGE_SCHEMA,
    "cdc_trade": MESSAGE_SCHEMA,
    "cdc_dim": MESSAGE_SCHEMA,
    "cdc_canal": MESSAGE_SCHEMA,
    "movie_docs": "put_id bigint, doc_id bigint, put_ts timestamp, body string",
    "search_requests": (
        "request_id bigint, request_ts timestamp, doc_id bigint, name_query string, "
        "actor_name string, page_from int, page_size int"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table, with its declared schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return spread(reader.parquet(table_path(data_dir, name)))


def scan(table: DataFrame, columns: list[str], keys: DataFrame | None = None,
         on: str | list[str] = "id") -> DataFrame:
    """Chosen columns of a keyed table, whole or only for the keys in `keys`.

    A key list is applied as a semi join, so it may be as large as the table.
    """
    out = table.select(*columns)
    if keys is not None:
        out = out.join(keys.select(on if isinstance(on, list) else [on]).distinct(), on, "left_semi")
    return out


# Most partitions a few-split input is dealt over: enough for any single file.
SPREAD_MAX = 64


def spread(df: DataFrame, most: int = SPREAD_MAX) -> DataFrame:
    """Spreads a table read as fewer splits than the cluster has cores.

    A small landed file can be a single row group, hence a single task that
    would parse every message alone.  Such inputs are dealt round-robin over
    the cores (at most `most` partitions); a large table (more splits than
    that) is left exactly as scanned, with no extra shuffle.
    """
    target = min(df.sparkSession.sparkContext.defaultParallelism, most)
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from `spark.checkpoint.dir` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh folder of its own;
    a cluster session without one is an error, since a machine-local folder
    would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    root = tempfile.mkdtemp(prefix="martflow-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at a path, in whatever store it names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder; none if there is no such folder."""
    if not path_exists(spark, path):
        return []
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = place.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(place)
    return [status.getPath().getName() for status in found]


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path names a single file rather than a folder."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isFile()


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of a job under the shared root."""
    path = f"{shared_root(spark)}/martflow/{job}/{uuid.uuid4().hex}"
    # Without a scheme, a cluster's path is in its default store, not on the driver's disk.
    if path.startswith("file:") or path.startswith("/") and spark.sparkContext.master.startswith("local"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def materialize(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Writes an intermediate result as Parquet under the shared root and reads it back.

    Cuts the lineage like `checkpoint()`, but stores the rows columnar and
    compressed, which matters for large intermediates read by several
    branches of a plan; a lost executor re-reads the files instead of
    recomputing the input.
    """
    path = f"{fresh_dir(spark, job)}/rows"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
