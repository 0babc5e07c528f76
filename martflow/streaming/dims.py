"""Streaming dimensions from the change streams.

`start_dimension_stream` keeps plain dimensions (province, trademark,
category, SPU, user) as keyed upsert tables: each micro-batch upserts the
current version of every key it carries, and the table keeps the latest
version across batches (envelope ts, then record_id).

For the SKU dimension, each micro-batch first upserts the batch's trademark, category and SPU rows
into their keyed tables, then denormalises the batch's SKU rows with the
names those tables hold at that moment and upserts them.  A SKU row's names
are therefore fixed when the row is processed: a later rename of its
trademark, category or SPU reaches the SKU table only with the SKU's own
next change.  Writes are per batch id, so a replayed batch replaces itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martflow.operators import cdc, dims, joins
from martflow.sources import sinks
from martflow.streaming.dau import maybe_compact

NAME_TABLES = {
    "base_trademark": (dims.trademark, "tm_id", "tm_name"),
    "base_category3": (dims.category3, "category3_id", "category3_name"),
    "spu_info": (dims.spu, "spu_id", "spu_name"),
}


# Typed projection of each plain dimension from its current change rows.
PROJECTIONS = {
    "base_province": dims.province,
    "base_trademark": dims.trademark,
    "base_category3": dims.category3,
    "spu_info": dims.spu,
    "user_info": dims.user,
    "sku_info": dims.sku_base,
}


# What tells versions of a row apart.
VERSION = ("env_ts", "record_id")


def _table(spark: SparkSession, root: str, name: str) -> sinks.KeyedTable:
    return sinks.KeyedTable(spark, f"{root}/{name}", keys=["id"], order=VERSION)


def dimension_batch(batch: DataFrame, batch_id: int, root: str, tables=tuple(PROJECTIONS)) -> None:
    """Upserts one micro-batch's current rows of each dimension (idempotent per batch id)."""
    spark = batch.sparkSession
    cur = dims.current_rows(cdc.parse_envelopes(batch), list(tables)).persist()
    try:
        for table in tables:
            rows = cur.where(F.col("table_name") == table)
            typed = PROJECTIONS[table](rows, keep=VERSION)
            store = _table(spark, root, table)
            store.upsert(typed, batch_id)
            maybe_compact(store, batch_id)
    finally:
        cur.unpersist()


def start_dimension_stream(source: DataFrame, root: str, tables=tuple(PROJECTIONS),
                           trigger: dict | None = None) -> StreamingQuery:
    """Keeps the given dimensions from a stream of change messages."""
    writer = source.writeStream.option("checkpointLocation", f"{root}/checkpoint").trigger(
        **(trigger or {"availableNow": True})
    )
    return writer.foreachBatch(lambda batch, batch_id: dimension_batch(batch, batch_id, root, tables)).start()


def dimension_result(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The stored dimension (None when the stream never saw the table)."""
    current = _table(spark, root, table).read(before=2**31)
    return None if current is None else current.select(*dims.DIMENSION_COLUMNS[table])


def named_sku_result(spark: SparkSession, root: str) -> DataFrame:
    """The SKU dimension kept by `start_dimension_stream`, with the names its name tables hold now."""
    skus, *names = (_table(spark, root, t).read() for t in ("sku_info", *NAME_TABLES))
    # Name tables are small; adaptive execution broadcasts them at run time.
    return dims.named_skus(skus, *names, dict.fromkeys(NAME_TABLES, joins.PLANNER))


def start_sku_dimension_stream(source: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    spark = source.sparkSession

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        cur = dims.current_rows(cdc.parse_envelopes(batch), ["sku_info", *NAME_TABLES]).persist()
        try:
            names = {}
            for table, (project, key, name_col) in NAME_TABLES.items():
                rows = cur.where(F.col("table_name") == table)
                typed = project(rows, keep=VERSION)
                store = _table(spark, root, table)
                store.upsert(typed, batch_id)
                maybe_compact(store, batch_id)
                current = store.read(before=batch_id + 1)
                names[table] = None if current is None else current
            sku = dims.sku_base(cur, keep=VERSION)
            for table, (project, key, name_col) in NAME_TABLES.items():
                current = names[table]
                if current is None:
                    sku = sku.withColumn(name_col, F.lit(None).cast("string"))
                    continue
                src = "name" if table == "base_category3" else name_col
                lookup = current.select(F.col("id").alias(key), F.col(src).alias(name_col))
                # Name tables are small; adaptive execution broadcasts them at run time.
                sku = joins.lookup(sku, lookup, key, joins.PLANNER)
            sku_store = _table(spark, root, "sku_info")
            sku_store.upsert(sku, batch_id)
            maybe_compact(sku_store, batch_id)
        finally:
            cur.unpersist()

    writer = source.writeStream.option("checkpointLocation", f"{root}/checkpoint").trigger(
        **(trigger or {"availableNow": True})
    )
    return writer.foreachBatch(each_batch).start()


def sku_result(spark: SparkSession, root: str) -> DataFrame:
    """The SKU table with names as fixed when each SKU row was processed."""
    return _table(spark, root, "sku_info").read().select(*dims.DIMENSION_COLUMNS["sku_info"])
