"""Continuous order jobs that lose no row, however late it is read.

The jobs read the change messages of orders, lines, users and dimensions in one arrival
order.  Each micro-batch

1. keeps the dimensions' and users' changes, so rows are enriched with what is known then;
2. takes each order and line that no earlier batch has published, in the version read
   first, enriches and publishes it;
3. for the wide table, joins the batch's orders and lines with each other and with the
   stored rows of the other side, and splits the amount paid, going on from the order's
   rows that the table holds already.

Nothing is remembered outside the stored tables, so there is no watermark that late rows
could miss and no state that expires.  A batch reads what batches before it wrote and
writes to folders of its own number: run again after a stop, it writes the same rows
again.  Lookups by number read only files that hold numbers in the batch's range.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martflow.operators import cdc, dims, joins, orders, wide
from martflow.operators.allocation import allocate
from martflow.operators.preview import show_batch
from martflow.sources import sinks
from martflow.streaming.dau import maybe_compact
from martflow.streaming.orders import flag_batch, status_table

ORDERS, LINES, USERS = "order_info", "order_detail", "user_info"
PRODUCTS = ("sku_info", "base_trademark", "base_category3", "spu_info")
PROVINCES = ("base_province",)
NO_BUYERS = "user_id bigint, if_consumed string, first_order_id bigint, first_order_time timestamp"


def published(spark: SparkSession, root: str, table: str) -> sinks.KeyedTable:
    """The enriched orders or lines that a job has published; each id is written once."""
    return sinks.KeyedTable(spark, f"{root}/{table}", keys=["id"], keep="first")


def wide_table(spark: SparkSession, root: str) -> sinks.KeyedTable:
    return sinks.KeyedTable(spark, f"{root}/wide", keys=["order_detail_id"], keep="first")


def _known_rows(spark: SparkSession, root: str, name: str) -> sinks.KeyedTable:
    """Current change rows of dimensions or users, as read so far."""
    return sinks.KeyedTable(spark, f"{root}/{name}", keys=["table_name", "id"], order=["env_ts", "record_id"])


def keep_changes(changes: DataFrame, batch_id: int, root: str, tables: tuple[str, ...], name: str) -> sinks.KeyedTable:
    """Upserts the batch's changes of some tables into a keyed table."""
    store = _known_rows(changes.sparkSession, root, name)
    store.upsert(cdc.current_versions(changes.where(F.col("table_name").isin(*tables)).drop("arrival_ts", "type")), batch_id)
    maybe_compact(store, batch_id)
    return store


def unpublished(rows: DataFrame, table: sinks.KeyedTable, batch_id: int) -> DataFrame:
    """The version read first of each id that no earlier batch has published."""
    read_first = F.min_by(F.struct(*[c for c in rows.columns if c not in ("id", "arrival_ts", "record_id")]), F.struct("arrival_ts", "record_id"))
    first = rows.groupBy("id").agg(read_first.alias("v")).select("id", "v.*").persist()
    known = table.read(before=batch_id, keys=first)
    return first if known is None else first.join(known.select("id"), "id", "left_anti")


def _publish(table: sinks.KeyedTable, batch_id: int, topic: str, root: str) -> None:
    """Publishes what a batch wrote as JSON messages, and shows its first rows."""
    rows = table.written(batch_id)
    value = F.to_json(F.struct(*rows.columns))
    sinks.write_topic(rows.select(F.lit(topic).alias("topic"), F.col("id").cast("string").alias("key"), value.alias("value")), f"{root}/topics/{topic}", batch_id)
    show_batch(rows, f"{topic}, batch {batch_id}")
    maybe_compact(table, batch_id)


def publish_orders(changes: DataFrame, batch_id: int, root: str) -> sinks.KeyedTable:
    """Flags, enriches and publishes the batch's new orders, and records new buyers."""
    spark = changes.sparkSession
    table, buyers = published(spark, root, "dwd_order_info"), status_table(spark, root)
    new = unpublished(orders.typed_orders(changes, ("arrival_ts", "record_id")), table, batch_id).persist()
    known = buyers.read(before=batch_id, keys=new.where("user_id is not null"))
    flagged, first_orders = flag_batch(new, spark.createDataFrame([], NO_BUYERS) if known is None else known)
    provinces = keep_changes(changes, batch_id, root, PROVINCES, "provinces").read(before=batch_id + 1)
    users = keep_changes(changes, batch_id, root, (USERS,), "users").read(
        before=batch_id + 1, keys=new.select(F.lit(USERS).alias("table_name"), F.col("user_id").alias("id")))
    enriched = orders.enrich_orders(flagged, dims.province(provinces), dims.user(users), joins.PLANNER, joins.PLANNER)
    table.upsert(enriched.select(*orders.DWD_ORDER_COLUMNS), batch_id)
    buyers.upsert(first_orders, batch_id)
    maybe_compact(buyers, batch_id)
    _publish(table, batch_id, "dwd_order_info", root)
    return table


def publish_lines(changes: DataFrame, batch_id: int, root: str) -> sinks.KeyedTable:
    """Enriches the batch's new order lines with their SKU as it stands, and publishes them."""
    table = published(changes.sparkSession, root, "dwd_order_detail")
    new = unpublished(orders.typed_lines(changes, ("arrival_ts", "record_id")), table, batch_id)
    products = keep_changes(changes, batch_id, root, PRODUCTS, "products").read(before=batch_id + 1)
    skus = dims.sku(products, dict.fromkeys(PRODUCTS, joins.PLANNER))
    table.upsert(orders.enrich_lines(new, skus, joins.PLANNER), batch_id)
    _publish(table, batch_id, "dwd_order_detail", root)
    return table


def extend_wide_table(order_rows: sinks.KeyedTable, line_rows: sinks.KeyedTable, batch_id: int, root: str,
                      tolerance_seconds: int = wide.DEFAULT_TOLERANCE_SECONDS, jdbc: dict | None = None) -> None:
    """Adds the pairs that the batch's orders and lines complete.

    The amount paid goes to an order's lines in the order in which they are written, by id
    within a batch, so rows written before keep their amounts.
    """
    new_orders, new_lines = (t.written(batch_id).withColumn("new", F.lit(True)) for t in (order_rows, line_rows))
    old_orders = order_rows.read(before=batch_id, keys=new_lines.where("order_id is not null").select(F.col("order_id").alias("id")))
    old_lines = line_rows.read(before=batch_id, keys=new_orders.select(F.col("id").alias("order_id")), on=["order_id"])
    if old_orders is not None:
        new_orders = new_orders.unionByName(old_orders.withColumn("new", F.lit(False)))
        new_lines = new_lines.unionByName(old_lines.withColumn("new", F.lit(False)))
    pairs = wide.join_order_lines(new_orders, new_lines, tolerance_seconds).where("o_new or l_new")
    rows = wide.project_wide(pairs).withColumn("written", F.lit(int(batch_id))).persist()
    table = wide_table(rows.sparkSession, root)
    done = table.read(before=batch_id, keys=rows, on=["order_id"])
    every = rows if done is None else rows.unionByName(done.drop("final_detail_amount"))
    turn = F.struct("written", "order_detail_id")
    allocated = allocate(every.withColumn("turn", turn), line_col="turn", price_col="sku_price").where(F.col("written") == batch_id)
    table.upsert(allocated.select(*wide.WIDE_COLUMNS, "written"), batch_id)
    rows.unpersist()
    maybe_compact(table, batch_id)
    if jdbc:
        sinks.replace_jdbc_batch(table.written(batch_id).select(*wide.WIDE_COLUMNS), jdbc["url"], jdbc["table"], batch_id)


def order_info_batch(changes: DataFrame, batch_id: int, root: str) -> None:
    publish_orders(changes, batch_id, root)


def order_detail_batch(changes: DataFrame, batch_id: int, root: str) -> None:
    publish_lines(changes, batch_id, root)


def order_wide_batch(changes: DataFrame, batch_id: int, root: str, jdbc: dict | None = None) -> None:
    extend_wide_table(publish_orders(changes, batch_id, root), publish_lines(changes, batch_id, root), batch_id, root, jdbc=jdbc)


def start_order_job(messages: DataFrame, root: str, job=order_info_batch, trigger: dict | None = None, **options) -> StreamingQuery:
    """Runs one of the `..._batch` jobs over a stream of change messages of all tables.

    Given the folder `root` of an earlier run, it goes on from where that run stopped.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # Parsed once, read by every step.
        changes = cdc.table_rows(cdc.parse_envelopes(batch), keep=("arrival_ts",)).persist()
        try:
            partial(job, **options)(changes, batch_id, root)
        finally:
            changes.unpersist()

    writer = messages.writeStream.option("checkpointLocation", f"{root}/checkpoint").trigger(**(trigger or {"availableNow": True}))
    return writer.foreachBatch(each_batch).start()


def order_info_result(spark: SparkSession, root: str) -> DataFrame:
    return published(spark, root, "dwd_order_info").read().select(*orders.DWD_ORDER_COLUMNS)


def order_detail_result(spark: SparkSession, root: str) -> DataFrame:
    return published(spark, root, "dwd_order_detail").read().select(*orders.DWD_LINE_COLUMNS)


def order_wide_result(spark: SparkSession, root: str) -> DataFrame:
    return wide_table(spark, root).read().select(*wide.WIDE_COLUMNS)
