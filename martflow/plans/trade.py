"""Order jobs: enriched orders and lines, first orders, the wide table and its reports.

Queries take (spark, data_dir) and read `cdc_trade` (orders, lines, users)
and `cdc_dim` (province and product dimensions) from `data_dir`.

`TradeWarehouse` builds the shared frames of one run lazily, so a query only
computes what it uses: dimension snapshots are checkpointed once and sized
before any lookup decides to broadcast them.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.functions import labels as L
from martflow.functions import time as T
from martflow.functions.money import MONEY
from martflow.operators import cdc, dims, joins, logs, orders, wide
from martflow.operators.allocation import allocate
from martflow.plans.cdc import KEYED_SQL
from martflow.sources import sinks
from martflow.sources.tables import folder_names, fresh_dir, materialize, read_table
from martflow.sources.topics import landed_stream
from martflow.streaming import windows
from martflow.streaming.dau import maybe_compact


ORDERS, LINES, USERS = "order_info", "order_detail", "user_info"


class TradeWarehouse:
    """Shared frames for the order jobs of one run.

    `tables` are the tables of the change stream that the job needs; rows of others are
    neither shuffled nor stored.  With `read_once`, the versions are not stored either.
    With `root`, the job keeps its versions there and reads only messages that have landed
    since an earlier run.
    """

    def __init__(self, spark: SparkSession, data_dir: str, tables: tuple[str, ...] = (ORDERS, LINES, USERS),
                 read_once: bool = False, as_of: _dt.date | str = L.DEFAULT_AS_OF, root: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.tables = tables
        self.read_once = read_once
        self.as_of = as_of
        self.root = root

    @cached_property
    def trade_env(self) -> DataFrame:
        return cdc.parse_envelopes(read_table(self.spark, self.data_dir, "cdc_trade"))

    @cached_property
    def versions(self) -> DataFrame:
        """The version each job uses: first of orders and lines, current of users.

        One scan, one parse and one shuffle of the change stream.  Unless read only once, the
        result is written to the shared folder, so that no branch parses the stream again.
        """
        if self.root:
            used = self._kept_versions(self.root)
        else:
            used = orders.used_versions(self.trade_env, self.tables)
        return used if self.read_once else materialize(self.spark, used, "trade_versions")

    def _kept_versions(self, root: str) -> DataFrame:
        """Brings the versions stored under `root` up to date with the landed messages."""
        store = sinks.KeyedTable(self.spark, f"{root}/versions", keys=["table_name", "id"], order=orders.VERSION_ORDER, keep="first")

        def each_batch(batch: DataFrame, batch_id: int) -> None:
            store.upsert(orders.used_versions(cdc.parse_envelopes(batch), self.tables), batch_id)
            maybe_compact(store, batch_id)

        stream = landed_stream(self.spark, self.data_dir, "cdc_trade").writeStream.option("checkpointLocation", f"{root}/checkpoint")
        stream.trigger(availableNow=True).foreachBatch(each_batch).start().awaitTermination()
        return store.read()

    @cached_property
    def orders(self) -> DataFrame:
        return orders.versions_of(self.versions, ORDERS)

    @cached_property
    def lines(self) -> DataFrame:
        return orders.versions_of(self.versions, LINES)

    @cached_property
    def users(self) -> DataFrame:
        """The user dimension (current version of each user)."""
        return dims.labelled_users(orders.versions_of(self.versions, USERS), self.as_of)

    @cached_property
    def firsts(self) -> DataFrame:
        return orders.first_order_ids(self.orders)

    @cached_property
    def flagged(self) -> DataFrame:
        return orders.flag_first_orders(self.orders, self.firsts)

    @cached_property
    def dim_snapshot(self) -> dims.DimensionSnapshot:
        env = cdc.parse_envelopes(read_table(self.spark, self.data_dir, "cdc_dim"))
        return dims.DimensionSnapshot(
            self.spark, env, ["base_province", "sku_info", "base_trademark", "base_category3", "spu_info"]
        )

    @cached_property
    def sku(self) -> DataFrame:
        return self.dim_snapshot.sku()

    @cached_property
    def dwd_orders(self) -> DataFrame:
        """Enriched orders.  Users grow with the business, so whether their join
        broadcasts is left to adaptive execution; the first-order flag is joined
        last, on the order id, whose partitioning the wide join then reuses."""
        enriched = orders.enrich_orders(
            self.orders,
            self.dim_snapshot.province(),
            self.users,
            self.dim_snapshot.size("base_province"),
            joins.PLANNER,
        )
        return orders.flag_first_orders(enriched, self.firsts).select(*orders.DWD_ORDER_COLUMNS)

    @cached_property
    def dwd_lines(self) -> DataFrame:
        return orders.enrich_lines(self.lines, self.sku, self.dim_snapshot.size("sku_info"))

    @cached_property
    def allocated(self) -> DataFrame:
        """Lines of known orders with their order's day, totals, buyer and province, and the amount paid for them."""
        totals = self.orders.select(
            F.col("id").alias("order_id"), T.instant_date(F.col("create_time")).alias("dt"),
            "original_total_amount", "final_total_amount", "user_id", "province_id",
        )
        lines = self.lines.withColumnRenamed("id", "order_detail_id")
        return allocate(lines.join(totals, "order_id"))

    def product_sales(self, *columns: str) -> DataFrame:
        """Allocated lines with the given columns of their SKU."""
        sku = self.sku.select(F.col("id").alias("sku_id"), *columns)
        return joins.lookup(self.allocated, sku, "sku_id", self.dim_snapshot.size("sku_info"))

    def wide(self, tolerance_seconds: int | None = None) -> DataFrame:
        return wide.wide_rows(self.dwd_orders, self.dwd_lines, tolerance_seconds)


def current_dimensions(spark: SparkSession, data_dir: str) -> dict:
    """Province, user and SKU dimensions as they stand (with measured sizes),
    for the streaming wide job."""
    w = TradeWarehouse(spark, data_dir, (USERS,))
    return {
        "province": w.dim_snapshot.province(), "user": w.users, "sku": w.sku,
        "province_rows": w.dim_snapshot.size("base_province"), "sku_rows": w.dim_snapshot.size("sku_info"),
    }


def _stored(spark: SparkSession, df: DataFrame, job: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes a result table under the shared root and returns it as stored."""
    path = f"{fresh_dir(spark, job)}/table"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def _publish(df: DataFrame, topic: str, root: str, key: str = "id") -> None:
    """Publishes rows as JSON messages keyed by `key` to a topic, but for those that it holds already."""
    msgs = df.select(F.lit(topic).alias("topic"), F.col(key).cast("string").alias("key"),
                     F.to_json(F.struct(*df.columns)).alias("value"))
    batches = len(folder_names(df.sparkSession, root))
    if batches:
        latest = sinks.read_topic(df.sparkSession, root).groupBy("key").agg(F.max_by("value", "batch_id").alias("value"))
        msgs = msgs.join(latest, ["key", "value"], "left_anti")
    sinks.write_topic(msgs, root, batch_id=batches)


# --- enriched facts -----------------------------------------------------------

def dwd_order_info(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Enriched orders; records buyers in user_status and publishes the orders.

    Given the folder `root` of an earlier run, it goes on from where that run stopped.
    """
    root = root or fresh_dir(spark, "dwd_order_info")
    w = TradeWarehouse(spark, data_dir, (ORDERS, USERS), root=root)
    enriched = _stored(spark, w.dwd_orders, "dwd_order_info")
    _publish(enriched, "dwd_order_info", f"{root}/topics")
    status = sinks.KeyedTable(spark, f"{root}/user_status", keys=["user_id"],
                              order=orders.STATUS_ORDER, keep="first")
    status.upsert(orders.user_status(w.firsts), batch_id=0)
    return enriched


def dwd_order_detail(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Enriched order lines, published to the dwd_order_detail topic.

    Given the folder `root` of an earlier run, it goes on from where that run stopped.
    """
    root = root or fresh_dir(spark, "dwd_order_detail")
    w = TradeWarehouse(spark, data_dir, (LINES,), read_once=True, root=root)
    enriched = _stored(spark, w.dwd_lines, "dwd_order_detail")
    _publish(enriched, "dwd_order_detail", f"{root}/topics")
    return enriched


def first_order_flags_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    w = TradeWarehouse(spark, data_dir, (ORDERS,))
    return w.flagged.select(F.col("id").alias("order_id"), "user_id", "if_first_order")


def user_status_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """The buyer-status table rebuilt from all orders, stored as a keyed table."""
    w = TradeWarehouse(spark, data_dir, (ORDERS,), read_once=True)
    table = sinks.KeyedTable(spark, f"{fresh_dir(spark, 'user_status')}/table", keys=["user_id"],
                             order=orders.STATUS_ORDER, keep="first")
    table.upsert(orders.user_status(w.firsts), batch_id=0)
    return table.read().select("user_id", "if_consumed", "first_order_id")


def user_first_order_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each known user's first order id, 0 when none (a scalar lookup per key)."""
    w = TradeWarehouse(spark, data_dir, (ORDERS, USERS))
    users = w.users.select(F.col("id").alias("user_id"))
    return users.join(w.firsts, "user_id", "left").select(
        "user_id", F.coalesce("first_order_id", F.lit(0).cast("bigint")).alias("first_order_id")
    )


def line_sku_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each line's SKU is in the SKU dimension (an existence lookup)."""
    w = TradeWarehouse(spark, data_dir, (LINES,), read_once=True)
    known = w.sku.select(F.col("id").alias("sku_id"), F.lit(True).alias("sku_exists"))
    known = joins.sized(known, w.dim_snapshot.size("sku_info"))
    return w.lines.join(known, "sku_id", "left").select(
        "id", "sku_id", F.coalesce("sku_exists", F.lit(False)).alias("sku_exists")
    )


def order_current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current status of each order, how many versions it had, and whether deleted.

    One aggregate over the order messages: the current accepted version, the
    count of accepted messages and whether any delete names the order.
    """
    w = TradeWarehouse(spark, data_dir)
    rows = cdc.table_rows(w.trade_env, "order_info", types=(*cdc.ROW_TYPES, "delete")).select(
        "id", "type", "env_ts", "record_id",
        F.try_variant_get("data", "$.order_status", "string").alias("order_status"),
        T.utc_wall_clock(F.try_variant_get("data", "$.operate_time", "string")).alias("operate_time"),
    )
    kept = F.col("type") != "delete"
    version = F.when(kept, F.struct(F.col("env_ts").isNotNull(), F.col("env_ts"), F.col("record_id")))
    per_order = rows.groupBy("id").agg(
        F.max_by(F.struct("order_status", "operate_time"), version).alias("current"),
        F.count_distinct(F.when(kept, F.col("record_id"))).alias("versions"),
        F.bool_or(~kept).alias("is_deleted"),
    )
    return per_order.where(F.col("versions") > 0).select(
        F.col("id").alias("order_id"),
        "current.order_status",
        "current.operate_time",
        "versions",
        "is_deleted",
    )


def order_amount_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose totals disagree with their lines or with their own fields."""
    w = TradeWarehouse(spark, data_dir, (ORDERS, LINES))
    z = F.lit(0).try_cast(MONEY)
    o = w.orders.join(orders.line_amounts(w.lines).withColumnRenamed("order_id", "id"), "id", "left")
    o = o.select(
        F.col("id").alias("order_id"),
        "original_total_amount",
        F.coalesce("lines_amount", z).alias("lines_amount"),
        "final_total_amount",
        (F.coalesce("original_total_amount", z) - F.coalesce("benefit_reduce_amount", z)
         + F.coalesce("feight_fee", z)).try_cast(MONEY).alias("expected_final"),
    )
    bad_lines = ~F.col("original_total_amount").eqNullSafe(F.col("lines_amount"))
    bad_final = ~F.col("final_total_amount").eqNullSafe(F.col("expected_final"))
    problem = F.when(bad_lines & bad_final, "both").when(bad_lines, "lines").when(bad_final, "final")
    return o.withColumn("problem", problem).where(F.col("problem").isNotNull())


def hourly_orders_report(spark: SparkSession, data_dir: str) -> DataFrame:
    w = TradeWarehouse(spark, data_dir, (ORDERS,), read_once=True)
    return orders.with_time_parts(w.orders).groupBy("create_date", "create_hour").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("original_total_amount").try_cast(MONEY).alias("original"),
        F.sum("final_total_amount").try_cast(MONEY).alias("paid"),
        F.sum("benefit_reduce_amount").try_cast(MONEY).alias("benefit"),
    )


def order_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, orders that reached each status (first time each status appears)."""
    w = TradeWarehouse(spark, data_dir)
    rows = cdc.table_rows(w.trade_env).where(F.col("table_name") == "order_info")
    reached = rows.select("id", F.try_variant_get("data", "$.order_status", "string").alias("order_status"), "env_ts")
    first = reached.groupBy("id", "order_status").agg(F.min("env_ts").alias("ts"))
    day = T.epoch_ms_date(F.col("ts") * 1000)
    return first.groupBy(day.alias("dt"), "order_status").agg(F.count("id").alias("orders"))


def first_order_gmv_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    w = TradeWarehouse(spark, data_dir, (ORDERS,))
    return orders.with_time_parts(w.flagged).groupBy("create_date", "if_first_order").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("final_total_amount").try_cast(MONEY).alias("paid")
    )


def payment_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments received against the amount due, order by order."""
    w = TradeWarehouse(spark, data_dir, (ORDERS, "payment_info"), read_once=True)
    return orders.reconcile_payments(w.versions)


def visit_to_order_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged-in visitors, buyers, and visitors who bought on the same day."""
    w = TradeWarehouse(spark, data_dir, (ORDERS,), read_once=True)
    bought = w.orders.select(T.instant_date(F.col("create_time")).alias("dt"), "user_id").where("dt is not null and user_id is not null")
    return orders.visits_and_orders(logs.visits(read_table(spark, data_dir, "app_log")), bought)


def order_arrival_windows(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Orders, lines and joinable pairs in each 20-second arrival window.

    Given the folder `root` of an earlier run, it goes on from where that run stopped.
    """
    root = root or fresh_dir(spark, "order_arrival_windows")
    windows.start_arrival_windows(landed_stream(spark, data_dir, "cdc_trade"), root).awaitTermination()
    return windows.arrival_result(spark, root)


# --- wide table --------------------------------------------------------------

def order_wide_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide table rebuilt in batch over every line of every known order."""
    w = TradeWarehouse(spark, data_dir)
    return _stored(spark, w.wide(), "order_wide", partition_by=["dt"])


def dws_order_wide(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The wide table as the stream join builds it: lines within 20 s of the order.

    Given the folder `root` of an earlier run, it goes on from where that run stopped.
    """
    w = TradeWarehouse(spark, data_dir, root=root or fresh_dir(spark, "dws_order_wide"))
    return _stored(spark, w.wide(wide.DEFAULT_TOLERANCE_SECONDS), "dws_order_wide")


def payment_allocation_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    w = TradeWarehouse(spark, data_dir, (ORDERS, LINES))
    return w.allocated.select(
        "order_detail_id", "order_id",
        (F.col("order_price") * F.col("sku_num")).try_cast(MONEY).alias("line_amount"),
        "final_detail_amount",
    )


def allocation_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    w = TradeWarehouse(spark, data_dir, (ORDERS, LINES))
    per_order = w.allocated.groupBy("order_id").agg(
        F.max("final_total_amount").alias("final_total_amount"),
        F.sum("final_detail_amount").try_cast(MONEY).alias("allocated"),
        F.bool_or("order_complete").alias("complete"),
    )
    return per_order.select(
        "order_id", "final_total_amount", "allocated",
        (F.col("final_total_amount") - F.col("allocated")).try_cast(MONEY).alias("difference"), "complete",
    )


def order_line_join_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and orders the 20 s stream join leaves unmatched."""
    w = TradeWarehouse(spark, data_dir, (ORDERS, LINES))
    o = w.orders.select(F.col("id").alias("o_id"), F.col("create_time").alias("o_time"))
    l = w.lines.select(F.col("id").alias("l_id"), "order_id", F.col("create_time").alias("l_time"))
    joined = l.join(o, F.col("order_id") == F.col("o_id"), "left")
    gap = F.unix_seconds(F.col("l_time")) - F.unix_seconds(F.col("o_time"))
    # The tolerance is inclusive and measured on the exact instants.
    exact = F.abs(F.unix_millis(F.col("l_time")) - F.unix_millis(F.col("o_time"))) <= wide.DEFAULT_TOLERANCE_SECONDS * 1000
    joined = joined.withColumn("gap", gap).withColumn("matched", F.coalesce(exact, F.lit(False)))
    line_misses = joined.where(~F.col("matched")).select(
        F.lit("line").alias("side"), F.col("l_id").alias("id"), "order_id", F.col("gap").alias("gap_seconds"))
    matched_orders = joined.where(F.col("matched")).select(F.col("o_id").alias("id")).distinct()
    order_misses = w.orders.select("id").join(matched_orders, "id", "left_anti").select(
        F.lit("order").alias("side"), "id", F.col("id").alias("order_id"), F.lit(None).cast("bigint").alias("gap_seconds"))
    return line_misses.unionByName(order_misses)


def _per_order(w: TradeWarehouse) -> DataFrame:
    """One row per order with lines: its day, buyer and province, and the amount paid.

    Only orders meet the dimension that a report needs, and an order has one
    buyer, so the report has a single distinct count, with no row expansion.
    """
    return w.allocated.groupBy("order_id", "dt", "user_id", "province_id").agg(F.sum("final_detail_amount").alias("paid"))


def _orders_and_buyers(per_order: DataFrame, keys: list[str]) -> DataFrame:
    return per_order.groupBy(*keys).agg(
        F.sum("paid").try_cast(MONEY).alias("paid"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("user_id").alias("buyers"),
    )


def gmv_by_province_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    w = TradeWarehouse(spark, data_dir, (ORDERS, LINES))
    provinces = w.dim_snapshot.province().select(F.col("id").alias("province_id"), F.col("name").alias("province_name"))
    named = joins.lookup(_per_order(w), provinces, "province_id", w.dim_snapshot.size("base_province"))
    return _orders_and_buyers(named, ["dt", "province_name"])


def gmv_by_category_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    w = TradeWarehouse(spark, data_dir, (ORDERS, LINES))
    return w.product_sales("category3_id", "category3_name").groupBy("dt", "category3_id").agg(
        F.max("category3_name").alias("category3_name"),
        F.sum("final_detail_amount").try_cast(MONEY).alias("paid"),
        F.sum("sku_num").alias("quantity"),
        F.count(F.lit(1)).alias("lines"),
    )


def gmv_by_trademark_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    w = TradeWarehouse(spark, data_dir, (ORDERS, LINES))
    return w.product_sales("tm_id", "tm_name").groupBy("dt", "tm_id").agg(
        F.max("tm_name").alias("tm_name"),
        F.sum("final_detail_amount").try_cast(MONEY).alias("paid"),
        F.sum("sku_num").alias("quantity"),
    )


def orders_by_age_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    w = TradeWarehouse(spark, data_dir)
    users = w.users.select(F.col("id").alias("user_id"), F.col("age_group").alias("user_age_group"), F.col("gender_name").alias("user_gender"))
    return _orders_and_buyers(joins.lookup(_per_order(w), users, "user_id", joins.PLANNER), ["user_age_group", "user_gender"])


def top_skus_daily(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k SKUs with the highest paid amount per day (a top-k report)."""
    per_sku = (
        TradeWarehouse(spark, data_dir, (ORDERS, LINES)).allocated.where(F.col("sku_id").isNotNull())
        .groupBy("dt", "sku_id")
        .agg(F.sum("final_detail_amount").try_cast(MONEY).alias("paid"), F.sum("sku_num").alias("quantity"))
    )
    rank = F.row_number().over(Window.partitionBy("dt").orderBy(F.col("paid").desc(), F.col("sku_id")))
    return per_sku.withColumn("rank", rank).where(F.col("rank") <= k).select("dt", "rank", "sku_id", "paid", "quantity")


# --- approximate reports -------------------------------------------------------

def distinct_buyers_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    w = TradeWarehouse(spark, data_dir, (ORDERS,), read_once=True)
    return orders.with_time_parts(w.orders).groupBy("create_date", "province_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("buyers_estimate")
    )


def order_amount_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    w = TradeWarehouse(spark, data_dir, (ORDERS,), read_once=True)
    q = F.percentile_approx(F.col("final_total_amount").cast("double"), [0.25, 0.5, 0.75, 0.99], accuracy)
    per_day = (
        orders.with_time_parts(w.orders).where(F.col("final_total_amount").isNotNull())
        .groupBy("create_date").agg(q.alias("q"))
    )
    return per_day.select("create_date", *[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])])


def top_skus_approx(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Heaviest-selling SKUs by quantity: exact per-SKU sums (combined map-side), top k."""
    w = TradeWarehouse(spark, data_dir, (LINES,), read_once=True)
    per_sku = w.lines.groupBy("sku_id").agg(F.sum("sku_num").alias("quantity_estimate"))
    # Ordered limit: each task keeps its own top k before the final merge.
    return per_sku.orderBy(F.col("quantity_estimate").desc(), F.col("sku_id")).limit(k)


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL over the landed tables.

_TRADE_SQL_TEMPLATE = KEYED_SQL + r"""
, firstv AS (
  SELECT * FROM keyed WHERE id IS NOT NULL AND table_name IN ('order_info', 'order_detail')
  QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY env_ts NULLS LAST, record_id) = 1
), orders AS (
  SELECT id, TRY_CAST((data->>'province_id') AS BIGINT) AS province_id, data->>'order_status' AS order_status,
         TRY_CAST((data->>'user_id') AS BIGINT) AS user_id,
         TRY_CAST((data->>'final_total_amount') AS DECIMAL(16,2)) AS final_total_amount,
         TRY_CAST((data->>'benefit_reduce_amount') AS DECIMAL(16,2)) AS benefit_reduce_amount,
         TRY_CAST((data->>'original_total_amount') AS DECIMAL(16,2)) AS original_total_amount,
         TRY_CAST((data->>'feight_fee') AS DECIMAL(16,2)) AS feight_fee,
         TRY_CAST((data->>'expire_time') AS TIMESTAMP) AS expire_time,
         TRY_CAST((data->>'create_time') AS TIMESTAMP) AS create_time,
         TRY_CAST((data->>'operate_time') AS TIMESTAMP) AS operate_time
  FROM firstv WHERE table_name = 'order_info'
), lines AS (
  SELECT id, TRY_CAST((data->>'order_id') AS BIGINT) AS order_id, TRY_CAST((data->>'sku_id') AS BIGINT) AS sku_id,
         TRY_CAST((data->>'order_price') AS DECIMAL(16,2)) AS order_price,
         TRY_CAST((data->>'sku_num') AS BIGINT) AS sku_num, data->>'sku_name' AS sku_name,
         TRY_CAST((data->>'create_time') AS TIMESTAMP) AS create_time
  FROM firstv WHERE table_name = 'order_detail'
), firsts AS (
  SELECT user_id, id AS first_order_id FROM orders WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY create_time NULLS LAST, id) = 1
), flagged AS (
  SELECT o.*, CASE WHEN f.first_order_id IS NOT NULL THEN '1' ELSE '0' END AS if_first_order
  FROM orders o LEFT JOIN firsts f ON o.id = f.first_order_id
), users AS (
  SELECT id, TRY_CAST((data->>'birthday') AS DATE) AS birthday, data->>'gender' AS gender
  FROM cur WHERE table_name = 'user_info'
), dim_user AS (
  SELECT id,
    CASE WHEN birthday IS NULL THEN NULL
         WHEN floor((DATE '2025-03-15' - birthday) / 365) < 20 THEN '20岁以下'
         WHEN floor((DATE '2025-03-15' - birthday) / 365) > 30 THEN '30岁以上'
         ELSE '20岁-30岁' END AS age_group,
    CASE WHEN gender = 'M' THEN '男' ELSE '女' END AS gender_name
  FROM users
), dwd_orders AS (
  SELECT f.*, CAST(f.create_time AS DATE) AS create_date, strftime(f.create_time, '%H') AS create_hour,
         p.data->>'name' AS province_name, p.data->>'area_code' AS province_area_code,
         p.data->>'iso_code' AS province_iso_code, u.age_group AS user_age_group, u.gender_name AS user_gender
  FROM flagged f
  LEFT JOIN cur p ON p.table_name = 'base_province' AND p.id = f.province_id
  LEFT JOIN dim_user u ON u.id = f.user_id
), sku AS (
  SELECT id, TRY_CAST((data->>'spu_id') AS BIGINT) AS spu_id, TRY_CAST((data->>'tm_id') AS BIGINT) AS tm_id,
         TRY_CAST((data->>'category3_id') AS BIGINT) AS category3_id
  FROM cur WHERE table_name = 'sku_info'
), dim_sku AS (
  SELECT s.*, tm.data->>'tm_name' AS tm_name, c3.data->>'name' AS category3_name, sp.data->>'spu_name' AS spu_name
  FROM sku s
  LEFT JOIN cur tm ON tm.table_name = 'base_trademark' AND tm.id = s.tm_id
  LEFT JOIN cur c3 ON c3.table_name = 'base_category3' AND c3.id = s.category3_id
  LEFT JOIN cur sp ON sp.table_name = 'spu_info' AND sp.id = s.spu_id
), dwd_lines AS (
  SELECT l.*, s.spu_id, s.tm_id, s.category3_id, s.spu_name, s.tm_name, s.category3_name
  FROM lines l LEFT JOIN dim_sku s ON s.id = l.sku_id
), pairs AS (
  SELECT l.id AS order_detail_id, o.id AS order_id, o.order_status, o.create_time, o.user_id, l.sku_id,
         l.order_price AS sku_price, l.sku_num, l.sku_name, o.benefit_reduce_amount, o.feight_fee,
         o.original_total_amount, o.final_total_amount, o.if_first_order, o.province_name, o.province_area_code,
         o.user_age_group, o.user_gender, o.create_date AS dt, l.spu_id, l.tm_id, l.category3_id, l.spu_name,
         l.tm_name, l.category3_name, l.create_time AS line_time
  FROM dwd_lines l JOIN dwd_orders o ON l.order_id = o.id
  WHERE {pair_filter}
), alloc1 AS (
  SELECT *, CAST(sku_price * 100 AS HUGEINT) * sku_num AS a, CAST(original_total_amount * 100 AS HUGEINT) AS oc,
         CAST(final_total_amount * 100 AS HUGEINT) AS pc
  FROM pairs
), alloc2 AS (
  SELECT *, CASE WHEN oc = 0 THEN 0 ELSE (2 * pc * a + oc) // (2 * oc) END AS share FROM alloc1
), alloc3 AS (
  SELECT *, sum(a) OVER (PARTITION BY order_id ORDER BY order_detail_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_a,
         coalesce(sum(share) OVER (PARTITION BY order_id ORDER BY order_detail_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS shares_before
  FROM alloc2
), alloc4 AS (
  SELECT *, min(CASE WHEN cum_a = oc THEN order_detail_id END) OVER (PARTITION BY order_id) AS closing FROM alloc3
), wide_all AS (
  SELECT * EXCLUDE (a, oc, pc, share, cum_a, shares_before, closing),
         CAST(CAST(CASE WHEN closing IS NULL THEN share
                        WHEN order_detail_id = closing THEN pc - shares_before
                        WHEN order_detail_id > closing THEN 0
                        ELSE share END AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS final_detail_amount,
         closing IS NOT NULL AS complete
  FROM alloc4
)
"""


def _trade_sql(pair_filter: str = "TRUE") -> str:
    return _TRADE_SQL_TEMPLATE.replace("{pair_filter}", pair_filter)


# Every line of every known order joins.
TRADE_SQL = _trade_sql()
# Only lines created within 20 s (inclusive) of their order join.
NEAR_TRADE_SQL = _trade_sql("abs(epoch_ms(l.create_time) - epoch_ms(o.create_time)) <= 20000")

DWD_ORDER_INFO_SQL = TRADE_SQL + "SELECT * FROM dwd_orders"
DWD_ORDER_DETAIL_SQL = TRADE_SQL + "SELECT * FROM dwd_lines"
FIRST_ORDER_FLAGS_SQL = TRADE_SQL + "SELECT id AS order_id, user_id, if_first_order FROM flagged"
USER_STATUS_SQL = TRADE_SQL + "SELECT user_id, '1' AS if_consumed, first_order_id FROM firsts"
USER_FIRST_ORDER_LOOKUP_SQL = TRADE_SQL + r"""
SELECT u.id AS user_id, coalesce(f.first_order_id, 0) AS first_order_id FROM users u LEFT JOIN firsts f ON f.user_id = u.id
"""
LINE_SKU_EXISTS_SQL = TRADE_SQL + r"""
SELECT l.id, l.sku_id, s.id IS NOT NULL AS sku_exists FROM lines l LEFT JOIN sku s ON s.id = l.sku_id
"""
ORDER_WIDE_SQL = TRADE_SQL + "SELECT * EXCLUDE (line_time, complete) FROM wide_all"
PAYMENT_ALLOCATION_SQL = TRADE_SQL + r"""
SELECT order_detail_id, order_id, CAST(sku_price * sku_num AS DECIMAL(16,2)) AS line_amount, final_detail_amount
FROM wide_all
"""
ALLOCATION_BALANCE_SQL = TRADE_SQL + r"""
SELECT order_id, max(final_total_amount) AS final_total_amount, sum(final_detail_amount) AS allocated,
       max(final_total_amount) - sum(final_detail_amount) AS difference, bool_or(complete) AS complete
FROM wide_all GROUP BY order_id
"""
HOURLY_ORDERS_SQL = TRADE_SQL + r"""
SELECT CAST(create_time AS DATE) AS create_date, strftime(create_time, '%H') AS create_hour, count(*) AS orders,
       sum(original_total_amount) AS original, sum(final_total_amount) AS paid, sum(benefit_reduce_amount) AS benefit
FROM orders GROUP BY ALL
"""
FIRST_ORDER_GMV_SQL = TRADE_SQL + r"""
SELECT CAST(create_time AS DATE) AS create_date, if_first_order, count(*) AS orders, sum(final_total_amount) AS paid
FROM flagged GROUP BY ALL
"""
ORDER_AMOUNT_VALIDATION_SQL = TRADE_SQL + r"""
, la AS (SELECT order_id, sum(CAST(order_price * sku_num AS DECIMAL(16,2))) AS lines_amount FROM lines GROUP BY 1),
v AS (
  SELECT o.id AS order_id, o.original_total_amount, coalesce(la.lines_amount, 0) AS lines_amount, o.final_total_amount,
         CAST(coalesce(o.original_total_amount, 0) - coalesce(o.benefit_reduce_amount, 0) + coalesce(o.feight_fee, 0)
              AS DECIMAL(16,2)) AS expected_final
  FROM orders o LEFT JOIN la ON la.order_id = o.id
)
SELECT order_id, original_total_amount, lines_amount, final_total_amount, expected_final,
       CASE WHEN o1 AND f1 THEN 'both' WHEN o1 THEN 'lines' ELSE 'final' END AS problem
FROM (SELECT *, original_total_amount IS DISTINCT FROM lines_amount AS o1,
             final_total_amount IS DISTINCT FROM expected_final AS f1 FROM v)
WHERE o1 OR f1
"""
ORDER_CURRENT_STATUS_SQL = KEYED_SQL + r"""
, oi AS (SELECT * FROM keyed WHERE table_name = 'order_info' AND id IS NOT NULL),
c AS (SELECT * FROM oi QUALIFY row_number() OVER (PARTITION BY id ORDER BY env_ts DESC NULLS LAST, record_id DESC) = 1),
n AS (SELECT id, count(DISTINCT record_id) AS versions FROM oi GROUP BY id),
del AS (
  SELECT DISTINCT TRY_CAST((value::JSON->'data'->>'id') AS BIGINT) AS id FROM cdc_trade
  WHERE json_valid(value) AND (value::JSON->>'table') = 'order_info' AND (value::JSON->>'type') = 'delete'
)
SELECT c.id AS order_id, c.data->>'order_status' AS order_status,
       TRY_CAST((c.data->>'operate_time') AS TIMESTAMP) AS operate_time, n.versions,
       del.id IS NOT NULL AS is_deleted
FROM c JOIN n USING (id) LEFT JOIN del USING (id)
"""
ORDER_STATUS_DAILY_SQL = KEYED_SQL + r"""
, s AS (SELECT id, data->>'order_status' AS order_status, min(env_ts) AS ts
        FROM keyed WHERE table_name = 'order_info' AND id IS NOT NULL GROUP BY ALL)
SELECT CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS dt, order_status, count(DISTINCT id) AS orders
FROM s GROUP BY ALL
"""
ORDER_LINE_JOIN_MISSES_SQL = TRADE_SQL + r"""
, j AS (
  SELECT l.id AS l_id, l.order_id, o.id AS o_id, epoch(l.create_time) - epoch(o.create_time) AS gap,
         coalesce(abs(epoch_ms(l.create_time) - epoch_ms(o.create_time)) <= 20000, false) AS matched
  FROM lines l LEFT JOIN orders o ON o.id = l.order_id
)
SELECT 'line' AS side, l_id AS id, order_id, CAST(gap AS BIGINT) AS gap_seconds FROM j WHERE NOT matched
UNION ALL
SELECT 'order', id, id, NULL FROM orders WHERE id NOT IN (SELECT o_id FROM j WHERE matched)
"""
ORDER_LINE_WINDOW_JOIN_SQL = NEAR_TRADE_SQL + r"""
SELECT order_id, order_detail_id, epoch_ms(line_time) - epoch_ms(create_time) AS gap_ms FROM pairs
"""
DWS_ORDER_WIDE_SQL = NEAR_TRADE_SQL + "SELECT * EXCLUDE (line_time, complete) FROM wide_all"

_GMV = TRADE_SQL + "\n"
GMV_BY_PROVINCE_SQL = _GMV + r"""
SELECT dt, province_name, sum(final_detail_amount) AS paid, count(DISTINCT order_id) AS orders,
       count(DISTINCT user_id) AS buyers FROM wide_all GROUP BY ALL
"""
GMV_BY_CATEGORY_SQL = _GMV + r"""
SELECT dt, category3_id, max(category3_name) AS category3_name, sum(final_detail_amount) AS paid,
       sum(sku_num) AS quantity, count(*) AS lines FROM wide_all GROUP BY dt, category3_id
"""
GMV_BY_TRADEMARK_SQL = _GMV + r"""
SELECT dt, tm_id, max(tm_name) AS tm_name, sum(final_detail_amount) AS paid, sum(sku_num) AS quantity
FROM wide_all GROUP BY dt, tm_id
"""
ORDERS_BY_AGE_GENDER_SQL = _GMV + r"""
SELECT user_age_group, user_gender, sum(final_detail_amount) AS paid, count(DISTINCT order_id) AS orders,
       count(DISTINCT user_id) AS buyers FROM wide_all GROUP BY ALL
"""
TOP_SKUS_DAILY_SQL = _GMV + r"""
, s AS (SELECT dt, sku_id, sum(final_detail_amount) AS paid, sum(sku_num) AS quantity
        FROM wide_all WHERE sku_id IS NOT NULL GROUP BY ALL)
SELECT dt, CAST(rank AS INTEGER) AS rank, sku_id, paid, quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY dt ORDER BY paid DESC, sku_id) AS rank FROM s) WHERE rank <= 10
"""


PAYMENT_RECONCILE_SQL = KEYED_SQL + r"""
, firstv AS (
  SELECT * FROM keyed WHERE id IS NOT NULL AND table_name IN ('order_info', 'payment_info')
  QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY env_ts NULLS LAST, record_id) = 1
), due AS (
  SELECT id AS order_id, coalesce(TRY_CAST(data->>'final_total_amount' AS DECIMAL(16,2)), 0) AS due
  FROM firstv WHERE table_name = 'order_info'
), paid AS (
  SELECT TRY_CAST(data->>'order_id' AS BIGINT) AS order_id, count(*) AS payments,
         sum(coalesce(TRY_CAST(data->>'total_amount' AS DECIMAL(16,2)), 0)) AS received
  FROM firstv WHERE table_name = 'payment_info' AND TRY_CAST(data->>'order_id' AS BIGINT) IS NOT NULL GROUP BY 1
)
SELECT order_id, due, coalesce(payments, 0) AS payments, CAST(coalesce(received, 0) AS DECIMAL(16,2)) AS received,
       CASE WHEN due IS NULL THEN 'no_order' WHEN payments IS NULL THEN 'unpaid' WHEN received = due THEN 'paid'
            WHEN received < due THEN 'short' ELSE 'over' END AS state
FROM due FULL JOIN paid USING (order_id)
"""

VISIT_TO_ORDER_SQL = _TRADE_SQL_TEMPLATE.split(", firsts AS (")[0] + r"""
, log_docs AS (
  SELECT CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t::JSON END AS doc
  FROM (SELECT trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS t FROM app_log)
), seen AS (
  SELECT DISTINCT CAST(epoch_ms(TRY_CAST(doc->>'ts' AS BIGINT)) AS DATE) AS dt, TRY_CAST(doc->'common'->>'uid' AS BIGINT) AS user_id
  FROM log_docs WHERE TRY_CAST(doc->>'ts' AS BIGINT) < 253402300800000 AND TRY_CAST(doc->'common'->>'uid' AS BIGINT) IS NOT NULL
), bought AS (
  SELECT DISTINCT CAST(create_time AS DATE) AS dt, user_id FROM orders WHERE user_id IS NOT NULL AND create_time IS NOT NULL
)
SELECT dt, count(s.user_id) AS visitors, count(b.user_id) AS buyers,
       count(*) FILTER (WHERE s.user_id IS NOT NULL AND b.user_id IS NOT NULL) AS visiting_buyers
FROM seen s FULL JOIN bought b USING (dt, user_id) GROUP BY dt
"""

ORDER_ARRIVAL_WINDOWS_SQL = KEYED_SQL + r"""
, named AS (
  SELECT epoch_ms(t.arrival_ts) AS ms, k.table_name = 'order_info' AS is_order, k.id, TRY_CAST(k.data->>'order_id' AS BIGINT) AS order_id
  FROM keyed k JOIN cdc_trade t USING (record_id) WHERE k.id IS NOT NULL AND k.table_name IN ('order_info', 'order_detail')
), placed AS (
  SELECT (ms // 8000 - back) * 8000 AS start_ms, is_order, id, order_id FROM named, (VALUES (0), (1), (2)) AS b(back)
  WHERE ms < (ms // 8000 - back) * 8000 + 20000
), counts AS (
  SELECT start_ms, count(DISTINCT id) FILTER (WHERE is_order) AS orders, count(DISTINCT id) FILTER (WHERE NOT is_order) AS lines
  FROM placed GROUP BY start_ms
), pairs AS (
  SELECT l.start_ms, count(DISTINCT (l.order_id, l.id)) AS pairs
  FROM placed l JOIN placed o ON o.is_order AND NOT l.is_order AND o.start_ms = l.start_ms AND o.id = l.order_id GROUP BY 1
)
SELECT to_timestamp(start_ms / 1000) AS window_start, orders, lines, coalesce(pairs, 0) AS pairs
FROM counts LEFT JOIN pairs USING (start_ms)
"""
