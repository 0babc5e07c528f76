"""Orders and order lines: typed first versions, first-order flag, enrichment.

Orders, lines and users come from the same change stream.  Each order and
line id takes its first version (smallest envelope ts, then record_id) and
each user its current one.  A job names the tables it needs; their rows are
typed first and then versioned in one aggregate, so that only typed fields
of those tables are shuffled.

The first-order flag is computed without gathering a buyer's orders: an
aggregate per user (combined map-side, so a buyer with a third of all orders
is no straggler) yields the id of each user's first order, and orders are
then matched to those ids on the order id, which is unique and so never
skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions import json as J
from martflow.functions import time as T
from martflow.functions.money import MONEY
from martflow.operators import cdc, dims, joins

ORDER_COLUMNS = [
    "id", "province_id", "order_status", "user_id", "final_total_amount", "benefit_reduce_amount",
    "original_total_amount", "feight_fee", "expire_time", "create_time", "operate_time",
]
LINE_COLUMNS = ["id", "order_id", "sku_id", "order_price", "sku_num", "sku_name", "create_time"]
DWD_ORDER_COLUMNS = ORDER_COLUMNS + [
    "create_date", "create_hour", "if_first_order", "province_name", "province_area_code",
    "province_iso_code", "user_age_group", "user_gender",
]
DWD_LINE_COLUMNS = LINE_COLUMNS + ["spu_id", "tm_id", "category3_id", "spu_name", "tm_name", "category3_name"]


def order_fields(d: Column) -> list[Column]:
    """Typed fields of an order's row."""
    return [
        J.whole_number(d, "$.province_id").alias("province_id"),
        J.field(d, "$.order_status").alias("order_status"),
        J.whole_number(d, "$.user_id").alias("user_id"),
        J.money(d, "$.final_total_amount").alias("final_total_amount"),
        J.money(d, "$.benefit_reduce_amount").alias("benefit_reduce_amount"),
        J.money(d, "$.original_total_amount").alias("original_total_amount"),
        J.money(d, "$.feight_fee").alias("feight_fee"),
        T.utc_wall_clock(J.field(d, "$.expire_time")).alias("expire_time"),
        T.utc_wall_clock(J.field(d, "$.create_time")).alias("create_time"),
        T.utc_wall_clock(J.field(d, "$.operate_time")).alias("operate_time"),
    ]


def line_fields(d: Column) -> list[Column]:
    """Typed fields of an order line's row."""
    return [
        J.whole_number(d, "$.order_id").alias("order_id"),
        J.whole_number(d, "$.sku_id").alias("sku_id"),
        J.money(d, "$.order_price").alias("order_price"),
        J.whole_number(d, "$.sku_num").alias("sku_num"),
        J.field(d, "$.sku_name").alias("sku_name"),
        T.utc_wall_clock(J.field(d, "$.create_time")).alias("create_time"),
    ]


def payment_fields(d: Column) -> list[Column]:
    """Typed fields of a payment's row."""
    return [J.whole_number(d, "$.order_id").alias("order_id"), J.money(d, "$.total_amount").alias("total_amount")]


FIELDS = {"order_info": order_fields, "order_detail": line_fields, "user_info": dims.user_fields, "payment_info": payment_fields}


def typed_orders(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return rows.where(F.col("table_name") == "order_info").select("id", *keep, *order_fields(F.col("data")))


def typed_lines(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return rows.where(F.col("table_name") == "order_detail").select("id", *keep, *line_fields(F.col("data")))


VERSION_ORDER = ("turn_ts", "turn_id")


def used_versions(env: DataFrame, tables: Sequence[str] = ("order_info", "order_detail", "user_info")) -> DataFrame:
    """One typed version per key of `tables`: the first of orders and lines, the current of users.

    Columns: table_name, id, one struct of typed fields per table, null in other tables' rows,
    and those of VERSION_ORDER, by which the smallest of several such versions is the one to use.
    """
    rows = cdc.table_rows(env).where(F.col("table_name").isin(*tables))
    typed = [F.when(F.col("table_name") == t, F.struct(*FIELDS[t](F.col("data")))).alias(t) for t in tables]
    key = cdc.first_or_current_key(F.col("table_name") == "user_info")
    turns = [key[f"col{i + 2}"].alias(name) for i, name in enumerate(VERSION_ORDER)]
    return (
        rows.groupBy("table_name", "id").agg(F.min_by(F.struct(*typed, *turns), key).alias("v"))
        .select("table_name", "id", "v.*")
    )


def versions_of(versions: DataFrame, table: str) -> DataFrame:
    """One table's rows of `used_versions`: its key and its typed fields."""
    return versions.where(F.col("table_name") == table).select("id", f"{table}.*")


def first_order_ids(orders: DataFrame) -> DataFrame:
    """(user_id, first_order_id, first_order_time): each buyer's earliest order by create_time, then id."""
    first = F.min(F.struct(F.col("create_time").isNull(), F.col("create_time"), F.col("id")))
    return (
        orders.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(first.alias("f"))
        .select("user_id", F.col("f.id").alias("first_order_id"), F.col("f.create_time").alias("first_order_time"))
    )


def flag_first_orders(orders: DataFrame, firsts: DataFrame | None = None) -> DataFrame:
    """Adds if_first_order: '1' for each buyer's first order, else '0'."""
    firsts = first_order_ids(orders) if firsts is None else firsts
    marks = firsts.select(F.col("first_order_id").alias("id"), F.lit("1").alias("if_first_order"))
    return orders.join(marks, "id", "left").withColumn("if_first_order", F.coalesce("if_first_order", F.lit("0")))


def user_status(firsts: DataFrame) -> DataFrame:
    """(user_id, if_consumed, first_order_id, first_order_time): the buyer-status table."""
    return firsts.select("user_id", F.lit("1").alias("if_consumed"), "first_order_id", "first_order_time")


# How the buyer-status table picks among a buyer's first orders of several batches.
STATUS_ORDER = ("first_order_time", "first_order_id")


def with_time_parts(orders: DataFrame) -> DataFrame:
    ct = F.col("create_time")
    return orders.withColumn("create_date", T.instant_date(ct)).withColumn("create_hour", T.instant_hour(ct))


def enrich_orders(typed: DataFrame, province: DataFrame, user: DataFrame,
                  province_rows: int | None = None, user_rows: int | None = None) -> DataFrame:
    """dwd_order_info columns: time parts, province and user attributes.

    `typed` may or may not carry if_first_order yet; the result keeps the
    dwd_order_info columns it has, plus the enrichment.
    """
    prov = province.select(
        F.col("id").alias("province_id"),
        F.col("name").alias("province_name"),
        F.col("area_code").alias("province_area_code"),
        F.col("iso_code").alias("province_iso_code"),
    )
    usr = user.select(
        F.col("id").alias("user_id"),
        F.col("age_group").alias("user_age_group"),
        F.col("gender_name").alias("user_gender"),
    )
    out = with_time_parts(typed)
    out = joins.lookup(out, prov, "province_id", province_rows)
    out = joins.lookup(out, usr, "user_id", user_rows)
    return out.select(*[c for c in DWD_ORDER_COLUMNS if c in out.columns])


def enrich_lines(lines: DataFrame, sku: DataFrame, sku_rows: int | None = None) -> DataFrame:
    """dwd_order_detail rows: SPU, trademark and category ids and names by sku_id.

    The line keeps its own sku_name and price; a missing SKU leaves nulls.
    """
    s = sku.select(
        F.col("id").alias("sku_id"), "spu_id", "tm_id", "category3_id", "spu_name", "tm_name", "category3_name"
    )
    return joins.lookup(lines, s, "sku_id", sku_rows).select(*DWD_LINE_COLUMNS)


def line_amounts(lines: DataFrame) -> DataFrame:
    """(order_id, lines_amount): sum of price x quantity per order."""
    return lines.groupBy("order_id").agg(
        F.sum((F.col("order_price") * F.col("sku_num")).try_cast(MONEY)).try_cast(MONEY).alias("lines_amount")
    )


def reconcile_payments(versions: DataFrame) -> DataFrame:
    """(order_id, due, payments, received, state) from first versions of orders and payments.

    Both sides go into one aggregate by order, so an order without a payment and a payment
    without an order keep their row.
    """
    is_order = F.col("table_name") == "order_info"
    amount = lambda c: F.coalesce(c, F.lit(0)).try_cast(MONEY)
    rows = versions.select(
        F.when(is_order, F.col("id")).otherwise(F.col("payment_info.order_id")).alias("order_id"),
        F.when(is_order, amount(F.col("order_info.final_total_amount"))).alias("due"),
        F.when(~is_order, amount(F.col("payment_info.total_amount"))).alias("paid"),
    )
    summed = rows.where("order_id is not null").groupBy("order_id").agg(
        F.max("due").alias("due"), F.count("paid").alias("payments"), amount(F.sum("paid")).alias("received"))
    state = (
        F.when(F.col("due").isNull(), "no_order").when(F.col("payments") == 0, "unpaid")
        .when(F.col("received") == F.col("due"), "paid").when(F.col("received") < F.col("due"), "short").otherwise("over")
    )
    return summed.withColumn("state", state)


def visits_and_orders(visits: DataFrame, orders: DataFrame) -> DataFrame:
    """(dt, visitors, buyers, visiting_buyers) from rows (dt, user_id) of both sides.

    Users are numbered densely, so a day's users are bitmaps, merged before the shuffle;
    who is on both sides is the bits that both have.
    """
    sides = visits.withColumn("bought", F.lit(False)).unionByName(orders.withColumn("bought", F.lit(True)))
    users = F.bitmap_construct_agg(F.bitmap_bit_position("user_id")).alias("users")
    held = sides.groupBy("dt", F.bitmap_bucket_number("user_id").alias("bucket"), "bought").agg(users)
    per_bucket = held.groupBy("dt", "bucket").agg(
        F.sum(F.when(~F.col("bought"), F.bitmap_count("users"))).alias("visitors"),
        F.sum(F.when(F.col("bought"), F.bitmap_count("users"))).alias("buyers"),
        F.when(F.count(F.lit(1)) == 2, F.bitmap_count(F.bitmap_and_agg("users"))).alias("both"),
    )
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return per_bucket.groupBy("dt").agg(total("visitors").alias("visitors"), total("buyers").alias("buyers"), total("both").alias("visiting_buyers"))
