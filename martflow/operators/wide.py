"""The wide order-line table: enriched orders joined with enriched lines.

One row per line whose order is known.  The stream version only joins lines
created within a tolerance of their order (20 s by default, inclusive); the
batch rebuild joins every line.  The amount paid is allocated over the lines
that joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.operators.allocation import allocate

WIDE_COLUMNS = [
    "order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id", "sku_price", "sku_num",
    "sku_name", "benefit_reduce_amount", "feight_fee", "original_total_amount", "final_total_amount",
    "final_detail_amount", "if_first_order", "province_name", "province_area_code", "user_age_group",
    "user_gender", "dt", "spu_id", "tm_id", "category3_id", "spu_name", "tm_name", "category3_name",
]

DEFAULT_TOLERANCE_SECONDS = 20


def within(line_time: Column, order_time: Column, seconds: int) -> Column:
    """Line created no more than `seconds` before or after its order."""
    lo = order_time - F.make_interval(secs=F.lit(seconds))
    hi = order_time + F.make_interval(secs=F.lit(seconds))
    return line_time.between(lo, hi)


def join_order_lines(dwd_orders: DataFrame, dwd_lines: DataFrame, tolerance_seconds: int | None = None) -> DataFrame:
    """Pairs (order, line) on the order id, optionally within a time tolerance.

    Returns the order's columns prefixed `o_` and the line's prefixed `l_`.
    """
    o = dwd_orders.select([F.col(c).alias(f"o_{c}") for c in dwd_orders.columns])
    l = dwd_lines.select([F.col(c).alias(f"l_{c}") for c in dwd_lines.columns])
    cond = F.col("l_order_id") == F.col("o_id")
    if tolerance_seconds is not None:
        cond = cond & within(F.col("l_create_time"), F.col("o_create_time"), tolerance_seconds)
    return l.join(o, cond, "inner")


def project_wide(pairs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The wide columns from joined (order, line) pairs, before allocation (plus `keep`)."""
    return pairs.select(
        *keep,
        F.col("l_id").alias("order_detail_id"),
        F.col("o_id").alias("order_id"),
        F.col("o_order_status").alias("order_status"),
        F.col("o_create_time").alias("create_time"),
        F.col("o_user_id").alias("user_id"),
        F.col("l_sku_id").alias("sku_id"),
        F.col("l_order_price").alias("sku_price"),
        F.col("l_sku_num").alias("sku_num"),
        F.col("l_sku_name").alias("sku_name"),
        F.col("o_benefit_reduce_amount").alias("benefit_reduce_amount"),
        F.col("o_feight_fee").alias("feight_fee"),
        F.col("o_original_total_amount").alias("original_total_amount"),
        F.col("o_final_total_amount").alias("final_total_amount"),
        F.col("o_if_first_order").alias("if_first_order"),
        F.col("o_province_name").alias("province_name"),
        F.col("o_province_area_code").alias("province_area_code"),
        F.col("o_user_age_group").alias("user_age_group"),
        F.col("o_user_gender").alias("user_gender"),
        F.col("o_create_date").alias("dt"),
        F.col("l_spu_id").alias("spu_id"),
        F.col("l_tm_id").alias("tm_id"),
        F.col("l_category3_id").alias("category3_id"),
        F.col("l_spu_name").alias("spu_name"),
        F.col("l_tm_name").alias("tm_name"),
        F.col("l_category3_name").alias("category3_name"),
    )


def wide_rows(dwd_orders: DataFrame, dwd_lines: DataFrame, tolerance_seconds: int | None = None) -> DataFrame:
    """Wide rows with final_detail_amount allocated over the joined lines."""
    rows = project_wide(join_order_lines(dwd_orders, dwd_lines, tolerance_seconds))
    allocated = allocate(rows, price_col="sku_price")
    return allocated.select(*WIDE_COLUMNS)
