"""What happens to each SKU: shown, chosen, ordered, and ordered together with others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions import json as J
from martflow.functions import time as T
from martflow.operators import logs

# Kind of displayed item that is a SKU.
SKU_ITEM = "sku_id"
# Actions counted per SKU.
CART_ADD, FAVOR_ADD = "cart_add", "favor_add"
DISPLAY = "display"
DEFAULT_PARTNERS = 10


def sku_interest(raw: DataFrame) -> DataFrame:
    """(dt, sku_id, displays, cart_adds, favors) from the log's event lines.

    Lines with the same text count once.  Only a digest of the text and the dated SKUs of the
    line are shuffled for that, and lines without any are not.
    """
    doc = F.col("doc")

    def touched(path: str, kind, ms) -> Column:
        listed = F.coalesce(J.field(doc, path, "array<variant>"), F.array().cast("array<variant>"))
        return F.transform(listed, lambda one: F.struct(
            T.epoch_ms_date(ms(one)).alias("dt"), J.whole_number(one, "$.item").alias("sku_id"), kind(one).alias("kind")))

    shown = touched("$.displays", lambda one: F.when(J.field(one, "$.item_type") == SKU_ITEM, DISPLAY), lambda one: J.whole_number(doc, "$.ts"))
    chosen = touched("$.actions", lambda one: J.field(one, "$.action_id"), lambda one: J.whole_number(one, "$.ts"))
    usable = F.filter(F.concat(shown, chosen), lambda t: t["dt"].isNotNull() & t["sku_id"].isNotNull() & t["kind"].isin(DISPLAY, CART_ADD, FAVOR_ADD))
    events = logs.parse_lines(raw.select("value")).where(F.col("route") == logs.ROUTE_EVENT)
    # The explode of one element keeps the filter from working out the list a second time.
    lines = events.select(logs.text_key("value").alias("text"), F.explode(F.array(usable)).alias("touched")).where(F.size("touched") > 0)
    each = lines.distinct().select(F.explode("touched").alias("t")).select("t.*")
    return each.groupBy("dt", "sku_id").agg(
        F.count_if(F.col("kind") == DISPLAY).alias("displays"),
        F.count_if(F.col("kind") == CART_ADD).alias("cart_adds"),
        F.count_if(F.col("kind") == FAVOR_ADD).alias("favors"),
    )


def sku_orders(lines: DataFrame) -> DataFrame:
    """(dt, sku_id, orders, units) from typed order lines, by the day a line was created."""
    dated = lines.select(T.instant_date(F.col("create_time")).alias("dt"), "sku_id", "order_id", "sku_num").where("dt is not null and sku_id is not null")
    per_order = dated.groupBy("dt", "sku_id", "order_id").agg(F.sum("sku_num").alias("units"))
    return per_order.groupBy("dt", "sku_id").agg(F.count("order_id").alias("orders"), F.sum("units").alias("units"))


def sku_funnel(interest: DataFrame, ordered: DataFrame) -> DataFrame:
    """Both sides in one row per day and SKU; what one side lacks is 0."""
    counts = ["displays", "cart_adds", "favors", "orders", "units"]
    both = interest.unionByName(ordered, allowMissingColumns=True)
    return both.groupBy("dt", "sku_id").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def bought_together(lines: DataFrame, partners: int = DEFAULT_PARTNERS) -> DataFrame:
    """(sku_id, rank, other_sku_id, orders): the SKUs most often in the same order.

    An order's different SKUs are at most the whole catalogue, so they fit in one row.  Each
    pair is counted in one direction, before and after the shuffle, and turned round
    only once it is counted.
    """
    known = lines.where("order_id is not null and sku_id is not null")
    baskets = known.groupBy("order_id").agg(F.sort_array(F.collect_set("sku_id")).alias("skus")).where(F.size("skus") > 1)
    firsts = baskets.select("skus", F.posexplode("skus").alias("at", "sku_id"))
    pairs = firsts.select("sku_id", F.explode(F.slice("skus", F.col("at") + 2, F.size("skus"))).alias("other_sku_id"))
    counted = pairs.groupBy("sku_id", "other_sku_id").agg(F.count(F.lit(1)).alias("orders"))
    ways = F.array(F.struct("sku_id", "other_sku_id"), F.struct(F.col("other_sku_id").alias("sku_id"), F.col("sku_id").alias("other_sku_id")))
    both = counted.select("orders", F.inline(ways))
    best = Window.partitionBy("sku_id").orderBy(F.desc("orders"), "other_sku_id")
    return both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= partners).select("sku_id", "rank", "other_sku_id", "orders")
