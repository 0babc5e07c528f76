"""Visits: a device's log lines grouped by pauses, and the last visit before an order.

One device or buyer may send a third of all lines, so nothing here sorts a whole
device or buyer.  Lines are first combined in short slots of time, before the
shuffle; what is then put in order is one row per slot, which the calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions import json as J
from martflow.functions import time as T
from martflow.operators import logs

# A pause this long or longer ends a visit.
DEFAULT_GAP_MINUTES = 30
# Orders look for their visit among the lines of the same slot first, then in earlier slots.
ORDER_SLOT_MS = 10 * T.MINUTE_MS


def _slot(ms: Column, width: int) -> Column:
    """Start of the slot of `width` milliseconds that holds `ms`."""
    return ms - F.pmod(ms, F.lit(width))


def device_lines(raw: DataFrame) -> DataFrame:
    """(mid, ts, is_launch, is_page, page_id, record_id): each different line of a known device once.

    Redelivered lines have the same text; the smallest record_id stands for them.
    """
    doc = F.col("doc")
    is_launch = J.present(doc, "$.start")
    is_page = ~is_launch & J.is_object(J.node(doc, "$.page"))
    lines = J.with_parsed(raw.select("record_id", "value")).select(
        logs.text_key("value").alias("text"), J.field(doc, "$.common.mid").alias("mid"), J.whole_number(doc, "$.ts").alias("ts"),
        is_launch.alias("is_launch"), is_page.alias("is_page"), F.when(is_page, J.field(doc, "$.page.page_id")).alias("page_id"), "record_id",
    )
    known = lines.where((F.col("mid") != "") & T.in_calendar_ms(F.col("ts")))
    # All else follows from the text, so it can be part of the key, and the aggregate holds only a number.
    keys = [c for c in known.columns if c != "record_id"]
    return known.groupBy(*keys).agg(F.min("record_id").alias("record_id")).drop("text")


def device_visits(lines: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """(mid, visit_start, visit_end, launches, pages, entry_page, exit_page) from `device_lines`.

    Lines in one slot as wide as the gap are always of one visit.  So each slot becomes one
    row, and only these are compared with the slot before.
    """
    gap = gap_minutes * T.MINUTE_MS
    page = F.when(F.col("is_page"), F.struct("ts", "record_id", "page_id"))
    slots = lines.groupBy("mid", _slot(F.col("ts"), gap).alias("slot")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count_if("is_launch").alias("launches"), F.count_if("is_page").alias("pages"),
        F.min(page).alias("entry"), F.max(page).alias("exit"),
    )
    in_order = Window.partitionBy("mid").orderBy("slot")
    pause = F.col("first_ts") - F.lag("last_ts").over(in_order)
    opened = slots.withColumn("opened", F.when(pause.isNull() | (pause >= gap), F.col("first_ts")))
    placed = opened.withColumn("start", F.last("opened", ignorenulls=True).over(in_order))
    return placed.groupBy("mid", "start").agg(
        F.max("last_ts").alias("end"), F.sum("launches").alias("launches"), F.sum("pages").alias("pages"),
        F.min("entry").alias("entry"), F.max("exit").alias("exit"),
    ).select(
        "mid", F.timestamp_millis("start").alias("visit_start"), F.timestamp_millis("end").alias("visit_end"),
        "launches", "pages", F.col("entry.page_id").alias("entry_page"), F.col("exit.page_id").alias("exit_page"),
    )


def user_lines(raw: DataFrame) -> DataFrame:
    """(user_id, ms, visit): where logged-in users were, one row per user and millisecond.

    Of lines at the same millisecond the one with the smallest record_id counts.
    """
    doc = F.col("doc")
    lines = J.with_parsed(raw.select("record_id", "value")).select(
        J.whole_number(doc, "$.common.uid").alias("user_id"), J.whole_number(doc, "$.ts").alias("ms"),
        F.struct("record_id", J.field(doc, "$.common.ch").alias("channel"), J.field(doc, "$.common.mid").alias("mid")).alias("line"),
    )
    first = lines.where(F.col("user_id").isNotNull() & T.in_calendar_ms(F.col("ms"))).groupBy("user_id", "ms").agg(F.min("line").alias("line"))
    return first.select("user_id", "ms", F.struct("ms", "line.channel", "line.mid").alias("visit"))


def order_timeline(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders and `user_lines` as rows (user_id, ms, slot, visit, placed) of one table."""
    placed = orders.select(
        "user_id", F.unix_millis("create_time").alias("ms"),
        F.struct(F.col("id").alias("order_id"), "final_total_amount").alias("placed"),
    )
    return lines.unionByName(placed, allowMissingColumns=True).withColumn("slot", _slot(F.col("ms"), ORDER_SLOT_MS))


def last_visits(timeline: DataFrame) -> DataFrame:
    """(order_id, user_id, final_total_amount, visit_time, channel, mid) for every order of a timeline.

    `timeline` is read three times, so store it first.  An order's visit is the buyer's last
    line in the order's own slot or, if there is none before the order, the last one of all
    earlier slots.  Orders without a buyer, a time or a visit keep their row.
    """
    is_order = F.col("placed").isNotNull()
    dated = timeline.where("user_id is not null and ms is not null")
    so_far = Window.partitionBy("user_id", "slot").orderBy("ms", is_order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_slot = dated.withColumn("seen", F.last("visit", ignorenulls=True).over(so_far)).where(is_order)
    slots = dated.groupBy("user_id", "slot").agg(F.max("visit").alias("visit"), F.count("placed").alias("orders"))
    earlier = Window.partitionBy("user_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    before = slots.withColumn("before", F.last("visit", ignorenulls=True).over(earlier)).where("orders > 0")
    found = in_slot.join(before.select("user_id", "slot", "before"), ["user_id", "slot"]).withColumn("visit", F.coalesce("seen", "before"))
    undated = timeline.where(is_order & (F.col("user_id").isNull() | F.col("ms").isNull()))
    columns = ["placed.order_id", "user_id", "placed.final_total_amount", F.timestamp_millis("visit.ms").alias("visit_time"), "visit.channel", "visit.mid"]
    return found.select(*columns).unionByName(undated.select(*columns))
