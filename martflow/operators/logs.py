"""Collector log lines: routing, launch validation and first launch per day.

A line is a JSON object.  Lines whose `start` key holds a non-null value
(an empty object counts) are launches and go to the launch stream; any other
parsed line is an event.  A launch is usable when `common.mid` is a
non-empty string and `ts` is a whole number of epoch milliseconds, written
plainly or quoted.  Copies of a line share its `record_id`; redelivered lines
come back with a new `record_id` but the same content.

The daily active device (DAU) table keeps, per UTC day and device, the launch
with the smallest `ts`, then the smallest `record_id`.  Copies and
redeliveries therefore never change the result, so no up-front de-duplication
shuffle is needed: all device-level aggregates are partial (map-side)
aggregates, which also keeps a device that sends a third of all lines from
landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions import json as J
from martflow.functions import time as T

# Launches that arrive this long or more after the start of their UTC day are
# not counted for that day.
DEFAULT_LATENESS_HOURS = 48

ROUTE_START = "start"
ROUTE_EVENT = "event"
ROUTE_REJECT = "reject"


def text_key(text: Column | str) -> Column:
    """A digest that stands for a line's text when lines with the same text are found."""
    return F.unhex(F.sha2(text, 256))


def parse_lines(raw: DataFrame, text_col: str = "value") -> DataFrame:
    """Adds `doc` (VARIANT of the line when it is a JSON object) and `route`."""
    return (
        J.with_parsed(raw, text_col, "doc")
        .withColumn(
            "route",
            F.when(F.col("doc").isNull(), ROUTE_REJECT)
            .when(J.present(F.col("doc"), "$.start"), ROUTE_START)
            .otherwise(ROUTE_EVENT),
        )
    )


def launch_fields(parsed: DataFrame) -> DataFrame:
    """Adds the fields a launch needs; rows keep their route."""
    doc = F.col("doc")
    common = J.node(doc, "$.common")
    return parsed.select(
        "*",
        J.is_object(common).alias("_has_common"),
        J.field(doc, "$.common.mid").alias("mid"),
        J.field(doc, "$.common.uid").alias("uid"),
        J.field(doc, "$.common.ar").alias("ar"),
        J.field(doc, "$.common.ch").alias("ch"),
        J.field(doc, "$.common.vc").alias("vc"),
        J.whole_number(doc, "$.ts").alias("ts"),
    )


def checked_lines(raw: DataFrame) -> DataFrame:
    """Every line reduced to what the launch job checks, parsed once.

    Columns: record_id, arrival_ts, is_null, route, has_common, mid, uid, ar,
    ch, vc, ts.  Narrow enough to store once and derive both the launches and
    the rejects from, instead of parsing the log twice.
    """
    lines = launch_fields(parse_lines(raw.select("record_id", "arrival_ts", "value")))
    return lines.select(
        "record_id", "arrival_ts", F.col("value").isNull().alias("is_null"), "route",
        F.col("_has_common").alias("has_common"), "mid", "uid", "ar", "ch", "vc", "ts",
    )


def reject_reason() -> Column:
    """First failing check of a launch line; null when the launch is usable."""
    return (
        F.when(F.col("is_null"), "null")
        .when(F.col("route") == ROUTE_REJECT, "unparseable")
        .when(~F.col("has_common"), "no_common")
        .when(F.col("mid").isNull() | (F.col("mid") == ""), "no_mid")
        .when(F.col("ts").isNull(), "bad_ts")
    )


def launches_from(checked: DataFrame, lateness_hours: int = DEFAULT_LATENESS_HOURS) -> DataFrame:
    """Usable launches of checked lines, with `dt` (UTC day of ts) and `late`."""
    # A mid read through `common` implies that `common` is an object.
    ok = checked.where((F.col("route") == ROUTE_START) & (F.col("mid") != "") & F.col("ts").isNotNull())
    limit_ms = T.day_start_ms(F.col("ts")) + F.lit(lateness_hours * T.HOUR_MS)
    out = ok.select(
        "record_id",
        "arrival_ts",
        "mid",
        "uid",
        "ar",
        "ch",
        "vc",
        "ts",
        T.epoch_ms_date(F.col("ts")).alias("dt"),
        (F.unix_millis(F.col("arrival_ts")) >= limit_ms).alias("late"),
    )
    # A ts beyond the calendar has no day to count for.
    return out.where(F.col("dt").isNotNull())


def launches(raw: DataFrame, lateness_hours: int = DEFAULT_LATENESS_HOURS) -> DataFrame:
    """Usable launch lines with `dt` (UTC day of ts) and `late`.

    Columns: record_id, arrival_ts, mid, uid, ar, ch, vc, ts, dt, late.
    Copies of a line are still present; every aggregate downstream is
    insensitive to them.
    """
    return launches_from(checked_lines(raw), lateness_hours)


def counted_launches(raw: DataFrame, lateness_hours: int = DEFAULT_LATENESS_HOURS) -> DataFrame:
    """Launches that count for their day (not late)."""
    return launches(raw, lateness_hours).where(~F.col("late")).drop("late")


def first_launch_times(counted: DataFrame) -> DataFrame:
    """(dt, mid, ts) of each device's first launch per day.

    A hash aggregate on a long; enough for totals and hourly counts, since
    launches tied on `ts` fall in the same hour.
    """
    return counted.groupBy("dt", "mid").agg(F.min("ts").alias("ts"))


def first_launches(counted: DataFrame) -> DataFrame:
    """One row per (dt, mid): the launch with the smallest ts, then record_id."""
    first = F.min(F.struct("ts", "record_id", "uid", "ar", "ch", "vc")).alias("f")
    return counted.groupBy("dt", "mid").agg(first).select("dt", "mid", "f.*")


def dau_rows(first: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flattens first launches into the daily device table layout (plus `keep`)."""
    ts = F.col("ts")
    return first.select(
        "dt",
        "mid",
        "uid",
        "ar",
        "ch",
        "vc",
        T.epoch_ms_hour(ts).alias("hr"),
        T.epoch_ms_minute(ts).alias("min"),
        T.epoch_ms_second(ts).alias("sec"),
        "ts",
        *keep,
    )


def rejects_from(checked: DataFrame) -> DataFrame:
    """Rejected lines among checked lines, one row per record_id, with the reason."""
    rejects = checked.where(F.col("route").isin(ROUTE_REJECT, ROUTE_START)).select(
        "record_id",
        reject_reason().alias("reason"),
        T.instant_date(F.col("arrival_ts")).alias("arrival_date"),
    )
    # Copies share record_id and content; keep one row per record_id.
    return (
        rejects.where(F.col("reason").isNotNull())
        .groupBy("record_id")
        .agg(F.min("reason").alias("reason"), F.min("arrival_date").alias("arrival_date"))
    )


def launch_rejects(raw: DataFrame) -> DataFrame:
    """Lines the launch job cannot use, one row per record_id, with the reason.

    Listed: null or unparseable lines, and launch lines (non-null `start`)
    failing a check.  Parsed lines without a launch are events, not rejects.
    """
    return rejects_from(checked_lines(raw))


def route_lines(raw: DataFrame) -> DataFrame:
    """Collector routing: one row per record_id with its arrival day and route.

    Keeps the raw text unchanged in `value` for the archive and the topics.
    """
    lines = raw.select("record_id", "arrival_ts", "value").dropDuplicates(["record_id"])
    parsed = parse_lines(lines)
    return parsed.select(
        "record_id",
        T.instant_date(F.col("arrival_ts")).alias("ingest_date"),
        "route",
        "value",
    )


def event_parts(raw: DataFrame) -> DataFrame:
    """Event lines as one row per part: record_id, kind, pos, mid, uid, page_id, item, detail, ts.

    Parts are the page viewed, each item displayed, each action and an error.  Elements of a
    list that are no objects are skipped but counted in `pos`.  Copies of a line give its
    parts once; they are dropped after flattening, so no text is shuffled.
    """
    doc, text = F.col("doc"), F.lit(None).cast("string")
    ts = J.whole_number(doc, "$.ts")

    def part(kind: str, pos: Column, item: Column, detail: Column, when: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), pos.cast("int").alias("pos"), item.alias("item"), detail.alias("detail"), when.alias("ts"))

    def single(path: str, kind: str, detail: Column) -> Column:
        return F.array(F.when(J.is_object(J.node(doc, path)), part(kind, F.lit(0), text, detail, ts)))

    def listed(path: str, make) -> Column:
        found = F.coalesce(J.field(doc, path, "array<variant>"), F.array().cast("array<variant>"))
        return F.transform(found, lambda one, i: F.when(J.is_object(one), make(one, i)))

    parts = F.concat(
        single("$.page", "page", text),
        single("$.err", "error", J.field(doc, "$.err.code")),
        listed("$.displays", lambda one, i: part("display", i, J.field(one, "$.item"), text, ts)),
        listed("$.actions", lambda one, i: part("action", i, J.field(one, "$.item"), J.field(one, "$.action_id"), J.whole_number(one, "$.ts"))),
    )
    events = parse_lines(raw.select("record_id", "value")).where(F.col("route") == ROUTE_EVENT)
    flat = events.select(
        "record_id", J.field(doc, "$.common.mid").alias("mid"), J.field(doc, "$.common.uid").alias("uid"),
        J.field(doc, "$.page.page_id").alias("page_id"), F.explode(F.filter(parts, lambda p: p.isNotNull())).alias("part"),
    )
    columns = ["record_id", "part.kind", "part.pos", "mid", "uid", "page_id", "part.item", "part.detail", "part.ts"]
    return flat.select(*columns).dropDuplicates(["record_id", "kind", "pos"])


def visits(raw: DataFrame) -> DataFrame:
    """(dt, user_id) of every line of a logged-in user, launch or not, however late."""
    lines = J.with_parsed(raw.select("value"), "value", "doc")
    seen = lines.select(T.epoch_ms_date(J.whole_number(F.col("doc"), "$.ts")).alias("dt"), J.whole_number(F.col("doc"), "$.common.uid").alias("user_id"))
    return seen.where("dt is not null and user_id is not null")
