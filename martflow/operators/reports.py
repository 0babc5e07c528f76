"""Daily active device reports over counted launches.

Every report is a chain of partial (map-side) aggregates, so a device that
sends a large share of all launches is combined inside each input task
before anything is shuffled.  Report outputs are small: at most one row per
day and hour, or per day and device attribute.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions import labels as L
from martflow.functions import time as T

DEFAULT_REPORT_DATE = _dt.date(2025, 3, 10)


def dau_total(first_times: DataFrame) -> DataFrame:
    """(dt, dau): distinct devices per day."""
    return first_times.groupBy("dt").agg(F.count(F.lit(1)).alias("dau"))


def dau_by_hour(first_times: DataFrame) -> DataFrame:
    """(dt, hr, dau): devices by the UTC hour of their first launch that day."""
    return (
        first_times.select("dt", T.epoch_ms_hour(F.col("ts")).alias("hr"))
        .groupBy("dt", "hr")
        .agg(F.count(F.lit(1)).alias("dau"))
    )


def dau_by_area_channel(first: DataFrame) -> DataFrame:
    """(dt, ar, ch, vc, dau) from each device's first launch; nulls are groups."""
    return first.groupBy("dt", "ar", "ch", "vc").agg(F.count(F.lit(1)).alias("dau"))


def hour_compare(first_times: DataFrame, date: _dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """(hr, today, yesterday): hourly first launches on `date` and the day before."""
    d = F.lit(date).cast("date")
    days = first_times.where(F.col("dt").isin(d, T.previous_day(d)))
    hourly = days.select(T.epoch_ms_hour(F.col("ts")).alias("hr"), (F.col("dt") == d).alias("is_today"))
    return hourly.groupBy("hr").agg(
        F.count_if(F.col("is_today")).alias("today"),
        F.count_if(~F.col("is_today")).alias("yesterday"),
    )


def device_first_days(counted: DataFrame) -> DataFrame:
    """(mid, first_dt): the earliest day each device has a counted launch."""
    return counted.groupBy("mid").agg(F.min("dt").alias("first_dt"))


def new_devices(counted: DataFrame) -> DataFrame:
    """(dt, new_devices): devices whose earliest counted launch is that day."""
    return (
        device_first_days(counted)
        .groupBy(F.col("first_dt").alias("dt"))
        .agg(F.count(F.lit(1)).alias("new_devices"))
    )


def realtime_totals(counted: DataFrame, date: _dt.date | str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Two rows (id, name, value): active devices on `date` and new devices on it.

    One aggregate per device, then one global aggregate; a missing total is 0.
    """
    d = F.lit(date).cast("date")
    per_device = counted.groupBy("mid").agg(
        F.min("dt").alias("first_dt"),
        F.bool_or(F.col("dt") == d).alias("active"),
    )
    totals = per_device.agg(
        F.count_if(F.col("active")).cast("bigint").alias("dau"),
        F.count_if(F.col("first_dt") == d).cast("bigint").alias("new_mid"),
    )
    rows = F.array(
        F.struct(F.lit("dau").alias("id"), F.lit(L.TOTAL_DAU_NAME).alias("name"), F.coalesce("dau", F.lit(0)).alias("value")),
        F.struct(F.lit("new_mid").alias("id"), F.lit(L.TOTAL_NEW_MID_NAME).alias("name"), F.coalesce("new_mid", F.lit(0)).alias("value")),
    )
    return totals.select(F.inline(rows))


def late_launch_audit(all_launches: DataFrame) -> DataFrame:
    """(dt, late_launches, late_devices) for days with at least one late launch.

    late_launches counts late lines once per record_id; late_devices counts
    devices whose only launches that day were late.
    """
    per_device = all_launches.groupBy("dt", "mid").agg(
        F.count_distinct(F.when(F.col("late"), F.col("record_id"))).alias("late_lines"),
        F.bool_or(~F.col("late")).alias("counted"),
    )
    per_day = per_device.groupBy("dt").agg(
        F.sum("late_lines").cast("bigint").alias("late_launches"),
        F.count_if((F.col("late_lines") > 0) & ~F.col("counted")).cast("bigint").alias("late_devices"),
    )
    return per_day.where(F.col("late_launches") > 0)


def dau_estimate(counted: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(dt, dau_estimate): HyperLogLog++ distinct devices per day.

    The sketch is merged map-side, so the shuffle carries one small sketch per
    day and task whatever the number of devices.
    """
    return counted.groupBy("dt").agg(F.approx_count_distinct("mid", rsd).cast("double").alias("dau_estimate"))


def day_report(day: DataFrame) -> DataFrame:
    """(hr, dau) of one day's rows of the DAU table: per hour of first launch, and 'all'."""
    hours = day.groupBy("hr").agg(F.count(F.lit(1)).alias("dau"))
    return hours.unionByName(day.agg(F.count(F.lit(1)).alias("dau")).withColumn("hr", F.lit("all")))


# Days that one number holds as bits.
DAYS_PER_PART = 64


def retention(counted: DataFrame) -> DataFrame:
    """(first_dt, day_n, devices): how many of each day's new devices launch again n days later.

    A device's active days are bits of a few numbers, which partial aggregates merge, so
    a device with very many launches is no task's burden and no join is needed.
    """
    day = F.unix_date("dt")
    part = F.floor(day / DAYS_PER_PART)
    bit = F.pmod(day, F.lit(DAYS_PER_PART))
    parts = counted.groupBy("mid", part.alias("part")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("days"))
    held = parts.groupBy("mid").agg(F.collect_list(F.struct("part", "days")).alias("parts"))
    bits = F.sequence(F.lit(0), F.lit(DAYS_PER_PART - 1))
    active = F.flatten(F.transform("parts", lambda p: F.transform(
        F.filter(bits, lambda i: F.call_function("getbit", p["days"], i) == 1), lambda i: (p["part"] * DAYS_PER_PART + i).cast("int"))))
    per_day = held.select(active.alias("days")).select(F.array_min("days").alias("first"), F.explode("days").alias("day"))
    return per_day.groupBy(F.date_from_unix_date("first").alias("first_dt"), (F.col("day") - F.col("first")).alias("day_n")).agg(F.count(F.lit(1)).alias("devices"))
