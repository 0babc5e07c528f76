"""Current-state dimensions from change rows.

Each dimension is the current version of every key of one source table,
projected to typed columns.  The SKU dimension is denormalised with the
names of its trademark, third-level category and SPU, so an order line needs
a single lookup.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.functions import json as J
from martflow.functions import labels as L
from martflow.functions import time as T
from martflow.operators import cdc, joins

DIMENSION_COLUMNS = {
    "base_province": ["id", "name", "area_code", "iso_code"],
    "user_info": ["id", "user_level", "birthday", "gender", "age_group", "gender_name"],
    "base_trademark": ["id", "tm_name"],
    "base_category3": ["id", "name", "category2_id"],
    "spu_info": ["id", "spu_name"],
    "sku_info": [
        "id", "spu_id", "price", "sku_name", "tm_id", "category3_id", "create_time",
        "tm_name", "category3_name", "spu_name",
    ],
}


def current_rows(env: DataFrame, tables=None) -> DataFrame:
    """Current version of every key of the given (or all) tables."""
    rows = cdc.table_rows(env)
    if tables is not None:
        rows = rows.where(F.col("table_name").isin(*tables))
    return cdc.current_versions(rows)


def _of(cur: DataFrame, table: str) -> DataFrame:
    return cur.where(F.col("table_name") == table)


def province(cur: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Provinces from current rows, with the columns of those rows in `keep`; so for the other dimensions."""
    d = F.col("data")
    return _of(cur, "base_province").select(
        "id",
        J.field(d, "$.name").alias("name"),
        J.field(d, "$.area_code").alias("area_code"),
        J.field(d, "$.iso_code").alias("iso_code"),
        *keep,
    )


def user_fields(d: Column) -> list[Column]:
    """Typed fields of a user's row."""
    return [
        J.field(d, "$.user_level").alias("user_level"),
        L.birthday_date(J.field(d, "$.birthday")).alias("birthday"),
        J.field(d, "$.gender").alias("gender"),
    ]


def labelled_users(users: DataFrame, as_of: _dt.date | str = L.DEFAULT_AS_OF, keep: Sequence[str] = ()) -> DataFrame:
    """The user dimension from typed users: age group on the day `as_of`, and gender label."""
    return users.select(
        "id", "user_level", "birthday", "gender",
        L.age_group(F.col("birthday"), as_of).alias("age_group"),
        L.gender_label(F.col("gender")).alias("gender_name"),
        *keep,
    )


def user(cur: DataFrame, as_of: _dt.date | str = L.DEFAULT_AS_OF, keep: Sequence[str] = ()) -> DataFrame:
    return labelled_users(_of(cur, "user_info").select("id", *user_fields(F.col("data")), *keep), as_of, keep)


def user_history(env: DataFrame) -> DataFrame:
    """(id, user_level, birthday, gender, valid_from, valid_to): what held for a user, and when.

    Versions that agree in all three fields make one period.  A user has at most one version
    a second after the first aggregate, so even one who changes all the time is a small group.
    """
    d, fields = F.col("data"), ["user_level", "birthday", "gender"]
    versions = cdc.table_rows(env, "user_info").select("id", "env_ts", F.struct("record_id", *user_fields(d)).alias("v"))
    dated = versions.where(T.in_calendar_ms(F.col("env_ts") * 1000))
    last = dated.groupBy("id", "env_ts").agg(F.max_by("v", "v.record_id").alias("v"))
    rows = last.select("id", "env_ts", F.struct(*[f"v.{f}" for f in fields]).alias("state"))
    in_order = Window.partitionBy("id").orderBy("env_ts")
    changed = rows.withColumn("before", F.lag("state").over(in_order)).where(~F.col("state").eqNullSafe(F.col("before")))
    start = F.timestamp_seconds("env_ts")
    return changed.select("id", "state.*", start.alias("valid_from"), F.lead(start).over(in_order).alias("valid_to"))


def trademark(cur: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return _of(cur, "base_trademark").select("id", J.field(F.col("data"), "$.tm_name").alias("tm_name"), *keep)


def category3(cur: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    d = F.col("data")
    return _of(cur, "base_category3").select(
        "id", J.field(d, "$.name").alias("name"), J.whole_number(d, "$.category2_id").alias("category2_id"), *keep
    )


def spu(cur: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return _of(cur, "spu_info").select("id", J.field(F.col("data"), "$.spu_name").alias("spu_name"), *keep)


def sku_base(cur: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    d = F.col("data")
    return _of(cur, "sku_info").select(
        "id",
        J.whole_number(d, "$.spu_id").alias("spu_id"),
        J.money(d, "$.price").alias("price"),
        J.field(d, "$.sku_name").alias("sku_name"),
        J.whole_number(d, "$.tm_id").alias("tm_id"),
        J.whole_number(d, "$.category3_id").alias("category3_id"),
        T.utc_wall_clock(J.field(d, "$.create_time")).alias("create_time"),
        *keep,
    )


def sku(cur: DataFrame, sizes: dict[str, int] | None = None) -> DataFrame:
    """SKU rows with trademark, category and SPU names; misses give nulls."""
    return named_skus(sku_base(cur), trademark(cur), category3(cur), spu(cur), sizes or {})


def named_skus(skus: DataFrame, trademarks: DataFrame, categories: DataFrame, spus: DataFrame,
               sizes: dict[str, int]) -> DataFrame:
    """SKUs with the names that the three name tables hold; `sizes` are those tables' row counts."""
    tm = trademarks.select(F.col("id").alias("tm_id"), "tm_name")
    c3 = categories.select(F.col("id").alias("category3_id"), F.col("name").alias("category3_name"))
    sp = spus.select(F.col("id").alias("spu_id"), "spu_name")
    out = skus
    out = joins.lookup(out, tm, "tm_id", sizes.get("base_trademark"))
    out = joins.lookup(out, c3, "category3_id", sizes.get("base_category3"))
    out = joins.lookup(out, sp, "spu_id", sizes.get("spu_info"))
    return out.select(*DIMENSION_COLUMNS["sku_info"])


class DimensionSnapshot:
    """Current rows of the dimension tables, materialised once.

    The current rows are checkpointed into the shared checkpoint folder, so
    every dimension built from them reads the stored snapshot instead of
    re-parsing the change stream, and the lineage stays short.  Table sizes
    are counted from the snapshot once and decide which lookups broadcast.
    """

    def __init__(self, spark: SparkSession, env: DataFrame, tables=None):
        from martflow.sources.tables import shared_root

        shared_root(spark)  # makes sure a checkpoint folder is set
        self.cur = current_rows(env, tables).checkpoint(eager=True)
        self.sizes = {r["table_name"]: r["count"] for r in self.cur.groupBy("table_name").count().collect()}

    def province(self) -> DataFrame:
        return province(self.cur)

    def user(self, as_of: _dt.date | str = L.DEFAULT_AS_OF) -> DataFrame:
        return user(self.cur, as_of)

    def trademark(self) -> DataFrame:
        return trademark(self.cur)

    def category3(self) -> DataFrame:
        return category3(self.cur)

    def spu(self) -> DataFrame:
        return spu(self.cur)

    def sku(self) -> DataFrame:
        return sku(self.cur, self.sizes)

    def size(self, table: str) -> int:
        return self.sizes.get(table, 0)
