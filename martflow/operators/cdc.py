"""Change-data-capture envelopes: parsing, routing, rejects and row versions.

Two envelope formats arrive as JSON text:

* Maxwell style: one row per message, lower-case `type`, `data` an object,
  `ts` in seconds.
* Canal style: upper-case `type`, `data` an array of row objects whose
  values are all strings.

A message is parsed once into a VARIANT.  Routing keeps row-bearing types
and sends each row to the topic `ods_<table>`.  Versions of a row are
ordered by envelope `ts`, then `record_id` (its position in the topic); the
first and current version of every key are taken with an aggregate, which
combines map-side so a frequently updated key never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions import json as J

# Maxwell operations that carry a row to route.
ROW_TYPES = ("insert", "update", "bootstrap-insert")
# Canal operations routed by default.
CANAL_ROW_TYPES = ("INSERT",)

FACT_TABLES = ("order_info", "order_detail")
DIMENSION_TABLES = ("base_province", "user_info", "sku_info", "base_trademark", "base_category3", "spu_info")

# Key column of each source table's rows, where it is not `id`.
KEY_FIELDS = {"base_trademark": "tm_id"}

TOPIC_PREFIX = "ods_"


def parse_envelopes(raw: DataFrame) -> DataFrame:
    """Adds doc, table_name, type (only when JSON strings), data and env_ts."""
    parsed = J.with_parsed(raw, "value", "doc")
    d = F.col("doc")
    table_node = J.node(d, "$.table")
    type_node = J.node(d, "$.type")
    return parsed.select(
        "*",
        F.when(J.is_string(table_node), J.field(d, "$.table")).alias("table_name"),
        F.when(J.is_string(type_node), J.field(d, "$.type")).alias("type"),
        J.node(d, "$.data").alias("data"),
        J.whole_number(d, "$.ts").alias("env_ts"),
    )


def _fast_parse(raw: DataFrame) -> DataFrame:
    """Like parse_envelopes, reading table and type by cast.

    `accepted` still requires the table to be a JSON string; the type is
    compared with string literals, so a non-string type never passes.
    """
    return J.with_parsed(raw, "value", "doc").select(
        "*",
        J.field(F.col("doc"), "$.table").alias("table_name"),
        J.field(F.col("doc"), "$.type").alias("type"),
        J.node(F.col("doc"), "$.data").alias("data"),
        J.whole_number(F.col("doc"), "$.ts").alias("env_ts"),
    )


def accepted(env: DataFrame, types: Iterable[str] | None = ROW_TYPES) -> DataFrame:
    """Envelopes of the given types (any with None) whose data is a non-empty object."""
    table_is_text = J.is_string(J.node(F.col("doc"), "$.table"))
    of_type = F.lit(True) if types is None else F.col("type").isin(*types)
    return env.where(of_type & J.nonempty_object(F.col("data")) & table_is_text)


def maxwell_route(raw: DataFrame, types: Iterable[str] | None = ROW_TYPES) -> DataFrame:
    """(record_id, table_name, type, topic, data): one routed row per message."""
    rows = accepted(_fast_parse(raw), types)
    return rows.select(
        "record_id",
        "table_name",
        "type",
        F.concat(F.lit(TOPIC_PREFIX), F.col("table_name")).alias("topic"),
        J.as_json_text(F.col("data")).alias("data"),
    )


def allowlist_predicate(
    facts: Sequence[str] = FACT_TABLES,
    fact_types: Sequence[str] = ("bootstrap-insert",),
    dimensions: Sequence[str] = DIMENSION_TABLES,
) -> Column:
    """Fact tables only from the given types; dimension tables with any type."""
    return (F.col("table_name").isin(*facts) & F.col("type").isin(*fact_types)) | F.col("table_name").isin(*dimensions)


def allowlist_route(raw: DataFrame, **rules) -> DataFrame:
    """Maxwell routing restricted by `allowlist_predicate(**rules)`."""
    return maxwell_route(raw, types=None).where(allowlist_predicate(**rules))


def canal_route(raw: DataFrame, types: Iterable[str] = CANAL_ROW_TYPES) -> DataFrame:
    """(record_id, pos, topic, data): each element of a Canal `data` array."""
    env = _fast_parse(raw).where(F.col("type").isin(*types))
    rows = env.select(
        "record_id",
        "table_name",
        F.posexplode(F.try_variant_get(F.col("data"), "$", "array<variant>")).alias("pos", "row"),
    )
    return rows.select(
        "record_id",
        "pos",
        F.concat(F.lit(TOPIC_PREFIX), F.col("table_name")).alias("topic"),
        J.as_json_text(F.col("row")).alias("data"),
    )


def envelope_rejects(raw: DataFrame, source: str) -> DataFrame:
    """(source, record_id, reason) for messages that are not valid envelopes.

    Reasons, first applying: null, unparseable, no_table, no_type.
    """
    env = parse_envelopes(raw.select("record_id", "value"))
    reason = (
        F.when(F.col("value").isNull(), "null")
        .when(F.col("doc").isNull(), "unparseable")
        .when(F.col("table_name").isNull(), "no_table")
        .when(F.col("type").isNull(), "no_type")
    )
    return env.select(F.lit(source).alias("source"), "record_id", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def table_rows(env: DataFrame, table: str | None = None, types: Iterable[str] = ROW_TYPES,
               keep: Sequence[str] = ()) -> DataFrame:
    """Accepted rows with their whole-number key `id` (rows without one dropped).

    Columns: table_name, id, record_id, env_ts, type, data, and those in `keep`.
    """
    rows = accepted(env, types)
    if table is not None:
        rows = rows.where(F.col("table_name") == table)
    key = F.col("_id")
    for name, path in KEY_FIELDS.items():
        key = F.when(F.col("table_name") == name, J.whole_number(F.col("data"), f"$.{path}")).otherwise(key)
    rows = rows.withColumn("_id", J.whole_number(F.col("data"), "$.id"))
    return rows.select("table_name", key.alias("id"), "record_id", "env_ts", "type", "data", *keep).where(
        F.col("id").isNotNull()
    )


def _first_key() -> Column:
    # Unknown envelope times sort after every known one.
    return F.struct(F.col("env_ts").isNull(), F.col("env_ts"), F.col("record_id"))


def _last_key() -> Column:
    return F.struct(F.col("env_ts").isNotNull(), F.col("env_ts"), F.col("record_id"))


def first_versions(rows: DataFrame, keys: Sequence[str] = ("table_name", "id")) -> DataFrame:
    """The first version of each key: smallest envelope ts, then record_id."""
    payload = [c for c in rows.columns if c not in keys]
    pick = F.min_by(F.struct(*payload), _first_key()).alias("_v")
    return rows.groupBy(*keys).agg(pick).select(*keys, "_v.*")


def current_versions(rows: DataFrame, keys: Sequence[str] = ("table_name", "id")) -> DataFrame:
    """The current version of each key: largest envelope ts, then record_id."""
    payload = [c for c in rows.columns if c not in keys]
    pick = F.max_by(F.struct(*payload), _last_key()).alias("_v")
    return rows.groupBy(*keys).agg(pick).select(*keys, "_v.*")


def first_or_current_key(current: Column) -> Column:
    """A sort key whose smallest value marks the current version where `current` holds, else the first."""
    def turned(c: str) -> Column:
        # All bits turned, larger numbers sort first, and none overflows.
        return F.when(current, F.bitwise_not(c)).otherwise(F.col(c))

    return F.struct(F.col("env_ts").isNull().alias("col1"), turned("env_ts").alias("col2"), turned("record_id").alias("col3"))


def current_state(env: DataFrame) -> DataFrame:
    """(table_name, id, data, record_id): current row of every key of every table."""
    cur = current_versions(table_rows(env))
    return cur.select("table_name", "id", J.as_json_text(F.col("data")).alias("data"), "record_id")
