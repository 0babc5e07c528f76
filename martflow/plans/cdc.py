"""Change-stream jobs: routing to per-table topics, rejects, current state, dimensions.

Queries take (spark, data_dir) and read `cdc_trade`, `cdc_dim` and
`cdc_canal` from `data_dir`.  Maxwell-style messages of `cdc_trade` and
`cdc_dim` form one topic.

Routes and dimensions run as streams over the landed tables.  Each takes the folder `root`
of an earlier run, to go on from where that run stopped; without one it starts anew.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions import labels as L
from martflow.operators import cdc, dims
from martflow.sources import sinks
from martflow.sources.tables import fresh_dir, read_table
from martflow.sources.topics import landed_stream
from martflow.streaming import dims as dim_stream


def maxwell_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Maxwell change topic: messages of cdc_trade and cdc_dim together."""
    return read_table(spark, data_dir, "cdc_trade").unionByName(read_table(spark, data_dir, "cdc_dim"))


def _publish(spark: SparkSession, source: DataFrame, route, key_cols: list[str], root: str) -> DataFrame:
    """Publishes a stream's routed rows to their topics and returns all that was published under `root`."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        routed = route(batch)
        msgs = routed.select("topic", F.to_json(F.struct(*key_cols)).alias("key"), F.col("data").alias("value"))
        sinks.write_topic(msgs, f"{root}/topics", batch_id)

    writer = source.writeStream.option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True)
    writer.foreachBatch(each_batch).start().awaitTermination()
    return sinks.read_topic(spark, f"{root}/topics")


def ods_maxwell_route(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Routes Maxwell rows to ods_<table> topics; returns (record_id, topic, data)."""
    source = landed_stream(spark, data_dir, "cdc_trade").unionByName(landed_stream(spark, data_dir, "cdc_dim"))
    root = root or fresh_dir(spark, "ods_maxwell_route")
    published = _publish(spark, source, cdc.maxwell_route, ["record_id"], root)
    key = F.from_json("key", "record_id bigint")
    return published.select(key["record_id"].alias("record_id"), "topic", F.col("value").alias("data"))


def ods_canal_route(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Routes each element of Canal INSERT messages to ods_<table> topics."""
    source = landed_stream(spark, data_dir, "cdc_canal")
    root = root or fresh_dir(spark, "ods_canal_route")
    published = _publish(spark, source, cdc.canal_route, ["record_id", "pos"], root)
    key = F.from_json("key", "record_id bigint, pos int")
    return published.select(
        key["record_id"].alias("record_id"), key["pos"].alias("pos"), "topic", F.col("value").alias("data")
    )


def cdc_allowlist_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maxwell routing with the fact/dimension allow-list."""
    return cdc.allowlist_route(maxwell_topic(spark, data_dir))


def cdc_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of the three change tables that are not valid envelopes, quarantined."""
    rejects = None
    for source in ("cdc_trade", "cdc_dim", "cdc_canal"):
        r = cdc.envelope_rejects(read_table(spark, data_dir, source), source)
        rejects = r if rejects is None else rejects.unionByName(r)
    path = f"{fresh_dir(spark, 'cdc_reject_quarantine')}/quarantine"
    sinks.write_quarantine(rejects, path)
    return spark.read.parquet(path).select("source", "record_id", "reason")


def cdc_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current row of every key of every table in the Maxwell topic."""
    return cdc.current_state(cdc.parse_envelopes(maxwell_topic(spark, data_dir)))


def _keep_dimensions(spark: SparkSession, data_dir: str, source: str, tables: tuple[str, ...],
                     root: str | None) -> str:
    """Upserts the dimensions' landed changes into keyed tables; returns the folder that holds them."""
    root = root or fresh_dir(spark, f"dimension_{tables[0]}")
    dim_stream.start_dimension_stream(landed_stream(spark, data_dir, source), root, tables).awaitTermination()
    return root


def dim_province(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = _keep_dimensions(spark, data_dir, "cdc_dim", ("base_province",), root)
    return dim_stream.dimension_result(spark, root, "base_province")


def dim_trademark(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = _keep_dimensions(spark, data_dir, "cdc_dim", ("base_trademark",), root)
    return dim_stream.dimension_result(spark, root, "base_trademark")


def dim_category3(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = _keep_dimensions(spark, data_dir, "cdc_dim", ("base_category3",), root)
    return dim_stream.dimension_result(spark, root, "base_category3")


def dim_spu(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = _keep_dimensions(spark, data_dir, "cdc_dim", ("spu_info",), root)
    return dim_stream.dimension_result(spark, root, "spu_info")


def dim_sku(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = _keep_dimensions(spark, data_dir, "cdc_dim", ("sku_info", *dim_stream.NAME_TABLES), root)
    return dim_stream.named_sku_result(spark, root)


def dim_user(spark: SparkSession, data_dir: str, root: str | None = None,
             as_of: _dt.date | str = L.DEFAULT_AS_OF) -> DataFrame:
    root = _keep_dimensions(spark, data_dir, "cdc_trade", ("user_info",), root)
    return dims.labelled_users(dim_stream.dimension_result(spark, root, "user_info"), as_of)


def dim_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's level, birthday and gender with the period they held, to enrich facts as of their own time."""
    return dims.user_history(cdc.parse_envelopes(read_table(spark, data_dir, "cdc_trade")))


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL over the landed tables.

_DATA_SQL = r"""
WITH msgs AS (
  SELECT record_id, value FROM cdc_trade UNION ALL SELECT record_id, value FROM cdc_dim
), env AS (
  SELECT record_id, value::JSON AS doc FROM msgs
  WHERE json_valid(trim(value)) AND json_type(trim(value)) = 'OBJECT'
), with_data AS (
  SELECT record_id, doc->>'table' AS table_name, doc->>'type' AS type, doc->'data' AS data,
         TRY_CAST((doc->>'ts') AS BIGINT) AS env_ts
  FROM env
  WHERE json_type(doc, '$.table') = 'VARCHAR'
    AND json_type(doc, '$.data') = 'OBJECT' AND (doc->'data')::VARCHAR <> '{}'
)
"""

_DOCS_SQL = _DATA_SQL + """
, rows AS (SELECT * FROM with_data WHERE type IN ('insert', 'update', 'bootstrap-insert'))
"""

ODS_MAXWELL_ROUTE_SQL = _DOCS_SQL + "SELECT record_id, 'ods_' || table_name AS topic, data::VARCHAR AS data FROM rows"

CDC_ALLOWLIST_ROUTE_SQL = _DATA_SQL + r"""
SELECT record_id, table_name, type, 'ods_' || table_name AS topic, data::VARCHAR AS data FROM with_data
WHERE (table_name IN ('order_info', 'order_detail') AND type = 'bootstrap-insert')
   OR table_name IN ('base_province', 'user_info', 'sku_info', 'base_trademark', 'base_category3', 'spu_info')
"""

KEYED_SQL = _DOCS_SQL + r"""
, keyed AS (
  SELECT table_name,
         TRY_CAST(CASE WHEN table_name = 'base_trademark' THEN data->>'tm_id' ELSE data->>'id' END AS BIGINT) AS id,
         record_id, env_ts, type, data
  FROM rows
), cur AS (
  SELECT * FROM keyed WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY env_ts DESC NULLS LAST, record_id DESC) = 1
)
"""

CDC_CURRENT_STATE_SQL = KEYED_SQL + "SELECT table_name, id, data::VARCHAR AS data, record_id FROM cur"

DIM_PROVINCE_SQL = KEYED_SQL + r"""
SELECT id, data->>'name' AS name, data->>'area_code' AS area_code, data->>'iso_code' AS iso_code
FROM cur WHERE table_name = 'base_province'
"""

DIM_TRADEMARK_SQL = KEYED_SQL + "SELECT id, data->>'tm_name' AS tm_name FROM cur WHERE table_name = 'base_trademark'"

DIM_CATEGORY3_SQL = KEYED_SQL + r"""
SELECT id, data->>'name' AS name, TRY_CAST((data->>'category2_id') AS BIGINT) AS category2_id
FROM cur WHERE table_name = 'base_category3'
"""

DIM_SPU_SQL = KEYED_SQL + "SELECT id, data->>'spu_name' AS spu_name FROM cur WHERE table_name = 'spu_info'"

DIM_SKU_SQL = KEYED_SQL + r"""
, sku AS (
  SELECT id, TRY_CAST((data->>'spu_id') AS BIGINT) AS spu_id,
         TRY_CAST((data->>'price') AS DECIMAL(16,2)) AS price, data->>'sku_name' AS sku_name,
         TRY_CAST((data->>'tm_id') AS BIGINT) AS tm_id, TRY_CAST((data->>'category3_id') AS BIGINT) AS category3_id,
         TRY_CAST((data->>'create_time') AS TIMESTAMP) AS create_time
  FROM cur WHERE table_name = 'sku_info'
)
SELECT s.*, tm.data->>'tm_name' AS tm_name, c3.data->>'name' AS category3_name, sp.data->>'spu_name' AS spu_name
FROM sku s
LEFT JOIN cur tm ON tm.table_name = 'base_trademark' AND tm.id = s.tm_id
LEFT JOIN cur c3 ON c3.table_name = 'base_category3' AND c3.id = s.category3_id
LEFT JOIN cur sp ON sp.table_name = 'spu_info' AND sp.id = s.spu_id
"""

DIM_USER_SQL = KEYED_SQL + r"""
, u AS (
  SELECT id, data->>'user_level' AS user_level, TRY_CAST((data->>'birthday') AS DATE) AS birthday,
         data->>'gender' AS gender
  FROM cur WHERE table_name = 'user_info'
)
SELECT *,
  CASE WHEN birthday IS NULL THEN NULL
       WHEN floor((DATE '2025-03-15' - birthday) / 365) < 20 THEN '20岁以下'
       WHEN floor((DATE '2025-03-15' - birthday) / 365) > 30 THEN '30岁以上'
       ELSE '20岁-30岁' END AS age_group,
  CASE WHEN gender = 'M' THEN '男' ELSE '女' END AS gender_name
FROM u
"""

DIM_USER_HISTORY_SQL = KEYED_SQL + r"""
, versions AS (
  SELECT id, env_ts, data->>'user_level' AS user_level, TRY_CAST(data->>'birthday' AS DATE) AS birthday, data->>'gender' AS gender
  FROM keyed JOIN cdc_trade USING (record_id)
  WHERE table_name = 'user_info' AND id IS NOT NULL AND env_ts BETWEEN -62135596800 AND 253402300799
  QUALIFY row_number() OVER (PARTITION BY id, env_ts ORDER BY record_id DESC) = 1
), changed AS (
  SELECT * FROM versions
  WINDOW w AS (PARTITION BY id ORDER BY env_ts)
  QUALIFY row_number() OVER w = 1 OR user_level IS DISTINCT FROM lag(user_level) OVER w
    OR birthday IS DISTINCT FROM lag(birthday) OVER w OR gender IS DISTINCT FROM lag(gender) OVER w
)
SELECT id, user_level, birthday, gender, to_timestamp(env_ts) AS valid_from,
       to_timestamp(lead(env_ts) OVER (PARTITION BY id ORDER BY env_ts)) AS valid_to
FROM changed
"""

ODS_CANAL_ROUTE_SQL = r"""
WITH env AS (
  SELECT record_id, value::JSON AS doc FROM cdc_canal
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'
    AND (value::JSON->>'type') = 'INSERT' AND json_type(value::JSON, '$.data') = 'ARRAY'
), elems AS (
  SELECT record_id, doc, unnest(range(CAST(json_array_length(doc, '$.data') AS BIGINT))) AS i FROM env
)
SELECT record_id, CAST(i AS INTEGER) AS pos, 'ods_' || (doc->>'table') AS topic,
       json_extract(doc, '$.data[' || i || ']')::VARCHAR AS data
FROM elems
"""

CDC_REJECT_QUARANTINE_SQL = r"""
WITH msgs AS (
  SELECT 'cdc_trade' AS source, record_id, value FROM cdc_trade
  UNION ALL SELECT 'cdc_dim', record_id, value FROM cdc_dim
  UNION ALL SELECT 'cdc_canal', record_id, value FROM cdc_canal
), checked AS (
  SELECT source, record_id,
    CASE WHEN value IS NULL THEN 'null'
         WHEN NOT json_valid(trim(value)) OR json_type(trim(value)) <> 'OBJECT' THEN 'unparseable'
         WHEN coalesce(json_type(trim(value)::JSON, '$.table') <> 'VARCHAR', true) THEN 'no_table'
         WHEN coalesce(json_type(trim(value)::JSON, '$.type') <> 'VARCHAR', true) THEN 'no_type'
    END AS reason
  FROM msgs
)
SELECT * FROM checked WHERE reason IS NOT NULL
"""
