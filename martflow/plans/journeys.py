"""Reports that follow devices, buyers and products across the log and the shop.

Each query takes (spark, data_dir) and reads `app_log` or `cdc_trade`, or both.  The SQL
constants state the same results in DuckDB SQL over the landed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.operators import products, visits
from martflow.plans.cdc import KEYED_SQL
from martflow.plans.trade import LINES, ORDERS, TradeWarehouse
from martflow.sources.tables import materialize, read_table


def device_visits(spark: SparkSession, data_dir: str, gap_minutes: int = visits.DEFAULT_GAP_MINUTES) -> DataFrame:
    """Each device's visits, to study bounces and paths: lines less than `gap_minutes` apart belong together."""
    return visits.device_visits(visits.device_lines(read_table(spark, data_dir, "app_log")), gap_minutes)


def order_last_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with the channel and device of its buyer's last visit before it, to see what brings revenue."""
    shop = TradeWarehouse(spark, data_dir, (ORDERS,), read_once=True)
    timeline = visits.order_timeline(shop.orders, visits.user_lines(read_table(spark, data_dir, "app_log")))
    return visits.last_visits(materialize(spark, timeline, "order_last_visit"))


def sku_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and SKU: displayed, put into the cart, favoured, ordered."""
    shop = TradeWarehouse(spark, data_dir, (LINES,), read_once=True)
    interest = products.sku_interest(read_table(spark, data_dir, "app_log"))
    return products.sku_funnel(interest, products.sku_orders(shop.lines))


def skus_bought_together(spark: SparkSession, data_dir: str, partners: int = products.DEFAULT_PARTNERS) -> DataFrame:
    """For each SKU the `partners` SKUs most often in the same order, for recommendations on its page."""
    return products.bought_together(TradeWarehouse(spark, data_dir, (LINES,), read_once=True).lines, partners)


# --- the same results in SQL ----------------------------------------------------

_LOG_SQL = r"""
docs AS (
  SELECT record_id, CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t::JSON END AS doc FROM (
    SELECT min(record_id) AS record_id, trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS t FROM app_log GROUP BY value)
), log_lines AS (
  SELECT record_id, doc, TRY_CAST(doc->>'ts' AS BIGINT) AS ts, coalesce(json_type(doc, '$.start'), 'NULL') <> 'NULL' AS is_launch
  FROM docs WHERE doc IS NOT NULL
), dated AS (SELECT * FROM log_lines WHERE ts BETWEEN -62135596800000 AND 253402300799999)
"""

_FIRST_SQL = KEYED_SQL + r"""
, firstv AS (
  SELECT * FROM keyed WHERE id IS NOT NULL AND table_name IN ('order_info', 'order_detail')
  QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY env_ts NULLS LAST, record_id) = 1
), order_lines AS (
  SELECT id, TRY_CAST(data->>'order_id' AS BIGINT) AS order_id, TRY_CAST(data->>'sku_id' AS BIGINT) AS sku_id,
         TRY_CAST(data->>'sku_num' AS BIGINT) AS sku_num, CAST(TRY_CAST(data->>'create_time' AS TIMESTAMP) AS DATE) AS dt
  FROM firstv WHERE table_name = 'order_detail'
)
"""

DEVICE_VISITS_SQL = "WITH " + _LOG_SQL + r"""
, known AS (
  SELECT record_id, ts, is_launch, doc->'common'->>'mid' AS mid, doc->'page'->>'page_id' AS page_id,
         NOT is_launch AND coalesce(json_type(doc, '$.page') = 'OBJECT', false) AS is_page
  FROM dated WHERE (doc->'common'->>'mid') <> ''
), opened AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts, record_id) >= 1800000, true) AS opens FROM known
), numbered AS (
  SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY mid ORDER BY ts, record_id ROWS UNBOUNDED PRECEDING) AS visit FROM opened
)
SELECT mid, epoch_ms(min(ts)) AS visit_start, epoch_ms(max(ts)) AS visit_end,
       count(*) FILTER (is_launch) AS launches, count(*) FILTER (is_page) AS pages,
       first(page_id ORDER BY ts, record_id) FILTER (is_page) AS entry_page,
       last(page_id ORDER BY ts, record_id) FILTER (is_page) AS exit_page
FROM numbered GROUP BY mid, visit
"""

ORDER_LAST_VISIT_SQL = _FIRST_SQL + ", " + _LOG_SQL + r"""
, seen AS (
  SELECT TRY_CAST(doc->'common'->>'uid' AS BIGINT) AS user_id, ts, doc->'common'->>'ch' AS channel, doc->'common'->>'mid' AS mid
  FROM dated WHERE TRY_CAST(doc->'common'->>'uid' AS BIGINT) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, ts ORDER BY record_id) = 1
), placed AS (
  SELECT id, TRY_CAST(data->>'user_id' AS BIGINT) AS user_id, TRY_CAST(data->>'final_total_amount' AS DECIMAL(16,2)) AS final_total_amount,
         epoch_ms(TRY_CAST(data->>'create_time' AS TIMESTAMP)) AS ms
  FROM firstv WHERE table_name = 'order_info'
)
SELECT p.id AS order_id, p.user_id, p.final_total_amount, epoch_ms(s.ts) AS visit_time, s.channel, s.mid
FROM placed p ASOF LEFT JOIN seen s ON p.user_id = s.user_id AND p.ms >= s.ts
"""

SKU_FUNNEL_DAILY_SQL = _FIRST_SQL + ", " + _LOG_SQL + r"""
, listed AS (
  SELECT record_id, ts, kind, unnest(from_json(part, '["JSON"]')) AS one FROM (
    SELECT record_id, ts, 'display' AS kind, doc->'displays' AS part FROM log_lines WHERE NOT is_launch AND json_type(doc, '$.displays') = 'ARRAY'
    UNION ALL
    SELECT record_id, ts, 'action', doc->'actions' FROM log_lines WHERE NOT is_launch AND json_type(doc, '$.actions') = 'ARRAY')
), touched AS (
  SELECT CASE WHEN kind = 'display' THEN ts ELSE TRY_CAST(one->>'ts' AS BIGINT) END AS ms, TRY_CAST(one->>'item' AS BIGINT) AS sku_id,
         CASE WHEN kind = 'action' THEN one->>'action_id' WHEN one->>'item_type' = 'sku_id' THEN 'display' END AS kind
  FROM listed
), parts AS (
  SELECT CAST(epoch_ms(ms) AS DATE) AS dt, sku_id, CAST(kind = 'display' AS INTEGER) AS displays, CAST(kind = 'cart_add' AS INTEGER) AS cart_adds,
         CAST(kind = 'favor_add' AS INTEGER) AS favors, NULL AS order_id, 0 AS units
  FROM touched WHERE ms BETWEEN -62135596800000 AND 253402300799999 AND kind IN ('display', 'cart_add', 'favor_add')
  UNION ALL SELECT dt, sku_id, 0, 0, 0, order_id, sku_num FROM order_lines WHERE dt IS NOT NULL
)
SELECT dt, sku_id, CAST(sum(displays) AS BIGINT) AS displays, CAST(sum(cart_adds) AS BIGINT) AS cart_adds, CAST(sum(favors) AS BIGINT) AS favors,
       count(DISTINCT order_id) AS orders, CAST(coalesce(sum(units), 0) AS BIGINT) AS units
FROM parts WHERE sku_id IS NOT NULL GROUP BY dt, sku_id
"""

SKUS_BOUGHT_TOGETHER_SQL = _FIRST_SQL + r"""
, baskets AS (SELECT DISTINCT order_id, sku_id FROM order_lines WHERE order_id IS NOT NULL AND sku_id IS NOT NULL)
, pairs AS (
  SELECT a.sku_id, b.sku_id AS other_sku_id, count(*) AS orders
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.sku_id <> b.sku_id GROUP BY ALL
)
SELECT sku_id, CAST(row_number() OVER (PARTITION BY sku_id ORDER BY orders DESC, other_sku_id) AS INTEGER) AS rank, other_sku_id, orders
FROM pairs QUALIFY rank <= 10
"""
