"""Daily active devices: the DAU table and its reports, from the collector log.

Each query takes (spark, data_dir) and reads `app_log` from `data_dir`.
The SQL constants state the same results in DuckDB SQL over the landed
tables (registered as views under their table names); tests compare the two.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators import logs, reports
from martflow.sources import sinks
from martflow.sources.tables import fresh_dir, read_table
from martflow.sources.topics import landed_stream
from martflow.streaming import collector
from martflow.streaming import dau as dau_stream


def _counted(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.counted_launches(read_table(spark, data_dir, "app_log"))


def dau_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The DAU table: each device's first launch per UTC day, flattened."""
    return logs.dau_rows(logs.first_launches(_counted(spark, data_dir)))


def dau_daily_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Daily device job: quarantines rejects and upserts the DAU table, keyed (dt, mid).

    Runs as a stream over the landed log and returns the table as stored.  Given the folder
    `root` of an earlier run, it goes on from where that run stopped.
    """
    root = root or fresh_dir(spark, "dau_daily_job")
    dau_stream.start_daily_job(landed_stream(spark, data_dir, "app_log"), root).awaitTermination()
    return dau_stream.daily_result(spark, root).select(*DAU_COLUMNS)


def dau_stored_day_report(spark: SparkSession, data_dir: str, date: _dt.date | str = reports.DEFAULT_REPORT_DATE,
                          root: str | None = None) -> DataFrame:
    """One day's active devices, in total and by hour, from that day's part of the stored table.

    Brings the table under `root` up to date first, as `dau_daily_job` does.
    """
    root = root or fresh_dir(spark, "dau_stored_day_report")
    dau_stream.start_daily_job(landed_stream(spark, data_dir, "app_log"), root).awaitTermination()
    return reports.day_report(dau_stream.dau_table(spark, root).read(where=F.col("dt") == F.lit(str(date)).cast("date")))


def device_retention_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.retention(_counted(spark, data_dir))


def event_log_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views, displays, actions and errors of the event stream, each written to a table of its own."""
    path = f"{fresh_dir(spark, 'event_log_flatten')}/events"
    parts = logs.event_parts(read_table(spark, data_dir, "app_log"))
    parts.write.partitionBy("kind").parquet(path)
    return spark.read.schema(parts.schema).parquet(path).select(*parts.columns)


DAU_COLUMNS = ["dt", "mid", "uid", "ar", "ch", "vc", "hr", "min", "sec", "ts"]


def dau_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dau_total(logs.first_launch_times(_counted(spark, data_dir)))


def dau_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dau_by_hour(logs.first_launch_times(_counted(spark, data_dir)))


def dau_by_area_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dau_by_area_channel(logs.first_launches(_counted(spark, data_dir)))


def report_dau_hour_compare(
    spark: SparkSession, data_dir: str, date: _dt.date | str = reports.DEFAULT_REPORT_DATE
) -> DataFrame:
    # A launch counts only if it arrives before the second midnight after its day began.
    end = F.timestamp_seconds((F.unix_date(F.lit(str(date)).cast("date")) + 2) * 86_400)
    lines = read_table(spark, data_dir, "app_log").where(F.col("arrival_ts") < end)
    return reports.hour_compare(logs.first_launch_times(logs.counted_launches(lines)), date)


def report_realtime_totals(
    spark: SparkSession, data_dir: str, date: _dt.date | str = reports.DEFAULT_REPORT_DATE
) -> DataFrame:
    return reports.realtime_totals(_counted(spark, data_dir), date)


def new_devices_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.new_devices(_counted(spark, data_dir))


def late_launch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_launch_audit(logs.launches(read_table(spark, data_dir, "app_log")))


def dau_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dau_estimate(_counted(spark, data_dir))


def log_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable launch lines with the reason, written to a quarantine table."""
    path = f"{fresh_dir(spark, 'log_reject_quarantine')}/quarantine"
    sinks.write_quarantine(logs.launch_rejects(read_table(spark, data_dir, "app_log")), path)
    return spark.read.parquet(path).select("record_id", "reason", "arrival_date")


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL over the landed tables.

LAUNCHES_SQL = r"""
WITH lines AS (
  SELECT record_id, arrival_ts, value,
         trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS t
  FROM app_log
), docs AS (
  SELECT record_id, arrival_ts, value,
         CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t::JSON END AS doc
  FROM lines
), launch_lines AS (
  SELECT record_id, arrival_ts,
         coalesce(json_type(doc, '$.common') = 'OBJECT', false) AS has_common,
         doc->'common'->>'mid' AS mid, doc->'common'->>'uid' AS uid,
         doc->'common'->>'ar' AS ar, doc->'common'->>'ch' AS ch, doc->'common'->>'vc' AS vc,
         TRY_CAST(doc->>'ts' AS BIGINT) AS ts
  FROM docs
  WHERE doc IS NOT NULL AND json_type(doc, '$.start') IS NOT NULL AND json_type(doc, '$.start') <> 'NULL'
), launches AS (
  SELECT record_id, arrival_ts, mid, uid, ar, ch, vc, ts,
         CAST(epoch_ms(ts) AS DATE) AS dt,
         epoch_ms(arrival_ts) >= (ts - (ts % 86400000)) + 48 * 3600000 AS late
  FROM launch_lines
  WHERE has_common AND mid IS NOT NULL AND mid <> '' AND ts IS NOT NULL
), counted AS (
  SELECT * FROM launches WHERE NOT late
), first_launch AS (
  SELECT * FROM counted
  QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY ts, record_id) = 1
)
"""

DAU_TABLE_SQL = LAUNCHES_SQL + r"""
SELECT dt, mid, uid, ar, ch, vc, strftime(epoch_ms(ts), '%H') AS hr,
       strftime(epoch_ms(ts), '%M') AS "min", strftime(epoch_ms(ts), '%S') AS sec, ts
FROM first_launch
"""

DAU_RESTART_RESUME_SQL = LAUNCHES_SQL + "SELECT dt, mid, ts FROM first_launch"

DAU_TOTAL_SQL = LAUNCHES_SQL + "SELECT dt, count(*) AS dau FROM first_launch GROUP BY dt"

DAU_BY_HOUR_SQL = LAUNCHES_SQL + r"""
SELECT dt, strftime(epoch_ms(ts), '%H') AS hr, count(*) AS dau FROM first_launch GROUP BY ALL
"""

DAU_BY_AREA_CHANNEL_SQL = LAUNCHES_SQL + "SELECT dt, ar, ch, vc, count(*) AS dau FROM first_launch GROUP BY ALL"

DAU_HOUR_COMPARE_SQL = LAUNCHES_SQL + r"""
SELECT strftime(epoch_ms(ts), '%H') AS hr,
       count(*) FILTER (WHERE dt = DATE '2025-03-10') AS today,
       count(*) FILTER (WHERE dt = DATE '2025-03-09') AS yesterday
FROM first_launch WHERE dt IN (DATE '2025-03-10', DATE '2025-03-09') GROUP BY 1
"""

REALTIME_TOTALS_SQL = LAUNCHES_SQL + r"""
, per_mid AS (SELECT mid, min(dt) AS first_dt, bool_or(dt = DATE '2025-03-10') AS active FROM counted GROUP BY mid)
SELECT 'dau' AS id, '新增日活' AS name, (SELECT count(*) FROM per_mid WHERE active) AS value
UNION ALL
SELECT 'new_mid', '新增设备', (SELECT count(*) FROM per_mid WHERE first_dt = DATE '2025-03-10')
"""

NEW_DEVICES_SQL = LAUNCHES_SQL + r"""
SELECT first_dt AS dt, count(*) AS new_devices
FROM (SELECT mid, min(dt) AS first_dt FROM counted GROUP BY mid) GROUP BY 1
"""

LATE_LAUNCH_AUDIT_SQL = LAUNCHES_SQL + r"""
, late_lines AS (SELECT DISTINCT dt, mid, record_id FROM launches WHERE late),
counted_devices AS (SELECT DISTINCT dt, mid FROM counted)
SELECT l.dt, count(DISTINCT l.record_id) AS late_launches,
       count(DISTINCT l.mid) FILTER (WHERE c.mid IS NULL) AS late_devices
FROM late_lines l LEFT JOIN counted_devices c ON l.dt = c.dt AND l.mid = c.mid
GROUP BY l.dt
"""

LOG_REJECT_QUARANTINE_SQL = r"""
WITH lines AS (
  SELECT DISTINCT record_id, arrival_ts, value FROM app_log
), docs AS (
  SELECT record_id, arrival_ts, value,
         CASE WHEN json_valid(trim(value, ' ' || chr(9) || chr(10) || chr(13)))
               AND json_type(trim(value, ' ' || chr(9) || chr(10) || chr(13))) = 'OBJECT'
              THEN trim(value, ' ' || chr(9) || chr(10) || chr(13))::JSON END AS doc
  FROM lines
), checked AS (
  SELECT record_id, CAST(timezone('UTC', arrival_ts) AS DATE) AS arrival_date,
    CASE WHEN value IS NULL THEN 'null'
         WHEN doc IS NULL THEN 'unparseable'
         WHEN coalesce(json_type(doc, '$.common') <> 'OBJECT', true) THEN 'no_common'
         WHEN (doc->'common'->>'mid') IS NULL OR (doc->'common'->>'mid') = '' THEN 'no_mid'
         WHEN TRY_CAST((doc->>'ts') AS BIGINT) IS NULL THEN 'bad_ts'
    END AS reason
  FROM docs
  WHERE doc IS NULL OR (json_type(doc, '$.start') IS NOT NULL AND json_type(doc, '$.start') <> 'NULL')
)
SELECT record_id, reason, arrival_date FROM checked WHERE reason IS NOT NULL
"""


def log_collect_route(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The collector job over the landed log: archive, route, quarantine.

    Returns its ledger: one row per record_id with the arrival day and the route taken.
    Given the folder `root` of an earlier run, it goes on from where that run stopped.
    """
    root = root or fresh_dir(spark, "log_collect_route")
    collector.start_collector(landed_stream(spark, data_dir, "app_log"), root).awaitTermination()
    return collector.ledger(spark, root)


LOG_COLLECT_ROUTE_SQL = r"""
WITH lines AS (SELECT DISTINCT record_id, arrival_ts, value FROM app_log),
docs AS (
  SELECT record_id, arrival_ts, value,
         CASE WHEN json_valid(trim(value, ' ' || chr(9) || chr(10) || chr(13)))
               AND json_type(trim(value, ' ' || chr(9) || chr(10) || chr(13))) = 'OBJECT'
              THEN trim(value, ' ' || chr(9) || chr(10) || chr(13))::JSON END AS doc
  FROM lines
)
SELECT record_id, CAST(timezone('UTC', arrival_ts) AS DATE) AS ingest_date,
       CASE WHEN doc IS NULL THEN 'reject'
            WHEN json_type(doc, '$.start') IS NOT NULL AND json_type(doc, '$.start') <> 'NULL' THEN 'start'
            ELSE 'event' END AS route
FROM docs
"""

DAU_STORED_DAY_SQL = LAUNCHES_SQL + r"""
, day AS (SELECT strftime(epoch_ms(ts), '%H') AS hr FROM first_launch WHERE dt = DATE '2025-03-10')
SELECT hr, count(*) AS dau FROM day GROUP BY hr UNION ALL SELECT 'all', count(*) FROM day
"""

DEVICE_RETENTION_SQL = LAUNCHES_SQL + r"""
, first_day AS (SELECT mid, min(dt) AS first_dt FROM counted GROUP BY mid)
SELECT first_dt, CAST(dt - first_dt AS INTEGER) AS day_n, count(DISTINCT mid) AS devices
FROM counted JOIN first_day USING (mid) GROUP BY ALL
"""

EVENT_LOG_FLATTEN_SQL = r"""
WITH lines AS (
  SELECT record_id, any_value(trim(value, ' ' || chr(9) || chr(10) || chr(13))) AS t FROM app_log GROUP BY record_id
), docs AS (
  SELECT record_id, CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t::JSON END AS doc FROM lines
), events AS (
  SELECT record_id, doc, doc->'common'->>'mid' AS mid, doc->'common'->>'uid' AS uid, doc->'page'->>'page_id' AS page_id,
         TRY_CAST(doc->>'ts' AS BIGINT) AS line_ts
  FROM docs WHERE doc IS NOT NULL AND coalesce(json_type(doc, '$.start'), 'NULL') = 'NULL'
), places AS (
  SELECT record_id, kind, part, unnest(range(CAST(json_array_length(part) AS BIGINT))) AS pos FROM (
    SELECT record_id, 'display' AS kind, doc->'displays' AS part FROM events WHERE json_type(doc, '$.displays') = 'ARRAY'
    UNION ALL
    SELECT record_id, 'action', doc->'actions' FROM events WHERE json_type(doc, '$.actions') = 'ARRAY')
), listed AS (
  SELECT record_id, kind, CAST(pos AS INTEGER) AS pos, json_extract(part, '$[' || pos || ']') AS one FROM places
)
SELECT record_id, 'page' AS kind, 0 AS pos, mid, uid, page_id, NULL AS item, NULL AS detail, line_ts AS ts
FROM events WHERE json_type(doc, '$.page') = 'OBJECT'
UNION ALL
SELECT record_id, 'error', 0, mid, uid, page_id, NULL, doc->'err'->>'code', line_ts FROM events WHERE json_type(doc, '$.err') = 'OBJECT'
UNION ALL
SELECT record_id, kind, pos, mid, uid, page_id, one->>'item', CASE WHEN kind = 'action' THEN one->>'action_id' END,
       CASE WHEN kind = 'action' THEN TRY_CAST(one->>'ts' AS BIGINT) ELSE line_ts END
FROM listed JOIN events USING (record_id) WHERE json_type(one) = 'OBJECT'
"""
