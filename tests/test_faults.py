"""Cases worked out by hand; all messages are made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from martflow.functions.json import with_parsed
from martflow.operators import cdc
from martflow.plans import dau, trade
from martflow.sources.tables import MESSAGE_SCHEMA
from martflow.streaming import collector

AT = dt.datetime(2025, 3, 2, 12)


def test_text_after_an_object_is_no_message(spark):
    good = ['{"a":1}', ' {"a":{"b":[1,2]}} ']
    bad = ['{"a":1} junk', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1', "[1]", None]
    rows = with_parsed(spark.createDataFrame([(t,) for t in good + bad], "value string")).where("doc is not null")
    assert sorted(r.value for r in rows.select("value").collect()) == sorted(good)


def test_allow_list_passes_dimension_deletes(spark):
    message = lambda table, kind: json.dumps({"table": table, "type": kind, "ts": 1, "data": {"id": 1}})
    sent = [("sku_info", "delete"), ("order_info", "insert"), ("order_info", "bootstrap-insert"), ("payment_info", "insert")]
    raw = spark.createDataFrame([(i, 0, AT, message(*m)) for i, m in enumerate(sent)], MESSAGE_SCHEMA)
    assert sorted(r.record_id for r in cdc.allowlist_route(raw).collect()) == [0, 2]


def _launch(minute):
    ms = int(dt.datetime(2025, 3, 2, 5, minute, tzinfo=dt.timezone.utc).timestamp() * 1000)
    return json.dumps({"common": {"mid": "m1"}, "start": {"entry": "icon"}, "ts": ms})


def test_daily_job_keeps_the_first_launch(spark, tmp_path):
    lines = [(1, 0, AT, _launch(9)), (2, 0, AT, _launch(5))]
    spark.createDataFrame(lines, MESSAGE_SCHEMA).write.parquet(f"{tmp_path}/app_log.parquet")
    assert [(r.mid, int(r.min)) for r in dau.dau_daily_job(spark, str(tmp_path)).collect()] == [("m1", 5)]


def test_jobs_over_empty_tables_give_no_rows(spark, tmp_path):
    for name in ("app_log", "cdc_trade", "cdc_dim"):
        spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(f"{tmp_path}/{name}.parquet")
    assert dau.dau_daily_job(spark, str(tmp_path)).count() == 0
    assert trade.order_wide_batch(spark, str(tmp_path)).count() == 0


def test_a_line_read_hours_behind_is_archived_once(spark, tmp_path):
    old = AT - dt.timedelta(hours=2)
    frame = lambda rows: spark.createDataFrame(rows, MESSAGE_SCHEMA)
    collector.collect_batch(frame([(1, 0, AT, _launch(1))]), str(tmp_path), 0)
    collector.collect_batch(frame([(1, 0, AT, _launch(1)), (2, 0, old, _launch(2))]), str(tmp_path), 1)
    assert sorted(r.record_id for r in collector.ledger(spark, str(tmp_path)).collect()) == [1, 2]
    assert spark.read.parquet(f"{tmp_path}/archive/batch_id=1").select(F.col("record_id")).collect() == [(2,)]
