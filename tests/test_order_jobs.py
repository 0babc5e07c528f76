"""Continuous order jobs and arrival windows on change messages made up for the tests."""

import datetime as dt
import json
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martflow.operators import cdc
from martflow.plans import trade
from martflow.sources import sinks
from martflow.sources.tables import MESSAGE_SCHEMA
from martflow.sources.topics import topic_stream
from martflow.streaming import facts, windows

DAY = dt.datetime(2025, 1, 1, 10, tzinfo=dt.timezone.utc)


def _message(record_id, seconds, table, data, kind="insert"):
    value = json.dumps({"database": "shop", "table": table, "type": kind, "ts": 1735725600 + seconds, "data": data})
    return record_id, 0, DAY + dt.timedelta(seconds=seconds), value


def _order(i, user, total="100.00", paid="90.00", at="2025-01-01 10:00:00", province=1):
    return {"id": i, "user_id": user, "province_id": province, "order_status": "1001", "original_total_amount": total, "final_total_amount": paid, "create_time": at}


def _line(i, order, price, at="2025-01-01 10:00:05", sku=5):
    return {"id": i, "order_id": order, "sku_id": sku, "order_price": price, "sku_num": 1, "sku_name": "own name", "create_time": at}


LATE = 2 * 86_400
BATCHES = [
    [
        _message(1, 0, "base_province", {"id": 1, "name": "North", "area_code": "10", "iso_code": "N"}),
        _message(2, 0, "user_info", {"id": 7, "gender": "M", "birthday": "1990-01-01"}),
        _message(3, 0, "sku_info", {"id": 5, "spu_id": 6, "tm_id": 8, "category3_id": 9}),
        _message(4, 0, "base_trademark", {"tm_id": 8, "tm_name": "Old"}),
        _message(5, 1, "order_info", _order(1, 7)),
        _message(6, 2, "order_info", _order(2, 7, at="2025-01-01 09:59:00")),
        _message(7, 3, "order_detail", _line(11, 1, "33.30")),
        _message(8, 4, "order_detail", _line(31, 3, "50.00")),  # its order comes two days later
    ],
    [
        _message(9, 60, "base_trademark", {"tm_id": 8, "tm_name": "New"}, "update"),
        _message(10, 61, "order_info", _order(1, 7, paid="1.00"), "update"),
        _message(11, 62, "order_detail", _line(12, 1, "33.30")),
        _message(12, 63, "order_detail", _line(13, 1, "1.00", at="2025-01-01 10:00:21")),  # too late after its order
        _message(13, 64, "order_detail", _line(11, 1, "33.30")),  # delivered again
    ],
    [
        _message(14, LATE, "order_detail", _line(14, 1, "33.40", at="2025-01-01 10:00:20")),
        _message(15, LATE, "order_info", _order(3, 7, "50.00", "50.00", at="2999-01-01 00:00:00")),
        _message(16, LATE, "order_info", _order(4, 8, "50.00", "50.00", province=99)),
        _message(17, LATE, "order_detail", _line(41, 4, "50.00", sku=None)),
        _message(18, LATE, "order_info", _order(5, 7, "50.00", "25.00")),
        _message(19, LATE, "order_detail", {**_line(31, 5, "50.00")}),  # the id is published already
        _message(20, LATE, "order_detail", _line(51, 5, "50.00")),
    ],
]


def _changes(spark, rows):
    return cdc.table_rows(cdc.parse_envelopes(spark.createDataFrame(rows, MESSAGE_SCHEMA)), keep=("arrival_ts",))


@pytest.fixture(scope="module")
def job_root(spark):
    """All batches run, each of them twice in a row, as after a stop in the middle."""
    root = tempfile.mkdtemp(prefix="orders-")
    for batch_id, rows in enumerate(BATCHES):
        for _ in range(2):
            facts.order_wide_batch(_changes(spark, rows), batch_id, root)
    return root


def test_each_order_is_published_once_with_one_first_order_per_buyer(spark, job_root):
    rows = {r.id: r for r in facts.order_info_result(spark, job_root).collect()}
    assert {i: (r.if_first_order, r.province_name, r.user_gender, str(r.final_total_amount)) for i, r in rows.items()} == {
        1: ("0", "North", "男", "90.00"), 2: ("1", "North", "男", "90.00"), 3: ("0", "North", "男", "50.00"),
        4: ("1", None, None, "50.00"), 5: ("0", "North", "男", "25.00")}
    for topic, ids in (("dwd_order_info", [1, 2, 3, 4, 5]), ("dwd_order_detail", [11, 12, 13, 14, 31, 41, 51])):
        assert sorted(int(r.key) for r in sinks.read_topic(spark, f"{job_root}/topics/{topic}").collect()) == ids


def test_lines_keep_the_names_of_their_time(spark, job_root):
    rows = {r.id: (r.tm_name, r.spu_id, r.sku_name) for r in facts.order_detail_result(spark, job_root).collect()}
    assert rows == {11: ("Old", 6, "own name"), 31: ("Old", 6, "own name"), 12: ("New", 6, "own name"), 13: ("New", 6, "own name"),
                    14: ("New", 6, "own name"), 41: (None, None, "own name"), 51: ("New", 6, "own name")}


def test_amounts_go_on_over_batches_however_late_lines_are_read(spark, job_root):
    rows = {r.order_detail_id: (r.order_id, r.final_detail_amount) for r in facts.order_wide_result(spark, job_root).collect()}
    money = {11: (1, "29.97"), 12: (1, "29.97"), 14: (1, "30.06"), 41: (4, "50.00"), 51: (5, "25.00")}
    assert rows == {i: (order, Decimal(amount)) for i, (order, amount) in money.items()}


def test_a_stream_that_is_stopped_goes_on_from_its_checkpoint(spark, job_root):
    root = tempfile.mkdtemp(prefix="order-stream-")
    for i, rows in enumerate(BATCHES):
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{root}/topic/part={i}")
        stream = topic_stream(spark, f"{root}/topic/*", segments_per_batch=1)
        facts.start_order_job(stream, root, facts.order_detail_batch).awaitTermination()
    assert sorted(facts.order_detail_result(spark, root).collect()) == sorted(facts.order_detail_result(spark, job_root).collect())


def test_order_jobs_read_only_what_has_landed_since(spark):
    folder = tempfile.mkdtemp(prefix="landed-")
    spark.createDataFrame([m for rows in BATCHES for m in rows if "base_" in m[3] or "sku_info" in m[3]], MESSAGE_SCHEMA).write.parquet(f"{folder}/cdc_dim.parquet")
    for rows in BATCHES:
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/cdc_trade.parquet")
        found = trade.dwd_order_info(spark, folder, root=f"{folder}/job")
    assert sorted(found.collect()) == sorted(trade.dwd_order_info(spark, folder).collect())
    published = sinks.read_topic(spark, f"{folder}/job/topics").groupBy("key").count()
    # Order 1 was enriched alike in every run, so it is published once.
    assert {r.key: r["count"] for r in published.collect()} == {"1": 1, "2": 1, "3": 1, "4": 1, "5": 1}


def test_arrival_windows_count_late_rows_in_their_window(spark):
    root = tempfile.mkdtemp(prefix="windows-")
    start = 1_735_725_600  # a multiple of 8 seconds
    first = [_message(1, 1, "order_info", _order(1, 7)), _message(2, 9, "order_detail", _line(11, 1, "1.00")), _message(3, 9, "order_detail", _line(12, 2, "1.00"))]
    late = [_message(4, 2, "order_detail", _line(13, 1, "1.00")), _message(5, 9, "order_detail", _line(11, 1, "1.00"), "update")]
    for batch_id, rows in ((0, first), (1, late), (1, late)):
        windows.arrival_batch(spark.createDataFrame(rows, MESSAGE_SCHEMA), batch_id, root)
    found = windows.arrival_result(spark, root).select(F.unix_seconds("window_start").alias("at"), "orders", "lines", "pairs").collect()
    # Rows at 1, 2 and 9 s: windows begin at -16 (to 4), -8 (to 12), 0 (to 20) and 8 (to 28).
    assert sorted((r["at"] - start, r.orders, r.lines, r.pairs) for r in found) == [(-16, 1, 1, 1), (-8, 1, 3, 2), (0, 1, 3, 2), (8, 0, 2, 0)]


def test_a_batch_replaces_its_rows_over_jdbc_in_one_transaction(spark, monkeypatch):
    steps = []

    class Connection:
        """Stands for a database, which the test doesn't start."""

        setAutoCommit = lambda self, on: steps.append(f"autocommit {on}")
        createStatement = lambda self: self
        executeUpdate = lambda self, sql: steps.append(sql)
        commit = lambda self: steps.append("commit")
        close = lambda self: steps.append("close")

    monkeypatch.setattr(sinks, "write_jdbc", lambda df, url, table, mode, **_: steps.append(f"{mode} {table} {df.columns}"))
    sinks.replace_jdbc_batch(spark.range(2), "jdbc:none", "wide", 3, connect=Connection)
    assert steps == [
        "overwrite wide_incoming ['id', 'batch_id']", "autocommit False", "DELETE FROM wide WHERE batch_id = 3",
        "INSERT INTO wide (id, batch_id) SELECT id, batch_id FROM wide_incoming", "commit", "close"]


def test_large_batches_of_arrivals_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(windows, "ARRIVALS_A_TASK", 10, raising=False)
    joined_up = "spark.sql.adaptive.coalescePartitions.enabled"
    root = tempfile.mkdtemp(prefix="windows-")
    line = """concat('{"table":"order_detail","type":"insert","ts":1,"data":{"order_id":1,"id":', id, '}}')"""
    rows = spark.range(400).selectExpr("id as record_id", "0 as kafka_partition", "timestamp'2025-01-01 10:00:01' as arrival_ts", f"{line} as value")
    tasks = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set(joined_up, False)
    try:
        windows.arrival_batch(rows, 0, root)
    finally:
        spark.conf.unset(joined_up)
    assert len(spark.read.parquet(f"{root}/members/batch_id=0").inputFiles()) > int(tasks)
    assert spark.conf.get("spark.sql.shuffle.partitions") == tasks
    assert {(r.orders, r.lines, r.pairs) for r in windows.arrival_result(spark, root).collect()} == {(0, 400, 0)}
