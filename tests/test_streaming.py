"""Streaming jobs over tiny made-up topics, cut into several micro-batches.

Each test lands made-up messages as separate Parquet segments, runs a job
with one segment per micro-batch, and compares with the batch definition.
"""

import datetime as dt
import json
import os
import tempfile
import time
from decimal import Decimal

from martflow.operators import logs, reports
from martflow.sources import sinks, topics
from martflow.sources.tables import MESSAGE_SCHEMA
from martflow.sources.topics import topic_stream
from martflow.streaming import dau as dau_stream

UTC = dt.timezone.utc


def _ms(s):
    return int(dt.datetime.fromisoformat(s).replace(tzinfo=UTC).timestamp() * 1000)


def _land(spark, folder, segments):
    """Writes each list of (record_id, arrival iso, value) as its own segment, in order."""
    for i, seg in enumerate(segments):
        rows = [(rid, 0, dt.datetime.fromisoformat(a).replace(tzinfo=UTC), v) for rid, a, v in seg]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/segment={i:03d}")
        time.sleep(0.05)


def _launch(mid, when):
    return json.dumps({"common": {"mid": mid, "uid": "1", "ar": "a", "ch": "c", "vc": "v"}, "start": {},
                       "ts": _ms(when)})


LAUNCH_SEGMENTS = [
    [(1, "2025-01-01T09:10:00", _launch("a", "2025-01-01T09:00:00")),
     (2, "2025-01-01T09:31:00", _launch("b", "2025-01-01T09:30:00")),
     (3, "2025-01-01T09:31:00", "{bad")],
    [(4, "2025-01-01T12:00:00", _launch("a", "2025-01-01T08:00:00")),  # arrives late, earlier launch
     (5, "2025-01-02T00:10:00", _launch("a", "2025-01-02T00:00:00"))],
    [(6, "2025-01-02T10:05:00", _launch("c", "2025-01-02T10:00:00")),
     (7, "2025-01-05T00:00:00", _launch("d", "2025-01-02T11:00:00")),  # beyond 48 hours: dropped
     (5, "2025-01-02T00:10:00", _launch("a", "2025-01-02T00:00:00"))],  # a copy
]


def _all_lines(spark):
    rows = [(rid, 0, dt.datetime.fromisoformat(a).replace(tzinfo=UTC), v) for seg in LAUNCH_SEGMENTS
            for rid, a, v in seg]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_daily_job_with_restart_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="dau-stream-")
    topic = os.path.join(root, "topic")
    _land(spark, topic, LAUNCH_SEGMENTS[:2])
    dau_stream.start_daily_job(topic_stream(spark, topic, segments_per_batch=1), root).awaitTermination()
    # Restart on the same checkpoint after more segments land.
    for i, seg in enumerate(LAUNCH_SEGMENTS[2:], start=2):
        rows = [(rid, 0, dt.datetime.fromisoformat(a).replace(tzinfo=UTC), v) for rid, a, v in seg]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{topic}/segment={i:03d}")
    dau_stream.start_daily_job(topic_stream(spark, topic, segments_per_batch=1), root).awaitTermination()
    got = sorted((str(r.dt), r.mid, r.hr, r.ts) for r in dau_stream.daily_result(spark, root).collect())
    batch = logs.dau_rows(logs.first_launches(logs.counted_launches(_all_lines(spark))))
    want = sorted((str(r.dt), r.mid, r.hr, r.ts) for r in batch.collect())
    assert got == want
    assert ("2025-01-01", "a", "08", _ms("2025-01-01T08:00:00")) in got


def test_replayed_batch_changes_nothing(spark):
    root = tempfile.mkdtemp(prefix="keyed-")
    table = sinks.KeyedTable(spark, root, keys=["k"], order=["v"], keep="first")
    df = spark.createDataFrame([(1, 5), (2, 7)], "k int, v int")
    table.upsert(df, 0)
    table.upsert(spark.createDataFrame([(1, 3)], "k int, v int"), 1)
    first = sorted(table.read().collect())
    table.upsert(spark.createDataFrame([(1, 3)], "k int, v int"), 1)
    assert sorted(table.read().collect()) == first == [(1, 3), (2, 7)]


def test_hourly_stream_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="hourly-")
    topic = os.path.join(root, "topic")
    _land(spark, topic, LAUNCH_SEGMENTS)
    dau_stream.start_hourly_stream(topic_stream(spark, topic, segments_per_batch=1), root).awaitTermination()
    got = sorted((str(r.dt), r.hr, r.dau) for r in dau_stream.hourly_result(spark, root).collect())
    times = logs.first_launch_times(logs.counted_launches(_all_lines(spark)))
    want = sorted((str(r.dt), r.hr, r.dau) for r in reports.dau_by_hour(times).collect())
    assert got == want == [("2025-01-01", "08", 1), ("2025-01-01", "09", 1), ("2025-01-02", "00", 1),
                           ("2025-01-02", "10", 1)]


def _env(table, type_, data, ts):
    return json.dumps({"database": "shop", "table": table, "type": type_, "ts": ts, "data": data})


def _order(i, total, paid, when):
    return {"id": i, "user_id": 1, "original_total_amount": total, "final_total_amount": paid,
            "benefit_reduce_amount": 0, "feight_fee": 0, "province_id": 1, "order_status": "1001",
            "create_time": when}


def _line(i, order, price, when):
    return {"id": i, "order_id": order, "sku_id": 1, "order_price": price, "sku_num": 1, "sku_name": "s",
            "create_time": when}


def test_compaction_keeps_reads_equal(spark):
    root = tempfile.mkdtemp(prefix="compact-")
    table = sinks.KeyedTable(spark, root, keys=["k"], order=["v"], keep="first")
    batches = [[(1, 5), (2, 7)], [(1, 3)], [(3, 1), (2, 9)], [(2, 2)], [(1, 3), (4, 4)]]
    for i, rows in enumerate(batches):
        table.upsert(spark.createDataFrame(rows, "k int, v int"), i)
    plain = {b: sorted(table.read(before=b).collect()) for b in range(1, 6)}
    table.compact(2)
    table.compact(2)  # compacting again replaces the same snapshot
    for b in range(1, 6):
        assert sorted(table.read(before=b).collect()) == plain[b]
    assert sorted(table.read().collect()) == [(1, 3), (2, 2), (3, 1), (4, 4)]


def _segment_frame(spark, seg):
    rows = [(rid, 0, dt.datetime.fromisoformat(a).replace(tzinfo=UTC), v) for rid, a, v in seg]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_hourly_stream_resumes_after_stop(spark):
    root = tempfile.mkdtemp(prefix="hourly-resume-")
    topic = os.path.join(root, "topic")
    _land(spark, topic, LAUNCH_SEGMENTS[:1])
    dau_stream.start_hourly_stream(topic_stream(spark, topic, segments_per_batch=1), root).awaitTermination()
    for i, seg in enumerate(LAUNCH_SEGMENTS[1:], start=1):
        _segment_frame(spark, seg).coalesce(1).write.parquet(f"{topic}/segment={i:03d}")
    dau_stream.start_hourly_stream(topic_stream(spark, topic, segments_per_batch=1), root).awaitTermination()
    got = sorted((str(r.dt), r.hr, r.dau) for r in dau_stream.hourly_result(spark, root).collect())
    times = logs.first_launch_times(logs.counted_launches(_all_lines(spark)))
    assert got == sorted((str(r.dt), r.hr, r.dau) for r in reports.dau_by_hour(times).collect())


def test_dimension_stream_keeps_latest_versions(spark):
    from martflow.operators import cdc, dims
    from martflow.streaming import dims as dim_stream

    segments = [
        [(1, "2025-01-01T00:00:00", _env("base_province", "bootstrap-insert", {"id": 1, "name": "A", "area_code": "1"}, 1)),
         (2, "2025-01-01T00:00:00", _env("base_trademark", "bootstrap-insert", {"tm_id": 5, "tm_name": "x"}, 1))],
        [(3, "2025-01-02T00:00:00", _env("base_trademark", "update", {"tm_id": 5, "tm_name": "y"}, 3)),
         (4, "2025-01-02T00:00:00", _env("base_province", "update", {}, 4)),
         (5, "2025-01-02T00:00:00", _env("base_province", "delete", {"id": 1, "name": "A"}, 5))],
        [(6, "2025-01-03T00:00:00", _env("base_trademark", "update", {"tm_id": 5, "tm_name": "old"}, 2))],  # late, older
    ]
    root = tempfile.mkdtemp(prefix="dims-")
    topic = os.path.join(root, "topic")
    _land(spark, topic, segments)
    dim_stream.start_dimension_stream(topic_stream(spark, topic, segments_per_batch=1), root,
                                      tables=("base_province", "base_trademark")).awaitTermination()
    all_rows = _segment_frame(spark, [r for seg in segments for r in seg])
    cur = dims.current_rows(cdc.parse_envelopes(all_rows))
    for table, project in (("base_province", dims.province), ("base_trademark", dims.trademark)):
        got = sorted(dim_stream.dimension_result(spark, root, table).collect())
        assert got == sorted(project(cur).collect())
    assert [r.tm_name for r in dim_stream.dimension_result(spark, root, "base_trademark").collect()] == ["y"]


def test_compaction_of_a_table_partitioned_by_day(spark):
    root = tempfile.mkdtemp(prefix="compact-dt-")
    table = sinks.KeyedTable(spark, root, keys=["dt", "mid"], order=["ts"], keep="first", partition_by=["dt"])
    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    batches = [[(d1, "a", 5), (d2, "a", 9)], [(d1, "a", 3)], [(d2, "b", 1)], [(d1, "a", 4), (d2, "a", 2)]]
    for i, rows in enumerate(batches):
        table.upsert(spark.createDataFrame(rows, "dt date, mid string, ts bigint"), i)
        if i == 1:
            table.compact(1)
    got = sorted((str(r.dt), r.mid, r.ts) for r in table.read().collect())
    assert got == [("2025-01-01", "a", 3), ("2025-01-02", "a", 2), ("2025-01-02", "b", 1)]


def test_jobs_go_on_from_where_they_stopped(spark):
    from martflow.plans import cdc as cdc_plans
    from martflow.plans import dau as dau_plans
    from martflow.sources.tables import folder_names

    changes = [
        [(1, "2025-01-01T00:00:00", _env("base_province", "insert", {"id": 1, "name": "A"}, 1)),
         (2, "2025-01-01T00:00:00", _env("base_province", "insert", {"id": 2, "name": "B"}, 1))],
        [(3, "2025-01-02T00:00:00", _env("base_province", "update", {"id": 1, "name": "C"}, 2))],
    ]
    data, root = tempfile.mkdtemp(prefix="landed-"), tempfile.mkdtemp(prefix="jobs-")
    for i, names in enumerate([{1: "A", 2: "B"}, {1: "C", 2: "B"}]):
        _segment_frame(spark, changes[i]).write.mode("append").parquet(f"{data}/cdc_dim.parquet")
        got = cdc_plans.dim_province(spark, data, f"{root}/province")
        assert {r.id: r.name for r in got.collect()} == names
        _segment_frame(spark, LAUNCH_SEGMENTS[i]).write.mode("append").parquet(f"{data}/app_log.parquet")
        routes = dau_plans.log_collect_route(spark, data, f"{root}/log")
        assert routes.count() == [3, 5][i]
        devices = {(str(r.dt), r.mid, r.hr) for r in dau_plans.dau_daily_job(spark, data, f"{root}/dau").collect()}
        assert ("2025-01-01", "a", ["09", "08"][i]) in devices
    # The second run read only what had landed since the first.
    table = f"{root}/province/base_province"
    assert sorted(n for n in folder_names(spark, table) if n.startswith("batch")) == ["batch_id=0", "batch_id=1"]
    assert spark.read.parquet(f"{table}/batch_id=1").count() == 1


def test_keyed_table_looks_up_chosen_keys_and_reads_only_new_batches(spark):
    root = tempfile.mkdtemp(prefix="lookup-")
    table = sinks.KeyedTable(spark, root, keys=["k"], order=["v"], keep="first")
    for i in range(4):
        table.upsert(spark.createDataFrame([(1, 5 - i), (i + 2, None)], "k int, v int"), i)
    table.upsert(spark.createDataFrame([(2, 8)], "k int, v int"), 4)
    table.compact(2)
    keys = spark.createDataFrame([(1, "x"), (1, "y"), (2, "z"), (9, "w")], "k int, other string")
    # A known value wins over an unknown one.
    assert sorted(table.read(keys=keys).collect()) == [(1, 2), (2, 8)]
    files = table.read().inputFiles()
    assert files and not any(f"batch_id={i}/" in f for f in files for i in range(3))


def test_a_backlog_is_read_in_batches_of_bounded_size(spark):
    data, sizes = tempfile.mkdtemp(prefix="backlog-"), []
    for rows in LAUNCH_SEGMENTS:
        _segment_frame(spark, rows).coalesce(1).write.mode("append").parquet(f"{data}/app_log.parquet")
    stream = topics.landed_stream(spark, data, "app_log", batch_bytes=1)
    stream.writeStream.trigger(availableNow=True).option("checkpointLocation", f"{data}/checkpoint").foreachBatch(
        lambda batch, _: sizes.append(batch.count())).start().awaitTermination()
    assert sizes == [len(rows) for rows in LAUNCH_SEGMENTS]
