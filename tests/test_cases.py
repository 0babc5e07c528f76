"""Small hand-worked cases.  All input rows here are made up for the tests."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from martflow.functions import labels as L
from martflow.operators import allocation, cdc, dims, logs, orders, reports, wide

UTC = dt.timezone.utc


def _ms(s: str) -> int:
    return int(dt.datetime.fromisoformat(s).replace(tzinfo=UTC).timestamp() * 1000)


def _messages(spark, values, arrival="2025-01-01T00:00:00"):
    arrive = dt.datetime.fromisoformat(arrival).replace(tzinfo=UTC)
    rows = [(i + 1, 0, arrive, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "record_id bigint, kafka_partition int, arrival_ts timestamp, value string")


def _launch(mid, when, **extra):
    doc = {"common": {"mid": mid, "uid": "u", "ar": "1", "ch": "c", "vc": "v"}, "start": {}, "ts": _ms(when)}
    doc.update(extra)
    return json.dumps(doc)


def test_log_routing(spark):
    values = [
        '{"common":{"mid":"a"},"start":{},"ts":1}',
        '{"common":{"mid":"a"},"start":null,"ts":1}',
        '{"common":{"mid":"a"},"ts":1}',
        "{bad",
        None,
        '  {"start":{"entry":"icon"}}\n',
    ]
    got = {r.record_id: r.route for r in logs.route_lines(_messages(spark, values)).collect()}
    assert got == {1: "start", 2: "event", 3: "event", 4: "reject", 5: "reject", 6: "start"}


def test_launch_rejects(spark):
    values = [
        None,
        "{bad",
        '{"start":{},"ts":1}',
        '{"start":{},"common":"x","ts":1}',
        '{"start":{},"common":{"mid":""},"ts":1}',
        '{"start":{},"common":{"mid":"a"},"ts":"1.5"}',
        '{"start":{},"common":{"mid":"a"},"ts":"17"}',
        '{"common":{},"ts":1}',
    ]
    got = {r.record_id: r.reason for r in logs.launch_rejects(_messages(spark, values)).collect()}
    assert got == {1: "null", 2: "unparseable", 3: "no_common", 4: "no_common", 5: "no_mid", 6: "bad_ts"}


def test_dau_hand_worked(spark):
    values = [
        _launch("a", "2025-01-01T09:00:00"),
        _launch("a", "2025-01-01T23:59:59"),
        _launch("b", "2025-01-01T09:30:00"),
        _launch("a", "2025-01-02T00:00:00"),
        _launch("c", "2025-01-02T10:00:00"),
    ]
    counted = logs.counted_launches(_messages(spark, values, arrival="2025-01-02T12:00:00"))
    times = logs.first_launch_times(counted)
    hourly = {(str(r.dt), r.hr): r.dau for r in reports.dau_by_hour(times).collect()}
    assert hourly == {("2025-01-01", "09"): 2, ("2025-01-02", "00"): 1, ("2025-01-02", "10"): 1}
    totals = {str(r.dt): r.dau for r in reports.dau_total(times).collect()}
    assert totals == {"2025-01-01": 2, "2025-01-02": 2}
    new = {str(r.dt): r.new_devices for r in reports.new_devices(counted).collect()}
    assert new == {"2025-01-01": 2, "2025-01-02": 1}
    report = {r.id: r.value for r in reports.realtime_totals(counted, "2025-01-02").collect()}
    assert report == {"dau": 2, "new_mid": 1}
    empty_day = {r.id: r.value for r in reports.realtime_totals(counted, "2030-01-01").collect()}
    assert empty_day == {"dau": 0, "new_mid": 0}


def test_late_launch_is_dropped_and_audited(spark):
    values = [_launch("a", "2025-01-01T09:00:00")]
    on_time = _messages(spark, values, arrival="2025-01-02T23:59:59")
    late = _messages(spark, values, arrival="2025-01-03T00:00:00")
    assert logs.counted_launches(on_time).count() == 1
    assert logs.counted_launches(late).count() == 0
    audit = reports.late_launch_audit(logs.launches(late)).collect()
    assert [(r.late_launches, r.late_devices) for r in audit] == [(1, 1)]


def test_first_launch_tie_break_and_copies(spark):
    values = [_launch("a", "2025-01-01T09:00:00", extra="x"), _launch("a", "2025-01-01T09:00:00")]
    msgs = _messages(spark, values).unionByName(_messages(spark, values))  # copies share record_id
    first = logs.first_launches(logs.counted_launches(msgs)).collect()
    assert [(r.mid, r.record_id) for r in first] == [("a", 1)]


def _envelope(table, type_, data, ts=100, **extra):
    doc = {"database": "shop", "table": table, "type": type_, "ts": ts, "data": data}
    doc.update(extra)
    return json.dumps(doc)


def test_maxwell_and_canal_routing(spark):
    maxwell = [
        _envelope("spu_info", "insert", {"id": 1}),
        _envelope("spu_info", "update", {"id": 1}),
        _envelope("spu_info", "bootstrap-insert", {"id": 1}),
        _envelope("spu_info", "update", {}),
        _envelope("spu_info", "delete", {"id": 1}),
        _envelope("spu_info", "bootstrap-start", {}),
        '{"table": 5, "type": "insert", "data": {"id": 1}}',
    ]
    routed = cdc.maxwell_route(_messages(spark, maxwell)).collect()
    assert sorted(r.record_id for r in routed) == [1, 2, 3]
    assert {r.topic for r in routed} == {"ods_spu_info"}
    canal = [
        json.dumps({"type": "INSERT", "table": "spu_info", "data": [{"id": "1"}, {"id": "2"}]}),
        json.dumps({"type": "UPDATE", "table": "spu_info", "data": [{"id": "1"}]}),
        json.dumps({"type": "DELETE", "table": "spu_info", "data": [{"id": "1"}]}),
        json.dumps({"type": "INSERT", "table": "spu_info", "data": []}),
        '{"type": "INSERT", "data": [',
    ]
    rows = cdc.canal_route(_messages(spark, canal)).collect()
    assert sorted((r.record_id, r.pos, json.loads(r.data)["id"]) for r in rows) == [(1, 0, "1"), (1, 1, "2")]
    parsed = [int(json.loads(r.data)["id"]) for r in rows]
    assert parsed == [1, 2] or parsed == [2, 1]


def test_envelope_rejects(spark):
    values = [None, "[1]", '{"type":"insert"}', '{"table":"x","type":7}', '{"table":"x","type":"table-alter"}']
    got = {r.record_id: r.reason for r in cdc.envelope_rejects(_messages(spark, values), "t").collect()}
    assert got == {1: "null", 2: "unparseable", 3: "no_table", 4: "no_type"}


def test_latest_version_wins_in_any_order(spark):
    a = _envelope("base_trademark", "insert", {"tm_id": 1, "tm_name": "x"}, ts=1)
    b = _envelope("base_trademark", "update", {"tm_id": 1, "tm_name": "y"}, ts=2)
    for values in ([a, b], [b, a]):
        cur = dims.current_rows(cdc.parse_envelopes(_messages(spark, values)))
        assert [r.tm_name for r in dims.trademark(cur).collect()] == ["y"]


def test_quoted_numbers_parse(spark):
    values = [_envelope("sku_info", "insert", {"id": "7", "price": "12.50", "tm_id": "3", "spu_id": None})]
    cur = dims.current_rows(cdc.parse_envelopes(_messages(spark, values)))
    row = dims.sku(cur).collect()[0]
    assert (row.id, row.price, row.tm_id, row.tm_name) == (7, Decimal("12.50"), 3, None)


def test_age_bands_and_gender(spark):
    as_of = dt.date(2025, 3, 15)
    days = [7299, 7300, 11314, 11315]
    rows = [(as_of - dt.timedelta(days=d), g) for d, g in zip(days, ["M", "F", "", None])] + [(None, "M")]
    df = spark.createDataFrame(rows, "birthday date, gender string")
    got = [(r.a, r.g) for r in df.select(L.age_group(F.col("birthday"), as_of).alias("a"),
                                         L.gender_label(F.col("gender")).alias("g")).collect()]
    assert got == [(L.AGE_UNDER_20, L.GENDER_MALE), (L.AGE_20_TO_30, L.GENDER_FEMALE),
                   (L.AGE_20_TO_30, L.GENDER_FEMALE), (L.AGE_OVER_30, L.GENDER_FEMALE), (None, L.GENDER_MALE)]


def _orders(spark, rows):
    schema = "id bigint, user_id bigint, create_time timestamp"
    return spark.createDataFrame(
        [(i, u, dt.datetime.fromisoformat(t).replace(tzinfo=UTC)) for i, u, t in rows], schema)


def test_first_order_hand_worked(spark):
    batch = [(11, 1, "2025-01-01T10:05:00"), (12, 1, "2025-01-01T10:00:00"),
             (21, 2, "2025-01-01T10:00:00"), (22, 2, "2025-01-01T10:00:00"),
             (13, 1, "2025-01-02T10:00:00"), (31, None, "2025-01-01T09:00:00")]
    flagged = orders.flag_first_orders(_orders(spark, batch))
    ones = sorted(r.id for r in flagged.collect() if r.if_first_order == "1")
    assert ones == [12, 21]
    assert flagged.count() == len(batch)


def _alloc(spark, amounts, original, paid):
    rows = [(1, i + 1, Decimal(a), 1, Decimal(original), Decimal(paid)) for i, a in enumerate(amounts)]
    df = spark.createDataFrame(rows, "order_id bigint, order_detail_id bigint, order_price decimal(16,2), "
                                     "sku_num bigint, original_total_amount decimal(16,2), "
                                     "final_total_amount decimal(16,2)")
    out = allocation.allocate(df).orderBy("order_detail_id").collect()
    return [str(r.final_detail_amount) for r in out]


def test_allocation_table(spark):
    assert _alloc(spark, ["40.00", "40.00", "40.00"], "120.00", "100.00") == ["33.33", "33.33", "33.34"]
    assert _alloc(spark, ["10.10", "20.20"], "30.30", "25.00") == ["8.33", "16.67"]
    assert _alloc(spark, ["50.00"], "50.00", "58.00") == ["58.00"]
    assert _alloc(spark, ["40.00", "40.00"], "120.00", "100.00") == ["33.33", "33.33"]
    assert _alloc(spark, ["40.00", "40.00", "40.00", "0.00"], "120.00", "100.00") == ["33.33", "33.33", "33.34", "0.00"]
    assert _alloc(spark, ["0.00", "0.00"], "0.00", "8.00") == ["8.00", "0.00"]


def test_allocation_sums_to_paid_for_complete_orders(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for order in range(1, 200):
        amounts = [Decimal(rnd.randint(0, 99999)) / 100 for _ in range(rnd.randint(1, 12))]
        original = sum(amounts)
        paid = max(Decimal(0), original - Decimal(rnd.randint(0, 5000)) / 100 + rnd.choice([0, 10]))
        for i, a in enumerate(amounts):
            rows.append((order, order * 100 + i, a, 1, original, paid))
    df = spark.createDataFrame(rows, "order_id bigint, order_detail_id bigint, order_price decimal(16,2), "
                                     "sku_num bigint, original_total_amount decimal(16,2), "
                                     "final_total_amount decimal(16,2)")
    per_order = allocation.allocate(df).groupBy("order_id").agg(
        F.sum("final_detail_amount").alias("s"), F.first("final_total_amount").alias("p"),
        F.bool_and("order_complete").alias("c"))
    assert per_order.where(F.col("c") & (F.col("s") != F.col("p"))).count() == 0
    assert per_order.where(~F.col("c")).count() == 0


def test_join_tolerance(spark):
    base = dt.datetime(2025, 1, 1, 10, 0, 0, tzinfo=UTC)
    o = spark.createDataFrame([(1, base), (2, base)], "id bigint, create_time timestamp")
    lines = [(10, 1, base - dt.timedelta(seconds=5)), (11, 1, base + dt.timedelta(seconds=20)),
             (12, 1, base + dt.timedelta(seconds=21)), (13, 9, base)]
    l = spark.createDataFrame(lines, "id bigint, order_id bigint, create_time timestamp")
    pairs = wide.join_order_lines(o, l, tolerance_seconds=20).select("l_id").collect()
    assert sorted(r.l_id for r in pairs) == [10, 11]


def test_day_boundaries_and_line_amount(spark):
    from martflow.functions import money
    from martflow.functions import time as T

    df = spark.createDataFrame([(_ms("2025-01-01T23:59:59"), dt.date(2025, 3, 1), Decimal("19.99"), 3)],
                               "ts bigint, d date, price decimal(16,2), qty bigint")
    r = df.select(T.ms_to_next_midnight(F.col("ts")).alias("s"), T.previous_day(F.col("d")).alias("p"),
                  money.line_amount(F.col("price"), F.col("qty")).alias("a"),
                  T.epoch_ms_hour(F.col("ts")).alias("h"), T.epoch_ms_minute(F.col("ts")).alias("m"),
                  T.epoch_ms_second(F.col("ts")).alias("sec")).first()
    assert (r.s, r.p, r.a, r.h, r.m, r.sec) == (1, dt.date(2025, 2, 28), Decimal("59.97"), "23", "59", "59")


def test_allocation_extreme_amounts_do_not_overflow(spark):
    # A share far beyond any amount (inconsistent totals) is null instead of failing the job.
    assert _alloc(spark, ["99999999999999.99"], "0.01", "99999999999999.99") == ["None"]
    assert _alloc(spark, ["99999999999999.99", "1.00"], "99999999999999.99", "0.03") == ["0.03", "0.00"]
    assert _alloc(spark, ["0.01", "99999999999999.98"], "99999999999999.99", "99999999999999.99") == \
        ["0.01", "99999999999999.98"]


def test_out_of_range_ts_does_not_fail(spark):
    values = ['{"common":{"mid":"a"},"start":{},"ts":9000000000000000000}', _launch("b", "2025-01-01T09:00:00")]
    got = logs.counted_launches(_messages(spark, values, arrival="2025-01-01T10:00:00")).collect()
    assert [r.mid for r in got] == ["b"]
