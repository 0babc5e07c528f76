import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from martflow.operators import cdc as cdc_rows
from martflow.operators import dims, products, visits
from martflow.plans import cdc, journeys, rebuild
from martflow.sources import releases
from martflow.streaming import routes
from tests.oracle import assert_same

CASES = [
    (journeys.device_visits, journeys.DEVICE_VISITS_SQL),
    (journeys.order_last_visit, journeys.ORDER_LAST_VISIT_SQL),
    (journeys.sku_funnel_daily, journeys.SKU_FUNNEL_DAILY_SQL),
    (journeys.skus_bought_together, journeys.SKUS_BOUGHT_TOGETHER_SQL),
    (cdc.dim_user_history, cdc.DIM_USER_HISTORY_SQL),
    (rebuild.warehouse_rebuild, rebuild.WAREHOUSE_REBUILD_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert assert_same(query(spark, data_dir), data_dir, sql) > 0


# All rows below are made up for the tests.

def _log(spark, *lines):
    rows = [(n, 0, None, json.dumps(line)) for n, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "record_id bigint, kafka_partition int, arrival_ts timestamp, value string")


def _line(mid, minute, page=None, uid=None, **extra):
    return {"common": {"mid": mid, "uid": uid, "ch": f"from {mid}"}, "ts": int(minute * 60_000), **({"page": {"page_id": page}} if page else {}), **extra}


def test_pause_of_the_gap_opens_a_visit(spark):
    log = _log(
        spark, _line("a", 29, "home"), _line("a", 58.9, "cart"), _line("a", 88.9, "late"), _line("a", 20, start={}),
        _line("a", 29, "home"), _line("b", 30, start={}), _line("", 30, "home"),
    )
    got = {(r.mid, r.visit_start.minute): (r.launches, r.pages, r.entry_page, r.exit_page)
           for r in visits.device_visits(visits.device_lines(log)).collect()}
    assert got == {("a", 20): (1, 2, "home", "cart"), ("a", 28): (0, 1, "late", "late"), ("b", 30): (1, 0, None, None)}


def test_last_visit_may_lie_days_back_and_ties_go_to_the_first_record(spark):
    log = _log(spark, _line("early", 1, uid="7"), _line("tied", 3000, uid=7), _line("second", 3000, uid="7"), _line("after", 9000, uid="7"))
    at = lambda minute: dt.datetime.fromtimestamp(minute * 60, dt.timezone.utc)
    rows = [(1, 7, at(1)), (2, 7, at(2999)), (3, 7, at(3000)), (4, 7, at(8999)), (5, 7, at(0)), (6, None, at(5000)), (7, 7, None), (8, 8, at(5000))]
    orders = spark.createDataFrame(rows, "id bigint, user_id bigint, create_time timestamp").withColumn("final_total_amount", F.lit(1).cast("decimal(16,2)"))
    found = visits.last_visits(visits.order_timeline(orders, visits.user_lines(log))).collect()
    assert {r.order_id: r.mid for r in found} == {1: "early", 2: "early", 3: "tied", 4: "tied", 5: None, 6: None, 7: None, 8: None}


def test_partners_are_counted_once_an_order(spark):
    lines = spark.createDataFrame([(1, 10), (1, 10), (1, 20), (1, 30), (2, 10), (2, 30), (3, 40), (None, 10)], "order_id bigint, sku_id bigint")
    got = {(r.sku_id, r.rank): (r.other_sku_id, r.orders) for r in products.bought_together(lines, partners=1).collect()}
    assert got == {(10, 1): (30, 2), (20, 1): (10, 1), (30, 1): (10, 2)}


def test_history_joins_equal_versions_and_ignores_deletes(spark):
    def version(ts, level, kind="update"):
        return {"table": "user_info", "type": kind, "ts": ts, "data": {"id": 1, "user_level": level, "gender": None}}

    log = _log(spark, version(10, "1", "insert"), version(20, "1"), version(30, "2"), version(30, "3"), version(40, "9", "delete"), version(25, "1"), version(50, "1"))
    got = [(r.user_level, r.valid_from.second, r.valid_to and r.valid_to.second) for r in dims.user_history(cdc_rows.parse_envelopes(log)).orderBy("valid_from").collect()]
    assert got == [("1", 10, 30), ("3", 30, 50), ("1", 50, None)]


def test_release_is_seen_only_when_complete(spark, tmp_path):
    root = str(tmp_path / "tables")
    with pytest.raises(FileNotFoundError):
        releases.released(spark, root, "t")
    for rows, whole in ((3, True), (5, False), (7, True)):
        release = releases.Release(spark, root)
        assert release.write("t", spark.range(rows)).count() == rows
        before = 0 if rows == 3 else 3
        if before:
            assert releases.released(spark, root, "t").count() == before
        if whole:
            release.complete()
    assert releases.released(spark, root, "t").count() == 7


def test_routes_replace_a_repeated_batch(spark, tmp_path):
    canal = _log(spark, {"table": "t", "type": "INSERT", "data": [{"id": "1"}, {"id": "2"}]}, {"type": "INSERT", "data": [{"id": "3"}]})
    maxwell = _log(spark, {"table": "t", "type": "insert", "data": {"id": 1}}, {"table": "t", "type": "delete", "data": {"id": 1}})
    for feed, batch in (("canal", canal), ("canal", canal), ("maxwell", maxwell)):
        routes.route_batch(batch, 0, str(tmp_path), feed)
    got = sorted((r.source, r.record_id, r.pos, r.topic) for r in routes.routed(spark, str(tmp_path)).collect())
    assert got == [("canal", 1, 0, "ods_t"), ("canal", 1, 1, "ods_t"), ("maxwell", 1, 0, "ods_t")]
