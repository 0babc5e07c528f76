import pytest

from martflow.plans import dau
from tests.oracle import assert_same

CASES = [
    (dau.dau_table, dau.DAU_TABLE_SQL),
    (dau.dau_total, dau.DAU_TOTAL_SQL),
    (dau.dau_by_hour, dau.DAU_BY_HOUR_SQL),
    (dau.dau_by_area_channel, dau.DAU_BY_AREA_CHANNEL_SQL),
    (dau.report_dau_hour_compare, dau.DAU_HOUR_COMPARE_SQL),
    (dau.report_realtime_totals, dau.REALTIME_TOTALS_SQL),
    (dau.new_devices_daily, dau.NEW_DEVICES_SQL),
    (dau.late_launch_audit, dau.LATE_LAUNCH_AUDIT_SQL),
    (dau.log_reject_quarantine, dau.LOG_REJECT_QUARANTINE_SQL),
    (dau.dau_daily_job, dau.DAU_TABLE_SQL),
    (dau.log_collect_route, dau.LOG_COLLECT_ROUTE_SQL),
    (dau.dau_stored_day_report, dau.DAU_STORED_DAY_SQL),
    (dau.device_retention_daily, dau.DEVICE_RETENTION_SQL),
    (dau.event_log_flatten, dau.EVENT_LOG_FLATTEN_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), data_dir, sql)


def test_hours_sum_to_totals(spark, sf001):
    hours = dau.dau_by_hour(spark, sf001).groupBy("dt").sum("dau").collect()
    totals = {r["dt"]: r["dau"] for r in dau.dau_total(spark, sf001).collect()}
    assert {r["dt"]: r["sum(dau)"] for r in hours} == totals


def test_dau_estimate_close(spark, sf001):
    exact = {r["dt"]: r["dau"] for r in dau.dau_total(spark, sf001).collect()}
    for r in dau.dau_approx(spark, sf001).collect():
        assert abs(r["dau_estimate"] - exact[r["dt"]]) <= 0.05 * exact[r["dt"]]
