"""Plan shapes that the queries must keep at any scale."""

import contextlib
import io

import pytest

from martflow.plans import dau, docs, trade


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


QUERIES = [
    dau.dau_by_hour, dau.dau_total, dau.report_realtime_totals, dau.late_launch_audit, dau.new_devices_daily,
    trade.first_order_flags_batch, trade.gmv_by_province_daily, trade.top_skus_daily, trade.order_line_join_misses,
    trade.payment_allocation_batch, docs.doc_search, docs.doc_sorted_page, docs.doc_search_highlight,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_pairwise_joins(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_daily_devices_parse_once_and_hash_aggregate(spark, sf001):
    plan = _plan(dau.dau_by_hour(spark, sf001))
    assert plan.count("Generate ") == 1
    assert "SortAggregate" not in plan
    assert "ReadSchema: struct<arrival_ts:timestamp,value:string>" in plan


def test_top_skus_limit_each_day_before_the_shuffle(spark, sf001):
    plan = _plan(trade.top_skus_daily(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_hourly_orders_shuffle_only_typed_orders(spark, sf001):
    plan = _plan(trade.hourly_orders_report(spark, sf001))
    assert "order_info" in plan
    assert "order_detail" not in plan and "sku_num" not in plan and "birthday" not in plan
    exchanges = [part for part in plan.split("\n\n") if ") Exchange" in part]
    assert exchanges and not any("data#" in part for part in exchanges)


def test_product_reports_join_no_buyers_or_provinces(spark, sf001):
    for query in (trade.gmv_by_category_daily, trade.gmv_by_trademark_daily, trade.top_skus_daily):
        plan = _plan(query(spark, sf001))
        assert "gender" not in plan and "area_code" not in plan and "first_order" not in plan


def test_hour_comparison_reads_no_later_arrivals(spark, sf001):
    assert "LessThan(arrival_ts,2025-03-12" in _plan(dau.report_dau_hour_compare(spark, sf001))
