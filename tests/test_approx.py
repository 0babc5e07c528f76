"""Approximate reports checked against exact answers computed from the same rows."""

import bisect
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from martflow.plans import dau, trade
from martflow.plans.trade import TradeWarehouse
from martflow.operators import orders


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_dau_estimate_within_five_percent(spark, request, which):
    data_dir = request.getfixturevalue(which)
    exact = {r.dt: r.dau for r in dau.dau_total(spark, data_dir).collect()}
    est = {r.dt: r.dau_estimate for r in dau.dau_approx(spark, data_dir).collect()}
    assert set(est) == set(exact)
    for d, n in exact.items():
        assert abs(est[d] - n) <= 0.05 * n


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_buyers_within_five_percent(spark, request, which):
    data_dir = request.getfixturevalue(which)
    o = orders.with_time_parts(TradeWarehouse(spark, data_dir).orders)
    exact = {(r.create_date, r.province_id): r.n for r in
             o.groupBy("create_date", "province_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    est = {(r.create_date, r.province_id): r.buyers_estimate
           for r in trade.distinct_buyers_approx(spark, data_dir).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quantile_ranks_within_one_percent(spark, request, which):
    data_dir = request.getfixturevalue(which)
    o = orders.with_time_parts(TradeWarehouse(spark, data_dir).orders).where(F.col("final_total_amount").isNotNull())
    by_day = defaultdict(list)
    for r in o.select("create_date", "final_total_amount").collect():
        by_day[r.create_date].append(float(r.final_total_amount))
    got = {r.create_date: r for r in trade.order_amount_quantiles_approx(spark, data_dir).collect()}
    assert set(got) == set(by_day)
    for d, values in by_day.items():
        values.sort()
        n = len(values)
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
            v = got[d][col]
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            target = q * n
            assert v in values
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_top_skus_cover_heavy_hitters(spark, request, which):
    data_dir = request.getfixturevalue(which)
    lines = TradeWarehouse(spark, data_dir).lines
    exact = {r.sku_id: r.q for r in lines.groupBy("sku_id").agg(F.sum("sku_num").alias("q")).collect()}
    total = sum(v for v in exact.values() if v)
    got = {r.sku_id: r.quantity_estimate for r in trade.top_skus_approx(spark, data_dir).collect()}
    assert len(got) <= 20
    for sku, q in exact.items():
        if q and q > 0.01 * total:
            assert sku in got
    for sku, q in got.items():
        assert abs(q - exact[sku]) <= 0.005 * total
