import pytest

from martflow.plans import trade
from tests.oracle import assert_same

CASES = [
    (trade.dwd_order_info, trade.DWD_ORDER_INFO_SQL),
    (trade.dwd_order_detail, trade.DWD_ORDER_DETAIL_SQL),
    (trade.first_order_flags_batch, trade.FIRST_ORDER_FLAGS_SQL),
    (trade.user_status_rebuild, trade.USER_STATUS_SQL),
    (trade.user_first_order_lookup, trade.USER_FIRST_ORDER_LOOKUP_SQL),
    (trade.line_sku_exists, trade.LINE_SKU_EXISTS_SQL),
    (trade.order_current_status, trade.ORDER_CURRENT_STATUS_SQL),
    (trade.order_amount_validation, trade.ORDER_AMOUNT_VALIDATION_SQL),
    (trade.hourly_orders_report, trade.HOURLY_ORDERS_SQL),
    (trade.order_status_daily, trade.ORDER_STATUS_DAILY_SQL),
    (trade.first_order_gmv_daily, trade.FIRST_ORDER_GMV_SQL),
    (trade.order_wide_batch, trade.ORDER_WIDE_SQL),
    (trade.dws_order_wide, trade.DWS_ORDER_WIDE_SQL),
    (trade.payment_allocation_batch, trade.PAYMENT_ALLOCATION_SQL),
    (trade.allocation_balance_check, trade.ALLOCATION_BALANCE_SQL),
    (trade.order_line_join_misses, trade.ORDER_LINE_JOIN_MISSES_SQL),
    (trade.gmv_by_province_daily, trade.GMV_BY_PROVINCE_SQL),
    (trade.gmv_by_category_daily, trade.GMV_BY_CATEGORY_SQL),
    (trade.gmv_by_trademark_daily, trade.GMV_BY_TRADEMARK_SQL),
    (trade.orders_by_age_gender, trade.ORDERS_BY_AGE_GENDER_SQL),
    (trade.top_skus_daily, trade.TOP_SKUS_DAILY_SQL),
    (trade.payment_reconcile, trade.PAYMENT_RECONCILE_SQL),
    (trade.visit_to_order_daily, trade.VISIT_TO_ORDER_SQL),
    (trade.order_arrival_windows, trade.ORDER_ARRIVAL_WINDOWS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), data_dir, sql)
