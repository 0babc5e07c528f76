import pytest

from martflow.plans import cdc
from tests.oracle import assert_same

CASES = [
    (cdc.ods_maxwell_route, cdc.ODS_MAXWELL_ROUTE_SQL),
    (cdc.ods_canal_route, cdc.ODS_CANAL_ROUTE_SQL),
    (cdc.cdc_allowlist_route, cdc.CDC_ALLOWLIST_ROUTE_SQL),
    (cdc.cdc_reject_quarantine, cdc.CDC_REJECT_QUARANTINE_SQL),
    (cdc.cdc_current_state, cdc.CDC_CURRENT_STATE_SQL),
    (cdc.dim_province, cdc.DIM_PROVINCE_SQL),
    (cdc.dim_trademark, cdc.DIM_TRADEMARK_SQL),
    (cdc.dim_category3, cdc.DIM_CATEGORY3_SQL),
    (cdc.dim_spu, cdc.DIM_SPU_SQL),
    (cdc.dim_sku, cdc.DIM_SKU_SQL),
    (cdc.dim_user, cdc.DIM_USER_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), data_dir, sql)
