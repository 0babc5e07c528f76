"""Rebuilding the whole warehouse from the raw feeds in one run, after a fix or a loss."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators import orders, wide
from martflow.plans import cdc, dau, trade
from martflow.sources.releases import Release
from martflow.sources.tables import fresh_dir

# Tables with money, and the column that adds up to it.
PAID = {"dwd_order_info": "final_total_amount", "order_wide": "final_detail_amount"}
PAID_TYPE = "decimal(26,2)"


def write_warehouse(spark: SparkSession, data_dir: str, root: str) -> dict[str, DataFrame]:
    """Writes all tables as a new release under `root`; returns them as stored.

    Each feed is parsed once, so all tables come from the same input, and the wide table is
    built from the stored orders and lines.
    """
    shop = trade.TradeWarehouse(spark, data_dir)
    release = Release(spark, root)
    tables = {
        "dim_province": shop.dim_snapshot.province(),
        "dim_trademark": shop.dim_snapshot.trademark(),
        "dim_category3": shop.dim_snapshot.category3(),
        "dim_spu": shop.dim_snapshot.spu(),
        "dim_sku": shop.sku,
        "dim_user": shop.users,
        "user_status": orders.user_status(shop.firsts).drop("first_order_time"),
        "dwd_order_info": shop.dwd_orders,
        "dwd_order_detail": shop.dwd_lines,
        "dau": dau.dau_table(spark, data_dir),
    }
    stored = {name: release.write(name, table) for name, table in tables.items()}
    stored["order_wide"] = release.write("order_wide", wide.wide_rows(stored["dwd_order_info"], stored["dwd_order_detail"]))
    release.complete()
    return stored


def warehouse_rebuild(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """(table_name, rows, paid) of every table that a rebuild has written.

    With `root`, the new tables take the place of those of the last rebuild there
    (`sources.releases.released` reads them) once all of them are complete.
    """
    stored = write_warehouse(spark, data_dir, root or fresh_dir(spark, "warehouse"))
    reports = [
        table.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                  (F.coalesce(F.sum(PAID[name]), F.lit(0)) if name in PAID else F.lit(None)).cast(PAID_TYPE).alias("paid"))
        for name, table in stored.items()
    ]
    return reduce(DataFrame.unionByName, reports)


_TABLES_SQL = {
    "dim_province": cdc.DIM_PROVINCE_SQL, "dim_trademark": cdc.DIM_TRADEMARK_SQL, "dim_category3": cdc.DIM_CATEGORY3_SQL,
    "dim_spu": cdc.DIM_SPU_SQL, "dim_sku": cdc.DIM_SKU_SQL, "dim_user": cdc.DIM_USER_SQL, "user_status": trade.USER_STATUS_SQL,
    "dwd_order_info": trade.DWD_ORDER_INFO_SQL, "dwd_order_detail": trade.DWD_ORDER_DETAIL_SQL,
    "dau": dau.DAU_TABLE_SQL, "order_wide": trade.ORDER_WIDE_SQL,
}
# One row per table, counted in DuckDB SQL over the landed tables.
WAREHOUSE_REBUILD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows, "
    f"CAST({f'coalesce(sum({PAID[name]}), 0)' if name in PAID else 'NULL'} AS DECIMAL(26,2)) AS paid FROM ({sql})"
    for name, sql in _TABLES_SQL.items()
)
