"""Splitting an order's amount paid across its lines, to the cent.

In whole cents, with a = price x quantity of a line, O the order's original
total and P its final (paid) total, lines taken by ascending line id:

* share = round half up (P * a / O), 0 when O is 0;
* the closing line is the first whose running sum of a equals O; it gets
  P minus the shares of the lines before it, and lines after it get 0;
* an order without a closing line (lines missing) gives every line its share.

So the lines of a complete order always add up to P exactly.  The window is
partitioned by order, whose line count is bounded by the order itself, and it
reuses the partitioning of the order-line join that precedes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.money import CENTS, from_cents, half_up_share, line_amount_cents, to_cents


def allocate(rows: DataFrame, order_col: str = "order_id", line_col: str = "order_detail_id",
             price_col: str = "order_price", qty_col: str = "sku_num",
             original_col: str = "original_total_amount", final_col: str = "final_total_amount",
             go_on: bool = False) -> DataFrame:
    """Adds final_detail_amount (money) and is_closing / order_complete flags.

    With `go_on`, `rows` are lines that come after others of their order.  They hold what those
    added up to: sum_amounts and sum_shares in whole cents, and whether the order was `closed`.
    """
    amounts, shares, closed = (F.col("sum_amounts"), F.col("sum_shares"), F.col("closed")) if go_on else (
        F.lit(0).cast(CENTS), F.lit(0).cast(CENTS), F.lit(False))
    a = line_amount_cents(F.col(price_col), F.col(qty_col))
    o = to_cents(F.col(original_col))
    p = to_cents(F.col(final_col))
    by_order = Window.partitionBy(order_col).orderBy(line_col)
    running = by_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = by_order.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(order_col)

    staged = (
        rows.withColumn("_a", a)
        .withColumn("_o", o)
        .withColumn("_p", p)
        .withColumn("_share", half_up_share(F.col("_p"), F.col("_a"), F.col("_o")))
        .withColumn("_cum_a", F.sum("_a").over(running) + amounts)
        .withColumn("_shares_before", F.coalesce(F.sum("_share").over(before), F.lit(0).cast(CENTS)) + shares)
    )
    closing_line = F.min(F.when((F.col("_cum_a") == F.col("_o")) & ~closed, F.col(line_col))).over(whole)
    staged = staged.withColumn("_closing", closing_line)
    cents = (
        F.when(closed, F.lit(0).cast(CENTS))
        .when(F.col("_closing").isNull(), F.col("_share"))
        .when(F.col(line_col) == F.col("_closing"), F.col("_p") - F.col("_shares_before"))
        .when(F.col(line_col) > F.col("_closing"), F.lit(0).cast(CENTS))
        .otherwise(F.col("_share"))
    )
    return (
        staged.withColumn("final_detail_amount", from_cents(cents))
        .withColumn("is_closing", F.coalesce(F.col(line_col) == F.col("_closing"), F.lit(False)))
        .withColumn("order_complete", F.col("_closing").isNotNull() | closed)
        .drop("_a", "_o", "_p", "_share", "_cum_a", "_shares_before", "_closing")
    )
