"""The flat sales table that analysts slice by item, category, payment or hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import MONEY, category_of, payment_kind
from ..sources.tables import Tables
from .common import line_amount, order_lines, voided_flag


def sales_table(t: Tables) -> DataFrame:
    """One row per order line with its order, item, category and payment, and one row per order without lines.

    ``order_share`` splits each order's charged total over its rows in whole cents, in proportion to their line totals
    (those below 0 count as 0; equally if none is above 0). Each row gets the rounded running part less what the rows
    before it got, so an order's shares add up to its total exactly and none is more than a cent off.
    """
    kinds = (t.order_payments.groupBy(F.col("order_id").alias("id")).agg(F.min(payment_kind("method")).alias("payment_kind")))
    lines = order_lines(t).select(F.col("order_id").alias("id"), F.col("id").alias("line_id"), "menu_item_id", "quantity",
                                   line_amount().cast(MONEY).alias("line_total"))
    items = t.menu_items.select(F.col("id").alias("menu_item_id"), F.col("name").alias("item_name"), category_of("name").alias("category"))
    rows = voided_flag(t).join(kinds, "id", "left").join(lines, "id", "left")
    order, so_far = Window.partitionBy("id"), Window.partitionBy("id").orderBy("line_id").rowsBetween(Window.unboundedPreceding, 0)
    part = F.greatest(F.coalesce("line_total", F.lit(0)), F.lit(0)) * 100
    rows = rows.withColumn("_part", part.cast("decimal(28,0)"))
    rows = rows.withColumn("_part", F.when(F.sum("_part").over(order) > 0, F.col("_part")).otherwise(1).cast("decimal(28,0)"))
    rows = rows.withColumn("_whole", F.sum("_part").over(order)).withColumn("_upto", F.sum("_part").over(so_far))
    cents = "CAST(total_amount * 100 AS DECIMAL(10,0))"
    rows = rows.withColumn("_share", F.expr(f"({cents} * CAST(_upto AS DECIMAL(27,0))) div CAST(_whole AS DECIMAL(27,0))")
                           - F.expr(f"({cents} * CAST(_upto - _part AS DECIMAL(27,0))) div CAST(_whole AS DECIMAL(27,0))"))
    return (rows.join(items, "menu_item_id", "left")
            .select(F.col("id").alias("order_id"), "order_time", "cashier", "order_source", "voided", "payment_kind", "line_id", "menu_item_id",
                    "item_name", "category", "quantity", "line_total", (F.col("_share").cast("decimal(20,0)") / 100).cast("decimal(10,2)").alias("order_share")))
