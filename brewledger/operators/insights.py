"""Reconciliation reports for the shop's manager: prices charged against the
current menu, voids per cashier, and orders left unpaid or short-paid.

Like the other reports they take whole tables, aggregate map-side before any
shuffle, and meet the catalogue (a fixed-size table) only after aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import MONEY, ratio
from ..sources.tables import Tables
from .common import active_orders, distinct_lines, voided_flag


def item_price_drift(t: Tables) -> DataFrame:
    """Per menu item and month of the order, how many distinct lines were charged
    below, at or above the item's current menu price (lines of unknown items or
    orders drop out)."""
    months = t.pos_orders.select(F.col("id").alias("order_id"),
                                 F.trunc(F.to_date("order_time"), "month").alias("month"))
    per = (distinct_lines(t).join(months, "order_id")
           .groupBy("menu_item_id", "month", "price_charged")
           .agg(F.count(F.lit(1)).alias("n")))
    menu = t.menu_items.select(F.col("id").alias("menu_item_id"), F.col("price").alias("menu_price"))
    p, m = F.col("price_charged"), F.col("menu_price")
    return (per.join(menu, "menu_item_id")
            .groupBy("menu_item_id", "month")
            .agg(F.sum("n").alias("lines"),
                 F.sum(F.when(p < m, F.col("n")).otherwise(0)).alias("below_menu"),
                 F.sum(F.when(p == m, F.col("n")).otherwise(0)).alias("at_menu"),
                 F.sum(F.when(p > m, F.col("n")).otherwise(0)).alias("above_menu"))
            .select("menu_item_id", "month", F.col("lines").cast("bigint"),
                    F.col("below_menu").cast("bigint"), F.col("at_menu").cast("bigint"),
                    F.col("above_menu").cast("bigint"))
            .orderBy("menu_item_id", "month"))


ITEM_PRICE_DRIFT_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_items),
j AS (SELECT l.menu_item_id, CAST(date_trunc('month', o.order_time) AS DATE) AS month, l.price_charged, m.price
      FROM l JOIN pos_orders o ON o.id = l.order_id JOIN menu_items m ON m.id = l.menu_item_id)
SELECT menu_item_id, month, count(*) AS lines, count(*) FILTER (WHERE price_charged < price) AS below_menu,
       count(*) FILTER (WHERE price_charged = price) AS at_menu,
       count(*) FILTER (WHERE price_charged > price) AS above_menu
FROM j GROUP BY 1, 2 ORDER BY 1, 2
"""


def cashier_void_rate(t: Tables) -> DataFrame:
    """Per cashier as stored (the no-cashier group included): orders taken, orders
    voided, voided header sales and the share of orders voided."""
    f = voided_flag(t)
    v = F.col("voided")
    return (f.groupBy(F.col("cashier").alias("cashier_employee_id"))
            .agg(F.count(F.lit(1)).alias("orders"), F.count(F.when(v, 1)).alias("voided_orders"),
                 F.coalesce(F.sum(F.when(v, F.col("total_amount"))), F.lit(0)).cast(MONEY).alias("voided_sales"))
            .withColumn("void_rate", ratio("voided_orders", "orders"))
            .orderBy(F.desc("void_rate"), F.asc_nulls_last("cashier_employee_id")))


CASHIER_VOID_RATE_SQL = """
WITH f AS (SELECT o.*, o.id IN (SELECT order_id FROM order_voids) AS voided FROM pos_orders o)
SELECT cashier AS cashier_employee_id, count(*) AS orders, count(*) FILTER (WHERE voided) AS voided_orders,
       CAST(coalesce(sum(total_amount) FILTER (WHERE voided), 0) AS DECIMAL(38,2)) AS voided_sales,
       CAST(count(*) FILTER (WHERE voided) AS DOUBLE) / count(*) AS void_rate
FROM f GROUP BY 1 ORDER BY 5 DESC, 1 NULLS LAST
"""


def unpaid_orders(t: Tables) -> DataFrame:
    """Per order date, active orders with no payment and those whose distinct
    payments fall short of the header total, with the amounts outstanding."""
    paid = (t.order_payments.dropDuplicates().groupBy(F.col("order_id").alias("id"))
            .agg(F.sum("amount").alias("paid")))
    a = active_orders(t).join(paid, "id", "left")
    none = F.col("paid").isNull()
    short = ~none & (F.col("paid") < F.col("total_amount"))
    return (a.groupBy(F.to_date("order_time").alias("order_date"))
            .agg(F.count(F.when(none, 1)).alias("unpaid_orders"),
                 F.coalesce(F.sum(F.when(none, F.col("total_amount"))), F.lit(0)).cast(MONEY).alias("unpaid_amount"),
                 F.count(F.when(short, 1)).alias("short_paid_orders"),
                 F.coalesce(F.sum(F.when(short, F.col("total_amount") - F.col("paid"))), F.lit(0))
                 .cast(MONEY).alias("shortfall"))
            .orderBy("order_date"))


UNPAID_ORDERS_SQL = """
WITH p AS (SELECT order_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1),
a AS (SELECT o.*, p.paid FROM pos_orders o LEFT JOIN p ON p.order_id = o.id
      WHERE o.id NOT IN (SELECT order_id FROM order_voids))
SELECT CAST(order_time AS DATE) AS order_date, count(*) FILTER (WHERE paid IS NULL) AS unpaid_orders,
       CAST(coalesce(sum(total_amount) FILTER (WHERE paid IS NULL), 0) AS DECIMAL(38,2)) AS unpaid_amount,
       count(*) FILTER (WHERE paid < total_amount) AS short_paid_orders,
       CAST(coalesce(sum(total_amount - paid) FILTER (WHERE paid < total_amount), 0) AS DECIMAL(38,2)) AS shortfall
FROM a GROUP BY 1 ORDER BY 1
"""
