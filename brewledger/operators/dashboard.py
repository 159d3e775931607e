"""Manager dashboard figures and order views.

The dashboard mixes gross figures (totals) with net ones (trend, best sellers,
peak hours, revenue), as the shop's manager page does. Net means without voided
orders: lines and headers are anti- or semi-joined against ``order_voids``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.columns import MONEY, category_of, ratio
from .menu import category_sql
from ..sources.tables import Tables
from .common import active_orders as _active_orders
from .common import distinct_lines, line_amount, net_lines, voided_flag

ACTIVE_ORDERS_SQL = """
SELECT o.* FROM pos_orders o WHERE NOT EXISTS (SELECT 1 FROM order_voids v WHERE v.order_id = o.id)
"""


def active_orders(t: Tables) -> DataFrame:
    """Every header whose id has no void row, columns as stored."""
    return _active_orders(t).select("id", "order_time", "total_amount", "cashier", "order_source")


def dashboard_totals(t: Tables) -> DataFrame:
    """Gross header-basis count, sales, average order and distinct cashiers."""
    return (t.pos_orders.agg(F.count(F.lit(1)).alias("orders"),
                             F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY).alias("sales"),
                             F.count_distinct("cashier").alias("active_cashiers"))
            .select("orders", "sales",
                    F.coalesce(ratio("sales", "orders"), F.lit(0.0)).alias("average_order"),
                    "active_cashiers"))


DASHBOARD_TOTALS_SQL = """
SELECT count(*) AS orders, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS sales,
       coalesce(CAST(sum(total_amount) AS DOUBLE) / nullif(count(*), 0), 0) AS average_order,
       count(DISTINCT cashier) AS active_cashiers
FROM pos_orders
"""


def order_log(t: Tables, k: int = 250) -> DataFrame:
    """The ``k`` orders with the largest id, marked ACTIVE or VOIDED.

    The top-k is taken first, so only ``k`` headers meet the voids.
    """
    latest = t.pos_orders.orderBy(F.desc("id")).limit(k)
    voids = t.order_voids.select(F.col("order_id").alias("id"), "voided_at", "manager_id",
                                 F.lit(True).alias("_v"))
    return (latest.join(voids, "id", "left")
            .select("id", "order_time", "total_amount", "cashier", "order_source",
                    F.when(F.col("_v"), F.lit("VOIDED")).otherwise(F.lit("ACTIVE")).alias("status"),
                    "voided_at", "manager_id")
            .orderBy(F.desc("id")))


ORDER_LOG_SQL = """
WITH latest AS (SELECT * FROM pos_orders ORDER BY id DESC LIMIT 250)
SELECT o.id, o.order_time, o.total_amount, o.cashier, o.order_source,
       CASE WHEN v.order_id IS NOT NULL THEN 'VOIDED' ELSE 'ACTIVE' END AS status, v.voided_at, v.manager_id
FROM latest o LEFT JOIN order_voids v ON v.order_id = o.id ORDER BY o.id DESC
"""


def sales_trend(t: Tables, days: int = 10) -> DataFrame:
    """Net header sales of the latest ``days`` dates having active orders, oldest first."""
    return (_active_orders(t).groupBy(F.to_date("order_time").alias("sales_date"))
            .agg(F.sum("total_amount").cast(MONEY).alias("daily_sales"))
            .orderBy(F.desc("sales_date")).limit(days)
            .orderBy("sales_date"))


SALES_TREND_SQL = f"""
WITH a AS ({ACTIVE_ORDERS_SQL}),
d AS (SELECT CAST(order_time AS DATE) AS sales_date, CAST(sum(total_amount) AS DECIMAL(38,2)) AS daily_sales
      FROM a GROUP BY 1 ORDER BY 1 DESC LIMIT 10)
SELECT * FROM d ORDER BY sales_date
"""


def net_units(t: Tables) -> DataFrame:
    menu = t.menu_items.select(F.col("id").alias("menu_item_id"), "name")
    return (net_lines(t).groupBy("menu_item_id")
            .agg(F.sum("quantity").alias("units"), F.sum(line_amount()).alias("revenue"))
            .join(menu, "menu_item_id"))


def top_items_net(t: Tables, k: int = 10, sold: DataFrame | None = None) -> DataFrame:
    """The ``k`` best sellers by units over non-voided orders; then name, then id. ``sold`` is ``net_units(t)``, if known."""
    return ((net_units(t) if sold is None else sold)
            .select(F.col("menu_item_id").alias("id"), "name",
                    F.col("units").cast("bigint").alias("total_units_sold"))
            .orderBy(F.desc("total_units_sold"), F.asc("name"), F.asc("id")).limit(k))


NET_LINES_SQL = f"""
SELECT DISTINCT l.* FROM order_items l WHERE l.order_id IN (SELECT id FROM ({ACTIVE_ORDERS_SQL}))
"""

TOP_ITEMS_NET_SQL = f"""
WITH l AS ({NET_LINES_SQL})
SELECT m.id, m.name, CAST(sum(l.quantity) AS BIGINT) AS total_units_sold
FROM l JOIN menu_items m ON m.id = l.menu_item_id GROUP BY m.id, m.name ORDER BY 3 DESC, 2, 1 LIMIT 10
"""


def peak_hours(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` busiest hours of day by net order count; earlier hour on ties."""
    return (_active_orders(t).groupBy(F.hour("order_time").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("order_count"))
            .orderBy(F.desc("order_count"), F.asc("hour_of_day")).limit(k))


PEAK_HOURS_SQL = f"""
SELECT CAST(hour(order_time) AS INTEGER) AS hour_of_day, count(*) AS order_count
FROM ({ACTIVE_ORDERS_SQL}) GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
"""


def item_revenue(t: Tables, sold: DataFrame | None = None) -> DataFrame:
    """Net line-basis revenue per menu item having net lines. ``sold`` is ``net_units(t)``, if known."""
    return (net_units(t) if sold is None else sold).select(F.col("menu_item_id").alias("id"), "name",
                                                           F.col("revenue").cast(MONEY).alias("revenue"))


ITEM_REVENUE_SQL = f"""
WITH l AS ({NET_LINES_SQL})
SELECT m.id, m.name, CAST(sum(l.quantity * l.price_charged) AS DECIMAL(38,2)) AS revenue
FROM l JOIN menu_items m ON m.id = l.menu_item_id GROUP BY m.id, m.name
"""


def category_revenue(t: Tables, rule_set=rules.CATEGORY_RULES, sold: DataFrame | None = None) -> DataFrame:
    """Net revenue per menu category of the item's name, highest first. ``sold`` is ``net_units(t)``, if known."""
    return (item_revenue(t, sold).groupBy(category_of("name", rule_set).alias("category"))
            .agg(F.sum("revenue").cast(MONEY).alias("revenue"))
            .orderBy(F.desc("revenue"), F.asc("category")))


CATEGORY_REVENUE_SQL = f"""
WITH l AS ({NET_LINES_SQL}),
r AS (SELECT m.name, sum(l.quantity * l.price_charged) AS revenue
      FROM l JOIN menu_items m ON m.id = l.menu_item_id GROUP BY m.id, m.name)
SELECT {category_sql("name")} AS category, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue FROM r GROUP BY 1 ORDER BY 2 DESC, 1
"""


def category_share(t: Tables) -> DataFrame:
    """Each category's percent of net revenue and its cumulative span, in
    category_revenue order. The window runs over at most one row per category."""
    cats = category_revenue(t)
    whole = Window.partitionBy()
    upto = Window.orderBy(F.desc("revenue"), F.asc("category")).rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("revenue").over(whole)
    pct = F.when(total > 0, F.col("revenue").cast("double") / total.cast("double") * 100.0).otherwise(0.0)
    shares = cats.withColumn("percent", pct)
    shares = shares.withColumn("start_percent", F.coalesce(F.sum("percent").over(upto), F.lit(0.0)))
    return (shares.select("category", "revenue", "percent", "start_percent",
                          (F.col("start_percent") + F.col("percent")).alias("end_percent"))
            .orderBy(F.desc("revenue"), F.asc("category")))


def order_receipts(t: Tables, ids: list[int] | None = None) -> DataFrame:
    """Receipts: each order with its payment (one row per distinct payment, or one
    row of NULLs) and its named lines in line-id order. Voids are ignored."""
    orders = t.pos_orders
    if ids is not None:
        orders = orders.where(F.col("id").isin(list(ids)))
    pays = (t.order_payments.dropDuplicates()
            .select(F.col("order_id").alias("id"), F.col("method").alias("payment_method"),
                    F.col("amount").alias("payment_amount")))
    menu = t.menu_items.select(F.col("id").alias("menu_item_id"), "name")
    lines = distinct_lines(t)
    if ids is not None:
        lines = lines.where(F.col("order_id").isin(list(ids)))
    items = (lines.join(menu, "menu_item_id")
             .groupBy(F.col("order_id").alias("id"))
             .agg(F.sort_array(F.collect_list(F.struct(
                 F.col("id"), "quantity", "price_charged", "menu_item_id", "name"))).alias("items")))
    empty = F.array().cast("array<struct<id:bigint,quantity:int,price_charged:decimal(8,2),"
                           "menu_item_id:bigint,name:string>>")
    return (orders.join(pays, "id", "left").join(items, "id", "left")
            .select("id", "order_time", "total_amount", "cashier", "order_source",
                    "payment_method", "payment_amount", F.coalesce("items", empty).alias("items")))


def employee_roster(t: Tables) -> DataFrame:
    """All employees by id, values exactly as stored."""
    return t.employees.select("id", "permission", "actions", "changes").orderBy("id")


EMPLOYEE_ROSTER_SQL = "SELECT id, permission, actions, changes FROM employees ORDER BY id"


def void_impact_by_day(t: Tables) -> DataFrame:
    """Per order date, gross, voided and net order counts and header sales."""
    f = voided_flag(t)
    v = F.col("voided")
    zero = F.lit(0).cast("decimal(10,2)")
    return (f.groupBy(F.to_date("order_time").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("gross_orders"),
                 F.sum("total_amount").cast(MONEY).alias("gross_sales"),
                 F.count(F.when(v, 1)).alias("voided_orders"),
                 F.sum(F.when(v, F.col("total_amount")).otherwise(zero)).cast(MONEY).alias("voided_sales"),
                 F.count(F.when(~v, 1)).alias("net_orders"),
                 F.sum(F.when(~v, F.col("total_amount")).otherwise(zero)).cast(MONEY).alias("net_sales"))
            .orderBy("order_date"))


VOID_IMPACT_BY_DAY_SQL = """
WITH f AS (SELECT o.*, o.id IN (SELECT order_id FROM order_voids) AS voided FROM pos_orders o)
SELECT CAST(order_time AS DATE) AS order_date, count(*) AS gross_orders,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS gross_sales,
       count(*) FILTER (WHERE voided) AS voided_orders,
       CAST(coalesce(sum(total_amount) FILTER (WHERE voided), 0) AS DECIMAL(38,2)) AS voided_sales,
       count(*) FILTER (WHERE NOT voided) AS net_orders,
       CAST(coalesce(sum(total_amount) FILTER (WHERE NOT voided), 0) AS DECIMAL(38,2)) AS net_sales
FROM f GROUP BY 1 ORDER BY 1
"""

CATEGORY_SHARE_SQL = f"""
WITH c AS ({CATEGORY_REVENUE_SQL.replace('ORDER BY 2 DESC, 1', '')}),
t AS (SELECT sum(revenue) AS total FROM c),
p AS (SELECT c.category, c.revenue,
             CASE WHEN t.total > 0 THEN CAST(c.revenue AS DOUBLE) / CAST(t.total AS DOUBLE) * 100 ELSE 0 END AS percent
      FROM c, t),
s AS (SELECT *, coalesce(sum(percent) OVER (ORDER BY revenue DESC, category
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start_percent
      FROM p)
SELECT category, revenue, percent, start_percent, start_percent + percent AS end_percent
FROM s ORDER BY revenue DESC, category
"""
