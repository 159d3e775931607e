"""Sales analytics: weekly and daily trends, summaries, best sellers and cashiers.

Two bases of "sales" exist and each report keeps its own: the header basis sums
``pos_orders.total_amount`` (tax included), the line basis sums quantity times
``price_charged`` over the order's lines (no tax). All reports here are gross:
voided orders count.

Each report has a DuckDB SQL twin (``*_SQL``) over the same table names, used by the
tests as an independent statement of the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import MONEY, ratio, week_start
from ..sources.tables import Tables
from .common import distinct_lines, order_totals, units_per_item

ORDER_TOTALS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_items)
SELECT o.id AS order_id, o.order_time, o.cashier,
       CAST(sum(l.quantity * l.price_charged) AS DECIMAL(38,2)) AS order_total
FROM l JOIN pos_orders o ON o.id = l.order_id
GROUP BY o.id, o.order_time, o.cashier
"""


def weekly_sales(t: Tables, weeks: int | None = 12) -> DataFrame:
    """Line-basis order count and sales per Monday-start week.

    ``weeks``: the latest ``min(weeks, 52)`` weeks having orders, newest first;
    ``None`` gives every week, oldest first. A negative value is an error.
    """
    if weeks is not None and weeks < 0:
        raise ValueError("weeks must not be negative")
    per_week = (order_totals(t)
                .groupBy(week_start("order_time").alias("week_start"))
                .agg(F.count(F.lit(1)).alias("number_of_orders"),
                     F.sum("order_total").cast(MONEY).alias("weekly_total_sales")))
    if weeks is None:
        return per_week.orderBy("week_start")
    return per_week.orderBy(F.desc("week_start")).limit(min(weeks, 52))


WEEKLY_SALES_SQL = f"""
WITH ot AS ({ORDER_TOTALS_SQL})
SELECT date_trunc('week', order_time)::DATE AS week_start, count(*) AS number_of_orders,
       CAST(sum(order_total) AS DECIMAL(38,2)) AS weekly_total_sales
FROM ot GROUP BY 1 ORDER BY 1 DESC LIMIT 12
"""


def weekly_order_counts(t: Tables, k: int = 10) -> DataFrame:
    """Header order count per Monday-start week for the latest ``k`` weeks."""
    return (t.pos_orders.groupBy(week_start("order_time").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("order_count"))
            .orderBy(F.desc("week_start")).limit(k))


WEEKLY_ORDER_COUNTS_SQL = """
SELECT date_trunc('week', order_time)::DATE AS week_start, count(*) AS order_count
FROM pos_orders GROUP BY 1 ORDER BY 1 DESC LIMIT 10
"""


def peak_days(t: Tables, k: int = 1) -> DataFrame:
    """The ``k`` dates with the highest line-basis sales; earlier date on ties."""
    return (order_totals(t).groupBy(F.to_date("order_time").alias("sales_date"))
            .agg(F.count(F.lit(1)).alias("number_of_orders"),
                 F.sum("order_total").cast(MONEY).alias("daily_total_sales"))
            .orderBy(F.desc("daily_total_sales"), F.asc("sales_date")).limit(k))


PEAK_DAYS_SQL = f"""
WITH ot AS ({ORDER_TOTALS_SQL})
SELECT CAST(order_time AS DATE) AS sales_date, count(*) AS number_of_orders,
       CAST(sum(order_total) AS DECIMAL(38,2)) AS daily_total_sales
FROM ot GROUP BY 1 ORDER BY 3 DESC, 1 ASC LIMIT 1
"""


def peak_days_by_top_orders(t: Tables, n: int = 10, k: int = 10) -> DataFrame:
    """Days ranked by the sum of their ``n`` largest header totals (gross).

    The rank filter becomes a per-task group limit before the shuffle, so a day
    holding many orders ships at most ``n`` rows per task.
    """
    day = Window.partitionBy("day").orderBy(F.desc("total_amount"), F.asc("id"))
    top = (t.pos_orders.select("id", F.to_date("order_time").alias("day"), "total_amount")
           .withColumn("_rank", F.row_number().over(day))
           .where(F.col("_rank") <= n))
    return (top.groupBy("day").agg(F.sum("total_amount").cast(MONEY).alias("sum_top10_totals"))
            .orderBy(F.desc("sum_top10_totals"), F.asc("day")).limit(k))


PEAK_DAYS_BY_TOP_ORDERS_SQL = """
WITH r AS (
  SELECT CAST(order_time AS DATE) AS day, total_amount,
         row_number() OVER (PARTITION BY CAST(order_time AS DATE) ORDER BY total_amount DESC, id) AS rn
  FROM pos_orders)
SELECT day, CAST(sum(total_amount) AS DECIMAL(38,2)) AS sum_top10_totals
FROM r WHERE rn <= 10 GROUP BY day ORDER BY 2 DESC, 1 LIMIT 10
"""


def sales_summary(t: Tables) -> DataFrame:
    """All-time header-basis summary; zeros and NULL times on an empty table."""
    o = t.pos_orders
    return o.agg(F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY).alias("total_sales"),
                 F.count(F.lit(1)).alias("total_orders"),
                 F.min("order_time").alias("earliest_order"),
                 F.max("order_time").alias("latest_order")) \
        .select("total_sales", "total_orders",
                F.coalesce(ratio("total_sales", "total_orders"), F.lit(0.0)).alias("average_order"),
                "earliest_order", "latest_order")


SALES_SUMMARY_SQL = """
SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS total_sales, count(*) AS total_orders,
       coalesce(CAST(sum(total_amount) AS DOUBLE) / nullif(count(*), 0), 0) AS average_order,
       min(order_time) AS earliest_order, max(order_time) AS latest_order
FROM pos_orders
"""


def line_sales_summary(t: Tables) -> DataFrame:
    """All-time line-basis summary over orders that have lines; NULL sums if none."""
    return (order_totals(t)
            .agg(F.sum("order_total").cast(MONEY).alias("total_sales_all_time"),
                 F.count(F.lit(1)).alias("total_number_of_orders"),
                 F.min("order_time").alias("earliest_order"),
                 F.max("order_time").alias("latest_order"))
            .select("total_sales_all_time", "total_number_of_orders",
                    ratio("total_sales_all_time", "total_number_of_orders").alias("average_order_value"),
                    "earliest_order", "latest_order"))


LINE_SALES_SUMMARY_SQL = f"""
WITH ot AS ({ORDER_TOTALS_SQL})
SELECT CAST(sum(order_total) AS DECIMAL(38,2)) AS total_sales_all_time, count(*) AS total_number_of_orders,
       CAST(sum(order_total) AS DOUBLE) / nullif(count(*), 0) AS average_order_value,
       min(order_time) AS earliest_order, max(order_time) AS latest_order
FROM ot
"""


def sales_date_span(t: Tables) -> DataFrame:
    """First and last order dates, whole 24-hour days between the first and last
    order time, and those days in weeks to one decimal (half-up)."""
    span = t.pos_orders.agg(F.min("order_time").alias("lo"), F.max("order_time").alias("hi"))
    days = F.expr("timestampdiff(DAY, lo, hi)")
    return span.select(F.to_date("lo").alias("earliest_order_date"),
                       F.to_date("hi").alias("latest_order_date"),
                       days.cast("bigint").alias("days_between"),
                       F.round(days.cast("decimal(20,0)") / F.lit(7).cast("decimal(1,0)"), 1)
                       .cast("decimal(12,1)").alias("weeks_of_data"))


SALES_DATE_SPAN_SQL = """
WITH s AS (SELECT min(order_time) AS lo, max(order_time) AS hi FROM pos_orders),
d AS (SELECT lo, hi, CAST(floor(epoch_us(hi - lo) / 86400000000.0) AS BIGINT) AS days FROM s)
SELECT CAST(lo AS DATE) AS earliest_order_date, CAST(hi AS DATE) AS latest_order_date,
       days AS days_between, CAST(round(CAST(days AS DECIMAL(20,6)) / 7, 1) AS DECIMAL(12,1)) AS weeks_of_data
FROM d
"""


def hourly_sales(t: Tables) -> DataFrame:
    """Header-basis order count and sales by hour of day over all history."""
    return (t.pos_orders.groupBy(F.hour("order_time").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("total_amount").cast(MONEY).alias("total_sales"))
            .orderBy("hour_of_day"))


HOURLY_SALES_SQL = """
SELECT CAST(hour(order_time) AS INTEGER) AS hour_of_day, count(*) AS order_count,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS total_sales
FROM pos_orders GROUP BY 1 ORDER BY 1
"""


def sales_by_source(t: Tables) -> DataFrame:
    """Header-basis orders and sales per order source exactly as stored."""
    return (t.pos_orders.groupBy("order_source")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("total_amount").cast(MONEY).alias("sales"))
            .orderBy(F.asc_nulls_last("order_source")))


SALES_BY_SOURCE_SQL = """
SELECT order_source, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(38,2)) AS sales
FROM pos_orders GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def top_items(t: Tables, k: int = 5) -> DataFrame:
    """The ``k`` best sellers by units over all lines; smaller id first on ties."""
    menu = t.menu_items.select(F.col("id").alias("menu_item_id"), "name")
    return (units_per_item(t).join(menu, "menu_item_id")
            .select(F.col("menu_item_id").alias("id"), "name",
                    F.col("units").cast("bigint").alias("total_units_sold"))
            .orderBy(F.desc("total_units_sold"), F.asc("id")).limit(k))


TOP_ITEMS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_items)
SELECT m.id, m.name, CAST(sum(l.quantity) AS BIGINT) AS total_units_sold
FROM l JOIN menu_items m ON m.id = l.menu_item_id
GROUP BY m.id, m.name ORDER BY 3 DESC, 1 LIMIT 5
"""


def distinct_items_sold(t: Tables) -> DataFrame:
    """Exact number of distinct menu item ids among all order lines."""
    return t.order_items.agg(
        F.count_distinct("menu_item_id").alias("number_of_distinct_menu_items_sold"))


DISTINCT_ITEMS_SOLD_SQL = """
SELECT count(DISTINCT menu_item_id) AS number_of_distinct_menu_items_sold FROM order_items
"""


def cashier_average_order(t: Tables) -> DataFrame:
    """Mean line-basis order per employee cashier, highest first.

    Orders are reduced to one row per cashier before the employees join.
    """
    per_cashier = (order_totals(t).where(F.col("cashier").isNotNull())
                   .groupBy("cashier")
                   .agg(F.count(F.lit(1)).alias("number_of_orders"),
                        F.sum("order_total").alias("_sum")))
    staff = t.employees.select(F.col("id").alias("cashier"), F.col("permission").alias("cashier_permission"))
    return (per_cashier.join(staff, "cashier")
            .select(F.col("cashier").alias("cashier_employee_id"), "cashier_permission",
                    "number_of_orders", ratio("_sum", "number_of_orders").alias("average_order_total"))
            .orderBy(F.desc("average_order_total"), F.asc("cashier_employee_id")))


CASHIER_AVERAGE_ORDER_SQL = f"""
WITH ot AS ({ORDER_TOTALS_SQL})
SELECT e.id AS cashier_employee_id, e.permission AS cashier_permission, count(*) AS number_of_orders,
       CAST(sum(ot.order_total) AS DOUBLE) / count(*) AS average_order_total
FROM ot JOIN employees e ON e.id = ot.cashier
GROUP BY e.id, e.permission ORDER BY 4 DESC, 1
"""


def cashier_sales(t: Tables) -> DataFrame:
    """Line-basis sales per cashier as stored, the NULL group included."""
    return (order_totals(t).groupBy(F.col("cashier").alias("cashier_employee_id"))
            .agg(F.sum("order_total").cast(MONEY).alias("total_sales_handled"))
            .orderBy(F.desc("total_sales_handled"), F.asc_nulls_last("cashier_employee_id")))


CASHIER_SALES_SQL = f"""
WITH ot AS ({ORDER_TOTALS_SQL})
SELECT cashier AS cashier_employee_id, CAST(sum(order_total) AS DECIMAL(38,2)) AS total_sales_handled
FROM ot GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST
"""


def best_of_worst_days(t: Tables, weeks: int = 10) -> DataFrame:
    """Per week, the day with the lowest header sales and its best-selling item name.

    The lowest day is the minimum of (sales, date) per week, an aggregate rather
    than a window. Only the chosen days' lines are joined to the menu.
    """
    daily = (t.pos_orders.groupBy(F.to_date("order_time").alias("day"))
             .agg(F.sum("total_amount").alias("day_sales")))
    worst = (daily.groupBy(F.trunc("day", "week").alias("week_start"))
             .agg(F.min(F.struct("day_sales", "day")).alias("_w"))
             .orderBy(F.desc("week_start")).limit(weeks)
             .select("week_start", F.col("_w.day").alias("lowest_sales_day"),
                     F.col("_w.day_sales").cast(MONEY).alias("lowest_day_sales")))
    day_orders = (t.pos_orders.select(F.col("id").alias("order_id"), F.to_date("order_time").alias("lowest_sales_day"))
                  .join(worst.select("lowest_sales_day"), "lowest_sales_day", "left_semi"))
    menu = t.menu_items.select(F.col("id").alias("menu_item_id"), "name")
    sold = (distinct_lines(t).join(day_orders, "order_id")
            .join(menu, "menu_item_id")
            .groupBy("lowest_sales_day", "name").agg(F.sum("quantity").alias("qty")))
    pick = Window.partitionBy("lowest_sales_day").orderBy(F.desc("qty"), F.asc("name"))
    top = (sold.withColumn("_r", F.row_number().over(pick)).where("_r = 1")
           .select("lowest_sales_day", F.col("name").alias("top_seller_on_lowest_day"),
                   F.col("qty").cast("bigint").alias("top_seller_qty")))
    return (worst.join(top, "lowest_sales_day", "left")
            .select("week_start", "lowest_sales_day", "lowest_day_sales",
                    "top_seller_on_lowest_day", "top_seller_qty")
            .orderBy(F.desc("week_start")))


BEST_OF_WORST_DAYS_SQL = """
WITH daily AS (SELECT CAST(order_time AS DATE) AS day, sum(total_amount) AS day_sales FROM pos_orders GROUP BY 1),
ranked AS (SELECT date_trunc('week', day)::DATE AS week_start, day, day_sales,
                  row_number() OVER (PARTITION BY date_trunc('week', day) ORDER BY day_sales, day) AS rn FROM daily),
worst AS (SELECT week_start, day, day_sales FROM ranked WHERE rn = 1 ORDER BY week_start DESC LIMIT 10),
l AS (SELECT DISTINCT * FROM order_items),
sold AS (SELECT CAST(o.order_time AS DATE) AS day, m.name, sum(l.quantity) AS qty
         FROM l JOIN pos_orders o ON o.id = l.order_id JOIN menu_items m ON m.id = l.menu_item_id
         WHERE CAST(o.order_time AS DATE) IN (SELECT day FROM worst) GROUP BY 1, 2),
top AS (SELECT day, name, qty, row_number() OVER (PARTITION BY day ORDER BY qty DESC, name) AS rn FROM sold)
SELECT w.week_start, w.day AS lowest_sales_day, CAST(w.day_sales AS DECIMAL(38,2)) AS lowest_day_sales,
       t.name AS top_seller_on_lowest_day, CAST(t.qty AS BIGINT) AS top_seller_qty
FROM worst w LEFT JOIN top t ON t.day = w.day AND t.rn = 1
ORDER BY w.week_start DESC
"""
