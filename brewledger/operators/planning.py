"""Reports for planning ahead: what sells together, how long stock lasts, how many orders to expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ids import checkpoint_dir
from ..sources.tables import Tables
from .common import active_orders, order_lines
from .inventory import stock_status, usage_per_ingredient
from .register import daily_hourly_sales

#: Days that a forecast is tested on and days that it looks ahead.
TESTED, AHEAD = 28, 7
#: Weeks of the same weekday and hour that a forecast may look back.
SEASON_WEEKS = 8


def items_bought_together(t: Tables) -> DataFrame:
    """Pairs of menu items that orders hold together, with the lift over chance.

    Active orders' sets of known items are counted first, so that pairs are formed once for each different
    set and not for each order. A million orders of the same two drinks make one pair.
    """
    lines = (t.order_items.where("quantity > 0").select("order_id", F.col("menu_item_id").alias("id"))
             .join(t.menu_items.select("id"), "id", "left_semi")
             .join(active_orders(t).select(F.col("id").alias("order_id")), "order_id", "left_semi"))
    sets = (lines.groupBy("order_id").agg(F.sort_array(F.collect_set("id")).alias("items"))
            .groupBy("items").agg(F.count(F.lit(1)).alias("n")))
    # Each item also pairs with itself, which counts its orders, and one pair of NULLs counts all orders.
    pairs = F.expr("""concat(array(named_struct('a', CAST(NULL AS BIGINT), 'b', CAST(NULL AS BIGINT))),
        flatten(transform(items, (a, i) -> transform(slice(items, i + 1, size(items)), b -> named_struct('a', a, 'b', b)))))""")
    checkpoint_dir(t.spark)
    # At most the square of the menu's length, and read three times.
    counts = sets.select("n", F.inline(pairs)).groupBy("a", "b").agg(F.sum("n").alias("n")).checkpoint()
    alone = counts.where("a = b").join(t.menu_items, F.col("a") == F.col("id")).select("id", "name", F.col("n").alias("orders"))
    a = alone.select(F.col("id").alias("a"), F.col("name").alias("name_a"), F.col("orders").alias("orders_a"))
    b = alone.select(F.col("id").alias("b"), F.col("name").alias("name_b"), F.col("orders").alias("orders_b"))
    every = (counts.where("a IS NULL").first() or {"n": 0})["n"]
    return (counts.where("a < b").join(a, "a").join(b, "b")
            .select(F.col("a").alias("item_a"), F.col("b").alias("item_b"), "name_a", "name_b", F.col("n").alias("orders_together"),
                    (F.col("n").cast("double") * every / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))
            .orderBy("item_a", "item_b"))


ITEMS_BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT order_id, menu_item_id AS item FROM order_items
           WHERE quantity > 0 AND menu_item_id IN (SELECT id FROM menu_items)
           AND order_id IN (SELECT id FROM pos_orders) AND order_id NOT IN (SELECT order_id FROM order_voids)),
c AS (SELECT item, count(*) AS n FROM h GROUP BY 1)
SELECT a.item AS item_a, b.item AS item_b, ma.name AS name_a, mb.name AS name_b, count(*) AS orders_together,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM h) / (any_value(ca.n)::DOUBLE * any_value(cb.n)) AS lift
FROM h a JOIN h b ON a.order_id = b.order_id AND a.item < b.item JOIN c ca ON ca.item = a.item JOIN c cb ON cb.item = b.item
JOIN menu_items ma ON ma.id = a.item JOIN menu_items mb ON mb.id = b.item
GROUP BY 1, 2, 3, 4 ORDER BY 1, 2
"""


def units_between(t: Tables, orders: DataFrame) -> DataFrame:
    """Units per menu item over the distinct lines of ``orders(id, ...)``."""
    lines = order_lines(t).join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    return lines.groupBy("menu_item_id").agg(F.sum("quantity").alias("units"))


def stock_runway(t: Tables, days: int = 28) -> DataFrame:
    """Days until each stock row runs low at the pace of the last ``days`` dates.

    The pace is what the drinks sold take from the stock row, voided orders included as their drinks were made.
    ``days_to_low`` is 0 for rows that are low already and NULL where nothing is used or a figure is missing.
    """
    last = t.pos_orders.agg(F.max(F.to_date("order_time"))).first()[0]
    recent = t.pos_orders.where(F.to_date("order_time") > F.date_sub(F.lit(last).cast("date"), days))
    used = usage_per_ingredient(units_between(t, recent), t.menu_item_ingredients)
    pace = F.coalesce(F.col("used"), F.lit(0)).cast("double") / days
    left = F.col("quantity").cast("double") - F.col("threshold").cast("double")
    return (stock_status(t.inventory, t.ingredients).join(used, "ingredient_id", "left")
            .select("id", "ingredient_id", "name", "unit", "quantity", "threshold", pace.alias("daily_use"),
                    F.when(F.col("quantity") <= F.col("threshold"), F.lit(0.0)).when(pace > 0, left / pace).alias("days_to_low"))
            .orderBy("id"))


STOCK_RUNWAY_SQL = """
WITH l AS (SELECT max(CAST(order_time AS DATE)) AS d FROM pos_orders),
u AS (SELECT menu_item_id, sum(quantity) AS units FROM (SELECT DISTINCT i.* FROM order_items i JOIN pos_orders o ON o.id = i.order_id, l
      WHERE CAST(o.order_time AS DATE) > l.d - 28) GROUP BY 1),
p AS (SELECT DISTINCT menu_item_id, ingredient_id FROM menu_item_ingredients),
used AS (SELECT p.ingredient_id, sum(u.units) / 28.0::DOUBLE AS pace FROM p JOIN u ON u.menu_item_id = p.menu_item_id GROUP BY 1)
SELECT i.id, i.ingredient_id, g.name, g.unit, i.quantity, i.threshold, coalesce(used.pace, 0)::DOUBLE AS daily_use,
       CASE WHEN i.quantity IS NULL OR i.threshold IS NULL THEN NULL WHEN i.quantity <= i.threshold THEN 0
            WHEN coalesce(used.pace, 0) <= 0 THEN NULL ELSE (i.quantity - i.threshold)::DOUBLE / used.pace END AS days_to_low
FROM inventory i JOIN ingredients g ON g.id = i.ingredient_id LEFT JOIN used ON used.ingredient_id = i.ingredient_id ORDER BY 1
"""


def forecast_hourly_orders(t: Tables, tested: int = TESTED, ahead: int = AHEAD) -> DataFrame:
    """Expected net orders per date and hour: the last ``tested`` dates, as forecast before the first of them,
    and the ``ahead`` dates to come.

    An hour is forecast from the same weekday and hour of earlier weeks. Which summary of them serves best (last week's
    count, the mean of four or eight weeks, or their median, which festival days do not move) is decided by
    the error each made over the ``tested`` dates before the forecast starts; so no later order has a say. Hours without any
    earlier week expect none.
    """
    checkpoint_dir(t.spark)
    # 24 rows a date from here on, however many orders there are.
    counts = daily_hourly_sales(t).select("business_date", "hour", "order_count").where("business_date IS NOT NULL").checkpoint()
    first, last = counts.agg(F.min("business_date"), F.max("business_date")).first()
    start = F.date_sub(F.lit(last).cast("date"), tested - 1)
    dates = t.spark.range(1).select(F.explode(F.sequence(
        F.least(start, F.lit(first).cast("date")), F.date_add(F.lit(last).cast("date"), ahead))).alias("business_date"))
    hours = dates.select("business_date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    hourly = (hours.join(counts, ["business_date", "hour"], "left")
              .select("business_date", "hour", F.when(F.col("business_date") <= F.lit(last), F.coalesce("order_count", F.lit(0))).alias("actual")))
    # A forecast starts at each of these dates and knows only what is before it; the earlier ones pick the summary for the later.
    starts = t.spark.range(1).select(F.explode(F.array(
        F.date_sub(start, tested), start, F.date_add(F.lit(last).cast("date"), 1))).alias("start"))
    weeks_ago = F.ceil(F.date_diff("start", "business_date") / 7)
    season = (starts.join(F.broadcast(hourly.where(F.col("actual").isNotNull() & (F.col("business_date") >= F.lit(first)))),
                          F.date_diff("start", "business_date").between(1, 7 * SEASON_WEEKS))
              .groupBy("start", F.dayofweek("business_date").alias("weekday"), "hour")
              .agg(F.max(F.when(weeks_ago == 1, F.col("actual"))).cast("double").alias("last_week"),
                   F.avg(F.when(weeks_ago <= 4, F.col("actual"))).alias("mean_of_4"), F.avg("actual").alias("mean_of_8"),
                   F.percentile("actual", F.lit(0.5)).alias("median_of_8")))
    summaries = ["mean_of_8", "mean_of_4", "median_of_8", "last_week"]
    guesses = season.select("start", "weekday", "hour", F.inline(F.array(*[
        F.struct(F.lit(i).alias("summary"), F.coalesce(s, "mean_of_8").alias("guess")) for i, s in enumerate(summaries)])))
    spans = hourly.join(F.broadcast(starts), F.date_diff("business_date", "start").between(0, tested - 1)).withColumn(
        "weekday", F.dayofweek("business_date"))
    forecasts = spans.join(guesses, ["start", "weekday", "hour"], "left")
    errors = (forecasts.where("actual IS NOT NULL").groupBy("start", "summary").agg(F.sum(F.abs(F.col("guess") - F.col("actual"))).alias("error"))
              .where("error IS NOT NULL").groupBy("start").agg(F.min_by("summary", F.struct("error", "summary")).alias("best")))
    later = errors.select(F.date_add("start", tested).alias("start"), "best")
    return (forecasts.where(F.col("start") >= start).join(later, "start", "left")
            .where(F.col("summary").isNull() | (F.col("summary") == F.coalesce("best", F.lit(0))))
            .select("business_date", "hour", F.coalesce("guess", F.lit(0.0)).alias("forecast"), "actual")
            .orderBy("business_date", "hour"))
