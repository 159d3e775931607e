"""Stock on hand, ingredient usage and depletion by sales.

Sales are first reduced to units per menu item (a map-side partial sum, so a
best seller's many lines never meet in one task); only that small table meets the
recipe links and the stock rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import STOCK
from ..sources.tables import Tables
from .common import order_lines, units_per_item


def stock_status(inventory: DataFrame, ingredients: DataFrame, low_only: bool = False) -> DataFrame:
    """Stock rows of known ingredients with details and ``low_stock``
    (quantity at or below threshold; NULL if either is NULL)."""
    ingr = ingredients.select(F.col("id").alias("ingredient_id"), "name", "unit", "availability")
    out = (inventory.join(ingr, "ingredient_id")
           .select("id", "ingredient_id", "name", "unit", "availability", "quantity", "threshold",
                   (F.col("quantity") <= F.col("threshold")).alias("low_stock")))
    return out.where(F.col("low_stock")) if low_only else out


def inventory_status(t: Tables, low_only: bool = False) -> DataFrame:
    """Stock on hand with ingredient details and a low-stock flag, by ingredient."""
    return stock_status(t.inventory, t.ingredients, low_only).orderBy("ingredient_id", "id")


INVENTORY_STATUS_SQL = """
SELECT i.id, i.ingredient_id, g.name, g.unit, g.availability, i.quantity, i.threshold,
       i.quantity <= i.threshold AS low_stock
FROM inventory i JOIN ingredients g ON g.id = i.ingredient_id ORDER BY i.ingredient_id, i.id
"""


def lowest_stock(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` low rows with the least quantity, then name, then stock id."""
    return (stock_status(t.inventory, t.ingredients, low_only=True)
            .select("id", "ingredient_id", "name", "unit", "quantity", "threshold")
            .orderBy(F.asc("quantity"), F.asc("name"), F.asc("id")).limit(k))


LOWEST_STOCK_SQL = """
SELECT i.id, i.ingredient_id, g.name, g.unit, i.quantity, i.threshold
FROM inventory i JOIN ingredients g ON g.id = i.ingredient_id
WHERE i.quantity <= i.threshold ORDER BY i.quantity, g.name, i.id LIMIT 10
"""


def ingredient_usage(t: Tables, k: int = 10) -> DataFrame:
    """Drinks sold per ingredient, each recipe link counted (a repeated link twice);
    0 for unused ingredients. The ``k`` largest, then name, then id."""
    used = (t.menu_item_ingredients.join(units_per_item(t), "menu_item_id")
            .groupBy("ingredient_id").agg(F.sum("units").alias("units_used")))
    ingr = t.ingredients.select(F.col("id").alias("ingredient_id"), "name", "unit")
    return (ingr.join(used, "ingredient_id", "left")
            .select("ingredient_id", "name", "unit",
                    F.coalesce(F.col("units_used"), F.lit(0)).cast("bigint").alias("units_used"))
            .orderBy(F.desc("units_used"), F.asc("name"), F.asc("ingredient_id")).limit(k))


INGREDIENT_USAGE_SQL = """
WITH u AS (SELECT menu_item_id, sum(quantity) AS units FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1),
used AS (SELECT l.ingredient_id, sum(u.units) AS units_used FROM menu_item_ingredients l
         JOIN u ON u.menu_item_id = l.menu_item_id GROUP BY 1)
SELECT g.id AS ingredient_id, g.name, g.unit, CAST(coalesce(used.units_used, 0) AS BIGINT) AS units_used
FROM ingredients g LEFT JOIN used ON used.ingredient_id = g.id ORDER BY 4 DESC, 2, 1 LIMIT 10
"""


def usage_per_ingredient(units: DataFrame, links: DataFrame) -> DataFrame:
    """Units to take from each ingredient: per item's units, once per distinct
    (item, ingredient) link."""
    pairs = links.select("menu_item_id", "ingredient_id").distinct()
    return (pairs.join(units, "menu_item_id")
            .groupBy("ingredient_id").agg(F.sum("units").alias("used")))


def apply_depletion(inventory: DataFrame, used: DataFrame) -> DataFrame:
    """Lower every stock row of an ingredient by its used units; no floor, NULL stays."""
    return (inventory.join(used, "ingredient_id", "left")
            .select("id", "ingredient_id",
                    (F.col("quantity") - F.coalesce(F.col("used"), F.lit(0))).cast(STOCK).alias("quantity"),
                    "threshold"))


def deplete_inventory(t: Tables) -> DataFrame:
    """Stock left after taking one unit per drink sold from each distinct recipe
    ingredient, on every stock row of it."""
    used = usage_per_ingredient(units_per_item(t), t.menu_item_ingredients)
    return apply_depletion(t.inventory, used).orderBy("id")


DEPLETE_INVENTORY_SQL = """
WITH u AS (SELECT menu_item_id, sum(quantity) AS units FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1),
p AS (SELECT DISTINCT menu_item_id, ingredient_id FROM menu_item_ingredients),
used AS (SELECT p.ingredient_id, sum(u.units) AS used FROM p JOIN u ON u.menu_item_id = p.menu_item_id GROUP BY 1)
SELECT i.id, i.ingredient_id, CAST(i.quantity - coalesce(used.used, 0) AS DECIMAL(12,3)) AS quantity, i.threshold
FROM inventory i LEFT JOIN used ON used.ingredient_id = i.ingredient_id ORDER BY i.id
"""


def stock_levels_after_sales(t: Tables) -> DataFrame:
    """inventory_status over the depleted stock."""
    return stock_status(deplete_inventory(t), t.ingredients).orderBy("ingredient_id", "id")


STOCK_LEVELS_AFTER_SALES_SQL = f"""
WITH d AS ({DEPLETE_INVENTORY_SQL.replace('ORDER BY i.id', '')})
SELECT d.id, d.ingredient_id, g.name, g.unit, g.availability, d.quantity, d.threshold,
       d.quantity <= d.threshold AS low_stock
FROM d JOIN ingredients g ON g.id = d.ingredient_id ORDER BY d.ingredient_id, d.id
"""


def stock_count_variance(t: Tables) -> DataFrame:
    """Each stock count against what the count before it, deliveries and sales since should have left.

    Sales up to a moment are those of all dates before plus those of the date itself, so the lines are summed once
    per ingredient and date, and only a count's own date is looked at line by line.
    """
    patches = (t.manager_actions.where("kind = 'patch_inventory'").dropDuplicates()
               .join(t.ingredients.select(F.col("id").alias("target_id"), F.col("name").alias("ingredient")), "target_id")
               .select("seq", F.col("target_id").alias("ingredient_id"), "ingredient", "action_time", "quantity",
                       F.coalesce("delta", F.lit(0)).cast("decimal(38,3)").alias("delta")))
    order = Window.partitionBy("ingredient_id").orderBy("action_time", "seq")
    counts = (patches.withColumn("_in", F.coalesce(F.sum("delta").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .where("quantity IS NOT NULL").withColumn("day", F.to_date("action_time")))

    lines = (order_lines(t).join(t.pos_orders.select(F.col("id").alias("order_id"), "order_time"), "order_id")
             .groupBy("menu_item_id", "order_time").agg(F.sum("quantity").alias("units")).withColumn("day", F.to_date("order_time")))
    recipes = t.menu_item_ingredients.select("menu_item_id", "ingredient_id").distinct()
    daily = (lines.groupBy("menu_item_id", "day").agg(F.sum("units").alias("units")).join(recipes, "menu_item_id")
             .groupBy("ingredient_id", "day").agg(F.sum("units").alias("units")))
    # One row per ingredient and date, whatever the sales.
    past = Window.partitionBy("ingredient_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = daily.select("ingredient_id", "day").union(counts.select("ingredient_id", "day")).distinct()
    before = (days.join(daily, ["ingredient_id", "day"], "left")
              .select("ingredient_id", "day", F.coalesce(F.sum("units").over(past), F.lit(0)).alias("_before")))
    same_day = (counts.select("seq", "ingredient_id", "day", "action_time").join(recipes, "ingredient_id").join(lines, ["menu_item_id", "day"])
                .where("order_time <= action_time").groupBy("seq").agg(F.sum("units").alias("_today")))
    measured = (counts.join(before, ["ingredient_id", "day"]).join(same_day, "seq", "left")
                .withColumn("_out", F.col("_before") + F.coalesce("_today", F.lit(0))))

    def since_last(column: str) -> F.Column:
        return F.col(column) - F.lag(column).over(order)
    compared = (measured.select("seq", "ingredient_id", F.col("ingredient").alias("name"), F.col("action_time").alias("counted_at"),
                                F.col("quantity").alias("counted"), F.lag("quantity").over(order).alias("_last"),
                                since_last("_in").cast("decimal(38,3)").alias("delivered"), since_last("_out").cast("bigint").alias("used"))
                .where("_last IS NOT NULL")
                .withColumn("expected", (F.col("_last") + F.col("delivered") - F.col("used")).cast("decimal(38,3)")))
    return (compared.withColumn("missing", (F.col("expected") - F.col("counted")).cast("decimal(38,3)")).drop("_last").orderBy("seq"))


STOCK_COUNT_VARIANCE_SQL = """
WITH p AS (SELECT DISTINCT m.*, g.name AS ingredient FROM manager_actions m JOIN ingredients g ON g.id = m.target_id WHERE kind = 'patch_inventory'),
c AS (SELECT *, lag(seq) OVER w AS pseq, lag(action_time) OVER w AS ptime, lag(quantity) OVER w AS pquantity
      FROM p WHERE quantity IS NOT NULL WINDOW w AS (PARTITION BY target_id ORDER BY action_time, seq)),
s AS (SELECT DISTINCT i.*, o.order_time FROM order_items i JOIN pos_orders o ON o.id = i.order_id),
r AS (SELECT DISTINCT menu_item_id, ingredient_id FROM menu_item_ingredients),
x AS (SELECT c.seq, c.target_id, c.ingredient, c.action_time, c.quantity, c.pquantity,
      CAST(coalesce((SELECT sum(delta) FROM p WHERE p.target_id = c.target_id AND (p.action_time, p.seq) >= (c.ptime, c.pseq)
                     AND (p.action_time, p.seq) < (c.action_time, c.seq)), 0) AS DECIMAL(38,3)) AS delivered,
      CAST(coalesce((SELECT sum(s.quantity) FROM s JOIN r ON r.menu_item_id = s.menu_item_id
                     WHERE r.ingredient_id = c.target_id AND s.order_time > c.ptime AND s.order_time <= c.action_time), 0) AS BIGINT) AS used
      FROM c WHERE pseq IS NOT NULL)
SELECT seq, target_id, ingredient, action_time, quantity, delivered, used, CAST(pquantity + delivered - used AS DECIMAL(38,3)),
       CAST(pquantity + delivered - used - quantity AS DECIMAL(38,3)) FROM x ORDER BY 1
"""
