"""The menu catalogue: categories, ingredient lists, dietary flags and searches.

The catalogue tables have a fixed size whatever the sales volume, so joins among
them are broadcast by the planner on its own size estimate.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


from ..functions import rules
from ..functions.columns import any_text_contains, category_of
from ..sources.tables import Tables


def _empty_names():
    return F.array().cast("array<string>")


def category_sql(name: str, rule_set=rules.CATEGORY_RULES, default: str = rules.DEFAULT_CATEGORY) -> str:
    """The category rules as a DuckDB CASE expression, for SQL statements of the reports."""
    key = f"lower(regexp_replace({name}, '^[\\s\\p{{Z}}\\x{{FEFF}}]+|[\\s\\p{{Z}}\\x{{FEFF}}]+$', '', 'g'))"
    parts = []
    for kind, words, category in rule_set:
        if kind == "equals":
            cond = " OR ".join(f"{key} = '{w}'" for w in words)
        else:
            cond = " OR ".join(f"contains({key}, '{w}')" for w in words)
        parts.append(f"WHEN {cond} THEN '{category}'")
    return "CASE " + " ".join(parts) + f" ELSE '{default}' END"


def categorize_menu(t: Tables, rule_set=rules.CATEGORY_RULES) -> DataFrame:
    """Every menu item with the category its name falls into."""
    return t.menu_items.select("id", "name", "price", "availability",
                               category_of("name", rule_set).alias("category"))


CATEGORIZE_MENU_SQL = f"""
SELECT id, name, price, availability, {category_sql('name')} AS category FROM menu_items
"""


def _ingredient_names(t: Tables) -> DataFrame:
    """Per menu item, its sorted ingredient names without packaging; repeated
    links repeat the name."""
    ingr = t.ingredients.select(F.col("id").alias("ingredient_id"), "name")
    return (t.menu_item_ingredients.join(ingr, "ingredient_id")
            .where(~F.col("name").isin(*rules.PACKAGING))
            .groupBy(F.col("menu_item_id").alias("id"))
            .agg(F.sort_array(F.collect_list("name")).alias("ingredients")))


def menu_with_ingredients(t: Tables) -> DataFrame:
    """Every menu item with its sorted ingredient names (packaging left out) and
    its category; no links gives an empty list."""
    return (categorize_menu(t).join(_ingredient_names(t), "id", "left")
            .select("id", "name", "price", "availability",
                    F.coalesce("ingredients", _empty_names()).alias("ingredients"), "category"))


def menu_with_ingredient_ids(t: Tables) -> DataFrame:
    """Every menu item with its linked ingredient ids, ascending and joined by ', '."""
    ids = (t.menu_item_ingredients.groupBy(F.col("menu_item_id").alias("id"))
           .agg(F.array_join(F.transform(F.sort_array(F.collect_list("ingredient_id")),
                                         lambda x: x.cast("string")), ", ").alias("ingredient_ids")))
    return (categorize_menu(t).join(ids, "id", "left")
            .select("id", "name", "price", "availability",
                    F.coalesce("ingredient_ids", F.lit("")).alias("ingredient_ids"), "category"))


MENU_WITH_INGREDIENT_IDS_SQL = f"""
WITH ids AS (SELECT menu_item_id, string_agg(CAST(ingredient_id AS VARCHAR), ', ' ORDER BY ingredient_id) AS s
             FROM menu_item_ingredients GROUP BY 1)
SELECT m.id, m.name, m.price, m.availability, coalesce(ids.s, '') AS ingredient_ids,
       {category_sql('m.name')} AS category
FROM menu_items m LEFT JOIN ids ON ids.menu_item_id = m.id
"""


def menu_by_category(t: Tables) -> DataFrame:
    """The customer menu: available items nested per category in id order."""
    return (menu_with_ingredients(t).where(F.col("availability"))
            .groupBy("category")
            .agg(F.sort_array(F.collect_list(F.struct("id", "name", "price", "ingredients"))).alias("items")))


def menu_categories(t: Tables) -> DataFrame:
    """Distinct categories ranked by the smallest item id holding each."""
    firsts = categorize_menu(t).groupBy("category").agg(F.min("id").alias("_first"))
    # At most one row per category: the window's single partition stays tiny.
    return (firsts.select("category", F.row_number().over(Window.orderBy("_first")).cast("int").alias("position"))
            .orderBy("position"))


MENU_CATEGORIES_SQL = f"""
WITH c AS (SELECT {category_sql('name')} AS category, min(id) AS first_id FROM menu_items GROUP BY 1)
SELECT category, CAST(row_number() OVER (ORDER BY first_id) AS INTEGER) AS position FROM c ORDER BY position
"""


def menu_availability_counts(t: Tables) -> DataFrame:
    """How many menu items exist, are available and are unavailable."""
    return t.menu_items.agg(F.count(F.lit(1)).alias("total_menu_items_in_database"),
                            F.count(F.when(F.col("availability"), 1)).alias("available_menu_items"),
                            F.count(F.when(~F.col("availability"), 1)).alias("unavailable_menu_items"))


MENU_AVAILABILITY_COUNTS_SQL = """
SELECT count(*) AS total_menu_items_in_database, count(*) FILTER (WHERE availability) AS available_menu_items,
       count(*) FILTER (WHERE NOT availability) AS unavailable_menu_items FROM menu_items
"""


def recipe_sizes(t: Tables) -> DataFrame:
    """Link rows per menu item, largest first, then name and id."""
    menu = t.menu_items.select("id", F.col("name").alias("menu_item"))
    return (t.menu_item_ingredients.groupBy(F.col("menu_item_id").alias("id"))
            .agg(F.count(F.lit(1)).alias("inventory_items_used"))
            .join(menu, "id")
            .select("id", "menu_item", "inventory_items_used")
            .orderBy(F.desc("inventory_items_used"), F.asc("menu_item"), F.asc("id")))


RECIPE_SIZES_SQL = """
SELECT m.id, m.name AS menu_item, count(*) AS inventory_items_used
FROM menu_item_ingredients l JOIN menu_items m ON m.id = l.menu_item_id
GROUP BY m.id, m.name ORDER BY 3 DESC, 2, 1
"""


def dietary_flags(t: Tables, milk=rules.MILK_KEYWORDS, caffeine=rules.CAFFEINE_KEYWORDS,
                  nuts=rules.NUT_KEYWORDS) -> DataFrame:
    """Keyword flags over the item name and its ingredient names, ignoring case.

    These are guesses for the kiosk filters, not allergen advice.
    """
    return _flagged(t, milk, caffeine, nuts).select(
        "id", "name", "dairy_free", "caffeine_free", "nut_free", "contains_milk")


def _flagged(t: Tables, milk=rules.MILK_KEYWORDS, caffeine=rules.CAFFEINE_KEYWORDS,
             nuts=rules.NUT_KEYWORDS) -> DataFrame:
    m = menu_with_ingredients(t)
    texts = F.concat(F.array(F.col("name")), F.col("ingredients"))
    has_milk = any_text_contains(texts, milk)
    return m.select("*", (~has_milk).alias("dairy_free"),
                    (~any_text_contains(texts, caffeine)).alias("caffeine_free"),
                    (~any_text_contains(texts, nuts)).alias("nut_free"),
                    has_milk.alias("contains_milk"))


def _matches(t: Tables, diet: str | None, ingredient: str | None) -> DataFrame:
    if diet is not None and diet not in rules.DIETS:
        raise ValueError(f"unknown diet {diet!r}")
    m = _flagged(t).where(F.col("availability"))
    if diet is not None:
        m = m.where(F.col(diet))
    if ingredient is not None:
        m = m.where(F.array_contains("ingredients", ingredient))
    return m


def _category_frame(t: Tables, names=rules.CATEGORIES) -> DataFrame:
    return t.spark.createDataFrame([(c,) for c in names], "category string")


def menu_price_bounds(t: Tables, diet: str | None = None, ingredient: str | None = None) -> DataFrame:
    """Price range per category of the available items passing a diet flag and/or
    holding an exact ingredient name; 0 and 0 for a category without matches."""
    bounds = (_matches(t, diet, ingredient).groupBy("category")
              .agg(F.min("price").alias("min_price"), F.max("price").alias("max_price")))
    zero = F.lit(Decimal("0.00")).cast("decimal(8,2)")
    return (_category_frame(t).join(bounds, "category", "left")
            .select("category", F.coalesce("min_price", zero).alias("min_price"),
                    F.coalesce("max_price", zero).alias("max_price")))


SEARCH_CATEGORIES = ("All",) + rules.CATEGORIES
SEARCH_DIETS = (None,) + rules.DIETS
SEARCH_CAPS = (None, Decimal("3.00"), Decimal("5.00"), Decimal("6.50"))


def search_grid(spark, categories=SEARCH_CATEGORIES, diets=SEARCH_DIETS, caps=SEARCH_CAPS) -> DataFrame:
    """Every combination of category, diet and price cap, numbered from 1 with the
    category varying slowest and the cap fastest."""
    rows = []
    n = 0
    for c in categories:
        for d in diets:
            for cap in caps:
                n += 1
                rows.append((n, c, d, cap))
    return spark.createDataFrame(rows, "search_id bigint, category string, diet string, max_price decimal(8,2)")


def search_menu(t: Tables, searches: DataFrame | None = None) -> DataFrame:
    """Kiosk searches: available items of the category ('All' for any) passing the
    diet flag, priced at or below the cap clamped into the matches' price range.

    Items are expanded to one row per (category key, diet key) they satisfy, so each
    search meets its matches through an equality join, not a cross product.
    """
    if searches is None:
        searches = search_grid(t.spark)
    items = _flagged(t).where(F.col("availability"))
    diet_keys = F.array(F.lit("any"), *[F.when(F.col(d), F.lit(d)) for d in rules.DIETS])
    cat_keys = F.array(F.col("category"), F.lit("All"))
    expanded = (items.select("id", "name", "price", F.explode(cat_keys).alias("_cat"), diet_keys.alias("_dk"))
                .select("id", "name", "price", "_cat",
                        F.explode(F.filter("_dk", lambda x: x.isNotNull())).alias("_diet")))
    s = searches.select("search_id", F.col("category").alias("_cat"),
                        F.coalesce(F.col("diet"), F.lit("any")).alias("_diet"), "max_price")
    hits = s.join(expanded, ["_cat", "_diet"])
    # One partition per search; each holds at most the menu's size of rows.
    per = Window.partitionBy("search_id")
    bounded = hits.select("*", F.min("price").over(per).alias("_lo"), F.max("price").over(per).alias("_hi"))
    cap = F.least(F.greatest(F.col("max_price"), F.col("_lo")), F.col("_hi"))
    return (bounded.where(F.col("max_price").isNull() | (F.col("price") <= cap))
            .select("search_id", "id", "name", "price")
            .orderBy("search_id", "id"))


MENU_WITH_INGREDIENTS_SQL = f"""
WITH n AS (SELECT l.menu_item_id, list(g.name ORDER BY g.name) AS ingredients
           FROM menu_item_ingredients l JOIN ingredients g ON g.id = l.ingredient_id
           WHERE g.name NOT IN ('Cups', 'Lids', 'Straws') GROUP BY 1)
SELECT m.id, m.name, m.price, m.availability, coalesce(n.ingredients, CAST([] AS VARCHAR[])) AS ingredients,
       {category_sql('m.name')} AS category
FROM menu_items m LEFT JOIN n ON n.menu_item_id = m.id
"""


def _any_sql(words) -> str:
    return " OR ".join(f"contains(lower(x), '{w}')" for w in words)


FLAGGED_MENU_SQL = f"""
WITH m AS ({MENU_WITH_INGREDIENTS_SQL}),
t AS (SELECT *, list_prepend(name, ingredients) AS texts FROM m)
SELECT *, NOT len(list_filter(texts, lambda x: {_any_sql(rules.MILK_KEYWORDS)})) > 0 AS dairy_free,
       NOT len(list_filter(texts, lambda x: {_any_sql(rules.CAFFEINE_KEYWORDS)})) > 0 AS caffeine_free,
       NOT len(list_filter(texts, lambda x: {_any_sql(rules.NUT_KEYWORDS)})) > 0 AS nut_free,
       len(list_filter(texts, lambda x: {_any_sql(rules.MILK_KEYWORDS)})) > 0 AS contains_milk
FROM t
"""

DIETARY_FLAGS_SQL = f"""
SELECT id, name, dairy_free, caffeine_free, nut_free, contains_milk FROM ({FLAGGED_MENU_SQL})
"""

MENU_PRICE_BOUNDS_SQL = f"""
WITH f AS (SELECT * FROM ({FLAGGED_MENU_SQL}) WHERE availability),
b AS (SELECT category, min(price) AS lo, max(price) AS hi FROM f GROUP BY 1),
c AS (SELECT * FROM (VALUES {", ".join(f"('{c}')" for c in rules.CATEGORIES)}) v(category))
SELECT c.category, coalesce(b.lo, 0)::DECIMAL(8,2) AS min_price, coalesce(b.hi, 0)::DECIMAL(8,2) AS max_price
FROM c LEFT JOIN b USING (category)
"""

SEARCH_MENU_SQL = f"""
WITH f AS (SELECT * FROM ({FLAGGED_MENU_SQL}) WHERE availability),
cat AS (SELECT * FROM (VALUES {", ".join(f"({i}, '{c}')" for i, c in enumerate(SEARCH_CATEGORIES))}) v(ci, category)),
diet AS (SELECT * FROM (VALUES (0, NULL), {", ".join(f"({i + 1}, '{d}')" for i, d in enumerate(rules.DIETS))}) v(di, diet)),
cap AS (SELECT * FROM (VALUES (0, NULL), (1, 3.00), (2, 5.00), (3, 6.50)) v(pi, max_price)),
s AS (SELECT ci * 16 + di * 4 + pi + 1 AS search_id, category, diet, CAST(max_price AS DECIMAL(8,2)) AS max_price
      FROM cat, diet, cap),
h AS (SELECT s.search_id, s.max_price, f.id, f.name, f.price
      FROM s JOIN f ON (s.category = 'All' OR f.category = s.category)
        AND (s.diet IS NULL OR (s.diet = 'dairy_free' AND f.dairy_free) OR (s.diet = 'caffeine_free' AND f.caffeine_free)
             OR (s.diet = 'nut_free' AND f.nut_free))),
b AS (SELECT *, min(price) OVER (PARTITION BY search_id) AS lo, max(price) OVER (PARTITION BY search_id) AS hi FROM h)
SELECT search_id, id, name, price FROM b
WHERE max_price IS NULL OR price <= least(greatest(max_price, lo), hi)
ORDER BY search_id, id
"""
