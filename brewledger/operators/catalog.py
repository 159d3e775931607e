"""Catalogue change sets from the manager console log.

The console changes one row per click; here each kind of change is applied as a
job over the whole log, in ``seq`` order, to the tables as given. Requests of one
kind are taken by exact kind, an exactly repeated log row counts once, and every
job returns the outcome per request or the changed table, never a driver loop.

Order within a batch matters (two patches of one ingredient, an id taken by an
earlier add); it is resolved with per-key aggregates over (seq, value) structs and,
where a rule depends on every earlier request, with distributed running values.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import STOCK, strip_ws
from ..functions.ids import assign_dense_ids, next_id, running_before
from ..sources.tables import Tables


def requests_of(actions: DataFrame, kind: str) -> DataFrame:
    """Log rows of exactly this kind, each exact repeat once."""
    return actions.where(F.col("kind") == kind).dropDuplicates()


def _latest(col: str, among: F.Column | None = None) -> F.Column:
    """Aggregate: the value of ``col`` from the highest seq where it is not NULL."""
    cond = F.col(col).isNotNull() if among is None else (F.col(col).isNotNull() & among)
    return F.max(F.when(cond, F.struct(F.col("seq"), F.col(col).alias("v"))))["v"]


# Recipe text

def parse_recipe_text(text: str | F.Column) -> F.Column:
    """Ingredient ids typed as '4, 12, 31': split on ',', trim each part, keep parts
    that are an optional sign and digits, in order (repeats kept)."""
    c = F.col(text) if isinstance(text, str) else text
    parts = F.transform(F.split(c, ","), lambda p: strip_ws(p))
    kept = F.filter(parts, lambda p: p.rlike(r"^[+-]?[0-9]+$"))
    # No ingredient has a negative id, so a number too long for an id is an unknown ingredient.
    return F.transform(kept, lambda p: F.coalesce(p.try_cast("bigint"), F.lit(-1)))


def recipe_links_from_text(t: Tables) -> DataFrame:
    """Link rows (seq, target_id, position, ingredient_id) parsed from the recipe
    text of menu adds and patches."""
    acts = (t.manager_actions.where(F.col("kind").isin("add_menu_item", "patch_menu_item")
                                    & F.col("ingredient_text").isNotNull())
            .dropDuplicates())
    return (acts.select("seq", "target_id", F.posexplode(parse_recipe_text("ingredient_text")).alias("p", "ingredient_id"))
            .select("seq", "target_id", (F.col("p") + 1).cast("int").alias("position"), "ingredient_id")
            .orderBy("seq", "position"))


RECIPE_LINKS_FROM_TEXT_SQL = """
WITH a AS (SELECT DISTINCT * FROM manager_actions
           WHERE kind IN ('add_menu_item', 'patch_menu_item') AND ingredient_text IS NOT NULL),
p AS (SELECT seq, target_id, unnest(string_split(ingredient_text, ',')) AS part,
             unnest(generate_series(1, len(string_split(ingredient_text, ',')))) AS k FROM a),
q AS (SELECT seq, target_id, k, regexp_replace(part, '^[\\s\\p{Z}\\x{FEFF}]+|[\\s\\p{Z}\\x{FEFF}]+$', '', 'g') AS v FROM p)
SELECT seq, target_id, CAST(row_number() OVER (PARTITION BY seq ORDER BY k) AS INTEGER) AS position,
       CAST(v AS BIGINT) AS ingredient_id
FROM q WHERE regexp_full_match(v, '[+-]?[0-9]+') ORDER BY seq, position
"""


# Ingredients and stock

def add_ingredients(t: Tables) -> DataFrame:
    """New ingredients, each with a stock row; a NULL name is refused."""
    reqs = requests_of(t.manager_actions, "add_ingredient")
    ok = reqs.where(F.col("name").isNotNull())
    ing = assign_dense_ids(ok, ["seq"], next_id(t.ingredients), "ingredient_id")
    both = assign_dense_ids(ing, ["seq"], next_id(t.inventory), "inventory_id")
    accepted = both.select(
        "seq", F.lit("accepted").alias("status"), F.lit(None).cast("string").alias("reason"), "ingredient_id",
        "inventory_id", "name", F.when(F.col("unit") != "", F.col("unit")).alias("unit"),
        F.coalesce(F.col("availability"), F.lit(True)).alias("availability"), "quantity", "threshold")
    rejected = reqs.where(F.col("name").isNull()).select(
        "seq", F.lit("rejected").alias("status"), F.lit("missing_name").alias("reason"),
        *[F.lit(None).cast(tp).alias(c) for c, tp in (("ingredient_id", "bigint"), ("inventory_id", "bigint"),
                                                      ("name", "string"), ("unit", "string"),
                                                      ("availability", "boolean"), ("quantity", "decimal(12,3)"),
                                                      ("threshold", "decimal(12,3)"))])
    return accepted.unionByName(rejected).orderBy("seq")


def tables_after_add_ingredients(t: Tables, outcome: DataFrame) -> tuple[DataFrame, DataFrame]:
    ok = outcome.where(F.col("status") == "accepted")
    ingredients = t.ingredients.unionByName(ok.select(F.col("ingredient_id").alias("id"), "name", "unit", "availability"))
    inventory = t.inventory.unionByName(ok.select(F.col("inventory_id").alias("id"), "ingredient_id",
                                                  "quantity", "threshold"))
    return ingredients, inventory


@dataclass
class PatchedStock:
    ingredients: DataFrame
    inventory: DataFrame


def patch_stock(t: Tables) -> PatchedStock:
    """Apply inventory patches in seq order.

    Per ingredient: the last non-NULL name, unit and availability win; the stock of
    every row is set by the last absolute quantity (if any) and then moved by every
    delta from that patch on; the last non-NULL threshold wins. Patches of unknown
    ingredients change nothing. All aggregates are per ingredient and map-side
    combinable, so a much-patched ingredient does not gather its patches in one task.
    """
    known = t.ingredients.select(F.col("id").alias("target_id"))
    reqs = requests_of(t.manager_actions, "patch_inventory").join(known, "target_id", "left_semi")
    fields = (reqs.groupBy("target_id")
              .agg(_latest("name").alias("p_name"), _latest("unit").alias("p_unit"),
                   _latest("availability").alias("p_avail"), _latest("threshold").alias("p_threshold"),
                   F.max(F.when(F.col("quantity").isNotNull(), F.struct("seq", "quantity"))).alias("p_abs"),
                   F.max(F.lit(True)).alias("patched")))
    abs_seq = fields.select("target_id", F.col("p_abs.seq").alias("abs_seq"))
    deltas = (reqs.join(abs_seq, "target_id")
              .where(F.col("delta").isNotNull() & (F.col("abs_seq").isNull() | (F.col("seq") >= F.col("abs_seq"))))
              .groupBy("target_id").agg(F.sum("delta").alias("p_delta")))
    patch = fields.join(deltas, "target_id", "left").withColumnRenamed("target_id", "_iid")
    ingredients = (t.ingredients.join(patch, F.col("id") == F.col("_iid"), "left")
                   .select("id", F.coalesce("p_name", "name").alias("name"),
                           F.coalesce("p_unit", "unit").alias("unit"),
                           F.coalesce("p_avail", "availability").alias("availability")))
    start = F.when(F.col("p_abs").isNotNull(), F.col("p_abs.quantity")).otherwise(F.col("quantity"))
    qty = F.when(F.col("p_delta").isNotNull(), start + F.col("p_delta")).otherwise(start)
    inventory = (t.inventory.join(patch, F.col("ingredient_id") == F.col("_iid"), "left")
                 .select("id", "ingredient_id", qty.cast(STOCK).alias("quantity"),
                         F.coalesce("p_threshold", "threshold").alias("threshold")))
    return PatchedStock(ingredients, inventory)


def patch_inventory(t: Tables) -> DataFrame:
    """Every stock row after all patches, with its ingredient's patched details."""
    p = patch_stock(t)
    return stock_with_details(p.inventory, p.ingredients)


def stock_with_details(inventory: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Every stock row with its ingredient's name, unit and availability (NULL when
    the ingredient does not exist)."""
    ingr = ingredients.select(F.col("id").alias("ingredient_id"), "name", "unit", "availability")
    return (inventory.join(ingr, "ingredient_id", "left")
            .select("id", "ingredient_id", "name", "unit", "availability", "quantity", "threshold")
            .orderBy("id"))


@dataclass
class DeletedIngredients:
    removed: DataFrame
    ingredients: DataFrame
    inventory: DataFrame
    links: DataFrame


def remove_ingredients(t: Tables) -> DeletedIngredients:
    """Delete targeted ingredients with their stock rows and recipe links."""
    targets = (requests_of(t.manager_actions, "delete_ingredient").select(F.col("target_id").alias("_gone"))
               .where(F.col("_gone").isNotNull()).distinct()
               .join(t.ingredients.select(F.col("id").alias("_gone")), "_gone", "left_semi"))
    gone_ing = t.ingredients.join(targets, F.col("id") == F.col("_gone"), "left_semi")
    gone_inv = t.inventory.join(targets, F.col("ingredient_id") == F.col("_gone"), "left_semi")
    gone_link = t.menu_item_ingredients.join(targets, F.col("ingredient_id") == F.col("_gone"), "left_semi")
    removed = (gone_ing.select(F.lit("ingredients").alias("table_name"), "id")
               .unionByName(gone_inv.select(F.lit("inventory").alias("table_name"), "id"))
               .unionByName(gone_link.select(F.lit("menu_item_ingredients").alias("table_name"), "id")))
    return DeletedIngredients(
        removed=removed,
        ingredients=t.ingredients.join(targets, F.col("id") == F.col("_gone"), "left_anti"),
        inventory=t.inventory.join(targets, F.col("ingredient_id") == F.col("_gone"), "left_anti"),
        links=t.menu_item_ingredients.join(targets, F.col("ingredient_id") == F.col("_gone"), "left_anti"))


def delete_ingredients(t: Tables) -> DataFrame:
    """One row per removed row: table_name and its id."""
    return remove_ingredients(t).removed.orderBy("table_name", "id")


# Menu items

def _unknown_recipe_seqs(reqs: DataFrame, t: Tables, bad_recipes: DataFrame | None) -> DataFrame:
    """Requests (by seq) naming an ingredient that does not exist: against the
    ingredients table, or as given by ``bad_recipes`` (a column of seqs)."""
    if bad_recipes is not None:
        return bad_recipes.select("seq").distinct().withColumn("_bad_ing", F.lit(True))
    known_ingr = t.ingredients.select(F.col("id").alias("_ing"))
    return (reqs.select("seq", F.explode("_recipe").alias("_ing"))
            .join(known_ingr, "_ing", "left_anti").select("seq").distinct().withColumn("_bad_ing", F.lit(True)))


def add_menu_items(t: Tables, bad_recipes: DataFrame | None = None) -> DataFrame:
    """New menu items with their recipes, in seq order.

    Refusals, first one wins: 'missing_name', 'bad_price' (NULL or below 0),
    'taken_id' (an existing id, or one an earlier accepted request got),
    'unknown_ingredient'. A request without an id gets one above the largest id so
    far. With A = automatic requests before a request and the running maximum of
    (given id - A) over earlier accepted given ids, the next automatic id is
    A + 1 + max(largest existing id, that maximum): a closed form that only needs
    running values, computed without a global window.
    """
    reqs = requests_of(t.manager_actions, "add_menu_item").withColumn(
        "_recipe", F.when(F.col("ingredient_text").isNull(), F.array().cast("array<bigint>"))
        .otherwise(parse_recipe_text("ingredient_text")))
    unknown = _unknown_recipe_seqs(reqs, t, bad_recipes)
    existing = t.menu_items.select(F.col("id").alias("target_id")).withColumn("_exists", F.lit(True))
    r = reqs.join(unknown, "seq", "left").join(existing, "target_id", "left")
    static_reason = (F.when(F.col("name").isNull(), F.lit("missing_name"))
                     .when(F.col("price").isNull() | (F.col("price") < 0), F.lit("bad_price")))
    r = r.withColumn("_static", static_reason)
    valid = F.col("_static").isNull() & F.col("_bad_ing").isNull()
    given = F.col("target_id").isNotNull()
    # A given id is accepted at its first valid occurrence unless it exists already;
    # an automatic id taking it earlier is checked below.
    firsts = r.where(valid & given).groupBy("target_id").agg(F.min("seq").alias("_first"))
    r = r.join(firsts, "target_id", "left")
    given_ok = valid & given & F.col("_exists").isNull() & (F.col("_first") == F.col("seq"))
    r = r.withColumn("_given_ok", given_ok).withColumn("_auto", valid & ~given)
    base = next_id(t.menu_items)
    counted = running_before(r, ["seq"], sums={"_autos_before": F.col("_auto").cast("bigint")})
    ranged = running_before(counted, ["seq"], maxes={"_jump": F.when(F.col("_given_ok"),
                                                                     F.col("target_id") - F.col("_autos_before"))})
    auto_id = F.col("_autos_before") + 1 + F.greatest(F.lit(base), F.coalesce(F.col("_jump"), F.lit(base)))
    ranged = ranged.withColumn("_auto_id", F.when(F.col("_auto"), auto_id))
    # Rejecting a given id that an earlier automatic id took never moves the running
    # maximum (that id is already below it), so the ids above stay exact.
    autos = ranged.where("_auto").select(F.col("_auto_id").alias("target_id"), F.col("seq").alias("_auto_seq"))
    collided = (ranged.where(given).select("seq", "target_id").join(autos, "target_id")
                .where(F.col("_auto_seq") < F.col("seq")).select("seq").distinct().withColumn("_collided", F.lit(True)))
    out = ranged.join(collided, "seq", "left")
    taken = given & (F.col("_exists").isNotNull() | F.coalesce(F.col("_first") < F.col("seq"), F.lit(False))
                     | F.col("_collided").isNotNull())
    reason = (F.when(F.col("_static").isNotNull(), F.col("_static"))
              .when(taken, F.lit("taken_id"))
              .when(F.col("_bad_ing").isNotNull(), F.lit("unknown_ingredient")))
    ok = reason.isNull()
    return (out.select("seq", F.when(ok, F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
                       reason.alias("reason"),
                       F.when(ok, F.coalesce("target_id", "_auto_id")).alias("id"),
                       F.when(ok, F.col("name")).alias("name"), F.when(ok, F.col("price")).alias("price"),
                       F.when(ok, F.coalesce(F.col("availability"), F.lit(True))).alias("availability"),
                       F.when(ok, F.size("_recipe")).cast("int").alias("link_count"),
                       F.when(ok, F.col("_recipe")).alias("recipe"))
            .orderBy("seq"))


def tables_after_add_menu_items(t: Tables, outcome: DataFrame) -> tuple[DataFrame, DataFrame]:
    """menu_items and menu_item_ingredients with the accepted adds appended; link
    ids follow the largest link id in (seq, position) order."""
    ok = outcome.where(F.col("status") == "accepted")
    menu = t.menu_items.unionByName(ok.select("id", "name", "price", "availability"))
    links = (ok.select("seq", F.col("id").alias("menu_item_id"), F.posexplode("recipe").alias("pos", "ingredient_id")))
    numbered = assign_dense_ids(links, ["seq", "pos"], next_id(t.menu_item_ingredients), "id")
    return menu, t.menu_item_ingredients.unionByName(numbered.select("id", "menu_item_id", "ingredient_id"))


@dataclass
class PatchedMenu:
    outcomes: DataFrame
    menu_items: DataFrame
    links: DataFrame


def patch_menu(t: Tables, bad_recipes: DataFrame | None = None) -> PatchedMenu:
    """Apply menu patches in seq order: 'bad_price', 'unknown_item' (missing item
    with recipe text) and 'unknown_ingredient' are refused; otherwise non-NULL
    fields replace and recipe text replaces the item's links."""
    reqs = requests_of(t.manager_actions, "patch_menu_item").withColumn(
        "_recipe", F.when(F.col("ingredient_text").isNotNull(), parse_recipe_text("ingredient_text")))
    unknown = _unknown_recipe_seqs(reqs, t, bad_recipes)
    existing = t.menu_items.select(F.col("id").alias("target_id")).withColumn("_exists", F.lit(True))
    r = reqs.join(unknown, "seq", "left").join(existing, "target_id", "left")
    reason = (F.when(F.col("price") < 0, F.lit("bad_price"))
              .when(F.col("_exists").isNull() & F.col("ingredient_text").isNotNull(), F.lit("unknown_item"))
              .when(F.col("_bad_ing").isNotNull(), F.lit("unknown_ingredient")))
    r = r.withColumn("reason", reason)
    outcomes = r.select("seq", "target_id", F.when(F.col("reason").isNull(), F.lit("accepted"))
                        .otherwise(F.lit("rejected")).alias("status"), "reason")
    ok = r.where(F.col("reason").isNull() & F.col("_exists").isNotNull())
    patch = (ok.groupBy("target_id")
             .agg(_latest("name").alias("p_name"), _latest("price").alias("p_price"),
                  _latest("availability").alias("p_avail"),
                  F.max(F.when(F.col("_recipe").isNotNull(), F.struct("seq", "_recipe"))).alias("p_recipe")))
    menu = (t.menu_items.join(patch.withColumnRenamed("target_id", "id"), "id", "left")
            .select("id", F.coalesce("p_name", "name").alias("name"), F.coalesce("p_price", "price").alias("price"),
                    F.coalesce("p_avail", "availability").alias("availability")))
    replaced = patch.where(F.col("p_recipe").isNotNull()).select(F.col("target_id").alias("menu_item_id"),
                                                                  F.col("p_recipe.seq").alias("seq"),
                                                                  F.col("p_recipe._recipe").alias("recipe"))
    kept = t.menu_item_ingredients.join(replaced.select("menu_item_id"), "menu_item_id", "left_anti")
    new_links = replaced.select("seq", "menu_item_id", F.posexplode("recipe").alias("pos", "ingredient_id"))
    numbered = assign_dense_ids(new_links, ["seq", "pos"], next_id(t.menu_item_ingredients), "id")
    links = kept.unionByName(numbered.select("id", "menu_item_id", "ingredient_id"))
    return PatchedMenu(outcomes, menu, links)


def patch_menu_items(t: Tables) -> DataFrame:
    """Every menu item after all patches with its linked ingredient ids ascending."""
    p = patch_menu(t)
    return menu_ingredient_ids(p.menu_items, p.links)


def menu_ingredient_ids(menu_items: DataFrame, links: DataFrame) -> DataFrame:
    """Every menu item with its linked ingredient ids ascending, repeats kept."""
    ids = (links.groupBy(F.col("menu_item_id").alias("id"))
           .agg(F.sort_array(F.collect_list("ingredient_id")).alias("ingredient_ids")))
    return (menu_items.join(ids, "id", "left")
            .select("id", "name", "price", "availability",
                    F.coalesce("ingredient_ids", F.array().cast("array<bigint>")).alias("ingredient_ids"))
            .orderBy("id"))


@dataclass
class RetiredMenu:
    outcomes: DataFrame
    menu_items: DataFrame
    links: DataFrame


def retire_menu(t: Tables) -> RetiredMenu:
    """Items ever sold (any line, voided or orphaned orders too) become unavailable;
    other targeted items are deleted with their links."""
    targets = (requests_of(t.manager_actions, "retire_menu_item").select(F.col("target_id").alias("id"))
               .where(F.col("id").isNotNull()).distinct()
               .join(t.menu_items.select("id"), "id", "left_semi"))
    sold = t.order_items.select(F.col("menu_item_id").alias("id")).distinct().withColumn("_sold", F.lit(True))
    outcomes = (targets.join(sold, "id", "left")
                .select("id", F.when(F.col("_sold"), F.lit("unavailable")).otherwise(F.lit("deleted")).alias("outcome")))
    hide = outcomes.where(F.col("outcome") == "unavailable").select(F.col("id").alias("_hide"))
    drop = outcomes.where(F.col("outcome") == "deleted").select("id")
    menu = (t.menu_items.join(drop, "id", "left_anti").join(hide, F.col("id") == F.col("_hide"), "left")
            .select("id", "name", "price",
                    F.when(F.col("_hide").isNotNull(), F.lit(False)).otherwise(F.col("availability")).alias("availability")))
    links = t.menu_item_ingredients.join(drop.select(F.col("id").alias("menu_item_id")), "menu_item_id", "left_anti")
    return RetiredMenu(outcomes, menu, links)


def retire_menu_items(t: Tables) -> DataFrame:
    """One row per existing target: id and outcome ('unavailable' or 'deleted')."""
    return retire_menu(t).outcomes.orderBy("id")


RETIRE_MENU_ITEMS_SQL = """
WITH tg AS (SELECT DISTINCT target_id AS id FROM manager_actions WHERE kind = 'retire_menu_item'
            AND target_id IN (SELECT id FROM menu_items))
SELECT id, CASE WHEN id IN (SELECT menu_item_id FROM order_items) THEN 'unavailable' ELSE 'deleted' END AS outcome
FROM tg ORDER BY id
"""


def insert_missing_menu_items(t: Tables) -> DataFrame:
    """Idempotent catalogue load: menu adds with a given id (first per id) whose id
    is new and whose name and price are present are inserted; the rest skipped."""
    cand = (requests_of(t.manager_actions, "add_menu_item").where(F.col("target_id").isNotNull())
            .groupBy("target_id").agg(F.min_by(F.struct("name", "price", "availability"), F.col("seq")).alias("c"))
            .select(F.col("target_id").alias("id"), "c.*")
            .where(F.col("name").isNotNull() & F.col("price").isNotNull())
            .join(t.menu_items.select("id"), "id", "left_anti")
            .select("id", "name", "price", F.coalesce("availability", F.lit(True)).alias("availability")))
    return t.menu_items.unionByName(cand).orderBy("id")


INSERT_MISSING_MENU_ITEMS_SQL = """
WITH c AS (SELECT target_id AS id, arg_min(name, seq) AS name, arg_min(price, seq) AS price,
                  arg_min(availability, seq) AS availability, min(seq) AS s
           FROM (SELECT DISTINCT * FROM manager_actions WHERE kind = 'add_menu_item' AND target_id IS NOT NULL)
           GROUP BY 1)
SELECT id, name, price, availability FROM menu_items
UNION ALL
SELECT id, name, price, coalesce(availability, true) FROM c
WHERE name IS NOT NULL AND price IS NOT NULL AND id NOT IN (SELECT id FROM menu_items)
ORDER BY id
"""


def reload_recipe_range(links: DataFrame, replacements: DataFrame, lo: int, hi: int) -> DataFrame:
    """Delete the links of menu items lo..hi (inclusive), then upsert replacement
    links by link id: a replacement whose id is taken overwrites that link, even one
    of another item."""
    kept = links.where(~F.col("menu_item_id").between(lo, hi))
    kept = kept.join(replacements.select("id"), "id", "left_anti")
    return kept.unionByName(replacements.select("id", "menu_item_id", "ingredient_id")).orderBy("id")


# Staff

def upsert_staff(t: Tables) -> DataFrame:
    """Employees after upserts in seq order: a new id is inserted by its first
    request ('' actions and changes read as NULL), later requests patch it; a known
    id is patched: each non-NULL field replaces, '' included."""
    reqs = requests_of(t.manager_actions, "upsert_employee").where(F.col("target_id").isNotNull())
    first = F.min("seq").alias("_first")
    agg = reqs.groupBy("target_id").agg(first)
    r = reqs.join(agg, "target_id")
    later = F.col("seq") > F.col("_first")
    per = (r.groupBy("target_id")
           .agg(*[_latest(c).alias(f"all_{c}") for c in ("permission", "actions", "changes")],
                *[_latest(c, later).alias(f"later_{c}") for c in ("permission", "actions", "changes")],
                F.min_by(F.struct("permission", "actions", "changes"), F.col("seq")).alias("ins")))
    staff = t.employees
    known = staff.join(per.withColumnRenamed("target_id", "id"), "id", "left").select(
        "id", *[F.coalesce(f"all_{c}", c).alias(c) for c in ("permission", "actions", "changes")])
    new = (per.join(staff.select(F.col("id").alias("target_id")), "target_id", "left_anti")
           .select(F.col("target_id").alias("id"),
                   F.coalesce("later_permission", "ins.permission").alias("permission"),
                   F.coalesce("later_actions", F.when(F.col("ins.actions") != "", F.col("ins.actions"))).alias("actions"),
                   F.coalesce("later_changes", F.when(F.col("ins.changes") != "", F.col("ins.changes"))).alias("changes")))
    return known.unionByName(new)


def upsert_employees(t: Tables) -> DataFrame:
    """Every employee after all upserts: id, permission, actions, changes."""
    return upsert_staff(t).orderBy("id")


@dataclass
class DeletedStaff:
    changes: DataFrame
    employees: DataFrame
    orders: DataFrame
    order_voids: DataFrame


def remove_staff(t: Tables) -> DeletedStaff:
    """Delete employees; their orders' cashier and their voids' manager become NULL."""
    gone = (requests_of(t.manager_actions, "delete_employee").select(F.col("target_id").alias("_gone"))
            .where(F.col("_gone").isNotNull()).distinct()
            .join(t.employees.select(F.col("id").alias("_gone")), "_gone", "left_semi"))
    emp_del = t.employees.join(gone, F.col("id") == F.col("_gone"), "left_semi")
    ord_hit = t.pos_orders.join(gone, F.col("cashier") == F.col("_gone"), "left_semi")
    void_hit = t.order_voids.join(gone, F.col("manager_id") == F.col("_gone"), "left_semi")
    changes = (emp_del.select(F.lit("employees").alias("table_name"), "id", F.lit("deleted").alias("action"))
               .unionByName(ord_hit.select(F.lit("pos_orders").alias("table_name"), "id", F.lit("nulled").alias("action")))
               .unionByName(void_hit.select(F.lit("order_voids").alias("table_name"), F.col("order_id").alias("id"),
                                            F.lit("nulled").alias("action"))))
    g = gone.select(F.col("_gone").alias("_g")).withColumn("_hit", F.lit(True))
    orders = (t.pos_orders.join(g, F.col("cashier") == F.col("_g"), "left")
              .select("id", "order_time", "total_amount",
                      F.when(F.col("_hit").isNull(), F.col("cashier")).alias("cashier"), "order_source"))
    voids = (t.order_voids.join(g, F.col("manager_id") == F.col("_g"), "left")
             .select("order_id", "business_date", "voided_at",
                     F.when(F.col("_hit").isNull(), F.col("manager_id")).alias("manager_id")))
    return DeletedStaff(changes, t.employees.join(gone, F.col("id") == F.col("_gone"), "left_anti"), orders, voids)


def delete_employees(t: Tables) -> DataFrame:
    """One row per changed row: table_name, id and action."""
    return remove_staff(t).changes.orderBy("table_name", "id")


DELETE_EMPLOYEES_SQL = """
WITH g AS (SELECT DISTINCT target_id AS id FROM manager_actions WHERE kind = 'delete_employee'
           AND target_id IN (SELECT id FROM employees))
SELECT 'employees' AS table_name, id, 'deleted' AS action FROM g
UNION ALL SELECT 'pos_orders', id, 'nulled' FROM pos_orders WHERE cashier IN (SELECT id FROM g)
UNION ALL SELECT 'order_voids', order_id, 'nulled' FROM order_voids WHERE manager_id IN (SELECT id FROM g)
ORDER BY 1, 2
"""


# Payments

def backfill_payments(t: Tables, now: datetime) -> DataFrame:
    """order_payments (exact repeats once) plus a default payment for each order
    without one: dated by its order, CARD when id mod 4 is 0 else CASH, for the
    order total, created ``now``."""
    existing = t.order_payments.dropDuplicates()
    missing = (t.pos_orders.join(existing.select(F.col("order_id").alias("id")), "id", "left_anti")
               .select(F.col("id").alias("order_id"), F.to_date("order_time").alias("business_date"),
                       F.when(F.col("id") % 4 == 0, F.lit("CARD")).otherwise(F.lit("CASH")).alias("method"),
                       F.col("total_amount").cast("decimal(12,2)").alias("amount"),
                       F.to_timestamp_ntz(F.lit(now.isoformat(sep=" "))).alias("created_at")))
    return existing.unionByName(missing)


# The registered job stamps new payments at midnight after the latest order.
BACKFILL_PAYMENTS_SQL = """
WITH e AS (SELECT DISTINCT * FROM order_payments),
n AS (SELECT CAST(CAST(max(order_time) AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) AS ts FROM pos_orders)
SELECT * FROM e
UNION ALL
SELECT o.id, CAST(o.order_time AS DATE), CASE WHEN o.id % 4 = 0 THEN 'CARD' ELSE 'CASH' END,
       CAST(o.total_amount AS DECIMAL(12,2)), (SELECT ts FROM n)
FROM pos_orders o WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.order_id = o.id)
"""

ADD_INGREDIENTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM manager_actions WHERE kind = 'add_ingredient'),
ok AS (SELECT *, row_number() OVER (ORDER BY seq) AS n FROM r WHERE name IS NOT NULL)
SELECT seq, 'accepted' AS status, CAST(NULL AS VARCHAR) AS reason,
       (SELECT coalesce(max(id), 0) FROM ingredients) + n AS ingredient_id,
       (SELECT coalesce(max(id), 0) FROM inventory) + n AS inventory_id, name,
       CASE WHEN unit = '' THEN NULL ELSE unit END AS unit, coalesce(availability, true) AS availability,
       quantity, threshold
FROM ok
UNION ALL
SELECT seq, 'rejected', 'missing_name', NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM r WHERE name IS NULL
ORDER BY seq
"""

DELETE_INGREDIENTS_SQL = """
WITH g AS (SELECT DISTINCT target_id AS id FROM manager_actions WHERE kind = 'delete_ingredient'
           AND target_id IN (SELECT id FROM ingredients))
SELECT 'ingredients' AS table_name, id FROM ingredients WHERE id IN (SELECT id FROM g)
UNION ALL SELECT 'inventory', id FROM inventory WHERE ingredient_id IN (SELECT id FROM g)
UNION ALL SELECT 'menu_item_ingredients', id FROM menu_item_ingredients WHERE ingredient_id IN (SELECT id FROM g)
ORDER BY 1, 2
"""

PATCH_INVENTORY_SQL = """
WITH r AS (SELECT DISTINCT * FROM manager_actions WHERE kind = 'patch_inventory'
           AND target_id IN (SELECT id FROM ingredients)),
f AS (SELECT target_id,
             arg_max(name, seq) FILTER (WHERE name IS NOT NULL) AS p_name,
             arg_max(unit, seq) FILTER (WHERE unit IS NOT NULL) AS p_unit,
             arg_max(availability, seq) FILTER (WHERE availability IS NOT NULL) AS p_avail,
             arg_max(threshold, seq) FILTER (WHERE threshold IS NOT NULL) AS p_thr,
             max(seq) FILTER (WHERE quantity IS NOT NULL) AS abs_seq,
             arg_max(quantity, seq) FILTER (WHERE quantity IS NOT NULL) AS abs_q
      FROM r GROUP BY 1),
d AS (SELECT r.target_id, sum(r.delta) AS p_delta FROM r JOIN f USING (target_id)
      WHERE r.delta IS NOT NULL AND (f.abs_seq IS NULL OR r.seq >= f.abs_seq) GROUP BY 1),
g AS (SELECT g.id, coalesce(f.p_name, g.name) AS name, coalesce(f.p_unit, g.unit) AS unit,
             coalesce(f.p_avail, g.availability) AS availability
      FROM ingredients g LEFT JOIN f ON f.target_id = g.id),
q AS (SELECT i.*, CASE WHEN f.abs_seq IS NOT NULL THEN f.abs_q ELSE i.quantity END AS start_q, d.p_delta, f.p_thr
      FROM inventory i LEFT JOIN f ON f.target_id = i.ingredient_id LEFT JOIN d ON d.target_id = i.ingredient_id)
SELECT q.id, q.ingredient_id, g.name, g.unit, g.availability,
       CAST(CASE WHEN q.p_delta IS NOT NULL THEN q.start_q + q.p_delta ELSE q.start_q END AS DECIMAL(12,3)) AS quantity,
       coalesce(q.p_thr, q.threshold) AS threshold
FROM q LEFT JOIN g ON g.id = q.ingredient_id ORDER BY q.id
"""

UPSERT_EMPLOYEES_SQL = """
WITH r AS (SELECT DISTINCT * FROM manager_actions WHERE kind = 'upsert_employee' AND target_id IS NOT NULL),
fs AS (SELECT target_id, min(seq) AS first_seq FROM r GROUP BY 1),
a AS (SELECT r.target_id,
             arg_max(permission, seq) FILTER (WHERE permission IS NOT NULL) AS all_p,
             arg_max(actions, seq) FILTER (WHERE actions IS NOT NULL) AS all_a,
             arg_max(changes, seq) FILTER (WHERE changes IS NOT NULL) AS all_c,
             arg_max(permission, seq) FILTER (WHERE permission IS NOT NULL AND seq > fs.first_seq) AS later_p,
             arg_max(actions, seq) FILTER (WHERE actions IS NOT NULL AND seq > fs.first_seq) AS later_a,
             arg_max(changes, seq) FILTER (WHERE changes IS NOT NULL AND seq > fs.first_seq) AS later_c,
             arg_min_null(permission, seq) AS ins_p, arg_min_null(actions, seq) AS ins_a,
             arg_min_null(changes, seq) AS ins_c
      FROM r JOIN fs USING (target_id) GROUP BY 1)
SELECT e.id, coalesce(a.all_p, e.permission) AS permission, coalesce(a.all_a, e.actions) AS actions,
       coalesce(a.all_c, e.changes) AS changes
FROM employees e LEFT JOIN a ON a.target_id = e.id
UNION ALL
SELECT target_id, coalesce(later_p, ins_p), coalesce(later_a, nullif(ins_a, '')), coalesce(later_c, nullif(ins_c, ''))
FROM a WHERE target_id NOT IN (SELECT id FROM employees)
ORDER BY 1
"""

PATCH_MENU_ITEMS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM manager_actions WHERE kind = 'patch_menu_item'),
links AS ({RECIPE_LINKS_FROM_TEXT_SQL.replace('ORDER BY seq, position', '')}),
bad AS (SELECT DISTINCT seq FROM links WHERE ingredient_id NOT IN (SELECT id FROM ingredients)),
chk AS (SELECT r.*, coalesce(r.target_id IN (SELECT id FROM menu_items), false) AS known,
               CASE WHEN r.price < 0 THEN 'bad_price'
                    WHEN NOT coalesce(r.target_id IN (SELECT id FROM menu_items), false)
                         AND r.ingredient_text IS NOT NULL THEN 'unknown_item'
                    WHEN r.seq IN (SELECT seq FROM bad) THEN 'unknown_ingredient' END AS reason
        FROM r),
ok AS (SELECT * FROM chk WHERE reason IS NULL AND known),
p AS (SELECT target_id, arg_max(name, seq) FILTER (WHERE name IS NOT NULL) AS p_name,
             arg_max(price, seq) FILTER (WHERE price IS NOT NULL) AS p_price,
             arg_max(availability, seq) FILTER (WHERE availability IS NOT NULL) AS p_avail,
             max(seq) FILTER (WHERE ingredient_text IS NOT NULL) AS text_seq
      FROM ok GROUP BY 1),
alll AS (SELECT menu_item_id, ingredient_id FROM menu_item_ingredients
         WHERE menu_item_id NOT IN (SELECT target_id FROM p WHERE text_seq IS NOT NULL)
         UNION ALL
         SELECT p.target_id, l.ingredient_id FROM p JOIN links l ON l.seq = p.text_seq),
ids AS (SELECT menu_item_id, list(ingredient_id ORDER BY ingredient_id) AS ingredient_ids FROM alll GROUP BY 1)
SELECT m.id, coalesce(p.p_name, m.name) AS name, coalesce(p.p_price, m.price) AS price,
       coalesce(p.p_avail, m.availability) AS availability,
       coalesce(ids.ingredient_ids, CAST([] AS BIGINT[])) AS ingredient_ids
FROM menu_items m LEFT JOIN p ON p.target_id = m.id LEFT JOIN ids ON ids.menu_item_id = m.id ORDER BY m.id
"""
