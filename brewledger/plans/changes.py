"""The whole manager console log applied at once, all kinds interleaved by seq.

No row is replayed on its own. Every ingredient and menu item has a life, from the
action that adds it to the one that removes it, and an action counts only within the
life of its target. Field changes are resolved per target by the last value in seq
order, retiring a sold item being one of them. A manager's standing is read as of
each void, and a day's stored totals are those at its last close. The result is the
outcome of every log row, and the job writes every changed table.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ids import checkpoint_dir
from ..operators import catalog, orders, register
from ..sources.tables import Tables
from . import jobs

OUTCOME = "seq bigint, kind string, target_id bigint, status string, reason string"


def _outcome(df: DataFrame, kind: str | None, target: str | None = "target_id") -> DataFrame:
    """Rows of the outcome log; ``kind`` None keeps each row's own kind."""
    tgt = F.col(target) if target else F.lit(None)
    reason = F.col("reason") if "reason" in df.columns else F.lit(None)
    status = F.col("status") if "status" in df.columns else F.lit("accepted")
    k = F.col("kind") if kind is None else F.lit(kind)
    return df.select(F.col("seq").cast("bigint"), k.cast("string").alias("kind"), tgt.cast("bigint").alias("target_id"),
                     status.cast("string").alias("status"), reason.cast("string").alias("reason"))


def _lives(stored: DataFrame, created: DataFrame, removals: DataFrame) -> DataFrame:
    """When each row of a table exists: after ``born`` (-1 for stored rows, else the seq of its
    add) and up to ``died``, the seq of its first removal since then (NULL: never removed)."""
    born = (stored.select("id", F.lit(-1).cast("bigint").alias("born"))
            .unionByName(created.select("id", F.col("seq").alias("born"))).groupBy("id").agg(F.min("born").alias("born")))
    died = (removals.select(F.col("target_id").alias("id"), "seq").join(born, "id").where(F.col("seq") > F.col("born"))
            .groupBy("id").agg(F.min("seq").alias("died")))
    return born.join(died, "id", "left")


def _exists() -> Column:
    """Whether a row joined to its life exists at ``seq``, its removal included."""
    return F.coalesce((F.col("born") < F.col("seq")) & (F.col("died").isNull() | (F.col("seq") <= F.col("died"))),
                      F.lit(False))


def _by_existence(rows: DataFrame, lives: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Actions whose target exists at their seq, and the others."""
    marked = rows.join(lives.withColumnRenamed("id", "target_id"), "target_id", "left").withColumn("_is", _exists())
    return tuple(marked.where(cond).drop("born", "died", "_is") for cond in ("_is", "NOT _is"))


@dataclass
class StaffState:
    employees: DataFrame
    events: DataFrame
    deletes: DataFrame
    outcomes: DataFrame


def staff_state(t: Tables) -> StaffState:
    """Employees after upserts and deletes in seq order. An upsert of an absent id
    inserts it, of a present id patches it; a delete removes it. Whether an id is
    present after an event is the event's own kind, so each row's life starts at the
    last insertion and only the upserts after it patch it."""
    ev = (t.manager_actions.where(F.col("kind").isin("upsert_employee", "delete_employee")
                                  & F.col("target_id").isNotNull()).dropDuplicates())
    initial = t.employees.select(F.col("id").alias("target_id")).withColumn("_initial", F.lit(True))
    per_id = Window.partitionBy("target_id").orderBy("seq")
    ev = (ev.join(initial, "target_id", "left")
          .withColumn("_before", F.coalesce(F.lag("kind").over(per_id) == "upsert_employee",
                                            F.col("_initial").isNotNull()))
          )
    ups = ev.where(F.col("kind") == "upsert_employee")
    life = (ev.groupBy("target_id")
            .agg(F.max(F.struct("seq", "kind")).alias("_last"),
                 F.max(F.when((F.col("kind") == "upsert_employee") & ~F.col("_before"), F.col("seq"))).alias("_start"),
                 F.max(F.when(F.col("kind") == "delete_employee", F.col("seq"))).alias("_deleted")))
    later = ups.join(life.select("target_id", "_start"), "target_id")
    after = F.col("_start").isNull() | (F.col("seq") > F.col("_start"))
    patches = (later.where(after).groupBy("target_id")
               .agg(*[catalog._latest(c).alias(f"p_{c}") for c in ("permission", "actions", "changes")]))
    inserts = (later.where(F.col("seq") == F.col("_start"))
               .select("target_id", F.col("permission").alias("i_permission"),
                       F.when(F.col("actions") != "", F.col("actions")).alias("i_actions"),
                       F.when(F.col("changes") != "", F.col("changes")).alias("i_changes")))
    state = life.join(patches, "target_id", "left").join(inserts, "target_id", "left")
    present = state.where(F.col("_last.kind") == "upsert_employee")
    base = t.employees.select(F.col("id").alias("target_id"), "permission", "actions", "changes")
    rebuilt = (present.join(base, "target_id", "left")
               .select(F.col("target_id").alias("id"),
                       *[F.coalesce(F.col(f"p_{c}"), F.when(F.col("_start").isNotNull(), F.col(f"i_{c}"))
                                    .otherwise(F.col(c))).alias(c) for c in ("permission", "actions", "changes")]))
    untouched = t.employees.join(life.select(F.col("target_id").alias("id")), "id", "left_anti")
    employees = untouched.unionByName(rebuilt)
    outcomes = _outcome(ev.withColumn("status", F.when((F.col("kind") == "delete_employee") & ~F.col("_before"),
                                                       F.lit("ignored")).otherwise(F.lit("accepted"))), None)
    # Only events that change whether the employee exists: repeated upserts say nothing new.
    events = ev.where((F.col("kind") == "upsert_employee") != F.col("_before")).select("target_id", "seq", "kind")
    deletes = ev.where((F.col("kind") == "delete_employee") & F.col("_before")).select("target_id", "seq")
    return StaffState(employees, events, deletes, outcomes)


def _cut(df: DataFrame) -> DataFrame:
    """Checkpoint a phase's result into the shared folder, so later phases start
    from stored rows instead of re-running (and re-planning) the whole chain."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _manager_known_at(voids: DataFrame, staff: StaffState, t: Tables) -> DataFrame:
    """For each void request, whether its manager is an employee at the void's seq."""
    ev = staff.events.select(F.col("target_id").alias("manager_id"), F.col("seq").alias("_eseq"), "kind")
    asof = (voids.select("seq", "manager_id").where(F.col("manager_id").isNotNull())
            .join(ev, "manager_id").where(F.col("_eseq") < F.col("seq"))
            .groupBy("seq").agg(F.max(F.struct("_eseq", "kind")).alias("_e")))
    initial = t.employees.select(F.col("id").alias("manager_id")).withColumn("_initial", F.lit(True))
    return (voids.join(asof, "seq", "left").join(initial, "manager_id", "left")
            .withColumn("_manager_ok", F.col("manager_id").isNull()
                        | F.when(F.col("_e").isNotNull(), F.col("_e.kind") == "upsert_employee")
                        .otherwise(F.col("_initial").isNotNull())))


def _recipes_unknown_at_seq(acts: DataFrame, lives: DataFrame) -> DataFrame:
    """Seqs of menu adds and patches whose recipe names an ingredient that does not exist then."""
    recipes = (acts.where(F.col("kind").isin("add_menu_item", "patch_menu_item") & F.col("ingredient_text").isNotNull())
               .select("seq", F.explode(catalog.parse_recipe_text("ingredient_text")).alias("id")))
    return recipes.join(lives, "id", "left").where(~_exists()).select("seq").distinct()


@dataclass
class ManagerChanges:
    outcomes: DataFrame
    tables: Tables


def apply_manager_changes(t: Tables) -> ManagerChanges:
    """Apply every kind of console action in seq order; see the module notes."""
    # The log and each kind's outcome feed several outputs; keep them once.
    acts = _cut(t.manager_actions.dropDuplicates())
    t = t.replace(manager_actions=acts)
    outs = []

    def of(kind: str) -> DataFrame:
        return acts.where(F.col("kind") == kind)

    def refused(rows: DataFrame, status: str, reason: str | Column | None = None) -> None:
        why = F.lit(reason) if reason is None or isinstance(reason, str) else reason
        outs.append(_outcome(rows.withColumn("status", F.lit(status)).withColumn("reason", why), None))

    # Staff first: voids need the managers' standing at their seq.
    staff = staff_state(t)
    outs.append(staff.outcomes)
    refused(acts.where(F.col("kind").isin("upsert_employee", "delete_employee") & F.col("target_id").isNull()),
            "rejected", "missing_id")

    # Ingredients: patches and deletes act on those that exist at their seq.
    added = _cut(catalog.add_ingredients(t))
    outs.append(_outcome(added, "add_ingredient", None))
    ingredients, inventory = catalog.tables_after_add_ingredients(t, added)
    made = added.where(F.col("status") == "accepted").select(F.col("ingredient_id").alias("id"), "seq")
    ingredient_lives = _cut(_lives(t.ingredients, made, of("delete_ingredient")))
    patches, vain_patches = _by_existence(of("patch_inventory"), ingredient_lives)
    deletes, vain_deletes = _by_existence(of("delete_ingredient"), ingredient_lives)
    stock = catalog.patch_stock(t.replace(ingredients=ingredients, inventory=inventory, manager_actions=patches))
    gone = catalog.remove_ingredients(t.replace(ingredients=stock.ingredients, inventory=stock.inventory,
                                                manager_actions=deletes))
    outs += [_outcome(patches, None), _outcome(deletes, None)]
    refused(vain_patches.unionByName(vain_deletes), "ignored")

    # Menu: a recipe may name only ingredients that exist at its seq. An id once used stays taken.
    bad_recipes = _cut(_recipes_unknown_at_seq(acts, ingredient_lives))
    menu_added = _cut(catalog.add_menu_items(t, bad_recipes))
    outs.append(_outcome(menu_added, "add_menu_item", "id"))
    menu_items, links = (_cut(x) for x in catalog.tables_after_add_menu_items(t, menu_added))
    made_items = menu_added.where(F.col("status") == "accepted").select("id", "seq")
    # Retiring an item that was ever sold hides it, as a patch of its availability would; others are deleted.
    sold = t.order_items.select(F.col("menu_item_id").alias("target_id")).distinct().withColumn("_sold", F.lit(True))
    retires = _cut(of("retire_menu_item").join(sold, "target_id", "left"))
    item_lives = _cut(_lives(t.menu_items, made_items, retires.where("_sold IS NULL")))
    retired, vain_retires = _by_existence(retires, item_lives)
    changes, vain_changes = _by_existence(of("patch_menu_item"), item_lives)
    hidden = retired.where("_sold").select("seq", "target_id", F.lit("patch_menu_item").alias("kind"),
                                           F.lit(False).alias("availability"))
    patched = catalog.patch_menu(
        t.replace(menu_items=menu_items, menu_item_ingredients=links,
                  manager_actions=changes.unionByName(hidden, allowMissingColumns=True)), bad_recipes)
    outs.append(_outcome(patched.outcomes.join(hidden.select("seq"), "seq", "left_anti"), "patch_menu_item"))
    refused(vain_changes.where("price < 0"), "rejected", "bad_price")
    vain_changes = vain_changes.where("price IS NULL OR price >= 0")
    refused(vain_changes.where("ingredient_text IS NOT NULL"), "rejected", "unknown_item")
    refused(vain_changes.where("ingredient_text IS NULL"), "ignored")
    refused(retired, "accepted", F.when(F.col("_sold"), F.lit("unavailable")).otherwise(F.lit("deleted")))
    refused(vain_retires, "ignored")
    deleted_items = retired.where("_sold IS NULL").select(F.col("target_id").alias("id")).distinct()
    menu_items = patched.menu_items.join(deleted_items, "id", "left_anti")
    links = (_cut(patched.links).join(deleted_items.withColumnRenamed("id", "menu_item_id"), "menu_item_id", "left_anti")
             .join(deletes.select(F.col("target_id").alias("ingredient_id")), "ingredient_id", "left_anti"))

    # Voids, with each manager's standing as of the void.
    checked = _manager_known_at(of("void_order"), staff, t)
    voided = _cut(orders.void_outcomes(t.replace(manager_actions=checked.drop("_e", "_initial")),
                                       manager_ok="_manager_ok"))
    outs.append(_outcome(voided.withColumnRenamed("order_id", "target_id"), "void_order"))

    # Staff deletions clear references made before them, on orders and on voids.
    last_delete = staff.deletes.groupBy(F.col("target_id").alias("_g")).agg(F.max("seq").alias("_dseq"))
    pos_orders = (t.pos_orders.join(last_delete, F.col("cashier") == F.col("_g"), "left")
                  .select("id", "order_time", "total_amount",
                          F.when(F.col("_g").isNull(), F.col("cashier")).alias("cashier"), "order_source"))
    stamped = (t.order_voids.withColumn("_vseq", F.lit(None).cast("bigint"))
               .unionByName(voided.where(F.col("status") == "accepted")
                            .select("order_id", "business_date", "voided_at", "manager_id",
                                    F.col("seq").alias("_vseq"))))
    order_voids = (stamped.join(last_delete, F.col("manager_id") == F.col("_g"), "left")
                   .select("order_id", "business_date", "voided_at",
                           F.when(F.col("_g").isNull() | (F.col("_vseq") > F.col("_dseq")), F.col("manager_id"))
                           .alias("manager_id")))

    # A close stores the day as it stood then: voids that follow the date's last close do not count.
    closes = register.close_actions(acts).where("accepted")
    outs.append(_outcome(closes, None, None))
    outs.append(_outcome(register.close_rejects(t).withColumn("status", F.lit("rejected")), None, None))
    last_close = closes.where("kind = 'close_day'").groupBy("business_date").agg(F.max("seq").alias("_cseq"))
    counted = (stamped.join(last_close, "business_date", "left")
               .where("_vseq IS NULL OR _cseq IS NULL OR _vseq < _cseq").select(*t.order_voids.columns))
    t_close = t.replace(order_voids=counted)
    day_totals, archive = jobs.register_after_closes(t_close, _cut(register.apply_day_closes(t_close)))

    known = ("upsert_employee", "delete_employee", "add_ingredient", "patch_inventory", "delete_ingredient",
             "add_menu_item", "patch_menu_item", "retire_menu_item", "void_order", "close_day", "reopen_day")
    refused(acts.where(~F.coalesce(F.col("kind").isin(*known), F.lit(False))), "ignored", "unknown_kind")
    outcomes = outs[0]
    for o in outs[1:]:
        outcomes = outcomes.unionByName(o)
    tables = t.replace(employees=staff.employees, ingredients=gone.ingredients, inventory=gone.inventory,
                       menu_items=menu_items, menu_item_ingredients=links, order_voids=order_voids,
                       pos_orders=pos_orders, report_daily_totals=day_totals, z_report_archive=archive)
    return ManagerChanges(outcomes.orderBy("seq"), tables)


CATALOGUE_OUTPUTS = ("employees", "ingredients", "inventory", "menu_items", "menu_item_ingredients",
                     "report_daily_totals", "z_report_archive")


def write_manager_changes(result: ManagerChanges, base: Tables, out_dir: str) -> None:
    """Write the outcome log and the changed tables under ``out_dir``: catalogue and
    register tables whole; for orders and voids only the new or changed rows."""
    result.outcomes.write.mode("overwrite").parquet(os.path.join(out_dir, "outcomes"))
    whole = {name: result.tables[name] for name in CATALOGUE_OUTPUTS}
    jobs.write_tables(out_dir, whole)
    # Staff deletions only ever clear a cashier or a manager: those rows changed.
    had_cashier = base.pos_orders.where(F.col("cashier").isNotNull()).select("id")
    orders_changed = (result.tables["pos_orders"].where(F.col("cashier").isNull())
                      .join(had_cashier, "id", "left_semi"))
    stored = base.order_voids.select("order_id")
    had_manager = base.order_voids.where(F.col("manager_id").isNotNull()).select("order_id")
    voids_new = result.tables["order_voids"].join(stored, "order_id", "left_anti")
    voids_changed = (result.tables["order_voids"].where(F.col("manager_id").isNull())
                     .join(had_manager, "order_id", "left_semi"))
    jobs.write_deltas(out_dir, appends={"order_voids": voids_new},
                      updates={"pos_orders": orders_changed, "order_voids": voids_changed})
