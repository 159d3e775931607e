"""Jobs that change the shop's tables and write the result.

Each job computes its outcome and writes what it changes into ``out_dir``; nothing
is written over the input, so a failed job leaves the previous snapshot intact and
can be run again into a new folder. Catalogue-sized tables are written whole as
``<table>.parquet``. Fact tables, which grow with the business, are never
rewritten to record a few rows: new rows go to ``append/<table>.parquet`` and rows
that replace stored ones (same first column) to ``update/<table>.parquet``.
:func:`after` overlays a job's output on the snapshot it read.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ids import assign_dense_ids, checkpoint_dir, next_id
from ..operators import audit, catalog, orders, register, releases
from ..operators.sales_table import sales_table
from ..sources.schemas import REPORT_SCHEMAS, SCHEMAS
from ..sources.tables import Tables
from . import reports


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new output folder for one run, under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), f"{job}-{uuid.uuid4().hex}")


def write_tables(out_dir: str, frames: dict[str, DataFrame]) -> list[str]:
    """Write tables in their declared column order (other frames as they are);
    returns the names written."""
    for name, df in frames.items():
        schema = SCHEMAS.get(name) or REPORT_SCHEMAS.get(name)
        if schema is not None:
            df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        df.write.mode("overwrite").parquet(os.path.join(out_dir, f"{name}.parquet"))
    return list(frames)


def once(df: DataFrame) -> DataFrame:
    """Store a result that several outputs read, so it is computed once."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_deltas(out_dir: str, appends: dict[str, DataFrame] | None = None,
                 updates: dict[str, DataFrame] | None = None) -> None:
    """Write appended rows and keyed replacements of fact tables."""
    if appends:
        write_tables(os.path.join(out_dir, "append"), appends)
    if updates:
        write_tables(os.path.join(out_dir, "update"), updates)


def _read_if_written(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    from pyspark.errors import AnalysisException

    try:
        return spark.read.schema(SCHEMAS.get(name) or REPORT_SCHEMAS[name]).parquet(os.path.join(folder, f"{name}.parquet"))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


def after(t: Tables, out_dir: str) -> Tables:
    """The tables after a job: whole tables it wrote replace the input's; its
    appended rows are added; its updates replace stored rows with the same key."""
    spark = t.spark
    frames = {}
    for name in REPORT_SCHEMAS:
        frames[name] = _read_if_written(spark, out_dir, name) or t[name]
    for name, schema in SCHEMAS.items():
        df = _read_if_written(spark, out_dir, name) or t[name]
        upd = _read_if_written(spark, os.path.join(out_dir, "update"), name)
        if upd is not None:
            key = schema.fields[0].name
            df = df.join(upd.select(key), key, "left_anti").unionByName(upd)
        app = _read_if_written(spark, os.path.join(out_dir, "append"), name)
        if app is not None:
            df = df.unionByName(app)
        frames[name] = df
    return t.replace(**frames)


def snapshot(t: Tables, out_dir: str, written: list[str]) -> Tables:
    """The tables after a job that wrote whole tables: those read back from
    ``out_dir``, the rest as before."""
    loaded = Tables.load(t.spark, out_dir)
    return t.replace(**{name: loaded[name] for name in written if name in SCHEMAS})


def place_orders(t: Tables, out_dir: str, requests: DataFrame | None = None) -> DataFrame:
    """Place a batch of requests: new headers and lines appended, each new order's
    payment inserted or replacing a stored one, stock lowered (the stock table is
    catalogue-sized and written whole), refusals written. Returns one outcome per
    request, read back from what was written."""
    result = orders.place_orders(t, requests)
    write_tables(out_dir, {"outcomes": result.outcomes, "rejects": result.rejects, "inventory": result.inventory})
    write_deltas(out_dir, appends={"pos_orders": result.new_orders, "order_items": result.new_lines},
                 updates={"order_payments": result.new_payments})
    return t.spark.read.parquet(os.path.join(out_dir, "outcomes.parquet"))


def void_orders(t: Tables, out_dir: str) -> DataFrame:
    """Append accepted voids (manager as given) and write the refused requests."""
    out = once(orders.void_outcomes(t))
    write_tables(out_dir, {"rejects": out.where(F.col("status") == "rejected")})
    write_deltas(out_dir, appends={"order_voids": out.where(F.col("status") == "accepted")
                                   .select("order_id", "business_date", "voided_at", "manager_id")})
    return out.drop("manager_id")


def apply_day_closes(t: Tables, out_dir: str) -> DataFrame:
    """Store each closed day's totals (upserted by date), keep the close archive
    (reopened dates lose theirs) and write refused actions."""
    state = once(register.apply_day_closes(t))
    totals, archive = register_after_closes(t, state)
    write_tables(out_dir, {"report_daily_totals": totals, "z_report_archive": archive,
                           "rejects": register.close_rejects(t)})
    return state


def register_after_closes(t: Tables, state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The stored daily totals and the close archive once the log's closes, with the
    final ``state`` per date, are added; reopened dates lose their archived rows."""
    totals = report_rows(state)
    stored = t["report_daily_totals"].join(totals.select("business_date"), "business_date", "left_anti")
    reopened = register.close_actions(t.manager_actions).where("accepted AND kind = 'reopen_day'")
    archive = t["z_report_archive"].join(reopened.select("business_date").distinct(), "business_date", "left_anti")
    added = register.close_archive(t, start_id=next_id(t["z_report_archive"]), totals=state)
    return stored.unionByName(totals), archive.unionByName(added)


def report_rows(state: DataFrame) -> DataFrame:
    """Stored daily-totals rows from the close state per date; returns, discards,
    discounts and service charges are not tracked and stored as 0."""
    zero = F.lit(0).cast("decimal(12,2)")
    return state.select(
        "business_date", "sales", zero.alias("returns_amount"), F.lit(0).cast("bigint").alias("returns_count"),
        "voids", F.lit(0).cast("bigint").alias("discards"), "cash_payments", "card_payments", "other_payments",
        "tax", "total_cash", zero.alias("discounts"), zero.alias("service_charges"),
        F.col("closed").alias("z_generated"), F.col("closed_at").alias("z_generated_at"),
        F.col("signature").alias("z_signature"))


def add_ingredients(t: Tables, out_dir: str) -> DataFrame:
    out = once(catalog.add_ingredients(t))
    ingredients, inventory = catalog.tables_after_add_ingredients(t, out)
    write_tables(out_dir, {"ingredients": ingredients, "inventory": inventory,
                           "rejects": out.where(F.col("status") == "rejected")})
    return out


def patch_inventory(t: Tables, out_dir: str) -> DataFrame:
    p = catalog.patch_stock(t)
    written = write_tables(out_dir, {"ingredients": p.ingredients, "inventory": p.inventory})
    after = snapshot(t, out_dir, written)
    return catalog.stock_with_details(after.inventory, after.ingredients)


def delete_ingredients(t: Tables, out_dir: str) -> DataFrame:
    d = catalog.remove_ingredients(t)
    write_tables(out_dir, {"ingredients": d.ingredients, "inventory": d.inventory,
                           "menu_item_ingredients": d.links})
    return d.removed.orderBy("table_name", "id")


def add_menu_items(t: Tables, out_dir: str) -> DataFrame:
    out = once(catalog.add_menu_items(t))
    menu, links = catalog.tables_after_add_menu_items(t, out)
    write_tables(out_dir, {"menu_items": menu, "menu_item_ingredients": links,
                           "rejects": out.where(F.col("status") == "rejected").drop("recipe")})
    return out.drop("recipe")


def patch_menu_items(t: Tables, out_dir: str) -> DataFrame:
    p = catalog.patch_menu(t)
    written = write_tables(out_dir, {"menu_items": p.menu_items, "menu_item_ingredients": p.links,
                                     "rejects": p.outcomes.where(F.col("status") == "rejected")})
    after = snapshot(t, out_dir, written)
    return catalog.menu_ingredient_ids(after.menu_items, after.menu_item_ingredients)


def reload_recipe_range(t: Tables, out_dir: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Recipe links after the recipes of menu items ``lo`` to ``hi`` (all by default) are reloaded.

    Every item of the range, patched by the manager log or not, gets one link for each
    ingredient it has after the patches, with link ids from 1 upward.
    """
    least, most = t.menu_items.agg(F.min("id"), F.max("id")).first()
    lo, hi = (least or 0) if lo is None else lo, (most or 0) if hi is None else hi
    patched = catalog.patch_menu(t)
    recipes = (catalog.menu_ingredient_ids(patched.menu_items, patched.links).where(F.col("id").between(lo, hi))
               .select(F.col("id").alias("menu_item_id"), F.explode("ingredient_ids").alias("ingredient_id")))
    replacements = assign_dense_ids(recipes, ["menu_item_id", "ingredient_id"], 0)
    written = write_tables(out_dir, {"menu_item_ingredients": catalog.reload_recipe_range(t.menu_item_ingredients, replacements, lo, hi)})
    return snapshot(t, out_dir, written).menu_item_ingredients.orderBy("id")


def load_catalogue_release(t: Tables, release: Tables, out_dir: str) -> DataFrame:
    """Load a release into the catalogue and write its four tables whole. Returns ``table_name``, ``id`` and
    ``outcome`` ('inserted', 'skipped', 'replaced' or 'deleted') of every released row and every removed link."""
    merged = releases.merge_release(t, release)
    outcomes = None
    for name, m in merged.items():
        part = m.outcomes.select(F.lit(name).alias("table_name"), "id", "outcome")
        outcomes = part if outcomes is None else outcomes.unionByName(part)
    write_tables(out_dir, {name: m.table for name, m in merged.items()} | {"outcomes": outcomes})
    return t.spark.read.parquet(os.path.join(out_dir, "outcomes.parquet")).orderBy("table_name", "id")


def retire_menu_items(t: Tables, out_dir: str) -> DataFrame:
    r = catalog.retire_menu(t)
    write_tables(out_dir, {"menu_items": r.menu_items, "menu_item_ingredients": r.links})
    return r.outcomes.orderBy("id")


def upsert_employees(t: Tables, out_dir: str) -> DataFrame:
    written = write_tables(out_dir, {"employees": catalog.upsert_staff(t)})
    return snapshot(t, out_dir, written).employees.orderBy("id")


def delete_employees(t: Tables, out_dir: str) -> DataFrame:
    d = catalog.remove_staff(t)
    write_tables(out_dir, {"employees": d.employees})
    # Only the orders and voids that referenced a deleted employee are rewritten.
    changed_orders = d.orders.join(d.changes.where(F.col("table_name") == "pos_orders").select("id"), "id",
                                   "left_semi")
    changed_voids = d.order_voids.join(
        d.changes.where(F.col("table_name") == "order_voids").select(F.col("id").alias("order_id")), "order_id",
        "left_semi")
    write_deltas(out_dir, updates={"pos_orders": changed_orders, "order_voids": changed_voids})
    return d.changes.orderBy("table_name", "id")


def backfill_payments(t: Tables, out_dir: str, now: datetime) -> DataFrame:
    written = write_tables(out_dir, {"order_payments": catalog.backfill_payments(t, now)})
    return snapshot(t, out_dir, written).order_payments


def insert_missing_menu_items(t: Tables, out_dir: str) -> DataFrame:
    written = write_tables(out_dir, {"menu_items": catalog.insert_missing_menu_items(t)})
    return snapshot(t, out_dir, written).menu_items.orderBy("id")


def dashboard_report(t: Tables, out_dir: str) -> DataFrame:
    """Build the dashboard and write it as one JSON document."""
    report = once(reports.dashboard_report(t))
    reports.write_json_document(report, os.path.join(out_dir, "dashboard.json"))
    return report


def sales_summary_report(t: Tables, out_dir: str) -> DataFrame:
    """Build the sales summary and write it as one JSON document."""
    report = once(reports.sales_summary_report(t))
    reports.write_json_document(report, os.path.join(out_dir, "sales_summary.json"))
    return report


def build_sales_table(t: Tables, out_dir: str) -> DataFrame:
    """Write the flat sales table, a few files for each month, and return it."""
    path = os.path.join(out_dir, "sales")
    rows = sales_table(t)
    (rows.withColumn("month", F.date_format("order_time", "yyyy-MM")).hint("rebalance", "month")
     .write.partitionBy("month").mode("overwrite").parquet(path))
    return t.spark.read.parquet(path).select(*rows.columns)


def repair_tables(t: Tables, out_dir: str) -> DataFrame:
    """Write the nine tables without anything that the source database would refuse, and removed rows to ``quarantine``.

    Returns ``table_name``, ``key`` and ``change``: 'removed', or the name of a mended column. A row goes with
    its parent, so parents are repaired first.
    """
    mended: dict[str, DataFrame] = {}
    changes = []
    for name in audit.REPAIR_ORDER:
        rows = once(audit.repaired(t, name, mended))
        write_tables(out_dir, {name: rows.where("NOT _removed")})
        key = t[name].columns[0]
        gone = rows.where("_removed").select(F.col(f"_stored.{key}").alias("_gone"))
        stored = t[name].dropDuplicates().join(gone, F.col(key).eqNullSafe(F.col("_gone")), "left_semi")
        write_tables(os.path.join(out_dir, "quarantine"), {name: stored})
        mended[name] = Tables.load(t.spark, out_dir)[name]
        change = F.when(F.col("_removed"), F.array(F.lit("removed"))).otherwise(F.col("_changed"))
        changes.append(rows.select(F.lit(name).alias("table_name"), F.col(f"_stored.{key}").cast("string").alias("key"), F.explode(change).alias("change")))
    return reduce(DataFrame.unionByName, changes).orderBy("table_name", "key", "change")
