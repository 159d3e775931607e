"""Constraint audit: the source database's keys, required columns, references and
checks, verified on tables that Spark's file readers do not enforce.

Every rule is a set operation: duplicate keys are a grouped count, orphans are
anti-joins on the referenced key, and row checks are one filter pass per table. The
violating rows themselves can be written to a quarantine folder, partitioned by
table and rule, for repair.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import Tables

AUDITED = ("employees", "ingredients", "inventory", "menu_items", "menu_item_ingredients", "pos_orders",
           "order_items", "order_payments", "order_voids")

# Columns that may not be NULL.
REQUIRED = {
    "ingredients": ("name",),
    "menu_items": ("id", "name", "price", "availability"),
    "pos_orders": ("order_time", "total_amount", "order_source"),
    "order_items": ("id", "order_id", "quantity", "price_charged", "menu_item_id"),
    "order_payments": ("order_id", "business_date", "method", "amount", "created_at"),
    "order_voids": ("business_date", "voided_at"),
    "inventory": ("ingredient_id",),
}

# (table, column) -> (parent table, parent key)
REFERENCES = (
    ("inventory", "ingredient_id", "ingredients", "id"),
    ("menu_item_ingredients", "ingredient_id", "ingredients", "id"),
    ("menu_item_ingredients", "menu_item_id", "menu_items", "id"),
    ("order_items", "menu_item_id", "menu_items", "id"),
    ("order_items", "order_id", "pos_orders", "id"),
    ("order_payments", "order_id", "pos_orders", "id"),
    ("order_voids", "order_id", "pos_orders", "id"),
    ("pos_orders", "cashier", "employees", "id"),
    ("order_voids", "manager_id", "employees", "id"),
)

# Columns that may not be negative.
NON_NEGATIVE = (("menu_items", "price"), ("order_items", "price_charged"), ("order_payments", "amount"))

ORDER_SOURCES = ("cashier", "kiosk")


def _key(df: DataFrame) -> str:
    return df.columns[0]


def violating_rows(t: Tables) -> dict[str, DataFrame]:
    """Per table, its rows that break a rule, each with the rule's name."""
    out: dict[str, list[DataFrame]] = {n: [] for n in AUDITED}
    for name in AUDITED:
        df = t[name]
        key = _key(df)
        dup = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(key)
        out[name].append(df.join(dup, key, "left_semi").withColumn("rule", F.lit("duplicate_key")))
        checks = []
        for c in REQUIRED.get(name, ()):
            checks.append(("null_required", F.col(c).isNull()))
        for tbl, c in NON_NEGATIVE:
            if tbl == name:
                checks.append(("negative", F.col(c) < 0))
        if name == "order_items":
            checks.append(("quantity", F.col("quantity") <= 0))
        if name == "pos_orders":
            checks.append(("source", F.col("order_source").isNotNull() & ~F.col("order_source").isin(*ORDER_SOURCES)))
        if checks:
            rules = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(rule)) for rule, cond in checks])
            flagged = df.withColumn("rule", F.explode(F.array_distinct(F.filter(rules, lambda r: r.isNotNull()))))
            out[name].append(flagged)
    for tbl, col, parent, pkey in REFERENCES:
        child = t[tbl]
        keys = t[parent].select(F.col(pkey).alias("_parent"))
        orphans = (child.where(F.col(col).isNotNull())
                   .join(keys, F.col(col) == F.col("_parent"), "left_anti")
                   .withColumn("rule", F.lit("orphan")))
        out[tbl].append(orphans)
    merged = {}
    for name, parts in out.items():
        acc = parts[0]
        for p in parts[1:]:
            acc = acc.unionByName(p)
        merged[name] = acc
    return merged


def audit_constraints(t: Tables) -> DataFrame:
    """One row per (table_name, rule, key) violated; key is the first column as text."""
    parts = []
    for name, rows in violating_rows(t).items():
        key = _key(t[name])
        parts.append(rows.select(F.lit(name).alias("table_name"), "rule",
                                 F.col(key).cast("string").alias("key")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct().orderBy("table_name", "rule", "key")


def quarantine(t: Tables, out_dir: str) -> DataFrame:
    """Write each table's violating rows with their rule under ``out_dir/<table>``
    (partitioned by rule) and the violation list under ``out_dir/_violations``.

    The list is built from the quarantined rows just written, so the checks run
    once. Returns the violation list read back.
    """
    parts = []
    for name, rows in violating_rows(t).items():
        target = os.path.join(out_dir, name)
        rows.write.mode("overwrite").partitionBy("rule").parquet(target)
        written = t.spark.read.schema(rows.schema).parquet(target)
        key = _key(t[name])
        parts.append(written.select(F.lit(name).alias("table_name"), "rule",
                                    F.col(key).cast("string").alias("key")))
    listing = parts[0]
    for p in parts[1:]:
        listing = listing.unionByName(p)
    path = os.path.join(out_dir, "_violations")
    listing.distinct().write.mode("overwrite").parquet(path)
    return t.spark.read.parquet(path)


# Parents before the tables that refer to them.
REPAIR_ORDER = ("employees", "ingredients", "menu_items", "pos_orders", "inventory", "menu_item_ingredients", "order_items",
                "order_payments", "order_voids")

# References that are cleared where the parent is missing; rows with other missing parents go.
CLEARED = ("cashier", "manager_id")


def repaired(t: Tables, name: str, parents: dict[str, DataFrame]) -> DataFrame:
    """The distinct rows of a table, mended where a value can be, given its repaired ``parents``.

    Besides the table's columns: ``_removed`` for rows that still break a rule, ``_changed`` with the names of mended
    columns, and ``_stored`` with the row as it was. Rows that differ but share a key all go. Exact repeats and shared keys are
    found in one aggregation by key.
    """
    df = t[name]
    key, row = _key(df), F.struct(*df.columns)
    rows = (df.groupBy(F.col(key).alias("_key")).agg(F.min(row).alias("_stored"), F.max(row).alias("_other"))
            .select("_stored", "_stored.*", (~F.col("_stored").eqNullSafe(F.col("_other"))).alias("_removed")))
    changed = []
    for child, column, parent, pkey in REFERENCES:
        if child == name:
            keys = parents[parent].select(F.col(pkey).alias("_parent"))
            rows = rows.join(keys, F.col(column) == F.col("_parent"), "left")
            missing = F.col(column).isNotNull() & F.col("_parent").isNull()
            if column in CLEARED:
                rows = rows.withColumn(column, F.when(~missing, F.col(column)))
                changed.append(column)
            else:
                rows = rows.withColumn("_removed", F.col("_removed") | missing)
            rows = rows.drop("_parent")
    if name == "pos_orders":
        source = F.col("order_source")
        rows = rows.withColumn("order_source", F.when(source.isin(*ORDER_SOURCES), source).otherwise("cashier"))
        changed.append("order_source")
    bad = [F.col(c).isNull() for c in REQUIRED.get(name, ())] + [F.col(c) < 0 for table, c in NON_NEGATIVE if table == name]
    if name == "order_items":
        bad.append(F.col("quantity") <= 0)
    for b in bad:
        rows = rows.withColumn("_removed", F.col("_removed") | F.coalesce(b, F.lit(False)))
    names = F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_stored")[c]), F.lit(c)) for c in changed]).cast("array<string>")
    return rows.withColumn("_changed", F.array_compact(names))


AUDIT_CONSTRAINTS_SQL = """
WITH v AS (
  SELECT 'employees' AS table_name, 'duplicate_key' AS rule, CAST(id AS VARCHAR) AS key FROM employees GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'ingredients', 'duplicate_key', CAST(id AS VARCHAR) FROM ingredients GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'inventory', 'duplicate_key', CAST(id AS VARCHAR) FROM inventory GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'menu_items', 'duplicate_key', CAST(id AS VARCHAR) FROM menu_items GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'menu_item_ingredients', 'duplicate_key', CAST(id AS VARCHAR) FROM menu_item_ingredients GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'pos_orders', 'duplicate_key', CAST(id AS VARCHAR) FROM pos_orders GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'order_items', 'duplicate_key', CAST(id AS VARCHAR) FROM order_items GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'order_payments', 'duplicate_key', CAST(order_id AS VARCHAR) FROM order_payments GROUP BY order_id HAVING count(*) > 1
  UNION ALL SELECT 'order_voids', 'duplicate_key', CAST(order_id AS VARCHAR) FROM order_voids GROUP BY order_id HAVING count(*) > 1
  UNION ALL SELECT 'ingredients', 'null_required', CAST(id AS VARCHAR) FROM ingredients WHERE name IS NULL
  UNION ALL SELECT 'menu_items', 'null_required', CAST(id AS VARCHAR) FROM menu_items
            WHERE id IS NULL OR name IS NULL OR price IS NULL OR availability IS NULL
  UNION ALL SELECT 'pos_orders', 'null_required', CAST(id AS VARCHAR) FROM pos_orders
            WHERE order_time IS NULL OR total_amount IS NULL OR order_source IS NULL
  UNION ALL SELECT 'order_items', 'null_required', CAST(id AS VARCHAR) FROM order_items
            WHERE id IS NULL OR order_id IS NULL OR quantity IS NULL OR price_charged IS NULL OR menu_item_id IS NULL
  UNION ALL SELECT 'order_payments', 'null_required', CAST(order_id AS VARCHAR) FROM order_payments
            WHERE order_id IS NULL OR business_date IS NULL OR method IS NULL OR amount IS NULL OR created_at IS NULL
  UNION ALL SELECT 'order_voids', 'null_required', CAST(order_id AS VARCHAR) FROM order_voids
            WHERE business_date IS NULL OR voided_at IS NULL
  UNION ALL SELECT 'inventory', 'null_required', CAST(id AS VARCHAR) FROM inventory WHERE ingredient_id IS NULL
  UNION ALL SELECT 'inventory', 'orphan', CAST(id AS VARCHAR) FROM inventory
            WHERE ingredient_id IS NOT NULL AND ingredient_id NOT IN (SELECT id FROM ingredients WHERE id IS NOT NULL)
  UNION ALL SELECT 'menu_item_ingredients', 'orphan', CAST(id AS VARCHAR) FROM menu_item_ingredients
            WHERE ingredient_id IS NOT NULL AND ingredient_id NOT IN (SELECT id FROM ingredients WHERE id IS NOT NULL)
  UNION ALL SELECT 'menu_item_ingredients', 'orphan', CAST(id AS VARCHAR) FROM menu_item_ingredients
            WHERE menu_item_id IS NOT NULL AND menu_item_id NOT IN (SELECT id FROM menu_items WHERE id IS NOT NULL)
  UNION ALL SELECT 'order_items', 'orphan', CAST(id AS VARCHAR) FROM order_items
            WHERE menu_item_id IS NOT NULL AND menu_item_id NOT IN (SELECT id FROM menu_items WHERE id IS NOT NULL)
  UNION ALL SELECT 'order_items', 'orphan', CAST(id AS VARCHAR) FROM order_items
            WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM pos_orders WHERE id IS NOT NULL)
  UNION ALL SELECT 'order_payments', 'orphan', CAST(order_id AS VARCHAR) FROM order_payments
            WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM pos_orders WHERE id IS NOT NULL)
  UNION ALL SELECT 'order_voids', 'orphan', CAST(order_id AS VARCHAR) FROM order_voids
            WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM pos_orders WHERE id IS NOT NULL)
  UNION ALL SELECT 'pos_orders', 'orphan', CAST(id AS VARCHAR) FROM pos_orders
            WHERE cashier IS NOT NULL AND cashier NOT IN (SELECT id FROM employees WHERE id IS NOT NULL)
  UNION ALL SELECT 'order_voids', 'orphan', CAST(order_id AS VARCHAR) FROM order_voids
            WHERE manager_id IS NOT NULL AND manager_id NOT IN (SELECT id FROM employees WHERE id IS NOT NULL)
  UNION ALL SELECT 'menu_items', 'negative', CAST(id AS VARCHAR) FROM menu_items WHERE price < 0
  UNION ALL SELECT 'order_items', 'negative', CAST(id AS VARCHAR) FROM order_items WHERE price_charged < 0
  UNION ALL SELECT 'order_payments', 'negative', CAST(order_id AS VARCHAR) FROM order_payments WHERE amount < 0
  UNION ALL SELECT 'order_items', 'quantity', CAST(id AS VARCHAR) FROM order_items WHERE quantity <= 0
  UNION ALL SELECT 'pos_orders', 'source', CAST(id AS VARCHAR) FROM pos_orders
            WHERE order_source IS NOT NULL AND order_source NOT IN ('cashier', 'kiosk'))
SELECT DISTINCT table_name, rule, key FROM v ORDER BY 1, 2, 3
"""
