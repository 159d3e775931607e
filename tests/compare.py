"""Helpers to compare a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

from pyspark.sql import Row

TABLES = ("employees", "ingredients", "inventory", "menu_items", "menu_item_ingredients", "pos_orders",
          "order_items", "order_payments", "order_voids", "order_requests", "cart_events", "manager_actions")


def table(spark, name: str, rows: list[tuple]):
    """Rows of one of the shop's tables; whole numbers may stand for decimals."""
    from brewledger.sources.schemas import SCHEMAS

    schema = SCHEMAS[name]
    exact = [f.dataType.typeName() == "decimal" for f in schema.fields]
    return spark.createDataFrame([tuple(Decimal(str(v)) if d and v is not None else v for v, d in zip(r, exact)) for r in rows], schema)


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 6) if math.isfinite(v) else v
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) for x in row)


def same_rows(spark_rows, sql_rows, ordered: bool = False) -> tuple[bool, str]:
    a = [norm(r) for r in spark_rows]
    b = [norm(r) for r in sql_rows]
    if not ordered:
        a = sorted(a, key=lambda r: repr(r))
        b = sorted(b, key=lambda r: repr(r))
    if a == b:
        return True, ""
    diff = [(x, y) for x, y in zip(a, b) if x != y][:3]
    return False, f"{len(a)} vs {len(b)} rows; first differences: {diff}"
