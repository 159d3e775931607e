"""Nested one-row reports: the manager dashboard and the sales page summary.

Each part is a small, bounded result (a top-k, a day window, one row per category
or hour). A part becomes an ordered array by numbering its rows in the part's own
order (a window over at most k rows) and sorting the collected structs by that
number. The one-row parts are then joined on a constant key, and the whole report
is a single plan over one snapshot of the tables, so equal scans are shared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ids import checkpoint_dir
from ..operators import dashboard, inventory, sales
from ..sources.tables import Tables


def as_array(df: DataFrame, name: str, order: Sequence[Column]) -> DataFrame:
    """One row holding ``df``'s rows as an array of structs, in ``order``."""
    cols = df.columns
    numbered = df.select(F.row_number().over(Window.orderBy(*order)).alias("_n"), *cols)
    collected = numbered.agg(F.sort_array(F.collect_list(F.struct("_n", *cols))).alias("_a"))
    return collected.select(F.lit(1).alias("_k"),
                            F.transform("_a", lambda s: F.struct(*[s[c].alias(c) for c in cols])).alias(name))


def as_struct(df: DataFrame, name: str) -> DataFrame:
    """The single row of ``df`` as one struct column."""
    return df.select(F.lit(1).alias("_k"), F.struct(*df.columns).alias(name))


def _combine(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, "_k")
    return out.drop("_k")


def dashboard_report(t: Tables, k: int = 10, days: int = 10) -> DataFrame:
    """The manager dashboard as one nested row."""
    low = inventory.lowest_stock(t, k)
    recent = dashboard.order_log(t, k)
    usage = inventory.ingredient_usage(t, k)
    trend = dashboard.sales_trend(t, days)
    checkpoint_dir(t.spark)
    sold = dashboard.net_units(t).checkpoint()  # one row per item; two parts need it
    top = dashboard.top_items_net(t, k, sold)
    hours = dashboard.peak_hours(t, k)
    cats = dashboard.category_revenue(t, sold=sold)
    return _combine([
        as_struct(dashboard.dashboard_totals(t), "totals"),
        as_array(low, "low_stock", [F.asc("quantity"), F.asc("name"), F.asc("id")]),
        as_array(recent, "recent_orders", [F.desc("id")]),
        as_array(usage, "ingredient_usage", [F.desc("units_used"), F.asc("name"), F.asc("ingredient_id")]),
        as_array(trend, "sales_trend", [F.asc("sales_date")]),
        as_array(top, "top_items", [F.desc("total_units_sold"), F.asc("name"), F.asc("id")]),
        as_array(hours, "peak_hours", [F.desc("order_count"), F.asc("hour_of_day")]),
        as_array(cats, "category_revenue", [F.desc("revenue"), F.asc("category")]),
    ])


def sales_summary_report(t: Tables, k: int = 5) -> DataFrame:
    """The sales page summary as one nested row."""
    return _combine([
        as_struct(sales.sales_summary(t), "summary"),
        as_array(sales.top_items(t, k), "top_items", [F.desc("total_units_sold"), F.asc("id")]),
        as_array(sales.sales_by_source(t), "by_source", [F.asc_nulls_last("order_source")]),
        as_array(sales.hourly_sales(t), "hourly", [F.asc("hour_of_day")]),
    ])


def write_json_document(report: DataFrame, path: str) -> None:
    """Write a one-row report as a single JSON document (one file) under ``path``."""
    report.coalesce(1).write.mode("overwrite").json(path, ignoreNullFields=False)
