"""Ready-to-run jobs: each takes a SparkSession and a folder of tables.

These are the entry points a scheduler calls. Each loads the tables it needs from
``<data_dir>/<name>.parquet`` with the declared schemas and returns the result as
a lazy DataFrame; nothing runs until the caller writes or collects it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import audit, carts, catalog, dashboard, insights, inventory, menu, orders, planning, register, sales
from ..sources import ingest
from ..sources.tables import Tables
from . import jobs, nightly, reports
from ..streaming import intake, live
from ..streaming.feeds import table_stream


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables.load(spark, data_dir)


# Sales analytics

def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.common import order_totals as run
    return run(_t(spark, data_dir))


def weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.weekly_sales(_t(spark, data_dir))


def weekly_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.weekly_order_counts(_t(spark, data_dir))


def peak_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.peak_days(_t(spark, data_dir))


def peak_days_by_top_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.peak_days_by_top_orders(_t(spark, data_dir))


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_summary(_t(spark, data_dir))


def line_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.line_sales_summary(_t(spark, data_dir))


def sales_date_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_date_span(_t(spark, data_dir))


def hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.hourly_sales(_t(spark, data_dir))


def sales_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_by_source(_t(spark, data_dir))


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_items(_t(spark, data_dir))


def distinct_items_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.distinct_items_sold(_t(spark, data_dir))


def cashier_average_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.cashier_average_order(_t(spark, data_dir))


def cashier_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.cashier_sales(_t(spark, data_dir))


def best_of_worst_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.best_of_worst_days(_t(spark, data_dir))


# Dashboard and order views

def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.dashboard_totals(_t(spark, data_dir))


def active_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.active_orders(_t(spark, data_dir))


def order_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.order_log(_t(spark, data_dir))


def sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.sales_trend(_t(spark, data_dir))


def top_items_net(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.top_items_net(_t(spark, data_dir))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.peak_hours(_t(spark, data_dir))


def item_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.item_revenue(_t(spark, data_dir))


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.category_revenue(_t(spark, data_dir))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.category_share(_t(spark, data_dir))


def order_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.order_receipts(_t(spark, data_dir))


def employee_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.employee_roster(_t(spark, data_dir))


def void_impact_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.void_impact_by_day(_t(spark, data_dir))


# Menu catalogue

def categorize_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    return menu.categorize_menu(_t(spark, data_dir))


def menu_with_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    return menu.menu_with_ingredients(_t(spark, data_dir))


def menu_with_ingredient_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return menu.menu_with_ingredient_ids(_t(spark, data_dir))


def menu_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return menu.menu_by_category(_t(spark, data_dir))


def menu_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return menu.menu_categories(_t(spark, data_dir))


def menu_availability_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return menu.menu_availability_counts(_t(spark, data_dir))


def recipe_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return menu.recipe_sizes(_t(spark, data_dir))


def dietary_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return menu.dietary_flags(_t(spark, data_dir))


def menu_price_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return menu.menu_price_bounds(_t(spark, data_dir))


def search_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    return menu.search_menu(_t(spark, data_dir))


# Inventory

def inventory_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.inventory_status(_t(spark, data_dir))


def lowest_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.lowest_stock(_t(spark, data_dir))


def ingredient_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.ingredient_usage(_t(spark, data_dir))


def deplete_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.deplete_inventory(_t(spark, data_dir))


def stock_levels_after_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.stock_levels_after_sales(_t(spark, data_dir))


# Register reports

def payment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return register.payment_breakdown(_t(spark, data_dir))


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return register.daily_totals(_t(spark, data_dir))


def daily_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return register.daily_hourly_sales(_t(spark, data_dir))


def apply_day_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.apply_day_closes(_t(spark, data_dir), jobs.fresh_dir(spark, "apply-day-closes"))


def close_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return register.close_status(_t(spark, data_dir))


def x_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return register.x_report(_t(spark, data_dir))


def z_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return register.z_preview(_t(spark, data_dir))


# Order intake

def validate_order_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.validate_order_requests(_t(spark, data_dir))


def price_order_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.price_order_requests(_t(spark, data_dir))


def place_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.place_orders(_t(spark, data_dir), jobs.fresh_dir(spark, "place-orders"))


def void_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.void_orders(_t(spark, data_dir), jobs.fresh_dir(spark, "void-orders"))


# Carts

def replay_cart_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return carts.replay_cart_events(_t(spark, data_dir))


def merge_cart_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return carts.merge_cart_lines(_t(spark, data_dir))


def price_cart_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return carts.price_cart_lines(_t(spark, data_dir))


def cart_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return carts.cart_totals(_t(spark, data_dir))


def carts_to_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return carts.carts_to_requests(_t(spark, data_dir))


def quote_vs_charge_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return carts.quote_vs_charge_gap(_t(spark, data_dir))


# Catalogue changes from the manager log

def recipe_links_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.recipe_links_from_text(_t(spark, data_dir))


def add_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.add_ingredients(_t(spark, data_dir), jobs.fresh_dir(spark, "add-ingredients"))


def patch_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.patch_inventory(_t(spark, data_dir), jobs.fresh_dir(spark, "patch-inventory"))


def delete_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.delete_ingredients(_t(spark, data_dir), jobs.fresh_dir(spark, "delete-ingredients"))


def add_menu_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.add_menu_items(_t(spark, data_dir), jobs.fresh_dir(spark, "add-menu-items"))


def patch_menu_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.patch_menu_items(_t(spark, data_dir), jobs.fresh_dir(spark, "patch-menu-items"))


def reload_recipe_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.reload_recipe_range(_t(spark, data_dir), jobs.fresh_dir(spark, "reload-recipe-range"))


def retire_menu_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.retire_menu_items(_t(spark, data_dir), jobs.fresh_dir(spark, "retire-menu-items"))


def insert_missing_menu_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.insert_missing_menu_items(_t(spark, data_dir), jobs.fresh_dir(spark, "insert-missing-menu-items"))


def upsert_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.upsert_employees(_t(spark, data_dir), jobs.fresh_dir(spark, "upsert-employees"))


def delete_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.delete_employees(_t(spark, data_dir), jobs.fresh_dir(spark, "delete-employees"))


def backfill_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default payments stamped at midnight after the latest order."""
    t = _t(spark, data_dir)
    return jobs.backfill_payments(t, jobs.fresh_dir(spark, "backfill-payments"), _day_after_last_order(t))


def _day_after_last_order(t: Tables):
    import datetime as dt
    from pyspark.sql import functions as F

    last = t.pos_orders.agg(F.max("order_time").alias("m")).first()["m"]
    day = (last.date() if last is not None else dt.date(1970, 1, 1)) + dt.timedelta(days=1)
    return dt.datetime(day.year, day.month, day.day)


# Nested reports

def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.dashboard_report(_t(spark, data_dir), jobs.fresh_dir(spark, "dashboard-report"))


def sales_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.sales_summary_report(_t(spark, data_dir), jobs.fresh_dir(spark, "sales-summary-report"))


# Loading and auditing

def ingest_pos_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports in ``data_dir`` into a new folder under the shared
    checkpoint folder; returns the row count per table written."""
    return ingest.ingest_pos_tables(spark, data_dir)


def audit_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the violating rows under the shared checkpoint folder and return
    the violation list."""
    import os
    import uuid

    from ..functions.ids import checkpoint_dir

    out = os.path.join(checkpoint_dir(spark), f"quarantine-{uuid.uuid4().hex}")
    return audit.quarantine(_t(spark, data_dir), out)


# Live reports, run over the whole tables as streams until caught up

def _stream_dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    import os
    import uuid

    from ..functions.ids import checkpoint_dir

    root = os.path.join(checkpoint_dir(spark), f"{job}-{uuid.uuid4().hex}")
    return os.path.join(root, "out"), os.path.join(root, "checkpoint")


def stream_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "hourly-sales")
    q = live.stream_hourly_sales(table_stream(spark, data_dir, "pos_orders", named=True),
                                 table_stream(spark, data_dir, "order_voids", named=True), out, ckpt)
    q.awaitTermination()
    return live.hourly_sales_result(spark, out)


def stream_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stock-levels")
    q = live.stream_stock_levels(table_stream(spark, data_dir, "order_items", named=True), out, ckpt)
    q.awaitTermination()
    t = _t(spark, data_dir)
    return live.stock_levels_result(spark, out, t.inventory, t.ingredients, t.menu_item_ingredients)


def stream_x_report(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "x-report")
    q = live.stream_x_report(table_stream(spark, data_dir, "pos_orders", named=True),
                             table_stream(spark, data_dir, "order_payments", named=True),
                             table_stream(spark, data_dir, "order_voids", named=True),
                             table_stream(spark, data_dir, "manager_actions", named=True), out, ckpt)
    q.awaitTermination()
    return live.x_report_result(spark, out)


def stream_order_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "order-intake")
    q = intake.stream_order_intake(table_stream(spark, data_dir, "order_requests", named=True),
                                   _t(spark, data_dir), out, ckpt)
    q.awaitTermination()
    return intake.intake_result(spark, out)


def apply_manager_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcome of every console log row, with all kinds applied in seq order;
    the changed tables are written to a new folder."""
    from .changes import apply_manager_changes as run
    from .changes import write_manager_changes

    t = _t(spark, data_dir)
    result = run(t)
    out = jobs.fresh_dir(spark, "manager-changes")
    write_manager_changes(result, t, out)
    return spark.read.parquet(f"{out}/outcomes")

# Reconciliation

def item_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.item_price_drift(_t(spark, data_dir))


def cashier_void_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.cashier_void_rate(_t(spark, data_dir))


def unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.unpaid_orders(_t(spark, data_dir))


# Planning

def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.items_bought_together(_t(spark, data_dir))


def stock_runway(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.stock_runway(_t(spark, data_dir))


def forecast_hourly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.forecast_hourly_orders(_t(spark, data_dir))


def run_nightly_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return nightly.run_nightly_batch(_t(spark, data_dir), jobs.fresh_dir(spark, "nightly"))


def stock_count_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.stock_count_variance(_t(spark, data_dir))


def cart_option_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return carts.cart_option_demand(_t(spark, data_dir))


def build_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.build_sales_table(_t(spark, data_dir), jobs.fresh_dir(spark, "sales-table"))


def repair_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.repair_tables(_t(spark, data_dir), jobs.fresh_dir(spark, "repaired"))
