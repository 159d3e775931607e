"""Every report with a SQL statement of its result gives the same rows as DuckDB
running that statement over the same Parquet tables."""

from __future__ import annotations

import pytest

from brewledger.operators import audit, carts, catalog, dashboard, insights, inventory, menu, orders, planning, register, sales
from brewledger.plans import queries as Q

from .compare import duckdb_rows, same_rows

CASES = [
    (Q.items_bought_together, planning.ITEMS_BOUGHT_TOGETHER_SQL, True),
    (Q.stock_runway, planning.STOCK_RUNWAY_SQL, True),
    (Q.stock_count_variance, inventory.STOCK_COUNT_VARIANCE_SQL, True),
    (Q.order_totals, sales.ORDER_TOTALS_SQL, False),
    (Q.weekly_sales, sales.WEEKLY_SALES_SQL, True),
    (Q.weekly_order_counts, sales.WEEKLY_ORDER_COUNTS_SQL, True),
    (Q.peak_days, sales.PEAK_DAYS_SQL, True),
    (Q.peak_days_by_top_orders, sales.PEAK_DAYS_BY_TOP_ORDERS_SQL, True),
    (Q.sales_summary, sales.SALES_SUMMARY_SQL, True),
    (Q.line_sales_summary, sales.LINE_SALES_SUMMARY_SQL, True),
    (Q.sales_date_span, sales.SALES_DATE_SPAN_SQL, True),
    (Q.hourly_sales, sales.HOURLY_SALES_SQL, True),
    (Q.sales_by_source, sales.SALES_BY_SOURCE_SQL, True),
    (Q.top_items, sales.TOP_ITEMS_SQL, True),
    (Q.distinct_items_sold, sales.DISTINCT_ITEMS_SOLD_SQL, True),
    (Q.cashier_average_order, sales.CASHIER_AVERAGE_ORDER_SQL, True),
    (Q.cashier_sales, sales.CASHIER_SALES_SQL, True),
    (Q.best_of_worst_days, sales.BEST_OF_WORST_DAYS_SQL, True),
    (Q.dashboard_totals, dashboard.DASHBOARD_TOTALS_SQL, True),
    (Q.active_orders, dashboard.ACTIVE_ORDERS_SQL, False),
    (Q.order_log, dashboard.ORDER_LOG_SQL, True),
    (Q.sales_trend, dashboard.SALES_TREND_SQL, True),
    (Q.top_items_net, dashboard.TOP_ITEMS_NET_SQL, True),
    (Q.peak_hours, dashboard.PEAK_HOURS_SQL, True),
    (Q.item_revenue, dashboard.ITEM_REVENUE_SQL, False),
    (Q.category_revenue, dashboard.CATEGORY_REVENUE_SQL, True),
    (Q.employee_roster, dashboard.EMPLOYEE_ROSTER_SQL, True),
    (Q.void_impact_by_day, dashboard.VOID_IMPACT_BY_DAY_SQL, True),
    (Q.categorize_menu, menu.CATEGORIZE_MENU_SQL, False),
    (Q.menu_with_ingredient_ids, menu.MENU_WITH_INGREDIENT_IDS_SQL, False),
    (Q.menu_categories, menu.MENU_CATEGORIES_SQL, True),
    (Q.menu_availability_counts, menu.MENU_AVAILABILITY_COUNTS_SQL, True),
    (Q.recipe_sizes, menu.RECIPE_SIZES_SQL, True),
    (Q.inventory_status, inventory.INVENTORY_STATUS_SQL, False),
    (Q.lowest_stock, inventory.LOWEST_STOCK_SQL, True),
    (Q.ingredient_usage, inventory.INGREDIENT_USAGE_SQL, True),
    (Q.deplete_inventory, inventory.DEPLETE_INVENTORY_SQL, False),
    (Q.stock_levels_after_sales, inventory.STOCK_LEVELS_AFTER_SALES_SQL, False),
    (Q.payment_breakdown, register.PAYMENT_BREAKDOWN_SQL, True),
    (Q.daily_totals, register.DAILY_TOTALS_SQL, True),
    (Q.daily_hourly_sales, register.DAILY_HOURLY_SALES_SQL, True),
    (Q.apply_day_closes, register.APPLY_DAY_CLOSES_SQL, True),
    (Q.close_status, register.CLOSE_STATUS_SQL, True),
    (Q.validate_order_requests, orders.VALIDATE_ORDER_REQUESTS_SQL, True),
    (Q.price_order_requests, orders.PRICE_ORDER_REQUESTS_SQL, True),
    (Q.void_orders, orders.VOID_ORDERS_SQL, True),
    (Q.recipe_links_from_text, catalog.RECIPE_LINKS_FROM_TEXT_SQL, True),
    (Q.retire_menu_items, catalog.RETIRE_MENU_ITEMS_SQL, True),
    (Q.insert_missing_menu_items, catalog.INSERT_MISSING_MENU_ITEMS_SQL, True),
    (Q.delete_employees, catalog.DELETE_EMPLOYEES_SQL, True),
    (Q.place_orders, orders.PLACE_ORDERS_SQL, False),
    (Q.backfill_payments, catalog.BACKFILL_PAYMENTS_SQL, False),
    (Q.add_ingredients, catalog.ADD_INGREDIENTS_SQL, True),
    (Q.delete_ingredients, catalog.DELETE_INGREDIENTS_SQL, True),
    (Q.patch_inventory, catalog.PATCH_INVENTORY_SQL, True),
    (Q.upsert_employees, catalog.UPSERT_EMPLOYEES_SQL, True),
    (Q.patch_menu_items, catalog.PATCH_MENU_ITEMS_SQL, True),
    (Q.menu_with_ingredients, menu.MENU_WITH_INGREDIENTS_SQL, False),
    (Q.dietary_flags, menu.DIETARY_FLAGS_SQL, False),
    (Q.menu_price_bounds, menu.MENU_PRICE_BOUNDS_SQL, False),
    (Q.search_menu, menu.SEARCH_MENU_SQL, True),
    (Q.x_report, register.X_REPORT_SQL, True),
    (Q.z_preview, register.Z_PREVIEW_SQL, True),
    (Q.category_share, dashboard.CATEGORY_SHARE_SQL, True),
    (Q.audit_constraints, audit.AUDIT_CONSTRAINTS_SQL, False),
    (Q.item_price_drift, insights.ITEM_PRICE_DRIFT_SQL, True),
    (Q.cashier_void_rate, insights.CASHIER_VOID_RATE_SQL, True),
    (Q.unpaid_orders, insights.UNPAID_ORDERS_SQL, True),
    (Q.merge_cart_lines, carts.MERGE_CART_LINES_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, query, sql, ordered, folder):
    from .conftest import data_root
    import os

    data_dir = os.path.join(data_root(), folder)
    df = query(spark, data_dir)
    got = df.collect()
    want = duckdb_rows(data_dir, sql)
    ok, why = same_rows(got, want, ordered)
    assert ok, why
