"""Physical plans stay set-based: no Cartesian products or nested-loop joins, no
Python in the reports, and scans read only the columns they need."""

from __future__ import annotations

import os
import uuid

import pytest

from brewledger.plans import queries as Q

from .conftest import data_root

LAZY = ["order_totals", "weekly_sales", "peak_days_by_top_orders", "top_items", "cashier_average_order",
        "best_of_worst_days", "top_items_net", "item_revenue", "category_share", "order_receipts",
        "void_impact_by_day", "menu_with_ingredients", "search_menu", "menu_price_bounds", "ingredient_usage",
        "stock_levels_after_sales", "payment_breakdown", "daily_totals", "x_report", "z_preview",
        "validate_order_requests", "price_order_requests", "merge_cart_lines", "recipe_links_from_text",
        "patch_inventory", "upsert_employees", "item_price_drift", "unpaid_orders",
        "replay_cart_events", "cart_totals", "carts_to_requests", "cart_option_demand", "stock_count_variance"]


def plan_of(spark, df) -> str:
    view = f"plan_{uuid.uuid4().hex}"
    df.createOrReplaceTempView(view)
    return spark.sql(f"EXPLAIN FORMATTED SELECT * FROM {view}").first()[0]


@pytest.mark.parametrize("name", LAZY)
def test_no_cartesian_or_python(spark, name):
    plan = plan_of(spark, getattr(Q, name)(spark, os.path.join(data_root(), "sf0.01")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "MapInPandas"):
        assert bad not in plan, f"{name} plans a {bad}"


def test_scans_prune_columns(spark):
    plan = plan_of(spark, Q.hourly_sales(spark, os.path.join(data_root(), "sf0.01")))
    # Only the order time and the total are read from the headers.
    assert "ReadSchema: struct<order_time:timestamp_ntz,total_amount:decimal(10,2)>" in plan
