"""A five-order shop, made up for the test, with worked results: each case pins one
rule (the sales basis, gross against net, elapsed days, repeated recipe links, the
cash top-up, half-up tax, soft and hard deletes)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from brewledger.operators import catalog, dashboard, inventory, menu, orders, register, sales
from brewledger.sources.schemas import SCHEMAS
from brewledger.sources.tables import Tables

ts = dt.datetime.fromisoformat
day = dt.date.fromisoformat


@pytest.fixture(scope="module")
def shop(spark):
    rows = {
        "employees": [(1, "Manager", "All", "All"), (2, "Cashier", None, None), (3, "Cashier", None, None)],
        "ingredients": [(1, "Black Tea", "oz", True), (2, "Milk", "oz", True), (3, "Cups", "unit", True),
                        (4, "Lychee Syrup", "oz", True), (5, "Nuts", "oz", True)],
        "inventory": [(1, 1, D("100"), D("20")), (2, 2, D("20"), D("20")), (3, 3, D("2"), D("10")),
                      (4, 4, None, D("5")), (5, 5, D("50"), D("5"))],
        "menu_items": [(1, "House Milk Tea", D("4.00"), True), (2, "Lychee Slush", D("6.00"), True),
                       (3, "Creme Brulee Milk Tea", D("5.00"), False), (4, "Plain Black Tea", D("2.00"), True)],
        "menu_item_ingredients": [(1, 1, 1), (2, 1, 2), (3, 1, 3), (4, 2, 4), (5, 2, 3), (6, 2, 3), (7, 4, 1)],
        "pos_orders": [(1, ts("2025-01-05 23:59:59"), D("8.66"), 2, "cashier"),
                       (2, ts("2025-01-06 09:00:00"), D("6.50"), None, "kiosk"),
                       (3, ts("2025-01-06 09:30:00"), D("10.83"), 3, "cashier"),
                       (4, ts("2025-01-06 14:00:00"), D("12.99"), 2, "cashier"),
                       (5, ts("2025-01-07 10:00:00"), D("2.17"), 2, "cashier")],
        "order_items": [(1, 1, 2, D("4.00"), 1), (2, 2, 1, D("6.00"), 2), (3, 3, 1, D("4.00"), 1),
                        (4, 3, 1, D("6.00"), 2), (5, 4, 2, D("6.00"), 2)],
        "order_payments": [(1, day("2025-01-05"), "CASH", D("8.66"), ts("2025-01-05 23:59:59")),
                           (2, day("2025-01-06"), " debit ", D("6.50"), ts("2025-01-06 09:00:00")),
                           (3, day("2025-01-06"), "GIFT", D("5.00"), ts("2025-01-06 09:30:00")),
                           (4, day("2025-01-06"), "CARD", D("12.99"), ts("2025-01-06 14:00:00"))],
        "order_voids": [(4, day("2025-01-06"), ts("2025-01-07 08:00:00"), 1)],
    }
    frames = {n: spark.createDataFrame(r, SCHEMAS[n]) for n, r in rows.items()}
    return Tables(spark, frames)


def test_weekly_sales_end_on_sunday(shop):
    got = [(r.week_start, r.number_of_orders, r.weekly_total_sales) for r in sales.weekly_sales(shop, None).collect()]
    assert got == [(day("2024-12-30"), 1, D("8.00")), (day("2025-01-06"), 3, D("28.00"))]


def test_header_summary_and_elapsed_days(shop):
    s = sales.sales_summary(shop).first()
    assert (s.total_sales, s.total_orders, s.average_order) == (D("41.15"), 5, pytest.approx(8.23))
    span = sales.sales_date_span(shop).first()
    assert (span.days_between, span.weeks_of_data) == (1, D("0.1"))


def test_gross_and_net_best_sellers(shop):
    assert [(r.name, r.total_units_sold) for r in sales.top_items(shop).collect()] == [
        ("Lychee Slush", 4), ("House Milk Tea", 3)]
    assert [(r.name, r.total_units_sold) for r in dashboard.top_items_net(shop).collect()] == [
        ("House Milk Tea", 3), ("Lychee Slush", 2)]


def test_cashier_sales_keep_the_no_cashier_group(shop):
    got = [(r.cashier_employee_id, r.total_sales_handled) for r in sales.cashier_sales(shop).collect()]
    assert got == [(2, D("20.00")), (3, D("10.00")), (None, D("6.00"))]


def test_best_of_worst_days(shop):
    got = [tuple(r) for r in sales.best_of_worst_days(shop).collect()]
    assert got == [(day("2025-01-06"), day("2025-01-07"), D("2.17"), None, None),
                   (day("2024-12-30"), day("2025-01-05"), D("8.66"), "House Milk Tea", 2)]


def test_categories_and_net_category_revenue(shop):
    cats = {r.id: r.category for r in menu.categorize_menu(shop).collect()}
    assert cats == {1: "Milk Tea", 2: "Slush", 3: "Specialty", 4: "Fruit Tea"}
    got = [(r.category, r.revenue) for r in dashboard.category_revenue(shop).collect()]
    assert got == [("Milk Tea", D("12.00")), ("Slush", D("12.00"))]
    shares = dashboard.category_share(shop).collect()
    assert shares[-1].end_percent == pytest.approx(100.0)


def test_stock_views(shop):
    assert [r.name for r in inventory.lowest_stock(shop).collect()] == ["Cups", "Milk"]
    usage = [(r.name, r.units_used) for r in inventory.ingredient_usage(shop).collect()]
    assert usage == [("Cups", 11), ("Lychee Syrup", 4), ("Black Tea", 3), ("Milk", 3), ("Nuts", 0)]
    left = [r.quantity for r in inventory.deplete_inventory(shop).collect()]
    assert left == [D("97.000"), D("17.000"), D("-5.000"), None, D("50.000")]


def test_daily_totals_top_up_cash(shop):
    r = register.daily_totals(shop).where(F.col("business_date") == day("2025-01-06")).first()
    assert (r.sales, r.voids, r.cash_payments, r.card_payments, r.other_payments, r.tax) == (
        D("17.33"), 1, D("5.83"), D("6.50"), D("5.00"), D("1.43"))
    assert r.total_cash == r.cash_payments


def test_order_tax_rounds_half_up(spark, shop):
    req = spark.createDataFrame(
        [(1, ts("2025-01-08 10:00:00"), ts("2025-01-08 10:00:00"), 0, "kiosk", " card ", [(4, 1)], None)],
        SCHEMAS["order_requests"])
    r = orders.price_order_requests(shop, req).first()
    assert (r.subtotal, r.tax, r.total_amount, r.source, r.payment_method) == (
        D("2.00"), D("0.17"), D("2.17"), "kiosk", "CARD")
    placed = orders.place_orders(shop, req)
    out = placed.outcomes.first()
    assert (out.status, out.order_id, out.line_count) == ("accepted", 6, 1)
    assert [r.id for r in placed.new_lines.collect()] == [6]


def test_retire_soft_and_hard(spark, shop):
    acts = spark.createDataFrame(
        [(1, ts("2025-01-08 10:00:00"), 1, "retire_menu_item", 1) + (None,) * 13,
         (2, ts("2025-01-08 10:00:00"), 1, "retire_menu_item", 4) + (None,) * 13],
        SCHEMAS["manager_actions"])
    r = catalog.retire_menu(shop.replace(manager_actions=acts))
    assert {(x.id, x.outcome) for x in r.outcomes.collect()} == {(1, "unavailable"), (4, "deleted")}
    assert {x.id for x in r.menu_items.collect()} == {1, 2, 3}
    assert 7 not in {x.id for x in r.links.collect()}
    assert not r.menu_items.where("id = 1").first().availability


def test_empty_tables_give_zeros(spark):
    empty = Tables(spark, {})
    s = sales.sales_summary(empty).first()
    assert (s.total_sales, s.total_orders, s.average_order, s.earliest_order) == (D("0.00"), 0, 0.0, None)
    ls = sales.line_sales_summary(empty).first()
    assert (ls.total_sales_all_time, ls.total_number_of_orders, ls.average_order_value) == (None, 0, None)
    d = dashboard.dashboard_totals(empty).first()
    assert (d.orders, d.sales, d.average_order, d.active_cashiers) == (0, D("0.00"), 0.0, 0)
    assert register.daily_totals(empty).count() == 0
