"""The whole console log applied at once: effects across kinds follow seq."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from brewledger.plans.changes import apply_manager_changes
from brewledger.sources.schemas import SCHEMAS
from brewledger.sources.tables import Tables

from .test_sequential_jobs import actions

T = dt.datetime(2025, 1, 6, 12, 0)


def test_interleaved_log(spark):
    # A small shop and console log made up for the test.
    frames = {
        "employees": spark.createDataFrame([(1, "Manager", "All", "All"), (2, "Cashier", None, None)],
                                           SCHEMAS["employees"]),
        "ingredients": spark.createDataFrame([(1, "Milk", "oz", True)], SCHEMAS["ingredients"]),
        "inventory": spark.createDataFrame([(1, 1, D("10.000"), D("2.000"))], SCHEMAS["inventory"]),
        "menu_items": spark.createDataFrame([(1, "House Milk Tea", D("4.00"), True)], SCHEMAS["menu_items"]),
        "menu_item_ingredients": spark.createDataFrame([(1, 1, 1)], SCHEMAS["menu_item_ingredients"]),
        "pos_orders": spark.createDataFrame(
            [(i, T, D("5.00"), 2, "cashier") for i in range(1, 6)], SCHEMAS["pos_orders"]),
    }
    log = [
        {"seq": 1, "kind": "patch_inventory", "target_id": 2, "quantity": D("99.000")},  # before its add
        {"seq": 2, "kind": "add_ingredient", "name": "Tea", "quantity": D("5.000"), "threshold": D("1.000")},
        {"seq": 3, "kind": "patch_inventory", "target_id": 2, "delta": D("3.000")},
        {"seq": 4, "kind": "void_order", "target_id": 1, "manager_id": 7},  # manager 7 does not exist yet
        {"seq": 5, "kind": "upsert_employee", "target_id": 7, "permission": "Manager", "actions": ""},
        {"seq": 6, "kind": "void_order", "target_id": 1, "manager_id": 7},
        {"seq": 7, "kind": "delete_employee", "target_id": 7},
        {"seq": 8, "kind": "void_order", "target_id": 2, "manager_id": 7},  # deleted again
        {"seq": 9, "kind": "patch_menu_item", "target_id": 2, "name": "later item", "ingredient_text": "1"},
        {"seq": 10, "kind": "add_menu_item", "name": "New Slush", "price": D("5.00"), "ingredient_text": "1, 2"},
        {"seq": 11, "kind": "patch_menu_item", "target_id": 2, "price": D("5.50")},
        {"seq": 12, "kind": "close_day", "business_date": dt.date(2025, 1, 6), "manager_id": 1},
        {"seq": 13, "kind": "close_day", "business_date": dt.date(2025, 1, 6), "manager_id": 1},
        {"seq": 14, "kind": "Void_Order", "target_id": 3, "manager_id": 1},
        {"seq": 15, "kind": "add_menu_item", "name": "Too Early", "price": D("4.00"), "ingredient_text": "3"},
        {"seq": 16, "kind": "add_ingredient", "name": "Boba", "quantity": D("1.000")},
        {"seq": 17, "kind": "add_menu_item", "name": "In Time", "price": D("4.00"), "ingredient_text": "3"},
    ]
    t = Tables(spark, frames).replace(manager_actions=actions(spark, log))
    result = apply_manager_changes(t)
    got = {r.seq: (r.kind, r.status, r.reason) for r in result.outcomes.collect()}
    assert got[1][1] == "ignored"
    assert got[4] == ("void_order", "rejected", "unknown_manager")
    assert got[6] == ("void_order", "accepted", None)
    assert got[8] == ("void_order", "rejected", "unknown_manager")
    assert got[9] == ("patch_menu_item", "rejected", "unknown_item")
    assert got[11][1] == "accepted"
    assert got[12][1] == "accepted" and got[13] == ("close_day", "rejected", "already_closed")
    assert got[14][1] == "ignored"
    # A recipe may only name an ingredient that exists at the time of the action.
    assert got[10] == ("add_menu_item", "accepted", None)
    assert got[15] == ("add_menu_item", "rejected", "unknown_ingredient")
    assert got[17] == ("add_menu_item", "accepted", None)
    stock = {r.id: r.quantity for r in result.tables["inventory"].collect()}
    assert stock[2] == D("8.000")
    menu = {r.id: r.price for r in result.tables["menu_items"].collect()}
    assert menu[2] == D("5.50")
    assert 7 not in {r.id for r in result.tables["employees"].collect()}
    voids = {r.order_id: r.manager_id for r in result.tables["order_voids"].collect()}
    # Manager 7 was deleted later, so the stored void no longer names a manager.
    assert voids == {1: None}


def test_actions_meet_the_tables_as_they_stand(spark):
    # Another small shop and log made up for the test: item 1 was sold, item 2 never.
    day = dt.date(2025, 1, 6)
    frames = {
        "employees": spark.createDataFrame([(1, "Manager", "All", "All")], SCHEMAS["employees"]),
        "ingredients": spark.createDataFrame([(1, "Milk", "oz", True), (2, "Tea", "oz", True)], SCHEMAS["ingredients"]),
        "inventory": spark.createDataFrame([(1, 1, D("10.000"), D("2.000"))], SCHEMAS["inventory"]),
        "menu_items": spark.createDataFrame([(1, "House Milk Tea", D("4.00"), True), (2, "Plain Tea", D("2.00"), True)],
                                            SCHEMAS["menu_items"]),
        "menu_item_ingredients": spark.createDataFrame([(1, 1, 1), (2, 2, 1)], SCHEMAS["menu_item_ingredients"]),
        "pos_orders": spark.createDataFrame([(1, T, D("7.00"), 1, "cashier"), (2, T, D("5.00"), 1, "cashier")],
                                            SCHEMAS["pos_orders"]),
        "order_items": spark.createDataFrame([(1, 1, 1, D("4.00"), 1)], SCHEMAS["order_items"]),
    }
    log = [
        {"seq": 1, "kind": "retire_menu_item", "target_id": 1},
        {"seq": 2, "kind": "patch_menu_item", "target_id": 1, "availability": True, "ingredient_text": "1, 2"},
        {"seq": 3, "kind": "retire_menu_item", "target_id": 2},
        {"seq": 4, "kind": "patch_menu_item", "target_id": 2, "ingredient_text": "1"},
        {"seq": 5, "kind": "delete_ingredient", "target_id": 2},
        {"seq": 6, "kind": "patch_inventory", "target_id": 2, "quantity": D("3.000")},
        {"seq": 7, "kind": "close_day", "business_date": day, "manager_id": 1},
        {"seq": 8, "kind": "void_order", "target_id": 1, "manager_id": 1},
        {"seq": 9, "kind": "close_day"},
        {"seq": 10, "kind": "upsert_employee", "permission": "Cashier"},
        {"seq": 11},
    ]
    result = apply_manager_changes(Tables(spark, frames).replace(manager_actions=actions(spark, log)))
    rows = result.outcomes.collect()
    assert [r.seq for r in rows] == list(range(1, 12))
    assert [(r.status, r.reason) for r in rows] == [
        ("accepted", "unavailable"), ("accepted", None), ("accepted", "deleted"), ("rejected", "unknown_item"),
        ("accepted", None), ("ignored", None), ("accepted", None), ("accepted", None), ("rejected", "missing_date"),
        ("rejected", "missing_id"), ("ignored", "unknown_kind")]
    assert [(r.id, r.availability) for r in result.tables["menu_items"].collect()] == [(1, True)]
    assert [(r.menu_item_id, r.ingredient_id) for r in result.tables["menu_item_ingredients"].collect()] == [(1, 1)]
    assert [r.order_id for r in result.tables["order_voids"].collect()] == [1]
    # The void came after the close, so neither the stored totals nor the archive know of it.
    for name in ("report_daily_totals", "z_report_archive"):
        assert [(r.business_date, r.sales, r.voids) for r in result.tables[name].collect()] == [(day, D("12.00"), 0)]
