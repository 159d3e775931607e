"""Laws of the flat sales table, the repaired tables and the demand for drink options."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from brewledger.operators import audit, carts, inventory
from brewledger.operators.sales_table import sales_table
from brewledger.plans import jobs
from brewledger.sources.tables import Tables

from .compare import table


@pytest.fixture(params=["sf0001", "odd"])
def shop(spark, request):
    return Tables.load(spark, request.getfixturevalue(request.param))


def test_shares_add_up_to_each_orders_total(shop, tmp_path):
    rows = jobs.build_sales_table(shop, str(tmp_path)).collect()
    by_order = {}
    for r in rows:
        by_order.setdefault(r.order_id, []).append(r)
    totals = {r.id: r.total_amount for r in shop.pos_orders.collect()}
    assert by_order.keys() == totals.keys()
    assert len({(r.order_id, r.line_id) for r in rows}) == len(rows)
    known = shop.order_items.dropDuplicates().join(shop.pos_orders.select(F.col("id").alias("order_id")), "order_id", "left_semi").count()
    assert sum(r.line_id is not None for r in rows) == known
    for order, lines in by_order.items():
        assert sum(r.order_share for r in lines) == totals[order]
        parts = [max(r.line_total or Decimal(0), Decimal(0)) for r in lines]
        if sum(parts):
            assert all(abs(r.order_share - totals[order] * p / sum(parts)) <= Decimal("0.01") for r, p in zip(lines, parts))


def test_sales_rows_worked_out_by_hand(spark):
    when = dt.datetime(2025, 1, 6, 9)
    t = Tables(spark, {
        "pos_orders": table(spark, "pos_orders", [(1, when, "1.00", 2, "kiosk"), (2, when, "5.00", None, None), (3, when, "0.05", None, "web")]),
        "order_items": table(spark, "order_items", [(1, 1, 1, 2, 1), (2, 1, 2, 1, 9), (2, 1, 2, 1, 9), (3, 1, 1, 2, 1), (4, 3, -1, 1, 1), (5, 3, 0, 1, 1), (6, 8, 1, 1, 1)]),
        "order_payments": table(spark, "order_payments", [(1, when.date(), " card", 1, when)]),
        "order_voids": table(spark, "order_voids", [(2, when.date(), when, None)]),
        "menu_items": table(spark, "menu_items", [(1, "Mango Slush", 2, True)])})
    rows = {(r.order_id, r.line_id): r for r in sales_table(t).collect()}
    assert rows.keys() == {(1, 1), (1, 2), (1, 3), (2, None), (3, 4), (3, 5)}
    assert [str(rows[1, i].order_share) for i in (1, 2, 3)] == ["0.33", "0.33", "0.34"]
    assert rows[1, 1].category == "Slush" and rows[1, 2].item_name is None is rows[1, 2].category
    assert rows[2, None].voided and rows[2, None].order_share == 5 and rows[2, None].quantity is None
    assert rows[1, 1].payment_kind == "card" and rows[2, None].payment_kind is None
    assert rows[3, 4].order_share + rows[3, 5].order_share == Decimal("0.05")


def test_repaired_tables_pass_the_audit(shop, tmp_path):
    changes = [tuple(r) for r in jobs.repair_tables(shop, str(tmp_path / "a")).collect()]
    assert len(set(changes)) == len(changes) > 0
    after = jobs.after(shop, str(tmp_path / "a"))
    assert audit.audit_constraints(after).count() == 0
    assert jobs.repair_tables(after, str(tmp_path / "b")).count() == 0
    named = {(name, key) for name, key, _ in changes}
    removed = {(name, key) for name, key, change in changes if change == "removed"}
    for name in audit.AUDITED:
        before = {tuple(map(repr, r)): str(r[0]) for r in shop[name].collect()}
        now = {tuple(map(repr, r)): str(r[0]) for r in after[name].collect()}
        assert {r for r, key in before.items() if (name, key) not in named} == {r for r, key in now.items() if (name, key) not in named}
        assert not {key for key in now.values() if (name, key) in removed}


def test_rows_that_share_a_key_or_lose_their_parent_go(spark, tmp_path):
    when = dt.datetime(2025, 1, 6, 9)
    given = {name: table(spark, name, []) for name in audit.AUDITED} | {
        "pos_orders": table(spark, "pos_orders", [(1, when, 1, 7, "web"), (2, None, 1, 7, "web"), (3, when, 1, None, "kiosk"), (3, when, 2, None, "kiosk")]),
        "menu_items": table(spark, "menu_items", [(1, "Tea", 1, True), (2, "Tea", -1, True)]),
        "order_items": table(spark, "order_items", [(1, 1, 1, 1, 1), (1, 1, 1, 1, 1), (2, 2, 1, 1, 1), (3, 3, 1, 1, 1), (4, 1, 1, 1, 2), (5, 1, 0, 1, 1)])}
    changes = {tuple(r) for r in jobs.repair_tables(Tables(spark, given), str(tmp_path)).collect()}
    assert changes == {("pos_orders", "1", "cashier"), ("pos_orders", "1", "order_source"), ("pos_orders", "2", "removed"), ("pos_orders", "3", "removed"),
                       ("menu_items", "2", "removed"), *[("order_items", str(i), "removed") for i in (2, 3, 4, 5)]}
    kept = Tables.load(spark, str(tmp_path / "quarantine")).pos_orders.collect()
    assert sorted((r.id, r.cashier, int(r.total_amount)) for r in kept if r.id == 3) == [(3, None, 1), (3, None, 2)]
    assert [r.order_source for r in kept if r.id == 2] == ["web"] and len(kept) == 3


def test_option_demand_equals_a_plain_count(shop):
    drinks, portions, held = Counter(), Counter(), {}
    for line in carts.replay_cart_events(shop).collect():
        c = line.customization
        chosen = [] if c is None else [(f, c[f]) for f in ("size", "temperature", "sweetness", "ice")] + [("topping", x) for x in c.toppings or []]
        for pair, times in Counter(p for p in chosen if p[1] is not None).items():
            drinks[pair] += line.quantity
            portions[pair] += line.quantity * times
            held.setdefault(pair, set()).add(line.cart_id)
    got = {(r.option, r.value): (r.drinks, r.portions, r.carts) for r in carts.cart_option_demand(shop).collect()}
    assert got == {p: (drinks[p], portions[p], len(held[p])) for p in drinks} and len(got) > 10


def test_count_variance_worked_out_by_hand(spark):
    def patch(seq, day, hour, quantity, delta, target=1, kind="patch_inventory"):
        return {"seq": seq, "action_time": dt.datetime(2025, 1, day, hour), "kind": kind, "target_id": target,
                "quantity": quantity and Decimal(quantity), "delta": delta and Decimal(delta)}
    log = [patch(1, 6, 9, "100", "5"), patch(2, 6, 10, None, "20"), patch(3, 8, 12, "90", "7"), patch(3, 8, 12, "90", "7"),
           patch(4, 8, 12, "80", None), patch(5, 9, 9, "1", None, kind="Patch_Inventory"), patch(6, 9, 9, "3", None, target=9)]
    base = table(spark, "manager_actions", []).schema
    actions = spark.createDataFrame([tuple(r.get(c) for c in base.names) for r in log], base)
    hours = {1: (6, 9), 2: (6, 11), 3: (7, 8), 4: (8, 12), 5: (8, 13)}
    t = Tables(spark, {
        "manager_actions": actions, "ingredients": table(spark, "ingredients", [(1, "Tea", "g", True)]),
        "menu_item_ingredients": table(spark, "menu_item_ingredients", [(1, 1, 1), (2, 1, 1), (3, 2, 8)]),
        "pos_orders": table(spark, "pos_orders", [(i, dt.datetime(2025, 1, d, h), 1, None, None) for i, (d, h) in hours.items()]),
        "order_items": table(spark, "order_items", [(i, i, 10 ** (i - 1), 1, 1) for i in (1, 2, 3, 4, 5, 6)] + [(9, 2, 5, 1, 2)])})
    got = [(r.seq, r.delivered, r.used, r.expected, r.missing) for r in inventory.stock_count_variance(t).collect()]
    # Order 1 was made at the first count's own time, so it counts before it.
    assert got == [(3, 25, 1110, 100 + 25 - 1110, 100 + 25 - 1110 - 90), (4, 7, 0, 97, 17)]
