"""Jobs whose result depends on order are checked against plain sequential
re-computations: each log is replayed row by row in Python, on small inputs the
test builds (odd rows included) and on the test tables."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from brewledger.functions.ids import assign_dense_ids, running_before
from brewledger.operators import carts, catalog
from brewledger.sources.schemas import SCHEMAS
from brewledger.sources.tables import Tables

from .compare import same_rows
from .conftest import data_root

ACTION_COLS = [f.name for f in SCHEMAS["manager_actions"].fields]
T0 = dt.datetime(2025, 1, 1, 9, 0, 0)


def actions(spark, rows):
    full = []
    for r in rows:
        base = {c: None for c in ACTION_COLS}
        base.update(r)
        base.setdefault("action_time", T0)
        if base["action_time"] is None:
            base["action_time"] = T0
        full.append(tuple(base[c] for c in ACTION_COLS))
    return spark.createDataFrame(full, SCHEMAS["manager_actions"])


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


# Cart replay ---------------------------------------------------------------

def _opts(c):
    if c is None:
        return None
    tops = c["toppings"]
    return (c["size"], c["temperature"], c["sweetness"], c["ice"], None if tops is None else tuple(sorted(tops)))


def replay_by_hand(events):
    """Plain replay: each cart's lines as an ordered list of [key, qty]."""
    by_cart = {}
    for e in sorted(events, key=lambda e: (e["cart_id"], e["seq"])):
        by_cart.setdefault(e["cart_id"], {})
        if e["seq"] in by_cart[e["cart_id"]]:
            continue
        by_cart[e["cart_id"]][e["seq"]] = e
    out = []
    for cart_id, evs in by_cart.items():
        ordered = [evs[s] for s in sorted(evs)]
        kiosk = ordered[0]["source"] == "kiosk"
        lines = []

        def find(k):
            for i, (key, _) in enumerate(lines):
                if key == k:
                    return i
            return None

        def put(k, q):
            i = find(k)
            if i is None:
                lines.append([k, q])
            else:
                lines[i][1] += q

        for e in ordered:
            k = (e["menu_item_id"], _opts(e["customization"]))
            q = e["quantity"]
            if e["action"] == "add":
                put(k, 1 if kiosk else max(1, 1 if q is None else q))
            elif e["action"] == "adjust":
                i = find(k)
                if i is not None:
                    lines[i][1] = max(0, lines[i][1] + (q or 0))
                    if lines[i][1] == 0:
                        lines.pop(i)
            elif e["action"] == "remove":
                i = find(k)
                if i is not None:
                    lines.pop(i)
            elif e["action"] == "clear":
                lines.clear()
            elif e["action"] == "edit":
                nk = (e["menu_item_id"], _opts(e["new_customization"]))
                i = find(k)
                if kiosk:
                    if i is None:
                        continue
                    moved = lines.pop(i)[1]
                else:
                    if i is not None:
                        lines.pop(i)
                    moved = max(1, 1 if q is None else q)
                put(nk, moved)
        for pos, (key, qty) in enumerate(lines):
            out.append((cart_id, ordered[0]["source"], key[0], key[1], qty, pos))
    return out


def _spark_lines(df):
    rows = []
    for r in df.collect():
        c = r["customization"]
        opts = None if c is None else (c["size"], c["temperature"], c["sweetness"], c["ice"],
                                       None if c["toppings"] is None else tuple(c["toppings"]))
        rows.append((r["cart_id"], r["source"], r["menu_item_id"], opts, r["quantity"]))
    return sorted(rows, key=repr)


def _opt(size="Medium", tops=("Boba",), sweet="100%"):
    return {"size": size, "temperature": "Cold", "sweetness": sweet, "ice": "100%",
            "toppings": None if tops is None else list(tops)}


def odd_cart_events(spark):
    """Cart events made up for the test, covering every action and odd input."""
    t = dt.datetime(2025, 1, 1, 12, 0)
    e = []

    def ev(cart, seq, source, action, item=None, qty=None, c=None, n=None):
        e.append((cart, seq, t, source, action, item, qty, c, n))

    # Kiosk: adds count 1 whatever the quantity; toppings in another order merge.
    ev(1, 1, "kiosk", "add", 10, 5, _opt(tops=("Boba", "Jelly")))
    ev(1, 2, "kiosk", "add", 10, None, _opt(tops=("Jelly", "Boba")))
    ev(1, 2, "kiosk", "add", 10, None, _opt(tops=("Jelly", "Boba")))  # delivered twice
    ev(1, 3, "kiosk", "add", 11, 1, None)
    ev(1, 4, "kiosk", "edit", 10, 9, _opt(tops=("Boba", "Jelly")), _opt(size="Large", tops=("Boba", "Jelly")))
    ev(1, 5, "kiosk", "add", 12, 1, _opt())
    ev(1, 6, "kiosk", "edit", 12, 1, _opt(), None)  # a moved line lands on the NULL-options key
    ev(1, 7, "kiosk", "edit", 99, 1, _opt(), _opt(size="Small"))  # missing line: nothing
    ev(1, 8, "kiosk", "undo", 11, 1, None)
    ev(1, 9, "kiosk", "adjust", 11, -1, None)  # reaches 0: removed
    ev(1, 10, "kiosk", "adjust", 50, 3, None)  # no such line
    # Till: quantities count, at least 1; edits use max(1, quantity) even without a line.
    ev(2, 1, "cashier", "add", 20, 0, _opt(tops=()))
    ev(2, 2, "cashier", "add", 20, -4, _opt(tops=()))
    ev(2, 3, "cashier", "add", 21, 3, _opt(tops=None))
    ev(2, 4, "cashier", "edit", 22, 0, _opt(), _opt(sweet="50%"))
    ev(2, 5, "cashier", "edit", 21, 7, _opt(tops=None), _opt(tops=()))
    ev(2, 6, "cashier", "adjust", 20, 5, _opt(tops=()))
    ev(2, 7, "cashier", "remove", 22, None, _opt(sweet="50%"))
    ev(2, 8, "cashier", "launch", 22, None, None)  # an unknown action does nothing
    # A cleared cart keeps only what comes after the clear.
    ev(3, 1, "kiosk", "add", 30, 1, _opt())
    ev(3, 2, "kiosk", "clear")
    ev(3, 3, "kiosk", "add", 31, 1, _opt(size=None, tops=("Gold Flakes",)))
    ev(4, 1, "cashier", "add", 40, 2, _opt())
    ev(4, 2, "cashier", "clear")
    return spark.createDataFrame(e, SCHEMAS["cart_events"])


def test_replay_matches_hand_replay_on_odd_events(spark):
    events = odd_cart_events(spark)
    t = Tables(spark, {"cart_events": events})
    got = _spark_lines(carts.replay_cart_events(t))
    want = sorted([(c, s, i, o, q) for c, s, i, o, q, _ in replay_by_hand([r.asDict(True) for r in events.collect()])],
                  key=repr)
    assert got == want
    # Cart 4 is empty after its clear, so it has no lines.
    assert not [r for r in got if r[0] == 4]


def test_replay_matches_hand_replay_on_tables(spark):
    t = Tables.load(spark, os.path.join(data_root(), "odd"))
    got = _spark_lines(carts.replay_cart_events(t))
    events = [r.asDict(True) for r in t.cart_events.collect()]
    want = sorted([(c, s, i, o, q) for c, s, i, o, q, _ in replay_by_hand(events)], key=repr)
    assert got == want


def test_checkout_requests_keep_first_line_order(spark):
    t = Tables.load(spark, os.path.join(data_root(), "sf0.001"))
    events = [r.asDict(True) for r in t.cart_events.collect()]
    lines = replay_by_hand(events)
    want = {}
    for cart, source, item, _, qty, pos in sorted(lines, key=lambda r: (r[0], r[5])):
        items = want.setdefault(cart, (source, {}))[1]
        items[item] = items.get(item, 0) + qty
    got = {r.cart_id: (r.source, [(i.menu_item_id, i.quantity) for i in r.items])
           for r in carts.carts_to_requests(t).collect()}
    assert got == {c: (s, list(items.items())) for c, (s, items) in want.items()}


def test_cart_prices_and_quote(spark):
    events = odd_cart_events(spark)
    menu = frame(spark, "menu_items", [(10, "A", Decimal("5.00"), True), (11, "B", Decimal("4.00"), True),
                                       (12, "C", Decimal("3.00"), True), (20, "D", Decimal("2.50"), True),
                                       (21, "E", Decimal("2.00"), False), (31, "F", Decimal("6.00"), True)])
    t = Tables(spark, {"cart_events": events, "menu_items": menu})
    prices = {(r.cart_id, r.menu_item_id, r.customization["size"] if r.customization else None): r.unit_price
              for r in carts.price_cart_lines(t).collect()}
    # Large (+1.10) with Boba (0.75) and Jelly (0.75) on a 5.00 base.
    assert prices[(1, 10, "Large")] == Decimal("7.60")
    # NULL options cost the base price.
    assert prices[(1, 12, None)] == Decimal("3.00")
    # Unknown size and topping add nothing; till lines cost the base.
    assert prices[(3, 31, None)] == Decimal("6.00")
    assert prices[(2, 20, "Medium")] == Decimal("2.50")
    gaps = {r.cart_id: r for r in carts.quote_vs_charge_gap(t).collect()}
    # Kiosk cart 1: (7.60 x 2 + 3.00) = 18.20, tax 1.50.
    assert gaps[1].quoted_total == Decimal("19.70")
    # Till cart 2 holds an unavailable item, so the server would refuse it.
    assert gaps[2].charged_total is None and gaps[2].gap is None


# Menu adds -----------------------------------------------------------------

def add_menu_by_hand(menu_ids, ingredient_ids, reqs):
    taken = set(menu_ids)
    top = max(menu_ids) if menu_ids else 0
    out = {}
    once = {tuple(sorted((k, str(v)) for k, v in r.items())): r for r in reqs}
    for r in sorted(once.values(), key=lambda r: r["seq"]):
        text = r.get("ingredient_text")
        recipe = []
        if text is not None:
            for part in text.split(","):
                p = part.strip()
                if p and (p.lstrip("+-").isdigit()) and p.count("+") + p.count("-") <= 1 and p[-1].isdigit():
                    recipe.append(int(p))
        if r.get("name") is None:
            out[r["seq"]] = ("rejected", "missing_name", None)
        elif r.get("price") is None or r["price"] < 0:
            out[r["seq"]] = ("rejected", "bad_price", None)
        elif r.get("target_id") is not None and r["target_id"] in taken:
            out[r["seq"]] = ("rejected", "taken_id", None)
        elif any(i not in ingredient_ids for i in recipe):
            out[r["seq"]] = ("rejected", "unknown_ingredient", None)
        else:
            new_id = r["target_id"] if r.get("target_id") is not None else top + 1
            taken.add(new_id)
            top = max(top, new_id)
            out[r["seq"]] = ("accepted", None, new_id)
    return out


def test_add_menu_items_matches_sequential_ids(spark):
    menu = frame(spark, "menu_items", [(1, "A", Decimal("1.00"), True), (5, "B", Decimal("1.00"), True)])
    ingr = frame(spark, "ingredients", [(1, "Milk", "oz", True), (2, "Tea", "g", True)])
    reqs = [
        {"seq": 1, "kind": "add_menu_item", "name": "auto one", "price": Decimal("2.00"), "ingredient_text": "1, 2"},
        {"seq": 2, "kind": "add_menu_item", "target_id": 6, "name": "given six", "price": Decimal("2.00")},
        {"seq": 3, "kind": "add_menu_item", "target_id": 10, "name": "jump", "price": Decimal("2.00")},
        {"seq": 4, "kind": "add_menu_item", "name": "after jump", "price": Decimal("2.00")},
        {"seq": 5, "kind": "add_menu_item", "target_id": 11, "name": "taken by auto", "price": Decimal("2.00")},
        {"seq": 6, "kind": "add_menu_item", "target_id": 8, "name": "hole", "price": Decimal("2.00")},
        {"seq": 7, "kind": "add_menu_item", "target_id": 8, "name": "hole again", "price": Decimal("2.00")},
        {"seq": 8, "kind": "add_menu_item", "target_id": 5, "name": "exists", "price": Decimal("2.00")},
        {"seq": 9, "kind": "add_menu_item", "name": None, "price": Decimal("2.00")},
        {"seq": 10, "kind": "add_menu_item", "name": "free", "price": Decimal("-1.00")},
        {"seq": 11, "kind": "add_menu_item", "name": "bad recipe", "price": Decimal("1.00"),
         "ingredient_text": "1, 77, x7, 2.5"},
        {"seq": 12, "kind": "add_menu_item", "target_id": 20, "name": "bad recipe given", "price": Decimal("1.00"),
         "ingredient_text": "99"},
        {"seq": 13, "kind": "add_menu_item", "target_id": 20, "name": "given after a refusal",
         "price": Decimal("1.00")},
        {"seq": 14, "kind": "add_menu_item", "name": "last auto", "price": Decimal("1.00"), "ingredient_text": ""},
        {"seq": 14, "kind": "add_menu_item", "name": "last auto", "price": Decimal("1.00"), "ingredient_text": ""},
        {"seq": 15, "kind": "Add_Menu_Item", "name": "wrong kind", "price": Decimal("1.00")},
    ]
    t = Tables(spark, {"menu_items": menu, "ingredients": ingr, "manager_actions": actions(spark, reqs)})
    got = {r.seq: (r.status, r.reason, r.id) for r in catalog.add_menu_items(t).collect()}
    want = add_menu_by_hand([1, 5], {1, 2}, [r for r in reqs if r["kind"] == "add_menu_item"])
    assert got == want
    assert got[4] == ("accepted", None, 11) and got[5][1] == "taken_id"


def test_add_menu_items_on_tables(spark):
    t = Tables.load(spark, os.path.join(data_root(), "odd"))
    reqs = [r.asDict() for r in t.manager_actions.where(F.col("kind") == "add_menu_item").collect()]
    menu_ids = [r.id for r in t.menu_items.collect()]
    ingr = {r.id for r in t.ingredients.collect()}
    got = {r.seq: (r.status, r.reason, r.id) for r in catalog.add_menu_items(t).collect()}
    assert got == add_menu_by_hand(menu_ids, ingr, reqs)


# Inventory patches --------------------------------------------------------

def patch_by_hand(ingredients, inventory, reqs):
    ing = {r["id"]: dict(r) for r in ingredients}
    inv = {r["id"]: dict(r) for r in inventory}
    for r in sorted(reqs, key=lambda r: r["seq"]):
        iid = r["target_id"]
        if iid not in ing:
            continue
        for f, src in (("name", "name"), ("unit", "unit"), ("availability", "availability")):
            if r[src] is not None:
                ing[iid][f] = r[src]
        for row in inv.values():
            if row["ingredient_id"] != iid:
                continue
            if r["quantity"] is not None:
                row["quantity"] = r["quantity"]
            if r["delta"] is not None and row["quantity"] is not None:
                row["quantity"] = row["quantity"] + r["delta"]
            if r["threshold"] is not None:
                row["threshold"] = r["threshold"]
    out = []
    for row in inv.values():
        i = ing.get(row["ingredient_id"])
        out.append((row["id"], row["ingredient_id"], i["name"] if i else None, i["unit"] if i else None,
                    i["availability"] if i else None, row["quantity"], row["threshold"]))
    return out


def test_patch_inventory_matches_sequential_patches(spark):
    t = Tables.load(spark, os.path.join(data_root(), "odd"))
    reqs = [r.asDict() for r in t.manager_actions.where(F.col("kind") == "patch_inventory").distinct().collect()]
    want = patch_by_hand([r.asDict() for r in t.ingredients.collect()],
                         [r.asDict() for r in t.inventory.collect()], reqs)
    ok, why = same_rows(catalog.patch_inventory(t).collect(), want)
    assert ok, why


def test_patch_inventory_set_then_add(spark):
    ingr = frame(spark, "ingredients", [(1, "Milk", "oz", True), (2, "Tea", "g", True)])
    inv = frame(spark, "inventory", [(1, 1, Decimal("10.000"), Decimal("5.000")),
                                     (2, 1, Decimal("20.000"), None), (3, 2, None, Decimal("1.000")),
                                     (4, 9, Decimal("3.000"), Decimal("1.000"))])
    reqs = [
        {"seq": 1, "kind": "patch_inventory", "target_id": 1, "delta": Decimal("1.000")},
        {"seq": 2, "kind": "patch_inventory", "target_id": 1, "quantity": Decimal("50.000"), "delta": Decimal("-5.000")},
        {"seq": 3, "kind": "patch_inventory", "target_id": 1, "delta": Decimal("2.000"), "unit": ""},
        {"seq": 4, "kind": "patch_inventory", "target_id": 2, "delta": Decimal("4.000"), "name": "Black Tea"},
        {"seq": 5, "kind": "patch_inventory", "target_id": 9, "quantity": Decimal("0.000")},
    ]
    t = Tables(spark, {"ingredients": ingr, "inventory": inv, "manager_actions": actions(spark, reqs)})
    got = {r.id: (r.name, r.unit, r.quantity, r.threshold) for r in catalog.patch_inventory(t).collect()}
    assert got[1] == ("Milk", "", Decimal("47.000"), Decimal("5.000"))
    assert got[2] == ("Milk", "", Decimal("47.000"), None)
    # A delta on an unknown stock level leaves it unknown.
    assert got[3] == ("Black Tea", "g", None, Decimal("1.000"))
    # A patch of an unknown ingredient changes nothing.
    assert got[4] == (None, None, Decimal("3.000"), Decimal("1.000"))


# Staff upserts --------------------------------------------------------------

def test_upsert_employees_matches_sequential_upserts(spark):
    t = Tables.load(spark, os.path.join(data_root(), "odd"))
    staff = {r.id: r.asDict() for r in t.employees.collect()}
    reqs = sorted([r.asDict() for r in t.manager_actions.where(F.col("kind") == "upsert_employee").distinct().collect()],
                  key=lambda r: r["seq"])
    for r in reqs:
        i = r["target_id"]
        if i is None:
            continue
        if i not in staff:
            staff[i] = {"id": i, "permission": r["permission"],
                        "actions": r["actions"] if r["actions"] != "" else None,
                        "changes": r["changes"] if r["changes"] != "" else None}
        else:
            for f in ("permission", "actions", "changes"):
                if r[f] is not None:
                    staff[i][f] = r[f]
    want = [(s["id"], s["permission"], s["actions"], s["changes"]) for s in staff.values()]
    ok, why = same_rows(catalog.upsert_employees(t).collect(), want)
    assert ok, why


# Distributed numbering ------------------------------------------------------

def test_dense_ids_follow_order_across_partitions(spark):
    rows = [(i % 7, (i * 37) % 1000, i) for i in range(5000)]
    # One hot key holding a third of the rows.
    rows += [(3, 5, 10_000 + i) for i in range(2500)]
    df = spark.createDataFrame(rows, "a int, b int, c int").repartition(13)
    got = assign_dense_ids(df, ["a", "b", "c"], 100, "id").collect()
    ordered = sorted(got, key=lambda r: (r.a, r.b, r.c))
    assert [r.id for r in ordered] == list(range(101, 101 + len(rows)))


def test_running_values_match_prefix_scan(spark):
    rows = [(i, (i * 13) % 7 - 3, (i * 29) % 11 if i % 5 else None) for i in range(3000)]
    df = spark.createDataFrame(rows, "seq int, x int, y int").repartition(9)
    got = {r.seq: (r.s, r.m) for r in running_before(df, ["seq"], sums={"s": F.col("x")},
                                                     maxes={"m": F.col("y")}).collect()}
    s, m = 0, None
    for seq, x, y in rows:
        assert got[seq] == (s, m)
        s += x
        if y is not None:
            m = y if m is None else max(m, y)


def test_cart_totals_match_hand_pricing(spark):
    from decimal import ROUND_HALF_UP

    from brewledger.functions import rules

    t = Tables.load(spark, os.path.join(data_root(), "sf0.001"))
    lines = replay_by_hand([r.asDict(True) for r in t.cart_events.collect()])
    price = {r.id: r.price for r in t.menu_items.collect()}
    want = {}
    for cart, source, item, opts, qty, _ in lines:
        base = price.get(item)
        if base is None:
            unit = None
        elif source != "kiosk" or opts is None:
            unit = base
        else:
            size, _, _, _, tops = opts
            unit = base + rules.SIZE_PRICES.get(size, Decimal("0")) + sum(
                (rules.TOPPING_PRICES.get(x, Decimal("0")) for x in (tops or ())), Decimal("0"))
        sub = want.setdefault(cart, [source, Decimal("0.00")])
        if unit is not None:
            sub[1] += unit * qty
    got = {r.cart_id: (r.source, r.subtotal, r.tax, r.total) for r in carts.cart_totals(t).collect()}
    expect = {}
    for cart, (source, sub) in want.items():
        tax = (sub * rules.TAX_RATE).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) if source == "kiosk" \
            else Decimal("0.00")
        expect[cart] = (source, sub.quantize(Decimal("0.01")), tax, (sub + tax).quantize(Decimal("0.01")))
    assert got == expect
