"""Order intake: validating, pricing and placing order requests, and voids.

A request names items and quantities; the server charges the current menu price,
adds tax once per order (rounded half-up to cents) and records a header, its
lines, a payment and the stock it uses. Here a whole feed of requests is placed
in one job: entries are exploded, met with the menu (a catalogue-sized broadcast),
reduced back to one row per request, and numbered with distributed dense ids.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.columns import MONEY12, entry_order_source, entry_payment_method, tax_of
from ..functions.ids import checkpoint_dir, next_id, running_before
from ..sources.tables import Tables
from .inventory import apply_depletion, usage_per_ingredient

OUTCOME_COLUMNS = ("request_id", "status", "reason", "order_id", "subtotal", "tax", "total_amount",
                   "order_source", "payment_method", "line_count")


def collapse_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id: the copy received first (copies differ only in
    their arrival time)."""
    rest = [c for c in requests.columns if c not in ("request_id", "received_at")]
    return (requests.groupBy("request_id")
            .agg(F.min_by(F.struct("received_at", *rest), F.col("received_at")).alias("_r"))
            .select("request_id", "_r.*"))


def _entry_checks(requests: DataFrame, menu: DataFrame) -> DataFrame:
    """Per request: the first bad entry (unknown or unavailable item, or a missing
    or non-positive quantity) and the subtotal at current menu prices."""
    entries = requests.select("request_id", F.posexplode("items").alias("pos", "item"))
    m = menu.select(F.col("id").alias("_mid"), F.col("availability").alias("_avail"), F.col("price").alias("_price"))
    e = entries.join(m, F.col("item.menu_item_id") == F.col("_mid"), "left")
    qty = F.col("item.quantity")
    bad = (F.col("item").isNull() | F.col("_mid").isNull() | ~F.coalesce(F.col("_avail"), F.lit(False))
           | qty.isNull() | (qty <= 0))
    return (e.groupBy("request_id")
            .agg(F.min(F.when(bad, F.struct(F.col("pos"), F.col("item.menu_item_id").alias("bad_item_id"))))
                 .alias("_bad"),
                 F.sum(F.col("_price") * qty).alias("_subtotal")))


def _checked(requests: DataFrame, menu: DataFrame) -> DataFrame:
    checks = _entry_checks(requests, menu)
    no_items = F.col("items").isNull() | (F.size("items") == 0)
    return (requests.join(checks, "request_id", "left")
            .withColumn("reason", F.when(no_items, F.lit("no_items"))
                        .when(F.col("_bad").isNotNull(), F.lit("invalid_item")))
            .withColumn("bad_item_id", F.when(~no_items, F.col("_bad.bad_item_id")))
            .withColumn("subtotal", F.col("_subtotal").cast(MONEY12))
            .drop("_bad", "_subtotal"))


def validate_order_requests(t: Tables, requests: DataFrame | None = None) -> DataFrame:
    """Why each request (copies collapsed to the first received) is refused, if it is."""
    reqs = collapse_requests(t.order_requests if requests is None else requests)
    return (_checked(reqs, t.menu_items)
            .select("request_id", F.col("reason").isNull().alias("accepted"), "reason", "bad_item_id")
            .orderBy("request_id"))


def _priced(df: DataFrame, tax_rate: Decimal) -> DataFrame:
    tax = tax_of("subtotal", tax_rate).cast(MONEY12)
    return (df.withColumn("tax", tax)
            .withColumn("total_amount", (F.col("subtotal") + F.col("tax")).cast("decimal(10,2)"))
            .withColumn("order_source", entry_order_source("source"))
            .withColumn("payment_method", entry_payment_method("payment_method")))


def price_order_requests(t: Tables, requests: DataFrame | None = None,
                         tax_rate: Decimal = rules.TAX_RATE) -> DataFrame:
    """Accepted requests priced from the current menu, as the server charges them."""
    reqs = collapse_requests(t.order_requests if requests is None else requests)
    ok = _checked(reqs, t.menu_items).where(F.col("reason").isNull())
    return (_priced(ok, tax_rate)
            .select("request_id", "subtotal", "tax", "total_amount",
                    F.col("order_source").alias("source"), "payment_method")
            .orderBy("request_id"))


@dataclass
class PlacedOrders:
    """Everything placing a batch of requests produces."""

    outcomes: DataFrame
    orders: DataFrame
    order_items: DataFrame
    order_payments: DataFrame
    inventory: DataFrame
    rejects: DataFrame
    new_orders: DataFrame
    new_lines: DataFrame
    new_payments: DataFrame


def place_orders(t: Tables, requests: DataFrame | None = None, tax_rate: Decimal = rules.TAX_RATE,
                 order_by: tuple[str, ...] = ("request_time", "request_id"),
                 order_base: int | None = None, line_base: int | None = None) -> PlacedOrders:
    """Validate, price and record a batch of requests.

    Refusal reasons, first one wins: 'no_items', 'invalid_item', 'unknown_cashier'
    (cashier 0 reads as none). Accepted requests get order ids from the largest
    existing id upward in ``order_by`` order, their lines ids in (order id, entry)
    order; each new order gets a payment dated by its request time, and stock is
    lowered once per distinct recipe ingredient of each line's item.
    """
    reqs = collapse_requests(t.order_requests if requests is None else requests)
    checked = _checked(reqs, t.menu_items)
    cashier = F.when(F.col("cashier_id") != 0, F.col("cashier_id"))
    staff = t.employees.select(F.col("id").alias("_staff"))
    checked = (checked.withColumn("cashier", cashier)
               .join(staff, F.col("cashier") == F.col("_staff"), "left")
               .withColumn("reason", F.when(F.col("reason").isNotNull(), F.col("reason"))
                           .when(F.col("cashier").isNotNull() & F.col("_staff").isNull(),
                                 F.lit("unknown_cashier")))
               .drop("_staff"))
    accepted = (_priced(checked.where(F.col("reason").isNull()), tax_rate)
                .withColumn("line_count", F.size("items").cast("int")))
    base = next_id(t.pos_orders) if order_base is None else order_base
    lbase = next_id(t.order_items) if line_base is None else line_base
    # One ordered pass numbers the orders and reserves each order's block of line ids.
    ranked = running_before(accepted, list(order_by),
                            sums={"_orders_before": F.lit(1).cast("bigint"),
                                  "_lines_before": F.col("line_count").cast("bigint")})
    numbered = (ranked.withColumn("order_id", (F.lit(base) + F.col("_orders_before") + 1).cast("bigint"))
                .withColumn("_first_line", F.lit(lbase) + F.col("_lines_before"))
                .drop("_orders_before", "_lines_before"))
    # Outcomes, headers, lines, payments and stock all derive from the numbered
    # requests: store them once so every output sees the same rows.
    checkpoint_dir(numbered.sparkSession)
    numbered = numbered.checkpoint(eager=True)
    rejected = checked.where(F.col("reason").isNotNull())

    outcomes = (numbered.select("request_id", F.lit("accepted").alias("status"),
                                F.lit(None).cast("string").alias("reason"), "order_id", "subtotal", "tax",
                                "total_amount", "order_source", "payment_method", "line_count")
                .unionByName(rejected.select(
                    "request_id", F.lit("rejected").alias("status"), "reason",
                    F.lit(None).cast("bigint").alias("order_id"), F.lit(None).cast(MONEY12).alias("subtotal"),
                    F.lit(None).cast(MONEY12).alias("tax"), F.lit(None).cast("decimal(10,2)").alias("total_amount"),
                    F.lit(None).cast("string").alias("order_source"),
                    F.lit(None).cast("string").alias("payment_method"),
                    F.lit(None).cast("int").alias("line_count"))))

    new_orders = numbered.select(F.col("order_id").alias("id"), F.col("request_time").alias("order_time"),
                                 "total_amount", "cashier", "order_source")
    menu = t.menu_items.select(F.col("id").alias("menu_item_id"), F.col("price").alias("price_charged"))
    # Accepted requests name only menu items, so every entry becomes a line.
    new_lines = (numbered.select("order_id", "_first_line", F.posexplode("items").alias("pos", "item"))
                 .select((F.col("_first_line") + F.col("pos") + 1).cast("bigint").alias("id"), "order_id",
                         F.col("item.quantity").alias("quantity"), F.col("item.menu_item_id").alias("menu_item_id"))
                 .join(menu, "menu_item_id")
                 .select("id", "order_id", "quantity", "price_charged", "menu_item_id"))
    new_payments = numbered.select("order_id", F.to_date("request_time").alias("business_date"),
                                   F.col("payment_method").alias("method"),
                                   F.col("total_amount").cast(MONEY12).alias("amount"),
                                   F.col("request_time").alias("created_at"))
    # A payment that replaces a stored one keeps the time at which that one was made.
    made = (t.order_payments.join(new_payments.select("order_id"), "order_id", "left_semi")
            .groupBy("order_id").agg(F.min("created_at").alias("_made")))
    new_payments = (new_payments.join(made, "order_id", "left")
                    .withColumn("created_at", F.coalesce("_made", "created_at")).drop("_made"))
    payments = (t.order_payments.join(new_payments.select("order_id"), "order_id", "left_anti")
                .unionByName(new_payments))
    units = new_lines.groupBy("menu_item_id").agg(F.sum("quantity").alias("units"))
    stock = apply_depletion(t.inventory, usage_per_ingredient(units, t.menu_item_ingredients))
    rejects = rejected.select("request_id", "received_at", "request_time", "reason", "bad_item_id")
    return PlacedOrders(outcomes=outcomes, orders=t.pos_orders.unionByName(new_orders),
                        order_items=t.order_items.unionByName(new_lines), order_payments=payments,
                        inventory=stock, rejects=rejects, new_orders=new_orders, new_lines=new_lines,
                        new_payments=new_payments)


def void_orders(t: Tables, actions: DataFrame | None = None) -> DataFrame:
    """One row per void request: seq, order_id, status, reason, business_date, voided_at."""
    return void_outcomes(t, actions).drop("manager_id")


def void_outcomes(t: Tables, actions: DataFrame | None = None, manager_ok: str | None = None) -> DataFrame:
    """Manager void requests (kind exactly 'void_order') applied in seq order.

    Refusal reasons, first one wins: 'unknown_order', 'already_voided' (a stored void,
    or an earlier accepted request in the batch), 'unknown_manager'. For each order
    the first request passing every stored-state check is the accepted one, so the
    batch needs only a per-order minimum, not a sequential pass. ``manager_ok`` names
    a boolean column of the requests that decides the manager check instead of the
    employees table (a manager's standing at the request's time).
    """
    acts = t.manager_actions if actions is None else actions
    reqs = acts.where(F.col("kind") == "void_order").dropDuplicates()
    orders = t.pos_orders.select(F.col("id").alias("target_id"), F.to_date("order_time").alias("_order_date"))
    stored = t.order_voids.select(F.col("order_id").alias("target_id")).distinct().withColumn("_stored", F.lit(True))
    j = reqs.join(orders, "target_id", "left").join(stored, "target_id", "left")
    if manager_ok is None:
        staff = t.employees.select(F.col("id").alias("manager_id")).distinct().withColumn("_staff", F.lit(True))
        j = j.join(staff, "manager_id", "left")
        mgr = F.col("manager_id").isNull() | F.col("_staff").isNotNull()
    else:
        mgr = F.coalesce(F.col(manager_ok), F.lit(False))
    known = F.col("_order_date").isNotNull()
    passes = known & F.col("_stored").isNull() & mgr
    # The first passing request per order: a map-side-combined minimum joined back,
    # so an order named by very many requests never gathers them in one task.
    firsts = (j.where(passes & F.col("target_id").isNotNull()).groupBy("target_id")
              .agg(F.min("seq").alias("_first_ok")))
    j = j.join(firsts, "target_id", "left")
    reason = (F.when(~known, F.lit("unknown_order"))
              .when(F.col("_stored").isNotNull() | (F.col("_first_ok") < F.col("seq")), F.lit("already_voided"))
              .when(~mgr, F.lit("unknown_manager")))
    ok = reason.isNull()
    return (j.select("seq", F.col("target_id").alias("order_id"),
                     F.when(ok, F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
                     reason.alias("reason"),
                     F.when(ok, F.col("_order_date")).alias("business_date"),
                     F.when(ok, F.col("action_time")).alias("voided_at"),
                     "manager_id")
            .orderBy("seq"))


def voids_after(t: Tables, outcome: DataFrame) -> DataFrame:
    """order_voids with the accepted voids of ``void_orders`` appended."""
    new = (outcome.where(F.col("status") == "accepted")
           .select("order_id", "business_date", "voided_at", "manager_id"))
    return t.order_voids.unionByName(new)


REQUESTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn FROM order_requests) WHERE rn = 1
"""

CHECKED_REQUESTS_SQL = f"""
WITH r AS ({REQUESTS_SQL}),
e AS (SELECT r.request_id, u.pos, u.item FROM r, LATERAL (SELECT unnest(generate_series(1, len(r.items))) AS pos,
                                                                  unnest(r.items) AS item) u),
c AS (SELECT e.request_id,
             min(e.pos) FILTER (WHERE e.item IS NULL OR m.id IS NULL OR NOT m.availability
                                OR e.item.quantity IS NULL OR e.item.quantity <= 0) AS bad_pos,
             sum(m.price * e.item.quantity) AS subtotal
      FROM e LEFT JOIN menu_items m ON m.id = e.item.menu_item_id GROUP BY 1)
SELECT r.*, c.subtotal, CASE WHEN r.items IS NULL OR len(r.items) = 0 THEN 'no_items'
                             WHEN c.bad_pos IS NOT NULL THEN 'invalid_item' END AS reason,
       CASE WHEN r.items IS NOT NULL AND len(r.items) > 0 AND c.bad_pos IS NOT NULL
            THEN r.items[c.bad_pos].menu_item_id END AS bad_item_id
FROM r LEFT JOIN c USING (request_id)
"""

VALIDATE_ORDER_REQUESTS_SQL = f"""
SELECT request_id, reason IS NULL AS accepted, reason, bad_item_id FROM ({CHECKED_REQUESTS_SQL}) ORDER BY 1
"""

PRICE_ORDER_REQUESTS_SQL = f"""
WITH ok AS (SELECT *, CAST(subtotal AS DECIMAL(12,2)) AS st FROM ({CHECKED_REQUESTS_SQL}) WHERE reason IS NULL),
p AS (SELECT *, CAST(round(st * 0.0825, 2) AS DECIMAL(12,2)) AS tx,
             upper(regexp_replace(payment_method, '^[\\s\\p{{Z}}\\x{{FEFF}}]+|[\\s\\p{{Z}}\\x{{FEFF}}]+$', '', 'g')) AS pm
      FROM ok)
SELECT request_id, st AS subtotal, tx AS tax, CAST(st + tx AS DECIMAL(10,2)) AS total_amount,
       CASE WHEN source = 'kiosk' THEN 'kiosk' ELSE 'cashier' END AS source,
       CASE WHEN pm IS NULL OR pm = '' THEN 'CASH' ELSE pm END AS payment_method
FROM p ORDER BY 1
"""

VOID_ORDERS_SQL = """
WITH r AS (SELECT DISTINCT * FROM manager_actions WHERE kind = 'void_order'),
j AS (SELECT r.*, o.id IS NOT NULL AS known, CAST(o.order_time AS DATE) AS order_date,
             r.target_id IN (SELECT order_id FROM order_voids) AS stored,
             (r.manager_id IS NULL OR r.manager_id IN (SELECT id FROM employees)) AS manager_ok
      FROM r LEFT JOIN pos_orders o ON o.id = r.target_id),
f AS (SELECT *, min(CASE WHEN known AND NOT coalesce(stored, false) AND manager_ok THEN seq END)
                  OVER (PARTITION BY target_id) AS first_ok FROM j),
g AS (SELECT *, CASE WHEN NOT known THEN 'unknown_order'
                     WHEN coalesce(stored, false) OR first_ok < seq THEN 'already_voided'
                     WHEN NOT manager_ok THEN 'unknown_manager' END AS reason FROM f)
SELECT seq, target_id AS order_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason,
       CASE WHEN reason IS NULL THEN order_date END AS business_date,
       CASE WHEN reason IS NULL THEN action_time END AS voided_at
FROM g ORDER BY seq
"""

PLACE_ORDERS_SQL = f"""
WITH c AS ({CHECKED_REQUESTS_SQL}),
e AS (SELECT *, CASE WHEN cashier_id = 0 THEN NULL ELSE cashier_id END AS cashier FROM c),
r AS (SELECT *, CASE WHEN reason IS NOT NULL THEN reason
                     WHEN cashier IS NOT NULL AND cashier NOT IN (SELECT id FROM employees) THEN 'unknown_cashier'
                END AS why FROM e),
ok AS (SELECT *, CAST(subtotal AS DECIMAL(12,2)) AS st,
              upper(regexp_replace(payment_method, '^[\\s\\p{{Z}}\\x{{FEFF}}]+|[\\s\\p{{Z}}\\x{{FEFF}}]+$', '', 'g')) AS pm,
              (SELECT coalesce(max(id), 0) FROM pos_orders) + row_number() OVER (ORDER BY request_time, request_id) AS oid
       FROM r WHERE why IS NULL),
p AS (SELECT *, CAST(round(st * 0.0825, 2) AS DECIMAL(12,2)) AS tx FROM ok)
SELECT request_id, 'accepted' AS status, CAST(NULL AS VARCHAR) AS reason, oid AS order_id, st AS subtotal, tx AS tax,
       CAST(st + tx AS DECIMAL(10,2)) AS total_amount,
       CASE WHEN source = 'kiosk' THEN 'kiosk' ELSE 'cashier' END AS order_source,
       CASE WHEN pm IS NULL OR pm = '' THEN 'CASH' ELSE pm END AS payment_method, CAST(len(items) AS INTEGER) AS line_count
FROM p
UNION ALL
SELECT request_id, 'rejected', why, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM r WHERE why IS NOT NULL
ORDER BY request_id
"""
