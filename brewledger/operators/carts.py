"""Kiosk and till carts: rebuilding carts from their event logs, merging lines,
screen prices and quotes, and the checkout request each cart turns into.

Replaying a cart is an ordered fold over its events, as an edit moves a line and may merge it
into another. Events before a cart's last clearing have no effect and are dropped first; the rest are
gathered by cart, which the cart's own length bounds, and folded by Spark's ``aggregate``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.columns import MONEY12, tax_of
from ..functions.ids import checkpoint_dir
from ..sources.tables import Tables

_FIELDS = ("size", "temperature", "sweetness", "ice")
_OPTIONS_TYPE = ("struct<size:string,temperature:string,sweetness:string,ice:string,"
                 "toppings:array<string>>")

def _options_columns(struct_col: str, prefix: str) -> list:
    c = F.col(struct_col)
    return ([c.isNull().alias(f"{prefix}_null")]
            + [c[f].alias(f"{prefix}_{f}") for f in _FIELDS]
            + [F.array_sort(c["toppings"]).alias(f"{prefix}_toppings")])


def _options_struct(prefix: str) -> F.Column:
    """Rebuild an options struct (NULL when the whole value was NULL)."""
    s = F.struct(*[F.col(f"{prefix}_{f}").alias(f) for f in _FIELDS],
                 F.col(f"{prefix}_toppings").alias("toppings"))
    return F.when(F.col(f"{prefix}_null"), F.lit(None).cast(_OPTIONS_TYPE)).otherwise(s)


_LINES_TYPE = f"array<struct<line:struct<menu_item_id:bigint,options:{_OPTIONS_TYPE}>,quantity:int,line_pos:bigint>>"


def _put(lines: str, line: str, quantity: str) -> str:
    """SQL for ``lines`` with a quantity added to the line of that drink and options, or to a new last line."""
    return f"""IF(exists({lines}, l -> l.line <=> {line}),
        transform({lines}, l -> IF(l.line <=> {line}, named_struct('line', l.line, 'quantity', l.quantity + {quantity}, 'line_pos', l.line_pos), l)),
        concat({lines}, array(named_struct('line', {line}, 'quantity', {quantity}, 'line_pos', e.seq))))"""


_UNITS = "greatest(1, coalesce(e.quantity, 1))"
_FOUND = "filter(lines, l -> l.line <=> e.line)"
_OTHERS = "filter(lines, l -> NOT l.line <=> e.line)"
#: What each event makes of a cart's lines. A kiosk adds one at a time, and its edits keep the quantity.
REPLAY = f"""aggregate(events, CAST(array() AS {_LINES_TYPE}), (lines, e) -> CASE
    WHEN e.action = 'add' THEN {_put("lines", "e.line", f"IF(source = 'kiosk', 1, {_UNITS})")}
    WHEN e.action = 'adjust' THEN filter(transform(lines, l -> IF(l.line <=> e.line,
        named_struct('line', l.line, 'quantity', greatest(0, l.quantity + coalesce(e.quantity, 0)), 'line_pos', l.line_pos), l)), l -> l.quantity > 0)
    WHEN e.action = 'remove' THEN {_OTHERS}
    WHEN e.action = 'edit' AND source = 'kiosk' AND size({_FOUND}) = 0 THEN lines
    WHEN e.action = 'edit' THEN {_put(_OTHERS, "e.new_line", f"IF(source = 'kiosk', {_FOUND}[0].quantity, {_UNITS})")}
    ELSE lines END)"""


def replayed_lines(events: DataFrame) -> DataFrame:
    """Remaining cart lines with the event that opened them as their place in the cart (``line_pos``)."""
    def line(options: str) -> F.Column:
        c = F.col(options)
        sorted_ = F.struct(*[c[f].alias(f) for f in _FIELDS], F.array_sort(c["toppings"]).alias("toppings"))
        return F.struct("menu_item_id", F.when(c.isNotNull(), sorted_).alias("options"))
    cleared = (events.where("action = 'clear'").groupBy(F.col("cart_id").alias("_cart"))
               .agg(F.max("seq").alias("_cleared")))
    event = F.struct("seq", "action", "quantity", line("customization").alias("line"), line("new_customization").alias("new_line"))
    # Copies of an event are equal, so the set holds it once.
    carts = (events.join(cleared, F.col("cart_id") == F.col("_cart"), "left").where("_cleared IS NULL OR seq > _cleared")
             .groupBy("cart_id").agg(F.min_by("source", "seq").alias("source"), F.array_sort(F.collect_set(event)).alias("events")))
    return (carts.select("cart_id", "source", F.inline(F.expr(REPLAY)))
            .select("cart_id", "source", "line.menu_item_id", F.col("line.options").alias("customization"), "quantity", "line_pos"))


def replay_cart_events(t: Tables) -> DataFrame:
    """Each cart rebuilt from its event log: one row per remaining line."""
    return replayed_lines(t.cart_events).drop("line_pos")


def merge_cart_lines(t: Tables) -> DataFrame:
    """Cart additions merged by (cart, item, options); toppings compare as a multiset."""
    adds = t.cart_events.where(F.col("action") == "add").dropDuplicates(["cart_id", "seq"])
    flat = adds.select("cart_id", "menu_item_id", "quantity", *_options_columns("customization", "c"))
    return (flat.groupBy("cart_id", "menu_item_id", "c_null", *[f"c_{f}" for f in _FIELDS], "c_toppings")
            .agg(F.sum("quantity").alias("quantity"))
            .select("cart_id", "menu_item_id", _options_struct("c").alias("customization"),
                    F.col("quantity").cast("bigint").alias("quantity")))


MERGE_CART_LINES_SQL = """
WITH a AS (SELECT * EXCLUDE (rn) FROM (
             SELECT *, row_number() OVER (PARTITION BY cart_id, seq) AS rn FROM cart_events WHERE action = 'add')
           WHERE rn = 1),
k AS (SELECT cart_id, menu_item_id, quantity,
             CASE WHEN customization IS NULL THEN NULL
                  ELSE struct_pack(size := customization.size, temperature := customization.temperature,
                                   sweetness := customization.sweetness, ice := customization.ice,
                                   toppings := list_sort(customization.toppings)) END AS customization
      FROM a)
SELECT cart_id, menu_item_id, customization, CAST(sum(quantity) AS BIGINT) AS quantity
FROM k GROUP BY cart_id, menu_item_id, customization
"""


def _price_map(prices: dict) -> F.Column:
    pairs = []
    for k, v in prices.items():
        pairs += [F.lit(k), F.lit(v).cast("decimal(8,2)")]
    return F.create_map(*pairs)


def priced_lines(lines: DataFrame, menu: DataFrame, size_prices: dict = rules.SIZE_PRICES,
                 topping_prices: dict = rules.TOPPING_PRICES) -> DataFrame:
    """Screen unit price: till lines and NULL options cost the base price; kiosk lines
    add the size change and each topping's price (unknown values add nothing)."""
    base = menu.select(F.col("id").alias("menu_item_id"), F.col("price").alias("_base"))
    zero = F.lit(Decimal("0.00")).cast("decimal(8,2)")
    c = F.col("customization")
    size_add = F.coalesce(F.try_element_at(_price_map(size_prices), c["size"]), zero)
    tops = F.aggregate(F.coalesce(c["toppings"], F.array().cast("array<string>")), zero,
                       lambda acc, x: (acc + F.coalesce(F.try_element_at(_price_map(topping_prices), x), zero))
                       .cast("decimal(8,2)"))
    kiosk_price = F.when(c.isNull(), F.col("_base")).otherwise(F.col("_base") + size_add + tops)
    unit = F.when(F.col("source") == "kiosk", kiosk_price).otherwise(F.col("_base"))
    return (lines.join(base, "menu_item_id", "left")
            .withColumn("unit_price", unit.cast("decimal(8,2)")).drop("_base"))


def price_cart_lines(t: Tables) -> DataFrame:
    """Unit price the screen shows for each replayed cart line."""
    return (priced_lines(replayed_lines(t.cart_events), t.menu_items)
            .select("cart_id", "source", "menu_item_id", "customization", "quantity", "unit_price"))


def _cart_totals(priced: DataFrame, tax_rate: Decimal) -> DataFrame:
    sub = (priced.groupBy("cart_id", "source")
           .agg(F.coalesce(F.sum(F.col("unit_price") * F.col("quantity")), F.lit(0)).cast(MONEY12)
                .alias("subtotal")))
    tax = F.when(F.col("source") == "kiosk", tax_of("subtotal", tax_rate)).otherwise(F.lit(0)).cast(MONEY12)
    return (sub.withColumn("tax", tax)
            .withColumn("total", (F.col("subtotal") + F.col("tax")).cast(MONEY12)))


def cart_totals(t: Tables, tax_rate: Decimal = rules.TAX_RATE) -> DataFrame:
    """The total each cart screen quotes: kiosk carts add tax, till carts do not."""
    priced = priced_lines(replayed_lines(t.cart_events), t.menu_items)
    return _cart_totals(priced, tax_rate).select("cart_id", "source", "subtotal", "tax", "total")


def _requests_from_lines(lines: DataFrame) -> DataFrame:
    per_item = (lines.groupBy("cart_id", "source", "menu_item_id")
                .agg(F.sum("quantity").alias("quantity"), F.min("line_pos").alias("_first")))
    return (per_item.groupBy("cart_id", "source")
            .agg(F.sort_array(F.collect_list(F.struct("_first", "menu_item_id", "quantity"))).alias("_items"))
            .select("cart_id", "source",
                    F.transform("_items", lambda s: F.struct(s["menu_item_id"].alias("menu_item_id"),
                                                             s["quantity"].cast("bigint").alias("quantity")))
                    .alias("items")))


def carts_to_requests(t: Tables) -> DataFrame:
    """Checkout requests: options dropped, quantities summed per item in the order
    of each item's first line."""
    return _requests_from_lines(replayed_lines(t.cart_events))


def quote_vs_charge_gap(t: Tables, tax_rate: Decimal = rules.TAX_RATE) -> DataFrame:
    """Per cart, the quoted total against what the server charges for its checkout
    (menu price, tax for both sources; NULL if the request would be refused)."""
    from .orders import _checked, _priced

    # Both sides read the same lines, so the carts are replayed once.
    checkpoint_dir(t.spark)
    lines = replayed_lines(t.cart_events).checkpoint()
    quoted = _cart_totals(priced_lines(lines, t.menu_items), tax_rate)
    reqs = _requests_from_lines(lines).select(
        F.col("cart_id").alias("request_id"), "source",
        F.transform("items", lambda s: F.struct(s["menu_item_id"].alias("menu_item_id"),
                                                s["quantity"].cast("int").alias("quantity"))).alias("items"),
        F.lit(None).cast("string").alias("payment_method"))
    charged = (_priced(_checked(reqs, t.menu_items), tax_rate)
               .select(F.col("request_id").alias("cart_id"),
                       F.when(F.col("reason").isNull(), F.col("total_amount")).cast(MONEY12).alias("charged_total")))
    return (quoted.join(charged, "cart_id", "left")
            .select("cart_id", "source", F.col("total").alias("quoted_total"), "charged_total",
                    (F.col("total") - F.col("charged_total")).cast(MONEY12).alias("gap")))


def cart_option_demand(t: Tables) -> DataFrame:
    """How many drinks in finished carts ask for each size, temperature, sweetness, ice level and topping.

    ``drinks`` counts a line that lists a topping twice once, ``portions`` as often as it lists it.
    Orders do not record options, so the carts are the only source for planning toppings.
    """
    one = "named_struct('option', '{0}', 'value', c.{0}, 'times', 1)"
    toppings = """transform(array_distinct(coalesce(c.toppings, array())), t ->
                  named_struct('option', 'topping', 'value', t, 'times', size(filter(c.toppings, x -> x = t))))"""
    chosen = F.expr(f"concat(array({', '.join(one.format(f) for f in _FIELDS)}), {toppings})")
    lines = replayed_lines(t.cart_events).where("customization IS NOT NULL").withColumnRenamed("customization", "c")
    # Summed by cart first: that counts the carts without a distinct count, and a popular value is spread over them.
    by_cart = (lines.select("cart_id", F.col("quantity").cast("bigint").alias("quantity"), F.inline(chosen)).where("value IS NOT NULL")
               .groupBy("option", "value", "cart_id")
               .agg(F.sum("quantity").alias("drinks"), F.sum(F.col("quantity") * F.col("times")).alias("portions")))
    return (by_cart.groupBy("option", "value")
            .agg(F.sum("drinks").alias("drinks"), F.sum("portions").alias("portions"), F.count(F.lit(1)).alias("carts"))
            .orderBy("option", "value"))
