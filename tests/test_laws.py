"""Laws that hold between reports, and invariances of single reports."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from brewledger.functions.columns import category_of
from brewledger.operators import carts, catalog, dashboard, register
from brewledger.operators.common import active_orders
from brewledger.sources import ingest
from brewledger.sources.schemas import SCHEMAS
from brewledger.sources.tables import Tables

from .conftest import data_root


def odd(spark):
    return Tables.load(spark, os.path.join(data_root(), "odd"))


def test_active_plus_voided_is_all_orders(spark):
    t = odd(spark)
    voided = t.pos_orders.join(t.order_voids.select(F.col("order_id").alias("id")), "id", "left_semi")
    assert active_orders(t).count() + voided.count() == t.pos_orders.count()
    assert active_orders(t).unionByName(voided).exceptAll(t.pos_orders).count() == 0


def test_gross_is_net_plus_voided(spark):
    for r in dashboard.void_impact_by_day(odd(spark)).collect():
        assert r.gross_orders == r.net_orders + r.voided_orders
        assert r.gross_sales == r.net_sales + r.voided_sales


def test_category_revenue_adds_up_to_item_revenue(spark):
    t = odd(spark)
    items = dashboard.item_revenue(t).agg(F.sum("revenue")).first()[0]
    cats = dashboard.category_revenue(t).agg(F.sum("revenue")).first()[0]
    assert items == cats
    assert abs(dashboard.category_share(t).collect()[-1].end_percent - 100.0) < 1e-9


def test_hourly_sales_add_up_to_daily_sales(spark):
    t = odd(spark)
    hourly = {r.business_date: r.s for r in register.daily_hourly_sales(t).groupBy("business_date")
              .agg(F.sum("sales").alias("s")).collect()}
    for r in register.daily_totals(t).collect():
        assert hourly.get(r.business_date, Decimal("0.00")) == r.sales


def test_payments_cover_sales_after_top_up(spark):
    for r in register.daily_totals(odd(spark)).collect():
        assert r.cash_payments + r.card_payments + r.other_payments >= r.sales


def test_recipe_text_round_trip(spark):
    t = odd(spark)
    rows = catalog.recipe_links_from_text(t)
    texts = (rows.groupBy("seq", "target_id")
             .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("position", "ingredient_id"))),
                                           lambda s: s["ingredient_id"].cast("string")), ", ").alias("ingredient_text"))
             .select("seq", F.lit("add_menu_item").alias("kind"), "target_id", "ingredient_text"))
    again = catalog.recipe_links_from_text(t.replace(manager_actions=_as_actions(spark, texts)))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows.collect()))


def _as_actions(spark, df):
    cols = []
    for f in SCHEMAS["manager_actions"].fields:
        cols.append((F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name))
    return df.select(*cols).withColumn("action_time", F.current_timestamp().cast("timestamp_ntz"))


def test_backfill_and_catalogue_load_are_idempotent(spark):
    t = odd(spark)
    import datetime as dt

    now = dt.datetime(2025, 7, 1)
    once = catalog.backfill_payments(t, now)
    assert t.pos_orders.join(once.select(F.col("order_id").alias("id")), "id", "left_anti").count() == 0
    twice = catalog.backfill_payments(t.replace(order_payments=once), now)
    assert twice.exceptAll(once).count() == 0 and once.exceptAll(twice).count() == 0
    menu = catalog.insert_missing_menu_items(t)
    again = catalog.insert_missing_menu_items(t.replace(menu_items=menu))
    assert again.exceptAll(menu).count() == 0 and menu.exceptAll(again).count() == 0


def test_checkout_quantities_match_cart_lines(spark):
    t = Tables.load(spark, os.path.join(data_root(), "sf0.001"))
    lines = carts.replay_cart_events(t).groupBy("cart_id").agg(F.sum("quantity").alias("q"))
    reqs = (carts.carts_to_requests(t).select("cart_id", F.explode("items").alias("i"))
            .groupBy("cart_id").agg(F.sum("i.quantity").alias("q")))
    assert lines.exceptAll(reqs.select("cart_id", F.col("q").cast("long"))).count() == 0


def test_topping_order_does_not_matter(spark):
    t = Tables.load(spark, os.path.join(data_root(), "sf0.001"))
    rev = t.cart_events.withColumn(
        "customization", F.when(F.col("customization").isNotNull(), F.struct(
            *[F.col("customization")[f].alias(f) for f in ("size", "temperature", "sweetness", "ice")],
            F.reverse(F.col("customization.toppings")).alias("toppings"))))
    a = sorted(map(repr, carts.merge_cart_lines(t).collect()))
    b = sorted(map(repr, carts.merge_cart_lines(t.replace(cart_events=rev)).collect()))
    assert a == b


def test_results_do_not_depend_on_partitioning(spark):
    t = odd(spark)
    spread = t.replace(order_items=t.order_items.repartition(13), pos_orders=t.pos_orders.repartition(7))
    for fn in (dashboard.item_revenue, register.daily_totals, dashboard.void_impact_by_day):
        a, b = fn(t), fn(spread)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_twice_gives_the_same_tables(spark):
    src = os.path.join(data_root(), "sf0.001")
    out = tempfile.mkdtemp(prefix="ingest-test-")
    first = {r.table_name: r.row_count for r in ingest.ingest_tables(spark, src, out).collect()}
    orders_once = ingest.read_table(spark, out, "pos_orders").collect()
    second = {r.table_name: r.row_count for r in ingest.ingest_tables(spark, src, out).collect()}
    assert first == second and len(first) == 12
    back = ingest.read_table(spark, out, "pos_orders")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, orders_once))
    assert back.where(F.col("order_source").isNull() | (F.col("order_source") == "")).count() == 0
    raw = Tables.load(spark, src).pos_orders
    assert back.count() == raw.count()


WORDS = ["milk tea", "slush", "lychee", "latte", "green tea", "passionfruit", "creme brulee milk tea", "taro",
         "black tea", "fruit tea", "oolong tea", "crème brûlée", "smoothie"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(WORDS), st.sampled_from(WORDS), st.booleans(),
                          st.sampled_from(["", " ", "  ", "\t"])), min_size=1, max_size=8))
def test_category_ignores_case_and_outer_spaces(spark, names):
    rows = []
    for a, b, upper, pad in names:
        name = f"{a} {b}"
        rows.append((name, pad + (name.upper() if upper else name.title()) + pad))
    df = spark.createDataFrame(rows, "plain string, varied string")
    got = df.select(category_of("plain").alias("a"), category_of("varied").alias("b")).collect()
    assert all(r.a == r.b for r in got)
