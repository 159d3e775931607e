"""Tables in folders of several files, missing tables, older exports and reloaded recipes."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.errors import AnalysisException

from brewledger.plans import queries, reports
from brewledger.sources.ingest import _with_month, read_export
from brewledger.sources.tables import Tables


@pytest.fixture(scope="module")
def folders(spark, sf0001, tmp_path_factory):
    """The smallest tables, each stored as a folder of three files."""
    out = str(tmp_path_factory.mktemp("folders"))
    for name in ("pos_orders", "order_items", "order_voids", "order_payments", "inventory", "menu_item_ingredients",
                 "ingredients", "manager_actions"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("stream, batch", [("stream_hourly_sales", "daily_hourly_sales"),
                                           ("stream_stock_levels", "stock_levels_after_sales")])
def test_streams_read_tables_stored_as_folders(spark, folders, stream, batch):
    live, whole = getattr(queries, stream)(spark, folders), getattr(queries, batch)(spark, folders)
    assert whole.count() > 0
    assert sorted(map(str, live.select(*whole.columns).collect())) == sorted(map(str, whole.collect()))


def test_a_report_on_a_missing_folder_fails(spark, tmp_path):
    with pytest.raises(AnalysisException):
        queries.weekly_sales(spark, str(tmp_path / "nowhere")).collect()


def test_an_orders_export_without_its_last_column_loads(spark, tmp_path):
    (tmp_path / "pos_orders.csv").write_text("id,order_time,total_amount,cashier\n7,2024-07-01 10:00:00,5.50,2\n")
    row = read_export(spark, str(tmp_path), "pos_orders", "csv").first()
    assert (row.id, row.cashier, row.order_source) == (7, 2, None)
    assert read_export(spark, str(tmp_path), "order_items").count() == 0


def test_a_repeated_order_does_not_repeat_its_lines(spark):
    orders = spark.createDataFrame([(1, "2024-07-01"), (1, "2024-07-01")], "id long, order_time string")
    lines = spark.createDataFrame([(10, 1)], "id long, order_id long")
    assert [r.month for r in _with_month("order_items", lines, orders).collect()] == ["2024-07"]


def test_reports_keep_empty_fields(spark, tmp_path):
    reports.write_json_document(spark.sql("SELECT 1 AS id, CAST(NULL AS STRING) AS voided_at"), str(tmp_path / "r"))
    part = next(f for f in os.listdir(tmp_path / "r") if f.startswith("part-"))
    assert json.loads((tmp_path / "r" / part).read_text()) == {"id": 1, "voided_at": None}


def test_reloaded_recipes_equal_the_patched_menu(spark, sf0001):
    menu = {r.id: list(r.ingredient_ids) for r in queries.patch_menu_items(spark, sf0001).collect()}
    low, high = min(menu), max(menu)
    links = queries.reload_recipe_range(spark, sf0001).collect()
    found: dict[int, list[int]] = {}
    for r in links:
        found.setdefault(r.menu_item_id, []).append(r.ingredient_id)
    assert {i: sorted(found.get(i, [])) for i in menu} == menu
    outside = {r.id for r in Tables.load(spark, sf0001).menu_item_ingredients.collect() if not low <= r.menu_item_id <= high}
    assert {r.id for r in links if not low <= r.menu_item_id <= high} <= outside
