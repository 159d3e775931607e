"""Loading a catalogue release and an older CSV export.

The release, the export and their texts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from brewledger.operators.releases import merge_by_key
from brewledger.plans import jobs
from brewledger.sources import ingest
from brewledger.sources.tables import Tables

from .compare import table

CATALOGUE = ("ingredients", "inventory", "menu_items", "menu_item_ingredients")


def catalogue(spark, ingredients, inventory, menu_items, links):
    given = dict(zip(CATALOGUE, (ingredients, inventory, menu_items, links)))
    return Tables(spark, {name: table(spark, name, rows) for name, rows in given.items()})


@pytest.fixture
def stored(spark):
    return catalogue(spark, [(1, "Tea", "g", True), (2, "Milk", "ml", True)], [(1, 1, 10, 5)],
                     [(1, "Black Tea", 3, True), (5, "Slush", 4, True)],
                     [(1, 1, 1), (2, 1, 2), (3, 5, 2), (4, 9, 1), (5, 9, 2)])


def test_a_release_adds_what_is_missing_and_reloads_recipes(spark, stored, tmp_path):
    release = catalogue(spark, [(2, "Oat Milk", "ml", True), (3, "Boba", None, None)], [(1, 3, 0, 0), (2, 3, 7, None)],
                        [(1, "Renamed", 9, False), (6, "Boba Tea", 5, True)], [(1, 6, 3), (4, 6, 2), (8, 1, 3)])
    got = {(r.table_name, r.id): r.outcome for r in jobs.load_catalogue_release(stored, release, str(tmp_path / "a")).collect()}
    assert got == {
        ("ingredients", 2): "skipped", ("ingredients", 3): "inserted", ("inventory", 1): "skipped", ("inventory", 2): "inserted",
        ("menu_items", 1): "skipped", ("menu_items", 6): "inserted",
        # Links of items 1 to 6 go; link 4 of item 9 stays until the release takes its id.
        ("menu_item_ingredients", 1): "replaced", ("menu_item_ingredients", 2): "deleted", ("menu_item_ingredients", 3): "deleted",
        ("menu_item_ingredients", 4): "replaced", ("menu_item_ingredients", 8): "inserted"}
    after = jobs.after(stored, str(tmp_path / "a"))
    rows = {name: sorted(map(tuple, after[name].collect())) for name in CATALOGUE}
    assert rows["menu_item_ingredients"] == [(1, 6, 3), (4, 6, 2), (5, 9, 2), (8, 1, 3)]
    assert [r[1] for r in rows["menu_items"]] == ["Black Tea", "Slush", "Boba Tea"]
    assert rows["ingredients"][1] == (2, "Milk", "ml", True)
    again = {r.outcome for r in jobs.load_catalogue_release(after, release, str(tmp_path / "b")).collect()}
    assert again == {"skipped", "replaced"}
    twice = jobs.after(after, str(tmp_path / "b"))
    assert {name: sorted(map(tuple, twice[name].collect())) for name in CATALOGUE} == rows


def test_an_empty_release_changes_nothing(spark, stored, tmp_path):
    empty = catalogue(spark, [], [], [], [])
    assert jobs.load_catalogue_release(stored, empty, str(tmp_path)).count() == 0
    assert jobs.after(stored, str(tmp_path)).menu_item_ingredients.count() == 5


def test_rows_given_twice_or_without_key(spark):
    schema = "id bigint, name string"
    merged = merge_by_key(spark.createDataFrame([(1, "old")], schema), spark.createDataFrame([(2, "b"), (2, "a"), (None, "x"), (1, None)], schema))
    assert sorted(map(tuple, merged.table.collect())) == [(1, "old"), (2, "a")]
    assert dict(merged.outcomes.collect()) == {1: "skipped", 2: "inserted"}


def write_export(folder, staff='1,Manager,All,"a ""b"", c\nd\r\ne"\n2, Crème ,,\n'):
    texts = {
        "employees": "id,permission,actions,changes\n" + staff,
        "ingredients": 'id,name,unit,availability\n1," Fresh\nMilk ",ml,t\n',
        "inventory": "id,ingredient_id,quantity,threshold\n1,1,2.500,\n",
        "menu_items": "id,name,price,availability\n1,Tea,3.50,f\n",
        "menu_item_ingredients": "id,menu_item_id,ingredient_id\n1,1,1\n",
        "pos_orders": "id,order_time,total_amount,cashier\n4,2024-07-01 10:00:00.000001,7.58,\n5,2024-07-02 23:59:59,5.00,2\n",
        "order_items": "id,order_id,quantity,price_charged,menu_item_id\n1,4,2,3.50,1\n2,4,-1,0.25,1\n3,99,1,3.50,1\n"}
    for name, text in texts.items():
        (folder / f"{name}.csv").write_bytes(text.encode())


def test_an_older_export_gets_sources_and_payments(spark, tmp_path):
    write_export(tmp_path)
    for out in ("a", "b"):
        rows = sorted(map(tuple, ingest.load_older_export(spark, str(tmp_path), str(tmp_path / out)).collect()))
        assert rows == [
            (4, dt.datetime(2024, 7, 1, 10, 0, 0, 1), Decimal("7.58"), None, "cashier", dt.date(2024, 7, 1), "CARD", Decimal("7.58"), 2, Decimal("6.75")),
            (5, dt.datetime(2024, 7, 2, 23, 59, 59), Decimal("5.00"), 2, "cashier", dt.date(2024, 7, 2), "CASH", Decimal("5.00"), 0, Decimal("0.00"))]
    first, second = ({name: sorted(map(str, ingest.read_table(spark, str(tmp_path / out), name).collect()))
                      for name in (*ingest.OLDER_TABLES, "order_payments")} for out in ("a", "b"))
    assert first == second
    staff = {r.id: r for r in ingest.read_table(spark, str(tmp_path / "a"), "employees").collect()}
    assert staff[1].changes == 'a "b", c\nd\r\ne' and staff[2].permission == " Crème "
    assert ingest.read_table(spark, str(tmp_path / "a"), "ingredients").first().name == " Fresh\nMilk "
    counts = dict(spark.read.parquet(str(tmp_path / "a" / "row_counts")).collect())
    assert counts["order_items"] == 3 and counts["order_payments"] == 2


@pytest.mark.parametrize("row", ["x,Manager,,\n", "1,Manager\n", "1,Manager,,,,\n"])
def test_a_malformed_row_stops_the_load(spark, tmp_path, row):
    write_export(tmp_path, row)
    with pytest.raises(Exception, match="MALFORMED|malformed|FAILFAST"):
        ingest.load_older_export(spark, str(tmp_path), str(tmp_path / "out"))


def test_a_month_is_written_as_one_file(spark, tmp_path):
    orders = spark.range(0, 3000, 1, 12).selectExpr(
        "id", "timestamp_ntz'2024-07-01' + make_dt_interval(cast(id % 90 AS int)) AS order_time", "CAST(1 AS DECIMAL(10,2)) AS total_amount",
        "CAST(NULL AS BIGINT) AS cashier", "'kiosk' AS order_source")
    assert dict(ingest.write_layout({"pos_orders": orders}, str(tmp_path)).collect()) == {"pos_orders": 3000}
    files = [len(list(month.glob("*.parquet"))) for month in (tmp_path / "pos_orders").glob("month=*")]
    assert files == [1, 1, 1]
