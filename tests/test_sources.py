"""Loading raw exports: declared schemas, CSV spellings, the older layout without
an order source, and tables that are missing altogether."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from brewledger.sources import ingest
from brewledger.sources.tables import Tables


def test_csv_export_reads_declared_types(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up catalogue rows for the test, with PostgreSQL-style booleans and a quoted comma.
    with open(os.path.join(folder, "ingredients.csv"), "w") as f:
        f.write('id,name,unit,availability\n1,Black Tea,oz,t\n2,"Syrup, Brown",oz,False\n3,Cups,,true\n')
    with open(os.path.join(folder, "employees.csv"), "w") as f:
        f.write("id,permission,actions,changes\n1,Manager,All,None\n2,Cashier,,")
    ingr = ingest.read_export(spark, folder, "ingredients", fmt="csv")
    assert ingr.schema.simpleString() == "struct<id:bigint,name:string,unit:string,availability:boolean>"
    rows = {r.id: tuple(r) for r in ingr.collect()}
    assert rows[1] == (1, "Black Tea", "oz", True)
    assert rows[2] == (2, "Syrup, Brown", "oz", False)
    assert rows[3] == (3, "Cups", None, True)
    staff = {r.id: tuple(r) for r in ingest.read_export(spark, folder, "employees", fmt="csv").collect()}
    # The text None stays text; an empty field is NULL.
    assert staff[1] == (1, "Manager", "All", "None") and staff[2] == (2, "Cashier", None, None)
    # A missing export reads as an empty table with its schema.
    assert ingest.read_export(spark, folder, "order_voids", fmt="csv").count() == 0


def test_old_layout_and_blank_sources_become_cashier(spark):
    src = tempfile.mkdtemp(prefix="old-layout-")
    old = spark.createDataFrame(
        [(1, "2025-01-06 09:00:00", Decimal("5.00"), 2), (2, "2025-01-06 10:00:00", Decimal("6.00"), None)],
        "id bigint, order_time string, total_amount decimal(10,2), cashier bigint")
    old.withColumn("order_time", F.to_timestamp_ntz("order_time")).write.parquet(os.path.join(src, "pos_orders.parquet"))
    orders = ingest.conform_orders(Tables.load(spark, src).pos_orders)
    assert {r.order_source for r in orders.collect()} == {"cashier"}
    mixed = spark.createDataFrame([(1, None), (2, ""), (3, "Kiosk"), (4, "KIOSK ")], "id bigint, order_source string")
    got = {r.id: r.order_source for r in ingest.conform_orders(mixed).collect()}
    assert got == {1: "cashier", 2: "cashier", 3: "Kiosk", 4: "KIOSK "}


def test_optional_tables_read_empty_where_missing(spark):
    t = Tables(spark, path=tempfile.mkdtemp(prefix="empty-"), optional=True)
    assert t.order_items.count() == 0
    assert t.order_items.columns == ["id", "order_id", "quantity", "price_charged", "menu_item_id"]
