"""Repeated order lines are dropped in as many tasks as the session asks for, however well the files compress."""

from __future__ import annotations

import pytest

from brewledger.operators import common
from brewledger.sources.tables import Tables


@pytest.fixture
def shop(spark):
    lines = [(1, 1, 2, "3.00", 7), (1, 1, 2, "3.00", 7), (2, 1, 1, "4.00", 8), (3, 2, 5, "1.00", 7), (4, None, 1, "1.00", 7), (5, 9, 1, "1.00", 7)]
    items = spark.createDataFrame(lines, "id bigint, order_id bigint, quantity int, price_charged string, menu_item_id bigint")
    orders = spark.createDataFrame([(1,), (2,), (None,)], "id bigint").selectExpr(
        "id", "timestamp_ntz'2025-01-01 10:00:00' AS order_time", "1.00BD AS total_amount", "1L AS cashier", "'kiosk' AS order_source")
    voids = spark.createDataFrame([(2,), (None,)], "order_id bigint")
    return Tables(spark, {"order_items": items.withColumn("price_charged", items.price_charged.cast("decimal(8,2)")),
                          "pos_orders": orders, "order_voids": voids})


def dealt_to_all_tasks(df) -> bool:
    return df.rdd.getNumPartitions() == int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def test_net_lines(shop):
    lines = common.net_lines(shop)
    assert sorted(r.id for r in lines.collect()) == [1, 2]
    assert dealt_to_all_tasks(lines)


def test_distinct_lines(shop):
    lines = common.distinct_lines(shop)
    assert sorted(r.id for r in lines.collect()) == [1, 2, 3, 4, 5]
    assert dealt_to_all_tasks(lines)


def test_order_totals(shop):
    """Without broadcasts, as with many orders."""
    limit = shop.spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    shop.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        totals = common.order_totals(shop)
        assert {r.order_id: int(r.order_total) for r in totals.collect()} == {1: 10, 2: 5}
        assert dealt_to_all_tasks(totals)
    finally:
        shop.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
