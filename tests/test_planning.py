"""Laws of the planning reports: the forecast's error and what it may know, and pairs worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from brewledger.operators import planning
from brewledger.sources.tables import Tables

from .compare import table


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_forecast_is_no_worse_than_last_weeks_counts(spark, request, folder):
    t = Tables.load(spark, request.getfixturevalue(folder))
    rows = {(r.business_date, r.hour): r for r in planning.forecast_hourly_orders(t).collect()}
    counts = {(r.business_date, r.hour): r.order_count for r in planning.daily_hourly_sales(t).collect()}
    last = max(d for d, _ in counts)
    start = last - dt.timedelta(days=27)
    assert sorted(rows) == [(start + dt.timedelta(days=i), h) for i in range(35) for h in range(24)]
    assert all(r.forecast >= 0 and (r.actual is None) == (r.business_date > last) for r in rows.values())
    error = naive = 0.0
    for (day, hour), r in rows.items():
        if day <= last:
            assert r.actual == counts.get((day, hour), 0)
            error += abs(r.forecast - r.actual)
            before = start - dt.timedelta(days=7) + dt.timedelta(days=(day - start).days % 7)
            naive += abs(counts.get((before, hour), 0) - r.actual)
    assert error <= naive


def test_later_orders_change_no_tested_forecast(spark, sf0001):
    t = Tables.load(spark, sf0001)
    want = planning.forecast_hourly_orders(t).collect()
    start, last = want[0].business_date, want[27 * 24].business_date
    # Every later order moved to the last evening.
    moved = t.pos_orders.withColumn("order_time", F.when(F.to_date("order_time") >= F.lit(start), F.lit(dt.datetime.combine(
        last, dt.time(22))).cast("timestamp_ntz")).otherwise(F.col("order_time")))
    got = planning.forecast_hourly_orders(t.replace(pos_orders=moved)).collect()
    assert [(r.business_date, r.hour, r.forecast) for r in got[:28 * 24]] == [(r.business_date, r.hour, r.forecast) for r in want[:28 * 24]]


def test_forecast_of_a_short_history(spark):
    orders = table(spark, "pos_orders", [(1, dt.datetime(2025, 1, 6, 9, 30), 5, None, None), (2, dt.datetime(2025, 1, 6, 9, 31), 5, None, None)])
    t = Tables(spark, {"pos_orders": orders})
    rows = {(r.business_date, r.hour): r for r in planning.forecast_hourly_orders(t).collect()}
    assert len(rows) == 35 * 24 and rows[dt.date(2024, 12, 10), 0].actual == 0
    assert rows[dt.date(2025, 1, 13), 9].forecast == 2 and rows[dt.date(2025, 1, 6), 9].actual == 2
    assert planning.forecast_hourly_orders(t.replace(pos_orders=orders.limit(0))).count() == 0


def test_pairs_worked_out_by_hand(spark):
    when = dt.datetime(2025, 1, 6)
    t = Tables(spark, {
        "pos_orders": table(spark, "pos_orders", [(i, when, 5, None, None) for i in (1, 2, 3, 4)]),
        "order_voids": table(spark, "order_voids", [(4, when.date(), when, None)]),
        "menu_items": table(spark, "menu_items", [(i, n, 1, True) for i, n in ((1, "Tea"), (2, "Tea"), (3, "Slush"))]),
        # Item 1 twice in order 1, an unknown item 9, no units of item 3 in order 2, a voided and a missing order.
        "order_items": table(spark, "order_items", [(1, 1, 1, 1, 1), (2, 1, 2, 1, 1), (3, 1, 1, 1, 2), (4, 1, 1, 1, 9), (5, 2, 0, 1, 3),
                                                    (6, 2, 1, 1, 1), (7, 3, 1, 1, 3), (8, 4, 1, 1, 2), (9, 4, 1, 1, 3), (10, 5, 1, 1, 2)])})
    assert [tuple(r) for r in planning.items_bought_together(t).collect()] == [(1, 2, "Tea", "Tea", 1, 3 * 1 / (2 * 1))]
