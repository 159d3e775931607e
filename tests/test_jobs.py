"""Jobs write only what changed; overlaying their output on the input gives the
same tables as applying the change in full."""

from __future__ import annotations

import os
import tempfile

from brewledger.operators import catalog, orders
from brewledger.plans import jobs
from brewledger.sources.tables import Tables

from .conftest import data_root


def _same(a, b):
    return sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_placed_orders_overlay_equals_full_tables(spark):
    t = Tables.load(spark, os.path.join(data_root(), "sf0.001"))
    out = tempfile.mkdtemp(prefix="job-")
    outcomes = jobs.place_orders(t, out)
    full = orders.place_orders(t)
    new = jobs.after(t, out)
    assert _same(outcomes, full.outcomes)
    for name, df in (("pos_orders", full.orders), ("order_items", full.order_items),
                     ("order_payments", full.order_payments), ("inventory", full.inventory)):
        assert _same(new[name], df), name
    # The appended headers hold only the new orders.
    appended = spark.read.parquet(os.path.join(out, "append", "pos_orders.parquet"))
    assert appended.count() == full.new_orders.count()


def test_staff_delete_overlay_equals_full_tables(spark):
    t = Tables.load(spark, os.path.join(data_root(), "odd"))
    out = tempfile.mkdtemp(prefix="job-")
    jobs.delete_employees(t, out)
    full = catalog.remove_staff(t)
    new = jobs.after(t, out)
    assert _same(new.pos_orders, full.orders)
    assert _same(new.order_voids, full.order_voids)
    assert _same(new.employees, full.employees)


def test_void_overlay_appends_accepted_voids(spark):
    t = Tables.load(spark, os.path.join(data_root(), "sf0.01"))
    out = tempfile.mkdtemp(prefix="job-")
    outcome = jobs.void_orders(t, out)
    accepted = outcome.where("status = 'accepted'").count()
    assert jobs.after(t, out).order_voids.count() == t.order_voids.count() + accepted
