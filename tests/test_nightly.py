"""Laws of the nightly run: closes, placed orders, versions and failed runs."""

from __future__ import annotations

import os
from collections import Counter
from decimal import Decimal

import pytest

from brewledger.operators import register
from brewledger.plans import jobs, nightly, reports
from brewledger.sources.tables import Tables


@pytest.fixture(scope="module")
def night(spark, sf0001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("nightly"))
    t = Tables.load(spark, sf0001)
    return t, root, nightly.run_nightly_batch(t, root).collect()


def test_placed_orders_add_up_and_closes_keep_their_sales(spark, night):
    t, root, rows = night
    version, folders = nightly.latest_version(t, root)
    assert version == 1 and len(folders) == 2
    placed, managed = (os.path.join(root, f) for f in folders)
    outcomes = spark.read.parquet(f"{placed}/outcomes.parquet").groupBy("status").count().collect()
    assert sum(r.placed_orders for r in rows) == dict(outcomes)["accepted"] > 0
    dates = [r.business_date for r in rows]
    assert len(set(dates)) == len(dates) and None not in dates
    # What was voided after a date's last close is all that parts its stored sales from its sales now.
    log = spark.read.parquet(f"{managed}/outcomes").where("status = 'accepted'").collect()
    date_of = {r.seq: r.business_date for r in t.manager_actions.collect()}
    last = {}
    for r in log:
        if r.kind == "close_day":
            last[date_of[r.seq]] = max(r.seq, last.get(date_of[r.seq], 0))
    final = nightly.current_tables(t, root)
    orders = {r.id: (r.order_time.date(), r.total_amount) for r in final.pos_orders.collect()}
    later = Counter()
    for r in log:
        if r.kind == "void_order":
            day, amount = orders[r.target_id]
            if day in last and r.seq > last[day]:
                later[day] += amount
    assert {r.business_date for r in rows if r.closed_sales is not None} == set(last)
    assert sum(later.values()) > 0
    for r in rows:
        if r.closed_sales is not None:
            assert r.closed_sales - r.sales == later.get(r.business_date, Decimal(0)), r


def test_a_failed_run_leaves_the_version_before(spark, night, monkeypatch):
    t, root, _ = night
    before = nightly.latest_version(t, root)
    orders = nightly.current_tables(t, root).pos_orders.count()

    def stop(*_):
        raise RuntimeError("stopped before the report")
    monkeypatch.setattr(jobs, "dashboard_report", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        nightly.run_nightly_batch(t, root)
    assert nightly.latest_version(t, root) == before
    assert nightly.current_tables(t, root).pos_orders.count() == orders


def test_the_same_input_gives_the_same_result(spark, night, tmp_path):
    t, _, rows = night
    assert nightly.run_nightly_batch(t, str(tmp_path)).collect() == rows


def test_closed_days_and_net_sales_are_summed_once(spark, sf0001, monkeypatch):
    t = Tables.load(spark, sf0001)
    state = jobs.once(register.apply_day_closes(t))
    _, archive = jobs.register_after_closes(t, state)
    assert not [f for f in archive.inputFiles() if "pos_orders" in f or "order_payments" in f]
    assert archive.count() > 0
    key = ["id", "business_date", "sales", "voids", "total_cash"]
    assert sorted(archive.select(key).collect()) == sorted(register.close_archive(t).select(key).collect())
    summed = []
    net_units = reports.dashboard.net_units
    monkeypatch.setattr(reports.dashboard, "net_units", lambda t: summed.append(1) or net_units(t))
    assert len(reports.dashboard_report(t).collect()) == len(summed) == 1
