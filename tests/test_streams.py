"""Live reports end equal to their batch counterparts, over several micro-batches,
after a stop and a restart from the checkpoint, and with voids that arrive before
or long after their orders."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from brewledger.operators import orders as batch_orders
from brewledger.operators import register
from brewledger.operators.inventory import stock_levels_after_sales
from brewledger.sources.schemas import SCHEMAS
from brewledger.sources.tables import Tables
from brewledger.streaming import intake, live
from brewledger.streaming.feeds import KeyedRows, Versions, table_stream

from .compare import same_rows


def _chunks(spark, data_dir, name, key, parts, work):
    """Split a table into ``parts`` Parquet files ordered by ``key``."""
    src = os.path.join(work, f"all-{name}")
    (spark.read.schema(SCHEMAS[name]).parquet(os.path.join(data_dir, f"{name}.parquet"))
     .repartitionByRange(parts, key).write.parquet(src))
    return sorted(glob.glob(os.path.join(src, "part-*.parquet")))


_landed = [0]


def _feed(files, dest, prefix=""):
    """Land files in a feed folder one after another; the file source takes them in
    modification-time order, so each gets a later time than the one before."""
    os.makedirs(dest, exist_ok=True)
    for f in files:
        target = os.path.join(dest, prefix + os.path.basename(f))
        shutil.copy(f, target)
        _landed[0] += 1
        stamp = 1_700_000_000 + _landed[0]
        os.utime(target, (stamp, stamp))


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="stream-test-", dir="/tmp")


@pytest.fixture(scope="module")
def small(sf0001):
    return sf0001


def test_hourly_sales_stream_equals_batch_after_restart(spark, small, work):
    order_files = _chunks(spark, small, "pos_orders", "id", 4, work)
    void_files = _chunks(spark, small, "order_voids", "order_id", 2, work)
    feed_o, feed_v = os.path.join(work, "o"), os.path.join(work, "v")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    # Every void arrives before most orders, so most pairs complete on the order side.
    _feed(void_files, feed_v)
    _feed(order_files[:2], feed_o)
    run = lambda: live.stream_hourly_sales(
        table_stream(spark, feed_o, "pos_orders", max_files_per_trigger=1),
        table_stream(spark, feed_v, "order_voids", max_files_per_trigger=1), out, ckpt)
    run().awaitTermination()
    _feed(order_files[2:], feed_o)
    run().awaitTermination()
    got = live.hourly_sales_result(spark, out).collect()
    want = register.daily_hourly_sales(Tables.load(spark, small)).collect()
    ok, why = same_rows(got, want)
    assert ok, why


def test_hourly_sales_late_void(spark, small, work):
    order_files = _chunks(spark, small, "pos_orders", "id", 2, work)
    void_files = _chunks(spark, small, "order_voids", "order_id", 1, work)
    feed_o, feed_v = os.path.join(work, "o"), os.path.join(work, "v")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    _feed(order_files, feed_o)
    os.makedirs(feed_v)
    run = lambda: live.stream_hourly_sales(
        table_stream(spark, feed_o, "pos_orders"), table_stream(spark, feed_v, "order_voids"), out, ckpt)
    run().awaitTermination()
    before = {(r.business_date, r.hour): r.order_count for r in live.hourly_sales_result(spark, out).collect()}
    _feed(void_files, feed_v)
    run().awaitTermination()
    got = live.hourly_sales_result(spark, out).collect()
    want = register.daily_hourly_sales(Tables.load(spark, small)).collect()
    ok, why = same_rows(got, want)
    assert ok, why
    assert sum(before.values()) > sum(r.order_count for r in got)


def test_stock_stream_equals_batch_after_restart(spark, small, work):
    files = _chunks(spark, small, "order_items", "id", 4, work)
    feed, out, ckpt = os.path.join(work, "l"), os.path.join(work, "out"), os.path.join(work, "ckpt")
    t = Tables.load(spark, small)
    # Feed a repeated chunk as well: exact repeats must count once however late.
    _feed(files[:2], feed)
    run = lambda: live.stream_stock_levels(
        table_stream(spark, feed, "order_items", max_files_per_trigger=1), out, ckpt)
    run().awaitTermination()
    _feed(files[2:], feed)
    _feed(files[:1], feed, prefix="again-")
    run().awaitTermination()
    got = live.stock_levels_result(spark, out, t.inventory, t.ingredients, t.menu_item_ingredients).collect()
    want = stock_levels_after_sales(t).collect()
    ok, why = same_rows(got, want)
    assert ok, why


def test_x_report_stream_equals_batch_after_restart(spark, small, work):
    t = Tables.load(spark, small)
    names = [("pos_orders", "id"), ("order_payments", "order_id"), ("order_voids", "order_id"),
             ("manager_actions", "seq")]
    files = {n: _chunks(spark, small, n, k, 3, work) for n, k in names}
    feeds = {n: os.path.join(work, n) for n, _ in names}
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    for n, _ in names:
        _feed(files[n][:1], feeds[n])

    def run():
        streams = [table_stream(spark, feeds[n], n, max_files_per_trigger=1) for n, _ in names]
        return live.stream_x_report(*streams, out, ckpt)

    run().awaitTermination()
    for n, _ in names:
        _feed(files[n][1:], feeds[n])
    run().awaitTermination()
    got = live.x_report_result(spark, out).collect()
    want = register.z_preview(t).collect()
    ok, why = same_rows(got, want)
    assert ok, why


def test_order_intake_stream_matches_batch_placement(spark, small, work):
    t = Tables.load(spark, small)
    files = _chunks(spark, small, "order_requests", "received_at", 4, work)
    feed, out, ckpt = os.path.join(work, "r"), os.path.join(work, "out"), os.path.join(work, "ckpt")
    _feed(files[:2], feed)
    run = lambda: intake.stream_order_intake(
        table_stream(spark, feed, "order_requests", max_files_per_trigger=1), t, out, ckpt)
    run().awaitTermination()
    _feed(files[2:], feed)
    # A copy of an early file delivered again must be ignored.
    _feed(files[:1], feed, prefix="again-")
    run().awaitTermination()
    got = intake.intake_result(spark, out)
    want = batch_orders.place_orders(t).outcomes
    cols = [c for c in got.columns if c != "order_id"]
    ok, why = same_rows(got.select(*cols).collect(), want.select(*cols).collect())
    assert ok, why
    # Stock after the stream equals stock after placing the whole feed at once.
    stock = intake.intake_tables(spark, out, t).inventory
    assert sorted(map(tuple, stock.collect())) == sorted(map(tuple, batch_orders.place_orders(t).inventory.collect()))
    # Ids are dense and follow arrival order.
    reqs = batch_orders.collapse_requests(t.order_requests).select("request_id", "received_at")
    accepted = got.where(F.col("status") == "accepted").join(reqs, "request_id")
    rows = accepted.orderBy("received_at", "request_id").collect()
    start = t.pos_orders.agg(F.max("id")).first()[0]
    assert [r.order_id for r in rows] == list(range(start + 1, start + 1 + len(rows)))


def test_old_versions_go_and_replays_read_the_one_before(spark, work):
    schema = SCHEMAS["menu_item_ingredients"]
    versions = Versions(spark, os.path.join(work, "v"), schema, keep=2)
    assert versions.latest(before=0).isEmpty() and versions.latest().isEmpty()
    for i in range(4):
        versions.write(spark.createDataFrame([(i, i, i)], schema), i)
    assert sorted(os.listdir(os.path.join(work, "v"))) == ["version=2", "version=3"]
    assert versions.latest().first().id == 3 and versions.latest(before=3).first().id == 2
    # Another object, as after a restart, leaves what it did not write.
    Versions(spark, os.path.join(work, "v"), schema, keep=1).write(spark.createDataFrame([(9, 9, 9)], schema), 4)
    assert len(os.listdir(os.path.join(work, "v"))) == 3


def test_rows_are_found_by_id_in_earlier_batches_only(spark, work):
    schema = SCHEMAS["menu_item_ingredients"]
    rows = KeyedRows(spark, os.path.join(work, "k"), schema)
    ids = [1, 2, 5_000_000, -3, 2**62]
    keys = spark.createDataFrame([(i,) for i in ids + [77]], "id bigint")
    assert rows.find(keys, before=3).isEmpty()
    for batch_id in (0, 1, 1):
        rows.add(spark.createDataFrame([(i, batch_id, 0) for i in ids], schema), batch_id)
    assert sorted(r.id for r in rows.find(keys, before=1).collect()) == sorted(ids)
    assert rows.find(keys, before=2).count() == 2 * len(ids)
    assert [r.id for r in rows.find(keys.where("id = 5000000"), before=1).collect()] == [5_000_000]
