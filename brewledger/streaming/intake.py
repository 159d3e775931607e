"""Continuous order intake: requests are placed as they arrive.

Each micro-batch is placed with the batch job's rules (validation, pricing,
dense ids, lines, payments) and written under ``batch=<id>`` in every output
table. The stream's state holds the ids of all requests so far, and nothing else of them: a
request that was placed by an earlier batch is skipped, however late its copy
arrives. The last order and line ids are stored with each batch, so no batch reads what
earlier ones placed. A replayed batch finds the state as it was and overwrites its
own folder, so a restart neither places a request twice nor skips one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.ids import next_id
from ..operators.inventory import apply_depletion, usage_per_ingredient
from ..operators.orders import OUTCOME_COLUMNS, place_orders
from ..sources.tables import Tables
from ..sources.schemas import SCHEMAS
from .feeds import Versions, start

OUTPUTS = ("outcomes", "orders", "order_items", "order_payments", "rejects", "inventory")


LAST_IDS = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("line_id", T.LongType())])


def with_new_ids(requests: DataFrame) -> DataFrame:
    """The requests, and beside them a row with only ``new_id`` for each request id that never came before.

    All copies of a new request reach the batch, which takes the first received; the state needs no more than ids.
    """
    new = requests.select("request_id").dropDuplicates(["request_id"])
    return (requests.withColumn("new_id", F.lit(None).cast("bigint"))
            .unionByName(new.select(F.col("request_id").alias("new_id")), allowMissingColumns=True))


def stream_order_intake(requests: DataFrame, t: Tables, out_dir: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Place requests continuously; ids follow arrival order (received_at, then
    request_id)."""
    spark = requests.sparkSession
    base_order = next_id(t.pos_orders)
    base_line = next_id(t.order_items)
    stock = Versions(spark, os.path.join(out_dir, "inventory"), SCHEMAS["inventory"])

    last_ids = Versions(spark, os.path.join(out_dir, "last_ids"), LAST_IDS)

    def place_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        new = batch.where("new_id IS NOT NULL").select(F.col("new_id").alias("request_id"))
        fresh = batch.where("new_id IS NULL").drop("new_id").join(new, "request_id", "left_semi")
        order_base, line_base = last_ids.latest(before=batch_id).first() or (base_order, base_line)
        result = place_orders(t, fresh, order_by=("received_at", "request_id"),
                              order_base=order_base, line_base=line_base)
        frames = {"outcomes": result.outcomes.select(*OUTCOME_COLUMNS), "orders": result.new_orders,
                  "order_items": result.new_lines, "order_payments": result.new_payments,
                  "rejects": result.rejects}
        for name, df in frames.items():
            df.write.mode("overwrite").parquet(os.path.join(out_dir, name, f"batch={batch_id}"))
        placed = spark.read.parquet(os.path.join(out_dir, "orders", f"batch={batch_id}"))
        # Stock after this batch: the previous version (or the opening stock) lowered
        # by the lines just written.
        lines = spark.read.parquet(os.path.join(out_dir, "order_items", f"batch={batch_id}"))
        last_ids.write(spark.createDataFrame([(max(order_base, next_id(placed)), max(line_base, next_id(lines)))], LAST_IDS), batch_id)
        units = lines.groupBy("menu_item_id").agg(F.sum("quantity").alias("units"))
        prior = stock.latest(before=batch_id)
        before = t.inventory if prior.isEmpty() else prior
        stock.write(apply_depletion(before, usage_per_ingredient(units, t.menu_item_ingredients)), batch_id)
        batch.unpersist()

    return start(with_new_ids(requests), place_batch, checkpoint, trigger=trigger)


def intake_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per request id placed or refused so far."""
    return spark.read.parquet(os.path.join(out_dir, "outcomes")).drop("batch").select(*OUTCOME_COLUMNS)


def intake_tables(spark: SparkSession, out_dir: str, t: Tables) -> Tables:
    """The shop's tables after everything placed so far: headers, lines and
    payments appended (a new order's payment replaces any stored one) and stock
    lowered by the new lines."""
    def read(name: str) -> DataFrame:
        return spark.read.parquet(os.path.join(out_dir, name)).drop("batch")

    new_orders, new_lines, new_pays = read("orders"), read("order_items"), read("order_payments")
    stock = Versions(spark, os.path.join(out_dir, "inventory"), SCHEMAS["inventory"]).latest()
    pays = t.order_payments.join(new_pays.select("order_id"), "order_id", "left_anti").unionByName(new_pays)
    return t.replace(pos_orders=t.pos_orders.unionByName(new_orders),
                     order_items=t.order_items.unionByName(new_lines), order_payments=pays, inventory=stock)
