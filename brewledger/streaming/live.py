"""Live reports as Structured Streaming jobs: hourly net sales, stock levels and
the register's X-report.

A void may arrive long after its order, or before it. Orders and payments are kept
on disk by id as they arrive, and looked up when their void comes; a void that comes first waits in a
small table for them. Each order adds itself to its hour, and takes itself away again once it
is voided, so the sums are exact however late a void is. The streams hold no orders in
their state.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions import rules
from ..functions.columns import MONEY, payment_kind
from ..operators import register
from ..operators.inventory import apply_depletion, stock_status, usage_per_ingredient
from .feeds import KeyedRows, Versions, start

HOURLY_SCHEMA = T.StructType([
    T.StructField("business_date", T.DateType()), T.StructField("hour", T.IntegerType()),
    T.StructField("order_count", T.LongType()), T.StructField("sales", MONEY)])


ORDER_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("business_date", T.DateType()),
    T.StructField("hour", T.IntegerType()), T.StructField("amount", MONEY)])

PAYMENT_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("business_date", T.DateType()),
    T.StructField("method", T.StringType()), T.StructField("amount", MONEY)])

VOID_SCHEMA = T.StructType([T.StructField("order_id", T.LongType())])

#: Orders, payments, voids and close actions as rows of one stream, told apart by ``what``.
_EVENT = ("what string, order_id bigint, business_date date, hour int, amount decimal(38,2), method string, seq bigint, kind string,"
          " action_time timestamp_ntz, manager_id bigint, signature string")


def _events(what: str, df: DataFrame) -> DataFrame:
    fields = T.StructType.fromDDL(_EVENT).fields
    df = df.withColumn("what", F.lit(what))
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields])


def _order_events(orders: DataFrame) -> DataFrame:
    return _events("order", orders.select(F.col("id").alias("order_id"), F.to_date("order_time").alias("business_date"),
                                          F.hour("order_time").alias("hour"), F.col("total_amount").alias("amount")))


class Voided:
    """Finds the rows that voids take back: stored ones when their void arrives, new ones whose void was there first."""

    def __init__(self, spark: SparkSession, base: str, schema: T.StructType):
        self.rows = KeyedRows(spark, f"{base}/rows", schema)
        self.waiting = Versions(spark, f"{base}/waiting", VOID_SCHEMA)

    def take(self, new: DataFrame, voids: DataFrame, batch_id: int) -> DataFrame:
        """Keep a batch's new rows and return all rows that are voided from this batch on."""
        self.rows.add(new, batch_id)
        new = new.select(*self.rows.schema.names)
        early = self.waiting.latest(before=batch_id)
        open_voids = early.unionByName(voids.select("order_id")).distinct()
        taken = new.join(open_voids, "order_id", "left_semi").unionByName(self.rows.find(voids, before=batch_id)).persist()
        self.waiting.write(open_voids.join(taken.select("order_id"), "order_id", "left_anti"), batch_id)
        return taken


# Hourly net sales

def _merge_hours(hourly: Versions, orders: DataFrame, voided: DataFrame, batch_id: int) -> None:
    """Add orders to their hours and take voided ones away."""
    def change(df: DataFrame, sign: int) -> DataFrame:
        return df.select("business_date", "hour", F.lit(sign).cast("bigint").alias("order_count"),
                         (F.col("amount") * sign).cast(MONEY).alias("sales"))
    hourly.write(hourly.latest(before=batch_id).unionByName(change(orders, 1)).unionByName(change(voided, -1))
                 .groupBy("business_date", "hour")
                 .agg(F.sum("order_count").alias("order_count"), F.sum("sales").alias("sales")), batch_id)


def stream_hourly_sales(orders: DataFrame, voids: DataFrame, out_dir: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep net order count and sales per (business date, hour) up to date."""
    spark = orders.sparkSession
    hourly = Versions(spark, f"{out_dir}/hourly", HOURLY_SCHEMA)
    voided_orders = Voided(spark, f"{out_dir}/orders", ORDER_SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        new = batch.where("what = 'order'")
        voided = voided_orders.take(new, batch.where("what = 'void'"), batch_id)
        _merge_hours(hourly, new, voided, batch_id)
        voided.unpersist()
        batch.unpersist()

    return start(_order_events(orders).unionByName(_events("void", voids)), merge, checkpoint, trigger=trigger)


def hourly_sales_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The live hourly table as readers see it: hours whose count is not 0."""
    return (Versions(spark, f"{out_dir}/hourly", HOURLY_SCHEMA).latest()
            .where(F.col("order_count") != 0).orderBy("business_date", "hour"))


# Stock levels

USAGE_SCHEMA = T.StructType([T.StructField("menu_item_id", T.LongType()), T.StructField("units", T.LongType())])


def stream_stock_levels(lines: DataFrame, out_dir: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep units sold per menu item (each exact line once, however late) up to date.

    Lines of one id are copies, so the stream's state needs one id a line. The running
    sum per item is Spark's streaming aggregation in update mode; each
    batch brings the items whose totals changed, which replace theirs in the stored
    version.
    """
    spark = lines.sparkSession
    usage = Versions(spark, f"{out_dir}/usage", USAGE_SCHEMA)
    units = lines.dropDuplicates(["id"]).groupBy("menu_item_id").agg(F.sum("quantity").alias("units"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("menu_item_id", F.col("units").cast("bigint").alias("units"))
        kept = usage.latest(before=batch_id).join(changed.select("menu_item_id"), "menu_item_id", "left_anti")
        usage.write(kept.unionByName(changed), batch_id)

    return start(units, merge, checkpoint, trigger=trigger, output_mode="update")


def stock_levels_result(spark: SparkSession, out_dir: str, inventory: DataFrame, ingredients: DataFrame,
                        links: DataFrame) -> DataFrame:
    """Opening stock less the live usage, with the low-stock flag."""
    units = Versions(spark, f"{out_dir}/usage", USAGE_SCHEMA).latest()
    depleted = apply_depletion(inventory, usage_per_ingredient(units, links))
    return stock_status(depleted, ingredients).orderBy("ingredient_id", "id")


# The register's X-report

TOTALS_SCHEMA = T.StructType([
    T.StructField("business_date", T.DateType()), T.StructField("sales", MONEY),
    T.StructField("voids", T.LongType()), T.StructField("cash_payments", MONEY),
    T.StructField("card_payments", MONEY), T.StructField("other_payments", MONEY)])

ACTIONS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("kind", T.StringType()),
    T.StructField("business_date", T.DateType()), T.StructField("action_time", T.TimestampNTZType()),
    T.StructField("manager_id", T.LongType()), T.StructField("signature", T.StringType())])


def stream_x_report(orders: DataFrame, payments: DataFrame, voids: DataFrame, actions: DataFrame,
                    out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep per-date register measures, hourly sales and the close log up to date.

    Totals keep accruing for a closed date; readers see zeros until it is reopened.
    The close log does not grow with sales, so it is kept whole and the close state
    is recomputed from it.
    """
    spark = orders.sparkSession
    totals = Versions(spark, f"{out_dir}/totals", TOTALS_SCHEMA)
    hourly = Versions(spark, f"{out_dir}/hourly", HOURLY_SCHEMA)
    log = Versions(spark, f"{out_dir}/close_log", ACTIONS_SCHEMA)

    voided_orders = Voided(spark, f"{out_dir}/orders", ORDER_SCHEMA)
    voided_payments = Voided(spark, f"{out_dir}/payments", PAYMENT_SCHEMA)
    kind = payment_kind("method")

    def change(df: DataFrame, sign: int, **measures) -> DataFrame:
        """Signed amounts per date, in the columns of the totals."""
        return df.select("business_date", *[(measures.get(f.name, F.lit(0)) * sign).cast(f.dataType).alias(f.name)
                                            for f in TOTALS_SCHEMA.fields[1:]])

    def paid(df: DataFrame, sign: int) -> DataFrame:
        return change(df, sign, **{f"{k}_payments": F.when(kind == k, F.col("amount")).otherwise(0) for k in ("cash", "card", "other")})

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        orders, voids = batch.where("what = 'order'"), batch.where("what = 'void'")
        # Payments of one order are copies, also when one comes in a later batch.
        payments = batch.where("what = 'payment'").dropDuplicates(["order_id"])
        payments = payments.join(voided_payments.rows.find(payments, before=batch_id).select("order_id"), "order_id", "left_anti").persist()
        gone_orders, gone_payments = voided_orders.take(orders, voids, batch_id), voided_payments.take(payments, voids, batch_id)
        amount = F.col("amount")
        changes = [change(orders, 1, sales=amount), change(gone_orders, -1, sales=amount), change(voids, 1, voids=F.lit(1)),
                   paid(payments, 1), paid(gone_payments, -1)]
        totals.write(reduce(DataFrame.unionByName, changes, totals.latest(before=batch_id)).where("business_date IS NOT NULL")
                     .groupBy("business_date").agg(*[F.sum(f.name).alias(f.name) for f in TOTALS_SCHEMA.fields[1:]]), batch_id)
        _merge_hours(hourly, orders, gone_orders, batch_id)
        acts = batch.where("what = 'action'").select(*[f.name for f in ACTIONS_SCHEMA.fields])
        log.write(log.latest(before=batch_id).unionByName(acts), batch_id)
        for df in (payments, gone_orders, gone_payments, batch):
            df.unpersist()

    closes = actions.where(F.col("kind").isin("close_day", "reopen_day"))
    events = [_events("payment", payments), _events("void", voids), _events("action", closes)]
    return start(reduce(DataFrame.unionByName, events, _order_events(orders)), merge, checkpoint, trigger=trigger)


def x_report_result(spark: SparkSession, out_dir: str, signature: str = rules.DEFAULT_SIGNATURE,
                    tax_rate: Decimal = rules.TAX_RATE) -> DataFrame:
    """The live close preview per date, with the same columns and rules as the
    batch z_preview."""
    measures = Versions(spark, f"{out_dir}/totals", TOTALS_SCHEMA).latest()
    hourly = (Versions(spark, f"{out_dir}/hourly", HOURLY_SCHEMA).latest()
              .where(F.col("order_count") != 0))
    actions = Versions(spark, f"{out_dir}/close_log", ACTIONS_SCHEMA).latest()
    state = register.close_state(actions)
    dates = measures.select("business_date").union(state.select("business_date")).distinct()
    status = (dates.join(state, "business_date", "left")
              .select("business_date", F.coalesce("closed", F.lit(False)).alias("closed"), "closed_at", "signature"))
    totals = register.finish_totals(dates.join(measures, "business_date", "left"), tax_rate)
    return register.z_preview_of(register.assemble_x_report(status, totals, hourly), signature)
