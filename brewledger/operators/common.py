"""Building blocks shared by the reports: de-duplicated lines, active orders and
per-order line totals.

Order lines are the largest table. They are dealt to ``spark.sql.shuffle.partitions``
tasks before they are de-duplicated: a task then remembers only its share of the lines,
not all lines of a well-compressed file block. Joins to orders and sums per order reuse
the partitioning by ``order_id``; sums per order or per item are combined map-side before they are
shuffled, so a key holding a large share of the lines never lands whole in one
task, and the join to the headers meets one row per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import MONEY
from ..sources.tables import Tables


def _dealt_lines(t: Tables, *by: str) -> DataFrame:
    """Order lines in ``spark.sql.shuffle.partitions`` parts by the columns ``by``.

    The number is given so that adaptive execution does not merge the parts into larger ones.
    """
    return t.order_items.repartition(int(t.spark.conf.get("spark.sql.shuffle.partitions")), *by)


def distinct_lines(t: Tables) -> DataFrame:
    """Order lines with an exactly repeated row counted once."""
    return _dealt_lines(t, *t.order_items.columns).dropDuplicates()


def order_lines(t: Tables) -> DataFrame:
    """The distinct lines that name an order, those of one order in one task."""
    return _dealt_lines(t, "order_id").where("order_id IS NOT NULL").dropDuplicates()


def line_amount() -> F.Column:
    return F.col("quantity") * F.col("price_charged")


def active_orders(t: Tables) -> DataFrame:
    """Headers of orders without a void row: the basis of every net figure."""
    voids = t.order_voids.select(F.col("order_id").alias("id"))
    return t.pos_orders.join(voids, "id", "left_anti")


def voided_flag(t: Tables) -> DataFrame:
    """Every header with ``voided`` telling whether a void row exists for it."""
    voids = t.order_voids.select(F.col("order_id").alias("id")).distinct().withColumn("voided", F.lit(True))
    return (t.pos_orders.join(voids, "id", "left")
            .withColumn("voided", F.coalesce(F.col("voided"), F.lit(False))))


def order_totals(t: Tables) -> DataFrame:
    """Line-basis total of every order that has lines (gross).

    Lines of unknown orders drop out; orders without lines are absent.
    """
    per_order = (order_lines(t)
                 .groupBy("order_id")
                 .agg(F.sum(line_amount()).alias("order_total")))
    headers = t.pos_orders.select(F.col("id").alias("order_id"), "order_time", "cashier")
    return (per_order.join(headers, "order_id")
            .select("order_id", "order_time", "cashier",
                    F.col("order_total").cast(MONEY).alias("order_total")))


def net_lines(t: Tables) -> DataFrame:
    """Distinct lines of orders that exist and are not voided."""
    active = active_orders(t).select(F.col("id").alias("order_id"))
    return order_lines(t).join(active, "order_id", "left_semi")


def units_per_item(t: Tables) -> DataFrame:
    """Units sold per menu item over all distinct lines (gross, orders ignored).

    Summed map-side before the shuffle, so a best seller holding a large share of
    the lines adds one partial row per task, not one row per line.
    """
    return (distinct_lines(t).groupBy("menu_item_id")
            .agg(F.sum("quantity").alias("units")))
