"""Consecutive ids and running values over a global order.

A global ``row_number()`` pulls every row into one task. Large inputs are instead
range-partitioned and sorted by the ordering key, each row's position inside its
partition is read from ``monotonically_increasing_id`` (partition index in the
upper bits, record number in the lower 33), the result is checkpointed so that the
positions are fixed even if tasks are re-run, and a small table of per-partition
counts gives each partition its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; lineage is cut there."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if conf:
            spark.sparkContext.setCheckpointDir(conf)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a folder every executor shares")
    return path


def assign_dense_ids(df: DataFrame, order_by: Sequence[str | Column], start: int | Column,
                     id_col: str = "id") -> DataFrame:
    """Number the rows start + 1, start + 2, ... in ``order_by`` order.

    ``order_by`` must order the rows totally (end it with a unique key). ``start``
    is an int or a column already present on ``df``.
    """
    base = F.lit(start) if isinstance(start, int) else start
    spark = df.sparkSession
    checkpoint_dir(spark)
    ordered = (df.orderBy(*order_by)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the sort: a size bounded by the partition count.
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = (ordered.join(F.broadcast(offsets), "_pid")
                .withColumn(id_col, (base + F.col("_off")
                                     + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1).cast("bigint")))
    return numbered.drop("_pid", "_mid", "_off")


def running_before(df: DataFrame, order_by: Sequence[str | Column],
                   sums: dict[str, Column] | None = None,
                   maxes: dict[str, Column] | None = None) -> DataFrame:
    """Add, per row, the sum and the maximum of expressions over all rows strictly
    before it in ``order_by`` order (a total order), without a global window.

    Rows are range-sorted and checkpointed; each partition computes its own running
    values (a window over one partition of the sort), and a table of per-partition
    totals, one row per partition, supplies the offsets. Sums start at 0, maxima at
    NULL (nothing before).
    """
    sums = dict(sums or {})
    maxes = dict(maxes or {})
    checkpoint_dir(df.sparkSession)
    exprs = {f"_s_{n}": e for n, e in sums.items()} | {f"_m_{n}": e for n, e in maxes.items()}
    ordered = (df.select("*", *[e.alias(n) for n, e in exprs.items()]).orderBy(*order_by)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    inside = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    local = ordered.select("*", *[F.sum(f"_s_{n}").over(inside).alias(f"_ls_{n}") for n in sums],
                           *[F.max(f"_m_{n}").over(inside).alias(f"_lm_{n}") for n in maxes])
    parts = ordered.groupBy("_pid").agg(*[F.sum(f"_s_{n}").alias(f"_ps_{n}") for n in sums],
                                        *[F.max(f"_m_{n}").alias(f"_pm_{n}") for n in maxes],
                                        F.count(F.lit(1)).alias("_pn"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the sort: bounded by the partition count.
    offsets = parts.select("_pid", *[F.sum(f"_ps_{n}").over(earlier).alias(f"_os_{n}") for n in sums],
                           *[F.max(f"_pm_{n}").over(earlier).alias(f"_om_{n}") for n in maxes])
    out = local.join(F.broadcast(offsets), "_pid")
    for n in sums:
        out = out.withColumn(n, F.coalesce(F.col(f"_os_{n}"), F.lit(0)) + F.coalesce(F.col(f"_ls_{n}"), F.lit(0)))
    for n in maxes:
        out = out.withColumn(n, F.greatest(F.col(f"_om_{n}"), F.col(f"_lm_{n}")))
    helper = [c for c in out.columns if c.startswith(("_s_", "_m_", "_ls_", "_lm_", "_os_", "_om_"))]
    return out.drop("_pid", "_mid", *helper)


def next_id(df: DataFrame, key: str = "id") -> int:
    """The largest value of ``key`` (0 for an empty table): one aggregate row."""
    row = df.agg(F.max(key).alias("m")).first()
    return int(row["m"]) if row is not None and row["m"] is not None else 0
