"""The shop's nightly run, and versions of its tables that become visible together.

Each run writes into a folder of its own under ``root``. Only when everything is written is the
folder entered in the list of versions, by one small file; until then readers see the version before. A run that fails
or is stopped leaves that version in place and can simply be started again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import register
from ..sources.tables import Tables
from . import changes, jobs

#: The list of versions: each has its number and the folders laid over the base tables, oldest first.
VERSION = "version bigint, folders array<string>"


def latest_version(t: Tables, root: str) -> tuple[int, list[str]]:
    """Number and folders of the newest complete version under ``root``; 0 and none before the first."""
    try:
        row = t.spark.read.schema(VERSION).parquet(os.path.join(root, "versions")).orderBy(F.desc("version")).first()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        row = None
    return (row.version, row.folders) if row else (0, [])


def current_tables(t: Tables, root: str) -> Tables:
    """The base tables ``t`` as the newest complete version has them."""
    for folder in latest_version(t, root)[1]:
        t = jobs.after(t, os.path.join(root, folder))
    return t


def publish(t: Tables, root: str, folders: list[str]) -> int:
    """Make the output in ``folders`` (under ``root``) part of the tables: one row in one file."""
    version, before = latest_version(t, root)
    row = t.spark.createDataFrame([(version + 1, before + folders)], VERSION)
    row.coalesce(1).write.mode("append").parquet(os.path.join(root, "versions"))
    return version + 1


def run_nightly_batch(t: Tables, root: str) -> DataFrame:
    """Place all waiting order requests, apply the manager log to the tables that leaves, and report every date.

    ``t`` holds the base tables and the night's requests and log; earlier versions under ``root`` are laid over it.
    Writes the changed tables, refused requests and actions with their reasons, the close archive and the dashboard,
    then publishes them as one version. Returns one row per business date: requests placed in this run, the
    register's totals, whether the date is closed, and the sales stored at its last close, which a reopening keeps.
    """
    run = f"run-{uuid.uuid4().hex}"
    placed, managed = f"{run}/placed", f"{run}/managed"
    before = current_tables(t, root)
    jobs.place_orders(before, os.path.join(root, placed))
    with_orders = jobs.after(before, os.path.join(root, placed))
    result = changes.apply_manager_changes(with_orders)
    changes.write_manager_changes(result, with_orders, os.path.join(root, managed))
    outcomes = t.spark.read.parquet(os.path.join(root, managed, "outcomes"))
    jobs.write_tables(os.path.join(root, managed), {"rejects": outcomes.where("status <> 'accepted'")})
    final = jobs.after(with_orders, os.path.join(root, managed))
    jobs.dashboard_report(final, os.path.join(root, run))
    new_orders = t.spark.read.parquet(os.path.join(root, placed, "append", "pos_orders.parquet"))
    jobs.write_tables(os.path.join(root, run), {"dates": report_dates(final, new_orders)})
    publish(t, root, [placed, managed])
    return t.spark.read.parquet(os.path.join(root, run, "dates.parquet")).orderBy("business_date")


def report_dates(t: Tables, new_orders: DataFrame) -> DataFrame:
    """Register totals and close state of every date, with the number of ``new_orders`` on it."""
    placed = new_orders.groupBy(F.to_date("order_time").alias("business_date")).agg(F.count(F.lit(1)).alias("placed_orders"))
    measures = ["sales", "voids", "cash_payments", "card_payments", "other_payments", "tax", "total_cash"]
    totals = register.daily_totals(t).select("business_date", *measures)
    stored = t["report_daily_totals"].select("business_date", F.col("sales").alias("closed_sales"))
    zero = [F.coalesce(m, F.lit(0)).cast("bigint" if m == "voids" else "decimal(12,2)").alias(m) for m in measures]
    return (register.close_status(t).where("business_date IS NOT NULL").select("business_date", "closed")
            .join(placed, "business_date", "left").join(totals, "business_date", "left").join(stored, "business_date", "left")
            .select("business_date", F.coalesce("placed_orders", F.lit(0)).alias("placed_orders"), *zero, "closed", "closed_sales"))
