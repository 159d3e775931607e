"""Loading raw exports into typed, partitioned tables, and bulk copies to and from
a SQL database.

Raw exports are read with their declared schemas (nothing inferred), conformed to
one layout, and written as Parquet. Tables that grow with the business are
partitioned by the month of their main date, so date-bounded reports prune whole
folders; order lines take the month of their order.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.ids import checkpoint_dir
from ..operators.catalog import backfill_payments
from .schemas import FACT_TIME_COLUMNS, SCHEMAS
from .tables import Tables

MONTH = "month"

#: What the older export holds; its orders have no source.
OLDER_TABLES = ("employees", "ingredients", "inventory", "menu_items", "menu_item_ingredients", "pos_orders", "order_items")

#: CSV as databases export it: quotes are doubled, quoted texts may hold line breaks, nothing is trimmed.
CSV_FORM = {"escape": '"', "multiLine": True, "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_export(spark: SparkSession, src_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One raw export with its declared schema; a missing export reads as empty.

    CSV exports have a header row; a malformed row aborts the load. Texts keep line breaks, quotes
    and outer spaces; as a quoted text may hold line breaks, each file is read by one task, so large exports
    are best split into several files of a folder. Booleans may be spelt t/f in CSV, so they are read as text and cast.
    """
    schema = SCHEMAS[name]
    if fmt == "csv":
        text_schema = schema
        bools = [f.name for f in schema.fields if f.dataType.typeName() == "boolean"]
        if bools:
            text_schema = T.StructType([T.StructField(f.name, T.StringType()) if f.name in bools else f
                                        for f in schema.fields])
        t = Tables(spark)
        path = os.path.join(src_dir, f"{name}.csv")
        try:
            # Older exports lack the last columns: the header says which are there.
            there = spark.read.csv(path, header=True, **CSV_FORM).columns
            known = [f for f in text_schema.fields if f.name in there]
            if len(known) < len(there):
                raise ValueError(f"{path} has columns that {name} does not: {there}")
            df = spark.read.schema(T.StructType(sorted(known, key=lambda f: there.index(f.name)))).csv(
                path, header=True, mode="FAILFAST", **CSV_FORM)
            for f in text_schema.fields:
                if f.name not in there:
                    df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return t[name]
        for b in bools:
            low = F.lower(F.trim(F.col(b)))
            df = df.withColumn(b, F.when(low.isin("t", "true", "1", "yes", "y"), F.lit(True))
                               .when(low.isin("f", "false", "0", "no", "n"), F.lit(False)))
        return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return Tables(spark, path=src_dir, fmt=fmt, optional=True)[name]


def conform_orders(orders: DataFrame) -> DataFrame:
    """Give an export without ``order_source`` the column, and backfill a NULL or
    empty source to 'cashier'; every other value stays as stored."""
    if "order_source" not in orders.columns:
        orders = orders.withColumn("order_source", F.lit(None).cast("string"))
    src = F.col("order_source")
    return orders.withColumn("order_source",
                             F.when(src.isNull() | (src == ""), F.lit("cashier")).otherwise(src))


def _with_month(name: str, df: DataFrame, orders: DataFrame) -> DataFrame:
    if name in FACT_TIME_COLUMNS:
        return df.withColumn(MONTH, F.date_format(F.col(FACT_TIME_COLUMNS[name]), "yyyy-MM"))
    if name == "order_items":
        # One month for each id, so that a repeated order row does not repeat its lines.
        months = orders.groupBy(F.col("id").alias("order_id")).agg(F.date_format(F.min("order_time"), "yyyy-MM").alias(MONTH))
        return df.join(months, "order_id", "left").select(*df.columns, MONTH)
    return df


def ingest_tables(spark: SparkSession, src_dir: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Load the twelve exports, conform and backfill them, write typed tables under
    ``out_dir``, read them back and check the counts. Returns (table_name, row_count).

    Raises if a table read back differs in row count from what was loaded.
    """
    loaded = {name: read_export(spark, src_dir, name, fmt) for name in SCHEMAS}
    loaded["pos_orders"] = conform_orders(loaded["pos_orders"])
    return write_layout(loaded, out_dir)


def write_layout(loaded: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write tables in the present layout under ``out_dir``; returns (table_name, row_count).

    Tables that grow are partitioned by month. Their rows are gathered by month first, so that a month is a
    few well-filled files instead of one from each task. Rows are counted as they are written and again in what
    was written; a difference raises.
    """
    spark = loaded["pos_orders"].sparkSession
    counts = []
    for name, df in loaded.items():
        written = Observation(f"{name}-{uuid.uuid4().hex}")
        out = _with_month(name, df, loaded["pos_orders"])
        out = out.observe(written, F.count(F.lit(1)).alias("rows"))
        writer = out.hint("rebalance", MONTH).write.partitionBy(MONTH) if MONTH in out.columns else out.write
        writer.mode("overwrite").parquet(os.path.join(out_dir, name))
        want, got = written.get["rows"], read_table(spark, out_dir, name).count()
        if want != got:
            raise RuntimeError(f"{name}: loaded {want} rows but read back {got}")
        counts.append((name, got))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def read_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A table written by :func:`ingest_tables`, in its declared columns."""
    schema = SCHEMAS[name]
    df = spark.read.parquet(os.path.join(out_dir, name))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def ingest_pos_tables(spark: SparkSession, src_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest into ``out_dir``, by default a new folder under the shared checkpoint
    folder."""
    if out_dir is None:
        out_dir = os.path.join(checkpoint_dir(spark), f"ingest-{uuid.uuid4().hex}")
    return ingest_tables(spark, src_dir, out_dir)


def load_older_export(spark: SparkSession, src_dir: str, out_dir: str) -> DataFrame:
    """Load the older CSV export, seven files without order sources and payments, into the present layout.

    Every order gets the source 'cashier' and a default payment, stamped at midnight after the latest order, so that
    loading the export again gives the same tables. Writes the tables and their row counts under ``out_dir`` and returns
    one row per order with its source, its payment, and the number and total of its lines.
    """
    t = Tables(spark, {name: read_export(spark, src_dir, name, "csv") for name in OLDER_TABLES}, optional=True)
    t = t.replace(pos_orders=conform_orders(t.pos_orders))
    last = t.pos_orders.agg(F.max("order_time")).first()[0] or datetime(1970, 1, 1)
    payments = backfill_payments(t, datetime(last.year, last.month, last.day) + timedelta(days=1))
    counts = write_layout({name: t[name] for name in OLDER_TABLES} | {"order_payments": payments}, out_dir)
    counts.write.mode("overwrite").parquet(os.path.join(out_dir, "row_counts"))
    orders, lines, paid = (read_table(spark, out_dir, name) for name in ("pos_orders", "order_items", "order_payments"))
    per_order = lines.groupBy(F.col("order_id").alias("id")).agg(F.count(F.lit(1)).alias("line_count"),
                                                               F.sum(F.col("quantity") * F.col("price_charged")).alias("line_total"))
    payment = paid.select(F.col("order_id").alias("id"), "business_date", F.col("method").alias("payment_method"),
                          F.col("amount").alias("payment_amount"))
    return (orders.join(payment, "id").join(per_order, "id", "left")
            .select("id", "order_time", "total_amount", "cashier", "order_source", "business_date", "payment_method", "payment_amount",
                    F.coalesce("line_count", F.lit(0)).alias("line_count"),
                    F.coalesce("line_total", F.lit(0)).cast("decimal(38,2)").alias("line_total")))


def export_to_database(t: Tables, url: str, properties: dict | None = None, mode: str = "overwrite",
                       num_partitions: int = 8) -> None:
    """Bulk-copy every table to a SQL database over JDBC, table by table.

    Each table is written by ``num_partitions`` parallel connections in batches.
    """
    props = dict(properties or {})
    for name in SCHEMAS:
        (t[name].repartition(num_partitions).write.mode(mode)
         .option("batchsize", 10000).jdbc(url, name, properties=props))


def import_from_database(spark: SparkSession, url: str, properties: dict | None = None,
                         num_partitions: int = 8) -> Tables:
    """Read every table back over JDBC, split into ranges of its first column so
    that ``num_partitions`` connections read in parallel."""
    props = dict(properties or {})
    frames = {}
    for name, schema in SCHEMAS.items():
        key = schema.fields[0].name
        bounds = (spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {name}) b",
                                  properties=props).first())
        if bounds is None or bounds["lo"] is None:
            df = spark.read.jdbc(url, name, properties=props)
        else:
            df = spark.read.jdbc(url, name, column=key, lowerBound=int(bounds["lo"]),
                                 upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions,
                                 properties=props)
        frames[name] = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return Tables(spark, frames)
