"""Intermediate results in the checkpoint folder that every executor shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ..functions.ids import checkpoint_dir


def stored(df: DataFrame, *partition_by: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back.

    Later jobs read the files, so a lost executor costs a re-read and never a
    recomputation; Spark also knows the table's size from its files.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/stored-{uuid.uuid4().hex}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
