"""Stream sources and versioned result tables for the live reports.

A live report is a streaming query whose ``foreachBatch`` sink folds the
micro-batch's changes into a small result table. Each batch writes a complete new
version of that table under ``version=<batch id>``, computed from the latest version
before it. A batch replayed after a failure recomputes and overwrites its own
version, and readers take the newest version, so a restart from the checkpoint
neither loses nor double-counts anything.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..sources.schemas import SCHEMAS


def table_stream(spark: SparkSession, path: str, name: str, named: bool = False,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table read as a stream with its declared schema.

    ``path`` is a folder of Parquet files of the table, or (``named``) the folder holding
    ``<name>.parquet``, a file or a folder of files. New files are picked up as they land.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern the name may stand for a single file, which a stream does not take as its path.
    return reader.parquet(os.path.join(path, f"{name}.parque[t]") if named else path)


def _read_if_there(spark: SparkSession, schema: T.StructType, *paths: str, base: str | None = None) -> DataFrame | None:
    reader = spark.read.schema(schema)
    try:
        return (reader.option("basePath", base) if base else reader).parquet(*paths)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


class Versions:
    """A result table kept as one full version per micro-batch.

    A batch reads the version that the batch before it wrote. Versions that this object wrote are removed once
    ``keep`` newer ones are there, so readers have that many batches' time to finish.
    """

    def __init__(self, spark: SparkSession, base: str, schema: T.StructType, keep: int = 5):
        self.spark = spark
        self.base = base
        self.schema = schema
        self.keep = keep
        self._written: list[int] = []

    def _path(self, version: int) -> str:
        return os.path.join(self.base, f"version={version}")

    def latest(self, before: int | None = None) -> DataFrame:
        """The newest version older than ``before`` (any version if None); empty if none."""
        if before:
            previous = _read_if_there(self.spark, self.schema, self._path(before - 1))
            if previous is not None:
                return previous
        with_version = T.StructType([*self.schema.fields, T.StructField("version", T.LongType())])
        every = None if before == 0 else _read_if_there(self.spark, with_version, self.base)
        if every is not None:
            older = every if before is None else every.where(F.col("version") < before)
            top = older.agg(F.max("version").alias("v")).first()["v"]
            if top is not None:
                return self.spark.read.schema(self.schema).parquet(self._path(top))
        return self.spark.createDataFrame([], self.schema)

    def write(self, df: DataFrame, version: int) -> None:
        (df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
         .write.mode("overwrite").parquet(self._path(version)))
        self._written.append(version)
        while len(self._written) > self.keep:
            old = self.spark._jvm.org.apache.hadoop.fs.Path(self._path(self._written.pop(0)))
            old.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(old, True)


class KeyedRows:
    """Rows that a stream has seen, kept on disk by the range that their first column's id falls in.

    A look-up reads only the ranges of the ids asked for. Ids that grow with time have few ranges a batch; the number
    of folders is bounded for any ids.
    """

    WIDTH, FOLDERS = 1 << 20, 4096

    def __init__(self, spark: SparkSession, base: str, schema: T.StructType):
        self.spark = spark
        self.base = base
        self.schema = schema
        self.key = schema.fields[0].name

    def _range(self) -> F.Column:
        return F.pmod(F.floor(F.col(self.key) / self.WIDTH), F.lit(self.FOLDERS)).cast("int")

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Keep a batch's rows; the same batch again replaces its own."""
        (rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
         .withColumn("ids", self._range()).withColumn("batch", F.lit(batch_id).cast("bigint")).repartition("ids")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ids", "batch").parquet(self.base))

    def find(self, keys: DataFrame, before: int) -> DataFrame:
        """The rows of batches older than ``before`` whose key is among ``keys``."""
        ranges = sorted(r[0] for r in keys.select(self._range()).distinct().collect() if r[0] is not None)
        schema = T.StructType([*self.schema.fields, T.StructField("ids", T.IntegerType()), T.StructField("batch", T.LongType())])
        found = None
        if ranges and before > 0:
            found = _read_if_there(self.spark, schema, f"{self.base}/ids={{{','.join(map(str, ranges))}}}", base=self.base)
        if found is None:
            return self.spark.createDataFrame([], self.schema)
        return (found.where(F.col("batch") < before).join(keys.select(self.key).distinct(), self.key, "left_semi")
                .select(*self.schema.names))


def start(df: DataFrame, sink, checkpoint: str, query_name: str | None = None,
          trigger: dict | None = None, output_mode: str = "append") -> StreamingQuery:
    """Start a stream into a ``foreachBatch`` sink with a checkpoint folder.

    ``trigger`` defaults to ``{"availableNow": True}``: process what has landed, in
    as many micro-batches as the source limits allow, then stop.
    """
    writer = (df.writeStream.outputMode(output_mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()
