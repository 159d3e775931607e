"""The bundle of point-of-sale tables that every operator reads.

A :class:`Tables` object maps table names to DataFrames. Loading is lazy: a table
is only scanned when an operator's plan runs, so Catalyst can prune columns and
push filters into the Parquet scan.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from .schemas import REPORT_SCHEMAS, SCHEMAS


class Tables(Mapping[str, DataFrame]):
    """Named DataFrames of one snapshot of the shop's tables.

    Tables can be given directly (tests, in-memory changes) or loaded from a folder
    holding ``<name>.parquet`` files. Tables that only some folders have (past closes, or all
    with ``optional``) read as empty ones with their declared schema where they are missing,
    as do names without a frame if there is no folder; any other missing table is an error.
    """

    def __init__(self, spark: SparkSession, frames: Mapping[str, DataFrame] | None = None,
                 path: str | None = None, fmt: str = "parquet", optional: bool = False):
        self.spark = spark
        self.optional = optional
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self.path = path
        self.fmt = fmt

    @classmethod
    def load(cls, spark: SparkSession, path: str, fmt: str = "parquet") -> "Tables":
        """Tables stored as ``<path>/<name>.<fmt>`` files or folders."""
        return cls(spark, path=path, fmt=fmt)

    def _read(self, name: str) -> DataFrame:
        schema = SCHEMAS.get(name) or REPORT_SCHEMAS.get(name)
        if self.path is not None:
            location = os.path.join(self.path, f"{name}.{self.fmt}")
            reader = self.spark.read
            if schema is not None:
                reader = reader.schema(schema)
            try:
                return reader.format(self.fmt).load(location)
            except AnalysisException as err:
                if "PATH_NOT_FOUND" not in str(err) or (name in SCHEMAS and not self.optional):
                    raise
        if schema is None:
            raise KeyError(name)
        return self.spark.createDataFrame([], schema)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._read(name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as err:
            raise AttributeError(name) from err

    def __iter__(self) -> Iterator[str]:
        return iter(dict.fromkeys([*SCHEMAS, *self._frames]))

    def __len__(self) -> int:
        return len(list(iter(self)))

    def replace(self, **frames: DataFrame) -> "Tables":
        """A new bundle with some tables swapped, e.g. after a mutation."""
        merged = {n: self[n] for n in self._frames}
        merged.update(frames)
        return Tables(self.spark, merged, self.path, self.fmt, self.optional)

