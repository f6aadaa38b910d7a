"""Raw collector tables, one Parquet dataset per table under a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def raw_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table; columns are pruned and filters pushed into the scan by Catalyst."""
    return spark.read.parquet(raw_path(source_dir, name))


class RawTables:
    """Lazy accessor for the raw tables of one source folder: ``RawTables(spark, d).matches``."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_raw(self.spark, self.source_dir, name)

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.source_dir, name)
