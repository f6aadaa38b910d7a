"""Cutting lineage by writing a table to the session's shared checkpoint folder.

A job that must count, write and report the same rows materialises them once and
reads them back; recomputation after an executor loss then starts from the
written files, not from the raw sources. Parquet staging is columnar and avoids
the second pass over the plan that a reliable RDD checkpoint makes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from draftlake.session import work_path


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and return it read back."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
