"""Row changes on immutable files: a conditional update written as new rows, followed
by a recheck of the natural key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_rows(df: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """Rows where ``condition`` holds take the assigned values; others keep theirs.

    No row is dropped; write the result to a new location, since Parquet files are
    not changed in place."""
    hit = F.coalesce(condition, F.lit(False))
    return df.withColumns({c: F.when(hit, value).otherwise(F.col(c)) for c, value in assignments.items()})


def key_conflicts(df: DataFrame, key: Sequence[str], flag: str = "conflict") -> DataFrame:
    """Add ``flag``: true when another row has the same key (rows with a null key never
    conflict). Counts are aggregated per key and joined back, so a key shared by
    many rows is combined map-side."""
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    shared = (df.where(~any_null).groupBy(*key).agg(F.count("*").alias("_n"))
              .where(F.col("_n") > 1).drop("_n").withColumn(flag, F.lit(True)))
    return df.join(shared, list(key), "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
