"""Row checks that keep the good rows of a batch and return the bad ones with reasons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASONS = "reasons"


def with_reasons(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add ``reasons``: the names of the rules a row fails, in rule order (empty if none).

    Each rule is (name, failing condition); a null condition counts as passing."""
    checks = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]
    if not checks:
        return df.withColumn(REASONS, F.array().cast("array<string>"))
    return df.withColumn(REASONS, F.array_compact(F.array(*checks)))


def split_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows failing nothing, rows failing at least one rule)."""
    ok = F.size(F.col(REASONS)) == 0
    return df.where(ok).drop(REASONS), df.where(~ok)


def null_rules(columns: Sequence[str]) -> list[tuple[str, Column]]:
    return [(f"null_{c}", F.col(c).isNull()) for c in columns]


def with_parent_flag(df: DataFrame, column: str, parent: DataFrame, parent_column: str,
                     flag: str = "_has_parent") -> DataFrame:
    """Add ``flag``: true when ``column`` equals some value of the parent's key column.

    The parent side is reduced to its distinct keys before the join."""
    keys = parent.select(F.col(parent_column).alias("_parent_key")).where(F.col("_parent_key").isNotNull()) \
        .distinct().withColumn(flag, F.lit(True))
    joined = df.join(keys, df[column] == keys["_parent_key"], "left").drop("_parent_key")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows with a non-null key that no parent row has."""
    keys = parent.select(F.col(parent_column).alias("_parent_key")).distinct()
    return child.where(F.col(column).isNotNull()).join(
        keys, child[column] == keys["_parent_key"], "left_anti")
