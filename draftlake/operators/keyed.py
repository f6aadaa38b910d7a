"""Keyed row selection and keyed writes.

First/latest row per key uses ``row_number() = 1`` over a key window. Spark plans
this with a partial per-key limit before the shuffle, so a key that holds a large
share of the rows is cut to one row per map task before it moves, and unused
columns are pruned at the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rn"


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep one row per key: the first by ``order`` (give an explicit, total order)."""
    cols = [F.col(o) if isinstance(o, str) else o for o in order]
    w = Window.partitionBy(*key).orderBy(*cols)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def first_per_key_nulls_distinct(df: DataFrame, key: Sequence[str],
                                 order: Sequence[Column | str]) -> DataFrame:
    """As ``first_per_key``, but rows with a null in any key column never conflict."""
    has_null = F.lit(False)
    for k in key:
        has_null = has_null | F.col(k).isNull()
    keyed = first_per_key(df.where(~has_null), key, order)
    return keyed.unionByName(df.where(has_null))


def anti_join_keys(incoming: DataFrame, stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``incoming`` whose key is not in ``stored`` (plain equality: null keys never match)."""
    cond = [incoming[k] == stored[k] for k in key]
    return incoming.join(stored.select(*key), cond, "left_anti")


def upsert_latest(stored: DataFrame, changes: DataFrame, key: Sequence[str],
                  version: Sequence[Column | str]) -> DataFrame:
    """Union stored rows and changes and keep, per key, the newest by ``version``
    (descending order columns); changes win exact version ties."""
    both = (stored.withColumn("__change", F.lit(0))
            .unionByName(changes.withColumn("__change", F.lit(1)), allowMissingColumns=True))
    order = [F.col(v).desc_nulls_last() if isinstance(v, str) else v for v in version]
    return first_per_key(both, key, [*order, F.col("__change").desc()]).drop("__change")
