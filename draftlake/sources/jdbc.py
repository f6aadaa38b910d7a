"""Relational databases through JDBC: parallel range reads and batched inserts in
which stored rows win key conflicts.

Needs the database's JDBC driver on the classpath and a reachable database.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from draftlake.operators.checkpoints import materialize
from draftlake.operators.keyed import anti_join_keys, first_per_key_nulls_distinct


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str, num_partitions: int,
              lower: int | None = None, upper: int | None = None, properties: dict | None = None) -> DataFrame:
    """Read a table in ``num_partitions`` parallel ranges of ``partition_column``; the
    range bounds are read from the table when not given.

    Filters and column selections on the result are pushed into each range query."""
    if lower is None or upper is None:
        lower, upper = partition_bounds(spark, url, table, partition_column, properties)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=properties or {})


def partition_bounds(spark: SparkSession, url: str, table: str, column: str,
                     properties: dict | None = None) -> tuple[int, int]:
    """Smallest and largest value of the partition column, from one aggregate query."""
    bounds = spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b",
                             properties=properties or {}).first()
    return int(bounds["lo"] or 0), int(bounds["hi"] or 0)


def rows_to_insert(df: DataFrame, stored: DataFrame, key: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """One row per key that ``stored`` lacks: the first by ``order``, or by all other columns.
    Rows with a null in the key conflict with none."""
    order = list(order) or [c for c in df.columns if c not in key] or list(key)
    return anti_join_keys(first_per_key_nulls_distinct(df, key, order), stored, key)


def write_jdbc(df: DataFrame, url: str, table: str, key: Sequence[str] = (), batch_size: int = 10_000,
               properties: dict | None = None, order: Sequence[str] = ()) -> DataFrame:
    """Append rows in batches of ``batch_size``. For a keyed table, stored rows win: rows whose
    key is already stored are left out, and of the others the first by ``order`` of each key goes in.

    Returns the rows sent. They are written to the checkpoint folder first, so that they can
    still be read once the table holds their keys."""
    props = dict(properties or {})
    rows = df
    if key:
        stored = df.sparkSession.read.jdbc(url, f"(SELECT {', '.join(key)} FROM {table}) k", properties=props)
        rows = rows_to_insert(df, stored, key, order)
    rows = materialize(rows, "jdbc")
    rows.write.option("batchsize", batch_size).jdbc(url, table, mode="append", properties=props)
    return rows
