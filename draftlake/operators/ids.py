"""Dense ids in a global order without a single-partition window.

The values of the order column alone are written first. They give the bounds of ranges with
about the same number of rows, and the number of rows before each range. A row's id is that
number plus its place inside its range, so wide rows are shuffled once, by range, and can be
written where they belong at once.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from draftlake.operators.checkpoints import materialize

ROWS_PER_RANGE = 100_000
MAX_RANGES = 10_000


def assign_dense_ids(df: DataFrame, order_col: str, start: int = 0, id_col: str = "id",
                     partitions: int | None = None) -> DataFrame:
    """Give rows the ids start + 1, start + 2, ... in ascending ``order_col`` (ties in any order).
    They are written once, so every later read finds the same ids."""
    return materialize(number_rows(df, order_col, start, id_col, partitions)[0], "ids")


def number_rows(df: DataFrame, order_col: str, start: int = 0, id_col: str = "id",
                ranges: int | None = None) -> tuple[DataFrame, int]:
    """As ``assign_dense_ids`` for a numeric ``order_col``, with the number of rows, but the rows are
    left to the caller to write, once, while what ``df`` reads is still unchanged."""
    place = F.coalesce(F.col(order_col).cast("double"), F.lit(-math.inf))   # nulls come first
    places = materialize(df.select(place.alias("_place")), "places")
    rows = places.count()
    n = ranges or min(MAX_RANGES, -(-rows // ROWS_PER_RANGE))
    bounds = []
    if rows and n > 1:
        bounds = places.agg(F.percentile_approx("_place", [i / n for i in range(1, n)], max(10_000, 10 * n))).first()[0]
    splits = [-math.inf, *sorted({b for b in bounds if math.isfinite(b)} or {0.0}), math.inf]
    by_range = Bucketizer(splits=splits, inputCol="_place", outputCol="_range", handleInvalid="keep")
    sizes = {int(r["_range"]): r["count"] for r in by_range.transform(places).groupBy("_range").count().collect()}
    before = list(accumulate((sizes.get(i, 0) for i in range(len(splits))), initial=start))
    in_range = F.row_number().over(Window.partitionBy("_range").orderBy(order_col))
    offset = F.element_at(F.array(*[F.lit(b).cast("bigint") for b in before]), F.col("_range").cast("int") + 1)
    numbered = by_range.transform(df.withColumn("_place", place)).withColumn(id_col, offset + in_range)
    return numbered.drop("_place", "_range"), rows
