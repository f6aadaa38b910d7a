"""Shared pieces of the text operators: reading, holdout split, and per-text functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SLICE_ROWS = 1000


def crc_bucket(id_col: str, buckets: int) -> Column:
    """A stable bucket of a row: CRC-32 of its id written as text, modulo ``buckets``."""
    return F.crc32(F.col(id_col).cast("string")) % buckets


def per_text(docs: DataFrame, make: Callable[[], Callable], fields: str, id_col: str = "doc_id",
             text_col: str = "text", slice_rows: int = SLICE_ROWS, more: list[Column] | None = None) -> DataFrame:
    """One row per input row: its id, the ``more`` columns, and what a function says of its text.

    ``make`` is called once per task and returns a function that takes a list of texts
    (null for missing ones) and returns one list or array per field of ``fields``.
    Only ``slice_rows`` texts are held as Python strings at a time."""
    kept = docs.select(F.col(id_col).alias("doc_id"), *(more or []), F.col(text_col).cast("string").alias("text"))
    head = kept.schema.fields[:-1]
    schema = T.StructType([*head, *T._parse_datatype_string(fields).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = make()
        for batch in batches:
            for at in range(0, batch.num_rows, slice_rows):
                part = batch.slice(at, slice_rows)
                found = score(part.column(len(head)).to_pylist())
                columns = [part.column(i).cast(arrow.types[i]) for i in range(len(head))]
                columns += [pa.array(x, type=kind) for x, kind in zip(found, arrow.types[len(head):])]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return kept.mapInArrow(run, schema)
