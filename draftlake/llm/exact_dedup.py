"""Exact duplicates through counting quotient filters.

A text's 64-bit fingerprint is split into a quotient (its high bits) and a remainder. Each
partition builds a counting quotient filter: per quotient, a sorted run of remainders with
their counts. Runs of one quotient merge without loss, since equal remainders meet in
sorted order and their counts add up. A fingerprint that is counted once in the merged
filter belongs to a unique text. The others only may belong to copies, so their texts are
compared byte for byte."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlake.operators.checkpoints import materialize
from draftlake.sources.raw import read_raw

#: Runs of white space other than single spaces (a single space already is what it becomes).
WHITE_RUN = r"(?: [\x09-\x0D\x20]|[\x09-\x0D])[\x09-\x0D\x20]*"
#: Rows that one merged run of the filter stands for, on average.
ROWS_PER_QUOTIENT = 100_000
#: Up to so many repeated fingerprints (8 bytes each) are sent to every task; more are joined by shuffle.
BROADCAST_FINGERPRINTS = 500_000


def normalized(text: Column) -> Column:
    """The text with every run of white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), WHITE_RUN, " ")


def filter_runs(fingerprints: np.ndarray, quotient_bits: int) -> pd.DataFrame:
    """The counting quotient filter of some fingerprints, one row per quotient that occurs."""
    values, counts = np.unique(fingerprints.view(np.uint64), return_counts=True)
    quotients = (values >> np.uint64(64 - quotient_bits)).astype(np.int64)
    starts = np.flatnonzero(np.diff(quotients, prepend=-1))
    ends = [*starts[1:], len(values)]
    remainders = values & np.uint64((1 << (64 - quotient_bits)) - 1)
    return pd.DataFrame({
        "quotient": quotients[starts],
        "remainders": [remainders[a:b].tobytes() for a, b in zip(starts, ends)],
        "counts": [counts[a:b].astype(np.int64).tobytes() for a, b in zip(starts, ends)],
    })


def merge_runs(runs: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All runs of one quotient as one: sorted remainders and the sums of their counts."""
    remainders = np.frombuffer(b"".join(runs["remainders"]), np.uint64)
    counts = np.frombuffer(b"".join(runs["counts"]), np.int64)
    order = np.argsort(remainders, kind="stable")  # merges runs that are sorted already
    remainders, counts = remainders[order], counts[order]
    starts = np.flatnonzero(np.diff(remainders, prepend=remainders[:1] ^ np.uint64(1)))
    return remainders[starts], np.add.reduceat(counts, starts)


def repeated_fingerprints(fingerprints: DataFrame, rows: int) -> DataFrame:
    """The values of a one-column frame of fingerprints that occur more than once."""
    bits = max(4, math.ceil(math.log2(max(rows, 1) / ROWS_PER_QUOTIENT + 1)))

    def build(batches):
        values = [batch["fingerprint"].to_numpy() for batch in batches if len(batch)]
        if values:   # one filter per partition, whose fingerprints take 8 bytes a row
            yield filter_runs(np.concatenate(values), bits)

    def merge(runs: pd.DataFrame) -> pd.DataFrame:
        remainders, counts = merge_runs(runs)
        high = np.uint64(int(runs["quotient"].iloc[0]) << (64 - bits))
        return pd.DataFrame({"fingerprint": (remainders[counts > 1] | high).view(np.int64)})

    runs = fingerprints.mapInPandas(build, "quotient long, remainders binary, counts binary")
    return runs.groupBy("quotient").applyInPandas(merge, "fingerprint long")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row, the smallest id among the rows of equal text, and their number.

    Texts are equal if they are after :func:`normalized`. Null, empty and absent texts are
    equal. Rows that repeat an id are counted each but are kept or dropped together; a null
    id comes after all others. Very long texts are compared whole. An empty table gives an
    empty result. Columns other than the
    id and the text are not read."""
    texts = docs.select(F.col(id_col).alias("doc_id"), normalized(F.col(text_col)).alias("body"))
    digests = materialize(texts.select("doc_id", F.xxhash64("body").alias("fingerprint"),
                                       F.unhex(F.sha2("body", 256)).alias("digest")), "text-digests")
    repeated = materialize(repeated_fingerprints(digests.select("fingerprint"), digests.count()), "repeated")
    if repeated.count() <= BROADCAST_FINGERPRINTS:
        repeated = F.broadcast(repeated)
    copies = (texts.withColumn("fingerprint", F.xxhash64("body")).join(repeated, "fingerprint", "left_semi")
              .groupBy("body").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .select(F.unhex(F.sha2("body", 256)).alias("digest"), "keep_id", "group_size"))
    # Every row here is a different text, so a digest that comes twice would mix two texts.
    one_text = F.when(F.count("*") == 1, F.max("group_size")).otherwise(
        F.raise_error(F.lit("two different texts have one SHA-256 digest")).cast("long"))
    groups = copies.groupBy("digest").agg(F.min("keep_id").alias("keep_id"), one_text.alias("group_size"))
    groups = materialize(groups.filter("group_size > 1"), "text-groups")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return (digests.join(groups, "digest", "left")
            .select("doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep_id).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")))


def without_rows(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows whose id is not in the first column of ``dropped``. The ids are written first, so
    the planner knows their size and shuffles the texts only if they are too many to send along."""
    ids = materialize(dropped.select(F.col(dropped.columns[0]).alias("dropped_id")), "dropped-ids")
    return docs.join(ids, docs[id_col].eqNullSafe(ids["dropped_id"]), "left_anti")


def exact_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return exact_duplicates(read_raw(spark, source_dir, "documents"))
