"""Nearest neighbours with a permutation index.

A vector is represented by the order in which it sees a few pivots, nearest first. Pivots have
inverted files that state at which place each vector saw them. The footrule distance between
two orders, summed up from the files of the query's pivots, ranks the vectors; the best share
is ranked again by cosine on the original vectors. Vectors and queries are split into blocks
of bounded size, and every pair of blocks is one task's work."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftlake.operators.checkpoints import materialize
from draftlake.sources.raw import read_raw

#: Pivots (a sample of so many vectors, chosen by a hash of their id) and how many each vector orders.
PIVOTS, ORDERED = 256, 128
#: Vectors and queries of one block.
BLOCK_VECTORS, BLOCK_QUERIES = 4096, 4096
#: Share of a block that is ranked by cosine for each query, and its least number.
RERANKED_SHARE, RERANKED_LEAST = 0.05, 250


def places(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each pivot and vector, the place at which the vector orders the pivot; the number of
    ordered pivots if it comes later. A row is the inverted file of one pivot."""
    ordered = min(ORDERED, len(pivots))
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :ordered]
    found = np.full((len(vectors), len(pivots)), ordered, np.int16)
    np.put_along_axis(found, order, np.arange(ordered, dtype=np.int16)[None], 1)
    return np.ascontiguousarray(found.T)


def footrule(files: np.ndarray, query: np.ndarray, unseen: np.ndarray) -> np.ndarray:
    """Footrule distances of all vectors to a query's places, from the files of its own pivots.
    ``unseen`` is each vector's distance to an order that shares no pivot with it."""
    ordered, total = min(ORDERED, len(files)), unseen.copy()
    for pivot in np.flatnonzero(query < ordered):
        file = files[pivot]
        total += np.abs(file - query[pivot]) - (ordered - file)
    return total


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray,
           k: int) -> list[tuple[int, int, float]]:
    """(query, vector, cosine) of the k best found for each query. Of equal vectors only the k + 1
    smallest ids take part, since no other can be among the k nearest."""
    order = np.lexsort((ids, *vectors.T))
    ids, vectors = ids[order], vectors[order]
    new = np.r_[True, (vectors[1:] != vectors[:-1]).any(1)]
    starts = np.flatnonzero(new)
    distinct, ends = vectors[starts], np.r_[starts[1:], len(ids)]
    norms = np.sqrt((distinct * distinct).sum(1))
    files = places(distinct / norms[:, None], pivots)
    unseen = (min(ORDERED, len(pivots)) - files).sum(0, dtype=np.int32)
    some, out = min(len(distinct), max(RERANKED_LEAST, math.ceil(RERANKED_SHARE * len(distinct)))), []
    for own, query, seen in zip(query_ids.tolist(), queries, places(queries, pivots).T):
        near = np.argpartition(footrule(files, seen, unseen), some - 1)[:some]
        cosines = (distinct[near] * query).sum(1) / (norms[near] * math.sqrt((query * query).sum()))
        best, taken = [], 0
        for i in np.argsort(-cosines, kind="stable").tolist():
            if taken >= k and cosines[i] < best[-1][0]:
                break
            copies = [x for x in ids[starts[near[i]]:min(ends[near[i]], starts[near[i]] + k + 1)].tolist() if x != own]
            best += [(float(cosines[i]), x) for x in copies]
            taken += len(copies)
        out += [(own, x, score) for score, x in sorted(best, key=lambda b: (-b[0], b[1]))[:k]]
    return out


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The k nearest other rows of every query row, by cosine, ties to the smaller id.

    The table's vector length is its most frequent one. Rows whose vector is null, zero, of
    another length, or holds a null or non-finite number take no part, nor do rows without an
    id; repeated rows count once. If there are fewer than k candidates, all are returned. An
    empty table, or one without a usable vector, gives an empty result. Other columns are not read."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = (vectors.select(F.col(id_col).alias("vec_id"), is_query.alias("asked"),
                             F.col(vector_col).cast("array<double>").alias("vector"))
              .filter(F.col("vec_id").isNotNull() & ~F.exists("vector", bad) & F.exists("vector", lambda x: x != 0)))
    lengths = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length = lengths["length"]
    usable = usable.filter(F.size("vector") == length)
    pivots = np.array([r["vector"] for r in usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()])
    pivots /= np.sqrt((pivots * pivots).sum(1, keepdims=True))
    usable = materialize(usable.dropDuplicates(["vec_id"]), "vectors")
    asked = usable.filter("asked")
    parts = math.ceil(max(1, usable.count()) / BLOCK_VECTORS)
    query_parts = math.ceil(max(1, asked.count()) / BLOCK_QUERIES)

    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = usable.select("vec_id", "vector", block(parts).alias("part"), every(query_parts).alias("query_part"))
    right = asked.select("vec_id", "vector", every(parts).alias("part"), block(query_parts).alias("query_part"))
    fields = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def compare(block_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        arrays = [x for t in (block_rows, query_rows) for x in (
            t.column("vec_id").to_numpy(), np.array(t.column("vector").combine_chunks().flatten()).reshape(-1, length))]
        found = search(*arrays, pivots, k) if block_rows.num_rows and query_rows.num_rows else []
        return pa.table([pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 3, fields.types)], schema=fields)

    keys = ["part", "query_part"]
    found = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInArrow(compare, "query_id long, vec_id long, score double")
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest_first)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_neighbours_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth id."""
    return nearest_neighbours(read_raw(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)
