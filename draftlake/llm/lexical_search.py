"""Ranked lexical search with hashed max-sketches.

A document's impact for a term says how much the term adds to the document's score. The
impacts of a document are folded into a short sketch: each term is hashed to a coordinate, and
a coordinate holds the largest impact that fell on it. The sum of the coordinates of a query's
terms is never less than the document's score, so documents are scored exactly in descending
order of that bound until it falls below the worst score among the best found.

Documents are read once, for the counts of the terms that the queries hold. Every task then
searches its own documents in blocks for all queries and returns its best ones."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftlake.operators.checkpoints import materialize
from draftlake.sources.raw import read_raw

#: Coordinates of a sketch, and documents that are sketched together.
COORDINATES, BLOCK_DOCS = 1024, 2048
#: Documents scored exactly between two looks at the bound.
RESCORED = 64
#: Queries that are searched for together, on average; more are searched for in turns.
BLOCK_QUERIES = 5000
#: Bytes of a text as terms read them: A-Z in lower case, and all but letters, digits and bytes above 127 blank.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters, digits and characters beyond ASCII."""
    return (text or b"").translate(TERM_BYTES).split()


def term_counts(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Per document with an id: its number of terms, and which terms of the vocabulary it has how often."""
    place = {t: i for i, t in enumerate(vocabulary)}
    schema = pa.schema([("doc_id", pa.int64()), ("length", pa.int64()), ("terms", pa.list_(pa.int32())),
                        ("counts", pa.list_(pa.int64()))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found, counts = [], [], []
            for text in batch.column(1):
                words = terms(text.as_py())
                own = [(place[w], n) for w, n in Counter(words).items() if w in place]
                lengths.append(len(words))
                found.append([i for i, _ in own])
                counts.append([n for _, n in own])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), *(pa.array(c, f.type) for c, f in zip((lengths, found, counts), list(schema)[1:]))],
                schema=schema)

    return docs.mapInArrow(count, "doc_id long, length long, terms array<int>, counts array<long>")


def impacts(lengths: np.ndarray, sizes: np.ndarray, found: np.ndarray, counts: np.ndarray, weights: np.ndarray,
            documents: int, total: int) -> np.ndarray:
    """What each counted term adds to its document's score, in whole numbers."""
    norms = np.array([10 + 90 * n * documents // total for n in lengths.tolist()], np.int64)
    return weights[found] * (1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(norms, sizes)))


class BestDocuments:
    """The best documents of each query among those seen so far."""

    def __init__(self, queries: list[np.ndarray], size: int, k: int):
        self.queries, self.k, self.best = queries, k, [[] for _ in queries]
        # Multiplying by an odd number spreads neighbouring places over the coordinates.
        self.coordinate = (np.arange(size, dtype=np.int64) * 2_654_435_761 >> 7) % COORDINATES
        self.asked = np.zeros(size, bool)

    def add(self, ids: np.ndarray, sizes: np.ndarray, found: np.ndarray, values: np.ndarray) -> None:
        """Search a block: ``found`` and ``values`` hold the terms and impacts of all documents in turn."""
        starts = np.cumsum(sizes) - sizes
        sketch = np.zeros((COORDINATES, len(ids)), np.int64)
        np.maximum.at(sketch, (self.coordinate[found], np.repeat(np.arange(len(ids)), sizes)), values)
        for q, query in enumerate(self.queries):
            bound, best = sketch[self.coordinate[query]].sum(0), self.best[q]
            least = -best[-1][0] if len(best) == self.k else 1
            open_ = np.flatnonzero(bound >= least)
            open_ = open_[np.argsort(-bound[open_], kind="stable")]
            self.asked[query] = True
            for at in range(0, len(open_), RESCORED):
                # A document whose bound equals the worst score may still win by its smaller id.
                if len(best) == self.k and bound[open_[at]] < -best[-1][0]:
                    break
                some = open_[at:at + RESCORED]
                many = sizes[some]
                row = np.repeat(np.arange(len(some)), many)
                entry = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(starts[some], many)
                entry, row = (x[self.asked[found[entry]]] for x in (entry, row))
                scores = np.zeros(len(some), np.int64)
                np.add.at(scores, row, values[entry])
                best = sorted(best + [(-s, d) for s, d in zip(scores.tolist(), ids[some].tolist()) if s > 0])[:self.k]
            self.asked[query] = False
            self.best[q] = best


def _search(counted: DataFrame, queries: dict[int, list[int]], weights: np.ndarray, documents: int, total: int,
            k: int) -> DataFrame:
    """The k best documents of each task for each query."""
    names, wanted = list(queries), [np.array(q, np.int64) for q in queries.values()]
    schema = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(wanted, len(weights), k)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_DOCS):
                part = batch.slice(at, BLOCK_DOCS)
                ids, lengths = (part.column(i).to_numpy() for i in (0, 1))
                found, counts = (part.column(i).flatten().to_numpy() for i in (2, 3))
                sizes = part.column(2).value_lengths().to_numpy()
                best.add(ids, sizes, found, impacts(lengths, sizes, found, counts, weights, documents, total))
        rows = [(name, doc, -score) for name, own in zip(names, best.best) for score, doc in own]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 3)], schema=schema)

    return counted.mapInArrow(search, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """Each query's k highest-scoring documents with a score above 0, ties to the smaller id.

    A term's weight falls with the number of documents that hold it, and its count in a document
    matters less the longer the document is. Null texts have no terms. Rows without an id take no
    part; rows that repeat a document's id are documents of their own, and rows that repeat a
    query's id are one query with the terms of all. Very long texts are read whole. Without
    documents or queries the result is empty. Columns other than ids and texts are not read.

    Queries are taken in blocks; a block's terms and their weights are sent to every task."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    texts = texts.filter("doc_id is not null")
    asked = queries.select(F.col(query_id_col).cast("long").alias("item_id"),
                           F.col(query_text_col).cast("string").cast("binary").alias("text")).filter("item_id is not null")
    blocks = math.ceil(asked.count() / BLOCK_QUERIES)
    found = []
    for block in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        vocabulary = {t: i for i, t in enumerate(dict.fromkeys(t for r in rows for t in terms(r["text"])))}
        wanted: dict[int, set[int]] = {}
        for r in rows:
            wanted.setdefault(r["item_id"], set()).update(vocabulary[t] for t in terms(r["text"]))
        counted = materialize(term_counts(texts, list(vocabulary)), "term-counts")
        documents, total = counted.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
        if not documents:
            continue
        holders = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holders.get(i, 0) + 1)))
                            for i in range(len(vocabulary))], np.int64)
        found.append(_search(counted, {q: sorted(t) for q, t in wanted.items()}, weights, documents, total, k))
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    all_found = found[0]
    for more in found[1:]:
        all_found = all_found.union(more)
    highest_first = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (all_found.withColumn("rank", F.row_number().over(highest_first)).filter(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def search_benchmark_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents nearest in words to every benchmark item."""
    return rank_documents(read_raw(spark, source_dir, "documents"), read_raw(spark, source_dir, "benchmark"))
