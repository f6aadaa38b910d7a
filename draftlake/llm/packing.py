"""Packing documents into fixed-length training sequences by bin completion.

Documents of one length are interchangeable, so the whole corpus is packed from its
histogram of lengths, which never has more entries than a sequence has tokens. Branch and
bound takes the longest piece that is left, enumerates the fillings of the room beside it
that no other filling dominates, and repeats the chosen one as often as its lengths last.
The best-fit solution is the first incumbent; a branch whose waste can't beat the incumbent is
cut. The patterns are then dealt to the pieces by their rank among those of equal length."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from draftlake.llm.byte_bpe import default_path, read_file, text_encoder
from draftlake.llm.texts import SLICE_ROWS
from draftlake.operators.checkpoints import materialize
from draftlake.sources.raw import read_raw

#: Nodes that branch and bound may open, fillings it compares at each, and steps to find them.
NODES, FILLINGS, STEPS = 20_000, 3, 1_000

Pattern = tuple[int, ...]  # the lengths in one sequence, longest first


def best_fit(counts: np.ndarray, capacity: int) -> Counter[Pattern]:
    """Best-fit decreasing: how often each pattern occurs. ``counts[n]`` pieces have length n."""
    open_: dict[int, Counter[Pattern]] = {}  # by the room that is left

    def put(room: int, pattern: Pattern, times: int) -> None:
        open_.setdefault(room, Counter())[pattern] += times

    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        for room in sorted(r for r in open_ if r >= length):
            fit, group = room // length, open_[room]
            for pattern in list(group):
                full = min(group[pattern], left // fit)
                part = left - full * fit if full < group[pattern] else 0
                for times, n in ((full, fit), (1 if part else 0, part)):
                    if times:
                        group[pattern] -= times
                        put(room - n * length, pattern + (length,) * n, times)
                        left -= times * n
                if not group[pattern]:
                    del group[pattern]
                if not left:
                    break
            if not left:
                break
        fit = capacity // length
        if left >= fit:
            put(capacity - fit * length, (length,) * fit, left // fit)
        if left % fit:
            put(capacity - left % fit * length, (length,) * (left % fit), 1)
    return sum(open_.values(), Counter())


def _dominates(a: Pattern, b: Pattern) -> bool:
    """Whether the pieces of ``b`` fit into those of ``a``: then ``a`` is never the worse choice."""
    rooms = list(a)
    for length in b:
        fits = [i for i, room in enumerate(rooms) if room >= length]
        if not fits:
            return False
        rooms[min(fits, key=rooms.__getitem__)] -= length
    return True


def fillings(counts: np.ndarray, room: int) -> list[Pattern]:
    """Fillings of ``room`` that take no further piece and are not dominated, fullest first."""
    lengths, found, steps = np.flatnonzero(counts[:room + 1])[::-1].tolist(), [], STEPS

    def search(at: int, room: int, taken: Pattern) -> Iterator[tuple[int, Pattern]]:
        nonlocal steps
        full = True
        for i in range(at, len(lengths)):
            steps -= 1
            if (length := lengths[i]) <= room and taken.count(length) < counts[length]:
                full = False
                yield from search(i, room - length, (*taken, length))
            if steps < 0:
                break
        if full:
            yield room, taken

    for waste, pattern in search(0, room, ()):
        found.append((waste, pattern))
        if not waste:
            break
    kept: list[Pattern] = []
    for _, pattern in sorted(found, key=lambda x: (x[0], len(x[1]))):
        if len(kept) < FILLINGS and not any(_dominates(k, pattern) for k in kept):
            kept.append(pattern)
    return kept or [()]


def complete_bins(counts: np.ndarray, capacity: int) -> Counter[Pattern]:
    """Patterns that pack all pieces into as few sequences as the search finds."""
    sizes = np.arange(len(counts))
    total = int(counts @ sizes)
    bound = lambda left: max(-(-int(left @ sizes) // capacity), int(left[capacity // 2 + 1:].sum()))
    best, least = best_fit(counts, capacity), bound(counts)
    fewest = best.total()
    stack, nodes = [(counts.astype(np.int64), 0, None)], NODES
    while stack and fewest > least and nodes and total:
        left, used, plan = stack.pop()
        nodes -= 1
        if used + bound(left) >= fewest:
            continue
        if not left.any():
            fewest, best = used, Counter()
            while plan:
                pattern, times, plan = plan
                best[pattern] += times
            continue
        longest = int(np.flatnonzero(left)[-1])
        left[longest] -= 1
        options = fillings(left, capacity - longest)
        left[longest] += 1
        for filling in reversed(options):  # the fullest is tried first
            pattern = (longest, *filling)
            need = Counter(pattern)
            times = min(int(left[n]) // k for n, k in need.items())
            after = left.copy()
            for n, k in need.items():
                after[n] -= times * k
            stack.append((after, used + times, (pattern, times, plan)))
    return best


PIECE_FIELDS = "doc_id {}, piece int, start long, length long, ids_crc32 long, part int, rank long"


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """The pieces of every document: only those longer than a sequence are cut, and only their
    first piece may be shorter. ``rank`` counts the pieces of equal length within a partition."""
    data = read_file(tokenizer_path)
    kept = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    fields = PIECE_FIELDS.format(kept.schema["doc_id"].dataType.simpleString())
    schema, end = to_arrow_schema(_parse_datatype_string(fields)), np.array([end_id], "<u4").tobytes()

    def run(batches):
        encoder, ranks, part = text_encoder(data), [0] * (capacity + 1), TaskContext.get().partitionId()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                some, rows = batch.slice(at, SLICE_ROWS), []
                texts = [t or "" for t in some.column(1).to_pylist()]
                for doc, ids in zip(some.column(0).to_pylist(), encoder.encode(texts)):
                    ids += end
                    n = len(ids) // 4
                    cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        rows.append((doc, i, a, b - a, zlib.crc32(ids[4 * a:4 * b]), part, ranks[b - a]))
                        ranks[b - a] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return kept.mapInArrow(run, fields)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each piece of each document lies: its sequence, and its offset there.

    A document is the ids of its text and ``end_id``, so a null or empty text is one token.
    Very long texts become several pieces. Repeated rows are packed each. An empty table gives
    an empty result. Columns other than the id and the text are not read."""
    spark = docs.sparkSession
    pieces = materialize(token_pieces(docs, tokenizer_path, capacity, end_id, id_col, text_col), "pieces")
    parts = materialize(pieces.groupBy("part", "length").count(), "piece-counts")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in parts.groupBy("length").agg(F.sum("count")).collect():  # at most one row per length
        counts[length] = n

    slots, first, taken = [], 0, [0] * (capacity + 1)
    for pattern, times in sorted(complete_bins(counts, capacity).items(), reverse=True):
        offset = 0
        for length, k in Counter(pattern).items():
            slots.append((length, taken[length], taken[length] + times * k, first, k, offset))
            taken[length] += times * k
            offset += length * k
        first += times
    slots = spark.createDataFrame(slots, "length long, from long, upto long, first long, times long, at long")

    before = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    ranked = pieces.join(parts.select("part", "length", before.alias("before")), ["part", "length"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("before"))
    found = ranked.join(F.broadcast(slots), (ranked["length"] == slots["length"]) & (F.col("rank") >= F.col("from"))
                        & (F.col("rank") < F.col("upto"))).withColumn("nth", F.col("rank") - F.col("from"))
    return found.select("doc_id", "piece", "start", ranked["length"], "ids_crc32",
                        (F.col("first") + F.expr("nth div times")).alias("sequence_id"),
                        (F.col("at") + F.col("nth") % F.col("times") * ranked["length"]).alias("offset"))


def pack_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return pack_documents(read_raw(spark, source_dir, "documents"), default_path("byte_bpe_50k.json"))
