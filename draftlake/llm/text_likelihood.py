"""Log-probabilities of whole documents: corpus word counts and a recurrent language model.

The recurrent model predicts units: each of the most frequent words is one, and all other
words share units by their ending. The probability of a word within its unit comes from its
count, so both scores need the counts of every word of the training documents. Frequent words
are counted within each task; only the rare words of a document are shuffled, which keeps any
one word from filling a task. A bounded sample decides which words are frequent and which
unit they get, never what is counted.

The network starts from that sample and then reads every training document to its end: in each
round the tasks go through their share of the documents, and their weights are averaged."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftlake.llm.gru import GRU
from draftlake.llm.texts import SLICE_ROWS, crc_bucket
from draftlake.operators.checkpoints import materialize
from draftlake.sources.raw import read_raw

#: Documents, on average, that say which words tasks count themselves, and that give the network its first weights.
SAMPLE_DOCS = 3000
#: Rounds in which the network reads all training documents, each of them once, and its first pace there.
ROUNDS, RATE = 4, 0.004
#: Words that tasks count themselves, words with a unit of their own, and shared units.
FREQUENT_WORDS, OWN_UNITS, ENDING_UNITS = 60_000, 191, 64
END = ""  # no word is empty, so this stands for the end of a text


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lower-case (A-Z) words between ASCII white space of all texts, one after the other, and the text each is from."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words, text = split.flatten(), pc.list_parent_indices(split)
    real = pc.not_equal(words, "")  # white space around a text leaves empty words
    return words.filter(real), text.filter(real).to_numpy()


def _ending_unit(word: str) -> int:
    return OWN_UNITS + crc32(word[-2:].encode()) % ENDING_UNITS


@dataclass
class Vocabulary:
    """``words`` are the end and the frequent words of a sample, numbered by their places; others have
    a number for each shared unit after those. Words are counted exactly either way."""

    words: pa.Array

    @classmethod
    def of(cls, sample: pa.Array) -> Vocabulary:
        counts = Counter(words_of(sample)[0].to_pylist())
        return cls(pa.array([END, *sorted(counts, key=lambda w: (-counts[w], w))[:FREQUENT_WORDS - 1]], pa.string()))

    def __len__(self) -> int:
        return len(self.words) + ENDING_UNITS

    def units(self, counts: np.ndarray) -> np.ndarray:
        """The unit of each number: the end and the words with the highest ``counts`` have their own."""
        units = np.array([*map(_ending_unit, self.words.to_pylist()), *range(OWN_UNITS, OWN_UNITS + ENDING_UNITS)], np.uint8)
        ranked = np.argsort(-counts[1:len(self.words)], kind="stable")[:OWN_UNITS - 1] + 1
        units[np.append(0, ranked)] = np.arange(1 + len(ranked))
        return units

    def number(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Table]:
        """The numbers of all words and ends, how many each text has, and how often each has which rare word."""
        words, text = words_of(texts)
        found = pc.index_in(words, value_set=self.words)
        where, numbers = found.is_null(), found.fill_null(0).to_numpy().astype(np.uint16)
        rare, is_rare = words.filter(where), where.to_numpy(zero_copy_only=False)
        endings = pc.utf8_slice_codeunits(rare, -2).dictionary_encode()
        units = np.array([*map(_ending_unit, endings.dictionary.to_pylist())], np.int32)[endings.indices.to_numpy()]
        numbers[is_rare] = len(self.words) - OWN_UNITS + units
        lengths = np.bincount(text, minlength=len(texts)) + 1
        with_ends = np.zeros(lengths.sum(), np.uint16)  # the end is number 0
        with_ends[np.arange(len(text)) + text] = numbers
        rare = pa.table({"text": text[is_rare], "word": rare, "unit": units}).group_by(["text", "word", "unit"], use_threads=False)
        return with_ends, lengths, rare.aggregate([([], "count_all")])


TALLY_FIELDS = "word string, unit int, doc_id long, n long, learned boolean, numbers binary"
TALLY = pa.schema([("word", pa.string()), ("unit", pa.int32()), ("doc_id", pa.int64()), ("n", pa.int64()), ("learned", pa.bool_()), ("numbers", pa.binary())])


def _rows(count: int, **columns) -> pa.RecordBatch:
    """Columns that are not given are null."""
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(count, f.type) for f in TALLY], schema=TALLY)


def _tally(vocabulary: Vocabulary, batches):
    """The numbers of each document's words, its rare words, and each task's own counts of the frequent words."""
    frequent = np.zeros(len(vocabulary), np.int64)
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            docs, held, texts = batch.slice(at, SLICE_ROWS).columns
            numbers, lengths, rare = vocabulary.number(texts)
            learned = ~pc.fill_null(held, False).to_numpy(zero_copy_only=False)
            frequent += np.bincount(numbers[np.repeat(learned, lengths)], minlength=len(frequent))
            text = rare["text"].to_numpy()
            yield _rows(len(text), word=rare["word"].combine_chunks(), unit=rare["unit"].to_numpy(), doc_id=docs.take(pa.array(text)),
                        n=rare["count_all"].to_numpy(), learned=learned[text])
            ends = np.append(0, np.cumsum(lengths) * numbers.itemsize).astype(np.int32)
            yield _rows(len(docs), doc_id=docs, learned=learned, numbers=pa.Array.from_buffers(
                pa.binary(), len(docs), [None, pa.py_buffer(ends), pa.py_buffer(numbers)]))
    seen = np.flatnonzero(frequent[:len(vocabulary.words)])
    yield _rows(len(seen), word=vocabulary.words.take(pa.array(seen)), n=frequent[seen], learned=np.ones(len(seen), bool))


def _weights(network: GRU) -> np.ndarray:
    return np.concatenate([p.ravel() for p in network.parts.values()]).astype(np.float64)


def _read_round(network: GRU, units: np.ndarray, turn: int, batches):
    """What a task's documents make of the weights, times the number of their words, and that number."""
    read = [np.zeros(1, np.uint8)]
    for batch in batches:
        read += [units[np.frombuffer(x, np.uint16)] for x in batch.column(0).to_pylist()]
    stream, pace = np.concatenate(read), RATE / ROUNDS
    network.fit(stream, epochs=1, streams=min(128, 1 + len(stream) // 2000), rate=pace * (ROUNDS - turn), last_rate=pace * (ROUNDS - turn - 1))
    n = len(stream) - 1
    yield pa.RecordBatch.from_pydict({"sums": pa.array([np.append(_weights(network) * n, n).tobytes()], pa.binary())})


def train_on_all(network: GRU, units: np.ndarray, numbered: DataFrame) -> None:
    """Lets the network read all documents of ``numbered`` to their end."""
    for turn in range(ROUNDS):
        share = numbered.filter(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == turn).select("numbers")
        sums = share.mapInArrow(partial(_read_round, network, units, turn), "sums binary").rdd.treeAggregate(
            np.zeros(len(_weights(network)) + 1), lambda total, r: total + np.frombuffer(r["sums"]), np.add)
        if not sums[-1]:
            continue
        at = 0
        for k, part in network.parts.items():
            network.parts[k] = (sums[at:at + part.size] / sums[-1]).reshape(part.shape).astype(np.float32)
            at += part.size


SCORES = "doc_id long, held_out boolean, n_tokens long, known long, base double, own double"


@dataclass
class Model:
    """By number: ``plus_one`` is log10(count + 1) of each frequent word, 0 for rare ones; ``units``.
    ``inside``: what a word's log10 count is lowered by within its unit."""

    units: np.ndarray
    network: GRU
    plus_one: np.ndarray
    inside: np.ndarray

    def score(self, batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 5000):
                ids, learned, numbers = batch.slice(at, 5000).columns
                numbers = [np.frombuffer(x, np.uint16) for x in numbers.to_pylist()]
                lengths, flat = np.array([len(x) for x in numbers]), np.concatenate(numbers)
                starts, counted, units = np.cumsum(lengths) - lengths, self.plus_one[flat], self.units[flat]
                per_text = lambda x, starts=starts: np.add.reduceat(x, starts)  # every text has its end at least
                own = per_text(np.where(flat >= OWN_UNITS, counted, 0) - self.inside[units])
                own += self.network.log_likelihood(np.split(units, starts[1:]), 0) / np.log(10)
                yield pa.RecordBatch.from_arrays(
                    [ids, pc.invert(learned), *map(pa.array, (lengths, per_text((counted > 0).astype(np.int64)), per_text(counted), own))],
                    names=["doc_id", "held_out", "n_tokens", "known", "base", "own"])


def count_words(tally: DataFrame) -> DataFrame:
    """Beside each row of a word its exact count in the training documents, and whether it is the word's first row."""
    # One order for both columns below, so that rows are sorted once; which row of a word is the first does not matter.
    word = Window.partitionBy("word").orderBy("unit")
    whole = word.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return tally.filter("word is not null").select(
        F.when(F.col("doc_id").isNull(), F.col("word")).alias("frequent"), "unit", "doc_id", "n",
        F.coalesce(F.sum(F.when(F.col("learned"), F.col("n"))).over(whole), F.lit(0)).alias("count"),
        (F.row_number().over(word) == 1).alias("first"))


def score_documents(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Two log10 probabilities of every text: ``base_score`` from add-one word counts over the
    rows that are not held out, and ``score`` from the recurrent model, which has read the same rows.

    A null or empty text is its end alone; very long texts are scored whole. Rows that share an id are taken as repeats of one
    document, count each, and get one score. Ids are whole numbers. An empty table gives an
    empty result. Columns other than the id, the text and those of ``held_out`` are not read."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), held_out.alias("held_out"), F.col(text_col).alias("text"))
    share = min(1.0, SAMPLE_DOCS / max(1, docs.count()))
    sample = (rows.filter(~F.col("held_out") & (F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)))
              .select("doc_id", "text").collect())
    sample = pa.array([r["text"] for r in sorted(sample, key=lambda r: (r["doc_id"], r["text"] or ""))], pa.string())
    vocabulary = Vocabulary.of(sample)
    tally = materialize(rows.mapInArrow(partial(_tally, vocabulary), TALLY_FIELDS), "words")
    numbered = tally.filter("numbers is not null").select("doc_id", "learned", "numbers")
    counted = materialize(count_words(tally), "word-counts")
    counts = np.zeros(len(vocabulary), np.int64)
    place = {w: i for i, w in enumerate(vocabulary.words.to_pylist())}
    for r in counted.filter("first and frequent is not null").select("frequent", "count").toLocalIterator():
        counts[place[r["frequent"]]] = r["count"]
    units = vocabulary.units(counts)
    tokens, words = (np.bincount(units, w, OWN_UNITS + ENDING_UNITS) for w in (counts, counts > 0))
    others = counted.filter("first and count > 0 and frequent is null").groupBy("unit")
    for r in others.agg(F.sum("count").alias("tokens"), F.count("*").alias("words")).collect():  # one row per unit
        tokens[r["unit"]] += r["tokens"]
        words[r["unit"]] += r["words"]
    plus_one, inside = np.log10(counts + 1), np.where(np.arange(len(tokens)) < OWN_UNITS, 0.0, np.log10(tokens + words + 1))
    tokens, distinct = int(tokens.sum()), int(words.sum())

    network = GRU(OWN_UNITS + ENDING_UNITS)
    network.fit(np.append(np.uint8(0), units[vocabulary.number(sample)[0]]))
    train_on_all(network, units, numbered.filter("learned"))

    rare = counted.filter("doc_id is not null").groupBy("doc_id").agg(
        F.sum(F.col("n") * F.log10(F.col("count") + 1)).alias("rare"), F.sum(F.when(F.col("count") > 0, F.col("n"))).alias("rare_known"))
    scored = numbered.mapInArrow(Model(units, network, plus_one, inside).score, SCORES)
    repeats = F.count("*").over(Window.partitionBy("doc_id"))
    of_rare = lambda c: F.coalesce(F.col(c) / F.col("repeats"), F.lit(0.0))
    return scored.withColumn("repeats", repeats).join(rare, "doc_id", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + of_rare("rare_known")).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + of_rare("rare") - F.col("n_tokens") * float(np.log10(tokens + distinct + 1))).alias("base_score"),
        (F.col("own") + of_rare("rare")).alias("score"))


def score_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holds out a seventh of the documents and scores all."""
    return score_documents(read_raw(spark, source_dir, "documents"), crc_bucket("doc_id", 7) == 2)
