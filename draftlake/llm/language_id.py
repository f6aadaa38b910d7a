"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts become sequences of lower-case letters with one blank between words. Every n-gram is
hashed to a feature; counts per language are summed over all training rows, and the matrix
of log-probabilities goes to the tasks, which score batches of sparse counts with numpy."""

from __future__ import annotations

from functools import lru_cache, partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlake.llm.texts import crc_bucket, per_text
from draftlake.sources.raw import read_raw

FEATURES, ORDERS = 1 << 15, (1, 2, 3)
UNDETERMINED = "und"
#: Code points hashed at a time, so that a very long text needs no more memory.
BLOCK = 1 << 20
#: Distinct n-grams, summed over texts, that are scored together.
BATCH_GRAMS = 200_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for i in [*range(0xD800), *range(0xE000, 0x110000)]:
        if (c := chr(i)).isalpha():
            table[i] = ord(c.lower()[0])
    return table


def features(text: str | None) -> np.ndarray:
    """Counts of the hashed n-grams of a text; all zero if it has no letter."""
    counts = np.zeros(FEATURES, np.int64)
    points = np.frombuffer((text or "").encode("utf-32-le"), np.uint32)
    # A blank, then the words with a blank after each. The last letters go on into the next block.
    before = np.zeros(1, np.uint32)
    for at in range(0, len(points), BLOCK):
        letters = _letters()[points[at:at + BLOCK]]
        if at + BLOCK >= len(points):
            letters = np.append(letters, np.uint32(0))
        follows = np.concatenate([before[-1:], letters[:-1]]) > 0
        spaced = np.concatenate([before, letters[(letters > 0) | follows]])
        code = np.zeros(len(spaced), np.uint32)
        for order in range(1, max(ORDERS) + 1):
            code = code[:len(spaced) - order + 1] * np.uint32(0x01000193) ^ spaced[order - 1:]
            if order in ORDERS:
                new = max(0, len(before) - order + 1)   # grams that end before it are counted already
                used = code[new:][spaced[new:] > 0] if order == 1 else code[new:]
                counts += np.bincount((used * np.uint32(0x9E3779B1)) >> np.uint32(17), minlength=FEATURES)
        before = spaced[-max(ORDERS) + 1:]
    return counts


def train(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> tuple[list[str], np.ndarray]:
    """The languages and their log-probabilities: one row per language, and the log prior last.

    Counts cover all rows with a language. Each task adds up its own counts per language, and
    the sums of tasks meet in a tree of tasks, so the driver receives few of them. Null and
    empty texts count as texts without letters; very long ones are read whole, in blocks."""
    def count(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                own = sums.setdefault(lang, np.zeros(FEATURES + 1, np.int64))
                own[:-1] += features(text)
                own[-1] += 1
        if sums:
            yield pd.DataFrame({"lang": list(sums), "counts": [x.tobytes() for x in sums.values()]})

    def merge(total: dict, more: dict) -> dict:
        return {lang: total.get(lang, 0) + more.get(lang, 0) for lang in total.keys() | more.keys()}

    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).filter("lang is not null")
    sums = known.mapInPandas(count, "lang string, counts binary").rdd.treeAggregate(
        {}, lambda total, row: merge(total, {row["lang"]: np.frombuffer(row["counts"], np.int64)}), merge)
    languages = sorted(sums)
    if not languages:
        return [], np.zeros((0, FEATURES + 1), np.float32)
    sums = np.stack([sums[lang] for lang in languages]).astype(np.float64)
    grams = sums[:, :-1] + 0.5
    scores = np.concatenate([np.log(grams / grams.sum(1, keepdims=True)), np.log(sums[:, -1:] / sums[:, -1].sum())], axis=1)
    return languages, scores.astype(np.float32)


def _predictor(languages: list[str], scores: np.ndarray):
    by_feature = np.ascontiguousarray(scores[:, :-1].T, np.float64)

    def score_batch(grams: list[tuple[np.ndarray, np.ndarray]]) -> tuple[list[str], list[float]]:
        """Language and certainty of texts given as (features, counts), none of them empty."""
        used, counts = map(np.concatenate, zip(*grams))
        sizes = np.array([len(f) for f, _ in grams])
        total = np.add.reduceat(by_feature[used] * counts[:, None], np.cumsum(sizes) - sizes) + scores[:, -1]
        likely = np.exp(total - total.max(1, keepdims=True))
        return [languages[i] for i in total.argmax(1)], (likely.max(1) / likely.sum(1)).tolist()

    def predict(texts: list[str | None]):
        found, certain = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        rows, grams, held = [], [], 0
        for i, text in enumerate(texts):
            counts = features(text)
            used = np.flatnonzero(counts)
            if len(used) and languages:
                rows.append(i)
                grams.append((used, counts[used]))
                held += len(used)
            if grams and (held >= BATCH_GRAMS or i == len(texts) - 1):
                for row, lang, score in zip(rows, *score_batch(grams)):
                    found[row], certain[row] = lang, score
                rows, grams, held = [], [], 0
        return found, certain

    return predict


def identify_languages(docs: DataFrame, model: tuple[list[str], np.ndarray], id_col: str = "doc_id",
                       text_col: str = "text", more: list | None = None) -> DataFrame:
    """The most likely language of every row and its probability.

    A text that is null or has no letter is ``und`` with score 0, as is every text if the
    model knows no language; ties go to the language that sorts first. Repeated rows give
    repeated rows, very long texts are read whole, and an empty table gives an empty result;
    columns other than the id and the text are not read."""
    return per_text(docs, partial(_predictor, *model), "lang_pred string, score double", id_col, text_col, more=more)


def keep_identified(docs: DataFrame, model: tuple[list[str], np.ndarray], least_score: float = 0.3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, whose language is told with at least ``least_score``.
    A model that knows no language can't tell anything, so then all rows stay."""
    if not model[0]:
        return docs
    found = identify_languages(docs, model, id_col, text_col, more=[F.struct("*").alias("row")])
    return found.filter((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least_score)).select("row.*")


def identify_languages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learns from the labelled documents outside a held-out quarter, then predicts all."""
    docs = read_raw(spark, source_dir, "documents")
    held_out = crc_bucket("doc_id", 4) == 2
    return identify_languages(docs, train(docs.filter(~held_out)), more=[held_out.alias("held_out")])
