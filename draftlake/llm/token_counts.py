"""Token counts with a whole-token shortcut.

Before the job, every string of the vocabulary is encoded by itself; those that give one
token are proven whole. In a text, a piece that is such a string counts one without being
merged. Only the other pieces are merged, and counts of chunks are kept per worker."""

from __future__ import annotations

from functools import lru_cache, partial
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from draftlake.llm.byte_bpe import KEPT_CHUNKS, ByteBPE, default_path, from_json, read_file, special_pattern
from draftlake.llm.pretokens import chunk_pieces, chunks, distinct_chunks
from draftlake.llm.texts import per_text
from draftlake.sources.raw import read_raw


def whole_tokens(bpe: ByteBPE) -> frozenset[str]:
    """The vocabulary strings that encode alone as one token."""
    words = [w for w in bpe.bytes_of if w]
    proven = []
    for word, ids in zip(words, bpe.encode_pieces(words)):
        if len(ids) == 4:
            try:
                proven.append(word.decode())
            except UnicodeDecodeError:  # part of a character: never a piece of a text
                continue
    return frozenset(proven)


class Counter:
    """Counts the tokens of texts; special strings inside a text are one token each."""

    def __init__(self, tokenizer: bytes, whole: frozenset[str]):
        self.bpe, special = from_json(tokenizer)
        self.whole, self.kept = whole, {}
        self.special = special_pattern(special)

    def count(self, texts: list[str | None]) -> list[int]:
        parts, owner, counts = [], [], [0] * len(texts)
        for i, text in enumerate(texts):
            own = self.special.split(text or "")[::2]
            counts[i] = len(own) - 1
            parts += own
            owner += [i] * len(own)
        heads, cut = chunks(parts)
        distinct, numbers, ends = distinct_chunks(cut)
        if len(self.kept) > KEPT_CHUNKS:  # what stands in this batch again is likely to return
            self.kept = {w: self.kept[w] for w in distinct if w in self.kept}
        new = [w for w in distinct if w not in self.kept]
        split = [chunk_pieces(w) for w in chain(heads, (" " + w for w in new))]
        rest = list(set(chain.from_iterable(split)) - self.whole)
        merged = dict(zip(rest, (len(x) // 4 for x in self.bpe.encode_pieces([w.encode() for w in rest]))))
        found = [sum(merged.get(x, 1) for x in s) for s in split]
        self.kept.update(zip(new, found[len(heads):]))
        each = np.fromiter(map(self.kept.__getitem__, distinct), np.int64, len(distinct))
        upto = np.r_[0, np.cumsum(each[numbers])][np.r_[0, ends]]
        for i, head, n in zip(owner, found, np.diff(upto).tolist()):
            counts[i] += head + n
        return counts


@lru_cache(maxsize=1)
def _counter(tokenizer: bytes, whole: frozenset[str]) -> Counter:
    return Counter(tokenizer, whole)


def _counts(tokenizer: bytes, whole: frozenset[str], limit: int):
    counter = _counter(tokenizer, whole)

    def score(texts: list[str | None]):
        n = counter.count(texts)
        return [len((t or "").encode()) for t in texts], n, [x > limit for x in n]

    return score


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 1024, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    A null or empty text has none; very long ones are counted to their end; repeated rows give
    repeated rows, and an empty table gives an empty result. Columns other than the id and the
    text are not read."""
    data = read_file(tokenizer_path)
    return per_text(docs, partial(_counts, data, whole_tokens(from_json(data)[0]), limit),
                    "n_bytes long, n_tokens long, over_limit boolean", id_col, text_col)


def token_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return token_counts(read_raw(spark, source_dir, "documents"), default_path("byte_bpe_50k.json"))
