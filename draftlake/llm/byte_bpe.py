"""Byte-level BPE encoding and decoding with numpy matrices.

Distinct pieces are put into matrices of rows of similar length, padded with -1. In every
round each row merges its leftmost pair of lowest rank, so all rows shrink by one column;
rows without a known pair are finished and leave the matrix. Pairs are looked up in a
hash table held in two arrays. The ids of a piece are kept and used again, so a worker
merges a frequent word once."""

from __future__ import annotations

import base64
import hashlib
import heapq
import json
import os
from array import array
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from draftlake.llm.pretokens import SPLIT, chunk_pieces, chunks, distinct_chunks
from draftlake.llm.texts import per_text
from draftlake.sources.raw import read_raw

NONE = np.int32(2**31 - 1)
#: Cells of one matrix, and the longest piece that is merged in a matrix.
CELLS, LONGEST_ROW = 1_000_000, 2048
#: Chunks whose ids a worker keeps.
KEPT_CHUNKS = 250_000


class PairTable:
    """Hash table from a pair of ids to the id that it merges into, with linear probing."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        self.bits = max(4, int(np.ceil(np.log2(4 * max(len(keys), 1)))))
        self.keys = np.full(1 << self.bits, np.uint64(2**64 - 1))
        self.merged = np.full(1 << self.bits, NONE, np.int32)
        slots, values = self._slot(keys), merged.astype(np.int32)
        while len(keys):
            free = self.keys[slots] == np.uint64(2**64 - 1)
            _, first = np.unique(np.where(free, slots, -1), return_index=True)
            first = first[free[first]]
            self.keys[slots[first]], self.merged[slots[first]] = keys[first], values[first]
            rest = np.ones(len(keys), bool)
            rest[first] = False
            keys, values, slots = keys[rest], values[rest], (slots[rest] + 1) & (len(self.keys) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged id of each pair; ``NONE`` where there is none or an id is padding."""
        keys = left.astype(np.uint32).astype(np.uint64) << np.uint64(32) | right.astype(np.uint32).astype(np.uint64)
        shape, keys = keys.shape, keys.ravel()
        slots = self._slot(keys)
        there, out = self.keys[slots], self.merged[slots]
        odd = np.flatnonzero(there != keys)
        out[odd] = NONE
        odd = odd[there[odd] != np.uint64(2**64 - 1)]
        slots = slots[odd]
        while len(odd):
            slots = (slots + 1) & (len(self.keys) - 1)
            there = self.keys[slots]
            hit = there == keys[odd]
            out[odd[hit]] = self.merged[slots[hit]]
            on = ~hit & (there != np.uint64(2**64 - 1))
            odd, slots = odd[on], slots[on]
        out[(left.ravel() < 0) | (right.ravel() < 0)] = NONE
        return out.reshape(shape)


class ChunkEncoder:
    """Encodes texts chunk by chunk. ``encode_words`` gives the ids of chunks not met before."""

    def __init__(self):
        self.kept: dict[str, bytes] = {}

    def encode_words(self, words: list[str]) -> list[bytes]:
        raise NotImplementedError

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        heads, cut = chunks(texts)
        distinct, numbers, ends = distinct_chunks(cut)
        if len(self.kept) > KEPT_CHUNKS:  # what stands in this batch again is likely to return
            self.kept = {w: self.kept[w] for w in distinct if w in self.kept}
        new = [w for w in distinct if w not in self.kept]
        found = self.encode_words(heads + [" " + w for w in new])
        self.kept.update(zip(new, found[len(heads):]))

        each = list(map(self.kept.__getitem__, distinct))
        sizes = np.fromiter(map(len, each), np.int32, len(each)) // 4
        starts, own = np.cumsum(sizes) - sizes, sizes[numbers]
        upto = np.cumsum(own)
        where = np.repeat((starts[numbers] - upto + own).astype(np.int32), own)
        where += np.arange(len(where), dtype=np.int32)
        flat = np.frombuffer(b"".join(each), "<u4")[where].tobytes()
        bounds = (np.r_[0, upto][np.r_[0, ends]] * 4).tolist()
        return [head + flat[a:b] for head, a, b in zip(found, bounds, bounds[1:])]


class ByteBPE(ChunkEncoder):
    """A vocabulary whose ids are also merge ranks: ``vocabulary`` maps bytes to ids.

    ``merges`` lists the pairs that may merge; by default, every pair of entries whose
    joined bytes are an entry."""

    def __init__(self, vocabulary: dict[bytes, int], merges: list[tuple[bytes, bytes]] | None = None):
        super().__init__()
        if merges is None:
            merges = [(w[:i], w[i:]) for w in vocabulary for i in range(1, len(w))
                      if w[:i] in vocabulary and w[i:] in vocabulary]
        ids = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges], np.int64).reshape(-1, 3)
        self.pairs = PairTable(ids[:, 0], ids[:, 1], ids[:, 2])
        self.of_byte = np.array([vocabulary[bytes([i])] for i in range(256)], np.int32)
        self.bytes_of = [b""] * (max(vocabulary.values()) + 1)
        for word, i in vocabulary.items():
            self.bytes_of[i] = word

    def encode_pieces(self, words: list[bytes]) -> list[bytes]:
        """The ids of each piece, as little-endian unsigned 32-bit integers."""
        out: list[bytes] = [b""] * len(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(lengths, kind="stable")
        at = int(np.searchsorted(lengths[order], 1))
        while at < len(order):
            width = int(lengths[order[at]])
            if width > LONGEST_ROW:
                out[order[at]] = self._merge_long(words[order[at]])
                at += 1
                continue
            top = min(LONGEST_ROW, width + max(1, width // 4))
            end = min(int(np.searchsorted(lengths[order], top, side="right")), at + max(1, CELLS // top))
            rows = order[at:end]
            self._merge_rows([words[i] for i in rows], lengths[rows], rows, out)
            at = end
        return out

    def _merge_rows(self, words: list[bytes], lengths: np.ndarray, rows: np.ndarray, out: list[bytes]) -> None:
        width = int(lengths[-1])
        ids = np.full((len(words), width), -1, np.int32)
        ids[np.arange(width) < lengths[:, None]] = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        ranks = self.pairs.find(ids[:, :-1], ids[:, 1:])
        while len(ids):
            if ids.shape[1] > 1:
                best = ranks.argmin(1)  # the leftmost of the lowest
                merged = ranks[np.arange(len(ids)), best]
                done = merged == NONE
            else:
                done = np.ones(len(ids), bool)
            if done.any():
                ended = ids[done]
                sizes = (ended >= 0).sum(1)
                packed, ends = ended[ended >= 0].astype("<u4").tobytes(), np.cumsum(sizes) * 4
                for i, a, b in zip(rows[done].tolist(), (ends - sizes * 4).tolist(), ends.tolist()):
                    out[i] = packed[a:b]
                if done.all():
                    return
                ids, ranks, rows, best, merged = ids[~done], ranks[~done], rows[~done], best[~done], merged[~done]
            every = np.arange(len(ids))
            ids[every, best] = merged
            stays = np.ones(ids.shape, bool)
            stays[every, best + 1] = False
            ids = ids[stays].reshape(len(ids), -1)
            stays = np.ones(ranks.shape, bool)
            stays[every, best] = False
            ranks = ranks[stays].reshape(len(ids), -1)
            if ids.shape[1] > 1:
                for side in (best - 1, best):  # the pairs before and after the merged id
                    on = np.flatnonzero((side >= 0) & (side < ranks.shape[1]))
                    where = side[on]
                    ranks[on, where] = self.pairs.find(ids[on, where], ids[on, where + 1])

    def _merge_long(self, word: bytes) -> bytes:
        """One very long piece, with a heap of its pairs: the same merges in n log n steps."""
        ids = self.of_byte[np.frombuffer(word, np.uint8)]
        first = self.pairs.find(ids[:-1], ids[1:])
        heap = [(int(r), i) for i, r in enumerate(first) if r != NONE]
        heapq.heapify(heap)
        ids, n = ids.tolist(), len(ids)
        after, before = [*range(1, n), -1], [*range(-1, n - 1)]
        table = {}

        def rank(i: int, j: int) -> int:
            pair = (ids[i], ids[j])
            if pair not in table:
                table[pair] = int(self.pairs.find(np.array([pair[0]]), np.array([pair[1]]))[0])
            return table[pair]

        while heap:
            merged, i = heapq.heappop(heap)
            if ids[i] < 0 or (j := after[i]) < 0 or rank(i, j) != merged:
                continue
            ids[i], ids[j], after[i] = merged, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (r := rank(a, b)) != NONE:
                    heapq.heappush(heap, (r, a))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def encode_words(self, words: list[str]) -> list[bytes]:
        split = [chunk_pieces(w) for w in words]
        distinct = list(set(chain.from_iterable(split)))
        ids = dict(zip(distinct, self.encode_pieces([w.encode() for w in distinct])))
        return [b"".join(map(ids.__getitem__, s)) for s in split]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_file(path: str) -> bytes:
    """A vocabulary file, read where the job is started and sent to the tasks with the job."""
    with open(path, "rb") as f:
        return f.read()


def default_path(name: str) -> str:
    return os.path.join(os.environ.get("TOKENIZER_DIR", "."), name)


@lru_cache(maxsize=2)
def from_ranks(data: bytes) -> ByteBPE:
    """An encoder from a rank file: per line, a token in base64 and its rank."""
    return ByteBPE({base64.b64decode(word): int(rank) for word, rank in map(bytes.split, data.splitlines())})


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a JSON vocabulary: printable bytes stand for
    themselves, the others for the code points from 256 on, in order."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def from_json(data: bytes) -> tuple[ByteBPE, dict[str, int]]:
    """An encoder from a JSON tokenizer file, and the ids of its special strings."""
    spec = json.loads(data)
    special = {x["content"]: x["id"] for x in spec["added_tokens"]}
    letters, model = _byte_letters(), spec["model"]
    as_bytes = lambda word: bytes(letters[c] for c in word)
    vocabulary = {as_bytes(w): i for w, i in model["vocab"].items() if w not in special}
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    merges = [(as_bytes(a), as_bytes(b)) for a, b in merges]
    order = [vocabulary[a + b] for a, b in merges]
    if any(x >= y for x, y in zip(order, order[1:])):
        raise ValueError("the merges of this tokenizer are not in the order of their ids")
    return ByteBPE(vocabulary, merges), special


class TextEncoder(ChunkEncoder):
    """Encodes as a JSON tokenizer file states; special strings inside a text get their own id.
    New chunks are merged by ``tiktoken``, which takes the file's ids as merge ranks."""

    def __init__(self, data: bytes):
        super().__init__()
        bpe, special = from_json(data)
        ranks = {word: i for i, word in enumerate(bpe.bytes_of) if word}
        self.merge = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.special = {w: np.array([i], "<u4").tobytes() for w, i in special.items()}
        self.any = special_pattern(special)

    def encode_words(self, words: list[str]) -> list[bytes]:
        return [array("I", self.merge(w)).tobytes() for w in words]

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = [self.any.split(t) for t in texts]  # texts and special strings in turn
        ids = iter(super().encode([part for c in cut for part in c[::2]]))
        return [b"".join(self.special[part] if i % 2 else next(ids) for i, part in enumerate(c)) for c in cut]


def special_pattern(special: dict[str, int]) -> regex.Pattern:
    """Matches any of the special strings, the longest first; nothing if there is none."""
    return regex.compile("(" + ("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"\b\B") + ")")


@lru_cache(maxsize=1)
def text_encoder(data: bytes) -> TextEncoder:
    """The encoder of a tokenizer file; a worker keeps it, with the chunks it has seen."""
    return TextEncoder(data)


def _digests(ranks: bytes):
    bpe = from_ranks(ranks)
    sha = lambda x: hashlib.sha256(x).hexdigest()

    def score(texts: list[str | None]):
        ids = bpe.encode([t or "" for t in texts])
        return [len(x) // 4 for x in ids], [sha(x) for x in ids], [sha(bpe.decode(x)) for x in ids]

    return score


def token_digests(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text: token count, SHA-256 of its ids and of the decoded bytes.

    A null or empty text has no tokens; very long ones are encoded to their end; repeated rows
    give repeated rows, and an empty table gives an empty result. Columns other than the id and
    the text are not read."""
    return per_text(docs, partial(_digests, read_file(ranks_path)),
                    "n_tokens long, ids_sha256 string, decoded_sha256 string", id_col, text_col)


def token_digests_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return token_digests(read_raw(spark, source_dir, "documents"), default_path("byte_bpe_50k.tiktoken"))
