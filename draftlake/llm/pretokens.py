"""Splitting texts for byte-level BPE into pieces that are encoded independently.

The split pattern starts a new piece at every space that a non-blank character follows.
So a batch of texts can be cut there first, and whatever is derived from a chunk (its ids, its
token count) is derived once for all places where the chunk stands, and kept for later."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PIECE = regex.compile(SPLIT)
_CHUNK_START = regex.compile(r" (?=\S)")
_MARKS = frozenset(",.;:!?")
#: A space before another blank does not begin a piece.
_DOUBLE_BLANKS = [" " + c for c in regex.findall(r"\s", "".join(map(chr, range(0x3001))))]


@lru_cache(maxsize=1)
def _newer_letters() -> frozenset[str]:
    """Letters and digits that this ``regex`` knows but the encoders' older Unicode tables do not."""
    single_bytes = {bytes([i]): i for i in range(256)}
    known = tiktoken.Encoding("classes", pat_str=r"\p{L}|\p{N}", mergeable_ranks=single_bytes, special_tokens={})
    every = "".join(map(chr, [*range(0x80, 0xD800), *range(0xE000, 0x110000)]))
    ours = "".join(regex.findall(r"[\p{L}\p{N}]+", every))
    return frozenset(ours) - frozenset(known.decode(known.encode_ordinary(ours)))


def pieces(text: str) -> list[str]:
    """The pieces of a text, each of which is encoded by itself."""
    if not text.isascii() and not (newer := _newer_letters()).isdisjoint(text):
        as_symbols = "".join("\uFFFF" if c in newer else c for c in text)
        return [text[m.start():m.end()] for m in _PIECE.finditer(as_symbols)]
    return _PIECE.findall(text)


def chunk_pieces(chunk: str) -> list[str]:
    """The same for a chunk. A word, alone or with one mark behind it, needs no pattern."""
    word = chunk[1:] if chunk[:1] == " " else chunk
    if word.isalpha():
        return [chunk]
    if word[-1:] in _MARKS and word[:-1].isalpha():
        return [chunk[:-1], chunk[-1]]
    return pieces(chunk)


def chunks(texts: list[str]) -> tuple[list[str], pa.ListArray]:
    """The part of each text before its first word space, and the chunks after it, each without
    the space that it began with."""
    plain = [not (t.endswith(" ") or any(map(t.__contains__, _DOUBLE_BLANKS))) for t in texts]
    if all(plain):
        cut = pc.split_pattern(pa.array(texts, pa.string()), " ")
    else:
        cut = pa.array([t.split(" ") if p else _CHUNK_START.split(t) for t, p in zip(texts, plain)], pa.list_(pa.string()))
    return pc.list_element(cut, 0).to_pylist() if texts else [], pc.list_slice(cut, 1)


def distinct_chunks(cut: pa.ListArray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The different chunks, the number of each chunk among them, and where each text ends."""
    coded = cut.flatten().dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(), cut.offsets.to_numpy()[1:] - cut.offsets[0].as_py()
