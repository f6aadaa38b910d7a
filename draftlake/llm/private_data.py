"""Personal data in texts: recognisers, and a skip-chain conditional random field over them.

Recognisers find well-formed e-mail addresses, IP addresses, card and phone numbers. The
field then labels the other mentions of the same kind of token (anything number-like or
with an ``@``). Its nodes are a document's mentions in order: neighbours share a transition
potential, and mentions of the same digits or the same name, however far apart, share one
that favours equal labels. Loopy message passing carries what the recognisers are sure of to
such repetitions, e.g. a phone number that returns without its country code."""

from __future__ import annotations

import hashlib
import re
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlake.llm.texts import per_text
from draftlake.sources.raw import read_raw

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match of these can only begin where a run of digits begins, so only that is tried.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MENTION = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]*@[A-Za-z0-9.-]*|(?<![0-9])\(?[0-9](?:[ ().-]{0,2}[0-9])+")
TELLING = re.compile("[0-9@]")

#: Documents that the field's weights are fitted on, at most about so many, and mentions of each.
TRAINING_DOCS, TRAINING_MENTIONS = 20_000, 50
#: Log-odds against a label that the recognisers did not give: it takes support from elsewhere.
CAUTION = 4.0
#: Pairs of alike mentions assumed to agree, for one that does not, before any are counted.
AGREEING = 50.0
ROUNDS, DAMPING = 12, 0.3


def _luhn(digits: str) -> bool:
    back = digits[::-1]
    return (sum(map(int, back[::2])) + sum(sum(divmod(2 * int(d), 10)) for d in back[1::2])) % 10 == 0


def recognised(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all well-formed personal data, by start and then kind."""
    found, free = [], 0
    if "@" in text:
        for m in DOMAIN.finditer(text):
            before = text[free:m.start()]
            free = m.start() + 1
            if size := len(before) - len(before.rstrip(LOCAL_PART)):
                found.append((m.start() - size, 0, m.end()))
                free = m.end()
    for m in IP.finditer(text):
        if all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _shape(mention: str) -> list[float]:
    """What a mention looks like, without what only a well-formed one has (such as a ``+``)."""
    digits = sum(map(str.isdigit, mention))
    sizes, dots = [0.0] * 8, [0.0] * 5
    sizes[min(digits // 3, 7)] = 1.0
    dots[min(mention.count("."), 4)] = 1.0
    return [1.0, *sizes, *dots, float("(" in mention), float("-" in mention), float(" " in mention),
            float("@" in mention), float(digits == len(mention))]


def _likeness(mention: str) -> str | None:
    """Equal for mentions that are likely to mean the same; null if there is too little to tell."""
    if "@" in mention:
        return mention.partition("@")[0].lower().replace(".", "") or None
    digits = "".join(filter(str.isdigit, mention))
    return digits[-9:] if len(digits) >= 7 else None


def mentions(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int, str]]:
    """(start, label, end, string) of the nodes in order: label 1 + kind if recognised, else 0."""
    nodes, last = [(a, kind + 1, b, text[a:b]) for a, kind, b in base], 0
    spans = sorted((a, b) for a, _, b in base)
    for m in MENTION.finditer(text):
        while last < len(spans) and spans[last][1] <= m.start():
            last += 1
        if last == len(spans) or spans[last][0] >= m.end():
            nodes.append((m.start(), 0, m.end(), m[0]))
    return sorted(nodes)


def _links(nodes: list[tuple]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Neighbours, and each mention with the one before it of the same likeness."""
    seen, skips = {}, []
    for i, node in enumerate(nodes):
        if key := _likeness(node[3]):
            if key in seen:
                skips.append((seen[key], i))
            seen[key] = i
    return [(i - 1, i) for i in range(1, len(nodes))], skips


class SkipChainField:
    """Weights: shape to label, label to next label, and the pull between alike mentions."""

    def __init__(self, shapes: np.ndarray, chain: np.ndarray, pull: float):
        self.shapes, self.pairs = shapes, np.stack([chain, pull * np.eye(len(chain))])

    @classmethod
    def fit(cls, examples: list[list[tuple[int, list[float], str | None]]], steps: int = 300) -> SkipChainField:
        """Fits each kind of potential by itself on documents of (label, shape, likeness).

        What the recognisers missed but resembles something they found in the document has no
        known label, so it is left out."""
        n = len(KINDS) + 1
        found = [{key for label, _, key in doc if label} for doc in examples]
        examples = [[x for x in doc if x[0] or x[2] is None or x[2] not in keys] for doc, keys in zip(examples, found)]
        labels = np.array([x[0] for doc in examples for x in doc], int)
        shapes = np.array([x[1] for doc in examples for x in doc]).reshape(len(labels), len(_shape("")))
        if not len(labels):
            return cls(np.zeros((len(_shape("")), n)), np.zeros((n, n)), 0.0)
        weights, target = np.zeros((shapes.shape[1], n)), np.eye(n)[labels]
        for _ in range(steps):  # softmax regression
            odds = np.exp(shapes @ weights)
            weights += shapes.T @ (target - odds / odds.sum(1, keepdims=True)) / len(labels) - 1e-4 * weights
        follow, alike = np.ones((n, n)), [1.0, AGREEING]
        for doc in examples:
            last = {}
            for (a, *_), (b, *_) in zip(doc, doc[1:]):
                follow[a, b] += 1
            for label, _, key in doc:
                if key and label:
                    if key in last:
                        alike[last[key] == label] += 1
                    last[key] = label
        chain = np.log(follow / follow.sum(1, keepdims=True) / (follow.sum(0) / follow.sum()))
        return cls(weights, chain, float(np.log(alike[1] / alike[0])))

    def label(self, docs: list[list[tuple]]) -> list[list[int]]:
        """The most likely label of every node; recognised ones keep theirs."""
        nodes = [x for doc in docs for x in doc]
        if not nodes:
            return [[] for _ in docs]
        own = np.array([_shape(x[3]) for x in nodes]) @ self.shapes
        own[:, 1:] -= CAUTION
        for i, (_, label, *_) in enumerate(nodes):
            if label:
                own[i] = -50.0
                own[i, label] = 0.0
        sides, at = [], 0
        for doc in docs:
            for kind, links in enumerate(_links(doc)):
                sides += [(a + at, b + at, kind) for a, b in links]
            at += len(doc)
        belief = own
        if sides:
            a, b, kind = np.array(sides).T
            source, goal, n = np.concatenate([a, b]), np.concatenate([b, a]), len(a)
            pairs = np.concatenate([self.pairs[kind], self.pairs[kind].transpose(0, 2, 1)])
            sent = np.zeros((2 * n, own.shape[1]))
            for _ in range(ROUNDS):
                belief = own.copy()
                np.add.at(belief, goal, sent)
                known = belief[source] - np.roll(sent, n, axis=0)  # without what the goal itself said
                new = np.logaddexp.reduce(known[:, :, None] + pairs, axis=1)
                sent = DAMPING * sent + (1 - DAMPING) * (new - new.max(1, keepdims=True))
            belief = own.copy()
            np.add.at(belief, goal, sent)
        best, out, at = belief.argmax(1).tolist(), [], 0
        for doc in docs:
            out.append(best[at:at + len(doc)])
            at += len(doc)
        return out


def _examples():
    def score(texts: list[str | None]):
        found = [mentions(t, recognised(t))[:TRAINING_MENTIONS] if t and TELLING.search(t) else [] for t in texts]
        return [[[x[1] for x in doc] for doc in found], [[_shape(x[3]) for x in doc] for doc in found],
                [[_likeness(x[3]) for x in doc] for doc in found]]

    return score


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> SkipChainField:
    """Fits the field on a sample of about ``TRAINING_DOCS`` documents, chosen by a hash of the
    id, with the recognised data as labels. Of each it takes the first ``TRAINING_MENTIONS``
    mentions, so that no document decides the weights; all mentions are labelled later."""
    share = min(1.0, TRAINING_DOCS / max(1, docs.count()))
    some = docs.filter(F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = per_text(some, _examples, "labels array<int>, shapes array<array<double>>, likenesses array<string>", id_col, text_col)
    rows = rows.filter("size(labels) > 0").orderBy("doc_id").collect()
    return SkipChainField.fit([list(zip(r["labels"], r["shapes"], r["likenesses"])) for r in rows])


def _all_spans(field: SkipChainField, texts: list[str | None]) -> tuple[list, list]:
    """Per text, the recognised spans, and those with what the field adds."""
    base = [recognised(t) if t and TELLING.search(t) else [] for t in texts]
    nodes = [mentions(t, b) if t and TELLING.search(t) else [] for t, b in zip(texts, base)]
    every = []
    for own, doc, labels in zip(base, nodes, field.label(nodes)):
        added = [(start, label - 1, end) for (start, known, end, _), label in zip(doc, labels) if label and not known]
        every.append(sorted(own + added))
    return base, every


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{a}:{b}" for a, kind, b in spans)


def _reports(field: SkipChainField):
    def score(texts: list[str | None]):
        base, every = _all_spans(field, texts)
        counts = [[sum(x[1] == kind for x in spans) for spans in base] for kind in range(len(KINDS))]
        return [*counts, [hashlib.sha256(_written(x).encode()).hexdigest() for x in base], list(map(_written, every))]

    return score


def find_private_data(docs: DataFrame, field: SkipChainField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and a digest of the recognised spans of every text, and all spans.

    A span is ``kind:start:end`` in code points. Null and empty texts have none; very long
    ones are read to their end; repeated rows give repeated rows, and an empty table gives an
    empty result. Columns other than the id and the text are not read."""
    fields = ", ".join(f"n_{k} long" for k in KINDS) + ", base_sha256 string, spans string"
    return per_text(docs, partial(_reports, field), fields, id_col, text_col)


def _mask(text: str, spans: list[tuple[int, int, int]]) -> str:
    out, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            out += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def _masked(field: SkipChainField):
    def score(texts: list[str | None]):
        _, every = _all_spans(field, texts)
        return [[_mask(t, spans) if spans else t for t, spans in zip(texts, every)]]

    return score


def mask_private_data(docs: DataFrame, field: SkipChainField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The same rows and columns, with every span replaced by its kind, as in ``[EMAIL]``.
    Overlapping spans become one."""
    masked = per_text(docs, partial(_masked, field), "masked string", id_col, text_col, more=[F.struct("*").alias("row")])
    return masked.select(*(F.col("masked" if c == text_col else f"row.`{c}`").alias(c) for c in docs.columns))


def find_private_data_job(spark: SparkSession, source_dir: str) -> DataFrame:
    docs = read_raw(spark, source_dir, "documents")
    return find_private_data(docs, train(docs))
