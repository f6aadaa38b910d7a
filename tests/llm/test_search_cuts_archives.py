"""Lexical search, fill-in-middle texts and web archives against brute-force versions, on small
rows made up for the tests: nulls, empty and long texts, ties, repeated rows, clashing columns."""

import base64
import hashlib
import math
import random
import re
from collections import Counter

import pytest

from draftlake.llm import fill_in_middle, lexical_search, warc
from draftlake.session import work_path

FIELDS = "doc_id long, text string, n long, form string, rank long, score long, terms string, payload string"
ODD = [None, "", " ", "\n.", "Tom's 2nd TOM, tom", "École école ÉCOLE x", "日本 x\ny", "a" * 40_000, "a b c " * 9000,
       "one <P> two", "<M>", "a < P> b <S", "\u0085x y \U0001f600\U0001f600z", "$1 \\ {2}+ $3"]


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(3)
    words = ["".join(rnd.choice("abcdé") for _ in range(rnd.randint(1, 3))) for _ in range(90)]
    made = [" ".join(rnd.choices(words, k=rnd.randint(1, 60))) for _ in range(120)]
    return ODD + made + made[:30]


def _frame(spark, rows):
    return spark.createDataFrame([(i, t, 1, "f", 2, 3, "t", "p") for i, t in rows], FIELDS).repartition(3)


def _terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]


def _ranked(docs, queries, k):
    """Every document scored for every query."""
    counts = [(i, Counter(_terms(t))) for i, t in docs if i is not None]
    n_docs, total = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    wanted = {}
    for q, t in queries:
        if q is not None:
            wanted.setdefault(q, set()).update(_terms(t))
    out = []
    for q, own in wanted.items():
        scores = []
        for i, c in counts:
            m = 10 + 90 * c.total() * n_docs // total
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                    for t in own if c[t])
            scores += [(-s, i)] if s > 0 else []
        out += [(q, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize(("coordinates", "queries_at_once"), [(1024, 5000), (3, 4)])
def test_search_finds_the_highest_scores(spark, texts, monkeypatch, coordinates, queries_at_once):
    monkeypatch.setattr(lexical_search, "COORDINATES", coordinates)
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", queries_at_once)
    monkeypatch.setattr(lexical_search, "RESCORED", 5)
    docs = [*enumerate(texts), (None, "a b"), (7, "repeated id")]
    queries = [*enumerate(texts[::9]), (1, "more words b"), (None, "a"), (77, "in no document"), (78, None)]
    found = lexical_search.rank_documents(_frame(spark, docs), _frame(spark, queries), 10, query_id_col="doc_id")
    assert sorted(map(tuple, found.collect())) == _ranked(docs, queries, 10)


def test_search_without_documents_or_queries(spark, texts):
    some, none = _frame(spark, enumerate(texts)), _frame(spark, [(1, None)]).limit(0)
    for docs, queries in ((none, some), (some, none), (_frame(spark, [(1, None), (2, "?")]), some)):
        assert lexical_search.rank_documents(docs, queries, query_id_col="doc_id").count() == 0


def _cut(i, text):
    draw = [int(hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()[8 * g:8 * g + 8], 16) for g in range(4)]
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    a, b = sorted(d % (len(units) + 1) for d in draw[:2])
    parts = ["".join(u) for u in (units[:a], units[a:b], units[b:])]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or draw[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    form = "spm" if draw[3] % 100 < 20 else "psm"
    output = f"<S>{parts[2]}<P>{parts[0]}<M>{parts[1]}" if form == "spm" else f"<P>{parts[0]}<S>{parts[2]}<M>{parts[1]}"
    return len(units), form, len(parts[0]), len(parts[1]), output


def test_texts_are_cut_and_restored(spark, texts):
    rows = [*enumerate(texts), (None, "no id"), (3, "id again")]
    made = fill_in_middle.fill_in_middle(_frame(spark, rows))
    found = made.select("doc_id", "n", "form", *fill_in_middle.part_lengths(), "output", fill_in_middle.restored()).collect()
    text_of = Counter((i, *_cut(i, t or ""), t or "") for i, t in rows)
    assert Counter(map(tuple, found)) == text_of
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(_frame(spark, rows).limit(0)).count() == 0


def test_archives_hold_equal_pages_once(spark, texts):
    html = [*texts, "WARC/1.1\r\n\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", "tail\r\n\r\n"]
    rows = [(i, f"http://made.up/{i}" if i % 5 else None, t) for i, t in enumerate(html)] + [(None, "x\r\ny", "a b"), (4, "again", html[4])]
    pages = spark.createDataFrame([(*r, "clash", 1) for r in rows], "page_id long, url string, html string, digest string, original long")
    for least in (0, 20):
        path = work_path(spark, "archives")
        warc.write_archives(pages.repartition(3), path, least)
        records = warc.read_archives(spark, path)
        found = Counter(map(tuple, warc.resolve_revisits(records).collect()))
        want = Counter()
        for i, _, t in rows:
            data = (t or "").encode()
            equal = [j for j, _, u in rows if (u or "") == (t or "") and j is not None]
            first = i is None or len(data) < least or i == max(equal)
            want[(i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if first else "revisit",
                  None if first else max(equal))] += 1
        assert found == want
        stored = records.filter("payload is not null").select("page_id", "url", "payload").collect()
        by_id = {(i, t or ""): u for i, u, t in rows}
        assert all(by_id[r.page_id, r.payload.decode()] == r.url or r.page_id in (None, 4) for r in stored)


def test_empty_archives_and_damaged_ones(spark, tmp_out):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    path = work_path(spark, "archives")
    warc.write_archives(pages, path)
    assert warc.resolve_revisits(warc.read_archives(spark, path)).count() == 0
    with open(f"{tmp_out}/part-1", "wb") as f:   # made up: the block is shorter than its header says
        f.write(b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 90\r\n\r\nshort")
    with pytest.raises(Exception, match="ends inside record"):
        warc.read_archives(spark, tmp_out).collect()
