"""The text operators against brute-force versions, on small rows made up for the tests.

The rows hold nulls, empty and blank texts, repeated rows and ids, and columns whose names
the operators use themselves."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

import corpus_pipeline
from draftlake.llm import (
    byte_bpe,
    chat,
    exact_dedup,
    language_id,
    nearest,
    packing,
    private_data,
    simhash,
    text_likelihood,
    token_counts,
)

RANKS, TOKENIZER = byte_bpe.default_path("byte_bpe_50k.tiktoken"), byte_bpe.default_path("byte_bpe_50k.json")
FIELDS = "doc_id long, text string, lang string, source string, n_chars long, word string, fingerprint long"
ODD = [None, "", " ", "\n\t ", "a", "a  b", "a \n b", "A B", "don't  stop's\r\n 12½ ж日本 <|endoftext|>x", "\U0003fc3f b " + "é" * 3000,
       "call +1 (743) 555-3824, or 743 555-3824 later", "a" * 50_000, "word " * 3000]


def _texts():
    rnd = random.Random(5)
    words = ["".join(rnd.choice("abcdeg") for _ in range(rnd.randint(1, 7))) for _ in range(300)]
    long = [" ".join(rnd.choices(words, k=rnd.randint(1, 400))) for _ in range(60)]
    return ODD + long + [t.replace(" ", "  ", 3) for t in long[:9]] + [t + " end" for t in long[:9]]


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ("en", "fr", None)[i % 3], "s", len(t or ""), "w", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, FIELDS).repartition(3)


def _by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_duplicates(docs, texts):
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    found = _by_id(exact_dedup.exact_duplicates(docs))
    assert len(found) == len(texts)
    for i, t in enumerate(plain):
        r = found[i]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (plain.index(t), plain.count(t), plain.index(t) == i)
        assert r["text_sha256"] == hashlib.sha256(t.encode()).hexdigest()


def test_filter_runs_merge_without_loss():
    values = np.random.default_rng(1).integers(-9, 9, 500) << 59
    runs = [exact_dedup.filter_runs(part, 4) for part in np.split(values, 5)]
    merged = {}
    for q in {q for r in runs for q in r["quotient"]}:
        rest, counts = exact_dedup.merge_runs(type(runs[0])(np.concatenate([r[r["quotient"] == q] for r in runs]), columns=runs[0].columns))
        merged |= {(q << 60 | int(x)): int(n) for x, n in zip(rest, counts)}
    assert merged == Counter(int(v) for v in values.view(np.uint64))


def _simhash(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")) if w]
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def _roots(values, most):
    root = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= most and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_near_duplicates(docs, texts):
    found, hashes = _by_id(simhash.near_duplicates(docs)), [_simhash(t) for t in texts]
    assert [int(found[i]["fingerprint"], 16) for i in range(len(texts))] == hashes
    assert [found[i]["component_id"] for i in range(len(texts))] == _roots(hashes, 2)


@pytest.mark.parametrize(("most", "pairwise"), [(1, 200), (2, 200), (2, 1), (3, 200)])
def test_links_between_fingerprints(spark, monkeypatch, most, pairwise):
    monkeypatch.setattr(simhash, "PAIRWISE", pairwise)
    rnd, values = random.Random(most), [0]
    while len(values) < 150:
        base = rnd.choice(values) if rnd.random() < 0.8 else rnd.getrandbits(64)
        values.append(base ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(0, 4))))
    values = sorted(set(values))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "hash long"), most).collect()
    assert all(((a ^ b) & (2**64 - 1)).bit_count() <= most for a, b in links)
    root = {v: v for v in signed}
    for a, b in links:
        low, high = root[a], root[b]
        root = {k: low if r == high else r for k, r in root.items()}
    parts = lambda roots: {frozenset(i for i, r in enumerate(roots) if r == x) for x in roots}
    assert parts([root[v] for v in signed]) == parts(_roots(values, most))


def test_tokens_and_counts(docs, texts):
    reference = Tokenizer.from_file(TOKENIZER)
    found, counts = _by_id(byte_bpe.token_digests(docs, RANKS)), _by_id(token_counts.token_counts(docs, TOKENIZER, 10))
    for i, t in enumerate(texts):
        reference.encode_special_tokens = True
        ids = reference.encode(t or "", add_special_tokens=False).ids
        assert found[i]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert found[i]["decoded_sha256"] == hashlib.sha256((t or "").encode()).hexdigest()
        reference.encode_special_tokens = False
        n = len(reference.encode(t or "", add_special_tokens=False).ids)
        assert tuple(counts[i])[1:] == (len((t or "").encode()), n, n > 10)


def test_packing(docs, texts):
    reference, rows = Tokenizer.from_file(TOKENIZER), packing.pack_documents(docs, TOKENIZER, 64).collect()
    taken = {}
    for r in rows:
        taken.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for spans in taken.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 64
    for i, t in enumerate(texts):
        ids = [*reference.encode(t or "", add_special_tokens=False).ids, 2]
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert sum(r["length"] for r in own) == len(ids) and all(r["length"] == 64 for r in own[1:])
        for r in own:
            assert zlib.crc32(np.array(ids[r["start"]:r["start"] + r["length"]], "<u4").tobytes()) == r["ids_crc32"]
    assert len(taken) <= math.ceil(sum(r["length"] for r in rows) / 64) + 1


def test_bin_completion_beats_best_fit():
    counts = np.zeros(101, int)
    for n in (42, 40, 34, 26, 25, 17, 16) * 3 + (60, 50, 50, 33, 33):
        counts[n] += 1
    found = packing.complete_bins(counts, 100)
    assert sum((Counter({n: times}) for p, times in found.items() for n in p), Counter()) == Counter(
        {n: int(c) for n, c in enumerate(counts) if c})
    assert all(sum(p) <= 100 for p in found) and found.total() <= packing.best_fit(counts, 100).total()


def test_bin_completion_searches_on_where_the_first_thousands_of_nodes_gain_nothing():
    lengths = [104, 103, 101, 95, 94, 94, 93, 91, 90, 90, 89, 86, 86, 85, 84, 83, 83, 82, 75, 74, 69, 66,
               65, 64, 62, 56, 55, 48, 47, 46, 46, 46, 45, 45, 44, 43, 40, 40, 39, 37, 37, 35, 34, 33]
    assert packing.complete_bins(np.bincount(lengths, minlength=201), 200).total() == 15


def test_conversations(spark):
    turns = [(1, 0, "user", "hi <|im_end|>"), (1, 1, "assistant", "a<\\|b"), (2, 1, "assistant", None), (2, None, None, "x\n"),
             (2, 1, "assistant", None), (3, 0, "us\ner<|", "")]  # made-up turns with the template's marks
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    found = {r["conv_id"]: r for r in chat.conversation_digests(formatted).collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert found[1]["turns_sha256"] == sha("user\nhi <|im_end|>\nassistant\na<\\|b\n") and found[1]["valid_order"]
    assert (found[1]["loss_chars"], found[1]["loss_sha256"]) == (5, sha("a<\\|b"))
    assert found[2]["turns_sha256"] == sha("\nx\n\nassistant\n\nassistant\n\n") and not found[2]["valid_order"]
    assert found[3]["turns_sha256"] == sha("us\ner<|\n\n")
    assert found[1]["formatted_chars"] == sum(len(r["text"]) for r in formatted.filter("conv_id = 1").collect())


def _plain_spans(text):
    """The recognisers as plain patterns."""
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(rules) for m in re.finditer(p, text) if ok(m[0]))


def test_recognised_data_equals_the_plain_patterns():
    rnd = random.Random(3)
    parts = ["a@b.cc", "@", "x_", ".", "-", " ", "+", "(", "1", "23", "1.2.3.4", "4111 1111 1111 1111", "+1 743 555-3824", "é"]
    for _ in range(5000):
        text = "".join(rnd.choices(parts, k=rnd.randint(1, 9)))
        assert private_data.recognised(text) == _plain_spans(text), text


def test_repeated_mentions_share_a_label(spark):
    # Made-up numbers; the second mention lacks its country code, the clean text repeats nothing.
    rows = [(i, f"call +1 (743) 555-{1000 + i} or (743) 555-{1000 + i} now") for i in range(40)] + [(99, "item 12 of 30, page 7"), (100, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = _by_id(private_data.find_private_data(docs, field := private_data.train(docs)))
    assert found[0]["n_phone"] == 1 and found[0]["spans"].count("phone:") == 2
    assert found[99]["spans"] == "" and found[100]["spans"] == ""
    assert _by_id(private_data.mask_private_data(docs, field))[0]["text"] == "call [PHONE] or [PHONE] now"


def test_likelihoods(docs, texts):
    found = _by_id(text_likelihood.score_documents(docs, F.col("doc_id") % 5 == 0))
    words = [[*(t or "").encode().lower().split(), b""] for t in texts]
    counts = Counter(w for i, own in enumerate(words) if i % 5 for w in own)
    scale = math.log10(counts.total() + len(counts) + 1)
    for i, own in enumerate(words):
        r = found[i]
        assert r["base_score"] == pytest.approx(sum(math.log10(counts[w] + 1) - scale for w in own))
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in counts for w in own), counts.total())
        assert math.isfinite(r["score"]) and r["score"] < 0


def test_word_order_is_learned_to_the_end_of_long_texts(spark):
    def score(tail):
        rows = [(0, "ka ko " * 100), *((i, "ka ko ko ka " * 700 + tail) for i in range(1, 13))]
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
        return _by_id(text_likelihood.score_documents(docs, F.col("doc_id") == 0))[0]["score"]

    assert score("ka ko " * 4000) > score("ka " * 4000 + "ko " * 4000) + 1  # equal counts, and equal first 8,000 characters


def test_words_are_sorted_once_to_be_counted(spark):
    rows = [("a", 200, 1, 2, True, None), ("a", 200, 2, 5, False, None), ("b", 201, None, 3, True, None), (None, None, 1, None, True, b"")]
    counted = text_likelihood.count_words(spark.createDataFrame(rows, text_likelihood.TALLY_FIELDS))
    assert counted._jdf.queryExecution().optimizedPlan().toString().count("Window [") == 1
    assert sorted((r["frequent"] or "", r["doc_id"] or 0, r["count"]) for r in counted.collect()) == [("", 1, 2), ("", 2, 2), ("b", 0, 3)]
    assert counted.filter("first").count() == 2


def test_languages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language_id.identify_languages_job(spark, sf001).join(docs, "doc_id").filter("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, "the of and")], "doc_id long, text string")
    assert [r["lang_pred"] for r in language_id.identify_languages(odd, language_id.train(docs)).orderBy("doc_id").collect()] == ["und", "und", "en"]


def _gram_counts(text):
    """N-grams of the whole text at once: a blank, then its lower-case words with a blank after each."""
    spaced = [0]
    for c in (text or "") + " ":
        if c.isalpha() or spaced[-1]:
            spaced.append(ord(c.lower()[0]) if c.isalpha() else 0)
    counts = np.zeros(language_id.FEATURES, np.int64)
    for n in language_id.ORDERS:
        for at in range(len(spaced) - n + 1):
            code = 0
            for c in spaced[at:at + n]:
                code = code * 0x01000193 % 2**32 ^ c
            counts[(code * 0x9E3779B1 % 2**32) >> 17] += n > 1 or spaced[at] > 0
    return counts


@pytest.mark.parametrize("block", [1, 2, 3, 7, 1 << 20])
def test_languages_by_plain_counts(spark, docs, texts, monkeypatch, block):
    monkeypatch.setattr(language_id, "BLOCK", block)
    short = [t for t in texts if len(t or "") < 2000]
    assert all((language_id.features(t) == _gram_counts(t)).all() for t in short)
    if block > 7:
        counts = [_gram_counts(t) for t in texts]
        langs = ["en", "fr"]
        known = np.array([sum(c for i, c in enumerate(counts) if i % 3 == k) for k in (0, 1)]) + 0.5
        prior = np.array([len(range(k, len(texts), 3)) for k in (0, 1)])
        log = np.log(known / known.sum(1, keepdims=True))
        found = _by_id(language_id.identify_languages(docs, language_id.train(docs)))
        for i, c in enumerate(counts):
            total = log @ c + np.log(prior / prior.sum())
            share = 1 / (1 + np.exp(-abs(total[0] - total[1])))
            want = (langs[int(total.argmax())], share) if c.any() else ("und", 0.0)
            assert found[i]["score"] == pytest.approx(want[1], abs=0.02) and (found[i]["lang_pred"] == want[0] or share < 0.52)


def test_neighbours_of_plain_vectors_at_full_block_size(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((9000, 32))
    rows = [(i, v.tolist(), 1, 2) for i, v in enumerate(vectors)]
    # The most frequent length counts, whatever the others hash to.
    rows += [(10_000 + i, [1.0] * (1 + i % 9), 1, 2) for i in range(500)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int, score long").repartition(4)
    found = nearest.nearest_neighbours(table, F.col("vec_id") % 100 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = {q: set(np.argsort(-(unit @ unit[q]))[1:6].tolist()) for q in range(0, 9000, 100)}
    assert len(found) == 450 and sum(r["vec_id"] in near[r["query_id"]] for r in found) >= 0.9 * 450
    assert all(r["score"] == pytest.approx(unit[r["query_id"]] @ unit[r["vec_id"]]) for r in found)


def test_neighbours_without_usable_vectors(spark):
    fields = "vec_id long, embedding array<double>"
    for rows in ([], [(1, None), (2, [0.0]), (3, [math.inf])]):
        assert nearest.nearest_neighbours(spark.createDataFrame(rows, fields), F.lit(True)).count() == 0
    assert nearest.nearest_neighbours(spark.createDataFrame([(1, [1.0])], fields), F.lit(True)).count() == 0


def test_neighbours_with_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((400, 16))
    vectors[100:160] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1001, [0.0] * 16), (1002, [None] * 16), (1003, [math.nan] * 16), (1004, [1.0])]
    found = nearest.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    got = {(r["query_id"], r["rank"]): r["vec_id"] for r in found.collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    right = 0
    for q in range(0, 400, 50):
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-round(float(unit[i] @ unit[q]), 12), i))[:5]
        right += sum(got[q, n + 1] == i for n, i in enumerate(best))
    assert right >= 36 and len(got) == 40


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for stage in (s for _, s in corpus_pipeline.STAGES):
        assert stage(spark, none, "").count() == 0
    assert text_likelihood.score_documents(none, F.lit(False)).count() == 0
    assert byte_bpe.token_digests(none, RANKS).count() == 0
    assert token_counts.token_counts(none, TOKENIZER).count() == 0
    turns = none.selectExpr("doc_id AS conv_id", "1 AS turn", "'user' AS role", "text", "'x' AS segment", "1 AS loss")
    assert chat.conversation_digests(chat.format_conversations(turns)).count() == 0


def test_pipeline_stages_keep_one_of_each_text(spark):
    # Made-up documents: 2 and 3 are copies of 1 and 4, 5 differs from 1 in its capitals only, 6 has no letter.
    text = " ".join(f"the house of {w} and the river" for w in "abcdefghijklmnopqrst")
    texts = [text, text.replace(" ", "  ", 2), "der Hund und die Katze", "der Hund und die Katze", text.replace("the", "The"), "12 !", None, "call +1 (743) 555-1000 the end"]
    rows = [(i, t, ("en", "en", "de", "de", "en", None, None, "en")[i - 1], "s", 9) for i, t in enumerate(texts, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").checkpoint()
        kept.append(sorted(r["doc_id"] for r in docs.collect()))
    assert kept == [[1, 2, 3, 4, 5, 8], [1, 3, 5, 8], [1, 3, 8], [1, 3, 8]]
    assert docs.filter("doc_id = 8").first()["text"] == "call [PHONE] the end"


def test_pipeline_stages_keep_columns(spark, docs):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, "").columns == docs.columns, name
