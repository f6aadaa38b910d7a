"""SimHash near-duplicates, with pigeonring filtering of the candidates.

The 64 bits of a fingerprint are cut into segments that form a ring. If two fingerprints
differ in at most t bits, then from some segment on every chain of l consecutive segments
differs in at most l * t / m bits, m being the number of segments. Chains with a budget
below one bit must be equal, so they serve as join keys; the budgets of the longer chains
prune the pairs before their whole distance is checked. Links are sought between distinct
fingerprints only, however many documents share one."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from draftlake.llm.components import connected_components
from draftlake.llm.texts import per_text
from draftlake.operators.checkpoints import materialize
from draftlake.sources.raw import read_raw

SEED = 42
#: Fingerprints that agree in one chain are compared pairwise up to this number. Larger
#: groups are linked through the values one bit away from their members.
PAIRWISE = 200
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None, shingle_words: int, block: int = 1 << 18) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number; 0 without words."""
    words = (text or "").encode().lower().split()  # bytes: lower-cases A-Z, splits at ASCII white space
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    grams = zip(*(islice(words, i, None) for i in range(shingle_words))) if n > 1 or len(words) >= shingle_words else [words]
    hashes, ones = map(xxh64_intdigest, map(b" ".join, grams), repeat(SEED)), np.zeros(64, np.int64)
    for at in range(0, n, block):
        some = np.fromiter(islice(hashes, block), ">u8", min(block, n - at)).view(np.uint8).reshape(-1, 8)
        for i in range(8):
            ones[8 * i:8 * i + 8] += np.bincount(some[:, i], minlength=256) @ _BITS_OF_BYTE
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def _fingerprints(shingle_words: int):
    return lambda texts: [[fingerprint(t, shingle_words) for t in texts]]


def _differing(bits: Column) -> Column:
    return F.bit_count(F.col("a.hash").bitwiseXOR(F.col("b.hash")).bitwiseAND(bits))


def _long(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def linked_fingerprints(hashes: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b) that connect all of the distinct values in column ``hash`` that differ in
    at most ``max_bits`` bits; every pair given does so."""
    if max_bits < 1:
        return hashes.select(F.col("hash").alias("a"), F.col("hash").alias("b")).limit(0)
    segments = 3 * max_bits + 1
    edges = [round(64 * i / segments) for i in range(segments + 1)]
    bits = [((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1) for i in range(segments)]
    chain = lambda start, length: _long(sum(bits[(start + i) % segments] for i in range(length)))
    equal = (segments - 1) // max_bits  # the longest chains with a budget below one bit
    keys = F.explode(F.array(*(F.struct(F.lit(s).alias("start"), F.col("hash").bitwiseAND(F.lit(chain(s, equal))).alias("bits"))
                               for s in range(segments)))).alias("key")
    keyed = hashes.select("hash", keys).select("hash", "key.start", "key.bits")
    sizes = keyed.groupBy("start", "bits").count().filter("count > 1")
    keyed = materialize(keyed.join(sizes, ["start", "bits"]), "chains")

    few = keyed.filter(F.col("count") <= PAIRWISE)
    within = (F.col("a.start") == F.col("b.start")) & (F.col("a.bits") == F.col("b.bits")) & (F.col("a.hash") < F.col("b.hash"))
    for length in range(equal + 1, segments):
        masks = F.array(*(F.lit(chain(s, length)) for s in range(segments)))
        if (length + 1) * max_bits // segments > length * max_bits // segments:  # the tightest chain of each budget
            within &= _differing(F.get(masks, F.col("a.start"))) <= length * max_bits // segments
    within &= _differing(F.lit(-1)) <= max_bits
    pairs = few.alias("a").join(few.alias("b"), within).select(F.col("a.hash").alias("a"), F.col("b.hash").alias("b"))
    return pairs.union(_linked_by_centres(keyed.filter(F.col("count") > PAIRWISE).select("hash").distinct(), max_bits))


def _ball(radius: int) -> list[int]:
    """All 64-bit values with at most ``radius`` bits set."""
    found = {0}
    for _ in range(radius):
        found |= {x ^ (1 << i) for x in found for i in range(64)}
    return sorted(found)


def _linked_by_centres(hashes: DataFrame, max_bits: int) -> DataFrame:
    """Links for large groups: two values differ in at most two bits if and only if some value
    is at most one bit from both (for other limits, half of the limit from each). Each value
    goes to the values around it, and all that meet at one of these are linked to the
    smallest, so work grows with the number of values, not of pairs."""
    def around(radius: int) -> DataFrame:
        masks = F.array(*(F.lit(_long(x)) for x in _ball(radius)))
        return hashes.select("hash", F.explode(F.transform(masks, lambda m: m.bitwiseXOR(F.col("hash")))).alias("centre"))

    least = around(max_bits // 2).groupBy("centre").agg(F.min("hash").alias("least"))
    links = around(max_bits - max_bits // 2).join(least, "centre").filter("hash != least")
    return links.select(F.col("hash").alias("a"), F.col("least").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """For every row its fingerprint and the smallest id among the rows it is linked to.

    Rows are linked if their fingerprints differ in at most ``max_bits`` bits, directly or
    through others. Texts without words have fingerprint zero and are linked like any
    other. Repeated rows stay repeated; a null id is never the smallest unless all are
    null; an empty table gives an empty result. Very long texts count with all their words.
    Other columns are not read."""
    rows = materialize(per_text(docs, partial(_fingerprints, shingle_words), "hash long", id_col, text_col), "fingerprints")
    classes = materialize(rows.groupBy("hash").agg(F.min("doc_id").alias("first_id")), "classes")
    roots = connected_components(linked_fingerprints(classes.select("hash"), max_bits)).toDF("hash", "root")
    rooted = materialize(classes.join(roots, "hash", "left").withColumn("root", F.coalesce("root", "hash")), "roots")
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = rooted.join(least, "root").select("hash", "component_id")
    return rows.join(found, "hash").select("doc_id", F.lpad(F.lower(F.hex("hash")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return near_duplicates(read_raw(spark, source_dir, "documents"))
