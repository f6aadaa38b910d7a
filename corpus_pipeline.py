"""A document table turned into packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept, written as Parquet, so a stage
can be looked at, and repeated, by itself. All stages but the last keep the columns of
``documents``, and whatever else the table has.

Null texts and texts without a letter leave in the first stage. Repeated rows of one document
stay or leave together; of other equal or nearly equal documents the smallest id stays. Nulls
in other columns change nothing, very long texts are read whole, and an empty table passes
through as an empty table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlake.llm import exact_dedup, language_id, packing, private_data, simhash
from draftlake.llm.byte_bpe import default_path
from draftlake.operators.checkpoints import materialize
from draftlake.sources.raw import read_raw


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leaves out documents without letters and those whose language can't be told."""
    return language_id.keep_identified(docs, language_id.train(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of equal texts."""
    return exact_dedup.without_rows(docs, exact_dedup.exact_duplicates(docs).filter("not kept").select("doc_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of linked fingerprints."""
    found = simhash.near_duplicates(docs, shingle_words=3, max_bits=2)
    return exact_dedup.without_rows(docs, found.filter("not (doc_id <=> component_id)").select("doc_id"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replaces personal data by its kind; ``n_chars`` follows the new text."""
    masked = private_data.mask_private_data(docs, private_data.train(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Places every document in sequences of 1024 tokens."""
    return packing.pack_documents(docs, default_path("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of a folder."""
    docs = read_raw(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
