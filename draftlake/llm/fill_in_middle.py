"""Fill-in-middle training text: a document cut into prefix, middle and suffix, middle last.

Texts are cut between units (a run of letters, or any other character). ``regexp_count`` says
how many units a text has; two cut points are drawn from them, and a pattern made for the row
takes the prefix and the middle as counted repetitions of the unit. The repetitions are
possessive, so the match runs in a loop and long texts need no deep stack. One match captures
all three parts, and its replacement puts them in their new order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlake.sources.raw import read_raw

UNIT = "(?:[A-Za-z]++|[^A-Za-z])"
#: Marks before the prefix, the suffix and the middle. A text that holds one stays as it is.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Out of 100 texts, so many are cut, and of 100 cut ones, so many start with the suffix.
CUT_PERCENT, SUFFIX_FIRST_PERCENT = 90, 20
#: Per form, the captured parts (1 prefix, 2 middle, 3 suffix) in the output, the pattern that
#: reads them from it, and their order in the text.
LAYOUTS = {
    "psm": (f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2", rf"(?s)\A{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*)", "$1$3$2"),
    "spm": (f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2", rf"(?s)\A{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*)", "$2$3$1"),
}


def draws(id_col: str, seed: int, count: int) -> list[Column]:
    """Repeatable 32-bit numbers of a row: groups of eight hex digits of SHA-256 of ``seed:id``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(count)]


def fill_in_middle(docs: DataFrame, seed: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its number of units ``n``, the form and the training text ``output``.

    ``psm`` is prefix, suffix, middle and ``spm`` suffix, prefix, middle, each after its mark.
    ``plain`` texts are unchanged: empty ones, those that hold a mark, and a drawn share. A null
    text counts as empty, and rows without an id share their draws. Repeated rows give the same
    output each, very long texts are cut like others, an empty table gives an empty result, and
    columns other than the id and the text are not read."""
    first, second, cut, order = (F.col(f"_draw{i}") for i in range(4))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
                       *[d.alias(f"_draw{i}") for i, d in enumerate(draws(id_col, seed, 4))])
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    form = (F.when((F.col("text") == "") | marked | (cut % 100 >= CUT_PERCENT), "plain")
            .when(order % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm"))
    rows = rows.withColumns({"n": F.regexp_count("text", F.lit(UNIT)).cast("long"), "form": form})
    ends = [draw % (F.col("n") + 1) for draw in (first, second)]
    rows = rows.withColumns({"_start": F.least(*ends), "_end": F.greatest(*ends)})
    pattern = F.concat(F.lit(rf"(?s)\A({UNIT}{{"), F.col("_start"), F.lit(rf"}}+)({UNIT}{{"),
                       F.col("_end") - F.col("_start"), F.lit("}+)(.*)"))
    replacement = F.when(F.col("form") == "psm", LAYOUTS["psm"][0]).otherwise(LAYOUTS["spm"][0])
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, replacement))
    return rows.select("doc_id", "n", "form", output.alias("output"))


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that :func:`fill_in_middle` made an output from."""
    column = F.col(output)
    for name, (_, pattern, order) in LAYOUTS.items():
        column = F.when(F.col(form) == name, F.regexp_replace(output, pattern, order)).otherwise(column)
    return column


def part_lengths(output: str = "output", form: str = "form") -> tuple[Column, Column]:
    """Characters of the prefix and of the middle; null for plain texts. The text holds no mark,
    so the first of each in the output is the one put there."""
    at = {mark: F.instr(output, mark) for mark in (PREFIX, SUFFIX, MIDDLE)}
    after_prefix = F.when(F.col(form) == "psm", at[SUFFIX]).when(F.col(form) == "spm", at[MIDDLE])
    middle = F.when(F.col(form) != "plain", F.length(output) - at[MIDDLE] - len(MIDDLE) + 1)
    return (after_prefix - at[PREFIX] - len(PREFIX)).cast("long"), middle.cast("long")


def cut_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's form and part lengths, with digests of the output and of the text rebuilt from it."""
    made = fill_in_middle(read_raw(spark, source_dir, "documents"))
    prefix_chars, middle_chars = part_lengths()
    return made.select("doc_id", "n", "form", prefix_chars.alias("prefix_chars"), middle_chars.alias("middle_chars"),
                       F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256"))
