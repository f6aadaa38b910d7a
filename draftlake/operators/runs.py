"""Runs over ordered rows per group (win streaks, play sessions) without sending a
whole group to one task.

A row either starts a new run or continues the current one. The run a row belongs
to is the number of run starts up to and including it. That count is computed in
two levels: inside each (group, chunk) window, where chunks are consecutive
ranges of the order column (a day of games by default), and over the per-chunk
totals of earlier chunks, which are few per group. Run lengths then come from a
plain partially aggregated ``groupBy``, so one very active group is spread over
many tasks instead of one.

Where only totals per group are wanted, ``summarize_runs`` never goes back to the
rows: it makes one summary per group and chunk and then joins the runs that
neighbouring chunks share.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MS = 86_400_000


def run_ids(df: DataFrame, group: Sequence[str], order: Sequence[str], time_col: str,
            starts: Column, chunk_size: int = DAY_MS, carry: Column | None = None,
            starts_from_previous=None) -> DataFrame:
    """Add ``run_id``, the number of run starts in the group up to and including the row.

    ``starts`` is a boolean column: true when the row opens a new run. When a row's
    start depends on the previous row of the group, pass ``carry`` (the value taken
    from the previous row) and ``starts_from_previous(prev_carry)`` returning the
    start flag; the previous row across a chunk edge is found through the chunk
    summaries.
    """
    g = list(group)
    d = df.withColumn("_chunk", F.floor(F.col(time_col) / F.lit(chunk_size)))
    in_chunk = Window.partitionBy(*g, "_chunk").orderBy(*order)
    if carry is not None:
        d = d.withColumn("_carry", carry).withColumn("_prev_carry", F.lag("_carry").over(in_chunk))
        # The first row of a chunk takes its previous row's value from the last row of
        # the group's nearest earlier chunk.
        last = (d.groupBy(*g, "_chunk")
                .agg(F.max_by("_carry", F.struct(*[F.col(o) for o in order])).alias("_chunk_last")))
        by_chunk = Window.partitionBy(*g).orderBy("_chunk")
        last = last.withColumn("_edge_carry", F.lag("_chunk_last").over(by_chunk)).drop("_chunk_last")
        d = (d.join(last, [*g, "_chunk"])
             .withColumn("_prev_carry", F.coalesce("_prev_carry", "_edge_carry"))
             .withColumn("_start", starts_from_previous(F.col("_prev_carry")))
             .drop("_carry", "_edge_carry"))
    else:
        d = d.withColumn("_start", starts)
    d = d.withColumn("_local", F.sum(F.col("_start").cast("long")).over(
        in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    totals = d.groupBy(*g, "_chunk").agg(F.sum(F.col("_start").cast("long")).alias("_n"))
    by_chunk = Window.partitionBy(*g).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_offset", F.coalesce(F.sum("_n").over(by_chunk), F.lit(0))).drop("_n")
    out = d.join(totals, [*g, "_chunk"]).withColumn("run_id", F.col("_offset") + F.col("_local"))
    return out.drop("_chunk", "_local", "_offset", "_start", "_prev_carry")


def summarize_runs(df: DataFrame, group: Sequence[str], order: Sequence[str], time_col: str, carry: Column,
                   starts: Callable[[Column, Column], Column], counted: Column | None = None,
                   chunk_size: int = DAY_MS) -> DataFrame:
    """Per group: ``rows``, ``counted`` rows, ``runs`` and ``longest``, the most counted rows in one run.

    The first row of a group opens a run; another does where ``starts(previous, time)`` is true,
    given ``carry`` of the row before it and its own time. ``order`` begins with ``time_col``.
    Rows are shuffled once, by group and chunk, and the chunks' summaries once, by group."""
    g = list(group)
    in_chunk = Window.partitionBy(*g, "_chunk").orderBy(*order)
    opens = lambda previous, time: F.coalesce(starts(previous, time), F.lit(False)).cast("long")
    rows = df.select(*g, *[o for o in order if o not in g], F.col(time_col).alias("_time"),
                     F.floor(F.col(time_col) / chunk_size).alias("_chunk"),
                     carry.alias("_carry"), (F.lit(True) if counted is None else counted).cast("long").alias("_counted"))
    # Whether the first row of a chunk opens a run depends on the chunk before it, so it is left open here.
    rows = rows.withColumn("_place", F.row_number().over(in_chunk)).withColumn(
        "_opens", F.when(F.col("_place") == 1, 0).otherwise(opens(F.lag("_carry").over(in_chunk), F.col("_time"))))
    rows = rows.withColumn("_run", F.sum("_opens").over(in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = rows.groupBy(*g, "_chunk", "_run").agg(
        F.count("*").alias("_rows"), F.sum("_counted").alias("_counted"), F.min("_time").alias("_time"),
        F.max_by("_carry", "_place").alias("_carry"))
    chunks = runs.groupBy(*g, "_chunk").agg(
        F.sum("_rows").alias("_rows"), F.sum("_counted").alias("_counted"), F.max("_counted").alias("_longest"),
        F.max("_run").alias("_later"), F.min_by("_counted", "_run").alias("_head"), F.max_by("_counted", "_run").alias("_tail"),
        F.min("_time").alias("_time"), F.max_by("_carry", "_run").alias("_carry"))

    by_chunk = Window.partitionBy(*g).orderBy("_chunk")
    chunks = chunks.withColumn("_opens", F.when(F.row_number().over(by_chunk) == 1, 1).otherwise(
        opens(F.lag("_carry").over(by_chunk), F.col("_time"))))
    last = F.sum(F.col("_opens") + F.col("_later")).over(by_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # The first and the last run of a chunk may go on in its neighbours; they meet under their number.
    zero = F.lit(0).cast("long")
    edges = chunks.withColumn("_last", last).select(*g, F.inline(F.array(
        F.struct((F.col("_last") - F.col("_later")).alias("_run"), F.col("_head").alias("_length"), "_rows", "_counted", "_longest"),
        F.struct(F.col("_last").alias("_run"), F.when(F.col("_later") > 0, F.col("_tail")).otherwise(zero).alias("_length"),
                 zero.alias("_rows"), zero.alias("_counted"), zero.alias("_longest")))))
    joined = edges.groupBy(*g, "_run").agg(F.sum("_length").alias("_length"), F.sum("_rows").alias("_rows"),
                                           F.sum("_counted").alias("_counted"), F.max("_longest").alias("_longest"))
    return joined.groupBy(*g).agg(F.sum("_rows").alias("rows"), F.sum("_counted").alias("counted"), F.max("_run").alias("runs"),
                                  F.max(F.greatest("_length", "_longest")).alias("longest"))
