"""Structured Streaming over the landing folder of match payloads.

``readStream`` picks up payload files as they land; ``foreachBatch`` classifies each
micro-batch and writes every output of batch N to a ``batch_id=N`` folder with
overwrite. A replayed batch therefore rewrites its own folders and adds nothing,
and the checkpoint makes a restart resume after the last committed batch. Games
already stored, or landed by another batch, are dropped before a game is split
into rows, so keyless rows such as events are never doubled.

Outputs under the output root: ``lines`` (every line with its reason, if any),
``new_games``, ``matches``, ``team_stats``, ``player_stats`` (valid participant
entries), ``participant_entries`` (all entries), ``rejected_participants``,
``match_timeline``, ``match_events``, ``collection_progress`` and, when rates are
given, ``scores``. Rows for the typed tables obey their rules: one that lacks a required
column goes to ``rejected_<table>`` with its reasons, and the first entry of a key is kept.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlake.operators.keyed import anti_join_keys, first_per_key
from draftlake.operators.validate import null_rules, split_valid, with_reasons
from draftlake.schema import SPECS
from draftlake.sources.store import is_missing
from draftlake.streaming.payloads import (
    PAYLOAD_SCHEMA,
    classify_lines,
    event_entries,
    frame_entries,
    game_rows,
    parse_payloads,
    participant_entries,
    team_entries,
)

DEFAULT_GLOB = "match_payloads*"
NEUTRAL_RATE = 0.5


def read_output(spark: SparkSession, out_root: str, name: str) -> DataFrame | None:
    """All batches of one output, or None before the first batch has written it."""
    try:
        return spark.read.parquet(f"{out_root}/{name}")
    except AnalysisException as err:
        if not is_missing(err):   # an unreadable output must not let its games load again
            raise
        return None


def _as_table(df: DataFrame, name: str) -> DataFrame:
    """Project onto a stored table's columns, missing ones null."""
    spec = SPECS[name]
    types = dict(field.split(" ", 1) for field in (c.strip() for c in spec.columns.split(",")))
    return df.select(*[(F.col(c) if c in df.columns else F.lit(None)).cast(types[c]).alias(c)
                       for c in spec.column_names])


class LandingBatchWriter:
    """The ``foreachBatch`` function of the landing stream."""

    def __init__(self, out_root: str, stored_ids: DataFrame, rates: DataFrame | None = None):
        self.out_root = out_root
        self.stored_ids = stored_ids.select("match_id")
        self.rates = rates

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.out_root}/{name}/batch_id={batch_id}")

    def _others(self, spark: SparkSession, name: str, batch_id: int) -> DataFrame | None:
        """What other batches have written of one output."""
        written = read_output(spark, self.out_root, name)
        return None if written is None else written.where(F.col("batch_id") != batch_id)

    def _write_table(self, rows: DataFrame, name: str, batch_id: int) -> None:
        """Write rows of a typed table under its rules, with ids above those of other batches."""
        spec = SPECS[name]
        valid, rejected = split_valid(with_reasons(rows, null_rules(spec.required_columns)))
        self._write(rejected, f"rejected_{name}", batch_id)
        if spec.key and "entry_no" in rows.columns:
            valid = first_per_key(valid, spec.key, ["entry_no"])
        if spec.new_ids:
            others = self._others(rows.sparkSession, name, batch_id)
            top = (others.agg(F.max("id")).first()[0] if others is not None else None) or 0
            valid = valid.withColumn("id", F.monotonically_increasing_id() + F.lit(top + 1))
        self._write(_as_table(valid, name), name, batch_id)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_payloads(batch).persist()
        landed = self._others(spark, "new_games", batch_id)
        lines = classify_lines(parsed, self.stored_ids, landed).persist()
        self._write(lines.select("payload_id", "file_name", "received_at", "match_id", "reason",
                                 F.col("reason").isNull().alias("is_new")), "lines", batch_id)
        new = lines.where(F.col("reason").isNull())
        self._write(new.select("match_id", "payload_id", "received_at"), "new_games", batch_id)
        self._write_table(game_rows(new), "matches", batch_id)
        self._write_table(team_entries(new), "team_stats", batch_id)
        entries = participant_entries(new).persist()
        self._write(entries, "participant_entries", batch_id)
        valid = entries.where(F.size("invalid") == 0)
        self._write_table(valid, "player_stats", batch_id)
        self._write(entries.where(F.size("invalid") > 0).select("payload_id", "match_id", "entry_no",
                                                                F.col("invalid").alias("reasons")),
                    "rejected_participants", batch_id)
        self._write_table(frame_entries(new), "match_timeline", batch_id)
        self._write_table(event_entries(new), "match_events", batch_id)
        players = (valid.where(F.col("puuid").isNotNull())
                   .groupBy("puuid").agg(F.min("received_at").alias("processed_at")))
        recorded = self._others(spark, "collection_progress", batch_id)
        if recorded is not None:
            players = anti_join_keys(players, recorded, ["puuid"])
        self._write_table(players, "collection_progress", batch_id)
        if self.rates is not None:
            self._write(score_entries(entries, self.rates), "scores", batch_id)
        entries.unpersist()
        lines.unpersist()
        parsed.unpersist()


def score_entries(entries: DataFrame, rates: DataFrame) -> DataFrame:
    """p = a / (a + b), a and b the mean champion rates of team 100's and team 200's
    entries; unreadable or unseen champions rate 0.5."""
    rated = (entries.join(rates.withColumnRenamed("champion_id", "champion_id_integral"),
                          "champion_id_integral", "left")
             .withColumn("rate", F.coalesce("rate", F.lit(NEUTRAL_RATE))))
    sides = rated.groupBy("match_id").agg(
        F.avg(F.when(F.col("team_id") == 100, F.col("rate"))).alias("a"),
        F.avg(F.when(F.col("team_id") == 200, F.col("rate"))).alias("b"))
    return sides.select("match_id", (F.col("a") / (F.col("a") + F.col("b"))).alias("probability"))


def run_landing_stream(spark: SparkSession, landing_dir: str, out_root: str, stored_ids: DataFrame,
                       rates: DataFrame | None = None, glob: str = DEFAULT_GLOB,
                       max_files_per_trigger: int | None = None, checkpoint: str | None = None):
    """Process every payload file landed so far (``availableNow``) and stop.

    Rerunning with the same output root and checkpoint resumes where the last run
    stopped; files that arrived since are processed, earlier ones are not read again.
    """
    reader = spark.readStream.schema(PAYLOAD_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir)
    query = (stream.writeStream.foreachBatch(LandingBatchWriter(out_root, stored_ids, rates))
             .option("checkpointLocation", checkpoint or f"{out_root}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def run_arrival_counts(spark: SparkSession, landing_dir: str, out_path: str, checkpoint: str,
                       glob: str = DEFAULT_GLOB):
    """Lines landed per hour as a stateful streaming aggregation.

    Hour windows of ``received_at`` are counted in complete mode: the counts live in the
    query's state store, survive restarts through the checkpoint, and a line arriving
    late still lands in its own hour. State grows with the number of hours, not lines.
    Each trigger rewrites the full result."""
    stream = spark.readStream.schema(PAYLOAD_SCHEMA).option("pathGlobFilter", glob).parquet(landing_dir)
    counts = (stream.groupBy(F.window("received_at", "1 hour").alias("w"))
              .agg(F.count("*").alias("lines"))
              .select(F.col("w.start").alias("window_start"), "lines"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    query = (counts.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def new_games_per_hour(new_games: DataFrame) -> DataFrame:
    """New games found per hour of their line's arrival."""
    return (new_games.groupBy(F.window("received_at", "1 hour").alias("w"))
            .agg(F.count("*").alias("new_games"))
            .select(F.col("w.start").alias("window_start"), "new_games"))


def hourly_arrivals(lines: DataFrame) -> DataFrame:
    """Lines landed and new games found per hour of arrival."""
    w = F.window("received_at", "1 hour")
    return (lines.groupBy(w.alias("w"))
            .agg(F.count("*").alias("lines"), F.count_if(F.col("is_new")).alias("new_games"))
            .select(F.col("w.start").alias("window_start"), "lines", "new_games"))


def champion_pick_counts(entries: DataFrame) -> DataFrame:
    """Picks per champion over the participant entries of new games."""
    return (entries.where(F.col("champion_id_integral").isNotNull())
            .groupBy(F.col("champion_id_integral").alias("champion_id"))
            .agg(F.count("*").alias("picks")))
