"""Stream jobs over a folder of raw tables: the payload table is the landing file,
the matches table the games already stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlake.plans.draft import champion_rates
from draftlake.plans.games import GAMES_SQL, PARTICIPANTS_SQL
from draftlake.session import work_path
from draftlake.sources.raw import RawTables
from draftlake.streaming.batch import PARSED_PAYLOADS_SQL, json_int_sql
from draftlake.streaming.landing import (
    champion_pick_counts,
    new_games_per_hour,
    read_output,
    run_arrival_counts,
    run_landing_stream,
)

def _landing(source_dir: str) -> str:
    """The payload table as a stream source, be it one file or a folder of part files. A
    stream lists a plain file path as an empty folder, so the path is given as a pattern."""
    return f"{source_dir.rstrip('/')}/match_payloads.parque[t]"


def _run(spark: SparkSession, source_dir: str, with_rates: bool = False) -> str:
    t = RawTables(spark, source_dir)
    out_root = work_path(spark, "landing")
    rates = champion_rates(t.matches, t.player_stats) if with_rates else None
    run_landing_stream(spark, _landing(source_dir), out_root, t.matches.select("match_id"), rates, glob="*")
    return out_root


def ingest_match_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load each new game of the landing stream once; return the new matches rows."""
    out_root = _run(spark, source_dir)
    return read_output(spark, out_root, "matches").select(
        "match_id", "game_creation", "game_duration", "game_version", "region", "team_100_win")


def stream_champion_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    out_root = _run(spark, source_dir)
    return champion_pick_counts(read_output(spark, out_root, "participant_entries"))


def stream_hourly_arrivals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines per hour from a stateful streaming count; new games per hour from the
    landing stream's new-game output."""
    out_root = _run(spark, source_dir)
    counts_path = f"{out_root}/hourly_lines"
    run_arrival_counts(spark, _landing(source_dir), counts_path, f"{out_root}/_checkpoint_hourly", glob="*")
    lines = spark.read.parquet(counts_path)
    found = new_games_per_hour(read_output(spark, out_root, "new_games"))
    return (lines.join(found, "window_start", "left")
            .select("window_start", "lines", F.coalesce("new_games", F.lit(0)).alias("new_games")))


def stream_score_drafts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    out_root = _run(spark, source_dir, with_rates=True)
    return read_output(spark, out_root, "scores").select("match_id", F.col("probability").cast("double"))


# ---- reference SQL (DuckDB) ---------------------------------------------------------------


_NEW_GAMES_SQL = "WITH " + PARSED_PAYLOADS_SQL.strip() + """,
new_games AS (SELECT * FROM firsts WHERE match_id NOT IN (SELECT match_id FROM matches WHERE match_id IS NOT NULL)),
entries AS (SELECT match_id, unnest(json_extract(body, '$.participants[*]')) AS p FROM new_games)"""

INGEST_MATCH_STREAM_SQL = _NEW_GAMES_SQL + """,
teams AS (SELECT match_id, unnest(json_extract(body, '$.teams[*]')) AS t FROM new_games),
win AS (SELECT match_id, any_value(CASE WHEN json_type(t, '$.win') = 'BOOLEAN'
          THEN CASE json_extract_string(t, '$.win') WHEN 'true' THEN 1 ELSE 0 END END) AS w
        FROM teams WHERE """ + json_int_sql("t", "team_id") + """ = 100 GROUP BY 1)
SELECT n.match_id, """ + json_int_sql("n.body", "game_creation", "BIGINT") + """ AS game_creation,
  """ + json_int_sql("n.body", "game_duration") + """ AS game_duration,
  json_extract_string(n.body, '$.game_version') AS game_version,
  json_extract_string(n.body, '$.region') AS region, CAST(w.w AS SMALLINT) AS team_100_win
FROM new_games n LEFT JOIN win w ON n.match_id = w.match_id
"""

STREAM_CHAMPION_COUNTS_SQL = _NEW_GAMES_SQL + """
SELECT champion_id, count(*) AS picks FROM (
  SELECT """ + json_int_sql("p", "champion_id", integral_only=True) + """ AS champion_id FROM entries)
WHERE champion_id IS NOT NULL GROUP BY 1
"""

STREAM_HOURLY_ARRIVALS_SQL = _NEW_GAMES_SQL + """
SELECT date_trunc('hour', p.received_at) AS window_start, count(*) AS lines,
  count(*) FILTER (WHERE p.payload_id IN (SELECT payload_id FROM new_games)) AS new_games
FROM parsed p GROUP BY 1
"""

STREAM_SCORE_DRAFTS_SQL = "WITH " + GAMES_SQL.strip() + ",\n" + PARTICIPANTS_SQL.strip() + """,
rates AS (SELECT champion_id, (count(*) FILTER (WHERE win) + 10) / (count(*) + 20) AS rate
          FROM participants WHERE labelled GROUP BY 1),
""" + _NEW_GAMES_SQL[len("WITH "):].strip() + """,
rated AS (SELECT e.match_id, """ + json_int_sql("e.p", "team_id") + """ AS team_id, coalesce(r.rate, 0.5) AS rate
          FROM entries e LEFT JOIN rates r ON r.champion_id = """ + json_int_sql("e.p", "champion_id", integral_only=True) + """),
sides AS (SELECT match_id, avg(rate) FILTER (WHERE team_id = 100) AS a, avg(rate) FILTER (WHERE team_id = 200) AS b
          FROM rated GROUP BY 1)
SELECT match_id, a / (a + b) AS probability FROM sides
"""
