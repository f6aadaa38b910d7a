"""Batch views of the landed payloads: participant rows of each game and the lines
that must not load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlake.session import work_path
from draftlake.sources.raw import RawTables
from draftlake.sources.store import Store
from draftlake.streaming.payloads import classify_lines, first_lines, parse_payloads, split_games

NORMALIZED_COLUMNS = ("match_id", "participant_id", "team_id", "position", "puuid", "champion_id", "kills",
                      "deaths", "assists", "gold_earned")


def store_normalized(payloads: DataFrame, store: Store) -> DataFrame:
    """Write the match, team, participant, frame and event rows of the landed games, and the
    invalid participant entries with their reasons, under ``landed/``; return the participants."""
    lines = first_lines(parse_payloads(payloads)).persist()
    store.publish({f"landed/{name}": store.stage(f"landed/{name}", rows) for name, rows in split_games(lines).items()})
    lines.unpersist()
    return store.read("landed/participants").select(*NORMALIZED_COLUMNS)


def quarantine_payloads(payloads: DataFrame, matches: DataFrame) -> DataFrame:
    lines = classify_lines(parse_payloads(payloads), matches.select("match_id"))
    return lines.where(F.col("reason").isNotNull()).select("payload_id", "file_name", "reason")


def normalize_matches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_normalized(RawTables(spark, source_dir).match_payloads, Store(spark, work_path(spark, "store")))


def quarantine_payloads_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = RawTables(spark, source_dir)
    return quarantine_payloads(t.match_payloads, t.matches)


# ---- reference SQL (DuckDB) ---------------------------------------------------------------

def json_int_sql(doc: str, field: str, target: str = "INTEGER", integral_only: bool = False) -> str:
    """DuckDB expression applying the payload integer rule to one JSON field."""
    path = f"'$.{field}'"
    text = f"json_extract_string({doc}, {path})"
    fraction = (f"CASE WHEN CAST({text} AS DOUBLE) = floor(CAST({text} AS DOUBLE)) "
                f"THEN TRY_CAST(CAST({text} AS DOUBLE) AS {target}) END" if integral_only
                else f"TRY_CAST(round(CAST({text} AS DOUBLE)) AS {target})")
    return (f"(CASE json_type({doc}, {path}) WHEN 'BIGINT' THEN TRY_CAST({text} AS {target}) "
            f"WHEN 'UBIGINT' THEN TRY_CAST({text} AS {target}) WHEN 'DOUBLE' THEN {fraction} "
            f"WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') "
            f"THEN TRY_CAST({text} AS {target}) END END)")


def json_int_valid_sql(doc: str, field: str) -> str:
    return (f"(json_type({doc}, '$.{field}') IS NULL OR json_type({doc}, '$.{field}') = 'NULL' "
            f"OR {json_int_sql(doc, field)} IS NOT NULL)")


PARSED_PAYLOADS_SQL = r"""
parsed AS (
  SELECT payload_id, file_name, received_at, body,
    CASE WHEN json_valid(body) THEN
      CASE WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.match_id') = 'VARCHAR'
           THEN json_extract_string(body, '$.match_id') END END AS match_id
  FROM match_payloads),
firsts AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY payload_id) AS rn
                              FROM parsed WHERE match_id IS NOT NULL) WHERE rn = 1)"""

_ENTRY_FIELDS = ("participant_id", "team_id", "champion_id", "kills", "deaths", "assists", "gold_earned")

NORMALIZE_MATCHES_SQL = "WITH " + PARSED_PAYLOADS_SQL.strip() + """,
entries AS (SELECT match_id, unnest(json_extract(body, '$.participants[*]')) AS p FROM firsts)
SELECT match_id, """ + f"{json_int_sql('p', 'participant_id')} AS participant_id, {json_int_sql('p', 'team_id')} AS team_id," + """
  json_extract_string(p, '$.position') AS position, json_extract_string(p, '$.puuid') AS puuid,
  """ + ", ".join(f"{json_int_sql('p', f)} AS {f}" for f in _ENTRY_FIELDS[2:]) + """
FROM entries WHERE """ + " AND ".join(json_int_valid_sql("p", f) for f in _ENTRY_FIELDS)

QUARANTINE_PAYLOADS_SQL = "WITH " + PARSED_PAYLOADS_SQL.strip() + """
SELECT payload_id, file_name, reason FROM (
  SELECT p.payload_id, p.file_name,
    CASE WHEN p.match_id IS NULL THEN 'malformed'
         WHEN p.match_id IN (SELECT match_id FROM matches WHERE match_id IS NOT NULL) THEN 'stored'
         WHEN p.payload_id <> f.payload_id THEN 'redelivered' END AS reason
  FROM parsed p LEFT JOIN firsts f ON p.match_id = f.match_id)
WHERE reason IS NOT NULL
"""
