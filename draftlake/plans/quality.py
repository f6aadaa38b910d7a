"""Data quality and upkeep: row counts, duplicate and orphan reports, quarantine
reasons, champion name resolution, key lookups, collection counters, rank history,
position normalisation and newest-snapshot refreshes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlake.functions import role_of
from draftlake.operators.keyed import first_per_key, upsert_latest
from draftlake.operators.updates import key_conflicts, update_rows
from draftlake.operators.validate import orphan_rows, split_valid, with_parent_flag, with_reasons
from draftlake.plans.players import latest_rank
from draftlake.schema import SPECS
from draftlake.session import work_path
from draftlake.sources.raw import RawTables, read_raw
from draftlake.sources.store import Store

COUNTED_TABLES = ("matches", "team_stats", "player_stats", "match_timeline", "match_events",
                  "champion_mastery", "summoners", "summoner_elo_history", "collection_progress",
                  "champion_synergies", "champion_matchups", "match_payloads")

NATURAL_KEYS = {
    "matches": ("match_id",),
    "team_stats": ("match_id", "team_id"),
    "player_stats": ("match_id", "team_id", "position"),
    "match_timeline": ("match_id", "minute"),
    "champion_mastery": ("puuid", "champion_id"),
    "summoners": ("puuid",),
    "summoner_elo_history": ("puuid", "patch"),
}

# Child table, its key column, parent table, parent key column.
PARENT_LINKS = (
    ("team_stats", "match_id", "matches", "match_id"),
    ("player_stats", "match_id", "matches", "match_id"),
    ("match_timeline", "match_id", "matches", "match_id"),
    ("match_events", "match_id", "matches", "match_id"),
    ("summoner_elo_history", "puuid", "summoners", "puuid"),
)


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def count_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact row count per table; Parquet answers these from file metadata."""
    return _union_all([df.agg(F.count("*").alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()])


def duplicate_report(tables: dict[str, DataFrame], keys: dict[str, Sequence[str]] = NATURAL_KEYS) -> DataFrame:
    """Per table: rows, distinct natural keys (null is a value) and exact repeated rows.

    One aggregation collapses equal rows with their multiplicity; a second, over
    that smaller result, counts distinct keys."""
    frames = []
    for name, df in tables.items():
        whole = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
        rows = whole.agg(F.sum("_n").alias("rows"), F.count("*").alias("_distinct_rows"))
        distinct_keys = whole.select(*keys[name]).distinct().agg(F.count("*").alias("distinct_keys"))
        frames.append(rows.withColumn("table_name", F.lit(name))
                      .join(distinct_keys.withColumn("table_name", F.lit(name)), "table_name")
                      .select("table_name", F.coalesce("rows", F.lit(0)).alias("rows"), "distinct_keys",
                              (F.coalesce("rows", F.lit(0)) - F.col("_distinct_rows")).alias("repeated_rows")))
    return _union_all(frames)


def find_orphans(tables: dict[str, DataFrame], links=PARENT_LINKS) -> DataFrame:
    """Child rows whose parent key matches no parent row, one per (child table, id)."""
    frames = []
    for child, column, parent, parent_column in links:
        rows = orphan_rows(tables[child].select("id", column), column, tables[parent], parent_column)
        frames.append(rows.dropDuplicates(["id"]).select(
            F.lit(child).alias("child_table"), "id", F.col(column).cast("string").alias("parent_key")))
    return _union_all(frames)


def quarantine_player_stats(player_stats: DataFrame, matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with every failed rule) of raw participant rows."""
    checked = with_parent_flag(player_stats, "match_id", matches, "match_id")
    checked = with_reasons(checked, [
        ("null_champion_id", F.col("champion_id").isNull()),
        ("null_team_id", F.col("team_id").isNull()),
        ("null_position", F.col("position").isNull()),
        ("orphan_match", ~F.col("_has_parent")),
    ]).drop("_has_parent")
    valid, rejected = split_valid(checked)
    return valid, rejected


def store_quarantined(store: Store, player_stats: DataFrame, matches: DataFrame) -> DataFrame:
    """Keep the valid rows in ``_valid/player_stats``, ready to load, and the rejected ones with
    their reasons in ``_rejected/player_stats``; return the latter."""
    valid, rejected = quarantine_player_stats(player_stats, matches)
    store.overwrite("_valid/player_stats", valid)
    store.overwrite("_rejected/player_stats", rejected)
    return store.read("_rejected/player_stats")


def champion_name_conflicts(player_stats: DataFrame) -> DataFrame:
    """Champion ids stored under two or more distinct names, with the names sorted."""
    named = player_stats.where(F.col("champion_id").isNotNull() & F.col("champion_name").isNotNull())
    # Count per (id, name) first: the later list holds distinct names only.
    per_name = named.groupBy("champion_id", "champion_name").agg(F.count("*").alias("n"))
    out = per_name.groupBy("champion_id").agg(
        F.array_sort(F.collect_list("champion_name")).alias("names"), F.sum("n").alias("rows"))
    return out.where(F.size("names") >= 2)


def agreed_names(df: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """One name per id (columns ``id``, ``name``): the most frequent trimmed name among
    rows with both, ties to the name that sorts first by code point.

    Counts are partial aggregates per (id, name); the result has one row per id."""
    named = (df.where(F.col(id_col).isNotNull() & F.col(name_col).isNotNull())
             .select(F.col(id_col).alias("id"), F.trim(name_col).alias("name")))
    counts = named.groupBy("id", "name").agg(F.count("*").alias("n"))
    return first_per_key(counts, ["id"], [F.col("n").desc(), F.col("name").asc()]).drop("n")


def attach_names(df: DataFrame, names: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add a name column for each id column (``{id_column: name_column}``) by a left join
    with a one-row-per-id name table."""
    out = df
    for id_col, name_col in columns.items():
        out = out.join(names.select(F.col("id").alias(id_col), F.col("name").alias(name_col)), id_col, "left")
    return out


def spell_names(player_stats: DataFrame) -> DataFrame:
    """One agreed name per summoner spell id, from both spell slots of participant rows."""
    both = (player_stats.select(F.col("summoner_1_id").alias("sid"), F.col("summoner_1_name").alias("sname"))
            .unionByName(player_stats.select(F.col("summoner_2_id").alias("sid"),
                                             F.col("summoner_2_name").alias("sname"))))
    return agreed_names(both, "sid", "sname")


def resolve_names(team_stats: DataFrame, player_stats: DataFrame) -> DataFrame:
    """Each positive ban of each team row with the agreed champion name."""
    bans = (team_stats.select("id", *[f"ban_{i}_champion_id" for i in range(1, 6)]).dropDuplicates(["id"])
            .selectExpr("id", "stack(5, " + ", ".join(f"{i}, ban_{i}_champion_id" for i in range(1, 6))
                        + ") AS (slot, ban_champion_id)")
            .where(F.col("ban_champion_id") > 0))
    names = agreed_names(player_stats, "champion_id", "champion_name")
    return (attach_names(bans, names, {"ban_champion_id": "resolved_name"})
            .select("id", F.col("slot").cast("int"), "ban_champion_id", "resolved_name"))


def most_frequent(df: DataFrame, column: str):
    """The non-null value of ``column`` with the most rows, ties to the smallest."""
    row = (df.where(F.col(column).isNotNull()).groupBy(column).count()
           .orderBy(F.col("count").desc(), F.col(column).asc()).first())
    return None if row is None else row[column]


def lookup_rows(player_stats: DataFrame, events: DataFrame, champion_id=None, puuid=None,
                event_type: str = "ELITE_MONSTER_KILL") -> DataFrame:
    """Every participant row of one champion or one player and every event of one type.

    The keys become literal filters, so Parquet skips row groups whose statistics
    exclude them."""
    champion_id = most_frequent(player_stats, "champion_id") if champion_id is None else champion_id
    puuid = most_frequent(player_stats, "puuid") if puuid is None else puuid
    players = (player_stats.where((F.col("champion_id") == champion_id) | (F.col("puuid") == puuid))
               .select("id", "match_id").dropDuplicates(["id"]))
    found = events.where(F.col("event_type") == event_type).select("id", "match_id").dropDuplicates(["id"])
    return (players.select(F.lit("player_stats").alias("source"), "id", "match_id")
            .unionByName(found.select(F.lit("match_events").alias("source"), "id", "match_id")))


def pending_players(player_stats: DataFrame, progress: DataFrame) -> DataFrame:
    """Known players (non-null puuid in participant rows) not yet processed."""
    known = player_stats.where(F.col("puuid").isNotNull()).select("puuid").distinct()
    done = progress.where(F.col("puuid").isNotNull()).select("puuid")
    return known.join(done, "puuid", "left_anti")


def collection_stats(matches: DataFrame, player_stats: DataFrame, progress: DataFrame) -> DataFrame:
    """Collection counters as (key, value) text rows."""
    total_matches = matches.agg(F.count_distinct("match_id").alias("v"))
    total_players = player_stats.agg(F.count_distinct("puuid").alias("v"))
    processed = progress.agg(F.count_distinct("puuid").alias("v"))
    pending = pending_players(player_stats, progress).agg(F.count("*").alias("v"))
    latest = matches.agg(F.max("game_creation").alias("v"))
    parts = [("total_matches", total_matches), ("total_players", total_players),
             ("processed_players", processed), ("pending_players", pending),
             ("latest_game_creation", latest)]
    return _union_all([df.select(F.lit(k).alias("key"), F.col("v").cast("string").alias("value"))
                       for k, df in parts])


def elo_history(elo: DataFrame) -> DataFrame:
    """One rank per (puuid, patch): the latest observation."""
    return latest_rank(elo).select("id", "puuid", "patch", "tier", "rank", "lp", "recorded_at")


def rank_distribution(elo: DataFrame) -> DataFrame:
    """Players per (patch, tier) from each player's latest observation in the patch."""
    latest = latest_rank(elo).withColumn("tier", F.upper(F.trim("tier")))
    return latest.groupBy("patch", "tier").agg(F.count("*").alias("players"))


def normalize_positions(player_stats: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(updated rows with canonical positions, report of id, old and new position and
    whether the new (match, team, role) key conflicts)."""
    loaded = first_per_key(player_stats.where(F.col("champion_id").isNotNull()),
                           ["match_id", "team_id", "position"], ["id"])
    updated = update_rows(loaded.withColumn("old_position", F.col("position")), F.lit(True),
                          {"position": role_of("position")})
    flagged = key_conflicts(updated, ["match_id", "team_id", "position"])
    report = flagged.select("id", "old_position", F.col("position").alias("new_position"), "conflict")
    return flagged.select(*player_stats.columns), report


def refresh_latest(stored: DataFrame, changes: DataFrame, key, version) -> DataFrame:
    """Apply changes: per key the newest row by ``version`` wins; reapplying is harmless."""
    return upsert_latest(stored, changes, key, version)


# ---- jobs --------------------------------------------------------------------------------

def _tables(spark: SparkSession, source_dir: str, names) -> dict[str, DataFrame]:
    return {n: read_raw(spark, source_dir, n) for n in names}


def count_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return count_rows(_tables(spark, source_dir, COUNTED_TABLES))


def duplicate_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_report(_tables(spark, source_dir, NATURAL_KEYS))


def find_orphans_job(spark: SparkSession, source_dir: str) -> DataFrame:
    names = {c for link in PARENT_LINKS for c in (link[0], link[2])}
    return find_orphans(_tables(spark, source_dir, names))


def quarantine_player_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = RawTables(spark, source_dir)
    stored = store_quarantined(Store(spark, work_path(spark, "store")), t.player_stats, t.matches)
    return stored.dropDuplicates(["id"]).select("id", "match_id", "reasons")


def champion_name_conflicts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return champion_name_conflicts(RawTables(spark, source_dir).player_stats)


def resolve_names_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = RawTables(spark, source_dir)
    return resolve_names(t.team_stats, t.player_stats)


def lookup_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = RawTables(spark, source_dir)
    return lookup_rows(t.player_stats, t.match_events)


def pending_players_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = RawTables(spark, source_dir)
    return pending_players(t.player_stats, t.collection_progress)


def collection_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the stored collection_stats table from the raw tables and return it."""
    t = RawTables(spark, source_dir)
    store = Store(spark, work_path(spark, "store"))
    store.overwrite("collection_stats", collection_stats(t.matches, t.player_stats, t.collection_progress))
    return store.read("collection_stats")


def elo_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return elo_history(RawTables(spark, source_dir).summoner_elo_history)


def rank_distribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return rank_distribution(RawTables(spark, source_dir).summoner_elo_history)


def normalize_positions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewrite positions, store the updated table at a new location, return the report."""
    updated, report = normalize_positions(RawTables(spark, source_dir).player_stats)
    store = Store(spark, work_path(spark, "store"))
    store.overwrite("player_stats", updated)
    return report


def upsert_mastery_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply every raw mastery row as a change to an empty stored table, then return it."""
    spec = SPECS["champion_mastery"]
    store = Store(spark, work_path(spark, "store"))
    changes = RawTables(spark, source_dir).champion_mastery
    version = ["updated_at", "champion_points", "id"]
    store.overwrite(spec.name, refresh_latest(store.read(spec.name), changes, spec.key, version))
    return store.read(spec.name)


def upsert_summoners_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh player profiles: the newest snapshot per player replaces the stored one."""
    spec = SPECS["summoners"]
    store = Store(spark, work_path(spark, "store"))
    changes = RawTables(spark, source_dir).summoners
    stored = store.read(spec.name).select(*spec.source_columns, F.lit(None).cast("bigint").alias("row_seq"))
    refreshed = refresh_latest(stored, changes, spec.key, ["last_updated_at", "row_seq"])
    store.overwrite(spec.name, refreshed.select(*spec.source_columns))
    return store.read(spec.name).select(*spec.source_columns)


# ---- reference SQL (DuckDB) ---------------------------------------------------------------

COUNT_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in COUNTED_TABLES)

DUPLICATE_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(k)} FROM {t})) AS distinct_keys, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows"
    for t, k in NATURAL_KEYS.items())

FIND_ORPHANS_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{c}' AS child_table, id, CAST({col} AS VARCHAR) AS parent_key FROM {c} "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"
    for c, col, p, pc in PARENT_LINKS)

QUARANTINE_PLAYER_STATS_SQL = r"""
SELECT DISTINCT id, match_id, reasons FROM (
  SELECT id, match_id, list_filter([
      CASE WHEN champion_id IS NULL THEN 'null_champion_id' END,
      CASE WHEN team_id IS NULL THEN 'null_team_id' END,
      CASE WHEN position IS NULL THEN 'null_position' END,
      CASE WHEN match_id IS NULL OR match_id NOT IN (SELECT match_id FROM matches WHERE match_id IS NOT NULL)
           THEN 'orphan_match' END], lambda x: x IS NOT NULL) AS reasons
  FROM player_stats)
WHERE len(reasons) > 0
"""

CHAMPION_NAME_CONFLICTS_SQL = r"""
SELECT champion_id, list_sort(list(DISTINCT champion_name)) AS names, count(*) AS rows
FROM player_stats WHERE champion_id IS NOT NULL AND champion_name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT champion_name) >= 2
"""

RESOLVE_NAMES_SQL = r"""
WITH names AS (
  SELECT champion_id, name FROM (
    SELECT champion_id, name, row_number() OVER (PARTITION BY champion_id ORDER BY n DESC, name) AS rn
    FROM (SELECT champion_id, trim(champion_name) AS name, count(*) AS n FROM player_stats
          WHERE champion_id IS NOT NULL AND champion_name IS NOT NULL GROUP BY 1, 2)) WHERE rn = 1),
bans AS (
  SELECT DISTINCT id, slot, ban_champion_id FROM (
    SELECT id, 1 AS slot, ban_1_champion_id AS ban_champion_id FROM team_stats UNION ALL
    SELECT id, 2, ban_2_champion_id FROM team_stats UNION ALL
    SELECT id, 3, ban_3_champion_id FROM team_stats UNION ALL
    SELECT id, 4, ban_4_champion_id FROM team_stats UNION ALL
    SELECT id, 5, ban_5_champion_id FROM team_stats) WHERE ban_champion_id > 0)
SELECT b.id, CAST(b.slot AS INTEGER) AS slot, b.ban_champion_id, n.name AS resolved_name
FROM bans b LEFT JOIN names n ON b.ban_champion_id = n.champion_id
"""

LOOKUP_ROWS_SQL = r"""
WITH c AS (SELECT champion_id FROM player_stats WHERE champion_id IS NOT NULL
           GROUP BY 1 ORDER BY count(*) DESC, champion_id LIMIT 1),
p AS (SELECT puuid FROM player_stats WHERE puuid IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, puuid LIMIT 1)
SELECT DISTINCT 'player_stats' AS source, id, match_id FROM player_stats
WHERE champion_id = (SELECT champion_id FROM c) OR puuid = (SELECT puuid FROM p)
UNION ALL
SELECT DISTINCT 'match_events', id, match_id FROM match_events WHERE event_type = 'ELITE_MONSTER_KILL'
"""

PENDING_PLAYERS_SQL = r"""
SELECT DISTINCT puuid FROM player_stats WHERE puuid IS NOT NULL
  AND puuid NOT IN (SELECT puuid FROM collection_progress WHERE puuid IS NOT NULL)
"""

COLLECTION_STATS_SQL = r"""
SELECT 'total_matches' AS key, CAST(count(DISTINCT match_id) AS VARCHAR) AS value FROM matches
UNION ALL SELECT 'total_players', CAST(count(DISTINCT puuid) AS VARCHAR) FROM player_stats
UNION ALL SELECT 'processed_players', CAST(count(DISTINCT puuid) AS VARCHAR) FROM collection_progress
UNION ALL SELECT 'pending_players', CAST(count(*) AS VARCHAR) FROM (""" + PENDING_PLAYERS_SQL + r""")
UNION ALL SELECT 'latest_game_creation', CAST(max(game_creation) AS VARCHAR) FROM matches
"""

_LATEST_RANK_SQL = r"""
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY puuid, patch
    ORDER BY recorded_at DESC NULLS LAST, lp DESC NULLS LAST, id DESC) AS rn_ FROM summoner_elo_history)
WHERE rn_ = 1"""

ELO_HISTORY_SQL = f"SELECT id, puuid, patch, tier, rank, lp, recorded_at FROM ({_LATEST_RANK_SQL})"

RANK_DISTRIBUTION_SQL = (f"SELECT patch, upper(trim(tier)) AS tier, count(*) AS players "
                         f"FROM ({_LATEST_RANK_SQL}) GROUP BY 1, 2")

NORMALIZE_POSITIONS_SQL = r"""
WITH loaded AS (
  SELECT *, CASE lower(trim(position))
      WHEN 'top' THEN 'top' WHEN 'jungle' THEN 'jungle' WHEN 'mid' THEN 'mid'
      WHEN 'middle' THEN 'mid' WHEN 'adc' THEN 'adc' WHEN 'bottom' THEN 'adc'
      WHEN 'support' THEN 'support' WHEN 'utility' THEN 'support' END AS new_position
  FROM (SELECT *, row_number() OVER (PARTITION BY match_id, team_id, position ORDER BY id) AS rn
        FROM player_stats WHERE champion_id IS NOT NULL) WHERE rn = 1)
SELECT id, position AS old_position, new_position,
  coalesce(new_position IS NOT NULL AND count(*) OVER (PARTITION BY match_id, team_id, new_position) > 1, false)
    AS conflict
FROM loaded
"""

UPSERT_MASTERY_SQL = r"""
SELECT id, puuid, champion_id, champion_level, champion_points, last_play_time, tokens_earned, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY puuid, champion_id
        ORDER BY updated_at DESC NULLS LAST, champion_points DESC NULLS LAST, id DESC) AS rn
      FROM champion_mastery) WHERE rn = 1
"""

UPSERT_SUMMONERS_SQL = r"""
SELECT puuid, riot_id_name, riot_id_tagline, current_tier, current_rank, current_lp, last_updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY puuid ORDER BY last_updated_at DESC NULLS LAST,
        row_seq DESC) AS rn FROM summoners) WHERE rn = 1
"""
