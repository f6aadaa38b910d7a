"""Game-level queries: patch derivation and dimension, side and remake rates,
collection lag, duration quantiles, time/region selection, holdout split and the
cleaning verdict per game."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftlake.functions import epoch_millis_to_timestamp, patch_major, patch_minor
from draftlake.plans.games import GAMES_SQL, PARTICIPANTS_SQL, SLOTS, games, picks_per_game, slot, with_sql
from draftlake.sources.raw import RawTables

# 2025-06-01 and 2025-09-01 00:00 UTC in epoch milliseconds: the default selection window.
DEFAULT_START_MS = 1_748_736_000_000
DEFAULT_END_MS = 1_756_684_800_000
DEFAULT_REGIONS = ("kr", "euw1")
# 2025-12-10 00:00 UTC: games from then on are held out for model evaluation.
HOLDOUT_CUTOFF_MS = 1_765_324_800_000

MATCH_COLUMNS = ["match_id", "game_creation", "game_duration", "game_version", "queue_id", "map_id",
                 "game_mode", "game_type", "team_100_win", "team_100_early_surrendered",
                 "team_200_early_surrendered", "collected_at", "region", "source_elo"]



def _epoch_ntz():
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def derive_patch(matches: DataFrame) -> DataFrame:
    g = games(matches)
    return g.select("match_id", "game_version", "patch",
                    F.when(F.col("patch").isNotNull(), patch_major("game_version")).alias("major"),
                    F.when(F.col("patch").isNotNull(), patch_minor("game_version")).alias("minor"))


def patch_dimension(matches: DataFrame, metadata: DataFrame | None = None) -> DataFrame:
    """One row per patch seen in games, with its numeric order and time span; release
    metadata (a frame keyed by ``patch``), when given, is joined on."""
    g = games(matches).where(F.col("patch").isNotNull()).select(
        "patch", patch_major("game_version").alias("major"), patch_minor("game_version").alias("minor"),
        "game_creation")
    per = g.groupBy("patch", "major", "minor").agg(
        F.count("*").alias("games"), F.min("game_creation").alias("_first"),
        F.max("game_creation").alias("_last"))
    # One row per patch (a few dozen a year): a global order over them is cheap.
    order = Window.orderBy("major", "minor")
    out = per.select("patch", "major", "minor", F.row_number().over(order).cast("int").alias("patch_order"),
                     "games", epoch_millis_to_timestamp("_first").alias("first_game_at"),
                     epoch_millis_to_timestamp("_last").alias("last_game_at"))
    return out if metadata is None else out.join(metadata, "patch", "left")


def side_win_rate(matches: DataFrame) -> DataFrame:
    g = games(matches).where(F.col("labelled"))
    return (g.groupBy("patch", "region")
            .agg(F.count("*").alias("games"), F.count_if(F.col("team_100_win") == 1).alias("wins_100"))
            .withColumn("winrate_100", F.col("wins_100") / F.col("games")))


def remake_rate(matches: DataFrame) -> DataFrame:
    g = games(matches)
    remake = (F.col("team_100_early_surrendered") == 1) | (F.col("team_200_early_surrendered") == 1)
    return (g.groupBy("patch").agg(F.count("*").alias("games"), F.count_if(remake).alias("remakes"))
            .withColumn("remake_rate", F.col("remakes") / F.col("games")))


def collection_lag(matches: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Hours from a game's end to its collection, per patch, with late arrivals counted."""
    g = games(matches)
    collected_ms = F.timestamp_diff("MICROSECOND", _epoch_ntz(), F.col("collected_at")) / F.lit(1000.0)
    ended_ms = F.col("game_creation") + F.lit(1000) * F.col("game_duration").cast("bigint")
    lag = (collected_ms - ended_ms) / F.lit(3_600_000.0)
    rows = g.withColumn("lag_hours", lag).where(F.col("lag_hours").isNotNull())
    return rows.groupBy("patch").agg(
        F.count("*").alias("games"), F.avg("lag_hours").alias("avg_lag_hours"),
        F.max("lag_hours").alias("max_lag_hours"),
        F.count_if(F.col("lag_hours") > late_hours).alias("late_games"))


def approx_duration_quantiles(matches: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile duration per patch (rank error
    at most games / ``accuracy``)."""
    g = games(matches).where(F.col("game_duration").isNotNull())
    q = F.percentile_approx("game_duration", [0.5, 0.9, 0.99], accuracy)
    out = g.groupBy("patch").agg(F.count("*").alias("games"), q.alias("_q"))
    return out.select("patch", "games", *[F.col("_q")[i].cast("int").alias(n)
                                           for i, n in enumerate(("p50", "p90", "p99"))])


def filter_matches(matches: DataFrame, start_ms: int = DEFAULT_START_MS, end_ms: int = DEFAULT_END_MS,
                   regions: Sequence[str] = DEFAULT_REGIONS) -> DataFrame:
    """Games created in [start_ms, end_ms) in ``regions``.

    The predicate is pushed into the scan of full rows; which row is a game's
    winner comes from a two-column scan (match_id, row_seq), so the filter stays
    correct for games collected more than once.
    """
    winners = matches.groupBy("match_id").agg(F.min("row_seq").alias("row_seq"))
    wanted = matches.where((F.col("game_creation") >= start_ms) & (F.col("game_creation") < end_ms)
                           & F.col("region").isin(*regions))
    chosen = wanted.join(winners, ["match_id", "row_seq"], "left_semi")
    # Rows equal in row_seq are copies of one another: keep one.
    return chosen.dropDuplicates(["match_id"]).select(*MATCH_COLUMNS)


def split_by_time(matches: DataFrame, cutoff_ms: int = HOLDOUT_CUTOFF_MS) -> DataFrame:
    g = games(matches).where(F.col("labelled") & F.col("game_creation").isNotNull())
    return g.select("match_id", F.when(F.col("game_creation") < cutoff_ms, "train")
                    .otherwise("test").alias("split"))


def clean_matches(matches: DataFrame, player_stats: DataFrame, min_duration: int = 300) -> DataFrame:
    """Every game with its verdict: kept, or the first rule it fails."""
    g = games(matches)
    picks = F.array_compact(F.array(*[F.col(slot(*s)) for s in SLOTS]))
    slots = picks_per_game(player_stats).select("match_id", F.size(picks).alias("slots"),
                                                F.size(F.array_distinct(picks)).alias("champions"))
    rows = g.join(slots, "match_id", "left")
    ok = {
        "queue": F.col("queue_id") == 420,
        "label": F.col("team_100_win").isin(0, 1),
        "surrender": (F.col("team_100_early_surrendered") == 0) & (F.col("team_200_early_surrendered") == 0),
        "duration": F.col("game_duration") >= min_duration,
        "slots": F.col("slots") == 10,
        "champions": F.col("champions") == 10,
    }
    reason = None
    for name, passed in ok.items():
        failed = ~F.coalesce(passed, F.lit(False))
        reason = F.when(failed, name) if reason is None else reason.when(failed, name)
    return rows.select("match_id", reason.isNull().alias("kept"), reason.alias("reason"))


# ---- jobs --------------------------------------------------------------------------------

def _m(spark, source_dir):
    return RawTables(spark, source_dir).matches


def derive_patch_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return derive_patch(_m(spark, source_dir))


def patch_dimension_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return patch_dimension(_m(spark, source_dir))


def side_win_rate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return side_win_rate(_m(spark, source_dir))


def remake_rate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return remake_rate(_m(spark, source_dir))


def collection_lag_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return collection_lag(_m(spark, source_dir))


def approx_duration_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_duration_quantiles(_m(spark, source_dir))


def filter_matches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return filter_matches(_m(spark, source_dir))


def split_by_time_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return split_by_time(_m(spark, source_dir))


def clean_matches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = RawTables(spark, source_dir)
    return clean_matches(t.matches, t.player_stats)


# ---- reference SQL (DuckDB) ---------------------------------------------------------------

_G = with_sql(GAMES_SQL)
_MAJOR = r"TRY_CAST(regexp_extract(trim(game_version), '^([0-9]+)\.([0-9]+)(\..*)?$', {i}) AS INTEGER)"

DERIVE_PATCH_SQL = _G + f"""
SELECT match_id, game_version, patch,
  CASE WHEN patch IS NOT NULL THEN {_MAJOR.format(i=1)} END AS major,
  CASE WHEN patch IS NOT NULL THEN {_MAJOR.format(i=2)} END AS minor
FROM games
"""

PATCH_DIMENSION_SQL = _G + f"""
SELECT patch, major, minor, CAST(row_number() OVER (ORDER BY major, minor) AS INTEGER) AS patch_order,
  games, make_timestamp(f * 1000) AS first_game_at, make_timestamp(l * 1000) AS last_game_at
FROM (SELECT patch, {_MAJOR.format(i=1)} AS major, {_MAJOR.format(i=2)} AS minor, count(*) AS games,
        min(game_creation) AS f, max(game_creation) AS l
      FROM games WHERE patch IS NOT NULL GROUP BY 1, 2, 3)
"""

SIDE_WIN_RATE_SQL = _G + r"""
SELECT patch, region, count(*) AS games, count(*) FILTER (WHERE team_100_win = 1) AS wins_100,
  count(*) FILTER (WHERE team_100_win = 1) / count(*) AS winrate_100
FROM games WHERE labelled GROUP BY 1, 2
"""

REMAKE_RATE_SQL = _G + r"""
SELECT patch, count(*) AS games,
  count(*) FILTER (WHERE team_100_early_surrendered = 1 OR team_200_early_surrendered = 1) AS remakes,
  count(*) FILTER (WHERE team_100_early_surrendered = 1 OR team_200_early_surrendered = 1) / count(*) AS remake_rate
FROM games GROUP BY 1
"""

COLLECTION_LAG_SQL = _G + r"""
SELECT patch, count(*) AS games, avg(lag_hours) AS avg_lag_hours, max(lag_hours) AS max_lag_hours,
  count(*) FILTER (WHERE lag_hours > 24) AS late_games
FROM (SELECT patch, (epoch_us(collected_at) / 1000.0 - (game_creation + 1000 * game_duration)) / 3600000.0 AS lag_hours
      FROM games) WHERE lag_hours IS NOT NULL GROUP BY 1
"""

FILTER_MATCHES_SQL = _G + r"""
SELECT match_id, game_creation, game_duration, game_version, queue_id, map_id, game_mode, game_type,
  team_100_win, team_100_early_surrendered, team_200_early_surrendered, collected_at, region, source_elo
FROM games WHERE game_creation >= 1748736000000 AND game_creation < 1756684800000
  AND region IN ('kr', 'euw1')
"""

SPLIT_BY_TIME_SQL = _G + r"""
SELECT match_id, CASE WHEN game_creation < 1765324800000 THEN 'train' ELSE 'test' END AS split
FROM games WHERE labelled AND game_creation IS NOT NULL
"""

CLEAN_MATCHES_SQL = with_sql(GAMES_SQL, PARTICIPANTS_SQL) + r""",
slots AS (SELECT match_id, count(*) AS slots, count(DISTINCT champion_id) AS champions
          FROM participants GROUP BY 1),
verdict AS (
  SELECT g.match_id, CASE
    WHEN coalesce(queue_id = 420, false) = false THEN 'queue'
    WHEN coalesce(team_100_win IN (0, 1), false) = false THEN 'label'
    WHEN coalesce(team_100_early_surrendered = 0 AND team_200_early_surrendered = 0, false) = false THEN 'surrender'
    WHEN coalesce(game_duration >= 300, false) = false THEN 'duration'
    WHEN coalesce(s.slots = 10, false) = false THEN 'slots'
    WHEN coalesce(s.champions = 10, false) = false THEN 'champions' END AS reason
  FROM games g LEFT JOIN slots s ON g.match_id = s.match_id)
SELECT match_id, reason IS NULL AS kept, reason FROM verdict
"""
