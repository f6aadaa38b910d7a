"""The game model every statistic starts from.

* games: one ``matches`` row per ``match_id``, the first collected (lowest
  ``row_seq``), with its ``patch``;
* participants: ``player_stats`` rows of those games with team 100 or 200, a
  champion and a canonical role, one per (match, team, role), lowest source id;
* team rows: ``team_stats`` rows of those games, one per (match, team), lowest id.

Each is shuffled on its own key, participants and team rows then once more on ``match_id``
to meet their games; the first-per-key step trims repeated keys before the first shuffle.
Jobs that look at whole games take ``drafted_games`` instead, one row per game with a column
per slot: participants are combined per game before their only shuffle, on ``match_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlake.functions import patch_of, role_of, team_won, tier_of
from draftlake.operators.keyed import first_per_key
from draftlake.schema import ROLES, TEAMS

GAME_KEY = ("match_id",)
PARTICIPANT_KEY = ("match_id", "team_id", "role")
SLOTS = tuple((t, r) for t in TEAMS for r in ROLES)
LAST_ID = (1 << 63) - 1


def games(matches: DataFrame) -> DataFrame:
    """One row per match_id (lowest row_seq) with the derived patch, tier and label flag."""
    g = first_per_key(matches, GAME_KEY, ["row_seq"])
    derived = {
        "patch": ("game_version", lambda: patch_of("game_version")),
        "tier": ("source_elo", lambda: tier_of("source_elo")),
        "labelled": ("team_100_win",
                     lambda: F.coalesce(F.col("team_100_win").isin(0, 1), F.lit(False))),
    }
    return g.withColumns({name: make() for name, (source, make) in derived.items()
                          if source in g.columns})


def _drafted(player_stats: DataFrame) -> DataFrame:
    return (player_stats
            .where(F.col("team_id").isin(*TEAMS) & F.col("champion_id").isNotNull())
            .withColumn("role", role_of("position"))
            .where(F.col("role").isNotNull()))


def participant_rows(player_stats: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Deduplicated participant rows, before any game attributes are attached."""
    rows = _drafted(player_stats)
    keep = ["id", "match_id", "team_id", "role", "champion_id"]
    keep += [c for c in columns if c not in keep]
    return first_per_key(rows.select(*keep), PARTICIPANT_KEY, ["id"])


def participants(player_stats: DataFrame, game_rows: DataFrame, columns: Sequence[str] = (),
                 game_columns: Sequence[str] = ()) -> DataFrame:
    """Participants of ``game_rows`` with the requested player and game columns.

    ``win`` is added when ``team_100_win`` is among ``game_columns``: true if the
    participant's team won, false if it lost, null when the game is unlabelled.
    """
    g = game_rows.select("match_id", *[c for c in game_columns if c != "match_id"])
    out = participant_rows(player_stats, columns).join(g, "match_id")
    if "team_100_win" in game_columns:
        out = out.withColumn("win", team_won("team_id", "team_100_win"))
    return out


def slot(team: int, role: str, column: str = "champion_id") -> str:
    """Name of a slot's column in ``drafted_games``: ``t100_top`` for its champion."""
    return f"t{team}_{role}" if column == "champion_id" else f"t{team}_{role}_{column}"


def picks_per_game(player_stats: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """One row per game with participants: each slot's champion, null if empty, and the further
    ``columns`` of the same participant."""
    rows = _drafted(player_stats)
    lowest = []
    for team, role in SLOTS:
        order = F.when((F.col("team_id") == team) & (F.col("role") == role), F.coalesce("id", F.lit(LAST_ID)))
        lowest += [F.min_by(c, order).alias(slot(team, role, c)) for c in ("champion_id", *columns)]
    return rows.groupBy("match_id").agg(*lowest)


def drafted_games(player_stats: DataFrame, game_rows: DataFrame, game_columns: Sequence[str] = (),
                  columns: Sequence[str] = (), how: str = "inner") -> DataFrame:
    """``game_rows`` with a column per slot; ``how='left'`` keeps games without participants."""
    g = game_rows.select("match_id", *[c for c in game_columns if c != "match_id"])
    return g.join(picks_per_game(player_stats, columns), "match_id", how)


def team_rows(team_stats: DataFrame, game_rows: DataFrame, columns: Sequence[str] = (),
              game_columns: Sequence[str] = ()) -> DataFrame:
    """team_stats rows of ``game_rows``, teams 100 and 200, one per (match, team), lowest id."""
    keep = ["id", "match_id", "team_id", *[c for c in columns if c not in ("id", "match_id", "team_id")]]
    rows = first_per_key(team_stats.where(F.col("team_id").isin(100, 200)).select(*keep),
                         ("match_id", "team_id"), ["id"])
    g = game_rows.select("match_id", *[c for c in game_columns if c != "match_id"])
    return rows.join(g, "match_id")


BAN_COLUMNS = tuple(f"ban_{i}_champion_id" for i in range(1, 6))


def positive_bans() -> F.Column:
    """The team row's ban ids that are real bans (positive), as an array."""
    return F.filter(F.array(*[F.col(c) for c in BAN_COLUMNS]), lambda b: b > 0)


# Reference SQL (DuckDB) of the same model, shared by the queries' reference SQL.
GAMES_SQL = r"""
games AS (
  SELECT *,
    CASE WHEN TRY_CAST(regexp_extract(trim(game_version), '^([0-9]+)\.([0-9]+)(\..*)?$', 1) AS INTEGER) IS NOT NULL
          AND TRY_CAST(regexp_extract(trim(game_version), '^([0-9]+)\.([0-9]+)(\..*)?$', 2) AS INTEGER) IS NOT NULL
         THEN CAST(TRY_CAST(regexp_extract(trim(game_version), '^([0-9]+)\.([0-9]+)(\..*)?$', 1) AS INTEGER) AS VARCHAR)
              || '.' ||
              CAST(TRY_CAST(regexp_extract(trim(game_version), '^([0-9]+)\.([0-9]+)(\..*)?$', 2) AS INTEGER) AS VARCHAR)
    END AS patch,
    lower(trim(source_elo)) AS tier,
    coalesce(team_100_win IN (0, 1), false) AS labelled
  FROM (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY row_seq) AS rn_ FROM matches)
  WHERE rn_ = 1
)"""

PARTICIPANTS_SQL = r"""
participant_rows AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id, team_id, role ORDER BY id) AS prn_
    FROM (
      SELECT *, CASE lower(trim(position))
          WHEN 'top' THEN 'top' WHEN 'jungle' THEN 'jungle' WHEN 'mid' THEN 'mid'
          WHEN 'middle' THEN 'mid' WHEN 'adc' THEN 'adc' WHEN 'bottom' THEN 'adc'
          WHEN 'support' THEN 'support' WHEN 'utility' THEN 'support' END AS role
      FROM player_stats WHERE team_id IN (100, 200) AND champion_id IS NOT NULL)
    WHERE role IS NOT NULL)
  WHERE prn_ = 1
),
participants AS (
  SELECT p.*, g.patch, g.region, g.tier, g.game_duration, g.game_creation, g.team_100_win,
         g.labelled,
         CASE WHEN g.team_100_win IN (0, 1)
              THEN (p.team_id = 100 AND g.team_100_win = 1) OR (p.team_id = 200 AND g.team_100_win = 0)
         END AS win
  FROM participant_rows p JOIN games g ON p.match_id = g.match_id
)"""

TEAM_ROWS_SQL = r"""
team_rows AS (
  SELECT t.*, g.patch, g.team_100_win, g.labelled FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id, team_id ORDER BY id) AS trn_
    FROM team_stats WHERE team_id IN (100, 200)) t
  JOIN games g ON t.match_id = g.match_id
  WHERE trn_ = 1
)"""


def with_sql(*ctes: str) -> str:
    """Join CTE definitions into one WITH prefix."""
    return "WITH " + ",\n".join(c.strip() for c in ctes)
