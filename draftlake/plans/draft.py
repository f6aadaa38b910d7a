"""One row per game for modelling: the draft (ten picks, ten bans), features built
from earlier patches only, and a numeric encoding of the picks.

Leakage: a game's features use champion results of numerically earlier patches
only, never its own patch, so the label never reaches its own features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftlake.functions import patch_sort_key
from draftlake.plans.champions import PATCH_ORDER_SQL
from draftlake.plans.games import (
    BAN_COLUMNS,
    GAMES_SQL,
    PARTICIPANTS_SQL,
    SLOTS,
    TEAM_ROWS_SQL,
    drafted_games,
    games,
    participants,
    picks_per_game,
    slot,
    team_rows,
    with_sql,
)
from draftlake.schema import TEAMS
from draftlake.session import work_path
from draftlake.sources.raw import RawTables

PICK_COLUMNS = [slot(t, r) for t, r in SLOTS]
BAN_SLOT_COLUMNS = [f"b{t}_{i}" for t in TEAMS for i in range(1, 6)]
PRIOR_WINS, PRIOR_GAMES = 10, 20   # smoothing: an unseen champion rates (0 + 10) / (0 + 20) = 0.5
# Pick vectors are as wide as the vocabulary; a table with more champions than this is refused.
MOST_CHAMPIONS = 10_000


def draft_slots(matches: DataFrame, player_stats: DataFrame, team_stats: DataFrame) -> DataFrame:
    """One row per game with a column per pick slot and per ban slot (null when empty)."""
    g = games(matches)
    picks = picks_per_game(player_stats)
    ban_aggs = []
    for t in TEAMS:
        for i, c in enumerate(BAN_COLUMNS, start=1):
            value = F.when((F.col("team_id") == t) & (F.col(c) > 0), F.col(c))
            ban_aggs.append(F.max(value).alias(f"b{t}_{i}"))
    bans = team_rows(team_stats, g, BAN_COLUMNS).groupBy("match_id").agg(*ban_aggs)
    return (g.select("match_id", "patch", "region", "game_creation", label_of().alias("label"))
            .join(picks, "match_id", "left").join(bans, "match_id", "left"))


def draft_table(matches: DataFrame, player_stats: DataFrame, team_stats: DataFrame) -> DataFrame:
    """One row per game: picks and bans as ten-element arrays, patch, region and label."""
    d = draft_slots(matches, player_stats, team_stats)
    return d.select("match_id", "patch", "region",
                    F.array(*[F.col(c) for c in PICK_COLUMNS]).alias("picks"),
                    F.array(*[F.col(c) for c in BAN_SLOT_COLUMNS]).alias("bans"), "label")


CSV_SCHEMA = ("match_id string, patch string, region string, "
              + ", ".join(f"{c} int" for c in PICK_COLUMNS + BAN_SLOT_COLUMNS) + ", label int")


def export_draft_csv(matches: DataFrame, player_stats: DataFrame, team_stats: DataFrame,
                     path: str) -> DataFrame:
    """Write labelled games' drafts as a CSV folder with a header (flat columns, no
    arrays) and return the rows read back with the header's types."""
    d = draft_slots(matches, player_stats, team_stats).where(F.col("label").isNotNull())
    d.select("match_id", "patch", "region", *PICK_COLUMNS, *BAN_SLOT_COLUMNS, "label") \
        .write.mode("overwrite").option("header", True) \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    spark = matches.sparkSession
    return spark.read.option("header", True).schema(CSV_SCHEMA).csv(path)


def champion_patch_records(matches: DataFrame, player_stats: DataFrame) -> DataFrame:
    """Games and wins per (champion_id, patch) over labelled games with a patch."""
    g = games(matches).where(F.col("labelled") & F.col("patch").isNotNull())
    return (participants(player_stats, g, game_columns=["patch", "team_100_win"])
            .groupBy("champion_id", "patch")
            .agg(F.count("*").alias("games"), F.count_if(F.col("win")).alias("wins")))


def earlier_patch_rates(records: DataFrame) -> DataFrame:
    """Smoothed win rate per (champion, patch) from the champion's earlier patches only.

    The window runs over per-(champion, patch) records, a few dozen rows per champion."""
    w = (Window.partitionBy("champion_id").orderBy(patch_sort_key("patch"))
         .rowsBetween(Window.unboundedPreceding, -1))
    earlier_games = F.coalesce(F.sum("games").over(w), F.lit(0))
    earlier_wins = F.coalesce(F.sum("wins").over(w), F.lit(0))
    return records.select("champion_id", "patch",
                          ((earlier_wins + PRIOR_WINS) / (earlier_games + PRIOR_GAMES)).alias("rate"))


def champion_rates(matches: DataFrame, player_stats: DataFrame) -> DataFrame:
    """Smoothed win rate per champion over all labelled stored games."""
    g = games(matches).where(F.col("labelled"))
    stats = (participants(player_stats, g, game_columns=["team_100_win"]).groupBy("champion_id")
             .agg(F.count("*").alias("games"), F.count_if(F.col("win")).alias("wins")))
    return stats.select("champion_id", ((F.col("wins") + PRIOR_WINS) / (F.col("games") + PRIOR_GAMES)).alias("rate"))


def draft_features(matches: DataFrame, player_stats: DataFrame) -> DataFrame:
    """Per labelled game with a patch: each side's mean earlier-patch champion rate and
    their difference, with the label."""
    rates = earlier_patch_rates(champion_patch_records(matches, player_stats))
    # One row per patch with all its champions' rates: a game's ten picks are looked up in it.
    by_patch = rates.groupBy("patch").agg(F.map_from_entries(F.collect_list(F.struct("champion_id", "rate"))).alias("rates"))
    g = games(matches).where(F.col("labelled") & F.col("patch").isNotNull())
    drafted = drafted_games(player_stats, g, ["patch", "team_100_win"], how="left").join(by_patch, "patch", "left")

    def strength(team):
        picks = F.array_compact(F.array(*[F.col(slot(*s)) for s in SLOTS if s[0] == team]))
        total = F.aggregate(picks, F.lit(0.0), lambda sum_, c: sum_ + F.try_element_at("rates", c))
        return F.when(F.size(picks) > 0, total / F.size(picks))

    sides = drafted.select("match_id", "patch", F.col("team_100_win").cast("int").alias("label"),
                           *[strength(t).alias(f"strength_{t}") for t in TEAMS])
    return sides.select("match_id", "patch", "strength_100", "strength_200",
                        (F.col("strength_100") - F.col("strength_200")).alias("strength_diff"), "label")


def champion_vocabulary(player_stats: DataFrame, game_rows: DataFrame) -> list[int]:
    """The distinct champions of the games' participants, ascending."""
    ids = participants(player_stats, game_rows).select("champion_id").distinct()
    found = sorted(r[0] for r in ids.limit(MOST_CHAMPIONS + 1).collect())
    if len(found) > MOST_CHAMPIONS:
        raise ValueError(f"more than {MOST_CHAMPIONS} champions: too many for pick vectors")
    return found


def pick_vectors(drafted: DataFrame, vocabulary: list[int], counted: bool = False) -> DataFrame:
    """``features``: per champion of the vocabulary +1 if team 100 picked it, -1 if team 200 did,
    0 if neither or both did. ``counted`` adds up a champion's slots within a team instead."""
    def picked(team, champion):
        slots = [F.coalesce(F.col(slot(*s)) == champion, F.lit(False)).cast("double") for s in SLOTS if s[0] == team]
        return sum(slots[1:], slots[0]) if counted else F.greatest(*slots)

    champions = F.array(*[F.lit(c) for c in vocabulary]).cast("array<int>")
    return drafted.withColumn("features", F.transform(champions, lambda c: picked(100, c) - picked(200, c)))


def label_of() -> F.Column:
    return F.when(F.col("team_100_win").isin(0, 1), F.col("team_100_win").cast("int"))


def encode_drafts(matches: DataFrame, player_stats: DataFrame) -> DataFrame:
    """Games with a participant, as pick vectors over all champions, with the label."""
    g = games(matches)
    drafted = drafted_games(player_stats, g, ["team_100_win"])
    return (pick_vectors(drafted, champion_vocabulary(player_stats, g))
            .select("match_id", "features", label_of().alias("label")))


# ---- jobs --------------------------------------------------------------------------------

def draft_table_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = RawTables(spark, source_dir)
    return draft_table(t.matches, t.player_stats, t.team_stats)


def export_draft_csv_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = RawTables(spark, source_dir)
    return export_draft_csv(t.matches, t.player_stats, t.team_stats, work_path(spark, "draft_csv"))


def draft_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = RawTables(spark, source_dir)
    return draft_features(t.matches, t.player_stats)


def encode_drafts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = RawTables(spark, source_dir)
    return encode_drafts(t.matches, t.player_stats)


# ---- reference SQL (DuckDB) ---------------------------------------------------------------


_SLOTS_SQL = with_sql(GAMES_SQL, PARTICIPANTS_SQL, TEAM_ROWS_SQL) + """,
picks AS (SELECT match_id, """ + ", ".join(
    f"max(champion_id) FILTER (WHERE team_id = {t} AND role = '{r}') AS t{t}_{r}" for t, r in SLOTS) + """
  FROM participants GROUP BY 1),
bans AS (SELECT match_id, """ + ", ".join(
    f"max(CASE WHEN ban_{i}_champion_id > 0 THEN ban_{i}_champion_id END) FILTER (WHERE team_id = {t}) AS b{t}_{i}"
    for t in TEAMS for i in range(1, 6)) + """
  FROM team_rows GROUP BY 1),
slots AS (
  SELECT g.match_id, g.patch, g.region, CASE WHEN g.team_100_win IN (0, 1) THEN CAST(g.team_100_win AS INTEGER) END AS label,
    """ + ", ".join(PICK_COLUMNS + BAN_SLOT_COLUMNS) + """
  FROM games g LEFT JOIN picks USING (match_id) LEFT JOIN bans USING (match_id))"""

DRAFT_TABLE_SQL = _SLOTS_SQL + f"""
SELECT match_id, patch, region, [{', '.join(PICK_COLUMNS)}] AS picks, [{', '.join(BAN_SLOT_COLUMNS)}] AS bans, label
FROM slots
"""

EXPORT_DRAFT_CSV_SQL = _SLOTS_SQL + f"""
SELECT match_id, patch, region, {', '.join(PICK_COLUMNS + BAN_SLOT_COLUMNS)}, label FROM slots
WHERE label IS NOT NULL
"""

DRAFT_FEATURES_SQL = with_sql(GAMES_SQL, PARTICIPANTS_SQL) + """,
records AS (SELECT champion_id, patch, count(*) AS games, count(*) FILTER (WHERE win) AS wins
            FROM participants WHERE labelled AND patch IS NOT NULL GROUP BY 1, 2),
rates AS (SELECT champion_id, patch,
            (coalesce(sum(wins) OVER w, 0) + 10) / (coalesce(sum(games) OVER w, 0) + 20) AS rate
          FROM records WINDOW w AS (PARTITION BY champion_id ORDER BY """ + PATCH_ORDER_SQL.format(p="patch") + """
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
sides AS (SELECT match_id, avg(rate) FILTER (WHERE team_id = 100) AS s100,
                 avg(rate) FILTER (WHERE team_id = 200) AS s200
          FROM participants JOIN rates USING (champion_id, patch)
          WHERE labelled AND patch IS NOT NULL GROUP BY 1)
SELECT g.match_id, g.patch, s100 AS strength_100, s200 AS strength_200, s100 - s200 AS strength_diff,
       CAST(g.team_100_win AS INTEGER) AS label
FROM games g LEFT JOIN sides USING (match_id) WHERE g.labelled AND g.patch IS NOT NULL
"""

ENCODE_DRAFTS_SQL = with_sql(GAMES_SQL, PARTICIPANTS_SQL) + """,
vocab AS (SELECT champion_id, row_number() OVER (ORDER BY champion_id) - 1 AS idx
          FROM (SELECT DISTINCT champion_id FROM participants)),
signed AS (SELECT match_id, idx, sum(DISTINCT CASE WHEN team_id = 100 THEN 1.0 ELSE -1.0 END) AS v
           FROM participants JOIN vocab USING (champion_id) GROUP BY 1, 2),
drafted AS (SELECT DISTINCT match_id FROM participants)
SELECT d.match_id, list(coalesce(s.v, 0.0) ORDER BY vocab.idx) AS features,
  any_value(CASE WHEN g.team_100_win IN (0, 1) THEN CAST(g.team_100_win AS INTEGER) END) AS label
FROM drafted d JOIN games g ON g.match_id = d.match_id CROSS JOIN vocab
LEFT JOIN signed s ON s.match_id = d.match_id AND s.idx = vocab.idx
GROUP BY d.match_id
"""
