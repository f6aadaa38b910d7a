"""Hand-computed cases on small rows built here (all ids, names and values are made up)."""

import datetime as dt
import math
from functools import reduce

from pyspark.sql import DataFrame

from draftlake.plans import draft, models
from draftlake.schema import ROLES, TEAMS

MATCH_DDL = ("match_id string, game_creation bigint, game_duration int, game_version string, queue_id int, "
             "team_100_win smallint, team_100_early_surrendered smallint, team_200_early_surrendered smallint, "
             "region string, source_elo string, row_seq bigint")
PLAYER_DDL = ("id bigint, match_id string, team_id int, position string, champion_id int, kills int, "
              "deaths int, assists int, gold_earned int, total_damage_to_champions int, "
              "total_damage_taken int, puuid string")
TEAM_DDL = "id bigint, match_id string, team_id int, " + ", ".join(f"ban_{i}_champion_id int" for i in range(1, 6))


def game(spark, match_id="M1", version="15.9.1.0", win=1, duration=1800, creation=1_750_000_000_000, seq=1):
    return spark.createDataFrame([(match_id, creation, duration, version, 420, win, 0, 0, "kr", "DIAMOND", seq)],
                                 MATCH_DDL)


def players_of(spark, match_id="M1", champions_by_slot=None, base_id=0, kills=2):
    rows = []
    for s, (t, r) in enumerate((t, r) for t in TEAMS for r in ROLES):
        champ = (champions_by_slot or list(range(1, 11)))[s]
        rows.append((base_id + s + 1, match_id, t, r, champ, kills, 1, 3, 10000, 12000, 9000, f"P{s}"))
    return spark.createDataFrame(rows, PLAYER_DDL)


def test_first_patch_rates_half_and_later_patches_learn(spark):
    m = game(spark, "M1", "15.9.1.0", 1, seq=1).unionByName(game(spark, "M2", "15.10.1.0", 1, seq=2))
    p = players_of(spark, "M1").unionByName(players_of(spark, "M2", base_id=100))
    feats = {r.match_id: r for r in draft.draft_features(m, p).collect()}
    assert feats["M1"].strength_100 == 0.5 and feats["M1"].strength_200 == 0.5
    # Team 100's champions won once before (11/21); team 200's lost once (10/21).
    assert abs(feats["M2"].strength_100 - 11 / 21) < 1e-12 and abs(feats["M2"].strength_200 - 10 / 21) < 1e-12


def test_a_candidate_that_ties_the_current_model_is_not_promoted(spark, tmp_out):
    # No patch, so no strengths: the candidate falls back to the current model everywhere.
    m = (game(spark, "M1", "bad", 1, creation=1_700_000_000_000, seq=1)
         .unionByName(game(spark, "M2", "bad", 0, creation=1_700_000_000_001, seq=2))
         .unionByName(game(spark, "M3", "bad", 1, creation=1_770_000_000_000, seq=3)))
    p = players_of(spark, "M3")
    row = models.promote_if_better(m, p, tmp_out).first()
    assert row.current_log_loss == row.candidate_log_loss and row.promoted is False


def _mastery(spark, rows):
    return spark.createDataFrame(rows, "id bigint, puuid string, champion_id int, champion_level int, champion_points int, "
                                       "updated_at timestamp_ntz")


def test_a_champion_counts_once_per_team_in_a_pick_vector(spark):
    # Champion 1 fills two roles of team 100, champion 3 is on both teams.
    p = players_of(spark, champions_by_slot=[1, 1, 3, 4, 5, 3, 7, 8, 9, 10])
    row = draft.encode_drafts(game(spark), p).first()
    assert row.features == [1.0, 0.0, 1.0, 1.0, -1.0, -1.0, -1.0, -1.0] and row.label == 1


def test_games_without_participants_train_and_are_scored(spark, tmp_out):
    early, late = 1_750_000_000_000, 1_770_000_000_000
    m = reduce(DataFrame.union, [game(spark, "M1", win=1, creation=early), game(spark, "M2", win=0, creation=early),
                                 game(spark, "M3", win=1, creation=early), game(spark, "M4", win=1, creation=late),
                                 game(spark, "M5", win=0, creation=late)])
    p = players_of(spark, "M1").union(players_of(spark, "M4", base_id=50))
    assert draft.encode_drafts(m, p).count() == 2
    report = models.train_win_model(m, p, tmp_out).first()
    assert (report.train_rows, report.test_rows) == (3, 2)
    assert abs(report.baseline_log_loss + (math.log(2 / 3) + math.log(1 / 3)) / 2) < 1e-12
    scores = {r.match_id: r.probability for r in models.score_drafts(m, p).collect()}
    assert set(scores) == {"M4", "M5"} and scores["M4"] > scores["M5"] > 0.5


def test_nothing_is_promoted_without_a_holdout(spark, tmp_out):
    row = models.promote_if_better(game(spark, creation=1_700_000_000_000), players_of(spark), tmp_out).first()
    assert (row.current_log_loss, row.candidate_log_loss, row.promoted) == (None, None, False)
