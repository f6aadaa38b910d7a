"""Hand-made games for events, cleaning, lanes and collection times (all values are made up)."""

import datetime as dt
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlake.plans import matches, quality
from draftlake.sources.jdbc import rows_to_insert
from draftlake.streaming.landing import score_entries
from tests.test_cases import game, players_of

EVENT_DDL = ("id bigint, match_id string, event_type string, timestamp_ms int, killer_id int, victim_id int, killer_team_id int, "
             "monster_type string, monster_subtype string, building_type string, lane_type string, tower_type string, team_id int")


def _event(i, kind, at, killer_team=None, monster=None, building=None, owner=None, match="M1"):
    return (i, match, kind, at, 1, 2, killer_team, monster, None, building, None, None, owner)


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame([
        _event(1, "ELITE_MONSTER_KILL", 900, 200, "DRAGON"), _event(2, "ELITE_MONSTER_KILL", 900, 200, "DRAGON"),   # loaded twice
        _event(3, "ELITE_MONSTER_KILL", 900, 100, "DRAGON"),
        _event(4, "BUILDING_KILL", 50, None, building="TOWER_BUILDING", owner=100),   # no killer: the other team's
        _event(5, None, 10, 100), _event(6, "CHAMPION_KILL", None, 100), _event(7, "CHAMPION_KILL", 70, 100),
        _event(8, "CHAMPION_KILL", 1, 200, match="unknown")], EVENT_DDL)


def test_each_game_is_dropped_for_the_first_rule_it_fails(spark):
    m = reduce(DataFrame.union, [game(spark, "ok"), game(spark, "short", duration=299), game(spark, "label", win=2, duration=1),
                                 game(spark, "nine"), game(spark, "twice"), game(spark, "empty")])
    p = reduce(DataFrame.union, [
        players_of(spark, "ok"), players_of(spark, "short", base_id=20), players_of(spark, "label", base_id=40),
        players_of(spark, "nine", base_id=60).where("NOT (team_id = 200 AND position = 'mid')"),
        players_of(spark, "twice", [1, 2, 3, 4, 5, 1, 7, 8, 9, 10], 80)])
    reasons = {r.match_id: r.reason for r in matches.clean_matches(m, p).collect()}
    assert reasons == {"ok": None, "short": "duration", "label": "label", "nine": "slots", "twice": "champions", "empty": "slots"}


def test_collection_lag_counts_from_the_games_end(spark):
    start = dt.datetime(2025, 7, 1, tzinfo=dt.UTC)
    m = game(spark, creation=int(start.timestamp() * 1000), duration=1800)
    m = m.withColumn("collected_at", F.lit("2025-07-02 01:00:00").cast("timestamp_ntz"))
    row = matches.collection_lag(m).first()
    assert (row.games, row.late_games) == (1, 1) and row.max_lag_hours == pytest.approx(24.5)


def test_orphans_are_listed_once_and_null_keys_are_none(spark):
    child = spark.createDataFrame([(1, "M1"), (2, "m1"), (2, "m1"), (3, None), (4, "M1 ")], "id bigint, match_id string")
    parent = spark.createDataFrame([("M1",), ("M1",), (None,)], "match_id string")
    found = quality.find_orphans({"events": child, "games": parent}, [("events", "match_id", "games", "match_id")])
    assert sorted(map(tuple, found.collect())) == [("events", 2, "m1"), ("events", 4, "M1 ")]


def test_arriving_drafts_are_scored_by_mean_rates(spark):
    entries = spark.createDataFrame([("A", 100, 1), ("A", 100, None), ("A", 200, 2), ("A", 200, 77), ("A", 300, 1)],
                                    "match_id string, team_id int, champion_id_integral int")
    rates = spark.createDataFrame([(1, 0.75), (2, 0.25)], "champion_id int, rate double")
    # Unreadable and unseen champions rate 0.5: 0.625 against 0.375.
    assert [tuple(r) for r in score_entries(entries, rates).collect()] == [("A", 0.625)]


def test_only_the_first_row_of_a_new_key_is_inserted(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 3), ("b", 2), ("b", 2), (None, 5), (None, 5)], "k string, v int")
    stored = spark.createDataFrame([("a",), (None,)], "k string")
    assert sorted(map(tuple, rows_to_insert(rows, stored, ["k"]).collect()), key=str) == [("b", 2), (None, 5), (None, 5)]
