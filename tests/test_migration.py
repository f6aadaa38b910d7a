"""Collector files with differing columns, the full schema, and what the loads leave behind."""

import sqlite3

import pytest
from pyspark.sql import functions as F
from draftlake.plans.loading import load_dataset, new_store
from draftlake.plans.models import promote_if_better, score_with_promoted
from draftlake.plans.quality import store_quarantined


def _file(path, *statements):
    with sqlite3.connect(path) as con:
        for s in statements:
            con.execute(s)
    return str(path)


def test_unreadable_source_fails_and_absent_one_is_skipped(spark, tmp_path):
    (tmp_path / "matches.parquet").write_bytes(b"damaged")
    report = {r.table_name: r.status for r in load_dataset(spark, str(tmp_path), new_store(spark))}
    assert report["matches"] == "failed" and report["summoners"] == "skipped"


def test_quarantine_stores_both_parts(spark):
    players = spark.createDataFrame([(1, "A", 100, "top", 5), (2, "X", 100, "top", None)],
                                    "id long, match_id string, team_id int, position string, champion_id int")
    store = new_store(spark)
    store_quarantined(store, players, spark.createDataFrame([("A",)], "match_id string"))
    assert [r.id for r in store.read("_valid/player_stats").collect()] == [1]
    assert [(r.id, r.reasons) for r in store.read("_rejected/player_stats").collect()] == [
        (2, ["null_champion_id", "orphan_match"])]


def test_promoted_model_scores_new_drafts(spark, sf001, tmp_path):
    t = {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("matches", "player_stats")}
    result = promote_if_better(t["matches"], t["player_stats"], str(tmp_path)).first()
    picks = spark.createDataFrame([("N", 100, 1), ("N", 200, 2), ("U", 100, -5)],
                                  "match_id string, team_id int, champion_id int")
    if not result.promoted:
        with pytest.raises(ValueError):
            score_with_promoted(picks, str(tmp_path))
        return
    scores = {r.match_id: r.probability for r in score_with_promoted(picks, str(tmp_path)).collect()}
    assert 0 < scores["N"] < 1 and 0 < scores["U"] < 1
    assert spark.read.parquet(f"{tmp_path}/runs").where(F.col("promoted")).count() == 1
