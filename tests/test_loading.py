import datetime as dt

import pytest
from pyspark.sql import functions as F

from draftlake.plans import loading as L
from draftlake.schema import SPECS
from draftlake.sources.store import Store
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def loaded(spark, sf001):
    store = L.new_store(spark)
    report = L.load_dataset(spark, sf001, store)
    return store, report


def test_report_balances_and_matches_sql(spark, loaded, duck001):
    _, report = loaded
    for r in report:
        assert r.status == "loaded"
        assert r.read == r.inserted + r.duplicate + r.rejected
    assert_same_rows(L.report_frame(spark, report), duck001.sql(L.LOAD_DATASET_SQL).df(), ["table_name"])


def test_rerun_inserts_nothing_keyed_and_doubles_keyless(spark, sf001, loaded):
    store, first = loaded
    again = {r.table_name: r for r in L.load_dataset(spark, sf001, store)}
    before = {r.table_name: r for r in first}
    for name in ("matches", "player_stats", "champion_mastery", "summoners"):
        assert again[name].inserted == 0
    events = store.read("match_events")
    assert again["match_events"].inserted == before["match_events"].inserted
    assert events.count() == 2 * before["match_events"].inserted
    assert events.select("id").distinct().count() == events.count()


def test_rejected_row_never_claims_its_key(spark):
    store = Store(spark, L.new_store(spark).root)
    matches = spark.createDataFrame([("M1", 1)], "match_id string, row_seq long")
    L.load_table(matches, SPECS["matches"], store)
    # The first row for the key lacks a champion and is rejected; the second is kept.
    rows = spark.createDataFrame([(1, "M1", 100, "top", None), (2, "M1", 100, "top", 7),
                                  (3, "M1", 100, "top", 8), (4, "M9", 100, "top", 9)],
                                 "id long, match_id string, team_id int, position string, champion_id int")
    result = L.load_table(rows, SPECS["player_stats"], store)
    assert (result.read, result.inserted, result.duplicate, result.rejected) == (4, 1, 1, 2)
    stored = store.read("player_stats").collect()
    assert [(r.id, r.champion_id) for r in stored] == [(1, 7)]
    reasons = {r.source_order: r.reasons for r in store.read("_rejected/player_stats").collect()}
    assert reasons == {1: ["null_champion_id"], 4: ["orphan_matches"]}


def test_defaults_fill_only_absent_columns_and_types_convert(spark):
    store = L.new_store(spark)
    now = dt.datetime(2026, 1, 1)
    src = spark.createDataFrame([("A", 1, None), ("B", 2, 440)], "match_id string, row_seq long, queue_id int")
    L.load_table(src, SPECS["matches"], store, now)
    got = {r.match_id: r for r in store.read("matches").collect()}
    assert got["A"].queue_id is None and got["B"].queue_id == 440
    assert got["A"].team_100_early_surrendered == 0 and got["A"].collected_at == now
    src2 = spark.createDataFrame([("C", 3), ("D", 4)], "match_id string, row_seq long")
    L.load_table(src2, SPECS["matches"], store, now)
    assert store.read("matches").where(F.col("match_id") == "C").first().queue_id == 420
    # Integer columns from other types: 2.5 rounds to 3, the text '1.5' is rejected.
    L.load_table(spark.createDataFrame([(1, "A", 100, "top", 5, 2.5, "4"), (2, "B", 100, "top", 5, 1.0, "1.5")],
                                       "id long, match_id string, team_id int, position string, "
                                       "champion_id int, kills double, deaths string"),
                 SPECS["player_stats"], store)
    rows = store.read("player_stats").collect()
    assert [(r.match_id, r.kills, r.deaths) for r in rows] == [("A", 3, 4)]


def test_unknown_source_column_fails_the_table(spark):
    store = L.new_store(spark)
    src = spark.createDataFrame([("A", 1, 5)], "match_id string, row_seq long, surprise int")
    with pytest.raises(ValueError, match="surprise"):
        L.load_table(src, SPECS["matches"], store)


def test_null_progress_players_never_conflict(spark):
    store = L.new_store(spark)
    src = spark.createDataFrame([(1, None), (2, None), (3, "p"), (4, "p")], "id long, puuid string")
    r = L.load_table(src, SPECS["collection_progress"], store)
    assert (r.inserted, r.duplicate) == (3, 1)


def test_reconcile_and_count(spark, sf001, duck001):
    assert_same_rows(L.reconcile_counts_job(spark, sf001), duck001.sql(L.RECONCILE_COUNTS_SQL).df(),
                     ["table_name"])
    got = L.count_stored_matches_job(spark, sf001).first().matches
    assert got == duck001.sql(L.COUNT_STORED_MATCHES_SQL).fetchall()[0][0]


def test_external_rates_match_reference_sql(spark, sf001, duck001):
    assert_same_rows(L.merge_external_champion_stats_job(spark, sf001),
                     duck001.sql(L.MERGE_EXTERNAL_CHAMPION_STATS_SQL).df(),
                     ["champion_id", "patch", "ext_region", "ext_tier"])


def test_hot_key_holding_a_third_of_rows_loads_once(spark):
    store = L.new_store(spark)
    L.load_table(spark.createDataFrame([(f"M{i}", i) for i in range(201)], "match_id string, row_seq long"),
                 SPECS["matches"], store)
    # Made-up rows: key (M0, 100, top) repeats 1,000 times (a third of the batch), with
    # exact copies of its first row, a rejected row and 2,000 rows of ordinary keys.
    hot = [(i, "M0", 100, "top", 7) for i in range(10, 1010)] + [(10, "M0", 100, "top", 7)] * 3
    hot += [(5, "M0", 100, "top", None)]
    rest = [(5000 + i, f"M{1 + i // 10}", 100 + 100 * (i % 2), f"p{i % 10 // 2}", 1) for i in range(2000)]
    rows = spark.createDataFrame(hot + rest, "id long, match_id string, team_id int, position string, "
                                             "champion_id int").repartition(6)
    r = L.load_table(rows, SPECS["player_stats"], store)
    assert r.read == 3004 and r.rejected == 1 and r.inserted == 1 + 2000 and r.duplicate == 1002
    stored = store.read("player_stats")
    hot_row = stored.where("match_id = 'M0' AND position = 'top'").collect()
    assert len(hot_row) == 1 and hot_row[0].id == 1
    assert sorted(x.id for x in stored.collect()) == list(range(1, 2002))


def test_a_large_table_is_numbered_and_stored_by_several_tasks(spark):
    rows = spark.range(400_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("puuid"))
    store = L.new_store(spark)
    result = L.load_table(rows, SPECS["collection_progress"], store)
    assert result.inserted == result.rows.count() == 400_000
    stored = store.read("collection_progress")
    assert stored.agg(F.min("id"), F.max("id"), F.count_distinct("id")).first() == (1, 400_000, 400_000)
    files = stored.groupBy("_metadata.file_name").count().collect()
    assert max(f["count"] for f in files) <= 300_000
