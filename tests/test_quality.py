import pytest

from draftlake.plans import quality as q
from tests.compare import assert_same_rows

CASES = [
    ("count_rows", ["table_name"]),
    ("duplicate_report", ["table_name"]),
    ("find_orphans", ["child_table", "id"]),
    ("quarantine_player_stats", ["id"]),
    ("champion_name_conflicts", ["champion_id"]),
    ("resolve_names", ["id", "slot"]),
    ("lookup_rows", ["source", "id"]),
    ("pending_players", ["puuid"]),
    ("collection_stats", ["key"]),
    ("elo_history", ["puuid", "patch"]),
    ("rank_distribution", ["patch", "tier"]),
    ("normalize_positions", ["id"]),
    ("upsert_mastery", ["puuid", "champion_id"]),
    ("upsert_summoners", ["puuid"]),
]


@pytest.mark.parametrize("name,key", CASES)
def test_quality_queries_match_reference_sql(spark, sf001, duck001, name, key):
    got = getattr(q, f"{name}_job")(spark, sf001)
    want = duck001.sql(getattr(q, f"{name.upper()}_SQL")).df()
    assert len(want) > 0
    assert_same_rows(got, want, key)


def test_reapplying_changes_is_harmless(spark, sf001):
    changes = spark.read.parquet(f"{sf001}/champion_mastery.parquet")
    version = ["updated_at", "champion_points", "id"]
    once = q.refresh_latest(changes.limit(0), changes, ["puuid", "champion_id"], version)
    twice = q.refresh_latest(once, changes, ["puuid", "champion_id"], version)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_update_rows_and_key_conflicts(spark):
    from draftlake.operators.updates import key_conflicts, update_rows
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(1, "m", "TOP"), (2, "m", "top"), (3, "m", "mid"), (4, None, "adc")],
                               "id long, match_id string, position string")
    upd = update_rows(df, F.col("position") != "mid", {"position": F.lower("position")})
    got = {r.id: (r.position, r.conflict) for r in key_conflicts(upd, ["match_id", "position"]).collect()}
    assert got == {1: ("top", True), 2: ("top", True), 3: ("mid", False), 4: ("adc", False)}


def test_create_tables_is_idempotent(spark):
    from draftlake.plans.loading import new_store
    from draftlake.schema import SPECS
    from dataclasses import replace
    store = new_store(spark)
    # A name of its own, so no view registered by another test can shadow it.
    specs = [replace(SPECS["collection_stats"], name="collection_stats_declared")]
    store.create_tables(specs)
    spark.sql("INSERT INTO collection_stats_declared VALUES ('k', 'v')")
    store.create_tables(specs)
    assert spark.sql("SELECT count(*) AS n FROM collection_stats_declared").first().n == 1
    spark.sql("DROP TABLE collection_stats_declared")


def test_names_for_spells_and_load_totals(spark, sf001):
    from draftlake.plans.loading import LoadResult, load_totals, report_frame
    ps = spark.read.parquet(f"{sf001}/player_stats.parquet")
    spells = q.spell_names(ps)
    assert spells.count() == spells.select("id").distinct().count() > 0
    report = report_frame(spark, [LoadResult("a", 3, 1, 1, 1), LoadResult("b", 2, 2, 0, 0)])
    total = load_totals(report).where("table_name = 'total'").first()
    assert (total.read, total.inserted, total.duplicate, total.rejected) == (5, 3, 1, 1)


def test_attach_names_fills_several_id_columns(spark):
    # Made-up champion names, with a lower-case and a padded spelling.
    ps = spark.createDataFrame([(1, "Ahri"), (1, "Ahri "), (1, "ahri"), (2, "Zed"), (None, "x")],
                               "champion_id int, champion_name string")
    names = q.agreed_names(ps, "champion_id", "champion_name")
    picks = spark.createDataFrame([(1, 2), (2, 3)], "pick int, ban int")
    got = sorted(q.attach_names(picks, names, {"pick": "pick_name", "ban": "ban_name"}).collect())
    assert [(r.pick, r.pick_name, r.ban, r.ban_name) for r in got] == [(1, "Ahri", 2, "Zed"), (2, "Zed", 3, None)]
