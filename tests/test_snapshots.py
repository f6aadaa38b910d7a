import pytest
from pyspark.sql import functions as F

from draftlake.plans import loading as L
from draftlake.schema import LOAD_ORDER, SPECS
from draftlake.session import work_path
from draftlake.sources.raw import read_raw
from draftlake.sources.snapshot import MANIFEST, export_snapshot, restore_snapshot, snapshot_rows_equal
from draftlake.sources.store import Store
from tests.compare import assert_same_rows


def test_export_manifest_matches_reference_sql(spark, sf001, duck001):
    assert_same_rows(L.export_snapshot_job(spark, sf001), duck001.sql(L.EXPORT_SNAPSHOT_SQL).df(), ["table_name"])


def test_round_trip_keeps_every_row_and_type(spark, sf001):
    tables = {s.name: read_raw(spark, sf001, s.name) for s in LOAD_ORDER}
    path = work_path(spark, "snap")
    export_snapshot(tables, path)
    store = L.new_store(spark)
    store.overwrite("matches", tables["matches"].limit(3))   # replaced by the restore
    report = {r.table_name: r for r in restore_snapshot(spark, path, store).collect()}
    for name, df in tables.items():
        assert report[name].status == "ok"
        restored = store.read(name) if name not in SPECS else spark.read.parquet(store.path(name))
        assert restored.schema == df.schema
        assert snapshot_rows_equal(restored, df)


def test_missing_snapshot_leaves_empty_typed_tables(spark):
    store = L.new_store(spark)
    report = restore_snapshot(spark, work_path(spark, "absent"), store).collect()
    assert {r.status for r in report} == {"empty"} and {r.restored_rows for r in report} == {0}
    assert store.read("matches").count() == 0
    assert store.read("matches").columns == SPECS["matches"].column_names


def test_count_that_disagrees_with_manifest_raises(spark, sf001):
    path = work_path(spark, "snap-bad")
    export_snapshot({"matches": read_raw(spark, sf001, "matches")}, path)
    manifest = spark.read.parquet(f"{path}/{MANIFEST}").withColumn("row_count", F.col("row_count") + 1)
    rows = manifest.collect()
    spark.createDataFrame(rows, manifest.schema).write.mode("overwrite").parquet(f"{path}/{MANIFEST}")
    with pytest.raises(RuntimeError, match="manifest"):
        restore_snapshot(spark, path, L.new_store(spark))


def test_refresh_replaces_and_never_appends(spark, sf001, duck001):
    store = L.new_store(spark)
    t = {n: read_raw(spark, sf001, n) for n in ("matches", "player_stats", "team_stats")}
    first = L.refresh_champion_patch_stats(store, *t.values()).drop("updated_at")
    first_rows = first.collect()
    second = L.refresh_champion_patch_stats(store, *t.values()).drop("updated_at")
    assert second.count() == len(first_rows)
    assert second.groupBy("champion_id", "patch").count().where("count > 1").count() == 0
    assert_same_rows(L.refresh_champion_patch_stats_job(spark, sf001),
                     duck001.sql(L.REFRESH_CHAMPION_PATCH_STATS_SQL).df(), ["champion_id", "patch"])


def test_a_damaged_table_file_leaves_every_stored_table_as_it_was(spark, sf0001, tmp_path):
    tables = {n: read_raw(spark, sf0001, n) for n in ("matches", "team_stats")}
    store = L.new_store(spark)
    store.append("matches", tables["matches"].limit(60))   # as a load leaves it, without a version
    store.overwrite("team_stats", tables["team_stats"].limit(7))
    export_snapshot(tables, str(tmp_path))
    damaged = next((tmp_path / "team_stats").glob("part-*.parquet"))
    damaged.write_bytes(damaged.read_bytes()[:200])   # made up: the file was cut off
    (tmp_path / "team_stats" / f".{damaged.name}.crc").unlink()
    with pytest.raises(RuntimeError, match="team_stats"):
        restore_snapshot(spark, str(tmp_path), store)
    for reader in (store, Store(spark, store.root)):
        assert reader.read("matches").count() == 60 and reader.read("team_stats").count() == 7


def test_versions_replace_tables_and_parts_together(spark):
    store = L.new_store(spark)
    rows = lambda *values: spark.createDataFrame([(v,) for v in values], "v long")
    values = lambda s, name: sorted(r.v for r in s.read(name).collect())
    store.overwrite("one", rows(1, 2))
    store.overwrite("one", store.read("one").selectExpr("v + 10 AS v"))   # computed from itself
    store.publish({"one": {"b": store.stage("one", rows(3))}, "two": store.stage("two", rows(4))})
    store.publish({"one": {"b": store.stage("one", rows(5))}})
    again = Store(spark, store.root)
    assert values(again, "one") == [5, 11, 12] == values(store, "one") and values(again, "two") == [4]
    again.append("one", rows(6))   # several parts become one folder first
    assert values(again, "one") == [5, 6, 11, 12] and len(again.paths("one")) == 1
