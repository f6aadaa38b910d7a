"""Hand-made edge cases: folder datasets, damaged snapshots, values at the edge of their types."""

import os
import sqlite3

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from draftlake.functions import patch_sort_key
from draftlake.plans.loading import _convert
from draftlake.schema import LOAD_ORDER
from draftlake.sources.snapshot import restore_snapshot
from draftlake.sources.store import Store
from draftlake.streaming.jobs import stream_champion_counts_job


def test_stream_reads_a_folder_of_part_files(spark, sf0001, tmp_path):
    for name in os.listdir(sf0001):
        if name != "match_payloads.parquet":
            os.symlink(os.path.join(sf0001, name), tmp_path / name)
    spark.read.parquet(f"{sf0001}/match_payloads.parquet").repartition(3).write.parquet(f"{tmp_path}/match_payloads.parquet")
    one, many = (sorted(stream_champion_counts_job(spark, str(d)).collect()) for d in (sf0001, tmp_path))
    assert one and one == many


def test_damaged_snapshot_leaves_the_store(spark, tmp_path):
    store, spec = Store(spark, f"{tmp_path}/store"), LOAD_ORDER[0]
    store.overwrite(spec.name, store.empty(spec))
    os.makedirs(tmp_path / "snapshot" / spec.name)
    (tmp_path / "snapshot" / spec.name / "part-0.parquet").write_bytes(b"damaged")
    with pytest.raises(RuntimeError, match="manifest"):
        restore_snapshot(spark, f"{tmp_path}/snapshot", store)
    assert {r["status"] for r in restore_snapshot(spark, f"{tmp_path}/none", store).collect()} == {"empty"}


def test_patches_of_any_number_sort(spark):
    rows = spark.createDataFrame([("2500.1",), ("15.10",), ("15.9",), ("15.2000000",)], "patch string")
    assert [r[0] for r in rows.orderBy(patch_sort_key("patch")).collect()] == ["15.9", "15.10", "15.2000000", "2500.1"]


def test_numbers_that_do_not_fit(spark):
    row = spark.range(1).select(
        _convert(F.lit(1e300), T.DoubleType(), T.FloatType()), _convert(F.lit(1.5), T.DoubleType(), T.FloatType()),
        _convert(F.lit("9007199254740993").cast("decimal(20,0)"), T.DecimalType(20, 0), T.LongType())).first()
    assert tuple(row) == (None, 1.5, 9007199254740993)
