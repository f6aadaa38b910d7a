"""Backup and restore of the store: one Parquet folder per table plus a manifest of
each table's schema, row count and column count, written beside the tables."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from draftlake.schema import LOAD_ORDER, TableSpec
from draftlake.sources.store import Store

MANIFEST = "_manifest"
MANIFEST_SCHEMA = "table_name string, row_count bigint, column_count int, schema_ddl string"


def export_snapshot(tables: dict[str, DataFrame], path: str) -> DataFrame:
    """Write every table and the manifest; return table_name, row_count, column_count.

    Counts are taken from the written files, so the manifest describes exactly what
    the snapshot holds."""
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{path}/{name}")
        written = spark.read.schema(df.schema).parquet(f"{path}/{name}")
        rows.append((name, written.count(), len(df.columns), df.schema.json()))
    manifest = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("overwrite").parquet(f"{path}/{MANIFEST}")
    return spark.read.parquet(f"{path}/{MANIFEST}").select("table_name", "row_count", "column_count")


def _is_absent(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return True
        raise
    return False


def restore_snapshot(spark: SparkSession, path: str, store: Store,
                     specs: tuple[TableSpec, ...] = LOAD_ORDER) -> DataFrame:
    """Replace the store's tables with the snapshot's and check counts against the manifest.

    All tables are written beside the stored ones and counted; only then does the store
    switch to them, all at once. Without a snapshot folder every table is left empty and typed
    (status 'empty'). A folder without a readable manifest, a missing or damaged table, or a
    count that differs from the manifest raises and leaves every stored table as it was."""
    report = "table_name string, restored_rows bigint, status string"
    if _is_absent(spark, path):
        store.publish({spec.name: store.stage(spec.name, store.empty(spec)) for spec in specs})
        return spark.createDataFrame([(s.name, 0, "empty") for s in specs], report)
    try:
        manifest = spark.read.parquet(f"{path}/{MANIFEST}").collect()
    except Exception as err:
        raise RuntimeError(f"the snapshot in {path} has no readable manifest: {err}") from err

    def stage(entry) -> tuple[str, int]:
        schema = StructType.fromJson(json.loads(entry["schema_ddl"]))
        try:
            folder = store.stage(entry["table_name"], spark.read.schema(schema).parquet(f"{path}/{entry['table_name']}"))
        except Exception as err:
            raise RuntimeError(f"restore of {entry['table_name']} failed: {err}") from err
        return folder, store.staged(folder, schema).count()

    with ThreadPoolExecutor(max_workers=4) as pool:   # the tables' jobs run side by side
        staged = list(zip(manifest, pool.map(stage, manifest)))
    for entry, (_, rows) in staged:
        if rows != entry["row_count"]:
            raise RuntimeError(f"restore of {entry['table_name']}: {rows} rows, manifest says {entry['row_count']}")
    store.publish({entry["table_name"]: folder for entry, (folder, _) in staged})
    return spark.createDataFrame([(entry["table_name"], rows, "ok") for entry, (_, rows) in staged], report)


def snapshot_rows_equal(a: DataFrame, b: DataFrame) -> bool:
    """Bag equality of two frames with the same columns."""
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
