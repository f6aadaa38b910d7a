"""Loading raw collector tables into the typed store.

For each table: conform columns by name (an unknown source column fails the table
up front, an absent one takes its default), convert types, reject rows with a
null required column, a bad value or a missing parent, keep the first valid row
per natural key in source order, skip keys already stored, give new rows dense
ids above the stored maximum, append them, and quarantine rejected rows with their
reasons. Every source row is counted once: read = inserted + duplicate + rejected.

Validation comes before deduplication, so a rejected row never claims its key.
The classified batch is checkpointed once, so what is written, quarantined and
reported are the same rows even though the target changes during the load.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import Future, ThreadPoolExecutor
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from draftlake.operators.checkpoints import materialize
from draftlake.operators.ids import number_rows
from draftlake.operators.keyed import anti_join_keys, first_per_key, first_per_key_nulls_distinct
from draftlake.operators.validate import REASONS, null_rules, with_parent_flag, with_reasons
from draftlake.plans.champions import (
    CHAMPION_PATCH_STATS_SQL,
    beside_external_rates,
    external_champion_rates,
)
from draftlake.plans.upkeep import STATS_COLUMNS, refresh_champion_patch_stats
from draftlake.schema import LOAD_ORDER, NOW, SPECS, TableSpec
from draftlake.session import work_path
from draftlake.sources.raw import read_raw
from draftlake.sources.snapshot import export_snapshot
from draftlake.sources.store import Store

log = logging.getLogger(__name__)

ORDER = "_order"
BAD = "_bad"        # names of the columns whose source value does not fit
REPORTS = "_reports"
INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
REPORT_SCHEMA = "table_name string, read bigint, inserted bigint, duplicate bigint, rejected bigint"
STORED_REPORT_SCHEMA = f"loaded_at timestamp_ntz, {REPORT_SCHEMA}, stored_rows bigint, status string, error string"


@dataclass
class LoadResult:
    table_name: str
    read: int | None = None
    inserted: int | None = None
    duplicate: int | None = None
    rejected: int | None = None
    status: str = "loaded"        # loaded, skipped or failed
    error: str | None = None
    rows: DataFrame | None = None   # the inserted rows, as stored
    stored_rows: int | None = None  # rows of the stored table after the load

    def row(self):
        return (self.table_name, self.read, self.inserted, self.duplicate, self.rejected)


def _ntz(moment: dt.datetime) -> Column:
    """A zone-less timestamp literal, built from text so no time zone is applied."""
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _target_types(spec: TableSpec, spark: SparkSession) -> dict[str, T.DataType]:
    schema = spark.createDataFrame([], spec.columns).schema
    return {f.name: f.dataType for f in schema.fields}


FLOAT_MAX = 3.4028234663852886e38


def _convert(value: Column, source: T.DataType, target: T.DataType) -> Column:
    """Source value to the target type: fractions round half away from zero into
    integers, integer text is accepted, anything else that does not fit gives null."""
    if source == target:
        return value
    if isinstance(target, INTEGRAL):
        if isinstance(source, T.DecimalType):
            return F.round(value).try_cast(target)
        if isinstance(source, (T.FloatType, T.DoubleType)):
            return F.round(value.cast("double")).try_cast(target)
        if isinstance(source, T.StringType):
            text = F.trim(value)
            return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast(target))
    if isinstance(target, T.FloatType):  # a number beyond its range does not fit
        wide = value.try_cast("double")
        return F.when(F.isnan(wide) | (F.abs(wide) == float("inf")) | (F.abs(wide) <= FLOAT_MAX), wide.try_cast(target))
    return value.try_cast(target)


def conform(source: DataFrame, spec: TableSpec, now: dt.datetime) -> DataFrame:
    """Project a raw batch onto the spec's columns, with its source order and ``_bad``, the
    columns whose value is present but does not convert. A reader may bring its own ``_bad``."""
    spark = source.sparkSession
    types = _target_types(spec, spark)
    source_types = {f.name: f.dataType for f in source.schema.fields}
    allowed = set(spec.column_names) | {spec.order, BAD}
    unknown = [c for c in source.columns if c not in allowed]
    if unknown:
        raise ValueError(f"{spec.name}: source columns unknown to the target: {unknown}")
    if spec.order not in source.columns:
        raise ValueError(f"{spec.name}: source lacks its order column {spec.order}")
    cols, kept_sources, checks = [F.col(spec.order).cast("bigint").alias(ORDER)], [], []
    for name in spec.column_names:
        target = types[name]
        if name in source_types:
            cols.append(_convert(F.col(name), source_types[name], target).alias(name))
            if source_types[name] != target:
                # A value that was present but did not convert fails the row; the
                # check reads the source value, kept beside the converted one.
                kept_sources.append(F.col(name).alias(f"_src_{name}"))
                checks.append(F.when(F.col(f"_src_{name}").isNotNull() & F.col(name).isNull(), F.lit(name)))
        elif name in spec.defaults:
            value = spec.defaults[name]
            lit = _ntz(now) if value == NOW else F.lit(value)
            cols.append(lit.cast(target).alias(name))
        else:
            cols.append(F.lit(None).cast(target).alias(name))
    found = F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")
    if BAD in source.columns:
        kept_sources.append(F.col(BAD))
        found = F.concat(F.coalesce(F.col(BAD), F.array().cast("array<string>")), found)
    return source.select(*cols, *kept_sources).select(ORDER, *spec.column_names, found.alias(BAD))


def check_rows(batch: DataFrame, spec: TableSpec, store: Store) -> DataFrame:
    """Add ``reasons``: the rules each row fails (required columns, types, parent)."""
    rules = null_rules(spec.required_columns)
    if spec.parent is not None:
        column, parent_table, parent_column = spec.parent
        batch = with_parent_flag(batch, column, store.read(parent_table), parent_column)
        rules.append((f"orphan_{parent_table}", ~F.col("_has_parent")))
    bad_values = F.transform(BAD, lambda c: F.concat(F.lit("bad_"), c))
    return with_reasons(batch, rules).withColumn(REASONS, F.concat(REASONS, bad_values)).drop("_has_parent", BAD)


def new_rows(valid: DataFrame, spec: TableSpec, store: Store) -> DataFrame:
    """The valid rows to insert: per key the first in source order, unless stored.

    ``row_number() = 1`` per key is planned with a partial per-key limit before the
    shuffle, so a key holding a large share of the rows is cut down map-side; rows
    equal in source order are copies of each other, so any one of them may win.
    Rows with a null key never conflict when the key is nullable."""
    if not spec.key:
        return valid
    key = list(spec.key)
    if spec.nullable_key:
        first = first_per_key_nulls_distinct(valid, key, [ORDER])
    else:
        first = first_per_key(valid, key, [ORDER])
    if store.exists(spec.name):
        first = anti_join_keys(first, store.read(spec.name), key)
    return first


def load_table(source: DataFrame | list[DataFrame] | None, spec: TableSpec, store: Store,
               now: dt.datetime | None = None) -> LoadResult:
    """Load one raw batch into its stored table; see the module docstring. A batch may be
    several frames with different columns: each takes the defaults of those it lacks."""
    now = now or dt.datetime.now(dt.UTC).replace(tzinfo=None)
    sources = [source] if isinstance(source, DataFrame) else source
    if not sources:
        return LoadResult(spec.name, 0, 0, 0, 0, status="skipped")
    batch = reduce(DataFrame.unionByName, [conform(s, spec, now) for s in sources])
    # Checked once and materialised: what is written, quarantined and counted are the
    # same rows even though the target changes during the load.
    checked = materialize(check_rows(batch, spec, store))
    ok = F.size(REASONS) == 0
    tally = checked.agg(F.count("*").alias("read"), F.count_if(~ok).alias("rejected")).first()
    if not tally["read"]:
        return LoadResult(spec.name, 0, 0, 0, 0, status="skipped")
    inserted = new_rows(checked.where(ok).drop(REASONS), spec, store)
    if spec.new_ids:
        start = store.read(spec.name).agg(F.max("id")).first()[0] or 0
        numbered, n_inserted = number_rows(inserted.drop("id"), ORDER, start)
        store.append(spec.name, numbered.select(*spec.column_names))
        inserted = store.read(spec.name).where(F.col("id").between(start + 1, start + n_inserted))
    else:
        inserted = materialize(inserted).select(*spec.column_names)
        n_inserted = inserted.count()
        store.append(spec.name, inserted)
    if tally["rejected"]:
        store.append(f"_rejected/{spec.name}",
                     checked.where(~ok).select(F.col(ORDER).alias("source_order"), *spec.column_names, REASONS))
    duplicate = tally["read"] - tally["rejected"] - n_inserted
    return LoadResult(spec.name, tally["read"], n_inserted, duplicate, tally["rejected"], rows=inserted)


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame | None:
    """The raw table, or None if there is none; a table that cannot be read raises."""
    try:
        return read_raw(spark, source_dir, name)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def load_dataset(spark: SparkSession, source_dir: str, store: Store, tables=None,
                 now: dt.datetime | None = None) -> list[LoadResult]:
    """Load the raw tables of a folder, all or the named ones; see ``load_sources``."""
    specs = [s for s in LOAD_ORDER if not tables or s.name in tables]
    return load_sources(lambda spec: read_source(spark, source_dir, spec.name), specs, store, now)


def _load_and_reconcile(source, spec: TableSpec, store: Store, now: dt.datetime) -> LoadResult:
    before = store.read(spec.name).count() if store.exists(spec.name) else 0
    result = load_table(source, spec, store, now)
    result.stored_rows = store.read(spec.name).count()
    if result.stored_rows != before + result.inserted:
        raise RuntimeError(f"{result.stored_rows} rows stored, {before} + {result.inserted} expected")
    return result


def load_sources(read: Callable[[TableSpec], DataFrame | list[DataFrame] | None], specs: list[TableSpec],
                 store: Store, now: dt.datetime | None = None) -> list[LoadResult]:
    """Load what ``read`` gives for each table; a table that fails is reported and the rest go
    on. The tables' Spark jobs are submitted side by side, a child's as soon as its parent is
    loaded. The stored rows are counted against the inserted ones, and the report is appended
    to the store's ``_reports``."""
    now = now or dt.datetime.now(dt.UTC).replace(tzinfo=None)
    loads: dict[str, Future] = {}

    def run(spec: TableSpec) -> LoadResult:
        try:
            if spec.parent is not None and spec.parent[1] in loads:
                loads[spec.parent[1]].result()
            return _load_and_reconcile(read(spec), spec, store, now)
        except Exception as err:  # one failed table must not stop the others
            log.error("loading %s failed: %s", spec.name, err)
            return LoadResult(spec.name, status="failed", error=str(err))

    # A thread per table: one that waits for its parent holds up no other.
    with ThreadPoolExecutor(max_workers=max(1, len(specs))) as pool:
        for spec in sorted(specs, key=lambda s: s.parent is not None):
            loads[spec.name] = pool.submit(run, spec)
    results = [loads[s.name].result() for s in specs]
    store.append(REPORTS, store.spark.createDataFrame(
        [(now, *r.row(), r.stored_rows, r.status, r.error) for r in results], STORED_REPORT_SCHEMA).coalesce(1))
    return results


def report_frame(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    return spark.createDataFrame([r.row() for r in results], REPORT_SCHEMA)


def load_totals(report: DataFrame) -> DataFrame:
    """The load report with a final ``total`` row summing every table."""
    total = report.agg(*[F.sum(c).alias(c) for c in ("read", "inserted", "duplicate", "rejected")])
    return report.unionByName(total.withColumn("table_name", F.lit("total")))


def reconcile_counts(spark: SparkSession, source_dir: str, store: Store, tables=None) -> DataFrame:
    """Source and stored row counts per table, labelled match, mismatch or skipped."""
    frames = []
    for spec in LOAD_ORDER:
        if tables and spec.name not in tables:
            continue
        source = read_source(spark, source_dir, spec.name)
        target = store.read(spec.name)
        src = (source.agg(F.count("*").alias("source_rows")) if source is not None
               else spark.createDataFrame([(0,)], "source_rows bigint"))
        tgt = target.agg(F.count("*").alias("target_rows"))
        frames.append(src.withColumn("table_name", F.lit(spec.name))
                      .join(tgt.withColumn("table_name", F.lit(spec.name)), "table_name"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    source_rows = F.when(F.col("source_rows") > 0, F.col("source_rows"))
    status = (F.when(source_rows.isNull(), "skipped")
              .when(F.col("source_rows") == F.col("target_rows"), "match").otherwise("mismatch"))
    return out.select("table_name", source_rows.alias("source_rows"), "target_rows", status.alias("status"))


# ---- jobs --------------------------------------------------------------------------------

def new_store(spark: SparkSession) -> Store:
    """A fresh, empty store under the session's shared checkpoint folder."""
    return Store(spark, work_path(spark, "store"))


def _load_and_read(spark: SparkSession, source_dir: str, tables: tuple[str, ...]) -> DataFrame:
    store = new_store(spark)
    results = load_dataset(spark, source_dir, store, tables)
    failed = [r for r in results if r.status == "failed"]
    if failed:
        raise RuntimeError(f"load of {failed[0].table_name} failed: {failed[0].error}")
    return store.read(tables[-1]).select(*SPECS[tables[-1]].source_columns)


def load_matches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load_and_read(spark, source_dir, ("matches",))


def load_team_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load_and_read(spark, source_dir, ("matches", "team_stats"))


def load_player_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load_and_read(spark, source_dir, ("matches", "player_stats"))


def load_match_timeline_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load_and_read(spark, source_dir, ("matches", "match_timeline"))


def load_match_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load_and_read(spark, source_dir, ("matches", "match_events"))


def load_champion_mastery_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load_and_read(spark, source_dir, ("champion_mastery",))


def load_summoners_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load_and_read(spark, source_dir, ("summoners",))


def load_summoner_elo_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load_and_read(spark, source_dir, ("summoners", "summoner_elo_history"))


def load_collection_progress_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load_and_read(spark, source_dir, ("collection_progress",))


def load_champion_synergies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load_and_read(spark, source_dir, ("champion_synergies",))


def load_champion_matchups_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load_and_read(spark, source_dir, ("champion_matchups",))


def load_dataset_job(spark: SparkSession, source_dir: str) -> DataFrame:
    store = new_store(spark)
    return report_frame(spark, load_dataset(spark, source_dir, store))


def reconcile_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    store = new_store(spark)
    load_dataset(spark, source_dir, store)
    return reconcile_counts(spark, source_dir, store)


def export_snapshot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Back up the given tables, treated as stored tables, and return the manifest."""
    tables = {spec.name: read_raw(spark, source_dir, spec.name) for spec in LOAD_ORDER}
    return export_snapshot(tables, work_path(spark, "snapshot"))


def refresh_champion_patch_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = {n: read_raw(spark, source_dir, n) for n in ("matches", "player_stats", "team_stats")}
    stored = refresh_champion_patch_stats(new_store(spark), t["matches"], t["player_stats"], t["team_stats"])
    return stored.select(*STATS_COLUMNS)


def merge_external_champion_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = {n: read_raw(spark, source_dir, n) for n in ("matches", "player_stats", "team_stats", "champion_matchups")}
    external = external_champion_rates(t["champion_matchups"])
    stored = refresh_champion_patch_stats(new_store(spark), t["matches"], t["player_stats"], t["team_stats"],
                                          external=external)
    return beside_external_rates(stored, external)


def count_stored_matches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load matches, register every stored table for SQL and count the stored matches."""
    store = new_store(spark)
    load_dataset(spark, source_dir, store, ("matches",))
    store.register(SPECS)
    return spark.sql("SELECT count(*) AS matches FROM matches")


# ---- reference SQL (DuckDB) ---------------------------------------------------------------

def _stored_rows_sql(spec: TableSpec) -> str:
    """SQL for the rows a load of ``spec``'s raw table into an empty store keeps, with the
    source order column ``_order`` and, for tables with new ids, the new ``id``."""
    conds = [f"{c} IS NOT NULL" for c in spec.required_columns]
    if spec.parent:
        column, parent_table, parent_column = spec.parent
        conds.append(f"{column} IN (SELECT {parent_column} FROM {parent_table})")
    where = " AND ".join(conds) or "TRUE"
    body = f"SELECT *, {spec.order} AS _order FROM {spec.name} WHERE {where}"
    if spec.key:
        keys = ", ".join(spec.key)
        keep = "rn_ = 1"
        if spec.nullable_key:
            keep = "(" + " OR ".join(f"{k} IS NULL" for k in spec.key) + ") OR rn_ = 1"
        body = (f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY _order) AS rn_ "
                f"FROM ({body})) WHERE {keep}")
    cols = [c for c in spec.source_columns if c != "id"]
    new_id = "row_number() OVER (ORDER BY _order) AS id, " if spec.new_ids else ""
    return f"SELECT {new_id}{', '.join(cols)}, _order FROM ({body})"


def _load_sql(spec: TableSpec) -> str:
    return f"SELECT {', '.join(spec.source_columns)} FROM ({_stored_rows_sql(spec)})"


LOAD_MATCHES_SQL = _load_sql(SPECS["matches"])
LOAD_TEAM_STATS_SQL = _load_sql(SPECS["team_stats"])
LOAD_PLAYER_STATS_SQL = _load_sql(SPECS["player_stats"])
LOAD_MATCH_TIMELINE_SQL = _load_sql(SPECS["match_timeline"])
LOAD_MATCH_EVENTS_SQL = _load_sql(SPECS["match_events"])
LOAD_CHAMPION_MASTERY_SQL = _load_sql(SPECS["champion_mastery"])
LOAD_SUMMONERS_SQL = _load_sql(SPECS["summoners"])
LOAD_SUMMONER_ELO_HISTORY_SQL = _load_sql(SPECS["summoner_elo_history"])
LOAD_COLLECTION_PROGRESS_SQL = _load_sql(SPECS["collection_progress"])
LOAD_CHAMPION_SYNERGIES_SQL = _load_sql(SPECS["champion_synergies"])
LOAD_CHAMPION_MATCHUPS_SQL = _load_sql(SPECS["champion_matchups"])


def _report_sql(spec: TableSpec) -> str:
    conds = [f"{c} IS NOT NULL" for c in spec.required_columns]
    if spec.parent:
        column, parent_table, parent_column = spec.parent
        conds.append(f"{column} IN (SELECT {parent_column} FROM {parent_table})")
    valid = " AND ".join(conds) or "TRUE"
    return (f"SELECT '{spec.name}' AS table_name, (SELECT count(*) FROM {spec.name}) AS read, "
            f"(SELECT count(*) FROM ({_stored_rows_sql(spec)})) AS inserted, "
            f"(SELECT count(*) FROM {spec.name} WHERE {valid}) - "
            f"(SELECT count(*) FROM ({_stored_rows_sql(spec)})) AS duplicate, "
            f"(SELECT count(*) FROM {spec.name} WHERE NOT coalesce({valid}, false)) AS rejected")


LOAD_DATASET_SQL = "\nUNION ALL\n".join(_report_sql(s) for s in LOAD_ORDER)

RECONCILE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS table_name, nullif((SELECT count(*) FROM {s.name}), 0) AS source_rows, "
    f"(SELECT count(*) FROM ({_stored_rows_sql(s)})) AS target_rows, "
    f"CASE WHEN (SELECT count(*) FROM {s.name}) = 0 THEN 'skipped' "
    f"WHEN (SELECT count(*) FROM {s.name}) = (SELECT count(*) FROM ({_stored_rows_sql(s)})) THEN 'match' "
    f"ELSE 'mismatch' END AS status" for s in LOAD_ORDER)

REFRESH_CHAMPION_PATCH_STATS_SQL = CHAMPION_PATCH_STATS_SQL

MERGE_EXTERNAL_CHAMPION_STATS_SQL = "WITH ours AS (" + CHAMPION_PATCH_STATS_SQL.strip() + """),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY champion_id, enemy_champion_id, role, patch, region, tier
      ORDER BY updated_at DESC NULLS LAST, id DESC) AS rn
    FROM champion_matchups WHERE patch IS NOT NULL AND games_played IS NOT NULL AND wins IS NOT NULL) WHERE rn = 1),
theirs AS (SELECT champion_id, patch, region AS ext_region, tier AS ext_tier,
             CAST(sum(games_played) AS BIGINT) AS ext_games_played, CAST(sum(wins) AS BIGINT) AS ext_wins
           FROM latest GROUP BY ALL)
SELECT champion_id, patch, ext_region, ext_tier, games_played, wins / nullif(games_played, 0) AS winrate,
  ext_games_played, ext_wins, ext_wins / nullif(ext_games_played, 0) AS ext_winrate,
  wins / nullif(games_played, 0) - ext_wins / nullif(ext_games_played, 0) AS winrate_gap
FROM ours FULL JOIN theirs USING (champion_id, patch)
"""

EXPORT_SNAPSHOT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS table_name, count(*) AS row_count, "
    f"(SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE {s.name})) AS column_count FROM {s.name}"
    for s in LOAD_ORDER)

COUNT_STORED_MATCHES_SQL = "SELECT count(DISTINCT match_id) AS matches FROM matches"
