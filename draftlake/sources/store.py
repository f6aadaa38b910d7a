"""The typed store: a folder of Parquet tables.

A table's rows lie in one or more parts, each a folder of its own. Which folders count is
stated by the store's versions: a small table to which every replacement appends one file.
New rows are written to new folders first, then one version names all of them, so several
tables change together or not at all, and rows may be computed from the table they replace.
Folders of earlier versions stay. Appends add files to a table's folder. A table that was
never replaced lies in the folder of its name. There is one writer at a time; a ``Store``
knows the versions there were when it was first used, and its own.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlake.schema import SPECS, TableSpec

VERSIONS = "_versions"
VERSION_SCHEMA = "version bigint, table_name string, part string, folder string"
WHOLE = ""   # the part that stands for the whole table: it takes the place of all earlier parts


def is_missing(err: AnalysisException) -> bool:
    """Whether a read failed because there is nothing at its path; other failures must not pass for that."""
    return err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._folders: dict[str, dict[str, str]] | None = None
        self._lock = threading.Lock()   # tables may be loaded by several threads
        self._version = 0

    def _known(self) -> dict[str, dict[str, str]]:
        """Per table that a version names, the folder of each of its parts."""
        with self._lock:
            if self._folders is None:
                self._folders = {}
                self._load_versions()
            return self._folders

    def _load_versions(self) -> None:
        try:
            rows = self.spark.read.schema(VERSION_SCHEMA).parquet(f"{self.root}/{VERSIONS}").collect()
        except AnalysisException as err:
            if not is_missing(err):
                raise
            rows = []
        for row in sorted(rows, key=lambda r: (r["version"], r["table_name"], r["part"])):
            self._take(row["version"], row["table_name"], row["part"], row["folder"])

    def _take(self, version: int, name: str, part: str, folder: str) -> None:
        self._version = version
        self._folders[name] = {part: folder} if part == WHOLE else self._folders.get(name, {}) | {part: folder}

    def stage(self, name: str, df: DataFrame) -> str:
        """Write rows to a new folder, which no table has yet; returns it for ``publish``."""
        folder = f"_parts/{name}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(f"{self.root}/{folder}")
        return folder

    def stage_parts(self, name: str, df: DataFrame, by: str) -> dict[str, str]:
        """Write rows to a new folder per value of ``by``, whose values are few and made of letters,
        digits, dots and dashes; returns them for ``publish``."""
        folder = f"_parts/{name}-{uuid.uuid4().hex[:12]}"
        # The column is written twice: once as the folders' names, once to stay in the files.
        df.withColumn("_part", F.col(by)).repartition(F.col(by)).write.partitionBy("_part").parquet(f"{self.root}/{folder}")
        values = self.staged(folder, df.schema).select(by).distinct().collect()
        return {v: f"{folder}/_part={v}" for v, in values}

    def staged(self, folder: str, schema=None) -> DataFrame:
        """The rows of a staged folder."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(f"{self.root}/{folder}")

    def publish(self, folders: Mapping[str, str | Mapping[str, str]]) -> None:
        """Make staged folders the stored rows, all at once. A table is given one folder, which
        replaces it, or a folder per part, which adds or replaces these parts only."""
        self._known()
        version = self._version + 1
        rows = [(version, name, part, folder) for name, given in folders.items()
                for part, folder in ({WHOLE: given} if isinstance(given, str) else given).items()]
        self.spark.createDataFrame(rows, VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/{VERSIONS}")
        for row in rows:
            self._take(*row)

    def paths(self, name: str) -> list[str]:
        """The folders that hold a table's rows."""
        return [f"{self.root}/{folder}" for folder in self._known().get(name, {WHOLE: name}).values()]

    def parts(self, name: str) -> list[str]:
        return list(self._known().get(name, {}))

    def path(self, name: str) -> str:
        """The one folder of a table; a table in several parts is first written as one."""
        if len(self.paths(name)) > 1:
            self.overwrite(name, self.read(name))
        return self.paths(name)[0]

    def empty(self, spec: TableSpec) -> DataFrame:
        return self.spark.createDataFrame([], spec.columns)

    def read(self, name: str, spec: TableSpec | None = None) -> DataFrame | None:
        """The stored table, an empty typed table when absent and a spec is known, else None."""
        spec = spec or SPECS.get(name)
        try:
            reader = self.spark.read
            if spec is not None:
                reader = reader.schema(spec.columns)
            return reader.parquet(*self.paths(name))
        except AnalysisException as err:
            if not is_missing(err):
                raise
            return self.empty(spec) if spec is not None else None

    def exists(self, name: str) -> bool:
        if name in self._known():
            return True
        try:
            self.spark.read.parquet(*self.paths(name))
            return True
        except AnalysisException as err:
            if not is_missing(err):
                raise
            return False

    def create_missing(self, specs) -> None:
        """Write an empty typed table for each spec that the store lacks; the others stay."""
        for spec in specs:
            self.empty(spec).write.mode("ignore").parquet(self.path(spec.name))

    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(name))

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Replace a table, with rows that may be computed from it."""
        self.publish({name: self.stage(name, df)})

    def create_tables(self, specs) -> list[str]:
        """Declare each spec's table in the session catalog over its folder in the store.

        Running it again changes nothing, unless a table has been replaced since: then its
        declaration follows to the new folder."""
        for spec in specs:
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {spec.name} ({spec.columns}) "
                           f"USING parquet LOCATION '{self.path(spec.name)}'")
            self.spark.sql(f"ALTER TABLE {spec.name} SET LOCATION '{self.path(spec.name)}'")
        return [spec.name for spec in specs]

    def register(self, names) -> list[str]:
        """Make each stored table queryable with Spark SQL under its own name."""
        done = []
        for name in names:
            table = self.read(name)
            if table is not None:
                table.createOrReplaceTempView(name)
                done.append(name)
        return done
