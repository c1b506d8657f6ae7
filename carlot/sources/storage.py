"""Versioned Parquet tables with an append-only commit log.

Plain Parquet cannot delete or merge rows, and overwriting a path that is being
read destroys the input first. So every write goes to a fresh version folder and
becomes visible only once a one-line commit record is appended to the table's
``_commits`` log. Readers take the newest committed version; a write that dies
half-way leaves an uncommitted folder that nobody reads, and the retry simply
writes another one. Nothing is ever deleted.

A table kept in parts (one per month, say) writes only the parts that changed: its commit
record names a folder for each part, and untouched parts keep the folder of an earlier version.

The warehouse root lives in the shared folder named by ``spark.checkpoint.dir``
so that every executor sees it and a lost executor loses nothing.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Upper bound on rows per written file, so no single file grows with the data.
ROWS_PER_FILE = 5_000_000
# How tables' files are packed: each run writes sales several times, and zstd takes less disk than Spark's default.
# The second version of Parquet's pages stores ids and times as differences, which takes less again.
FILE_OPTIONS = {"maxRecordsPerFile": ROWS_PER_FILE, "compression": "zstd", "parquet.writer.version": "v2"}

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("committed_at", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("meta", T.StringType()),
])


# Folder level below each part's that tells its versions apart.
VERSION_COLUMN = "_version"


def part_folder(column: str, value: object) -> str:
    """Name of the folder that Spark writes a partition value to."""
    return f"{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: carlot keeps its tables and stream "
            "state in that shared folder, so set it to a path every executor can reach"
        )
    return root.rstrip("/")


def stage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet into the shared checkpoint folder and read it back.

    Cuts the lineage of an intermediate result that is read several times,
    so it is computed once and survives the loss of the executors that made it.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/carlot/stage/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def gather_parts(df: DataFrame, column: str) -> DataFrame:
    """Bring the rows of a part together, so that few tasks write files for it; a large part is spread."""
    return df.hint("rebalance", F.col(column))


@dataclass(frozen=True)
class Commit:
    version: int
    path: str
    rows: int
    meta: dict


class Warehouse:
    """A folder of layered, versioned tables: ``{root}/{layer}/{name}/``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Commits made through this object; saves re-reading the log after a write.
        self._known: dict[tuple[str, str], Commit] = {}

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "run") -> "Warehouse":
        """A new, empty warehouse inside the shared checkpoint folder."""
        token = f"{label}-{dt.datetime.now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        return cls(spark, f"{shared_root(spark)}/carlot/{token}")

    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _log_dir(self, layer: str, name: str) -> str:
        return f"{self.table_dir(layer, name)}/_commits"

    def commits(self, layer: str, name: str) -> list[Commit]:
        """All commits of a table, oldest first (a small log, one row per write)."""
        try:
            rows = (self.spark.read.schema(COMMIT_SCHEMA).json(self._log_dir(layer, name))
                    .orderBy("version").collect())
        except AnalysisException:
            return []
        return [Commit(r.version, r.path, r.rows, json.loads(r.meta or "{}")) for r in rows]

    def latest(self, layer: str, name: str) -> Commit | None:
        if (layer, name) in self._known:
            return self._known[(layer, name)]
        log = self.commits(layer, name)
        return log[-1] if log else None

    def exists(self, layer: str, name: str) -> bool:
        return self.latest(layer, name) is not None

    def read(self, layer: str, name: str) -> DataFrame:
        commit = self.latest(layer, name)
        if commit is None:
            raise FileNotFoundError(f"table {layer}.{name} has no committed version in {self.root}")
        return self._load(commit)

    def read_or_none(self, layer: str, name: str) -> DataFrame | None:
        commit = self.latest(layer, name)
        return None if commit is None else self._load(commit)

    def _load(self, commit: Commit) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(commit.meta["schema"]))
        if self._bucket_table(commit):
            return self.spark.table(self._bucket_table(commit)).select(*schema.names)
        if "parts" not in commit.meta:
            return self.spark.read.schema(schema).parquet(commit.path).select(*schema.names)
        if not commit.meta["parts"]:
            return self.spark.createDataFrame([], schema)
        folders = [f"{commit.path}/{part}/{VERSION_COLUMN}={version}" for part, version in commit.meta["parts"].items()]
        return self.spark.read.schema(schema).option("basePath", commit.path).parquet(*folders).select(*schema.names)

    def write_parts(self, layer: str, name: str, df: DataFrame, column: str, *,
                    touched: list | None = None, gathered: bool = False, meta: dict | None = None) -> DataFrame:
        """Write the parts ``touched`` (values of ``column``, NULL included) anew and keep the others.

        ``df`` holds all rows of the touched parts; a part without any leaves the table. With
        ``touched`` None, ``df`` is the whole table. The commit record has one entry for each
        part, so ``column`` should have few values, such as months. Rows that are ``gathered``
        already, or read from a table kept in the same parts, are written where they are.
        """
        previous = self.latest(layer, name)
        number = 0 if previous is None else previous.version + 1
        version, path = f"{number:06d}-{uuid.uuid4().hex[:8]}", f"{self.table_dir(layer, name)}/parts"
        rows = df if gathered else gather_parts(df, column)
        (rows.withColumn(VERSION_COLUMN, F.lit(version)).write.mode("append")
         .options(**FILE_OPTIONS).partitionBy(column, VERSION_COLUMN).parquet(path))
        parts = {}
        if touched is not None and previous is not None:
            gone = {part_folder(column, value) for value in touched}
            parts = {part: kept for part, kept in previous.meta["parts"].items() if part not in gone}
        parts |= {part_folder(column, value): version for value in self._written_parts(path, version, df.schema, column)}
        full_meta = {**(meta or {}), "schema": df.schema.json(), "parts": parts}
        return self._load(self._commit(layer, name, number, path, full_meta))

    def _written_parts(self, path: str, version: str, schema: T.StructType, column: str) -> list:
        """Parts that have rows in this version, as its files show."""
        try:
            written = (self.spark.read.schema(schema).option("basePath", path)
                       .parquet(f"{path}/*/{VERSION_COLUMN}={version}"))
        except AnalysisException:  # no folder was written, so there were no rows
            return []
        return [r[0] for r in written.select(column).distinct().collect()]

    def _bucket_table(self, commit: Commit) -> str | None:
        """Name under which this session knows the version's buckets; other sessions read its plain files."""
        table = commit.meta.get("bucket_table")
        return table if table and self.spark.catalog.tableExists(table) else None

    def in_buckets(self, layer: str, name: str, column: str) -> bool:
        """Whether Spark finds all rows with the same ``column`` in one task when it reads the table."""
        commit = self.latest(layer, name)
        return commit is not None and commit.meta.get("buckets_by") == column and self._bucket_table(commit) is not None

    def write(self, layer: str, name: str, df: DataFrame, *, buckets_by: str | None = None,
              meta: dict | None = None) -> DataFrame:
        """Write ``df`` as the table's next version, commit it, and return it read back.

        Reading back cuts the lineage, so later layers start from stored files
        rather than recomputing the plan that produced them. With ``buckets_by``, each task
        deals its rows to buckets by that column, as many as a shuffle has partitions, so that
        they can be grouped by it later without a shuffle.
        """
        previous = self.latest(layer, name)
        version = 0 if previous is None else previous.version + 1
        path = f"{self.table_dir(layer, name)}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        full_meta, writer = {**(meta or {}), "schema": df.schema.json()}, df.write.mode("errorifexists").options(**FILE_OPTIONS)
        if buckets_by is None:
            writer.parquet(path)
        else:
            table, buckets = f"carlot_{uuid.uuid4().hex}", int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            writer.format("parquet").bucketBy(buckets, buckets_by).option("path", path).saveAsTable(table)
            full_meta |= {"buckets_by": buckets_by, "bucket_table": table}
        return self._load(self._commit(layer, name, version, path, full_meta))

    def _commit(self, layer: str, name: str, version: int, path: str, meta: dict) -> Commit:
        """Make written files the table's newest version."""
        rows = self._load(Commit(version, path, 0, meta)).count()
        record = self.spark.createDataFrame(
            [(version, path, dt.datetime.now().isoformat(), rows, json.dumps(meta, default=str))],
            COMMIT_SCHEMA,
        )
        record.coalesce(1).write.mode("append").json(self._log_dir(layer, name))
        self._known[(layer, name)] = Commit(version, path, rows, meta)
        return self._known[(layer, name)]

    def publish_view(self, name: str, df: DataFrame) -> DataFrame:
        """Register ``df`` as a temporary view: evaluated afresh whenever it is read."""
        df.createOrReplaceTempView(name)
        return self.spark.table(name)
