"""Parquet table store with all-or-nothing replacement.

Every write of a table goes to a fresh folder ``<root>/<table>/<version>``.
Nothing a reader sees changes until :meth:`TableStore.commit` appends one
manifest file naming the new folders of all tables in the build.  A file
appears atomically when its write job commits, so readers see either the
whole old build or the whole new one.  A failed or rejected build only
leaves unpublished folders behind; the published tables stay as they were.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "_manifest"


def new_version() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def in_warehouse(cls, spark: SparkSession, name: str = "tallymart") -> "TableStore":
        """A store under the session's warehouse folder."""
        return cls(spark, f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}")

    def stage(self, table: str, df: DataFrame, version: str,
              sort_within: list[str] | None = None) -> str:
        """Write ``df`` to an unpublished folder of ``table``; return its path."""
        path = f"{self.root}/{table}/{version}"
        out = df.sortWithinPartitions(*sort_within) if sort_within else df
        out.write.mode("errorifexists").parquet(path)
        return path

    def commit(self, paths: dict[str, str], version: str) -> None:
        """Publish staged folders of several tables in one step."""
        rows = [(version, t, p) for t, p in sorted(paths.items())]
        manifest = self.spark.createDataFrame(rows, "version string, table string, path string")
        manifest.coalesce(1).write.mode("append").json(f"{self.root}/{MANIFEST}")

    def replace(self, tables: dict[str, DataFrame], sort_within: dict[str, list[str]] | None = None) -> dict[str, str]:
        """Stage and publish several tables together."""
        version = new_version()
        sort_within = sort_within or {}
        paths = {t: self.stage(t, df, version, sort_within.get(t)) for t, df in tables.items()}
        self.commit(paths, version)
        return paths

    def _manifest(self) -> DataFrame:
        return self.spark.read.schema("version string, table string, path string").json(f"{self.root}/{MANIFEST}")

    def published_with(self, table: str) -> dict[str, str]:
        """Folders of all tables that the newest build of ``table`` published."""
        m = self._manifest()
        newest = m.where(F.col("table") == table).agg(F.max("version")).first()[0]
        return {r["table"]: r["path"] for r in m.where(F.col("version") == newest).collect()}

    def current(self) -> dict[str, str]:
        """Published folder of each table (from the newest build naming it)."""
        try:
            m = self._manifest()
            rows = m.groupBy("table").agg(F.max_by("path", "version").alias("path")).collect()
        except Exception as exc:  # no manifest yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return {}
            raise
        return {r["table"]: r["path"] for r in rows}

    def exists(self, table: str) -> bool:
        return table in self.current()

    def read(self, table: str) -> DataFrame:
        paths = self.current()
        if table not in paths:
            raise KeyError(f"table {table!r} has not been published in {self.root}")
        return self.spark.read.parquet(paths[table])


def checkpoint_root(spark: SparkSession, fallback: str | None = None) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, ``fallback`` (by default a folder under the
    session's warehouse folder, which a cluster keeps on shared storage) is
    set as the checkpoint folder.  A fallback on a local disk is refused on a cluster,
    where every executor would write to its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if fallback is None:
        fallback = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if not sc.master.startswith("local") and _file_system(spark, fallback)[0].getScheme() == "file":
        raise ValueError(f"{fallback} is local to each machine; set spark.checkpoint.dir to a shared folder")
    sc.setCheckpointDir(fallback)
    return fallback.rstrip("/")


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system of ``path``, and the path for it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def materialize(df: DataFrame, name: str, root: str) -> DataFrame:
    """Write ``df`` once as Parquet under ``root`` and read it back.

    Cuts the lineage so that later checks and writes do not recompute the
    shuffles behind ``df``; survives executor loss because the files live
    in the shared checkpoint folder.  The copy is deleted when the application ends.
    """
    path = f"{root}/tallymart-{name}-{new_version()}"
    df.write.parquet(path)
    delete_on_exit(df.sparkSession, path)
    return df.sparkSession.read.parquet(path)


def delete_on_exit(spark: SparkSession, path: str) -> None:
    """Delete a working copy that this application made when it ends."""
    files, target = _file_system(spark, path)
    files.deleteOnExit(target)
