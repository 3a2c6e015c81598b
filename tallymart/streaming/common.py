"""Shared pieces of the streaming jobs.

A micro-batch's output is written to a fresh folder and then recorded in an
append-only log of (output, batch id, folder).  If Spark replays a batch
after a failure (it re-runs the last uncommitted batch with the same id),
the replay writes a new folder and a new log entry; readers take the latest
entry of each batch id, so no row is counted twice and nothing is deleted.
The query checkpoint makes sure a restart does not read a source file again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.sources.store import new_version

_LOG_SCHEMA = "output string, batch long, version string, path string"


class BatchLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, output: str, df: DataFrame, batch_id: int, record: bool = True) -> str:
        """Write one batch's rows of ``output``; record them unless told not to.

        Unrecorded folders are invisible to readers until :meth:`record`.
        """
        version = new_version()
        path = f"{self.root}/{output}/batch={batch_id:012d}/{version}"
        df.write.parquet(path)
        if record:
            self.record(batch_id, {output: path})
        return path

    def record(self, batch_id: int, paths: dict[str, str]) -> None:
        """Record several outputs of one batch with a single log append."""
        rows = [(o, batch_id, p.rsplit("/", 1)[1], p) for o, p in sorted(paths.items())]
        entry = self.spark.createDataFrame(rows, _LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").json(f"{self.root}/_batches")

    def paths(self, output: str, upto: int | None = None) -> list[str]:
        """Latest folder of each recorded batch of ``output`` (before ``upto``)."""
        try:
            log = self.spark.read.schema(_LOG_SCHEMA).json(f"{self.root}/_batches")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise
        log = log.where(F.col("output") == output)
        if upto is not None:
            log = log.where(F.col("batch") < upto)
        rows = log.groupBy("batch").agg(F.max_by("path", "version").alias("path")).collect()
        return sorted(r["path"] for r in rows)

    def read(self, output: str, schema: str, upto: int | None = None) -> DataFrame:
        """All recorded batches of ``output`` (optionally those before ``upto``)."""
        paths = self.paths(output, upto)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)


def run_available(query_builder, trigger_once: bool = True):
    """Start a stream with an available-now trigger and wait for it."""
    writer = query_builder.trigger(availableNow=True) if trigger_once else query_builder
    q = writer.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q
