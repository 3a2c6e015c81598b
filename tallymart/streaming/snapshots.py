"""Load snapshot files as their lines arrive (file-arrival ingestion).

Lines of delivered snapshot files stream in.  Each micro-batch writes the files
it touched anew, as far as they have arrived, and a log with one row per file tells where
each file lies.  A batch thus reads its own lines and the files that it adds to,
however many lines came before.  When the newest valid file differs from the one loaded, the
snapshot table is replaced with it in one commit.  The result after the stream equals the
batch load (:func:`tallymart.plans.snapshots.refresh_snapshot`) over all
lines, however the lines were batched.  A file that turns invalid after it was loaded, because more
of its lines arrive, gives way to the newest valid one, or to what the table held before the stream.

Files can also be read from a folder as they land, see :func:`ingest_csv_files`.
"""

from __future__ import annotations

import csv
import io
import logging
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallymart.plans.snapshots import MAX_NAME_LENGTH, SNAPSHOT_COLUMNS, SNAPSHOT_TABLE, load_log, select_columns
from tallymart.sources.store import TableStore, new_version
from tallymart.streaming.common import BatchLog, run_available

_log = logging.getLogger(__name__)

SNAPSHOT_SCHEMA = "id bigint, name string"
LINES_SCHEMA = "file_name string, line_no int, arrived_at timestamp_ntz, id bigint, name string"


LOG_SCHEMA = (
    "file_name string, arrived_at timestamp_ntz, n_rows bigint, null_ids bigint, duplicate_ids bigint, "
    "long_names bigint, accepted boolean, batch long, path string"
)
LOADS_SCHEMA = "file_name string, n_rows bigint, seq long, before string"
# Columns of Spark's binary file source.
FILES_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


class SnapshotIngest:
    """State of one ingestion: the files as far as they have arrived, the log of files, the loads.

    Every batch writes its state into folders of its own and starts from the state of the batch
    before it, so a batch that is run again after a failure counts no line twice.
    """

    def __init__(self, store: TableStore, table: str = SNAPSHOT_TABLE,
                 max_name_length: int = MAX_NAME_LENGTH):
        self.store = store
        self.table = table
        self.max_name_length = max_name_length
        self.batches = BatchLog(store.spark, f"{store.root}/_ingest/{table}")

    def loaded(self, upto: int) -> tuple[str | None, int, str | None] | None:
        """File and number of rows of the last load, and the table's folder before the first one."""
        loads = self.batches.read("loads", LOADS_SCHEMA, upto)
        last = loads.orderBy(F.col("seq").desc()).select("file_name", "n_rows", "before").first()
        return tuple(last) if last else None

    def files(self, upto: int | None = None) -> DataFrame:
        """One row per file that arrived (before batch ``upto``): its counts, and where its lines lie."""
        logs = self.batches.paths("log", upto)
        reader = self.store.spark.read.schema(LOG_SCHEMA)
        return reader.parquet(logs[-1]) if logs else self.store.spark.createDataFrame([], LOG_SCHEMA)

    def _whole_files(self, arrived: DataFrame, known: DataFrame) -> DataFrame:
        """The lines in ``arrived`` with the earlier lines of the same files."""
        span = arrived.agg(F.min("file_name").alias("first"), F.max("file_name").alias("last")).first()
        places = known.join(arrived.select("file_name").distinct(), "file_name", "left_semi").select("file_name", "batch", "path")
        folders = [r["path"] for r in places.select("path").distinct().collect()]
        if not folders:
            return arrived
        earlier = self.store.spark.read.schema(f"{LINES_SCHEMA}, batch long").parquet(*folders)
        # Folders are sorted by file, so the span of names lets the scan skip most of them.
        earlier = earlier.where(F.col("file_name").between(span["first"], span["last"]))
        return arrived.unionByName(earlier.join(places, ["file_name", "batch"], "left_semi").drop("batch"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        columns = [c.split()[0] for c in LINES_SCHEMA.split(", ")]
        arrived = spark.read.parquet(self.batches.write("lines", batch.select(*columns), batch_id, record=False))
        known = self.files(batch_id)
        whole = self._whole_files(arrived, known).withColumn("batch", F.lit(batch_id).cast("long"))
        path = self.batches.write("files", whole.repartitionByRange("file_name").sortWithinPartitions("file_name"), batch_id, record=False)
        fresh = load_log(spark.read.parquet(path), self.max_name_length).drop("newest_valid").withColumns(
            {"batch": F.lit(batch_id).cast("long"), "path": F.lit(path)})
        self.batches.write("log", known.join(fresh, "file_name", "left_anti").unionByName(fresh), batch_id)
        valid = self.files(batch_id + 1).where("accepted").orderBy(F.col("file_name").desc())
        found = valid.select("file_name", "n_rows", "batch", "path").first()
        newest = found and found[:2]
        last = self.loaded(batch_id)
        if (newest or (None, 0)) == (last[:2] if last else (None, 0)):
            return
        before = last[2] if last else self.store.current().get(self.table)
        if newest is not None:
            lines = spark.read.parquet(found["path"]).where(F.col("file_name") == found["file_name"])
            rows = select_columns(lines, SNAPSHOT_COLUMNS)
            seen = Observation(f"snapshot_batch_{batch_id}")
            self.store.replace({self.table: rows.observe(seen, F.count(F.lit(1)).alias("rows"))})
            _log.info("batch %d: loaded %d rows of %s", batch_id, seen.get["rows"], found["file_name"])
        elif before is not None:
            self.store.commit({self.table: before}, new_version())
        else:
            self.store.replace({self.table: spark.createDataFrame([], SNAPSHOT_SCHEMA)})
        record = spark.createDataFrame([(*(newest or (None, 0)), batch_id, before)], LOADS_SCHEMA)
        self.batches.write("loads", record, batch_id)

    def consumed(self, spark: SparkSession) -> DataFrame:
        """Files loaded into the table so far, in load order."""
        return self.batches.read("loads", LOADS_SCHEMA).where("file_name is not null").drop("before").orderBy("seq")


def ingest_on_arrival(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                      table: str = SNAPSHOT_TABLE, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream snapshot lines from Parquet files under ``source`` into ``table``.

    Columns are bound by name (id and name are kept, others dropped).  The
    checkpoint folder makes a restart skip files already read.  Returns the
    snapshot table after all available files are processed.
    """
    reader = spark.readStream.schema(LINES_SCHEMA + ", note string")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _ingest(spark, reader.parquet(source), store, checkpoint, table)


def _ingest(spark: SparkSession, lines: DataFrame, store: TableStore, checkpoint: str, table: str) -> DataFrame:
    job = SnapshotIngest(store, table)
    run_available(lines.writeStream.foreachBatch(job.process).option("checkpointLocation", checkpoint))
    if store.exists(table):
        return store.read(table)
    return spark.createDataFrame([], SNAPSHOT_SCHEMA)


def _whole(text: str | None) -> int | None:
    """The whole number that ``text`` states, if it fits 64 bits."""
    number = int(text) if re.fullmatch(r" *[+-]?[0-9]{1,19} *", text or "") else None
    return number if number is not None and -(1 << 63) <= number < 1 << 63 else None


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of CSV files with their columns found by header name; an empty field is null."""
    for batch in batches:
        for path, arrived, content in zip(batch["path"].to_pylist(), batch["modificationTime"].to_pylist(), batch["content"].to_pylist()):
            records = csv.DictReader(io.StringIO(content.decode("utf-8-sig"), newline=""))
            found = [(k, _whole(r.get("id")), r.get("name") or None) for k, r in enumerate(records, 2)]
            n = len(found)
            yield pa.RecordBatch.from_pydict({
                "file_name": [path.rsplit("/", 1)[1]] * n, "line_no": pa.array([k for k, _, _ in found], pa.int32()),
                "arrived_at": pa.array([arrived.replace(tzinfo=None)] * n, pa.timestamp("us")),
                "id": pa.array([i for _, i, _ in found], pa.int64()), "name": pa.array([t for _, _, t in found], pa.string())})


def ingest_csv_files(spark: SparkSession, folder: str, store: TableStore, checkpoint: str,
                     table: str = SNAPSHOT_TABLE, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream CSV snapshot files as they land in ``folder`` into ``table``, under the rules of :func:`ingest_on_arrival`.

    Columns are found by the header of each file, in any order.  Quotes, commas, line breaks and spaces come back
    exactly.  A record without a number as id, also for want of that column, makes its file invalid.  A file is
    a small lookup table and is read as a whole.  The checkpoint marks files as consumed; they are not moved.
    """
    reader = spark.readStream.schema(FILES_SCHEMA).format("binaryFile").option("pathGlobFilter", "*.csv")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(folder).select("path", "modificationTime", "content")
    return _ingest(spark, files.mapInArrow(_records, LINES_SCHEMA), store, checkpoint, table)
