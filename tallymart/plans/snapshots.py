"""Snapshot files: read by column name, validate, load the newest valid one.

A delivered snapshot file is a whole replacement of a small lookup
table (``id``, ``name``).  Its lines arrive as rows tagged with the file
name; a greater file name is a newer snapshot.  A file may replace the
table only when every id is present and unique within it and every name
fits the length limit.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.dates import epoch_micros
from tallymart.operators.prefix import max_of_earlier
from tallymart.sources.store import TableStore

log = logging.getLogger(__name__)

SNAPSHOT_TABLE = "snapshot"
# Snapshot columns kept by name: source column -> loaded column.
SNAPSHOT_COLUMNS = {"id": "id", "name": "name"}
MAX_NAME_LENGTH = 100


def select_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Keep and rename only the mapped columns, bound by name."""
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks columns {missing}")
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])


def read_csv_columns(spark: SparkSession, path: str, mapping: dict[str, str],
                     schema: dict[str, str] | None = None) -> DataFrame:
    """Read a UTF-8 headered CSV, keeping the mapped columns by header name."""
    raw = spark.read.option("header", True).option("encoding", "UTF-8").option("escape", '"').csv(path)
    out = select_columns(raw, mapping)
    for col, typ in (schema or {}).items():
        out = out.withColumn(col, F.col(col).cast(typ))
    return out


def snapshot_lines(drops: DataFrame) -> DataFrame:
    """Delivered lines keeping file_name, line_no, id and name (renamed)."""
    return select_columns(
        drops, {"file_name": "file_name", "line_no": "line_no", "id": "snapshot_id", "name": "snapshot_name"}
    )


def load_log(drops: DataFrame, max_name_length: int = MAX_NAME_LENGTH) -> DataFrame:
    """Per file: arrival, line count, rule breaches, acceptance and which
    accepted file is the newest.

    Duplicate ids are counted per (file, id) first, so a file of any size
    is spread over tasks by id before its totals are summed.
    """
    per_id = drops.where(F.col("id").isNotNull()).groupBy("file_name", "id").agg(F.count(F.lit(1)).alias("_k"))
    surplus = per_id.groupBy("file_name").agg(F.sum(F.col("_k") - 1).cast("bigint").alias("duplicate_ids"))
    per_file = drops.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("id").isNull()).alias("null_ids"),
        F.count_if(F.length("name") > max_name_length).alias("long_names"),
    )
    joined = per_file.join(surplus, "file_name", "left").withColumn(
        "duplicate_ids", F.coalesce(F.col("duplicate_ids"), F.lit(0)).cast("bigint")
    )
    accepted = (F.col("null_ids") == 0) & (F.col("duplicate_ids") == 0) & (F.col("long_names") == 0)
    logged = joined.withColumn("accepted", accepted)
    newest = logged.where("accepted").agg(F.max("file_name")).scalar()
    return logged.select(
        "file_name", "arrived_at", "n_rows", "null_ids", "duplicate_ids", "long_names", "accepted",
        F.coalesce(F.col("accepted") & (F.col("file_name") == newest), F.lit(False)).alias("newest_valid"),
    )


def newest_valid_rows(drops: DataFrame, max_name_length: int = MAX_NAME_LENGTH) -> DataFrame:
    """Lines (id, name) of the newest valid file; empty if none is valid."""
    newest = load_log(drops, max_name_length).where("newest_valid").select("file_name").scalar()
    return drops.where(F.col("file_name") == newest).select(*SNAPSHOT_COLUMNS)


def refresh_snapshot(drops: DataFrame, store: TableStore, table: str = SNAPSHOT_TABLE,
                     max_name_length: int = MAX_NAME_LENGTH) -> DataFrame:
    """Replace ``table`` with the newest valid file, in one commit.

    When no file is valid, the table keeps its rows.  The number of rows
    loaded is logged from an observation of the write itself.
    """
    newest = load_log(drops, max_name_length).where("newest_valid").select("file_name").first()
    if newest is None:
        log.info("no valid snapshot file; %s keeps its rows", table)
    else:
        rows = select_columns(drops.where(F.col("file_name") == newest["file_name"]), SNAPSHOT_COLUMNS)
        seen = Observation("snapshot_load")
        store.replace({table: rows.observe(seen, F.count(F.lit(1)).alias("rows"))})
        log.info("loaded %d rows from %s into %s", seen.get["rows"], newest["file_name"], table)
    if store.exists(table):
        return store.read(table)
    return drops.sparkSession.createDataFrame([], "id bigint, name string")


def file_landings(drops: DataFrame) -> DataFrame:
    """Per file: when it landed (its earliest arrival)."""
    return drops.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))


def late_snapshot_files(drops: DataFrame) -> DataFrame:
    """Files that landed after a newer file had already landed.

    In landing order, the greatest file name among the files that landed
    strictly earlier is the newest such file; the file is late when that
    name is greater than its own.  The running maximum is distributed (see
    :func:`tallymart.operators.prefix.max_of_earlier`).
    """
    landed = file_landings(drops).withColumn("_t", epoch_micros(F.col("arrived_at")))
    newest = F.struct(F.col("file_name").alias("name"), F.col("arrived_at").alias("at"))
    ranked = max_of_earlier(landed, "_t", newest, "_newer")
    late = ranked.where(F.col("_newer.name") > F.col("file_name"))
    return late.select(
        "file_name",
        "arrived_at",
        F.col("_newer.name").alias("newer_file"),
        F.floor((F.col("_t") - epoch_micros(F.col("_newer.at"))) / 1_000_000)
        .cast("bigint")
        .alias("lag_seconds"),
    )
