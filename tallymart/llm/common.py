"""What the corpus operators share: reading tables, row keys and working copies."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyarrow import fs
from pyarrow import parquet
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.sources.store import checkpoint_root, delete_on_exit, materialize, new_version

#: White space that separates words: space and the characters from tab to carriage return.
BLANKS = "[\\x20\\x09-\\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder and read back."""
    return materialize(df, name, checkpoint_root(df.sparkSession))


def text_of(column: str = "text") -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text: its runs of characters other than blanks."""
    return F.array_remove(F.split(text, BLANKS), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row.

    A lambda that names an outer expression would evaluate it again for every
    element, so the value is bound as the only element of an array.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """File system of a shared folder for tasks that read or write files themselves, and the folder's path there."""
    return fs.FileSystem.from_uri(re.sub("^(file:)?/+", "file:///", folder))


def whole_blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[int, pa.Table]]:
    """Numbered stretches of neighbouring rows, each closed by the row with which its ``text`` reaches ``size`` bytes.

    A task holds one such block in memory.  No two tasks share a number, and the blocks are the same whenever the
    input gives the same rows in the same order, as files do.
    """
    number, held, parts = TaskContext.get().partitionId() << 32, 0, []
    for batch in batches:
        ends, start = held + np.cumsum(pa.compute.binary_length(batch["text"]).to_numpy(zero_copy_only=False), dtype=np.int64), 0
        while start < len(batch):
            stop = int(np.searchsorted(ends, size)) + 1
            parts.append(batch.slice(start, stop - start))
            if stop <= len(batch):
                yield number, pa.Table.from_batches(parts)
                number, parts, ends = number + 1, [], ends - ends[stop - 1]
            start = stop
        held = int(ends[-1]) if len(ends) else held
    if parts:
        yield number, pa.Table.from_batches(parts)


class BlockFiles:
    """Rows about blocks of documents, stored so that a task can read those of its own blocks.

    Documents then need no exchange to meet what was found out about them.
    """

    def __init__(self, rows: DataFrame, name: str):
        self.folder = f"{checkpoint_root(rows.sparkSession)}/tallymart-{name}-{new_version()}"
        rows.repartition("block").write.partitionBy("block").parquet(self.folder)
        delete_on_exit(rows.sparkSession, self.folder)

    def read(self, block: int) -> pa.Table | None:
        """All rows of a block, or nothing if there are none."""
        files, root = open_folder(self.folder)
        found = files.get_file_info(fs.FileSelector(f"{root}/block={block}", allow_not_found=True))
        tables = [parquet.read_table(f.path, filesystem=files, partitioning=None) for f in found if f.path.endswith(".parquet")]
        return pa.concat_tables(tables) if tables else None


def keyed(docs: DataFrame, name: str) -> DataFrame:
    """A stored copy of ``docs`` with a unique ``row_key``, which repeated ids do not give.

    A column that has this name already gets another one until :func:`as_given`.
    """
    free = "row_key_"
    while free in docs.columns:
        free += "_"
    names = [free if c.lower() == "row_key" else c for c in docs.columns]
    return stored(docs.toDF(*names).withColumn("row_key", F.monotonically_increasing_id()), name)


def as_given(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """``rows`` of a keyed copy with the columns of ``docs``, as they were named."""
    return rows.drop("row_key").toDF(*docs.columns)


#: Bits of a name filter that are put together at once.
PIECE = 18


def _packed(slots: pa.Table) -> pa.Table:
    held = np.zeros(1 << PIECE, bool)
    held[slots["at"].to_numpy()] = True
    return pa.table({"piece": slots["piece"][:1], "bits": pa.array([np.packbits(held).tobytes()], pa.binary())})


class NameFilter:
    """Which 64-bit names a column may hold, for leaving out rows that an equi-join would drop.

    It knows the names by their first ``bits`` bits and takes 2**bits / 8 bytes, however many
    names there are.  It never misses a name, but may take others for one.
    """

    def __init__(self, rows: DataFrame, column: str, bits: int):
        slot = F.shiftrightunsigned(column, 64 - bits)
        slots = rows.select(F.shiftrightunsigned(slot, PIECE).alias("piece"), slot.bitwiseAND((1 << PIECE) - 1).alias("at")).distinct()
        held = np.zeros(1 << bits - 3, np.uint8)
        for row in slots.groupBy("piece").applyInArrow(_packed, "piece long, bits binary").collect():
            start = row["piece"] << PIECE - 3
            held[start:start + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
        self.bits = bits
        self.held = rows.sparkSession.sparkContext.broadcast(held)

    def may_hold(self, names: np.ndarray) -> np.ndarray:
        """For each of ``names`` (unsigned), whether the column may hold it."""
        slot = names >> np.uint64(64 - self.bits)
        return (self.held.value[slot >> np.uint64(3)] >> (np.uint64(7) - (slot & np.uint64(7))).astype(np.uint8) & 1).astype(bool)
