"""Watch feed deliveries and keep the mart at the newest complete one that is valid.

A streaming aggregation keeps, per delivery folder, what has been seen of its required files; Spark's
state store holds it across batches and restarts.  After each micro-batch the complete deliveries
that are newer than the one in the mart are tried, newest first, until one passes all rules of the
mart build.  A delivery that cannot be read or breaks a rule is recorded with the reason, the
mart stays as it was, and the stream goes on.  The mart's tables are published together with the name
of their delivery, so a restart knows what is built.  The result depends neither on the order of arrival
nor on how files are batched.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.config import DEFAULT, MartConfig
from tallymart.operators.repair import DonorConflictError
from tallymart.plans.deliveries import REQUIRED_FILES, delivery_arrivals, delivery_of, delivery_status, file_of
from tallymart.plans.mart import FACT_TABLE, Mart, MartValidationError, build_mart, published_mart
from tallymart.sources.delivered import UnreadableDeliveryError, delivered_feeds, file_lines
from tallymart.sources.feeds import WideFeed
from tallymart.sources.store import TableStore
from tallymart.streaming.common import BatchLog, run_available

log = logging.getLogger(__name__)

DROPS_SCHEMA = "path string, arrived_at timestamp_ntz, size_bytes bigint"
# Columns of Spark's binary file source; only the path is read.
FILES_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
#: Table with the name of the delivery that the mart was built from, published with the mart.
SOURCE_TABLE = "built_from"
STATUS_TABLE = "delivery_status"
REJECTED_SCHEMA = "delivery string, reason string"


class MartKeeper:
    """A mart that takes the newest valid delivery of those it is offered.

    ``feeds_of`` reads the feeds of a delivery by its name.
    """

    def __init__(self, store: TableStore, feeds_of: Callable[[str], dict[str, WideFeed]], config: MartConfig = DEFAULT):
        self.store, self.feeds_of, self.config = store, feeds_of, config
        self.batches = BatchLog(store.spark, f"{store.root}/_deliveries")

    def built_from(self) -> str | None:
        """The delivery that the published mart was built from."""
        return self.store.read(SOURCE_TABLE).first()[0] if self.store.exists(SOURCE_TABLE) else None

    def mart(self) -> Mart | None:
        """The published mart, if there is one."""
        return published_mart(self.store, self.config) if self.store.exists(FACT_TABLE) else None

    def rejected(self) -> DataFrame:
        """``delivery`` and ``reason`` of complete deliveries that the mart did not take."""
        return self.batches.read("rejected", REJECTED_SCHEMA)

    def offer(self, complete: DataFrame, batch_id: int) -> None:
        """Build from the newest valid ``delivery`` in ``complete`` that is newer than the mart's."""
        built = self.built_from()
        newer = complete.where(F.col("delivery") > built) if built is not None else complete
        names = sorted((r["delivery"] for r in newer.select("delivery").collect()), reverse=True)
        if not names:
            return
        known = {r["delivery"] for r in self.rejected().collect()}
        refused = []
        for name in names:
            if name in known:
                continue
            try:
                source = self.store.spark.createDataFrame([(name,)], "delivery string")
                build_mart(self.feeds_of(name), self.store, self.config, view_name=None, also={SOURCE_TABLE: source})
                log.info("batch %d: built the mart from %s", batch_id, name)
                break
            except (UnreadableDeliveryError, MartValidationError, DonorConflictError) as reason:
                log.warning("batch %d: rejected %s: %s", batch_id, name, reason)
                refused.append((name, str(reason)))
        if refused:
            self.batches.write("rejected", self.store.spark.createDataFrame(refused, REJECTED_SCHEMA), batch_id)


def _reader(spark: SparkSession, schema: str, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(schema)
    return reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader


def rebuild_when_complete(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                          keeper: MartKeeper | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream file sightings under ``source``; ``keeper`` rebuilds its mart on complete deliveries.

    Returns one row per complete delivery with the time it became complete.  The status of
    every delivery is kept in a table of ``store``.
    """
    def process(arrivals: DataFrame, batch_id: int) -> None:
        store.replace({STATUS_TABLE: delivery_status(arrivals)})
        if keeper is not None:
            keeper.offer(store.read(STATUS_TABLE).where("missing = 0"), batch_id)

    arrivals = delivery_arrivals(_reader(spark, DROPS_SCHEMA, max_files_per_trigger).parquet(source))
    run_available(arrivals.writeStream.outputMode("complete").foreachBatch(process).option("checkpointLocation", checkpoint))
    if store.exists(STATUS_TABLE):
        return store.read(STATUS_TABLE).where("missing = 0").select("delivery", F.col("last_required").alias("completed_at"))
    return spark.createDataFrame([], "delivery string, completed_at timestamp_ntz")


def feeds_of_folder(spark: SparkSession, incoming: str, config: MartConfig = DEFAULT) -> Callable[[str], dict[str, WideFeed]]:
    """Reads a delivery's CSV files below the folder ``incoming``."""
    def feeds_of(delivery: str) -> dict[str, WideFeed]:
        names = [f"{delivery}/{f}.csv" for f in config.feeds]
        return delivered_feeds(file_lines(spark, {n: f"{incoming.rstrip('/')}/{n}" for n in names}), delivery, config)

    return feeds_of


def mart_on_csv_arrival(spark: SparkSession, incoming: str, store: TableStore, checkpoint: str,
                        config: MartConfig = DEFAULT, max_files_per_trigger: int | None = None) -> MartKeeper:
    """Stream CSV files as they arrive in delivery folders below ``incoming``, and keep the mart in ``store``.

    The stream itself carries only names; a delivery's text is read once, when it is complete.
    """
    keeper = MartKeeper(store, feeds_of_folder(spark, incoming, config), config)
    root = urlsplit(incoming).path.rstrip("/") + "/"
    reader = _reader(spark, FILES_SCHEMA, max_files_per_trigger).format("binaryFile").option("recursiveFileLookup", True)
    name = F.substring(F.col("path"), F.instr("path", root) + len(root), F.length("path"))
    files = reader.load(incoming).select(name.alias("name"))
    wanted = files.where(file_of(F.col("name")).isin(*REQUIRED_FILES)).groupBy(delivery_of(F.col("name")).alias("delivery"))
    held = wanted.agg(*[F.max(file_of(F.col("name")) == f).alias(f"has_{k}") for k, f in enumerate(REQUIRED_FILES)])

    def process(changed: DataFrame, batch_id: int) -> None:
        keeper.offer(changed.where(" and ".join(f"has_{k}" for k in range(len(REQUIRED_FILES)))), batch_id)

    run_available(held.writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", checkpoint))
    return keeper
