"""Gap-free 1-based numbering of a DataFrame in a global sort order.

``row_number()`` over an unpartitioned window moves every row into one
task.  Here the rows are range-partitioned on the sort keys and sorted
within each partition; each row's position inside its partition comes from
``monotonically_increasing_id`` (partition index in the high bits, position
in the low 33 bits), and per-partition row counts, one small row per
partition, give each partition's offset.  Only that count table, bounded by
the number of partitions, is broadcast.  The range-partitioned rows are
checkpointed once (one row per numbered item, in the session's shared
checkpoint folder), so both uses read identical partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.sources.store import checkpoint_root

_LOW_BITS = 33


def sequence_numbers(df: DataFrame, order: list[Column], name: str,
                     partitions: int | None = None) -> DataFrame:
    """``df`` plus column ``name`` (bigint): 1..n in ``order``.

    Rows tied on every ordering key get distinct numbers in an unspecified
    order among themselves.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = df.columns
    checkpoint_root(spark)
    # Checkpointed so that the counts and the numbers read the very same
    # partitions: evaluating the range exchange twice could sample other
    # bounds.  The partition index and position are stored as columns.
    numbered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), _LOW_BITS)
    return numbered.join(F.broadcast(offsets), "_part").select(
        *cols, (F.col("_offset") + local + 1).cast("bigint").alias(name)
    )
