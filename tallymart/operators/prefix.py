"""Distributed running maximum over rows that come strictly earlier.

An unpartitioned window would move every row into one task.  Here rows are
range-partitioned on the ordering key (equal keys always share a
partition, so every row of an earlier partition has a strictly smaller
key) and checkpointed.  Each partition's maximum, one row per partition,
gives the carry into later partitions; within a partition a window
partitioned by the partition index finishes the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.sources.store import checkpoint_root


def max_of_earlier(df: DataFrame, order: str, value: Column, name: str,
                   partitions: int | None = None) -> DataFrame:
    """``df`` plus ``name``: the maximum of ``value`` over rows whose
    ``order`` is strictly smaller (NULL when there is none).

    ``order`` must be a numeric column.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    cols = df.columns
    ranged = (
        df.withColumn("_value", value)
        .repartitionByRange(n, F.col(order))
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    per_part = ranged.groupBy("_part").agg(F.max("_value").alias("_pmax"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_part.select("_part", F.max("_pmax").over(before).alias("_carry"))
    earlier = Window.partitionBy("_part").orderBy(F.col(order)).rangeBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumn("_within", F.max("_value").over(earlier))
    joined = within.join(F.broadcast(carry), "_part", "left")
    best = F.greatest(F.col("_within"), F.col("_carry"))
    return joined.select(*cols, best.alias(name))
