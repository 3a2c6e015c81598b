"""Frames from SQL: a catalog table or query, or an external database."""

from __future__ import annotations

import re

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def read_query(spark: SparkSession, query: str, *, keep: bool = False) -> DataFrame:
    """The result of a Spark SQL query (or a table name) as a frame.

    With ``keep`` the frame is persisted for reuse, as a dashboard keeps its
    input between interactions; call ``unpersist()`` on rebuild.
    """
    text = query.strip()
    df = spark.sql(text) if re.search(r"\s", text) else spark.table(text)
    return df.persist(StorageLevel.MEMORY_AND_DISK) if keep else df


def read_jdbc(spark: SparkSession, url: str, query: str, options: dict[str, str] | None = None) -> DataFrame:
    """A query's result from an external database over JDBC.

    The caller supplies the URL and credentials in ``options`` (user,
    password, driver); nothing is stored in code.
    """
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, options: dict[str, str] | None = None,
               batch_size: int = 5000) -> None:
    """Replace ``table`` in an external database, ``batch_size`` rows per insert."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.mode("overwrite").save()
