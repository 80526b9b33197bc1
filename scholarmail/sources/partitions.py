"""Stored tables that are kept current partition by partition, as plain partitioned Parquet.

Spark's dynamic overwrite replaces exactly the partitions that the written rows lie in. A job that runs again with the
same input writes the same partitions, so a repeated job or a replayed micro-batch neither loses nor doubles rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch"


def overwrite_partitions(df: DataFrame, path: str, *by: str) -> None:
    """Replace the partitions (columns ``by``) of the table at ``path`` that ``df`` has rows in; others stay."""
    _overwrite(df.hint("rebalance", *by), path, *by)


def overwrite_partition(df: DataFrame, path: str, by: str, value: str) -> None:
    """Make ``df`` the partition ``by`` = ``value`` of the table at ``path``. Each task writes the rows it has, so none move."""
    _overwrite(df.withColumn(by, F.lit(value)), path, by)


def _overwrite(df: DataFrame, path: str, *by: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def publish_batch(df: DataFrame, path: str, batch: int) -> None:
    """Store ``df`` as the result of one micro-batch; results of earlier ones stay as history."""
    overwrite_partitions(df.withColumn(BATCH, F.lit(batch).cast("long")), path, BATCH)


def newest_batch(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the last micro-batch published at ``path``."""
    rows = spark.read.parquet(path)
    return rows.where(F.col(BATCH) == rows.agg(F.max(BATCH)).first()[0]).drop(BATCH)
