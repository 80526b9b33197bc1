"""Intermediate results in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scholarmail.session import new_run_id, work_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back: it is not computed again and outlives the executors that made it."""
    path = work_folder(df.sparkSession, "intermediate", f"{name}-{new_run_id()}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_by(df: DataFrame, name: str, key: str) -> DataFrame:
    """As ``written``, in one bucket for each shuffle partition: joins on ``key`` read the rows where they lie and shuffle
    only the other table. ``df`` should be hashed by ``key``, as after a window on it; else each task writes every bucket."""
    spark, run = df.sparkSession, new_run_id()
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = work_folder(spark, "intermediate", f"{name}-{run}")
    (df.write.format("parquet").bucketBy(buckets, key).sortBy(key).option("path", path)
     .saveAsTable(f"{name}_{run}"))
    return spark.table(f"{name}_{run}")
