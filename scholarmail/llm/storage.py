"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scholarmail.session import new_run_id, work_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read back, so that it is not computed again
    and does not depend on the executors that made it."""
    path = work_folder(df.sparkSession, "llm", f"{name}-{new_run_id()}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
