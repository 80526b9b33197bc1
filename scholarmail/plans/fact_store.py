"""Building and storing the authorship fact once for all reports.

The fact is plain Parquet, partitioned by ``pub_year`` (most reports read 2020-2024 only, so they prune the rest) and by
``slice``. A build spreads the publications of a year over slices 0, 1, ... by a hash of ``ut``; micro-batch ``n`` of a
stream fills slice ``-1 - n``. Jobs that change a few publications (retraction notices, reloads, reclassified addresses)
look up the partitions that hold them and overwrite only those.

Every build goes to a folder of its own, and its caller gets the rows only after the conservation check passed. The check
costs no extra pass: the author row count and the fact's weight are observed while writing. Overwriting partitions is
safe to repeat. Only if the driver itself dies while Spark swaps finished partitions can one be missing; build the fact
anew then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scholarmail.functions.measures import WEIGHT_TOLERANCE
from scholarmail.operators.staging import build_stages
from scholarmail.schemas import FACT_COLUMNS, FACT_SCHEMA
from scholarmail.session import apply_job_conf, new_run_id, work_folder
from scholarmail.sources.partitions import overwrite_partitions
from scholarmail.sources.tables import Tables

FACT_PARTITIONS = ("pub_year", "slice")
# Slices of a year. A change to a few publications rewrites one slice of each year it touches; large tables want more
# (about one for each 4 million author rows of a year).
DEFAULT_SLICES = 4


class FactCheckFailed(RuntimeError):
    """The total weight of a new fact differs from its number of author rows."""


def sliced(fact: DataFrame, slices: int = DEFAULT_SLICES) -> DataFrame:
    """Fact rows with the slice that a build puts them in."""
    return fact.select(*FACT_COLUMNS, F.pmod(F.xxhash64("ut"), F.lit(slices)).cast("int").alias("slice"))


def sliced_fact(spark: SparkSession, root: str) -> DataFrame:
    """The stored fact rows with their ``slice``."""
    schema = T.StructType([*FACT_SCHEMA.fields, T.StructField("slice", T.IntegerType())])
    return spark.read.schema(schema).parquet(root).where("ut is not null").select(*FACT_COLUMNS, "slice")


def read_fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact stored at ``root``."""
    return sliced_fact(spark, root).select(*FACT_COLUMNS)


def partitions_of(*rows: DataFrame) -> list[tuple[int, int]]:
    """The (pub_year, slice) pairs of ``rows``: a short list, whatever the number of rows."""
    return sorted({tuple(r) for df in rows for r in df.select(*FACT_PARTITIONS).distinct().collect()})


def in_partitions(fact: DataFrame, parts: list[tuple[int, int]]) -> DataFrame:
    """The rows of ``fact`` in the listed partitions; Spark reads no other files."""
    return fact.where(F.concat_ws("/", *FACT_PARTITIONS).isin([f"{year}/{part}" for year, part in parts]))


def overwrite_fact(rows: DataFrame, root: str, parts: list[tuple[int, int]]) -> None:
    """Make ``rows`` (with ``slice``) the new contents of the listed partitions of the fact at ``root``.

    Spark overwrites only partitions that receive rows, so each gets one row without ``ut``, which readers skip. A
    partition whose publications are all gone thus loses its old rows too.
    """
    if parts:
        marks = rows.sparkSession.createDataFrame(parts, "pub_year int, slice int")
        overwrite_partitions(rows.unionByName(marks, allowMissingColumns=True), root, *FACT_PARTITIONS)


def weight_check(total_weight: float | None, n_author_rows: int) -> bool:
    return abs((total_weight or 0.0) - n_author_rows) <= WEIGHT_TOLERANCE * max(1, n_author_rows)


def write_fact(fact: DataFrame, root: str, authors: Observation, slices: int = DEFAULT_SLICES) -> None:
    """Write ``fact`` to the new folder ``root`` and fail if its weight is not the number of author rows."""
    totals = Observation("fact_totals")
    observed = sliced(fact, slices).observe(totals, F.sum("weight").alias("total_weight"))
    (observed.hint("rebalance", *FACT_PARTITIONS).write.mode("error").partitionBy(*FACT_PARTITIONS).parquet(root))
    weight, n_authors = totals.get["total_weight"], int(authors.get["n_author_rows"])
    if not weight_check(weight, n_authors):
        raise FactCheckFailed(f"fact weight {weight} != author rows {n_authors}; do not use {root}")


def build_and_store_fact(tables: Tables, root: str, slices: int = DEFAULT_SLICES, **stage_options) -> DataFrame:
    """Build the fact from ``tables``, store it in the new folder ``root`` and return the stored rows.

    The session gets the settings that the staging plans rely on.
    """
    apply_job_conf(tables.spark)
    authors = Observation("fact_authors")
    write_fact(build_stages(tables, author_rows=authors, **stage_options).fact, root, authors, slices)
    return read_fact(tables.spark, root)


_SESSION_FACTS: dict[tuple[str, str], str] = {}


def stored_fact(spark: SparkSession, folder: str, rebuild: bool = False) -> DataFrame:
    """The fact of the input tables in ``folder``, built and stored once per Spark application.

    Named queries over the same folder share it, the way one analysis run builds the fact once and reads it for
    every report. ``rebuild`` builds it anew, for tables that have changed since.
    """
    key = (spark.sparkContext.applicationId, folder.rstrip("/"))
    if rebuild or key not in _SESSION_FACTS:
        root = work_folder(spark, "facts", new_run_id())
        build_and_store_fact(Tables(spark, folder), root)
        _SESSION_FACTS[key] = root
    return read_fact(spark, _SESSION_FACTS[key])
