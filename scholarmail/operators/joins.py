"""Join building blocks that stay safe when tables grow or keys are skewed.

Broadcast policy. Dimensions that grow with the data (domain classification, cluster fields, retraction DOIs) are
joined without a hint: Spark broadcasts them only while their measured size stays below
``spark.sql.autoBroadcastJoinThreshold`` (AQE re-checks with runtime sizes) and falls back to a sort-merge join
beyond it. Only inputs with a size fixed by construction - the code labels, top-k id lists, the fifteen pivot
countries - carry an explicit ``broadcast`` hint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# NULL join keys of a preserved (outer) side are spread over this many distinct values instead of one partition.
NULL_SPREAD_BUCKETS = 1 << 16


def spread_nulls(key: str, salt: Sequence[str], buckets: int = NULL_SPREAD_BUCKETS) -> Column:
    """A join key equal to ``key``, or a salt-derived value when ``key`` is NULL.

    Used with ``null_safe_left_join``: rows without a key never match (the join also requires the original key to
    be non-NULL), but they no longer pile into the single partition that hashing NULL would give them.
    """
    spread = -(F.pmod(F.xxhash64(*[F.col(c) for c in salt]), F.lit(buckets)) + 1)
    return F.coalesce(F.col(key).cast("bigint"), spread)


def null_safe_left_join(left: DataFrame, right: DataFrame, key: str, salt: Sequence[str],
                        right_key: str | None = None) -> DataFrame:
    """``left LEFT JOIN right ON left.key = right.key`` with NULL keys of ``left`` spread over partitions.

    ``right`` must be unique on its key. The right key column is dropped; left keeps its own ``key``.
    """
    right_key = right_key or key
    rk = f"__rk_{right_key}"
    lk = f"__lk_{key}"
    r = right.withColumnRenamed(right_key, rk)
    keyed = left.withColumn(lk, spread_nulls(key, salt))
    cond = (F.col(lk) == F.col(rk)) & F.col(key).isNotNull()
    return keyed.join(r, cond, "left").drop(lk, rk)


def null_safe_text_left_join(left: DataFrame, right: DataFrame, key: str, salt: str,
                             right_key: str | None = None) -> DataFrame:
    """As ``null_safe_left_join`` for text keys: a NULL key is replaced by a prefixed copy of the unique ``salt``."""
    right_key = right_key or key
    rk = f"__rk_{right_key}"
    lk = f"__lk_{key}"
    r = right.withColumnRenamed(right_key, rk)
    keyed = left.withColumn(lk, F.coalesce(F.col(key), F.concat(F.lit("\u0000"), F.col(salt).cast("string"))))
    cond = (F.col(lk) == F.col(rk)) & F.col(key).isNotNull()
    return keyed.join(r, cond, "left").drop(lk, rk)


def exists_flag(left: DataFrame, keys: DataFrame, on: Sequence[str], name: str) -> DataFrame:
    """Add integer column ``name``: 1 if ``keys`` has a row with the same ``on`` values, else 0.

    ``keys`` is reduced to distinct keys first (partial aggregation before the shuffle), so repeated rows there
    never multiply ``left``.
    """
    marks = keys.select(*on).dropDuplicates(list(on)).withColumn("__hit", F.lit(1))
    return left.join(marks, list(on), "left").withColumn(name, F.coalesce(F.col("__hit"), F.lit(0))).drop("__hit")


def look_up(keys: DataFrame, details: DataFrame, on: str) -> DataFrame:
    """``keys`` with the columns of ``details``, NULL where it has no row.

    For a ``keys`` of a fixed, small number of rows: they are broadcast to ``details``, which is never shuffled, and the
    few rows found are joined back. (Spark cannot broadcast the kept side of an outer join itself.)
    """
    found = details.join(F.broadcast(keys.select(on).distinct()), on)
    return keys.join(F.broadcast(found), on, "left")
