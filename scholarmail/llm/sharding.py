"""Sharding by proportional stratified interleaving, in DataFrame expressions only.

Rows are shuffled by a seeded hash and ranked within their source. The rank divided by the size of the source spreads
every source evenly over 0..1, from a start that depends on the source, so that small sources don't meet in the middle; all rows sorted by that fraction and cut into equal runs give shards that each hold the
mixture of the whole table, with row counts at most one apart.

Neither rank needs a source, or the table, in one task: rows are grouped into ``2 ** BUCKET_BITS`` ranges of the sort
key, counts of the ranges are summed up first, and only rows of one range are ranked together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 12


def _ranked(rows: DataFrame, by: list[str], bucket: Column, order: list[str], rank: str, total: str) -> DataFrame:
    """``rows`` with their 0-based rank within ``by``, in the order of ``bucket`` and then ``order``, and the number of
    rows of ``by``."""
    rows = rows.withColumn("_bucket", bucket)
    sizes = rows.groupBy(*by, "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(*by, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                         F.sum("_n").over(Window.partitionBy(*by)).alias(total))
    inner = F.row_number().over(Window.partitionBy(*by, "_bucket").orderBy(*order)) - 1
    return (rows.withColumn("_inner", inner).join(sizes, [*by, "_bucket"])
            .withColumn(rank, F.col("_before") + F.col("_inner")).drop("_bucket", "_inner", "_before"))


def interleave_shards(docs: DataFrame, shards: int = 40, seed: int = 17) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 within the shard).

    A null source is a source of its own. Repeated rows are separate rows; those with equal ids and sizes are
    interchangeable. Fewer rows than shards leave some shards empty. Columns named ``shard`` or ``slot`` are replaced.
    """
    ids = [c for c in ("doc_id", "size", "text_crc32") if c in docs.columns]
    rows = (docs.drop("shard", "slot").withColumn("_source", F.coalesce(F.concat(F.lit("s"), "source"), F.lit("")))
            .withColumn("_shuffle", F.xxhash64(F.lit(seed), *ids)))
    rows = _ranked(rows, ["_source"], F.shiftrightunsigned("_shuffle", 64 - BUCKET_BITS), ["_shuffle", *ids], "_rank", "_size")
    start = F.pmod(F.xxhash64(F.lit(seed), "_source"), F.lit(1 << 20)) / (1 << 20)
    rows = rows.withColumn("_share", (F.col("_rank") + start) / F.col("_size")).withColumn("_all", F.lit(0))
    rows = _ranked(rows, ["_all"], F.floor(F.col("_share") * (1 << BUCKET_BITS)), ["_share", "_source", "_rank"], "_place", "_rows")
    shard = F.expr(f"_place * {shards} div _rows")
    first = F.expr(f"(shard * _rows + {shards - 1}) div {shards}")       # place of the first row of the shard
    return (rows.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("_place") - first)
            .drop("_source", "_shuffle", "_rank", "_size", "_share", "_all", "_place", "_rows"))
