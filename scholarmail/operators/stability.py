"""How far published domain shares can be trusted: changes between releases, and stability intervals.

Both look at every published breakdown at once. A row of the fact is listed under each dimension it counts for, so the fact
is read once and summed per (dimension, code) before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarmail.functions.measures import DOMAIN_CLASSES, ratio, reprint_with_email, wsum

DIMENSIONS = {"main_field": "main_field_id", "country": "country_id", "language": "primary_language_id",
              "publisher": "publisher_unified_id", "gold_oa": "is_gold_oa", "retracted": "is_retracted"}
PERIOD = (2020, 2024)
REPLICATES = 2500       # the estimated 2.5th percentile then lies between the 1st and the 4th with near certainty
CLASSES = tuple(name for name, _ in DOMAIN_CLASSES)

# The chance that a Poisson variable of mean 1 is at most 0, 1, 2 and so on.
_POISSON = np.cumsum(np.exp(-1.0) / np.cumprod(np.append(1.0, np.arange(1.0, 14.0))))


def _listed(rows: DataFrame, yearly: bool) -> DataFrame:
    """``rows`` once for each dimension they count for, with dimension and code."""
    def entry(name: str, code: Column) -> Column:
        return F.struct(F.lit(name).alias("dimension"), code.cast("int").alias("code"))

    period = F.array(entry("all", F.lit(None)), *[entry(name, F.col(column)) for name, column in DIMENSIONS.items()])
    entries = F.when(F.col("pub_year").between(*PERIOD), period).otherwise(F.array().cast("array<struct<dimension:string,code:int>>"))
    if yearly:
        entries = F.concat(entries, F.array(entry("pub_year", F.col("pub_year"))))
    return rows.withColumn("entry", F.explode(entries)).select("*", "entry.dimension", "entry.code").drop("entry")


def release_comparison(fact: DataFrame, publication: DataFrame, cut: datetime = datetime(2024, 1, 1, tzinfo=timezone.utc)
                       ) -> DataFrame:
    """Every published domain share in the release up to ``cut`` (by load time) and in the current one."""
    loaded = publication.select("ut", (F.col("load_time") <= F.lit(cut)).alias("old"))
    rows = _listed(fact.where(reprint_with_email()).join(loaded, "ut"), yearly=True)
    sums = rows.groupBy("dimension", "code").agg(
        wsum(F.col("old")).alias("n_old"), wsum().alias("n_new"),
        *[wsum(F.col("old") & cond()).alias(f"old_{name}") for name, cond in DOMAIN_CLASSES],
        *[wsum(cond()).alias(f"new_{name}") for name, cond in DOMAIN_CLASSES])
    shares = F.explode(F.array(*[F.struct(F.lit(name).alias("email_class"), ratio(f"old_{name}", "n_old").alias("share_old"),
                                          ratio(f"new_{name}", "n_new").alias("share_new")) for name in CLASSES]))
    return sums.select("dimension", "code", "n_old", "n_new", shares.alias("s")).select(
        "dimension", "code", "s.email_class", "n_old", "n_new", "s.share_old", "s.share_new",
        F.round(F.col("s.share_new") - F.col("s.share_old"), 9).alias("change"))


def _times_drawn(publication: np.ndarray) -> np.ndarray:
    """How often each publication (a hash) is drawn in each replicate; the first column is the plain count of one."""
    with np.errstate(over="ignore"):
        h = publication[:, None] + np.arange(1, REPLICATES + 1, dtype=np.uint64)[None, :] * np.uint64(0x9E3779B97F4A7C15)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    u = (h >> np.uint64(11)).astype(np.float64) / (1 << 53)
    return np.concatenate((np.ones((len(publication), 1)), np.searchsorted(_POISSON, u)), axis=1)


def _replicate_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The summed weights of each group and class in every replicate, over the publications of a task."""
    total: dict[tuple, np.ndarray] = {}
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            part = batch.slice(start, 512)
            drawn = _times_drawn(part.column("pub").to_numpy().view(np.uint64))
            weights = np.stack([part.column(name).to_numpy() for name in CLASSES])
            keys = list(zip(part.column("dimension").to_pylist(), part.column("code").to_pylist()))
            rows: dict[tuple, list[int]] = {}
            for i, key in enumerate(keys):
                rows.setdefault(key, []).append(i)
            for key, own in rows.items():
                found = np.vstack((weights[:, own] @ drawn[own], np.full((1, REPLICATES + 1), len(own))))
                total[key] = total.get(key, 0) + found
    for (dimension, code), sums in total.items():
        yield pa.RecordBatch.from_arrays([pa.array([dimension]), pa.array([code], pa.int32()), pa.array([sums.tobytes()], pa.binary())],
                                         names=["dimension", "code", "sums"])


def _interval(group: pa.Table) -> pa.Table:
    sums = np.zeros((len(CLASSES) + 1, REPLICATES + 1))
    for part in group["sums"]:
        sums += np.frombuffer(part.as_buffer()).reshape(sums.shape)
    weights = sums[:-1]
    shares = weights[:, weights.sum(axis=0) > 0] / weights.sum(axis=0)[weights.sum(axis=0) > 0]
    drawn = shares[:, 1:] if shares.shape[1] > 1 else shares
    lower, upper = np.quantile(drawn, [0.025, 0.975], axis=1, method="inverted_cdf")
    n = len(CLASSES)
    return pa.table({"dimension": [group["dimension"][0].as_py()] * n, "code": pa.array([group["code"][0].as_py()] * n, pa.int32()),
                     "email_class": list(CLASSES), "n_pubs": [int(sums[-1, 0])] * n, "share": shares[:, 0], "lower": lower, "upper": upper})


def share_stability_intervals(fact: DataFrame, seed: int = 0) -> DataFrame:
    """Domain shares of 2020-2024 with the range that 95% of them fall in when publications are drawn again at random.

    Every publication is drawn a Poisson number of times that its key and ``seed`` decide, in all replicates at once, so one
    pass over the publications serves every replicate and no sample is ever built.
    """
    rows = _listed(fact.where(reprint_with_email() & F.col("pub_year").between(*PERIOD)), yearly=False)
    by_pub = (rows.groupBy("ut", "dimension", "code").agg(*[wsum(cond()).alias(name) for name, cond in DOMAIN_CLASSES])
              .select(F.xxhash64(F.lit(seed), "ut").alias("pub"), "dimension", "code", *CLASSES))
    parts = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (by_pub.repartition(parts, "pub").mapInArrow(_replicate_sums, "dimension string, code int, sums binary")
            .groupBy("dimension", "code").applyInArrow(
                _interval, "dimension string, code int, email_class string, n_pubs long, share double, lower double, upper double"))
