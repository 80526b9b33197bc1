"""Cheap estimates for dashboards over the full fact: distinct counts, heavy hitters and quantiles.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) and quantiles Greenwald-Khanna sketches
(``percentile_approx``): both merge partial sketches per task, so memory per group stays bounded however many rows a
group has - unlike exact distinct counts or exact percentiles, which keep every value of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarmail.functions.measures import rank_value, wsum
from scholarmail.functions.text import norm_key

# Relative standard deviation of the distinct-count sketches (about 1%: well inside a 5% error for most groups).
DISTINCT_RSD = 0.01

# Share of the total weight a domain needs to be reported as a heavy hitter.
HEAVY_HITTER_SUPPORT = 0.01

# Accuracy of the quantile sketches: rank error at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_pubs_by_country_year(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct publications per (pub_year, author country); the set of groups is exact."""
    return (fact.where(F.col("country_id").isNotNull()).groupBy("pub_year", "country_id")
            .agg(F.approx_count_distinct("ut", rsd).cast("double").alias("est_n_pubs")))


def approx_distinct_addresses_by_domain(email_address: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct normalised address strings per normalised registered domain."""
    return (email_address.where(F.col("domain_name").isNotNull())
            .groupBy(norm_key("domain_name").alias("domain_name"))
            .agg(F.approx_count_distinct(norm_key("email"), rsd).cast("double").alias("est_n_addresses")))


def approx_top_domains(fact: DataFrame, k: int = 25, support: float = HEAVY_HITTER_SUPPORT) -> DataFrame:
    """Heavy hitters: at most ``k`` e-mail domains, each carrying at least ``support`` of all authorship weight
    of rows with a domain, over all years, in one aggregation pass.

    A rollup sums the weight per domain and in total in the same pass (map-side partial aggregation: one partial
    row per domain and task), so estimates are exact. The total is attached to the k + 1 largest rows only.
    """
    sums = (fact.where(F.col("domain_name").isNotNull()).rollup("domain_name")
            .agg(wsum().alias("est_weight"), F.grouping_id().alias("is_total")))
    largest = sums.orderBy(F.desc("is_total"), F.desc(rank_value("est_weight")), F.asc("domain_name")).limit(k + 1)
    # A window over at most k + 1 rows: it carries the grand total to each candidate.
    total = F.max(F.when(F.col("is_total") == 1, F.col("est_weight"))).over(Window.partitionBy())
    return (largest.withColumn("total", total)
            .where((F.col("is_total") == 0) & (F.col("est_weight") >= F.lit(support) * F.col("total")))
            .select("domain_name", "est_weight"))


def authors_per_pub_quantiles(pubs: DataFrame, pub_author: DataFrame,
                              accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Quantiles (50, 90, 99 %) and maximum of authors per selected publication, per main field."""
    per_pub_counts = pub_author.groupBy("ut").agg(F.count(F.lit(1)).alias("a"))
    per_pub = (pubs.select("ut", "main_field_id").join(per_pub_counts, "ut", "left")
               .select("main_field_id", F.coalesce("a", F.lit(0)).cast("int").alias("a")))
    agg = per_pub.groupBy("main_field_id").agg(
        F.count(F.lit(1)).alias("n_pubs"),
        F.percentile_approx("a", [0.5, 0.9, 0.99], accuracy).alias("q"),
        F.max("a").alias("max_authors"))
    return agg.select("main_field_id", "n_pubs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"), "max_authors")
