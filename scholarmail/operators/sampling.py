"""Random samples of fact rows for manual review.

A row's draw value is a 64-bit hash of the seed and the row key, so the sample is a uniform choice without
replacement that depends only on the seed and the data - not on partitioning or task order - and is repeatable.
Taking the n smallest draws is a bounded top-n: every task keeps at most n candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarmail.functions.measures import has_email, is_reprint, unknown_domain
from scholarmail.functions.text import norm_key
from scholarmail.operators.joins import look_up
from scholarmail.operators.reports import in_years
from scholarmail.operators.staging import validation_classes

SAMPLE_YEARS = (2018, 2022)
SAMPLE_SIZE = 1000
FACT_KEY = ("ut", "author_seq", "country_id")


def draw_value(seed: int) -> F.Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in FACT_KEY])


def unassigned_candidates(fact: DataFrame, years: tuple[int, int] = SAMPLE_YEARS) -> DataFrame:
    """Reprint authorships with an e-mail address whose domain class is unknown."""
    return in_years(fact, years).where(is_reprint() & has_email() & unknown_domain())


def draw(rows: DataFrame, n: int, seed: int) -> DataFrame:
    """``min(n, rows)`` distinct rows chosen uniformly at random, repeatably for a given seed."""
    return (rows.withColumn("draw", draw_value(seed))
            .orderBy("draw", *FACT_KEY).limit(n))


def unassigned_email_sample(fact: DataFrame, email_address: DataFrame, domain_validation: DataFrame,
                            n: int = SAMPLE_SIZE, seed: int = 0, years: tuple[int, int] = SAMPLE_YEARS,
                            keep_key: bool = False) -> DataFrame:
    """Sample of reprint authorships with an unknown domain class, with the stored address details.

    is_below_threshold is 1 when the address's domain matches no classified domain (including a NULL domain).
    ``keep_key`` keeps the fact key and draw value, to check which rows were drawn.
    """
    drawn = draw(unassigned_candidates(fact, years).select(*FACT_KEY, "email_id"), n, seed)
    details = email_address.select("email_id", "email", "has_valid_format", "has_matched_suffix", "username",
                                   "subdomain", "domain_name")
    sample = look_up(drawn, details, "email_id").withColumn("domain_key", norm_key("domain_name"))
    known = validation_classes(domain_validation).select(F.col("domain_name").alias("domain_key"),
                                                         F.lit(1).alias("known"))
    sample = look_up(sample, known, "domain_key")
    below = F.when(F.col("known").isNull(), F.lit(1)).otherwise(F.lit(0)).alias("is_below_threshold")
    cols = ["email", "has_valid_format", "has_matched_suffix", below, "username", "subdomain", "domain_name"]
    if keep_key:
        cols += [*FACT_KEY, "draw"]
    return sample.select(*cols)
