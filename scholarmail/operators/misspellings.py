"""Unclassified e-mail domains that look like misspelled classified ones.

Two names at most two edits apart become equal once at most two characters are deleted from each. Every name is filed
under all it can become that way, so near names meet in an equality join; no pair of names is compared otherwise. Pairs
that met are verified with their edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarmail.functions.text import norm_key

REACH = 2


def _with_deletions(name: Column) -> Column:
    """``name`` and all it becomes when one or two characters are deleted, as hashes."""
    def shorter(text: Column) -> Column:
        places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))

    once = shorter(name)
    return F.array_distinct(F.transform(F.concat(F.array(name), once, F.flatten(F.transform(once, shorter))), lambda v: F.xxhash64(v)))


def misspelled_domains(email_address: DataFrame, domain_validation: DataFrame) -> DataFrame:
    """Each unclassified domain with the nearest classified one, if that is at most two edits away.

    Ties go to the domain with more addresses, then to the smaller name. Names are compared trimmed and in lower case.
    """
    known = (domain_validation.select(norm_key("domain_name").alias("likely_domain"), "n_emails",
                                      F.col("is_institutional_domain_name_after_validation").alias("class"))
             .where("likely_domain <> ''"))
    unknown = (email_address.select(norm_key("domain_name").alias("domain_name")).where("domain_name <> ''")
               .groupBy("domain_name").agg(F.count("*").alias("n_addresses"))
               .join(known.select(F.col("likely_domain").alias("domain_name")), "domain_name", "left_anti"))
    met = (unknown.select("domain_name", F.explode(_with_deletions(F.col("domain_name"))).alias("form"))
           .join(known.select("likely_domain", F.explode(_with_deletions(F.col("likely_domain"))).alias("form")), "form")
           .select("domain_name", "likely_domain").distinct()
           .withColumn("distance", F.levenshtein("domain_name", "likely_domain", REACH)).where("distance >= 0"))
    best = (met.join(known, "likely_domain").groupBy("domain_name")
            .agg(F.min(F.struct("distance", (-F.col("n_emails")).alias("n"), "likely_domain", "class")).alias("best")))
    return best.join(unknown, "domain_name").select(
        "domain_name", "best.likely_domain", "best.distance", F.col("best.class").alias("is_institutional_domain"), "n_addresses")
