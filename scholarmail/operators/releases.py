"""Inputs of the next release: parsed e-mail addresses and the updated classification of their domains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarmail.functions.text import norm_key, strip_blanks
from scholarmail.operators.joins import null_safe_text_left_join


def known_domains(email_address: DataFrame, domain_validation: DataFrame) -> DataFrame:
    """Every registered domain that the addresses or the classification name, once."""
    names = [t.select(norm_key("domain_name").alias("domain_name")) for t in (email_address, domain_validation)]
    return names[0].unionByName(names[1]).where("domain_name <> ''").distinct()


def parse_addresses(email_address: DataFrame, domain_validation: DataFrame) -> DataFrame:
    """Username, host, subdomain and registered domain of each raw e-mail string.

    The registered domain is the longest known one that the host equals or ends with after a dot. It is looked up once
    per host, so an address costs one join whatever the depth of its host. An address without exactly one '@' between
    two non-empty parts has an invalid format and no parts.
    """
    text = strip_blanks("email")
    valid = F.coalesce(text.rlike("^[^@]+@[^@]+$"), F.lit(False))
    rows = email_address.select("email_id", valid.cast("int").alias("has_valid_format"),
                                F.when(valid, F.substring_index(text, "@", 1)).alias("username"),
                                F.when(valid, F.lower(F.substring_index(text, "@", -1))).alias("full_domain"))
    hosts = rows.select("full_domain").where("full_domain is not null").distinct()
    endings = hosts.select("full_domain", F.expr(
        "explode(transform(split(full_domain, '[.]', -1), "
        "(part, i) -> array_join(slice(split(full_domain, '[.]', -1), i + 1, 1000000), '.')))").alias("domain_name"))
    longest = (endings.join(known_domains(email_address, domain_validation), "domain_name").groupBy("full_domain")
               .agg(F.max_by("domain_name", F.length("domain_name")).alias("domain_name")))
    return null_safe_text_left_join(rows, longest, "full_domain", salt="email_id").select(
        "email_id", "has_valid_format", "username", "full_domain",
        F.expr("if(length(full_domain) > length(domain_name), "
               "left(full_domain, length(full_domain) - length(domain_name) - 1), null)").alias("subdomain"), "domain_name")


def next_classification(email_address: DataFrame, domain_validation: DataFrame) -> DataFrame:
    """The classification with its decisions kept, addresses counted anew and new domains added.

    A new domain is institutional if it ends, after its first dot, like a domain that was classified by an education
    suffix; otherwise it stays undecided.
    """
    ending = F.expr("if(instr(domain_name, '.') > 0, substr(domain_name, instr(domain_name, '.') + 1), null)")
    counts = (email_address.groupBy(norm_key("domain_name").alias("domain_name")).agg(F.count("*").alias("n"))
              .where("domain_name is not null"))
    stored = (domain_validation.withColumn("domain_name", norm_key("domain_name")).where("domain_name is not null")
              .drop("n_emails").withColumn("stored", F.lit(True)))
    suffixes = (stored.where("edu_suffix is not null").groupBy(ending.alias("ending"))
                .agg(F.min("edu_suffix").alias("suffix")))
    rows = stored.join(counts, "domain_name", "full").withColumn(
        "new_ending", F.when(F.col("stored").isNull(), ending))
    rows = null_safe_text_left_join(rows, suffixes, "new_ending", salt="domain_name", right_key="ending")
    return rows.select(
        "domain_name", F.coalesce("is_institutional_domain_name_after_validation",
                                  F.when(F.col("suffix").isNotNull(), 1)).alias("is_institutional_domain_name_after_validation"),
        "company", "company_lowest_level_country", F.coalesce("edu_suffix", "suffix").alias("edu_suffix"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_emails"), F.col("stored").isNull().cast("int").alias("is_new"))
