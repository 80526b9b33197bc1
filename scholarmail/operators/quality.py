"""Data-quality checks and validation statistics.

Counts over large tables are single aggregations. Where a check compares a child table with a parent (orphans,
coverage), the child is first reduced to one row per key with its row count, so a hot key (the shared
editorial-office address, NULL-heavy columns) becomes one row before the join instead of a skewed partition.
Several one-row results are combined with ``unionByName`` of aggregates - never a cross join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarmail.functions.measures import WEIGHT_TOLERANCE, has_email, ratio
from scholarmail.functions.text import norm_key
from scholarmail.operators.joins import look_up, null_safe_text_left_join
from scholarmail.operators.staging import validation_classes

# ---- domain validation and address classes -----------------------------------------------------------------------


def validation_counts(domain_validation: DataFrame) -> DataFrame:
    """Classified domains, and those classified by the education-suffix rule."""
    return domain_validation.agg(
        F.count(F.lit(1)).alias("n_classified_domain_name"),
        F.count("edu_suffix").alias("n_classified_domain_names_using_edu_suffix_rule"))


def validation_outcome(domain_validation: DataFrame) -> DataFrame:
    """Institutional, non-institutional and undecided domains; undecided share by domains and by e-mails."""
    flag = F.col("is_institutional_domain_name_after_validation")
    agg = domain_validation.agg(
        F.count(F.lit(1)).alias("n_domains"),
        F.count_if(flag == 1).alias("n_institutional"),
        F.count_if(flag == 0).alias("n_noninstitutional"),
        F.count_if(flag.isNull()).alias("n_undecided"),
        F.coalesce(F.sum(F.when(flag.isNull(), F.col("n_emails"))), F.lit(0)).alias("undecided_emails"),
        F.sum("n_emails").alias("all_emails"))
    return agg.select("n_domains", "n_institutional", "n_noninstitutional", "n_undecided",
                      ratio("n_undecided", "n_domains").alias("perc_undecided"),
                      ratio("undecided_emails", "all_emails").alias("perc_undecided_emails"))


def assigned_email_share(email_classes: DataFrame) -> DataFrame:
    """Addresses, those with an institutional or non-institutional class, and their share."""
    agg = email_classes.agg(F.count(F.lit(1)).alias("n_email_addresses"),
                            F.count("is_institutional_domain").alias("n_assigned"))
    return agg.select("n_email_addresses", "n_assigned", ratio("n_assigned", "n_email_addresses").alias("perc_assigned"))


def email_address_classes(email_classes: DataFrame) -> DataFrame:
    """Counts and shares of addresses in the institutional, non-institutional and unknown classes."""
    flag = F.col("is_institutional_domain")
    classes = (("institutional", flag == 1), ("noninstitutional", flag == 0), ("unknown", flag.isNull()))
    agg = email_classes.agg(F.count(F.lit(1)).alias("n_email_addresses"),
                            *[F.count_if(c).alias(f"n_email_addresses_{n}") for n, c in classes])
    return agg.select("n_email_addresses", *[f"n_email_addresses_{n}" for n, _ in classes],
                      *[ratio(f"n_email_addresses_{n}", "n_email_addresses").alias(f"perc_email_addresses_{n}")
                        for n, _ in classes])


# ---- coverage of e-mail rows by classified domains ---------------------------------------------------------------

def author_country_email_export(fact: DataFrame) -> DataFrame:
    """(ut, email_id, domain_name) of every fact row, repeats kept: the table the coverage check reads."""
    return fact.select("ut", "email_id", "domain_name")


def _classified_flag(rows: DataFrame, domain_validation: DataFrame) -> DataFrame:
    """Add ``classified`` = 1 when domain_name matches a classified domain, else NULL (NULL domains spread)."""
    names = validation_classes(domain_validation).select("domain_name").withColumn("classified", F.lit(1))
    return null_safe_text_left_join(rows, names, "domain_name", salt="ut")


def validation_coverage(export: DataFrame, domain_validation: DataFrame) -> DataFrame:
    """Coverage of e-mail rows by classified domains, counted over (e-mail row, classified row) pairs of a
    publication, as the original check counts them - without materialising the pairs.

    Per publication: ka = rows with an e-mail, kb = rows on a classified domain. Pairs with e-mail = ka * max(kb, 1),
    pairs on a classified domain = ka * kb.
    """
    per_domain = export.groupBy("ut", "domain_name").agg(F.count("email_id").alias("a"),
                                                          F.count(F.lit(1)).alias("rows"))
    flagged = _classified_flag(per_domain, domain_validation)
    per_pub = flagged.groupBy("ut").agg(
        F.sum("a").alias("ka"), F.sum(F.when(F.col("classified") == 1, F.col("rows")).otherwise(0)).alias("kb"))
    agg = per_pub.agg(
        F.coalesce(F.sum(F.col("ka") * F.greatest(F.col("kb"), F.lit(1))), F.lit(0)).cast("bigint")
        .alias("n_pubs_with_email"),
        F.coalesce(F.sum(F.col("ka") * F.col("kb")), F.lit(0)).cast("bigint")
        .alias("n_pubs_with_email_and_classified_domain"))
    return agg.select("*", ratio("n_pubs_with_email_and_classified_domain", "n_pubs_with_email")
                      .alias("perc_pubs_with_email_and_classified_domain"))


def validation_coverage_distinct_pubs(fact: DataFrame, domain_validation: DataFrame) -> DataFrame:
    """Publications with an e-mail address, and those with at least one e-mail on a classified domain."""
    pairs = fact.where(has_email()).select("ut", "domain_name").distinct()
    per_pub = _classified_flag(pairs, domain_validation).groupBy("ut").agg(F.max("classified").alias("classified"))
    agg = per_pub.agg(F.count(F.lit(1)).alias("n_pubs_with_email"),
                      F.count("classified").alias("n_pubs_with_email_and_classified_domain"))
    return agg.select("*", ratio("n_pubs_with_email_and_classified_domain", "n_pubs_with_email")
                      .alias("perc_pubs_with_email_and_classified_domain"))


# ---- conservation checks ----------------------------------------------------------------------------------------

def _weight_check(weighted: DataFrame, positions: DataFrame, rows_name: str) -> DataFrame:
    both = (weighted.select(F.lit(1).alias("w_row"), F.col("weight"), F.lit(0).alias("a_row"))
            .unionByName(positions.select(F.lit(0).alias("w_row"), F.lit(None).cast("double").alias("weight"),
                                          F.lit(1).alias("a_row"))))
    agg = both.agg(F.sum("w_row").cast("bigint").alias(rows_name),
                   F.coalesce(F.sum("weight"), F.lit(0.0)).alias("total_weight"),
                   F.sum("a_row").cast("bigint").alias("n_author_rows"))
    n = F.col("n_author_rows")
    passed = F.abs(F.col("total_weight") - n) <= F.lit(WEIGHT_TOLERANCE) * F.greatest(n, F.lit(1))
    return agg.select(F.coalesce(F.col(rows_name), F.lit(0)).cast("bigint").alias(rows_name), "total_weight",
                      F.coalesce(n, F.lit(0)).cast("bigint").alias("n_author_rows"),
                      F.coalesce(passed, F.lit(True)).alias("passed"))


def check_weight_total(weights: DataFrame, positions: DataFrame) -> DataFrame:
    """Total author-country weight against the number of author rows (one row, one pass over both)."""
    return _weight_check(weights, positions, "n_weight_rows")


def check_fact_total(fact: DataFrame, positions: DataFrame) -> DataFrame:
    """Total fact weight against the number of author rows."""
    return _weight_check(fact, positions, "n_fact_rows")


# ---- keys and references ----------------------------------------------------------------------------------------

def key_check(name: str, table: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Rows, distinct keys (NULL a value) and keys on more than one row of ``table``."""
    per_key = table.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    agg = per_key.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
                      F.count(F.lit(1)).alias("n_keys"), F.count_if(F.col("n") > 1).alias("n_repeated_keys"))
    return agg.select(F.lit(name).alias("check_name"), "n_rows", "n_keys", "n_repeated_keys",
                      (F.col("n_repeated_keys") == 0).alias("passed"))


def key_uniqueness_checks(tables) -> DataFrame:
    """The keys joins rely on: publication, author, address, domain and affiliation/reprint address keys."""
    checks = [
        key_check("publication.ut", tables["publication"], ["ut"]),
        key_check("pub_author.ut_author_seq", tables["pub_author"], ["ut", "author_seq"]),
        key_check("email_address.email_id", tables["email_address"], ["email_id"]),
        key_check("domain_validation.domain_name", tables["domain_validation"],
                  [norm_key("domain_name").alias("domain_name")]),
        key_check("pub_affiliation.ut_affiliation_seq", tables["pub_affiliation"], ["ut", "affiliation_seq"]),
        key_check("pub_reprint.ut_reprint_seq", tables["pub_reprint"], ["ut", "reprint_seq"]),
    ]
    return reduce(DataFrame.unionByName, checks)


def orphan_count(relation: str, child: DataFrame, child_keys: Sequence[Column], parent: DataFrame,
                 parent_keys: Sequence[Column]) -> DataFrame:
    """Child rows whose reference columns are all set, and those among them that find no parent row."""
    names = [f"k{i}" for i in range(len(child_keys))]
    refs = child.select(*[c.alias(n) for c, n in zip(child_keys, names)])
    refs = refs.where(reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in names]))
    per_key = refs.groupBy(*names).agg(F.count(F.lit(1)).alias("n"))
    found = parent.select(*[c.alias(n) for c, n in zip(parent_keys, names)]).distinct().withColumn("found", F.lit(1))
    agg = per_key.join(found, names, "left").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("found").isNull(), F.col("n"))), F.lit(0)).cast("bigint")
        .alias("n_orphan_rows"))
    return agg.select(F.lit(relation).alias("relation"), "n_rows", "n_orphan_rows")


def referential_integrity_report(tables) -> DataFrame:
    """Per reference between input tables, the rows it would lose in an inner join."""
    c = F.col
    labels = tables["code_label"]

    def codes(kind: str) -> DataFrame:
        return labels.where(c("kind") == kind)

    checks = [
        orphan_count("pub_author.email_id", tables["pub_author"], [c("email_id")],
                     tables["email_address"], [c("email_id")]),
        orphan_count("author_reprint.author", tables["author_reprint"], [c("ut"), c("author_seq")],
                     tables["pub_author"], [c("ut"), c("author_seq")]),
        orphan_count("author_affiliation.author", tables["author_affiliation"], [c("ut"), c("author_seq")],
                     tables["pub_author"], [c("ut"), c("author_seq")]),
        orphan_count("author_affiliation.address", tables["author_affiliation"], [c("ut"), c("affiliation_seq")],
                     tables["pub_affiliation"], [c("ut"), c("affiliation_seq")]),
        orphan_count("author_reprint.address", tables["author_reprint"], [c("ut"), c("reprint_seq")],
                     tables["pub_reprint"], [c("ut"), c("reprint_seq")]),
        orphan_count("pub_affiliation.country_id", tables["pub_affiliation"], [c("country_id")],
                     codes("country"), [c("code")]),
        orphan_count("pub_reprint.country_id", tables["pub_reprint"], [c("country_id")], codes("country"),
                     [c("code")]),
        orphan_count("publication.primary_language_id", tables["publication"], [c("primary_language_id")],
                     codes("language"), [c("code")]),
        orphan_count("publication.publisher_unified_id", tables["publication"], [c("publisher_unified_id")],
                     codes("publisher"), [c("code")]),
        orphan_count("publication.micro_cluster_id", tables["publication"], [c("micro_cluster_id")],
                     tables["cluster_field"], [c("micro_cluster_id")]),
        orphan_count("email_address.domain_name", tables["email_address"], [norm_key("domain_name")],
                     tables["domain_validation"], [norm_key("domain_name")]),
    ]
    return reduce(DataFrame.unionByName, checks)


# ---- DOIs, retractions and shared addresses ------------------------------------------------------------------------

def doi_collision_report(publication: DataFrame) -> DataFrame:
    """Normalised DOIs held by two or more publication records, with the first record in byte order."""
    return (publication.where(F.col("doi").isNotNull())
            .groupBy(norm_key("doi").alias("doi"))
            .agg(F.count(F.lit(1)).alias("n_publications"), F.min("ut").alias("first_ut"))
            .where(F.col("n_publications") >= 2))


def retracted_publications(pubs: DataFrame, retraction_notice: DataFrame) -> DataFrame:
    """Selected publications flagged retracted, with their number of notices after DOI normalisation."""
    notices = (retraction_notice.select(norm_key("originalpaperdoi").alias("doi")).where(F.col("doi").isNotNull())
               .groupBy("doi").agg(F.count(F.lit(1)).alias("n_notices")))
    return (pubs.where(F.col("is_retracted") == 1).select("ut", "doi", "pub_year")
            .join(notices, "doi").select("ut", "doi", "pub_year", "n_notices"))


def shared_email_addresses(pub_author: DataFrame, email_address: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` e-mail ids on most author rows (ties to the smaller id), with the stored address."""
    per_id = (pub_author.where(F.col("email_id").isNotNull()).groupBy("email_id")
              .agg(F.count(F.lit(1)).alias("n_author_rows"), F.count_distinct("ut").alias("n_publications")))
    top = per_id.orderBy(F.desc("n_author_rows"), F.asc("email_id")).limit(k)
    out = look_up(top, email_address.select("email_id", "email"), "email_id")
    return out.select("email_id", "email", "n_author_rows", "n_publications").orderBy(F.desc("n_author_rows"),
                                                                                       "email_id")


# ---- input tables -------------------------------------------------------------------------------------------------

def table_counts(name: str, table: DataFrame) -> DataFrame:
    """Rows and exact repeated rows (all columns compared, NULL equal to NULL) of one table."""
    per_row = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("n"))
    agg = per_row.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
                      F.count(F.lit(1)).alias("n_distinct"))
    return agg.select(F.lit(name.lower()).alias("table_name"), "n_rows",
                      (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated_rows"))


def stage_counts(stages: dict[str, DataFrame]) -> DataFrame:
    """One row per named DataFrame with its row count, all computed in one job."""
    counts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("stage"), "n_rows")
              for name, df in stages.items()]
    return reduce(DataFrame.unionByName, counts)
