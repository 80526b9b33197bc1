"""E-mail domain reports: non-institutional providers, their countries and domains awaiting classification.

Fact rows are first reduced to one row per (domain, ...) group - partial aggregation before any shuffle - and only
those small aggregates are joined to the domain classification. A provider domain that carries a large share of
all rows (a hot key) therefore costs one partial row per task, not a skewed join partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarmail.functions.measures import is_reprint, noninstitutional, rank_value, ratio, unknown_domain, wsum
from scholarmail.functions.text import label_to_column_name, norm_key
from scholarmail.operators.joins import look_up
from scholarmail.operators.reports import REPORT_YEARS, in_years, labels, top_country_ids
from scholarmail.operators.staging import validation_classes

# Provider countries given a column of their own in the provider matrix, in column order.
PROVIDER_COUNTRIES = ("United States", "China", "Russia", "Brazil", "South Korea", "India", "Japan", "Italy",
                      "Germany", "Poland", "France", "Ireland", "Taiwan", "Switzerland", "United Kingdom")

# Author country of the country slice of the top-domain report.
DEFAULT_COUNTRY = "India"


def noninst_reprint_rows(fact: DataFrame, years: tuple[int, int] | None = REPORT_YEARS) -> DataFrame:
    """Reprint authorship rows whose e-mail domain is classified non-institutional."""
    return in_years(fact, years).where(is_reprint() & noninstitutional())


def company_labels(domain_validation: DataFrame) -> DataFrame:
    """domain_name -> 'Company (country)', quotes removed; NULL when company or country is missing."""
    label = F.concat(F.regexp_replace("company", '"', ""), F.lit(" ("), F.col("company_lowest_level_country"),
                     F.lit(")"))
    return domain_validation.select(norm_key("domain_name").alias("domain_name"), label.alias("company"))


def top_domains(rows: DataFrame, domain_validation: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` domains of ``rows`` with most weight (rounded), ties to the smaller name, with company labels."""
    per_domain = rows.groupBy("domain_name").agg(wsum().alias("n_reprint_authorships"))
    top = per_domain.orderBy(F.desc(rank_value("n_reprint_authorships")), F.asc("domain_name")).limit(k)
    out = look_up(top, company_labels(domain_validation), "domain_name")
    return out.select("domain_name", "company", "n_reprint_authorships").orderBy(F.desc("n_reprint_authorships"))


def top_noninstitutional_domains(fact: DataFrame, domain_validation: DataFrame, k: int = 25,
                                 years: tuple[int, int] = REPORT_YEARS) -> DataFrame:
    """Non-institutional domains with most reprint authorships, with provider company and its country."""
    return top_domains(noninst_reprint_rows(fact, years), domain_validation, k)


def top_noninstitutional_domains_in_country(fact: DataFrame, domain_validation: DataFrame, code_label: DataFrame,
                                            country: str = DEFAULT_COUNTRY, k: int = 25,
                                            years: tuple[int, int] = REPORT_YEARS) -> DataFrame:
    """As ``top_noninstitutional_domains``, counting only authors of the named country (empty if unknown)."""
    ids = (code_label.where((F.col("kind") == "country") & (F.col("label") == country))
           .select(F.col("code").alias("country_id")))
    rows = noninst_reprint_rows(fact, years).join(F.broadcast(ids), "country_id", "left_semi")
    return top_domains(rows, domain_validation, k)


def country_names(code_label: DataFrame) -> DataFrame:
    return labels(code_label, "country", "country_id", "country")


def provider_groups(domain_validation: DataFrame, code_label: DataFrame) -> DataFrame:
    """domain_name -> provider country group: the country label it matches (trimmed, case ignored), else the
    trimmed lower-case value; NULL stays NULL."""
    providers = domain_validation.select(norm_key("domain_name").alias("domain_name"),
                                         norm_key("company_lowest_level_country").alias("provider_key"))
    names = F.broadcast(code_label.where(F.col("kind") == "country")
                        .groupBy(norm_key("label").alias("provider_key")).agg(F.min("label").alias("provider")))
    return (providers.join(names, "provider_key", "left")
            .select("domain_name", F.coalesce("provider", "provider_key").alias("company_lowest_level_country")))


def _top_country_rows(fact: DataFrame, k: int, years: tuple[int, int]) -> DataFrame:
    return noninst_reprint_rows(fact, years).join(F.broadcast(top_country_ids(fact, k, years)), "country_id",
                                                  "left_semi")


def noninst_by_author_country(fact: DataFrame, code_label: DataFrame, k: int = 25,
                              years: tuple[int, int] = REPORT_YEARS) -> DataFrame:
    """Non-institutional reprint authorships per named top-k author country."""
    per_country = _top_country_rows(fact, k, years).groupBy("country_id").agg(wsum().alias("n"))
    return (per_country.join(country_names(code_label), "country_id")
            .groupBy("country").agg(F.sum("n").alias("n_reprint_authorships"))
            .orderBy(F.desc("n_reprint_authorships")))


def noninst_by_provider_country(fact: DataFrame, domain_validation: DataFrame, code_label: DataFrame,
                                k: int = 25, years: tuple[int, int] = REPORT_YEARS) -> DataFrame:
    """Non-institutional reprint authorships of top-k country authors per e-mail provider country."""
    per_domain = _top_country_rows(fact, k, years).groupBy("domain_name").agg(wsum().alias("n"))
    return (per_domain.join(provider_groups(domain_validation, code_label), "domain_name")
            .groupBy("company_lowest_level_country").agg(F.sum("n").alias("n_reprint_authorships"))
            .orderBy(F.desc("n_reprint_authorships")))


def noninst_by_country_pair(fact: DataFrame, domain_validation: DataFrame, code_label: DataFrame, k: int = 25,
                            years: tuple[int, int] = REPORT_YEARS) -> DataFrame:
    """Non-institutional reprint authorships per (named top-k author country, provider country)."""
    per_pair = _top_country_rows(fact, k, years).groupBy("country_id", "domain_name").agg(wsum().alias("n"))
    return (per_pair.join(country_names(code_label), "country_id")
            .join(provider_groups(domain_validation, code_label), "domain_name")
            .groupBy("country", "company_lowest_level_country").agg(F.sum("n").alias("n_reprint_authorships"))
            .orderBy(F.desc("n_reprint_authorships")))


def provider_country_matrix(pairs: DataFrame, author_countries: DataFrame,
                            providers: Sequence[str] = PROVIDER_COUNTRIES) -> DataFrame:
    """Share of each author country's non-institutional reprint authorships per listed provider country.

    Providers outside the list, and NULL providers, get no column but stay in the divisor.
    """
    cells = (pairs.where(F.col("company_lowest_level_country").isNotNull())
             .groupBy("country").pivot("company_lowest_level_country", list(providers))
             .agg(F.sum("n_reprint_authorships")))
    totals = author_countries.withColumnRenamed("n_reprint_authorships", "total")
    out = cells.join(totals, "country")
    return (out.orderBy(F.desc("total"))
            .select("country", *[ratio(F.col(f"`{p}`"), "total").alias(label_to_column_name(p)) for p in providers]))


def provider_country_matrix_by_year(fact: DataFrame, domain_validation: DataFrame, code_label: DataFrame, k: int = 25,
                                    years: tuple[int, int] = REPORT_YEARS,
                                    providers: Sequence[str] = PROVIDER_COUNTRIES) -> DataFrame:
    """The provider matrix of each publication year, for the countries that lead in ``years``.

    A year and country without any known provider country has no row; a listed provider that no row uses is NULL.
    """
    top = F.broadcast(top_country_ids(fact, k, years))
    per_domain = (noninst_reprint_rows(fact, None).join(top, "country_id", "left_semi")
                  .groupBy("pub_year", "country_id", "domain_name").agg(wsum().alias("n")))
    provider = F.col("company_lowest_level_country")
    cells = (per_domain.join(country_names(code_label), "country_id")
             .join(provider_groups(domain_validation, code_label), "domain_name").groupBy("pub_year", "country")
             .agg(F.sum("n").alias("total"), F.count(provider).alias("known"),
                  *[F.sum(F.when(provider == p, F.col("n"))).alias(p) for p in providers]))
    return cells.where("known > 0").select(
        "pub_year", "country", *[ratio(F.col(f"`{p}`"), "total").alias(label_to_column_name(p)) for p in providers])


def noninstitutional_domains(fact: DataFrame, code_label: DataFrame) -> DataFrame:
    """Every non-institutional domain, its reprint authorships (all years) and the author country dominating it.

    The ranking window runs over the per-(domain, country) aggregate, so a window partition holds at most one row
    per country, however many fact rows a domain has.
    """
    per_country = noninst_reprint_rows(fact, None).groupBy("domain_name", "country_id").agg(wsum().alias("n"))
    totals = per_country.groupBy("domain_name").agg(F.sum("n").alias("n_reprint_authorships"))
    ranking = Window.partitionBy("domain_name").orderBy(F.desc(rank_value("n")), F.asc("country_id"))
    dominating = (per_country.where(F.col("country_id").isNotNull())
                  .withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") == 1))
    out = (totals.join(dominating, "domain_name")
           .join(labels(code_label, "country", "country_id", "dominating_country"), "country_id", "left"))
    return out.select("domain_name", "n_reprint_authorships", "dominating_country",
                      F.col("n").alias("dominating_country_n_reprint_authorships")
                      ).orderBy(F.desc("n_reprint_authorships"))


def unclassified_domain_backlog(email_classes: DataFrame, domain_validation: DataFrame, fact: DataFrame) -> DataFrame:
    """Registered domains used by addresses but absent from the classification, with the reprint authorships
    (all years) they leave in the unknown class."""
    per_domain = (email_classes.where(F.col("domain_name").isNotNull())
                  .groupBy("domain_name").agg(F.count(F.lit(1)).alias("n_email_addresses")))
    backlog = per_domain.join(validation_classes(domain_validation).select("domain_name"), "domain_name",
                              "left_anti")
    unknown = (fact.where(is_reprint() & unknown_domain() & F.col("domain_name").isNotNull())
               .groupBy("domain_name").agg(wsum().alias("w")))
    return (backlog.join(unknown, "domain_name", "left")
            .select("domain_name", "n_email_addresses",
                    F.coalesce("w", F.lit(0.0)).alias("n_reprint_authorships"))
            .orderBy(F.desc("n_reprint_authorships"), "domain_name"))


def domain_email_profile(email_classes: DataFrame, fact: DataFrame) -> DataFrame:
    """Per registered domain: class, addresses, student-like addresses, authorships and publications."""
    addresses = (email_classes.where(F.col("domain_name").isNotNull()).groupBy("domain_name").agg(
        F.max("is_institutional_domain").alias("is_institutional_domain"),
        F.count(F.lit(1)).alias("n_email_addresses"),
        F.count_if(F.col("is_student_email") == 1).alias("n_student_addresses")))
    usage = (fact.where(F.col("domain_name").isNotNull()).groupBy("domain_name")
             .agg(wsum().alias("w"), F.count_distinct("ut").alias("p")))
    return addresses.join(usage, "domain_name", "left").select(
        "domain_name", "is_institutional_domain", "n_email_addresses",
        F.col("n_student_addresses").cast("bigint").alias("n_student_addresses"),
        F.coalesce("w", F.lit(0.0)).alias("n_authorships"),
        F.coalesce("p", F.lit(0)).cast("bigint").alias("n_publications"))


def noninst_domain_year_shares(fact: DataFrame) -> DataFrame:
    """Per year and non-institutional domain: reprint authorships and their share of that year's total."""
    per_domain = noninst_reprint_rows(fact, None).groupBy("pub_year", "domain_name").agg(wsum().alias("n"))
    # One row per year: bounded by the number of years, so it is broadcast back.
    per_year = per_domain.groupBy("pub_year").agg(F.sum("n").alias("year_total"))
    return per_domain.join(F.broadcast(per_year), "pub_year").select(
        "pub_year", "domain_name", F.col("n").alias("n_reprint_authorships"),
        ratio("n", "year_total").alias("share_of_year"))
