"""Staging: from raw bibliographic tables to the weighted authorship fact.

Plan shape. Every publication-level table is joined on ``ut`` (and ``author_seq``); with the session settings of
``scholarmail.session`` each of them is hashed by ``ut`` once and the windows and joins that follow reuse that
partitioning. The one join on another key is author -> e-mail class on ``email_id``: it runs on the bare keys of
authors with an address, with the shared editorial-office address left to AQE's skew-join split. Growing dimensions
are broadcast only below Spark's size threshold (see ``joins``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from scholarmail.functions.text import STUDENT_DIGITS, digit_run_pattern, norm_key
from scholarmail.operators.joins import exists_flag, null_safe_left_join, null_safe_text_left_join
from scholarmail.schemas import FACT_COLUMNS
from scholarmail.sources.tables import Tables

# Defaults of the analysis: publication years, document types (1 article, 2 review) and the gold open-access code.
PUBLICATION_YEARS = (2005, 2024)
DOC_TYPES = (1, 2)
GOLD_OA_TYPE = 6

PUBLICATION_COLUMNS = ("ut", "doi", "pub_year", "main_field_id", "source_id", "publisher_unified_id",
                       "primary_language_id", "is_gold_oa", "is_retracted")


def validation_classes(domain_validation: DataFrame) -> DataFrame:
    """domain_name (normalised) -> is_institutional_domain (1, 0 or NULL = undecided)."""
    return domain_validation.select(
        norm_key("domain_name").alias("domain_name"),
        F.col("is_institutional_domain_name_after_validation").cast("int").alias("is_institutional_domain"),
    )


def classify_emails(email_address: DataFrame, domain_validation: DataFrame, digits: int = STUDENT_DIGITS) -> DataFrame:
    """One row per address: its registered domain, institutional class and student flag.

    is_institutional_domain is NULL both when the domain was never classified and when it was left undecided.
    is_student_email is NULL when the class is NULL, 1 for an institutional address whose username has ``digits``
    ASCII digits in a row, else 0 (NULL usernames and all non-institutional addresses included).
    """
    emails = email_address.select("email_id", "email", norm_key("domain_name").alias("domain_name"), "username")
    classes = validation_classes(domain_validation)
    joined = null_safe_text_left_join(emails, classes, "domain_name", salt="email_id")
    inst = F.col("is_institutional_domain")
    student = (F.when(inst.isNull(), F.lit(None).cast("int"))
               .when((inst == 1) & F.col("username").rlike(digit_run_pattern(digits)), F.lit(1))
               .otherwise(F.lit(0)))
    return joined.select("email_id", "email", "domain_name", inst.alias("is_institutional_domain"),
                         student.alias("is_student_email"))


def retracted_dois(retraction_notice: DataFrame) -> DataFrame:
    """Distinct normalised DOIs named by retraction notices."""
    doi = norm_key("originalpaperdoi")
    return retraction_notice.select(doi.alias("doi")).where(F.col("doi").isNotNull()).distinct()


def primary_fields(cluster_field: DataFrame) -> DataFrame:
    """micro_cluster_id -> its primary main field (the smallest, should a cluster list several)."""
    return (cluster_field.where(F.col("is_primary_main_field") == 1)
            .groupBy("micro_cluster_id").agg(F.min("main_field_id").alias("main_field_id")))


def selected_keys(publication: DataFrame, years: tuple[int, int] = PUBLICATION_YEARS,
                  doc_types: tuple[int, ...] = DOC_TYPES) -> DataFrame:
    """The ``ut`` of selected publications: the cheap semi-join filter for child tables."""
    return (publication
            .where(F.col("pub_year").between(years[0], years[1]) & F.col("doc_type_id").isin(list(doc_types)))
            .select("ut"))


def by_publication(df: DataFrame) -> DataFrame:
    """Hash rows by ``ut`` once; the joins, distincts and windows on (ut, ...) keys downstream reuse it."""
    return df.repartition("ut")


def select_publications(publication: DataFrame, pub_oa_type: DataFrame, cluster_field: DataFrame,
                        retraction_notice: DataFrame, years: tuple[int, int] = PUBLICATION_YEARS,
                        doc_types: tuple[int, ...] = DOC_TYPES, gold_type: int = GOLD_OA_TYPE) -> DataFrame:
    """Articles and reviews of the period with primary field, gold open-access and retraction flags."""
    pubs = (publication
            .where(F.col("pub_year").between(years[0], years[1]) & F.col("doc_type_id").isin(list(doc_types)))
            .select("ut", norm_key("doi").alias("doi"), "pub_year", "source_id", "publisher_unified_id",
                    "primary_language_id", "micro_cluster_id"))
    gold = pub_oa_type.where(F.col("open_access_type_id") == gold_type).select("ut")
    pubs = exists_flag(pubs, gold, ["ut"], "is_gold_oa")
    pubs = null_safe_left_join(pubs, primary_fields(cluster_field), "micro_cluster_id", salt=["ut"])
    notices = retracted_dois(retraction_notice).withColumn("__retracted", F.lit(1))
    pubs = null_safe_text_left_join(pubs, notices, "doi", salt="ut")
    pubs = pubs.withColumn("is_retracted", F.coalesce(F.col("__retracted"), F.lit(0)))
    return pubs.select(*PUBLICATION_COLUMNS)


def author_positions(pub_author: DataFrame, author_reprint: DataFrame, pubs: DataFrame | None) -> DataFrame:
    """First, last and reprint (corresponding) author flags for the authors of selected publications.

    The last author is found with a window maximum over the publication's rows, not a self-join. ``pubs=None``
    keeps the authors of every publication.
    """
    authors = pub_author if pubs is None else pub_author.join(pubs.select("ut"), "ut", "left_semi")
    by_pub = Window.partitionBy("ut")
    authors = authors.select(
        "ut", "author_seq", "email_id",
        (F.col("author_seq") == 1).cast("int").alias("is_first_author"),
        (F.col("author_seq") == F.max("author_seq").over(by_pub)).cast("int").alias("is_last_author"),
    )
    authors = exists_flag(authors, author_reprint, ["ut", "author_seq"], "is_reprint_author")
    return authors.select("ut", "author_seq", "email_id", "is_first_author", "is_last_author", "is_reprint_author")


def author_countries(author_affiliation: DataFrame, pub_affiliation: DataFrame, author_reprint: DataFrame,
                     pub_reprint: DataFrame, pubs: DataFrame | None) -> DataFrame:
    """Distinct (ut, author_seq, country_id) from affiliation and reprint addresses of selected publications
    (of every publication for ``pubs=None``).

    Both kinds of link and both kinds of address are stacked first (``kind`` 0 = affiliation, 1 = reprint), so a
    single join on (ut, kind, seq) over data hashed once by ``ut`` finds every author country.
    """
    links = (author_affiliation.select("ut", "author_seq", F.lit(0).alias("kind"),
                                       F.col("affiliation_seq").alias("seq"))
             .unionByName(author_reprint.select("ut", "author_seq", F.lit(1).alias("kind"),
                                                F.col("reprint_seq").alias("seq"))))
    addresses = (pub_affiliation.select("ut", F.lit(0).alias("kind"), F.col("affiliation_seq").alias("seq"),
                                        "country_id")
                 .unionByName(pub_reprint.select("ut", F.lit(1).alias("kind"), F.col("reprint_seq").alias("seq"),
                                                 "country_id"))
                 .where(F.col("country_id").isNotNull()))
    found = by_publication(links).join(by_publication(addresses), ["ut", "kind", "seq"])
    if pubs is not None:
        found = found.join(pubs.select("ut"), "ut", "left_semi")
    return found.select("ut", "author_seq", "country_id").distinct()


def authors_without_country(positions: DataFrame, countries: DataFrame) -> DataFrame:
    """Author rows of selected publications that have no country at all."""
    return positions.select("ut", "author_seq").join(countries.select("ut", "author_seq"), ["ut", "author_seq"],
                                                      "left_anti")


def country_weights(countries: DataFrame) -> DataFrame:
    """Weight 1/k for each of an author's k countries."""
    per_author = Window.partitionBy("ut", "author_seq")
    return countries.select("ut", "author_seq", "country_id",
                            (F.lit(1.0) / F.count(F.lit(1)).over(per_author)).alias("weight"))


def author_country_weights(countries: DataFrame, positions: DataFrame) -> DataFrame:
    """Weight 1/k for each of an author's k countries; (NULL, 1.0) for authors without a country.

    A full outer join on (ut, author_seq) keeps the country rows of authors absent from ``positions`` and adds one
    row for every author row without a country.
    """
    joined = country_weights(countries).join(positions.select("ut", "author_seq"), ["ut", "author_seq"], "full")
    return joined.select("ut", "author_seq", "country_id", F.coalesce("weight", F.lit(1.0)).alias("weight"))


AUTHOR_COLUMNS = ("author_seq", "is_first_author", "is_last_author", "is_reprint_author", "country_id", "weight",
                  "email_id", "domain_name", "is_institutional_domain", "is_student_email")


def author_part(positions: DataFrame, countries: DataFrame, email_classes: DataFrame,
                author_rows: Observation | None = None) -> DataFrame:
    """The author side of the fact: (ut, author_seq, country) rows with position flags, weight and e-mail class.

    The countries are joined to the author rows directly, so these are read once; an author without any keeps a NULL
    country and weight 1.

    The e-mail columns come from the classified address; an author whose email_id is unknown to ``email_address``
    counts as an author without e-mail. ``author_rows``, if given, records the number of author rows while the
    rows are computed (metric ``n_author_rows``), so the conservation check needs no second pass.
    """
    # Only the keys of authors with an address travel to the addresses and back; the author rows stay hashed by ut.
    classes = email_classes.select("email_id", "domain_name", "is_institutional_domain", "is_student_email")
    author = ["ut", "author_seq", "email_id"]
    found = (positions.where("email_id is not null").select(*author).distinct().join(classes, "email_id")
             .withColumn("matched_email_id", F.col("email_id")))
    authors = positions.join(found, author, "left").drop("email_id").withColumnRenamed("matched_email_id", "email_id")
    if author_rows is not None:
        authors = authors.observe(author_rows, F.count(F.lit(1)).alias("n_author_rows"))
    weighted = authors.join(country_weights(countries), ["ut", "author_seq"], "left")
    return weighted.withColumn("weight", F.coalesce("weight", F.lit(1.0))).select("ut", *AUTHOR_COLUMNS)


def authorship_fact(pubs: DataFrame, positions: DataFrame, countries: DataFrame, email_classes: DataFrame,
                    author_rows: Observation | None = None) -> DataFrame:
    """The fact: one row per weighted author country of an author of a selected publication."""
    return pubs.join(author_part(positions, countries, email_classes, author_rows), "ut").select(*FACT_COLUMNS)


def all_author_rows(tables: Tables, digits: int = STUDENT_DIGITS) -> DataFrame:
    """The author side of the fact for every publication that has child rows, selected or not.

    A publication's fact rows depend only on its own row and its child rows, so joining any set of selected
    publications to these rows gives exactly their fact rows; streaming jobs join arriving publications to them.
    """
    t = tables
    author_reprint = by_publication(t["author_reprint"])
    positions = author_positions(by_publication(t["pub_author"]), author_reprint, None)
    countries = author_countries(t["author_affiliation"], t["pub_affiliation"], t["author_reprint"],
                                 t["pub_reprint"], None)
    return author_part(positions, countries, classify_emails(t["email_address"], t["domain_validation"], digits))


@dataclass(frozen=True)
class Stages:
    """The staging DataFrames of one run, all lazily planned."""

    email_classes: DataFrame
    publications: DataFrame
    positions: DataFrame
    countries: DataFrame
    weights: DataFrame
    fact: DataFrame


def build_stages(tables: Tables, years: tuple[int, int] = PUBLICATION_YEARS, doc_types: tuple[int, ...] = DOC_TYPES,
                 gold_type: int = GOLD_OA_TYPE, digits: int = STUDENT_DIGITS,
                 author_rows: Observation | None = None) -> Stages:
    t = tables
    publication = by_publication(t["publication"])
    author_reprint = by_publication(t["author_reprint"])
    email_classes = classify_emails(t["email_address"], t["domain_validation"], digits)
    pubs = select_publications(publication, by_publication(t["pub_oa_type"]), t["cluster_field"],
                               t["retraction_notice"], years, doc_types, gold_type)
    selected = selected_keys(publication, years, doc_types)
    positions = author_positions(by_publication(t["pub_author"]), author_reprint, selected)
    countries = author_countries(t["author_affiliation"], t["pub_affiliation"], t["author_reprint"],
                                 t["pub_reprint"], selected)
    weights = author_country_weights(countries, positions)
    fact = authorship_fact(pubs, positions, countries, email_classes, author_rows)
    return Stages(email_classes, pubs, positions, countries, weights, fact)
