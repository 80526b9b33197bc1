"""Reports on persons: their addresses over time, the switches between them and the ties they make.

``author_identifier`` names the person behind an author position. All reports start from the fact rows that have a person
and work on groups of one person, which stay small; the shared office address, held by very many, only ever meets as a
count. Windows and joins run on person_id, so no step depends on how many persons a country has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarmail.functions.measures import ratio
from scholarmail.operators.components import connected_components
from scholarmail.operators.joins import null_safe_left_join

MAX_PERSONS = 20        # an address of more persons is a shared office address


def person_rows(fact: DataFrame, author_identifier: DataFrame) -> DataFrame:
    """The fact rows with a known person, with person_id."""
    return fact.join(author_identifier.where("person_id is not null"), ["ut", "author_seq"])


def person_addresses(rows: DataFrame) -> DataFrame:
    """One row per person and classified address with its first year and its predecessor.

    Columns: person_id, email_id, year, class, domain, countries (of all its rows), first_countries (of its first year),
    before_class, before_domain. The predecessor is the person's address with the latest year before ``year``, ties to the
    smaller email_id; both its columns are NULL if there is none.
    """
    yearly = (rows.where("is_institutional_domain is not null").groupBy("person_id", "email_id", "pub_year")
              .agg(F.first("is_institutional_domain").alias("class"), F.first("domain_name").alias("domain"),
                   F.collect_set("country_id").alias("here")))
    addresses = (yearly.groupBy("person_id", "email_id")
                 .agg(F.min("pub_year").alias("year"), F.first("class").alias("class"), F.first("domain").alias("domain"),
                      F.array_distinct(F.flatten(F.collect_list("here"))).alias("countries"),
                      F.min_by("here", "pub_year").alias("first_countries")))
    earlier = Window.partitionBy("person_id").orderBy("year").rangeBetween(Window.unboundedPreceding, -1)
    before = F.max(F.struct("year", (-F.col("email_id")).alias("id"), "class", "domain")).over(earlier)
    return (addresses.withColumn("before", before)
            .select("*", F.col("before.class").alias("before_class"), F.col("before.domain").alias("before_domain")).drop("before"))


def domain_switches(fact: DataFrame, author_identifier: DataFrame) -> DataFrame:
    """Per author country: addresses whose class differs from that of the same person's address before."""
    own = person_addresses(person_rows(fact, author_identifier)).withColumn("country_id", F.explode("countries"))
    sums = own.groupBy("country_id").agg(
        F.count("*").alias("n_addresses"), F.count("before_class").alias("n_with_predecessor"),
        F.count_if((F.col("before_class") == 1) & (F.col("class") == 0)).alias("n_to_noninstitutional"),
        F.count_if((F.col("before_class") == 0) & (F.col("class") == 1)).alias("n_to_institutional"))
    switched = F.col("n_to_noninstitutional") + F.col("n_to_institutional")
    return sums.select("*", ratio(switched, "n_addresses").alias("perc_switched"),
                       ratio("n_to_noninstitutional", "n_addresses").alias("perc_to_noninstitutional"))


def provider_switches(fact: DataFrame, author_identifier: DataFrame) -> DataFrame:
    """Per author country and year: persons on private providers, and those who came from another private provider."""
    rows = person_rows(fact, author_identifier)
    keys = ["country_id", "pub_year"]
    persons = (rows.where("is_institutional_domain = 0 and country_id is not null").groupBy(*keys)
               .agg(F.count_distinct("person_id").alias("n_persons")))
    switched = (person_addresses(rows).where("class = 0 and before_class = 0 and domain <> before_domain")
                .select(F.explode("first_countries").alias("country_id"), F.col("year").alias("pub_year"), "person_id")
                .groupBy(*keys).agg(F.count_distinct("person_id").alias("n")))
    return (persons.join(switched, keys, "left").withColumn("n_switched", F.coalesce("n", F.lit(0).cast("long")))
            .select(*keys, "n_persons", "n_switched", ratio("n_switched", "n_persons").alias("perc_switched")))


def years_until_private_provider(fact: DataFrame, author_identifier: DataFrame) -> DataFrame:
    """Per author country: the share of persons not yet on a private provider some years after their first paper.

    A Kaplan-Meier estimate: persons who never turn private count as at risk up to the last year they are seen.
    """
    rows = person_rows(fact, author_identifier).where("is_institutional_domain is not null")
    yearly = rows.groupBy("person_id", "pub_year").agg(F.min("is_institutional_domain").alias("class"),
                                                       F.collect_set("country_id").alias("here"))
    private = F.min(F.when(F.col("class") == 0, F.col("pub_year")))
    persons = yearly.groupBy("person_id").agg(
        (F.coalesce(private, F.max("pub_year")) - F.min("pub_year")).alias("years"),
        private.isNotNull().cast("int").alias("turned"), F.min_by("here", "pub_year").alias("countries"))
    sums = (persons.select(F.explode("countries").alias("country_id"), "years", "turned").groupBy("country_id", "years")
            .agg(F.count("*").alias("n"), F.sum("turned").alias("n_turned_private")))
    on = Window.partitionBy("country_id").orderBy("years")      # a row per year at most
    sums = sums.withColumn("n_at_risk", F.sum("n").over(on.rowsBetween(0, Window.unboundedFollowing)))
    stay = F.product(1 - F.col("n_turned_private") / F.col("n_at_risk")).over(on.rowsBetween(Window.unboundedPreceding, 0))
    return sums.select("country_id", "years", "n_at_risk", "n_turned_private", stay.alias("share_not_private"))


def _personal_addresses(held: DataFrame, max_persons: int) -> DataFrame:
    """email_id of the addresses in ``held`` (person_id, email_id) that at most ``max_persons`` persons hold."""
    return held.groupBy("email_id").agg(F.count_distinct("person_id").alias("n")).where(F.col("n") <= max_persons).select("email_id")


def missing_email_attribution(fact: DataFrame, author_identifier: DataFrame, max_persons: int = MAX_PERSONS) -> DataFrame:
    """For each author row without an address, the same person's address nearest in time.

    Shared office addresses are never given out. Ties go to the earlier year, then to the smaller email_id. Authors without
    a person or a usable address stay, with NULLs.
    """
    known = person_rows(fact.where("email_id is not null"), author_identifier)
    own = known.join(_personal_addresses(known, max_persons), "email_id", "left_semi")
    # One address per person and year is enough, so a person's list is no longer than the years of the fact.
    choices = (own.groupBy("person_id", "pub_year")
               .agg(F.min(F.struct("email_id", "domain_name", "is_institutional_domain")).alias("address"))
               .groupBy("person_id").agg(F.collect_list(F.struct("pub_year", "address")).alias("choices")))
    missing = (fact.where("email_id is null").select("ut", "author_seq", "pub_year").distinct()
               .join(author_identifier, ["ut", "author_seq"], "left"))
    found = null_safe_left_join(missing, choices, "person_id", salt=["ut", "author_seq"])
    nearest = F.array_min(F.transform("choices", lambda c: F.struct(
        F.abs(c["pub_year"] - F.col("pub_year")).alias("distance"), c["pub_year"].alias("year"), c["address"].alias("address"))))
    return (found.withColumn("best", nearest)
            .select("ut", "author_seq", "person_id", "best.address.*", (F.col("best.year") - F.col("pub_year")).alias("years_apart")))


def person_networks(rows: DataFrame, max_persons: int = MAX_PERSONS) -> DataFrame:
    """(person_id, network_id) of all persons tied to others by common addresses; network_id is the smallest person_id."""
    held = rows.where("email_id is not null").select("person_id", "email_id").distinct()
    own = held.join(_personal_addresses(held, max_persons), "email_id", "left_semi")
    first = own.groupBy("email_id").agg(F.min("person_id").alias("b"))
    ties = own.join(first, "email_id").where("person_id <> b").select(F.col("person_id").alias("a"), "b")
    members = connected_components(ties).toDF("person_id", "network_id")
    return members.unionByName(members.select(F.col("network_id").alias("person_id"), "network_id").distinct())


def network_summary(rows: DataFrame, networks: DataFrame, max_persons: int = MAX_PERSONS) -> DataFrame:
    """Persons, addresses, publications and retracted publications of each network."""
    own = rows.join(networks, "person_id")
    held = rows.where("email_id is not null").select("person_id", "email_id")
    addresses = (own.join(_personal_addresses(held, max_persons), "email_id", "left_semi")
                 .groupBy("network_id").agg(F.count_distinct("email_id").alias("n_addresses")))
    publications = (own.select("network_id", "ut", "is_retracted").distinct().groupBy("network_id")
                    .agg(F.count("*").alias("n_publications"), F.count_if(F.col("is_retracted") == 1).alias("n_retracted")))
    persons = networks.groupBy("network_id").agg(F.count("*").alias("n_persons"))
    return (persons.join(addresses, "network_id").join(publications, "network_id")
            .select("network_id", "n_persons", "n_addresses", "n_publications", "n_retracted"))
