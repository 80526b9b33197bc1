"""Comparisons across team sizes, author positions, journals and periods, made from the authorship fact.

Each of them first reduces the fact to one row per group, with partial sums before the shuffle; strata, windows and
totals work on those groups only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scholarmail.functions.measures import (domain_share_sums, domain_shares, has_email, institutional, is_first, is_last,
                                            is_reprint, noninstitutional, ratio, reprint_with_email, wsum)
from scholarmail.operators.reports import REPORT_YEARS, in_years, labels, top_country_ids

# Upper bounds of the team sizes with their labels; larger teams are "over 100".
TEAM_SIZES = ((1, "1"), (5, "2-5"), (20, "6-20"), (100, "21-100"))

# The two periods whose non-institutional shares are compared.
EARLY_YEARS, LATE_YEARS = (2005, 2009), (2020, 2024)

# What the retraction odds are adjusted for, and the columns that form the strata.
ADJUSTMENTS = {"none": (), "year": ("pub_year",), "field": ("main_field_id",), "country": ("country_id",),
               "all": ("pub_year", "main_field_id", "country_id")}


def email_share_by_team_size(fact: DataFrame, years: tuple[int, int] = REPORT_YEARS) -> DataFrame:
    """E-mail rate and domain class shares of reprint authorships by number of authors of the publication.

    The weights of an author add up to 1, so those of a publication add up to its number of authors.
    """
    per_pub = in_years(fact, years).groupBy("ut").agg(
        F.round(wsum()).alias("authors"), wsum(is_reprint()).alias("n_reprint"), *domain_share_sums())
    size = F.lit("over 100")
    for most, name in reversed(TEAM_SIZES):
        size = F.when(F.col("authors") <= most, name).otherwise(size)
    sums = [c for c in per_pub.columns if c not in ("ut", "authors")]
    per_size = per_pub.groupBy(size.alias("team_size")).agg(F.count("*").alias("n_pubs"), *[F.sum(c).alias(c) for c in sums])
    return per_size.select("team_size", "n_pubs", F.col("n_reprint").alias("n_reprint_authorships"),
                           ratio("t_all", "n_reprint").alias("perc_reprint_authorships_with_email"), *domain_shares())


def first_last_institutional_gap(fact: DataFrame, code_label: DataFrame, k: int = 25,
                                 years: tuple[int, int] = REPORT_YEARS) -> DataFrame:
    """Institutional share of first and of last authorships with e-mail in the top-k countries, and the difference."""
    rows = in_years(fact, years).join(F.broadcast(top_country_ids(fact, k, years)), "country_id", "left_semi")
    sums = rows.groupBy("country_id").agg(*[
        x for name, at in (("first", is_first() & has_email()), ("last", is_last() & has_email()))
        for x in (wsum(at & institutional()).alias(f"{name}_inst"), wsum(at).alias(name))])
    first, last = ratio("first_inst", "first"), ratio("last_inst", "last")
    return sums.join(labels(code_label, "country", "country_id", "country"), "country_id").select(
        "country_id", "country", first.alias("perc_first_authorships_with_email_institutional_domain"),
        last.alias("perc_last_authorships_with_email_institutional_domain"), F.round(first - last, 6).alias("gap"))


def journal_noninstitutional_excess(fact: DataFrame, years: tuple[int, int] = REPORT_YEARS) -> DataFrame:
    """Per journal: non-institutional reprint authorships against those expected from the rates that authors of the same
    year, field and country have over all journals."""
    groups = (in_years(fact, years).where(reprint_with_email())
              .groupBy("source_id", "pub_year", "main_field_id", "country_id")
              .agg(wsum().alias("n"), wsum(noninstitutional()).alias("private")))
    # A window partition holds one row per journal at most.
    cell = Window.partitionBy("pub_year", "main_field_id", "country_id")
    expected = F.col("n") * F.sum("private").over(cell) / F.sum("n").over(cell)
    return (groups.withColumn("expected", expected).groupBy("source_id")
            .agg(F.sum("n").alias("n_reprint_authorships_with_email"), F.sum("private").alias("n_noninstitutional"),
                 F.sum("expected").alias("n_expected"))
            .withColumn("excess_ratio", ratio("n_noninstitutional", "n_expected")))


def noninstitutional_trend_decomposition(fact: DataFrame, early: tuple[int, int] = EARLY_YEARS,
                                         late: tuple[int, int] = LATE_YEARS) -> DataFrame:
    """Per author country: what its changed weight in the world (``mix_effect``) and the changed habits of its authors
    (``within_effect``) add to the change of the non-institutional share between two periods.

    A country absent from one period has the same habits in both. There are no rows if a whole period is empty.
    """
    def within(years: tuple[int, int]) -> Column:
        return F.col("pub_year").between(*years)

    rows = fact.where(reprint_with_email() & F.col("country_id").isNotNull() & (within(early) | within(late)))
    sums = rows.groupBy("country_id").agg(
        wsum(within(early)).alias("n1"), wsum(within(early) & noninstitutional()).alias("private1"),
        wsum(within(late)).alias("n2"), wsum(within(late) & noninstitutional()).alias("private2"))
    world = Window.partitionBy(F.lit(1))        # one row per country
    p1, p2 = (ratio(F.col(n), F.sum(n).over(world)) for n in ("n1", "n2"))
    r1, r2 = ratio("private1", "n1"), ratio("private2", "n2")
    parts = sums.select("country_id", p1.alias("p1"), p2.alias("p2"), F.coalesce(r1, r2).alias("r1"),
                        F.coalesce(r2, r1).alias("r2")).where("p1 is not null and p2 is not null")
    return parts.select("country_id", F.expr("round((p2 - p1) * (r1 + r2) / 2, 9)").alias("mix_effect"),
                        F.expr("round((r2 - r1) * (p1 + p2) / 2, 9)").alias("within_effect"))


def retraction_odds_by_email_class(fact: DataFrame, years: tuple[int, int] = REPORT_YEARS) -> DataFrame:
    """Mantel-Haenszel odds ratio of retraction, non-institutional against institutional reprint authorships, without
    adjustment and with year, field, country or all of them held equal.

    ``n_retracted_authorships`` counts the strata that tell the classes apart. Every adjustment has a row, even
    without any data.
    """
    retracted, keys = F.col("is_retracted") == 1, ADJUSTMENTS["all"]
    cells = (in_years(fact, years).where(is_reprint() & (institutional() | noninstitutional())).groupBy(*keys)
             .agg(wsum(retracted & noninstitutional()).alias("a"), wsum(retracted & institutional()).alias("b"),
                  wsum(~retracted & noninstitutional()).alias("c"), wsum(~retracted & institutional()).alias("d")))
    by = [F.struct(F.lit(name).alias("adjustment"),
                   *[(F.col(k) if k in used else F.lit(None).cast("int")).alias(k) for k in keys])
          for name, used in ADJUSTMENTS.items()]
    strata = (cells.select(F.explode(F.array(*by)).alias("stratum"), "a", "b", "c", "d").groupBy("stratum")
              .agg(*[F.sum(x).alias(x) for x in "abcd"]))
    found = strata.groupBy("stratum.adjustment").agg(
        F.count("*").alias("strata"), F.expr("sum(if(a * d <> 0 or b * c <> 0, a + b, 0D))").alias("retracted"),
        F.expr("sum(a * d / (a + b + c + d))").alias("more"), F.expr("sum(b * c / (a + b + c + d))").alias("less"))
    names = fact.sparkSession.createDataFrame([(name,) for name in ADJUSTMENTS], "adjustment string")
    return names.join(found, "adjustment", "left").select(
        "adjustment", F.coalesce("strata", F.lit(0)).cast("bigint").alias("n_strata"),
        F.coalesce("retracted", F.lit(0.0)).alias("n_retracted_authorships"), ratio("more", "less").alias("odds_ratio"))
