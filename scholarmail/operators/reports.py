"""Report operators over the authorship fact: e-mail presence and domain class shares by group.

Each report is a single grouped aggregation of weighted conditional sums over the fact, followed by ratios and
look-ups on small tables. Map-side partial aggregation keeps the shuffle at one row per group and task, so the
shuffled volume depends on the number of groups (years, fields, countries), not on the number of fact rows. Reports
limited to 2020-2024 read only those ``pub_year`` partitions of the stored fact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarmail.functions.measures import (SHARE_NAMES, domain_share_sums, domain_shares, has_email, institutional,
                                            is_first, is_last, is_reprint, noninstitutional, rank_value, ratio,
                                            reprint_with_email, wsum)
from scholarmail.functions.text import label_to_column_name

# Publication years of the share reports and of the review sample.
REPORT_YEARS = (2020, 2024)

# The five broad main fields, as labelled in the code table; columns of the country x field cross-tab.
MAIN_FIELDS = ("Biomedical and health sciences", "Life and earth sciences", "Mathematics and computer science",
               "Physical sciences and engineering", "Social sciences and humanities")

TOTAL_LABEL = "All"


def in_years(fact: DataFrame, years: tuple[int, int] | None) -> DataFrame:
    return fact if years is None else fact.where(F.col("pub_year").between(years[0], years[1]))


def labels(code_label: DataFrame, kind: str, key: str, name: str) -> DataFrame:
    """code -> label of one kind, renamed; the code table has a fixed size of a few hundred rows."""
    return F.broadcast(code_label.where(F.col("kind") == kind)
                       .select(F.col("code").alias(key), F.col("label").alias(name)))


# ---- yearly report -------------------------------------------------------------------------------------------

def yearly_sums(fact: DataFrame, n_pubs: Column | None = None) -> DataFrame:
    """Per publication year: the publication count and weighted sums behind the yearly report.

    ``n_pubs`` defaults to the exact distinct count of ``ut``; a stream that sees each publication once passes a
    sum of a one-row-per-publication marker instead, which streaming aggregation supports.
    """
    return fact.groupBy("pub_year").agg(
        (F.count_distinct("ut") if n_pubs is None else n_pubs).alias("n_pubs"),
        wsum().alias("n_auth"), wsum(is_reprint()).alias("n_rep"), wsum(has_email()).alias("n_auth_e"),
        wsum(is_first()).alias("n_first"), wsum(is_first() & has_email()).alias("n_first_e"),
        wsum(is_last()).alias("n_last"), wsum(is_last() & has_email()).alias("n_last_e"),
        *domain_share_sums(),
    )


def yearly_ratios(sums: DataFrame) -> DataFrame:
    """The yearly report columns from ``yearly_sums``."""
    return sums.select(
        "pub_year",
        ratio("n_auth", "n_pubs").alias("avg_n_authorships"),
        ratio("n_rep", "n_pubs").alias("avg_n_reprint_authorships"),
        ratio("n_auth_e", "n_pubs").alias("avg_n_authorships_with_email"),
        ratio("n_auth_e", "n_auth").alias("perc_authorships_with_email"),
        ratio("n_first_e", "n_first").alias("perc_first_authorships_with_email"),
        ratio("n_last_e", "n_last").alias("perc_last_authorships_with_email"),
        ratio("t_all", "n_rep").alias("perc_reprint_authorships_with_email"),
        *domain_shares(),
    )


def yearly_report(fact: DataFrame) -> DataFrame:
    """Per publication year: authorships per publication, e-mail rates by position and domain class shares."""
    return yearly_ratios(yearly_sums(fact)).orderBy("pub_year")


# ---- shares per group ----------------------------------------------------------------------------------------

def share_summary(fact: DataFrame, keys: Sequence[str | Column], years: tuple[int, int] | None = REPORT_YEARS
                  ) -> DataFrame:
    """Per group: reprint authorships (with or without e-mail) and the sums behind the domain shares."""
    return (in_years(fact, years).groupBy(*keys)
            .agg(wsum(is_reprint()).alias("n_reprint_authorships"), *domain_share_sums()))


def field_shares(fact: DataFrame, code_label: DataFrame, years: tuple[int, int] = REPORT_YEARS) -> DataFrame:
    """Domain class shares of reprint authorships per main field (NULL field a group of its own)."""
    summary = share_summary(fact, ["main_field_id"], years)
    out = summary.join(labels(code_label, "main_field", "main_field_id", "main_field"), "main_field_id", "left")
    return out.select("main_field_id", "main_field", *domain_shares()).orderBy(F.desc_nulls_last(SHARE_NAMES[0]))


def status_shares(fact: DataFrame, flag: str, name: str, yes: str, no: str,
                  years: tuple[int, int] = REPORT_YEARS) -> DataFrame:
    """Domain class shares per value of a 0/1 publication flag, labelled ``yes`` / ``no``."""
    summary = share_summary(fact, [flag], years)
    label = F.when(F.col(flag) == 1, F.lit(yes)).otherwise(F.lit(no)).alias(name)
    return summary.select(label, *domain_shares()).orderBy(F.desc_nulls_last(SHARE_NAMES[0]))


def gold_oa_shares(fact: DataFrame, years: tuple[int, int] = REPORT_YEARS) -> DataFrame:
    return status_shares(fact, "is_gold_oa", "oa", "Gold open access", "Non-gold open access", years)


def retracted_shares(fact: DataFrame, years: tuple[int, int] = REPORT_YEARS) -> DataFrame:
    return status_shares(fact, "is_retracted", "retracted_status", "Retracted", "Non-retracted", years)


# ---- top-k groups ---------------------------------------------------------------------------------------------

def top_groups(summary: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` groups with most reprint authorships (rounded), ties to the smaller key; NULL keys excluded."""
    return (summary.where(F.col(key).isNotNull())
            .orderBy(F.desc(rank_value("n_reprint_authorships")), F.asc(key)).limit(k))


def top_country_ids(fact: DataFrame, k: int = 25, years: tuple[int, int] = REPORT_YEARS) -> DataFrame:
    """country_id of the ``k`` author countries with most reprint authorships in ``years``."""
    summary = (in_years(fact, years).where(F.col("country_id").isNotNull())
               .groupBy("country_id").agg(wsum(is_reprint()).alias("n_reprint_authorships")))
    return top_groups(summary, "country_id", k).select("country_id")


def top_shares(fact: DataFrame, code_label: DataFrame, key: str, kind: str, name: str, k: int,
               labelled_only: bool, years: tuple[int, int] = REPORT_YEARS) -> DataFrame:
    """Domain class shares of the ``k`` groups of ``key`` with most reprint authorships.

    ``labelled_only`` drops chosen groups without a label (countries); otherwise their label is NULL.
    """
    summary = share_summary(fact.where(F.col(key).isNotNull()), [key], years)
    top = top_groups(summary, key, k)
    out = top.join(labels(code_label, kind, key, name), key, "inner" if labelled_only else "left")
    return out.select(key, name, *domain_shares()).orderBy(F.desc_nulls_last(SHARE_NAMES[0]))


def top_country_shares(fact: DataFrame, code_label: DataFrame, k: int = 25) -> DataFrame:
    return top_shares(fact, code_label, "country_id", "country", "country", k, labelled_only=True)


def top_language_shares(fact: DataFrame, code_label: DataFrame, k: int = 10) -> DataFrame:
    return top_shares(fact, code_label, "primary_language_id", "language", "language", k, labelled_only=False)


def top_publisher_shares(fact: DataFrame, code_label: DataFrame, k: int = 20) -> DataFrame:
    return top_shares(fact, code_label, "publisher_unified_id", "publisher", "publisher_unified", k,
                      labelled_only=False)


# ---- cross-tabs -----------------------------------------------------------------------------------------------

def country_field_institutional(fact: DataFrame, code_label: DataFrame, k: int = 25,
                                fields: Sequence[str] = MAIN_FIELDS, years: tuple[int, int] = REPORT_YEARS
                                ) -> DataFrame:
    """Institutional share per top-k country: over all its rows, and per main field (a fixed column list).

    The pivot is a conditional aggregation over a fixed field list, so no pass is spent discovering values.
    """
    top = F.broadcast(top_country_ids(fact, k, years))
    rows = (in_years(fact, years).join(top, "country_id", "left_semi")
            .join(labels(code_label, "main_field", "main_field_id", "main_field"), "main_field_id", "left"))
    num, den = reprint_with_email() & institutional(), reprint_with_email()
    aggs = [wsum(num).alias("all_num"), wsum(den).alias("all_den")]
    for i, field in enumerate(fields):
        in_field = F.col("main_field") == F.lit(field)
        aggs += [wsum(num & in_field).alias(f"f{i}_num"), wsum(den & in_field).alias(f"f{i}_den")]
    per_country = rows.groupBy("country_id").agg(*aggs)
    out = per_country.join(labels(code_label, "country", "country_id", "country"), "country_id", "inner")
    return out.select(
        "country", ratio("all_num", "all_den").alias("all_fields"),
        *[ratio(f"f{i}_num", f"f{i}_den").alias(label_to_column_name(field)) for i, field in enumerate(fields)],
    ).orderBy(F.asc_nulls_first("all_fields"))


def _status_cells(flag: str, cond: Column, yes: str, no: str) -> tuple[list[Column], list[Column]]:
    """Sums for a share split by a 0/1 flag, and the two share columns built from them."""
    aggs, cols = [], []
    for value, out in ((1, yes), (0, no)):
        is_value = F.col(flag) == value
        aggs += [wsum(reprint_with_email() & cond & is_value).alias(f"{out}_num"),
                 wsum(reprint_with_email() & is_value).alias(f"{out}_den")]
        cols.append(ratio(f"{out}_num", f"{out}_den").alias(out))
    return aggs, cols


def status_by_field(fact: DataFrame, code_label: DataFrame, flag: str, cond: Column, yes: str, no: str,
                    years: tuple[int, int] = REPORT_YEARS) -> DataFrame:
    """A share split by a 0/1 flag, one row per main field (NULL a group) plus an 'All' row.

    The total is summed from the rows per field, and there is one even if the period has no rows.
    """
    aggs, cols = _status_cells(flag, cond, yes, no)
    per_field = in_years(fact, years).groupBy("main_field_id").agg(*aggs)
    sums = [c for c in per_field.columns if c != "main_field_id"]
    rows = (per_field.join(labels(code_label, "main_field", "main_field_id", "main_field"), "main_field_id", "left")
            .select("main_field", *cols))
    total = per_field.agg(*[F.sum(c).alias(c) for c in sums]).select(F.lit(TOTAL_LABEL).alias("main_field"), *cols)
    return rows.unionByName(total).orderBy(F.desc_nulls_last(yes))


def retracted_by_field(fact: DataFrame, code_label: DataFrame) -> DataFrame:
    """Non-institutional share by main field, retracted against non-retracted publications."""
    return status_by_field(fact, code_label, "is_retracted", noninstitutional(), "retracted", "non_retracted")


def gold_oa_by_field(fact: DataFrame, code_label: DataFrame) -> DataFrame:
    """Institutional share by main field, gold against non-gold open-access publications."""
    return status_by_field(fact, code_label, "is_gold_oa", institutional(), "gold", "non_gold")


def retracted_by_country(fact: DataFrame, code_label: DataFrame, k: int = 25,
                         years: tuple[int, int] = REPORT_YEARS) -> DataFrame:
    """Non-institutional share of the top-k countries and of the whole world, retracted against not.

    The 'All' row covers every fact row of the period, including NULL and non-top countries, so it is summed from
    the per-country aggregate rather than from the top-k rows.
    """
    aggs, cols = _status_cells("is_retracted", noninstitutional(), "retracted", "non_retracted")
    per_country = in_years(fact, years).groupBy("country_id").agg(*aggs)
    sums = [c for c in per_country.columns if c != "country_id"]
    top = F.broadcast(top_country_ids(fact, k, years))
    rows = (per_country.join(top, "country_id", "left_semi")
            .join(labels(code_label, "country", "country_id", "country"), "country_id", "left")
            .select("country_id", "country", *cols))
    world = per_country.agg(*[F.sum(c).alias(c) for c in sums]).select(
        F.lit(None).cast("int").alias("country_id"), F.lit(TOTAL_LABEL).alias("country"), *cols)
    return rows.unionByName(world).orderBy(F.desc_nulls_last("retracted"))


# ---- totals and trends -----------------------------------------------------------------------------------------

def overall_statistics(fact: DataFrame, years: tuple[int, int] = REPORT_YEARS) -> DataFrame:
    """One row of totals and shares for the period (sums 0 and ratios NULL when it has no rows)."""
    zero = F.lit(0.0)
    agg = in_years(fact, years).agg(
        F.count_distinct("ut").alias("n_pubs"),
        F.coalesce(wsum(), zero).alias("n_authorships"),
        F.coalesce(wsum(has_email()), zero).alias("n_authorships_with_email"),
        F.coalesce(wsum(is_reprint()), zero).alias("n_reprint_authorships"),
        F.coalesce(wsum(reprint_with_email()), zero).alias("n_reprint_authorships_with_email"),
        *[F.coalesce(wsum(reprint_with_email() & cond), zero).alias(f"n_reprint_authorships_with_email_{n}_domain")
          for n, cond in (("institutional", institutional()), ("noninstitutional", noninstitutional()),
                          ("unknown", F.col("is_institutional_domain").isNull()))],
    )
    classes = ("institutional", "noninstitutional", "unknown")
    return agg.select(
        F.col("n_pubs").cast("bigint").alias("n_pubs"), "n_authorships", "n_authorships_with_email",
        ratio("n_authorships_with_email", "n_authorships").alias("perc_authorships_with_email"),
        "n_reprint_authorships", "n_reprint_authorships_with_email",
        ratio("n_reprint_authorships_with_email", "n_reprint_authorships").alias("perc_reprint_authorships_with_email"),
        *[f"n_reprint_authorships_with_email_{c}_domain" for c in classes],
        *[ratio(f"n_reprint_authorships_with_email_{c}_domain", "n_reprint_authorships_with_email")
          .alias(f"perc_reprint_authorships_with_email_{c}_domain") for c in classes],
    )


def student_email_shares(fact: DataFrame, years: tuple[int, int] = REPORT_YEARS) -> DataFrame:
    """Student-like and other institutional addresses of reprint authors, retracted against not."""
    rows = in_years(fact, years).where(reprint_with_email() & institutional())
    agg = rows.groupBy("is_retracted").agg(
        wsum().alias("n"), wsum(F.col("is_student_email") == 1).alias("n_student"),
        wsum(F.col("is_student_email") == 0).alias("n_nonstudent"))
    label = F.when(F.col("is_retracted") == 1, F.lit("Retracted")).otherwise(F.lit("Non-retracted"))
    return agg.select(label.alias("retracted_status"), ratio("n_student", "n").alias("perc_institutional_student"),
                      ratio("n_nonstudent", "n").alias("perc_institutional_nonstudent"))


def year_trend(fact: DataFrame, key: str) -> DataFrame:
    """Per (pub_year, key): reprint authorships, their e-mail rate and the domain class shares, all years."""
    agg = fact.groupBy("pub_year", key).agg(wsum(is_reprint()).alias("n_reprint_authorships"), *domain_share_sums())
    return agg.select("pub_year", key, "n_reprint_authorships",
                      ratio("t_all", "n_reprint_authorships").alias("perc_reprint_authorships_with_email"),
                      *domain_shares())


def country_year_shares(fact: DataFrame) -> DataFrame:
    return year_trend(fact.where(F.col("country_id").isNotNull()), "country_id")


def field_year_shares(fact: DataFrame) -> DataFrame:
    return year_trend(fact, "main_field_id")


def email_rates_by_position_country(fact: DataFrame, years: tuple[int, int] = REPORT_YEARS) -> DataFrame:
    """Share of first, last and reprint authorships carrying an e-mail address, per author country."""
    rows = in_years(fact, years).where(F.col("country_id").isNotNull())
    agg = rows.groupBy("country_id").agg(
        wsum().alias("n_authorships"),
        *[x for name, pos in (("first", is_first()), ("last", is_last()), ("reprint", is_reprint()))
          for x in (wsum(pos & has_email()).alias(f"{name}_e"), wsum(pos).alias(f"{name}_all"))])
    return agg.select("country_id", "n_authorships",
                      *[ratio(f"{n}_e", f"{n}_all").alias(f"perc_{n}_authorships_with_email")
                        for n in ("first", "last", "reprint")])
