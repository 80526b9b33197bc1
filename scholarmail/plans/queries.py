"""Named queries: each takes a Spark session and the folder of the input tables and returns a DataFrame.

Reports read the stored fact of the folder (built once per application by ``fact_store.stored_fact``); staging
queries plan their stage from the raw tables. Nothing is collected: the caller decides how to write or show the
result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scholarmail.operators import (approx, classifier, comparisons, domains, misspellings, persons, quality, releases, reports,
                                   sampling, stability, staging)
from scholarmail.operators.staging import build_stages
from scholarmail.plans import jobs, report_run
from scholarmail.plans.fact_store import stored_fact
from scholarmail.session import apply_job_conf, new_run_id, work_folder
from scholarmail.sources.intermediate import written
from scholarmail.sources.tables import Tables


def _stages(spark: SparkSession, folder: str) -> staging.Stages:
    return build_stages(Tables(apply_job_conf(spark), folder))


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder)["code_label"]


# ---- staging ---------------------------------------------------------------------------------------------------

def email_domain_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored address with its registered domain, institutional class and student flag."""
    return _stages(spark, folder).email_classes


def publication_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Articles and reviews 2005-2024 with primary field, gold open-access and retraction flags."""
    return _stages(spark, folder).publications


def author_positions(spark: SparkSession, folder: str) -> DataFrame:
    """First, last and reprint author flags of the authors of selected publications."""
    return _stages(spark, folder).positions


def author_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct countries of each author from affiliation and reprint addresses."""
    return _stages(spark, folder).countries


def author_country_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Fractional weight per author country; NULL country with weight 1 for authors without one."""
    return _stages(spark, folder).weights


def authorship_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The stored weighted authorship x country x e-mail fact (built on first use)."""
    return stored_fact(spark, folder)


# ---- reports ---------------------------------------------------------------------------------------------------

def yearly_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.yearly_report(stored_fact(spark, folder))


def field_shares(spark: SparkSession, folder: str) -> DataFrame:
    return reports.field_shares(stored_fact(spark, folder), _labels(spark, folder))


def top_country_shares(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_country_shares(stored_fact(spark, folder), _labels(spark, folder))


def country_field_institutional(spark: SparkSession, folder: str) -> DataFrame:
    return reports.country_field_institutional(stored_fact(spark, folder), _labels(spark, folder))


def top_language_shares(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_language_shares(stored_fact(spark, folder), _labels(spark, folder))


def top_publisher_shares(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_publisher_shares(stored_fact(spark, folder), _labels(spark, folder))


def gold_oa_shares(spark: SparkSession, folder: str) -> DataFrame:
    return reports.gold_oa_shares(stored_fact(spark, folder))


def retracted_shares(spark: SparkSession, folder: str) -> DataFrame:
    return reports.retracted_shares(stored_fact(spark, folder))


def student_email_shares(spark: SparkSession, folder: str) -> DataFrame:
    return reports.student_email_shares(stored_fact(spark, folder))


def retracted_by_field(spark: SparkSession, folder: str) -> DataFrame:
    return reports.retracted_by_field(stored_fact(spark, folder), _labels(spark, folder))


def gold_oa_by_field(spark: SparkSession, folder: str) -> DataFrame:
    return reports.gold_oa_by_field(stored_fact(spark, folder), _labels(spark, folder))


def retracted_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return reports.retracted_by_country(stored_fact(spark, folder), _labels(spark, folder))


def overall_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return reports.overall_statistics(stored_fact(spark, folder))


def country_year_shares(spark: SparkSession, folder: str) -> DataFrame:
    return reports.country_year_shares(stored_fact(spark, folder))


def field_year_shares(spark: SparkSession, folder: str) -> DataFrame:
    return reports.field_year_shares(stored_fact(spark, folder))


def email_rates_by_position_country(spark: SparkSession, folder: str) -> DataFrame:
    return reports.email_rates_by_position_country(stored_fact(spark, folder))


# ---- e-mail domains -----------------------------------------------------------------------------------------------

def top_noninstitutional_domains(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return domains.top_noninstitutional_domains(stored_fact(spark, folder), t["domain_validation"])


def top_noninstitutional_domains_in_country(spark: SparkSession, folder: str,
                                            country: str = domains.DEFAULT_COUNTRY) -> DataFrame:
    t = Tables(spark, folder)
    return domains.top_noninstitutional_domains_in_country(stored_fact(spark, folder), t["domain_validation"],
                                                           t["code_label"], country)


def noninst_by_author_country(spark: SparkSession, folder: str) -> DataFrame:
    return domains.noninst_by_author_country(stored_fact(spark, folder), _labels(spark, folder))


def noninst_by_provider_country(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return domains.noninst_by_provider_country(stored_fact(spark, folder), t["domain_validation"], t["code_label"])


def noninst_by_country_pair(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return domains.noninst_by_country_pair(stored_fact(spark, folder), t["domain_validation"], t["code_label"])


def provider_country_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return domains.provider_country_matrix(noninst_by_country_pair(spark, folder),
                                           noninst_by_author_country(spark, folder))


def provider_country_matrix_by_year(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return domains.provider_country_matrix_by_year(stored_fact(spark, folder), t["domain_validation"], t["code_label"])


def noninstitutional_domains(spark: SparkSession, folder: str) -> DataFrame:
    return domains.noninstitutional_domains(stored_fact(spark, folder), _labels(spark, folder))


def unclassified_domain_backlog(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return domains.unclassified_domain_backlog(_stages(spark, folder).email_classes, t["domain_validation"],
                                               stored_fact(spark, folder))


def domain_email_profile(spark: SparkSession, folder: str) -> DataFrame:
    return domains.domain_email_profile(_stages(spark, folder).email_classes, stored_fact(spark, folder))


def noninst_domain_year_shares(spark: SparkSession, folder: str) -> DataFrame:
    return domains.noninst_domain_year_shares(stored_fact(spark, folder))


# ---- comparisons ---------------------------------------------------------------------------------------------------

def email_share_by_team_size(spark: SparkSession, folder: str) -> DataFrame:
    return comparisons.email_share_by_team_size(stored_fact(spark, folder))


def first_last_institutional_gap_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return comparisons.first_last_institutional_gap(stored_fact(spark, folder), _labels(spark, folder))


def journal_noninstitutional_excess(spark: SparkSession, folder: str) -> DataFrame:
    return comparisons.journal_noninstitutional_excess(stored_fact(spark, folder))


def noninstitutional_trend_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    return comparisons.noninstitutional_trend_decomposition(stored_fact(spark, folder))


def retraction_odds_by_email_class(spark: SparkSession, folder: str) -> DataFrame:
    return comparisons.retraction_odds_by_email_class(stored_fact(spark, folder))


def release_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Domain shares before and after the publications loaded since 2024."""
    return stability.release_comparison(stored_fact(spark, folder), Tables(spark, folder)["publication"])


def share_stability_intervals(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    return stability.share_stability_intervals(stored_fact(spark, folder), seed)


# ---- persons -------------------------------------------------------------------------------------------------------

def _identifiers(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder)["author_identifier"]


def domain_switches_between_years(spark: SparkSession, folder: str) -> DataFrame:
    return persons.domain_switches(stored_fact(spark, folder), _identifiers(spark, folder))


def provider_switches_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return persons.provider_switches(stored_fact(spark, folder), _identifiers(spark, folder))


def years_until_private_provider(spark: SparkSession, folder: str) -> DataFrame:
    return persons.years_until_private_provider(stored_fact(spark, folder), _identifiers(spark, folder))


def missing_email_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return persons.missing_email_attribution(stored_fact(spark, folder), _identifiers(spark, folder))


def shared_address_networks(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the persons of all networks to the new folder ``out`` and return a summary of each network."""
    out = out or work_folder(spark, "person_networks", new_run_id())
    rows = written(persons.person_rows(stored_fact(spark, folder), _identifiers(spark, folder))
                   .select("person_id", "email_id", "ut", "is_retracted"), "person_rows")
    persons.person_networks(rows).write.parquet(out)
    return persons.network_summary(rows, spark.read.parquet(out))


# ---- next release --------------------------------------------------------------------------------------------------

def email_address_parsing(spark: SparkSession, folder: str) -> DataFrame:
    """Username, host, subdomain and registered domain of every raw e-mail string."""
    t = Tables(spark, folder)
    return releases.parse_addresses(t["email_address"], t["domain_validation"])


def domain_classification_release(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the next release of the domain classification to the new folder ``out`` and return it."""
    t = Tables(spark, folder)
    out = out or work_folder(spark, "domain_classification", new_run_id())
    releases.next_classification(t["email_address"], t["domain_validation"]).write.parquet(out)
    return spark.read.parquet(out)


def misspelled_domains(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return misspellings.misspelled_domains(t["email_address"], t["domain_validation"])


# ---- validation and data quality -------------------------------------------------------------------------------------

def validation_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validation_counts(Tables(spark, folder)["domain_validation"])


def validation_outcome(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validation_outcome(Tables(spark, folder)["domain_validation"])


def assigned_email_share(spark: SparkSession, folder: str) -> DataFrame:
    return quality.assigned_email_share(_stages(spark, folder).email_classes)


def email_address_classes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.email_address_classes(_stages(spark, folder).email_classes)


def validation_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage over the stored (ut, email_id, domain_name) export, written from the fact on first use."""
    return quality.validation_coverage(quality.author_country_email_export(stored_fact(spark, folder)),
                                       Tables(spark, folder)["domain_validation"])


def validation_coverage_distinct_pubs(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validation_coverage_distinct_pubs(stored_fact(spark, folder),
                                                     Tables(spark, folder)["domain_validation"])


def check_weight_total(spark: SparkSession, folder: str) -> DataFrame:
    stages = _stages(spark, folder)
    return quality.check_weight_total(stages.weights, stages.positions)


def check_fact_total(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_fact_total(stored_fact(spark, folder), _stages(spark, folder).positions)


def key_uniqueness_checks(spark: SparkSession, folder: str) -> DataFrame:
    return quality.key_uniqueness_checks(Tables(spark, folder))


def referential_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.referential_integrity_report(Tables(spark, folder))


def doi_collision_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.doi_collision_report(Tables(spark, folder)["publication"])


def retracted_publications(spark: SparkSession, folder: str) -> DataFrame:
    return quality.retracted_publications(_stages(spark, folder).publications,
                                          Tables(spark, folder)["retraction_notice"])


def shared_email_addresses(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.shared_email_addresses(t["pub_author"], t["email_address"])


def unassigned_email_sample(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    t = Tables(spark, folder)
    return sampling.unassigned_email_sample(stored_fact(spark, folder), t["email_address"], t["domain_validation"],
                                            seed=seed)


def author_country_email_export(spark: SparkSession, folder: str) -> DataFrame:
    """The stored export table (written, replacing any previous copy of this application, on first use)."""
    return jobs.stored_export(spark, folder)


def input_load_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Schema check, staged copy and row / repeated-row counts of the twelve input tables."""
    return jobs.load_and_stage(spark, folder, work_folder(spark, "staged", new_run_id()))


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of every staging step and provider-country aggregate, appended to the run log."""
    return jobs.record_stage_counts(spark, folder, work_folder(spark, "stage_row_counts"))


# ---- estimates ---------------------------------------------------------------------------------------------------

def approx_distinct_pubs_by_country_year(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_pubs_by_country_year(stored_fact(spark, folder))


def approx_distinct_addresses_by_domain(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_addresses_by_domain(Tables(spark, folder)["email_address"])


def approx_top_domains(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_domains(stored_fact(spark, folder))


def authors_per_pub_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return approx.authors_per_pub_quantiles(_stages(spark, folder).publications, t["pub_author"])


# ---- full run ----------------------------------------------------------------------------------------------------

def email_report_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write all twenty reports and two checks of ``folder`` under ``out``; returns what was written."""
    return report_run.run_reports(Tables(spark, folder), out or work_folder(spark, "report_run", new_run_id()))


def domain_institution_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Institutional class predicted for registered domains the classification does not cover."""
    t = Tables(spark, folder)
    return classifier.domain_institution_classifier(t["email_address"], t["domain_validation"])
