"""Jobs with side effects: staged copies of the inputs, the coverage export and the stage row-count log.

Each job writes under a folder it is given (on a cluster: a shared file system) and returns a DataFrame that
describes what it wrote.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarmail.operators import domains, quality
from scholarmail.operators.staging import author_country_weights, authors_without_country, build_stages
from scholarmail.plans.fact_store import stored_fact
from scholarmail.schemas import INPUT_SCHEMAS, TABLE_NAMES
from scholarmail.sources.intermediate import written
from scholarmail.sources.tables import SchemaMismatch, Tables, schema_problems, table_path


def check_schemas(spark: SparkSession, folder: str) -> None:
    """Fail, before anything is read or written, if any input lacks a declared column or changed a type."""
    problems = []
    for name in TABLE_NAMES:
        actual = spark.read.parquet(table_path(folder, name)).schema
        problems += [f"{name}: {p}" for p in schema_problems(actual, INPUT_SCHEMAS[name])]
    if problems:
        raise SchemaMismatch("; ".join(problems))


def load_and_stage(spark: SparkSession, folder: str, staged: str) -> DataFrame:
    """Check the twelve input schemas, write a staged copy of every table and count rows and repeated rows.

    The counts are read from the staged copy, so each raw table is read once.
    """
    check_schemas(spark, folder)
    raw = Tables(spark, folder)
    for name in TABLE_NAMES:
        raw[name].write.mode("overwrite").parquet(table_path(staged, name))
    copy = Tables(spark, staged)
    return reduce(DataFrame.unionByName, [quality.table_counts(name, copy[name]) for name in TABLE_NAMES])


def stored_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the (ut, email_id, domain_name) export of the fact of ``folder`` and return the stored rows."""
    return written(quality.author_country_email_export(stored_fact(spark, folder)), "export")


STAGES = ("email_domain_classification", "publication_selection", "author_positions", "author_countries",
          "authors_without_country", "author_country_weights", "authorship_fact", "noninst_by_author_country",
          "noninst_by_provider_country", "noninst_by_country_pair")


def stage_row_counts(tables: Tables, fact: DataFrame) -> DataFrame:
    """Row count of every staging step and provider-country aggregate.

    Author positions and countries, which later stages are made of, are stored and so computed once.
    """
    st = build_stages(tables)
    positions, countries = written(st.positions, "positions"), written(st.countries, "countries")
    labels, validation = tables["code_label"], tables["domain_validation"]
    frames = {
        "email_domain_classification": st.email_classes,
        "publication_selection": st.publications,
        "author_positions": positions,
        "author_countries": countries,
        "authors_without_country": authors_without_country(positions, countries),
        "author_country_weights": author_country_weights(countries, positions),
        "authorship_fact": fact,
        "noninst_by_author_country": domains.noninst_by_author_country(fact, labels),
        "noninst_by_provider_country": domains.noninst_by_provider_country(fact, validation, labels),
        "noninst_by_country_pair": domains.noninst_by_country_pair(fact, validation, labels),
    }
    return quality.stage_counts(frames)


def record_stage_counts(spark: SparkSession, folder: str, log_folder: str) -> DataFrame:
    """Count the stages of ``folder`` and append the counts with the run time to the run log table."""
    counts = stage_row_counts(Tables(spark, folder), stored_fact(spark, folder))
    run_at = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())
    rows = counts.collect()
    logged = spark.createDataFrame([(r.stage, r.n_rows, run_at, folder) for r in rows],
                                   "stage string, n_rows bigint, run_at string, source string")
    logged.coalesce(1).write.mode("append").parquet(f"{log_folder}/run_log")
    return spark.createDataFrame([(r.stage, r.n_rows) for r in rows], "stage string, n_rows bigint")
