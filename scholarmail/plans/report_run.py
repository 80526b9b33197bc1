"""A full analysis run: build the fact once, write every report and check, and list what was written.

Layout under the output folder:

* ``_fact-<id>/`` - the fact, built once and reused by every report (and by a restarted run);
* ``_fact/`` - one JSON record naming that folder, written once the fact passed its check;
* ``<report>/`` - one Parquet folder per report;
* ``_manifest/report=<report>/`` - one JSON record (n_rows) per report, written after the report is complete.

A restarted run skips the reports already in the manifest; a report whose write was interrupted is written again
(``overwrite``), so the manifest never lists a partial report.

Once the fact is stored, each report is a small job over it, so a few reports are submitted at a time from driver
threads: Spark's scheduler then fills the executors with the tasks of several reports instead of leaving most of
them idle while one report's final stages run. Every report writes only its own folders.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scholarmail.operators import domains, quality, reports, sampling
from scholarmail.operators.staging import Stages, build_stages
from scholarmail.plans.fact_store import build_and_store_fact, read_fact
from scholarmail.session import new_run_id, path_exists
from scholarmail.sources.tables import Tables

MANIFEST_SCHEMA = T.StructType([T.StructField("report", T.StringType()), T.StructField("n_rows", T.LongType())])
# Reports written at the same time.
CONCURRENT_REPORTS = 4


class RunInputs:
    """What the reports of one run read: the stored fact, the staged frames and the input tables."""

    def __init__(self, tables: Tables, fact: DataFrame, stages: Stages):
        self.tables, self.fact, self.stages = tables, fact, stages


Report = Callable[[RunInputs], DataFrame]

REPORTS: dict[str, Report] = {
    "yearly_report": lambda r: reports.yearly_report(r.fact),
    "field_shares": lambda r: reports.field_shares(r.fact, r.tables["code_label"]),
    "top_country_shares": lambda r: reports.top_country_shares(r.fact, r.tables["code_label"]),
    "country_field_institutional": lambda r: reports.country_field_institutional(r.fact, r.tables["code_label"]),
    "top_language_shares": lambda r: reports.top_language_shares(r.fact, r.tables["code_label"]),
    "top_publisher_shares": lambda r: reports.top_publisher_shares(r.fact, r.tables["code_label"]),
    "gold_oa_shares": lambda r: reports.gold_oa_shares(r.fact),
    "retracted_shares": lambda r: reports.retracted_shares(r.fact),
    "retracted_by_field": lambda r: reports.retracted_by_field(r.fact, r.tables["code_label"]),
    "retracted_by_country": lambda r: reports.retracted_by_country(r.fact, r.tables["code_label"]),
    "top_noninstitutional_domains": lambda r: domains.top_noninstitutional_domains(r.fact,
                                                                                   r.tables["domain_validation"]),
    "provider_country_matrix": lambda r: domains.provider_country_matrix(
        domains.noninst_by_country_pair(r.fact, r.tables["domain_validation"], r.tables["code_label"]),
        domains.noninst_by_author_country(r.fact, r.tables["code_label"])),
    "overall_statistics": lambda r: reports.overall_statistics(r.fact),
    "validation_counts": lambda r: quality.validation_counts(r.tables["domain_validation"]),
    "validation_coverage": lambda r: quality.validation_coverage(
        quality.author_country_email_export(r.fact), r.tables["domain_validation"]),
    "validation_outcome": lambda r: quality.validation_outcome(r.tables["domain_validation"]),
    "assigned_email_share": lambda r: quality.assigned_email_share(r.stages.email_classes),
    "email_address_classes": lambda r: quality.email_address_classes(r.stages.email_classes),
    "unassigned_email_sample": lambda r: sampling.unassigned_email_sample(r.fact, r.tables["email_address"],
                                                                          r.tables["domain_validation"]),
    "noninstitutional_domains": lambda r: domains.noninstitutional_domains(r.fact, r.tables["code_label"]),
    "check_weight_total": lambda r: quality.check_weight_total(r.stages.weights, r.stages.positions),
    "check_fact_total": lambda r: quality.check_fact_total(r.fact, r.stages.positions),
}


def _manifest(spark: SparkSession, out: str) -> DataFrame:
    path = f"{out}/_manifest"
    if not path_exists(spark, path):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).json(path)


def _write_report(inputs: RunInputs, out: str, name: str) -> None:
    spark = inputs.tables.spark
    REPORTS[name](inputs).write.mode("overwrite").parquet(f"{out}/{name}")
    n_rows = spark.read.parquet(f"{out}/{name}").count()
    spark.createDataFrame([(n_rows,)], "n_rows bigint").write.mode("overwrite").json(f"{out}/_manifest/report={name}")


def _run_fact(tables: Tables, out: str) -> DataFrame:
    """The fact of this run: the one an earlier start recorded, or a new one."""
    spark, record = tables.spark, f"{out}/_fact"
    if path_exists(spark, f"{record}/_SUCCESS"):
        return read_fact(spark, f"{out}/{spark.read.json(record).first().folder}")
    folder = f"_fact-{new_run_id()}"
    fact = build_and_store_fact(tables, f"{out}/{folder}")
    spark.createDataFrame([(folder,)], "folder string").coalesce(1).write.mode("overwrite").json(record)
    return fact


def run_reports(tables: Tables, out: str, names: list[str] | None = None) -> DataFrame:
    """Write the reports of ``tables`` under ``out`` and return the manifest (one row per report)."""
    spark = tables.spark
    out = out.rstrip("/")
    inputs = RunInputs(tables, _run_fact(tables, out), build_stages(tables))
    done = {r.report for r in _manifest(spark, out).select("report").collect()}
    todo = [name for name in names or list(REPORTS) if name not in done]
    with ThreadPoolExecutor(max_workers=CONCURRENT_REPORTS) as pool:
        # result() re-raises the first failure once the running reports have finished.
        for job in [pool.submit(_write_report, inputs, out, name) for name in todo]:
            job.result()
    manifest = _manifest(spark, out)
    # Should a report have been recorded twice by runs racing each other, one record is kept.
    return manifest.groupBy("report").agg(F.max("n_rows").alias("n_rows"))
