"""The full run writes every report once, lists them with their row counts and skips finished ones on restart."""

import os
import tempfile

from scholarmail.plans import queries
from scholarmail.plans.report_run import REPORTS, run_reports
from scholarmail.sources.tables import Tables


def test_run_writes_all_reports_and_restarts(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "out")
    first = run_reports(Tables(spark, sf001), out, names=["yearly_report", "validation_counts"])
    assert {r.report for r in first.collect()} == {"yearly_report", "validation_counts"}
    stamp = os.path.getmtime(os.path.join(out, "yearly_report"))
    manifest = {r.report: r.n_rows for r in run_reports(Tables(spark, sf001), out).collect()}
    assert set(manifest) == set(REPORTS) and len(manifest) == 22
    assert os.path.getmtime(os.path.join(out, "yearly_report")) == stamp
    for name in ("yearly_report", "retracted_by_country", "provider_country_matrix", "check_fact_total"):
        assert manifest[name] == getattr(queries, name)(spark, sf001).count()
        assert spark.read.parquet(os.path.join(out, name)).count() == manifest[name]
