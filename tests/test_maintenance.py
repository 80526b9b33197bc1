"""Jobs that change a stored fact: the result equals a fresh build, and partitions without a change keep their files."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from scholarmail.operators import quality, reports
from scholarmail.operators.staging import build_stages, classify_emails
from scholarmail.plans.fact_store import (FactCheckFailed, build_and_store_fact, overwrite_fact, partitions_of, read_fact,
                                          sliced, sliced_fact)
from scholarmail.plans.maintenance import reclassify_fact, store_classes, upsert_fact
from scholarmail.schemas import FACT_COLUMNS
from scholarmail.sources.partitions import newest_batch
from scholarmail.sources.tables import Tables
from scholarmail.streaming import jobs


def _new_folder() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="fact-"), "fact")


def _rows(df):
    return sorted((tuple(r) for r in df.select(*FACT_COLUMNS).collect()), key=str)


def _files(root):
    return {os.path.join(at, name) for at, _, names in os.walk(root) for name in names if name.endswith(".parquet")}


def _land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_upsert_equals_a_fresh_build(spark, folder, request):
    tables, root = Tables(spark, request.getfixturevalue(folder)), _new_folder()
    pubs = tables["publication"]
    times = sorted(r.load_time for r in pubs.select("load_time").distinct().collect())
    cut = times[len(times) * 9 // 10]
    # The older state also holds a publication that has been withdrawn since, alone in its partition.
    gone = pubs.where("doc_type_id = 1").orderBy("load_time").limit(1).withColumn("pub_year", F.lit(2005)).withColumn("ut", F.lit("gone"))
    authors = spark.createDataFrame([("gone", 1, None)], tables["pub_author"].schema)
    build_and_store_fact(tables.replace(publication=pubs.where(F.col("load_time") <= F.lit(cut)).unionByName(gone),
                                        pub_author=tables["pub_author"].unionByName(authors)), root, slices=64)
    assert read_fact(spark, root).where("ut = 'gone'").count() == 1
    expected = _rows(build_stages(tables).fact)
    before = _files(root)
    for _ in range(2):      # a second run with the same cut changes nothing
        assert upsert_fact(tables, root, cut, slices=64) == times[-1]
        assert _rows(read_fact(spark, root)) == expected
    assert before & _files(root)


def test_a_partition_left_without_rows_is_emptied(spark, sf001):
    root = _new_folder()
    fact = build_and_store_fact(Tables(spark, sf001), root)
    total, parts = fact.count(), partitions_of(sliced_fact(spark, root))
    inside = fact.where("pub_year = 2020").count()
    year = [p for p in parts if p[0] == 2020]
    overwrite_fact(sliced(fact).where("false"), root, year)
    assert inside and read_fact(spark, root).count() == total - inside
    assert partitions_of(sliced_fact(spark, root)) == [p for p in parts if p[0] != 2020]


def test_a_fact_that_lost_weight_is_refused(spark, sf001, monkeypatch):
    monkeypatch.setattr("scholarmail.plans.fact_store.sliced", lambda fact, n: sliced(fact.where("author_seq > 1"), n))
    with pytest.raises(FactCheckFailed):
        build_and_store_fact(Tables(spark, sf001), _new_folder())


def test_reclassification_equals_a_fresh_build(spark, sf001):
    tables, root = Tables(spark, sf001), _new_folder()
    flag = "is_institutional_domain_name_after_validation"
    older = tables.replace(domain_validation=tables["domain_validation"].withColumn(
        flag, F.when(F.crc32("domain_name") % 5 == 0, 1 - F.col(flag)).otherwise(F.col(flag))))
    build_and_store_fact(older, root)
    store_classes(classify_emails(older["email_address"], older["domain_validation"]), root + "-classes", "2024")
    expected = _rows(build_stages(tables).fact)
    assert _rows(read_fact(spark, root)) != expected
    for _ in range(2):
        reclassify_fact(tables, root, root + "-classes", "2024", "2025")
        assert _rows(read_fact(spark, root)) == expected
    files = _files(root)
    reclassify_fact(tables, root, root + "-classes", "2024", "2025")
    assert _files(root) == files        # a fact that is current is not written again


def test_streams_equal_batch_reports_after_a_restart_and_a_replay(spark, sf001):
    tables, work = Tables(spark, sf001), _new_folder()
    authors = jobs.author_rows(tables)
    halves = [tables["publication"].where(F.crc32("ut") % 2 == i) for i in (0, 1)]
    for half in halves:
        _land(half, f"{work}/landing")
        arriving = jobs.table_stream(spark, f"{work}/landing", "publication")
        jobs.fact_stream(arriving, tables, authors, f"{work}/fact", f"{work}/c1").awaitTermination()
        jobs.yearly_report_stream(arriving, tables, authors, f"{work}/years", f"{work}/c2").awaitTermination()
    # Without the record of its last commit, a stream repeats that micro-batch.
    for checkpoint in ("c1", "c2"):
        for name in ("1", ".1.crc"):
            os.remove(f"{work}/{checkpoint}/commits/{name}")
    jobs.fact_stream(arriving, tables, authors, f"{work}/fact", f"{work}/c1").awaitTermination()
    jobs.yearly_report_stream(arriving, tables, authors, f"{work}/years", f"{work}/c2").awaitTermination()
    fact = build_stages(tables).fact
    assert _rows(read_fact(spark, f"{work}/fact")) == _rows(fact)
    report = reports.yearly_report(fact)
    got = {r.pub_year: r for r in spark.read.parquet(f"{work}/years").select(*report.columns).collect()}
    expected = report.collect()
    assert len(got) == len(expected)
    for r in expected:
        assert list(got[r.pub_year]) == pytest.approx(list(r))


def test_notices_and_addresses_arriving_in_parts_equal_batch_reports(spark, sf001):
    tables, work = Tables(spark, sf001), _new_folder()
    build_and_store_fact(jobs.fact_before_retractions(tables), f"{work}/fact")
    for i in (0, 1):
        _land(tables["retraction_notice"].where(F.col("notice_id") % 2 == i), f"{work}/notices")
        jobs.retraction_flag_stream(jobs.table_stream(spark, f"{work}/notices", "retraction_notice"), f"{work}/fact",
                                    f"{work}/report", f"{work}/c1").awaitTermination()
        _land(tables["email_address"].where(F.col("email_id") % 2 == i), f"{work}/addresses")
        jobs.email_class_counts_stream(jobs.table_stream(spark, f"{work}/addresses", "email_address"),
                                       tables["domain_validation"], f"{work}/counts", f"{work}/c2").awaitTermination()
    st = build_stages(tables)
    assert _rows(read_fact(spark, f"{work}/fact")) == _rows(st.fact)
    for path, expected in (("report", reports.retracted_shares(st.fact)), ("counts", quality.email_address_classes(st.email_classes))):
        got = newest_batch(spark, f"{work}/{path}").select(*expected.columns)
        for a, b in zip(sorted(map(tuple, got.collect()), key=str), sorted(map(tuple, expected.collect()), key=str), strict=True):
            assert list(a) == pytest.approx(list(b))
