"""Reports over a few hand-made rows, with the expected values written out."""

import pytest

from scholarmail.operators import domains, quality, reports, staging
from scholarmail.schemas import FACT_SCHEMA, INPUT_SCHEMAS
from tests.rows import LABELS, pub, tables


def fact(spark, *rows):
    """(ut, year, field, country, author_seq, first, last, reprint, weight, email_id, domain, institutional)"""
    return spark.createDataFrame(
        [(ut, None, year, field, 1, 1, 1, 0, 0, seq, first, last, reprint, country, weight, email, domain, inst, 0)
         for ut, year, field, country, seq, first, last, reprint, weight, email, domain, inst in rows], FACT_SCHEMA)


@pytest.fixture(scope="module")
def small(spark):
    # Two authors on p1, one of them with an institutional address; the single author of p2 uses a private provider.
    return fact(spark, ("p1", 2021, 1, 1, 1, 1, 0, 1, 1.0, 10, "uni.example", 1),
                ("p1", 2021, 1, 2, 2, 0, 1, 0, 1.0, None, None, None),
                ("p2", 2021, 1, 1, 1, 1, 1, 1, 0.5, 11, "mail.example", 0),
                ("p2", 2021, 1, 2, 1, 1, 1, 1, 0.5, 11, "mail.example", 0))


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame(LABELS, INPUT_SCHEMAS["code_label"])


def test_yearly_report(small):
    row = reports.yearly_report(small).collect()
    assert len(row) == 1
    # authorships, reprint authorships and those with e-mail per publication; then shares with e-mail of all, first,
    # last and reprint authorships; then institutional, non-institutional and unknown shares.
    assert list(row[0]) == pytest.approx([2021, 1.5, 1.0, 1.0, 2 / 3, 1.0, 0.5, 1.0, 0.5, 0.5, 0.0])
    assert reports.yearly_report(small.limit(0)).count() == 0


def test_shares_by_country_and_field(small, labels):
    rows = {r.country: list(r)[2:] for r in reports.top_country_shares(small, labels).collect()}
    # Aland: weight 1 institutional and 0.5 private; Borduria: only 0.5 private.
    assert rows["Aland"] == pytest.approx([2 / 3, 1 / 3, 0.0]) and rows["Borduria"] == pytest.approx([0.0, 1.0, 0.0])
    (field,) = reports.field_shares(small, labels).collect()
    assert list(field) == pytest.approx([1, "Biomedical and health sciences", 0.5, 0.5, 0.0])


def test_total_row_exists_without_any_rows(small, labels):
    for report in (reports.retracted_by_field, reports.gold_oa_by_field):
        assert [tuple(r) for r in report(small.limit(0), labels).collect()] == [("All", None, None)]
        assert {r.main_field for r in report(small, labels).collect()} == {"All", "Biomedical and health sciences"}


def test_top_domains_keep_unlabelled_ones(spark, small):
    known = spark.createDataFrame([("mail.example", 0, '"Mail"', "Aland", None, 5)], INPUT_SCHEMAS["domain_validation"])
    assert [tuple(r) for r in domains.top_noninstitutional_domains(small, known).collect()] == [
        ("mail.example", "Mail (Aland)", 1.0)]
    assert [tuple(r) for r in domains.top_noninstitutional_domains(small, known.limit(0)).collect()] == [
        ("mail.example", None, 1.0)]


def test_positions_of_authors(spark):
    data = tables(spark, publication=[pub("p1"), pub("old", year=1999)],
                  pub_author=[("p1", 1, 10), ("p1", 3, None), ("old", 1, 10)],
                  author_reprint=[("p1", 3, 1), ("p1", 3, 2)])
    rows = sorted(tuple(r) for r in staging.build_stages(data).positions.select(
        "ut", "author_seq", "email_id", "is_first_author", "is_last_author", "is_reprint_author").collect())
    assert rows == [("p1", 1, 10, 1, 0, 0), ("p1", 3, None, 0, 1, 1)]


def test_address_classes(spark):
    emails = [(i, f"a@{d}", "a", d, None, d, 1, 1) for i, d in enumerate(["u.example", "m.example", "m.example", "x.example"])]
    known = [("u.example", 1, None, None, None, 1), ("m.example", 0, None, None, None, 2)]
    classes = staging.classify_emails(spark.createDataFrame(emails, INPUT_SCHEMAS["email_address"]),
                                      spark.createDataFrame(known, INPUT_SCHEMAS["domain_validation"]))
    (row,) = quality.email_address_classes(classes).collect()
    values = sorted(float(v) for v in row if v is not None)
    assert values == pytest.approx(sorted([4, 1, 2, 1, 0.25, 0.5, 0.25])), row
