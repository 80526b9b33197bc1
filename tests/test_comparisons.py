"""Comparisons and release inputs over a few hand-made rows, with the expected values written out."""

import pytest

from scholarmail.operators import comparisons, domains, releases
from scholarmail.schemas import FACT_SCHEMA, INPUT_SCHEMAS
from tests.rows import LABELS


def fact(spark, *rows):
    """(ut, year, journal, retracted, country, first, last, reprint, weight, email_id, domain, institutional)"""
    return spark.createDataFrame(
        [(ut, None, year, 1, journal, 1, 1, 0, retracted, 1, first, last, reprint, country, weight, email, domain, inst, 0)
         for ut, year, journal, retracted, country, first, last, reprint, weight, email, domain, inst in rows], FACT_SCHEMA)


UNI, MAIL = (10, "u.example", 1), (11, "m.example", 0)


@pytest.fixture(scope="module")
def small(spark):
    return fact(spark,
                ("p1", 2021, 7, 0, 1, 1, 0, 1, 1.0, *UNI), ("p1", 2021, 7, 0, 1, 0, 1, 0, 1.0, *MAIL),
                ("p2", 2021, 8, 1, 1, 1, 1, 1, 0.5, *MAIL), ("p2", 2021, 8, 1, 2, 1, 1, 1, 0.5, *MAIL),
                ("p3", 2006, 7, 0, 1, 1, 1, 1, 1.0, *UNI), ("p4", 2022, 8, 0, None, 1, 1, 1, 1.0, None, None, None))


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame(LABELS, INPUT_SCHEMAS["code_label"])


def rows(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def test_team_sizes_count_authors_not_countries(small):
    # p2 has one author in two countries; p4 has one author without an address.
    found = rows(comparisons.email_share_by_team_size(small))
    assert found == {"1": (2, 2.0, 0.5, 0.0, 1.0, 0.0), "2-5": (1, 1.0, 1.0, 1.0, 0.0, 0.0)}


def test_gap_between_first_and_last_authors(small, labels):
    found = rows(comparisons.first_last_institutional_gap(small, labels))
    assert found[1] == ("Aland", pytest.approx(2 / 3), 0.0, 0.666667)
    assert found[2] == ("Borduria", 0.0, 0.0, 0.0)


def test_journals_against_the_rate_of_their_cells(small):
    # In country 1 a third of the weight is private (0.5 of 1.5), in country 2 all of it.
    found = rows(comparisons.journal_noninstitutional_excess(small))
    assert found[7] == pytest.approx((1.0, 0.0, 1 / 3, 0.0))
    assert found[8] == pytest.approx((1.0, 1.0, 1 / 6 + 0.5, 1.5))


def test_trend_splits_into_mix_and_habits(small):
    found = rows(comparisons.noninstitutional_trend_decomposition(small))
    # Country 1: weight in the world 1 -> 0.75, private share 0 -> 1/3. Country 2: weight 0 -> 0.25, share 1 in both.
    assert found == {1: pytest.approx((-0.041666667, 0.291666667)), 2: pytest.approx((0.25, 0.0))}
    assert comparisons.noninstitutional_trend_decomposition(small.where("pub_year > 2010")).count() == 0


def test_retraction_odds(spark, small):
    counts = [(1, MAIL, 3.0), (1, UNI, 1.0), (0, MAIL, 2.0), (0, UNI, 4.0)]
    one = fact(spark, *[("p", 2021, 1, retracted, 1, 1, 1, 1, n, *who) for retracted, who, n in counts])
    assert rows(comparisons.retraction_odds_by_email_class(one)) == {
        name: (1, 4.0, pytest.approx(6.0)) for name in comparisons.ADJUSTMENTS}
    # Country 2 has no row that was not retracted, so it says nothing once countries are held equal.
    found = rows(comparisons.retraction_odds_by_email_class(small))
    assert found["none"] == (1, 1.0, None) and found["country"] == (2, 0.5, None)
    assert rows(comparisons.retraction_odds_by_email_class(small.limit(0))) == {
        name: (0, 0.0, None) for name in comparisons.ADJUSTMENTS}


def test_provider_matrix_per_year(spark, small, labels):
    known = spark.createDataFrame([("m.example", 0, "Mail", " china", None, 5)], INPUT_SCHEMAS["domain_validation"])
    named = labels.union(spark.createDataFrame([("country", 9, "China")], labels.schema))
    found = [r.asDict() for r in domains.provider_country_matrix_by_year(small, known, named).collect()]
    assert {(r["pub_year"], r["country"]): r["china"] for r in found} == {(2021, "Aland"): 1.0, (2021, "Borduria"): 1.0}
    assert all(r["france"] is None for r in found)


def test_parts_of_addresses(spark):
    # Made-up addresses, some of them malformed on purpose.
    raw = [" Ann@Mail.x.edu ", "bo@x.edu", "cy@ax.edu", "d@e@x.edu", "@x.edu", None, "eve@a.b.sub.x.edu", "fay@new.example"]
    emails = spark.createDataFrame([(i, e, None, None, None, None, None, None) for i, e in enumerate(raw)],
                                   INPUT_SCHEMAS["email_address"])
    known = spark.createDataFrame([(d, None, None, None, None, None) for d in (" X.edu", "sub.x.edu", "", None)],
                                  INPUT_SCHEMAS["domain_validation"])
    bad = (0, None, None, None, None)
    assert rows(releases.parse_addresses(emails, known)) == {
        0: (1, "Ann", "mail.x.edu", "mail", "x.edu"), 1: (1, "bo", "x.edu", None, "x.edu"),
        2: (1, "cy", "ax.edu", None, None), 3: bad, 4: bad, 5: bad,
        6: (1, "eve", "a.b.sub.x.edu", "a.b", "sub.x.edu"), 7: (1, "fay", "new.example", None, None)}


def test_next_classification_keeps_decisions_and_is_stable(spark):
    emails = spark.createDataFrame([(i, None, None, None, None, d, 1, 1) for i, d in enumerate(
        ["a.edu.zz", "A.edu.zz ", "new.edu.zz", "new.com", "localhost", None])], INPUT_SCHEMAS["email_address"])
    known = spark.createDataFrame([("a.edu.zz", 1, None, None, "edu.zz", 9), ("b.edu.zz", None, "B", "Aland", None, 9)],
                                  INPUT_SCHEMAS["domain_validation"])
    release = releases.next_classification(emails, known)
    assert rows(release) == {
        "a.edu.zz": (1, None, None, "edu.zz", 2, 0), "b.edu.zz": (None, "B", "Aland", None, 0, 0),
        "new.edu.zz": (1, None, None, "edu.zz", 1, 1), "new.com": (None, None, None, None, 1, 1),
        "localhost": (None, None, None, None, 1, 1)}
    again = rows(releases.next_classification(emails, release.drop("is_new")))
    assert again == {name: (*values[:-1], 0) for name, values in rows(release).items()}
