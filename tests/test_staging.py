"""Edge cases of the staging operators on hand-made rows."""

import re

from scholarmail.operators.staging import build_stages
from tests.rows import pub, tables


def _by_key(df, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def test_email_classes_student_rule_and_unknown_domains(spark):
    emails = [
        (1, "a@x", "ab1234", "x.edu", None, "X.EDU ", 1, 1),      # 4 digits: not student
        (2, "b@x", "ab12345", "x.edu", None, "x.edu", 1, 1),      # 5 digits: student
        (3, "c@x", "a123456", "x.edu", None, "x.edu", 1, 1),      # 6 digits: student
        (4, "d@x", "12a345", "x.edu", None, "x.edu", 1, 1),       # digits split by a letter
        (5, "e@x", "ab12345", "mail.com", None, "mail.com", 1, 1),  # non-institutional
        (6, "f@x", "ab12345", "odd.org", None, "odd.org", 1, 1),    # not classified
        (7, "g@x", "ab12345", "undecided.org", None, "undecided.org", 1, 1),
        (8, "h@x", None, "x.edu", None, "x.edu", 1, 1),           # NULL username
        (9, "i", None, None, None, None, 0, 0),                  # invalid address
    ]
    validation = [("x.edu", 1, None, None, ".edu", 10), ("mail.com", 0, "Mail", "Aland", None, 5),
                  ("undecided.org", None, None, None, None, 1)]
    st = build_stages(tables(spark, email_address=emails, domain_validation=validation))
    got = _by_key(st.email_classes, "email_id")
    expect = {1: (1, 0), 2: (1, 1), 3: (1, 1), 4: (1, 0), 5: (0, 0), 6: (None, None), 7: (None, None),
              8: (1, 0), 9: (None, None)}
    for eid, (inst, student) in expect.items():
        row = got[(eid,)]
        assert (row["is_institutional_domain"], row["is_student_email"]) == (inst, student), eid
    assert got[(1,)]["domain_name"] == "x.edu"


def test_publication_selection_years_types_flags(spark):
    pubs = [pub("A", 2004), pub("B", 2005, doi=" 10.1/AB "), pub("C", 2024, doc=2, cluster=7), pub("D", 2025),
            pub("E", 2010, doc=3), pub("F", 2010, doi=None)]
    oa = [("B", 2), ("B", 6), ("B", 6), ("C", 2)]
    notices = [(1, "10.1/ab"), (2, "10.1/AB  "), (3, None)]
    clusters = [(7, 3, 0), (7, 2, 1)]
    st = build_stages(tables(spark, publication=pubs, pub_oa_type=oa, retraction_notice=notices,
                             cluster_field=clusters))
    got = _by_key(st.publications, "ut")
    assert sorted(got) == [("B",), ("C",), ("F",)]
    assert got[("B",)]["doi"] == "10.1/ab"
    assert (got[("B",)]["is_gold_oa"], got[("B",)]["is_retracted"]) == (1, 1)
    assert (got[("C",)]["is_gold_oa"], got[("C",)]["main_field_id"]) == (0, 2)
    assert (got[("F",)]["is_retracted"], got[("F",)]["main_field_id"]) == (0, None)


def test_positions_countries_weights_and_fact(spark):
    pubs = [pub("P"), pub("Q"), pub("R")]
    authors = [("P", 1, 10), ("P", 2, None), ("P", 5, 99),   # 5 is last; 99 is no stored address
               ("Q", 2, 10), ("Q", 3, None),                 # no author 1: nobody first
               ("R", 1, None)]                               # single author: first and last
    reprint_links = [("P", 1, 1), ("P", 2, 2), ("P", 2, 2), ("P", 2, 1)]
    reprints = [("P", 1, 3), ("P", 2, None)]   # reprint address 1 in country 3, address 2 without country
    affil_links = [("P", 1, 1), ("P", 1, 2), ("P", 2, 1), ("P", 2, 1), ("P", 9, 1), ("Q", 2, 3)]
    affils = [("P", 1, 1), ("P", 2, 2), ("Q", 3, None)]
    emails = [(10, "a@x.edu", "a", "x.edu", None, "x.edu", 1, 1)]
    validation = [("x.edu", 1, None, None, None, 1)]
    st = build_stages(tables(spark, publication=pubs, pub_author=authors, author_reprint=reprint_links,
                             pub_reprint=reprints, author_affiliation=affil_links, pub_affiliation=affils,
                             email_address=emails, domain_validation=validation))
    pos = _by_key(st.positions, "ut", "author_seq")
    assert len(pos) == 6
    assert [pos[("P", s)]["is_last_author"] for s in (1, 2, 5)] == [0, 0, 1]
    assert pos[("P", 2)]["is_reprint_author"] == 1
    assert all(pos[("Q", s)]["is_first_author"] == 0 for s in (2, 3))
    assert (pos[("R", 1)]["is_first_author"], pos[("R", 1)]["is_last_author"]) == (1, 1)

    weights = _by_key(st.weights, "ut", "author_seq", "country_id")
    # P1: countries {1, 2} from affiliations, 3 from its reprint address -> 1/3 each.
    assert sorted(k[2] for k in weights if k[:2] == ("P", 1)) == [1, 2, 3]
    assert abs(weights[("P", 1, 1)]["weight"] - 1 / 3) < 1e-12
    # P2: country 1 from an affiliation (linked twice) and country 3 from reprint address 1 -> 1/2 each;
    # its reprint address 2 has no country and adds nothing.
    assert sorted(k[2] for k in weights if k[:2] == ("P", 2)) == [1, 3]
    assert weights[("P", 2, 1)]["weight"] == 0.5
    # Author 9 has a country but no author row: kept in weights, absent from the fact.
    assert ("P", 9, 1) in weights
    # Authors without any country get (NULL, 1.0).
    for key in (("P", 5, None), ("Q", 2, None), ("Q", 3, None), ("R", 1, None)):
        assert weights[key]["weight"] == 1.0

    fact = st.fact.collect()
    assert abs(sum(r.weight for r in fact) - 6) < 1e-9
    by = {(r.ut, r.author_seq, r.country_id): r for r in fact}
    assert by[("P", 5, None)].email_id is None          # unknown address id counts as without e-mail
    assert by[("P", 1, 1)].is_institutional_domain == 1
    assert ("P", 9, 1) not in by


def test_only_keys_of_authors_with_an_address_are_shuffled_by_address(spark):
    authors = [("A", 1, 5), ("A", 2, None), ("A", 3, 6), ("A", 4, 5)]      # nobody knows address 6
    emails = [(5, "a@x.edu", "a", "x.edu", None, "x.edu", 1, 1)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = build_stages(tables(spark, publication=[pub("A")], pub_author=authors, email_address=emails)).fact
        plan = fact._jdf.queryExecution().executedPlan().toString()
        by_address = re.findall(r"Exchange hashpartitioning\(\w*email_id#.*\n.*", plan)
        assert by_address and not any("is_last_author" in lines for lines in by_address)
        assert sorted((r.author_seq, r.email_id, r.domain_name) for r in fact.collect()) == [
            (1, 5, "x.edu"), (2, None, None), (3, None, None), (4, 5, "x.edu")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
