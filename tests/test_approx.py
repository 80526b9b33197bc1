"""Estimates against exact answers over the same tables."""

import math

from scholarmail.operators.reference_sql import reference_sql
from scholarmail.plans import queries
from tests.compare import duck_rows


def _within(est: float, exact: float) -> tuple[bool, bool]:
    err = abs(est - exact)
    return err <= 0.05 * exact, err <= 0.10 * exact + 2


def _check_estimates(got: dict, exact: dict) -> None:
    assert set(got) == set(exact)
    tight = [_within(got[k], exact[k]) for k in exact]
    assert all(loose for _, loose in tight)
    assert sum(t for t, _ in tight) >= 0.95 * len(tight)


def test_distinct_pubs_by_country_year(spark, sf01):
    got = {(r.pub_year, r.country_id): r.est_n_pubs
           for r in queries.approx_distinct_pubs_by_country_year(spark, sf01).collect()}
    exact: dict = {}
    for r in queries.authorship_fact(spark, sf01).where("country_id is not null").collect():
        exact.setdefault((r.pub_year, r.country_id), set()).add(r.ut)
    _check_estimates(got, {k: len(v) for k, v in exact.items()})


def test_distinct_addresses_by_domain(spark, sf01):
    got = {r.domain_name: r.est_n_addresses for r in queries.approx_distinct_addresses_by_domain(spark, sf01).collect()}
    norm = "lower(regexp_replace({}, '^\\s+|\\s+$', '', 'g'))"
    sql = (f"select {norm.format('domain_name')}, count(distinct {norm.format('email')}) from email_address "
           "where domain_name is not null group by 1")
    _, rows = duck_rows(sf01, sql)
    _check_estimates(got, dict(rows))


def test_top_domains_heavy_hitters(spark, sf01):
    got = {r.domain_name: r.est_weight for r in queries.approx_top_domains(spark, sf01).collect()}
    exact: dict = {}
    for r in queries.authorship_fact(spark, sf01).where("domain_name is not null").collect():
        exact[r.domain_name] = exact.get(r.domain_name, 0) + r.weight
    total = sum(exact.values())
    assert len(got) <= 25
    assert all(d in got for d, w in exact.items() if w > 0.02 * total)
    assert not any(exact[d] < 0.005 * total for d in got)
    assert all(abs(got[d] - exact[d]) <= 0.002 * total for d in got)


def test_authors_per_pub_quantiles(spark, sf01):
    got = {r.main_field_id: r for r in queries.authors_per_pub_quantiles(spark, sf01).collect()}
    sel = reference_sql("publication_selection")
    _, rows = duck_rows(sf01, f"with s as ({sel}) select s.main_field_id, (select count(*) from pub_author a "
                              "where a.ut = s.ut) from s")
    per_field: dict = {}
    for field, a in rows:
        per_field.setdefault(field, []).append(a)
    assert set(got) == set(per_field)
    for field, values in per_field.items():
        values.sort()
        row = got[field]
        assert row.n_pubs == len(values) and row.max_authors == values[-1]
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = sum(v < est for v in values) / len(values)
            hi = sum(v <= est for v in values) / len(values)
            assert lo - 0.01 <= q <= hi + 0.01 or math.isclose(q, hi, abs_tol=0.01), (field, q, est)
