"""Every report over the fact against the same figure computed in plain Python, row by row."""

from collections import Counter, defaultdict

import pytest

from scholarmail.operators.domains import DEFAULT_COUNTRY, PROVIDER_COUNTRIES
from scholarmail.operators.reports import MAIN_FIELDS
from scholarmail.plans import queries
from tests.compare import assert_same_rows, spark_rows
from tests.plain import (emailed, grouped, key, leading, load, of_class, over, recent, reprint, shares, weight)

PRIVATE = of_class(0)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, spark):
    return load(spark, request.getfixturevalue({"sf0.001": "sf001", "odd": "odd"}[request.param]))


def fact_rows(d):
    pubs = {r.ut: tuple(r) for r in queries.publication_selection(d.spark, d.folder).collect()}
    countries = grouped(queries.author_countries(d.spark, d.folder).collect(), lambda r: (r.ut, r.author_seq))
    emails = {r.email_id: (r.email_id, r.domain_name, r.is_institutional_domain, r.is_student_email) for r in d.emails}
    for a in queries.author_positions(d.spark, d.folder).collect():
        own = [r.country_id for r in countries.get((a.ut, a.author_seq), [])]
        for country in own or [None]:
            yield (*pubs[a.ut], a.author_seq, a.is_first_author, a.is_last_author, a.is_reprint_author, country,
                   1 / max(len(own), 1), *emails.get(a.email_id, (None,) * 4))


def weights(d):
    countries = grouped(queries.author_countries(d.spark, d.folder).collect(), lambda r: (r.ut, r.author_seq))
    authors = {(r.ut, r.author_seq) for r in queries.author_positions(d.spark, d.folder).collect()}
    return [(*a, r.country_id, 1 / len(g)) for a, g in countries.items() for r in g] + [(*a, None, 1.0) for a in authors - set(countries)]


def weight_total(d):
    rows, authors = weights(d), queries.author_positions(d.spark, d.folder).count()
    total = sum(r[3] for r in rows)
    return [(len(rows), total, authors, abs(total - authors) <= 1e-6 * max(authors, 1))]


def yearly(d):
    for year, g in grouped(d.fact, lambda r: r.pub_year).items():
        n, known = len({r.ut for r in g}), weight(g, lambda r: r.email_id is not None)
        ends = [[r for r in g if getattr(r, f) == 1] for f in ("is_first_author", "is_last_author", "is_reprint_author")]
        yield (year, weight(g) / n, weight(g, reprint) / n, known / n, over(known, weight(g)),
               *[over(weight(e, lambda r: r.email_id is not None), weight(e)) for e in ends], *shares(g))


def by_flag(d, flag, yes, no):
    return [(yes if v else no, *shares(g)) for v, g in grouped(recent(d.fact), lambda r: getattr(r, flag)).items()]


def by_field_and_flag(d, flag, wanted):
    groups = {d.label.get(("main_field", v)): g for v, g in grouped(recent(d.fact), lambda r: r.main_field_id).items()}
    return [(name, *split(g, flag, wanted)) for name, g in [*groups.items(), ("All", recent(d.fact))]]


def split(rows, flag, wanted):
    return [over(weight(rows, lambda r: wanted(r) and getattr(r, flag) == v), weight(rows, lambda r: emailed(r) and getattr(r, flag) == v))
            for v in (1, 0)]


def leaders(d, field, kind, k, labelled=False):
    groups = grouped(recent(d.fact), lambda r: getattr(r, field))
    rows = [(v, d.label.get((kind, v)), *shares(groups[v])) for v in leading(recent(d.fact), field, k)]
    return [r for r in rows if r[1] or not labelled]


def countries_by_field(d):
    for c in leading(recent(d.fact), "country_id", 25):
        own = [r for r in recent(d.fact) if r.country_id == c]
        if ("country", c) in d.label:
            yield (d.label["country", c], shares(own)[0],
                   *[shares([r for r in own if d.label.get(("main_field", r.main_field_id)) == f])[0] for f in MAIN_FIELDS])


def retracted_by_country(d):
    groups = grouped(recent(d.fact), lambda r: r.country_id)
    rows = [(c, d.label.get(("country", c)), groups[c]) for c in leading(recent(d.fact), "country_id", 25)]
    return [(c, name, *split(g, "is_retracted", PRIVATE)) for c, name, g in [*rows, (None, "All", recent(d.fact))]]


def statistics(d):
    rows = recent(d.fact)
    known, reprints, t = weight(rows, lambda r: r.email_id is not None), weight(rows, reprint), weight(rows, emailed)
    return [(len({r.ut for r in rows}), weight(rows), known, over(known, weight(rows)), reprints, t, over(t, reprints),
             *[weight(rows, of_class(c)) for c in (1, 0, None)], *shares(rows))]


def students(d):
    rows = [r for r in recent(d.fact) if of_class(1)(r)]
    return [("Retracted" if v else "Non-retracted", *[over(weight(g, lambda r: r.is_student_email == s), weight(g)) for s in (1, 0)])
            for v, g in grouped(rows, lambda r: r.is_retracted).items()]


def positions_by_country(d):
    for c, g in grouped(recent(d.fact), lambda r: r.country_id).items():
        if c is not None:
            held = [(f, lambda r, f=f: getattr(r, f) == 1) for f in ("is_first_author", "is_last_author", "is_reprint_author")]
            yield (c, weight(g), *[over(weight(g, lambda r: is_(r) and r.email_id is not None), weight(g, is_)) for _, is_ in held])


def trend(d, field, with_null):
    for (year, v), g in grouped(d.fact, lambda r: (r.pub_year, getattr(r, field))).items():
        if v is not None or with_null:
            yield year, v, weight(g, reprint), over(weight(g, emailed), weight(g, reprint)), *shares(g)


def provider_countries(d):
    names = {}
    for (kind, _), label in sorted(d.label.items(), key=lambda x: x[1], reverse=True):
        if kind == "country":
            names[key(label)] = label
    return {key(r.domain_name): names.get(key(r.company_lowest_level_country), key(r.company_lowest_level_country)) for r in d.validation}


def private_by(d, *parts):
    """Private reprint authorships of the top countries, summed by author country, provider country or both."""
    providers, top, sums = provider_countries(d), set(leading(recent(d.fact), "country_id", 25)), defaultdict(float)
    for r in recent(d.fact):
        name = d.label.get(("country", r.country_id))
        if PRIVATE(r) and r.country_id in top and (name or "author" not in parts):
            sums[tuple({"author": name, "provider": providers[r.domain_name]}[p] for p in parts)] += r.weight
    return [(*k, v) for k, v in sums.items()]


def provider_matrix(d):
    total, pairs = dict(private_by(d, "author")), {(a, p): n for a, p, n in private_by(d, "author", "provider")}
    return [(a, *[over(pairs[a, p], total[a]) if (a, p) in pairs else None for p in PROVIDER_COUNTRIES])
            for a in total if any(x == a and p for x, p in pairs)]


def top_domains(d, country=None):
    rows = [r for r in recent(d.fact) if PRIVATE(r) and country in (None, d.label.get(("country", r.country_id)))]
    company = {key(r.domain_name): r.company.replace('"', "") + f" ({r.company_lowest_level_country})"
               for r in d.validation if r.company is not None and r.company_lowest_level_country is not None}
    return [(v, company.get(v), weight([r for r in rows if r.domain_name == v])) for v in leading(rows, "domain_name", 25)]


def private_domains(d):
    for name, g in grouped([r for r in d.fact if PRIVATE(r)], lambda r: r.domain_name).items():
        top = leading(g, "country_id", 1)
        if top:
            yield name, weight(g), d.label.get(("country", top[0])), weight(g, lambda r: r.country_id == top[0])


def domain_years(d):
    rows = [r for r in d.fact if PRIVATE(r)]
    years = {y: weight(g) for y, g in grouped(rows, lambda r: r.pub_year).items()}
    return [(y, v, weight(g), weight(g) / years[y]) for (y, v), g in grouped(rows, lambda r: (r.pub_year, r.domain_name)).items()]


def backlog(d):
    known, used = {key(r.domain_name) for r in d.validation}, grouped(d.fact, lambda r: r.domain_name)
    found = Counter(r.domain_name for r in d.emails if r.domain_name is not None and r.domain_name not in known)
    return [(v, n, weight(used.get(v, []), reprint)) for v, n in found.items()]


def domain_profile(d):
    used = grouped(d.fact, lambda r: r.domain_name)
    for v, g in grouped([r for r in d.emails if r.domain_name is not None], lambda r: r.domain_name).items():
        yield v, g[0].is_institutional_domain, len(g), sum(r.is_student_email == 1 for r in g), weight(used.get(v, [])), len({r.ut for r in used.get(v, [])})


def coverage(d):
    """Counted over all pairs of an address row and a classified row of one publication, made one by one."""
    known, pairs, both = {key(r.domain_name) for r in d.validation}, 0, 0
    for g in grouped(d.fact, lambda r: r.ut).values():
        classified = [r for r in g if r.domain_name in known]
        for r in g:
            for other in classified or [None]:
                pairs += r.email_id is not None
                both += r.email_id is not None and other is not None
    return [(pairs, both, over(both, pairs))]


def coverage_of_publications(d):
    known, pubs = {key(r.domain_name) for r in d.validation}, grouped([r for r in d.fact if r.email_id is not None], lambda r: r.ut)
    n = sum(any(r.domain_name in known for r in g) for g in pubs.values())
    return [(len(pubs), n, over(n, len(pubs)))]


def outcome(d):
    flags = Counter(r.is_institutional_domain_name_after_validation for r in d.validation)
    open_ = sum(r.n_emails for r in d.validation if r.is_institutional_domain_name_after_validation is None)
    return [(len(d.validation), flags[1], flags[0], flags[None], over(flags[None], len(d.validation)),
             over(open_, sum(r.n_emails for r in d.validation)))]


def assigned(d):
    n = sum(r.is_institutional_domain is not None for r in d.emails)
    return [(len(d.emails), n, over(n, len(d.emails)))]


def totals(d):
    n = len({(r.ut, r.author_seq) for r in d.fact})
    return [(len(d.fact), float(n), n, True)]


EXPECTED = {
    "authorship_fact": fact_rows, "check_fact_total": totals, "check_weight_total": weight_total,
    "author_country_weights": weights, "yearly_report": yearly,
    "author_country_email_export": lambda d: [(r.ut, r.email_id, r.domain_name) for r in d.fact],
    "field_shares": lambda d: [(v, d.label.get(("main_field", v)), *shares(g)) for v, g in grouped(recent(d.fact), lambda r: r.main_field_id).items()],
    "gold_oa_shares": lambda d: by_flag(d, "is_gold_oa", "Gold open access", "Non-gold open access"),
    "retracted_shares": lambda d: by_flag(d, "is_retracted", "Retracted", "Non-retracted"),
    "retracted_by_field": lambda d: by_field_and_flag(d, "is_retracted", PRIVATE),
    "gold_oa_by_field": lambda d: by_field_and_flag(d, "is_gold_oa", of_class(1)),
    "top_country_shares": lambda d: leaders(d, "country_id", "country", 25, labelled=True),
    "top_language_shares": lambda d: leaders(d, "primary_language_id", "language", 10),
    "top_publisher_shares": lambda d: leaders(d, "publisher_unified_id", "publisher", 20),
    "country_field_institutional": countries_by_field, "retracted_by_country": retracted_by_country,
    "overall_statistics": statistics, "student_email_shares": students, "email_rates_by_position_country": positions_by_country,
    "country_year_shares": lambda d: trend(d, "country_id", False), "field_year_shares": lambda d: trend(d, "main_field_id", True),
    "noninst_by_author_country": lambda d: private_by(d, "author"), "noninst_by_provider_country": lambda d: private_by(d, "provider"),
    "noninst_by_country_pair": lambda d: private_by(d, "author", "provider"), "provider_country_matrix": provider_matrix,
    "top_noninstitutional_domains": top_domains, "top_noninstitutional_domains_in_country": lambda d: top_domains(d, DEFAULT_COUNTRY),
    "noninstitutional_domains": private_domains, "noninst_domain_year_shares": domain_years,
    "unclassified_domain_backlog": backlog, "domain_email_profile": domain_profile, "validation_coverage": coverage,
    "validation_coverage_distinct_pubs": coverage_of_publications, "validation_outcome": outcome, "assigned_email_share": assigned,
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_report(data, name):
    columns, got = spark_rows(getattr(queries, name)(data.spark, data.folder))
    assert_same_rows((columns, got), (columns, [tuple(r) for r in EXPECTED[name](data)]), rel=1e-7)
