"""Reports on persons, misspelled domains and stability against plain Python, row by row."""

import random
from collections import defaultdict
from datetime import datetime, timezone

import numpy as np
import pytest

from scholarmail.operators import misspellings, persons, stability
from scholarmail.plans import queries
from scholarmail.schemas import FACT_SCHEMA, INPUT_SCHEMAS
from tests.compare import assert_same_rows, spark_rows
from tests.plain import emailed, grouped, load, of_class, over, weight


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, spark):
    return load(spark, request.getfixturevalue({"sf0.001": "sf001", "odd": "odd"}[request.param]))


def check(data, name, expected, rel=1e-9):
    columns, got = spark_rows(getattr(queries, name)(data.spark, data.folder))
    assert expected
    assert_same_rows((columns, got), (columns, expected), rel)


def with_person(d, keep=lambda r: True):
    return grouped([r for r in d.fact if keep(r) and d.person.get((r.ut, r.author_seq)) is not None],
                   lambda r: d.person[r.ut, r.author_seq])


def addresses(d):
    """(person, email id, first year, rows, predecessor's first row or None) of every classified address."""
    for person, rows in with_person(d, lambda r: r.is_institutional_domain is not None).items():
        own = {e: (min(r.pub_year for r in g), g) for e, g in grouped(rows, lambda r: r.email_id).items()}
        for e, (year, g) in own.items():
            before = sorted((-y, x) for x, (y, _) in own.items() if y < year)
            yield person, e, year, g, own[before[0][1]][1][0] if before else None


def test_domain_switches(data):
    sums = defaultdict(lambda: [0, 0, 0, 0])
    for _, _, _, g, before in addresses(data):
        new = g[0].is_institutional_domain
        for c in {r.country_id for r in g} - {None}:
            sums[c][0] += 1
            if before:
                old = before.is_institutional_domain
                sums[c][1] += 1
                sums[c][2] += (old, new) == (1, 0)
                sums[c][3] += (old, new) == (0, 1)
    check(data, "domain_switches_between_years", [(c, *s, (s[2] + s[3]) / s[0], s[2] / s[0]) for c, s in sums.items()])


def test_provider_switches(data):
    there, switched = defaultdict(set), defaultdict(set)
    for person, rows in with_person(data, lambda r: r.is_institutional_domain == 0).items():
        for r in rows:
            there[r.country_id, r.pub_year].add(person)
    for person, _, year, g, before in addresses(data):
        if before and g[0].is_institutional_domain == before.is_institutional_domain == 0 and g[0].domain_name != before.domain_name:
            for r in g:
                if r.pub_year == year:
                    switched[r.country_id, year].add(person)
    check(data, "provider_switches_by_country",
          [(*k, len(v), len(switched[k]), len(switched[k]) / len(v)) for k, v in there.items() if k[0] is not None])


def test_years_until_private_provider(data):
    seen = defaultdict(list)
    for rows in with_person(data, lambda r: r.is_institutional_domain is not None).values():
        start, private = min(r.pub_year for r in rows), [r.pub_year for r in rows if r.is_institutional_domain == 0]
        end = min(private) if private else max(r.pub_year for r in rows)
        for c in {r.country_id for r in rows if r.pub_year == start} - {None}:
            seen[c].append((end - start, bool(private)))
    expected = []
    for c, all_ in seen.items():
        stay = 1.0
        for years in sorted({y for y, _ in all_}):
            risk, turned = sum(y >= years for y, _ in all_), sum(p and y == years for y, p in all_)
            stay *= 1 - turned / risk
            expected.append((c, years, risk, turned, stay))
    check(data, "years_until_private_provider", expected)


def holders(d):
    held = defaultdict(set)
    for person, rows in with_person(d, lambda r: r.email_id is not None).items():
        for r in rows:
            held[r.email_id].add(person)
    return held


def test_missing_email_attribution(data):
    held, own = holders(data), with_person(data, lambda r: r.email_id is not None)
    expected = []
    for (ut, seq), g in grouped([r for r in data.fact if r.email_id is None], lambda r: (r.ut, r.author_seq)).items():
        person, year = data.person.get((ut, seq)), g[0].pub_year
        found = min(((abs(r.pub_year - year), r.pub_year, r.email_id, r) for r in own.get(person, []) if len(held[r.email_id]) <= 20),
                    key=lambda x: x[:3], default=None)
        r = found and found[3]
        expected.append((ut, seq, person, *((r.email_id, r.domain_name, r.is_institutional_domain, r.pub_year - year) if r else (None,) * 4)))
    check(data, "missing_email_attribution", expected)


def test_shared_address_networks(data):
    rows, root = with_person(data), {}

    def find(p):
        while root.get(p, p) != p:
            p = root[p]
        return p

    held = {e: p for e, p in holders(data).items() if len(p) <= 20}
    for tied in held.values():
        for p in tied:
            low, high = sorted((find(p), find(min(tied))))
            root[high] = low
    expected = []
    for network, members in grouped(rows, find).items():
        if len(members) > 1:
            own = [r for p in members for r in rows[p]]
            expected.append((network, len(members), len({r.email_id for r in own if r.email_id in held}), len({r.ut for r in own}),
                             len({r.ut for r in own if r.is_retracted == 1})))
    check(data, "shared_address_networks", expected)


def test_networks_leave_out_office_addresses(spark):
    held = [(p, 1) for p in range(30)] + [(0, 2), (5, 2), (5, 3), (9, 3), (9, None), (20, 4)]
    rows = spark.createDataFrame(held, "person_id long, email_id long")
    assert sorted(map(tuple, persons.person_networks(rows).collect())) == [(0, 0), (5, 0), (9, 0)]
    assert persons.person_networks(rows.limit(0)).count() == 0


def test_release_comparison(data):
    loaded = {r.ut: r.load_time for r in data.tables["publication"].collect()}
    cut = datetime(2024, 1, 1)
    groups = grouped([r for r in data.fact if emailed(r)], lambda r: ("pub_year", r.pub_year))
    for name, field in [("all", None), *stability.DIMENSIONS.items()]:
        groups |= grouped([r for r in data.fact if emailed(r) and 2020 <= r.pub_year <= 2024], lambda r: (name, getattr(r, field) if field else None))
    expected = []
    for k, g in groups.items():
        old = [r for r in g if loaded[r.ut] <= cut]
        for name, c in (("institutional", 1), ("noninstitutional", 0), ("unknown", None)):
            a, b = over(weight(old, of_class(c)), weight(old)), weight(g, of_class(c)) / weight(g)
            expected.append((*k, name, weight(old), weight(g), a, b, None if a is None else round(b - a, 9)))
    check(data, "release_comparison", expected, rel=1e-7)


def test_stability_intervals_match_real_draws(spark):
    rng, rows = random.Random(1), []
    for i in range(150):
        for seq in range(rng.randint(1, 3)):
            rows.append((f"p{i}", None, 2021, i % 2, 1, 1, 1, 0, 0, seq, 0, 0, 1, 7 if i == 3 else 8, rng.choice([0.5, 1.0]), 5, "d", rng.choice([1, 0, None]), 0))
    fact = spark.createDataFrame(rows, FACT_SCHEMA)
    found = {(r.dimension, r.code, r.email_class): r for r in stability.share_stability_intervals(fact, seed=3).collect()}
    assert found == {(r.dimension, r.code, r.email_class): r for r in stability.share_stability_intervals(fact.repartition(5), seed=3).collect()}
    draws = np.random.default_rng(2).multinomial(150, [1 / 150] * 150, size=20000)
    for group in (("all", None), ("main_field", 1), ("country", 7)):
        own = [r for r in rows if group[1] in (None, r[3] if group[0] == "main_field" else r[13])]
        total = draws @ np.array([sum(r[14] for r in own if r[0] == f"p{i}") for i in range(150)])
        part = draws @ np.array([sum(r[14] for r in own if r[0] == f"p{i}" and r[17] == 1) for i in range(150)])
        low, high = np.quantile(part[total > 0] / total[total > 0], [[0.01, 0.04], [0.96, 0.99]])
        got = found[*group, "institutional"]
        assert low[0] - 1e-9 <= got.lower <= low[1] + 1e-9 and high[0] - 1e-9 <= got.upper <= high[1] + 1e-9
        assert got.n_pubs == len({r[0] for r in own})
        assert got.share == pytest.approx(sum(r[14] for r in own if r[17] == 1) / sum(r[14] for r in own))


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, start=1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspelled_domains(spark):
    rng = random.Random(5)
    known = ["gmail.ex", "mail.ex", "uni-a.ex", "uni-b.ex", "é.ex", "a"]
    unknown = ["gamil.ex", "ml.ex", "", "b", "e.ex", "xy"] + ["".join(rng.choices("gmail.exu-", k=rng.randint(5, 9))) for _ in range(150)]
    emails = [(i, "x", "x", d, None, f" {d.upper()}" if i % 2 else d, 1, 1) for i, d in enumerate(unknown + unknown[:3] + ["gmail.ex"])]
    validation = [(d, i % 2 if i else None, None, None, None, i // 2) for i, d in enumerate(known)]
    got = misspellings.misspelled_domains(spark.createDataFrame(emails, INPUT_SCHEMAS["email_address"]),
                                          spark.createDataFrame(validation, INPUT_SCHEMAS["domain_validation"]))
    expected = []
    for d in set(unknown) - {"", *known}:
        best = min((distance(d, v[0]), -v[5], v[0].encode(), v) for v in validation)
        if best[0] <= 2:
            expected.append((d, best[3][0], best[0], best[3][1], (unknown + unknown[:3]).count(d)))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected))
    assert ("gamil.ex", "gmail.ex", 2, None, 2) in expected
