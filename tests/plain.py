"""The tables of a folder as plain Python rows, and the share measures computed from them one row at a time."""

from __future__ import annotations

from collections import defaultdict
from types import SimpleNamespace

from scholarmail.plans import queries
from scholarmail.plans.fact_store import stored_fact
from scholarmail.sources.tables import Tables


def load(spark, folder: str) -> SimpleNamespace:
    tables = Tables(spark, folder)
    label = {(r.kind, r.code): r.label for r in tables["code_label"].collect()}
    return SimpleNamespace(
        spark=spark, folder=folder, tables=tables, fact=stored_fact(spark, folder).collect(), label=label,
        validation=tables["domain_validation"].collect(), emails=queries.email_domain_classification(spark, folder).collect(),
        person={(r.ut, r.author_seq): r.person_id for r in tables["author_identifier"].collect()})


def key(text):
    return text.strip().lower() if text is not None else None


def grouped(rows, by):
    out = defaultdict(list)
    for r in rows:
        out[by(r)].append(r)
    return out


def weight(rows, keep=lambda r: True) -> float:
    return sum(r.weight for r in rows if keep(r))


def over(a, b):
    return a / b if b else None


def recent(rows):
    return [r for r in rows if 2020 <= r.pub_year <= 2024]


def reprint(r) -> bool:
    return r.is_reprint_author == 1


def emailed(r) -> bool:
    return r.is_reprint_author == 1 and r.email_id is not None


def of_class(value):
    return lambda r: emailed(r) and r.is_institutional_domain == value


def shares(rows) -> list:
    """Institutional, non-institutional and unknown share of reprint authorships with e-mail."""
    return [over(weight(rows, of_class(c)), weight(rows, emailed)) for c in (1, 0, None)]


def leading(rows, field: str, k: int) -> list:
    """The ``k`` values of a field with most reprint authorships, ties to the smaller value."""
    groups = grouped([r for r in rows if getattr(r, field) is not None], lambda r: getattr(r, field))
    return sorted(groups, key=lambda v: (-round(weight(groups[v], reprint), 6), v))[:k]
