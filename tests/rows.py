"""Small hand-made input tables for unit tests (all values invented for the tests)."""

from __future__ import annotations

from datetime import datetime, timezone

from scholarmail.schemas import INPUT_SCHEMAS
from scholarmail.sources.tables import Tables

T0 = datetime(2021, 1, 1, tzinfo=timezone.utc)


def tables(spark, **rows) -> Tables:
    """Tables built from lists of tuples; tables not given are empty."""
    frames = {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in INPUT_SCHEMAS.items()}
    return Tables.of(spark, frames)


def pub(ut, year=2021, doc=1, doi=None, cluster=None, lang=None, publisher=None, loaded=T0):
    return (ut, doi, year, 1, lang, doc, publisher, cluster, loaded)


LABELS = [("country", 1, "Aland"), ("country", 2, "Borduria"), ("country", 3, "Carpania"),
          ("main_field", 1, "Biomedical and health sciences"), ("main_field", 2, "Life and earth sciences"),
          ("main_field", 3, "Mathematics and computer science"),
          ("main_field", 4, "Physical sciences and engineering"), ("main_field", 5, "Social sciences and humanities")]
