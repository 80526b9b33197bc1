"""Normalisation of text keys.

Domain names, DOIs and country names arrive in mixed case and with surrounding blanks. Every comparison on them
goes through ``norm_key``, applied before any ``distinct`` or join, so case variants never multiply rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space (ASCII space, tab, line breaks, form feed) removed by key normalisation.
EDGE_BLANKS = r"^\s+|\s+$"

# A username counts as student-like when it holds this many ASCII digits in a row.
STUDENT_DIGITS = 5


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: str | Column) -> Column:
    return F.regexp_replace(col_of(c), EDGE_BLANKS, "")


def norm_key(c: str | Column) -> Column:
    """Lower case without surrounding white space; NULL stays NULL."""
    return F.lower(strip_blanks(c))


def digit_run_pattern(digits: int = STUDENT_DIGITS) -> str:
    return "[0-9]{%d}" % digits


def label_to_column_name(label: str) -> str:
    """'Biomedical and health sciences' -> 'biomedical_and_health_sciences'."""
    return label.strip().lower().replace(" ", "_")
