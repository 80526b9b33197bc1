"""Declared schemas of the input tables and of the fact table.

Inputs are read with these column names and types; a missing column or another type is a load error rather than a
silent NULL column.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, I, L = T.StringType(), T.IntegerType(), T.LongType()

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "publication": _schema(
        ("ut", S), ("doi", S), ("pub_year", I), ("source_id", L), ("primary_language_id", I), ("doc_type_id", I),
        ("publisher_unified_id", I), ("micro_cluster_id", I), ("load_time", T.TimestampType())),
    "pub_oa_type": _schema(("ut", S), ("open_access_type_id", I)),
    "retraction_notice": _schema(("notice_id", L), ("originalpaperdoi", S)),
    "pub_author": _schema(("ut", S), ("author_seq", I), ("email_id", L)),
    "author_reprint": _schema(("ut", S), ("author_seq", I), ("reprint_seq", I)),
    "author_affiliation": _schema(("ut", S), ("author_seq", I), ("affiliation_seq", I)),
    "pub_affiliation": _schema(("ut", S), ("affiliation_seq", I), ("country_id", I)),
    "pub_reprint": _schema(("ut", S), ("reprint_seq", I), ("country_id", I)),
    "email_address": _schema(
        ("email_id", L), ("email", S), ("username", S), ("full_domain", S), ("subdomain", S), ("domain_name", S),
        ("has_valid_format", I), ("has_matched_suffix", I)),
    "domain_validation": _schema(
        ("domain_name", S), ("is_institutional_domain_name_after_validation", I), ("company", S),
        ("company_lowest_level_country", S), ("edu_suffix", S), ("n_emails", L)),
    "cluster_field": _schema(("micro_cluster_id", I), ("main_field_id", I), ("is_primary_main_field", I)),
    "code_label": _schema(("kind", S), ("code", I), ("label", S)),
    "author_identifier": _schema(("ut", S), ("author_seq", I), ("person_id", L)),
}

# The tables every release must have. Only the reports on persons read author_identifier.
TABLE_NAMES: tuple[str, ...] = tuple(name for name in INPUT_SCHEMAS if name != "author_identifier")

PUBLICATION_SELECTION_SCHEMA = _schema(
    ("ut", S), ("doi", S), ("pub_year", I), ("main_field_id", I), ("source_id", L), ("publisher_unified_id", I),
    ("primary_language_id", I), ("is_gold_oa", I), ("is_retracted", I))

FACT_SCHEMA = T.StructType(PUBLICATION_SELECTION_SCHEMA.fields + _schema(
    ("author_seq", I), ("is_first_author", I), ("is_last_author", I), ("is_reprint_author", I), ("country_id", I),
    ("weight", T.DoubleType()), ("email_id", L), ("domain_name", S), ("is_institutional_domain", I),
    ("is_student_email", I)).fields)

FACT_COLUMNS: tuple[str, ...] = tuple(f.name for f in FACT_SCHEMA.fields)
