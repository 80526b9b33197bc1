"""Keeping a stored fact current without rebuilding it.

Both jobs overwrite only the stored partitions that hold changed rows, and running one again with the same arguments
gives the same table.

* ``upsert_fact`` - publications loaded (or reloaded) after a cut time: their old rows, and rows of publications no
  longer selected, are deleted; the fact rows of the new loads are inserted.
* ``reclassify_fact`` - a new release of the domain classification: fact rows whose address changed class since the
  release before get the new class and student flag. Each release of the address classes is stored as a partition.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarmail.operators.joins import null_safe_left_join
from scholarmail.operators.staging import build_stages, classify_emails, selected_keys
from scholarmail.plans.fact_store import (DEFAULT_SLICES, in_partitions, overwrite_fact, partitions_of, sliced,
                                          sliced_fact)
from scholarmail.sources.intermediate import written
from scholarmail.sources.partitions import overwrite_partition
from scholarmail.sources.tables import Tables


def upsert_fact(tables: Tables, fact_root: str, cut: datetime, slices: int = DEFAULT_SLICES) -> datetime:
    """Bring the fact at ``fact_root`` (built from publications loaded up to ``cut``) up to date with ``tables``.

    Returns the newest load time it now covers: the ``cut`` of the next call.
    """
    publication = tables["publication"]
    loaded_after = publication.where(F.col("load_time") > F.lit(cut))
    new_rows = written(sliced(build_stages(tables.replace(publication=loaded_after)).fact, slices), "new_fact_rows")

    stored = sliced_fact(tables.spark, fact_root)
    keys = stored.select("ut", "pub_year", "slice").distinct()
    gone = written(keys.join(selected_keys(publication), "ut", "left_anti")
                   .unionByName(keys.join(loaded_after.select("ut"), "ut", "left_semi")), "outdated_publications")
    parts = partitions_of(gone, new_rows)
    kept = in_partitions(stored, parts).join(gone.select("ut"), "ut", "left_anti")
    overwrite_fact(kept.unionByName(new_rows), fact_root, parts)
    return publication.agg(F.max("load_time")).first()[0] or cut


def store_classes(classes: DataFrame, classes_root: str, release: str) -> None:
    """Store the address classes of one release of the domain classification."""
    overwrite_partition(classes, classes_root, "release", release)


def reclassify_fact(tables: Tables, fact_root: str, classes_root: str, previous: str, release: str) -> None:
    """Bring the fact from the address classes of release ``previous`` to the classification in ``tables``, and store
    its address classes as ``release``.

    Only addresses whose class or student flag changed are looked up in the fact, and partitions that have the new values
    already, as after an earlier call, are left alone.
    """
    new = classify_emails(tables["email_address"], tables["domain_validation"])
    old = (tables.spark.read.schema(new.withColumn("release", F.lit(release)).schema).parquet(classes_root)
           .where(F.col("release") == previous))
    changed = written(
        new.alias("n").join(old.alias("o"), "email_id", "left")
        .where(~F.col("n.is_institutional_domain").eqNullSafe(F.col("o.is_institutional_domain"))
               | ~F.col("n.is_student_email").eqNullSafe(F.col("o.is_student_email")))
        .select(F.col("email_id").alias("changed_email_id"), F.col("n.is_institutional_domain").alias("new_inst"),
                F.col("n.is_student_email").alias("new_student"), F.lit(True).alias("changed")), "changed_addresses")
    fact = sliced_fact(tables.spark, fact_root)
    outdated = fact.join(changed, fact.email_id == changed.changed_email_id).where(
        ~F.col("is_institutional_domain").eqNullSafe(F.col("new_inst")) | ~F.col("is_student_email").eqNullSafe(F.col("new_student")))
    parts = partitions_of(outdated)
    rows = null_safe_left_join(in_partitions(fact, parts), changed, "email_id", salt=["ut", "author_seq"],
                               right_key="changed_email_id")
    patched = {"is_institutional_domain": "new_inst", "is_student_email": "new_student"}
    updated = rows.select(*[F.when(F.col("changed"), F.col(patched[c])).otherwise(F.col(c)).alias(c) if c in patched
                            else F.col(c) for c in fact.columns])
    overwrite_fact(updated, fact_root, parts)
    store_classes(new, classes_root, release)
