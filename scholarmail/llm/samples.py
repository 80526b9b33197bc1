"""Labelled documents for training: a bounded, repeatable sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str | Column, n: int) -> Column:
    """Fold 0..n-1 of a document, from the CRC-32 of its id as text."""
    col = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(col.cast("string"), F.lit("")).cast("binary")) % n


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int,
                    per_class: int) -> DataFrame:
    """(text, label) of at most ``per_class`` documents with each label, none of them from the held-out fold.

    The ids are picked by hash order from the labels alone, so at most ``2 * per_class`` ids are broadcast and the
    texts are read once. Null ids and labels are left out; an id labelled twice keeps its larger label, and an id with
    several rows counts once, with the first of its texts in order.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & (fold("doc_id", folds) != held_out))
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("_label")))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    picked = (known.where("_label = 1").orderBy(*order).limit(per_class)
              .unionByName(known.where("_label = 0").orderBy(*order).limit(per_class)))
    return (docs.select("doc_id", "text").where("text is not null").join(F.broadcast(picked), "doc_id")
            .groupBy("doc_id", "_label").agg(F.min("text").alias("text")).select("doc_id", "text", "_label"))
