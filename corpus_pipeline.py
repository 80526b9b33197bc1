"""From raw documents to a tokenised training mix.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder), where ``docs`` is what the step before it kept and
``folder`` holds the other input tables, and returns a DataFrame. ``run`` writes the result of every step as Parquet in
the shared folder of the session and hands it to the next, so a lost executor never costs more than one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarmail.llm.mixing import mixed_documents
from scholarmail.llm.near_dedup import drop_near_duplicates
from scholarmail.llm.quality_classifier import keep_good, train_quality
from scholarmail.llm.segmentation import load_vocabulary, sample_segmentations
from scholarmail.llm.storage import written
from scholarmail.llm.substring_dedup import drop_repeated_passages


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return keep_good(docs, train_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest doc_id.

    Documents without words and rows with a null doc_id stay. Repeated rows of the document that stays all stay."""
    return drop_near_duplicates(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that already occurred in an earlier one."""
    return drop_repeated_passages(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for.

    A null source is a source of its own, repeated rows count one by one, and documents without words are left out."""
    return mixed_documents(docs)


def segmented(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, source and two distinct sampled segmentations of each text: one for odd and one for even epochs of training.

    A text with a single segmentation has null for the second. Null ids and repeated rows stay; a null text
    is segmented as an empty one."""
    sampled = sample_segmentations(docs.select("doc_id", "source", "text"), load_vocabulary(), k=2)
    return sampled.select("doc_id", "source", F.col("samples")[0]["pieces"].alias("pieces"),
                          F.get("samples", F.lit(1))["pieces"].alias("other_pieces"))


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("repeated_passages", without_repeated_passages),
    ("source_mix", mixed_sources),
    ("segmentation", segmented),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
