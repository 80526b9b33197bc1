"""The operators applied to the tables of a folder: each query takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarmail.llm.collocations import collocations
from scholarmail.llm.importance import importance_sample
from scholarmail.llm.language_id import identify_language, language_profiles
from scholarmail.llm.mixing import WORDS, mix_sources
from scholarmail.llm.near_dedup import near_duplicate_classes
from scholarmail.llm.quality_classifier import score_quality, train_quality
from scholarmail.llm.samples import fold
from scholarmail.llm.segmentation import load_vocabulary, sample_segmentations
from scholarmail.llm.sharding import interleave_shards
from scholarmail.llm.simhash_dedup import simhash_components
from scholarmail.llm.storage import written
from scholarmail.llm.substring_dedup import cut_repeated_passages
from scholarmail.llm.toxicity import score_toxicity, train_toxicity
from scholarmail.llm.vector_search import top_by_inner_product


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from a model trained outside the held-out fold."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = train_quality(docs, _table(spark, folder, "labels"), folds=3, held_out=1)
    return (score_quality(docs, model)
            .select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", "predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, from profiles counted outside the held-out fold."""
    docs = _table(spark, folder, "documents")
    profiles = language_profiles(docs.where(fold("doc_id", 3) != 1))
    return (identify_language(docs.select("doc_id", "text"), profiles)
            .select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Words, removed words and a digest of the words left for every document."""
    cut = cut_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"), width=20)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256)
                      .alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document, named by its smallest doc_id."""
    return near_duplicate_classes(_table(spark, folder, "documents"), threshold=0.8).drop("text_key")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, in 40 shards with equal mixtures of sources."""
    data = F.col("text").cast("binary")
    docs = _table(spark, folder, "documents").select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"))
    return interleave_shards(docs, shards=40).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                                                     "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from every document, and the output shards that they go to."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long")
    docs = written(_table(spark, folder, "documents").select("doc_id", "source", size.alias("size")), "sizes")
    placed = F.flatten(F.transform("pieces", lambda p: F.transform(p["shards"], lambda s: F.struct(s.alias("shard"), p["n"].alias("words")))))
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", placed.alias("placed"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all other vectors."""
    value = F.col("embedding")
    finite = ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = (_table(spark, folder, "embeddings").where(value.isNotNull() & finite)
               .select("vec_id", F.transform(value, lambda x: F.floor(x.cast("double") * 1024)).alias("values")))
    return top_by_inner_product(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, from a model trained outside the held-out fold."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = train_toxicity(docs, _table(spark, folder, "labels"), folds=5, held_out=0)
    return (score_toxicity(docs, model)
            .select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted"))


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two distinct sampled segmentations of every document, one row for each, and whether it decodes to the text."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    samples = sample_segmentations(docs, load_vocabulary(), k=2).select("doc_id", F.explode("samples").alias("s"))
    return samples.select("doc_id", "s.sample", F.size("s.pieces").alias("n_pieces"), "s.log_prob", "s.inclusion", "s.pieces",
                          "s.decodes")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest doc_id that similar fingerprints lead to."""
    found = simhash_components(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best phrases of two and three words in each language."""
    return collocations(_table(spark, folder, "documents"), longest=3, least=10, top=2000)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words are distributed like those of the benchmark."""
    return importance_sample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")
