"""Learning from classified domains whether a registered e-mail domain is institutional.

Features of a domain (all computed with Spark):

* its name split into labels at dots and hyphens (``ac``, ``uni``, ``mail``, ``com`` ...) and its character
  trigrams, hashed into sparse vectors;
* statistics of the addresses on it, aggregated from ``email_address``: number of addresses (log), share of
  student-like usernames (five digits in a row), mean username length, share of usernames with a dot or underscore.

A class-weighted logistic regression (classes are very unequal: most classified domains are institutional) is
trained on the decided domains of the classification; it predicts a class for registered domains the
classification does not cover. Training is distributed (Spark ML aggregates gradients over partitions).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarmail.functions.text import digit_run_pattern, norm_key
from scholarmail.session import new_run_id, work_folder

NAME_FEATURES = 1 << 12
TRIGRAM_FEATURES = 1 << 14
HOLDOUT_SHARE = 0.2
NUMERIC = ("log_addresses", "student_share", "mean_username_length", "separator_share")


def address_profiles(email_address: DataFrame) -> DataFrame:
    """Per normalised registered domain: statistics of the usernames of its addresses."""
    user = F.coalesce(F.col("username"), F.lit(""))
    return (email_address.where(F.col("domain_name").isNotNull())
            .groupBy(norm_key("domain_name").alias("domain_name"))
            .agg(F.log1p(F.count(F.lit(1)).cast("double")).alias("log_addresses"),
                 F.avg(user.rlike(digit_run_pattern()).cast("double")).alias("student_share"),
                 F.avg(F.length(user).cast("double")).alias("mean_username_length"),
                 F.avg(user.rlike(r"[._]").cast("double")).alias("separator_share"),
                 F.count(F.lit(1)).alias("n_email_addresses")))


def domain_features(domains: DataFrame, profiles: DataFrame) -> DataFrame:
    """``domains`` (domain_name, ...) with the address statistics; domains without addresses get zeros."""
    out = domains.join(profiles, "domain_name", "left")
    return out.fillna(0.0, subset=list(NUMERIC)).fillna(0, subset=["n_email_addresses"])


def _pipeline() -> Pipeline:
    labels = RegexTokenizer(inputCol="domain_name", outputCol="labels", pattern=r"[.\-]")
    chars = RegexTokenizer(inputCol="domain_name", outputCol="chars", pattern=".", gaps=False, minTokenLength=1)
    trigrams = NGram(n=3, inputCol="chars", outputCol="trigrams")
    label_tf = HashingTF(inputCol="labels", outputCol="label_vec", numFeatures=NAME_FEATURES)
    trigram_tf = HashingTF(inputCol="trigrams", outputCol="trigram_vec", numFeatures=TRIGRAM_FEATURES)
    assemble = VectorAssembler(inputCols=["label_vec", "trigram_vec", *NUMERIC], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", weightCol="class_weight", maxIter=100,
                               regParam=0.01)
    return Pipeline(stages=[labels, chars, trigrams, label_tf, trigram_tf, assemble, model])


def labelled_domains(domain_validation: DataFrame, profiles: DataFrame) -> DataFrame:
    """Decided domains of the classification with label, a class weight balancing the two classes and a stable
    hold-out flag (hash of the name)."""
    decided = (domain_validation.where(F.col("is_institutional_domain_name_after_validation").isNotNull())
               .select(norm_key("domain_name").alias("domain_name"),
                       F.col("is_institutional_domain_name_after_validation").cast("double").alias("label")))
    counts = decided.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    # Two rows, one per class (a fixed-size side); weights average 1 so the regularisation keeps its scale.
    total = F.sum("n").over(Window.partitionBy())
    weights = F.broadcast(counts.select("label", (total / (F.lit(2.0) * F.col("n"))).alias("class_weight")))
    holdout = (F.pmod(F.xxhash64("domain_name"), F.lit(1000)) < int(HOLDOUT_SHARE * 1000)).alias("is_holdout")
    return domain_features(decided.join(weights, "label").withColumn("is_holdout", holdout), profiles)


@dataclass(frozen=True)
class ClassifierResult:
    model: PipelineModel
    auc: float
    balanced_accuracy: float
    accuracy: float
    majority_accuracy: float


def area_under_roc(scored: DataFrame, score: str, label: str = "label", bins: int = 1_000_000) -> float:
    """Area under the ROC curve of ``score`` (higher means class 1) against the 0/1 ``label``.

    Scores are cut into ``bins`` equal steps of [0, 1] first, so the running sum over sorted scores reads at most
    that many rows whatever the number of scored domains; equal bins count half, as ties do.
    """
    per_bin = (scored.groupBy(F.floor(F.col(score) * bins).alias("bin"))
               .agg(F.sum(F.col(label)).alias("pos"), F.sum(1 - F.col(label)).alias("neg")))
    below = F.coalesce(F.sum("neg").over(Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)),
                       F.lit(0.0))
    row = (per_bin.select((F.col("pos") * (below + F.col("neg") / 2)).alias("won"), "pos", "neg")
           .agg(F.sum("won").alias("won"), F.sum("pos").alias("p"), F.sum("neg").alias("n")).first())
    if not row.p or not row.n:
        return float("nan")
    return float(row.won) / (float(row.p) * float(row.n))


def _scores(predictions: DataFrame) -> tuple[float, float, float]:
    auc = area_under_roc(predictions.withColumn("score", vector_to_array("probability")[1]), "score")
    row = predictions.agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"),
        F.avg(F.when(F.col("label") == 1, (F.col("prediction") == 1).cast("double"))).alias("tpr"),
        F.avg(F.when(F.col("label") == 0, (F.col("prediction") == 0).cast("double"))).alias("tnr")).first()
    return auc, ((row.tpr or 0.0) + (row.tnr or 0.0)) / 2, row.acc


def _stored(model: PipelineModel, spark) -> PipelineModel:
    """Writes the fitted model to the shared work folder and reads it back.

    The stored copy survives the loss of the driver's memory, and unlike the fitted object it carries no training
    summary, which holds the session and could not be shipped to executors once the session has observed metrics.
    """
    path = work_folder(spark, "domain-classifier", new_run_id())
    model.write().save(path)
    return PipelineModel.load(path)


def train_domain_classifier(email_address: DataFrame, domain_validation: DataFrame) -> ClassifierResult:
    """Fit on the training part of the decided domains and score on the held-out part."""
    data = labelled_domains(domain_validation, address_profiles(email_address))
    model = _stored(_pipeline().fit(data.where(~F.col("is_holdout"))), email_address.sparkSession)
    held_out = model.transform(data.where(F.col("is_holdout")))
    auc, balanced, acc = _scores(held_out)
    majority = held_out.agg(F.avg("label").alias("p")).first().p or 0.0
    return ClassifierResult(model, auc, balanced, acc, max(majority, 1 - majority))


def domain_institution_classifier(email_address: DataFrame, domain_validation: DataFrame,
                                  model: PipelineModel | None = None) -> DataFrame:
    """Predicted class of registered domains used by addresses but absent from the classification."""
    model = model or train_domain_classifier(email_address, domain_validation).model
    profiles = address_profiles(email_address)
    covered = domain_validation.select(norm_key("domain_name").alias("domain_name"))
    uncovered = profiles.select("domain_name").join(covered, "domain_name", "left_anti")
    scored = model.transform(domain_features(uncovered, profiles))
    return scored.select(
        "domain_name", "n_email_addresses",
        F.col("prediction").cast("int").alias("predicted_is_institutional_domain"),
        vector_to_array("probability")[1].alias("probability_institutional"))
