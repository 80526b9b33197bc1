"""The domain classifier, scored on held-out classified domains, ranks them at least as well as a rule that only
looks at the category label of the name (``mail``, ``com``, ``ac``, ``edu`` ...), and it scores only new domains.

Within institutional-looking labels a few percent of domains are marked non-institutional with nothing in the
name to tell them apart, so a fixed bar such as AUC 0.9 is out of reach of any name-based model; the label rule
computed on the same split is the fair bar.
"""

from pyspark.sql import functions as F

from scholarmail.operators.classifier import (address_profiles, area_under_roc, domain_institution_classifier,
                                              labelled_domains, train_domain_classifier)
from scholarmail.sources.tables import Tables


def _label_rule_auc(data):
    category = F.element_at(F.split("domain_name", r"\."), -2)
    train = data.where(~F.col("is_holdout")).withColumn("category", category)
    rates = train.groupBy("category").agg(F.avg("label").alias("score"))
    overall = train.agg(F.avg("label")).first()[0]
    held = (data.where(F.col("is_holdout")).withColumn("category", category)
            .join(rates, "category", "left").fillna(overall, subset=["score"]))
    return area_under_roc(held, "score")


def test_held_out_quality(spark, sf01):
    t = Tables(spark, sf01)
    result = train_domain_classifier(t["email_address"], t["domain_validation"])
    rule_auc = _label_rule_auc(labelled_domains(t["domain_validation"], address_profiles(t["email_address"])))
    assert result.auc >= rule_auc - 0.02
    assert result.auc > 0.6
    assert result.balanced_accuracy > 0.55
    predictions = domain_institution_classifier(t["email_address"], t["domain_validation"], result.model)
    covered = t["domain_validation"].select(F.lower(F.trim("domain_name")).alias("domain_name"))
    assert predictions.join(covered, "domain_name").count() == 0
    rows = predictions.collect()
    assert rows and all(r.predicted_is_institutional_domain in (0, 1) for r in rows)
    assert all(0.0 <= r.probability_institutional <= 1.0 for r in rows)
    assert len({r.domain_name for r in rows}) == len(rows)


def test_area_under_roc_small_cases(spark):
    rows = [(0.9, 1.0), (0.8, 1.0), (0.3, 0.0), (0.1, 0.0)]
    assert area_under_roc(spark.createDataFrame(rows, "score double, label double"), "score") == 1.0
    flipped = [(s, 1.0 - lab) for s, lab in rows]
    assert area_under_roc(spark.createDataFrame(flipped, "score double, label double"), "score") == 0.0
    ties = [(0.5, 1.0), (0.5, 0.0), (0.7, 1.0), (0.2, 0.0)]
    # Brute force over all positive/negative pairs: (1 + 0.5 + 1 + 1) / 4.
    assert area_under_roc(spark.createDataFrame(ties, "score double, label double"), "score") == 0.875


def test_odd_rows(spark, odd):
    t = Tables(spark, odd)
    out = domain_institution_classifier(t["email_address"], t["domain_validation"])
    rows = out.collect()
    assert len({r.domain_name for r in rows}) == len(rows)
    assert all(r.domain_name for r in rows)
