"""The review sample: size, eligibility, distinct rows, repeatability and the threshold flag."""

from pyspark.sql import functions as F

from scholarmail.operators.sampling import unassigned_candidates, unassigned_email_sample
from scholarmail.plans.fact_store import stored_fact
from scholarmail.sources.tables import Tables


def test_sample_draws_distinct_eligible_rows(spark, sf01):
    fact = stored_fact(spark, sf01)
    t = Tables(spark, sf01)
    eligible = unassigned_candidates(fact).select("ut", "author_seq", "country_id")
    n_eligible = eligible.count()
    n = max(1, n_eligible // 3)
    sample = unassigned_email_sample(fact, t["email_address"], t["domain_validation"], n=n, seed=7,
                                     keep_key=True)
    rows = sample.collect()
    assert len(rows) == n
    keys = [(r.ut, r.author_seq, r.country_id) for r in rows]
    assert len(set(keys)) == len(keys)
    drawn = spark.createDataFrame(keys, "ut string, author_seq int, country_id int")
    assert drawn.join(eligible, ["ut", "author_seq"], "left_anti").count() == 0
    again = unassigned_email_sample(fact, t["email_address"], t["domain_validation"], n=n, seed=7, keep_key=True)
    assert sorted(keys) == sorted((r.ut, r.author_seq, r.country_id) for r in again.collect())
    other = unassigned_email_sample(fact, t["email_address"], t["domain_validation"], n=n, seed=8, keep_key=True)
    assert sorted(keys) != sorted((r.ut, r.author_seq, r.country_id) for r in other.collect())


def test_sample_takes_all_when_fewer_eligible(spark, sf001):
    fact = stored_fact(spark, sf001)
    t = Tables(spark, sf001)
    n = unassigned_candidates(fact).count()
    sample = unassigned_email_sample(fact, t["email_address"], t["domain_validation"], n=n + 50)
    assert sample.count() == n
    flags = {r.is_below_threshold for r in sample.select("is_below_threshold").distinct().collect()}
    assert flags <= {0, 1}
    known = (t["domain_validation"].select(F.lower(F.trim("domain_name")).alias("d")).distinct())
    below = sample.where("is_below_threshold = 1").select(F.lower(F.trim("domain_name")).alias("d"))
    assert below.join(known, "d").count() == 0
