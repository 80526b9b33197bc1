"""What the plans shuffle and read again: rows hashed or stored once are used where they lie."""

import re

from scholarmail.plans import queries
from scholarmail.sources.tables import Tables
from scholarmail.streaming import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_weights_are_hashed_by_publication_only_in_any_session(spark, sf001):
    session = spark.newSession()
    session.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "true")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    weights = plan(queries.author_country_weights(session, sf001))
    assert "hashpartitioning(ut#" in weights
    assert not re.search(r"hashpartitioning\(ut#\d+, author_seq#", weights)


def test_staging_tasks_are_kept_small(spark, sf001):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    queries.check_weight_total(session, sf001)
    assert int(session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes").removesuffix("b")) <= 16 << 20


def test_partitions_stay_small_when_tables_grow(spark, sf001):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    counts = re.findall(r"hashpartitioning\(ut#\d+, (\d+)\)", plan(queries.author_country_weights(session, sf001)))
    assert counts and min(map(int, counts)) >= 1000


def test_network_summary_does_not_join_the_persons_again(spark, sf001):
    files = queries.shared_address_networks(spark, sf001).inputFiles()
    assert files and not any("author_identifier" in f for f in files)


def test_arriving_publications_do_not_move_the_stored_author_rows(spark, sf001):
    tables = Tables(spark, sf001)
    authors = jobs.author_rows(tables)
    pubs = tables["publication"].select("ut", "pub_year")
    joined = pubs.hint("merge").join(authors, "ut")
    assert plan(joined).count("Exchange hashpartitioning") == 1
    assert joined.count() == tables["pub_author"].select("ut").distinct().join(authors, "ut").count()
