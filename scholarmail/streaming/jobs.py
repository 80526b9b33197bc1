"""Streaming jobs over arriving publications, addresses and retraction notices.

Every job reads a file stream (new Parquet files in a landing folder), keeps Spark's progress and state in a
checkpoint folder, and publishes into partitioned Parquet. Sinks are idempotent: a micro-batch that is replayed after a
failure overwrites the same partitions with the same rows, so a restart never loses or doubles rows. A table is written by
one stream, from one checkpoint.

* ``fact_stream`` - arriving publications joined to the stored author side of the fact; each batch fills its own slice.
* ``yearly_report_stream`` - the same rows feed a stateful streaming aggregation per ``pub_year`` (no watermark:
  late rows of old years update their year; the state holds one row per year). Updated years are published.
* ``email_class_counts_stream`` - arriving addresses classified against the static domain table; running counts in
  a global streaming aggregation.
* ``retraction_flag_stream`` - arriving notices set ``is_retracted`` on the stored fact, rewriting only the
  partitions (year and ``ut`` bucket) of matched publications, then republish the retracted-versus-not report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from scholarmail.functions.text import norm_key
from scholarmail.operators import quality, reports
from scholarmail.operators.staging import all_author_rows, classify_emails, select_publications
from scholarmail.plans.fact_store import (FACT_PARTITIONS, in_partitions, overwrite_fact, partitions_of, read_fact,
                                          sliced_fact)
from scholarmail.schemas import FACT_COLUMNS, INPUT_SCHEMAS
from scholarmail.session import apply_job_conf
from scholarmail.sources.intermediate import written, written_by
from scholarmail.sources.partitions import overwrite_partitions, publish_batch
from scholarmail.sources.tables import Tables


def table_stream(spark: SparkSession, landing: str, name: str, files_per_trigger: int = 1) -> DataFrame:
    """A stream of the rows of input table ``name`` arriving as Parquet files in ``landing``."""
    return (spark.readStream.schema(INPUT_SCHEMAS[name]).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing))


def author_rows(tables: Tables) -> DataFrame:
    """The author side of the fact, stored once for all micro-batches, with a marker column ``first_of_pub`` = 1 on
    exactly one row of each publication. They lie in buckets of ``ut``, so a micro-batch never moves them."""
    apply_job_conf(tables.spark)
    first = Window.partitionBy("ut").orderBy("author_seq", F.asc_nulls_first("country_id"))
    return written_by(all_author_rows(tables).withColumn("first_of_pub", (F.row_number().over(first) == 1).cast("int")),
                      "author_rows", "ut")


def publication_rows(pubs: DataFrame, tables: Tables, authors: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows of ``pubs`` (a stream or a batch): selection, flags, then the stored author rows."""
    selected = select_publications(pubs, tables["pub_oa_type"], tables["cluster_field"], tables["retraction_notice"])
    return selected.join(authors, "ut").select(*FACT_COLUMNS, *extra)


def _start(df: DataFrame, sink, checkpoint: str, mode: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# ---- the fact ------------------------------------------------------------------------------------------------------

def fact_stream(pub_stream: DataFrame, tables: Tables, authors: DataFrame, fact_root: str, checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    """Append the fact rows of arriving publications to the stored fact at ``fact_root``.

    Each micro-batch is joined as a table of known size, so a small one is broadcast and the author rows stay in place.
    """
    def sink(batch: DataFrame, epoch: int) -> None:
        rows = publication_rows(batch, tables, authors).withColumn("slice", F.lit(-1 - epoch))
        overwrite_partitions(rows, fact_root, *FACT_PARTITIONS)

    return _start(pub_stream, sink, checkpoint, "append", available_now)


# ---- the yearly report -----------------------------------------------------------------------------------------------

def yearly_report_stream(pub_stream: DataFrame, tables: Tables, authors: DataFrame, report_root: str,
                         checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the yearly report at ``report_root`` current; each batch publishes the years it changed."""
    rows = publication_rows(pub_stream, tables, authors, extra=("first_of_pub",))
    running = reports.yearly_ratios(reports.yearly_sums(rows, n_pubs=F.sum("first_of_pub")))

    def sink(batch: DataFrame, epoch: int) -> None:
        overwrite_partitions(batch, report_root, "pub_year")

    return _start(running, sink, checkpoint, "update", available_now)


# ---- address classes --------------------------------------------------------------------------------------------------

def email_class_counts_stream(email_stream: DataFrame, domain_validation: DataFrame, out_root: str,
                              checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running counts and shares of address classes, republished as one row after each batch."""
    counts = quality.email_address_classes(classify_emails(email_stream, domain_validation))

    def sink(batch: DataFrame, epoch: int) -> None:
        publish_batch(batch, out_root, epoch)

    return _start(counts, sink, checkpoint, "complete", available_now)


# ---- retraction notices -------------------------------------------------------------------------------------------------

def fact_before_retractions(tables: Tables) -> Tables:
    """The tables as they stand before any notice arrived (no retraction notices yet)."""
    return tables.replace(retraction_notice=tables.spark.createDataFrame([], INPUT_SCHEMAS["retraction_notice"]))


def retraction_flag_stream(notice_stream: DataFrame, fact_root: str, report_root: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Set is_retracted on stored fact rows whose DOI an arriving notice names, and republish the report."""
    spark = notice_stream.sparkSession

    def sink(batch: DataFrame, epoch: int) -> None:
        dois = batch.select(norm_key("originalpaperdoi").alias("doi")).where(F.col("doi").isNotNull()).distinct()
        fact = sliced_fact(spark, fact_root)
        hits = written(fact.where("is_retracted = 0").join(dois, "doi", "left_semi")
                       .select("ut", *FACT_PARTITIONS).distinct(), "newly_retracted")
        parts = partitions_of(hits)
        flagged = in_partitions(fact, parts).join(hits.select("ut", F.lit(1).alias("hit")), "ut", "left")
        overwrite_fact(flagged.withColumn("is_retracted", F.coalesce("hit", "is_retracted")).drop("hit"), fact_root, parts)
        publish_batch(reports.retracted_shares(read_fact(spark, fact_root)), report_root, epoch)

    return _start(notice_stream, sink, checkpoint, "append", available_now)
