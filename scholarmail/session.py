"""Spark session settings and the shared work folder.

Staging joins every publication-level table on ``ut`` and then on ``(ut, author_seq)``. With
``spark.sql.requireAllClusterKeysForCoPartition`` off, a join on both columns reuses data already hashed by ``ut``,
so each input is shuffled once. AQE coalesces small shuffle partitions and splits skewed ones (the shared
editorial-office address and NULL-heavy keys).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job of the library relies on; they are session settings, so they are applied on any session.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows sorted by publication take about 25 times as much memory as their compressed shuffle files. Tasks of Spark's
    # default of 64 MB would need more than 1 GB each and spill.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(8 * 1024 * 1024),
    # Size bound under which a join side is broadcast; larger sides are shuffle-joined.
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # A union reports no partitioning of its own; the staging plans hash their inputs explicitly instead.
    "spark.sql.unionOutputPartitioning": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

# Shuffles start with at least this many partitions and AQE joins small ones. Without it, tasks would grow with the tables.
LEAST_INITIAL_PARTITIONS = 1000


def apply_job_conf(spark: SparkSession) -> SparkSession:
    """Set the session options the staging and report plans are designed for."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    # A multiple of the shuffle partitions, so that each initial partition lies in one bucket of a stored table.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    initial = partitions * -(-LEAST_INITIAL_PARTITIONS // partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(initial))
    return spark


def local_session(cores: int = 8, app_name: str = "scholarmail", shuffle_partitions: int | None = None,
                  driver_memory: str = "8g", extra: dict[str, str] | None = None) -> SparkSession:
    """A local-mode session for development and tests, web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in {**JOB_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a shared file system or object store). Only a local-mode session without it
    gets a fresh folder of its own under the system temporary directory.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if conf_dir:
        return conf_dir.rstrip("/")
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder when running on a cluster")
    folder = tempfile.mkdtemp(prefix="scholarmail-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def work_folder(spark: SparkSession, *parts: str) -> str:
    """A folder of this application under the shared checkpoint root."""
    app = spark.sparkContext.applicationId
    return "/".join([checkpoint_root(spark), "scholarmail", app, *parts])


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on the file system that Spark itself resolves ``path`` to."""
    fs, hadoop_path = _file_system(spark, path)
    return bool(fs.exists(hadoop_path))


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it does not exist."""
    fs, hadoop_path = _file_system(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)] if fs.exists(hadoop_path) else []
