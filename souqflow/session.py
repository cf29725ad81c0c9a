"""Spark session settings and the shared folder for written intermediate tables.

Every job in this package assumes a UTC session: day buckets, order numbers and
sheet dates are all defined on UTC timestamps.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on. Adaptive execution re-plans joins and shuffle
# partition counts at runtime and splits skewed join partitions.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Constraint inference copies every alias of the large rule expressions
    # across filters and joins, which can exhaust the driver while planning.
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.ui.enabled": "false",
    # Streaming state (seen request ids, latest lookup per address, daily
    # counts) lives in RocksDB on local disk rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "souqflow",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs need."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in BASE_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    pin_session(spark)
    return spark


def pin_session(spark: SparkSession) -> None:
    """Set what results depend on: UTC days, and the last value of a repeated JSON key."""
    for key in ("spark.sql.session.timeZone", "spark.sql.variant.allowDuplicateKeys"):
        if spark.conf.get(key, None) != BASE_CONF[key]:
            spark.conf.set(key, BASE_CONF[key])


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    that setting gets a fresh folder of its own, as tests do; a cluster session
    without it is a configuration error, since executors cannot share a
    machine-local folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="souqflow-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def materialize(df: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    Used at the branch points of multi-output jobs: every later branch reads
    the written files instead of recomputing (and re-planning) the whole
    upstream plan, and a lost executor costs a re-read rather than a rerun.
    A written table computes its input once, where a reliable checkpoint
    computes it twice (once for the action and again to save it), and it
    stays columnar and compressed.

    What is made of the table runs in ``session``, by default that of ``df``.
    """
    path = run_folder(df.sparkSession, "stage")
    df.write.parquet(path)
    return (session or df.sparkSession).read.parquet(path)


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def passing_folder(spark: SparkSession) -> Iterator[str]:
    """A new folder under the shared root that is removed when the block ends, for tables that must not stay."""
    path = run_folder(spark, "passing")
    try:
        yield path
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
