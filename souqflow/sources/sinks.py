"""Replay-safe writes of Parquet tables.

Parquet has no transactions, so jobs make reruns harmless instead: appends
skip keys already stored, and snapshots go to a new location rather than over
the table they were computed from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

FILES_PER_PARTITION = 8


def read_if_exists(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        df.schema  # resolves the files now
        return df
    except AnalysisException:
        return None


def append_new(df: DataFrame, path: str, keys: list[str], partition_by: list[str] | None = None) -> None:
    """Append the rows of ``df`` whose ``keys`` are not stored at ``path`` yet.

    The anti-join reads only the key columns of the stored table, and only the
    partitions that the new rows fall in. ``df`` is read several times, so it
    should be a written table. Rerunning with the same input appends nothing;
    a run that failed before its commit left no files, so the rerun appends
    everything.
    """
    existing = read_if_exists(df.sparkSession, path)
    new = df
    for column in partition_by or []:
        if existing is not None:  # one value per partition
            values = [r[0] for r in df.select(column).distinct().collect()]
            touched = F.col(column).isin([v for v in values if v is not None])
            existing = existing.filter(touched | F.col(column).isNull() if None in values else touched)
    if existing is not None:
        new = df.join(existing.select(*keys), keys, "left_anti")
    if partition_by:  # a few files per partition, whatever the number of tasks
        new = new.repartition(*partition_by, F.pmod(F.xxhash64(*keys), F.lit(FILES_PER_PARTITION)))
    writer = new.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a complete new snapshot to ``path``, which must not be its input."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
