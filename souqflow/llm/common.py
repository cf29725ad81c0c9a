"""Helpers shared by the corpus operators: staging tables and document columns."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ..session import run_folder

# Deletes a query's shuffle files when it ends instead of when the driver
# happens to collect garbage, so a job of several steps holds one step's files.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def staged(df: DataFrame, label: str, batch_rows: int | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    The written table cuts the lineage: a lost executor costs a re-read. Where rows are very
    long, ``batch_rows`` limits how many of them a Python function is handed at once.
    """
    spark = df.sparkSession
    path = run_folder(spark, label)
    settings = {SHUFFLE_CLEANUP: "true"} | ({BATCH_ROWS: str(batch_rows)} if batch_rows else {})
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        df.write.option("compression", "zstd").parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)


def text_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the whole text as UTF-8 bytes, an empty string for null.

    Other columns are left behind, so their names cannot clash.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))


def with_text(docs: DataFrame, text: Column) -> list[Column]:
    """All columns of ``docs`` in their order, with a new text and its length."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return [new[c].alias(c) if c in new else F.col(f"`{c}`") for c in docs.columns]


def in_cells(rows: DataFrame, keys: list[str], item: str, cell_rows: int) -> DataFrame:
    """Sort rows into cells to compare, so that any two rows with equal ``keys`` meet in one.

    Every group is a cell of its own up to about ``cell_rows`` rows. A longer one is cut into
    parts by a hash of ``item``, and there is a cell for every two parts. Adds the column
    ``cell``; the rows of a cell stand together in one task.
    """
    long_groups = rows.groupBy(*keys).count().where(F.col("count") > cell_rows).select(
        *keys, F.ceil(2 * F.col("count") / cell_rows).cast("int").alias("parts"))
    cut = rows.join(long_groups, keys, "left").withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn(
        "part", F.pmod(F.xxhash64(item), "parts").cast("int"))
    cells = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    cell = F.xxhash64(*keys, F.least("part", "other"), F.greatest("part", "other"))
    return cells.select(*rows.columns, cell.alias("cell")).repartition("cell").sortWithinPartitions("cell")


def whole_cells(batches: Iterator[pa.RecordBatch], rows_at_once: int) -> Iterator[pa.Table]:
    """Join sorted batches into tables of whole cells with at least ``rows_at_once`` rows, but for the last."""
    held: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if batch is not None:
            held.append(batch)
            if sum(b.num_rows for b in held) < rows_at_once:
                continue
        table = pa.Table.from_batches(held) if held else None
        if table is None or not table.num_rows:
            continue
        cells = table["cell"].to_numpy()
        end = len(cells) if batch is None else int(np.searchsorted(cells, cells[-1]))
        if end:
            yield table.slice(0, end)
        held = table.slice(end).to_batches()
