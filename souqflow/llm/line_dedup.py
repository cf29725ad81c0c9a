"""Removal of lines that already stand in an earlier document.

Lines travel as 128-bit hashes, range-partitioned and sorted by hash, document
and position. Each task streams its rows once and marks every line whose hash
was first seen in another document. A line shared by very many documents spans
several ranges; only the first document of a range can then be undecided, and
is settled by comparing range ends. The decisions come back as one compressed
bitmap per document, never as text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F, types as T

from .common import staged, text_bytes, with_text

WHITE_SPACE = b" \t\n\x0b\x0c\r"
DROP, OPEN, TAIL = 0, 1, 2
KEPT_TEXT = T.StructType([T.StructField("text", T.StringType()), T.StructField("n_lines", T.LongType()),
                          T.StructField("n_dropped", T.LongType())])


def repeated_line_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """One row ``(doc_id, keep_bitmap)`` per document that loses lines.

    Lines are what lies between newlines. Two lines are equal if they match
    after stripping ASCII white space and lower-casing A-Z. Lines of at least
    ``min_chars`` characters found in several documents stay only in the
    document with the smallest id, there every time they occur. The bitmap is
    zlib-compressed, one bit a line (1: keep); lines after its end are kept.

    Null and empty texts are one empty line and lose nothing. Rows without a
    ``doc_id`` are not compared. Rows that repeat a ``doc_id`` count as one
    document, so equal rows get equal bitmaps. An empty table gives no rows.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = staged(text_bytes(docs).where("doc_id is not null").mapInArrow(
        lambda batches: _line_keys(batches, min_chars), "high long, low long, doc_id long, line int"), "line-keys")
    marks = staged(lines.repartitionByRange(n, "high", "low", "doc_id")
                   .sortWithinPartitions("high", "low", "doc_id", "line")
                   .mapInArrow(_mark_repeats, "kind int, range int, high long, low long, doc_id long, line int"),
                   "line-marks")
    tails = marks.where(F.col("kind") == TAIL).groupBy("high", "low").agg(F.min("range").alias("first_range"))
    undecided = marks.where(F.col("kind") == OPEN).join(tails, ["high", "low"]).where("first_range < range")
    dropped = marks.where(F.col("kind") == DROP).select("doc_id", "line").union(undecided.select("doc_id", "line"))
    return dropped.groupBy("doc_id").agg(F.collect_set("line").alias("lines")).select(
        "doc_id", _pack_bitmap("lines").alias("keep_bitmap"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``docs`` without the lines that an earlier document holds.

    All columns and rows stay; ``text`` (and ``n_chars``, if there) are
    replaced. A document may end up with an empty text. Null texts stay null.
    """
    joined = _join_bitmaps(docs, repeated_line_bitmaps(docs, min_chars))
    kept = F.when(F.col("keep_bitmap__").isNull(), F.col("text")).otherwise(F.col("kept__.text"))
    return joined.withColumn("kept__", _apply_bitmap("text", "keep_bitmap__")).select(*with_text(docs, kept))


def line_report(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Per document its lines, how many repeat an earlier document, and the SHA-256 of what stays."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    joined = _join_bitmaps(rows, repeated_line_bitmaps(docs, min_chars))
    return joined.withColumn("kept", _apply_bitmap("text", "keep_bitmap__")).select(
        "doc_id", "kept.n_lines", "kept.n_dropped", F.sha2("kept.text", 256).alias("kept_sha256"))


def _join_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    bitmaps = bitmaps.toDF("doc_id__", "keep_bitmap__")
    return docs.join(bitmaps, docs["doc_id"] == bitmaps["doc_id__"], "left")


def _line_keys(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, lines, digests = [], [], []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            for number, line in enumerate(text.split(b"\n")):
                line = line.strip(WHITE_SPACE)
                if len(line) >= min_chars and (line.isascii() or len(line.decode("utf-8", "replace")) >= min_chars):
                    ids.append(doc_id)
                    lines.append(number)
                    digests.append(xxhash.xxh3_128_digest(line.lower()))
        keys = np.frombuffer(b"".join(digests), dtype="<i8").reshape(-1, 2)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(ids, pa.int64()), pa.array(lines, pa.int32())],
            ["high", "low", "doc_id", "line"])


def _mark_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream rows sorted by key and document; emit lines to drop and the range's open ends."""
    place = TaskContext.get().partitionId()
    last, leading = None, True  # key and first document of the running group; whether it is the range's first

    def rows(kind, high, low, doc_id, line):
        n = len(high)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(n, kind, np.int32)), pa.array(np.full(n, place, np.int32)),
             *map(pa.array, (high, low, doc_id, line))], ["kind", "range", "high", "low", "doc_id", "line"])

    for batch in batches:
        if not batch.num_rows:
            continue
        high, low, doc_id, line = (batch[c].to_numpy() for c in ("high", "low", "doc_id", "line"))
        starts = np.ones(len(high), bool)
        starts[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        continues = last is not None and (high[0], low[0]) == last[0]
        firsts = doc_id[starts].copy()
        if continues:
            firsts[0] = last[1]
        elif last is not None:
            leading = False
        group = np.cumsum(starts) - 1
        drop = doc_id != firsts[group]
        yield rows(DROP, high[drop], low[drop], doc_id[drop], line[drop])
        if leading:
            undecided = (group == 0) & ~drop
            yield rows(OPEN, high[undecided], low[undecided], doc_id[undecided], line[undecided])
        leading = leading and group[-1] == 0
        last = ((high[-1], low[-1]), firsts[-1])
    if last is not None:
        (high, low), first = last
        yield rows(TAIL, np.array([high]), np.array([low]), np.array([first]), np.zeros(1, np.int32))


@F.pandas_udf(T.BinaryType())
def _pack_bitmap(lines: pd.Series) -> pd.Series:
    def pack(dropped):
        keep = np.ones((max(dropped) // 8 + 1) * 8, bool)
        keep[np.asarray(dropped)] = False
        return zlib.compress(np.packbits(keep, bitorder="little").tobytes())
    return lines.map(pack)


@F.pandas_udf(KEPT_TEXT)
def _apply_bitmap(text: pd.Series, bitmap: pd.Series) -> pd.DataFrame:
    def apply(text, bitmap):
        if text is None or bitmap is None:
            return text, (text or "").count("\n") + 1, 0
        lines = text.split("\n")
        bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), bitorder="little")
        keep = [x for x, bit in zip(lines, bits) if bit] + lines[len(bits):]
        return "\n".join(keep), len(lines), len(lines) - len(keep)
    return pd.DataFrame([apply(*x) for x in zip(text, bitmap)], columns=["text", "n_lines", "n_dropped"])
