"""Document quality by co-training a text view and a metadata view.

One classifier sees only what a text is made of, the other only where it comes from and
how it is laid out. Over several rounds each labels the unlabelled documents it is
sure of for the other. Their calibrated scores are then combined for every document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from .common import staged

SOURCE_SLOTS, LANG_SLOTS = 16, 8
SURE = 0.98
RIDGE = 1e-3


@dataclass
class QualityModel:
    """Weights of the views and of their combination; each last weight is a constant."""

    text: np.ndarray
    metadata: np.ndarray
    combined: np.ndarray

    def score(self, text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """Probability of good quality by text, by metadata and by both."""
        odds = np.stack([_odds(text, self.text), _odds(metadata, self.metadata)], axis=1)
        return np.column_stack([_chance(odds), _chance(_odds(odds, self.combined))])


def fit_quality_model(docs: DataFrame, labels: DataFrame, labelled: int = 8000, rounds: int = 3) -> QualityModel:
    """Learn from ``docs`` and ``labels`` (``doc_id``, ``quality`` 1 or 0).

    At most ``labelled`` documents with a label are used, half of them of either kind, chosen by a hash of
    their id; their features reach the driver. A quarter of them calibrates the views and isn't
    learned from. In each round the views label all other documents for each other where they are
    sure; of these only sums reach the driver, and together they count as much as the labelled ones.

    Other qualities than 0 and 1 don't count. With fewer than ten labels of either kind there is too
    little to learn from, and every document scores 1.
    """
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    found = docs.select("doc_id").where("doc_id is not null").distinct().join(known, "doc_id")
    first = [found.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled // 2) for q in (0, 1)]
    picked = F.broadcast(staged(first[0].union(first[1]), "labelled"))
    features = staged(_features(docs), "features")
    rows = features.join(picked, "doc_id").dropDuplicates(["doc_id"]).toPandas()
    quality = rows["quality"].to_numpy(float)
    if min((quality == 0).sum(), (quality == 1).sum()) < 10:
        return QualityModel(np.zeros(TEXT_FEATURES + 1), np.zeros(METADATA_FEATURES + 1), np.array([0.0, 0.0, 30.0]))
    views = _views(rows["views"])
    held = rows["doc_id"].map(lambda i: zlib.crc32(str(i).encode()) % 4).to_numpy() == 0
    weights = [_fit(x[~held], quality[~held]) for x in views]
    others = features.join(picked, "doc_id", "left_anti").select("views")
    for _ in range(rounds):
        taught = _exchange(others, weights)
        weights = [_step(x[~held], quality[~held], w, *sums) for x, w, sums in zip(views, weights, taught)]
    odds = []
    for i, x in enumerate(views):  # calibrate each view on labels it has not seen
        slope, constant = _fit(_odds(x, weights[i])[held, None], quality[held])
        weights[i] = np.r_[weights[i][:-1] * slope, weights[i][-1] * slope + constant]
        odds.append(_odds(x, weights[i]))
    return QualityModel(*weights, _fit(np.stack(odds, axis=1)[held], quality[held]))


def _exchange(others: DataFrame, weights: list[np.ndarray]) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """What each view can learn from the documents that the other is sure of: their number, and the slope
    and curvature of their likelihood at the present weights, summed over all documents."""
    sizes = [len(w) for w in weights]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(sum(1 + n + n * n for n in sizes))
        for batch in batches:
            views = _views(batch["views"].to_pylist())
            chances, parts = [_chance(_odds(x, w)) for x, w in zip(views, weights)], []
            for pupil, teacher in ((0, 1), (1, 0)):
                sure = np.abs(chances[teacher] - 0.5) > SURE - 0.5
                x, p = np.column_stack([views[pupil], np.ones(len(sure))])[sure], chances[pupil][sure]
                parts += [[sure.sum()], x.T @ ((chances[teacher][sure] > 0.5) - p), ((x * (p * (1 - p))[:, None]).T @ x).ravel()]
            total += np.concatenate(parts)
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId() % 32]), pa.array([total.tobytes()])],
                                         ["part", "sums"])

    def together(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"sums": [np.sum([np.frombuffer(s) for s in rows["sums"]], axis=0).tobytes()]})

    rows = others.mapInArrow(sums, "part long, sums binary").groupBy("part").applyInPandas(together, "sums binary").collect()
    total, out = np.sum([np.frombuffer(r["sums"]) for r in rows], axis=0) if rows else np.zeros(1 << 16), []
    for n in sizes:
        count, slope, curve, total = total[0], total[1:n + 1], total[n + 1:n + 1 + n * n], total[n + 1 + n * n:]
        out.append((count, slope, curve.reshape(n, n)))
    return out


def _step(x: np.ndarray, y: np.ndarray, weights: np.ndarray, count: float, slope: np.ndarray, curve: np.ndarray) -> np.ndarray:
    """One step of Newton's method on the labelled documents and the sums of the others."""
    x = np.column_stack([x, np.ones(len(x))])
    p, share = _chance(x @ weights), len(x) / max(count, len(x))
    ridge = RIDGE * len(x) * np.r_[np.full(x.shape[1] - 1, 1.0), 1e-6]
    return weights + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + share * curve + np.diag(ridge),
                                     x.T @ (y - p) + share * slope - ridge * weights)


def score_quality(docs: DataFrame, model: QualityModel, min_score: float = 0.5) -> DataFrame:
    """Score every whole text: ``doc_id, text_score, metadata_score, score, kept``.

    Null texts count as empty and null languages and sources as names of their own. Every row
    gets a score, repeated or without a ``doc_id`` too.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, metadata = _batch_features(batch)
            found = model.score(text, metadata)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, found.T.copy()), pa.array(found[:, 2] >= min_score)],
                ["doc_id", "text_score", "metadata_score", "score", "kept"])
    return _inputs(docs).mapInArrow(score, "doc_id long, text_score double, metadata_score double, score double, "
                                           "kept boolean")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the model rejects. Rows without a ``doc_id`` stay."""
    verdicts = score_quality(docs, fit_quality_model(docs, labels))
    return docs.join(verdicts.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def _inputs(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text, F.col("lang").cast("string").alias("lang"),
                       F.col("source").cast("string").alias("source"))


def _features(docs: DataFrame) -> DataFrame:
    """``doc_id, views``: both views of each document as 32-bit numbers."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = np.hstack(_batch_features(batch)).astype(np.float32)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([row.tobytes() for row in both], pa.binary())],
                                             ["doc_id", "views"])
    return _inputs(docs).mapInArrow(features, "doc_id long, views binary")


def _views(rows: Iterable[bytes]) -> list[np.ndarray]:
    both = np.frombuffer(b"".join(rows), np.float32).reshape(-1, TEXT_FEATURES + METADATA_FEATURES).astype(float)
    return [both[:, :TEXT_FEATURES], both[:, TEXT_FEATURES:]]


# Shares of each ASCII character, upper case, other bytes, distinct and stuttered words, and word length.
TEXT_FEATURES = 128 + 5
METADATA_FEATURES = SOURCE_SLOTS + LANG_SLOTS + 3


def text_view(text: bytes) -> np.ndarray:
    """What a text is made of, whatever its length and layout."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(1, len(text))
    words = text.split()
    n = max(1, len(words))
    stutter = sum(map(bytes.__eq__, words[1:], words)) / n
    return np.r_[np.sqrt(counts[:128]), counts[65:91].sum(), counts[128:].sum(), len(set(words)) / n ** 0.8, stutter,
                 min(20, len(text) / n) / 10]


def metadata_view(lang: str | None, source: str | None, text: bytes) -> np.ndarray:
    """Where a document comes from, its size and its lines, without its words."""
    out = np.zeros(METADATA_FEATURES)
    out[zlib.crc32((source or "").encode()) % SOURCE_SLOTS] = 1
    out[SOURCE_SLOTS + zlib.crc32((lang or "").encode()) % LANG_SLOTS] = 1
    lines = text.count(b"\n") + 1
    out[-3:] = np.log1p([len(text), lines, len(text) / lines])
    return out


def _batch_features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    texts = batch["text"].to_pylist()
    text = [text_view(t) for t in texts]
    metadata = [metadata_view(*x) for x in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), texts)]
    return np.array(text).reshape(-1, TEXT_FEATURES), np.array(metadata).reshape(-1, METADATA_FEATURES)


def _odds(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return x @ weights[:-1] + weights[-1]


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression with a small ridge, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = RIDGE * len(x) * np.r_[np.full(x.shape[1] - 1, 1.0), 1e-6]
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = _chance(x @ weights)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (y - p) - ridge * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights
