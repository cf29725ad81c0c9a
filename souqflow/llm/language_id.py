"""Language identification by compression.

A text compresses best with a dictionary of its own language, both in lower case. Each language's
dictionary is raw text from a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, Window, functions as F

from .common import text_bytes

UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")
LEVEL = 6
PIECE = 1 << 12  # longer texts are compressed in pieces, or they would become their own dictionary

PLACES = 8  # parts that a sampled text gives


def learn_dictionaries(labelled: DataFrame, documents: int = 200, size: int = 1 << 18) -> dict[str, bytes]:
    """Raw dictionary per language from ``labelled`` (``doc_id, text, lang``).

    At most ``documents`` texts of each language are read, chosen by a hash of their id,
    and each gives an equal share of at most ``size`` bytes, from places all over its text. Languages come in the order of
    how many documents have them. Rows without a text, letter or language teach nothing.
    """
    pick = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "text")
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    common = [r["lang"] for r in known.groupBy("lang").count().orderBy(F.desc("count"), "lang").toLocalIterator()]
    length, part = F.char_length("text"), size // 16 // PLACES
    spread = F.concat(*[F.substring(F.col("text"), F.floor((length - part) * i / (PLACES - 1)).cast("int") + 1, F.lit(part))
                        for i in range(PLACES)])
    sample = (known.select("lang", "doc_id", F.when(length > part * PLACES, spread).otherwise(F.col("text")).alias("text"))
              .withColumn("place", F.row_number().over(pick)).where(F.col("place") <= documents))
    texts: dict[str, list[bytes]] = {}
    for row in sample.orderBy("lang", "place").toLocalIterator():
        texts.setdefault(row["lang"], []).append(row["text"].lower().encode())
    return {lang: b"\n".join(_spread(t, max(256, size // len(found))) for t in found)[:size] for lang in common for found in [texts[lang]]}


def _spread(text: bytes, size: int) -> bytes:
    """At most ``size`` bytes of ``text``, in equal parts from its beginning to its end."""
    part = size // PLACES
    return text if len(text) <= size else b"".join(
        text[at:at + part] for at in ((len(text) - part) * i // (PLACES - 1) for i in range(PLACES)))


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.005) -> DataFrame:
    """Nearest language of every whole text: ``doc_id, lang_pred, score, accepted``.

    ``lang_pred`` is the language whose dictionary compresses the text best, ties going to the
    first in ``dictionaries``. ``score`` is 0.5 where the runner-up does as well and nears 1 as it
    needs more bytes. ``accepted`` is false where that margin is under ``min_margin`` of the
    text. Null texts, texts without a letter and all texts if no language was learned are
    ``und`` with score 0, and not accepted. Every row gets a result.
    """
    return text_bytes(docs).mapInArrow(lambda batches: _classify(batches, dictionaries, min_margin),
                                       "doc_id long, lang_pred string, score double, accepted boolean")


def _classify(batches: Iterator[pa.RecordBatch], dictionaries: dict[str, bytes],
              min_margin: float) -> Iterator[pa.RecordBatch]:
    names = list(dictionaries)
    packers = []
    for name in names:
        dictionary = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=LEVEL)
        packers.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False))
    for batch in batches:
        found = [_nearest(text, names, packers, min_margin) for text in batch["text"].to_pylist()]
        columns = zip(*found) if found else [()] * 3
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *(pa.array(x, t) for x, t in zip(columns, (pa.string(), pa.float64(), pa.bool_())))],
            ["doc_id", "lang_pred", "score", "accepted"])


def _nearest(text: bytes, names: list[str], packers: list, min_margin: float) -> tuple[str, float, bool]:
    lowered = text.decode("utf-8", "replace").lower()
    if not names or not LETTER.search(lowered):
        return UNDETERMINED, 0.0, False
    text = lowered.encode()
    pieces = [text[i:i + PIECE] for i in range(0, len(text), PIECE)]
    sizes = np.array([sum(len(packer.compress(piece)) for piece in pieces) for packer in packers])
    best = int(sizes.argmin())
    if len(names) == 1:
        return names[0], 1.0, True
    margin = (np.delete(sizes, best).min() - sizes[best]) / len(text)
    return names[best], float(1 / (1 + np.exp(-100 * margin))), bool(margin >= min_margin)
