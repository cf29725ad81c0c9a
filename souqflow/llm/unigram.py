"""Unigram subword encoding and decoding with the pieces of a SentencePiece model.

The best segmentation of a text is the path of pieces with the highest sum of log
scores. Pieces stand in a double-array trie over UTF-8 bytes. As no piece crosses from
a word into the white space after it, words are solved on their own: each task solves
its distinct words together and looks the rest up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from .common import text_bytes

MARK = "▁"  # stands for a space in pieces
WORD = regex.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
LITERAL_MARK = ""  # stands for a marker in the text itself; no word is empty
UNKNOWN_PENALTY = 10.0
WORDS_HELD = 300_000
BYTES_AT_ONCE = 1 << 20
IDS_AT_ONCE = 1 << 18


@dataclass
class Vocabulary:
    """Pieces by id, the byte pieces' ids, and the trie: ``base``, ``check`` and ``piece`` (-1: none) per node."""

    pieces: list[bytes]
    scores: np.ndarray
    byte_ids: np.ndarray
    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray


def load_vocabulary(model_path: str) -> Vocabulary:
    """Read a SentencePiece model with byte fallback and build its trie."""
    pieces, scores, byte_ids, normal = load_pieces(model_path)
    return Vocabulary(pieces, scores, byte_ids, *build_trie(normal))


def load_pieces(model_path: str) -> tuple[list[bytes], np.ndarray, np.ndarray, dict[bytes, int]]:
    """What each id decodes to, the scores, the byte pieces' ids, and the ids of the pieces to match."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    pieces, scores, byte_ids, normal = [], np.zeros(model.vocab_size()), np.zeros(256, np.int64), {}
    for i in range(model.vocab_size()):
        text = model.id_to_piece(i)
        scores[i] = model.get_score(i)
        if model.is_byte(i):
            byte_ids[int(text[3:5], 16)] = i
            pieces.append(bytes([int(text[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            pieces.append(b"")
        else:
            if MARK in text.lstrip(MARK):
                raise ValueError(f"piece {text!r} crosses words")
            normal[text.encode()] = i
            pieces.append(text.replace(MARK, " ").encode())
    own = list(normal.values())
    scores[own] = log_scores(scores[own])
    return pieces, scores, byte_ids, normal


def log_scores(scores: np.ndarray) -> np.ndarray:
    """Log probabilities of pieces from a model's scores.

    A unigram model has them already. The scores of a merge model are negative ranks, all whole, whose sum would
    favour many early pieces over one later piece; by Zipf's law the piece of rank r has a share of 1 / (r + 1).
    """
    if (scores != np.round(scores)).any():
        return scores
    return -np.log(1 - scores) - np.log((1 / (1 - scores)).sum())


def build_trie(ids: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Double-array trie: the child of node n by byte c is ``base[n] + c`` if ``check`` there is n."""
    children: list[dict[int, int]] = [{}]
    found = {0: -1}
    for text, number in ids.items():
        node = 0
        for c in text:
            if c not in children[node]:
                children[node][c] = len(children)
                children.append({})
            node = children[node][c]
        found[node] = number
    room = 4 * len(children) + 1024
    base, check, piece = np.zeros(room, np.int64), np.full(room, -1), np.full(room, -1)
    free, place = np.ones(room, bool), {0: 0}
    free[0] = False
    first_free, first_open, queue = 1, 1, [0]
    for node in queue:  # breadth first; parents stand before their children
        at = place[node]
        piece[at] = found.get(node, -1)
        if not children[node]:
            continue
        if len(children[node]) == 1 and first_free > 256:  # single children fill the gaps
            [(code, child)] = children[node].items()
            while not free[first_free]:
                first_free += 1
            base[at], free[first_free], check[first_free], place[child] = first_free - code, False, at, first_free
            queue.append(child)
            continue
        codes = np.array(sorted(children[node]))
        while not free[first_free]:
            first_free += 1
        start, width = max(first_open, codes[0] + 1), 64  # go on from where the last family found room
        while True:  # the first offset whose places are all free
            offsets = np.arange(start, start + width) - codes[0]
            fits = free[offsets[:, None] + codes].all(axis=1)
            if fits.any():
                break
            start, width = start + width, min(2 * width, 4096)
        offset = int(offsets[fits.argmax()])
        first_open = max(first_open, offset - 256)
        base[at] = offset
        free[offset + codes] = False
        check[offset + codes] = at
        for c in codes.tolist():
            place[children[node][c]] = offset + c
            queue.append(children[node][c])
    return base, check, piece


def encode_words(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Best segmentation of non-empty words, all together: their ids, and where each word's begin.

    A character without a piece of its own may also be spelled out in byte pieces, at a
    score below that of any piece. Of equal segmentations the one whose last piece is
    longest wins.
    """
    sizes = np.array([len(w) for w in words])
    text = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
    begins = np.cumsum(sizes) - sizes
    end_of_word = np.repeat(begins + sizes, sizes)
    character = np.flatnonzero((text & 0xC0) != 0x80)  # pieces begin at characters
    next_character = np.minimum(np.r_[character[1:], len(text)], end_of_word[character])
    # Edges: every piece of the trie that matches from a character on, and the spelled-out character.
    edges = [(character, next_character, np.full(len(character), -1))]
    at, node, start = character, np.zeros(len(character), np.int64), character
    while len(at):
        child = vocabulary.base[node] + text[at]
        alive = vocabulary.check[child] == node
        at, node, start = at[alive] + 1, child[alive], start[alive]
        piece = vocabulary.piece[node]
        edges.append((start[piece >= 0], at[piece >= 0], piece[piece >= 0]))
        inside = at < end_of_word[start]
        at, node, start = at[inside], node[inside], start[inside]
    start, end, piece = (np.concatenate(x) for x in zip(*edges))
    score = np.where(piece >= 0, vocabulary.scores[piece], vocabulary.scores.min() - UNKNOWN_PENALTY)
    # Viterbi by place in the word: the edges that begin at one place of each word are followed together.
    word = np.repeat(np.arange(len(words)), sizes)
    place = start - begins[word[start]]
    order = np.lexsort((end - start, place))
    start, end, piece, score, place = (x[order] for x in (start, end, piece, score, place))
    end += word[start]  # one more node than bytes in each word
    start = start + word[start]
    best, back, by = np.full(len(text) + len(words), -np.inf), np.zeros(len(text) + len(words), np.int64), \
        np.full(len(text) + len(words), -1)
    best[begins + np.arange(len(words))] = 0
    length = end - start
    cuts = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (length[1:] != length[:-1]), True])
    for low, high in zip(cuts[:-1], cuts[1:]):  # edges of one place and length have different ends
        s, e = start[low:high], end[low:high]
        total = best[s] + score[low:high]
        better = total > best[e]
        e = e[better]
        best[e], back[e], by[e] = total[better], s[better], piece[low:high][better]
    # Follow the best edges back from every word's end; in order of their starts they spell the words.
    first_node = begins + np.arange(len(words))
    at, home, path = first_node + sizes, first_node, []
    while len(at):
        path.append(at)
        at = back[at]
        going = at > home
        at, home = at[going], home[going]
    end = np.sort(np.concatenate(path))
    start, piece = back[end], by[end]
    count = np.where(piece < 0, end - start, 1)  # spelled-out characters give an id per byte
    word = np.searchsorted(first_node, start, side="right") - 1
    within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    letters = vocabulary.byte_ids[text[np.repeat(start - word, count) + within]]
    ids = np.where(np.repeat(piece < 0, count), letters, np.repeat(piece, count)).astype(np.int32)
    return ids, np.r_[0, np.cumsum(np.bincount(word, count, len(words)).astype(np.int64))]


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Piece ids of every whole text: ``doc_id, ids``.

    ``model_path`` names a SentencePiece model with byte fallback, read by the driver. A
    space is put before the text. Null and empty texts have no ids. Every row
    gives one, repeated or without a ``doc_id`` too.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model_path))  # as large as the model
    return text_bytes(docs).mapInArrow(lambda batches: _encode(batches, vocabulary.value), "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, ids`` with the ``text`` they stand for: the exact inverse of :func:`encode_documents`.

    Null ids give a null text; null, control and unknown ids in a list give nothing.
    """
    pieces = encoded.sparkSession.sparkContext.broadcast(load_pieces(model_path)[0])
    return encoded.select("doc_id", "ids").mapInArrow(
        lambda batches: _decode(batches, pieces.value), "doc_id long, ids array<int>, text string")


def _decode(batches: Iterator[pa.RecordBatch], pieces: list[bytes]) -> Iterator[pa.RecordBatch]:
    known = pa.array([*pieces, b""], pa.binary())
    for batch in batches:
        ends = pc.fill_null(pc.list_value_length(batch["ids"]), 0).to_numpy().cumsum(dtype=np.int64)
        cuts = np.flatnonzero(np.diff(ends // IDS_AT_ONCE)) + 1
        for low, high in pairwise([0, *cuts.tolist(), batch.num_rows]):
            part = batch.slice(low, high - low)
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], _decode_part(part["ids"], known)], ["doc_id", "ids", "text"])


def _decode_part(ids: pa.ListArray, known: pa.BinaryArray) -> pa.StringArray:
    """Texts of a few documents; the last of the ``known`` pieces is empty."""
    ends = pc.fill_null(pc.list_value_length(ids), 0).to_numpy().cumsum()
    spelled = known.take(pc.fill_null(ids.flatten(), len(known) - 1))
    text = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), spelled), b"")
    text = pc.if_else(pc.starts_with(text, b" "), pc.binary_replace_slice(text, 0, 1, b""), text)
    try:
        text = text.cast(pa.string())
    except pa.ArrowInvalid:  # ids that don't come from a text
        text = pa.array([t.decode("utf-8", "replace") for t in text.to_pylist()], pa.string())
    return pc.if_else(ids.is_valid(), text, pa.scalar(None, pa.string()))


def split_words(text: str) -> list[str]:
    """Words of a text with markers for spaces, each with the markers before it.

    A marker that stands in the text itself is a word that no piece matches, so that it
    is spelled out in bytes and doesn't turn into a space.
    """
    first, *rest = text.split(MARK)
    out = WORD.findall(MARK + first.replace(" ", MARK))
    for part in rest:
        out += [LITERAL_MARK, *WORD.findall(part.replace(" ", MARK))]
    return out


def _encode(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    known: dict[str, bytes] = {}  # ids as 32-bit integers
    for batch in batches:
        part: list[list[str]] = []
        size, first = 0, 0
        for i, text in enumerate(batch["text"]):
            text = text.as_py()
            part.append(split_words(text.decode("utf-8", "replace")) if text else [])
            size += len(text)
            if size >= BYTES_AT_ONCE or i + 1 == batch.num_rows:
                values = list(_encode_part(part, known, vocabulary))
                offsets = np.cumsum([0, *(len(v) // 4 for v in values)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(values), np.int32)))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, len(part)), ids], ["doc_id", "ids"])
                part, size, first = [], 0, i + 1


def _encode_part(texts: list[list[str]], known: dict[str, bytes], vocabulary: Vocabulary) -> Iterator[bytes]:
    """Ids of a few documents' words; ``known`` keeps a bounded number of solved words."""
    if len(known) > WORDS_HELD:
        known.clear()
    known[LITERAL_MARK] = vocabulary.byte_ids[list(MARK.encode())].astype(np.int32).tobytes()
    new = list(set().union(*texts).difference(known))
    if new:
        ids, begins = encode_words([w.encode() for w in new], vocabulary)
        data, places = ids.tobytes(), (4 * begins).tolist()
        known.update((word, data[a:b]) for word, a, b in zip(new, places, places[1:]))
    return (b"".join(map(known.__getitem__, words)) for words in texts)
