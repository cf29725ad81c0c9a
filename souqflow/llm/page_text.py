"""Main text of web pages by a graphical model over their element trees.

Every block element and every run of text is a node that either belongs to the main text or
doesn't. A node's tag, class words and text speak for or against it, and so does its parent's answer.
Messages up and down the tree give each node's exact probability; the weights are learned from
labelled pages by the same messages.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .page_examples import labelled_pages

# A tag with its attributes. What is read is never read again, so broken pages take no longer.
ATTRIBUTES = r"""((?:[^=>]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)"""
WITHOUT_TEXT = "script|style|title|textarea|iframe|noscript|noframes|noembed|template|svg|select|object|canvas|audio|video"
MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<[!?/][^a-z>][^>]*+(?:>|\Z)|<({WITHOUT_TEXT})(?=[\s/>]){ATTRIBUTES}"
                    rf"|<(/?)([a-z][^\s/>]*+){ATTRIBUTES}|<![^>]*+(?:>|\Z)", re.I | re.S)
END_OF = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+(?:>|\Z)", re.I) for tag in WITHOUT_TEXT.split("|")}
BLOCKS = set("""address article aside blockquote button caption center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre search section summary table
    tbody td tfoot th thead tr ul""".split())
# Open elements that a new one ends; any block ends an open paragraph.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}
DEEPEST = 500  # elements nested deeper than this count as part of the one around them
NAMED = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=]|$)|display:\s*none", re.I)
WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
KINDS = {"#text": 1, "p": 2, "li": 3, "ul": 3, "ol": 3, "div": 4, "article": 5, "main": 5, "section": 5} | dict.fromkeys(
    ("h1", "h2", "h3", "h4", "h5", "h6"), 6)
PAIRS = 7 * 4
SURE = 0.5


@dataclass
class Trees:
    """Nodes of many pages. Parents stand before their children; roots have no parent (-1)."""

    parent: list[int] = field(default_factory=list)
    depth: list[int] = field(default_factory=list)
    kind: list[int] = field(default_factory=list)
    features: list[tuple[str, ...]] = field(default_factory=list)
    main: list[bool] = field(default_factory=list)  # labelled pages only
    texts: list[list[tuple[int, str]]] = field(default_factory=list)  # by page, its text nodes in order

    def add(self, parent: int, tag: str, features: tuple[str, ...], main: bool) -> int:
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1 if parent >= 0 else 0)
        self.kind.append(KINDS.get(tag, 0))
        self.features.append(features)
        self.main.append(main)
        return len(self.parent) - 1

    def read(self, page: str) -> None:
        """Add the tree of a page. Unclosed and stray tags are taken as browsers take them."""
        open_nodes, open_tags, open_count = [self.add(-1, "", (), False)], [""], {}
        texts, run, in_link, linked, at = [], [], False, 0, 0
        self.texts.append(texts)

        def close() -> None:
            open_count[open_tags.pop()] -= 1
            open_nodes.pop()

        def end_run() -> None:
            nonlocal linked
            text = " ".join(html.unescape("".join(run)).split())
            if text:
                node = self.add(open_nodes[-1], "#text", _text_features(text, linked), self.main[open_nodes[-1]])
                texts.append((node, text))
            run.clear()
            linked = 0

        while True:
            tag = MARKUP.search(page, at)
            text = page[at:tag.start() if tag else len(page)]
            if text:
                run.append(text)
                linked += len(text) if in_link else 0
            if not tag:
                break
            at = tag.end()
            if tag[1]:  # an element whose content isn't text of the page
                end = END_OF[tag[1].lower()].search(page, at)
                at = end.end() if end else len(page)
                run.append(" ")
                continue
            name = (tag[4] or "").lower()
            if name == "a":
                in_link = not tag[3]
            elif name == "br":
                run.append(" ")
            if name not in BLOCKS:
                continue
            end_run()
            if tag[3]:
                in_link = False
                if open_count.get(name):
                    while open_tags[-1] != name:
                        close()
                    close()
                continue
            if open_tags[-1] == "p":
                close()
            while open_tags[-1] in ENDED_BY.get(name, ()):
                close()
            if name != "hr" and len(open_nodes) < DEEPEST:
                marked = tag[5]
                main = "data-main" in marked or self.main[open_nodes[-1]] and "data-other" not in marked
                open_nodes.append(self.add(open_nodes[-1], name, _element_features(name, marked), main))
                open_tags.append(name)
                open_count[name] = open_count.get(name, 0) + 1
        end_run()


def _element_features(tag: str, attributes: str) -> tuple[str, ...]:
    names = " ".join(NAMED.findall(attributes)) if "=" in attributes else ""
    words = {w.lower() for w in WORDS.findall(names)}
    return tag, *sorted(words), *(["hidden"] if attributes and HIDDEN.search(attributes) else [])


def _text_features(text: str, linked: int) -> tuple[str, ...]:
    size = len(text)
    return ("#text", f"#size{min(size.bit_length(), 10) // 2}", f"#links{min(4, 4 * linked // size)}",
            "#ends" if text[-1] in ".!?:;\"'”»" else "#open", *(["#copyright"] if "©" in text else []))


@dataclass
class PageModel:
    """Weights of the features, and for each kind of node those of (parent's answer, own answer)."""

    features: dict[str, int]
    weights: np.ndarray
    pairs: np.ndarray

    def probabilities(self, trees: Trees) -> np.ndarray:
        """The probability of each node to belong to the main text."""
        rows, columns = _feature_places(trees, self.features)
        forest = _Forest(trees)
        return forest.infer(np.bincount(rows, self.weights[columns], len(trees.parent)), self.pairs)[0]


def _feature_places(trees: Trees, known: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    places = [(row, known[f]) for row, features in enumerate(trees.features) for f in features if f in known]
    return tuple(np.array(places, np.int64).reshape(-1, 2).T)


class _Forest:
    def __init__(self, trees: Trees):
        self.parent, self.kind = np.array(trees.parent, np.int64), np.array(trees.kind, np.int64)
        depth = np.array(trees.depth, np.int64)
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.cumsum(np.bincount(depth))[:-1]) if len(depth) else []

    def infer(self, score: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum-product: each node's probability of a yes, and those of its parent's and its own answers together."""
        own = np.stack([np.zeros_like(score), score], axis=1)
        sent = np.zeros((len(score), 2))
        for level in self.levels[:0:-1]:  # upward: what a child says about its parent's answers
            sent[level] = np.logaddexp.reduce(pairs[self.kind[level]] + own[level][:, None, :], axis=2)
            for answer in (0, 1):
                own[:, answer] += np.bincount(self.parent[level], sent[level, answer], len(own))
        both = np.zeros((len(score), 2, 2))
        for level in self.levels[1:]:  # downward: the parent's view without what this child said
            parent = own[self.parent[level]] - sent[level]
            joint = parent[:, :, None] + pairs[self.kind[level]] + own[level][:, None, :]
            joint -= np.logaddexp.reduce(joint.reshape(-1, 4), axis=1)[:, None, None]
            both[level] = np.exp(joint)
            own[level] = np.logaddexp.reduce(joint, axis=1)
        return 1 / (1 + np.exp(np.clip(own[:, 0] - own[:, 1], -50, 50))), both


def fit_page_model(pages: list[str] | None = None, steps: int = 150, ridge: float = 0.02) -> PageModel:
    """Learn from labelled pages, by default those of ``page_examples``, which tells how to label them.

    The likelihood of all labels is climbed by its exact gradient: how often a feature or a pair of
    answers stands in the labels, less how often the model expects it.
    """
    trees = Trees()
    for page in pages if pages is not None else labelled_pages():
        trees.read(page)
    known = {f: i for i, f in enumerate(sorted({f for features in trees.features for f in features}))}
    rows, columns = _feature_places(trees, known)
    forest, main = _Forest(trees), np.array(trees.main, int)
    child = np.flatnonzero(forest.parent >= 0)
    place = forest.kind[child] * 4 + main[forest.parent[child]] * 2 + main[child]
    seen = np.r_[np.bincount(columns, main[rows], len(known)), np.bincount(place, minlength=PAIRS)]
    weights, step, before = np.zeros(len(seen)), np.full(len(seen), 0.1), np.zeros(len(seen))
    for _ in range(steps):  # each weight has a step of its own that grows while its slope keeps its sign
        score = np.bincount(rows, weights[:len(known)][columns], len(main))
        chance, both = forest.infer(score, weights[len(known):].reshape(-1, 2, 2))
        expected = np.zeros((PAIRS // 4, 4))
        np.add.at(expected, forest.kind[child], both[child].reshape(-1, 4))
        slope = seen - np.r_[np.bincount(columns, chance[rows], len(known)), expected.ravel()] - ridge * weights
        step = np.clip(step * np.where(slope * before > 0, 1.2, np.where(slope * before < 0, 0.5, 1)), 1e-6, 1)
        weights += step * np.sign(slope)
        before = slope
    return PageModel(known, weights[:len(known)], weights[len(known):].reshape(-1, 2, 2))


def extract_main_text(pages: DataFrame, model: PageModel) -> DataFrame:
    """The main text of each page: ``page_id, url, text``, blocks in page order with a line each.

    White space inside a block becomes one space and character references are decoded. Null and empty
    pages, and pages without main text, give an empty text. Repeated rows give one row each.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees = Trees()
            for page in batch["html"].to_pylist():
                trees.read(page)
            chance = model.probabilities(trees)
            texts = ["\n".join(text for node, text in page if chance[node] > SURE) for page in trees.texts]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    whole = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    return whole.mapInArrow(extract, "page_id long, url string, text string")
