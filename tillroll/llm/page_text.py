"""Main text of web pages: boosted trees over the elements, decoded as a hierarchy.

Every element of a page gets features from its tag, the words in its class and
id, the density of text, links and paragraphs below it, its depth and its
siblings.  Gradient-boosted trees say how likely the element belongs to the
main text.  A pass over the tree then picks the most likely set of elements in
which nothing is kept below an element that is dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from math import log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.page_layouts import FURNITURE, MAIN_CLASSES, layouts
from tillroll.llm.workers import with_package

# Elements without an end tag, elements that show no text, and elements that stay within a line.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
HIDDEN = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object", "select", "textarea", "button"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "dfn", "em", "font", "i", "kbd", "label", "mark", "q", "s", "samp"}
INLINE |= {"small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "ins", "del", "img"}
# What a head may hold; anything else begins the body.  Controls hold no blocks, so a block ends one that was left open.
HEAD_CONTENT = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
CONTROLS = {"button", "select"}
NO_BLOCKS = INLINE | VOID | {"option", "optgroup", "svg", "script", "style", "template"}
CLOSES_ITSELF = {"li": {"ul", "ol"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "tr": {"table"}, "option": {"select"}, "dd": {"dl"}, "dt": {"dl"}}
TAGS = ["article", "main", "section", "div", "p", "nav", "header", "footer", "aside", "form", "ul", "li", "table", "h1", "h2", "blockquote", "body"]
TOGETHER = 100
_TOKEN = re.compile(r"[a-z]+")
MAIN_WORDS = {w for name in MAIN_CLASSES for w in _TOKEN.findall(name)}
KIND_WORDS = [{w for name in names for w in _TOKEN.findall(name)} - MAIN_WORDS for names in FURNITURE.values()]


class Element:
    """One block element: its place in the tree and what lies in it."""

    __slots__ = ("tag", "words", "parent", "depth", "children", "chars", "linked", "paragraphs", "elements", "main")

    def __init__(self, tag: str, words: set[str], parent: int, depth: int, main: bool):
        self.tag, self.words, self.parent, self.depth, self.main = tag, words, parent, depth, main
        self.children, self.chars, self.linked, self.paragraphs, self.elements = 0, 0, 0, int(tag == "p"), 1


class PageTree(HTMLParser):
    """Block elements of a page in order, and its text as (element, string); None marks a break."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("html", set(), -1, 0, False)]
        self.open, self.text, self.hidden, self.links = [("html", 0)], [], 0, 0
        self.feed(html)
        self.close()
        for i in range(len(self.elements) - 1, 0, -1):
            element, parent = self.elements[i], self.elements[self.elements[i].parent]
            parent.children += 1
            for name in ("chars", "linked", "paragraphs", "elements"):
                setattr(parent, name, getattr(parent, name) + getattr(element, name))

    def _pop(self, until: int) -> None:
        for tag, _ in self.open[until:]:
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
        if any(tag not in INLINE for tag, _ in self.open[until:]):
            self.text.append((0, None))
        del self.open[until:]

    def _find(self, tags: set[str], barriers: set[str]) -> int | None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                return i
            if self.open[i][0] in barriers:
                return None
        return None

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.open[-1][0] == "head" and tag not in HEAD_CONTENT:
            self._pop(len(self.open) - 1)
        if tag not in NO_BLOCKS and (at := self._find(CONTROLS, set())) is not None:
            self._pop(at)
        if tag in VOID:
            if tag not in INLINE:
                self.text.append((0, None))
            return
        if tag not in INLINE and (at := self._find({"p"}, {"td", "th", "button", "object"})) is not None:
            self._pop(at)
        if tag in CLOSES_ITSELF and (at := self._find({tag}, CLOSES_ITSELF[tag])) is not None:
            self._pop(at)
        own = self.open[-1][1]
        if tag not in INLINE:
            values = dict(attrs)
            words = set(_TOKEN.findall(f"{values.get('class') or ''} {values.get('id') or ''} {values.get('role') or ''}".lower()))
            self.elements.append(Element(tag, words, own, self.elements[own].depth + 1, "data-main" in values))
            own = len(self.elements) - 1
            self.text.append((own, None))
        self.open.append((tag, own))
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if (at := self._find({tag}, set())) is not None:
            self._pop(at)

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self._pop(len(self.open) - 1)
        if not self.hidden:
            own = self.open[-1][1]
            self.text.append((own, data))
            self.elements[own].chars += len(data.strip())
            self.elements[own].linked += len(data.strip()) if self.links else 0

    def features(self) -> np.ndarray:
        whole, rows, above = max(1, self.elements[0].chars), [], []
        place = [0] * len(self.elements)
        for element in self.elements:
            parent = element.parent
            if parent >= 0:
                place[parent] += 1
            kinds = [float(bool(element.words & words)) for words in KIND_WORDS] + [float(element.tag in ("nav", "footer", "aside", "form"))]
            inherited = list(map(max, kinds, above[parent])) if parent >= 0 else kinds
            above.append(inherited)
            own = self.elements[parent] if parent >= 0 else element
            rows.append(
                [float(element.tag == tag) for tag in TAGS]
                + kinds
                + inherited
                + [
                    float(bool(element.words & MAIN_WORDS)),
                    log1p(element.chars),
                    element.chars / whole,
                    element.linked / max(1, element.chars),
                    element.chars / element.elements,
                    element.paragraphs,
                    element.depth,
                    own.children,
                    place[parent] / max(1, own.children) if parent >= 0 else 0.0,
                    element.chars / max(1, own.chars),
                ]
            )
        return np.array(rows)


class BoostedTrees:
    """Logistic gradient boosting with small trees, kept as arrays of (feature, threshold) and leaf values."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.3):
        self.depth, self.trees = depth, []
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 24)[1:-1])) for column in rows.T]
        margin = np.zeros(len(rows))
        for _ in range(trees):
            chance = 1 / (1 + np.exp(-margin))
            gradient, curve = labels - chance, chance * (1 - chance)
            feature, threshold = np.zeros(2**depth - 1, int), np.full(2**depth - 1, np.inf)
            node = np.zeros(len(rows), int)
            for level in range(depth):
                for at in range(2**level - 1, 2 ** (level + 1) - 1):
                    inside = np.flatnonzero(node == at)
                    if len(inside) >= 10:
                        feature[at], threshold[at] = self._split(rows[inside], gradient[inside], curve[inside], cuts)
                node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
            leaf = node - (2**depth - 1)
            values = rate * np.bincount(leaf, gradient, 2**depth) / (np.bincount(leaf, curve, 2**depth) + 1)
            self.trees.append((feature, threshold, values))
            margin += values[leaf]

    @staticmethod
    def _split(rows, gradient, curve, cuts) -> tuple[int, float]:
        best = (1e-6, 0, np.inf)
        base = gradient.sum() ** 2 / (curve.sum() + 1)
        for i, thresholds in enumerate(cuts):
            bin_of = np.searchsorted(thresholds, rows[:, i])
            left = np.cumsum(np.bincount(bin_of, gradient, len(thresholds) + 1))[:-1]
            weight = np.cumsum(np.bincount(bin_of, curve, len(thresholds) + 1))[:-1]
            gain = left**2 / (weight + 1) + (gradient.sum() - left) ** 2 / (curve.sum() - weight + 1) - base
            if len(gain) and gain.max() > best[0]:
                best = (gain.max(), i, thresholds[gain.argmax()])
        return best[1], best[2]

    def margins(self, rows: np.ndarray) -> np.ndarray:
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for feature, threshold, values in self.trees:
            node = np.zeros(len(rows), int)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += values[node - (2**self.depth - 1)]
        return total


def train_page_model() -> BoostedTrees:
    """Fit on the made-up layouts.  An element is main text if it lies in the marked one outside furniture, or holds it."""
    rows, labels = [], []
    furniture = set().union(*KIND_WORDS)
    for html in layouts():
        tree = PageTree(html)
        state = []
        for element in tree.elements:
            inside = element.parent >= 0 and state[element.parent]
            state.append((element.main or inside) and not (element.words & furniture and not element.main) and element.tag not in HIDDEN)
        for i in range(len(state) - 1, 0, -1):
            if tree.elements[i].main:
                while i > 0:
                    i = tree.elements[i].parent
                    state[i] = True
        rows.append(tree.features())
        labels += state
    return BoostedTrees(np.vstack(rows), np.array(labels, dtype=float))


def kept_elements(elements: list[Element], margins: np.ndarray) -> np.ndarray:
    """The most likely choice of elements in which whatever is kept has a kept parent."""
    gain = np.clip(margins, -6, 6) * np.array([1 + log1p(e.chars) for e in elements])
    for i in range(len(elements) - 1, 0, -1):
        gain[elements[i].parent] += max(0.0, gain[i])
    kept = np.zeros(len(elements), dtype=bool)
    kept[0] = True
    for i in range(1, len(elements)):
        kept[i] = kept[elements[i].parent] and gain[i] > 0
    return kept


def main_text(html: str | None, model: BoostedTrees) -> str:
    """The main text of one page: its blocks in order, joined by single spaces."""
    return main_texts([html], model)[0]


def main_texts(pages: list[str | None], model: BoostedTrees) -> list[str]:
    """The main text of each page; the trees judge the elements of all pages together."""
    trees = [PageTree(html or "") for html in pages]
    margins = model.margins(np.vstack([tree.features() for tree in trees]))
    found, at = [], 0
    for tree in trees:
        kept = kept_elements(tree.elements, margins[at : at + len(tree.elements)])
        at += len(tree.elements)
        found.append(" ".join("".join(" " if data is None else data for own, data in tree.text if data is None or kept[own]).split()))
    return found


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """All columns of ``pages`` except ``html``, with its main ``text`` (empty if there is none).

    Null and empty pages have no text, and broken markup is read as browsers
    read it, as far as it goes: a head without an end stops where the body begins.  An existing ``text`` column is replaced.
    """
    trees = model or train_page_model()
    parts = (trees.depth, trees.trees)
    kept = pages.drop("text")
    others = [c for c in kept.columns if c != "html"]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = BoostedTrees.__new__(BoostedTrees)
        known.depth, known.trees = parts
        for batch in batches:
            pages = batch["html"].to_pylist()
            texts = [text for i in range(0, len(pages), TOGETHER) for text in main_texts(pages[i : i + TOGETHER], known)]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in others], pa.array(texts, pa.string())], [*others, "text"])

    return with_package(kept).mapInArrow(extract, kept.select(*others, F.lit("").cast("string").alias("text")).schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
