"""Main text of web pages, by a tree-structured graphical model over DOM nodes.

Every block element and every block of text is a node that is content or not. Weights
on a node's own features and potentials between parent and child score a labelling.
Sum-product messages, first up, then down the tree, give each node's marginal; the
blocks that are more likely content than not form the text. The weights maximise the
likelihood of labelled pages, whose gradient the same messages give.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.page_layouts import labelled_pages
from pulsegrid.session import table

SKIPPED = frozenset("head title script style noscript template svg iframe object canvas audio video select textarea button".split())
#: Any other start tag ends a head that is still open, as its end tag may be left out.
IN_HEAD = frozenset("html head base link meta title style script noscript noframes template".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "html body article main section div header footer nav aside form fieldset p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd "
    "table caption thead tbody tfoot tr td th blockquote pre figure figcaption address details summary dialog hr center".split())
#: A start tag of the key ends an open element of the values.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Words in class, id and role that tell what an element is for.
HINTS = {
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs toc pagination pager tabs",
    "advert": "ad ads advert advertisement advertising sponsor sponsored promo promotion banner",
    "comments": "comment comments commentlist discussion disqus replies reply respond",
    "footer": "footer copyright legal contentinfo",
    "header": "header masthead topbar logo",
    "sidebar": "sidebar aside widget related recommended trending popular complementary",
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe subscription signup paywall",
    "form": "form search login",
    "share": "share sharing social follow",
    "article": "article post entry content story main body text",
}
_HINT = {word: name for name, words in HINTS.items() for word in words.split()}
_CUT_TAG = re.compile(r"<[A-Za-z/!?][^<>]*\Z")  # a page may end within a tag
_PARTS = re.compile(r"[A-Z]?[a-z]+")
_FEATURES: dict[str, int] = {name: i for i, name in enumerate([
    "element", "text", *(f"<{t}>" for t in sorted(BLOCKS)), *(f"hint {h}" for h in HINTS), *(f"in <{t}>" for t in sorted(BLOCKS)),
    "1 word", "2-4 words", "5-14 words", "15-39 words", "40 words", "no link", "some link", "mostly link", "sentence"])}
_APART = {_FEATURES[n] for n in ("<nav>", "<header>", "<footer>", "<aside>", "<form>", *(f"hint {h}" for h in HINTS if h != "article"))}


@dataclass
class Tree:
    """Nodes in page order; text is None for elements."""

    parents: list[int] = field(default_factory=list)
    depths: list[int] = field(default_factory=list)
    features: list[list[int]] = field(default_factory=list)
    texts: list[str | None] = field(default_factory=list)
    labels: list[int] = field(default_factory=list)


class _Builder(HTMLParser):
    """Adds one page to a tree."""

    def __init__(self, tree: Tree):
        super().__init__(convert_charrefs=True)
        self.tree = tree
        self.open: list[tuple[str, int, int]] = []  # tag, node, label
        self.parts: list[str] = []
        self.linked: list[str] = []
        self.links = 0
        self.skipped: list[str] = []
        self._node("html", [_FEATURES["<html>"]], None, 0)

    def _node(self, tag: str, found: list[int], text: str | None, label: int) -> None:
        tree = self.tree
        tree.parents.append(self.open[-1][1] if self.open else -1)
        tree.depths.append(len(self.open))
        tree.features.append(found)
        tree.texts.append(text)
        tree.labels.append(label)
        if text is None:
            self.open.append((tag, len(tree.parents) - 1, label))

    def _end_block(self) -> None:
        words = "".join(self.parts).split()
        linked = len("".join(self.linked).split())
        self.parts.clear()
        self.linked.clear()
        if words:
            tag, _, label = self.open[-1]
            size = next(n for n, most in (("1 word", 1), ("2-4 words", 4), ("5-14 words", 14), ("15-39 words", 39), ("40 words", len(words))) if len(words) <= most)
            link = "no link" if not linked else "some link" if 2 * linked < len(words) else "mostly link"
            names = ["text", f"in <{tag}>", size, link] + ["sentence"] * (words[-1][-1] in ".!?:;\"'”»)")
            self._node("", [_FEATURES[n] for n in names], " ".join(words), label)

    def _close(self, place: int) -> None:
        self._end_block()
        del self.open[max(place, 1):]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if "head" in self.skipped and (tag == "body" or self.skipped[-1] == "head" and tag not in IN_HEAD):
            self.skipped.clear()
        if self.skipped:
            inner = self.skipped[-1] == "head" and tag not in VOID and tag not in ("html", "head")
            if inner or tag == self.skipped[-1] != "head":
                self.skipped.append(tag)
            return
        if tag == "body":
            self._end_block()
        if tag in SKIPPED:
            self.skipped.append(tag)
        elif tag == "a":
            self.links += 1
        elif tag == "br":
            self.parts.append(" ")
        elif tag in BLOCKS and tag not in ("html", "body"):
            self._end_block()
            ends = ENDS.get(tag, ())
            for place in range(len(self.open) - 1, 0, -1):
                name = self.open[place][0]
                if name == "p" or name in ends:
                    self._close(place)
                    if name in ends and tag != "tr":
                        break
                elif name in ("ul", "ol", "dl", "table", "div", "article", "section", "main"):
                    break
            if tag in VOID:
                return
            known = dict(attrs)
            hints = {_HINT[w.lower()] for a in ("class", "id", "role") if known.get(a) for w in _PARTS.findall(known[a]) if w.lower() in _HINT}
            label = int(known["data-main"] == "1") if "data-main" in known else self.open[-1][2]
            self._node(tag, [_FEATURES["element"], _FEATURES[f"<{tag}>"], *(_FEATURES[f"hint {h}"] for h in sorted(hints))], None, label)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if self.skipped and self.skipped[-1] == tag:
            self.skipped.pop()

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            if tag == "head" and tag in self.skipped:
                self.skipped.clear()
            elif tag == self.skipped[-1]:
                self.skipped.pop()
        elif tag == "a":
            self.links = max(0, self.links - 1)
        elif tag in BLOCKS:
            place = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] == tag), 0)
            if place:
                self._close(place)
            else:
                self._end_block()

    def handle_data(self, data: str) -> None:
        if self.skipped == ["head"] and data.strip("\ufeff \t\r\n\f"):
            self.skipped.clear()
        if not self.skipped:
            self.parts.append(data)
            if self.links:
                self.linked.append(data + " ")

    def finish(self) -> None:
        self.close()
        self._end_block()


def read_pages(pages: list[str]) -> tuple[Tree, list[int]]:
    """One forest of all pages, and the first node of each."""
    tree, roots = Tree(), []
    for page in pages:
        roots.append(len(tree.parents))
        builder = _Builder(tree)
        builder.feed(_CUT_TAG.sub("", page))
        builder.finish()
    return tree, roots


@dataclass
class ContentModel:
    """weights: of each feature for content; potentials[kind][parent][child], by kind of the child.

    Kinds: 0 plain elements, 1 text, 2 elements whose tag or hints set them apart.
    """

    weights: np.ndarray
    potentials: np.ndarray


class Forest:
    """The structure of a tree, ready for message passing by depth."""

    def __init__(self, tree: Tree):
        self.parents = np.array(tree.parents)
        self.kinds = np.array([1 if t is not None else 2 * any(f in _APART for f in own) for t, own in zip(tree.texts, tree.features)], int)
        depths = np.array(tree.depths)
        order = np.argsort(depths, kind="stable")
        self.levels = np.split(order, np.flatnonzero(np.diff(depths[order])) + 1)[1:]
        self.nodes = np.repeat(np.arange(len(depths)), [len(f) for f in tree.features])
        self.features = np.array([f for own in tree.features for f in own], int)

    def sum_product(self, model: ContentModel) -> tuple[np.ndarray, np.ndarray]:
        """The chance of content for every node, and of (parent, child) labels for every edge."""
        below = np.zeros((len(self.parents), 2))
        below[:, 1] = np.bincount(self.nodes, model.weights[self.features], len(below))
        messages = np.zeros_like(below)
        for level in self.levels[::-1]:
            scores = model.potentials[self.kinds[level]] + below[level][:, None, :]
            messages[level] = np.logaddexp(scores[..., 0], scores[..., 1])
            np.add.at(below, self.parents[level], messages[level])
        above = np.zeros_like(below)
        pairs = np.zeros((len(below), 2, 2))
        for level in self.levels:
            up = self.parents[level]
            scores = (below[up] + above[up] - messages[level])[:, :, None] + model.potentials[self.kinds[level]]
            above[level] = np.logaddexp(scores[:, 0], scores[:, 1])
            scores = scores + below[level][:, None, :]
            chances = np.exp(scores - scores.max((1, 2), keepdims=True))
            pairs[level] = chances / chances.sum((1, 2), keepdims=True)
        both = below + above
        return 1 / (1 + np.exp(np.clip(both[:, 0] - both[:, 1], -500, 500))), pairs


def fit_content_model(pages: list[str], steps: int = 150, rate: float = 0.2, decay: float = 1e-5) -> ContentModel:
    """Maximum likelihood on labelled pages, by Adam on all of them."""
    tree, _ = read_pages(pages)
    forest, labels = Forest(tree), np.array(tree.labels)
    inner = forest.parents >= 0
    seen = np.zeros((len(labels), 2, 2))
    seen[np.flatnonzero(inner), labels[forest.parents[inner]], labels[inner]] = 1
    model = ContentModel(np.zeros(len(_FEATURES)), np.zeros((3, 2, 2)))
    params = [model.weights, model.potentials]
    means, squares = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1):
        chances, pairs = forest.sum_product(model)
        weights = np.bincount(forest.features, (labels - chances)[forest.nodes], len(model.weights))
        edges = np.stack([(seen - pairs)[inner & (forest.kinds == k)].sum(0) for k in range(3)])
        for p, g, m, v in zip(params, (weights, edges), means, squares):
            g = g / len(labels) - decay * p
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p += rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return model


def main_texts(pages: list[str], model: ContentModel) -> list[str]:
    """The content blocks of each page, joined by line feeds."""
    tree, roots = read_pages(pages)
    if not roots:
        return []
    chances, _ = Forest(tree).sum_product(model)
    ends = [*roots[1:], len(tree.parents)]
    return ["\n".join(t for t, c in zip(tree.texts[a:b], chances[a:b]) if t is not None and c >= 0.5) for a, b in zip(roots, ends)]


def _extract(model: ContentModel, pages: int = 64) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, pages):
                part = batch.slice(start, pages)
                texts = main_texts([h or "" for h in part.column("html").to_pylist()], model)
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])
    return run


def extract_main_text(pages: DataFrame, model: ContentModel | None = None) -> DataFrame:
    """The main text of every page: page_id, url, text.

    Character references are decoded, white space inside a block becomes one space, and
    blocks are joined by a line feed. A null or empty page, or one without main text,
    gives an empty string. Needs columns page_id, url and html; others are ignored.
    """
    model = model or fit_content_model(labelled_pages())
    return pages.select("page_id", "url", "html").mapInArrow(_extract(model), "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages and its length in code points."""
    return extract_main_text(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
