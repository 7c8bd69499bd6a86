"""Extract the main text of web pages: boosted trees judge DOM nodes, a pass over the tree settles them.

Pages that mark their article (``article``, ``main``) serve as examples, so no page has to
be labelled by hand.  The trees then judge every block of every page, marked or not.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXAMPLE_PAGES = 400
#: Names of tags, and words in class, id and role, that tell what a part of a page is for.
CONTENT = frozenset("article articlebody content entry main post story".split())
CLUTTER = frozenset(
    "ad ads advert advertisement alert aside banner breadcrumb breadcrumbs button comment comments complementary consent cookie cookies dialog "
    "disqus footer form header menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply search share "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_SILENT = frozenset("datalist head iframe noscript object script select style svg template textarea title".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
#: A start tag ends the open element of the same group that it cannot lie in.
_ENDS = {t: ("p",) for t in "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()}
_ENDS |= {"li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
_ENDS["body"] = ("head",)
#: What can lie in a head; any other tag, and any text, ends it.
_IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
_HOLDERS = frozenset("article aside body div dl footer form header main nav ol section table td th ul".split())
_tokens = re.compile(r"[a-z0-9]+").findall
_comment_end = re.compile("--!?>").search
FEATURES = (
    "content", "clutter", "content_above", "clutter_above", "depth", "chars", "links", "commas", "subtree_chars", "subtree_links",
    "subtree_density", "siblings", "sibling_chars", "place", "heading", "item",
)


class Page(HTMLParser):
    """The blocks of a page as parallel lists, a parent always before its children, and the text in page order.

    Inline elements belong to the block around them.  Text of scripts, styles, the head and
    the like is left out, character references are decoded, and missing end tags are implied.
    """

    def __init__(self, html: str | None) -> None:
        super().__init__(convert_charrefs=True)
        self.parent, self.tags, self.marks, self.depth = [0], ["page"], [(False, False)], [0]
        self.elements, self.text, self.linked = [1], [0], [0]
        self.pieces: list[tuple[int, list[str]]] = [(0, [])]
        self._open: list[tuple[str, int]] = [("page", 0)]  # tag, and its block
        # How many elements of each tag are open: in all, and from each open holder on.
        self._count: Counter[str] = Counter()
        self._within: list[Counter[str]] = [Counter()]
        self._silent = self._links = 0
        self.feed(html or "")
        self.close()

    def _pop(self, to: int) -> None:
        for tag, _ in reversed(self._open[to:]):
            self._count[tag] -= 1
            self._within[-1][tag] -= 1
            if tag in _HOLDERS:
                self._within.pop()
            self._silent -= tag in _SILENT
            self._links -= tag == "a"
        block = self._open[-1][1]
        del self._open[to:]
        if self._open[-1][1] != block:
            self.pieces.append((self._open[-1][1], []))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._open[-1][0] == "head" and tag not in _IN_HEAD:
            self._pop(len(self._open) - 1)
        ends = _ENDS.get(tag, ())
        if any(self._within[-1][t] for t in ends):
            self._pop(next(k for k in range(len(self._open) - 1, 0, -1) if self._open[k][0] in ends))
        block = self._open[-1][1]
        self.elements[block] += 1
        if tag in _VOID:
            if tag in ("br", "hr"):
                self.pieces[-1][1].append(" ")
            return
        if tag not in _INLINE:
            words = {tag}
            for name, value in attrs:
                if value and name in ("class", "id", "role", "itemprop"):
                    words.update(_tokens(value.lower()))
            self.parent.append(block)
            self.tags.append(tag)
            self.marks.append((not words.isdisjoint(CONTENT), not words.isdisjoint(CLUTTER)))
            self.depth.append(self.depth[block] + 1)
            for counts, start in ((self.elements, 1), (self.text, 0), (self.linked, 0)):
                counts.append(start)
            block = len(self.parent) - 1
            self.pieces.append((block, []))
        self._silent += tag in _SILENT
        self._links += tag == "a"
        self._open.append((tag, block))
        if tag in _HOLDERS:
            self._within.append(Counter())
        self._count[tag] += 1
        self._within[-1][tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash does not close an HTML element

    def handle_endtag(self, tag: str) -> None:
        if self._count[tag]:
            self._pop(next(k for k in range(len(self._open) - 1, 0, -1) if self._open[k][0] == tag))

    # The whole page is fed at once, so a comment or declaration without an end goes on to the end of the page.

    def parse_comment(self, i: int, report: bool = True) -> int:
        end = _comment_end(self.rawdata, i + 2)
        return end.end() if end else len(self.rawdata)

    def parse_html_declaration(self, i: int) -> int:
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else len(self.rawdata)

    def parse_endtag(self, i: int) -> int:
        return super().parse_endtag(i) if self.rawdata.find(">", i) >= 0 else len(self.rawdata)

    parse_pi = parse_bogus_comment = parse_html_declaration

    def handle_data(self, data: str) -> None:
        if self._open[-1][0] == "head" and data.strip():
            self._pop(len(self._open) - 1)
        if not self._silent:
            block = self._open[-1][1]
            self.pieces[-1][1].append(data)
            self.text[block] += len(data)
            self.linked[block] += len(data) if self._links else 0

    def features(self) -> np.ndarray:
        """One row of ``FEATURES`` per block."""
        n = len(self.parent)
        parent, depth = np.array(self.parent), np.array(self.depth)
        text, links, elements = (np.array(x, float) for x in (self.text, self.linked, self.elements))
        marks = np.array(self.marks, float)
        under = np.stack([text, links, elements], axis=1)
        for k in range(n - 1, 0, -1):
            under[parent[k]] += under[k]
        above = marks.copy()
        for k in range(1, n):
            above[k] = np.maximum(above[k], above[parent[k]])
        commas = np.zeros(n)
        for block, parts in self.pieces:
            commas[block] += sum(p.count(",") + p.count(".") for p in parts)
        children = np.bincount(parent[1:], minlength=n)
        around = under[parent, 0] / np.maximum(children[parent], 1)
        return np.stack(
            [
                *marks.T, *above.T, depth, np.log1p(text), links / np.maximum(text, 1), commas / np.maximum(text, 1), np.log1p(under[:, 0]),
                under[:, 1] / np.maximum(under[:, 0], 1), under[:, 0] / under[:, 2], children[parent], np.log1p(around), np.arange(n) / n,
                np.array([t[0] == "h" and t[1:].isdigit() for t in self.tags]), np.array([t in ("li", "td", "dd") for t in self.tags]),
            ],
            axis=1,
        )

    def main_text(self, odds: np.ndarray) -> str:
        """The text of the blocks chosen by their log odds of being main text.

        Going down the tree, a page passes from outside into main text and from there into clutter
        within it, never back: no block is chosen below one that was thrown out of the main text, and none
        is thrown out alone where its surroundings outweigh it.  Of all such choices the one with the
        highest sum of odds, each weighed by the block's own text, is taken.
        """
        n = len(self.parent)
        inside = odds * np.log1p(self.text)
        outside = np.zeros(n)
        for k in range(n - 1, 0, -1):
            inside[self.parent[k]] += max(inside[k], 0.0)
            outside[self.parent[k]] += max(inside[k], outside[k])
        state = np.zeros(n, int)  # 0 not yet in the main text, 1 in it, 2 out again
        for k in range(n):
            before = state[self.parent[k]] if k else 0
            if before == 0:
                state[k] = inside[k] > outside[k]
            else:
                state[k] = 1 if before == 1 and inside[k] >= 0 else 2
        blocks = (" ".join("".join(parts).split()) for block, parts in self.pieces if state[block] == 1)
        return " ".join(b for b in blocks if b)


class Trees:
    """The fitted trees as flat arrays, to judge nodes where the pages are."""

    def __init__(self, model: GBTClassificationModel) -> None:
        nodes: list[list[float]] = []

        def add(node) -> int:
            at = len(nodes)
            nodes.append([0, 0, at, at, node.prediction()])
            if node.subtreeDepth():
                nodes[at][:2] = node.split().featureIndex(), node.split().threshold()
                nodes[at][2], nodes[at][3] = add(node.leftChild()), add(node.rightChild())
            return at

        self.roots = [add(tree._call_java("rootNode")) for tree in model.trees]
        self.levels = max(tree.depth for tree in model.trees)
        self.weights = np.array(model.treeWeights)
        table = np.array(nodes)
        self.feature, self.left, self.right = (table[:, k].astype(int) for k in (0, 2, 3))
        self.threshold, self.value = table[:, 1], table[:, 4]

    def odds(self, rows: np.ndarray) -> np.ndarray:
        at = np.tile(self.roots, (len(rows), 1))
        every = np.arange(len(rows))[:, None]
        for _ in range(self.levels):
            at = np.where(rows[every, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
        return 2 * (self.value[at] @ self.weights)


def _rule_odds(rows: np.ndarray) -> np.ndarray:
    """Where there was nothing to learn from: main text is whatever is not marked as clutter."""
    return 1.0 - 2.0 * rows[:, FEATURES.index("clutter_above")]


def train(pages: DataFrame, example_pages: int = EXAMPLE_PAGES, seed: int = 11) -> Trees | None:
    """Fit on the blocks of at most ``example_pages`` pages that mark their main text, chosen by hash.

    A block is main text if it lies in marked content and not in clutter.  Every example comes again with
    the marks blanked, so that the trees also learn what text looks like where nothing is marked, and
    with the other features of some other block of its page, so that marks count in pages built
    differently.  None if no page has both kinds of blocks.
    """

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = [FEATURES.index(c) for c in ("content", "clutter", "content_above", "clutter_above")]
        for batch in batches:
            for html in batch.column(0).to_pylist():
                page, rng = Page(html), np.random.default_rng(len(html))
                rows = page.features()[np.array(page.text) > 0]
                label = (rows[:, marks[2]] > 0) & (rows[:, marks[3]] == 0)
                blank, mixed = rows.copy(), [rows[rng.permutation(len(rows))] for _ in range(3)]
                blank[:, marks] = 0
                for other in mixed:
                    other[:, marks] = rows[:, marks]
                rows, label = np.concatenate([rows, blank, *mixed]), np.tile(label, 5)
                yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.list_(pa.float64())), pa.array(label.astype(float))], ["row", "label"])

    marked = pages.where(F.rlike(F.lower("html"), F.lit("<(article|main)[ >]"))).select("page_id", F.xxhash64("page_id", F.lit(seed)).alias("place"))
    chosen = F.broadcast(marked.orderBy("place", "page_id").limit(example_pages).select(F.col("page_id").alias("_id")).distinct())
    html = pages.select("page_id", "html").join(chosen, F.col("page_id") == F.col("_id"), "left_semi").select("html")
    blocks = html.mapInArrow(examples, "row array<double>, label double").select(array_to_vector("row").alias("features"), "label", F.xxhash64("row", "label").alias("place"))
    blocks = blocks.coalesce(1).sortWithinPartitions("place").select("features", "label").cache()  # a few hundred pages
    try:
        if blocks.select("label").distinct().count() < 2:
            return None
        return Trees(GBTClassifier(maxIter=15, maxDepth=4, stepSize=0.3, seed=seed).fit(blocks))
    finally:
        blocks.unpersist()


def extract(pages: DataFrame, trees: Trees | None) -> DataFrame:
    """``page_id, url, text``: the main text of every page, from its whole HTML.

    White space within a block becomes one space, and blocks are joined by one space in page
    order.  The text is empty for null or empty HTML and where no main text is found.  Every row of
    ``pages`` comes back once; columns other than ``page_id``, ``url`` and ``html`` are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odds = trees.odds if trees else _rule_odds
        for batch in batches:
            texts = []
            for at in range(0, batch.num_rows, 100):
                found = [Page(html) for html in batch.column(2).slice(at, 100).to_pylist()]
                judged = odds(np.concatenate([page.features() for page in found]))
                ends = np.cumsum([len(page.parent) for page in found])
                texts += [page.main_text(part) for page, part in zip(found, np.split(judged, ends[:-1]), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(run, "page_id long, url string, text string")
