"""Main text of web pages, chosen by boosted trees over the nodes of the page.

Every block element and every text block is a node, described by its tag and
attribute words, those of its ancestors, its depth, the text and link density of
its subtree, and its siblings.  The trees judge how likely a node holds main
text.  The choice is made for the whole page at once: a node can only be chosen
with its parent, so no main text lies in a part that was turned down.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimpath.llm.layouts import laid_out
from claimpath.llm.trees import BoostedTrees, boosted

# Elements that begin a block of their own; all others, unknown ones too, stand within a line.
BLOCKS = frozenset("address article aside blockquote body caption center col colgroup dd details dialog dir div "
                   "dl dt fieldset figcaption figure footer form frameset h1 h2 h3 h4 h5 h6 header hgroup hr html "
                   "legend li listing main menu nav noframes ol p plaintext pre search section summary table tbody "
                   "td tfoot th thead tr ul xmp".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SILENT = frozenset("script style head title noscript template select option button textarea svg "
                   "annotation annotation-xml iframe object audio video canvas".split())
# All that can stand in a head; anything else ends it, since its closing tag may be left out.
HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template "
                 "title".split())
# An opening tag ends an open element of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Parent of whatever lies inside a silent part; it forms no nodes and ends no lines.
UNSEEN = -1
SCOPES = frozenset("ul ol dl table body html div section article".split())


@dataclass
class Node:
    tag: str
    parent: int
    depth: int
    words: frozenset[str] = frozenset()
    main: int | None = None
    text: str = ""
    linked: int = 0
    children: list[int] = field(default_factory=list)


class _Page(HTMLParser):
    """Builds the node list in page order; text blocks are ``#text`` nodes."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("#page", -1, 0)]
        self.open: list[tuple[str, int]] = [("#page", 0)]      # inline elements share their block
        self.pieces: list[str] = []
        self.linked = self.links = self.silent = 0

    def flush(self):
        text = " ".join("".join(self.pieces).split())
        if text:
            self.add("#text", frozenset(), None)
            self.nodes[-1].text, self.nodes[-1].linked = text, min(self.linked, len(text))
        self.pieces, self.linked = [], 0

    def add(self, tag, words, main) -> int:
        parent = self.open[-1][1]
        self.nodes.append(Node(tag, parent, self.nodes[parent].depth + 1, words, main))
        self.nodes[parent].children.append(len(self.nodes) - 1)
        return len(self.nodes) - 1

    def close_to(self, place: int):
        for tag, _ in self.open[place:]:
            self.silent -= tag in SILENT
            self.links -= tag == "a"
        if any(tag in BLOCKS and parent != UNSEEN for tag, parent in self.open[place:]):
            self.flush()
        del self.open[place:]

    def end_head(self):
        for place, (tag, _) in enumerate(self.open):
            if tag == "head":
                self.close_to(place)
                return

    def handle_starttag(self, tag, attrs):
        if tag == "body" or self.open[-1][0] == "head" and tag not in HEAD:
            self.end_head()
        if self.silent and self.open[-1][0] != "head":
            if tag not in VOID:
                self.open.append((tag, UNSEEN))
                self.silent += tag in SILENT
                self.links += tag == "a"
            return
        if tag in VOID:
            if tag == "hr":
                self.flush()
            self.pieces.append(" ")
            return
        if tag in BLOCKS:
            ends = ENDS.get(tag, {"p"})
            for place in range(len(self.open) - 1, 0, -1):
                if self.open[place][0] in ends:
                    self.close_to(place)
                    break
                if self.open[place][0] in SCOPES:
                    break
        if tag not in BLOCKS:
            self.open.append((tag, self.open[-1][1]))
        else:
            self.flush()
            given = dict(attrs)
            said = " ".join(given.get(k) or "" for k in ("class", "id", "role", "itemprop"))
            main = given.get("data-main")
            self.open.append((tag, self.add(tag, frozenset(re.findall(r"[a-z]+", said.lower())),
                                            None if main not in ("0", "1") else int(main))))
        self.silent += tag in SILENT
        self.links += tag == "a"

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place][0] == tag:
                self.close_to(place)
                return
            if tag not in BLOCKS and self.open[place][0] in BLOCKS:
                return

    def handle_data(self, data):
        if self.open[-1][0] == "head" and data.strip():
            self.end_head()
        if not self.silent:
            self.pieces.append(data)
            if self.links:
                self.linked += len(data)


def page_nodes(html: str) -> list[Node]:
    page = _Page()
    page.feed(html)
    page.close()
    page.close_to(1)
    page.flush()
    return page.nodes


MEASURES = 14


def described(nodes: list[Node], names: dict[str, int]) -> np.ndarray:
    """Feature rows of a page's nodes; ``names`` numbers the known tags and attribute words."""
    count = len(nodes)
    size = [len(n.text) for n in nodes]
    linked = [n.linked for n in nodes]
    blocks = [1 if n.text else 0 for n in nodes]
    stops = [n.text.count(".") + n.text.count(",") if n.text else 0 for n in nodes]
    for i in range(count - 1, 0, -1):
        up = nodes[i].parent
        size[up] += size[i]
        linked[up] += linked[i]
        blocks[up] += blocks[i]
        stops[up] += stops[i]
    own = [frozenset([names[w] for w in (n.tag, *n.words) if w in names]) for n in nodes]
    above = [frozenset()] * count
    same: dict[tuple[int, str], int] = {}
    for i, node in enumerate(nodes[1:], 1):
        above[i] = above[node.parent] | own[node.parent]
        same[node.parent, node.tag] = same.get((node.parent, node.tag), 0) + 1
    parents = np.array([max(n.parent, 0) for n in nodes])
    size, linked, blocks, stops = np.array([size, linked, blocks, stops], dtype=np.float32)
    some, parts = np.maximum(size, 1), np.maximum(blocks, 1)
    children = np.array([len(n.children) for n in nodes])
    rows = np.zeros((count, MEASURES + 2 * len(names)), np.float32)
    rows[:, :MEASURES] = np.stack([
        [n.depth for n in nodes], np.log1p(size), linked / some, np.log1p(blocks), size / parts,
        stops / some, size / some[0], children[parents], [same.get((n.parent, n.tag), 1) for n in nodes],
        (size / parts)[parents], (linked / some)[parents], (size / some[0])[parents], children,
        np.arange(count) / count], axis=1)
    for shift, sets in ((MEASURES, own), (MEASURES + len(names), above)):
        rows[[i for i, x in enumerate(sets) for _ in x], [shift + k for x in sets for k in x]] = 1
    return rows


def chosen(nodes: list[Node], logits: list[float]) -> list[bool]:
    """The likeliest choice of nodes in which every chosen node's parent is chosen too."""
    best = list(logits)
    for i in range(len(nodes) - 1, 0, -1):
        if best[i] > 0:
            best[nodes[i].parent] += best[i]
    keep = [value > 0 for value in best]
    for i in range(1, len(nodes)):
        keep[i] = keep[i] and keep[nodes[i].parent]
    return keep


@dataclass(frozen=True)
class PageModel:
    names: dict[str, int]
    trees: BoostedTrees


def _labels(nodes: list[Node]) -> np.ndarray:
    """1 for text blocks in parts marked as main text, and for everything above them."""
    own = np.zeros(len(nodes))
    for i, node in enumerate(nodes[1:], 1):
        if node.main is None:
            node.main = nodes[node.parent].main
        own[i] = bool(node.main and node.text)
    for i in range(len(nodes) - 1, 0, -1):
        own[nodes[i].parent] = max(own[nodes[i].parent], own[i])
    return own


def fit(pages: DataFrame, sample_rows: int = 200, layouts: int = 1200) -> PageModel:
    """Fits the trees on ``layouts`` made pages with passages of at most ``sample_rows`` pages.

    Sampled pages that mark their main text by one ``article`` or ``main``
    element are also used as they are.
    """
    some = pages.where("html is not null")
    # Ids are drawn first, so that only the sampled pages travel.
    drawn = some.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(sample_rows).distinct()
    rows = some.select("page_id", "html").join(F.broadcast(drawn), "page_id").limit(sample_rows).collect()
    sampled = [page_nodes(r.html) for r in sorted(rows, key=lambda r: (r.page_id, r.html))]
    passages = [n.text for nodes in sampled for n in nodes if len(n.text) > 20] \
        or ["No page has any text.", "So this sentence stands in for it."]
    rng = Random(5)
    trained = []
    for _ in range(layouts):
        start = rng.randrange(len(passages))
        trained.append(page_nodes(laid_out(passages[start:start + rng.randint(1, 12)], passages, rng)))
    for nodes in sampled:
        marked = [n for n in nodes if n.tag in ("article", "main")]
        if len(marked) == 1:
            marked[0].main = 1
            trained.append(nodes)
    counts: dict[str, int] = {}
    for nodes in trained:
        for name in {w for n in nodes for w in (n.tag, *n.words)}:
            counts[name] = counts.get(name, 0) + 1
    names = {name: i for i, name in enumerate(sorted(n for n, c in counts.items() if c >= 4))}
    return PageModel(names, boosted(np.concatenate([described(n, names) for n in trained]),
                                    np.concatenate([_labels(n) for n in trained])))


def main_texts(pages: list[str], model: PageModel) -> list[str]:
    """The main text of each page: its chosen blocks in page order, between blank lines."""
    parsed = [page_nodes(html) for html in pages]
    logits = model.trees.logits(np.concatenate([described(n, model.names) for n in parsed]))
    out, first = [], 0
    for nodes in parsed:
        keep = chosen(nodes, logits[first:first + len(nodes)].tolist())
        out.append("\n\n".join(n.text for n, k in zip(nodes, keep, strict=True) if k and n.text))
        first += len(nodes)
    return out


def extracted(pages: DataFrame, model: PageModel) -> DataFrame:
    """``page_id, url, text`` of every page; a null or empty page has an empty text."""
    def run(batches):
        for batch in batches:
            for low in range(0, len(batch), 64):
                part = batch.slice(low, 64)
                texts = main_texts([h.as_py() or "" for h in part["html"]], model)
                yield pa.RecordBatch.from_arrays(
                    [part["page_id"], part["url"], pa.array(texts, pa.string())],
                    ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(
        run, "page_id long, url string, text string")
