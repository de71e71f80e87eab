"""Main text of web pages by wrapper induction over pages of the same host.

Each page is parsed into a tree of elements; runs of equal siblings count as one repeated element. The trees of a host
are aligned with its most common one by simple tree matching, which pairs nodes of equal tag and class in order so that
as many as possible match. A slot is a node of that tree with all nodes paired to it. A text that a slot holds on nearly
all different pages is the host's template; texts that vary are content. Copies of a page count once.

An element that says what it is overrides the statistics: menus, headers, footers, sidebars, notices, adverts, forms,
comments, scripts and styles are never content. An ``article`` or ``main`` element excludes what stands outside; inside
it the template is left out as well. Hosts with too few different pages have no template, so there names alone decide.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinerlens.llm.url_filter import url_host
from dinerlens.sources.warehouse import materialize

#: A text is template if a slot holds it on this share of at least so many different pages.
CONSTANT_SHARE, LEAST_PAGES = 0.9, 5
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp small span "
                   "strike strong sub sup time tt u var wbr br img".split())
DROPPED = frozenset("head title nav footer aside form dialog".split())
#: Elements without text of their own that may stand inside a sentence.
DROPPED_INLINE = frozenset("script style noscript template button select textarea iframe svg canvas object".split())
DROPPED_NAMES = re.compile(
    r"(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|form|header|menu|nav|"
    r"navbar|navigation|newsletter|notice|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|"
    r"widget)", re.I)
#: Elements that hold the page or its text, whatever their names say.
KEPT = frozenset("html body main article".split())
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert".split())
BLOCK = "node: int, text: string, main: boolean"


class Page(HTMLParser):
    """Blocks of text with the node that holds them, and the page's tree as one string.

    ``blocks`` has (node, text, whether inside ``article`` or ``main``) without what is dropped by its tag, name or role.
    Unclosed elements end with their parent, an open paragraph also with the next block element.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool, bool]] = []  # tag, node, dropped, main
        self.nodes: list[tuple[int, str]] = [(-1, "")]
        self.last_child: dict[int, int] = {}
        self.blocks: list[tuple[int, str, bool]] = []
        self.text: list[str] = []
        self.muted: list[tuple[str, int]] = []  # open inline elements from a dropped one on, and the depth they stand at
        self.feed(html)
        self.close()
        self._end_block()

    def _state(self) -> tuple[str, int, bool, bool]:
        return self.open[-1] if self.open else ("", 0, False, False)

    def _end_block(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            _, node, dropped, main = self._state()
            if text and not dropped:
                self.blocks.append((node, text, main))
            self.text.clear()

    def _close(self, place: int) -> None:
        """End the open elements from ``place`` on, and the inline elements inside them."""
        del self.open[place:]
        while self.muted and self.muted[-1][1] > place:
            self.muted.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        names = dict(attrs)
        name = f"{names.get('class') or ''} {names.get('id') or ''}".split()
        unwanted = names.get("role") in DROPPED_ROLES or (tag not in KEPT and any(map(DROPPED_NAMES.fullmatch, name)))
        if tag in INLINE or tag in DROPPED_INLINE:
            if tag == "br":
                self.text.append(" ")
            if tag not in VOID and (self.muted or unwanted or tag in DROPPED_INLINE):
                self.muted.append((tag, len(self.open)))
            return
        self._end_block()
        if tag in VOID:
            return
        tags = [x[0] for x in self.open]
        if "p" in tags:
            self._close(tags.index("p"))
        elif tag in ("li", "dt", "dd", "tr", "td", "th", "option") and tags[-1:] == [tag]:
            self._close(len(self.open) - 1)
        _, parent, dropped, main = self._state()
        dropped = dropped or bool(self.muted) or unwanted or tag in DROPPED or (tag == "header" and not main)
        label = f"{tag}.{names.get('class') or ''}"
        node = self.last_child.get(parent, 0)
        if not node or self.nodes[node] != (parent, label):  # a run of equal siblings is one node
            node = self.last_child[parent] = len(self.nodes)
            self.nodes.append((parent, label))
        self.open.append((tag, node, dropped, main or (tag in ("article", "main") and not dropped)))

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE or tag in DROPPED_INLINE:
            muted = [x[0] for x in self.muted]
            if tag in muted:
                del self.muted[len(muted) - 1 - muted[::-1].index(tag):]
            return
        self._end_block()
        tags = [x[0] for x in self.open]
        if tag in tags:
            self._close(len(tags) - 1 - tags[::-1].index(tag))

    def handle_data(self, data: str) -> None:
        if not self.muted:
            self.text.append(data)

    def tree(self) -> str:
        return "\n".join(f"{parent} {label}" for parent, label in self.nodes)


@lru_cache(maxsize=10_000)
def _children(tree: str) -> tuple[list[str], list[list[int]]]:
    rows = [x.split(" ", 1) for x in tree.split("\n")]
    below: list[list[int]] = [[] for _ in rows]
    for i, (parent, _) in enumerate(rows[1:], 1):
        below[int(parent)].append(i)
    return [label for _, label in rows], below


def match_trees(tree: str, other: str) -> dict[int, int]:
    """Simple tree matching: pairs of nodes, as many as possible, that keep tag, class, parent and order."""
    (labels, below), (other_labels, other_below) = _children(tree), _children(other)

    def best_sizes(a: int, b: int) -> list[list[int]]:
        """The most nodes that can be paired below ``a`` and ``b``, for each number of children taken from both."""
        rows = [[0] * (len(other_below[b]) + 1)]
        for x in below[a]:
            last, row = rows[-1], [0]
            for j, y in enumerate(other_below[b]):
                row.append(max(last[j + 1], row[j], last[j] + sizes.get((x, y), 0)))
            rows.append(row)
        return rows

    # Lists instead of recursion, as pages may be nested thousands of levels deep.
    sizes: dict[tuple[int, int], int] = {}
    possible = [(0, 0)]
    for a, b in possible:
        possible += [(x, y) for x in below[a] for y in other_below[b] if labels[x] == other_labels[y]]
    for a, b in reversed(possible):
        sizes[a, b] = 1 + best_sizes(a, b)[-1][-1]
    matched = [(0, 0)]
    for a, b in matched:
        rows = best_sizes(a, b)
        i, j = len(below[a]), len(other_below[b])
        while i and j:
            if rows[i][j] == rows[i - 1][j]:
                i -= 1
            elif rows[i][j] == rows[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                matched.append((below[a][i], other_below[b][j]))
    return dict(matched)


def parse_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``tree`` and ``blocks`` of every row; null pages have no blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("node", pa.int32()), ("text", pa.string()), ("main", pa.bool_())]))
        for batch in batches:
            found = [Page(x or "") for x in batch.column(2).to_pylist()]
            blocks = [[{"node": n, "text": t, "main": m} for n, t, m in x.blocks] for x in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([x.tree() for x in found], pa.string()), pa.array(blocks, kind)],
                ["page_id", "url", "tree", "blocks"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        run, f"page_id long, url string, tree string, blocks array<struct<{BLOCK}>>")


def _text_slots(blocks: Column, slots: Column) -> Column:
    """``slot`` and ``text`` (a digest) of each block."""
    return F.transform(blocks, lambda b: F.struct(F.get(slots, b["node"]).alias("slot"), b["text"].alias("text")))


def align_trees(trees: DataFrame) -> DataFrame:
    """``host``, ``tree`` and ``slots``: for each node the one of ``reference`` that it is paired with, or -1."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = []
            for tree, reference in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                pairs = match_trees(tree, reference)
                slots.append([pairs.get(i, -1) for i in range(tree.count("\n") + 1)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(slots, pa.list_(pa.int32()))], ["host", "tree", "slots"])

    return trees.select("host", "tree", "reference").mapInArrow(run, "host string, tree string, slots array<int>")


def induce_wrappers(parsed: DataFrame) -> DataFrame:
    """``host``, ``tree``, the tree's ``slots`` and the host's ``template``: slots with the digest of their constant text.

    Hosts without a template have no row.
    """
    seen = F.array_distinct(F.transform("blocks", lambda b: F.struct(b["node"].alias("node"), F.xxhash64(b["text"]).alias("text"))))
    pages, _ = materialize(parsed.where(F.size("blocks") > 0).select(
        url_host(F.col("url")).alias("host"), "tree", seen.alias("seen")).withColumn(
        "page", F.xxhash64("tree", "seen")).dropDuplicates(["host", "page"]), "different-pages")
    trees = pages.groupBy("host", "tree").agg(F.count(F.lit(1)).alias("n"))
    references = trees.groupBy("host").agg(F.sum("n").alias("pages"), F.max(F.struct("n", "tree")).alias("top")).where(
        F.col("pages") >= LEAST_PAGES).select("host", F.col("top.tree").alias("reference"))
    aligned, _ = materialize(align_trees(trees.join(references, "host")), "aligned-trees")

    # Each page counts once for every slot (a null text) and once for every text in it.
    texts = F.array_distinct(F.filter(_text_slots(F.col("seen"), F.col("slots")), lambda x: x["slot"] >= 0))
    slots = F.array_distinct(F.transform(texts, lambda x: F.struct(x["slot"].alias("slot"), F.lit(None).cast("long").alias("text"))))
    counts = pages.join(aligned, ["host", "tree"]).select("host", F.explode(F.concat(texts, slots)).alias("x")).groupBy(
        "host", "x.slot", "x.text").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= CONSTANT_SHARE * LEAST_PAGES)
    counts, _ = materialize(counts, "slot-texts")
    totals = counts.where(F.col("text").isNull() & (F.col("n") >= LEAST_PAGES)).select("host", "slot", F.col("n").alias("pages"))
    constant = counts.where("text is not null").join(totals, ["host", "slot"]).where(F.col("n") >= CONSTANT_SHARE * F.col("pages"))
    return aligned.join(constant.groupBy("host").agg(F.collect_list(F.struct("slot", "text")).alias("template")), "host")


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages``.

    Character references are decoded, white space inside a block is one space, and blocks stand in page order, joined by
    a line feed. Null and empty pages, and those without content, have an empty text; null URLs share the empty host.
    Repeated rows each give a row. Other columns are ignored.
    """
    parsed = parse_pages(pages)
    wrappers = induce_wrappers(parsed)
    joined = parsed.withColumn("host", url_host(F.col("url"))).join(wrappers, ["host", "tree"], "left")
    inside = F.exists("blocks", lambda b: b["main"])
    constant = lambda b: F.coalesce(F.array_contains("template", F.struct(
        F.get("slots", b["node"]).alias("slot"), F.xxhash64(b["text"]).alias("text"))), F.lit(False))
    chosen = F.filter("blocks", lambda b: (b["main"] | ~inside) & ~constant(b))
    return joined.select("page_id", "url", F.array_join(F.transform(chosen, lambda b: b["text"]), "\n").alias("text"))
