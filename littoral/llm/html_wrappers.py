"""Main text of web pages by wrapper induction.

Pages of one host come from one template. Each page's DOM tree is aligned with
that of the host's reference page by simple tree matching: the largest
one-to-one match that keeps labels, order and ancestry. Over all pages of the
host, a node whose own text stays the same is template, and one whose text
varies is a slot. The wrapper of a host is the element that holds the slots'
running text; other slots, such as menus, adverts and footers, lie outside or in
elements that never hold an article. Extraction aligns a page again and returns
the text of the wrapper's element.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Generator, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from littoral.llm import texts
from littoral.llm.url_filters import url_host
from littoral.llm.workspace import Workspace
from littoral.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset(("script", "style", "textarea", "title", "noscript", "iframe", "template"))
INLINE = frozenset("a abbr b bdi bdo cite code del dfn em font i ins kbd label mark q s samp small span strong "
                   "sub sup time tt u var wbr".split())

# Elements that end an open paragraph, as the HTML standard lists them.
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 "
                           "h5 h6 header hr main menu nav ol p pre section table ul".split())

# Elements, and words that name such elements in class, id and role, that hold no part of an article.
OUTSIDE = frozenset(("nav", "header", "footer", "aside", "form", "button", "select", "head", *RAW))
OUTSIDE_WORDS = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie "
                          "cookies footer header menu nav navbar navigation newsletter notice popup promo promotion "
                          "related share sidebar social sponsor sponsored widget".split())
# Words that may follow one of these in a name (``comment-list``, but not ``share-price``), and words that
# say something about the page before them (``no-sidebar``).
PARTS = frozenset("area bar block body bottom box button buttons container content form frame group heading icons inner "
                  "item items left link links list outer panel posts right section slot thread title top unit wrap "
                  "wrapper".split())
ABOUT = frozenset("has hide is no show with without".split())
ARTICLE = frozenset(("article", "main"))
CONTAINERS = frozenset(("html", "body", "div", "section", "table", "tbody", "tr", "td", "center"))

# A text is template if so many pages of a host, and this share of them, have it in the same node.
TEMPLATE_PAGES = 10
TEMPLATE_SHARE = 0.9

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|[^<]+|<",
                    re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORDS = re.compile(r"[a-z]+")
_RAW_END = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in RAW}


@lru_cache(maxsize=10_000)
def names_outside(names: str) -> bool:
    """Whether a class, id or role names a menu, footer or the like, by its last or its first word."""
    for name in names.lower().split():
        words = _WORDS.findall(name)
        if words and words[0] not in ABOUT and (
                words[-1] in OUTSIDE_WORDS or words[0] in OUTSIDE_WORDS and PARTS.issuperset(words[1:])):
            return True
    return False


class Node:
    """An element: its label, its children, and texts and children in page order.

    Elements of equal shape have the same labels in the same tree.
    """

    __slots__ = ("tag", "label", "outside", "children", "content", "shape")

    def __init__(self, tag: str, attributes: str = ""):
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)) if attributes else ""
        self.tag = tag
        self.label = f"{tag} {names}" if names else tag
        self.outside = tag in OUTSIDE or tag not in ("html", "body") and names_outside(names)
        self.children: list[Node] = []
        self.content: list[str | Node] = []

    def own_text(self) -> str:
        return " ".join(" ".join(x for x in self.content if isinstance(x, str)).split())


def parse(page: str) -> Node:
    """Tree of a page; unclosed and stray tags are taken as browsers take them, in the main."""
    root = Node("page")
    stack, at = [root], 0
    while match := _TOKEN.match(page, at):
        at = match.end()
        tag = match[2]
        if tag is None:
            piece = match[0]
            if piece[0] != "<" or piece == "<":
                stack[-1].content.append(html.unescape(piece))
            continue
        tag = tag.lower()
        if match[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            continue
        if tag in ENDS_PARAGRAPH or tag == "li":
            closes = "li" if tag == "li" else "p"
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == closes:
                    del stack[depth:]
                    break
                if stack[depth].tag in ("ul", "ol", "div", "article", "section", "td", "body"):
                    break
        node = Node(tag, match[3])
        stack[-1].children.append(node)
        stack[-1].content.append(node)
        if tag in RAW:
            end = _RAW_END[tag].search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and not match[3].endswith("/"):
            stack.append(node)
    for node in reversed(nodes_of(root)):
        node.shape = hash((node.label, *(child.shape for child in node.children)))
    return root


def match_trees(a: Node, b: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Size and pairs of the largest match of two trees with equal root labels (simple tree matching)."""
    # Each match asks for those of its children; a stack of them allows trees of any depth.
    stack, answer = [_match(a, b)], None
    while stack:
        try:
            stack.append(_match(*stack[-1].send(answer)))
            answer = None
        except StopIteration as done:
            stack.pop()
            answer = done.value
    return answer


def _match(a: Node, b: Node) -> Generator[tuple[Node, Node], tuple, tuple[int, list[tuple[Node, Node]]]]:
    if a.label != b.label:
        return 0, []
    if a.shape == b.shape:
        pairs = list(zip(nodes_of(a), nodes_of(b), strict=True))
        return len(pairs), pairs
    if not a.children or not b.children:
        return 1, [(a, b)]
    # Leading and trailing children of equal shape match as a whole, and no other match of them is larger.
    left, right, alike = a.children, b.children, min(len(a.children), len(b.children))
    first = next((i for i in range(alike) if left[i].shape != right[i].shape), alike)
    last = next((i for i in range(alike - first) if left[-1 - i].shape != right[-1 - i].shape), alike - first)
    whole = [*zip(left[:first], right[:first], strict=True),
             *zip(left[len(left) - last:], right[len(right) - last:], strict=True)]
    pairs = [(a, b), *(pair for x, y in whole for pair in zip(nodes_of(x), nodes_of(y), strict=True))]
    left, right = left[first:len(left) - last], right[first:len(right) - last]
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    found = {}
    for i, x in enumerate(left, 1):
        row, above = best[i], best[i - 1]
        for j, y in enumerate(right, 1):
            most = max(above[j], row[j - 1])
            if x.label == y.label:
                size, inner = (1, [(x, y)]) if not (x.children and y.children) else (yield x, y)
                if above[j - 1] + size > most:
                    most = above[j - 1] + size
                    found[i, j] = inner
            row[j] = most
    i, j = len(left), len(right)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            pairs += found[i, j]
            i, j = i - 1, j - 1
    return len(pairs), pairs


def nodes_of(tree: Node) -> list[Node]:
    """All nodes, parents first, in page order."""
    out, todo = [], [tree]
    while todo:
        node = todo.pop()
        out.append(node)
        todo += reversed(node.children)
    return out


def text_of(node: Node, template: set[int]) -> str:
    """Text of an element without elements outside articles and without template texts.

    Block elements and line breaks part words, inline elements don't.
    """
    pieces, todo = [], [node]
    while todo:
        item = todo.pop()
        if isinstance(item, str):
            pieces.append(item)
        elif not item.outside or item is node:
            gap = [] if item.tag in INLINE else [" "]
            own = [x for x in item.content if not isinstance(x, str)] if id(item) in template else item.content
            todo += [*gap, *reversed(own), *gap]
    return " ".join("".join(pieces).split())


@lru_cache(maxsize=64)
def _reference(page: str) -> tuple[Node, dict[int, int]]:
    tree = parse(page)
    return tree, {id(node): place for place, node in enumerate(nodes_of(tree))}


def slot_counts(page: str, reference: str) -> Iterator[tuple[int, int, int]]:
    """Place in the reference tree, whether the own text is the same, and its length, for each matched node."""
    tree, places = _reference(reference)
    for ours, theirs in match_trees(parse(page), tree)[1]:
        if own := ours.own_text():
            yield places[id(theirs)], int(own == theirs.own_text()), len(own)


def induce(reference: str, slots: list[dict], pages: int) -> tuple[int, list[int]]:
    """Wrapper of a host: the place of the element that holds the running text, and the template nodes.

    An article element is taken if there is one. Otherwise the deepest container
    is taken that holds nine tenths of the varying text outside menus and the like.
    """
    tree, places = _reference(reference)
    nodes = nodes_of(tree)
    template = [s["place"] for s in slots if s["same"] >= max(TEMPLATE_PAGES, TEMPLATE_SHARE * pages)
                and nodes[s["place"]].tag not in INLINE]  # an inline text belongs to its block
    varying = {s["place"]: s["chars"] for s in slots if s["place"] not in set(template)}
    # Varying characters in each element, without those in menus and the like.
    weights: dict[int, int] = {}
    for n in reversed(nodes):
        weights[id(n)] = 0 if n.outside else varying.get(places[id(n)], 0) + sum(weights[id(c)] for c in n.children)

    def weight(node: Node) -> int:
        return weights[id(node)]

    articles = [n for n in nodes if n.tag in ARTICLE and not n.outside]
    if articles:
        return places[id(max(articles, key=weight))], template
    best, least = tree, 0.9 * weight(tree)
    while heavy := [n for n in best.children if n.tag in CONTAINERS and not n.outside and weight(n) >= max(least, 1)]:
        best = heavy[0]
    return places[id(best)], template


def extract(page: str, reference: str, root: int, template: list[int]) -> str:
    """Main text of a page by the wrapper of its host.

    A page whose template differs so much that the element has no partner gives
    its own article element, or else all of its text outside menus and the like.
    """
    tree, places = _reference(reference)
    own = parse(page)
    pairs = match_trees(own, tree)[1]
    fixed = set(template)
    same = {id(ours) for ours, theirs in pairs
            if places[id(theirs)] in fixed and ours.own_text() == theirs.own_text()}
    node = (next((ours for ours, theirs in pairs if places[id(theirs)] == root), None)
            or next((n for n in nodes_of(own) if n.tag in ARTICLE), own))
    return text_of(node, same if node.tag not in ARTICLE else set())


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html") -> DataFrame:
    """``id_col``, ``url_col`` and text of each page; one row per input row.

    The reference page of a host is one of its pages, chosen by a hash; every
    page counts for the wrapper, copies once. A null or empty page has an empty
    text. Pages without a host share one wrapper. Other columns are not read.
    """
    work = Workspace(pages.sparkSession, "html_wrappers")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                        url_host(F.col(url_col)).alias("host"),
                        F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("text"))
    filled = rows.filter(F.length("text") > 0).withColumn("digest", F.xxhash64("text"))
    references = work.save(filled.groupBy("host").agg(
        F.min_by("text", "digest").alias("reference"), F.count_distinct("digest").alias("pages")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in texts.slices(batches, "text"):
            same, chars = Counter(), Counter()
            for host, page, reference in zip(*(c.to_pylist() for c in part.columns[:3]), strict=True):
                for place, equal, length in slot_counts(page, reference):
                    same[host, place] += equal
                    chars[host, place] += length
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in chars], pa.string()), pa.array([k[1] for k in chars], pa.int64()),
                 pa.array([same[k] for k in chars], pa.int64()), pa.array(list(chars.values()), pa.int64())],
                names=["host", "place", "same", "chars"])

    slots = (filled.dropDuplicates(["host", "digest"]).join(references, "host")
             .select("host", "text", "reference")
             .mapInArrow(count, "host string, place bigint, same bigint, chars bigint")
             .groupBy("host", "place").agg(F.sum("same").alias("same"), F.sum("chars").alias("chars"))
             .groupBy("host").agg(F.collect_list(F.struct("place", "same", "chars")).alias("slots")))

    def wrap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            found = [induce(r, s or [], n) for r, s, n in zip(*(c.to_pylist() for c in part.columns[1:]), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array([f[0] for f in found], pa.int64()),
                 pa.array([f[1] for f in found], pa.list_(pa.int64()))],
                names=["host", "reference", "root", "template"])

    wrappers = work.save(references.join(slots, "host", "left").select("host", "reference", "slots", "pages")
                         .mapInArrow(wrap, "host string, reference string, root bigint, template array<bigint>"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in texts.slices(batches, "text"):
            found = [extract(*row) if row[0] else ""
                     for row in zip(*(c.to_pylist() for c in part.columns[2:]), strict=True)]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(found, pa.string())],
                                             names=["id", "url", "text"])

    kinds = [pages.schema[c].dataType.simpleString() for c in (id_col, url_col)]
    return (rows.join(wrappers, "host", "left").select("id", "url", "text", "reference", "root", "template")
            .mapInArrow(apply, f"id {kinds[0]}, url {kinds[1]}, text string").toDF(id_col, url_col, "text"))


def extract_pages_query(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page."""
    return (extract_pages(read_table(spark, tables, "pages"))
            .withColumn("n_chars", F.length("text").cast("bigint")))
