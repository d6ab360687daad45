"""Main text of web pages by wrapper induction.

Pages of one host share a template.  The smallest complete page of a host
stands for it, and every other page of the host is aligned with it by simple
tree matching, which pairs the most nodes while keeping their order.  A place
whose text is the same on nearly all pages is template; places that vary hold
content.  Copies of a page count once, and copies of the smallest page not at
all, since they share its content as well.  Elements that name their purpose (menus, footers, forms, adverts,
comments and so on) are never content, unless they hold the page's article or
main part; what readers write is not content even then.  Where a page marks that
part, everything outside it is dropped too, and headings within it always stay.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import isqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.session import materialize

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^>]*\Z", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_WORDS = re.compile(r"[^\W\d_]+")

# Elements whose content is not page text up to their end tag.
RAW = frozenset(("script", "style", "noscript", "template", "svg", "iframe", "object", "textarea", "title", "math", "canvas", "audio", "video"))
VOID = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"))
INLINE = frozenset(("a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
                    "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"))
# A start tag of the key ends an open element of the set.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
LISTS = frozenset(("ul", "ol", "dl", "table", "select"))
FURNITURE = frozenset(("nav", "footer", "aside", "form", "head", "button", "select", "dialog", "menu"))
PURPOSES = frozenset((
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "disqus",
    "footer", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "promotion", "related",
    "replies", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"))
# Words that may stand beside a purpose without changing what is named: before it, or on either side.
OWNERS = frozenset(("article", "blog", "entry", "global", "local", "main", "page", "post", "primary", "reader", "secondary", "site", "user"))
PARTS = frozenset(("area", "bar", "block", "bottom", "box", "button", "buttons", "container", "form", "inner", "item", "left", "links", "list", "message", "outer", "right", "section", "text", "thread",
                   "top", "wrap", "wrapper"))
COMMENTS = frozenset(("comment", "comments", "disqus", "replies"))  # purposes that an article inside doesn't change
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
DEEPEST = 100  # levels of the tree; elements below are laid side by side
LONGEST = 40_000  # pairs of children that are all tried one by one; in longer lists each pair of shapes is
SAME = 0.9
FEWEST_PAGES = 5
COPY = 0.8  # share of the text from which a page is a copy of another
BROADCAST_BYTES = 32 << 20


@dataclass
class Node:
    """A block element, or a stretch of text between block boundaries (tag ``#text``)."""

    tag: str
    furniture: bool = False
    article: bool = False
    text: str = ""
    children: list[Node] = field(default_factory=list)
    fixed: bool = False  # furniture by its tag or one around it
    wrapped: bool = False  # in an article that stands in an element named like furniture
    heading: bool = False
    shape: int = 0


def names_furniture(attributes: str, purposes: frozenset[str] = PURPOSES) -> bool:
    """Whether a class, id or role as a whole names one of ``purposes``: ``site-footer`` does, ``no-sidebar`` does not."""
    for value in _NAMES.findall(attributes):
        for name in value.strip("\"'").lower().split():
            words = _WORDS.findall(name)
            if not purposes.isdisjoint(words) and words[-1] in PURPOSES | PARTS and PURPOSES | PARTS | OWNERS >= set(words):
                return True
    return False


def parse(html: str | None) -> Node:
    """The tree of block elements; inline elements melt into the text around them."""
    root = Node("#page")
    stack, pieces, at, page = [root], [], 0, html or ""
    open_tags: Counter[str] = Counter()

    def close_text() -> None:
        text = " ".join(entities.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            stack[-1].children.append(Node("#text", stack[-1].furniture, stack[-1].article, text, wrapped=stack[-1].wrapped, heading=stack[-1].tag in HEADINGS))

    def close(tags: set[str] | frozenset[str], until: frozenset[str] = frozenset()) -> None:
        if not any(open_tags[t] for t in tags):
            return
        for k in range(len(stack) - 1, 0, -1):
            if stack[k].tag in tags:
                close_text()
                open_tags.subtract([n.tag for n in stack[k:]])
                del stack[k:]
                return
            if stack[k].tag in until:
                return

    while match := _TOKEN.search(page, at):
        pieces.append(page[at:match.start()])
        at = match.end()
        if match[2] is None:
            continue
        tag = match[2].lower()
        if match[1]:
            if tag not in INLINE:
                close({tag})
            continue
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}\\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in INLINE:
            continue
        if tag in VOID:
            pieces.append(" ")
            if tag == "hr":
                close_text()
            continue
        close({"p"}, LISTS)
        close(ENDS.get(tag, set()), LISTS)
        close_text()
        above = stack[-1]
        remarks = tag not in ("main", "body", "html") and bool(match[3]) and names_furniture(match[3], COMMENTS)
        opens = tag in ("article", "main") and not above.article and not remarks
        article = above.article or opens
        fixed = above.fixed or remarks or tag in FURNITURE and tag != "form" or tag == "header" and not article
        named = tag == "form" or tag not in ("article", "main", "body", "html") and bool(match[3]) and names_furniture(match[3])
        node = Node(tag, fixed or named or above.furniture and not opens, article, fixed=fixed, wrapped=above.wrapped or opens and tag == "article" and above.furniture)
        if len(stack) < DEEPEST:
            above.children.append(node)
        else:
            node.children = above.children
        if not match[3].endswith("/"):
            stack.append(node)
            open_tags[tag] += 1
    pieces.append(page[at:])
    close_text()
    return root


def texts(node: Node) -> list[Node]:
    """The text nodes of a tree, in page order."""
    return [node] if node.tag == "#text" else [t for child in node.children for t in texts(child)]


def shape_of(node: Node) -> int:
    """Equal for subtrees that are built alike, whatever their texts."""
    if not node.shape:
        node.shape = hash((node.tag, node.furniture, *map(shape_of, node.children))) or 1
    return node.shape


def _pair_long_lists(a: list[Node], b: list[Node]) -> tuple[int, list[tuple[Node, Node]]]:
    """The pairs of children that :func:`match_trees` would choose, last first, and their number of nodes.

    Children that are built alike match equally well, so each pair of shapes is
    tried once.  Only some rows of the table of scores are kept; those between
    are computed again on the way back.
    """
    kinds: dict[int, Node] = {}
    for y in b:
        kinds.setdefault(shape_of(y), y)
    numbers = {shape: k for k, shape in enumerate(kinds)}
    places = np.array([numbers[shape_of(y)] for y in b])
    tried: dict[int, np.ndarray] = {}

    def after(row: np.ndarray, x: Node) -> np.ndarray:
        if shape_of(x) not in tried:
            tried[shape_of(x)] = np.array([match_trees(x, y)[0] for y in kinds.values()], np.int32)
        best = np.maximum(row[1:], row[:-1] + tried[shape_of(x)][places])
        return np.concatenate([row[:1], np.maximum.accumulate(best)])

    every = isqrt(len(a)) + 1
    row, kept = np.zeros(len(b) + 1, np.int32), []
    for i, x in enumerate(a):
        if i % every == 0:
            kept.append(row)
        row = after(row, x)
    total, j, found = int(row[-1]), len(b), []
    for k in range(len(kept) - 1, -1, -1):
        rows = [kept[k]]
        for x in a[k * every:(k + 1) * every]:
            rows.append(after(rows[-1], x))
        i = len(rows) - 1
        while i and j:
            if rows[i][j] == rows[i - 1][j]:
                i -= 1
            elif rows[i][j] == rows[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                found.append((a[k * every + i], b[j]))
    return total, found


def match_trees(a: Node, b: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Simple tree matching: the most paired nodes in order, and the pairs of text nodes among them."""
    if a.tag != b.tag or a.furniture != b.furniture:
        return 0, []
    if a.tag == "#text":
        return 1, [(a, b)]
    if len(a.children) * len(b.children) > LONGEST:
        total, chosen = _pair_long_lists(a.children, b.children)
        return 1 + total, [p for x, y in chosen for p in match_trees(x, y)[1]]
    inner = {}
    score = [[0] * (len(b.children) + 1)]
    for i, x in enumerate(a.children):
        row = [0]
        for j, y in enumerate(b.children):
            n, pairs = match_trees(x, y)
            inner[i, j] = n, pairs
            row.append(max(score[i][j + 1], row[j], score[i][j] + n))
        score.append(row)
    i, j, found = len(a.children), len(b.children), []
    while i and j:
        if score[i][j] == score[i - 1][j]:
            i -= 1
        elif score[i][j] == score[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            found += inner[i, j][1]
    return 1 + score[-1][-1], found


def main_text(page: Node, template: Node | None = None, constant: set[int] | frozenset[int] = frozenset()) -> str:
    """Blocks of the main text; ``constant`` numbers the template's text nodes that all pages share."""
    blocks = [t for t in texts(page) if not t.furniture]
    # An article in an element named like furniture may be a comment, so it does not outdo other text.
    if any(t.article and not t.wrapped for t in blocks):
        blocks = [t for t in blocks if t.article and not t.wrapped]
    if template is not None and constant:
        fixed = {id(t) for k, t in enumerate(texts(template)) if k in constant}
        shared = {id(own) for own, other in match_trees(page, template)[1] if id(other) in fixed and own.text == other.text}
        blocks = [t for t in blocks if id(t) not in shared or t.article and t.heading]
    return "\n\n".join(t.text for t in blocks)


class _Templates:
    """The parsed template of the host at hand; rows of a host often follow each other."""

    def __init__(self) -> None:
        self.trees: dict[str, Node] = {}

    def of(self, html: str) -> Node:
        if html not in self.trees:
            if len(self.trees) >= 100:
                self.trees.clear()
            self.trees[html] = parse(html)
        return self.trees[html]


def _align_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page that is no copy of its host's template page: a hash of its text, and the template's places with the same text."""
    known = _Templates()
    for batch in batches:
        hosts, contents, places = [], [], []
        for host, html, sample in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            page, template = parse(html), known.of(sample)
            own, other = ([t.text for t in texts(tree) if not t.furniture] for tree in (page, template))
            same = {id(b): len(b.text) for a, b in match_trees(page, template)[1] if a.text == b.text and not b.furniture}
            if sum(same.values()) < COPY * max(sum(map(len, own)), sum(map(len, other))):
                hosts.append(host)
                contents.append(xxhash.xxh64_intdigest("\n".join(own).encode("utf-8", "surrogatepass")) - (1 << 63))
                places.append([k for k, t in enumerate(texts(template)) if id(t) in same])
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(contents, pa.int64()), pa.array(places, pa.list_(pa.int32()))], ["host", "content", "same"])


def _extract_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = _Templates()
    for batch in batches:
        found = [main_text(parse(html), known.of(sample) if constant else None, frozenset(constant or ()))
                 for html, sample, constant in zip(*(batch.column(k).to_pylist() for k in (2, 3, 4)), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.string())], ["page_id", "url", "text"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.
    White space within a block becomes one space, blocks are joined by an
    empty line.  A null or empty page has an empty text, repeated rows are
    returned each, and an empty table gives no rows.  Pages without a host, or
    of a host with fewer than five others that differ, are read without a template.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), F.when(host != "", host).alias("host"))
    # One page for each host, found without moving the others.
    least = F.min(F.struct((~F.contains("html", F.lit("</html>"))).alias("cut"), F.length("html").alias("n"), "html"))
    sample = materialize(rows.where("host IS NOT NULL AND html != ''").groupBy("host").agg(least.alias("least")).select("host", F.col("least.html").alias("sample")))
    size = sample.agg(F.sum(F.octet_length("sample") + F.octet_length("host"))).first()[0] or 0

    def beside(hosts: DataFrame) -> DataFrame:
        """Hosts' samples go to every task while they are small; beyond that both sides are shuffled."""
        return F.broadcast(hosts) if size <= BROADCAST_BYTES else hosts

    aligned = rows.join(beside(sample), "host").where("html != sample AND html != ''").select("host", "html", "sample").mapInArrow(
        _align_task, "host string, content long, same array<int>")
    distinct = aligned.groupBy("host", "content").agg(F.min("same").alias("same"))
    # Place -1 counts the pages themselves.
    votes = distinct.select("host", F.explode(F.array_append("same", F.lit(-1))).alias("place")).groupBy("host", "place").agg(F.count(F.lit(1)).alias("n"))
    hosts = votes.groupBy("host").agg(F.max(F.when(F.col("place") == -1, F.col("n"))).alias("pages"), F.collect_list(F.struct("place", "n")).alias("votes"))
    agreed = F.filter("votes", lambda v: (v["place"] >= 0) & (v["n"] >= SAME * F.col("pages")))
    constant = hosts.where(F.col("pages") >= FEWEST_PAGES).select("host", F.sort_array(F.transform(agreed, lambda v: v["place"])).alias("constant")).where(F.size("constant") > 0)
    templates = materialize(sample.join(constant, "host"))
    return rows.join(beside(templates), "host", "left").select("page_id", "url", "html", "sample", "constant").mapInArrow(_extract_task, "page_id long, url string, text string")
