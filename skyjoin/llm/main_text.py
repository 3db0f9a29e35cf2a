"""Main text of web pages by wrapper induction.

Pages of one host share a layout.  The element tree of every page is aligned
with that of one typical page of its host by simple tree matching (Yang, 1991),
which gives each piece of text a slot.  Where the typical page names its article,
that slot is where the articles of the host stand, also on pages of the same layout
that do not name theirs.  Of the others, slots whose text is the same on most pages belong to the
template; those whose text varies hold content.  Elements that say that they are
something else (navigation, footers, adverts, comments and so on) never count, and
nothing in a page's own article element is ever taken for template.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyjoin.llm.tables import read_table, stored

TEMPLATE_SHARE = 0.5  # a slot is template if one text fills it on more than this share of the pages that have it, and on two at least
_DEEPEST = 50  # elements further down count as part of the one there
ARTICLE = -1  # the slot of text in article and main elements

_TAG_NAME = re.compile(r"[a-zA-Z][^\s/>]*")
_TAG_STOP = re.compile("[>\"']")
_HINTS = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
# Elements whose content is not markup.
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp", "template"}
_VOID = {"area", "base", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr", "br"}
# Elements that stand in a line of text and do not end a block.
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
    "label", "mark", "output", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
    "tt", "u", "var", "img", "wbr",
}
# Elements that never hold the article.
_ASIDE = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "svg", "object", "menu", "fieldset"}
# Whole names in class, id or role that mark areas whose articles are not the page's own.
_READERS = {
    "comment", "comments", "comments-area", "comments-section", "comment-list", "commentlist", "comment-respond", "disqus", "disqus_thread",
    "related", "related-posts", "related-articles",
}
# Those that mark something beside the article.
_BESIDE = _READERS | {
    "ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "banner", "nav", "navbar", "navigation", "menu",
    "main-nav", "main-menu", "main-navigation", "site-navigation", "nav-menu", "breadcrumb", "breadcrumbs", "sidebar", "widget-area",
    "footer", "site-footer", "page-footer", "cookie", "cookies", "cookie-banner", "cookie-notice", "cookie-consent", "consent", "notice",
    "popup", "modal", "share", "share-buttons", "social", "social-links", "newsletter", "subscribe", "login", "search", "search-form",
    "complementary", "contentinfo",
}
_CLOSED_BY = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}

# Names that do not count if the area has most of the page's text.
_DOUBTFUL = {"search"}
# Elements that often follow each other; neighbours of one name share a slot.
_RUNS = {"p", "li", "tr", "td", "th", "dt", "dd", "blockquote", "pre"}
# Elements that may hold the article where a page does not name it.
_BOXES = {"div", "section"}


@dataclass
class Block:
    """A piece of text without block elements in it."""

    text: str
    inside: int  # 2 in an article element, 1 in a main element
    areas: tuple[int, ...]  # named areas around it
    beside: bool = False


@dataclass
class Page:
    """Blocks of text in page order, and the tree that they hang in.

    A node is a list of its name, its children and whether it is a box with most
    of the text of a page that names no article; a text node ("#") has a hash of
    its text and the blocks it is made of.  An article or main element ("*") has
    one text node for all that is in it, with 0 for a hash.
    """

    blocks: list[Block] = field(default_factory=list)
    tree: list = field(default_factory=lambda: ["", [], False])


class _Tags:
    """Finds the tags of a page in one pass, however broken they are."""

    def __init__(self, page: str):
        self.page, self.quoted = page, True

    def end(self, at: int) -> int:
        """Position of the > that ends the tag with attributes from ``at`` on, or -1."""
        start = at
        while self.quoted:
            stop = _TAG_STOP.search(self.page, at)
            if not stop:
                self.quoted = False  # quotes are unbalanced, so they are not looked at any more
            elif stop[0] == ">":
                return stop.start()
            else:
                close = self.page.find(stop[0], stop.end())
                if close < 0:
                    self.quoted = False
                at = close + 1
        return self.page.find(">", start)

    def __iter__(self) -> Iterator[tuple[int, int, str, bool, str]]:
        """(start, end, lower-case name, whether it closes, attributes); comments and the like have no name."""
        page, at = self.page, 0
        while (start := page.find("<", at)) >= 0:
            at = start + 1
            closing = page.startswith("/", at)
            name = _TAG_NAME.match(page, at + closing)
            if name:
                stop = self.end(name.end())
                if stop < 0:
                    return  # no tag ends after this
                at, tag = stop + 1, name[0].lower()
                if tag in _RAW and not closing:
                    close = re.compile(f"</{re.escape(tag)}[^>]*>", re.I).search(page, at)
                    at = close.end() if close else len(page)
                yield start, at, tag, closing, page[name.end(): stop]
            elif page.startswith("!--", at):
                stop = page.find("-->", at + 3)
                at = len(page) if stop < 0 else stop + 3
                yield start, at, "", False, ""
            elif closing or page.startswith(("!", "?"), at):
                stop = page.find(">", at)
                if stop < 0:
                    return
                at = stop + 1
                yield start, at, "", False, ""


def _labels(attributes: str) -> set[str]:
    """Whole names in class, id and role."""
    return set(" ".join(x.strip("\"'") for x in _HINTS.findall(attributes)).lower().split()) if "=" in attributes else set()


def read_page(page: str) -> Page:
    """Blocks and tree of one page, without elements that never hold the article.

    Unclosed and misplaced tags are read as browsers read them, as far as
    blocks are concerned.

    Areas named as comments, adverts and the like are beside the article.  An
    article or main element never is for its own name, nor for that of an area
    around it, except for articles among comments and related pages.  Inside an
    article, an area with most of the page's text is not beside it either.
    """
    found = Page()
    # Element, whether it never holds the article, 1 in a main and 2 in an article element, named areas around it, its node.
    stack: list[tuple[str, bool, int, tuple[int, ...], list]] = []
    opened: Counter[str] = Counter()
    areas: list[tuple[int, bool, bool]] = []  # what each named area lies in, whether it is one of readers, whether its name is doubtful
    parts: list[str] = []
    gone, within, around, node = outside = False, 0, (), found.tree
    hidden: tuple[str, int] | None = None  # an inline advert or the like, and how many elements are around it
    nested = at = 0

    def end_block() -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            parts.clear()
            if text:
                if not node[1] or node[1][-1][0] != "#":
                    node[1].append(["#", 0, []])
                leaf = node[1][-1]
                leaf[1] = 0 if within else xxhash.xxh64_intdigest(text, leaf[1])
                leaf[2].append(len(found.blocks))
                found.blocks.append(Block(text, within, around))

    def pop(depth: int) -> None:
        opened.subtract(x[0] for x in stack[depth:])
        del stack[depth:]

    for start, end, name, closing, attributes in _Tags(page):
        if start > at and not gone and not hidden:
            parts.append(page[at:start])
        at = end
        if not name or name in _RAW:
            continue
        if name in _INLINE:
            if hidden and name == hidden[0]:
                nested += -1 if closing else 1
                hidden = hidden if nested else None
            elif not hidden and not closing and name not in _VOID and not _BESIDE.isdisjoint(_labels(attributes)):
                hidden, nested = (name, len(stack)), 1
            continue
        end_block()
        if name in _VOID:
            continue
        if closing:
            if not opened[name] or name == "p" and stack[-1][0] != "p":
                continue
            pop(next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name))
        else:
            while stack and (stack[-1][0] == "p" or stack[-1][0] in _CLOSED_BY and name in _CLOSED_BY[stack[-1][0]]):
                pop(len(stack) - 1)
        if hidden and len(stack) < hidden[1]:
            hidden = None
        gone, within, around, node = stack[-1][1:] if stack else outside
        if not closing:
            labels, named = _labels(attributes), within > 0
            gone = gone or hidden is not None or name in _ASIDE or name == "header" and not within
            if name == "main":
                within, around = max(within, 1), ()
            elif name == "article":
                around = tuple(a for a in around if areas[a][1])
                within = within if around else 2
            elif name not in ("html", "body") and not _BESIDE.isdisjoint(labels):
                around = (*around, len(areas))
                areas.append((within, not _READERS.isdisjoint(labels), _BESIDE & labels <= _DOUBTFUL))
            if not gone and not named and (within or len(stack) < _DEEPEST):
                kind = "*" if within else name
                if not (kind in _RUNS and node[1] and node[1][-1][0] == kind):
                    node[1].append([kind, [], False])
                node = node[1][-1]
            stack.append((name, gone, within, around, node))
            opened[name] += 1
    if not gone and not hidden:
        parts.append(page[at:])
    end_block()

    sizes = Counter()
    for block in found.blocks:
        for a in block.areas:
            sizes[a] += len(block.text)
    most = sum(len(block.text) for block in found.blocks) / 2
    article = any(block.inside == 2 and not block.areas for block in found.blocks)
    kept = {a for a, (inside, _, doubtful) in enumerate(areas) if sizes[a] > most and (inside or doubtful) and not (article and inside < 2)}
    for block in found.blocks:
        block.beside = not kept.issuperset(block.areas)

    left = [0 if block.beside else len(block.text) for block in found.blocks]
    most = sum(left) / 2

    def mark_boxes(node: list) -> int:
        if node[0] == "#":
            return sum(left[i] for i in node[2])
        size = sum(map(mark_boxes, node[1]))
        node[2] = node[0] in _BOXES and size > most
        return size

    if not any(block.inside and not block.beside for block in found.blocks):
        mark_boxes(found.tree)
    return found


def numbered(tree: list) -> list:
    """The tree as a host's reference: its text nodes have a slot number in place of blocks."""
    slots = iter(range(1 << 60))
    copy = lambda node: [node[0], node[1], next(slots) if node[1] else ARTICLE] if node[0] == "#" else [node[0], [copy(child) for child in node[1]], node[2]]
    return copy(tree)


def align(reference: list, tree: list) -> list[tuple[int, list]]:
    """(slot, text node) for the text nodes that simple tree matching puts into the same place.

    Nodes match if they have one name and their parents match, in order; the
    alignment with the most matching nodes counts, where equal texts count twice.
    A box with most of a page's text also matches an article, with all its nodes.
    """
    def whole(node: list) -> tuple[int, tuple]:
        if node[0] == "#":
            return 2, ((ARTICLE, node),)
        inner = [whole(child) for child in node[1]]
        return 1 + sum(score for score, _ in inner), tuple(pairs for _, pairs in inner)

    def match(a: list, b: list) -> tuple[int, tuple]:
        if a[0] == "#":
            return 1 + (a[1] == b[1]), (a[2], b)
        row = [(0, ())] * (len(b[1]) + 1)
        for x in a[1]:
            above, row = row, row[:1]
            for j, y in enumerate(b[1]):
                best = above[j + 1] if above[j + 1][0] >= row[j][0] else row[j]
                if x[0] == y[0] or x[0] == "*" and y[0] != "#" and y[2]:
                    score, pairs = match(x, y) if x[0] == y[0] else whole(y)
                    if above[j][0] + score > best[0]:
                        best = above[j][0] + score, (above[j][1], pairs)
                row.append(best)
        return row[-1][0] + 1, row[-1][1]

    found, left = [], [match(reference, tree)[1]]
    while left:
        pairs = left.pop()
        if pairs and isinstance(pairs[0], int):
            found.append(pairs)
        else:
            left.extend(pairs)
    return found


def _slots(reference: list) -> set[int]:
    return {reference[2]} if reference[0] == "#" else set().union(*map(_slots, reference[1]))


def main_text(page: str, reference: list | None = None, template: Collection[int] = ()) -> str:
    """The article of one page, given its host's reference tree and which slots of it are template.

    Where a page has article or main elements, only their text counts.  Where it
    has none, but text in all places of its host's reference and nowhere else, only
    that in the article's place does.  Other pages lose what is template.  A page
    without an article gives an empty text.
    """
    read = read_page(page)
    slots = {b: slot for slot, node in align(reference, read.tree) for b in node[2]} if reference else {}
    found = [(slots.get(i, ARTICLE if b.inside else None), b) for i, b in enumerate(read.blocks) if not b.beside]
    filled = {slot for slot, _ in found}
    if ARTICLE in filled and (any(b.inside for _, b in found) or None not in filled and _slots(reference) <= set(slots.values())):
        return " ".join(b.text for slot, b in found if slot == ARTICLE)
    return " ".join(b.text for slot, b in found if slot not in template)


def _signed(name: str) -> int:
    return xxhash.xxh64_intdigest(name) - (1 << 63)


def host_wrappers(pages: DataFrame, share: float = TEMPLATE_SHARE) -> DataFrame:
    """(host, reference, template): a typical tree of each host, as JSON, and its slots that are template (null: none).

    The reference is a page with the host's most common tree.  All pages are
    aligned with it, wherever they lie, and only counts are brought together.
    Pages with the same texts in the same places count as one, so copies of an
    article do not make it template.
    """
    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [numbered(read_page(page).tree) for page in batch["html"].to_pylist()]
            shape = lambda node: node[0] if node[0] == "#" else f"{node[0]}({','.join(map(shape, node[1]))})"
            texts = [json.dumps(tree, separators=(",", ":")) for tree in found]
            yield pa.RecordBatch.from_arrays([batch["host"], pa.array([_signed(shape(t)) for t in found], pa.int64()), pa.array(texts, pa.string())], ["host", "shape", "tree"])

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for host, reference, tree in zip(*(batch[c].to_pylist() for c in ("host", "reference", "tree"))):
                counts.update((host, slot, node[1]) for slot, node in align(json.loads(reference), json.loads(tree)) if slot != ARTICLE)
            yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in counts], pa.string()), pa.array([k[1] for k in counts], pa.int32()),
                                              pa.array([k[2] - (1 << 63) for k in counts], pa.int64()), pa.array(counts.values(), pa.int64())], ["host", "slot", "text", "n"])

    found = stored(pages.where("html <> ''").select("host", "html").mapInArrow(trees, "host string, shape long, tree string").distinct(), "page_trees")
    references = found.groupBy("host", "shape").agg(F.count("*").alias("n"), F.min("tree").alias("tree"))
    references = stored(references.groupBy("host").agg(F.max_by("tree", F.struct("n", "shape")).alias("reference"), F.sum("n").alias("pages")).where("pages > 1"), "references")
    counts = found.join(references, "host").select("host", "reference", "tree").mapInArrow(slots, "host string, slot int, text long, n long")
    counts = counts.groupBy("host", "slot", "text").agg(F.sum("n").alias("n")).groupBy("host", "slot").agg(F.max("n").alias("most"), F.sum("n").alias("all"))
    template = counts.where((F.col("most") > 1) & (F.col("most") > share * F.col("all"))).groupBy("host").agg(F.collect_list("slot").alias("template"))
    return references.join(template, "host", "left").select("host", "reference", "template")


def extract_main_text(pages: DataFrame, share: float = TEMPLATE_SHARE) -> DataFrame:
    """``pages`` (url, html) with ``main_text``, the article of each page as plain text.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined in page order.  A null or empty page gives
    an empty text; a page without a url is read without a template.  An earlier
    column main_text is replaced.
    """
    host = F.lower(F.regexp_extract("url", r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    kept = [c for c in pages.columns if c != "main_text"]
    wrappers = stored(host_wrappers(pages.select(host.alias("host"), "html").where("host <> ''"), share), "wrappers")

    @F.pandas_udf("string")
    def extracted(page, reference, template):
        import pandas as pd

        trees = {r: json.loads(r) for r in reference.dropna().unique()}
        return pd.Series([main_text(p or "", trees.get(r), () if t is None else set(t.tolist())) for p, r, t in zip(page, reference, template)], dtype=object)

    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("page"), host.alias("host")).join(wrappers, "host", "left")
    return rows.select("page.*", extracted("page.html", "reference", "template").alias("main_text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text and its length of every page in the folder."""
    found = extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))
