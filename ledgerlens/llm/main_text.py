"""The main text of web pages, found by how densely text fills their elements.

An element's density is its characters per tag, the higher the fewer of its
characters and tags belong to links.  Text of an article sits in dense
paragraphs side by side, so the element whose children have the largest sum of
densities holds the article.  The lowest density on the way from it up to the
body is the page's threshold: parts beside that way which reach it, and are
paragraphs or built like the chosen element, belong to the text as well.

Menus, headers and footers of the page, sidebars, forms, adverts, notices and
comments don't count and never appear, whether their tag or the words of their
class, id or role say so.  An element that wraps the page's article is none of
these, whatever its name.  Text goes by blocks: what a browser would start on a
new line.

Null, empty and purely decorative pages have an empty text.  Each page is
worked on alone, whole, in time proportional to its length.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import groupby
from math import e, log

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EMPTY_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN_TAGS = frozenset(
    "audio button canvas datalist head iframe label legend noscript object script select style svg template textarea title video".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | frozenset("p blockquote pre ul ol dl table figure".split())
BLOCKS = PARAGRAPHS | frozenset(
    "address article aside body caption center dd details dialog div dt fieldset figcaption footer form header hgroup hr html li main "
    "menu nav search section summary tbody tfoot thead tr".split()
)
CLOSED_BY = {"li": ["li"], "dt": ["dt", "dd"], "dd": ["dt", "dd"], "td": ["td", "th"], "th": ["td", "th"], "tr": ["tr"]}
"""Open elements that end where the next of their kind begins, within the same list or table."""
ENCLOSING = frozenset("ul ol dl table menu body html".split())
CELLS = frozenset({"td", "th"})
TABLE_PARTS = CELLS | frozenset("table thead tbody tfoot tr body html".split())

FURNITURE_TAGS = frozenset("nav aside footer menu dialog form search".split())
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb "
    "breadcrumbs pagination pager header masthead footer sidebar aside widget related recommended cookie cookies consent notice notices "
    "alert popup modal overlay newsletter subscribe subscription signup login search share sharing social comment comments reply replies "
    "disqus".split()
)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
MENU_LINKS = 3
MENU_SHARE = 0.9


class Block:
    """A block element: its place in the page and what it holds, descendants included."""

    __slots__ = ("tag", "name", "parent", "furniture", "wraps", "chars", "tags", "linked", "links", "own", "density", "total")

    def __init__(self, tag: str, name: str, parent: int, furniture: bool):
        self.tag, self.name, self.parent, self.furniture, self.wraps = tag, name, parent, furniture, False
        self.chars = self.tags = self.linked = self.links = 0
        self.density = self.total = 0.0


class PageReader(HTMLParser):
    """Builds the blocks of a page in page order, and its pieces of text with the block and line of each."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks = [Block("html", "", -1, False)]
        self.stack = [("html", 0)]
        self.open = Counter()
        self.unseen = 0
        self.line = 0
        self.pieces: list[tuple[int, int, str]] = []

    def close_element(self, tag: str, within: frozenset[str]) -> None:
        """End the innermost open ``tag`` and all in it, unless one of ``within`` lies between."""
        if not self.open[tag]:
            return
        for at in range(len(self.stack) - 1, 0, -1):
            name = self.stack[at][0]
            if name == tag:
                for ended, _ in self.stack[at:]:
                    self.open[ended] -= 1
                    self.unseen -= ended in UNSEEN_TAGS
                    self.line += ended in BLOCKS
                del self.stack[at:]
                return
            if name in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body") and self.open[tag]:
            return
        if tag in BLOCKS:
            self.close_element("p", ENCLOSING | CELLS)
            self.close_element("head", frozenset())
        for other in CLOSED_BY.get(tag, ()):
            self.close_element(other, ENCLOSING)
        if tag == "a":
            self.close_element("a", BLOCKS)
        block = self.stack[-1][1]
        self.blocks[block].tags += 1
        self.blocks[block].links += tag == "a"
        if tag in BLOCKS:
            self.line += 1
            given = dict(attrs)
            name = " ".join(given.get(key) or "" for key in ("class", "id", "role"))
            words = {part.lower() for part in NAME_PART.findall(name)} if tag not in ("html", "body") else set()
            unseen = "hidden" in given or "display:none" in (given.get("style") or "").replace(" ", "")
            page_header = tag == "header" and not (self.open["article"] or self.open["main"] or self.open["section"])
            furniture = tag in FURNITURE_TAGS or unseen or page_header or not words.isdisjoint(FURNITURE_WORDS)
            self.blocks.append(Block(tag, re.sub(r"\d+", "", name), block, furniture))
            block = len(self.blocks) - 1
        elif tag in ("br", "td", "th"):
            self.pieces.append((block, self.line, " "))
        if tag not in EMPTY_TAGS:
            self.stack.append((tag, block))
            self.open[tag] += 1
            self.unseen += tag in UNSEEN_TAGS

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # Outside of drawings and formulas, the slash of <div/> means nothing.
        self.handle_starttag(tag, attrs)
        if tag in UNSEEN_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in TABLE_PARTS or tag in UNSEEN_TAGS:
            within = frozenset()
        elif tag in ("p", "li", "dt", "dd"):
            within = ENCLOSING | CELLS
        else:
            within = CELLS if tag in BLOCKS else BLOCKS
        self.close_element(tag, within)

    def handle_data(self, data: str) -> None:
        if self.unseen:
            return
        block = self.stack[-1][1]
        self.pieces.append((block, self.line, data))
        size = len(data) if not data.isspace() else 0
        self.blocks[block].chars += size
        self.blocks[block].linked += size if self.open["a"] else 0


def mark_furniture(blocks: list[Block]) -> None:
    """Settle which blocks are no part of any article, by what they are called, and all that is in them."""
    for block in reversed(blocks[1:]):
        main = block.tag == "h1" or block.tag in ("article", "main") and not block.furniture
        blocks[block.parent].wraps |= main or block.wraps
        # A tag says what an element is; a name may also speak of what the element wraps.
        named = block.tag == "form" or block.tag not in FURNITURE_TAGS and block.tag != "header"
        block.furniture &= not (named and block.wraps)
    for block in blocks[1:]:
        block.furniture |= blocks[block.parent].furniture


def measure(blocks: list[Block]) -> None:
    """Sum what blocks hold and work out densities, leaving out furniture, to which lists of links now belong."""
    own = [(b.chars, b.tags, b.linked, b.links) for b in blocks]
    for block in reversed(blocks[1:]):
        menu = block.links >= MENU_LINKS and block.linked >= MENU_SHARE * block.chars
        block.furniture |= menu and block.tag not in ("p", "html", "body")
        if not block.furniture:
            parent = blocks[block.parent]
            parent.chars += block.chars
            parent.tags += block.tags
            parent.linked += block.linked
            parent.links += block.links
    page = blocks[0]

    def density(chars: int, tags: int, linked: int, links: int) -> float:
        """Characters per tag, weighted by the logarithm of text against links to a base that grows with the links."""
        base = e + linked * chars / max(1, chars - linked) + chars * page.linked / max(1, page.chars)
        weight = log(max(1, chars) * max(1, tags) / (max(1, linked) * max(1, links)), base)
        return chars / max(1, tags) * max(0.0, weight)

    for block, held in zip(blocks, own, strict=True):
        if block.parent >= 0:
            block.furniture |= blocks[block.parent].furniture
        if not block.furniture:
            block.density = density(block.chars, block.tags, block.linked, block.links)
            # Text directly in a block counts as one more child.
            block.total += density(*held) if held[0] else 0.0
            if block.parent >= 0:
                blocks[block.parent].total += block.density


def within(blocks: list[Block], tops: set[int]) -> set[int]:
    """``tops`` and all blocks in them that aren't furniture."""
    found = set(tops)
    for i, block in enumerate(blocks):
        if block.parent in found and not block.furniture:
            found.add(i)
    return found


def article_blocks(blocks: list[Block]) -> set[int]:
    """The blocks of the article: the one with the largest sum of densities, what belongs to it, and all in them."""
    chosen = max((i for i, b in enumerate(blocks) if not b.furniture), key=lambda i: (blocks[i].total, i))
    inside = within(blocks, {chosen})
    # A page that marks its article itself knows best where it ends.
    half = (blocks[chosen].chars - blocks[chosen].linked) / 2
    marked = [i for i in sorted(inside) if blocks[i].tag in ("article", "main") and blocks[i].chars - blocks[i].linked > half]
    way = [marked[-1] if marked else chosen]
    while blocks[way[-1]].parent >= 0:
        way.append(blocks[way[-1]].parent)
    outer = [at for at, i in enumerate(way) if blocks[i].tag in ("article", "main")]
    way = way[outer[0] :] if outer else way
    top, parents = blocks[way[0]], set(way[1:])
    inside = within(blocks, {way[0]})
    threshold = min((blocks[i].density for i in way if blocks[i].tag != "html"), default=0.0)
    titled = any(blocks[i].tag == "h1" for i in inside)
    beside = set()
    for i, block in enumerate(blocks):
        if block.parent in parents and i not in parents and i != way[0] and not block.furniture:
            alike = block.tag in PARAGRAPHS or (block.tag, block.name) == (top.tag, top.name)
            if alike and block.density >= threshold or block.tag == "h1" and not titled:
                beside.add(i)
    return within(blocks, beside | {way[0]})


def main_text(html: str | None) -> str:
    """The article of a page, one line for each block."""
    if not html:
        return ""
    page = PageReader()
    page.feed(html)
    page.close()
    mark_furniture(page.blocks)
    measure(page.blocks)
    kept = article_blocks(page.blocks)
    lines = groupby((piece for piece in page.pieces if piece[0] in kept), key=lambda piece: piece[1])
    texts = (" ".join("".join(text for _, _, text in pieces).split()) for _, pieces in lines)
    return "\n".join(text for text in texts if text)


def extract_text(pages: DataFrame, column: str = "text") -> DataFrame:
    """``pages`` with ``column``, the main text of their ``html`` (replacing a column of that name)."""

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    return pages.withColumn(column, extract("html"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page of a folder."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
