"""The main text of web pages, found by the points that paragraphs pass to the elements around them.

A page is cut into blocks of text, each with the element that holds it. Menus,
headers, footers, sidebars, notices, adverts, forms and reader comments are left
out, by their element names or by the names that authors give them. Each
remaining block passes points for its length and commas to its nearest
ancestors, and an element's points are discounted by the share of its text that
stands in links. The element with the most points holds the article; siblings
that read like a part of it are kept with it, and all text within them is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.common import row_slices

#: Elements whose content is raw up to their end tag, and never part of an article.
RAW = "script style title textarea iframe noembed noframes xmp".split()
#: Elements that are no part of an article.
LEFT_OUT = set("""nav header footer aside noscript template dialog menu button select svg object audio video canvas""".split())
#: Words by which authors name such parts in ``class``, ``id`` and ``role``.
PART_NAMES = set("""ad ads advert adverts advertisement advertisements advertising sponsor sponsored promo promotion banner
    nav navbar navigation menu menus breadcrumb breadcrumbs pagination header masthead footer contentinfo sidebar aside
    complementary comment comments disqus replies respond notice notices cookie cookies consent gdpr popup modal overlay
    newsletter subscribe signup login share sharing social related recommended widget search form""".split())
#: Elements within a line of text; all others begin and end a block.
INLINE = set("""a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s
    samp small span strike strong sub sup time tt u var wbr""".split())
#: Block elements without content.
EMPTY = set("area base col embed hr link meta param source track".split())
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote figcaption".split())
#: What an opening tag closes where an end tag is missing, and the elements that it never looks beyond.
CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
#: A raw element, a comment, a tag or some text. What never ends takes up the rest of the page.
TOKEN = re.compile(r"""<(?P<raw>%s)(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*>|\Z)
    | <!--.*?(?:-->|\Z) | <[!?].*?(?:>|\Z) | </(?![a-z]).*?(?:>|\Z)
    | <(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<more>(?:[^"'>]|"[^"]*"|'[^']*')*+)(?:>|(?P<cut>.+|\Z))
    | (?P<text><?[^<]*)""" % "|".join(RAW), re.X | re.S | re.I)
NAMED = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
COMMA = re.compile("[,،、，]")
#: So many ancestors get points from a paragraph, each half as many as the one below it.
RAISED = 4


def is_part(attributes: str) -> bool:
    """Whether the first or last word of an element's names tells that it is a menu, an advert or the like.

    ``article-comments`` and ``adSlot`` do; ``with-sidebar`` and ``no-comments`` do not.
    """
    for names in NAMED.findall(attributes):
        for name in names.strip("\"'").split():
            words = [x.lower() for x in WORD.findall(name)]
            if words and words[0] not in ("with", "has", "no", "without") and PART_NAMES & {words[0], words[-1]}:
                return True
    return False


class Page:
    """The blocks of a page, and the tree of elements around them, numbered in page order."""

    def __init__(self, html: str):
        self.names, self.parents, self.left_out = ["html"], [0], [False]
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters of it in links
        self.open, self.counts = [0], Counter()
        pieces: list[str] = []
        linked, in_link = 0, False
        for token in TOKEN.finditer(html):
            if token["text"]:
                if not self.left_out[self.open[-1]]:
                    pieces.append(unescape(token["text"]))
                    linked += in_link * len(pieces[-1])
                continue
            name = (token["name"] or "").lower()
            if not name or token["cut"] is not None:
                continue
            if name == "br":
                pieces.append(" ")
            elif name == "a":
                in_link = not token["end"] and "href" in token["more"].lower()
            elif name not in INLINE:
                self._end_block(pieces, linked)
                linked, in_link = 0, in_link and not token["end"]
                if token["end"]:
                    if self.counts[name]:
                        self._close({name}, set())
                elif name not in EMPTY:
                    self._open(name, token["more"])
        self._end_block(pieces, linked)

    def _end_block(self, pieces: list[str], linked: int) -> None:
        if text := " ".join("".join(pieces).split()):
            self.blocks.append((self.open[-1], text, min(linked, len(text))))
        pieces.clear()

    def _close(self, names: set[str], scope: set[str]) -> None:
        """Close the innermost open element of some names and all within it."""
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.names[self.open[depth]]
            if name in names:
                self.counts.subtract(self.names[x] for x in self.open[depth:])
                del self.open[depth:]
            if name in names or name in scope:
                break

    def _open(self, name: str, attributes: str) -> None:
        if self.names[self.open[-1]] == "p":  # a paragraph holds no blocks
            self._close({"p"}, set())
        if name in CLOSES and any(self.counts[x] for x in CLOSES[name][0]):
            self._close(*CLOSES[name])
        part = name in LEFT_OUT or name not in ("html", "body", "main") and is_part(attributes)
        self.left_out.append(part or self.left_out[self.open[-1]])
        self.names.append(name)
        self.parents.append(self.open[-1])
        self.open.append(len(self.names) - 1)
        self.counts[name] += 1

    def main_text(self) -> str:
        """The blocks of the best container and its siblings, one per line."""
        n = len(self.names)
        titled = [x in ("article", "main", "h1") for x in self.names]
        for i in range(n - 1, 0, -1):
            titled[self.parents[i]] |= titled[i]
        in_form = [False] * n  # some sites wrap whole pages in a form; those with a title are no forms to fill in
        for i in range(1, n):
            in_form[i] = in_form[self.parents[i]] or self.names[i] == "form" and not titled[i]
        blocks = [x for x in self.blocks if not in_form[x[0]]]
        if not blocks:
            return ""
        points, chars, links = [0.0] * n, [0] * n, [0] * n
        for at, text, linked in blocks:
            chars[at] += len(text)
            links[at] += linked
            share = 1 + len(COMMA.findall(text)) + min(3, len(text) // 100)
            at = self.parents[at] if self.names[at] in PARAGRAPHS else at
            for _ in range(RAISED):
                points[at] += share
                share /= 2
                at = self.parents[at]
                if not at:
                    break
        for i in range(n - 1, 0, -1):
            chars[self.parents[i]] += chars[i]
            links[self.parents[i]] += links[i]
        density = [x / max(1, y) for x, y in zip(links, chars, strict=True)]
        points = [x * (1 - y) for x, y in zip(points, density, strict=True)]
        best = at = max(range(n), key=points.__getitem__)
        while at and self.names[at] != "article":
            at = self.parents[at]
        top = at or best
        kept = [False] * n
        for i in range(n):
            sibling = i != top and top and self.parents[i] == self.parents[top] and i
            if sibling and (self.names[top] != "article" or self.names[i] == "article"):
                kept[i] = density[i] < 0.25 and (self.names[i] in PARAGRAPHS or points[i] >= 0.2 * points[best])
            kept[i] |= i == top or kept[self.parents[i]]
        return "\n".join(text for at, text, _ in blocks if kept[at])


def extracted(pages: DataFrame) -> DataFrame:
    """Rows (page_id, url, text, n_chars): the main text of every page.

    Blocks of text stand in page order, one per line. Character references are
    decoded, and white space within a block is one space. A null or empty page,
    or one without an article, has an empty text. Each row gives one row; other
    columns are ignored.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, 2, 8 << 20):
            texts = [Page(x or "").main_text() for x in batch.column(2).to_pylist()]
            yield pa.record_batch([*batch.columns[:2], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")) \
        .mapInArrow(read, "page_id long, url string, text string") \
        .withColumn("n_chars", F.char_length("text").cast("long"))
