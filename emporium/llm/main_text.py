"""The main text of web pages, found by scoring the page's tree.

Every block of text earns points for its length and commas and passes them to
the elements around it, less the further away they are.  An element's points
are discounted by the share of its text that is links.  The best element is
the article; an element that the page itself marks as its article comes before
text outside it.  Siblings belong to it when they score well beside it, or are of
the same kind and free of links.  Headings and paragraphs beside it belong to
it unless they are links, in large part if long or at all if short.

Parts that are never article text are left out before scoring: scripts,
styles, forms, menus, page headers and footers, sidebars, adverts, notices and
reader comments, told by their element, role, class or id.  A class or id tells
only as a whole name ("related-posts", not "related-work"), and never for an
element that holds most of the page's article.

A missing or empty page, and one without text, gives an empty text.  Broken
markup is read as browsers do: a new block ends an open paragraph, and the end
of the page closes what is open.  Each row is read by itself, so repeated rows
give equal texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EMPTY_ELEMENTS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements without article text: some stand within a line, which they don't break, and some are blocks.
LEFT_OUT_INLINE = frozenset("script style noscript template svg math canvas iframe object audio video button select textarea input".split())
LEFT_OUT_BLOCKS = frozenset("head title form nav menu footer aside dialog".split())
LEFT_OUT = LEFT_OUT_INLINE | LEFT_OUT_BLOCKS
BLOCKS = frozenset(("html body main article section div header p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot "
                    "tr td th blockquote pre figure figcaption address details summary fieldset hr center").split()) | LEFT_OUT_BLOCKS
#: An opening tag ends these open elements first (up to the element that holds them).
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
ROLES = frozenset("navigation banner contentinfo complementary search alert dialog form menu".split())
#: A class name or id made of these words marks something other than the article ...
MARKS = frozenset(("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar nav navbar "
                   "navigation menu breadcrumb breadcrumbs pagination pager footer masthead comment comments disqus replies cookie "
                   "cookies consent gdpr notice notices alert popup modal newsletter subscribe signup login share sharing social "
                   "related recommended widget toolbar copyright legal disclaimer").split())
#: ... also together with these.
PLACES = frozenset(("site page main top bottom left right primary secondary global header list box wrapper wrap container inner outer "
                    "area block section item items link links button buttons bar icons posts post articles stories form text "
                    "user users reader readers visitor visitors thread count").split())
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
#: A tag or comment that the end of the page cuts off; it is no text.
_CUT_OFF = re.compile("<[a-zA-Z/!?]")
ARTICLE = frozenset(("article", "main"))
PROSE = frozenset("p h1 h2 h3 h4 h5 h6".split())
#: Prose beside the article may have this share of links if it is longer than so many characters, and none otherwise.
LINK_SHARE, SHORT = 0.25, 80


class Element:
    """An open or closed element: its place in the tree, and what its text has earned."""

    __slots__ = ("tag", "parent", "left_out", "marked", "in_link", "points", "chars", "link_chars")

    def __init__(self, tag: str, parent: Element | None, left_out: bool, marked: bool = False):
        self.tag, self.parent, self.left_out, self.marked = tag, parent, left_out, marked
        self.in_link = tag == "a" or (parent is not None and parent.in_link)
        self.points, self.chars, self.link_chars = 0.0, 0, 0

    def score(self) -> float:
        return self.points * (1 - self.link_chars / max(self.chars, 1))

    def line(self) -> Iterator[Element]:
        """This element and those around it, from the inside."""
        at = self
        while at is not None:
            yield at
            at = at.parent


class PageReader(HTMLParser):
    """Reads a page into blocks of text, each with the element that holds it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = Element("", None, False)
        self.top = self.open
        self.blocks: list[tuple[Element, str, int]] = []
        self.parts: list[str] = []
        self.link_chars = 0
        #: How many elements of each kind are open.
        self.inside: Counter[str] = Counter()

    def end_block(self) -> None:
        """End a line of text, unless it goes on after an element that is left out."""
        if self.open.left_out:
            return
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((self.open, text, min(self.link_chars, len(text))))
        self.parts, self.link_chars = [], 0

    def close_to(self, tags: frozenset | set, within: frozenset | set = frozenset()) -> bool:
        """Close the innermost open element with one of the tags, if none of ``within`` lies inside it."""
        if not any(self.inside[tag] for tag in tags):
            return False
        found = next(e for e in self.open.line() if e.tag in tags or e.tag in within)
        if found.tag not in tags:
            return False
        if found.tag in BLOCKS:
            self.end_block()
        while self.open is not found.parent:
            self.inside[self.open.tag] -= 1
            self.open = self.open.parent
        return True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS and not self.open.left_out:
            self.close_to({"p"}, {"table", "td"})
            self.end_block()
            if tag in ENDS:
                self.close_to(*ENDS[tag])
        if tag in EMPTY_ELEMENTS:
            self.parts.append(" " if tag == "br" and not self.open.left_out else "")
            return
        self.open = Element(tag, self.open, self.open.left_out or self.is_left_out(tag, dict(attrs)), self.is_marked(tag, dict(attrs)))
        self.inside[tag] += 1

    def is_left_out(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if tag in LEFT_OUT or "hidden" in attrs or attrs.get("aria-hidden") == "true" or _HIDDEN.search(attrs.get("style") or ""):
            return True
        if tag == "header":
            return not any(self.inside[e] for e in ARTICLE)
        return tag not in ("html", "body", "main", "article") and attrs.get("role") in ROLES

    def is_marked(self, tag: str, attrs: dict[str, str | None]) -> bool:
        """Whether a class or id names something other than the article; a heading's id only repeats its text."""
        if not attrs or tag in ("html", "body", "main", "article", "header"):
            return False
        names = f"{attrs.get('class') or ''} {'' if tag in PROSE else attrs.get('id') or ''}".split()
        words = [{word.lower() for word in _WORDS.findall(name)} for name in names]
        return any(found & MARKS and found <= MARKS | PLACES for found in words)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.close_to({tag}, {"table"} if tag not in ("table", "body", "html") else frozenset())
            self.end_block()
        elif not self.close_to({tag}, BLOCKS) and tag == "a":
            # A link that is closed further inside than it was opened ends there.
            for e in self.open.line():
                e.in_link = False

    def handle_data(self, data: str) -> None:
        if not self.open.left_out:
            self.parts.append(data)
            if self.open.in_link:
                self.link_chars += len(data)


def _unmarked(blocks: list[tuple[Element, str, int]]) -> list[tuple[Element, str, int]]:
    """The blocks outside marked elements, except for marked elements that hold most of the page's article."""
    around = [[e for e in element.line() if e.marked] for element, _, _ in blocks]
    if not any(around):
        return blocks
    in_article = [any(e.tag in ARTICLE for e in element.line()) for element, _, _ in blocks]
    # The article is what stands in such an element, outside marked ones if there is any; else it may be anywhere.
    article = [a and not m for a, m in zip(in_article, around)]
    article = next((found for found in (article, in_article) if any(found)), [True] * len(blocks))
    held: dict[int, int] = {}
    for (_, text, _), marked, counts in zip(blocks, around, article):
        for e in marked:
            held[id(e)] = held.get(id(e), 0) + len(text) * counts
    total = sum(len(text) for (_, text, _), counts in zip(blocks, article) if counts)
    return [block for block, marked in zip(blocks, around) if all(2 * held[id(e)] > total for e in marked)]


def _holder(element: Element) -> Element:
    """The element whose text a block is part of: inline elements and paragraphs are seen through."""
    return next(e for e in element.line() if not e.tag or (e.tag in BLOCKS and e.tag not in PROSE))


def _is_prose(element: Element) -> bool:
    """Whether a heading or paragraph beside the article reads as part of it."""
    return element.tag in PROSE and element.link_chars <= (LINK_SHARE * element.chars if element.chars > SHORT else 0)


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by line breaks."""
    page = PageReader()
    page.feed(html or "")
    if _CUT_OFF.match(page.rawdata):
        page.rawdata = ""
    page.close()
    page.end_block()
    blocks = _unmarked(page.blocks)
    if not blocks:
        return ""
    scored: dict[int, Element] = {}
    for element, text, link_chars in blocks:
        for around in element.line():
            around.chars += len(text)
            around.link_chars += link_chars
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        for distance, around in enumerate(_holder(element).line()):
            around.points += points / max(1, 2 * distance)
            scored[id(around)] = around
    # What the page itself calls its article comes before all text outside it.
    articles = [e for e in scored.values() if e.tag in ARTICLE]
    best = max(articles or scored.values(), key=Element.score)
    beside = [e for e in scored.values() if e.parent is best.parent and e is not best and (e.tag in ARTICLE or not articles)]
    kept = {id(best)} | {id(e) for e in beside if e.score() >= best.score() / 5 or (e.tag == best.tag and not e.link_chars)}
    if best.tag not in ARTICLE:
        kept |= {id(e) for element, _, _ in blocks for e in element.line() if e.parent is best.parent and _is_prose(e)}
    return "\n".join(text for element, text, _ in blocks if any(id(e) in kept for e in element.line()))


def extract(pages: DataFrame, html: str = "html", page_id: str = "page_id", url: str = "url") -> DataFrame:
    """Per page: its id, url, main text and that text's length in code points."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(text=[main_text(page) for page in batch.pop("html")])

    rows = pages.select(F.col(page_id).cast("string").alias("page_id"), F.col(url).alias("url"), F.col(html).cast("string").alias("html"))
    kind = pages.schema[page_id].dataType.simpleString()
    return (rows.mapInPandas(read, "page_id string, url string, text string")
            .select(F.col("page_id").cast(kind), "url", "text", F.length("text").cast("long").alias("n_chars")))
