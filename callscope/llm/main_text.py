"""The main text of web pages: two passes of rules over text blocks.

Markup is read as browsers write it and as they forgive it: unclosed tags, tags
inside scripts, and pages that end early.  Block elements divide the text.

1. A block is boilerplate if it lies in a menu, footer, form, advert and the like, or
   belongs to a list of nothing but links.  It is content if it is long, holds as many stop words
   as prose does and isn't mostly links.
2. Other blocks, such as headings, short paragraphs and single links, take the label of the
   nearest decided block in the same part of the page.  Without one, they
   are content if they lie in the article, or if the page has no article and no
   content so far.

If a page has an article, blocks outside of it are boilerplate.  Headlines stay also in an element that is
named the header of the article.

A null or empty page has an empty text.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm.batches import map_texts, read_table

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "the of and to in a is that for it as was with be by on not he his but at are this have from or had an they which one you were all her she there would their "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach wird bei einer um am sind noch wie "
    "le la les et des en un du une que est pour qui dans par plus pas au sur ne se ce il sont avec son aux ou mais comme elle nous "
    "el los las y del se por con para su al lo una no más pero sus ha sin sobre este ya entre cuando todo esta ser".split()
)
#: A block of this many characters with this share of stop words is prose.
PROSE_LENGTH, PROSE_SHARE = 70, 0.2
LINK_SHARE = 0.5
#: So many blocks of only links in a row are a menu, whatever they are called.
MENU_LENGTH = 3

#: Elements that divide text into blocks.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html "
    "legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead title tr ul".split()
)
#: Elements that never hold main text.
OUTSIDE_TAGS = frozenset("nav footer aside form head title menu select button dialog fieldset label".split())
ARTICLE_TAGS = frozenset(["article", "main"])
#: Elements that may lack an end tag: what each start tag closes, and the elements beyond which it closes nothing.
_CELLS = frozenset("table td th caption".split())
_AROUND_ITEMS = BLOCK_TAGS - {"li", "dt", "dd", "address", "div", "p"}
CLOSED_BY = {
    "li": (frozenset(["li"]), _AROUND_ITEMS | {"dt", "dd"}),
    **dict.fromkeys(("dt", "dd"), (frozenset(["dt", "dd"]), _AROUND_ITEMS | {"li"})),
    **dict.fromkeys(("td", "th"), (frozenset(["td", "th", "caption"]), frozenset(["table"]))),
    "tr": (frozenset(["tr", "caption"]), frozenset(["table"])),
    **dict.fromkeys(("tbody", "thead", "tfoot"), (frozenset(["tbody", "thead", "tfoot", "caption"]), frozenset(["table"]))),
    "option": (frozenset(["option"]), frozenset(["select"])),
}
#: Start tags that leave an open paragraph open, though they divide text.
IN_PARAGRAPH = frozenset("body caption head html legend option select tbody td tfoot th thead title tr".split())
#: Elements of a page's head; any other start tag ends it.
HEAD_TAGS = frozenset("html head title base link meta".split())
#: Parts of a table, whose end tags close open cells too.
TABLE_TAGS = frozenset("table tbody thead tfoot tr td th caption".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())

#: Words in class, id or role that mark what surrounds the main text.
OUTSIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|aside|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|header|masthead|menu|modal|nav|navbar|navigation|newsletter|"
    r"notice|pagination|popup|promo\w*|related|replies|respond|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)

#: Names of the part of an article that holds its headline; within an article, any header is that part.
HEADLINE_NAMES = re.compile(r"(?:post|entry|article|story)[_-]?header", re.I)
ARTICLE_HEADER = re.compile(r"[\w-]*(?:header|masthead)[\w-]*", re.I)

_MARKUP = re.compile(
    r"<!--.*?(?:-->|$)"
    r"|<(script|style|noscript|template|textarea|iframe|svg|object)\b[^>]*>.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


class OpenElements:
    """The elements that are open at some place of a page, closed where browsers close them."""

    def __init__(self) -> None:
        self.names: list[str] = []
        self.counts: Counter[str] = Counter()
        #: Place among the open elements of the outermost one that surrounds no main text.
        self.outside: int | None = None
        self.articles = 0

    def open(self, name: str, outside: bool) -> None:
        if outside and self.outside is None:
            self.outside = len(self.names)
        self.names.append(name)
        self.counts[name] += 1
        self.articles += name in ARTICLE_TAGS

    def _close_from(self, place: int) -> None:
        for name in self.names[place:]:
            self.counts[name] -= 1
            self.articles -= name in ARTICLE_TAGS
        del self.names[place:]
        if self.outside is not None and self.outside >= place:
            self.outside = None

    def _close(self, names: frozenset[str], within: frozenset[str]) -> None:
        """Close the outermost of these elements, and all in it, up to the first one of ``within``."""
        if not any(self.counts[name] for name in names):
            return
        found = None
        for place in range(len(self.names) - 1, -1, -1):
            if self.names[place] in names:
                found = place
            elif self.names[place] in within:
                break
        if found is not None:
            self._close_from(found)

    def before(self, name: str) -> None:
        """Close what the start tag of this element ends."""
        if self.counts["head"] and name not in HEAD_TAGS:
            self._close(frozenset(["head"]), frozenset())
        if name in CLOSED_BY:
            self._close(*CLOSED_BY[name])
        if name in BLOCK_TAGS and name not in IN_PARAGRAPH:
            self._close(frozenset(["p"]), _CELLS | {"button"})

    def end(self, name: str) -> None:
        """Close the innermost element of this name with all in it; an end tag without one closes nothing."""
        if not self.counts[name]:
            return
        within = frozenset() if name in TABLE_TAGS else _CELLS if name in BLOCK_TAGS else BLOCK_TAGS
        for place in range(len(self.names) - 1, -1, -1):
            if self.names[place] == name:
                return self._close_from(place)
            if self.names[place] in within:
                return None


class Block:
    __slots__ = ("text", "linked", "outside", "article")

    def __init__(self, text: str, linked: int, outside: bool, article: bool):
        self.text, self.linked, self.outside, self.article = text, linked, outside, article


def blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, with characters in links and where they lie."""
    found: list[Block] = []
    parts: list[str] = []
    linked = at = 0
    link = False
    elements = OpenElements()

    def flush() -> None:
        nonlocal linked
        if parts:
            text = " ".join("".join(parts).split())
            if text:
                found.append(Block(text, linked, elements.outside is not None, elements.articles > 0))
            parts.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            text = unescape(raw) if "&" in raw else raw
            parts.append(text)
            if link:
                linked += len(text.strip())

    for tag in _MARKUP.finditer(html):
        add(html[at : tag.start()])
        at = tag.end()
        closes, name, rest = tag[2], tag[3], tag[4]
        if not name:
            continue
        name = name.lower()
        if name == "a":
            link = not closes
            continue
        if name == "br":
            parts.append(" ")
            continue
        if name in BLOCK_TAGS:
            flush()
        if closes:
            if elements.outside is not None and name == elements.names[elements.outside]:
                flush()
            elements.end(name)
            continue
        elements.before(name)
        if name not in VOID_TAGS and not rest.endswith("/"):
            outside = elements.outside is None and (
                name in OUTSIDE_TAGS or (name == "header" and not elements.articles) or (name not in ("html", "body") and name not in ARTICLE_TAGS and _marked(rest, elements.articles > 0))
            )
            if outside:
                flush()
            elements.open(name, outside)
    add(html[at:])
    flush()
    return found


def _marked(attributes: str, in_article: bool) -> bool:
    """Whether an element's names say that it surrounds the main text."""
    if "=" not in attributes:
        return False
    headline = ARTICLE_HEADER if in_article else HEADLINE_NAMES
    return any(OUTSIDE_NAMES.search(headline.sub("", a or b or c)) for a, b, c in _NAMES.findall(attributes))


def decide(block: Block) -> bool | None:
    """First pass: content, boilerplate or None for not clear."""
    if block.outside:
        return False
    if len(block.text) >= PROSE_LENGTH and block.linked <= LINK_SHARE * len(block.text):
        words = block.text.lower().split()
        if sum(w.strip(".,;:!?") in STOP_WORDS for w in words) >= PROSE_SHARE * len(words):
            return True
    return None


def _without_menus(page: list[Block], labels: list[bool | None]) -> list[bool | None]:
    """The labels, with lists of nothing but links as boilerplate."""
    labels, start = list(labels), 0
    for i in range(len(page) + 1):
        if i == len(page) or page[i].outside or page[i].linked < len(page[i].text):
            if i - start >= MENU_LENGTH:
                labels[start:i] = [False] * (i - start)
            start = i + 1
    return labels


def main_text(html: str | None) -> str:
    """The page's main text, one line for each block."""
    page = blocks(html or "")
    labels = _without_menus(page, [decide(b) for b in page])
    if any(b.article and not b.outside for b in page):
        # Prose outside of the article is a teaser, a notice or a comment.
        own = [i for i, b in enumerate(page) if b.article and not b.outside]
        default = True
    else:
        own = [i for i, b in enumerate(page) if not b.outside]
        default = not any(labels)
    final = _inherit([labels[i] for i in own], default)
    return "\n".join(page[i].text for i, keep in zip(own, final) if keep)


def _inherit(labels: list[bool | None], default: bool) -> list[bool]:
    """Second pass: blocks that aren't clear take the label of the nearest decided one; content wins a tie."""
    far = len(labels)
    nearest = [(far, default)] * len(labels)
    for order in (range(len(labels)), reversed(range(len(labels)))):
        distance, label = far, default
        for i in order:
            distance, label = (0, labels[i]) if labels[i] is not None else (min(distance + 1, far), label)
            if (distance, not label) < (nearest[i][0], not nearest[i][1]):
                nearest[i] = distance, label
    return [label for _, label in nearest]


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of each page."""

    def make():
        def work(batch: pa.RecordBatch):
            return batch.column("page_id"), batch.column("url"), pa.array([main_text(h) for h in batch.column("html").to_pylist()], pa.string())

        return work

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return map_texts(rows, "page_id long, url string, text string", make, text="html")


def page_report(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_pages(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
