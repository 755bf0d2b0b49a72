"""The main text of web pages, found by scoring the element tree.

Paragraphs earn points for their length and their commas and pass them to the
elements around them; text inside links discounts an element's points.  The
best element holds the article, along with siblings that read like text too.
Elements that are never part of an article are left out from the start.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidemark.llm.common import prepare, read

# Elements whose content is never main text.
DROPPED = {"script", "style", "noscript", "template", "nav", "footer", "aside", "form", "head",
           "button", "select", "textarea", "iframe", "svg", "object", "dialog", "menu"}
# Elements without content or end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
        "track", "wbr"}
# Elements that stand inside a block of text; all others start a new block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em",
          "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span",
          "strike", "strong", "sub", "sup", "td", "th", "time", "tt", "u", "var", "wbr"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# A start tag of the first kind ends an open element of the second kinds.
ENDS_OPEN = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "option": {"option"}}
# Words in a class or id that mark something other than the article.
UNWANTED = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|"
    r"masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|"
    r"related|respond|share(?=$|\s|[_-]?(?:bar|box|buttons?|icons?|links?|list|this|tools?|widget)\b)|"
    r"sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE)
WHOLE = {"html", "body", "main", "article"}


class Element:
    __slots__ = ("tag", "parent", "parts", "dropped", "points", "chars", "linked")

    def __init__(self, tag: str, parent: Element | None, dropped: bool):
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.parts: list[Element | str] = []
        self.points, self.chars, self.linked = 0.0, 0, 0


class TreeBuilder(HTMLParser):
    """Builds the element tree of a page, mending what is not closed."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("root", None, False)

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            self.at.parts.append(" " if tag in ("br", "hr") else "")
            return
        if tag not in INLINE:
            self.leave({"p"} | HEADINGS if tag in HEADINGS else {"p"}, {"table", "button"})
        if tag in ENDS_OPEN:
            self.leave(ENDS_OPEN[tag], {"ul", "ol", "dl", "table", "select"})
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        hidden = any(k == "hidden" or (k, v) == ("aria-hidden", "true") for k, v in attrs)
        dropped = (self.at.dropped or tag in DROPPED or hidden
                   or tag not in WHOLE and bool(names and UNWANTED.search(names))
                   or tag == "header" and not self.inside("article"))
        self.at.parts.append(new := Element(tag, self.at, dropped))
        self.at = new

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self.leave({tag}, set())

    def handle_data(self, data):
        if not self.at.dropped:
            self.at.parts.append(data)

    def inside(self, tag: str) -> bool:
        node = self.at
        while node is not None and node.tag != tag:
            node = node.parent
        return node is not None

    def leave(self, tags: set[str], bounds: set[str]) -> None:
        """Close the innermost open element among ``tags``, if it is open."""
        node = self.at
        while node.parent is not None and node.tag not in bounds:
            if node.tag in tags:
                self.at = node.parent
                return
            node = node.parent


def blocks_of(node: Element) -> list[tuple[Element, str]]:
    """The blocks of text below an element in page order, with the element that
    holds each; adds up characters and linked characters on the way."""
    found: list[tuple[Element, str]] = []
    pending: list[str] = []

    def end_block(holder: Element) -> None:
        text = " ".join("".join(pending).split())
        pending.clear()
        if text:
            found.append((holder, text))

    stack: list[tuple[Element, int, Element]] = [(node, 0, node)]
    while stack:
        at, k, holder = stack.pop()
        if k == len(at.parts):
            if at.tag not in INLINE:
                end_block(holder)
            elif at.tag in ("td", "th"):
                pending.append(" ")
            if at.parent is not None:
                at.parent.chars += at.chars
                at.parent.linked += at.chars if at.tag == "a" else at.linked
            continue
        stack.append((at, k + 1, holder))
        part = at.parts[k]
        if isinstance(part, str):
            pending.append(part)
            at.chars += len(part)
        elif not part.dropped:
            if part.tag not in INLINE:
                end_block(holder)
                stack.append((part, 0, part))
            else:
                stack.append((part, 0, holder))
    end_block(node)
    return found


def points(text: str) -> float:
    return 1.0 + text.count(",") + min(len(text) / 100, 3.0)


def discounted(node: Element) -> float:
    """An element's points, less the share of its text that is links."""
    return node.points * (1 - node.linked / max(node.chars, 1))


def main_text(html: str) -> str:
    """The article of one page: its blocks joined by empty lines."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    blocks = blocks_of(builder.root)
    containers = []
    for holder, text in blocks:
        share, node = 1.0, holder.parent or holder
        while node is not None and share > 0.1:
            if not node.points:
                containers.append(node)
            node.points += share * points(text)
            share, node = share / 2, node.parent
    if not containers:
        return ""
    best = max(containers, key=discounted)
    enclosing = best
    while enclosing is not None and enclosing.tag not in ("article", "main"):
        enclosing = enclosing.parent
    least = max(2.0, 0.2 * discounted(best))
    if enclosing is not None:
        # A text can be spread over several articles side by side.
        kept = {id(enclosing)} | {id(x) for x in enclosing.parent.parts if isinstance(x, Element)
                                  and x.tag == enclosing.tag and not x.dropped
                                  and discounted(x) >= least and x.linked < 0.25 * x.chars}
    else:
        around = best.parent.parts if best.parent is not None else [best]
        kept = {id(x) for x in around if isinstance(x, Element) and not x.dropped and (
            x is best or discounted(x) >= least or x.tag in HEADINGS
            or x.tag == "p" and x.linked < 0.25 * x.chars)}

    def belongs(node: Element | None) -> bool:
        while node is not None and id(node) not in kept:
            if node.tag == "article" and 2 * node.linked > node.chars:
                return False  # it only points to another text
            node = node.parent
        return node is not None

    return "\n\n".join(text for holder, text in blocks if belongs(holder))


def extract(pages: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """Add the main text of each page, an empty text where there is none.

    A null page counts as empty.  All rows and columns stay; an existing column
    named ``out`` is replaced.
    """
    prepare(pages.sparkSession)

    def texts(values: pd.Series) -> pd.Series:
        return values.map(main_text)

    return pages.withColumn(out, F.pandas_udf(texts, StringType())(F.coalesce(F.col(html), F.lit(""))))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every crawled page and its length in characters."""
    return extract(read(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
