"""The main text of web pages, found by how much text their lines have for their tags.

The standard library's parser streams a page's events, from which its lines are
rebuilt: each block, such as a heading, paragraph or list item, is a line,
however the file is broken. Prose has much text for few tags, menus have the
opposite. The ratios of neighbouring lines are smoothed by a Gaussian, and a
threshold from their spread tells content from the rest. The region that holds
the content lines is kept whole, so short paragraphs and headings stay.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiermart.llm.pieces import slices

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that begin a new line; those after the first row also hold other lines.
LINES = HEADINGS | frozenset("p li dt dd tr caption figcaption summary hr legend".split())
HOLDERS = frozenset(
    """html body div section article main blockquote pre ul ol dl table figure details address center fieldset
    nav aside footer header form dialog menu""".split()
)
LANDMARKS = frozenset(["article", "main"])
# Elements whose text is never part of an article.
ASIDE = frozenset("nav aside footer form dialog menu".split())
UNSEEN = frozenset(
    "title script style template noscript iframe object svg math canvas audio video button select textarea label".split()
)
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Words in class names and ids of elements that are not the article.
MARKS = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|adv|advert|adverts|advertisement|advertising|sponsor|sponsored|promo|promotion|banner|cookie|cookies|consent|"
    r"notice|notification|popup|modal|overlay|newsletter|subscribe|signup|login|search|menu|nav|navbar|navigation|breadcrumb|breadcrumbs|"
    r"pagination|pager|toolbar|sidebar|widget|footer|share|sharing|social|related|recommended|comment|comments|replies|disqus)(?=$|[\s_-])",
    re.IGNORECASE,
)
TALK = re.compile(r"(?:^|[\s_-])(?:comment|comments|replies|disqus)(?=$|[\s_-])", re.IGNORECASE)
SPREAD = 1.0  # of the Gaussian, in lines


class PageLines(HTMLParser):
    """Collects the visible lines of a page, and which of them each element holds."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.texts: list[str] = []
        self.tags: list[int] = []  # per line
        self.linked: list[int] = []  # characters of a line inside links
        self.holders: list[tuple[int, int, str]] = []  # first line, line after the last, element
        self.open: list[list] = []  # name, first line, how it hides its text
        self.count: Counter[str] = Counter()  # of open elements by name
        self.hidden: Counter[str] = Counter()  # open elements that hide text, by how
        self.link = self.tag_count = self.link_size = 0
        self.heading = False
        self.parts: list[str] = []

    def end_line(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                self.texts.append(text)
                self.tags.append(self.tag_count)
                self.linked.append(min(self.link_size, len(text)))
            self.parts = []
        self.tag_count = self.link_size = 0
        self.heading = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in LINES or tag in HOLDERS:
            self.end_line()
        self.tag_count += 1
        if tag in HEADINGS:
            self.heading = True
        elif tag == "a":
            self.link = 1
        elif tag in ("br", "td", "th"):
            self.parts.append(" ")
        if tag in LANDMARKS:
            # Whatever holds the article is no menu or notice, even if its end tag is missing.
            for entry in self.open if self.hidden["mark"] else ():
                if entry[2] == "mark":
                    self.hidden["mark"] -= 1
                    entry[2] = ""
        if tag in VOID or not (tag in HOLDERS or tag in UNSEEN or attrs and tag in LINES):
            return
        how = self.hides(tag, attrs)
        if tag in LINES and not how:
            return
        self.open.append([tag, len(self.texts), how])
        self.count[tag] += 1
        self.hidden[how] += 1

    def hides(self, tag: str, attrs: list[tuple[str, str | None]]) -> str:
        """Why an element's text is left out; empty if it isn't."""
        if tag in UNSEEN or tag in ("form", "aside", "dialog"):
            return "always"
        if tag == "header":
            return "header" if self.count["article"] or self.count["main"] else "mark"
        if tag in ASIDE:
            return "mark"
        if tag in LANDMARKS or tag in ("html", "body"):
            return ""
        named = " ".join(value for name, value in attrs if value and name in ("class", "id", "role"))
        if any(name == "hidden" for name, _ in attrs) or TALK.search(named):
            return "always"
        return "mark" if MARKS.search(named) else ""

    def handle_endtag(self, tag: str) -> None:
        self.tag_count += 1
        if tag in LINES or tag in HOLDERS:
            self.end_line()
        if tag == "a":
            self.link = 0
        while self.count[tag]:
            name, first, how = self.open.pop()
            self.count[name] -= 1
            self.hidden[how] -= 1
            self.holders.append((first, len(self.texts), name))
            if name == tag:
                break

    def handle_data(self, data: str) -> None:
        hidden = self.hidden
        if hidden["always"] or hidden["mark"] or hidden["header"] and not self.heading:
            return
        self.parts.append(data)
        self.link_size += len(data) * self.link

    def finish(self) -> None:
        self.close()
        self.end_line()
        self.holders += [(first, len(self.texts), name) for name, first, _ in reversed(self.open)]


def closed(html: str) -> str:
    """The page up to a tag or comment that never ends, which readers don't show either.

    The parser would try each further opening against the whole rest.
    """
    last = html.rfind(">") + 1
    if unended := re.compile(r"<[A-Za-z/!?]").search(html, last):
        html = html[: unended.start()]
    at = html.rfind("-->") + 1
    while (opening := html.find("<!--", at)) >= 0:
        script = re.compile("</?script", re.IGNORECASE).search(html, opening)
        if not script or script[0][1] != "/":
            return html[:opening]
        at = script.end()  # the opening is part of a script
    return html


def smoothed(values: np.ndarray, spread: float = SPREAD) -> np.ndarray:
    """The values under a Gaussian of three spreads to each side; the ends count on as they are."""
    reach = int(np.ceil(3 * spread))
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / spread) ** 2)
    return np.convolve(np.pad(values, reach, mode="edge"), weights / weights.sum(), "valid")


def main_text(html: str | None) -> str:
    """The main text of a page, its lines separated by an empty line; empty if there is none."""
    page = PageLines()
    page.feed(closed((html or "").replace("\0", "")))
    page.finish()
    if not page.texts:
        return ""
    size = np.fromiter(map(len, page.texts), np.int64)
    linked = np.array(page.linked)
    ratio = smoothed((size - linked) / np.maximum(1, page.tags))
    content = np.flatnonzero(ratio >= min(ratio.std(), ratio.max()))
    text = np.r_[0, np.cumsum(np.where(np.isin(np.arange(len(size)), content), size, 0))]
    marked = [(text[b] - text[a], a - b, a, b) for a, b, name in page.holders if name in LANDMARKS]
    most = max(marked, default=(0, 0, 0, 0))
    if 2 * most[0] > text[-1]:
        return "\n\n".join(page.texts[most[2] : most[3]])
    # Without a marked article: the smallest element around all content lines, less its lists of links.
    low, high = content[0], content[-1] + 1
    first, last = min(((a, b) for a, b, _ in page.holders if a <= low and b >= high), key=lambda e: e[1] - e[0], default=(0, len(size)))
    return "\n\n".join(t for t, own, at in zip(page.texts[first:last], size[first:last], linked[first:last], strict=True) if at < own)


def extract_pages(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """``id`` (the key) and ``text``, the main text of every page.

    Left out are menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles and readers' comments. Character references are decoded,
    white space within a block becomes one space, and blocks are joined by an
    empty line. NULL, empty and text-less pages give an empty text; pages cut
    short and unclosed elements are read as far as they go. Repeated rows and
    NULL keys each return their row; other columns are ignored.
    """
    rows = pages.select(F.col(key).alias("id"), F.col(html).cast("string").alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 128):
            texts = pa.array((main_text(page.as_py()) for page in batch.column(1)), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], ["id", "text"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every row of ``pages``, with its url and length."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    both = F.struct("page_id", "url")
    found = extract_pages(pages.select(both.alias("page"), "html"), "page")
    return found.select("id.page_id", "id.url", "text", F.length("text").cast("long").alias("n_chars"))
