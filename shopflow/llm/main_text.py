"""Extract the main text of web pages.

A streaming parser turns a page into lines, one for each block of text, with the
number of tags met inside. The text-to-tag ratio of neighbouring lines is
smoothed with a Gaussian; lines at or above the ratios' standard deviation form
the content clusters. Real articles also hold headings and very short
paragraphs, so the result is a whole container with all its lines: the article
around the innermost container that holds nearly all clustered text or, on pages
without one, the innermost container that holds all of it. A container is an
article, or a division with several lines. Menus, forms, adverts, comments and the like
are left out first, unless the page's text lies inside them (`_Page.main_elements`).

Edge cases: a null or empty page, or one without text, gives an empty text; text
without any markup is one line; repeated rows are extracted each; other columns
are not used.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.storage import table

#: Elements that start and end a line of text.
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
                   "form h1 h2 h3 h4 h5 h6 head header hr html li main nav ol p pre section summary table tbody td tfoot th thead "
                   "title tr ul".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose contents are never text of the page.
NO_TEXT = frozenset("button canvas head iframe input noscript object script select style svg template textarea".split())
#: Elements around the main text. A header counts unless it belongs to an article.
SURROUNDINGS = frozenset("aside dialog footer form header menu nav".split())
#: Words in an element's class, id or role that mark it as not main text.
MARKS = frozenset("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
                  "cookie cookies disqus footer login masthead menu modal nav navbar navigation newsletter notice pagination popup "
                  "promo promoted related reply respond search share sharing sidebar signup social sponsor sponsored subscribe "
                  "toolbar widget".split())
#: Those that also occur in the names of page-wide wrappers, such as "content-sidebar-wrap".
LAYOUT_MARKS = frozenset("banner footer masthead menu nav navbar navigation search sidebar toolbar widget".split())
NEVER_MARKED = frozenset("html body main article".split())

#: Elements that an article may fill; those of the second set also when they hold a single line.
CONTAINERS = frozenset("body center div section table td".split())
ARTICLES = frozenset("article main".split())

SIGMA = 1.0
SHARE = 0.9

_KERNEL = np.exp(-0.5 * (np.arange(-3, 4) / SIGMA) ** 2)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


_TEXT, _OUT, _WRAPPER, _HIDDEN = range(4)  # what an element's own tag and attributes say about its text


class _Page(HTMLParser):
    """Collects lines as (parts of text with their elements, number of tags, innermost element), and the tree of elements.

    Elements are numbered as they open, from 1; number 0 is the page. An end tag or an
    implied end looks up where its element lies, so time grows with the page's length only.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[list[tuple[str, int]], int, int]] = []
        self.tags, self.parents, self.kinds = ["html"], [0], [_TEXT]
        self._open = [0]
        self._places: dict[str, list[int]] = {}  # of each tag among the open elements
        self._block_places: list[int] = [0]  # of all blocks but paragraphs
        self._articles = 0  # open ones
        self._parts: list[tuple[str, int]] = []
        self._tags = 0

    def end_line(self) -> None:
        if self._parts:
            self.lines.append((self._parts, self._tags, self._open[-1]))
        self._parts, self._tags = [], 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """An unknown section is a comment, as in browsers."""
        return self.parse_bogus_comment(i, report)

    # The whole page is fed at once, so what has no end takes up the rest, as in browsers.

    def parse_comment(self, i: int, report: int = 1) -> int:
        end = super().parse_comment(i, report)
        return end if end >= 0 else len(self.rawdata)

    def parse_starttag(self, i: int) -> int:
        end = super().parse_starttag(i)
        return end if end >= 0 else len(self.rawdata)

    def parse_endtag(self, i: int) -> int:
        end = super().parse_endtag(i)
        return end if end >= 0 else len(self.rawdata)

    def _last(self, tag: str) -> int:
        places = self._places.get(tag)
        return places[-1] if places else 0

    def _close(self, tag: str, above: int = 0) -> None:
        """End the last open element with this tag, unless it lies at or below the place `above`."""
        place = self._last(tag)
        while place > above and len(self._open) > place:
            own = self.tags[self._open.pop()]
            self._places[own].pop()
            self._articles -= own in ARTICLES
            if self._block_places[-1] == len(self._open):
                self._block_places.pop()

    def _kind(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        if tag in NO_TEXT or any(name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attrs if tag not in NEVER_MARKED):
            return _HIDDEN
        if tag in SURROUNDINGS and not (tag == "header" and self._articles):
            return _WRAPPER if tag == "form" else _OUT
        kind = _TEXT
        if tag not in NEVER_MARKED and tag not in _HEADINGS:
            for word in " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower().split():
                parts = re.split(r"[^a-z]+", word)
                marks = MARKS.intersection(parts) if parts[0] not in ("has", "with", "no") else ()
                if marks and not LAYOUT_MARKS.issuperset(marks):
                    return _OUT
                kind = _WRAPPER if marks else kind
        return kind

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
            self._close("p", self._block_places[-1])
            if tag in ("li", "dt", "dd", "tr", "td", "th"):
                self._close(tag, max(map(self._last, ("ul", "ol", "dl", "table"))))
        if tag == "br":
            self._parts.append((" ", self._open[-1]))
        self._tags += 1
        if tag not in VOID:
            hidden = self.kinds[self._open[-1]] == _HIDDEN
            self.kinds.append(_HIDDEN if hidden else self._kind(tag, attrs))
            self.parents.append(self._open[-1])
            self._places.setdefault(tag, []).append(len(self._open))
            if tag in BLOCKS and tag != "p":
                self._block_places.append(len(self._open))
            self._articles += tag in ARTICLES
            self._open.append(len(self.tags))
            self.tags.append(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self._tags += 1
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if self.kinds[self._open[-1]] != _HIDDEN:
            self._parts.append((data, self._open[-1]))

    def within(self, amounts: Iterable[tuple[int, int]]) -> list[int]:
        """For each element, the sum of the amounts given for it and for all elements inside."""
        total = [0] * len(self.tags)
        for number, amount in amounts:
            total[number] += amount
        for number in range(len(total) - 1, 0, -1):
            total[self.parents[number]] += total[number]
        return total

    def texts(self, kept: list[bool]) -> list[tuple[str, int, int]]:
        """(text, number of tags, innermost element) of the lines, from the parts in `kept` elements."""
        found = ((" ".join("".join(part for part, number in parts if kept[number]).split()), tags, inner) for parts, tags, inner in self.lines)
        return [line for line in found if line[0]]

    def main_elements(self) -> list[bool]:
        """Whether each element's text can be main text.

        An element around the main text may turn out to hold it: one with a main element
        inside, or a form or wrapper with over half of the page's clustered text.
        """
        lines = self.texts([True] * len(self.tags))
        content = self.within((lines[at][2], len(lines[at][0])) for at in clustered(lines))
        mains = self.within((number, 1) for number, tag in enumerate(self.tags) if tag == "main")
        kept = [True]
        for number in range(1, len(self.tags)):
            kind = self.kinds[number]
            kept.append(kept[self.parents[number]] and (
                kind == _TEXT or kind != _HIDDEN and mains[number] > 0 or kind == _WRAPPER and 2 * content[number] > content[0]))
        return kept


def smoothed(ratios: np.ndarray) -> np.ndarray:
    """Gaussian-weighted mean of each value and its neighbours."""
    half = len(_KERNEL) // 2
    weigh = lambda values: np.convolve(values, _KERNEL)[half:half + len(values)]
    return weigh(ratios) / weigh(np.ones(len(ratios)))


def clustered(lines: list[tuple[str, int, int]]) -> list[int]:
    """Places of the lines whose smoothed text-to-tag ratio reaches the ratios' standard deviation."""
    ratios = smoothed(np.array([len(text) / max(1, tags) for text, tags, _ in lines])) if lines else np.zeros(0)
    return np.flatnonzero(ratios >= ratios.std()).tolist() if lines else []


def main_text(html: str | None) -> str:
    """The main text of a page; blocks are parted by an empty line."""
    page = _Page()
    page.feed(html or "")
    page.close()
    page.end_line()
    lines = page.texts(page.main_elements())
    if not lines:
        return ""
    content = page.within((lines[at][2], len(lines[at][0])) for at in clustered(lines))
    held = page.within((inner, 1) for _, _, inner in lines)
    fits = [number for number, tag in enumerate(page.tags) if number and held[number] > (tag not in ARTICLES) and tag in CONTAINERS | ARTICLES]
    # Of the elements that hold enough, the last is the innermost.
    innermost = lambda share: max((number for number in fits if content[number] >= share * content[0]), default=0)
    region = innermost(SHARE)
    while region and page.tags[region] not in ARTICLES:
        region = page.parents[region]
    region = region or innermost(1)
    inside = [not region]
    for number in range(1, len(page.tags)):
        inside.append(number == region or inside[page.parents[number]])
    return "\n\n".join(text for text, _, inner in lines if inside[inner])


def with_main_text(pages: DataFrame, key: str = "page_id", uri: str = "url", html: str = "html") -> DataFrame:
    """(key, uri, text) of every row."""
    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("uri"), pa.array(texts, pa.string())], ["key", "uri", "text"])

    rows = pages.select(F.col(key).cast("long").alias("key"), F.col(uri).cast("string").alias("uri"), F.col(html).cast("string").alias("html"))
    return rows.mapInArrow(extract, "key long, uri string, text string").withColumnsRenamed({"key": key, "uri": uri})


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's main text and its length in characters."""
    return with_main_text(table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
