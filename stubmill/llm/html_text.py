"""Main content extraction from web pages, based on line-block text density.

Markup is stripped so that each text block becomes a line and layout element boundaries become blank lines.
Elements marked as boilerplate, such as menus and adverts, are removed along with the markup. Text density is
then computed by summing text lengths over a sliding window of lines: the main content starts where the density
reaches a threshold and ends where it drops to zero.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from stubmill.llm.batches import map_batches, rebatch_by_size
from stubmill.llm.corpus import read_table, sanitize_utf8

WINDOW_LINES = 3
DENSITY_THRESHOLD_CHARS = 120
DENSITY_THRESHOLD_RATIO = 0.3

# HTML tags, grouped by how they affect text extraction.
TEXT_BLOCK_TAGS = frozenset(
    "address blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr li ol p pre "
    "summary tbody tfoot thead tr ul".split()
)
LAYOUT_TAGS = frozenset(
    "article aside body center dialog div footer form header main menu nav section table td th".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SIBLING_CLOSED_TAGS = frozenset("dd dt li option p td th tr".split())
# Keywords in a class, id or role that mark an element as boilerplate rather than article content.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sharing sidebar social "
    "sponsor sponsored subscribe toolbar".split()
)

_BLOCK_TAGS = TEXT_BLOCK_TAGS | LAYOUT_TAGS
_HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))
_PAGE = ("body",)
_LINE_SEPARATOR = "\N{LINE SEPARATOR}"
_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]) {_ATTRIBUTES} (?<!/)> .*?(?:</(?P=raw)\s*+>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+) (?P<attributes>{_ATTRIBUTES}) >?
    | <[!?][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)\s*+(?:=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""")
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class _Boilerplate:
    around: _Boilerplate | None
    # A form or container that wraps the whole article is kept, regardless of its tag or attributes.
    is_frame: bool = False


@dataclass(slots=True, eq=False)
class _PageSection:
    """A semantic page section. ``standing`` is its priority: 2 for an article, 1 for the main section, else 0."""

    standing: int
    furniture: _Boilerplate | None = None
    has_title: bool = False

    def claim(self) -> None:
        """Mark this section's boilerplate ancestors as content wrappers."""
        ancestor = self.furniture
        while ancestor and not ancestor.is_frame:
            ancestor.is_frame, ancestor = True, ancestor.around


@dataclass(slots=True)
class _Element:
    """An open element and its nearest enclosing boilerplate and section, either of which may be the element itself."""

    tag: str
    furniture: _Boilerplate | None
    part: _PageSection
    in_link: bool = False
    in_main: bool = False
    # The outermost layout element as (tag, id, class). A <section> counts as part of its parent, not as a container.
    container: tuple[str, ...] = ()


class Line(NamedTuple):
    """A block's text, its weight (the number of characters outside links) and its location in the page."""

    text: str = ""
    weight: int = 0
    article: _PageSection | None = None
    in_main: bool = False
    container: tuple[str, ...] = _PAGE


class _LineParser:
    """Single-pass parser that converts HTML to lines, tolerating missing and unmatched tags."""

    def __init__(self) -> None:
        self._open = [_Element("", None, _PageSection(0))]
        self._open_tags: Counter[str] = Counter()
        self._lines: list[tuple[Line, _Element]] = []
        self._titled = False
        # The buffer for the current line, and the block element it belongs to.
        self._runs: list[str] = []
        self._weight = 0
        self._home = self._open[0]

    def lines(self, page: str) -> list[Line]:
        """Parse a page into lines. If it marks up an article or main section, blank the lines outside it."""
        offset = 0
        for match in _MARKUP.finditer(page):
            self._text(page[offset : match.start()])
            offset = match.end()
            if match["end"]:
                self._end(match["tag"].lower())
            elif match["tag"]:
                self._start(match["tag"].lower(), match["attributes"])
        self._text(page[offset:])
        self._flush()
        candidates = [
            (line, element.part)
            for line, element in self._lines
            if element.furniture is None or element.furniture.is_frame
        ]
        # Don't narrow to sections with very little of the text, such as teasers, unless they contain the page title.
        weights = [
            sum(
                line.weight
                for line, section in candidates
                if section.standing >= min_priority
            )
            for min_priority in range(3)
        ]
        eligible_priorities = [
            priority
            for priority, weight in enumerate(weights)
            if 5 * weight >= weights[0]
        ]
        min_priority = max(
            eligible_priorities
            + [section.standing for _, section in candidates if section.has_title]
        )
        return [
            line if section.standing >= min_priority else Line()
            for line, section in candidates
        ]

    def _text(self, text: str) -> None:
        element = self._open[-1]
        if not text or element.furniture is not self._home.furniture:
            return
        text = (
            html.unescape(_OVERLONG_REFERENCE.sub("&#xFFFD;", text))
            if "&" in text
            else text
        )
        self._runs.append(text)
        self._weight += 0 if element.in_link else len(text.strip())

    def _flush(self) -> None:
        if text := " ".join("".join(self._runs).split()):
            block = self._home
            # Link-only paragraphs and headings get a minimum weight of 1, unlike menu items.
            weight = max(
                min(self._weight, len(text)),
                int(block.tag in TEXT_BLOCK_TAGS and block.tag != "li"),
            )
            article = block.part if block.part.standing == 2 else None
            self._lines.append(
                (
                    Line(
                        text, weight, article, block.in_main, block.container or _PAGE
                    ),
                    block,
                )
            )
        self._runs, self._weight = [], 0

    def _edge(self, element: _Element, parent: _Element) -> None:
        """End the line at a block boundary. Layout elements inside an article do not add blank lines."""
        if element.tag in _BLOCK_TAGS:
            self._flush()
            self._home = self._open[-1]
            if element.tag in LAYOUT_TAGS and parent.part.standing < 2:
                self._lines.append((Line(), element))

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in VOID_TAGS or (raw_attributes.endswith("/") and tag != "a"):
            self._empty_element(tag)
            return
        if (tag in SIBLING_CLOSED_TAGS and self._home.tag == tag) or (
            self._home.tag == "p" and tag in _BLOCK_TAGS
        ):
            self._end(self._home.tag)
        parent = self._open[-1]
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        boilerplate = (
            _Boilerplate(parent.furniture)
            if _is_boilerplate(tag, attributes, parent.part)
            else parent.furniture
        )
        section = _PageSection(2, boilerplate) if tag == "article" else parent.part
        in_main = parent.in_main or tag == "main" or attributes.get("role") == "main"
        if in_main and not section.standing:
            section = _PageSection(1, boilerplate)
            section.claim()
        if tag == "h1" and section.standing and not self._titled:
            section.has_title = self._titled = True
            section.claim()
        container = parent.container
        if not container and tag in LAYOUT_TAGS and tag != "body":
            container = (
                _PAGE
                if tag == "section"
                else (tag, attributes.get("id", ""), attributes.get("class", ""))
            )
        self._open.append(
            _Element(
                tag,
                boilerplate,
                section,
                parent.in_link or "href" in attributes,
                in_main,
                container,
            )
        )
        self._open_tags[tag] += 1
        self._edge(self._open[-1], parent)

    def _empty_element(self, tag: str) -> None:
        """Treat a single ``<br>`` as whitespace. Two in a row end the line, as does ``<hr>``."""
        if self._open[-1].furniture is not self._home.furniture:
            return
        after_break = self._runs[-1:] == [_LINE_SEPARATOR] or (
            self._runs[-2:-1] == [_LINE_SEPARATOR] and self._runs[-1].isspace()
        )
        if tag in _BLOCK_TAGS or (tag == "br" and after_break):
            self._flush()
        elif tag == "br":
            self._runs.append(_LINE_SEPARATOR)

    def _end(self, tag: str) -> None:
        while self._open_tags[tag]:
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            self._edge(closed, self._open[-1])
            if closed.tag == tag:
                break


def _is_boilerplate(
    tag: str, attributes: dict[str, str], parent_section: _PageSection
) -> bool:
    """Return whether an element is boilerplate.

    An article nested in the titled article is treated as a comment. A header inside an article or main section
    is not boilerplate by itself, since it holds the title.
    """
    if tag == "article" and parent_section.standing == 2 and parent_section.has_title:
        return True
    if tag in BOILERPLATE_TAGS and not (tag == "header" and parent_section.standing):
        return True
    if not attributes or tag in ("html", "body"):
        return False
    if "hidden" in attributes or _INVISIBLE.search(attributes.get("style", "")):
        return True
    # Ignore heading ids: they are anchors that repeat the heading text rather than describe the element.
    keys = ("class", "role") if tag in _HEADING_TAGS else ("class", "role", "id")
    names = _STATE_CLASS.sub("", " ".join(attributes.get(key, "") for key in keys))
    words = {word.lower() for word in _NAME_WORD.findall(names)}
    return not words.isdisjoint(BOILERPLATE_KEYWORDS) or (
        "header" in words and not parent_section.standing
    )


def select_dense_lines(
    lines: list[Line], window: int, threshold_chars: int, threshold_ratio: float
) -> Iterator[Line]:
    """Yield the lines in dense regions, where density is the sum of weights over ``window`` lines.

    A line is dense if its density reaches ``threshold_chars``, or the page's peak if that is lower. Zero-density
    gaps split the page into regions. A region is kept if it has a dense line in the main section or in the peak's
    container. Otherwise it must reach ``threshold_ratio`` of the peak or continue an article that is kept. Each
    region is trimmed to its first and last dense lines plus any text adjacent to them with no blank line between,
    such as a heading or a short final paragraph.
    """
    prefix_sums = list(accumulate((line.weight for line in lines), initial=0))
    densities = [
        prefix_sums[min(start + window, len(lines))] - prefix_sums[start]
        for start in range(len(lines))
    ]
    peak = max(densities, default=0)
    dense_indices = {
        i
        for i, line in enumerate(lines)
        if line.weight and densities[i] >= min(threshold_chars, peak)
    }
    content_indices = {
        i for i in dense_indices if densities[i] >= threshold_ratio * peak
    }
    peak_containers = {
        lines[i].container
        for i in dense_indices
        if peak in densities[max(i - window + 1, 0) : i + 1]
    }
    content_indices.update(
        i
        for i in dense_indices
        if lines[i].in_main or peak_containers & {_PAGE, lines[i].container}
    )
    articles = {lines[i].article for i in content_indices} - {None}
    content_indices.update(
        i for i, line in enumerate(lines) if line.weight and line.article in articles
    )
    dense_indices |= content_indices

    def is_in_gap(i: int) -> bool:
        return 0 in densities[max(i - window + 1, 0) : i + 1]

    for _, region in groupby(range(len(lines)), is_in_gap):
        runs = [
            list(run)
            for has_text, run in groupby(region, lambda i: bool(lines[i].text))
            if has_text
        ]
        if not all(map(content_indices.isdisjoint, runs)):
            dense_run_indices = [
                run_index
                for run_index, run in enumerate(runs)
                if not dense_indices.isdisjoint(run)
            ]
            yield from (
                lines[i]
                for run in runs[dense_run_indices[0] : dense_run_indices[-1] + 1]
                for i in run
            )


def html_to_text(
    page: str | None,
    window: int = WINDOW_LINES,
    threshold_chars: int = DENSITY_THRESHOLD_CHARS,
    threshold_ratio: float = DENSITY_THRESHOLD_RATIO,
) -> str:
    """Return the main text blocks in order, joined by blank lines, with entities decoded and whitespace collapsed."""
    lines = _LineParser().lines(page or "")
    return "\n\n".join(
        line.text
        for line in select_dense_lines(lines, window, threshold_chars, threshold_ratio)
    )


def extract_main_text(
    pages: DataFrame,
    window: int = WINDOW_LINES,
    threshold_chars: int = DENSITY_THRESHOLD_CHARS,
    threshold_ratio: float = DENSITY_THRESHOLD_RATIO,
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` of ``html`` and its ``n_chars``. No shuffle is needed.

    Null, empty and boilerplate-only pages yield an empty string. Pages are never truncated, and all regions tied
    for peak density are kept. Each input row produces one output row regardless of its id and URL; extra columns
    are ignored. Invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "html"):
            texts = [
                html_to_text(page, window, threshold_chars, threshold_ratio)
                for page in batch["html"].to_pylist()
            ]
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    sanitized_pages = pages.select(
        col("page_id").cast("bigint"), "url", sanitize_utf8("html")
    )
    texts = map_batches(
        sanitized_pages, extract_batches, "page_id bigint, url string, text string"
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
