"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Parser events are grouped into lines, one per text block, so source formatting does not matter and no
DOM tree is built. A line's ratio is its non-link text length divided by its tag count. The ratios are
smoothed with a Gaussian kernel and split into a high and a low cluster. The extracted content is the
page's main container and every other region of high-ratio lines, together with the headings and short
paragraphs in their containers.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskloom.llm.arrays import lengths_to_offsets, struct_array, batched_text_udf
from riskloom.llm.corpus import utf8_bytes, with_struct_fields
from riskloom.operators.frames import spread

# HTML tags grouped by their role in a page.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset("blockquote dd dl dt li ol p pre ul".split())
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
} | dict.fromkeys(("td", "th"), {"td", "th", "tr"})
# Keywords in a class, id or role that indicate boilerplate, and the roles that indicate the article.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert alertdialog aside banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr "
    "header login masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply respond search share sharing side sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
ARTICLE_KEYWORDS = frozenset(["article", "articlebody"])

# Apparent boilerplate is treated as a page wrapper if it contains a headline and this fraction of the non-link text.
WRAPPER_SHARE = 0.8
# Groups of lines with a link density above this threshold are treated as menus.
MENU_LINK_DENSITY = 0.6
# Weight of text in the low cluster when scoring article candidates.
LOW_WEIGHT = 0.3
# Score decay per ancestor container. Reader comments each have their own container, so they contribute little.
OUTER_WEIGHT = 0.6
# Score multiplier for an element that is marked as the article or contains the headline.
ARTICLE_WEIGHT = 5.0
# Maximum byline length. Similar containers that each start with such a short non-heading line are reader comments.
BYLINE_CHARS = 60


def extract_main_text(
    pages: DataFrame, html: str = "html", sigma: float = 1.0
) -> DataFrame:
    """Add ``text``, the article text of each page, and ``n_chars``, its length in code points.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments are
    removed. Character references are decoded, whitespace within a block is collapsed, and blocks are
    joined in document order with a blank line. ``sigma`` is the smoothing kernel's width in lines.

    Null, empty or boilerplate-only HTML produces an empty string. Malformed markup is parsed on a
    best-effort basis, and pages are never truncated, regardless of length or nesting depth. Duplicate
    rows get the same result, and empty input returns no rows. No shuffle is performed.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        texts = pa.array(
            [
                extract_article_text(page.decode(errors="replace"), sigma)
                for page in html_batch.to_pylist()
            ],
            pa.string(),
        )
        return struct_array(text=texts, n_chars=pc.utf8_length(texts).cast(pa.int64()))

    return with_struct_fields(
        spread(pages),
        batched_text_udf(extract_batch, "text string, n_chars long")(utf8_bytes(html)),
    )


@dataclass(eq=False)
class Element:
    """An HTML element spanning the lines ``first:end``. ``container`` is its nearest non-paragraph block ancestor."""

    tag: str
    first: int
    container: Element | None
    end: int = 0
    names: str = ""
    is_furniture: bool = False
    is_article: bool = False
    is_unseen: bool = False


class Line(NamedTuple):
    """A text block with its link text length, tag count since the previous line, and enclosing block element."""

    text: str
    linked: int
    tags: int
    block: Element

    @property
    def container(self) -> Element:
        """The innermost enclosing block that is not a paragraph, heading or list."""
        return self.block.container if self.block.tag in PARAGRAPH_TAGS else self.block


class LineParser(HTMLParser):
    """Parse one page into text ``lines`` and their enclosing ``blocks``, with children listed before parents."""

    def __init__(self) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self.blocks: list[Element] = []
        self._open: list[Element] = []
        self._open_blocks = [Element("html", 0, None)]
        self._depths: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._tags = self._linked = self._unseen = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
            while tag in IMPLICITLY_CLOSED_BY.get(self._open_blocks[-1].tag, ()):
                self._close(self._open_blocks[-1].tag)
        elif tag == "br":
            self._break_line()
        elif tag == "a" and self._depths[tag]:
            self._close(tag)
        self._tags += 1
        if tag not in VOID_TAGS:
            parent = self._open_blocks[-1]
            element = Element(
                tag,
                len(self.lines),
                parent.container if parent.tag in PARAGRAPH_TAGS else parent,
            )
            _classify(element, dict(attrs))
            self._open.append(element)
            self._depths[tag] += 1
            self._unseen += element.is_unseen
            if tag in BLOCK_TAGS:
                self._open_blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        if self._depths[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._pieces.append(data)
            self._after_break &= data.isspace()
            if self._depths["a"]:
                self._linked += len(" ".join(data.split()))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        while self._open:
            self._close(self._open[-1].tag)
        self._end_line()
        self._open_blocks[0].end = len(self.lines)
        self.blocks.append(self._open_blocks[0])

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as a paragraph break."""
        if self._after_break:
            self._end_line()
        self._pieces.append(" ")
        self._after_break = True

    def _close(self, tag: str) -> None:
        while True:
            element = self._open.pop()
            self._depths[element.tag] -= 1
            self._unseen -= element.is_unseen
            if element.tag in BLOCK_TAGS:
                self._end_line()
                element.end = len(self.lines)
                if self._open_blocks.pop().first < element.end:
                    self.blocks.append(element)
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.lines.append(
                    Line(
                        text,
                        min(self._linked, len(text)),
                        max(self._tags, 1),
                        self._open_blocks[-1],
                    )
                )
                self._tags = 0
            self._pieces, self._linked = [], 0


def _classify(element: Element, attributes: dict[str, str | None]) -> None:
    tag = element.tag
    element.is_furniture, element.is_article, element.is_unseen = (
        tag in BOILERPLATE_TAGS,
        tag == "article",
        tag in NON_TEXT_TAGS,
    )
    if attributes.keys() <= {"href"} or tag in ("html", "body"):
        return
    element.names = attributes.get("class") or ""
    attr_text = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    # Ignore names such as "has-sidebar", which describe the surrounding layout rather than the element.
    attr_text = re.sub(r"\b(has|with|without|no|tag|category)[-_]\S+", "", attr_text)
    has_boilerplate_keyword = not BOILERPLATE_KEYWORDS.isdisjoint(
        map(str.lower, re.findall("[A-Z]?[a-z]+|[A-Z]+", attr_text))
    )
    hidden_style = re.search(
        r"(?i)display\s*:\s*none|visibility\s*:\s*hidden", attributes.get("style") or ""
    )
    element.is_furniture |= has_boilerplate_keyword
    element.is_article |= (
        attributes.get("role") or attributes.get("itemprop") or ""
    ).lower() in ARTICLE_KEYWORDS
    element.is_unseen |= (
        bool(hidden_style)
        or "hidden" in attributes
        or (has_boilerplate_keyword and tag not in BLOCK_TAGS)
    )


def extract_article_text(html: str, sigma: float = 1.0) -> str:
    """Extract the article text from a single HTML page."""
    page = LineParser()
    page.feed(html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
    page.close()
    if not page.lines:
        return ""
    lengths, link_lengths, tag_counts = np.array(
        [(len(line.text), line.linked, line.tags) for line in page.lines]
    ).T
    is_eligible = ~_boilerplate_mask(page.blocks, lengths, link_lengths)
    text_lengths = (lengths - link_lengths) * is_eligible
    if not text_lengths.any():
        return ""
    is_high = (
        high_cluster_mask(gaussian_smooth(text_lengths / tag_counts, sigma))
        & is_eligible
    )
    article = _find_article_element(
        page, text_lengths * np.where(is_high, 1, LOW_WEIGHT)
    )
    article_lines = [i for i in range(article.first, article.end) if is_eligible[i]]
    if not article.is_article:
        containers = {page.lines[i].container for i in article_lines if is_high[i]} | {
            article
        }
        content_lines = [
            i for i in article_lines if page.lines[i].container in containers
        ] or article_lines
        article_lines = [
            i for i in article_lines if content_lines[0] <= i <= content_lines[-1]
        ]
    is_eligible &= ~_comment_mask(page, article)
    is_content = (
        _content_region_mask(page, text_lengths * is_eligible / tag_counts, sigma)
        & is_eligible
    )
    is_content[article_lines] = True
    return "\n\n".join(page.lines[i].text for i in np.flatnonzero(is_content))


def gaussian_smooth(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Convolve with a Gaussian kernel, zero-padding both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(ratios, kernel / kernel.sum())[radius:-radius]


def high_cluster_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values above the optimal 2-means threshold, or all true if the values are all equal."""
    sorted_values = np.sort(values)
    if sorted_values[0] == sorted_values[-1]:
        return np.ones(len(values), bool)
    n_below = np.arange(1, len(values))
    between_variance = np.cumsum(sorted_values - sorted_values.mean())[:-1] ** 2 / (
        n_below * n_below[::-1]
    )
    return values > sorted_values[between_variance.argmax()]


def _boilerplate_mask(
    blocks: list[Element], lengths: np.ndarray, link_lengths: np.ndarray
) -> np.ndarray:
    """Return a mask of the lines in boilerplate elements and menus, whose text is treated as markup."""
    link_cumsum = lengths_to_offsets(link_lengths).tolist()
    text_cumsum = lengths_to_offsets(lengths - link_lengths).tolist()
    landmarks = sorted(
        block.first for block in blocks if block.is_article and not block.is_furniture
    )[:1]
    landmarks = landmarks or sorted(
        block.first for block in blocks if block.tag in ("main", "h1")
    )
    depth_deltas = np.zeros(len(lengths) + 1, int)
    for block in blocks:
        link_chars = link_cumsum[block.end] - link_cumsum[block.first]
        text_chars = text_cumsum[block.end] - text_cumsum[block.first]
        if block.is_furniture:
            has_landmark = bisect_left(landmarks, block.first) < bisect_left(
                landmarks, block.end
            )
            is_wrapper = (
                block.tag not in BOILERPLATE_TAGS - {"form"}
                and text_chars >= WRAPPER_SHARE * text_cumsum[-1]
            )
            is_dropped = not (has_landmark and is_wrapper)
        else:
            is_group = not block.is_article and (
                block.end - block.first > 1 or block.tag == "div"
            )
            is_dropped = (
                is_group
                and link_chars > MENU_LINK_DENSITY * (link_chars + text_chars)
                and 2 * text_chars < text_cumsum[-1]
            )
        if is_dropped:
            depth_deltas[block.first] += 1
            depth_deltas[block.end] -= 1
    return np.cumsum(depth_deltas[:-1]) > 0


def _comment_mask(page: LineParser, article: Element) -> np.ndarray:
    """Return a mask of the lines in unlabeled reader comments: similar containers that each start with a byline."""
    byline_groups = defaultdict(list)
    for block in page.blocks:
        first_line = page.lines[block.first]
        contains_article = block.first <= article.first < block.end
        has_byline = (
            len(first_line.text) <= BYLINE_CHARS
            and first_line.block.tag not in HEADING_TAGS
        )
        if has_byline and block.end - block.first > 1 and not contains_article:
            byline_groups[block.container, block.tag, block.names].append(block)
    depth_deltas = np.zeros(len(page.lines) + 1, int)
    for block in (
        block
        for siblings in byline_groups.values()
        if len(siblings) > 1
        for block in siblings
    ):
        depth_deltas[block.first] += 1
        depth_deltas[block.end] -= 1
    return np.cumsum(depth_deltas[:-1]) > 0


def _content_region_mask(
    page: LineParser, ratios: np.ndarray, sigma: float
) -> np.ndarray:
    """Return a mask of the lines that share a container or marked article with a line in the high cluster."""
    smoothed = gaussian_smooth(ratios, sigma)
    article_roots = {}
    for block in reversed(page.blocks):
        if block.is_article or block.container in article_roots:
            article_roots[block] = article_roots.get(block.container, block)
    line_regions = [
        article_roots.get(line.container, line.container) for line in page.lines
    ]
    is_high = high_cluster_mask(smoothed)
    # A line that reaches the high cluster only through smoothing does not seed a region.
    content_regions = {
        line_regions[i]
        for i in np.flatnonzero(is_high & (ratios > smoothed[~is_high].max(initial=0)))
    }
    return np.array([region in content_regions for region in line_regions])


def _find_article_element(page: LineParser, line_scores: np.ndarray) -> Element:
    """Return the highest-scoring container, expanded to its enclosing article or the parent it is a section of.

    Scores decay as they propagate to ancestors, which favors containers that hold their text directly.
    """
    scores = defaultdict(float)
    headline_containers = set()
    sibling_counts = Counter()
    for line, score in zip(page.lines, line_scores.tolist()):
        scores[line.container] += score
        if line.block.tag == "h1" and score:
            headline_containers.add(line.container)
    for block in page.blocks:
        # A single-line container is equivalent to a paragraph, so its score does not decay.
        scores[block.container] += scores[block] * (
            OUTER_WEIGHT if block.end - block.first > 1 else 1
        )
        sibling_counts[block.container, block.tag, block.names] += scores[block] > 0

    def get_weighted_score(block: Element) -> float:
        is_marked = block.is_article or block in headline_containers
        return scores[block] * (ARTICLE_WEIGHT if is_marked else 1)

    def is_section(block: Element) -> bool:
        return block.tag == "section" or (
            bool(block.names) and block not in headline_containers
        )

    best = enclosing_article = max(page.blocks, key=get_weighted_score)
    while enclosing_article and not enclosing_article.is_article:
        enclosing_article = enclosing_article.container
    while sibling_counts[best.container, best.tag, best.names] > 1 and is_section(best):
        best = best.container
    return enclosing_article or best
