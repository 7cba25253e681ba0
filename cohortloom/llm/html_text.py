"""Extract the main text from web pages using the text-to-tag ratio.

Parser events are split into lines at block boundaries, regardless of line breaks in the source.
Each line's text-to-tag ratio is smoothed with a Gaussian kernel, and a threshold splits the values
into two clusters. Lines in the upper cluster add to their container's score. The top-scoring
container, its title and any similar sections form the content region. The region is kept whole so
that an article does not lose its headings and short paragraphs.

Text that the markup identifies as a menu, advert, form or comment has zero weight.
"""

import math
import re
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame

from cohortloom.errors import SettingsError
from cohortloom.functions.batches import Batches, Columns, map_partitions
from cohortloom.llm.documents import chunks, null_to_empty

SIGMA = 1.0

# HTML tags, grouped by their role in a page.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_INLINE_CONTAINER_TAGS = {"a", "ins", "small", "span"}
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary ul".split()
)
_TABLE_TAGS = set("table tbody td tfoot th thead tr".split())
_SECTION_TAGS = set(
    "article body center details div fieldset hr html main section".split()
)
_ROOT_TAGS = {"", "html", "body"}
_BLOCK_TAGS = _BOILERPLATE_TAGS | _PROSE_TAGS | _TABLE_TAGS | _SECTION_TAGS

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role attribute that indicate boilerplate.
_COMMENT_WORDS = set(
    "comment comments commentlist discussion replies reply responses".split()
)
_ADVERT_WORDS = set(
    "ad ads advert advertisement advertising adverts promo sponsor sponsored".split()
)
_LAYOUT_WORDS = set(
    "alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies "
    "copyright dialog foot footer gdpr header masthead menu menubar modal nav navbar navigation "
    "newsletter notice pager pagination popup recommended related search share sharing side "
    "sidebar signup social subscribe toolbar topbar widget".split()
)
_BOILERPLATE_WORDS = _COMMENT_WORDS | _ADVERT_WORDS | _LAYOUT_WORDS
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
_COMMENTS_HEADING = re.compile(
    r"(\d+ |reader )?(comments?|replies)( \(\d+\))?", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Eight digits already exceed every code point, and thousands exceed Python's int conversion limit.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Score multiplier for a region that contains the page title or is marked up as main content.
_CONTENT_BOOST = 8
_LINK_DENSITY_THRESHOLD = 0.6


def extract_main_text(pages: DataFrame, sigma: float = SIGMA) -> DataFrame:
    """Return (page_id, url, text, n_chars) for each row, with blank lines between text blocks.

    ``sigma`` is the smoothing width in lines. HTML that is null, empty or has no content yields an
    empty string. IDs and URLs pass through unchanged, including nulls and duplicates, and other
    columns are ignored. Pages are never truncated, and no shuffle is required.
    """
    if not sigma > 0:
        raise SettingsError("sigma must be positive")

    def extract_partition(batches: Batches) -> Iterator[Columns]:
        for chunk in chunks(batches, "html"):
            decoded_pages = (
                html.decode(errors="replace") for html in chunk["html"].to_pylist()
            )
            texts = [html_to_main_text(html, sigma) for html in decoded_pages]
            yield {
                "page_id": chunk["page_id"],
                "url": chunk["url"],
                "text": texts,
                "n_chars": [len(text) for text in texts],
            }

    html_df = pages.select(
        "page_id", "url", null_to_empty("html").cast("binary").alias("html")
    )
    return map_partitions(
        html_df,
        extract_partition,
        "page_id bigint, url string, text string, n_chars bigint",
    )


def html_to_main_text(html: str, sigma: float = SIGMA) -> str:
    page = _PageParser(html)
    if not page.lines:
        return ""
    ratios = np.log1p([line.ratio for line in page.lines])
    smoothed = gaussian_smooth(ratios, sigma)
    dense_mask = (
        (smoothed >= two_means_threshold(smoothed)) | (ratios == ratios.max())
    ) & (ratios > 0)
    for line, is_dense in zip(page.lines, dense_mask.tolist(), strict=True):
        line.dense = is_dense
    if not dense_mask.any():
        return ""
    return "\n\n".join(line.text for line in _select_content_lines(page))


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Convolve the values with a Gaussian kernel, zero-padding both ends."""
    radius = math.ceil(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum for the split that minimises within-cluster variance.

    A zero is appended to represent boilerplate, so that a content-only page stays in one cluster.
    """
    sorted_values = np.sort(np.append(values, 0))
    prefix_sums = np.cumsum(sorted_values)
    n_below = np.arange(1, len(sorted_values))
    n_above = n_below[::-1]
    mean_diffs = (prefix_sums[-1] - prefix_sums[:-1]) / n_above - prefix_sums[
        :-1
    ] / n_below
    return sorted_values[np.argmax(n_below * n_above * mean_diffs**2) + 1]


@dataclass(eq=False)
class _Element:
    """An HTML element spanning lines ``[start, stop)``; ``parent`` is its enclosing block."""

    tag: str
    parent: "_Element | None"
    start: int
    stop: int = 0
    kind: str = ""
    words: frozenset[str] = frozenset()
    unseen: bool = False
    is_link: bool = False
    has_blocks: bool = False
    has_title: bool = False
    has_marked: bool = False
    in_marked: bool = False
    furniture: bool = False
    title_only: bool = False
    article: "_Element | None" = None
    container: "_Element | None" = None

    @property
    def is_marked(self) -> bool:
        """Whether the tag explicitly marks this element as main content."""
        return self.tag in ("article", "main")

    def holds(self, other: "_Element") -> bool:
        return self.start <= other.start < self.stop


@dataclass
class _Line:
    text: str
    n_linked: int
    n_tags: int
    block: _Element
    dense: bool = False

    @property
    def weight(self) -> int:
        """The number of candidate content characters, excluding links and boilerplate."""
        return 0 if self.block.furniture else max(len(self.text) - self.n_linked, 0)

    @property
    def ratio(self) -> float:
        return self.weight / max(self.n_tags, 1)


class _PageParser(HTMLParser):
    """Parse a page into lines and block elements in one pass, tolerating unbalanced tags."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        root = _Element("", None, 0)
        self.lines: list[_Line] = []
        self.blocks = [root]
        self._open = [root]
        self._open_blocks = [root]
        self._open_tags = Counter()
        self._text: list[str] = []
        self._n_tags = self._n_linked = self._in_unseen = self._in_link = 0
        self.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html.removeprefix("\ufeff")))
        self.close()
        self._end_line()
        for block in self._open_blocks:
            block.stop = len(self.lines)
        self._classify_blocks()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                current_tag := self._open_blocks[-1].tag
            ) == "p" or current_tag in tags_to_close:
                if self._in_unseen > self._open_blocks[-1].unseen:
                    break
                self._close(current_tag)
            if not self._in_unseen:
                self._end_line()
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "a" and self._open[-1].is_link:
            self._close("a")
        self._n_tags += 1
        if tag not in _VOID_TAGS:
            self._start(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        # An inline end tag does not close blocks that were opened inside the element.
        if self._open_tags[tag] and (
            tag in _BLOCK_TAGS or tag in _IGNORED_TAGS or self._in_block(tag)
        ):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._in_unseen:
            self._text.append(data)
            self._n_linked += len(" ".join(data.split())) if self._in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do; the base class rejects unknown types."""
        return self.parse_bogus_comment(i, report)

    def _in_block(self, tag: str) -> bool:
        for element in reversed(self._open):
            if element.tag == tag or element.tag in _BLOCK_TAGS:
                return element.tag == tag or tag == "a"
        return False

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        element = _Element(
            tag, self._open_blocks[-1], len(self.lines), unseen=tag in _IGNORED_TAGS
        )
        if attributes:
            names = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role")
            )
            element.words = frozenset(
                word.lower() for word in _NAME_WORD.findall(names)
            )
            element.kind = attributes.get("class", "")
            element.is_link = tag == "a" and "href" in attributes
            is_hidden = "hidden" in attributes or _HIDING_STYLE.search(
                attributes.get("style", "")
            )
            element.unseen |= bool(is_hidden) and tag not in ("html", "body")
            # Inline adverts have no block of their own to drop, so treat them as hidden.
            element.unseen |= (
                tag in _INLINE_CONTAINER_TAGS
                and not element.words.isdisjoint(_ADVERT_WORDS)
            )
        self._open.append(element)
        self._open_tags[tag] += 1
        self._in_unseen += element.unseen
        self._in_link += element.is_link
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)
            self.blocks.append(element)

    def _close(self, tag: str) -> None:
        while True:
            element = self._open.pop()
            if element.tag in _BLOCK_TAGS:
                if not self._in_unseen:
                    self._end_line()
                self._open_blocks.pop().stop = len(self.lines)
            self._open_tags[element.tag] -= 1
            self._in_unseen -= element.unseen
            self._in_link -= element.is_link
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        """Flush buffered text as a line. With no text, the tag count carries over to the next."""
        if text := " ".join("".join(self._text).split()):
            self.lines.append(
                _Line(text, self._n_linked, self._n_tags, self._open_blocks[-1])
            )
            self._n_tags = self._n_linked = 0
        self._text.clear()

    def _classify_blocks(self) -> None:
        root, *blocks = self.blocks
        for block in reversed(blocks):
            block.parent.has_blocks = True
            block.parent.has_title |= block.has_title or block.tag == "h1"
            block.parent.has_marked |= block.has_marked or block.is_marked
        prefix_sums = list(accumulate((line.weight for line in self.lines), initial=0))
        root.container = root
        for block in blocks:
            parent = block.parent
            has_most_text = (
                2 * (prefix_sums[block.stop] - prefix_sums[block.start])
                > prefix_sums[-1]
            )
            is_boilerplate = self._is_furniture(block, has_most_text)
            # An article header is dropped like any other header, except for its headings.
            if block.tag == "header" or "header" in block.words:
                in_article = parent.in_marked or not block.words.isdisjoint(
                    _ARTICLE_WORDS
                )
                block.title_only = parent.title_only or (
                    in_article and not parent.furniture
                )
            else:
                block.title_only = parent.title_only and not is_boilerplate
            is_article_heading = block.title_only and block.tag in _HEADING_TAGS
            block.furniture = (
                parent.furniture or is_boilerplate
            ) and not is_article_heading
            block.in_marked = parent.in_marked or block.is_marked
            block.article = parent.article or (
                block if block.tag == "article" else None
            )
            is_paragraph = block.tag in _PROSE_TAGS or not block.has_blocks
            inherits_container = is_paragraph or (
                block.tag in _TABLE_TAGS and block.tag != "td"
            )
            block.container = block.article or (
                parent.container if inherits_container else block
            )

    def _is_furniture(self, block: _Element, has_most_text: bool) -> bool:
        """Return whether a block is boilerplate. Article wrappers never are, regardless of name."""
        has_content_tag = block.has_marked or block.is_marked
        if block.tag in ("html", "body", "main") or (
            block.has_title and (has_content_tag or has_most_text)
        ):
            return False
        first_line = (
            self.lines[block.start]
            if block.has_blocks and block.start < block.stop
            else None
        )
        is_discussion = (
            not block.words.isdisjoint(_COMMENT_WORDS)
            or (
                block.tag == "article"
                and block.parent.article
                and block.parent.article.has_title
            )
            or (
                first_line
                and first_line.block.tag in _HEADING_TAGS
                and _COMMENTS_HEADING.fullmatch(first_line.text)
            )
        )
        has_boilerplate_name = (
            block.tag in _BOILERPLATE_TAGS
            or not block.words.isdisjoint(_BOILERPLATE_WORDS)
        )
        return bool(
            is_discussion
            or (has_boilerplate_name and not (has_content_tag and has_most_text))
        )


def _select_content_lines(page: _PageParser) -> list[_Line]:
    """Return all lines spanned by the content region, excluding boilerplate and link lists."""
    scores: Counter[_Element] = Counter()
    titles = [
        line.block for line in page.lines if line.block.tag == "h1" and line.weight
    ]
    title_containers = {title.container for title in titles}
    for line in page.lines:
        if line.dense or line.block.article in title_containers:
            scores[line.block.container] += line.weight
    top_container = max(
        scores,
        key=lambda elem: scores[elem]
        * _CONTENT_BOOST ** ((elem in title_containers) + elem.in_marked),
    )
    region = (
        {top_container}
        if top_container.article in title_containers
        else _expand_content_region(top_container, scores, title_containers)
    )

    region_lines = [
        (i, line) for i, line in enumerate(page.lines) if line.block.container in region
    ]
    longest_block = max(
        (line for _, line in region_lines), key=lambda line: line.weight
    ).block
    boundaries = [
        i
        for i, line in region_lines
        if _is_prose(line) and _is_valid_boundary(line, longest_block)
    ]
    start = boundaries[0] if boundaries else 0
    preceding_titles = [title for title in titles if title.start < start]
    if preceding_titles and title_containers.isdisjoint(region):
        if _is_region_title(
            preceding_titles[-1],
            top_container,
            page.lines[preceding_titles[-1].stop : start],
            scores[top_container],
        ):
            start = preceding_titles[-1].start
    return [
        line
        for line in page.lines[start : boundaries[-1] + 1 if boundaries else 0]
        if _is_prose(line)
    ]


def _expand_content_region(
    top_container: _Element,
    candidates: Collection[_Element],
    title_containers: set[_Element],
) -> set:
    """Return the top container and related candidates: sections, similar siblings, titled parent.

    Siblings without a class may be comments, unless a title appears directly above them all.
    """
    parent = top_container.parent
    region = {
        top_container,
        *(
            elem
            for elem in candidates
            if elem.parent is top_container and elem.tag == "section"
        ),
    }
    is_below_title = (
        parent in title_containers and top_container not in title_containers
    )
    if (
        top_container.kind
        or top_container.tag == "section"
        or (is_below_title and parent.tag not in _ROOT_TAGS)
    ):
        sibling_key = parent, top_container.tag, top_container.kind
        region |= {
            elem
            for elem in candidates
            if (elem.parent, elem.tag, elem.kind) == sibling_key
        }
    return region | {parent} if is_below_title and parent in candidates else region


def _is_prose(line: _Line) -> bool:
    is_standalone_link = line.block.tag in ("p", *_HEADING_TAGS) and line.n_tags <= 2
    has_low_link_density = line.n_linked < _LINK_DENSITY_THRESHOLD * len(line.text)
    return not line.block.furniture and (has_low_link_density or is_standalone_link)


def _is_valid_boundary(line: _Line, longest_block: _Element) -> bool:
    """Return whether a line can start or end a region, given the region's longest block."""
    block = line.block
    if block.article or block.tag in _PROSE_TAGS or block is longest_block:
        return True
    if block.tag in _TABLE_TAGS and longest_block.tag in _PROSE_TAGS:
        return True
    same_tag_and_class = (block.tag, block.kind) == (
        longest_block.tag,
        longest_block.kind,
    )
    return same_tag_and_class and (line.dense or block.container.tag not in _ROOT_TAGS)


def _is_region_title(
    title: _Element, body: _Element, lines_between: list[_Line], body_weight: int
) -> bool:
    """Return whether a title outside the region belongs to the region rather than the site."""
    common_ancestor = body
    while not common_ancestor.holds(title):
        common_ancestor = common_ancestor.parent
    if common_ancestor.tag in _ROOT_TAGS:
        return not lines_between
    return sum(line.weight for line in lines_between) < body_weight
