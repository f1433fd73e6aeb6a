"""Extract article text from web pages using text-to-tag ratios (based on Weninger et al., 2010).

Prose has many characters per tag, while boilerplate has few. Per-line ratios are smoothed with a
Gaussian kernel, two-means clustering picks a threshold for each page, and the lines above it define
the content region. The region is then expanded to element boundaries to retain the article's short
lines. Pages are processed independently, with no shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.llm.expressions import sanitize_utf8
from stallwise.llm.html_lines import HEADING_TAGS, Element, Line, parse_lines
from stallwise.llm.workers import ship_library

# A container with less than this fraction of the body's content is merged only if their names match.
_MINOR_SHARE = 0.25

# Weight multiplier for the text after the headline, so that a long comment cannot outscore it.
_LEAD_FACTOR = 8

# Minimum length for a paragraph between the headline and body to count as a summary, not a byline.
_SUMMARY_CHARS = 80

# Matches headings for reader comments (in four languages) or related articles.
_COMMENT_HEADING_PATTERN = re.compile(
    r"(?:\d+ )?(?:reader |user )?(?:comments?|commentaires?|comentarios?|kommentare?)"
    r"(?: \(\d+\))?:?|\d+ (?:reply|replies|responses?)|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)",
    re.IGNORECASE,
)


def extract_text(
    pages: DataFrame,
    html_column: str = "html",
    output_column: str = "text",
    sigma: float = 1.0,
) -> DataFrame:
    """Add a column containing each page's article text.

    The text has one line per block, with whitespace collapsed and character references decoded.
    `sigma` is the smoothing width in lines. Null pages, empty pages and pages with no article yield
    an empty string. Malformed HTML is parsed on a best-effort basis, and long pages are not
    truncated. Duplicate rows are preserved. An existing `output_column` is overwritten and all
    other columns are kept. Empty input produces empty output.
    """
    if sigma <= 0:
        raise ValueError("sigma has to be positive.")
    ship_library(pages.sparkSession)

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(html.as_py(), sigma) for html in batch], pa.string()
        )

    return pages.withColumn(
        output_column, F.arrow_udf(extract_batch, "string")(sanitize_utf8(html_column))
    )


def extract_main_text(html: str, sigma: float = 1.0) -> str:
    """Extract the article text from a single page. If regions tie, the first is selected."""
    lines, elements, title = parse_lines(html)
    is_eligible = ~_is_boilerplate(lines, elements)
    is_eligible &= ~_is_in_comment_section(lines, is_eligible)
    non_link_chars = (
        np.array([max(len(line.text) - line.linked, 0) for line in lines]) * is_eligible
    )
    if not non_link_chars.any():
        return ""
    # Use a log scale so that one very long paragraph cannot form its own cluster.
    ratios = np.log1p(non_link_chars / np.array([max(line.tags, 1) for line in lines]))
    smoothed = gaussian_smooth(ratios, sigma)
    is_dense = np.maximum(smoothed, ratios) >= cluster_threshold(smoothed)

    headline_index = _find_headline(lines, is_eligible, title)
    region, body = _find_content_region(
        lines, elements, non_link_chars * is_dense, headline_index
    )
    article_lines = (
        lines[i].text
        for i in region
        if is_eligible[i] and not _is_link_list(lines[i], body, is_dense[i])
    )
    return "\n".join(article_lines)


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average, renormalizing the kernel at the edges."""
    radius = math.ceil(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    unpadded = slice(radius, -radius)
    return (
        np.convolve(values, kernel)[unpadded]
        / np.convolve(np.ones(len(values)), kernel)[unpadded]
    )


def cluster_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum for the two-way split with least within-cluster variance.

    A 0 is added to anchor the lower cluster, so a page containing only prose is not split in half.
    """
    sorted_values = np.sort(np.append(values, 0.0))
    lower_sizes = np.arange(1, len(sorted_values))
    sums = np.cumsum(sorted_values)
    separation = (sums[-1] * lower_sizes / len(sorted_values) - sums[:-1]) ** 2 / (
        lower_sizes * lower_sizes[::-1]
    )
    return sorted_values[separation.argmax() + 1]


def _is_boilerplate(lines: list[Line], elements: list[Element]) -> np.ndarray:
    """Return a mask of the lines that the markup flags as boilerplate.

    This catches text-dense boilerplate such as comments. The flag is ignored on elements wrapping
    the main heading and most of the text, on forms wrapping nearly all of the text, and for
    headings in the article header.
    """
    offsets = list(accumulate((len(line.text) for line in lines), initial=0))
    in_boilerplate = {None: False}
    in_header = {None: False}
    for element in elements:
        text_fraction = (offsets[element.end] - offsets[element.first]) / max(
            offsets[-1], 1
        )
        is_page_form = (
            element.tag == "form"
            and text_fraction > 0.9
            and element.end - element.first > 3
        )
        wraps_page = is_page_form or element.anchored and text_fraction > 0.5
        is_flagged = element.marked and not wraps_page
        in_boilerplate[element] = (
            in_boilerplate[element.parent] or is_flagged and not element.heads_text
        )
        in_header[element] = (
            in_header[element.parent] or is_flagged and element.heads_text
        )
    blocks = (line.block for line in lines)
    return np.array(
        [
            in_boilerplate[block] or in_header[block] and block.tag not in HEADING_TAGS
            for block in blocks
        ],
        bool,
    )


def _is_in_comment_section(lines: list[Line], is_eligible: np.ndarray) -> np.ndarray:
    """Return a mask of the lines from a heading such as "3 comments" to the end of its container.

    If a regular heading of the same level follows in a container of the same kind, both are treated
    as section headings of the article.
    """
    in_comments = np.zeros(len(lines), bool)
    article_levels = set()
    for i in reversed(np.flatnonzero(is_eligible)[1:].tolist()):
        heading = lines[i].block
        level = heading.container.kind, heading.tag
        if (
            heading.tag not in HEADING_TAGS
            or heading.tag == "h1"
            or level in article_levels
        ):
            continue
        if not _COMMENT_HEADING_PATTERN.fullmatch(lines[i].text):
            article_levels.add(level)
            continue
        container = heading.container
        while container.parent and container.end - container.first == 1:
            container = container.parent.container
        in_comments[i : container.end] = True
    return in_comments


def _get_container(line: Line) -> Element:
    """Return a line's enclosing container, treating a single-line `<div>` as a paragraph."""
    container = line.block.container
    is_paragraph = line.block.tag == "div" and container.end - container.first == 1
    return container.parent.container if is_paragraph else container


def _find_headline(
    lines: list[Line], is_eligible: np.ndarray, title: str
) -> int | None:
    """Return the line index of the longest eligible heading matching over a third of the title."""
    match_lengths = {
        i: len(line.text)
        for i, line in enumerate(lines)
        if line.block.tag in HEADING_TAGS
        and 3 * len(line.text) > len(title)
        and line.text in title
    }
    return max(
        (i for i in match_lengths if is_eligible[i]),
        key=match_lengths.get,
        default=None,
    )


def _find_content_region(
    lines: list[Line],
    elements: list[Element],
    content_chars: np.ndarray,
    headline_index: int | None,
) -> tuple[list[int], Element]:
    """Return the article's line indices and its body, the top container by `content_chars`.

    The region is the `<article>` enclosing the body. If there is none, it spans the containers that
    continue the body. A main heading and any summary immediately before the region are included.
    """
    weights: Counter[Element] = Counter()
    lead = None
    for i in np.flatnonzero(content_chars):
        weights[_get_container(lines[i])] += content_chars[i]
        if lead is None and headline_index is not None and i > headline_index:
            lead = _get_container(lines[i])
    preferred = [
        container
        for container in weights
        if container.article and container.article.anchored
    ]
    body = max(
        preferred or weights,
        key=lambda container: weights[container] * _LEAD_FACTOR ** (container is lead),
    )
    parent_container = body.parent and body.parent.container

    def is_continuation(container: Element) -> bool:
        has_enough_content = _MINOR_SHARE * weights[body] <= weights[container]
        if container.kind == body.kind:
            return container.named or has_enough_content
        return (
            container is parent_container
            and has_enough_content
            and container.tag not in ("", "body")
        )

    if body.article:
        region = _select_article_lines(lines, body, weights)
    else:
        region = _select_body_lines(
            lines, elements, set(filter(is_continuation, weights))
        )
    preceding = range(max(region[0] - 3, 0), region[0])
    headings = [
        i
        for i in (*preceding, *region)
        if i == headline_index or lines[i].block.tag == "h1"
    ]
    if not headings or headings[-1] not in preceding:
        return region, body
    summary_candidates = range(headings[-1] + 1, region[0])
    summary = [
        i
        for i in summary_candidates
        if lines[i].block.tag == "p" and content_chars[i] >= _SUMMARY_CHARS
    ]
    return [headings[-1], *summary, *region], body


def _select_article_lines(
    lines: list[Line], body: Element, weights: Counter[Element]
) -> list[int]:
    """Return the line indices of the article enclosing the body.

    A nested `<article>` is excluded as a comment or teaser unless it is much larger than the body.
    """
    article_sizes: Counter[Element | None] = Counter()
    for container, weight in weights.items():
        article_sizes[container.article] += weight

    def should_include(article: Element | None) -> bool:
        is_nested = article not in (None, body.article) and article.tag == "article"
        return not is_nested or article_sizes[article] > _LEAD_FACTOR * weights[body]

    span = range(body.article.first, body.article.end)
    return [i for i in span if should_include(lines[i].block.article)]


def _select_body_lines(
    lines: list[Line], elements: list[Element], containers: set[Element]
) -> list[int]:
    """Return the line indices from the first to the last paragraph of the containers.

    If most of the text uses paragraph markup, bare `<div>` text is excluded as inserted content.
    """
    span = range(
        min(container.first for container in containers),
        max(container.end for container in containers),
    )
    body_containers = set(containers)
    for element in elements:
        if (
            element.tag in ("td", "table", "section")
            and element.parent.container in body_containers
        ):
            body_containers.add(element)
    div_indices = {
        i
        for i in span
        if lines[i].block.tag == "div" and lines[i].block not in containers
    }
    body_indices = {i for i in span if _get_container(lines[i]) in body_containers}
    is_mostly_paragraphs = (
        sum(len(lines[i].text) * (-1 if i in div_indices else 1) for i in body_indices)
        > 0
    )
    excluded = div_indices if is_mostly_paragraphs else set()
    return [
        i
        for i in range(min(body_indices - excluded), max(body_indices - excluded) + 1)
        if i not in excluded
    ]


def _is_link_list(line: Line, body: Element, is_dense: bool) -> bool:
    """Return whether a line in the content region is a list of links rather than body text."""
    if 3 * line.linked < 2 * len(line.text) or line.block.tag in HEADING_TAGS:
        return False
    return _get_container(line).kind != body.kind or not (
        is_dense or line.block.tag == "p"
    )
