"""Parse HTML into lines of visible text using the standard library's event-based parser.

A line is the text of one block element, so minified and pretty-printed pages produce the same
lines. No DOM tree is built; each line references only its enclosing elements.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Tags grouped by their role in the page layout.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup legend li ol p pre "
    "summary tbody tfoot th thead tr ul".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | {
    *"article body center div fieldset main section table td".split()
}
_BLOCK_TAGS = _TEXT_BLOCK_TAGS | _CONTAINER_TAGS | {"br", "hr"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object script select style svg "
    "template textarea title video".split()
)

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog banner "
    "breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie "
    "cookies copyright dialog disclaimer discussion disqus foot footer gdpr header masthead menu "
    "menubar modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply respond share sharing side sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar trending widget".split()
)

# Keywords that identify an article header, as in "post-header".
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())

# Tags on which the keyword "header" indicates boilerplate only when combined with "site".
_HEADER_LIKE_TAGS = HEADING_TAGS | {"th", "thead", "tr"}

# Classes like "has-sidebar", "tag-social" or "menu-open" describe state or topic, not layout role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]|content[-_]sidebar|[-_](?:open|closed|enabled|layout)$"
)
_ATTRIBUTE_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Python rejects integer strings with thousands of digits, and no valid code point is that large.
_PADDED_CHARREF_PATTERN = re.compile("&#0{8,}")
_OVERSIZED_CHARREF_PATTERN = re.compile("&#[0-9]{16,};?")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the line indices [`first`, `end`).

    Elements share a `kind` if they have the same path of tags and names, where a name is the class,
    falling back to the id. `marked` means the markup flags the element as boilerplate, `heads_text`
    means it is flagged only for being the article header, and `anchored` means it is or contains
    `<main>` or an `<h1>`. `block`, `container` and `article` are the nearest ancestors of each
    type, including the element itself.
    """

    tag: str
    parent: Element | None
    kind: int
    first: int
    end: int = 0
    named: bool = False
    marked: bool = False
    heads_text: bool = False
    hidden: bool = False
    anchored: bool = False
    block: Element | None = None
    container: Element | None = None
    article: Element | None = None


@dataclass(slots=True)
class Line:
    """A block's text, its link character count, and the tag count since the previous line."""

    text: str
    linked: int
    tags: int
    block: Element


def parse_lines(html: str) -> tuple[list[Line], list[Element], str]:
    """Return a page's visible lines and elements, in order, and its title. Accepts any string."""
    html = _OVERSIZED_CHARREF_PATTERN.sub(
        "\ufffd", _PADDED_CHARREF_PATTERN.sub("&#0", html.removeprefix("\ufeff"))
    )
    # Drop a truncated tag at the end of the page instead of treating it as text, as browsers do.
    truncated_tag = re.compile("<[A-Za-z/!?]").search(html, html.rfind(">") + 1)
    parser = _LineParser()
    parser.feed(html[: truncated_tag.start()] if truncated_tag else html)
    parser.close()
    return parser.lines, parser.elements, " ".join(parser.title.split())


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        root = Element("", None, 0, 0)
        root.block = root.container = root
        self.lines: list[Line] = []
        self.elements = [root]
        self.title = ""
        self._top = root
        self._open: Counter[str] = Counter()
        self._kinds: dict[tuple, int] = {}
        self._pieces: list[str] = []
        self._linked = self._tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            if not self._top.hidden:
                self._end_line()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while tag != "br" and (
                self._top.block.tag == "p" or self._top.block.tag in tags_to_close
            ):
                self._close(self._top.block.tag)
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._enter(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if tag in HEADING_TAGS and self._top.block.tag in HEADING_TAGS:
            tag = self._top.block.tag
        if self._open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._top.hidden:
            self._pieces.append(data)
            if self._open["a"]:
                self._linked += len(data.strip())
        elif self._top.tag == "title":
            self.title = self.title or data

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse `<![...]>` as a comment, as browsers do; the base class raises on most of them."""
        return self.parse_bogus_comment(i)

    def parse_comment(self, i: int, report: bool = True) -> int:
        """Treat an unclosed comment as extending to the end of the page."""
        end = super().parse_comment(i, report)
        return end if end >= 0 else len(self.rawdata)

    def close(self) -> None:
        super().close()
        self._end_line()
        while self._top.parent:
            self._close(self._top.tag)
        self._top.end = len(self.lines)

    def _enter(self, tag: str, attrs: dict[str, str | None]) -> None:
        # Inside code blocks, classes such as "comment" are only for syntax highlighting.
        in_code = tag not in _BLOCK_TAGS and (self._open["pre"] or self._open["code"])
        parent = self._top
        words = set() if in_code else _extract_attribute_words(tag, attrs)
        boilerplate_markers = (words & _BOILERPLATE_KEYWORDS) | (
            {tag} & _BOILERPLATE_TAGS
        )
        name = (attrs.get("class") or attrs.get("id") or "").rstrip("0123456789")
        kind = self._kinds.setdefault((parent.kind, tag, name), len(self._kinds) + 1)
        element = Element(
            tag, parent, kind, len(self.lines), named=bool(name) or tag == "section"
        )
        element.marked = bool(boilerplate_markers)
        element.heads_text = boilerplate_markers == {"header"} and bool(
            parent.article or self._open["main"] or words & _ARTICLE_KEYWORDS
        )
        element.hidden = (
            parent.hidden
            or _is_hidden(tag, attrs)
            or element.marked
            and tag not in _BLOCK_TAGS
        )
        element.anchored = tag in ("main", "h1")
        element.block = element if tag in _BLOCK_TAGS else parent.block
        element.container = element if tag in _CONTAINER_TAGS else parent.container
        is_article = tag == "article" or attrs.get("itemprop") == "articleBody"
        element.article = element if is_article else parent.article
        self._top = element
        self._open[tag] += 1
        self.elements.append(element)

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag` and any unclosed elements inside it."""
        while True:
            element = self._top
            if element.tag in _BLOCK_TAGS and not element.hidden:
                self._end_line()
            element.end = len(self.lines)
            self._open[element.tag] -= 1
            self._top = element.parent
            self._top.anchored |= element.anchored
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(Line(text, self._linked, self._tags, self._top.block))
            self._tags = 0
        self._pieces, self._linked = [], 0


def _extract_attribute_words(tag: str, attrs: dict[str, str | None]) -> set[str]:
    """Extract lowercase words from the attributes that describe an element's layout role."""
    if not attrs or tag in ("html", "body", "main"):
        return set()
    # Skip heading ids and multi-word labels, which are usually derived from the element's text.
    keys = (
        ("class", "role")
        if tag in HEADING_TAGS
        else ("class", "role", "id", "itemprop")
    )
    names = [name for key in keys for name in (attrs.get(key) or "").split()]
    if (label := attrs.get("aria-label") or "").isalpha():
        names.append(label)
    attribute_text = " ".join(
        name for name in names if not _MODIFIER_CLASS_PATTERN.search(name)
    )
    words = set(map(str.lower, _ATTRIBUTE_WORD_PATTERN.findall(attribute_text)))
    return (
        words - {"header"}
        if tag in _HEADER_LIKE_TAGS and "site" not in words
        else words
    )


def _is_hidden(tag: str, attrs: dict[str, str | None]) -> bool:
    return (
        tag in _INVISIBLE_TAGS
        or "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style") or ""))
    )
