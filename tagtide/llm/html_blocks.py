"""Parse an HTML page into text blocks in a single pass, tolerating malformed markup."""

import re
from collections import Counter
from collections.abc import Iterator
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple


class Region(IntEnum):
    """The page region inferred from enclosing markup; higher is more likely to be main content."""

    FRAME = -1
    UNMARKED = 0
    MAIN = 1
    ARTICLE = 2


class Block(NamedTuple):
    """The text between two block-level tags. `heading` is 2 for h1, 1 for h2 to h6, else 0."""

    text: str
    words: int
    link_words: int
    heading: int
    region: Region


def _parse_name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Tags grouped by their effect on text flow.
_INLINE_TAGS = _parse_name_set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture "
    "q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr"
)
_VOID_TAGS = _parse_name_set(
    "area base col embed hr img input link meta param source track wbr"
)
_NON_RENDERED_TAGS = _parse_name_set(
    "iframe noscript script select style svg template textarea title"
)
_OPTIONAL_END_TAGS = _parse_name_set("dd dt li option p td th tr")
_BOILERPLATE_TAGS = _parse_name_set(
    "aside button dialog fieldset footer form header label menu nav"
)
_HEADINGS = {"h1": 2, "h2": 1, "h3": 1, "h4": 1, "h5": 1, "h6": 1}
# Keywords in class names, ids and roles, grouped by the region they indicate. Unrelated content is
# boilerplate that contains other articles, such as comments and teasers.
_ADVERT_HINTS = _parse_name_set(
    "ad ads adsbygoogle advert advertisement adverts promo sponsor sponsored"
)
_UNRELATED_CONTENT_HINTS = _ADVERT_HINTS | _parse_name_set(
    "comment comments complementary discussion recommended related replies reply responses teaser"
)
_BOILERPLATE_HINTS = _UNRELATED_CONTENT_HINTS | _parse_name_set(
    "alert banner breadcrumb breadcrumbs consent contentinfo cookie cookies copyright dialog "
    "disclaimer foot footer header login masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup search share side sidebar signup social subscribe toolbar "
    "topbar widget"
)
_ARTICLE_HINTS = _parse_name_set("article entry post story")
_MAIN_HINTS = _parse_name_set("content main")

_MARKUP = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*(?:>|\Z))""",
    re.DOTALL,
)
_END_TAG_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for name in _NON_RENDERED_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Modifier classes such as `has-sidebar` or `tag-social` describe the page, not its boilerplate.
_MODIFIER_CLASS = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
_HINT = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class _Element(NamedTuple):
    name: str
    region: Region
    heading: int
    # Region for nested headings, tracked separately because an article's header holds its title.
    title_region: Region
    is_foreign: bool = False
    # Stack index of the nearest `article` element, or 0 if there is none.
    article_at: int = 0


def extract_text_blocks(html: str) -> Iterator[Block]:
    """Yield non-empty blocks in page order, with HTML entities decoded and whitespace collapsed."""
    elements = _OpenElementStack()
    parts: list[str] = []
    link_words, in_link = 0, False
    for text, is_end_tag, tag, attributes in _tokenize_html(html):
        if text:
            parts.append(unescape(text))
            link_words += len(parts[-1].split()) if in_link else 0
        if tag == "a":
            in_link = not is_end_tag and "href" in attributes.lower()
        if tag == "br":
            parts.append(" ")
        elif tag and (tag not in _INLINE_TAGS or elements.interrupts(tag, attributes)):
            if words := "".join(parts).split():
                parent = elements.innermost
                num_linked = min(link_words, len(words))
                yield Block(
                    " ".join(words),
                    len(words),
                    num_linked,
                    parent.heading,
                    parent.region,
                )
            parts, link_words = [], 0
            if is_end_tag:
                in_link = in_link and tag in _HEADINGS
                elements.close(tag)
            elif tag not in _VOID_TAGS:
                elements.open(tag, attributes)


def _tokenize_html(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each tag with its preceding text; comments and non-rendered tags get an empty name."""
    pos = 1 if html.startswith("\N{BYTE ORDER MARK}") else 0
    while match := _MARKUP.search(html, pos):
        text, pos = html[pos : match.start()], match.end()
        slash, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag in _NON_RENDERED_TAGS:
            if not slash and not attributes.endswith("/"):
                pos = _END_TAG_PATTERNS[tag].search(html, pos).end()
            tag = ""
        yield text, bool(slash), tag, attributes
    yield html[pos:], True, "html", ""


class _OpenElementStack:
    """Tracks the currently open elements, tolerating unmatched and missing end tags."""

    def __init__(self):
        self._stack = [_Element("", Region.UNMARKED, 0, Region.UNMARKED)]
        self._counts: Counter[str] = Counter()

    @property
    def innermost(self) -> _Element:
        return self._stack[-1]

    def interrupts(self, tag: str, attributes: str) -> bool:
        """Check whether an inline tag opens, closes or is nested in an advert or hidden text."""
        return bool(
            self._counts.get(tag)
            or attributes
            and _extract_hints(attributes) & _ADVERT_HINTS
        )

    def open(self, tag: str, attributes: str) -> None:
        if self.innermost.name == "p" and tag not in _INLINE_TAGS:
            self.close("p")
        if self.innermost.name == tag and tag in _OPTIONAL_END_TAGS:
            self.close(tag)
        if tag == "h1":
            self._unframe_article()
        parent = self.innermost
        hints = _extract_hints(attributes)
        region = _classify_region(
            tag, hints, parent.title_region if tag in _HEADINGS else parent.region
        )
        is_header = tag == "header" or "header" in hints
        in_title = parent.title_region > Region.UNMARKED and (
            is_header or region == parent.region
        )
        title_region = parent.title_region if in_title else region
        is_unrelated = (
            parent.is_foreign
            or tag == "aside"
            or bool(hints & _UNRELATED_CONTENT_HINTS)
        )
        article_idx = len(self._stack) if tag == "article" else parent.article_at
        heading = _HEADINGS.get(tag, 0)
        self._stack.append(
            _Element(tag, region, heading, title_region, is_unrelated, article_idx)
        )
        self._counts[tag] += 1

    def close(self, tag: str) -> None:
        while self._counts.get(tag):
            closed_tag = self._stack.pop().name
            self._counts[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _unframe_article(self) -> None:
        """Mark an article with an h1 as content, even inside a page-wide form or layout wrapper."""
        article_idx = self.innermost.article_at
        if (
            self._stack[article_idx].region == Region.FRAME
            and not self.innermost.is_foreign
        ):
            self._stack[-1] = self.innermost._replace(title_region=Region.ARTICLE)
            self._stack[article_idx] = self._stack[article_idx]._replace(
                region=Region.ARTICLE, title_region=Region.ARTICLE
            )


def _classify_region(tag: str, hints: frozenset[str], parent_region: Region) -> Region:
    if tag in ("html", "body"):
        return Region.UNMARKED
    if tag == "main":
        return max(parent_region, Region.MAIN)
    if (
        parent_region == Region.FRAME
        or tag in _BOILERPLATE_TAGS
        or (hints & _BOILERPLATE_HINTS and tag != "h1")
    ):
        return Region.FRAME
    if tag == "article" or hints & _ARTICLE_HINTS:
        return Region.ARTICLE
    return max(parent_region, Region.MAIN) if hints & _MAIN_HINTS else parent_region


@lru_cache(maxsize=1024)
def _extract_hints(attributes: str) -> frozenset[str]:
    """Extract region keywords from an element's attributes, treating hidden elements as adverts."""
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    if "hidden" in values or _HIDDEN_STYLE.search(values.get("style", "")):
        return _ADVERT_HINTS
    hint_text = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    return frozenset(map(str.lower, _HINT.findall(_MODIFIER_CLASS.sub("", hint_text))))
