"""A lenient HTML parser that splits a page into block elements and their text blocks."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

_RAW_TEXT_TAG_PATTERN = "script|style|title|textarea|noscript|noframes|iframe"
_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP_PATTERN = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|({_RAW_TEXT_TAG_PATTERN})(?=[\s/>]){_ATTRIBUTE_LIST_PATTERN}>?(.*?)(?:</\1(?=[\s/>])[^>]*>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTE_LIST_PATTERN})>?"
    r"|[!?/][^>]*>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Block-level tags: containers of other blocks, headings and prose.
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav section "
    "td".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup legend li ol p pre summary table "
    "tbody tfoot th thead tr ul".split()
)
_BLOCK_TAGS = CONTAINER_TAGS | HEADING_TAGS | _PROSE_TAGS
# Inline elements whose content is not readable text.
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Open elements that each start tag implicitly closes. Any block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}


class Element(NamedTuple):
    """A block element, with the index of its ``parent`` and its raw attribute string."""

    parent: int
    tag: str
    attributes: str


class TextBlock(NamedTuple):
    """A run of text in an ``element``, with entities decoded and whitespace collapsed."""

    element: int
    text: str
    link_chars: int


@dataclass
class Page:
    """A parsed page in document order. Element 0 is the body; ``anchors`` holds link attributes."""

    elements: list[Element] = field(default_factory=lambda: [Element(0, "body", "")])
    blocks: list[TextBlock] = field(default_factory=list)
    anchors: list[str] = field(default_factory=list)
    title: str = ""


def parse_page(source: str) -> Page:
    """Parse any string as HTML in linear time, regardless of nesting depth.

    A single ``<br>`` becomes a space, and two in a row end the text block.
    """
    page, stack, open_tags = Page(), [("body", 0)], Counter()
    buffer, link_chars, in_link, ignored_depth, last_tag = [], 0, False, 0, None

    def flush_block() -> None:
        nonlocal link_chars
        if text := " ".join("".join(buffer).split()):
            page.blocks.append(
                TextBlock(stack[-1][1], text, min(link_chars, len(text)))
            )
        buffer.clear()
        link_chars = 0

    def pop_tag() -> str:
        nonlocal ignored_depth
        closed_tag, _ = stack.pop()
        open_tags[closed_tag] -= 1
        ignored_depth -= closed_tag in _IGNORED_TAGS
        return closed_tag

    parts = iter([*_MARKUP_PATTERN.split(source), *[None] * _MARKUP_PATTERN.groups])
    for text, raw_tag, raw_text, slash, tag, attributes in zip(
        *[parts] * (_MARKUP_PATTERN.groups + 1)
    ):
        if text and not ignored_depth:
            buffer.append(_unescape_html(text))
            link_chars += len(buffer[-1]) * in_link
        if tag is None:
            if (
                raw_tag
                and raw_tag.lower() == "title"
                and not (page.title or ignored_depth)
            ):
                page.title = " ".join(_unescape_html(raw_text).split())
        elif (tag := tag.lower()) == "a":
            if in_link := not slash and "href" in attributes.lower():
                page.anchors.append(attributes)
        elif tag == "br":
            if last_tag == "br" and not text.strip():
                flush_block()
            buffer.append(" ")
        elif slash or tag == "hr":
            if buffer and (tag in ("p", "hr") or tag in _BLOCK_TAGS and open_tags[tag]):
                flush_block()
            while open_tags[tag] and pop_tag() != tag:
                continue
        elif tag in _BLOCK_TAGS:
            if buffer:
                flush_block()
            while stack[-1][0] == "p" or stack[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
                pop_tag()
            page.elements.append(Element(stack[-1][1], tag, attributes))
            stack.append((tag, len(page.elements) - 1))
            open_tags[tag] += 1
        elif tag in _IGNORED_TAGS and not attributes.endswith("/"):
            stack.append((tag, stack[-1][1]))
            open_tags[tag] += 1
            ignored_depth += 1
        last_tag = tag
    flush_block()
    return page


def parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Parse attributes into a dict keyed by lowercase name, keeping the first of any duplicates."""
    matches = reversed(_ATTRIBUTE_PATTERN.findall(raw_attributes))
    return {name.lower(): _unescape_html("".join(value)) for name, *value in matches}


def _unescape_html(text: str) -> str:
    # Truncate long numeric character references: Python rejects integers with thousands of digits,
    # and eight digits are already an invalid code point.
    return (
        html.unescape(_LONG_CHARREF_PATTERN.sub(r"&#\1", text)) if "&" in text else text
    )
