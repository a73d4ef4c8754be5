"""Tokenize a page for inferring its host's template, and extract its article using a template."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from itertools import pairwise
from typing import NamedTuple

from xxhash import xxh64_intdigest

from cellwave.llm.markup import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    TextBlock,
    Element,
    parse_page,
    parse_attributes,
)

# Tags, ARIA roles, and words in class names or ids that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation "
    "search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies footer masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies reply share sharing sidebar signup sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
# A class such as has-sidebar or tag-cookies describes the content, not the element's purpose.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*"
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_DIGITS_PATTERN = re.compile("[0-9]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

MENU_LINK_SHARE = 0.8
_UNKNOWN_SLOT_SHARE = 0.05


class Template(NamedTuple):
    """The structure shared by a host's pages, keyed by token.

    ``fixed`` holds static text and the slots that rotate through a few texts, such as ads.
    ``slots`` maps each container to its share of the host's variable prose.
    """

    fixed: frozenset[int] = frozenset()
    menus: frozenset[int] = frozenset()
    slots: Mapping[int, float] = {}


class PageLayout:
    """A page's elements and their roles. A role is a hash of the element's DOM path."""

    def __init__(self, html: str):
        page = parse_page(html)
        self.elements = _convert_divs_to_paragraphs(page.elements)
        self.blocks = page.blocks
        self.labels = ["body"]
        self.roles = [1]
        self.containers = [0]
        self.articles = [0]
        boilerplate_mask = [False]
        self.siblings = Counter()
        for idx, element in enumerate(self.elements[1:], start=1):
            parent, tag, _ = element
            label, is_boilerplate = _classify_element(
                element, in_article=self.articles[parent] > 0
            )
            # Paragraphs share one role, but sibling containers with the same label are numbered.
            self.siblings[parent, label] += tag in CONTAINER_TAGS
            path_segment = f"<{label} {self.siblings[parent, label]}"
            self.labels.append(label)
            self.roles.append(_hash_token(path_segment, self.roles[parent]))
            self.containers.append(
                idx if tag in CONTAINER_TAGS else self.containers[parent]
            )
            self.articles.append(
                idx if tag in ("article", "main") else self.articles[parent]
            )
            boilerplate_mask.append(is_boilerplate)
        self.chars = self._totals(
            (block.element, len(block.text)) for block in self.blocks
        )
        self.link_chars = self._totals(
            (block.element, block.link_chars) for block in self.blocks
        )
        self.furniture = self._below(self._without_wrappers(boilerplate_mask))

    def tokens(self) -> dict[int, list]:
        """Map each token to [parent, kind, first index, count, chars, link chars, prose chars]."""
        token_stats = {}

        def add_token(
            token: int, parent: int, kind: str, element_idx: int, *char_counts: int
        ) -> None:
            if entry := token_stats.get(token):
                entry[3:] = [
                    total + increment
                    for total, increment in zip(entry[3:], (1, *char_counts))
                ]
            else:
                token_stats[token] = [parent, kind, element_idx, 1, *char_counts]

        prose_chars = [0] * len(self.elements)
        for block in self.blocks:
            idx, text, link_chars = block
            block_prose_chars = 0 if self.furniture[idx] else len(text) - link_chars
            add_token(
                self._text_token(block),
                self.roles[idx],
                "text",
                idx,
                len(text),
                link_chars,
                block_prose_chars,
            )
            prose_chars[idx] += block_prose_chars
        for idx, (parent, tag, _) in enumerate(self.elements):
            text_kind = "heading" if tag in HEADING_TAGS else "prose"
            kind = "container" if self.containers[idx] == idx else text_kind
            parent_role = self.roles[parent] if idx else 0
            add_token(
                self.roles[idx],
                parent_role,
                kind,
                idx,
                self.chars[idx],
                self.link_chars[idx],
                prose_chars[idx],
            )
        return token_stats

    def article(self, template: Template) -> list[str]:
        """Extract the text in and around the main slot, ranked by prose on this page and host."""
        in_menu = self._below(
            [self._is_menu(idx, template) for idx in range(len(self.elements))]
        )
        blocks = [
            block
            for block in self.blocks
            if not (self.furniture[block.element] or in_menu[block.element])
            and not self._is_fixed(block, template)
        ]
        headlines = [idx for idx, _, _ in blocks if self.elements[idx].tag == "h1"]
        dominant_slots = [
            idx
            for idx, role in enumerate(self.roles)
            if template.slots.get(role, 0) > 0.8
        ]
        if not blocks or (
            dominant_slots and not headlines and not self.chars[dominant_slots[0]]
        ):
            return []
        slot = self._main_slot(blocks, headlines, template)
        in_article = self._extent(slot, headlines)
        blocks = [block for block in blocks if in_article[block.element]]
        is_trailing = self._after_slot(slot, blocks, template)
        return [text for idx, text, _ in blocks if not is_trailing[idx]]

    def _main_slot(
        self, blocks: list[TextBlock], headlines: list[int], template: Template
    ) -> int:
        """Return the slot with the highest weighted prose score.

        Sections with the same label under a headline are scored as one slot. Each structural
        signal doubles the score, and containing a headline counts twice.
        """
        headline_containers = {self.containers[idx] for idx in headlines}
        first_sections = {}
        prose_chars = Counter()
        template_shares = defaultdict(dict)
        for idx, text, link_chars in blocks:
            slot = container = self.containers[idx]
            if (
                parent := self.elements[container].parent
            ) in headline_containers and self._has_name(container):
                slot = first_sections.setdefault(
                    (parent, self.labels[container]), container
                )
            prose_chars[slot] += len(text) - link_chars
            template_shares[slot][container] = template.slots.get(
                self.roles[container], 0
            )

        def score_slot(idx: int) -> float:
            below_headline = self.elements[idx].parent in headline_containers
            n_signals = (
                (self.articles[idx] > 0)
                + 2 * (idx in headline_containers)
                + below_headline
            )
            return (
                prose_chars[idx]
                * (_UNKNOWN_SLOT_SHARE + sum(template_shares[idx].values()))
                * 2**n_signals
            )

        return max(prose_chars, key=score_slot)

    def _after_slot(
        self, slot: int, blocks: list[TextBlock], template: Template
    ) -> list[bool]:
        """Return a mask of the nested template slots after the article, such as comment threads."""
        slot_label = self.labels[slot] if self._has_name(slot) else None
        last_idx = max(
            idx
            for idx, _, _ in blocks
            if self.containers[idx] == slot
            or self.labels[self.containers[idx]] == slot_label
        )
        outer_containers = {
            self.containers[self.elements[self.containers[idx]].parent]
            for idx, _, _ in blocks
        }
        roles = enumerate(self.roles)
        return self._below(
            [
                idx > last_idx and idx in outer_containers and role in template.slots
                for idx, role in roles
            ]
        )

    def _extent(self, slot: int, headlines: list[int]) -> list[bool]:
        """Return a mask of the slot, its sibling sections, and the prose up to its headline."""
        indices = range(len(self.elements))
        is_article = self.elements[self.articles[slot]].tag == "article"
        ancestors = self._ancestors(self.articles[slot] if is_article else slot)
        level = next(
            level for level, idx in enumerate(ancestors) if not self._is_part(idx)
        )
        in_subtree = self._below([idx == ancestors[level] for idx in indices])
        selected = {ancestors[0]}
        preceding_headlines = [idx for idx in headlines if idx < ancestors[0]]
        if preceding_headlines and not any(
            in_subtree[idx] for idx in headlines if idx > ancestors[0]
        ):
            selected.add(preceding_headlines[-1])
            headline_ancestors = set(self._ancestors(preceding_headlines[-1]))
            level = max(
                level,
                next(
                    level
                    for level, idx in enumerate(ancestors)
                    if idx in headline_ancestors
                ),
            )
        # Map each ancestor on the path to the label of the child that leads to the slot.
        path_labels = {
            outer: self.labels[inner]
            for inner, outer in pairwise(ancestors[: level + 1])
        }
        for idx, (parent, tag, _) in enumerate(self.elements):
            if idx and parent in path_labels and idx not in path_labels:
                is_sibling_text = parent > 0 and tag not in CONTAINER_TAGS
                has_same_label = self.labels[idx] == path_labels[
                    parent
                ] and self._has_name(idx)
                if is_sibling_text or has_same_label:
                    selected.add(idx)
        return self._below([idx in selected for idx in indices])

    def _is_part(self, idx: int) -> bool:
        """Return whether an element is one of several same-named sections of a larger text."""
        return (
            self._has_name(idx)
            and self.siblings[self.elements[idx].parent, self.labels[idx]] > 1
        )

    def _has_name(self, idx: int) -> bool:
        return (
            self.labels[idx] != self.elements[idx].tag or self.labels[idx] == "section"
        )

    def _is_menu(self, idx: int, template: Template) -> bool:
        if self.roles[idx] in template.menus:
            return self.link_chars[idx] > self.chars[idx] / 2
        is_group = self.containers[idx] == idx or self.elements[idx].tag == "ul"
        is_link_dense = self.link_chars[idx] >= MENU_LINK_SHARE * self.chars[idx]
        has_little_prose = self.chars[idx] - self.link_chars[idx] < 40
        return (
            idx > 0
            and is_group
            and is_link_dense
            and has_little_prose
            and not self.articles[idx]
        )

    def _is_fixed(self, block: TextBlock, template: Template) -> bool:
        idx = block.element
        if self.elements[idx].tag == "h1" and self.articles[idx]:
            return False
        return bool(
            template.fixed & {self._text_token(block), self.roles[self.containers[idx]]}
        )

    def _without_wrappers(self, boilerplate_mask: list[bool]) -> list[bool]:
        """Clear the boilerplate flag on elements that wrap the main content.

        Some sites wrap the whole page in a form, or in an element named after its sidebar.
        """
        tags = list(enumerate(element.tag for element in self.elements))
        main_counts = self._totals((idx, 1) for idx, tag in tags if tag == "main")
        h1_counts = self._totals((idx, 1) for idx, tag in tags if tag == "h1")
        paragraph_chars = self._totals(
            (idx, self.chars[idx]) for idx, tag in tags if tag == "p"
        )
        return [
            boilerplate_mask[idx]
            and not (
                main_counts[idx]
                or h1_counts[idx]
                and 2 * paragraph_chars[idx] > paragraph_chars[0]
            )
            for idx, _ in tags
        ]

    def _text_token(self, block: TextBlock) -> int:
        return _hash_token(f">{block.text}", self.roles[block.element])

    def _ancestors(self, idx: int) -> list[int]:
        path = [idx]
        while path[-1]:
            path.append(self.elements[path[-1]].parent)
        return path

    def _below(self, mask: list[bool]) -> list[bool]:
        """Propagate ``mask`` in place from each flagged element to its descendants."""
        for idx, element in enumerate(self.elements):
            mask[idx] = mask[idx] or mask[element.parent]
        return mask

    def _totals(self, element_counts: Iterable[tuple[int, int]]) -> list[int]:
        """Sum ``(element index, count)`` pairs over each element's subtree."""
        totals = [0] * len(self.elements)
        for idx, count in element_counts:
            totals[idx] += count
        for idx in range(len(totals) - 1, 0, -1):
            totals[self.elements[idx].parent] += totals[idx]
        return totals


def _convert_divs_to_paragraphs(elements: list[Element]) -> list[Element]:
    """Convert text-only divs without attributes to paragraphs if they are siblings of an ``h1``."""
    parents = {element.parent for element in elements}
    headline_parents = {
        element.parent for element in elements if element.tag == "h1"
    } - {0}
    return [
        (
            element._replace(tag="p")
            if element.tag == "div"
            and element.parent in headline_parents
            and not element.attributes
            and idx not in parents
            else element
        )
        for idx, element in enumerate(elements)
    ]


def _classify_element(element: Element, in_article: bool) -> tuple[str, bool]:
    """Return an element's label, with page-specific numbers normalized, and a boilerplate flag."""
    _, tag, raw_attributes = element
    if not raw_attributes:
        return tag, tag in _BOILERPLATE_TAGS or (tag == "header" and not in_article)
    attributes = parse_attributes(raw_attributes)
    classes = _MODIFIER_CLASS_PATTERN.sub("", attributes.get("class", "")).split()
    names = [*classes, attributes.get("id", "")]
    words = {word.lower() for word in _NAME_WORD_PATTERN.findall(" ".join(names))}
    is_page_header = "header" in {tag, *words} and not (
        in_article or words & _ARTICLE_WORDS
    )
    # Heading and section ids are often title slugs, which may contain boilerplate words by chance.
    has_slug_id = (
        not classes and in_article and tag not in ("div", "section", "p", "ul", "ol")
    )
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or is_page_header
        or attributes.get("role") in _BOILERPLATE_ROLES
        or (bool(words & _BOILERPLATE_WORDS) and not has_slug_id)
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )
    return f"{tag} {_DIGITS_PATTERN.sub('0', names[0])}".strip(), is_boilerplate


def _hash_token(text: str, parent_hash: int) -> int:
    return xxh64_intdigest(text.encode(), parent_hash) >> 1
