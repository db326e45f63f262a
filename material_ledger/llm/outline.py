"""A lenient, linear-time HTML parser that builds a tree of containers and text blocks."""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from material_ledger.llm.element_names import (
    HEADINGS,
    TABLE_PARTS,
    BoilerplateHint,
    is_comments_heading,
    describe_element,
    describe_tag,
    is_unwanted_phrase,
    split_words,
)

# HTML tags, grouped by their role in text extraction.
PARAGRAPHS = HEADINGS | frozenset("p li dt dd pre address caption figcaption".split())
GROUPS = frozenset("ul ol dl blockquote figure hgroup details summary".split())
_CONTAINERS = TABLE_PARTS | frozenset(
    "main article section div center header form fieldset dialog menu".split()
)
_ASIDES = frozenset("nav footer aside".split())
_CONTROLS = frozenset("button select svg template object video audio canvas".split())
_NON_CONTENT_TAGS = _ASIDES | _CONTROLS
_BREAKS = frozenset(["br", "hr"])
_INLINE_TAGS = frozenset("a b em font i ins label small span strong sub sup".split())
_STRUCTURE = PARAGRAPHS | GROUPS | _CONTAINERS | _ASIDES | _CONTROLS | _BREAKS
_RAW_TEXT = "script|style|title|textarea|noscript|iframe|noembed|noframes"
_IMPLIED_END_TAGS = {
    **dict.fromkeys(_STRUCTURE, ("p",)),
    **dict.fromkeys(_CONTROLS, ()),
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | ({_RAW_TEXT})(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*)(?:>|((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?)
      | [!?/][^>]*>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_DIGITS = re.compile(r"\d+")
_WORD_CHARACTER = re.compile(r"\w")
_OVERLONG_CHARACTER_REFERENCE = re.compile("&#[0-9]{100,};?")


class Heading(NamedTuple):
    """A heading's ``tag`` and whether it is entirely link text, as is typical of teasers."""

    tag: str
    is_link: bool


class Element:
    """A structural HTML element. ``path`` hashes its ``step`` and those of all its ancestors.

    A step is the tag plus its ``name``, with numbers replaced by wildcards. Elements with the same
    path are distinguished by ``place``, a hash that keeps the numbers and indexes unnamed siblings.
    ``start`` is the index of the element's first text block, which may be its ``heading``.
    """

    def __init__(
        self, tag: str, attributes: str, parent: Element | None, start: int = 0
    ) -> None:
        self.tag = tag
        self.parent = parent
        self.start = start
        self._attributes = attributes
        self.name, self.doubt, *role_flags = describe_tag(tag, attributes)
        self.is_article, self.is_main, self.is_content, is_header, self.is_section = (
            role_flags
        )
        self.is_container = tag not in PARAGRAPHS and tag not in GROUPS
        self.in_landmark = self.is_article or self.is_main
        self.header = self if is_header else None
        self.has_title = False
        self.heading: Heading | None = None
        self.nameless_children = self.path = self.place = 0
        self.step = tag + (self.name and _DIGITS.sub("*", self.name))
        if parent:
            self.in_landmark |= parent.in_landmark
            if not self.doubt:
                self.header = parent.header
            parent.has_title |= tag == "h1"
            parent.nameless_children += self.is_container and not self.name
            exact_step = f"{tag} {self.name or parent.nameless_children}"
            self.path = xxh3_64_intdigest(self.step.encode(), parent.path) >> 1
            self.place = xxh3_64_intdigest(exact_step.encode(), parent.place) >> 1

    @property
    def is_furniture(self) -> bool:
        """Whether this is boilerplate within an enclosing article. It may still contain one."""
        return self.doubt >= BoilerplateHint.LAYOUT

    def open_with(self, heading: str) -> None:
        """Reclassify using the first heading, which may justify a suspect id or signal comments."""
        if (
            self.is_section
            and self.doubt
            or is_comments_heading(heading)
            and not self.is_content
        ):
            self.doubt = describe_element(self.tag, self._attributes, heading).doubt
            self.header = None

    def explain_by(self, *word_sets: set[str]) -> None:
        """Treat a layout-like name as a topic if its words appear in one of ``word_sets``."""
        attribute_words = split_words(self._attributes)
        for topic in filter(None, (attribute_words & words for words in word_sets)):
            self.doubt = min(
                self.doubt,
                describe_element(self.tag, self._attributes, "", topic).doubt,
            )
        if not self.is_furniture:
            self.header = None

    def lineage(self) -> list[Element]:
        """Return this element and its ancestors, up to the body."""
        elements = [self]
        while elements[-1].parent:
            elements.append(elements[-1].parent)
        return elements

    def full_path(self) -> str:
        """Return the readable path from the body to this element."""
        return " > ".join(element.step for element in reversed(self.lineage()))


class Block(NamedTuple):
    """A line of page text. ``prose`` is the number of characters outside links."""

    number: int
    element: Element
    text: str
    prose: int


class Outline:
    """A parsed page: its ``elements``, parents first, and its text ``blocks`` in document order.

    Elements whose tag marks them as non-content, such as ``nav`` or ``button``, are skipped.
    Their nested tags are tracked only to find where the skipped element ends.
    """

    def __init__(self, html: str) -> None:
        self.elements = [Element("body", "", None)]
        self.blocks: list[Block] = []
        self._open = [self.elements[0]]
        self._open_tags = defaultdict(int)
        self._aside_tags: list[str] = []
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        self._has_prose = False
        self._muted: list[str] = []
        self._heading_words: set[str] = set()
        html = _OVERLONG_CHARACTER_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html)
        position = 0
        for markup in _MARKUP.finditer(html):
            start, end = markup.span()
            if start > position and not self._aside_tags:
                self._read(html[position:start])
            position = end
            _, closing_slash, tag, attributes = markup.groups("")
            if (tag := tag.lower()) in _INLINE_TAGS:
                self._pass_phrase_tag(tag, closing_slash == "/", attributes)
            elif tag in _STRUCTURE and not (self._muted and tag in _BREAKS):
                if self._pieces:
                    self._end_block()
                if self._muted and tag not in _CONTROLS:
                    self._muted.clear()
                if closing_slash:
                    self._close(tag)
                elif tag not in _BREAKS and not (
                    tag == "svg" and attributes.endswith("/")
                ):
                    self._start(tag, attributes)
        if not self._aside_tags:
            self._read(html[position:])
            self._end_block()

    def _read(self, source: str) -> None:
        if not self._muted:
            self._pieces.append(fragment := unescape(source))
            if self._in_link:
                self._link_chars += len(fragment.strip())
            elif not self._has_prose:
                self._has_prose = bool(_WORD_CHARACTER.search(fragment))

    def _pass_phrase_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        """Track links, and suppress hidden or ad text until its inline element or block ends."""
        if tag == "a":
            self._in_link = not is_end_tag and "href" in attributes.lower()
        is_suppressed = self._muted and self._muted[-1] == tag
        if is_end_tag and is_suppressed:
            self._muted.pop()
        elif not is_end_tag and (
            is_suppressed or attributes and is_unwanted_phrase(attributes)
        ):
            self._muted.append(tag)

    def _start(self, tag: str, attributes: str) -> None:
        while (innermost := self._innermost_tag()) in _IMPLIED_END_TAGS[tag]:
            self._close(innermost)
        if tag == "main":
            # Main content is never nested in an aside, so any open aside is missing its end tag.
            for aside in _ASIDES:
                self._close(aside)
        self._open_tags[tag] += 1
        if self._aside_tags:
            self._aside_tags.append(tag)
            return
        parent = self._open[-1]
        if tag in _NON_CONTENT_TAGS:
            parent.nameless_children += not describe_tag(tag, attributes).name
            self._aside_tags.append(tag)
            return
        if tag in HEADINGS and parent.header and not parent.is_section:
            # Unlike the rest of the header, a heading belongs to the enclosing article or section.
            container = parent.header.parent
            if container.in_landmark or container.is_content or container.is_section:
                parent = container
        element = Element(tag, attributes, parent, len(self.blocks))
        self.elements.append(element)
        self._open.append(element)

    def _innermost_tag(self) -> str:
        return self._aside_tags[-1] if self._aside_tags else self._open[-1].tag

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            closed_tag = (
                self._aside_tags.pop() if self._aside_tags else self._open.pop().tag
            )
            self._open_tags[closed_tag] -= 1
            self._in_link = False

    def _end_block(self) -> None:
        if text := _collapse_whitespace("".join(self._pieces)):
            # Separators between menu links, such as pipes and dots, do not count as prose.
            is_link_only = self._link_chars and not self._has_prose
            prose_chars = 0 if is_link_only else max(len(text) - self._link_chars, 1)
            self._add(Block(len(self.blocks), self._open[-1], text, prose_chars))
        self._pieces, self._link_chars, self._has_prose = [], 0, False

    def _add(self, block: Block) -> None:
        self.blocks.append(block)
        newly_opened = []
        for element in reversed(self._open):
            if element.start != block.number:
                break
            newly_opened.append(element)
        if block.element.tag in HEADINGS:
            self._heading_words, parent = split_words(block.text), block.element.parent
            heading = Heading(block.element.tag, is_link=not block.prose)
            for element in newly_opened:
                element.heading = heading
            if parent.parent and parent.start == block.number:
                parent.open_with(block.text)
        if layout_elements := [
            el for el in newly_opened if el.name and el.doubt == BoilerplateHint.LAYOUT
        ]:
            first_words = split_words(block.text) if block.prose else set()
            for element in layout_elements:
                element.explain_by(self._heading_words, first_words)


def _collapse_whitespace(text: str) -> str:
    """Trim the text and collapse each run of whitespace to a single space."""
    text = text.strip()
    # Fast path: space is the only printable whitespace, so already clean text needs no splitting.
    return text if text.isprintable() and "  " not in text else " ".join(text.split())
