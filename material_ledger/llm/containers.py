"""Score a page's containers and extract the article text from the best one.

A container's score is the prose in its own paragraphs plus a fraction of its child containers'
scores, so many separate comments weigh less than one article. Boilerplate-like names on it or its
ancestors lower the confidence in that score, and landmarks such as ``article`` or a title offset
the penalty. A name alone never disqualifies a container, and the selected container's ancestors
cannot cause its text to be dropped. A container holding only an article's body is extracted with
the surrounding title, lead and closing paragraphs; one holding only part of an article is extracted
with the other parts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable
from itertools import takewhile, zip_longest

from material_ledger.llm.element_names import (
    HEADINGS,
    TABLE_PARTS,
    BoilerplateHint,
    is_reply_prompt,
)
from material_ledger.llm.outline import GROUPS, PARAGRAPHS, Block, Element, Outline

# Fraction of a container's score that propagates to its parent.
_SCORE_PROPAGATION_FACTOR = 0.5
# Score multipliers for paragraphs next to a title and for containers with a content-like name.
_TITLE_BONUS, _NAMED_BONUS = 3, 1.5
# Weight per hint when the element contains: no landmark, an article or a title, both or ``main``.
_BOILERPLATE_WEIGHTS = {
    BoilerplateHint.NONE: (1, 1, 1),
    BoilerplateHint.TOPIC: (0.3, 1, 1),
    BoilerplateHint.LAYOUT: (0.1, 0.5, 1),
    BoilerplateHint.INSERT: (0.01, 0.1, 1),
    BoilerplateHint.COMMENTS: (0.001, 0.001, 0.1),
}
# Score that boilerplate without a landmark needs, after all penalties, to beat an empty result.
_MIN_SUSPECT_SCORE = 5
_ARTICLE_STRUCTURE = HEADINGS | TABLE_PARTS | GROUPS | {"pre", "section"}
_LINK_BOX_EXEMPT_TAGS = PARAGRAPHS | TABLE_PARTS


class ScoredPage:
    """A parsed page with per-element ``scores``; ``template_paths`` identifies its host's template."""

    def __init__(self, html: str, template_paths: Collection[int] = ()) -> None:
        outline = Outline(html)
        self.elements = outline.elements
        self.blocks = outline.blocks
        self._template = template_paths
        self._prose = dict.fromkeys(self.elements, 0)
        for block in self.blocks:
            self._prose[block.element] += block.prose
        self._bodies = {block.element for block in self.blocks if _is_body(block)}
        links = (block for block in self.blocks if not block.prose)
        self._answerable = {
            block.element for block in links if is_reply_prompt(block.text)
        }
        self.scores = self._prose.copy()
        self._structured = set()
        self._landmarks = dict.fromkeys(self.elements, 0)
        for element in reversed(self.elements[1:]):
            self._pass_up(element, element.parent)

    def best_container(self) -> Element:
        """Return the container with the highest adjusted score, or its enclosing article."""
        best = max(self._merits(), key=lambda entry: entry[1])[0]
        for ancestor in best.lineage():
            if ancestor.is_article:
                return ancestor
            if ancestor.is_furniture:
                break
        while (
            best.tag == "section"
            and not best.is_furniture
            and _has_content_marker(best.parent)
        ):
            best = best.parent
        return best

    def text_within(self, container: Element) -> str:
        """Extract the text of a container and any with the same ``place``, excluding boilerplate.

        Includes a sibling title and, if the container is the body or a part of an article, the rest
        of that article. A comment thread after the text is dropped even if it is unnamed. Other
        unnamed elements are dropped only if the container has no content marker: plain containers
        in the host's template, and trailing link-only elements. Outside a landmark, leading
        link-only elements are dropped too.
        """
        parts = self._other_parts(container)
        blocks = self._blocks_within(container, parts)
        if blocks and (surrounding := self._blocks_around(container, parts)):
            last, blocks = blocks[-1], sorted({*blocks, *surrounding})
            while blocks[-1] is not last and blocks[-1].element.tag in HEADINGS:
                blocks.pop()
        return "\n".join(block.text for block in self._without_thread(blocks))

    def _other_parts(self, container: Element) -> set[Element]:
        """Find the siblings that continue the container or one of its enclosing sections."""
        part_by_parent = {}
        for node in takewhile(lambda node: not node.is_furniture, container.lineage()):
            if node.is_section or node.is_article and node is container:
                part_by_parent[node.parent] = node
            if node.is_article or node.is_main:
                break
        siblings = (
            node
            for node in self.elements
            if part_by_parent.get(node.parent, node) is not node
        )
        return {
            node
            for node in siblings
            if self._carries_on(node, part_by_parent[node.parent])
        }

    def _carries_on(self, sibling: Element, part: Element) -> bool:
        """Return whether ``sibling`` continues the same article as ``part``.

        Parts have similar headings, whereas a teaser's is a link and a comment's is lower-level.
        """
        if (
            sibling.is_furniture
            or sibling.place in self._template
            or sibling not in self._bodies
        ):
            return False
        if part.is_article:
            return sibling.path == part.path and sibling.heading == part.heading
        if not (sibling.is_section and sibling.heading):
            return False
        if part.has_title and _strip_id(sibling) != _strip_id(part):
            return False
        heading_level = max(part.heading.tag, "h2") if part.heading else "h2"
        is_peer = sibling.heading.tag <= heading_level and not sibling.heading.is_link
        return is_peer or sibling.heading == part.heading

    def _without_thread(self, blocks: list[Block]) -> list[Block]:
        """Drop a comment thread and its heading, unless the body text starts inside the thread."""
        thread = self._thread()
        if (
            not thread
            or next(filter(_is_body, blocks), self.blocks[0]).element in thread
        ):
            return blocks

        def should_keep(block: Block, next_block: Block | None) -> bool:
            is_thread_heading = (
                block.element.tag in HEADINGS
                and next_block
                and next_block.element in thread
            )
            return not (is_thread_heading or block.element in thread)

        return [
            block
            for block, next_block in zip_longest(blocks, blocks[1:])
            if should_keep(block, next_block)
        ]

    def _thread(self) -> set[Element]:
        """Find comments (repeated elements with prose and a reply link) and their descendants."""
        comments = {
            node
            for node in self._answerable
            if node in self._bodies and not (node.tag in TABLE_PARTS or node.has_title)
        }
        if not comments:
            return set()
        selector_counts = Counter(node.step for node in comments)
        thread = set()
        for element in self.elements:
            if (
                element.parent in thread
                or element in comments
                and selector_counts[element.step] > 1
            ):
                thread.add(element)
        return thread

    def _blocks_within(self, container: Element, parts: set[Element]) -> list[Block]:
        is_marked = _has_content_marker(container)
        subtree_roots = {}
        for element in self.elements:
            is_title = element.tag == "h1" and element.parent is container.parent
            is_part = element.place == container.place or element in parts
            if is_part or is_title and not container.has_title:
                subtree_roots[element] = None
            elif element.parent in subtree_roots and not self._is_left_out(
                element, is_marked
            ):
                subtree_roots[element] = subtree_roots[element.parent] or element

        def count_leading_links(blocks: Iterable[Block]) -> int:
            return sum(
                1
                for _ in takewhile(
                    self._is_links, (subtree_roots[block.element] for block in blocks)
                )
            )

        blocks = [block for block in self.blocks if block.element in subtree_roots]
        if not container.in_landmark:
            del blocks[: count_leading_links(blocks)]
        end = len(blocks) - count_leading_links(reversed(blocks))
        if end and not is_marked and not _is_lead_in(blocks[end - 1]):
            del blocks[end:]
        return blocks

    def _blocks_around(self, container: Element, parts: set[Element]) -> list[Block]:
        """Return blocks under a higher-level heading than the container's, within marked content.

        Comments never appear between a title and its body, so all prose there is kept. They can
        follow the body, so only paragraphs, lists, tables and further sections are kept after it.
        """
        ancestors = _find_enclosing_containers(
            container, {part.parent for part in parts}
        )
        if not ancestors:
            return []
        subtree_roots = self._boxes_in(set(ancestors))
        blocks = [block for block in self.blocks if block.element in subtree_roots]
        headings = [block.element for block in blocks if block.element.tag in HEADINGS]
        heading_level = min(
            (node.tag for node in headings if subtree_roots[node] is container),
            default="h7",
        )
        higher_headings = (
            node
            for node in headings
            if node.start < container.start and node.tag < heading_level
        )
        titles = [
            node
            for node in higher_headings
            if node.tag == "h1" or subtree_roots[node] is node
        ]
        if not titles:
            return []
        title = min(reversed(titles), key=lambda node: node.tag)
        title_scope = set(ancestors[: ancestors.index(subtree_roots[title].parent) + 1])
        section_paths = {
            node.path for node in (container, *title_scope) if node.is_section
        }

        def is_article_block(block: Block) -> bool:
            root = subtree_roots[block.element]
            if block.number < container.start:
                return block.number >= title.start
            if not root:
                return block.element in title_scope
            is_continuation = (
                not root.is_container
                or root.tag in TABLE_PARTS
                or root.path in section_paths
            )
            return (
                is_continuation
                and root.parent in title_scope
                and root.place != container.place
            )

        return list(filter(is_article_block, blocks))

    def _boxes_in(self, ancestors: set[Element]) -> dict[Element, Element | None]:
        """Map each candidate content element to its subtree root, a child of one of ``ancestors``."""
        subtree_roots = dict.fromkeys(ancestors)
        for element in self.elements:
            if element.parent in subtree_roots and element not in ancestors:
                if not (
                    self._is_left_out(element, is_marked=False)
                    or self._is_links(element)
                ):
                    subtree_roots[element] = subtree_roots[element.parent] or element
        return subtree_roots

    def _pass_up(self, element: Element, parent: Element) -> None:
        self._prose[parent] += self._prose[element]
        if element in self._bodies and not element.is_furniture:
            self._bodies.add(parent)
        if element in self._answerable and not self._prose[element]:
            self._answerable.add(parent)
        if not element.is_furniture:
            paragraph_weight = _TITLE_BONUS if parent.has_title else 1
            should_propagate = (
                element.is_container and element.path not in self._template
            )
            weight = (
                _SCORE_PROPAGATION_FACTOR * should_propagate
                if element.is_container
                else paragraph_weight
            )
            self.scores[parent] += self.scores[element] * weight
        if (
            element.is_main
            or element.has_title
            and (element.is_article or element.is_content)
        ):
            self._landmarks[element] = 2
        elif element.is_article or element.has_title:
            self._landmarks[element] = max(self._landmarks[element], 1)
        if self._landmarks[element]:
            self._landmarks[parent] = max(
                self._landmarks[parent], self._landmarks[element]
            )
        if element.tag in _ARTICLE_STRUCTURE or element in self._structured:
            self._structured |= {element, parent}

    def _merits(self) -> Iterable[tuple[Element, float]]:
        confidence = {None: 1.0}
        likely_boilerplate = set()
        for element in self.elements:
            is_template = element.path in self._template and not element.in_landmark
            hint = max(
                element.doubt,
                BoilerplateHint.INSERT if is_template else BoilerplateHint.NONE,
            )
            weight = _BOILERPLATE_WEIGHTS[hint][self._landmarks[element]]
            confidence[element] = confidence[element.parent] * weight
            if (
                element.parent in likely_boilerplate
                or hint >= BoilerplateHint.LAYOUT
                and weight == _BOILERPLATE_WEIGHTS[hint][0]
            ):
                likely_boilerplate.add(element)
        has_landmark = any(
            node.in_landmark and confidence[node] == 1 for node in self.elements
        )
        for element in self.elements:
            if element.is_container:
                score = self.scores[element] * confidence[element]
                if element in likely_boilerplate:
                    # A landmark elsewhere on the page is further evidence that this is boilerplate.
                    score *= (
                        confidence[element]
                        if has_landmark and not element.in_landmark
                        else 1
                    )
                    score -= _MIN_SUSPECT_SCORE
                yield element, score * (_NAMED_BONUS if element.is_content else 1)

    def _is_left_out(self, element: Element, is_marked: bool) -> bool:
        if element.is_furniture or element.doubt and self._is_links(element):
            return True
        is_plain_container = element.is_container and element not in self._structured
        return is_plain_container and not is_marked and element.path in self._template

    def _is_links(self, element: Element | None) -> bool:
        return (
            bool(element)
            and element.tag not in _LINK_BOX_EXEMPT_TAGS
            and not self._prose[element]
        )


def _find_enclosing_containers(
    container: Element, part_parents: set[Element]
) -> list[Element]:
    """Return the ancestors up to the outermost one that is content or is in ``part_parents``.

    Returns an empty list for a self-contained article.
    """
    if not part_parents and (container.is_article or container.has_title):
        return []
    ancestors = list(
        takewhile(lambda node: not node.is_furniture, container.lineage())
    )[1:]
    while ancestors and not (
        ancestors[-1].is_main
        or ancestors[-1].is_content
        or ancestors[-1] in part_parents
    ):
        ancestors.pop()
    return ancestors


def _strip_id(element: Element) -> str:
    return element.step.partition("#")[0]


def _is_body(block: Block) -> bool:
    return bool(block.prose) and block.element.tag not in HEADINGS


def _has_content_marker(element: Element) -> bool:
    return element.in_landmark or element.is_content or element.has_title


def _is_lead_in(block: Block) -> bool:
    return block.element.tag in HEADINGS or block.text.endswith(":")
