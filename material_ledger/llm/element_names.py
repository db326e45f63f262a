"""What the tag, classes, id and role of an HTML element say about its purpose.

Names are evidence and no proof. ``share-buttons`` is surely furniture, but ``social-impact`` is a
topic, and ``content-sidebar-wrap`` holds the article as well as the sidebar.
"""

from __future__ import annotations

import re
from collections.abc import Set
from enum import IntEnum
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TABLE_PARTS = frozenset("table caption thead tbody tfoot tr td th".split())

# Words in a class, id or role, by what they tell.
_CONTENT_WORDS = frozenset("article articlebody content entry main post story".split())
_COMMENT_WORDS = frozenset("comment commentlist comments disqus replies".split())
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement promo sponsored".split()
)
_WIDGET_WORDS = _ADVERT_WORDS | frozenset(
    """advertising alert consent cookie cookies gdpr newsletter notice popup related reply share
    sharing signup social sponsor subscribe""".split()
)
_LAYOUT_WORDS = frozenset(
    """banner breadcrumb breadcrumbs complementary contentinfo footer header masthead menu modal nav
    navbar navigation pager pagination sidebar toolbar topbar widget""".split()
)
# Those of them that an article may just as well be about.
_TOPIC_WORDS = frozenset(
    """advertising alert consent cookie cookies gdpr menu navigation notice related reply share
    sharing social sponsor""".split()
)
# Words that say only where or what shape something is, or what it lists.
_STRUCTURAL_WORDS = _CONTENT_WORDS | frozenset(
    """area articles bar block bottom box btn button buttons container cta form global icons info
    inner item items left links list media message outer page panel posts primary right secondary
    section site stories text this tools top wrap wrapper""".split()
)
# Before these, "ad" is Latin and no advert.
_LATIN_WORDS = frozenset(
    "absurdum hoc hominem infinitum interim libitum nauseam valorem".split()
)
# Boxes within an article, whose header or footer is their caption.
_CAPTIONED_WORDS = frozenset("accordion callout card figure table".split())
_BOILERPLATE_WORDS = _COMMENT_WORDS | _WIDGET_WORDS | _LAYOUT_WORDS
_LAYOUT_TAGS = frozenset("header form fieldset dialog menu".split())
# A class such as ``has-sidebar`` or ``tag-ads`` describes the content instead of the element.
_MODIFIER_CLASS_PREFIXES = ("has-", "has_", "with-", "no-", "is-", "tag-", "category-")

# Headings over readers' comments, in English, Dutch, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"(?:(?:\d+|no|one|all|latest|recent|your|user|reader|readers['’]?) )?"
    r"(?:comments|reacties|kommentare|commentaires|comentarios)(?: \(\d+\))?:?"
    r"|\d+ (?:comment|repl(?:y|ies)|responses?)|(?:add|leave|post) a (?:comment|reply)",
    re.IGNORECASE,
)
# The link under a reader's comment, in the same languages, and those that stand next to it.
_REPLY_WORDS = frozenset("reply beantwoorden antworten répondre responder".split())
_REACTION_WORDS = _REPLY_WORDS | frozenset(
    "edit flag like permalink quote report share".split()
)
_LETTERS = re.compile(r"[^\W\d]+")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# The pages of a site repeat the same few start tags. Long ones hold data, and are not kept.
# Unlike an ``lru_cache``, a dictionary can be sent to the tasks along with this code.
_KEPT_TAGS, _KEPT_TAG_LENGTH = 1024, 256
_description_cache: dict[tuple[str, str], ElementDescription] = {}


class BoilerplateHint(IntEnum):
    """Why an element may be no part of the article, from the weakest reason to the strongest."""

    NONE = 0
    TOPIC = 1
    LAYOUT = 2
    INSERT = 3
    COMMENTS = 4


class ElementDescription(NamedTuple):
    """An element's ``name``, which is its sorted classes or else its id, and what it suggests."""

    name: str
    doubt: BoilerplateHint
    is_article: bool
    is_main: bool
    is_content: bool
    is_header: bool
    is_section: bool


def describe_element(
    tag: str, attributes: str, heading: str = "", subject: Set[str] = frozenset()
) -> ElementDescription:
    """Read the evidence in a start tag, and in the heading that the element opens with.

    ``subject`` holds words that its text is about, which may explain a name like ``modal-verbs``.
    """
    doubt = BoilerplateHint.LAYOUT if tag in _LAYOUT_TAGS else BoilerplateHint.NONE
    if is_comments_heading(heading):
        doubt = BoilerplateHint.COMMENTS
    is_article = tag == "article"
    is_main = tag == "main"
    is_section = tag == "section"
    if not attributes:
        is_content = is_article or is_main
        return ElementDescription(
            "", doubt, is_article, is_main, is_content, tag == "header", is_section
        )
    values = _by_name(attributes)
    classes = values.get("class", "").split()
    classes = sorted(
        name for name in classes if not name.startswith(_MODIFIER_CLASS_PREFIXES)
    )
    anchor, role, itemprop = (
        values.get(name, "") for name in ("id", "role", "itemprop")
    )

    doubts = [
        _classify_boilerplate(tag, split_words(name), subject)
        for name in (*classes, role, itemprop)
    ]
    hidden = BoilerplateHint.INSERT if _is_hidden(values) else BoilerplateHint.NONE
    is_section |= "section" in classes
    if not _is_anchor(
        tag, split_words(anchor), split_words(heading) if is_section else None
    ):
        doubts.append(_classify_boilerplate(tag, split_words(anchor), subject))
    doubt = max(doubt, hidden, *doubts)
    words = split_words(" ".join([tag, *classes, anchor, role, itemprop]))
    return ElementDescription(
        "." + ".".join(classes) if classes else anchor and f"#{anchor}",
        doubt,
        is_article or itemprop == "articleBody",
        is_main or role == "main",
        doubt <= BoilerplateHint.TOPIC and bool(words & _CONTENT_WORDS),
        doubt == BoilerplateHint.LAYOUT and "header" in words,
        is_section,
    )


def describe_tag(tag: str, attributes: str) -> ElementDescription:
    """What a start tag says by itself; one that was seen lately is not read again."""
    if known := _description_cache.get((tag, attributes)):
        return known
    description = describe_element(tag, attributes)
    if len(attributes) <= _KEPT_TAG_LENGTH:
        if len(_description_cache) >= _KEPT_TAGS:
            _description_cache.clear()
        _description_cache[tag, attributes] = description
    return description


def is_comments_heading(heading: str) -> bool:
    """Whether a heading says no more than that readers' comments follow."""
    return bool(heading and _COMMENTS_HEADING.fullmatch(heading))


def is_reply_prompt(links: str) -> bool:
    """Whether a line of links only offers to reply, or to react in other ways as well."""
    words = set(_LETTERS.findall(links.lower()))
    return words <= _REACTION_WORDS and bool(words & _REPLY_WORDS)


def is_unwanted_phrase(attributes: str) -> bool:
    """Whether an inline element is hidden or an advert; a ``comment`` in code is content."""
    lowered = attributes.lower()
    if not ("class" in lowered or "style" in lowered or "hidden" in lowered):
        return False
    values = _by_name(attributes)
    return _is_hidden(values) or bool(
        split_words(values.get("class", "")) & _ADVERT_WORDS
    )


def split_words(name: str) -> set[str]:
    """The words of a name or a line, in lower case; ``camelCase`` counts as two."""
    return set(map(str.lower, _WORD.findall(name)))


def _classify_boilerplate(
    tag: str, words: set[str], subject: Set[str]
) -> BoilerplateHint:
    if tag in HEADINGS or tag in TABLE_PARTS or words & _CAPTIONED_WORDS:
        words = words - {"header", "footer"}
    if words & _LATIN_WORDS:
        words = words - {"ad"}
    telling = words & _BOILERPLATE_WORDS
    if not telling:
        return BoilerplateHint.NONE
    # An insert says its own name, as in "Subscribe now", but a part of the layout does not.
    is_subject = telling <= _LAYOUT_WORDS and words - _STRUCTURAL_WORDS <= subject
    if (is_subject or telling <= _TOPIC_WORDS) and words - telling - _STRUCTURAL_WORDS:
        return BoilerplateHint.TOPIC
    if telling & _COMMENT_WORDS:
        return BoilerplateHint.COMMENTS
    return BoilerplateHint.INSERT if telling & _WIDGET_WORDS else BoilerplateHint.LAYOUT


def _is_anchor(tag: str, words: set[str], heading: set[str] | None) -> bool:
    """The id of a heading or a section is mostly an anchor, made from the heading's own words."""
    is_plain = (
        words <= _BOILERPLATE_WORDS | _STRUCTURAL_WORDS and not words <= _TOPIC_WORDS
    )
    is_anchor = words == heading or tag == "section" and not words & _COMMENT_WORDS
    return tag in HEADINGS or is_anchor and not is_plain


def _by_name(attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }


def _is_hidden(values: dict[str, str]) -> bool:
    return "hidden" in values or bool(_HIDDEN_STYLE.search(values.get("style", "")))
