"""Parse HTML into a browser-like tree of visible elements, with flags derived from the markup."""

import re
from collections import Counter
from dataclasses import dataclass
from typing import Self

from pyspark import cloudpickle

from wanderlake.functions import outline

cloudpickle.register_pickle_by_value(outline)


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML elements grouped by role. All others, including unknown elements, are treated as inline.
CONTAINERS = _name_set(
    "article aside body center dialog div footer form header html main nav section td"
)
HEADINGS = _name_set("h1 h2 h3 h4 h5 h6")
_TEXT_BLOCKS = _name_set(
    """address blockquote caption dd details dl dt fieldset figcaption figure hgroup hr li menu ol p
    pre summary table tbody tfoot th thead tr ul"""
)
BLOCKS = CONTAINERS | HEADINGS | _TEXT_BLOCKS
_IGNORED_ELEMENTS = _name_set(
    "audio button canvas head iframe noscript object select svg template textarea title video"
)

# Open blocks that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}

# Tag names, roles and class/id tokens that mark an element as boilerplate.
_BOILERPLATE_LABELS = _name_set(
    """ad ads advert adverts advertisement advertising promo sponsor sponsored
    aside complementary sidebar related share sharing social
    banner masthead footer contentinfo
    breadcrumb breadcrumbs menu nav navbar navigation pagination
    comment comments replies
    consent cookie cookies dialog modal notice popup
    form newsletter signup subscribe"""
)
# Classes such as 'has-sidebar' or 'tag-social' describe content and do not indicate boilerplate.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S*")
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_CONTENT_LABELS = _name_set("article entry post story")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with its enclosing `block` and `article`, which may be the element itself."""

    number: int
    name: str
    parent: Self | None = None
    block: Self | None = None
    article: Self | None = None
    is_unread: bool = False
    is_linked: bool = False
    is_labelled_furniture: bool = False


def parse_page(
    html: str, tag_cache: outline.TagCache
) -> tuple[list[Element], list[tuple[int, str]]]:
    """Return the elements in document order, root first, and (element number, text) pairs.

    A space is emitted for the root element at every block boundary and line break.
    """
    current = Element(0, "html")
    current.block, elements, texts, open_counts = current, [current], [], Counter()

    def close_element(name: str) -> None:
        nonlocal current
        while open_counts[name]:
            closed_name, current = current.name, current.parent
            open_counts[closed_name] -= 1
            if closed_name in BLOCKS:
                texts.append((0, " "))
            if closed_name == name:
                break

    for markup, text in zip(*outline.pieces(html)):
        effect, name, attributes = tag_cache[markup]
        if name in BLOCKS or name == "br":
            texts.append((0, " "))
        if effect == outline.CLOSES:
            close_element(
                current.block.name if {name, current.block.name} <= HEADINGS else name
            )
        elif effect != outline.IGNORED and name not in outline.CODE_ELEMENTS:
            for implied_end_tag in ("head", "p") if name in BLOCKS else {name} & {"a"}:
                close_element(implied_end_tag)
            while current.block.name in _IMPLIED_END_TAGS.get(name, ()):
                close_element(current.block.name)
            element = _build_element(len(elements), name, attributes, current)
            if not element.is_unread:
                elements.append(element)
            if effect == outline.OPENS:
                current = element
                open_counts[name] += 1
        if text and not current.is_unread:
            texts.append((current.number, text))
    return elements, texts


def _build_element(
    number: int, name: str, attributes: dict[str, str], parent: Element
) -> Element:
    element = Element(number, name, parent)
    tokens = {name}
    element.block = element if name in BLOCKS else parent.block
    is_article = "article" in (name, attributes.get("role"))
    element.article = parent.article or (element if is_article else None)
    element.is_unread = parent.is_unread or name in _IGNORED_ELEMENTS
    element.is_linked = parent.is_linked or (name == "a" and "href" in attributes)
    if attributes:
        style = attributes.get("style", "")
        element.is_unread |= "hidden" in attributes or bool(_HIDDEN_STYLE.search(style))
    if attributes and name in BLOCKS and name not in HEADINGS:
        labels = " ".join(
            attributes.get(key, "") for key in ("class", "id", "role", "itemprop")
        )
        tokens.update(
            token.lower() for token in _WORD.findall(_MODIFIER_CLASS.sub("", labels))
        )
    is_page_header = (
        "header" in tokens and not parent.article and tokens.isdisjoint(_CONTENT_LABELS)
    )
    is_boilerplate = is_page_header or not tokens.isdisjoint(_BOILERPLATE_LABELS)
    element.is_labelled_furniture = is_boilerplate and name not in (
        "html",
        "body",
        "main",
    )
    return element
