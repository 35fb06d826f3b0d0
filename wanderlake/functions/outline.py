"""Parse an HTML page into a flat outline of numbered element and text nodes.

Crawled pages are not XML, so Spark's `xpath` functions cannot parse them, and finding the end of
an unclosed element requires a stack. Python only numbers and indexes the nodes; validation and
extraction run in Spark.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from html import unescape
from html.parser import HTMLParser

# HTML void elements, which have no content, and raw text elements, whose content is code.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
CODE_ELEMENTS = frozenset(("script", "style"))

OPENS, CLOSES, EMPTY, IGNORED = range(4)

OUTLINE_SCHEMA = (
    "ends array<int>, matches array<array<int>>, "
    "attributes array<string>, first_attribute array<int>, texts array<string>"
)

_MARKUP = re.compile(
    r"""(<(?: /\w++>
            | !--.*?(?:-->|\Z)
            | (?i:script(?=[\s/>]).*?(?:</script\s*>|\Z))
            | (?i:style(?=[\s/>]).*?(?:</style\s*>|\Z))
            | /?[a-zA-Z][^>=]*+(?:=(?:\s*+"[^"]*+"?|\s*+'[^']*+'?|[^\s>]*+)[^>=]*+)*+>?
            | [!?/][^>]*+>?))""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_OVERLONG_ENTITY = re.compile(r"&#\d{100,};?")

# A tag's type (OPENS, CLOSES, EMPTY or IGNORED), name and attributes.
Tag = tuple[int, str, dict[str, str]]


class _TagParser(HTMLParser):
    found: Tag = IGNORED, "", {}

    def handle_starttag(self, tag, attrs):
        values = {name: value or "" for name, value in attrs}
        self.found = (
            EMPTY if tag in VOID_ELEMENTS or tag in CODE_ELEMENTS else OPENS,
            tag,
            values,
        )

    def handle_endtag(self, tag):
        self.found = CLOSES if self.found[0] == IGNORED else EMPTY, tag, self.found[2]


class TagCache(dict):
    """Cache of the `Tag` for each markup token. Most tokens repeat, so each is parsed only once."""

    def __missing__(self, markup: str) -> Tag:
        parser = _TagParser()
        if markup[1] not in "!?":
            parser.feed(markup)
        return self.setdefault(markup, parser.found)


def pieces(html: str) -> tuple[list[str], list[str]]:
    """Split HTML into markup tokens and the decoded text that follows each one.

    An unterminated token consumes the rest of the page.
    """
    parts = _MARKUP.split(
        "<!>" + _OVERLONG_ENTITY.sub("\N{REPLACEMENT CHARACTER}", html)
    )
    return parts[1::2], [
        unescape(text) if text and "&" in text else text for text in parts[2::2]
    ]


class TagMatcher(TagCache):
    """Cache of each token's tag type, name, matching `steps` and requested `attributes`.

    A selector step is a set of pairs that a tag must have: ('', name), ('.', class) or
    (attribute, value).
    """

    def __init__(self, steps: Sequence[frozenset], attributes: Sequence[str]):
        self.steps, self.attributes = steps, attributes
        self._blanks = {key: "" for step in steps for key, _ in step}

    def __missing__(self, markup: str) -> tuple:
        tag_type, name, attrs = super().__missing__(markup)
        classes = attrs.get("class", "").split()
        properties = self._blanks | attrs | {"class": " ".join(classes), "": name}
        properties = {
            *properties.items(),
            *((".", class_name) for class_name in classes),
        }
        matched_steps = [
            index for index, step in enumerate(self.steps) if step <= properties
        ]
        values = attrs.keys() & self.attributes and [
            attrs.get(key) for key in self.attributes
        ]
        self[markup] = tag_type, name, matched_steps, values
        return self[markup]


def outline(html: str, known: TagMatcher) -> tuple:
    """Parse a page into an `OUTLINE_SCHEMA` tuple, linear in page size regardless of nesting.

    Element and text nodes are numbered in document order, with the page root as node 0. The
    descendants of node n are the nodes in `range(n + 1, ends[n])`. An unclosed element ends with
    its parent or the page, and unmatched closing tags are ignored.
    """
    tokens, tail_texts = pieces(html)
    capacity = 2 * len(tokens)
    n_nodes = 1
    open_stack = [[0]]
    open_by_name = defaultdict(list)
    ends = list(range(1, capacity + 1))
    first_attribute = [None] * capacity
    texts = [""] * capacity
    matches = [[] for _ in known.steps]
    attributes = []
    for (tag_type, name, steps, values), text in zip(
        map(known.__getitem__, tokens), tail_texts
    ):
        if tag_type == CLOSES:
            same_tag_nodes = open_by_name[name]
            while same_tag_nodes:
                innermost = open_stack.pop()
                ends[innermost.pop()] = n_nodes
                if innermost is same_tag_nodes:
                    break
        elif tag_type != IGNORED:
            for step in steps:
                matches[step].append(n_nodes)
            if values:
                first_attribute[n_nodes] = len(attributes)
                attributes += values
            if tag_type == OPENS:
                open_stack.append(same_tag_nodes := open_by_name[name])
                same_tag_nodes.append(n_nodes)
            n_nodes += 1
        if text:
            texts[n_nodes] = text
            n_nodes += 1
    for same_tag_nodes in open_stack:
        ends[same_tag_nodes.pop()] = n_nodes
    del ends[n_nodes:], first_attribute[n_nodes if attributes else 0 :], texts[n_nodes:]
    return ends, matches, attributes, first_attribute, texts
