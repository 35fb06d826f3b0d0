"""Main text extraction from web pages using composite text density (Sun, Song and Liao, 2011).

Content has many characters per tag and few links. Each element gets a density score that rewards
both, and a density sum over its children. The subtree with the highest sum is the main content. The
minimum density on its path to the body is the threshold for additional content: each element that
meets it, along with all its ancestors, contributes its own highest-sum subtree.

Density cannot distinguish a long comment or notice from an article, so elements whose labels or
headings mark them as boilerplate count towards densities but are never selected. If the selected
subtree is marked up as an article, the selection uses that element's boundaries.
"""

import math
import re
from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from wanderlake.functions.outline import TagCache
from wanderlake.llm.page_tree import CONTAINERS, HEADINGS, Element, parse_page

# A list or container is a menu if it has multiple links and at least this fraction of link text.
_MENU_LINK_DENSITY = 0.8
_MENUS = CONTAINERS | {"ol", "ul"}

# English headings that introduce comment sections and related-content links.
_BOILERPLATE_HEADING = re.compile(
    r"(?:\d[\d,.]* |no |reader |user )?comments(?: ?\(\d[\d,.]*\))?|(?:1|one) comment"
    r"|(?:leave|add|post) a (?:comment|reply)"
    r"|(?:related|recent|popular|more) (?:articles|posts|stories)|you (?:may|might) also like"
)
_SUBHEADINGS = HEADINGS - {"h1"}


@dataclass(slots=True)
class ElementCounts:
    """Character and tag counts under an element, in total and for links only."""

    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a `text` column with the main text of each row's `html`, without a shuffle.

    Character references are decoded, blocks are joined in document order, and whitespace is
    collapsed to single spaces. Pages are parsed in full, in linear time regardless of nesting.
    Ties in density sum go to the first element, and duplicate rows get the same text. Null, empty
    and boilerplate-only pages produce an empty string. Invalid UTF-8 is replaced. Other columns
    may be null, and empty input returns no rows.
    """

    @arrow_udf("string")
    def extract_batch(contents: pa.Array) -> pa.Array:
        tag_cache = TagCache()
        htmls = (
            (content.as_py() or b"").decode(errors="replace") for content in contents
        )
        return pa.array((main_text(html, tag_cache) for html in htmls), pa.string())

    return pages.withColumn("text", extract_batch(col("html").cast("binary")))


def composite_density(stats: ElementCounts, page: ElementCounts) -> float:
    """Return characters per tag, scaled by a log factor that favours low link density."""
    if not stats.chars:
        return 0.0
    tags = max(stats.tags, 1)
    link_chars = max(stats.link_chars, 1)
    link_tags = max(stats.link_tags, 1)
    link_penalty = stats.chars / max(stats.chars - stats.link_chars, 1) * link_chars
    base = math.log(link_penalty + page.link_chars / page.chars * stats.chars + math.e)
    return (
        stats.chars / tags * math.log(stats.chars / link_chars * tags / link_tags, base)
    )


def main_text(html: str, tag_cache: TagCache) -> str:
    """Extract the main text of a single page."""
    elements, texts = parse_page(html, tag_cache)
    counts, direct_counts = _compute_counts(elements, texts)
    densities = [composite_density(stats, counts[0]) for stats in counts]
    is_boilerplate = _flag_boilerplate(
        elements, counts, _find_boilerplate_by_heading(elements, texts)
    )

    # Direct text counts as an extra child. `best` tracks the highest-sum element in each subtree.
    density_sums = [composite_density(stats, counts[0]) for stats in direct_counts]
    best = list(elements)
    for element in reversed(elements):
        index = element.number
        if density_sums[index] >= density_sums[best[index].number]:
            best[index] = element
        if index and not is_boilerplate[index]:
            parent_index = element.parent.number
            density_sums[parent_index] += densities[index]
            parent_best = best[parent_index]
            if (
                parent_best is element.parent
                or density_sums[best[index].number] >= density_sums[parent_best.number]
            ):
                best[parent_index] = best[index]

    selected = _select_content_subtrees(
        elements, densities, best, is_boilerplate, counts
    )
    for element in elements[1:]:
        if element.parent.number in selected and not is_boilerplate[element.number]:
            selected.add(element.number)
    fragments = (text for index, text in texts if index in selected or text == " ")
    return " ".join("".join(fragments).split())


def _compute_counts(
    elements: list[Element], texts: list[tuple[int, str]]
) -> tuple[list[ElementCounts], ...]:
    """Return the subtree counts and direct-text counts for each element."""
    direct_counts = [ElementCounts() for _ in elements]
    for index, text in texts:
        n_chars = len(text.strip())
        direct_counts[index].chars += n_chars
        direct_counts[index].link_chars += n_chars * elements[index].is_linked
    counts = [ElementCounts(stats.chars, stats.link_chars) for stats in direct_counts]
    for element in reversed(elements[1:]):
        stats, parent_stats = counts[element.number], counts[element.parent.number]
        parent_stats.chars += stats.chars
        parent_stats.link_chars += stats.link_chars
        parent_stats.tags += stats.tags + 1
        parent_stats.link_tags += stats.link_tags + (
            element.name == "a" and element.is_linked
        )
    return counts, direct_counts


def _find_boilerplate_by_heading(
    elements: list[Element], texts: list[tuple[int, str]]
) -> set[Element]:
    """Find containers that start with a heading such as '12 comments' or 'Related articles'.

    A bare 'Comments' is treated as content if sibling containers have content headings at the same
    level.
    """
    fragments = defaultdict(list)
    for index, text in texts:
        block = elements[index].block
        if block.name in _SUBHEADINGS and block.number == block.parent.number + 1:
            fragments[block].append(text)
    titles = {
        heading: " ".join("".join(parts).lower().split()).rstrip(":")
        for heading, parts in fragments.items()
        if heading.parent.name in ("div", "section")
    }
    matches = {
        heading
        for heading, title in titles.items()
        if _BOILERPLATE_HEADING.fullmatch(title)
    }
    content_levels = {
        (heading.parent.parent, heading.name) for heading in titles.keys() - matches
    }
    return {
        heading.parent
        for heading in matches
        if titles[heading] != "comments"
        or (heading.parent.parent, heading.name) not in content_levels
    }


def _flag_boilerplate(
    elements: list[Element],
    counts: list[ElementCounts],
    flagged_by_heading: set[Element],
) -> list[bool]:
    """Flag menus, labelled boilerplate and `flagged_by_heading` elements, plus their descendants.

    Labels are ignored on wrappers that contain the headline and most of the page's non-link text.
    """
    has_headline = [element.name in ("h1", "main") for element in elements]
    for element in reversed(elements[1:]):
        has_headline[element.parent.number] |= has_headline[element.number]
    is_boilerplate = [False]
    n_prose_chars = counts[0].chars - counts[0].link_chars
    for element, stats in zip(elements[1:], counts[1:]):
        is_wrapper = (
            has_headline[element.number]
            and 2 * (stats.chars - stats.link_chars) > n_prose_chars
        )
        is_menu = (
            stats.link_tags > 1 and stats.link_chars >= _MENU_LINK_DENSITY * stats.chars
        )
        is_menu &= (
            element.name in _MENUS
            and 2 * (stats.chars - stats.link_chars) <= n_prose_chars
        )
        is_labelled = (
            element.is_labelled_furniture or element in flagged_by_heading
        ) and not is_wrapper
        is_boilerplate.append(
            is_boilerplate[element.parent.number] or is_menu or is_labelled
        )
    return is_boilerplate


def _select_content_subtrees(
    elements: list[Element],
    densities: list[float],
    best: list[Element],
    is_boilerplate: list[bool],
    counts: list[ElementCounts],
) -> set[int]:
    """Return the root indices of the subtrees that make up the main text."""
    # Paragraphs, lists and tables are never partially selected.
    block_roots = list(elements)
    for element in elements[1:]:
        if element.name not in CONTAINERS and element.parent.name not in CONTAINERS:
            block_roots[element.number] = block_roots[element.parent.number]
    content_root = block_roots[best[0].number]
    content_root = content_root.article or (
        content_root if content_root.name in CONTAINERS else content_root.parent
    )
    if article := content_root.article or _find_main_article(
        content_root, elements, is_boilerplate, counts
    ):
        return {article.number}

    path = [content_root]
    while path[-1].parent and path[-1].name not in ("body", "main"):
        path.append(path[-1].parent)
    threshold = min(densities[element.number] for element in path)
    selected = {content_root.number}
    dense_indices = {path[-1].number}
    for element in elements[1:]:
        index = element.number
        if element.parent.number in dense_indices and not is_boilerplate[index]:
            if densities[index] >= threshold:
                dense_indices.add(index)
                selected.add(block_roots[best[index].number].number)

    # Headlines are too short to meet the threshold. Skip linked ones, which hold the site name.
    headlines = [
        element.number
        for element in elements[
            : content_root.number + counts[content_root.number].tags + 1
        ]
        if element.name == "h1"
        if not (is_boilerplate[element.number] or counts[element.number].link_chars)
    ]
    # Prefer the headline's article if also selected, as long unlabelled comments can outscore it.
    headline_article = elements[headlines[-1]].article if headlines else None
    if headline_article and any(
        elements[index].article is headline_article for index in selected
    ):
        return {headline_article.number}
    return selected.union(headlines[-1:])


def _find_main_article(
    root: Element,
    elements: list[Element],
    is_boilerplate: list[bool],
    counts: list[ElementCounts],
) -> Element | None:
    """Return the article containing most of the subtree's non-boilerplate text, if any.

    This catches short articles, whose density sum is lower than that of the enclosing element.
    """
    n_chars, articles = counts[root.number].chars, []
    for element in elements[
        root.number + 1 : root.number + 1 + counts[root.number].tags
    ]:
        if not is_boilerplate[element.number]:
            articles += [element] if element is element.article else []
        elif not is_boilerplate[element.parent.number]:
            n_chars -= counts[element.number].chars
    return next(
        (article for article in articles if 2 * counts[article.number].chars > n_chars),
        None,
    )
