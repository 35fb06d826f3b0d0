"""Selectors, validation checks and list parsers for the ten tabs of a city page."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    exists,
    forall,
    get,
    lit,
    sha2,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from wanderlake.functions.text import drop_icon, plain_spaces
from wanderlake.functions.values import as_date, bar_fraction
from wanderlake.operators.html import Items, Page, attribute, stripped_text, text
from wanderlake.sources import schemas

# The class attribute of each tab's element on the website.
ELEMENT_CLASSES = {
    "Scores": "tab tab-ranking show",
    "Digital Nomad Guide": "tab tab-digital-nomad-guide",
    "Cost of Living": "tab editable tab-cost-of-living double-width",
    "Pros and Cons": "tab tab-pros-cons",
    "Reviews": "tab tab-reviews",
    "Weather": "tab tab-weather",
    "Photos": "tab tab-photos",
    "Near": "tab tab-near",
    "Next": "tab tab-next",
    "Similar": "tab tab-similar",
}

# Weather metrics whose cells hold a temperature and a label, or a label above a value.
TEMPERATURE_METRICS = ("Feels", "Real")
LABELLED_METRICS = ("Humidity", "Rain", "Cloud", "Air quality", "Sun")

_SCORE_BAR_SELECTOR = ".value div div.filling"
_REVIEW = "div.review[itemprop=review]"
_REVIEW_DATE = "meta[itemprop=datePublished]"
_TEMPERATURE = "span.metric"
_TEMPERATURE_LABEL = "span[class=]"

# A tab's validity flag and its extracted lists, keyed by city record column.
Content = tuple[Column, Mapping[str, Items]]


@dataclass(frozen=True)
class Tab:
    """A tab name and a parser that extracts its `Content`, given a page and the tab's selector."""

    name: str
    content: Callable[[Page, str], Content]

    @property
    def key(self) -> str:
        """The normalized tab label, matching the output of `tab_key`."""
        return "".join(word.capitalize() for word in self.name.split())


def tab_selector(name: str) -> str:
    """Return the selector for the named tab's element."""
    return f"div.tab-scroller-container div.tab-scroller div[class={ELEMENT_CLASSES[name]}]"


def has_undated_review(page: Page) -> Column:
    """Return whether any review has a missing or invalid date."""
    get_published = partial(page.value, attribute(_REVIEW_DATE, "content"))
    reviews = page.each(f"{tab_selector(REVIEWS.name)} {_REVIEW}")
    return exists(reviews, lambda review: as_date(get_published(review)).isNull())


def _struct(**fields: Column) -> Column:
    return struct(*(column.alias(name) for name, column in fields.items()))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once however often it is referenced."""
    return transform(array(value), func)[0]


def _deduplicate_by_name(rows: Column, get_name: Callable[[Column], Column]) -> Column:
    """Keep the last element for each name, comparing hashes to avoid holding all names in memory."""

    def keep_last_per_digest(sorted_entries: Column) -> Column:
        def is_last_occurrence(entry: Column, index: Column) -> Column:
            return ~entry["digest"].eqNullSafe(get(sorted_entries, index + 1)["digest"])

        return sort_array(F.filter(sorted_entries, is_last_occurrence)["row"])

    def deduplicate(nodes: Column) -> Column:
        hashes = array_distinct(transform(nodes, lambda row: xxhash64(get_name(row))))
        digests = transform(
            nodes, lambda row: _struct(digest=sha2(get_name(row), 256), row=row)
        )
        all_unique = F.size(hashes) == F.size(nodes)
        return when(all_unique, nodes).otherwise(
            _evaluate_once(sort_array(digests), keep_last_per_digest)
        )

    return _evaluate_once(rows, deduplicate)


def _parse_entries(column: str, has_bars: bool, page: Page, tab: str) -> Content:
    """Parse a key-value table whose value cells hold either a labelled bar or text and a link."""

    def build_entry(key: Column, description: Column, style_or_href: Column) -> Column:
        value = bar_fraction(style_or_href) if has_bars else lit(None).cast("double")
        url = lit(None).cast("string") if has_bars else style_or_href
        return _struct(
            name=drop_icon(key), description=description, value=value, url=url
        )

    if has_bars:
        required, fields = _SCORE_BAR_SELECTOR, [
            text(".value div div"),
            attribute(_SCORE_BAR_SELECTOR, "style"),
        ]
    else:
        required, fields = ".value", [text(".value"), attribute(".value a", "href")]
    rows = page.each(f"{tab} table.details tr")
    key = text(".key")
    is_valid = forall(rows, lambda row: page.has(".key", row) & page.has(required, row))
    unique_rows = _deduplicate_by_name(
        rows, lambda row: drop_icon(page.value(key, row))
    )
    return is_valid, {column: page.items(unique_rows, [key, *fields], build_entry)}


def _parse_pros_and_cons(page: Page, tab: str) -> Content:
    sections = page.each(f"{tab} div")
    return F.size(sections) == 2, {
        column: page.items(page.each("p", get(sections, index)), [stripped_text()], lit)
        for index, column in enumerate(("pros", "cons"))
    }


def _parse_reviews(page: Page, tab: str) -> Content:
    def build_review(description: Column, published: Column) -> Column:
        return _struct(description=description, published=published)

    rows = page.each(f"{tab} {_REVIEW}")
    body_selector = "div.review-text"
    is_valid = forall(
        rows, lambda row: page.has(body_selector, row) & page.has(_REVIEW_DATE, row)
    )
    fields = [text(body_selector), attribute(_REVIEW_DATE, "content")]
    return is_valid, {"reviews": page.items(rows, fields, build_review)}


def _parse_weather(page: Page, tab: str) -> Content:
    """Parse the climate table, which has months in its first row and metrics in its first column."""

    def skip_first(nodes: Column) -> Column:
        return F.filter(nodes, lambda _, index: index > 0)

    def get_metric_name(row: Column) -> Column:
        return page.value(text("td"), row)

    def is_valid_row(row: Column) -> Column:
        def has_temperature(cell: Column) -> Column:
            return page.has(_TEMPERATURE, cell) & page.has(_TEMPERATURE_LABEL, cell)

        cells = skip_first(page.each("td", row))
        is_complete = when(
            get_metric_name(row).isin(*TEMPERATURE_METRICS),
            forall(cells, has_temperature),
        )
        is_complete = is_complete.otherwise(
            forall(cells, lambda cell: page.has("span", cell))
        )
        return page.count("td", row).between(1, page.count("td", header)) & is_complete

    def estimate_row_size(row: Column) -> Column:
        def estimate_cell_size(cell: Column, index: Column) -> Column:
            header_cell = page.nth("td", header, index)
            return 2 * page.size([text()], cell) + page.size([text()], header_cell)

        sizes = transform(page.each("td", row), estimate_cell_size)
        return aggregate(sizes, lit(0).cast("bigint"), lambda acc, size: acc + size)

    def parse_month(metric: Column, cell: Column, index: Column) -> Column:
        def extract_field(selector: str, child_index: int) -> Column:
            temperature = page.value(stripped_text(selector), cell)
            child_text = page.value(
                text(), page.child(page.first("span", cell), child_index)
            )
            field = when(metric.isin(*TEMPERATURE_METRICS), temperature)
            return field.when(metric.isin(*LABELLED_METRICS), child_text)

        return _struct(
            month=page.value(text(), page.nth("td", header, index + 1)),
            value=extract_field(_TEMPERATURE, 2).otherwise(
                page.value(text("span"), cell)
            ),
            description=extract_field(_TEMPERATURE_LABEL, 0),
        )

    def parse_row(row: Column, is_in_part: Callable[[Column], Column]) -> Column:
        def build_metric(metric: Column) -> Column:
            cells = skip_first(page.each("td", row))
            months = transform(
                cells, lambda c, i: when(is_in_part(c), parse_month(metric, c, i))
            )
            return _struct(name=metric, months=months)

        return _evaluate_once(get_metric_name(row), build_metric)

    header = page.first(f"{tab} table.climate tr")
    rows = skip_first(page.each(f"{tab} table.climate tr"))
    metrics = Items(
        _deduplicate_by_name(rows, get_metric_name),
        estimate_row_size,
        parse_row,
        is_divisible=True,
    )
    return header.isNotNull() & forall(rows, is_valid_row), {"weather": metrics}


def _parse_photos(page: Page, tab: str) -> Content:
    images = page.each(f"{tab} img.lazyload")
    source = attribute("", "data-src")
    is_valid = forall(images, lambda image: page.value(source, image).isNotNull())
    return is_valid, {"photos": page.items(images, [source], lit)}


def _parse_city_grid(column: str, page: Page, tab: str) -> Content:
    cities = page.each(f"{tab} div[class=details grid show] li[data-type=city]")
    name = text("div.text h3 a")
    is_valid = forall(cities, lambda city: page.has(name.selector, city))
    return is_valid, {column: page.items(cities, [name], plain_spaces)}


SCORES = Tab(
    schemas.SCORES, partial(_parse_entries, schemas.ENTRY_LISTS[schemas.SCORES], True)
)
GUIDE = Tab(
    schemas.GUIDE, partial(_parse_entries, schemas.ENTRY_LISTS[schemas.GUIDE], False)
)
COSTS = Tab(
    schemas.COSTS, partial(_parse_entries, schemas.ENTRY_LISTS[schemas.COSTS], False)
)
PROS_AND_CONS = Tab("Pros and Cons", _parse_pros_and_cons)
REVIEWS = Tab("Reviews", _parse_reviews)
WEATHER = Tab(schemas.WEATHER, _parse_weather)
PHOTOS = Tab("Photos", _parse_photos)
NEAR = Tab("Near", partial(_parse_city_grid, schemas.LINK_LISTS[schemas.NEAR]))
NEXT = Tab("Next", partial(_parse_city_grid, schemas.LINK_LISTS[schemas.NEXT]))
SIMILAR = Tab("Similar", partial(_parse_city_grid, schemas.LINK_LISTS[schemas.SIMILAR]))

ALL = (
    SCORES,
    GUIDE,
    COSTS,
    PROS_AND_CONS,
    REVIEWS,
    WEATHER,
    PHOTOS,
    NEAR,
    NEXT,
    SIMILAR,
)
