"""A slow, simple reference page parser built on `html.parser`, used to verify the jobs' output."""

import re
from datetime import date
from functools import cache
from html.parser import HTMLParser

from tests.support import read_rows

VOID_ELEMENTS = "area base br col embed hr img input link meta source track wbr".split()


class MissingContentError(Exception):
    """Raised when a page is missing required content."""


class Node:
    def __init__(self, tag="", attributes=()):
        self.tag, self.children = tag, []
        self.attributes = {name: value or "" for name, value in attributes}
        self.classes = self.attributes.get("class", "").split()

    def walk(self):
        for child in self.children:
            yield child
            if isinstance(child, Node):
                yield from child.walk()

    def all(self, tag=None, token=None, classes=None, **attributes):
        return [
            node
            for node in self.walk()
            if isinstance(node, Node)
            and tag in (None, node.tag)
            and (token is None or token in node.classes)
            and (classes is None or classes.split() == node.classes)
            and all(
                node.attributes.get(k.replace("_", "-")) == v
                for k, v in attributes.items()
            )
        ]

    def maybe(self, *selector, **attributes):
        return next(iter(self.all(*selector, **attributes)), None)

    def one(self, *selector, **attributes):
        return required(self.maybe(*selector, **attributes))

    def text(self, transform=str):
        return "".join(transform(node) for node in self.walk() if isinstance(node, str))

    def link(self):
        return (self.maybe("a") or Node()).attributes.get("href")


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Node()]

    def handle_starttag(self, tag, attrs):
        self.handle_startendtag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.open.append(self.open[-1].children[-1])

    def handle_startendtag(self, tag, attrs):
        self.open[-1].children.append(Node(tag, attrs))

    def handle_endtag(self, tag):
        if any(node.tag == tag for node in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            self.open[-1].children.append(data)


def parse_html(html):
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.open[0]


def required(value):
    if value is None or value is False:
        raise MissingContentError
    return value


def try_parse(parser, *args):
    try:
        return parser(*args)
    except MissingContentError:
        return None


def parse_date(text):
    match = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", text or "")
    try:
        return match and date(*map(int, match.groups()))
    except ValueError:
        return None


def _parse_bar_value(style):
    try:
        return float(re.sub("^[^:]*:", "", style or "").strip("%")) / 100
    except ValueError:
        return None


def _deduplicate_by_name(items):
    return [
        a
        for n, a in enumerate(items)
        if all(b["name"] != a["name"] for b in items[n + 1 :])
    ]


def _parse_entries(tab, with_bars):
    entries = []
    for row in tab.one("table", "details").all("tr"):
        name = re.sub("^[^ ]* ", "", row.one(token="key").text().replace("\xa0", " "))
        cell = row.one(token="value")
        entry = {
            "name": name,
            "description": cell.text(),
            "value": None,
            "url": cell.link(),
        }
        if with_bars:
            style = cell.one("div").one("div", "filling").attributes.get("style")
            entry.update(
                description=cell.one("div").one("div").text(),
                value=_parse_bar_value(style),
                url=None,
            )
        entries.append(entry)
    return _deduplicate_by_name(entries)


def _parse_pros_and_cons(tab):
    required(len(tab.all("div")) == 2)
    sections = [
        [p.text(str.strip) for p in section.all("p")] for section in tab.all("div")
    ]
    return dict(zip(("pros", "cons"), sections))


def _parse_review(node):
    published = node.one("meta", itemprop="datePublished").attributes.get("content")
    return {
        "description": node.one("div", "review-text").text(),
        "published": published,
    }


def _parse_weather_cell(metric, cell):
    if metric in ("Feels", "Real"):
        spans = cell.one("span", "metric"), cell.one("span", classes="")
        return [span.text(str.strip) for span in spans]
    if metric in ("Humidity", "Rain", "Cloud", "Air quality", "Sun"):
        texts = [
            c if isinstance(c, str) else c.text() for c in cell.one("span").children
        ]
        texts += [None] * 3
        return texts[2], texts[0]
    return cell.one("span").text(), None


def _parse_weather(tab):
    rows = [row.all("td") for row in tab.one("table", "climate").all("tr")]
    required(bool(rows) and all(0 < len(row) <= len(rows[0]) for row in rows[1:]))
    metrics = []
    for metric, *cells in rows[1:]:
        months = [
            dict(
                zip(
                    ("month", "value", "description"),
                    (header.text(), *_parse_weather_cell(metric.text(), cell)),
                )
            )
            for header, cell in zip(rows[0][1:], cells)
        ]
        metrics.append({"name": metric.text(), "months": months})
    return _deduplicate_by_name(metrics)


def _parse_photos(tab):
    return [
        required(image.attributes.get("data-src"))
        for image in tab.all("img", "lazyload")
    ]


def _parse_city_grid(tab):
    cities = tab.one("div", classes="details grid show").all("li", data_type="city")
    return [
        c.one("div", "text").one("h3").one("a").text().replace("\xa0", " ")
        for c in cities
    ]


TABS = {
    "Scores": ("tab tab-ranking show", lambda t: {"scores": _parse_entries(t, True)}),
    "Digital Nomad Guide": (
        "tab tab-digital-nomad-guide",
        lambda t: {"guide": _parse_entries(t, False)},
    ),
    "Cost of Living": (
        "tab editable tab-cost-of-living double-width",
        lambda t: {"costs": _parse_entries(t, False)},
    ),
    "Pros and Cons": ("tab tab-pros-cons", _parse_pros_and_cons),
    "Reviews": (
        "tab tab-reviews",
        lambda t: {
            "reviews": [
                _parse_review(n) for n in t.all("div", "review", itemprop="review")
            ]
        },
    ),
    "Weather": ("tab tab-weather", lambda t: {"weather": _parse_weather(t)}),
    "Photos": ("tab tab-photos", lambda t: {"photos": _parse_photos(t)}),
    "Near": ("tab tab-near", lambda t: {"near_cities": _parse_city_grid(t)}),
    "Next": ("tab tab-next", lambda t: {"next_cities": _parse_city_grid(t)}),
    "Similar": ("tab tab-similar", lambda t: {"similar_cities": _parse_city_grid(t)}),
}


def known_tab(label):
    words = [word for word in label.lower().split(" ") if word]
    return next((name for name in TABS if name.lower().split() == words), None)


def read_page(page):
    """Parse a page into a record with `rejects`; invalid pages get only metadata and `rejects`."""
    root = parse_html(page["html"])
    status = page["status_code"]

    def find_tab(name):
        scroller = root.one("div", "tab-scroller-container").one("div", "tab-scroller")
        return scroller.one("div", classes=TABS[name][0])

    def get_first_value(name):
        return find_tab(name).one("table", "details").one("td", "value").text()

    first_line = (try_parse(get_first_value, "Scores") or "").split("\n")[0]
    ranks = [int(n) for n in re.findall(r"\(Rank #([0-9]+)\)", first_line)]
    header = root.maybe(token="text")
    continent = try_parse(get_first_value, "Digital Nomad Guide")
    tab_index = try_parse(lambda: root.one("div", "tabs").one("div", "ul"))
    reject_conditions = {
        "transport_error": status is None,
        "http_error": status and status >= 400,
        "no_header": header is None,
        "no_rank": not ranks or ranks[-1] >= 2**31,
        "no_tab_index": tab_index is None,
        "no_continent": continent is None,
    }
    result = {
        "record_id": page["page_id"],
        "fetched_at": page["fetched_at"],
        "url": page["url"],
    }
    if reason := next(
        (reason for reason, applies in reject_conditions.items() if applies), None
    ):
        return result | {"rejects": [("page", reason)]}

    labels = [
        a.text(str.strip) for h2 in tab_index.all("h2", "li") if (a := h2.maybe("a"))
    ]
    result |= {
        "continent": continent,
        "city_rank": ranks[-1],
        "labels": labels,
        "rejects": [],
    }
    for column, tag in (("city", "h1"), ("country", "h2")):
        result[column] = header.one(tag).text() if header.maybe(tag) else "-"
    for name in set(map(known_tab, labels)) - {None}:
        try:
            result |= TABS[name][1](find_tab(name))
        except MissingContentError:
            result["rejects"].append((name, "broken_tab"))
    if any(not parse_date(review["published"]) for review in result.get("reviews", [])):
        result["rejects"].append(("Reviews", "bad_date"))
    return result


@cache
def pages_of(data_dir):
    return [read_page(page) for page in read_rows(data_dir, "city_pages")]


def expected_records(data_dir):
    return [page for page in pages_of(data_dir) if "city" in page]


def parse_tiles(listing):
    """Yield (position, slug, href, url) for each tile; url is None if the tile is invalid."""
    for position, tile in enumerate(
        parse_html(listing["html"]).all("li", data_type="city"), 1
    ):
        slug = tile.attributes.get("data-slug")
        href = tile.link()
        is_valid = None not in (slug, href) and not re.search(r"\{\w+\}", slug)
        yield position, slug, href, (
            f"https://cities.example{href.strip()}" if is_valid else None
        )
