"""Compare the HTML extraction jobs against a reference parser on the same pages."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from tests import page_model
from tests.page_model import (
    known_tab,
    pages_of,
    expected_records,
    parse_tiles,
    parse_html,
    parse_date,
)
from tests.sample_pages import GOLDEN_PAGE, EDGE_CASE_LISTINGS, EDGE_CASE_PAGES
from tests.support import (
    assert_same_rows,
    june,
    read_rows,
    run_sql,
    sample_folder,
    collect_tuples,
    write_tables,
)
from wanderlake.operators.html import attribute, extract_section, text
from wanderlake.operators.listings import extract_tile_urls
from wanderlake.operators.pages import parse_pages, to_records
from wanderlake.plans import crawl, extraction, lookups_sql
from wanderlake.sources.landed import read_landed
from wanderlake.sources.schemas import RECORD_COLUMNS


@pytest.fixture(scope="module")
def handmade(spark, tmp_path_factory) -> str:
    other_pages = [
        {"page_id": 1, "html": "<nav><li>a<li><a href=x>b</nav><nav><li>c"},
        {"page_id": 2},
    ]
    return write_tables(
        tmp_path_factory.mktemp("pages"),
        city_pages=EDGE_CASE_PAGES * 2,
        listing_pages=EDGE_CASE_LISTINGS * 2,
        pages=other_pages,
    )


@pytest.fixture(params=["sf0.01", "odd", "handmade"])
def folder(request, handmade) -> str:
    return handmade if request.param == "handmade" else sample_folder(request.param)


def items(folder: str, column: str):
    """Yield (page id, position, item) for each element of an array column in the valid pages."""
    for page in expected_records(folder):
        for position, item in enumerate(page.get(column, []), 1):
            yield page["record_id"], position, item


def test_golden_page_parses_to_expected_record(spark, tmp_path):
    page = {
        "page_id": 9,
        "html": GOLDEN_PAGE,
        "status_code": 200,
        "fetched_at": june(1),
    }
    pages_df = read_landed(
        spark, write_tables(tmp_path, city_pages=[page]), "city_pages"
    )
    assert collect_tuples(to_records(parse_pages(pages_df))) == [
        (
            *(9, june(1), "Port Alder", "Examplia", "Europe", 7),
            [
                ("Overall Score", "4.5/5 (Rank #7)", 0.9, None),
                ("Safety", "Good", 0.75, None),
                ("Food safety", "Okay", None, None),
            ],
            [("Continent", "Europe", None, "/europe")],
            [("Rent", "$1,200 / month", None, None)],
            ["Mild winters", "Parks & trails"],
            ["Steep hills"],
            [("Quiet and cheap.", "2021-07-05")],
            [
                ("Real", [("Jan", "9°C", "cold"), ("Feb", "12°C", "cool")]),
                ("Rain", [("Jan", "80mm", "wet"), ("Feb", None, "dry")]),
                ("Remote workers", [("Jan", "120", None), ("Feb", "140", None)]),
            ],
            ["/a.jpg", "/a.jpg"],
            *(["Birch Bay"], ["Birch Bay"], []),
        )
    ]


def test_records(spark, folder):
    records_df = to_records(parse_pages(read_landed(spark, folder, "city_pages")))
    actual = {row["record_id"]: row for row in records_df.toArrow().to_pylist()}
    assert sorted(actual) == sorted(
        page["record_id"] for page in expected_records(folder)
    )
    for page in expected_records(folder):
        assert actual[page["record_id"]] == {
            column: page.get(column) for column in RECORD_COLUMNS
        }


def test_headers(spark, folder):
    columns = ("record_id", "city", "country", "continent", "city_rank")
    expected = [
        tuple(page[column] for column in columns) for page in expected_records(folder)
    ]
    assert_same_rows(extraction.extract_page_headers(spark, folder), expected)


def test_tab_index(spark, folder):
    expected = [
        (
            page_id,
            position,
            label,
            (tab := known_tab(label)) and tab.title().replace(" ", ""),
        )
        for page_id, position, label in items(folder, "labels")
    ]
    assert_same_rows(extraction.extract_tab_index(spark, folder), expected)


def test_scores(spark, folder):
    expected = [
        (p, e["name"], e["description"], e["value"])
        for p, _, e in items(folder, "scores")
    ]
    assert_same_rows(extraction.extract_scores(spark, folder), expected)


def test_guide_and_costs(spark, folder):
    expected = [
        (page_id, tab, entry["name"], entry["description"], entry["url"])
        for tab, column in (
            ("Digital Nomad Guide", "guide"),
            ("Cost of Living", "costs"),
        )
        for page_id, _, entry in items(folder, column)
    ]
    assert_same_rows(extraction.extract_guide_and_costs(spark, folder), expected)


def test_pros_and_cons(spark, folder):
    expected = [
        (page_id, side, position, remark)
        for side, column in (("P", "pros"), ("C", "cons"))
        for page_id, position, remark in items(folder, column)
    ]
    assert_same_rows(extraction.extract_pros_cons(spark, folder), expected)


def test_reviews(spark, folder):
    expected = [
        (page_id, position, *review.values(), parse_date(review["published"]))
        for page_id, position, review in items(folder, "reviews")
    ]
    assert_same_rows(extraction.extract_reviews(spark, folder), expected)


def test_weather(spark, folder):
    expected = [
        (page_id, metric["name"], month_number, *month.values())
        for page_id, _, metric in items(folder, "weather")
        for month_number, month in enumerate(metric["months"], 1)
    ]
    assert_same_rows(extraction.extract_weather(spark, folder), expected)


def test_photos(spark, folder):
    assert_same_rows(extraction.extract_photos(spark, folder), items(folder, "photos"))


def test_related_cities(spark, folder):
    expected = [
        (page_id, relation_type, position, name)
        for relation_type, column in enumerate(
            ("near_cities", "next_cities", "similar_cities")
        )
        for page_id, position, name in items(folder, column)
    ]
    assert_same_rows(extraction.extract_related_cities(spark, folder), expected)


def test_custom_sections(spark, folder):
    sections = [
        ("coworking", "city_pages", ("div", "tab-coworking"), ("li", "space")),
        ("navigation", "pages", ("nav",), ("li",)),
    ]
    expected = [
        (
            name,
            page["page_id"],
            n,
            row.maybe("a") and row.one("a").text(str.strip),
            row.link(),
        )
        for name, table, container_selector, row_selector in sections
        for page in read_rows(folder, table)
        for section in parse_html(page["html"]).all(*container_selector)[:1]
        for n, row in enumerate(section.all(*row_selector), 1)
    ]
    assert_same_rows(extraction.extract_custom_section(spark, folder), expected)


def test_extract_section_returns_one_column_per_field(spark):
    html = "<table id=fares><tr data-line=7><th>Tram<td>$2</tr><tr><th>Ferry</th></tr></table>"
    pages_df = spark.createDataFrame([("a", html)], "key string, html string")
    fields = {"line number": attribute("", "data-line"), "fare": text("td")}
    fares_df = extract_section(
        pages_df, "table[id=fares]", "tr", fields, id_column="key"
    )
    assert fares_df.columns == ["key", "position", "line number", "fare"]
    assert_same_rows(fares_df, [("a", 1, "7", "$2"), ("a", 2, None, None)])


def test_quarantine_returns_rejects_and_writes_valid_pages(spark, folder, tmp_path):
    expected = [
        (page["record_id"], *r) for page in pages_of(folder) for r in page["rejects"]
    ]
    assert_same_rows(crawl.quarantine_pages(spark, folder, str(tmp_path)), expected)
    valid_df = (
        spark.read.parquet(f"{tmp_path}/pages/is_good=true")
        .select("page_id")
        .distinct()
    )
    assert_same_rows(
        valid_df, [(page["record_id"],) for page in expected_records(folder)]
    )


def test_ingest_metrics(spark, folder):
    daily_counts = defaultdict(Counter)
    for page in pages_of(folder):
        failed = "city" not in page and page["rejects"][0][1].endswith("error")
        daily_counts[page["fetched_at"].date()]["city" in page, failed] += 1
    expected = [
        (day, n.total(), n[True, False], n[False, False], n[False, True])
        for day, n in daily_counts.items()
    ]
    assert_same_rows(crawl.ingest_metrics(spark, folder), expected)


def test_tab_breakage(spark, folder):
    broken_flags = defaultdict(list)
    for page in expected_records(folder):
        for tab in set(map(known_tab, page["labels"])) - {None}:
            broken_flags[page["fetched_at"].date(), tab].append(
                (tab, "broken_tab") in page["rejects"]
            )
    expected = [
        (*key, len(b), sum(b), sum(b) / len(b)) for key, b in broken_flags.items()
    ]
    assert_same_rows(crawl.tab_breakage(spark, folder), expected)


def test_assembled_records(spark, folder):
    countries, cities = (
        {next(iter(row.values())): row for row in run_sql(folder, sql).to_pylist()}
        for sql in (lookups_sql.COUNTRY_SNAPSHOT, lookups_sql.CITY_SNAPSHOT)
    )
    array_columns = "scores guide costs weather pros cons reviews photos".split()
    array_columns += ["near_cities", "next_cities", "similar_cities"]
    expected = [
        (
            *(
                page[c]
                for c in ("record_id", "city", "country", "continent", "city_rank")
            ),
            *(
                countries.get(page["country"], {}).get(c)
                for c in ("country_iso2", "currency_code")
            ),
            *(cities.get(page["city"], {}).get(c) for c in ("iata_code", "timezone")),
            *(
                len(page[column]) if column in page else None
                for column in array_columns
            ),
        )
        for page in expected_records(folder)
    ]
    assert_same_rows(crawl.assemble_city_records(spark, folder), expected)


def test_listing_tiles(spark, folder):
    expected = [
        (listing["listing_id"], position, slug, href, url is not None)
        for listing in read_rows(folder, "listing_pages")
        for position, slug, href, url in parse_tiles(listing)
    ]
    assert_same_rows(extraction.extract_listing_tiles(spark, folder), expected)


def test_plan_detail_fetches(spark, folder):
    fetches = [
        (listing["listing_id"], position, url)
        for listing in read_rows(folder, "listing_pages")
        for position, _, _, url in parse_tiles(listing)
        if url
    ]
    expected = [("all", *row) for row in fetches] + [
        ("first_10", *r) for r in fetches if r[1] <= 10
    ]
    assert_same_rows(crawl.plan_detail_fetches(spark, folder), expected)


def test_tile_limit_returns_no_rows_if_zero_and_raises_if_negative(spark, handmade):
    listings_df = read_landed(spark, handmade, "listing_pages")
    assert extract_tile_urls(listings_df, limit=0).isEmpty()
    assert collect_tuples(
        extract_tile_urls(listings_df, "http://mirror", 1).select("url")
    ) == [("http://mirror/a",)]
    with pytest.raises(ValueError):
        extract_tile_urls(listings_df, limit=-1)


def test_recrawl_frontier(spark, folder):
    listing_counts = Counter(
        url
        for listing in read_rows(folder, "listing_pages")
        for url in {tile[-1] for tile in parse_tiles(listing)} - {None}
    )
    pages = read_rows(folder, "city_pages")
    expected = []
    for url, n_listings in listing_counts.items():
        fetches = [page for page in pages if page["url"] == url]
        success_times = [
            page["fetched_at"] for page in fetches if (page["status_code"] or 400) < 400
        ]
        if not success_times:
            reason = "never_succeeded" if fetches else "never_fetched"
            expected.append((url, reason, n_listings, len(fetches), None))
        elif max(success_times) < june(22):
            expected.append(
                (url, "stale", n_listings, len(fetches), max(success_times))
            )
    assert_same_rows(crawl.recrawl_frontier(spark, folder), expected)


def test_saved_listings_round_trip_byte_for_byte(spark, folder, tmp_path):
    pages_dir = tmp_path / "saved pages"
    actual = collect_tuples(crawl.scan_saved_pages(spark, folder, str(pages_dir)))
    expected = []
    for listing in read_rows(folder, "listing_pages"):
        if content := (listing["html"] or "").encode():
            assert (pages_dir / f"{listing['listing_id']}.html").read_bytes() == content
            digest = hashlib.sha256(content).hexdigest()
            n_tiles = len(list(parse_tiles(listing)))
            expected.append((listing["listing_id"], len(content), digest, n_tiles))
    assert_same_rows(actual, expected)
    assert len(list(pages_dir.iterdir())) == len(expected)


def test_edge_case_pages_cover_every_broken_tab_and_reject_reason(handmade):
    rejects = {reject for page in pages_of(handmade) for reject in page["rejects"]}
    assert {scope for scope, reason in rejects if reason == "broken_tab"} == set(
        page_model.TABS
    )
    assert len({reason for _, reason in rejects}) == 8


def test_long_runs_of_unclosed_elements_break_only_their_own_tab(spark, tmp_path):
    # The markup is synthetic and deliberately malformed.
    def make_corrupted_pages(fragment: str, n_repeats: int) -> list[str]:
        matches = re.finditer(
            r'class="(tab .*?|details.*?|climate)">|<div>(?=<p>)', GOLDEN_PAGE
        )
        offsets = [match.end() for match in matches]
        return [
            GOLDEN_PAGE[:offset] + fragment * n_repeats + GOLDEN_PAGE[offset:]
            for offset in offsets
        ]

    fragments = [
        "<tr><td>x",
        "<td>x",
        "<li data-type=city>x",
        "<p>x",
        "<div>x",
        "<tr><td><span>x",
    ]
    short_pages = [
        html for fragment in fragments for html in make_corrupted_pages(fragment, 12)
    ]
    long_pages = [
        html for fragment in fragments for html in make_corrupted_pages(fragment, 2_000)
    ]
    deeply_nested_page = GOLDEN_PAGE.replace("<p> Mild", "<p>x" * 30_000)
    fetched_pages = [
        {
            "page_id": n,
            "url": "/",
            "html": html,
            "status_code": 200,
            "fetched_at": june(1),
        }
        for n, html in enumerate(
            [*short_pages, *long_pages, deeply_nested_page, GOLDEN_PAGE]
        )
    ]
    # A long run of unclosed elements must produce exactly the same rejects as a short run.
    expected = [
        (page["page_id"] + id_offset, *reject)
        for page in fetched_pages[: len(short_pages)]
        for reject in page_model.read_page(page)["rejects"]
        for id_offset in (0, len(short_pages))
    ]
    rejects_df = crawl.quarantine_pages(
        spark, write_tables(tmp_path, city_pages=fetched_pages)
    )
    assert_same_rows(rejects_df, expected)
