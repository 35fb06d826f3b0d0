"""Test pages whose unclosed tags nest and duplicate content, and pages that crash the parser.

All of these pages are synthetic and deliberately malformed.
"""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tests import test_extraction as whole_pages
from tests.page_model import read_page, expected_records
from tests.sample_pages import GOLDEN_PAGE
from tests.store_model import StoreModel, snapshot_store
from tests.support import (
    assert_same_rows,
    june,
    collect_tuples,
    write_table,
    write_tables,
)
from wanderlake.functions import outline
from wanderlake.operators import html, pages
from wanderlake.operators.lookups import Lookups
from wanderlake.plans import extraction
from wanderlake.plans.load import load_pages
from wanderlake.sources.landed import read_landed
from wanderlake.sources.store import Store
from wanderlake.streaming.pages import ingest_landed_pages

REVIEW = '<div class="review" itemprop="review">'


def make_fetched_pages(*html_docs: str) -> list[dict]:
    return [
        {
            "page_id": n,
            "url": "/",
            "html": text,
            "status_code": 200,
            "fetched_at": june(1),
        }
        for n, text in enumerate(html_docs)
    ]


@pytest.fixture
def tiny_parts(monkeypatch):
    monkeypatch.setattr(html, "CHARS_PER_PART", 1)
    pages._get_page_reader.cache_clear()
    yield
    pages._get_page_reader.cache_clear()


def test_splitting_page_preserves_extraction_and_load_results(
    spark, tmp_path, tiny_parts
):
    def repeat_markup(template: str) -> str:
        return "".join(template.format(n) for n in range(60))

    replacements = {
        "<p> Mild": repeat_markup("<p>pro {}"),
        "<a>Chat</a></h2>": "<a>Chat</a></h2>"
        + repeat_markup("<h2 class=li><a>tab {}"),
        "month</td></tr>": "month</td></tr>"
        + repeat_markup("<tr><td class=key>k {}<td class=value>v"),
        REVIEW: repeat_markup(REVIEW),
        "<td>Feb</td>": repeat_markup("<td>month {}"),
        "<td><span>140</span></td>": repeat_markup("<td><span>{}"),
    }
    nested_html = GOLDEN_PAGE
    for old, new in replacements.items():
        nested_html = nested_html.replace(old, new)
    data_dir = write_tables(
        tmp_path, city_pages=make_fetched_pages(nested_html, GOLDEN_PAGE) * 2
    )
    landed_df = read_landed(spark, data_dir, "city_pages")
    assert pages.parse_pages(landed_df).agg(F.max("part")).first()[0] > 5

    for (
        name
    ) in "tab_index guide_and_costs pros_and_cons weather assembled_records".split():
        getattr(whole_pages, f"test_{name}")(spark, data_dir)
    model = StoreModel(data_dir).load(expected_records(data_dir))
    store = load_pages(
        Store.open(spark, data_dir), landed_df, Lookups.empty(spark), "all", june(30)
    )
    assert snapshot_store(store) == model.tables and store.read("reviews").count() == 60


def test_extracts_all_pros_from_thousands_of_unclosed_tags(spark, tmp_path):
    pro_text = "The harbour is lovely in every season here"
    page = GOLDEN_PAGE.replace("<p> Mild winters </p>", f"<p>{pro_text}" * 2_000)
    data_dir = write_tables(tmp_path, city_pages=make_fetched_pages(page))
    pros_cons_df = extraction.extract_pros_cons(spark, data_dir)
    expected = expr(f"repeat('{pro_text}', 2001 - position) || 'Parks & trails'")
    counts_df = pros_cons_df.groupBy("type", col("description") == expected).count()
    assert_same_rows(counts_df, [("P", True, 2_001), ("C", False, 1)])


def test_oversized_date_in_nested_reviews_is_rejected_without_failing_load(
    spark, tmp_path
):
    page = GOLDEN_PAGE.replace(REVIEW, REVIEW * 22_000).replace(
        "2021-07-05", "9" * 100_000
    )
    data_dir = write_tables(tmp_path)
    write_table(
        tmp_path / "in/0.parquet", "city_pages", make_fetched_pages(page, GOLDEN_PAGE)
    )
    for _ in ("start", "restart"):
        ingest_landed_pages(spark, str(tmp_path / "in"), data_dir, Lookups.empty(spark))
    store = Store.open(spark, data_dir)
    assert_same_rows(
        store.read("rejected_pages").drop("batch_id"), [(0, "Reviews", "bad_date")]
    )
    assert_same_rows(store.read("page_counts").drop("batch_id"), [(2, 2, 0, 0)])
    assert (store.read("reviews").count(), store.read("rejected_reviews").count()) == (
        1,
        22_000,
    )


def test_extracts_all_unclosed_tiles_sharing_one_long_link(spark, tmp_path):
    page = "<li data-type=city data-slug=a>" * 22_000 + f"<a href='/{'a' * 100_000}'>"
    listing = {"listing_id": 1, "url": "/", "html": page, "fetched_at": june(1)}
    tiles_df = extraction.extract_listing_tiles(
        spark, write_tables(tmp_path, listing_pages=[listing])
    )
    summary_df = tiles_df.selectExpr(
        "count(DISTINCT position)", "min(octet_length(href))"
    )
    assert collect_tuples(summary_df) == [(22_000, 100_001)]


def test_parser_failure_routes_page_to_dead_letter_table(spark, tmp_path, monkeypatch):
    original_outline = outline.outline

    def failing_outline(page, known):
        if "Fragile" in page:
            raise MemoryError("made-up failure")
        return original_outline(page, known)

    city_pages = make_fetched_pages(
        GOLDEN_PAGE, GOLDEN_PAGE.replace("Port Alder", "Fragile")
    )
    data_dir = write_tables(tmp_path, city_pages=city_pages)
    lookups = Lookups.empty(spark)
    model = StoreModel(data_dir).load(map(read_page, city_pages))
    write_table(tmp_path / "in/0.parquet", "city_pages", city_pages * 2)
    with monkeypatch.context() as patch:
        patch.setattr(outline, "outline", failing_outline)
        for _ in ("start", "restart"):
            ingest_landed_pages(spark, str(tmp_path / "in"), data_dir, lookups)
        with pytest.raises(PySparkException, match="made-up failure"):
            extraction.extract_custom_section(spark, data_dir).collect()

    store = Store.open(spark, data_dir)
    assert_same_rows(
        store.read("rejected_pages").drop("batch_id"), [(1, "page", "unreadable")]
    )
    assert_same_rows(store.read("page_counts").drop("batch_id"), [(2, 1, 1, 0)])
    dead_letters_df = store.read("dead_letters")
    assert collect_tuples(dead_letters_df.select("error")) == [
        ("MemoryError('made-up failure')",)
    ]
    assert (
        snapshot_store(load_pages(store, dead_letters_df, lookups, "replay", june(30)))
        == model.tables
    )
