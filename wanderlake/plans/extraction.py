"""Extract typed tables from crawled HTML. Every job deduplicates pages.

City page jobs read only valid pages, and only the tabs that are listed and pass validation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, when

from wanderlake.functions.text import tab_key
from wanderlake.functions.values import as_date
from wanderlake.operators import tabs
from wanderlake.operators.html import attribute, extract_section, stripped_text
from wanderlake.operators.listings import extract_tiles
from wanderlake.operators.lists import present, explode_tagged
from wanderlake.operators.pages import filter_valid_pages, parse_pages
from wanderlake.session import ensure_parallelism
from wanderlake.sources.landed import read_landed
from wanderlake.sources.schemas import (
    COSTS,
    ENTRY_LISTS,
    GUIDE,
    LINK_LISTS,
    PRO_CON_LISTS,
)

_PAGE_KEYS = ["page_id"]


def _parse_valid_pages(
    spark: SparkSession,
    data_dir: str,
    *selected_tabs: tabs.Tab,
    with_labels: bool = False
) -> DataFrame:
    """Return valid city pages, deduplicated after parsing to avoid shuffling the raw HTML."""
    pages = ensure_parallelism(read_landed(spark, data_dir, "city_pages"))
    return filter_valid_pages(
        parse_pages(pages, selected_tabs, with_labels)
    ).dropDuplicates([*_PAGE_KEYS, "part"])


def extract_listing_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each listing page's city tiles, flagging whether each links to a city."""
    return extract_tiles(
        ensure_parallelism(read_landed(spark, data_dir, "listing_pages"))
    ).drop("fetched_at")


def extract_page_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's city, country, continent and rank as displayed."""
    pages = _parse_valid_pages(spark, data_dir)
    return pages.select("page_id", "city", "country", "continent", "city_rank")


def extract_tab_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the labels in each page's tab index, with the matching `tab` or null if unknown."""
    labels = present(
        _parse_valid_pages(spark, data_dir, with_labels=True), _PAGE_KEYS, "labels"
    )
    key = tab_key("item")
    matched_tab = when(key.isin([tab.key for tab in tabs.ALL]), key)
    return labels.select(
        "page_id", "position", col("item").alias("label"), matched_tab.alias("tab")
    )


def extract_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's scores: the name without its icon, the label and the bar's fill ratio."""
    scores = present(
        _parse_valid_pages(spark, data_dir, tabs.SCORES), _PAGE_KEYS, "scores"
    )
    return scores.select("page_id", "item.*").drop("url")


def extract_guide_and_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's guide and cost entries as displayed, with the first link in each."""
    pages = _parse_valid_pages(spark, data_dir, tabs.GUIDE, tabs.COSTS)
    entries = explode_tagged(
        pages, _PAGE_KEYS, "tab", {tab: ENTRY_LISTS[tab] for tab in (GUIDE, COSTS)}
    )
    return entries.select("page_id", "tab", "item.name", "item.description", "item.url")


def extract_pros_cons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's pros (type 'P') and cons ('C'), numbered within each type."""
    pages = _parse_valid_pages(spark, data_dir, tabs.PROS_AND_CONS)
    return explode_tagged(pages, _PAGE_KEYS, "type", PRO_CON_LISTS).withColumnRenamed(
        "item", "description"
    )


def extract_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's reviews. `published_date` is null if `published` is not a valid date."""
    reviews = present(
        _parse_valid_pages(spark, data_dir, tabs.REVIEWS), _PAGE_KEYS, "reviews"
    )
    published_date = as_date("item.published").alias("published_date")
    return reviews.select("page_id", "position", "item.*", published_date)


def extract_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one climate row per page, metric and month, numbering months by column position."""
    metrics = _parse_valid_pages(spark, data_dir, tabs.WEATHER).select(
        "page_id", inline("weather")
    )
    return present(metrics, ["page_id", "name"], "months").selectExpr(
        "page_id",
        "name AS metric",
        "position AS month_number",
        "item.month AS month_label",
        "item.value",
        "item.description",
    )


def extract_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's photo URLs, including duplicates."""
    photos = present(
        _parse_valid_pages(spark, data_dir, tabs.PHOTOS), _PAGE_KEYS, "photos"
    )
    return photos.withColumnRenamed("item", "src")


def extract_related_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cities that each page lists as near (type 0), next (1) or similar (2)."""
    pages = _parse_valid_pages(spark, data_dir, tabs.NEAR, tabs.NEXT, tabs.SIMILAR)
    return explode_tagged(pages, _PAGE_KEYS, "type", LINK_LISTS).withColumnRenamed(
        "item", "related_name"
    )


def extract_custom_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract links from the coworking and navigation sections, which the store does not persist.

    To extract any other section, call `extract_section` with its selectors.
    """
    link_fields = {"label": stripped_text("a"), "url": attribute("a", "href")}

    def extract_links(
        name: str, table: str, container_selector: str, row_selector: str
    ) -> DataFrame:
        pages = ensure_parallelism(read_landed(spark, data_dir, table))
        links = extract_section(pages, container_selector, row_selector, link_fields)
        return links.select(lit(name).alias("section"), "*")

    coworking = extract_links(
        "coworking", "city_pages", "div.tab-coworking", "li.space"
    )
    return coworking.union(extract_links("navigation", "pages", "nav", "li"))
