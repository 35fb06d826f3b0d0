"""Extract city tiles and their URLs from listing pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, concat, count, isnotnull, lit

from wanderlake.functions.text import trim
from wanderlake.operators.html import attribute, extract_section
from wanderlake.operators.skew import salted_join
from wanderlake.session import repartition_evenly
from wanderlake.sources.scratch import materialize

DEFAULT_BASE_URL = "https://cities.example"

TILE_SELECTOR = "li[data-type=city]"

# Matches a template placeholder that the site's script has not rendered, such as '{slug}'.
_PLACEHOLDER_PATTERN = r"\{[\p{L}\p{N}_]+\}"

_MAX_BROADCAST_URLS = 1_000_000


def extract_tiles(listings: DataFrame) -> DataFrame:
    """Return each tile's `listing_id`, `fetched_at`, `position`, `slug`, `href` and `is_valid`.

    Listings are deduplicated, except in streaming queries, where that would require unbounded state.
    """
    fields = {"slug": attribute("", "data-slug"), "href": attribute("a", "href")}
    tiles = extract_section(
        listings, "", TILE_SELECTOR, fields, "listing_id", keep=["fetched_at"]
    )
    is_valid = (
        isnotnull("slug") & isnotnull("href") & ~col("slug").rlike(_PLACEHOLDER_PATTERN)
    )
    return tiles.withColumn("is_valid", is_valid)


def extract_tile_urls(
    listings: DataFrame, base_url: str = DEFAULT_BASE_URL, limit: int | None = None
) -> DataFrame:
    """Return the `url` of every valid tile, with its `listing_id`, `fetched_at` and `position`.

    `limit` keeps the first tiles of each listing, counting invalid ones, so fewer may be returned.
    """
    if limit is not None and limit < 0:
        raise ValueError(f"the tile limit must not be negative: {limit}")
    valid_tiles = extract_tiles(listings).filter("is_valid")
    if limit is not None:
        valid_tiles = valid_tiles.filter(col("position") <= limit)
    url = concat(lit(base_url), trim("href"))
    return valid_tiles.select("listing_id", "fetched_at", "position", url.alias("url"))


def filter_listed_pages(pages: DataFrame, listed_urls: DataFrame) -> DataFrame:
    """Return the scanned pages whose `url` is in `listed_urls`, distributed evenly for parsing.

    A plain semi-join would shuffle all the HTML, so the URLs alone are first classified as listed
    or unlisted. Usually one set is small enough to broadcast. Otherwise, a salted join spreads
    frequently fetched URLs across several tasks.
    """
    urls = pages.groupBy("url").agg(count("*").alias("n_rows"))
    listed_flags = listed_urls.select("url", lit(True).alias("is_listed")).distinct()
    urls = materialize(
        urls.join(listed_flags, "url", "left").fillna(False), "fetched-urls"
    )
    n_listed, n_unlisted = urls.selectExpr(
        "count_if(is_listed)", "count_if(NOT is_listed)"
    ).first()
    listed_is_smaller = n_listed < n_unlisted
    smaller_url_set = urls.filter(col("is_listed") == listed_is_smaller)
    if min(n_listed, n_unlisted) > _MAX_BROADCAST_URLS:
        listed_pages = salted_join(pages, urls, ["url"], ["page_id"]).filter(
            "is_listed"
        )
        return listed_pages.select(pages.columns)
    join_type = "left_semi" if listed_is_smaller else "left_anti"
    return repartition_evenly(pages, "page_id").join(
        broadcast(smaller_url_set), "url", join_type
    )
