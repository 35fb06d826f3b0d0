"""Crawl jobs: fetch planning, page archiving and crawl metrics."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    length,
    lit,
    sha2,
    when,
)

from wanderlake.functions.values import timestamp_literal
from wanderlake.operators.html import Page
from wanderlake.operators.listings import (
    DEFAULT_BASE_URL,
    TILE_SELECTOR,
    extract_tile_urls,
)
from wanderlake.operators.lookups import Lookups
from wanderlake.operators.pages import (
    filter_valid_pages,
    page_counts,
    parse_pages,
    rejects,
    to_records,
    write_parts,
)
from wanderlake.session import run_concurrently, ensure_parallelism
from wanderlake.sources.archive import add_to_archive, read_archive
from wanderlake.sources.landed import read_landed, is_success_status
from wanderlake.sources.saved_pages import read_saved_listings, save_listings
from wanderlake.sources.scratch import new_scratch_path, write_and_read

# Maps each output count column to the record's array column that it measures.
_LIST_SIZE_COLUMNS = {
    "n_scores": "scores",
    "n_guide": "guide",
    "n_costs": "costs",
    "n_metrics": "weather",
    "n_pros": "pros",
    "n_cons": "cons",
    "n_reviews": "reviews",
    "n_photos": "photos",
    "n_near": "near_cities",
    "n_next": "next_cities",
    "n_similar": "similar_cities",
}


def _fetch_date() -> Column:
    return col("fetched_at").cast("date").alias("fetch_date")


def write_fetch_list(
    listings: DataFrame,
    path: str,
    base_url: str = DEFAULT_BASE_URL,
    limit: int | None = None,
) -> DataFrame:
    """Write the URLs to fetch to `path` and return the written rows."""
    return write_and_read(
        extract_tile_urls(listings, base_url, limit).drop("fetched_at"), path
    )


def plan_detail_fetches(
    spark: SparkSession,
    data_dir: str,
    base_url: str = DEFAULT_BASE_URL,
    trial_limit: int = 10,
    output_dir: str | None = None,
) -> DataFrame:
    """Write two fetch lists, labelled by `run`: 'all', and a trial of each listing's first tiles."""
    listings = ensure_parallelism(read_landed(spark, data_dir, "listing_pages"))
    output_dir = output_dir or new_scratch_path(spark, "fetch-lists")
    limits = {"all": None, f"first_{trial_limit}": trial_limit}

    def plan_run(run: str) -> DataFrame:
        fetch_list = write_fetch_list(
            listings, f"{output_dir}/{run}", base_url, limits[run]
        )
        return fetch_list.select(lit(run).alias("run"), "*")

    full_run, trial_run = run_concurrently(spark, plan_run, limits)
    return full_run.union(trial_run)


def recrawl_frontier(
    spark: SparkSession,
    data_dir: str,
    stale_before: datetime = datetime(2024, 6, 22),
    base_url: str = DEFAULT_BASE_URL,
) -> DataFrame:
    """Return the listed URLs to fetch next, as 'never_fetched', 'never_succeeded' or 'stale'."""
    listed_urls = (
        extract_tile_urls(
            ensure_parallelism(read_landed(spark, data_dir, "listing_pages")), base_url
        )
        .groupBy("url")
        .agg(count_distinct("listing_id").alias("n_listings"))
    )
    fetch_stats = (
        read_landed(spark, data_dir, "city_pages")
        .groupBy("url")
        .agg(
            count_distinct("page_id").alias("n_fetches"),
            F.max(when(is_success_status(), col("fetched_at"))).alias("last_success"),
        )
    )
    reason = (
        when(col("n_fetches").isNull(), "never_fetched")
        .when(col("last_success").isNull(), "never_succeeded")
        .when(col("last_success") < timestamp_literal(stale_before), "stale")
    )
    return (
        listed_urls.join(fetch_stats, "url", "left")
        .select(
            "url", reason.alias("reason"), "n_listings", "n_fetches", "last_success"
        )
        .dropna(subset="reason")
        .fillna(0, "n_fetches")
    )


def scan_saved_pages(
    spark: SparkSession, data_dir: str, pages_dir: str | None = None
) -> DataFrame:
    """Save the listing pages as HTML files and return each file's size, digest and tile count."""
    pages_dir = pages_dir or new_scratch_path(spark, "saved-pages")
    save_listings(read_landed(spark, data_dir, "listing_pages"), pages_dir)
    files = read_saved_listings(spark, pages_dir).withColumns(
        {"n_bytes": length("content").cast("bigint"), "sha256": sha2("content", 256)}
    )
    page = Page()
    columns = ["listing_id", "n_bytes", "sha256"]
    n_tiles = when(isnull("failure"), page.count(TILE_SELECTOR))
    return files.transform(page.reader(columns, [{"n_tiles": n_tiles}], {})).select(
        *columns, "n_tiles"
    )


def archive_pages(
    spark: SparkSession,
    data_dir: str,
    first_delivery_until: datetime = datetime(2024, 6, 22, 12),
    archive_dir: str | None = None,
) -> DataFrame:
    """Archive an initial batch of pages, then all pages, and return the archive's contents."""
    archive_dir = archive_dir or new_scratch_path(spark, "archive")
    pages = read_landed(spark, data_dir, "city_pages")
    add_to_archive(
        pages.filter(col("fetched_at") < timestamp_literal(first_delivery_until)),
        archive_dir,
    )
    add_to_archive(pages, archive_dir)
    digest = sha2("html", 256).alias("html_sha256")
    archived = read_archive(spark, archive_dir)
    return archived.select(
        "page_id", "fetch_date", "url", "status_code", "fetched_at", digest
    )


def assemble_city_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one nested, enriched record per valid page, and summarise the written records.

    A list's length is null if its tab is unlisted or broken, and 0 if the tab is empty.
    A record that is too large for one row is split into several `part`s; see `Page.reader`.
    """
    lookups = Lookups.read(spark, data_dir).materialized()
    parsed = parse_pages(ensure_parallelism(read_landed(spark, data_dir, "city_pages")))
    records = to_records(parsed, "part").dropDuplicates(["record_id", "part"])
    enriched = lookups.add_city_fields(lookups.add_country_fields(records))
    written = write_parts(
        enriched, output_dir or new_scratch_path(spark, "city-records")
    )
    return written.filter("part = 0").select(
        col("record_id").alias("page_id"),
        *("city", "country", "continent", "city_rank"),
        *("iso2", "currency_code", "iata_code", "timezone"),
        *(
            array_size(column).alias(name)
            for name, column in _LIST_SIZE_COLUMNS.items()
        ),
    )


def quarantine_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the pages and tabs that cannot be loaded, and return them with reject reasons.

    Pages are parsed once. Valid pages, even with broken tabs, are written to `pages/is_good=true`.
    """
    output_dir = output_dir or new_scratch_path(spark, "quarantine")
    parsed = parse_pages(ensure_parallelism(read_landed(spark, data_dir, "city_pages")))
    flagged = parsed.withColumn("is_good", col("reject_reason").isNull())
    written = write_parts(flagged, f"{output_dir}/pages", "is_good")
    return write_and_read(rejects(written), f"{output_dir}/rejects")


def ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, loadable and skipped pages and failed fetches per fetch date."""
    parsed = parse_pages(
        ensure_parallelism(read_landed(spark, data_dir, "city_pages")), wanted=()
    )
    return page_counts(parsed.withColumn("fetch_date", _fetch_date()), "fetch_date")


def tab_breakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily count of valid pages listing each tab, and the share where it is broken.

    Loads skip broken tabs, so a spike in this metric is the signal that the site's layout changed.
    """
    parsed = parse_pages(ensure_parallelism(read_landed(spark, data_dir, "city_pages")))
    is_broken = array_contains("broken_tabs", col("tab"))
    return (
        filter_valid_pages(parsed)
        .dropDuplicates(["page_id"])
        .withColumn("tab", explode("listed_tabs"))
        .groupBy(_fetch_date(), "tab")
        .agg(count("*").alias("n_listed"), count_if(is_broken).alias("n_broken"))
        .withColumn("broken_share", col("n_broken") / col("n_listed"))
    )
