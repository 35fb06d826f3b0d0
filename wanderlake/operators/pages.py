"""Parse fetched city pages into city records, rejects and page counts."""

from collections.abc import Callable, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_except,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    str_to_map,
    struct,
    transform,
    when,
)

from wanderlake.functions.text import tab_key
from wanderlake.functions.values import rank_number
from wanderlake.operators import tabs
from wanderlake.operators.html import Page, stripped_text, text
from wanderlake.sources.landed import is_success_status
from wanderlake.sources.schemas import GUIDE, RECORD_COLUMNS, SCORES

UNNAMED = "-"

_FETCH_FAILURE_REASONS = ("transport_error", "http_error")


def parse_pages(
    pages: DataFrame, wanted: Sequence[tabs.Tab] = tabs.ALL, with_labels: bool = False
) -> DataFrame:
    """Parse `pages` into one row per input row and `part`, without shuffling or deduplicating.

    Output columns: the page columns except `html`, `reject_reason` (null for a valid page),
    `city`, `country`, `continent`, `city_rank`, the names of the `listed_tabs`, the arrays of the
    `wanted` tabs, the `broken_tabs` among them, and `has_bad_date`. An array is null unless the
    page is valid and its tab is listed and well-formed. `with_labels` adds the tab index `labels`.

    A page has multiple parts only if its items duplicate megabytes of content; see `Page.reader`,
    which also documents `failure`. Pages with a `failure` are rejected as 'unreadable'.
    """
    reader = _get_page_reader(
        pages.sparkSession.sparkContext.applicationId, tuple(wanted), with_labels
    )
    return reader(pages.withColumn("html", when(is_success_status(), col("html"))))


@lru_cache
def _get_page_reader(
    _application: str, wanted: tuple[tabs.Tab, ...], with_labels: bool
) -> Callable[[DataFrame], DataFrame]:
    """Return the page reader, cached per application as its expressions take a second to build."""
    page, label = Page(), stripped_text("a")
    headings = F.filter(
        page.each("div.tabs div.ul h2.li"), lambda heading: page.has("a", heading)
    )
    names_by_key = str_to_map(
        lit(",".join(f"{tab.key}:{tab.name}" for tab in tabs.ALL))
    )
    tab_names = transform(
        headings, lambda heading: names_by_key[tab_key(page.value(label, heading))]
    )
    rank, continent = (
        page.value(text(f"{tabs.tab_selector(name)} table.details td.value"))
        for name in (SCORES, GUIDE)
    )
    base_cols = {
        "city": coalesce(page.value(text(".text h1")), lit(UNNAMED)),
        "country": coalesce(page.value(text(".text h2")), lit(UNNAMED)),
        "continent": continent,
        "city_rank": rank_number(rank),
        "listed_tabs": array_except(tab_names, array(lit(None))),
    }

    broken_tabs = []
    lists = {"labels": page.items(headings, [label], lit)} if with_labels else {}
    for tab in wanted:
        is_valid, content = tab.content(page, tabs.tab_selector(tab.name))
        is_listed = array_contains("listed_tabs", tab.name)
        broken_tabs.append(when(is_listed & ~is_valid.eqNullSafe(True), tab.name))
        for name, items in content.items():
            lists[name] = items._replace(nodes=when(_is_usable(tab), items.nodes))
    validation_cols = {
        "reject_reason": _reject_reason(page),
        "broken_tabs": array_compact(array(*broken_tabs).cast("array<string>")),
    }
    has_bad_date = lit(False)
    if tabs.REVIEWS in wanted:
        has_bad_date = _is_usable(tabs.REVIEWS) & tabs.has_undated_review(page)

    passthrough_cols = ["page_id", "url", "status_code", "fetched_at"]
    return page.reader(
        passthrough_cols,
        [base_cols, validation_cols, {"has_bad_date": has_bad_date}],
        lists,
    )


def _is_usable(tab: tabs.Tab) -> Column:
    is_listed, is_broken = (
        f"array_contains({c}, '{tab.name}')" for c in ("listed_tabs", "broken_tabs")
    )
    return expr(f"reject_reason IS NULL AND {is_listed} AND NOT {is_broken}")


def _reject_reason(page: Page) -> Column:
    return (
        when(col("kept.status_code").isNull(), "transport_error")
        .when(~is_success_status("kept.status_code"), "http_error")
        .when(col("failure").isNotNull(), "unreadable")
        .when(~page.has(".text"), "no_header")
        .when(col("city_rank").isNull(), "no_rank")
        .when(col("listed_tabs").isNull(), "no_tab_index")
        .when(col("continent").isNull(), "no_continent")
    )


def write_parts(rows: DataFrame, output_dir: str, *partition_by: str) -> DataFrame:
    """Write parsed pages or their records to a new Parquet directory and read them back.

    Output is also partitioned by `part`, because Parquet readers load thousands of rows per batch.
    """
    # By default, the Parquet writer buffers 100 rows before its first size check.
    writer = rows.write.option("parquet.page.size.row.check.min", 4)
    writer.parquet(output_dir, partitionBy=[*partition_by, "part"])
    return rows.sparkSession.read.schema(rows.schema).parquet(output_dir)


def filter_valid_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed pages that can be loaded, including those with broken tabs."""
    return parsed_df.filter(col("reject_reason").isNull())


def to_records(parsed_df: DataFrame, *keep: str) -> DataFrame:
    """Convert valid pages to city records keyed by page ID. A page's parts load as one record."""
    records_df = filter_valid_pages(parsed_df).withColumnRenamed("page_id", "record_id")
    return records_df.select(*RECORD_COLUMNS, *keep)


def rejects(parsed_df: DataFrame) -> DataFrame:
    """Return the `page_id`, `scope` ('page' or a tab name) and `reason` of each reject."""

    def build_reject(scope: Column | str, reason: Column | str) -> Column:
        return struct(lit(scope).alias("scope"), lit(reason).alias("reason"))

    reason = col("reject_reason")
    tab_rejects = transform(
        "broken_tabs", lambda name: build_reject(name, "broken_tab")
    )
    all_rejects = (
        when(reason.isNotNull(), array(build_reject("page", reason)))
        .when(
            col("has_bad_date"),
            array_append(tab_rejects, build_reject(tabs.REVIEWS.name, "bad_date")),
        )
        .otherwise(tab_rejects)
    )
    return (
        parsed_df.filter("part = 0").select("page_id", inline(all_rejects)).distinct()
    )


def dead_letters(parsed_df: DataFrame) -> DataFrame:
    """Return unreadable pages in the landing schema for reprocessing, each with its `error`."""
    failed_df = parsed_df.filter("reject_reason = 'unreadable'").dropDuplicates(
        ["page_id"]
    )
    landing_cols = ["page_id", "url", "failure.html", "status_code", "fetched_at"]
    return failed_df.select(*landing_cols, "failure.error")


def page_counts(parsed_df: DataFrame, *group_cols: str) -> DataFrame:
    """Count distinct pages per group as `n_total`, `n_loaded`, `n_skipped` and `n_failed`."""
    reason = col("reject_reason")
    pages_df = (
        parsed_df.filter("part = 0")
        .select("page_id", "reject_reason", *group_cols)
        .distinct()
    )
    return pages_df.groupBy(*group_cols).agg(
        count("*").alias("n_total"),
        count_if(reason.isNull()).alias("n_loaded"),
        count_if(~reason.isin(*_FETCH_FAILURE_REASONS)).alias("n_skipped"),
        count_if(reason.isin(*_FETCH_FAILURE_REASONS)).alias("n_failed"),
    )
