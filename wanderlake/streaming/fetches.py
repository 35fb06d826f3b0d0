"""Streaming crawl monitoring: fetch error rates and listing-to-fetch latency.

These jobs accept arbitrarily late data. Without a watermark, Spark's state store would grow
unbounded on the executors, so state is kept in tables partitioned by day instead. Each micro-batch
reads only the affected partitions.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    struct,
    when,
)

from wanderlake.functions.values import hour_start
from wanderlake.operators.listings import DEFAULT_BASE_URL, extract_tile_urls
from wanderlake.sources.landed import FIRST_ERROR_STATUS, is_success_status
from wanderlake.sources.tables import Batch, PartitionLayout, Tables
from wanderlake.streaming.runner import run_incremental_update, read_landed_stream

_URL_HOUR_KEY = ["url", "hour"]


def _daily_layout(column: str) -> PartitionLayout:
    return PartitionLayout(f"unix_date(date({column}))")


class FetchHealth(Tables):
    """Output and state tables for `watch_fetch_health`."""

    schemas = {
        "counted": "page_id bigint, hour_start timestamp_ntz, status_code int",
        "hours": (
            "hour_start timestamp_ntz, n_ok bigint, n_http_errors bigint, "
            "n_transport_errors bigint, error_rate double"
        ),
    }
    layouts = {"counted": _daily_layout("hour_start")}


class FetchMatches(Tables):
    """Output and state tables for `match_fetches`."""

    schemas = {
        "events": (
            "url string, hour timestamp_ntz, at timestamp_ntz, listing_id bigint, page_id bigint"
        ),
        "matches": "listing_id bigint, url string, page_id bigint, delay_seconds bigint",
    }
    layouts = {"events": _daily_layout("hour"), "matches": _daily_layout("hour")}
    bookkeeping = {"matches": ["hour timestamp_ntz"]}


def watch_fetch_health(spark: SparkSession, pages_dir: str, output_dir: str) -> None:
    """Incrementally update the `hours` table in `output_dir` from newly landed pages.

    Duplicate pages fall in the same daily partition of `counted` and are deduplicated against it.
    """
    status = col("status_code")
    pages = read_landed_stream(spark, pages_dir, "city_pages")
    pages = pages.select(
        "page_id", hour_start("fetched_at").alias("hour_start"), status
    )
    conditions = {
        "n_ok": is_success_status(),
        "n_http_errors": status >= FIRST_ERROR_STATUS,
        "n_transport_errors": status.isNull(),
    }
    n_errors = col("n_http_errors") + col("n_transport_errors")

    def update_health(batch: Batch, batch_df: DataFrame) -> None:
        counted = batch.before.read(
            "counted", parts=batch.before.parts_of("counted", batch_df)
        )
        new_pages = batch_df.dropDuplicates(["page_id"]).join(
            counted, "page_id", "left_anti"
        )
        pages_by_hour = batch.append("counted", new_pages).groupBy("hour_start")
        hourly_stats = (
            pages_by_hour.agg(
                *(count_if(cond).alias(name) for name, cond in conditions.items())
            )
            .unionByName(batch.before.read("hours").drop("error_rate"))
            .groupBy("hour_start")
            .agg(*(F.sum(name).alias(name) for name in conditions))
            .withColumn("error_rate", n_errors / (n_errors + col("n_ok")))
        )
        batch.replace("hours", hourly_stats)

    run_incremental_update(pages, FetchHealth.open(spark, output_dir), update_health)


def find_next_fetches(events: DataFrame) -> DataFrame:
    """Match each listed URL to its next fetch using window functions instead of a range join.

    To avoid sorting a hot URL in a single task, events are ordered within each second, and only
    the first fetch of each second is ordered within the hour.
    """
    bucket_key = [*_URL_HOUR_KEY, "second"]
    fetch = when(col("page_id").isNotNull(), struct("at", "page_id"))
    events = events.withColumn("second", (col("at") - col("hour")).cast("bigint"))

    hour_window = Window.partitionBy(_URL_HOUR_KEY).orderBy(desc("second"))
    later_fetch = F.min("first").over(
        hour_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    second_buckets = events.groupBy(bucket_key).agg(F.min(fetch).alias("first"))
    second_buckets = second_buckets.select(*bucket_key, later_fetch.alias("later"))

    bucket_window = Window.partitionBy(bucket_key).orderBy(desc("at"))
    delay = col("next.at") - col("at")
    is_within_hour = delay <= expr("INTERVAL 1 HOUR")
    return (
        events.distinct()
        .withColumn("at_once", F.min(fetch).over(bucket_window))
        .filter(col("listing_id").isNotNull())
        .join(second_buckets, bucket_key)
        .withColumn("next", coalesce("at_once", "later"))
        .select(
            "listing_id",
            *_URL_HOUR_KEY,
            when(is_within_hour, col("next.page_id")).alias("page_id"),
            when(is_within_hour, delay.cast("bigint")).alias("delay_seconds"),
        )
    )


def match_fetches(
    spark: SparkSession,
    listings_dir: str,
    pages_dir: str,
    output_dir: str,
    base_url: str = DEFAULT_BASE_URL,
) -> None:
    """Update `matches` in `output_dir` with each URL's first fetch within an hour of its listing.

    A stream-stream join would pair every listing of a hot URL with every fetch of it. Instead,
    both streams are appended to an event log keyed by URL and clock hour, with each fetch also
    logged under the previous hour. Each micro-batch recomputes only the affected daily partitions.
    """
    fetched_at = col("fetched_at")
    listed_urls = extract_tile_urls(
        read_landed_stream(spark, listings_dir, "listing_pages"), base_url
    )
    fetches = read_landed_stream(spark, pages_dir, "city_pages").filter(
        is_success_status()
    )
    hour_buckets = array(
        hour_start(fetched_at), hour_start(fetched_at - expr("INTERVAL 1 HOUR"))
    )
    listing_events = listed_urls.select(
        "url",
        hour_start(fetched_at).alias("hour"),
        fetched_at.alias("at"),
        "listing_id",
    )
    events = listing_events.unionByName(
        fetches.select(
            "url",
            explode(hour_buckets).alias("hour"),
            fetched_at.alias("at"),
            "page_id",
        ),
        allowMissingColumns=True,
    )

    def update_matches(batch: Batch, batch_df: DataFrame) -> None:
        new_events = batch.append("events", batch_df.distinct())
        partitions = batch.before.parts_of("events", new_events)
        combined_events = batch.before.read("events", partitions).union(new_events)
        batch.replace("matches", find_next_fetches(combined_events), partitions)

    run_incremental_update(events, FetchMatches.open(spark, output_dir), update_matches)
