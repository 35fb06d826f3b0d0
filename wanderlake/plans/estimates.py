"""Approximate aggregations using mergeable sketches of bounded size."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    unix_date,
    xxhash64,
)

from wanderlake.functions.text import fold
from wanderlake.operators import views
from wanderlake.operators.reshape import related_names
from wanderlake.sources.landed import read_landed, is_success_status
from wanderlake.sources.store import Store

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1/accuracy.
_QUANTILE_ACCURACY = 2_000

# The frequent-items sketch has a count error of less than 5 per this many mentions.
_MAX_NAMES_TRACKED = 20_000


def approx_crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful fetches per day and estimate daily, rolling 7-day and cumulative distinct URLs.

    The pages are read once. The windows then merge one small sketch per calendar day.
    """
    pages = read_landed(spark, data_dir, "city_pages").filter(is_success_status())
    fetch_date = col("fetched_at").cast("date").alias("fetch_date")
    daily_sketches = (
        pages.select("page_id", fetch_date, xxhash64("url").alias("url"))
        .distinct()
        .groupBy("fetch_date")
        .agg(
            count("*").alias("n_fetches"),
            hll_sketch_agg("url", _HLL_LG_CONFIG_K).alias("urls"),
        )
    )
    date_window = Window.orderBy(unix_date("fetch_date"))
    merged = hll_union_agg("urls")
    return daily_sketches.select(
        "fetch_date",
        "n_fetches",
        hll_sketch_estimate("urls").alias("urls_day"),
        hll_sketch_estimate(merged.over(date_window.rangeBetween(-6, 0))).alias(
            "urls_week"
        ),
        hll_sketch_estimate(merged.over(date_window)).alias("urls_to_date"),
    )


def approx_score_quantiles(spark: SparkSession, store_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of each score per continent."""
    store = Store.open(spark, store_dir)
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    estimates = percentile_approx("score", list(quantiles.values()), _QUANTILE_ACCURACY)
    return (
        views.scores(store)
        .join(views.cities_with_regions(store), "id_city")
        .groupBy("continent", "attribute")
        .agg(
            count("*").alias("n_cities"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def approx_most_named_cities(
    spark: SparkSession, data_dir: str, min_share: float = 0.003
) -> DataFrame:
    """Return names with an estimated `min_share` or more of all near, next and similar mentions."""
    if not 1 / _MAX_NAMES_TRACKED < min_share <= 1:
        raise ValueError(
            f"the share must be above {1 / _MAX_NAMES_TRACKED} and at most 1"
        )
    records = read_landed(spark, data_dir, "city_records")
    name_lists = records.select("record_id", related_names().alias("names")).distinct()
    mentions = name_lists.select(explode("names").alias("name")).select(
        fold("name").alias("city_key")
    )
    top_k = expr(
        f"approx_top_k(city_key, {int(1 / min_share) + 1}, {_MAX_NAMES_TRACKED})"
    )
    return (
        mentions.agg(top_k.alias("frequent"), count("*").alias("n_total"))
        .select(inline("frequent").alias("city_key", "n_mentions"), "n_total")
        .filter(col("n_mentions") >= min_share * col("n_total"))
    )
