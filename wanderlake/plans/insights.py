"""Analytics jobs comparing cities, countries and continents by rank, scores, prices and weather."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    least,
    left,
    length,
    lit,
    lpad,
    position,
    repeat,
    split,
    try_divide,
    when,
)

from wanderlake.functions.text import fold
from wanderlake.operators import views
from wanderlake.operators.ranking import top_per_group, with_preceding_aggregates
from wanderlake.operators.skyline import skyline
from wanderlake.sources.schemas import CON, PRO
from wanderlake.sources.scratch import materialize
from wanderlake.sources.store import Store

PLEASANT_TEMPERATURE_RANGE = (18, 28)


def top_cities_per_country(
    spark: SparkSession, store_dir: str, k: int = 3
) -> DataFrame:
    """Every country's `k` best-ranked cities with their overall score, and how many it ranks."""
    store = Store.open(spark, store_dir)
    ranked_cities = views.cities_with_regions(store).filter(
        col("city_rank").isNotNull()
    )
    scores = views.scores(store, views.OVERALL_SCORE)
    overall_scores = scores.selectExpr("id_city", "score AS overall_score")
    return (
        top_per_group(ranked_cities, ["country"], ["city_rank", "id_city"], k)
        .join(
            ranked_cities.groupBy("country").agg(count("*").alias("n_ranked")),
            "country",
        )
        .join(overall_scores, "id_city", "left")
        .select("country", "position", "city", "city_rank", "overall_score", "n_ranked")
    )


def score_rollup(spark: SparkSession, store_dir: str) -> DataFrame:
    """Roll up each score's count, mean, min and max to country, continent and world level."""
    store = Store.open(spark, store_dir)
    country_stats = (
        views.scores(store)
        .join(views.cities_with_regions(store), "id_city")
        .groupBy("continent", "country", "attribute")
        .agg(
            *(
                expr(f"{name}(score) AS {name}")
                for name in ("count", "sum", "min", "max")
            )
        )
    )
    levels = "'country', country, 'continent', continent, 'world', 'World'"
    stack_expr = f"stack(3, {levels}) AS (level, area)"
    return (
        country_stats.selectExpr("*", stack_expr)
        .groupBy("level", "area", "attribute")
        .agg(
            F.sum("count").alias("n_cities"),
            (F.sum("sum") / F.sum("count")).alias("mean_value"),
            F.min("min").alias("min_value"),
            F.max("max").alias("max_value"),
        )
    )


def living_costs_by_country(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the price range, exact median and its ratio to the global median per country and item.

    Spark's `median` collects all of a group's values in one task. To avoid that, this counts each
    distinct price and derives the median from cumulative counts, which can span many tasks.
    """
    store = Store.open(spark, store_dir)
    group_keys = ["item", "is_world", "country"]
    stack_expr = "stack(2, false, country, true, '') AS (is_world, country)"
    price_counts = (
        views.prices(store)
        .join(views.cities_with_regions(store), "id_city")
        .selectExpr("attribute AS item", stack_expr, "price")
        .groupBy(*group_keys, "price")
        .count()
    )
    price_counts = materialize(price_counts, "price-counts")
    price_stats = price_counts.groupBy(group_keys).agg(
        F.sum("count").alias("n_prices"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    cumulative_counts = with_preceding_aggregates(
        price_counts, group_keys, ["price"], {"cheaper": (F.sum, "count")}
    )
    n_cheaper = coalesce("cheaper", lit(0))
    medians = (
        cumulative_counts.join(broadcast(price_stats), group_keys)
        .filter(col("n_prices").between(2 * n_cheaper, 2 * (n_cheaper + col("count"))))
        .groupBy(price_stats.columns)
        .agg(avg("price").alias("median_price"))
    )
    global_median = F.max(when(col("is_world"), col("median_price"))).over(
        Window.partitionBy("item")
    )
    metric_columns = [
        "n_prices",
        "min_price",
        "median_price",
        "max_price",
        "price_index",
    ]
    return (
        medians.withColumn("price_index", try_divide("median_price", global_median))
        .filter(~col("is_world"))
        .select("country", "item", *metric_columns)
    )


def common_pros_cons(spark: SparkSession, store_dir: str, k: int = 10) -> DataFrame:
    """Return the `k` most common pros and cons per continent and the `share` of cities with each."""
    store = Store.open(spark, store_dir)
    group_keys = ["continent", "type"]
    pros_cons = store.read("pros_and_cons").filter(col("type").isin(PRO, CON))
    regional_pros_cons = pros_cons.join(views.cities_with_regions(store), "id_city")
    description_counts = (
        regional_pros_cons.withColumn("description_key", fold("description"))
        .groupBy(*group_keys, "description_key")
        .agg(count_distinct("id_city").alias("n_cities"))
    )
    totals = regional_pros_cons.groupBy(group_keys).agg(
        count_distinct("id_city").alias("n_remarked")
    )
    share = (col("n_cities") / col("n_remarked")).alias("share")
    top_k = top_per_group(
        description_counts, group_keys, [desc("n_cities"), "description_key"], k
    )
    return top_k.join(totals, group_keys).select(
        *group_keys, "position", "description_key", "n_cities", share
    )


def monthly_shortlist(
    spark: SparkSession,
    store_dir: str,
    k: int = 5,
    least_score: float = 0.5,
    most_rent: float = 1500,
    most_rain: int = 100,
) -> DataFrame:
    """Return the top `k` cities by overall score per continent and month.

    Only cities that meet the safety, internet, rent, temperature and rainfall thresholds qualify.
    """
    store = Store.open(spark, store_dir)
    score_attributes = {
        "overall_score": views.OVERALL_SCORE,
        "safety": "Safety",
        "internet": "Internet",
    }
    eligible_cities = views.city_measures(
        store, score_attributes, {"rent": "Rent"}
    ).filter((least("safety", "internet") >= least_score) & (col("rent") <= most_rent))
    metrics = {"temperature": "Real", "rain": "Rain"}
    pivot_exprs = [
        F.max(when(col("attribute") == metric, col("reading"))).alias(column)
        for column, metric in metrics.items()
    ]
    eligible_months = (
        views.weather_readings(store, *metrics.values())
        .groupBy("id_city", "month_number")
        .agg(*pivot_exprs)
        .filter(
            col("temperature").between(*PLEASANT_TEMPERATURE_RANGE)
            & (col("rain") <= most_rain)
        )
    )
    candidates = eligible_cities.join(views.cities_with_regions(store), "id_city").join(
        eligible_months, "id_city"
    )
    group_keys = ["continent", "month_number"]
    top_k = top_per_group(candidates, group_keys, [desc("overall_score"), "id_city"], k)
    return top_k.select(
        *group_keys, "position", "city", "overall_score", "rent", *metrics
    )


def city_skyline(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the skyline (Pareto frontier) of cities by rent, internet and safety."""
    store = Store.open(spark, store_dir)
    score_attributes = {"internet": "Internet", "safety": "Safety"}
    columns = ["id_city", "city", "rent", *score_attributes]
    measures = views.city_measures(store, score_attributes, {"rent": "Rent"})
    cities = measures.join(views.cities(store), "id_city")
    return skyline(cities.select(columns), "rent", ("internet", "safety")).select(
        columns
    )


def best_season(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return each city's longest run of pleasant months, wrapping from December to January."""
    store = Store.open(spark, store_dir)
    is_pleasant = col("reading").between(*PLEASANT_TEMPERATURE_RANGE)
    month_bit = when(is_pleasant, expr("shiftleft(1, 12 - month_number)")).otherwise(0)
    temperatures = views.weather_readings(store, "Real")
    month_masks = temperatures.groupBy("id_city").agg(bit_or(month_bit).alias("months"))

    # Repeat the 12-bit mask (January first) so runs that cross the year boundary are contiguous.
    two_year_bits = repeat(lpad(F.bin("months"), 12, "0"), 2)
    longest_run = left(array_max(split(two_year_bits, "0")), lit(12))
    return views.filter_to_stored_cities(month_masks, store).select(
        "id_city",
        bit_count("months").alias("n_pleasant"),
        length(longest_run).alias("season_length"),
        when(col("months") != 0, position(longest_run, two_year_bits)).alias(
            "start_month"
        ),
    )
