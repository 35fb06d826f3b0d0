"""Time-based jobs: review activity, incremental load watermarks and attribute history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    datediff,
    expr,
    month,
    transform,
    trunc,
    year,
)

from wanderlake.functions.values import as_date
from wanderlake.operators import reshape, views
from wanderlake.operators.facts import city_ids, compute_review_watermarks
from wanderlake.operators.history import build_attribute_versions
from wanderlake.operators.ranking import with_preceding_aggregates
from wanderlake.sources.landed import read_landed
from wanderlake.sources.scratch import materialize
from wanderlake.sources.store import Store


def review_high_water(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return each city's review count and latest review date, the watermark for the next load."""
    store = Store.open(spark, store_dir)
    watermarks = compute_review_watermarks(store.read("reviews"))
    cities = views.cities(store).select("id_city")
    return cities.join(watermarks, "id_city", "left").fillna(0, "n_reviews")


def review_activity(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return each city's monthly review counts with trailing 12-month and cumulative totals."""
    store = Store.open(spark, store_dir)
    monthly_counts = (
        store.read("reviews")
        .filter(col("published_date").isNotNull())
        .groupBy("id_city", trunc("published_date", "month").alias("month"))
        .agg(count("*").alias("n_reviews"))
    )
    city_window = Window.partitionBy("id_city").orderBy("month_index")
    return (
        views.filter_to_stored_cities(monthly_counts, store)
        .withColumn("month_index", year("month") * 12 + month("month"))
        .withColumn(
            "n_last_12_months",
            F.sum("n_reviews").over(city_window.rangeBetween(-11, 0)),
        )
        .withColumn("n_to_date", F.sum("n_reviews").over(city_window))
        .drop("month_index")
    )


def _get_record_watermarks(store: Store, records: DataFrame) -> DataFrame:
    """Return the watermark (`mark`) before each record, and its `id_city` if the city is stored."""
    max_review_date = array_max(transform("reviews.published", as_date))
    record_dates = reshape.select_with_city_key(
        records.withColumn("newest", max_review_date), "newest"
    ).distinct()
    # Add each stored city as a record with a null `seen`, which sorts before its real records.
    stored_watermarks = (
        city_ids(store.read("cities"))
        .join(compute_review_watermarks(store.read("reviews")), "id_city")
        .select(
            "city_key",
            col("last_published").alias("newest"),
            col("id_city").alias("id"),
        )
    )
    timeline = record_dates.unionByName(stored_watermarks, allowMissingColumns=True)
    aggregates = {"mark": (F.max, "newest"), "id_city": (F.max, "id")}
    watermarks = with_preceding_aggregates(timeline, ["city_key"], ["seen"], aggregates)
    return watermarks.select(
        col("seen.record_id").alias("first_record_id"), *aggregates
    )


def reviews_lost_to_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving reviews that the watermark excludes from every load.

    A city's watermark never decreases, so an unstored review is lost if and only if it is already
    late in the first record that contains it.
    """
    store = Store.open(spark, data_dir)
    records = read_landed(spark, data_dir, "city_records")
    review_key = ["city_key", "published_date", "description"]
    late_reviews = (
        reshape.explode_reviews(records)
        .groupBy(review_key)
        .agg(F.min("seen")["record_id"].alias("first_record_id"))
        .join(_get_record_watermarks(store, records), "first_record_id")
        .withColumn("days_behind", datediff("mark", "published_date"))
        .filter(col("days_behind") >= 0)
    )
    late_reviews = materialize(late_reviews, "late-reviews")
    late_dates = materialize(
        late_reviews.select("id_city", "published_date").distinct(), "late-days"
    )
    join_condition = expr(
        "late.id_city = stored.id_city AND late.published_date = stored.published_date"
        " AND late.description <=> stored.description"
    )
    candidates = store.read("reviews").join(late_dates, late_dates.columns, "left_semi")
    stored_reviews = candidates.select(*late_dates.columns, "description").distinct()
    lost_reviews = late_reviews.alias("late").join(
        stored_reviews.alias("stored"), join_condition, "left_anti"
    )
    return lost_reviews.select(*review_key, "first_record_id", "days_behind")


def attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each city's scores, facts and prices, which upserts discard."""
    return build_attribute_versions(read_landed(spark, data_dir, "city_records"))
