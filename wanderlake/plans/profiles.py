"""Denormalize the store into one nested profile per city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wanderlake.operators import views
from wanderlake.operators.skew import salted_join
from wanderlake.sources.schemas import NEAR
from wanderlake.sources.scratch import materialize, new_scratch_path, write_and_read
from wanderlake.sources.store import Store

ITEMS_PER_PART = 100_000

_PART_KEY = ["id_city", "part"]

# These lists have no size limit, whereas attributes and weather are bounded by the dictionary.
_UNBOUNDED_LISTS = {"pros_cons": "pros_and_cons", "related": "city_relationships"}


def _get_list_items(store: Store) -> dict[str, DataFrame]:
    """Return a DataFrame of `id_city` and item fields for each profile list, excluding orphans."""
    attribute_names = store.read("tab_attributes").selectExpr(
        "id AS id_attribute", "tab", "name"
    )
    attributes = store.read("city_attributes").join(attribute_names, "id_attribute")
    weather = store.read("monthly_weather").join(attribute_names, "id_attribute")
    related_cities = store.read("cities").selectExpr("id AS id_related_city", "name")
    links = store.read("city_relationships").join(related_cities, "id_related_city")
    value_columns = ["attribute_value", "description"]
    return {
        "attributes": attributes.select(
            "id_city", "tab", "name", *value_columns, "url"
        ),
        "weather": weather.select("id_city", "name", "month_number", *value_columns),
        "pros_cons": store.read("pros_and_cons").select(
            "id_city", "type", "description"
        ),
        "related": links.select("id_city", "type", "name"),
    }


def _build_profiles(store: Store, items_per_part: int) -> DataFrame:
    """Build nested profiles with one row per city and `part`."""
    pros_cons, links = (
        store.read(table).select("id_city") for table in _UNBOUNDED_LISTS.values()
    )
    row_counts = (
        pros_cons.union(links).groupBy("id_city").agg(count("*").alias("n_rows"))
    )
    oversized = materialize(
        row_counts.filter(col("n_rows") > items_per_part), "long-profiles"
    )
    n_parts = coalesce(ceil(col("n_rows") / items_per_part), lit(1)).cast("int")

    countries = store.read("countries")
    countries = countries.selectExpr("id AS id_country", "name AS country", "continent")
    review = expr(
        "if(published_date IS NULL, NULL, struct(published_date, id, description))"
    )
    reviews = store.read("reviews").groupBy("id_city")
    reviews = reviews.agg(
        count("*").alias("n_reviews"), F.max(review).alias("latest_review")
    )
    profiles = (
        views.cities(store)
        .join(countries, "id_country", "left")
        .join(reviews, "id_city", "left")
        .join(oversized, "id_city", "left")
        .withColumn("n_parts", n_parts)
        .withColumn("part", explode(sequence(lit(1), "n_parts")))
    )
    for list_name, df in _get_list_items(store).items():
        fields, part = df.columns[1:], lit(1)
        if list_name in _UNBOUNDED_LISTS:
            df = salted_join(df, oversized, ["id_city"], fields, "left")
            part = pmod(xxhash64(*fields), n_parts).cast("int") + 1
        sorted_items = sort_array(collect_list(struct(*fields))).alias(list_name)
        aggregated = df.groupBy("id_city", part.alias("part")).agg(sorted_items)
        profiles = profiles.join(aggregated, _PART_KEY, "left")
        profiles = profiles.withColumn(list_name, coalesce(list_name, array()))
    return profiles.fillna(0, "n_reviews").drop("id_country", "n_rows")


def export_city_profiles(
    spark: SparkSession,
    store_dir: str,
    output_dir: str | None = None,
    items_per_part: int = ITEMS_PER_PART,
) -> DataFrame:
    """Write city profiles to `<output_dir>/profiles` as nested Parquet and summarize the output.

    Each profile contains sorted lists of attributes, weather, pros and cons, and related city
    names, plus the review count and latest review. To bound row size, a profile is split into rows
    numbered by `part` from 1 to `n_parts`, each with up to roughly `items_per_part` pros, cons and
    links. Attributes and weather go in the first part. Nearly every city fits in a single row.
    """
    store = Store.open(spark, store_dir)
    output_dir = output_dir or new_scratch_path(spark, "profiles")
    parts = write_and_read(
        _build_profiles(store, items_per_part), f"{output_dir}/profiles"
    )

    near_names = F.filter("related", lambda link: link["type"] == NEAR)["name"]
    near_names = sort_array(flatten(collect_list(near_names)))
    lists_to_count = ("attributes", "weather", "pros_cons")
    return parts.groupBy("id_city", "city", "country").agg(
        *(F.sum(size(name)).alias(f"n_{name}") for name in lists_to_count),
        F.max("n_reviews").alias("n_reviews"),
        F.max("latest_review.description").alias("latest_review"),
        when(size(near_names) > 0, array_join(near_names, "|")).alias("near_names"),
    )
