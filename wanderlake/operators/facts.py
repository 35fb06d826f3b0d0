"""Compute fact table changes from city records.

The `cities` and `attributes` dimensions must already contain every name in the records. Values
are deduplicated by key before ids are joined. Upserts return a change set (see
`build_change_set`); merges into append-only tables return only the rows to insert.

Change sets retain `city_key`. Given the target table's `n_parts`, an upsert repartitions its rows
once and reuses that partitioning for both id assignment and change detection.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode_outer, expr, lit, upper

from wanderlake.functions.text import fold
from wanderlake.functions.values import as_date
from wanderlake.operators import reshape
from wanderlake.operators.dimensions import ids_by_name
from wanderlake.operators.merge import (
    Stamp,
    build_inserts,
    build_change_set,
    assign_ids,
)
from wanderlake.sources.schemas import ENTRY_LISTS, WEATHER


def city_ids(cities: DataFrame) -> DataFrame:
    """Return a lookup table from `city_key` to `id_city`."""
    return ids_by_name(cities, "city_key", "id_city")


def attribute_ids(attributes: DataFrame) -> DataFrame:
    """Return a lookup table from `tab` and `name_key` to `id_attribute`."""
    return attributes.select("tab", fold("name"), "id").toDF(
        "tab", "name_key", "id_attribute"
    )


def _with_city_id(df: DataFrame, cities: DataFrame) -> DataFrame:
    return df.join(city_ids(cities), "city_key").drop("city_key")


def _with_dimension_ids(
    df: DataFrame, cities: DataFrame, attributes: DataFrame, n_parts: int | None
) -> DataFrame:
    with_attribute_id = df.join(attribute_ids(attributes), ["tab", "name_key"]).drop(
        "tab", "name_key"
    )
    with_ids = with_attribute_id.join(city_ids(cities), "city_key")
    return with_ids.repartition(n_parts, "id_city") if n_parts else with_ids


def attribute_changes(
    existing: DataFrame,
    records: DataFrame,
    cities: DataFrame,
    attributes: DataFrame,
    stamp: Stamp,
    n_parts: int | None = None,
) -> DataFrame:
    """Upsert scores, facts and prices, keeping the latest entry per city and attribute."""
    entries = reshape.explode_entries(
        reshape.select_with_city_key(records, *ENTRY_LISTS.values())
    )
    incoming = reshape.latest_per_key(
        entries, ["city_key", "tab", "name_key"], "value", "description", "url"
    ).withColumnRenamed("value", "attribute_value")
    return build_change_set(
        existing,
        _with_dimension_ids(incoming, cities, attributes, n_parts),
        ["id_city", "id_attribute"],
        stamp,
        updates={"seen": ["attribute_value", "description", "url"]},
        n_parts=n_parts,
    )


def weather_changes(
    existing: DataFrame,
    records: DataFrame,
    cities: DataFrame,
    attributes: DataFrame,
    stamp: Stamp,
    n_parts: int | None = None,
) -> DataFrame:
    """Upsert readings by city, metric and month. Months are identified by position, not label.

    When several series of a metric cover the same months, the latest supersedes the others.
    Series are therefore deduplicated and shuffled as arrays before being exploded into months.
    """
    series_keys = ["city_key", "name_key", "shown"]
    merge_keys = ["id_city", "id_attribute", "month_number"]
    series = reshape.latest_per_key(
        reshape.explode_weather_series(records).withColumn("place", col("position")),
        *(series_keys, "place", "values", "descriptions"),
    )
    series = _with_dimension_ids(
        series.withColumn("tab", lit(WEATHER)), cities, attributes, n_parts
    )
    # Grouping by the merge key leaves the readings in the sort order that change detection needs.
    readings = (
        reshape.explode_weather_months(series)
        .groupBy(*merge_keys, "city_key")
        .agg(
            expr(
                "max(struct(seen, place, value AS attribute_value, description)) AS chosen"
            )
        )
        .select(*merge_keys, "city_key", "chosen.*")
    )
    return build_change_set(
        existing,
        readings.drop("place"),
        merge_keys,
        stamp,
        updates={"seen": ["attribute_value", "description"]},
        n_parts=n_parts,
    )


def new_photos(
    existing: DataFrame, records: DataFrame, cities: DataFrame, stamp: Stamp
) -> DataFrame:
    """Return photos not yet stored for their city, keeping the earliest spelling of `src`."""
    incoming = reshape.earliest_per_key(
        reshape.explode_photos(records), ["city_key", "src_key"], "src"
    )
    existing_keys = existing.select("id_city", fold("src").alias("src_key"))
    return build_inserts(
        existing_keys, _with_city_id(incoming, cities), existing_keys.columns, stamp
    ).drop("src_key")


def new_pros_and_cons(
    existing: DataFrame, records: DataFrame, cities: DataFrame, stamp: Stamp
) -> DataFrame:
    """Return pros and cons not yet stored for their city and type, keeping the earliest spelling."""
    keys = ["city_key", "type", "description_key"]
    incoming = reshape.earliest_per_key(
        reshape.explode_pros_and_cons(records), keys, "description"
    )
    existing_keys = existing.select(
        "id_city",
        upper("type").alias("type"),
        fold("description").alias("description_key"),
    )
    inserts = build_inserts(
        existing_keys, _with_city_id(incoming, cities), existing_keys.columns, stamp
    )
    return inserts.drop("description_key")


def new_relationships(
    existing: DataFrame, records: DataFrame, cities: DataFrame, stamp: Stamp
) -> DataFrame:
    """Return directed links that are not yet stored. Reverse links are not inferred."""
    links = (
        reshape.explode_links(records)
        .select("city_key", "related_key", "type")
        .distinct()
    )
    related_ids = ids_by_name(cities, "related_key", "id_related_city")
    incoming = (
        _with_city_id(links, cities)
        .join(related_ids, "related_key")
        .drop("related_key")
    )
    return build_inserts(
        existing, incoming, ["id_city", "id_related_city", "type"], stamp
    )


def compute_review_watermarks(reviews: DataFrame) -> DataFrame:
    """Return the review count (`n_reviews`) and latest date (`last_published`) per `id_city`."""
    return reviews.groupBy("id_city").agg(
        count("*").alias("n_reviews"), F.max("published_date").alias("last_published")
    )


def new_review_days(
    watermarks: DataFrame, records: DataFrame, cities: DataFrame
) -> DataFrame:
    """Return the source `record_id` for each `id_city` and `published_date` with new reviews.

    A date qualifies if it is after the city's watermark and all reviews in its earlier records.
    Replaying records in order would put a frequently fetched city in a single task. Instead, each
    date's reviews come from the first record containing that date, unless an earlier record has a
    later date. This needs one narrow row per city and date, regardless of the number of records.
    """
    review_dates = reshape.select_with_city_key(
        records, col("reviews.published").alias("dates")
    )
    review_days = (
        review_dates.select(
            "city_key", "seen", explode_outer("dates").alias("published")
        )
        .groupBy("city_key", as_date("published").alias("published_date"))
        .agg(F.min("seen").alias("seen"))
        .dropna(subset="published_date")
    )
    date_desc_window = Window.partitionBy("city_key").orderBy(desc("published_date"))
    latest_watermarks = watermarks.groupBy("id_city").agg(
        F.max("last_published").alias("last_published")
    )
    return (
        review_days.withColumn("reached", F.min("seen").over(date_desc_window))
        .filter("seen = reached")
        .join(city_ids(cities).join(latest_watermarks, "id_city", "left"), "city_key")
        .filter("last_published IS NULL OR published_date > last_published")
        .select("id_city", "published_date", "seen.record_id")
    )


def new_reviews(records: DataFrame, review_days: DataFrame, stamp: Stamp) -> DataFrame:
    """Return the reviews selected by `new_review_days`, with their `record_id` and `position`."""
    source_keys = ["record_id", "position"]
    reviews = reshape.explode_reviews(records)
    reviews = reviews.select(
        "seen.record_id", "position", "published_date", "description"
    )
    inserts = reviews.join(review_days, ["record_id", "published_date"]).distinct()
    return assign_ids(inserts, source_keys, stamp)


def undated_reviews(records: DataFrame) -> DataFrame:
    """Return reviews that have no valid date to compare with a watermark."""
    undated = reshape.explode_reviews(records).filter(col("published_date").isNull())
    columns = ["seen.record_id", "position", "city", "description", "published"]
    return undated.select(columns).distinct()
