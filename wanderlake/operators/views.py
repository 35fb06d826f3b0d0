"""Analytical views of the store: city regions and coordinates, scores, prices, weather and links.

Views that reference a city only by `id_city` may include orphaned rows, which are dropped when
joined to cities. The country and attribute tables are small enough for Spark to auto-broadcast.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    struct,
    when,
)

from wanderlake.functions.geo import has_valid_coordinates
from wanderlake.functions.values import dollar_amount, leading_integer
from wanderlake.sources.schemas import COSTS, SCORES, WEATHER
from wanderlake.sources.store import Store

OVERALL_SCORE = "Overall Score"
MONTHS = range(1, 13)


def cities(store: Store) -> DataFrame:
    """Return all stored cities, including stubs, with `id` as `id_city` and `name` as `city`."""
    return store.read("cities").withColumnsRenamed({"id": "id_city", "name": "city"})


def filter_to_stored_cities(
    df: DataFrame, store: Store, column: str = "id_city"
) -> DataFrame:
    """Keep the rows whose `column` matches the id of a stored city."""
    return df.join(
        store.read("cities").select(col("id").alias(column)), column, "left_semi"
    )


def cities_with_regions(store: Store) -> DataFrame:
    """Return `id_city`, `city_rank`, `city`, `country` and `continent` where the continent is known."""
    countries = store.read("countries").select(
        col("id").alias("id_country"), col("name").alias("country"), "continent"
    )
    joined = cities(store).join(
        countries.filter(col("continent").isNotNull()), "id_country"
    )
    return joined.select("id_city", "city_rank", "city", "country", "continent")


def cities_with_coordinates(store: Store) -> DataFrame:
    """Return `id_city`, `city_rank` and a `place` struct for cities with valid coordinates."""
    geocoded = cities(store).filter(
        has_valid_coordinates(col("latitude"), col("longitude"))
    )
    return geocoded.select(
        "id_city", "city_rank", struct("latitude", "longitude").alias("place")
    )


def _attributes(store: Store, tab: str, names: tuple[str, ...]) -> DataFrame:
    attributes = store.read("tab_attributes").filter(col("tab") == tab)
    if names:
        attributes = attributes.filter(col("name").isin(*names))
    return attributes.select(
        col("id").alias("id_attribute"), col("name").alias("attribute")
    )


def _parse_and_filter(df: DataFrame, column: str, parse_expr: Column) -> DataFrame:
    """Add a parsed column and keep the rows where it is not null, parsing only once.

    The explode blocks predicate pushdown, which would parse every attribute's text at the scan.
    """
    return df.withColumn(column, explode(array(parse_expr))).filter(
        col(column).isNotNull()
    )


def scores(store: Store, *names: str) -> DataFrame:
    """Return the named scores (default: all) within [0, 1], with their row `id` and `attribute`."""
    valid_values = store.read("city_attributes").filter(
        col("attribute_value").between(0.0, 1.0)
    )
    return valid_values.join(_attributes(store, SCORES, names), "id_attribute").select(
        "id",
        "id_city",
        "id_attribute",
        "attribute",
        col("attribute_value").alias("score"),
    )


def score_attributes(store: Store) -> dict[int, str]:
    """Collect score names keyed and sorted by id. The result does not grow with the city count."""
    return dict(sorted(_attributes(store, SCORES, ()).collect()))


def score_vectors(city_scores: DataFrame, attribute_ids: Iterable[int]) -> DataFrame:
    """Pivot `scores` rows into a `vector` and `n_scores` per `id_city`. Missing scores are null."""
    elements = (
        expr(f"max(if(id_attribute = {id_}, score, NULL))") for id_ in attribute_ids
    )
    vector = array(*elements).cast("array<double>")
    return city_scores.groupBy("id_city").agg(
        vector.alias("vector"), count("*").alias("n_scores")
    )


def prices(store: Store, *names: str) -> DataFrame:
    """Return the named living costs (default: all) that have a parseable dollar `price`."""
    costs = store.read("city_attributes").join(
        _attributes(store, COSTS, names), "id_attribute"
    )
    parsed = _parse_and_filter(costs, "price", dollar_amount("description"))
    return parsed.select("id_city", "attribute", "price")


def city_measures(store: Store, score_columns: dict, price_columns: dict) -> DataFrame:
    """Return one row per `id_city` that has all the given scores and prices, in a single scan.

    `score_columns` and `price_columns` map output columns to attribute names.
    """
    score = when(col("attribute_value").between(0.0, 1.0), col("attribute_value"))
    specs = [(column, SCORES, name, score) for column, name in score_columns.items()]
    specs += [
        (c, COSTS, name, dollar_amount("description"))
        for c, name in price_columns.items()
    ]
    measure = coalesce(
        *(when((col("tab") == t) & (col("name") == name), c) for c, t, name, _ in specs)
    )
    attributes = store.read("tab_attributes").select(
        col("id").alias("id_attribute"), measure.alias("measure")
    )
    return (
        store.read("city_attributes")
        .join(attributes.dropna(), "id_attribute")
        .groupBy("id_city")
        .agg(
            *(
                F.max(when(col("measure") == c, value)).alias(c)
                for c, _, _, value in specs
            )
        )
        .dropna()
    )


def weather_readings(store: Store, *metrics: str) -> DataFrame:
    """Return the numeric `reading` of the named weather metrics per `id_city` and `month_number`."""
    is_valid_month = col("month_number").between(MONTHS[0], MONTHS[-1])
    weather = store.read("monthly_weather").filter(is_valid_month)
    joined = weather.join(_attributes(store, WEATHER, metrics), "id_attribute")
    parsed = _parse_and_filter(joined, "reading", leading_integer("attribute_value"))
    return parsed.select("id_city", "attribute", "month_number", "reading")


def links(store: Store, *types: int) -> DataFrame:
    """Return links (`id`, `source`, `target`) of the given types between distinct stored cities."""
    relationships = store.read("city_relationships").filter(col("type").isin(*types))
    edges = relationships.selectExpr(
        "id", "id_city AS source", "id_related_city AS target"
    )
    edges = edges.filter(col("source") != col("target"))
    valid_edges = filter_to_stored_cities(
        filter_to_stored_cities(edges, store, "target"), store, "source"
    )
    return valid_edges.select("id", "source", "target")
