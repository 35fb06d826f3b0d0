"""Explode nested city records into long-format tables with one row per array element.

Every table has `city_key`, the normalized city name, and `seen`, a struct of `fetched_at` and
`record_id` that orders records chronologically. Exploding does not shuffle or deduplicate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, expr, flatten, posexplode

from wanderlake.functions.text import fold
from wanderlake.functions.values import as_date
from wanderlake.operators.lists import numbered, explode_tagged
from wanderlake.operators.ranking import first_per_group, last_per_group
from wanderlake.sources.schemas import ENTRY_LISTS, LINK_LISTS, PRO_CON_LISTS, WEATHER

_ORIGIN_COLUMNS = ["city_key", "seen"]
_ORDER_COLUMNS = ["seen", "position"]


def record_order() -> Column:
    """Return the `seen` struct, which orders records by fetch time and then record ID."""
    return expr("struct(fetched_at, record_id) AS seen")


def earliest_per_key(df: DataFrame, keys: Sequence[str], *value_cols: str) -> DataFrame:
    """Return `value_cols` from each key's first occurrence in its earliest record."""
    return first_per_group(
        df.select(*keys, *_ORDER_COLUMNS, *value_cols), keys, _ORDER_COLUMNS
    ).drop(*_ORDER_COLUMNS)


def latest_per_key(df: DataFrame, keys: Sequence[str], *value_cols: str) -> DataFrame:
    """Return `seen` and `value_cols` from each key's last occurrence in its latest record."""
    return last_per_group(
        df.select(*keys, *_ORDER_COLUMNS, *value_cols), keys, _ORDER_COLUMNS
    ).drop("position")


def select_with_city_key(records_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `city_key`, `seen` and the given columns from each record."""
    return records_df.select(fold("city").alias("city_key"), record_order(), *columns)


def explode_entries(keyed_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode named scores, facts and prices to `tab`, `name_key`, `position` and entry fields."""
    entries_df = explode_tagged(
        keyed_df, [*_ORIGIN_COLUMNS, *passthrough_cols], "tab", ENTRY_LISTS
    )
    return entries_df.filter("item.name IS NOT NULL").select(
        *_ORIGIN_COLUMNS,
        *passthrough_cols,
        "tab",
        fold("item.name").alias("name_key"),
        "position",
        "item.*",
    )


def explode_attribute_names(records_df: DataFrame) -> DataFrame:
    """Explode entries and weather metrics to `tab`, `name` and `position`, reading only names."""
    array_cols = ENTRY_LISTS | {WEATHER: "weather"}
    names_df = records_df.select(
        record_order(), *(expr(f"{c}.name AS {c}") for c in array_cols.values())
    )
    return (
        explode_tagged(names_df, ["seen"], "tab", array_cols)
        .withColumnRenamed("item", "name")
        .dropna()
    )


def explode_weather_series(records_df: DataFrame) -> DataFrame:
    """Explode named weather metrics to `name_key`, `position` and monthly arrays.

    The arrays are `shown` (whether the month is present), `values` and `descriptions`.
    """
    metrics_df = numbered(
        select_with_city_key(records_df, "weather"), _ORIGIN_COLUMNS, "weather"
    )
    return metrics_df.filter("item.name IS NOT NULL").select(
        *_ORIGIN_COLUMNS,
        "position",
        fold("item.name").alias("name_key"),
        expr("transform(item.months, cell -> cell IS NOT NULL) AS shown"),
        col("item.months.value").alias("values"),
        col("item.months.description").alias("descriptions"),
    )


def explode_weather_months(series_df: DataFrame) -> DataFrame:
    """Explode the output of `explode_weather_series` to one row per month present.

    Adds `month_number`, `value` and `description`.
    """
    months_df = series_df.select("*", posexplode("shown").alias("index", "is_shown"))
    return months_df.filter("is_shown").selectExpr(
        "* EXCEPT (shown, values, descriptions, index, is_shown)",
        "index + 1 AS month_number",
        "values[index] AS value",
        "descriptions[index] AS description",
    )


def explode_pros_and_cons(records_df: DataFrame) -> DataFrame:
    """Explode pros and cons to `type`, `position`, `description` and `description_key`."""
    pros_cons_df = explode_tagged(
        select_with_city_key(records_df, *PRO_CON_LISTS.values()),
        _ORIGIN_COLUMNS,
        "type",
        PRO_CON_LISTS,
    )
    return _with_key(pros_cons_df, "description")


def explode_photos(records_df: DataFrame) -> DataFrame:
    """Explode photo URLs to `position`, `src` and `src_key`."""
    return _with_key(
        numbered(select_with_city_key(records_df, "photos"), _ORIGIN_COLUMNS, "photos"),
        "src",
    )


def explode_links(records_df: DataFrame) -> DataFrame:
    """Explode links to `type`, `position`, the `related` name and `related_key`."""
    links_df = explode_tagged(
        select_with_city_key(records_df, *LINK_LISTS.values()),
        _ORIGIN_COLUMNS,
        "type",
        LINK_LISTS,
    )
    return _with_key(links_df, "related")


def related_names() -> Column:
    """Concatenate a record's three link arrays, skipping null arrays and null names."""
    return array_compact(flatten(array_compact(array(*LINK_LISTS.values()))))


def explode_reviews(records_df: DataFrame) -> DataFrame:
    """Explode reviews to `position`, `description`, `published` and, if valid, `published_date`."""
    reviews_df = numbered(
        select_with_city_key(records_df, "city", "reviews"),
        [*_ORIGIN_COLUMNS, "city"],
        "reviews",
    )
    return reviews_df.dropna(subset="item").select(
        *_ORIGIN_COLUMNS,
        "city",
        "position",
        "item.*",
        as_date("item.published").alias("published_date"),
    )


def _with_key(df: DataFrame, column: str) -> DataFrame:
    non_null_df = df.dropna(subset="item").withColumnRenamed("item", column)
    return non_null_df.withColumn(f"{column}_key", fold(column))
