"""Parse paginated JSON responses into country and city lookups that enrich city records."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get_json_object,
    json_array_length,
    lit,
    when,
)

from wanderlake.functions.values import as_number
from wanderlake.operators.lists import numbered
from wanderlake.operators.ranking import last_per_group
from wanderlake.session import run_concurrently
from wanderlake.sources.landed import read_landed, is_success_status
from wanderlake.sources.scratch import empty_frame, materialize


@dataclass(frozen=True)
class Resource:
    """A lookup API resource. `fields` maps each source field to its target column and type."""

    name: str
    key: str
    code: str
    fields: Mapping[str, tuple[str, str]]

    @property
    def item_schema(self) -> str:
        """The item DDL schema. All fields are strings, to preserve values like '004' and 'n/a'."""
        return ", ".join(f"{field} string" for field in (self.key, *self.fields))


COUNTRIES = Resource(
    "countries",
    key="country_name",
    code="country_iso2",
    fields={
        "country_iso2": ("iso2", "string"),
        "country_iso3": ("iso3", "string"),
        "country_iso_numeric": ("iso_numeric", "int"),
        "population": ("population", "bigint"),
        "currency_name": ("currency_name", "string"),
        "currency_code": ("currency_code", "string"),
        "fips_code": ("fips_code", "string"),
        "phone_prefix": ("phone_prefix", "string"),
    },
)
CITIES = Resource(
    "cities",
    key="city_name",
    code="iata_code",
    fields={
        "iata_code": ("iata_code", "string"),
        "latitude": ("latitude", "double"),
        "longitude": ("longitude", "double"),
        "timezone": ("timezone", "string"),
        "gmt": ("gmt", "double"),
        "geoname_id": ("geoname_id", "bigint"),
    },
)
RESOURCES = {resource.name: resource for resource in (COUNTRIES, CITIES)}
GEODATA = [column for column, _ in CITIES.fields.values()]

# City items also include a country code, which name-based enrichment ignores.
PLACED_CITIES = replace(
    CITIES, fields={**CITIES.fields, "country_iso2": ("lookup_iso2", "string")}
)

# Deduplication keeps the last item in this sort order.
ITEM_ORDER = ["pull_id", "page_offset", "response_id", "position"]

_RESPONSE_COLUMNS = ["response_id", "pull_id", "resource", "page_offset"]


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Parse each response into a `usable` flag, pagination `count` and `total`, and `data`.

    A response is usable if it succeeded and its body is one complete JSON object with a `data`
    array. Items remain JSON strings so that a malformed item cannot affect the others.
    """
    # `from_json` ignores trailing content. Wrapping the body in an array detects it.
    is_single_value = json_array_length(concat(lit("["), "body", lit("]"))) == 1
    envelope = from_json(
        when(is_success_status() & is_single_value, col("body")),
        "pagination string, data array<string>",
        {"allowSingleQuotes": "false"},
    )
    parsed_df = responses_df.select(*_RESPONSE_COLUMNS, envelope.alias("envelope"))
    pagination_cols = [
        as_number(get_json_object("envelope.pagination", f"$.{name}"), "bigint").alias(
            name
        )
        for name in ("count", "total")
    ]
    data = col("envelope.data")
    return parsed_df.select(
        *_RESPONSE_COLUMNS, data.isNotNull().alias("usable"), *pagination_cols, data
    )


def unusable_responses(responses_df: DataFrame) -> DataFrame:
    """Return the response ID, pull ID, resource and offset of each unusable response."""
    return (
        parse_responses(responses_df)
        .filter("NOT usable")
        .select(_RESPONSE_COLUMNS)
        .distinct()
    )


def _explode_raw_items(responses_df: DataFrame, resource: Resource) -> DataFrame:
    parsed_df = parse_responses(responses_df.filter(col("resource") == resource.name))
    # Exploding the column directly would make Spark add a filter that parses each body again.
    return numbered(parsed_df, _RESPONSE_COLUMNS, coalesce("data", array()))


def items(responses_df: DataFrame, resource: Resource) -> DataFrame:
    """Explode the resource's usable responses into `item` structs with their `position`."""
    parsed_item = from_json("item", resource.item_schema)
    return _explode_raw_items(responses_df, resource).withColumn("item", parsed_item)


def build_lookup(responses_df: DataFrame, resource: Resource) -> DataFrame:
    """Return the declared fields of the latest item for each exact name, as strings."""
    return extract_declared_fields(
        get_latest_json_items(responses_df, resource), resource
    )


def get_latest_json_items(responses_df: DataFrame, resource: Resource) -> DataFrame:
    """Return the latest `item` for each exact `name`, as raw JSON."""
    name = from_json("item", f"{resource.key} string")[resource.key].alias("name")
    items_df = _explode_raw_items(responses_df, resource).select(
        *ITEM_ORDER, "item", name
    )
    return (
        last_per_group(items_df, ["name"], ITEM_ORDER).select("name", "item").dropna()
    )


def extract_declared_fields(items_df: DataFrame, resource: Resource) -> DataFrame:
    """Extract the resource's fields from the output of `get_latest_json_items`."""
    return items_df.select(
        from_json("item", resource.item_schema).alias("item")
    ).select("item.*")


def typed_fields(resource: Resource) -> list[Column]:
    """Return the resource's fields, cast to their target types and aliased to their columns."""
    return [
        (col(field) if dtype == "string" else as_number(field, dtype)).alias(column)
        for field, (column, dtype) in resource.fields.items()
    ]


def _cast_lookup(lookup_df: DataFrame, resource: Resource, join_key: str) -> DataFrame:
    match_flag = lit(True).alias(f"{join_key}_matched")
    return lookup_df.select(
        col(resource.key).alias(join_key), match_flag, *typed_fields(resource)
    )


@dataclass(frozen=True)
class Lookups:
    """The country and city lookup tables, each with string columns and one row per exact name."""

    countries: DataFrame
    cities: DataFrame

    @classmethod
    def from_responses(cls, responses_df: DataFrame) -> Self:
        return cls(
            build_lookup(responses_df, COUNTRIES), build_lookup(responses_df, CITIES)
        )

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        """Build the lookups from the responses in `data_dir`."""
        return cls.from_responses(read_landed(spark, data_dir, "lookup_responses"))

    @classmethod
    def empty(cls, spark: SparkSession) -> Self:
        return cls(
            *(
                empty_frame(spark, resource.item_schema)
                for resource in (COUNTRIES, CITIES)
            )
        )

    def materialized(self, *names: str) -> Self:
        """Return a copy with the named lookups (both by default) materialized.

        Call this before enriching individual records. Spark can then broadcast a lookup if its
        files are small, or otherwise split the skewed partition of a frequently fetched city,
        which it cannot do when the join directly follows the lookup's aggregation.
        """
        lookup_dfs = dict(vars(self))
        names = names or tuple(RESOURCES)
        materialized_dfs = run_concurrently(
            self.cities.sparkSession,
            lambda name: materialize(lookup_dfs[name], name),
            names,
        )
        return type(self)(**lookup_dfs | dict(zip(names, materialized_dfs)))

    def add_country_fields(self, df: DataFrame) -> DataFrame:
        """Left join on the exact `country`, adding `country_matched` and the lookup fields."""
        label = concat("currency_name", lit(" ("), "country", lit(")"))
        lookup_df = _cast_lookup(self.countries, COUNTRIES, "country").withColumn(
            "currency_label", when(col("currency_code").isNotNull(), label)
        )
        return df.join(lookup_df, "country", "left").fillna(False, "country_matched")

    def add_city_fields(self, df: DataFrame) -> DataFrame:
        """Left join on the exact `city`, adding `city_matched` and the lookup fields."""
        lookup_df = _cast_lookup(self.cities, CITIES, "city")
        return df.join(lookup_df, "city", "left").fillna(False, "city_matched")
