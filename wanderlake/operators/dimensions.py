"""Build dimension table upserts (see `build_change_set`) and inserts from city records.

Records are reduced to one row per key with map-side partial aggregation before any join, so a hot
key, such as a city that makes up a third of the crawl, costs no more to merge than any other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    expr,
    max_by,
    min_by,
    posexplode,
    struct,
    when,
    xxhash64,
)

from wanderlake.functions.text import fold
from wanderlake.operators import reshape
from wanderlake.operators.lookups import GEODATA, Lookups
from wanderlake.operators.merge import Stamp, build_inserts, build_change_set
from wanderlake.operators.ranking import first_per_group, last_per_group

COUNTRY_LOOKUP_COLUMNS = [
    "iso2",
    "iso3",
    "iso_numeric",
    "population",
    "fips_code",
    "phone_prefix",
]


def _name_key(df: DataFrame) -> Column:
    """Return the existing `key` column if present, otherwise the normalised `name`."""
    return col("key") if "key" in df.columns else fold("name")


def ids_by_name(df: DataFrame, key_column: str, id_column: str) -> DataFrame:
    """Return a lookup from normalised name (`key_column`) to id (`id_column`)."""
    return df.select(_name_key(df).alias(key_column), col("id").alias(id_column))


def _with_name_key(df: DataFrame) -> DataFrame:
    return df.withColumn("key", _name_key(df))


def extract_city_mentions(records: DataFrame, with_related: bool) -> DataFrame:
    """Return one row per `city` mention, with its `key`. A record's own city has `index` 0."""
    related = reshape.related_names() if with_related else array()
    names = posexplode(concat(array("city"), related)).alias("index", "city")
    mentions = records.select(reshape.record_order(), "city_rank", "country", names)
    return mentions.withColumn("key", fold("city"))


def _latest_per_country_spelling(records: DataFrame, lookups: Lookups) -> DataFrame:
    """Enrich the latest record for each country spelling, since the lookup matches exact text."""
    countries = records.select("country", reshape.record_order(), "continent")
    return lookups.add_country_fields(last_per_group(countries, ["country"], ["seen"]))


def new_continents(existing: DataFrame, records: DataFrame, stamp: Stamp) -> DataFrame:
    """Build inserts for new continents, using the spelling from the earliest record."""
    continents = _with_name_key(
        records.select(reshape.record_order(), col("continent").alias("name"))
    )
    incoming = first_per_group(continents, ["key"], ["seen", "name"]).drop("seen")
    return build_inserts(_with_name_key(existing), incoming, ["key"], stamp)


def currency_changes(
    existing: DataFrame, records: DataFrame, lookups: Lookups, stamp: Stamp
) -> DataFrame:
    """Build currency upserts by code. A shared currency takes its label from the latest country."""
    currencies = (
        _latest_per_country_spelling(records, lookups)
        .selectExpr("seen", "currency_code AS code", "currency_label AS name")
        .dropna(subset="code")
    )
    incoming = last_per_group(
        currencies.withColumn("key", fold("code")), ["key"], ["seen"]
    )
    existing_with_key = existing.withColumn("key", fold("code"))
    return build_change_set(
        existing_with_key, incoming, ["key"], stamp, {"seen": ["name"]}
    )


def country_changes(
    existing: DataFrame,
    records: DataFrame,
    lookups: Lookups,
    continents: DataFrame,
    stamp: Stamp,
) -> DataFrame:
    """Build country upserts by name.

    The latest record sets the spelling, continent and currency, so a lookup miss clears the
    currency. Codes and population come from the latest record that matched the lookup, and are
    preserved on a miss.
    """
    record_columns = ["name", "continent_key", "currency_code", "currency_name"]
    spellings = _latest_per_country_spelling(records, lookups).withColumns(
        {
            "key": fold("country"),
            "name": col("country"),
            "continent_key": fold("continent"),
            "currency_name": col("currency_label"),
            "looked_up": when(col("country_matched"), col("seen")),
        }
    )
    continent_names = continents.select(fold("name"), "name").toDF(
        "continent_key", "continent"
    )
    incoming = (
        spellings.groupBy("key")
        .agg(
            max_by(struct("seen", *record_columns), "seen").alias("page"),
            max_by(struct("looked_up", *COUNTRY_LOOKUP_COLUMNS), "looked_up").alias(
                "item"
            ),
        )
        .select("key", "page.*", "item.*")
        .join(continent_names, "continent_key")
    )
    return build_change_set(
        _with_name_key(existing).withColumn("continent_key", fold("continent")),
        incoming,
        ["key"],
        stamp,
        updates={
            "seen": [*record_columns, "continent"],
            "looked_up": COUNTRY_LOOKUP_COLUMNS,
        },
        uncompared=["continent", "currency_name"],
    )


def city_changes(
    existing: DataFrame,
    records: DataFrame,
    lookups: Lookups,
    countries: DataFrame,
    stamp: Stamp,
    with_stubs: bool = True,
) -> DataFrame:
    """Build city upserts by name.

    The latest record sets every field, so a lookup miss clears the lookup fields. Related cities
    are identified by name only, so same-named cities in different countries are merged. With
    `with_stubs`, related cities with no existing row and no record get a name-only stub row.
    """
    city_record = when(
        col("index") == 0, struct("seen", "city", "city_rank", "country")
    )
    cities = (
        extract_city_mentions(records, with_stubs)
        .groupBy(xxhash64("key"), "key")
        .agg(
            F.max(city_record).alias("page"),
            F.min(struct("seen", "city")).alias("mention"),
        )
        .select(
            "key",
            "page.seen",
            "page.city_rank",
            coalesce("page.city", "mention.city").alias("city"),
            fold("page.country").alias("country_key"),
        )
        .join(
            ids_by_name(countries, "country_key", "id_country"), "country_key", "left"
        )
    )
    has_record = col("seen").isNotNull().alias("has_record")
    geodata = [when(has_record, col(name)).alias(name) for name in GEODATA]
    incoming = lookups.add_city_fields(cities).select(
        "key",
        "seen",
        col("city").alias("name"),
        "city_rank",
        "id_country",
        *geodata,
        has_record
    )
    updates = {"seen": ["name", "city_rank", "id_country", *GEODATA]}
    return build_change_set(_with_name_key(existing), incoming, ["key"], stamp, updates)


def register_cities(
    existing: DataFrame, records: DataFrame, stamp: Stamp, with_stubs: bool = True
) -> DataFrame:
    """Build a change set of name-only rows for new cities, including related ones if `with_stubs`."""
    incoming = (
        extract_city_mentions(records, with_stubs)
        .groupBy("key")
        .agg(
            expr("min(struct(seen, city)).city AS name"),
            expr("min(index) = 0 AS has_record"),
        )
    )
    return build_change_set(_with_name_key(existing), incoming, ["key"], stamp)


def find_related_only_names(records: DataFrame) -> DataFrame:
    """Return `key`, earliest `name` and referencing `n_records` for related cities with no record."""
    names = posexplode(concat(array("city"), reshape.related_names())).alias(
        "index", "name"
    )
    names_per_record = (
        records.select(reshape.record_order(), names)
        .withColumn("key", fold("name"))
        .groupBy("key", "seen")
        .agg(F.min("name").alias("name"), F.min("index").alias("index"))
    )
    return (
        names_per_record.groupBy("key")
        .agg(
            min_by("name", "seen").alias("name"),
            count("*").alias("n_records"),
            F.min("index").alias("index"),
        )
        .filter(col("index") > 0)
        .drop("index")
    )


def new_stubs(
    existing: DataFrame, related_only_names: DataFrame, stamp: Stamp
) -> DataFrame:
    """Build name-only inserts for names from `find_related_only_names` that do not exist yet."""
    return build_inserts(
        _with_name_key(existing),
        related_only_names.select("key", "name"),
        ["key"],
        stamp,
    )


def new_tabs(existing: DataFrame, records: DataFrame, stamp: Stamp) -> DataFrame:
    """Build inserts for new tabs that contain at least one named entry or metric."""
    tabs = (
        reshape.explode_attribute_names(records)
        .select(col("tab").alias("name"))
        .distinct()
    )
    return build_inserts(_with_name_key(existing), _with_name_key(tabs), ["key"], stamp)


def new_tab_attributes(
    existing: DataFrame, records: DataFrame, stamp: Stamp
) -> DataFrame:
    """Build inserts for new attributes, keyed by name and tab, using the earliest spelling."""
    names = reshape.explode_attribute_names(records).withColumn("key", fold("name"))
    incoming = reshape.earliest_per_key(names, ["tab", "key"], "name")
    return build_inserts(_with_name_key(existing), incoming, ["key", "tab"], stamp)
