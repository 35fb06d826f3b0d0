"""Data quality checks: constraint violations, stale data, name conflicts and entity resolution."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    nullif,
    struct,
    upper,
    when,
)

from wanderlake.functions.geo import has_valid_coordinates
from wanderlake.functions.text import fold
from wanderlake.functions.values import as_number
from wanderlake.operators import reshape
from wanderlake.operators.facts import attribute_ids, city_ids
from wanderlake.operators.identities import (
    EXTERNAL,
    LINK,
    PLACE_COLUMNS,
    PROFILE,
    resolve_mentions,
)
from wanderlake.operators.lookups import COUNTRIES, PLACED_CITIES, build_lookup, items
from wanderlake.operators.pages import UNNAMED
from wanderlake.operators.ranking import last_per_group
from wanderlake.session import run_concurrently
from wanderlake.sources.landed import read_landed
from wanderlake.sources.schemas import (
    ENTRY_LISTS,
    FOREIGN_KEYS,
    LINK_LISTS,
    PRO_CON_LISTS,
)
from wanderlake.sources.scratch import materialize
from wanderlake.sources.store import Store

# Columns with a unique constraint, in addition to the merge keys.
UNIQUE_COLUMNS = (
    ("countries", "iso2"),
    ("countries", "iso3"),
    ("countries", "iso_numeric"),
    ("cities", "iata_code"),
)

_VALUE_KEY = ["scope", "value"]


def _select_column_values(
    store: Store, table: str, column: str, scope: str
) -> DataFrame:
    label_exprs = [
        f"'{table}' AS table_name",
        f"'{column}' AS column_name",
        f"'{scope}' AS scope",
    ]
    non_null_rows = store.read(table).filter(f"{column} IS NOT NULL")
    return non_null_rows.selectExpr("id", *label_exprs, f"{column} AS value")


def _select_normalized_values(store: Store, table: str, column: str) -> DataFrame:
    return _select_column_values(store, table, column, column).withColumn(
        "value", fold("string(value)")
    )


def _to_violations(rule: str, invalid_values: DataFrame) -> DataFrame:
    return invalid_values.select(
        "table_name", "id", "column_name", lit(rule).alias("rule")
    )


def _find_unique_violations(store: Store) -> DataFrame:
    codes = reduce(
        DataFrame.union,
        (_select_normalized_values(store, *key) for key in UNIQUE_COLUMNS),
    )
    duplicates = materialize(
        codes.groupBy(_VALUE_KEY).count().filter("count > 1"), "shared-values"
    )
    return _to_violations("unique", codes.join(duplicates, _VALUE_KEY, "left_semi"))


def broken_references_and_domains(store: Store) -> DataFrame:
    """Return the 'foreign_key' and 'domain' violations reported by `check_constraints`."""
    references = reduce(
        DataFrame.union, (_select_column_values(store, *key) for key in FOREIGN_KEYS)
    )
    parents = sorted({parent for _, _, parent in FOREIGN_KEYS})
    parent_ids = reduce(
        DataFrame.union,
        (_select_column_values(store, parent, "id", parent) for parent in parents),
    )
    dangling_ids = (
        references.select(_VALUE_KEY)
        .distinct()
        .join(parent_ids, _VALUE_KEY, "left_anti")
    )
    orphans = references.join(
        materialize(dangling_ids, "dangling-ids"), _VALUE_KEY, "left_semi"
    )

    value = col("value")
    pro_con_types = [code.lower() for code in PRO_CON_LISTS]
    invalid_links = _select_column_values(
        store, "city_relationships", "type", "type"
    ).filter(~value.isin(*LINK_LISTS))
    invalid_pros_cons = _select_normalized_values(
        store, "pros_and_cons", "type"
    ).filter(~value.isin(pro_con_types))
    domain_violations = _to_violations("domain", invalid_links).union(
        _to_violations("domain", invalid_pros_cons)
    )
    return _to_violations("foreign_key", orphans).union(domain_violations)


def check_constraints(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return rows that violate a 'unique', 'foreign_key' or 'domain' constraint. Nulls are ignored.

    Loads never reject rows for these violations, so they are reported here. Invalid values are
    found by aggregation first; there are few of them, so finding their rows needs no table shuffle.
    """
    store = Store.open(spark, store_dir)
    checks = (_find_unique_violations, broken_references_and_domains)
    return reduce(
        DataFrame.union, run_concurrently(spark, lambda check: check(store), checks)
    )


def duplicate_reviews(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return groups of duplicate reviews with the same city, date and text.

    The table has no merge key to prevent duplicates. Keep only `first_id` to deduplicate a group.
    Null dates compare as equal, as do null texts, and orphaned reviews are included.
    """
    review_key = ["id_city", "published_date", "description"]
    return (
        Store.open(spark, store_dir)
        .read("reviews")
        .groupBy(review_key)
        .agg(F.min("id").alias("first_id"), count("*").alias("n_copies"))
        .filter(col("n_copies") > 1)
    )


def withdrawn_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored scores, facts and prices that no longer appear on the city's page.

    Loads never delete rows, so these stale values remain in reports. A value is withdrawn if it is
    missing from the latest record that has its tab; missing or malformed tabs are ignored.
    """
    store = Store.open(spark, data_dir)
    records = read_landed(spark, data_dir, "city_records")
    stack_args = ", ".join(f"'{tab}', {column}" for tab, column in ENTRY_LISTS.items())
    name_columns = (
        expr(f"{column}.name AS {column}") for column in ENTRY_LISTS.values()
    )
    record_tabs = reshape.select_with_city_key(records, *name_columns).selectExpr(
        "city_key", "seen", f"stack({len(ENTRY_LISTS)}, {stack_args}) AS (tab, names)"
    )
    tab_key = ["id_city", "tab"]
    latest_tabs = last_per_group(record_tabs.dropna(), ["city_key", "tab"], ["seen"])
    latest_tabs = materialize(
        latest_tabs.join(city_ids(store.read("cities")), "city_key"), "latest-tabs"
    )
    current_attributes = latest_tabs.withColumn("name", explode("names")).withColumn(
        "name_key", fold("name")
    )
    return (
        store.read("city_attributes")
        .join(attribute_ids(store.read("tab_attributes")), "id_attribute")
        .join(latest_tabs, tab_key)
        .join(current_attributes, [*tab_key, "name_key"], "left_anti")
        .select("id", "city_key", "tab", "name_key", "description", "seen.fetched_at")
        .withColumnRenamed("fetched_at", "missed_at")
    )


def namesake_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return city names recorded in multiple countries, which a merge by name would collapse.

    There is one row per name and country; `is_latest` flags the country that the merge would keep.
    """
    records = read_landed(spark, data_dir, "city_records")
    named_records = records.filter(
        (col("city") != UNNAMED) & (col("country") != UNNAMED)
    )
    city_countries = (
        reshape.select_with_city_key(
            named_records, fold("country").alias("country_key")
        )
        .distinct()
        .groupBy("city_key", "country_key")
        .agg(
            count("*").alias("n_records"),
            F.min("seen.fetched_at").alias("first_seen"),
            F.max("seen").alias("latest"),
        )
    )
    city_window = Window.partitionBy("city_key")
    return (
        city_countries.withColumn("n_countries", count("*").over(city_window))
        .withColumn("last_seen", col("latest.fetched_at"))
        .withColumn("is_latest", col("latest") == F.max("latest").over(city_window))
        .filter(col("n_countries") > 1)
        .drop("n_countries", "latest")
    )


def _get_lookup_mentions(responses: DataFrame, countries: DataFrame) -> DataFrame:
    """Return all city lookup items, including same-name cities, with country names by ISO code."""
    coordinates = [
        as_number(f"item.{c}", "double").alias(c) for c in ("latitude", "longitude")
    ]
    cities = items(responses, PLACED_CITIES).select(
        col("response_id").alias("origin"),
        col("item.city_name").alias("name"),
        col("item.country_iso2").alias("iso2"),
        nullif(as_number("item.geoname_id", "bigint"), lit(0)).alias("place_id"),
        nullif(upper("item.iata_code"), lit("")).alias("place_code"),
        when(has_valid_coordinates(*coordinates), struct(*coordinates)).alias(
            "position"
        ),
    )
    stored_names = countries.selectExpr("iso2", "name", "1 AS preference")
    lookup_names = build_lookup(responses, COUNTRIES).selectExpr(
        "country_iso2", "country_name", "2"
    )
    country_names = (
        stored_names.union(lookup_names)
        .groupBy("iso2")
        .agg(F.min(struct("preference", "name"))["name"].alias("country"))
    )
    # Safe to broadcast: there are only 676 two-letter uppercase codes.
    return cities.join(
        broadcast(country_names.filter("iso2 RLIKE '^[A-Z]{2}$'")), "iso2", "left"
    )


def resolve_city_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve city names from the store, records, related lists and the lookup to city identities.

    There is one row per `source`, `name` and `country`. Rows that refer to the same city share an
    `identity`; see `resolve_mentions` for the rules. Join back on name and country to apply it.
    """
    store = Store.open(spark, data_dir)
    records = read_landed(spark, data_dir, "city_records")
    countries = store.read("countries")
    cities_with_country = store.read("cities").join(
        countries.selectExpr("id AS id_country", "name AS country"),
        "id_country",
        "left",
    )
    null_country = lit(None).cast("string").alias("country")
    sources = {
        "store": cities_with_country.withColumnRenamed("id", "origin"),
        "record": records.selectExpr("record_id AS origin", "city AS name", "country"),
        "related": records.select(
            col("record_id").alias("origin"),
            explode(reshape.related_names()).alias("name"),
            null_country,
        ),
        "lookup": _get_lookup_mentions(
            read_landed(spark, data_dir, "lookup_responses"), countries
        ),
    }
    # Stored locations were matched by name alone, so only trust those from the lookup service.
    place_columns_by_source = {"lookup": PLACE_COLUMNS}
    country = nullif("country", lit(UNNAMED)).alias("country")
    tagged_sources = (
        df.select(
            lit(kind).alias("source"),
            "name",
            country,
            "origin",
            *place_columns_by_source.get(kind, []),
        )
        for kind, df in sources.items()
    )
    source = col("source")
    authority = when(source == "lookup", EXTERNAL).when(source == "related", LINK)
    mentions = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_sources)
        .filter(col("name") != UNNAMED)
        .groupBy("source", "name", "country")
        .agg(
            count_distinct("origin").alias("n_mentions"),
            *(F.min(c).alias(c) for c in PLACE_COLUMNS),
        )
        .withColumn("authority", authority.otherwise(PROFILE))
    )
    return resolve_mentions(mentions).drop("authority", *PLACE_COLUMNS)
