"""Jobs that merge city records into individual store tables and report each row's merge action.

Like full loads, these jobs run on a copy of the store in `data_dir`, located in `store_dir` if
given and in a new directory otherwise. Inserted and updated rows are timestamped with `at`. Results
are read back from the written tables and keyed by normalized name rather than id. Orphaned rows
remain in the tables but are omitted from the results because their names cannot be resolved.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, upper, when

from wanderlake.functions.text import fold
from wanderlake.functions.values import timestamp_literal
from wanderlake.operators import dimensions
from wanderlake.operators.dimensions import COUNTRY_LOOKUP_COLUMNS, ids_by_name
from wanderlake.operators.facts import attribute_ids, city_ids, undated_reviews
from wanderlake.operators.lookups import GEODATA, Lookups
from wanderlake.operators.merge import INSERTED, UPDATED
from wanderlake.plans.ingest import (
    BATCH_TIME,
    SECOND_BATCH_FROM,
    SECOND_BATCH_TIME,
    new_batch_id,
    split_batches,
    open_working_copy,
)
from wanderlake.plans.load import BatchLoad
from wanderlake.sources.buckets import enable_bucketed_joins
from wanderlake.sources.landed import read_landed
from wanderlake.sources.schemas import LANDED_SCHEMAS, WEATHER
from wanderlake.sources.scratch import empty_frame, materialize
from wanderlake.sources.store import Store

_GEOGRAPHY_TABLES = ("continents", "currencies", "countries")
_DICTIONARY_TABLES = ("tabs", "tab_attributes")


def _create_load(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    at: datetime,
    *tables: str,
) -> BatchLoad:
    """Create a batch load for `tables`, with lookup enrichment only if they include currencies."""
    store = open_working_copy(spark, data_dir, store_dir, tables)
    records = read_landed(spark, data_dir, "city_records")
    lookups = Lookups.read(spark, data_dir) if "currencies" in tables else None
    return BatchLoad(
        store, records, new_batch_id(), at, lookups, "city_relationships" in tables
    )


def _run_merge(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    at: datetime,
    *tables: str,
) -> BatchLoad:
    load = _create_load(spark, data_dir, store_dir, at, *tables)
    logs = (
        {"rejected_reviews": undated_reviews(load.records)}
        if "reviews" in tables
        else {}
    )
    load.write(*tables, **logs)
    load.publish()
    return load


def _with_city_key(load: BatchLoad, df: DataFrame) -> DataFrame:
    return df.join(city_ids(load.outcome("cities")), "id_city")


def merge_continents(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    at: datetime = BATCH_TIME,
) -> DataFrame:
    """Insert new continents, preserving the spelling of existing ones."""
    continents = _run_merge(spark, data_dir, store_dir, at, "continents").outcome(
        "continents"
    )
    return continents.select(fold("name").alias("continent_key"), "name", "action")


def merge_currencies(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    at: datetime = BATCH_TIME,
) -> DataFrame:
    """Upsert currencies for the records that match the country lookup."""
    currencies = _run_merge(spark, data_dir, store_dir, at, "currencies").outcome(
        "currencies"
    )
    return currencies.select(fold("code").alias("code_key"), "name", "action")


def merge_countries(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    at: datetime = BATCH_TIME,
) -> DataFrame:
    """Upsert countries with their continent, currency, codes and population."""
    load = _run_merge(spark, data_dir, store_dir, at, *_GEOGRAPHY_TABLES)
    return load.outcome("countries").select(
        fold("name").alias("country_key"),
        "name",
        fold("continent").alias("continent_key"),
        "currency_code",
        *COUNTRY_LOOKUP_COLUMNS,
        "action",
    )


def merge_cities(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    at: datetime = BATCH_TIME,
) -> DataFrame:
    """Upsert the cities that have records, populating stub rows while preserving their ids."""
    load = _run_merge(spark, data_dir, store_dir, at, *_GEOGRAPHY_TABLES, "cities")
    cities = load.outcome("cities")
    countries = ids_by_name(load.outcome("countries"), "country_key", "id_country")
    return cities.join(countries, "id_country", "left").select(
        fold("name").alias("city_key"),
        *("name", "city_rank", "country_key", *GEODATA),
        *("action", "created_on", "updated_on"),
    )


def preview_city_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run `merge_cities` and return the old and new value of every field it would change.

    Use this before a load to see which cities would lose their coordinates because of a lookup
    miss, or be reassigned to the country of another city with the same name.
    """
    columns = ["name", "city_rank", "country_key", *GEODATA]
    store = Store.open(spark, data_dir)
    countries = ids_by_name(store.read("countries"), "country_key", "id_country")
    existing = store.read("cities").join(countries, "id_country", "left")
    before = existing.select(
        "id", fold("name").alias("city_key"), struct(columns).alias("old")
    )
    updated = merge_cities(spark, data_dir).filter(col("action") == UPDATED)
    stack_args = ", ".join(
        f"'{c}', old.{c} <=> {c}, string(old.{c}), string({c})" for c in columns
    )
    unpivot_expr = f"stack({len(columns)}, {stack_args}) AS (column_name, same, old_value, new_value)"
    changes = before.join(updated, "city_key").selectExpr(
        "id AS id_city", "city_key", unpivot_expr
    )
    return changes.filter("NOT same").drop("same")


def insert_stub_cities(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    at: datetime = BATCH_TIME,
) -> DataFrame:
    """Insert name-only stubs for related cities that have no stored row or record of their own.

    Returns each stub with the number of records that reference it.
    """
    load = _create_load(spark, data_dir, store_dir, at, "cities")
    related_only = materialize(
        dimensions.find_related_only_names(load.records), "pageless-names"
    )
    existing = load.store.read_for_update(
        "cities", load.store.parts_of("cities", related_only)
    )
    load.batch.append(
        "cities", dimensions.new_stubs(existing, related_only, load.stamp)
    )
    load.publish()
    stubs = load.outcome("cities").filter(col("action") == INSERTED)
    stubs_with_counts = stubs.join(related_only.drop("name"), "key")
    return stubs_with_counts.select(col("key").alias("city_key"), "name", "n_records")


def assign_city_ids(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    second_from: datetime = SECOND_BATCH_FROM,
) -> DataFrame:
    """Load all referenced cities in two batches and return their ids before, between and after."""
    columns = ["stored_id", "id_after_first", "id"]

    def snapshot_ids(column: str) -> DataFrame:
        return materialize(
            ids_by_name(store.read("cities"), "city_key", column), "city-ids"
        )

    store = open_working_copy(spark, data_dir, store_dir, ["cities"])
    batches = split_batches(read_landed(spark, data_dir, "city_records"), second_from)
    snapshots = [snapshot_ids(columns[0])]
    for records, batch_time, column in zip(
        batches, (BATCH_TIME, SECOND_BATCH_TIME), columns[1:]
    ):
        load = BatchLoad(store, records, new_batch_id(), batch_time)
        load.write("cities")
        store = load.publish()
        snapshots.append(snapshot_ids(column))

    initial, after_first, after_second = snapshots
    first_batch = (
        when(col("stored_id").isNotNull(), 0)
        .when(col("id_after_first").isNotNull(), 1)
        .otherwise(2)
    )
    history = after_second.join(after_first, "city_key", "left").join(
        initial, "city_key", "left"
    )
    return history.select("city_key", first_batch.alias("first_batch"), *columns)


def backfill_city_geodata(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    at: datetime = BATCH_TIME,
) -> DataFrame:
    """Backfill geodata from the lookup for stored cities, including stubs, without a crawl.

    Unlike a regular load, this leaves cities with no lookup match unchanged.
    """
    store = open_working_copy(spark, data_dir, store_dir, ["cities"])
    load = BatchLoad(
        store, empty_frame(spark, LANDED_SCHEMAS["city_records"]), new_batch_id(), at
    )
    lookups = Lookups.read(spark, data_dir)
    existing = store.read_for_update("cities")
    old_geodata = struct(*GEODATA).alias("old")
    to_enrich = existing.select("*", col("name").alias("city"), old_geodata).drop(
        *GEODATA
    )
    needs_update = col("city_matched") & ~col("old").eqNullSafe(struct(*GEODATA))
    changed = lookups.add_city_fields(to_enrich).filter(needs_update)
    refreshed = changed.withColumns(
        {"updated_on": timestamp_literal(at), "action": lit(UPDATED)}
    )
    with enable_bucketed_joins(spark):
        load.upsert("cities", load.batch.stage("refreshed", refreshed))
    load.publish()
    cities = load.outcome("cities")
    return cities.select("id", "name", "city_rank", *GEODATA, "action", "updated_on")


def merge_attribute_dictionary(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    at: datetime = BATCH_TIME,
) -> DataFrame:
    """Insert new tab and attribute names from incoming records into the attribute dictionary."""
    attributes = _run_merge(
        spark, data_dir, store_dir, at, *_DICTIONARY_TABLES
    ).outcome("tab_attributes")
    return attributes.select("tab", fold("name").alias("name_key"), "name", "action")


def merge_city_attributes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    at: datetime = BATCH_TIME,
) -> DataFrame:
    """Upsert each city's scores, facts and prices, retaining those absent from later records."""
    load = _run_merge(
        spark, data_dir, store_dir, at, "cities", *_DICTIONARY_TABLES, "city_attributes"
    )
    merged = _with_city_key(load, load.outcome("city_attributes"))
    return merged.join(
        attribute_ids(load.outcome("tab_attributes")), "id_attribute"
    ).select(
        "city_key", "tab", "name_key", "attribute_value", "description", "url", "action"
    )


def merge_weather(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    at: datetime = BATCH_TIME,
) -> DataFrame:
    """Upsert weather by city, metric and month, retaining months absent from later records."""
    load = _run_merge(
        spark, data_dir, store_dir, at, "cities", *_DICTIONARY_TABLES, "monthly_weather"
    )
    merged = _with_city_key(load, load.outcome("monthly_weather"))
    metrics = load.outcome("tab_attributes").filter(col("tab") == WEATHER)
    return merged.join(
        ids_by_name(metrics, "metric_key", "id_attribute"), "id_attribute"
    ).select(
        "city_key",
        "metric_key",
        "month_number",
        "attribute_value",
        "description",
        "action",
    )


def merge_photos(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    second_from: datetime = SECOND_BATCH_FROM,
) -> DataFrame:
    """Load photos in two batches, deduplicated per city, and report each photo's first `batch`."""
    store = open_working_copy(spark, data_dir, store_dir, ["cities", "photos"])
    batches = split_batches(read_landed(spark, data_dir, "city_records"), second_from)
    for records, batch_time in zip(batches, (BATCH_TIME, SECOND_BATCH_TIME)):
        load = BatchLoad(store, records, new_batch_id(), batch_time, with_stubs=False)
        load.write("cities", "photos")
        store = load.publish()
    photos = _with_city_key(load, load.outcome("photos"))
    batch = when(col("action") == INSERTED, 2).otherwise(1)
    return photos.select(
        "city_key", fold("src").alias("src_key"), "src", batch.alias("batch")
    )


def merge_pros_cons(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    at: datetime = BATCH_TIME,
) -> DataFrame:
    """Insert each city's new pros and cons. The same text can be both a pro and a con."""
    load = _run_merge(spark, data_dir, store_dir, at, "cities", "pros_and_cons")
    return _with_city_key(load, load.outcome("pros_and_cons")).select(
        "city_key",
        upper("type").alias("type"),
        fold("description").alias("description_key"),
        "description",
        "action",
    )


def merge_relationships(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    at: datetime = BATCH_TIME,
) -> DataFrame:
    """Insert new Near, Next and Similar links, creating stubs for unknown cities."""
    load = _run_merge(spark, data_dir, store_dir, at, "cities", "city_relationships")
    merged = _with_city_key(load, load.outcome("city_relationships"))
    related_cities = ids_by_name(
        load.outcome("cities"), "related_key", "id_related_city"
    )
    relationships = merged.join(related_cities, "id_related_city")
    return relationships.select("city_key", "related_key", "type", "action")


def append_new_reviews(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    at: datetime = BATCH_TIME,
) -> DataFrame:
    """Append reviews newer than their city's watermark and return each with its source record."""
    load = _run_merge(spark, data_dir, store_dir, at, "cities", "reviews")
    new_reviews = _with_city_key(
        load, load.outcome("reviews").filter(col("action") == INSERTED)
    )
    return new_reviews.select(
        "record_id", "position", "city_key", "published_date", "description"
    )
