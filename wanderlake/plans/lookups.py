"""Jobs on the country and city lookups: flattening, coverage, snapshots and enrichment."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    from_json,
    least,
    lit,
    sequence,
    struct,
    when,
)

from wanderlake.functions.text import fold
from wanderlake.operators.lookups import (
    CITIES,
    COUNTRIES,
    GEODATA,
    ITEM_ORDER,
    PLACED_CITIES,
    RESOURCES,
    Lookups,
    extract_declared_fields,
    items,
    parse_responses,
    typed_fields,
    unusable_responses,
    get_latest_json_items,
)
from wanderlake.operators.ranking import last_per_group
from wanderlake.operators.spelling import join_within_one_edit
from wanderlake.sources.files import HadoopFiles
from wanderlake.sources.landed import landed_path, read_landed, read_landed_path
from wanderlake.sources.scratch import materialize, new_scratch_path
from wanderlake.sources.snapshots import read_snapshot, save_as_object, save_as_table
from wanderlake.sources.store import Store

_RESPONSES_TABLE = "lookup_responses"
_SNAPSHOT_WRITERS = {COUNTRIES.name: save_as_object, CITIES.name: save_as_table}

# Expected pages are generated in blocks of this size to distribute large pulls across tasks.
_PAGES_PER_BLOCK = 10_000


def flatten_lookup_responses(
    spark: SparkSession, data_dir: str, unusable_dir: str | None = None
) -> DataFrame:
    """Flatten usable responses to one row per item, with its offset in the pull, name and code.

    Unusable responses are logged to `unusable_dir`.
    """
    responses = read_landed(spark, data_dir, _RESPONSES_TABLE)
    unusable_responses(responses).write.parquet(
        unusable_dir or new_scratch_path(spark, "unusable")
    )
    item_offset = col("page_offset").cast("bigint") + col("position") - 1
    resource_dfs = [
        items(responses, resource).select(
            "response_id",
            item_offset.alias("item_offset"),
            "pull_id",
            "resource",
            col("item")[resource.key].alias("name"),
            col("item")[resource.code].alias("code"),
        )
        for resource in RESOURCES.values()
    ]
    return reduce(DataFrame.union, resource_dfs).distinct()


def lookup_page_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected pages of each pull, with their attempt count and `landed` flag.

    The page count comes from the latest usable response at offset 0. If there is none, only the
    first page is expected.
    """
    pull_keys = ["pull_id", "resource"]
    page_keys = ["pull_id", "resource", "page_offset"]
    is_first_page = col("usable") & (col("page_offset") == 0)
    attempts = (
        parse_responses(read_landed(spark, data_dir, _RESPONSES_TABLE))
        .groupBy(page_keys)
        .agg(
            count_distinct("response_id").alias("n_attempts"),
            F.max("usable").alias("landed"),
            F.max(when(is_first_page, struct("response_id", "count", "total"))).alias(
                "first"
            ),
        )
    )
    attempts = materialize(attempts, "lookup-attempts")
    is_paginated = "first.count > 0 AND first.total > 0"
    pulls = (
        attempts.groupBy(pull_keys)
        .agg(F.max("first").alias("first"))
        .selectExpr(
            *pull_keys,
            f"if({is_paginated}, first.count, 0) AS step",
            f"if({is_paginated}, (first.total - 1) div first.count, 0) AS last",
        )
    )
    block_starts = sequence(lit(0), "last", lit(_PAGES_PER_BLOCK))
    page_numbers = sequence(
        "start", least("last", col("start") + (_PAGES_PER_BLOCK - 1))
    )
    expected_pages = (
        pulls.withColumn("start", explode(block_starts))
        .repartition(spark.sparkContext.defaultParallelism, *pull_keys, "start")
        .withColumn("number", explode(page_numbers))
        .select(*pull_keys, (col("number") * col("step")).alias("page_offset"))
    )
    coverage = expected_pages.join(attempts.drop("first"), page_keys, "left")
    return coverage.fillna({"n_attempts": 0, "landed": False})


def refresh_snapshot(
    spark: SparkSession, responses_path: str, resource: str, snapshot_path: str
) -> DataFrame:
    """Return each `name` and full JSON `item` from the 'countries' or 'cities' snapshot.

    Responses are read only to rebuild a missing or empty snapshot.
    """
    if resource not in RESOURCES:
        raise ValueError(
            f"unknown resource {resource!r}; choose from {tuple(RESOURCES)}"
        )
    if read_snapshot(spark, snapshot_path).isEmpty():
        responses = read_landed_path(spark, responses_path, _RESPONSES_TABLE)
        _SNAPSHOT_WRITERS[resource](
            get_latest_json_items(responses, RESOURCES[resource]), snapshot_path
        )
    return read_snapshot(spark, snapshot_path)


def refresh_lookup(
    spark: SparkSession, responses_path: str, resource: str, snapshot_path: str
) -> DataFrame:
    """Run `refresh_snapshot` and extract the enrichment fields as strings."""
    snapshot = refresh_snapshot(spark, responses_path, resource, snapshot_path)
    return extract_declared_fields(snapshot, RESOURCES[resource])


def refresh_country_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an initial country lookup snapshot and read it back as a later run would."""
    responses_path = landed_path(data_dir, _RESPONSES_TABLE)
    snapshot_path = f"{new_scratch_path(spark, 'snapshots')}/countries.json"
    refresh_lookup(spark, responses_path, COUNTRIES.name, snapshot_path)
    return refresh_lookup(spark, responses_path, COUNTRIES.name, snapshot_path)


def refresh_city_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate an empty city lookup snapshot and read it back as a later run would."""
    responses_path = landed_path(data_dir, _RESPONSES_TABLE)
    snapshot_path = f"{new_scratch_path(spark, 'snapshots')}/cities.json"
    HadoopFiles(spark).create_text(snapshot_path, "{}")
    refresh_lookup(spark, responses_path, CITIES.name, snapshot_path)
    return refresh_lookup(spark, responses_path, CITIES.name, snapshot_path)


def snapshot_whole_items(
    spark: SparkSession, data_dir: str, snapshots_dir: str | None = None
) -> DataFrame:
    """Save both lookups as `<resource>.json` and return one row per field of each saved item.

    `json_type` is the field's source JSON type. `value` holds its text for strings and integers.
    """
    responses_path = landed_path(data_dir, _RESPONSES_TABLE)
    if snapshots_dir is None:
        snapshots_dir = new_scratch_path(spark, "snapshots")
        HadoopFiles(spark).create_text(f"{snapshots_dir}/{COUNTRIES.name}.json", "{}")
    snapshots = (
        refresh_snapshot(
            spark, responses_path, resource, f"{snapshots_dir}/{resource}.json"
        ).select(
            lit(resource).alias("resource"),
            "name",
            from_json("item", "map<string, string>").alias("texts"),
            from_json("item", "map<string, variant>").alias("variants"),
        )
        for resource in RESOURCES
    )
    members = "arrays_zip(map_keys(texts), map_values(texts), map_values(variants))"
    fields = reduce(DataFrame.union, snapshots).selectExpr(
        "*", f"posexplode({members}) AS (n, member)"
    )
    # Keep the last occurrence of a duplicate JSON key.
    deduped = fields.filter(
        "array_position(reverse(map_keys(texts)), member.`0`) = size(texts) - n"
    )
    json_type = """CASE regexp_extract(schema_of_variant(member.`2`), '^[A-Z]+', 0)
        WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
        WHEN 'OBJECT' THEN 'object' ELSE if(member.`1` IS NULL, 'null', 'number') END"""
    is_str_or_int = (
        "json_type = 'string' OR json_type = 'number' AND member.`1` RLIKE '^-?[0-9]+$'"
    )
    return deduped.selectExpr(
        *("resource", "name", "member.`0` AS field", f"{json_type} AS json_type"),
        f"if({is_str_or_int}, member.`1`, NULL) AS value",
    )


def enrich_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each record's country with its codes, population, currency and phone prefix."""
    lookups = Lookups.read(spark, data_dir)
    records = (
        read_landed(spark, data_dir, "city_records")
        .select("record_id", "country")
        .distinct()
    )
    return (
        lookups.materialized(COUNTRIES.name)
        .add_country_fields(records)
        .selectExpr(
            *("record_id", "country", "country_matched AS matched"),
            *("iso2", "iso3", "iso_numeric", "population"),
            *("currency_code", "currency_label", "fips_code", "phone_prefix"),
        )
    )


def enrich_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each record's city with its IATA code, coordinates and time zone."""
    lookups = Lookups.read(spark, data_dir)
    records = (
        read_landed(spark, data_dir, "city_records")
        .select("record_id", "city")
        .distinct()
    )
    enriched = lookups.materialized(CITIES.name).add_city_fields(records)
    return enriched.selectExpr("record_id", "city", "city_matched AS matched", *GEODATA)


def lookup_miss_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match unmatched cities to all lookup names within one edit after normalization."""
    lookups = Lookups.read(spark, data_dir)
    city_lookup = lookups.materialized(CITIES.name).cities
    lookup_names = city_lookup.select(col(CITIES.key).alias("lookup_name"), "iata_code")
    cities = read_landed(spark, data_dir, "city_records").select("city").distinct()
    unmatched = cities.join(
        lookup_names, col("city") == col("lookup_name"), "left_anti"
    )
    candidates = join_within_one_edit(
        unmatched, fold("city"), lookup_names, fold("lookup_name")
    )
    return candidates.select("city", "lookup_name", "distance", "iata_code")


def wrong_country_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored cities that the lookup matches to a city of the same name in another country.

    Only two-letter country codes are compared, after normalization. If the lookup also has items
    with that name in the correct country, the last one's geodata is returned as the replacement.
    """
    store = Store.open(spark, data_dir)
    has_valid_code = col("code").rlike(r"\A[a-z]{2}\z")
    city_items = items(read_landed(spark, data_dir, _RESPONSES_TABLE), PLACED_CITIES)
    normalized = city_items.select(*ITEM_ORDER, "item.*").withColumn(
        "code", fold("country_iso2")
    )
    per_country = last_per_group(normalized, [CITIES.key, "code"], ITEM_ORDER)
    per_country = materialize(
        per_country.withColumnRenamed(CITIES.key, "city"), "city-items"
    )
    matches = last_per_group(per_country, ["city"], ITEM_ORDER).filter(has_valid_code)
    matches = matches.selectExpr(
        "city", "code AS lookup_code", "country_iso2 AS lookup_iso2"
    )
    has_replacement = lit(True).alias("has_replacement")
    replacements = per_country.select(
        "city", "code", has_replacement, *typed_fields(CITIES)
    )

    countries = store.read("countries").selectExpr("id AS id_country", "iso2")
    return (
        store.read("cities")
        .selectExpr("id AS id_city", "name AS city", "id_country")
        .join(
            countries.withColumn("code", fold("iso2")).filter(has_valid_code),
            "id_country",
        )
        .join(matches, "city")
        .filter("code <> lookup_code")
        .join(replacements, ["city", "code"], "left")
        .select("id_city", "city", "iso2", "lookup_iso2", "has_replacement", *GEODATA)
        .fillna(False, "has_replacement")
    )
