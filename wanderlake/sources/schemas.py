"""Explicit schemas for all tables. Schemas are never inferred from files."""

SCORES = "Scores"
GUIDE = "Digital Nomad Guide"
COSTS = "Cost of Living"
WEATHER = "Weather"
NEAR, NEXT, SIMILAR = 0, 1, 2
PRO, CON = "P", "C"

# Array columns of a city record, keyed by their tab, link type or pro/con type in the store.
ENTRY_LISTS = {SCORES: "scores", GUIDE: "guide", COSTS: "costs"}
LINK_LISTS = {NEAR: "near_cities", NEXT: "next_cities", SIMILAR: "similar_cities"}
PRO_CON_LISTS = {PRO: "pros", CON: "cons"}

_ENTRIES_TYPE = (
    "array<struct<name string, description string, value double, url string>>"
)
_MONTHS_TYPE = "array<struct<month string, value string, description string>>"

RECORD_COLUMNS = {
    "record_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "city": "string",
    "country": "string",
    "continent": "string",
    "city_rank": "int",
    "scores": _ENTRIES_TYPE,
    "guide": _ENTRIES_TYPE,
    "costs": _ENTRIES_TYPE,
    "pros": "array<string>",
    "cons": "array<string>",
    "reviews": "array<struct<description string, published string>>",
    "weather": f"array<struct<name string, months {_MONTHS_TYPE}>>",
    "photos": "array<string>",
    "near_cities": "array<string>",
    "next_cities": "array<string>",
    "similar_cities": "array<string>",
}

# Raw crawl output. Rows with the same value in the first column are duplicates.
LANDED_SCHEMAS = {
    "listing_pages": "listing_id bigint, url string, html string, fetched_at timestamp_ntz",
    "city_pages": (
        "page_id bigint, url string, html string, status_code int, fetched_at timestamp_ntz"
    ),
    "lookup_responses": (
        "response_id bigint, pull_id bigint, resource string, page_offset int, status_code int, "
        "body string, fetched_at timestamp_ntz"
    ),
    "city_records": ", ".join(
        f"{name} {data_type}" for name, data_type in RECORD_COLUMNS.items()
    ),
    "pages": "page_id bigint, url string, html string",
}

_CREATED_COLUMN = "created_on timestamp_ntz"
_AUDIT_COLUMNS = f"{_CREATED_COLUMN}, updated_on timestamp_ntz"

STORE_SCHEMAS = {
    "continents": f"id bigint, name string, {_CREATED_COLUMN}",
    "currencies": f"id bigint, code string, name string, {_AUDIT_COLUMNS}",
    "countries": (
        "id bigint, name string, continent string, iso2 string, iso3 string, iso_numeric int, "
        "population bigint, currency_code string, currency_name string, fips_code string, "
        f"phone_prefix string, {_AUDIT_COLUMNS}"
    ),
    "cities": (
        "id bigint, name string, city_rank int, id_country bigint, iata_code string, "
        "latitude double, longitude double, timezone string, gmt double, geoname_id bigint, "
        f"{_AUDIT_COLUMNS}"
    ),
    "tabs": f"id bigint, name string, {_CREATED_COLUMN}",
    "tab_attributes": f"id bigint, name string, tab string, {_CREATED_COLUMN}",
    "city_attributes": (
        "id bigint, id_city bigint, id_attribute bigint, attribute_value double, "
        f"description string, url string, {_AUDIT_COLUMNS}"
    ),
    "monthly_weather": (
        "id bigint, id_city bigint, id_attribute bigint, month_number int, "
        f"attribute_value string, description string, {_AUDIT_COLUMNS}"
    ),
    "photos": f"id bigint, id_city bigint, src string, {_CREATED_COLUMN}",
    "pros_and_cons": f"id bigint, id_city bigint, type string, description string, {_CREATED_COLUMN}",
    "city_relationships": (
        f"id bigint, id_city bigint, id_related_city bigint, type int, {_CREATED_COLUMN}"
    ),
    "reviews": f"id bigint, id_city bigint, description string, published_date date, {_CREATED_COLUMN}",
}

# (child table, foreign key column, parent table)
FOREIGN_KEYS = (
    ("cities", "id_country", "countries"),
    ("city_attributes", "id_city", "cities"),
    ("city_attributes", "id_attribute", "tab_attributes"),
    ("monthly_weather", "id_city", "cities"),
    ("monthly_weather", "id_attribute", "tab_attributes"),
    ("photos", "id_city", "cities"),
    ("pros_and_cons", "id_city", "cities"),
    ("city_relationships", "id_city", "cities"),
    ("city_relationships", "id_related_city", "cities"),
    ("reviews", "id_city", "cities"),
)

# Each updatable row tracks its source record's version, so late-arriving data cannot overwrite it.
_VERSION_TYPE = "struct<fetched_at timestamp_ntz, record_id bigint>"
VERSION_COLUMNS = {
    "currencies": [f"seen {_VERSION_TYPE}"],
    "countries": [f"seen {_VERSION_TYPE}", f"looked_up {_VERSION_TYPE}"],
    "cities": [f"seen {_VERSION_TYPE}"],
    "city_attributes": [f"seen {_VERSION_TYPE}"],
    "monthly_weather": [f"seen {_VERSION_TYPE}"],
}

# Columns stored in addition to the declared schema: row versions, the batch that last updated the
# row, the normalised city name, and review lineage.
METADATA_COLUMNS = {
    table: [*columns, "updated_by string"] for table, columns in VERSION_COLUMNS.items()
}
METADATA_COLUMNS["cities"].append("key string")
METADATA_COLUMNS["reviews"] = ["record_id bigint", "position int"]

# A row is added whenever a city's latest review date advances, so loads need not scan the reviews.
REVIEW_WATERMARK_SCHEMAS = {"review_marks": "id_city bigint, last_published date"}

# Rejected records, the change log and load metrics, stored alongside the twelve store tables.
LOAD_LOG_SCHEMAS = {
    "rejected_pages": "batch_id string, page_id bigint, scope string, reason string",
    "rejected_reviews": (
        "batch_id string, record_id bigint, position int, city string, description string, "
        "published string"
    ),
    "dead_letters": f"batch_id string, {LANDED_SCHEMAS['city_pages']}, error string",
    "changes": (
        "batch_id string, table_name string, owner_key string, action string, old string, "
        "new string"
    ),
    "page_counts": (
        "batch_id string, n_total bigint, n_loaded bigint, n_skipped bigint, n_failed bigint"
    ),
}
