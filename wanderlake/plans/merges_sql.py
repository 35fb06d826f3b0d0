"""DuckDB SQL equivalents of the jobs in `merges`."""

from wanderlake.plans.shared_sql import (
    CITY_KEYS,
    CITY_LOOKUP,
    COUNTRY_LOOKUP,
    ENTRIES,
    LOOKUP_ITEMS,
    RECORD_WATERMARKS,
    RECORDS,
    RELATED_CITIES,
    RECORD_REVIEWS,
    elements,
    normalize_text,
)

_GEO_COLUMNS = "iata_code, latitude, longitude, timezone, gmt, geoname_id"
_COUNTRY_COLUMNS = "iso2, iso3, iso_numeric, population, fips_code, phone_prefix"


def _qualify_latest(keys: str, *tiebreakers: str) -> str:
    order_by = ", ".join(
        f"{column} DESC" for column in ("fetched_at", "record_id", *tiebreakers)
    )
    return f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1"


def _qualify_earliest(keys: str, *tiebreakers: str) -> str:
    order_by = ", ".join(("fetched_at", "record_id", *tiebreakers))
    return f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1"


def _upsert_sql(keys: str) -> str:
    """Build a query that upserts the source CTE `brought` into the target CTE `kept`.

    Both CTEs must have the same columns.
    """
    return f"""
    SELECT *, 'inserted' AS action FROM brought ANTI JOIN kept USING ({keys})
    UNION ALL SELECT *, 'updated' FROM (FROM brought EXCEPT FROM kept) SEMI JOIN kept USING ({keys})
    UNION ALL SELECT *, 'unchanged' FROM (FROM brought INTERSECT FROM kept)
    UNION ALL SELECT *, 'unchanged' FROM kept ANTI JOIN brought USING ({keys})"""


def _insert_if_absent_sql(keys: str) -> str:
    """Build a query for all target rows (`kept`) plus the source rows (`brought`) with new keys."""
    return f"""
    SELECT *, 'unchanged' AS action FROM kept
    UNION ALL SELECT *, 'inserted' FROM brought ANTI JOIN kept USING ({keys})"""


MERGED_CONTINENTS = f"""
WITH {RECORDS},
kept AS (
    SELECT {normalize_text("continent")} AS continent_key, min(continent) AS name
    FROM countries WHERE continent IS NOT NULL GROUP BY ALL),
brought AS (
    SELECT {normalize_text("continent")} AS continent_key, continent AS name
    FROM records {_qualify_earliest("continent_key")})
{_insert_if_absent_sql("continent_key")}
"""

MERGED_CURRENCIES = f"""
WITH {RECORDS}, {LOOKUP_ITEMS}, {COUNTRY_LOOKUP},
kept AS (
    SELECT {normalize_text("currency_code")} AS code_key, min(currency_name) AS name
    FROM countries WHERE currency_code IS NOT NULL GROUP BY ALL),
brought AS (
    SELECT {normalize_text("currency_code")} AS code_key, currency_label AS name
    FROM records JOIN country_fields USING (country)
    WHERE currency_code IS NOT NULL {_qualify_latest("code_key")})
{_upsert_sql("code_key")}
"""

MERGED_COUNTRIES = f"""
WITH {RECORDS}, {LOOKUP_ITEMS}, {COUNTRY_LOOKUP},
kept AS (
    SELECT {normalize_text("name")} AS country_key, name, {normalize_text("continent")} AS continent_key,
        currency_code, {_COUNTRY_COLUMNS}
    FROM countries),
enriched AS (
    SELECT *, {normalize_text("country")} AS country_key
    FROM records LEFT JOIN country_fields USING (country)),
newest AS (
    SELECT country_key, country AS name, {normalize_text("continent")} AS continent_key, currency_code
    FROM enriched {_qualify_latest("country_key")}),
found AS (
    SELECT country_key, {_COUNTRY_COLUMNS} FROM enriched WHERE matched {_qualify_latest("country_key")}),
facts AS (
    FROM found
    UNION ALL SELECT country_key, {_COUNTRY_COLUMNS} FROM kept ANTI JOIN found USING (country_key)),
brought AS (FROM newest LEFT JOIN facts USING (country_key))
{_upsert_sql("country_key")}
"""

MERGED_CITIES = f"""
WITH {RECORDS}, {LOOKUP_ITEMS}, {CITY_LOOKUP},
kept AS (
    SELECT {normalize_text("c.name")} AS city_key, c.name, city_rank, {normalize_text("n.name")} AS country_key,
        {_GEO_COLUMNS}
    FROM cities c LEFT JOIN countries n ON n.id = c.id_country),
brought AS (
    SELECT city_key, city AS name, city_rank, {normalize_text("country")} AS country_key, {_GEO_COLUMNS}
    FROM records LEFT JOIN city_fields USING (city) {_qualify_latest("city_key")})
SELECT m.*, coalesce(c.created_on, TIMESTAMP '2024-07-01') AS created_on,
    if(action = 'updated', TIMESTAMP '2024-07-01', c.updated_on) AS updated_on
FROM ({_upsert_sql("city_key")}) m LEFT JOIN cities c ON {normalize_text("c.name")} = m.city_key
"""

CITY_CHANGES = f"""
WITH merged AS ({MERGED_CITIES}),
stored AS (
    SELECT c.*, {normalize_text("c.name")} AS city_key, {normalize_text("n.name")} AS country_key
    FROM cities c LEFT JOIN countries n ON n.id = c.id_country)
""" + "UNION ALL".join(
    f"""
    SELECT id AS id_city, city_key, '{column}' AS column_name,
        stored.{column}::VARCHAR AS old_value, merged.{column}::VARCHAR AS new_value
    FROM stored JOIN merged USING (city_key) WHERE stored.{column} IS DISTINCT FROM merged.{column}
    """ for column in f"name, city_rank, country_key, {_GEO_COLUMNS}".split(", ")
)

STUB_CITIES = f"""
WITH {RECORDS}, {RELATED_CITIES}, {CITY_KEYS}
SELECT related_key AS city_key, first(item ORDER BY fetched_at, record_id, item) AS name,
    count(DISTINCT record_id) AS n_records
FROM related
WHERE related_key NOT IN (SELECT city_key FROM city_keys UNION SELECT city_key FROM records)
GROUP BY related_key
"""

BACKFILLED_CITIES = f"""
WITH {LOOKUP_ITEMS}, {CITY_LOOKUP},
kept AS (SELECT id, name, city_rank, {_GEO_COLUMNS} FROM cities),
brought AS (
    SELECT id, name, city_rank, f.* EXCLUDE (city, matched)
    FROM cities JOIN city_fields f ON f.city = name)
SELECT m.*, if(action = 'updated', TIMESTAMP '2024-07-01', c.updated_on) AS updated_on
FROM ({_upsert_sql("id")}) m JOIN cities c USING (id)
"""

MERGED_ATTRIBUTE_DICTIONARY = f"""
WITH {RECORDS}, {ENTRIES},
kept AS (SELECT tab, {normalize_text("name")} AS name_key, name FROM tab_attributes),
names AS (
    SELECT fetched_at, record_id, position, tab, item.name FROM entries
    UNION ALL
    SELECT fetched_at, record_id, position, 'Weather', item.name FROM ({elements("weather")})),
brought AS (
    SELECT tab, {normalize_text("name")} AS name_key, name
    FROM names WHERE name IS NOT NULL {_qualify_earliest("tab, name_key", "position")})
{_insert_if_absent_sql("tab, name_key")}
"""

MERGED_CITY_ATTRIBUTES = f"""
WITH {RECORDS}, {ENTRIES}, {CITY_KEYS},
kept AS (
    SELECT city_key, tab, {normalize_text("name")} AS name_key, attribute_value, description, url
    FROM city_attributes JOIN city_keys USING (id_city)
    JOIN tab_attributes a ON a.id = id_attribute),
brought AS (
    SELECT city_key, tab, name_key, item.value AS attribute_value, item.description, item.url
    FROM entries {_qualify_latest("city_key, tab, name_key", "position")})
{_upsert_sql("city_key, tab, name_key")}
"""

MERGED_WEATHER = f"""
WITH {RECORDS}, {CITY_KEYS},
kept AS (
    SELECT city_key, {normalize_text("name")} AS metric_key, month_number, attribute_value, description
    FROM monthly_weather JOIN city_keys USING (id_city)
    JOIN tab_attributes a ON a.id = id_attribute AND tab = 'Weather'),
cells AS (
    SELECT city_key, fetched_at, record_id, position, {normalize_text("item.name")} AS metric_key,
        unnest(item.months) AS cell, generate_subscripts(item.months, 1)::INTEGER AS month_number
    FROM ({elements("weather")}) WHERE item.name IS NOT NULL),
brought AS (
    SELECT city_key, metric_key, month_number, cell.value AS attribute_value, cell.description
    FROM cells WHERE cell IS NOT NULL {_qualify_latest("city_key, metric_key, month_number", "position")})
{_upsert_sql("city_key, metric_key, month_number")}
"""

MERGED_PHOTOS = f"""
WITH {RECORDS}
SELECT city_key, {normalize_text("item")} AS src_key, item AS src,
    if(fetched_at < TIMESTAMP '2024-06-08', 1, 2) AS batch
FROM ({elements("photos")}) {_qualify_earliest("city_key, src_key", "position")}
"""

MERGED_PROS_AND_CONS = f"""
WITH {RECORDS}, {CITY_KEYS},
kept AS (
    SELECT city_key, upper(type) AS type, {normalize_text("description")} AS description_key, description
    FROM pros_and_cons JOIN city_keys USING (id_city)),
brought AS (
    SELECT city_key, type, {normalize_text("item")} AS description_key, item AS description
    FROM ({elements("pros", "'P' AS type")} UNION ALL {elements("cons", "'C' AS type")})
    {_qualify_earliest("city_key, type, description_key", "position")})
{_insert_if_absent_sql("city_key, type, description_key")}
"""

MERGED_RELATIONSHIPS = f"""
WITH {RECORDS}, {RELATED_CITIES}, {CITY_KEYS},
kept AS (
    SELECT a.city_key, b.city_key AS related_key, type
    FROM city_relationships JOIN city_keys a USING (id_city)
    JOIN city_keys b ON b.id_city = id_related_city),
brought AS (SELECT DISTINCT city_key, related_key, type FROM related)
{_insert_if_absent_sql("city_key, related_key, type")}
"""

APPENDED_REVIEWS = f"""
WITH {RECORDS}, {CITY_KEYS}, {RECORD_REVIEWS}, {RECORD_WATERMARKS}
SELECT record_id, position::INTEGER AS position, city_key, published_date, description
FROM shown JOIN marks USING (record_id)
WHERE mark IS NULL OR published_date > mark
"""
