"""DuckDB SQL equivalents of the jobs in `lookups`."""

from wanderlake.plans.shared_sql import (
    CITY_LOOKUP,
    COUNTRY_LOOKUP,
    LOOKUP_ITEMS,
    RECORDS,
    normalize_text,
)

FLATTENED_ITEMS = f"""
WITH {LOOKUP_ITEMS}
SELECT response_id, page_offset + position - 1 AS item_offset, pull_id, resource,
    item ->> if(resource = 'cities', 'city_name', 'country_name') AS name,
    item ->> if(resource = 'cities', 'iata_code', 'country_iso2') AS code
FROM items WHERE resource IN ('countries', 'cities')
"""

PAGE_COVERAGE = f"""
WITH {LOOKUP_ITEMS},
pulls AS (
    SELECT pull_id, resource,
        arg_max(document, response_id) FILTER (usable AND page_offset = 0) AS first_page,
        try_cast(first_page ->> '$.pagination.count' AS BIGINT) AS size,
        try_cast(first_page ->> '$.pagination.total' AS BIGINT) AS total
    FROM responses GROUP BY pull_id, resource),
expected AS (
    SELECT pull_id, resource,
        unnest(if(size > 0 AND total > 0, range(0, total, size), [0])) AS page_offset
    FROM pulls)
SELECT pull_id, resource, expected.page_offset, count(response_id) AS n_attempts,
    coalesce(bool_or(usable), false) AS landed
FROM expected LEFT JOIN responses USING (pull_id, resource, page_offset)
GROUP BY ALL
"""

COUNTRY_SNAPSHOT = f"WITH {LOOKUP_ITEMS}, {COUNTRY_LOOKUP} SELECT * FROM country_lookup"

CITY_SNAPSHOT = f"WITH {LOOKUP_ITEMS}, {CITY_LOOKUP} SELECT * FROM city_lookup"

ENRICHED_COUNTRIES = f"""
WITH {RECORDS}, {LOOKUP_ITEMS}, {COUNTRY_LOOKUP}
SELECT record_id, country, f.matched IS NOT NULL AS matched, f.* EXCLUDE (country, matched)
FROM records LEFT JOIN country_fields f USING (country)
"""

ENRICHED_CITIES = f"""
WITH {RECORDS}, {LOOKUP_ITEMS}, {CITY_LOOKUP}
SELECT record_id, city, f.matched IS NOT NULL AS matched, f.* EXCLUDE (city, matched)
FROM records LEFT JOIN city_fields f USING (city)
"""

# DuckDB's `levenshtein` counts bytes, so a single-character edit can have a distance of up to 4.
MISS_CANDIDATES = f"""
WITH {LOOKUP_ITEMS}, {CITY_LOOKUP},
misses AS (
    SELECT DISTINCT city, {normalize_text("city")} AS a FROM city_records
    WHERE city NOT IN (SELECT city_name FROM city_lookup)),
names AS (SELECT city_name, iata_code, {normalize_text("city_name")} AS b FROM city_lookup)
SELECT city, city_name AS lookup_name, (a <> b)::INTEGER AS distance, iata_code
FROM misses JOIN names ON abs(length(a) - length(b)) <= 1 AND levenshtein(a, b) <= 4
WHERE list_bool_or([
    left(a, i) = left(b, i) AND (substr(a, i + 2) IN (substr(b, i + 1), substr(b, i + 2))
        OR substr(a, i + 1) = substr(b, i + 2))
    FOR i IN range(length(a) + 1)])
"""
