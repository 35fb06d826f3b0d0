"""DuckDB reference queries for the jobs in `quality`."""

from wanderlake.plans.shared_sql import CITY_KEYS, ENTRIES, RECORDS, normalize_text


def _violations_sql(table: str, column: str, rule: str, condition: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, id, '{column}' AS column_name, '{rule}' AS rule
    FROM {table} WHERE {column} IS NOT NULL {condition}
    """


def _unique_violations_sql(table: str, column: str) -> str:
    duplicate_filter = f"QUALIFY count(*) OVER (PARTITION BY {normalize_text(f'{column}::VARCHAR')}) > 1"
    return _violations_sql(table, column, "unique", duplicate_filter)


def _foreign_key_violations_sql(table: str, column: str, parent: str) -> str:
    orphan_filter = f"AND {column} NOT IN (SELECT id FROM {parent})"
    return _violations_sql(table, column, "foreign_key", orphan_filter)


BROKEN_CONSTRAINTS = "UNION ALL".join(
    [
        *(
            _unique_violations_sql("countries", column)
            for column in ("iso2", "iso3", "iso_numeric")
        ),
        _unique_violations_sql("cities", "iata_code"),
        _foreign_key_violations_sql("cities", "id_country", "countries"),
        _foreign_key_violations_sql("city_attributes", "id_city", "cities"),
        _foreign_key_violations_sql(
            "city_attributes", "id_attribute", "tab_attributes"
        ),
        _foreign_key_violations_sql("monthly_weather", "id_city", "cities"),
        _foreign_key_violations_sql(
            "monthly_weather", "id_attribute", "tab_attributes"
        ),
        _foreign_key_violations_sql("pros_and_cons", "id_city", "cities"),
        _foreign_key_violations_sql("city_relationships", "id_city", "cities"),
        _foreign_key_violations_sql("city_relationships", "id_related_city", "cities"),
        _foreign_key_violations_sql("reviews", "id_city", "cities"),
        _violations_sql(
            "city_relationships", "type", "domain", "AND type NOT IN (0, 1, 2)"
        ),
        _violations_sql(
            "pros_and_cons",
            "type",
            "domain",
            f"AND {normalize_text('type')} NOT IN ('p', 'c')",
        ),
    ]
)

DUPLICATE_REVIEWS = """
SELECT id_city, published_date, description, min(id) AS first_id, count(*) AS n_copies
FROM reviews GROUP BY ALL HAVING n_copies > 1
"""

WITHDRAWN_ATTRIBUTES = f"""
WITH {RECORDS}, {ENTRIES}, {CITY_KEYS},
checked AS (
    SELECT v.id, city_key, tab, {normalize_text("a.name")} AS name_key, description, fetched_at, record_id
    FROM city_attributes v JOIN tab_attributes a ON a.id = v.id_attribute
    JOIN city_keys USING (id_city) JOIN records USING (city_key)
    WHERE CASE tab WHEN 'Scores' THEN scores WHEN 'Digital Nomad Guide' THEN guide
        WHEN 'Cost of Living' THEN costs END IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY v.id ORDER BY fetched_at DESC, record_id DESC) = 1)
SELECT id, city_key, tab, name_key, description, fetched_at AS missed_at
FROM checked ANTI JOIN entries USING (record_id, tab, name_key)
"""

NAMESAKE_CONFLICTS = f"""
WITH {RECORDS},
named AS (
    SELECT city_key, {normalize_text("country")} AS country_key, fetched_at,
        row_number() OVER (PARTITION BY city_key ORDER BY fetched_at DESC, record_id DESC) AS age
    FROM records WHERE city <> '-' AND country <> '-')
SELECT city_key, country_key, count(*) AS n_records, min(fetched_at) AS first_seen,
    max(fetched_at) AS last_seen, min(age) = 1 AS is_latest
FROM named GROUP BY city_key, country_key
QUALIFY count(*) OVER (PARTITION BY city_key) > 1
"""
