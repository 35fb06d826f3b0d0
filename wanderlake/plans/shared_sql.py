"""Common table expressions for the `*_sql` modules.

Those modules define each job's expected output in plain DuckDB SQL and are not designed to scale.
The tests compare each job with its reference query.
"""


def normalize_text(text: str) -> str:
    """Return a SQL expression that lowercases text and strips accents."""
    return f"lower(strip_accents({text}))"


def as_number(text: str, sql_type: str) -> str:
    """Return a SQL expression that parses text as a number."""
    fraction_pattern = r"(\.[0-9]+)?" if sql_type == "DOUBLE" else ""
    is_number = f"regexp_full_match({text}, '[+-]?[0-9]+{fraction_pattern}')"
    return f"CASE WHEN {is_number} THEN try_cast({text} AS {sql_type}) END"


def great_circle_km(a: str, b: str) -> str:
    """Return a SQL expression for the haversine distance in km between two rows of `located`."""
    return f"""2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2)
        + cos(radians({a}.latitude)) * cos(radians({b}.latitude))
          * pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2))))"""


def elements(column: str, *constants: str) -> str:
    """Return a query that unnests an array in `records` to non-null `item` rows with `position`."""
    columns = ", ".join(["city_key", "fetched_at", "record_id", *constants])
    return f"""
    SELECT * FROM (
        SELECT {columns}, unnest({column}) AS item, generate_subscripts({column}, 1) AS position
        FROM records)
    WHERE item IS NOT NULL"""


CITY_GEOGRAPHY = """placed AS (
    SELECT c.id AS id_city, c.name AS city, c.city_rank, n.name AS country, n.continent
    FROM cities c JOIN countries n ON n.id = c.id_country
    WHERE n.continent IS NOT NULL)"""

GEOLOCATED_CITIES = """located AS (
    SELECT * FROM cities WHERE abs(latitude) <= 90 AND abs(longitude) <= 180)"""

LINKS = """links AS (
    SELECT id_city, id_related_city, type FROM city_relationships
    WHERE id_city IN (SELECT id FROM cities) AND id_related_city IN (SELECT id FROM cities))"""

SCORES = """scores AS (
    SELECT v.id_city, a.name AS attribute, v.attribute_value AS score
    FROM city_attributes v JOIN tab_attributes a ON a.id = v.id_attribute
    WHERE a.tab = 'Scores' AND v.attribute_value BETWEEN 0 AND 1)"""

PRICES = r"""prices AS (
    SELECT v.id_city, a.name AS attribute, try_cast(replace(
        regexp_extract(v.description, '^[^$]*\$([0-9][0-9,]*(\.[0-9]+)?)', 1), ',', ''
    ) AS DOUBLE) AS price
    FROM city_attributes v JOIN tab_attributes a ON a.id = v.id_attribute
    WHERE a.tab = 'Cost of Living' AND price IS NOT NULL)"""

WEATHER_READINGS = """readings AS (
    SELECT w.id_city, a.name AS attribute, w.month_number,
        try_cast(regexp_extract(w.attribute_value, '^-?[0-9]+') AS INTEGER) AS reading
    FROM monthly_weather w JOIN tab_attributes a ON a.id = w.id_attribute
    WHERE a.tab = 'Weather' AND w.month_number BETWEEN 1 AND 12 AND reading IS NOT NULL)"""

CITY_KEYS = f"city_keys AS (SELECT id AS id_city, {normalize_text('name')} AS city_key FROM cities)"

RECORDS = f"""records AS (
    SELECT DISTINCT ON (record_id) *, {normalize_text("city")} AS city_key FROM city_records)"""

ENTRIES = f"""entries AS (
    SELECT *, {normalize_text("item.name")} AS name_key FROM (
        {elements("scores", "'Scores' AS tab")}
        UNION ALL {elements("guide", "'Digital Nomad Guide' AS tab")}
        UNION ALL {elements("costs", "'Cost of Living' AS tab")})
    WHERE item.name IS NOT NULL)"""

RELATED_CITIES = f"""related AS (
    SELECT *, {normalize_text("item")} AS related_key FROM (
        {elements("near_cities", "0 AS type")}
        UNION ALL {elements("next_cities", "1 AS type")}
        UNION ALL {elements("similar_cities", "2 AS type")}))"""

RECORD_REVIEWS = f"""shown AS (
    SELECT city_key, fetched_at, record_id, position, item.description,
        try_cast(item.published AS DATE) AS published_date
    FROM ({elements("reviews")})
    WHERE regexp_full_match(item.published, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
        AND published_date >= DATE '0001-01-01')"""

RECORD_WATERMARKS = """marks AS (
    SELECT record_id, greatest(
        max(newest) OVER (PARTITION BY city_key ORDER BY fetched_at, record_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        newest_stored) AS mark
    FROM records
    LEFT JOIN (SELECT record_id, max(published_date) AS newest FROM shown GROUP BY ALL)
        USING (record_id)
    LEFT JOIN (
        SELECT city_key, max(published_date) AS newest_stored
        FROM reviews JOIN city_keys USING (id_city) GROUP BY ALL) USING (city_key))"""

LOOKUP_ITEMS = """responses AS (
    SELECT *, (status_code < 400 AND json_type(document, '$.data') = 'ARRAY') IS TRUE AS usable
    FROM (SELECT DISTINCT ON (response_id) *, try_cast(body AS JSON) AS document
        FROM lookup_responses)),
items AS (
    SELECT response_id, pull_id, resource, page_offset,
        unnest(data) AS item, generate_subscripts(data, 1) AS position
    FROM (SELECT *, json_extract(document, '$.data[*]') AS data FROM responses WHERE usable))"""


def _lookup_sql(resource: str, key: str, fields: str) -> str:
    columns = ", ".join(
        f"item ->> '{field}' AS {field}" for field in [key, *fields.split()]
    )
    return f"""
    SELECT {columns} FROM items WHERE resource = '{resource}' AND {key} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {key}
        ORDER BY pull_id DESC, page_offset DESC, response_id DESC, position DESC) = 1"""


_COUNTRY_FIELDS = (
    "country_iso2 country_iso3 country_iso_numeric population currency_name currency_code "
    "fips_code phone_prefix"
)
_CITY_FIELDS = "iata_code latitude longitude timezone gmt geoname_id"

COUNTRY_LOOKUP = f"""country_lookup AS ({_lookup_sql("countries", "country_name", _COUNTRY_FIELDS)}),
country_fields AS (
    SELECT country_name AS country, true AS matched, country_iso2 AS iso2, country_iso3 AS iso3,
        {as_number("country_iso_numeric", "INTEGER")} AS iso_numeric,
        {as_number("population", "BIGINT")} AS population,
        currency_code,
        CASE WHEN currency_code IS NOT NULL
            THEN currency_name || ' (' || country_name || ')' END AS currency_label,
        fips_code, phone_prefix
    FROM country_lookup)"""

CITY_LOOKUP = f"""city_lookup AS ({_lookup_sql("cities", "city_name", _CITY_FIELDS)}),
city_fields AS (
    SELECT city_name AS city, true AS matched, iata_code,
        {as_number("latitude", "DOUBLE")} AS latitude,
        {as_number("longitude", "DOUBLE")} AS longitude,
        timezone,
        {as_number("gmt", "DOUBLE")} AS gmt,
        {as_number("geoname_id", "BIGINT")} AS geoname_id
    FROM city_lookup)"""
