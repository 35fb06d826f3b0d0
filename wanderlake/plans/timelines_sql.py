"""DuckDB reference queries for the jobs in `timelines`."""

from wanderlake.plans.shared_sql import (
    CITY_KEYS,
    ENTRIES,
    RECORD_WATERMARKS,
    RECORDS,
    RECORD_REVIEWS,
)

REVIEW_HIGH_WATER = """
SELECT c.id AS id_city, count(r.id) AS n_reviews, max(published_date) AS last_published
FROM cities c LEFT JOIN reviews r ON r.id_city = c.id
GROUP BY c.id
"""

REVIEW_ACTIVITY = """
WITH months AS (
    SELECT id_city, date_trunc('month', published_date)::DATE AS month, count(*) AS n
    FROM reviews WHERE published_date IS NOT NULL AND id_city IN (SELECT id FROM cities)
    GROUP BY ALL)
SELECT a.id_city, a.month, a.n AS n_reviews,
    (sum(b.n) FILTER (date_diff('month', b.month, a.month) < 12))::BIGINT AS n_last_12_months,
    sum(b.n)::BIGINT AS n_to_date
FROM months a JOIN months b ON b.id_city = a.id_city AND b.month <= a.month
GROUP BY ALL
"""

LOST_REVIEWS = f"""
WITH {RECORDS}, {CITY_KEYS}, {RECORD_REVIEWS}, {RECORD_WATERMARKS}
SELECT city_key, published_date, description,
    first(record_id ORDER BY fetched_at, record_id) AS first_record_id,
    (first(mark ORDER BY fetched_at, record_id) - published_date)::INTEGER AS days_behind
FROM shown s JOIN marks USING (record_id)
WHERE NOT EXISTS (
    SELECT 1 FROM reviews r JOIN city_keys k USING (id_city)
    WHERE k.city_key = s.city_key AND r.published_date = s.published_date
        AND r.description IS NOT DISTINCT FROM s.description)
GROUP BY city_key, published_date, description
HAVING bool_and(coalesce(mark >= published_date, false))
"""

ATTRIBUTE_HISTORY = f"""
WITH {RECORDS}, {ENTRIES},
once AS (
    SELECT city_key, tab, name_key, fetched_at, record_id, item.value, item.description
    FROM entries
    QUALIFY row_number() OVER (PARTITION BY record_id, tab, name_key ORDER BY position DESC) = 1),
flagged AS (
    SELECT *, row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w
        OR description IS DISTINCT FROM lag(description) OVER w AS starts
    FROM once WINDOW w AS (PARTITION BY city_key, tab, name_key ORDER BY fetched_at, record_id)),
versioned AS (
    SELECT *, (count_if(starts) OVER (
        PARTITION BY city_key, tab, name_key ORDER BY fetched_at, record_id))::INTEGER AS version
    FROM flagged)
SELECT city_key, tab, name_key, version, value, description, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY city_key, tab, name_key ORDER BY version) AS valid_to,
    count(*) AS n_seen
FROM versioned GROUP BY city_key, tab, name_key, version, value, description
"""
