"""DuckDB SQL equivalents of the jobs in `records`."""

from wanderlake.plans.shared_sql import CITY_KEYS, RECORDS, RECORD_REVIEWS

CITY_RANKS = f"""
WITH {RECORDS},
histories AS (
    SELECT city_key, list(city_rank ORDER BY fetched_at DESC, record_id DESC) AS ranks,
        max(fetched_at) AS last_seen
    FROM records GROUP BY city_key)
SELECT city_key, ranks[1] AS current_rank, ranks[2] AS previous_rank,
    list_min(ranks) AS best_rank, list_max(ranks) AS worst_rank, last_seen
FROM histories
"""

UNSEEN_REVIEWS = f"""
WITH {RECORDS}, {CITY_KEYS}, {RECORD_REVIEWS}
SELECT city_key, published_date, description FROM shown WHERE description IS NOT NULL
EXCEPT
SELECT city_key, published_date, description FROM reviews JOIN city_keys USING (id_city)
"""
