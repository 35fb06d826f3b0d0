"""DuckDB SQL equivalents of the jobs in `fetches` that do not parse HTML."""

FETCH_HEALTH = """
SELECT date_trunc('hour', fetched_at) AS hour_start,
    count(*) FILTER (status_code < 400) AS n_ok,
    count(*) FILTER (status_code >= 400) AS n_http_errors,
    count(*) FILTER (status_code IS NULL) AS n_transport_errors,
    (n_http_errors + n_transport_errors) / count(*) AS error_rate
FROM (SELECT DISTINCT page_id, fetched_at, status_code FROM city_pages)
GROUP BY hour_start
"""
