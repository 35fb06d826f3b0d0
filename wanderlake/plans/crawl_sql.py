"""DuckDB SQL equivalents of the `crawl` jobs that do not parse HTML."""

ARCHIVED_PAGES = """
SELECT DISTINCT page_id, fetched_at::DATE AS fetch_date, url, status_code, fetched_at,
    sha256(html) AS html_sha256
FROM city_pages
"""
