"""DuckDB SQL equivalents of the jobs in `insights`."""

from wanderlake.plans.shared_sql import (
    CITY_GEOGRAPHY,
    PRICES,
    WEATHER_READINGS,
    SCORES,
    normalize_text,
)


def _score(attribute: str, alias: str) -> str:
    return f"(SELECT id_city, score AS {alias} FROM scores WHERE attribute = '{attribute}')"


_RENT_SUBQUERY = "(SELECT id_city, price AS rent FROM prices WHERE attribute = 'Rent')"

TOP_CITIES_PER_COUNTRY = f"""
WITH {CITY_GEOGRAPHY}, {SCORES}
SELECT country,
    (row_number() OVER (PARTITION BY country ORDER BY city_rank, id_city))::INTEGER AS position,
    city, city_rank, overall_score, count(*) OVER (PARTITION BY country) AS n_ranked
FROM placed LEFT JOIN {_score("Overall Score", "overall_score")} USING (id_city)
WHERE city_rank IS NOT NULL
QUALIFY position <= 3
"""

SCORE_ROLLUP = f"""
WITH {CITY_GEOGRAPHY}, {SCORES},
areas AS (
    SELECT id_city, 'country' AS level, country AS area FROM placed
    UNION ALL SELECT id_city, 'continent', continent FROM placed
    UNION ALL SELECT id_city, 'world', 'World' FROM placed)
SELECT level, area, attribute, count(*) AS n_cities, avg(score) AS mean_value,
    min(score) AS min_value, max(score) AS max_value
FROM scores JOIN areas USING (id_city) GROUP BY ALL
"""

LIVING_COSTS_BY_COUNTRY = f"""
WITH {CITY_GEOGRAPHY}, {PRICES},
paid AS (SELECT country, attribute AS item, price FROM prices JOIN placed USING (id_city)),
world AS (SELECT item, median(price) AS usual FROM paid GROUP BY item)
SELECT country, item, count(*) AS n_prices, min(price) AS min_price, median(price) AS median_price,
    max(price) AS max_price, median(price) / nullif(usual, 0) AS price_index
FROM paid JOIN world USING (item) GROUP BY country, item, usual
"""

COMMON_PROS_CONS = f"""
WITH {CITY_GEOGRAPHY},
remarks AS (
    SELECT continent, type, id_city, {normalize_text("description")} AS description_key,
        count(DISTINCT id_city) OVER (PARTITION BY continent, type) AS n_remarked
    FROM pros_and_cons JOIN placed USING (id_city) WHERE type IN ('P', 'C'))
SELECT continent, type,
    (row_number() OVER (PARTITION BY continent, type
        ORDER BY count(DISTINCT id_city) DESC, description_key))::INTEGER AS position,
    description_key, count(DISTINCT id_city) AS n_cities,
    count(DISTINCT id_city) / n_remarked AS share
FROM remarks GROUP BY continent, type, description_key, n_remarked
QUALIFY position <= 10
"""

MONTHLY_SHORTLIST = f"""
WITH {CITY_GEOGRAPHY}, {SCORES}, {PRICES}, {WEATHER_READINGS}
SELECT continent, month_number,
    (row_number() OVER (PARTITION BY continent, month_number
        ORDER BY overall_score DESC, id_city))::INTEGER AS position,
    city, overall_score, rent, t.reading AS temperature, r.reading AS rain
FROM placed
JOIN {_score("Overall Score", "overall_score")} USING (id_city)
JOIN {_score("Safety", "safety")} USING (id_city)
JOIN {_score("Internet", "internet")} USING (id_city)
JOIN {_RENT_SUBQUERY} USING (id_city)
JOIN readings t USING (id_city)
JOIN readings r USING (id_city, month_number)
WHERE t.attribute = 'Real' AND r.attribute = 'Rain' AND t.reading BETWEEN 18 AND 28
    AND r.reading <= 100 AND safety >= 0.5 AND internet >= 0.5 AND rent <= 1500
QUALIFY position <= 5
"""

CITY_SKYLINE = f"""
WITH {SCORES}, {PRICES},
offers AS (
    FROM (SELECT id AS id_city, name AS city FROM cities)
    JOIN {_RENT_SUBQUERY} USING (id_city)
    JOIN {_score("Internet", "internet")} USING (id_city)
    JOIN {_score("Safety", "safety")} USING (id_city))
SELECT * FROM offers a WHERE NOT EXISTS (
    SELECT 1 FROM offers b
    WHERE b.rent <= a.rent AND b.internet >= a.internet AND b.safety >= a.safety
        AND (b.rent < a.rent OR b.internet > a.internet OR b.safety > a.safety))
"""

BEST_SEASON = f"""
WITH {WEATHER_READINGS},
years AS (
    SELECT id_city, coalesce(list(month_number) FILTER (reading BETWEEN 18 AND 28), []) AS pleasant
    FROM readings WHERE attribute = 'Real' AND id_city IN (SELECT id FROM cities)
    GROUP BY id_city),
seasons AS (
    SELECT id_city, start_month, len([
        n FOR n IN range(1, 13)
        IF list_has_all(pleasant, [(start_month + i - 1) % 12 + 1 FOR i IN range(n)])
    ]) AS n_months
    FROM (SELECT *, unnest(pleasant) AS start_month FROM years)
    QUALIFY row_number() OVER (PARTITION BY id_city ORDER BY n_months DESC, start_month) = 1)
SELECT id_city, len(pleasant)::INTEGER AS n_pleasant,
    coalesce(n_months, 0)::INTEGER AS season_length, start_month
FROM years LEFT JOIN seasons USING (id_city)
"""
