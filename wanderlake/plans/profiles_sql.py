"""DuckDB SQL equivalent of the job in `profiles`."""

CITY_PROFILE_SUMMARIES = """
SELECT c.id AS id_city, c.name AS city, n.name AS country,
    (SELECT count(*) FROM city_attributes v JOIN tab_attributes a ON a.id = v.id_attribute
        WHERE v.id_city = c.id) AS n_attributes,
    (SELECT count(*) FROM monthly_weather w JOIN tab_attributes a ON a.id = w.id_attribute
        WHERE w.id_city = c.id) AS n_weather,
    (SELECT count(*) FROM pros_and_cons p WHERE p.id_city = c.id) AS n_pros_cons,
    (SELECT count(*) FROM reviews r WHERE r.id_city = c.id) AS n_reviews,
    (SELECT description FROM reviews r WHERE r.id_city = c.id AND published_date IS NOT NULL
        ORDER BY published_date DESC, r.id DESC LIMIT 1) AS latest_review,
    (SELECT string_agg(t.name, '|' ORDER BY t.name)
        FROM city_relationships l JOIN cities t ON t.id = l.id_related_city
        WHERE l.id_city = c.id AND l.type = 0) AS near_names
FROM cities c LEFT JOIN countries n ON n.id = c.id_country
"""
