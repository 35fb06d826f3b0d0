"""DuckDB SQL equivalents of the jobs in `network` that can be expressed as a single query."""

from wanderlake.plans.shared_sql import LINKS, GEOLOCATED_CITIES, great_circle_km

NEAREST_CITIES = f"""
WITH {GEOLOCATED_CITIES},
pairs AS (
    SELECT a.id AS id_city, b.id AS id_neighbour, {great_circle_km("a", "b")} AS distance_km
    FROM located a JOIN located b ON a.id <> b.id AND abs(a.latitude - b.latitude) < 1)
SELECT id_city,
    (row_number() OVER (PARTITION BY id_city
        ORDER BY round(distance_km, 6), id_neighbour))::INTEGER AS position,
    id_neighbour, distance_km,
    EXISTS (SELECT 1 FROM city_relationships l
        WHERE l.id_city = p.id_city AND id_related_city = id_neighbour AND type = 0) AS listed_near
FROM pairs p WHERE round(distance_km, 6) <= 100
QUALIFY position <= 5
"""

TWO_HOP_DESTINATIONS = f"""
WITH {LINKS},
hops AS (
    SELECT id_city AS a, id_related_city AS b FROM links
    WHERE type = 1 AND id_city <> id_related_city),
routes AS (
    SELECT x.a, y.b, count(DISTINCT x.b) AS n_routes
    FROM hops x JOIN hops y ON y.a = x.b AND y.b <> x.a GROUP BY ALL)
SELECT a AS id_city,
    (row_number() OVER (PARTITION BY a ORDER BY n_routes DESC, b))::INTEGER AS position,
    b AS id_destination, n_routes
FROM routes ANTI JOIN hops USING (a, b)
QUALIFY position <= 5
"""

NEAR_REGIONS = f"""
WITH RECURSIVE {LINKS},
ways AS (
    SELECT id_city AS a, id_related_city AS b FROM links WHERE type = 0
    UNION SELECT id_related_city, id_city FROM links WHERE type = 0),
reach AS (
    SELECT id AS id_city, id AS other FROM cities
    UNION SELECT id_city, b FROM reach JOIN ways ON a = other)
SELECT id_city, min(other) AS region_id, count(*) AS region_size FROM reach GROUP BY id_city
"""
