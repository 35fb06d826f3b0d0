"""DuckDB reference queries for the jobs in `reports`."""

from wanderlake.plans.shared_sql import CITY_GEOGRAPHY, normalize_text

_COLUMNS = (
    "city_rank, city, country, continent, overall_score, cost, internet, fun, safety"
)

_REPORT = f"""
WITH {CITY_GEOGRAPHY},
main AS (
    SELECT v.*, {normalize_text("a.name")} AS name
    FROM city_attributes v JOIN tab_attributes a ON a.id = v.id_attribute
    WHERE a.tab = 'Scores'
        AND regexp_matches({normalize_text("a.name")}, '(overall score|cost|internet|fun|safety)$')),
report AS (
    SELECT city_rank, city, country, continent, {normalize_text("city")} AS city_key,
        string_agg(description, ',' ORDER BY name)
            FILTER (name LIKE '%overall score') AS overall_score,
        string_agg(description, ',' ORDER BY name) FILTER (name LIKE '%cost') AS cost,
        string_agg(description, ',' ORDER BY name) FILTER (name LIKE '%internet') AS internet,
        string_agg(description, ',' ORDER BY name) FILTER (name LIKE '%fun') AS fun,
        string_agg(description, ',' ORDER BY name) FILTER (name LIKE '%safety') AS safety,
        round(sum(attribute_value) FILTER (name LIKE '%overall score'), 9) AS overall_bar,
        round(sum(attribute_value) FILTER (name LIKE '%fun'), 9) AS fun_bar
    FROM placed JOIN main USING (id_city)
    GROUP BY city_rank, city, country, continent)
"""


def _sort_both_directions_sql(sort_exprs: dict[str, str]) -> str:
    return _REPORT + "UNION ALL".join(
        f"""
        SELECT '{key}' AS sorted_by, '{direction}' AS direction,
            row_number() OVER (ORDER BY {expr} {direction} NULLS {null_order},
                city_rank NULLS FIRST, city_key) AS position,
            {_COLUMNS}
        FROM report
        """
        for key, expr in sort_exprs.items()
        for direction, null_order in (("ASC", "FIRST"), ("DESC", "LAST"))
    )


WHOLE_REPORT = f"{_REPORT} SELECT {_COLUMNS} FROM report"

TOP_CITIES = f"""{_REPORT}
SELECT (row_number() OVER (ORDER BY city_rank, city_key))::INTEGER AS position, {_COLUMNS}
FROM report WHERE {normalize_text("continent")} = 'europe' AND city_rank >= 1
ORDER BY position LIMIT 10
"""

REPORT_BY_COUNTRY_AND_RANK = f"""{_REPORT}
SELECT (row_number() OVER (ORDER BY city_rank DESC, city_key))::INTEGER AS position, {_COLUMNS}
FROM report
WHERE {normalize_text("country")} = 'ile d''orvane' AND {normalize_text("continent")} = 'europe'
    AND city_rank BETWEEN 2 AND 300
"""

REPORT_SORTED_BY_COLUMN = _sort_both_directions_sql(
    {
        "rank": "city_rank",
        "name": "city_key",
        "country": normalize_text("country"),
        "continent": normalize_text("continent"),
    }
)
REPORT_SORTED_BY_SCORE = _sort_both_directions_sql(
    {"overall score": "overall_bar", "fun": "fun_bar"}
)
REPORT_SORTED_BY_LABEL = _sort_both_directions_sql(
    {key: normalize_text(key) for key in ("cost", "internet", "safety")}
)
