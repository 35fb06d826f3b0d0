"""Small synthetic crawl and store tables with many ties, nulls, variant spellings and orphan rows."""

import json
import random
from datetime import date

from tests.support import june, make_record

_CITIES = ["Port Alder", "São Bento", "Birch Bay", "Ёлка", "-", "Elm", "Oak", "Stub"]
_SPELLINGS = [
    *_CITIES,
    "SAO BENTO",
    "Birch  Bay",
    "елка",
    "Newtown",
    "NEWTÓWN",
    "Elms",
    "Oka",
]
_COUNTRIES = [
    "Île d'Orvane",
    "ile d'orvane",
    "Europe",
    "Examplia",
    "Newland",
    "NEWLAND",
    "-",
]
_ATTRIBUTES = {
    "Scores": [
        "Overall Score",
        "Internet",
        "Safety",
        "Food SÁFETY",
        "Fun",
        "Family fun",
        "Cost",
    ],
    "Digital Nomad Guide": ["Internet"],
    "Cost of Living": ["Rent", "Coffee"],
    "Weather": ["Real", "Rain"],
}
_LABELS = [
    "Good",
    "GOOD",
    "",
    None,
    ' a,"b"\r\nc\\ ',
    "$900",
    "$1,200 / month",
    "$0",
    "€5",
    "null",
]
_BARS = [0.0, 0.1, 0.2, 0.3, 0.5, 0.5, 0.9, 0.9, 1.0, 1.2, None]
_REVIEWS = ["Nice", "nice", "", None]


def _generate_store(rng: random.Random) -> dict[str, list[dict]]:
    attributes = [
        {"tab": t, "name": name} for t, names in _ATTRIBUTES.items() for name in names
    ]
    names = _CITIES + [f"Town {n}" for n in range(22)]
    # The last id in each range is an orphan key, and the id a naive auto-increment would use next.
    city_ids = range(1, len(names) + 2)
    attribute_ids = range(1, len(attributes) + 2)
    euro = {"currency_code": "EUR", "currency_name": "Euro (Examplia)"}
    return {
        "countries": [
            {
                "name": "Île d'Orvane",
                "continent": "Europe",
                "iso2": "io",
                "iso_numeric": 4,
                **euro,
            },
            {
                "name": "Europe",
                "continent": "EUROPE",
                "iso2": "IO",
                "currency_code": "eur",
            },
            {"name": "Examplia", "iso_numeric": 4, "population": 5, **euro},
        ],
        "cities": [
            {
                "name": name,
                "city_rank": rng.choice([None, 0, 1, 2, 2, 3, 300, 301]),
                "id_country": rng.choice([1, 1, 1, 1, 2, 2, 3, 4, None]),
                "iata_code": rng.choice(["AAA", "aaa", None, name]),
                "latitude": rng.choice([None, 10.0, 10.1, 10.2]),
                "longitude": rng.choice([179.9, -179.9]),
            }
            for name in names
        ],
        "tab_attributes": attributes,
        "city_attributes": [
            {
                "id_city": city_id,
                "id_attribute": attribute_id,
                "attribute_value": rng.choice(_BARS),
                "description": rng.choice(_LABELS),
            }
            for city_id in city_ids
            for attribute_id in attribute_ids
            if rng.random() < 0.9
        ],
        "monthly_weather": [
            {
                "id_city": city_id,
                "id_attribute": attribute_id,
                "month_number": month,
                "attribute_value": rng.choice(
                    ["18°C", "28°C"] * city_id + ["29°C", "-3", "–", None]
                ),
            }
            for city_id in city_ids
            for attribute_id in attribute_ids[-4:]
            for month in range(1, 14)
        ],
        "pros_and_cons": [
            {
                "id_city": city_id,
                "type": rng.choice(type_codes),
                "description": rng.choice(spellings),
            }
            for city_id in city_ids
            for type_codes in ("PPp", "CCX")
            for spellings in (["Café", "cafe"], ["Hills", "Parks", ""])
        ],
        "city_relationships": [
            {
                "id_city": city_id,
                "id_related_city": related_city_id,
                "type": relationship_type,
            }
            for city_id in city_ids
            for relationship_type, n_links in enumerate((1, 4, 2, 1))
            for related_city_id in rng.sample(city_ids, n_links)
        ],
        "reviews": [
            {
                "id_city": rng.choice([1, 1, 2, 3, 4, city_ids[-1]]),
                "description": rng.choice(_REVIEWS),
                "published_date": rng.choice(
                    [None, date(2023, 5, 1), date(2023, 6, 30)] + [date(2024, 5, 3)] * 3
                ),
            }
            for _ in range(30)
        ],
    }


def _generate_records(rng: random.Random) -> list[dict]:
    def make_nullable_list(factory, length_bound=4):
        items = [
            factory() if rng.random() < 0.9 else None
            for _ in range(rng.randrange(length_bound))
        ]
        return items if rng.random() < 0.9 else None

    def make_entry():
        name = rng.choice(["Internet", "INTERNÉT", "Rent", "New", "new", None])
        value = rng.choice([0.5, 0.5, None])
        description = rng.choice(["Good"] * 3 + [None])
        return {"name": name, "value": value, "description": description}

    def make_metric():
        months = make_nullable_list(
            lambda: {"month": "Jul", "value": rng.choice(["18°C", None])}, 15
        )
        return {"name": rng.choice(["Real", "REAL", "Snow", None]), "months": months}

    def make_review(day):
        dates = [f"2024-5-{rng.randint(1, day + 3)}"] * 4 + [
            "2024-05-03",
            "2024-02-30",
            None,
        ]
        return {"description": rng.choice(_REVIEWS), "published": rng.choice(dates)}

    rows = []
    for record_id in rng.sample(range(1000), 150):
        day = rng.randint(1, 14)
        array_columns = {
            column: make_nullable_list(make_entry)
            for column in ("scores", "guide", "costs")
        }
        array_columns |= {
            c: make_nullable_list(lambda: rng.choice(["CAFÉ", "Sun", "sun"]))
            for c in ("pros", "cons", "photos")
        }
        for column in ("near_cities", "next_cities", "similar_cities"):
            array_columns[column] = make_nullable_list(
                lambda: rng.choice([*_SPELLINGS, "Nowhere", "NOWHÉRE", ""])
            )
        rows.append(
            make_record(
                record_id,
                day,
                rng.choice(_SPELLINGS + ["Port Alder"] * 10),
                country=rng.choice(_COUNTRIES),
                continent=rng.choice(["Europe", "europe", "Asia", "ÁSIA", "Asia "]),
                city_rank=rng.randint(1, 5),
                reviews=make_nullable_list(lambda: make_review(day)),
                weather=make_nullable_list(make_metric),
                **array_columns,
            )
        )
    return rows + rows[:20] + rows[:1] * 60


def _generate_responses(rng: random.Random) -> list[dict]:
    raw_numbers = ["004", 7, "-1.5", "n/a", "", None]

    def make_item(resource):
        if resource == "cities":
            fields = {
                field: rng.choice(raw_numbers)
                for field in ("latitude", "gmt", "geoname_id")
            }
            return {
                "city_name": rng.choice([*_SPELLINGS[:8], None]),
                "iata_code": "É",
                **fields,
            }
        return {
            "country_name": rng.choice([*_COUNTRIES[::2], "Examplia", None]),
            "country_iso_numeric": rng.choice(raw_numbers),
            "currency_code": rng.choice(["EUR", "eur", "NEW", None]),
            "currency_name": rng.choice(["Euro", "Euro", None]),
        }

    rows = []
    for response_id in range(60):
        resource = rng.choice(["countries", "cities", "cities", "airports"])
        data = [make_item(resource) for _ in range(rng.randrange(4))] + rng.choice(
            [[], [], [None, {}]]
        )
        pagination = {
            "count": rng.choice([0, 2, 2, 3]),
            "total": rng.choice([0, 4, 7, 7]),
        }
        body = json.dumps(
            {"pagination": pagination, "data": data}, indent=rng.choice([None, 1])
        )
        malformed_bodies = [
            body[:-1],
            f"[{body}]",
            f"{body} junk",
            '{"data": {}}',
            '{"error": 1}',
            "",
            None,
        ]
        rows.append(
            {
                "response_id": response_id,
                "pull_id": rng.randrange(3),
                "resource": resource,
                "page_offset": rng.choice([0, 0, 2, 3]),
                "status_code": rng.choice([200] * 8 + [429, None]),
                "body": body if rng.random() < 0.75 else rng.choice(malformed_bodies),
                "fetched_at": june(1),
            }
        )
    return rows + rows[:10]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for `write_tables`, with records skewed to one city and one duplicated row."""
    rng = random.Random(seed)
    return _generate_store(rng) | {
        "city_records": _generate_records(rng),
        "lookup_responses": _generate_responses(rng),
    }
