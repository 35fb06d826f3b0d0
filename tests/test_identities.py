"""Test that entity resolution merges misspellings but not distinct cities with the same name."""

import json

from tests.store_model import fold_case_and_accents
from tests.support import assert_same_rows, june, make_record, write_tables
from wanderlake.plans.quality import resolve_city_identities


def test_each_matching_rule(spark, tmp_path):
    lookup_cities = [
        ("Port Aldor", "EX"),
        ("Port Aldor", "ZZ"),
        ("Port-Alder", "OT"),
        ("Elk", "EX"),
    ]
    body = json.dumps(
        {
            "data": [
                {"city_name": name, "country_iso2": iso2}
                for name, iso2 in lookup_cities
            ]
        }
    )
    response = {"response_id": 1, "pull_id": 1, "resource": "cities", "page_offset": 0}
    folder = write_tables(
        tmp_path,
        countries=[
            {"name": "Examplia", "iso2": "EX"},
            {"name": "Otherland", "iso2": "OT"},
        ],
        cities=[{"name": "Port Alder", "id_country": 1}, {"name": "Port Adler"}],
        city_records=[
            *[
                make_record(
                    1,
                    1,
                    "Port Alder",
                    near_cities=["port álder", "Prt Alder", "ELK", None],
                )
            ]
            * 3,
            make_record(2, 2, "PORT ALDER", country="Otherland"),
            make_record(3, 3, "Elm"),
            make_record(4, 4, "Elm", country="-"),
            make_record(5, 5, "-"),
        ],
        lookup_responses=[
            {**response, "status_code": 200, "body": body, "fetched_at": june(1)}
        ],
    )
    examplia_key = "port alder|examplia"
    otherland_key = "port alder|otherland"
    assert_same_rows(
        resolve_city_identities(spark, folder).drop(
            "city", "city_country", "n_mentions"
        ),
        [
            ("store", "Port Alder", "Examplia", examplia_key, "name_and_country", 1),
            ("store", "Port Adler", None, "port adler|", "itself", 0),
            ("record", "Port Alder", "Examplia", examplia_key, "name_and_country", 1),
            ("record", "PORT ALDER", "Otherland", otherland_key, "name_and_country", 1),
            ("record", "Elm", "Examplia", "elm|examplia", "name_and_country", 1),
            ("record", "Elm", None, "elm|examplia", "name", 1),
            ("related", "port álder", None, examplia_key, "name", 2),
            ("related", "Prt Alder", None, examplia_key, "typo", 2),
            ("related", "ELK", None, "elk|examplia", "name", 1),
            ("lookup", "Port Aldor", "Examplia", examplia_key, "typo", 1),
            ("lookup", "Port Aldor", None, examplia_key, "typo", 2),
            ("lookup", "Port-Alder", "Otherland", otherland_key, "name_and_country", 1),
            ("lookup", "Elk", "Examplia", "elk|examplia", "itself", 0),
        ],
    )


def test_every_mention_resolves_to_one_identity_in_same_country(spark, data_dir):
    rows = resolve_city_identities(spark, data_dir).collect()
    assert len({(row.source, row.name, row.country) for row in rows}) == len(rows)
    assert {row.matched_by for row in rows} == {
        "name_and_country",
        "name",
        "typo",
        "itself",
    }
    assert all(
        fold_case_and_accents(row.country) == fold_case_and_accents(row.city_country)
        for row in rows
        if row.country
    )
    cities = {(row.identity, row.city, row.city_country) for row in rows}
    assert len(cities) == len({row.identity for row in rows})


def test_empty_tables_return_no_rows(spark, tmp_path):
    assert resolve_city_identities(spark, write_tables(tmp_path)).collect() == []


def test_merges_rare_spellings_but_not_distinct_cities_with_similar_names(
    spark, tmp_path
):
    mention_counts = {"Port Alder": 29, "Port Aldr": 1, "Marden": 60, "Warden": 5}
    mention_counts |= {"Linden": 40, "Minden": 1}
    names = [name for name, count in mention_counts.items() for _ in range(count)]
    geoname_ids = {"Linden": 1, "Minden": 2, "Ulm": 3, "Ulf": 3}
    data = [
        {"city_name": n, "country_iso2": "EX", "geoname_id": geoname_ids[n]}
        for n in geoname_ids
    ]
    response = {"response_id": 1, "pull_id": 1, "resource": "cities", "page_offset": 0}
    folder = write_tables(
        tmp_path,
        countries=[{"name": "Examplia", "iso2": "EX"}],
        cities=[
            {"name": name, "id_country": 1} for name in ("Port Alder", "Porto", "Ulm")
        ],
        city_records=[
            make_record(n, 1, name, near_cities=["Prto"] * (n == 0))
            for n, name in enumerate(names)
        ],
        lookup_responses=[
            {**response, "status_code": 200, "body": json.dumps({"data": data})}
        ],
    )
    renamed_df = (
        resolve_city_identities(spark, folder)
        .filter("name <> city")
        .select("name", "city")
    )
    assert_same_rows(
        renamed_df, [("Port Aldr", "Port Alder"), ("Prto", "Porto"), ("Ulf", "Ulm")]
    )


def test_iata_codes_and_coordinates_override_mention_counts(spark, tmp_path):
    mention_counts = {
        "Linden": 40,
        "Minden": 1,
        "Marden": 40,
        "Warden": 1,
        "Halden": 40,
        "Haldan": 1,
    }
    mention_counts |= {"Verden": 40, "Verdin": 1, "Ulm": 2, "Ulf": 1}
    names = [name for name, count in mention_counts.items() for _ in range(count)]
    lookup_fields = {
        "Linden": {"iata_code": "LIN"},
        "Minden": {"iata_code": "MIN"},
        "Marden": {"latitude": "50.0", "longitude": "8.0"},
        "Warden": {"latitude": "53.0", "longitude": "8.0"},
        "Halden": {"latitude": "50.0", "longitude": "179.9"},
        "Haldan": {"latitude": "50.0", "longitude": "-179.9"},
        "Verden": {"latitude": "50.0", "longitude": "8.0", "iata_code": "VER"},
        "Verdin": {"latitude": "999", "longitude": "8.0", "iata_code": ""},
        "Ulm": {"iata_code": "ULM"},
        "Ulf": {"iata_code": "ulm"},
    }
    data = [
        {"city_name": name, "country_iso2": "EX", **lookup_fields[name]}
        for name in lookup_fields
    ]
    response = {"response_id": 1, "pull_id": 1, "resource": "cities", "page_offset": 0}
    folder = write_tables(
        tmp_path,
        countries=[{"name": "Examplia", "iso2": "EX"}],
        city_records=[make_record(n, 1, name) for n, name in enumerate(names)],
        lookup_responses=[
            {**response, "status_code": 200, "body": json.dumps({"data": data})}
        ],
    )
    renamed_df = resolve_city_identities(spark, folder).filter(
        "name <> city AND source = 'record'"
    )
    expected = [("Haldan", "Halden"), ("Verdin", "Verden"), ("Ulf", "Ulm")]
    assert_same_rows(renamed_df.select("name", "city"), expected)
