"""Tests on small stores with hand-computed expected results. All data is synthetic."""

import json
from datetime import date

from tests.support import (
    DEFAULT_TIMESTAMP,
    assert_same_rows,
    june,
    read_rows,
    make_record,
    collect_tuples,
    write_tables,
)
from wanderlake.plans import insights, lookups, merges, quality, timelines
from wanderlake.plans.repair import repair_store
from wanderlake.sources.store import Store

INVALID_STORE = {
    "countries": [
        {
            "name": "A",
            "iso2": "EX",
            "iso3": "EXA",
            "currency_code": "ZZZ",
            "currency_name": "Coin",
        },
        {
            "name": "B",
            "iso2": "éx",
            "iso3": "exa",
            "currency_code": "Aaa",
            "currency_name": "COIN",
        },
        {"name": "C", "iso_numeric": 4, "created_on": june(1)},
        {"name": "D", "iso_numeric": 4},
    ],
    "cities": [
        {"name": "Alder", "iata_code": "ALD", "id_country": 1},
        {"name": "Birch", "iata_code": "ald", "id_country": 9},
        {"name": "Cedar"},
    ],
    "tab_attributes": [{"name": "Fun", "tab": "Scores"}],
    "city_attributes": [
        {"id_city": 1, "id_attribute": 1},
        {"id_city": 9, "id_attribute": 9},
    ],
    "pros_and_cons": [
        {"id_city": 1, "type": type_code, "description": "x"} for type_code in "pX"
    ],
    "city_relationships": [{"id_city": 1, "id_related_city": 9, "type": 3}],
    "reviews": [{"id_city": 9}],
}


def make_response(
    response_id: int, resource: str, *items: dict | str, **overrides
) -> dict:
    data = ", ".join(
        item if isinstance(item, str) else json.dumps(item) for item in items
    )
    metadata = {
        "response_id": response_id,
        "pull_id": 1,
        "resource": resource,
        "page_offset": response_id,
    }
    return {
        **metadata,
        "status_code": 200,
        "body": f'{{"data": [{data}]}}',
        **overrides,
    }


def test_reports_constraint_violations(spark, tmp_path):
    duplicates = [
        ("countries", n, column) for n in (1, 2) for column in ("iso2", "iso3")
    ]
    duplicates += [("countries", 3, "iso_numeric"), ("countries", 4, "iso_numeric")]
    duplicates += [("cities", 1, "iata_code"), ("cities", 2, "iata_code")]
    expected = [
        *((*duplicate, "unique") for duplicate in duplicates),
        ("cities", 2, "id_country", "foreign_key"),
        ("city_attributes", 2, "id_city", "foreign_key"),
        ("city_attributes", 2, "id_attribute", "foreign_key"),
        ("city_relationships", 1, "id_related_city", "foreign_key"),
        ("reviews", 1, "id_city", "foreign_key"),
        ("city_relationships", 1, "type", "domain"),
        ("pros_and_cons", 2, "type", "domain"),
    ]
    input_dir = write_tables(tmp_path, **INVALID_STORE)
    assert_same_rows(quality.check_constraints(spark, input_dir), expected)


def test_repair_fixes_violations_and_is_idempotent(spark, tmp_path):
    output_dir = str(tmp_path / "repaired")
    outcomes_df = repair_store(
        spark, write_tables(tmp_path, **INVALID_STORE), output_dir, june(30)
    )
    assert outcomes_df.filter("action = 'kept' AND faults IS NULL").count() == 8
    assert_same_rows(
        outcomes_df.filter("action <> 'kept'"),
        [
            ("currencies", "zzz", "cleared", "name"),
            ("countries", "2", "cleared", "iso2,iso3"),
            ("countries", "3", "cleared", "iso_numeric"),
            ("cities", "2", "cleared", "iata_code,id_country"),
            ("city_attributes", "2", "removed", "id_attribute,id_city"),
            ("pros_and_cons", "2", "removed", "type"),
            ("city_relationships", "1", "removed", "id_related_city,type"),
            ("reviews", "1", "removed", "id_city"),
        ],
    )
    columns = ["id", "iata_code", "id_country", "created_on", "updated_on"]
    assert_same_rows(
        Store.open(spark, output_dir).read("cities").filter("id < 3").select(columns),
        [
            (1, "ALD", 1, DEFAULT_TIMESTAMP, None),
            (2, None, None, DEFAULT_TIMESTAMP, june(30)),
        ],
    )
    quarantined_df = spark.read.parquet(f"{output_dir}/quarantine/cities").select(
        "iata_code", "broken.rule"
    )
    assert collect_tuples(quarantined_df) == [("ald", ["unique", "foreign_key"])]
    assert collect_tuples(
        repair_store(spark, output_dir).groupBy("action").count()
    ) == [("kept", 12)]


def test_repaired_sample_satisfies_constraints_and_row_counts_reconcile(
    spark, data_dir, tmp_path
):
    outcomes_df = repair_store(spark, data_dir, str(tmp_path))
    counts = dict(outcomes_df.groupBy("table_name").count().collect())
    assert counts.pop("currencies")
    assert counts == {table: len(read_rows(data_dir, table)) for table in counts}
    assert quality.check_constraints(spark, str(tmp_path)).isEmpty()


def test_snapshot_preserves_all_fields_of_latest_item(spark, tmp_path):
    edge_case_json = r"""{"country_name": "É", "n": -12345678901234567890123, "x": 2.0, "e": 1e2, "t": "7",
        "b": true, "no": null, "a.b": [1], "o": {"k": 1}, "twice": 1, "twice": "null"}"""
    responses = [
        make_response(
            1,
            "countries",
            {"country_name": "É", "earlier": "1"},
            edge_case_json,
            {"nameless": "1"},
        ),
        make_response(2, "cities", {"city_name": "Elm", "gmt": 2}, "3", "null"),
        make_response(3, "cities", {"city_name": "Refused"}, status_code=500),
    ]
    country_fields = [
        *[
            ("country_name", "string", "É"),
            ("t", "string", "7"),
            ("twice", "string", "null"),
        ],
        *[("n", "number", "-12345678901234567890123"), ("x", "number", None)],
        *[("e", "number", None), ("b", "boolean", None), ("no", "null", None)],
        *[("a.b", "array", None), ("o", "object", None)],
    ]
    city_fields = [("city_name", "string", "Elm"), ("gmt", "number", "2")]
    expected = [("countries", "É", *field) for field in country_fields]
    expected += [("cities", "Elm", *field) for field in city_fields]
    input_dir = write_tables(tmp_path, lookup_responses=responses * 2)
    assert_same_rows(lookups.snapshot_whole_items(spark, input_dir), expected)


def test_detects_city_lookups_matched_to_wrong_country(spark, tmp_path):
    country_codes = {
        "Alder": ["ex", "Ex", "OT"],
        "Birch": ["ot"],
        "Cedar": ["OT", "n/a"],
        "Damson": ["OT", "éx"],
        "Elm": ["OT"],
    }
    items = [
        {
            "city_name": name,
            "country_iso2": code,
            "iata_code": code,
            "gmt": "5.5",
            "latitude": "?",
        }
        for name in country_codes
        for code in country_codes[name]
    ]
    input_dir = write_tables(
        tmp_path,
        countries=[{"name": "Examplia", "iso2": "EX"}, {"name": "Nowhere", "iso2": ""}],
        cities=[
            {"name": name, "id_country": 1 + (name == "Elm")} for name in country_codes
        ],
        lookup_responses=[make_response(1, "cities", *items)] * 2,
    )
    expected = [
        (1, "Alder", "EX", "OT", True, "Ex", None, None, None, 5.5, None),
        (2, "Birch", "EX", "ot", False, *[None] * 6),
    ]
    assert_same_rows(lookups.wrong_country_lookups(spark, input_dir), expected)


def test_review_high_water_marks_activity_and_duplicates(spark, tmp_path):
    dates = [
        date(2022, 1, 5),
        date(2022, 1, 5),
        date(2022, 12, 1),
        date(2023, 1, 1),
        None,
        None,
    ]
    reviews = [
        {"id_city": 1, "published_date": published_date} for published_date in dates
    ]
    input_dir = write_tables(
        tmp_path, cities=[{"name": "Alder"}, {"name": "Birch"}], reviews=reviews
    )
    expected_high_water_marks = [(1, 6, date(2023, 1, 1)), (2, 0, None)]
    assert_same_rows(
        timelines.review_high_water(spark, input_dir), expected_high_water_marks
    )
    expected_activity = [
        (date(2022, 1, 1), 2, 2, 2),
        (dates[2], 1, 3, 3),
        (dates[3], 1, 2, 4),
    ]
    assert_same_rows(
        timelines.review_activity(spark, input_dir).drop("id_city"), expected_activity
    )
    expected_duplicates = [(1, date(2022, 1, 5), None, 1, 2), (1, None, None, 5, 2)]
    assert_same_rows(quality.duplicate_reviews(spark, input_dir), expected_duplicates)


def test_reports_late_reviews_dropped_by_high_water_mark(spark, tmp_path):
    def make_reviews(**days: int) -> list[dict]:
        return [
            {"description": text, "published": f"2024-5-{day}"}
            for text, day in days.items()
        ]

    input_dir = write_tables(
        tmp_path,
        cities=[{"name": "Alder"}],
        reviews=[
            {"id_city": 1, "description": "stored", "published_date": date(2024, 5, 10)}
        ]
        * 2,
        city_records=[
            make_record(
                7,
                1,
                "ALDER",
                reviews=make_reviews(stored=10, same_day=10, fresh=20, with_it=15),
            ),
            make_record(3, 2, "Alder", reviews=make_reviews(fresh=20, late=17)),
            make_record(4, 2, "Birch", reviews=make_reviews(first=1)),
        ],
    )
    expected = [
        (date(2024, 5, 10), "same_day", 7, 0),
        (date(2024, 5, 17), "late", 3, 3),
    ]
    assert_same_rows(
        timelines.reviews_lost_to_mark(spark, input_dir),
        [("alder", *r) for r in expected],
    )


def test_attribute_history_and_city_name_conflicts(spark, tmp_path):
    def make_scores(*labels: str) -> list[dict]:
        return [{"name": "Fun", "description": label} for label in labels]

    records = [
        make_record(1, 1, "Alder", scores=make_scores("ignored", "Good")),
        make_record(2, 2, "Alder"),
        make_record(3, 3, "ALDER", scores=make_scores("Good")),
        make_record(4, 4, "Alder", scores=make_scores("Bad"), country="Otherland"),
        make_record(5, 4, "Alder", scores=make_scores("Good")),
    ]
    input_dir = write_tables(tmp_path, city_records=records * 2)
    versions = [
        (1, None, "Good", june(1), june(4), 2),
        (2, None, "Bad", june(4), june(4), 1),
        (3, None, "Good", june(4), None, 1),
    ]
    expected_history = [("alder", "Scores", "fun", *version) for version in versions]
    assert_same_rows(timelines.attribute_history(spark, input_dir), expected_history)
    expected_conflicts = [
        ("examplia", 4, june(1), june(4), True),
        ("otherland", 1, june(4), june(4), False),
    ]
    assert_same_rows(
        quality.namesake_conflicts(spark, input_dir).drop("city_key"),
        expected_conflicts,
    )


def write_three_cities(data_dir) -> str:
    """Write a store of three European cities: Alder and Birch in Examplia, Cedar in Otherland."""
    attribute_names = ["Overall Score", "Safety", "Internet", "Rent", "Real", "Rain"]
    tabs = [*["Scores"] * 3, "Cost of Living", "Weather", "Weather"]
    scores = [(1, 1, 0.8), (1, 2, 0.5), (1, 3, 0.5), (2, 1, 0.4), (3, 1, 1.5)]
    rents = {1: "$1,500 / month", 2: "$500", 3: "$2,000"}
    readings = [
        (5, 12, "18°C"),
        (5, 1, "28°C"),
        (5, 2, "29°C"),
        (5, 6, "20°C"),
        (6, 1, "100mm"),
    ]
    pros = [(1, "Parks"), (2, "PÁRKS"), (2, "Trams")]
    return write_tables(
        data_dir,
        countries=[
            {"name": name, "continent": "Europe"} for name in ("Examplia", "Otherland")
        ],
        cities=[
            {"name": name, "id_country": country_id, "city_rank": rank}
            for name, country_id, rank in (
                ("Alder", 1, 9),
                ("Birch", 1, 2),
                ("Cedar", 2, 5),
            )
        ],
        tab_attributes=[
            {"name": name, "tab": tab} for name, tab in zip(attribute_names, tabs)
        ],
        city_attributes=[
            *(
                {"id_city": c, "id_attribute": a, "attribute_value": v}
                for c, a, v in scores
            ),
            *(
                {"id_city": c, "id_attribute": 4, "description": rents[c]}
                for c in rents
            ),
        ],
        monthly_weather=[
            {
                "id_city": 1,
                "id_attribute": a,
                "month_number": month,
                "attribute_value": value,
            }
            for a, month, value in readings
        ],
        pros_and_cons=[
            {"id_city": c, "type": "P", "description": text} for c, text in pros
        ],
    )


def test_rankings_score_rollup_living_costs_and_common_pros(spark, tmp_path):
    input_dir = write_three_cities(tmp_path)
    expected_rankings = [
        ("Examplia", 1, "Birch", 2, 0.4, 2),
        ("Examplia", 2, "Alder", 9, 0.8, 2),
    ]
    expected_rankings.append(("Otherland", 1, "Cedar", 5, None, 1))
    assert_same_rows(
        insights.top_cities_per_country(spark, input_dir), expected_rankings
    )

    overall_df = insights.score_rollup(spark, input_dir).filter(
        "attribute = 'Overall Score'"
    )
    areas = [("country", "Examplia"), ("continent", "Europe"), ("world", "World")]
    assert_same_rows(
        overall_df.drop("attribute"), [(*area, 2, 0.6, 0.4, 0.8) for area in areas]
    )

    expected_rents = [
        ("Examplia", 2, 500.0, 1000.0, 1500.0, 2 / 3),
        ("Otherland", 1, *[2000.0] * 3, 4 / 3),
    ]
    assert_same_rows(
        insights.living_costs_by_country(spark, input_dir).drop("item"), expected_rents
    )
    expected_pros = [
        ("Europe", "P", 1, "parks", 2, 1.0),
        ("Europe", "P", 2, "trams", 1, 0.5),
    ]
    assert_same_rows(insights.common_pros_cons(spark, input_dir), expected_pros)


def test_season_spans_year_boundary_and_shortlist_bounds_are_inclusive(spark, tmp_path):
    input_dir = write_three_cities(tmp_path)
    assert_same_rows(insights.best_season(spark, input_dir), [(1, 3, 2, 12)])
    expected_shortlist = [("Europe", 1, 1, "Alder", 0.8, 1500.0, 28, 100)]
    assert_same_rows(insights.monthly_shortlist(spark, input_dir), expected_shortlist)


def test_missing_lookup_pages(spark, tmp_path):
    first_page = json.dumps({"pagination": {"count": 2, "total": 5}, "data": []})
    responses = [
        make_response(0, "cities", body=first_page),
        make_response(2, "cities", status_code=429),
    ]
    input_dir = write_tables(
        tmp_path, lookup_responses=[*responses * 2, make_response(3, "cities")]
    )
    expected = [
        (1, "cities", 0, 1, True),
        (1, "cities", 2, 1, False),
        (1, "cities", 4, 0, False),
    ]
    assert_same_rows(lookups.lookup_page_coverage(spark, input_dir), expected)


def test_stub_cities_change_preview_backfill_and_withdrawn_attributes(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        countries=[{"name": "Examplia"}],
        cities=[
            {"name": "Alder", "city_rank": 4, "id_country": 1, "iata_code": "ALD"},
            {"name": "Birch"},
        ],
        tab_attributes=[{"name": "Fun", "tab": "Scores"}],
        city_attributes=[{"id_city": 1, "id_attribute": 1, "description": "Good"}],
        city_records=[
            make_record(1, 1, "Alder", near_cities=["Elm", "ELM", "bírch"], scores=[]),
            make_record(2, 2, "Alder", next_cities=["elm", "alder"]),
        ],
        lookup_responses=[
            make_response(1, "cities", {"city_name": "Birch", "iata_code": "BIR"})
        ],
    )
    assert_same_rows(merges.insert_stub_cities(spark, input_dir), [("elm", "ELM", 2)])
    expected_changes = [
        (1, "alder", "city_rank", "4", "1"),
        (1, "alder", "iata_code", "ALD", None),
    ]
    assert_same_rows(merges.preview_city_changes(spark, input_dir), expected_changes)
    backfilled_df = merges.backfill_city_geodata(spark, input_dir).select(
        "name", "iata_code", "action"
    )
    assert_same_rows(
        backfilled_df, [("Alder", "ALD", "unchanged"), ("Birch", "BIR", "updated")]
    )
    expected_withdrawn = [(1, "alder", "Scores", "fun", "Good", june(1))]
    assert_same_rows(quality.withdrawn_attributes(spark, input_dir), expected_withdrawn)
