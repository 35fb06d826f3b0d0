"""Test the output of the nested city profile export."""

from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_matches_sql, write_tables
from wanderlake.plans.profiles import export_city_profiles
from wanderlake.plans.profiles_sql import CITY_PROFILE_SUMMARIES


def test_large_arrays_are_chunked_without_losing_items(spark, tmp_path):
    data_dir = write_tables(tmp_path, **generate_edge_case_tables(seed=3))
    items_by_chunk_size = {}
    for chunk_size in (5, 1_000):
        output_dir = f"{tmp_path}/{chunk_size}"
        summary = export_city_profiles(spark, data_dir, output_dir, chunk_size)
        assert_matches_sql(summary, data_dir, CITY_PROFILE_SUMMARIES)
        chunks = spark.read.parquet(f"{output_dir}/profiles").collect()
        assert (max(row.n_parts for row in chunks) > 1) == (chunk_size == 5)
        items = (
            (row.id_city, *item)
            for row in chunks
            for item in row.pros_cons + row.related
        )
        items_by_chunk_size[chunk_size] = sorted(items, key=repr)
    assert items_by_chunk_size[5] == items_by_chunk_size[1_000] != []


def test_profile_contains_stored_city_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        cities=[{"name": "Alder"}, {"name": "Birch"}],
        tab_attributes=[
            {"name": "Fun", "tab": "Scores"},
            {"name": "Rain", "tab": "Weather"},
        ],
        city_attributes=[
            {"id_city": 1, "id_attribute": n, "attribute_value": 0.5} for n in (1, 9)
        ],
        monthly_weather=[{"id_city": 1, "id_attribute": 2, "month_number": 3}],
        pros_and_cons=[{"id_city": 1, "type": "P", "description": "Parks"}],
        city_relationships=[
            {"id_city": 1, "id_related_city": n, "type": 1} for n in (2, 9)
        ],
    )
    export_city_profiles(spark, data_dir, str(tmp_path / "out"))
    profiles = spark.read.parquet(f"{tmp_path}/out/profiles").orderBy("city")
    assert profiles.select(
        "attributes", "weather", "pros_cons", "related"
    ).collect() == [
        (
            [("Scores", "Fun", 0.5, None, None)],
            [("Rain", 3, None, None)],
            [("P", "Parks")],
            [(1, "Birch")],
        ),
        ([], [], [], []),
    ]
