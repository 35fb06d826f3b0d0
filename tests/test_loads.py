"""Compare end-to-end batch loads against a reference model that loads one record at a time."""

from functools import partial

import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.page_model import pages_of, expected_records, parse_tiles, parse_date
from tests.store_model import StoreModel, snapshot_store, fold_case_and_accents
from tests.support import (
    INLINE_TABLES,
    DEFAULT_TIMESTAMP,
    assert_same_rows,
    june,
    read_rows,
    make_record,
    sample_folder,
    collect_tuples,
    write_tables,
)
from wanderlake.operators.lookups import Lookups
from wanderlake.plans import ingest, merges
from wanderlake.plans.load import BatchLoad, load_records
from wanderlake.sources.landed import read_landed
from wanderlake.sources.schemas import STORE_SCHEMAS
from wanderlake.sources.store import Store


def assert_same_contents(store: Store, model: StoreModel) -> None:
    actual = snapshot_store(store)
    for table in STORE_SCHEMAS:
        assert actual[table] == model.tables[table], table


def assert_equal_stores(actual: Store, expected: Store) -> None:
    for table in STORE_SCHEMAS:
        assert_same_rows(actual.read(table), collect_tuples(expected.read(table)))


def test_load_matches_model_and_is_idempotent(spark, data_dir, tmp_path):
    records = read_rows(data_dir, "city_records")
    model = StoreModel(data_dir).load(records)
    assert_same_rows(
        ingest.load_city_records(spark, data_dir, str(tmp_path)), model.changes()
    )
    store = Store.open(spark, tmp_path)
    assert_same_contents(store, model)

    undated_reviews = [
        (row["record_id"], position)
        for row in records
        for position, review in enumerate(row["reviews"] or [], 1)
        if review and not parse_date(review["published"])
    ]
    assert_same_rows(
        store.read("rejected_reviews").select("record_id", "position"), undated_reviews
    )

    files_before = {
        table: sorted(tmp_path.glob(f"{table}.parquet/**/*")) for table in STORE_SCHEMAS
    }
    reload_df = ingest.load_city_records(
        spark, data_dir, str(tmp_path), ingest.SECOND_BATCH_TIME
    )
    assert {(row.n_inserted, row.n_updated) for row in reload_df.collect()} == {(0, 0)}
    assert {
        table: sorted(tmp_path.glob(f"{table}.parquet/**/*")) for table in STORE_SCHEMAS
    } == files_before


def test_late_arriving_pages_do_not_overwrite_latest_values(spark):
    data_dir = sample_folder("sf0.01")
    tables = StoreModel(data_dir).load(expected_records(data_dir)).tables
    expected = [
        ("city_attributes", city, *attribute, 0, value, None, description, url)
        for (city, attribute), (value, description, url) in tables[
            "city_attributes"
        ].items()
        if city in tables["cities"] and attribute in tables["tab_attributes"]
    ] + [
        ("monthly_weather", city, *attribute, month, None, value, description, None)
        for (city, attribute, month), (value, description) in tables[
            "monthly_weather"
        ].items()
        if city in tables["cities"] and attribute in tables["tab_attributes"]
    ]
    assert_same_rows(ingest.late_pages_keep_store(spark, data_dir), expected)


def test_edge_case_records_in_out_of_order_batches(spark, tmp_path, many_partitions):
    """Only first-seen spellings and appended reviews may depend on batch order."""
    folder = write_tables(tmp_path, **generate_edge_case_tables(seed=4))
    expected = StoreModel(folder).load(read_rows(folder, "city_records")).tables
    store = Store.open(spark, folder)
    lookups = Lookups.read(spark, folder)
    older_df, newer_df = ingest.split_batches(
        read_landed(spark, folder, "city_records"), june(13)
    )
    for batch_id, records_df in (("newer", newer_df), ("older", older_df)):
        store = load_records(store, records_df, lookups, batch_id, ingest.BATCH_TIME)

    actual = snapshot_store(store)
    for table in STORE_SCHEMAS.keys() - {"reviews"}:
        assert actual[table].keys() == expected[table].keys(), table
    for table in ("currencies", "countries", "city_attributes", "monthly_weather"):
        assert actual[table] == expected[table], table
    assert all(
        actual["cities"][key][1:] == city[1:]
        for key, city in expected["cities"].items()
    )


@pytest.mark.parametrize("tile_limit", [None, 5])
def test_scrape_to_store(spark, tmp_path, tile_limit):
    data_dir = sample_folder("sf0.01")
    listings = read_rows(data_dir, "listing_pages")
    listed_urls = {
        tile[-1]
        for listing in listings
        for tile in list(parse_tiles(listing))[:tile_limit]
    }
    pages = [page for page in pages_of(data_dir) if page["url"] in listed_urls]
    model = StoreModel(data_dir).load(page for page in pages if "city" in page)

    summary_df = ingest.scrape_to_store(spark, data_dir, str(tmp_path), tile_limit)
    assert_same_rows(summary_df, model.summary())
    store = Store.open(spark, tmp_path)
    assert_same_contents(store, model)
    rejects = [
        (page["record_id"], *reject) for page in pages for reject in page["rejects"]
    ]
    assert_same_rows(store.read("rejected_pages").drop("batch_id"), rejects)
    counts = store.read("page_counts").first()
    assert (counts.n_total, counts.n_loaded) == (
        len(pages),
        sum("city" in page for page in pages),
    )


def test_resumed_load_matches_uninterrupted_load(spark, tmp_path):
    data_dir = sample_folder("sf0.01")
    summary_df = ingest.resume_interrupted_load(
        spark, data_dir, store_dir=str(tmp_path / "resumed")
    )

    records = read_rows(data_dir, "city_records")
    model = StoreModel(data_dir).load(r for r in records if r["fetched_at"] < june(8))
    creation_times = dict.fromkeys(model.tables["cities"], ingest.BATCH_TIME)
    creation_times |= {
        fold_case_and_accents(city["name"]): city["created_on"]
        for city in read_rows(data_dir, "cities")
    }
    model.load(r for r in records if r["fetched_at"] >= june(8))
    expected = [
        (
            key,
            rank,
            creation_times.get(key, ingest.SECOND_BATCH_TIME),
            n_attributes,
            n_reviews,
            n_links,
        )
        for key, rank, _, _, n_attributes, _, n_reviews, _, _, n_links in model.summary()
    ]
    assert_same_rows(summary_df, expected)
    assert not list(tmp_path.glob("resumed/_staged/*"))

    store = ingest.open_working_copy(spark, data_dir)
    lookups = Lookups.read(spark, data_dir)
    first_df, second_df = ingest.split_batches(
        read_landed(spark, data_dir, "city_records"), june(8)
    )
    store = load_records(store, first_df, lookups, "first", ingest.BATCH_TIME)
    store = load_records(
        store, second_df.repartition(3), lookups, "second", ingest.SECOND_BATCH_TIME
    )
    assert_equal_stores(Store.open(spark, tmp_path / "resumed"), store)


def test_staged_writes_are_invisible_to_readers_and_reused_on_restart(spark, tmp_path):
    data_dir = sample_folder("sf0.001")
    tables = ("continents", "tab_attributes")
    initial_store = ingest.open_working_copy(spark, data_dir, str(tmp_path))
    initial_attributes = collect_tuples(initial_store.read("tab_attributes"))
    start_load = partial(
        BatchLoad,
        initial_store,
        read_landed(spark, data_dir, "city_records"),
        "june",
        june(30),
    )
    start_load().write(*tables)
    assert Store.open(spark, tmp_path) == initial_store
    assert_same_rows(initial_store.read("tab_attributes"), initial_attributes)

    # Simulate a write that failed before commit by removing its _SUCCESS marker.
    (uncommitted_dir,) = tmp_path.glob("_staged/*/continents*")
    (uncommitted_dir / "_SUCCESS").unlink()
    restarted_load = start_load()
    restarted_load.write(*tables)
    assert [len(list(tmp_path.glob(f"_staged/*/{table}*"))) for table in tables] == [
        2,
        1,
    ]
    assert restarted_load.publish().read("tab_attributes").count() > len(
        initial_attributes
    )


def test_report_after_ingest(spark, data_dir, tmp_path):
    tables = StoreModel(write_tables(tmp_path)).load(expected_records(data_dir)).tables
    expected = []
    for key, (city, rank, country, _) in tables["cities"].items():
        scores = sorted(
            (name, values[1])
            for (city_key, (tab, name)), values in tables["city_attributes"].items()
            if (city_key, tab) == (key, "Scores")
        )
        suffixes = ("overall score", "cost", "internet", "fun", "safety")
        labels = [
            [label for name, label in scores if name.endswith(suffix)]
            for suffix in suffixes
        ]
        if any(labels):
            joined_labels = (
                ",".join(matches) if matches else None for matches in labels
            )
            expected.append(
                (city, rank, *tables["countries"][country][:2], *joined_labels)
            )
    assert_same_rows(ingest.report_after_ingest(spark, data_dir), expected)


def test_setup_keeps_tables_unless_forced(spark, data_dir):
    expected = [("force", table, True, 0) for table in STORE_SCHEMAS]
    model_tables = StoreModel(data_dir).tables
    for table in STORE_SCHEMAS:
        is_new = table in INLINE_TABLES
        rows = model_tables[table] if is_new else read_rows(data_dir, table)
        expected.append(("keep", table, is_new, len(rows)))
    assert_same_rows(ingest.setup_store(spark, data_dir), expected)


def test_city_ids_are_unique_and_stable(spark, data_dir):
    stored_ids = {
        fold_case_and_accents(city["name"]): city["id"]
        for city in read_rows(data_dir, "cities")
    }
    first_batch_by_city = dict.fromkeys(stored_ids, 0)
    for row in sorted(
        read_rows(data_dir, "city_records"), key=lambda r: r["fetched_at"]
    ):
        related_cities = (
            row[c] or [] for c in ("near_cities", "next_cities", "similar_cities")
        )
        for name in {row["city"]}.union(*related_cities) - {None}:
            first_batch_by_city.setdefault(
                fold_case_and_accents(name), 1 if row["fetched_at"] < june(8) else 2
            )

    rows = merges.assign_city_ids(spark, data_dir).collect()
    assert {row.city_key: row.first_batch for row in rows} == first_batch_by_city
    assert (
        len({row.id for row in rows} - {None}) == len(rows) == len(first_batch_by_city)
    )
    for row in rows:
        assert row.stored_id == stored_ids.get(row.city_key) and row.stored_id in (
            None,
            row.id,
        )
        assert row.id_after_first == (None if row.first_batch == 2 else row.id)


def test_merges_set_audit_timestamps_and_preserve_orphan_rows(spark, tmp_path):
    # City 2 does not exist; a new city assigned that id would inherit the orphaned attribute.
    stored_attributes = [
        {"id_city": 1, "id_attribute": n, "description": "Good"} for n in (1, 2)
    ]
    scores = [
        {"name": "fun", "description": "Good"},
        {"name": "Cost", "description": "Low"},
    ]
    folder = write_tables(
        tmp_path,
        cities=[{"name": "Alder"}],
        tab_attributes=[{"name": name, "tab": "Scores"} for name in ("Fun", "Cost")],
        city_attributes=[
            *stored_attributes,
            {"id_city": 2, "id_attribute": 1, "description": "Orphan"},
        ],
        city_records=[
            make_record(1, 1, "ALDER", scores=scores),
            make_record(2, 1, "Elm", scores=scores[:1]),
        ],
    )
    for day in (29, 30):
        merges.merge_city_attributes(spark, folder, store_dir=folder, at=june(day))
    merged_df = Store.open(spark, folder).read("city_attributes")
    assert_same_rows(
        merged_df.selectExpr(
            "least(id, 4)", "least(id_city, 3)", "description", *merged_df.columns[-2:]
        ),
        [
            (1, 1, "Good", DEFAULT_TIMESTAMP, None),
            (2, 1, "Low", DEFAULT_TIMESTAMP, june(29)),
            (3, 2, "Orphan", DEFAULT_TIMESTAMP, None),
            (4, 3, "Good", june(29), None),
        ],
    )
