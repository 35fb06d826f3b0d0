"""Test streaming jobs with late and duplicate data, and with restarts after a failure."""

from datetime import date, timedelta
from functools import partial
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_tables import generate_edge_case_tables
from tests.page_model import read_page, parse_tiles
from tests.sample_pages import GOLDEN_PAGE, EDGE_CASE_PAGES
from tests.store_model import StoreModel, snapshot_store
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    june,
    make_record,
    write_table,
    write_tables,
)
from wanderlake.operators.lookups import Lookups
from wanderlake.sources.store import Store, create_store
from wanderlake.sources.tables import Batch
from wanderlake.streaming import fetches, fetches_sql, pages, records, records_sql


@pytest.fixture(params=["before", "after"])
def crash_once(request, monkeypatch):
    """Run a job with a failure injected just before or just after it publishes its first batch."""

    def run_with_failure(job):
        original_publish = Batch.publish

        def failing_publish(batch):
            if request.param == "after":
                original_publish(batch)
            raise OSError("made-up failure")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Batch, "publish", failing_publish)
            job()

    return run_with_failure


def make_overlapping_batches(rows):
    """Split rows into overlapping batches, newest first, to simulate late and duplicate data."""
    rows = sorted(rows, key=lambda row: row["fetched_at"], reverse=True)
    return [rows[: len(rows) // 2], rows[1::2], rows]


def test_fetch_health_counts_late_and_duplicate_pages_once(spark, tmp_path, crash_once):
    def run_job():
        fetches.watch_fetch_health(spark, str(tmp_path / "in"), str(tmp_path / "out"))

    for batch_id, batch in enumerate(make_overlapping_batches(EDGE_CASE_PAGES)):
        write_table(tmp_path / "in" / f"{batch_id}.parquet", "city_pages", batch)
        if batch_id == 1:
            crash_once(run_job)
        run_job()
    hourly_df = fetches.FetchHealth.open(spark, tmp_path / "out").read("hours")
    full_data_dir = write_tables(tmp_path / "whole", city_pages=EDGE_CASE_PAGES)
    assert_matches_sql(hourly_df, full_data_dir, fetches_sql.FETCH_HEALTH)


def test_record_jobs_process_late_and_duplicate_records_once(
    spark, tmp_path, crash_once
):
    tables = generate_edge_case_tables(seed=2)
    landing_dir = str(tmp_path / "in")
    store_dir = write_tables(tmp_path / "whole", **tables)
    jobs = [
        lambda: records.track_ranks(spark, landing_dir, str(tmp_path / "ranks")),
        lambda: records.feed_unseen_reviews(
            spark, landing_dir, store_dir, str(tmp_path / "feed")
        ),
    ]
    for batch_id, batch in enumerate(make_overlapping_batches(tables["city_records"])):
        write_table(tmp_path / "in" / f"{batch_id}.parquet", "city_records", batch)
        for job in jobs:
            if batch_id == 1:
                crash_once(job)
            else:
                job()
    ranks_df = records.CityRanks.open(spark, tmp_path / "ranks").read("ranks")
    assert_matches_sql(ranks_df, store_dir, records_sql.CITY_RANKS)
    feed_df = records.ReviewFeed.open(spark, tmp_path / "feed").read("unseen_reviews")
    assert_matches_sql(feed_df, store_dir, records_sql.UNSEEN_REVIEWS)


def ingest_batches(
    landing_dir: Path, table: str, batches: list[list[dict]], job
) -> None:
    """Write each batch to a file in the landing directory and run the job after each write."""
    for batch_id, batch in enumerate(batches):
        write_table(landing_dir / f"{batch_id}.parquet", table, batch)
        job(str(landing_dir))


def test_fetch_health_aggregates_statuses_by_hour(spark, tmp_path):
    def make_page(page_id, minute, status):
        fetched_at = june(1) + timedelta(minutes=minute)
        return {
            "page_id": page_id,
            "url": "/",
            "status_code": status,
            "fetched_at": fetched_at,
        }

    first = [make_page(1, 0, 200), make_page(2, 60, 399), make_page(3, 59.99, 400)]
    late = [
        make_page(3, 59.99, 400),
        make_page(4, 30, None),
        make_page(5, 1, 503),
        make_page(6, -1440, None),
    ]
    job = partial(fetches.watch_fetch_health, spark, output_dir=str(tmp_path / "out"))
    ingest_batches(tmp_path / "in", "city_pages", [first, late], job)
    assert_same_rows(
        fetches.FetchHealth.open(spark, tmp_path / "out").read("hours"),
        [
            (june(0), 0, 0, 1, 1.0),
            (june(1), 1, 2, 1, 0.75),
            (june(1) + timedelta(hours=1), 1, 0, 0, 0.0),
        ],
    )


def test_track_ranks_handles_ties_and_late_records(spark, tmp_path):
    latest = make_record(3, 20, "Évora", city_rank=7)
    first = [
        latest,
        make_record(9, 5, "EVORA", city_rank=2),
        make_record(4, 6, "Alder", city_rank=1),
    ]
    tied = make_record(2, 20, "evora", city_rank=5)
    earliest = make_record(8, 1, "Evora", city_rank=30)
    job = partial(records.track_ranks, spark, output_dir=str(tmp_path / "out"))
    ingest_batches(
        tmp_path / "in",
        "city_records",
        [first, [latest, tied, earliest, first[2]]],
        job,
    )
    assert_same_rows(
        records.CityRanks.open(spark, tmp_path / "out").read("ranks"),
        [("evora", 7, 5, 2, 30, june(20)), ("alder", 1, None, 1, 1, june(6))],
    )


def test_review_feed_skips_stored_duplicate_and_invalid_reviews(spark, tmp_path):
    def make_review_record(record_id, city, *reviews):
        review_rows = [{"description": text, "published": day} for text, day in reviews]
        return make_record(record_id, 10, city, reviews=review_rows)

    stored = {"id_city": 1, "description": "Calm", "published_date": date(2024, 6, 5)}
    store_dir = write_tables(
        tmp_path / "store", cities=[{"name": "Évora"}], reviews=[stored]
    )
    first = [
        make_review_record(
            1, "EVORA", ("Calm", "2024-6-5"), ("calm", "2024-6-5"), (None, "2024-6-5")
        )
    ]
    late = [
        make_review_record(
            2,
            "Evora",
            ("calm", "2024-06-05"),
            ("Old", "2019-1-1"),
            ("Never", "2023-2-29"),
        ),
        make_review_record(3, "Alder", ("Calm", "2024-06-05"), ("Calm", "2024-6-05")),
    ]
    paths = {"store_dir": store_dir, "output_dir": str(tmp_path / "out")}
    job = partial(records.feed_unseen_reviews, spark, **paths)
    ingest_batches(tmp_path / "in", "city_records", [first, late], job)
    assert_same_rows(
        records.ReviewFeed.open(spark, tmp_path / "out").read("unseen_reviews"),
        [
            ("evora", date(2024, 6, 5), "calm"),
            ("evora", date(2019, 1, 1), "Old"),
            ("alder", date(2024, 6, 5), "Calm"),
        ],
    )


def expected_matches(listings, city_pages):
    for listing in listings:
        for url in {tile[-1] for tile in parse_tiles(listing)} - {None}:
            candidates = [
                (delay, page["page_id"])
                for page in city_pages
                if page["url"] == url and (page["status_code"] or 400) < 400
                for delay in [
                    (page["fetched_at"] - listing["fetched_at"]).total_seconds()
                ]
                if 0 <= delay <= 3600
            ]
            delay, page_id = min(candidates, default=(None, None))
            yield listing["listing_id"], url, page_id, (
                None if delay is None else int(delay)
            )


def test_late_fetch_updates_match_and_window_bounds_are_inclusive(spark, tmp_path):
    def make_timestamp(seconds):
        return june(15) + timedelta(seconds=seconds)

    html = '<li data-type="city" data-slug="a"><a href="/a"></a></li>' * 2
    offsets = [-0.5, 0, 3599.5, 3600, 3600.5, 9000, 9001]
    listings = [
        {"listing_id": n, "html": html, "fetched_at": make_timestamp(s)}
        for n, s in enumerate(offsets)
    ]
    attempts = [
        (9, 3600, 200),
        (8, 9000, 200),
        (7, 10, 500),
        (6, 3600, 304),
        (5, 3700.25, 200),
    ]
    city_pages = [
        {
            "page_id": n,
            "url": "https://cities.example/a",
            "fetched_at": make_timestamp(s),
            "status_code": status,
        }
        for n, s, status in attempts
    ]
    batches = [([], city_pages[:3]), (listings, []), (listings[:2], city_pages[2:])]
    for batch_id, batch in enumerate(batches):
        for table, rows in zip(("listing_pages", "city_pages"), batch):
            write_table(tmp_path / table / f"{batch_id}.parquet", table, rows)
        paths = (
            str(tmp_path / name) for name in ("listing_pages", "city_pages", "out")
        )
        fetches.match_fetches(spark, *paths)
    matches_df = fetches.FetchMatches.open(spark, tmp_path / "out").read("matches")
    assert_same_rows(matches_df, expected_matches(listings, city_pages))


def test_hot_url_is_matched_with_subsecond_precision(spark, tmp_path, many_partitions):
    rng = Random(0)

    def random_timestamp():
        second = rng.choice([0, 3590, 7195, 20_000]) + rng.randrange(15)
        return june(15) + timedelta(seconds=second + rng.randrange(4) / 4)

    html = '<li data-type="city" data-slug="a"><a href="/a">'
    url = "https://cities.example/a"
    listings = [
        {"listing_id": n, "html": html, "fetched_at": random_timestamp()}
        for n in range(300)
    ]
    city_pages = [
        {"page_id": n, "url": url, "fetched_at": random_timestamp(), "status_code": 200}
        for n in range(60)
    ]
    for table, rows in (("listing_pages", listings), ("city_pages", city_pages)):
        write_table(tmp_path / table / "0.parquet", table, rows)
    paths = (str(tmp_path / name) for name in ("listing_pages", "city_pages", "out"))
    fetches.match_fetches(spark, *paths)
    matches_df = fetches.FetchMatches.open(spark, tmp_path / "out").read("matches")
    assert_same_rows(matches_df, expected_matches(listings, city_pages))


def test_late_page_adds_missing_data_without_overwriting(spark, tmp_path, crash_once):
    def make_page(page_id, day, html):
        return {
            "page_id": page_id,
            "url": "/",
            "html": html,
            "status_code": 200,
            "fetched_at": june(day),
        }

    old_html = (
        GOLDEN_PAGE.replace("#7", "#8")
        .replace("Food safety", "Fun")
        .replace("Europe", "Asia")
    )
    batches = [
        [make_page(1, 20, GOLDEN_PAGE)],
        [make_page(2, 10, old_html), make_page(3, 11, "")],
    ]
    store_dir = write_tables(tmp_path / "store")
    model = StoreModel(store_dir).load(read_page(batch[0]) for batch in batches)

    def run_job():
        pages.ingest_landed_pages(
            spark, str(tmp_path / "in"), store_dir, Lookups.empty(spark)
        )

    for batch_id, batch in enumerate(batches):
        write_table(tmp_path / "in" / f"{batch_id}.parquet", "city_pages", batch)
        if batch_id == 1:
            crash_once(run_job)
        run_job()
    run_job()

    store = Store.open(spark, store_dir)
    assert store.n_batches == 2 and snapshot_store(store) == model.tables
    assert_same_rows(
        store.read("page_counts").drop("batch_id"), [(1, 1, 0, 0), (2, 1, 1, 0)]
    )
    assert_same_rows(
        store.read("rejected_pages").drop("batch_id"), [(3, "page", "no_header")]
    )


def test_stream_reprocesses_pages_after_forced_setup(spark, tmp_path):
    # Synthetic page with a deliberately malformed weather tab. The other tabs must still load.
    html = GOLDEN_PAGE.replace('"climate">', '"climate">' + "<tr><td>x" * 2_000)
    page = {
        "page_id": 1,
        "url": "/",
        "html": html,
        "status_code": 200,
        "fetched_at": june(1),
    }
    write_table(tmp_path / "in/0.parquet", "city_pages", [page])
    store_dir = str(tmp_path / "store")
    for _ in range(2):
        create_store(spark, store_dir, force=True)
        pages.ingest_landed_pages(
            spark, str(tmp_path / "in"), store_dir, Lookups.empty(spark)
        )
        store = Store.open(spark, store_dir)
        assert_same_rows(
            store.read("cities").select("name"), [("Port Alder",), ("Birch Bay",)]
        )
    assert_same_rows(
        store.read("rejected_pages").drop("batch_id"), [(1, "Weather", "broken_tab")]
    )


def test_micro_batch_prunes_state_partitions_of_other_cities_and_days(spark, tmp_path):
    store_dir = write_tables(tmp_path / "store")
    landing_dir = str(tmp_path / "records")
    reviews = [{"description": "Calm", "published": "2020-01-01"}]
    jobs_by_state_table = {
        (records.CityRanks, "ranks"): lambda out: records.track_ranks(
            spark, landing_dir, out, 997
        ),
        (records.ReviewFeed, "known"): lambda out: records.feed_unseen_reviews(
            spark, landing_dir, store_dir, out, 997
        ),
        (fetches.FetchMatches, "events"): lambda out: fetches.match_fetches(
            spark, str(tmp_path / "listings"), str(tmp_path / "pages"), out
        ),
    }
    for batch_id, (city, day) in enumerate([("Alder", 20.5), ("Birch", 3.5)]):
        page = {
            "page_id": batch_id,
            "url": "/",
            "status_code": 200,
            "fetched_at": june(day),
        }
        new_records = [make_record(batch_id, day, city, reviews=reviews)]
        write_table(
            tmp_path / f"records/{batch_id}.parquet", "city_records", new_records
        )
        write_table(tmp_path / f"pages/{batch_id}.parquet", "city_pages", [page])
        write_table(tmp_path / f"listings/{batch_id}.parquet", "listing_pages", [])
        for (state_cls, table), job in jobs_by_state_table.items():
            job(str(tmp_path / table))
            files = list(
                Path(state_cls.open(spark, tmp_path / table).path(table)).glob(
                    "*/*.parquet"
                )
            )
            assert len(files) == batch_id + 1
            for file in files:
                file.write_text(
                    "spoilt on purpose, so that reading it again would fail"
                )


def test_digests_are_append_only_and_duplicate_records_write_no_files(spark, tmp_path):
    def make_review_record(record_id, text):
        review = {"description": text, "published": "2020-01-01"}
        return make_record(record_id, record_id, "Alder", reviews=[review])

    def run_jobs(landing_dir):
        records.track_ranks(spark, landing_dir, f"{tmp_path}/out/ranks")
        records.feed_unseen_reviews(
            spark, landing_dir, store_dir, f"{tmp_path}/out/feed"
        )
        file_sets.append(set(tmp_path.glob("out/*/*.parquet/**/*.parquet")))

    store_dir = write_tables(tmp_path / "store")
    file_sets = []
    first = [make_review_record(1, "Calm")]
    second = [make_review_record(2, "Loud")]
    ingest_batches(
        tmp_path / "in", "city_records", [first, second, first + second], run_jobs
    )
    assert [file.parent.parent.name for file in file_sets[0] - file_sets[1]] == [
        "ranks.parquet"
    ]
    assert file_sets[2] == file_sets[1]
