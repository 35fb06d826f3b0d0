"""Test that loads balance page parsing across all cores, using synthetic pages."""

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from tests.support import june, write_table, write_tables
from wanderlake.operators import pages
from wanderlake.operators.lookups import Lookups
from wanderlake.plans import ingest
from wanderlake.streaming.pages import ingest_landed_pages

PAGES_PER_CORE = 200


class Counted(Exception):
    """Raised to abort a load once its pages have been counted."""


@pytest.fixture
def lopsided(spark, tmp_path) -> str:
    """Return a skewed input directory: one page file per core, with all pages in the first."""
    n_cores = spark.sparkContext.defaultParallelism
    data_dir = tmp_path / "data"
    tile_html = "<li data-type=city data-slug=a><a href='/a'>"
    listing = {"listing_id": 1, "url": "/", "html": tile_html, "fetched_at": june(1)}
    page = {
        "url": "https://cities.example/a",
        "status_code": 200,
        "fetched_at": june(25),
    }
    for file_idx in range(n_cores):
        rows = [
            {"page_id": n, **page}
            for n in range(0 if file_idx else n_cores * PAGES_PER_CORE)
        ]
        write_table(
            data_dir / f"city_pages.parquet/{file_idx}.parquet", "city_pages", rows
        )
    write_tables(tmp_path, listing_pages=[listing])
    for table_path in tmp_path.glob("*.parquet"):
        if table_path.stem != "city_pages":
            (data_dir / table_path.name).write_bytes(table_path.read_bytes())
    return str(data_dir)


@pytest.fixture
def shares(monkeypatch) -> Counter:
    """Patch the parser to record the page count per partition of the first batch."""
    counts = Counter()

    def count_and_abort(pages_df):
        counts.update(
            partition_id
            for (partition_id,) in pages_df.select(spark_partition_id()).collect()
        )
        raise Counted

    monkeypatch.setattr(pages, "parse_pages", count_and_abort)
    return counts


def assert_balanced_partitions(spark, partition_sizes: Counter) -> None:
    assert (
        partition_sizes.total()
        == spark.sparkContext.defaultParallelism * PAGES_PER_CORE
    )
    assert max(partition_sizes.values()) < 1.5 * PAGES_PER_CORE


def test_stream_balances_pages_across_cores(spark, lopsided, shares):
    with pytest.raises(StreamingQueryException, match="Counted"):
        ingest_landed_pages(
            spark, f"{lopsided}/city_pages.parquet", lopsided, Lookups.empty(spark)
        )
    assert_balanced_partitions(spark, shares)


def test_crawl_balances_listed_pages_across_cores(spark, lopsided, shares):
    with pytest.raises(Counted):
        ingest.scrape_to_store(spark, lopsided)
    assert_balanced_partitions(spark, shares)


def test_backfill_balances_period_pages_across_cores(spark, lopsided, shares):
    with pytest.raises(Counted):
        ingest.late_pages_keep_store(spark, lopsided)
    assert_balanced_partitions(spark, shares)


def test_initial_load_balances_pages_across_cores(spark, lopsided, shares):
    with pytest.raises(Counted):
        ingest.report_after_ingest(spark, lopsided)
    assert_balanced_partitions(spark, shares)
