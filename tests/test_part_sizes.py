"""Test that the store's partition count scales with input size, bounding rows sorted per task."""

from pathlib import Path

import pytest

from tests.support import make_record, write_tables
from wanderlake.plans import ingest, merges
from wanderlake.sources.files import HadoopFiles


@pytest.fixture
def as_if_large(tmp_path, monkeypatch) -> str:
    """Return a directory with weather records for 100 cities, with their size mocked as 128 MB."""
    weather = [{"name": "Rain", "months": [{"value": "1mm"}]}]
    records = [
        make_record(n, 1 + n % 20, f"Town {n}", weather=weather) for n in range(100)
    ]
    data_dir = write_tables(tmp_path / "data", city_records=records)
    original_n_bytes = HadoopFiles.n_bytes

    def fake_n_bytes(fs: HadoopFiles, path: str) -> int:
        return (
            128 << 20
            if path == f"{data_dir}/city_records.parquet"
            else original_n_bytes(fs, path)
        )

    monkeypatch.setattr(HadoopFiles, "n_bytes", fake_n_bytes)
    return data_dir


def assert_small_part_files(spark, store_dir: Path) -> None:
    sizes = (
        spark.read.parquet(f"{store_dir}/monthly_weather.parquet")
        .groupBy("part")
        .count()
    )
    row_counts = [n for _, n in sizes.collect()]
    assert sum(row_counts) == 100 and max(row_counts) <= 20


def test_change_feed_load_rewrites_small_partitions(spark, as_if_large, tmp_path):
    ingest.load_change_feed(spark, as_if_large, str(tmp_path / "store"))
    assert_small_part_files(spark, tmp_path / "store")


def test_resumed_load_keeps_small_partitions(spark, as_if_large, tmp_path):
    ingest.resume_interrupted_load(
        spark, as_if_large, store_dir=str(tmp_path / "store")
    )
    assert_small_part_files(spark, tmp_path / "store")


def test_single_large_batch_writes_small_partitions(spark, as_if_large, tmp_path):
    ingest.load_city_records(spark, as_if_large, str(tmp_path / "store"))
    assert_small_part_files(spark, tmp_path / "store")


def test_weather_merge_writes_small_partitions(spark, as_if_large, tmp_path):
    merges.merge_weather(spark, as_if_large, str(tmp_path / "store"))
    assert_small_part_files(spark, tmp_path / "store")


def test_rebuilt_store_has_small_partitions(spark, as_if_large, tmp_path):
    ingest.rebuild_store(spark, as_if_large, str(tmp_path / "store"))
    assert_small_part_files(spark, tmp_path / "store")
