"""Test the cost of a load: shuffles, staged rows and input size per task."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    assert_same_rows,
    get_executed_plan,
    june,
    make_record,
    settings,
    write_tables,
)
from wanderlake.plans import ingest
from wanderlake.plans.load import BatchLoad
from wanderlake.sources import store
from wanderlake.sources.buckets import enable_bucketed_joins
from wanderlake.sources.landed import read_landed

UPSERTED_TABLES = ("city_attributes", "monthly_weather")


@pytest.fixture(scope="module")
def towns(tmp_path_factory) -> str:
    """Return a folder of 40 city records, each with twelve scores and twelve months of rainfall."""
    array_fields = {
        "scores": [{"name": f"Score {n}", "value": n / 12} for n in range(12)],
        "weather": [
            {"name": "Rain", "months": [{"value": f"{n}mm"} for n in range(12)]}
        ],
    }
    records = [
        make_record(n, 1 + n % 20, f"Town {n}", **array_fields) for n in range(40)
    ]
    return write_tables(tmp_path_factory.mktemp("towns"), city_records=records)


@pytest.fixture(scope="module")
def repeated(spark, towns) -> BatchLoad:
    """Return a load that replays records already ingested into its store."""
    records_df = read_landed(spark, towns, "city_records")
    first_load = BatchLoad(
        ingest.open_working_copy(spark, towns), records_df, "first", june(29)
    )
    first_load.write("cities", "tab_attributes", *UPSERTED_TABLES)
    return BatchLoad(first_load.publish(), records_df, "again", june(30))


@pytest.mark.parametrize("table", UPSERTED_TABLES)
def test_upsert_assigns_ids_without_extra_shuffle(
    spark, repeated, table, many_partitions
):
    with enable_bucketed_joins(spark):
        plan = get_executed_plan(repeated.compare(table))
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)#", plan)
    # Expect two shuffles by city: one for the incoming rows and one for the batch's city list.
    assert "lane" not in shuffle_keys and shuffle_keys.count("id_city") == 2
    ids = [row.id for row in repeated.store.read(table).collect()]
    assert (
        len(set(ids)) == len(ids) == 480
        and 0 < min(ids) < max(ids) <= repeated.stamp.last_id
    )


@pytest.mark.parametrize("table", UPSERTED_TABLES)
def test_replayed_batch_is_compared_but_not_staged(repeated, table):
    assert repeated.compare(table).filter("action = 'unchanged'").count() == 480
    assert repeated.changes(table).isEmpty()


def test_weather_is_exploded_into_months_after_last_shuffle(repeated, many_partitions):
    with enable_bucketed_joins(repeated.store.spark):
        plan = get_executed_plan(repeated.compare("monthly_weather"))
    assert plan.index("Generate") < plan.index("Exchange")


def test_resumed_load_uses_latest_series_containing_each_month(spark, tmp_path):
    def make_rain(*values: str | dict | None) -> dict:
        return {"name": "Rain", "months": [{"value": v} if v else v for v in values]}

    records = [
        make_record(
            1, 1, "Alder", weather=[make_rain("a1", "a2", "a3", "a4", "a5", "a6")]
        ),
        make_record(2, 10, "Alder", weather=[make_rain("b1", "b2", "b3", "b4", "b5")]),
        make_record(
            3,
            11,
            "ALDER",
            weather=[make_rain("c1", "c2", "c3", "c4", "c5"), {"name": "Rain"}],
        ),
        make_record(
            4,
            12,
            "Alder",
            weather=[make_rain("z1", None, {}, "z4"), make_rain("y1"), make_rain("d1")],
        ),
    ]
    folder = write_tables(tmp_path / "data", city_records=records * 2)
    ingest.resume_interrupted_load(spark, folder, store_dir=str(tmp_path / "store"))
    stored_df = spark.read.parquet(f"{tmp_path}/store/monthly_weather.parquet")
    assert_same_rows(
        stored_df.select("month_number", "attribute_value", "seen.record_id"),
        [
            (1, "d1", 4),
            (2, "c2", 3),
            (3, None, 4),
            (4, "z4", 4),
            (5, "c5", 3),
            (6, "a6", 1),
        ],
    )


def test_records_per_task_do_not_grow_with_batch_size(
    spark, towns, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "_BYTES_PER_PART", 64 << 10)
    n_cores = spark.sparkContext.defaultParallelism
    max_records_per_task = []
    for n_files in (2 * n_cores, 8 * n_cores):
        folder = str(tmp_path / str(n_files))
        input_df = spark.range(0, 1_000 * n_files, 1, n_files)
        input_df = input_df.selectExpr("id AS record_id", "md5(string(id)) AS city")
        input_df.write.parquet(f"{folder}/city_records.parquet", compression="none")
        records_df = read_landed(spark, folder, "city_records")
        load = BatchLoad(
            ingest.open_working_copy(spark, towns, needed=["tabs"]),
            records_df,
            "june",
            june(30),
        )
        with settings(spark, {"spark.sql.files.openCostInBytes": "0"}):
            load.write(
                rejected_pages=records_df.select(spark_partition_id().alias("page_id"))
            )
        by_task = spark.read.parquet(load.publish().path("rejected_pages")).groupBy(
            "page_id"
        )
        max_records_per_task.append(max(n for _, n in by_task.count().collect()))
    assert max_records_per_task == [1_000, 1_000]


def test_rebuild_audit_caps_input_split_size(spark, towns, monkeypatch):
    conf_key = "spark.sql.files.maxPartitionBytes"
    original_materialize = ingest.materialize
    split_sizes = {}

    def materialize_spy(df, phase):
        split_sizes[phase] = spark.conf.get(conf_key)
        return original_materialize(df, phase)

    monkeypatch.setattr(ingest, "materialize", materialize_spy)
    with settings(spark, {conf_key: "1g"}):
        audits_df = ingest.rebuild_store(spark, towns).filter(
            "table_name = 'monthly_weather'"
        )
        assert spark.conf.get(conf_key) == "1g"
    expected = {"loaded": 480, "reset": 0, "rebuilt": 480}
    assert split_sizes == dict.fromkeys(expected, str(16 << 20))
    assert_same_rows(audits_df.select("phase", "n_rows"), expected.items())
