"""Test the physical plan properties that jobs need to scale on a large cluster."""

import re
from collections import Counter
from contextlib import ExitStack

import pytest
from pyspark.sql.functions import col, count, spark_partition_id

from tests.support import (
    assert_same_rows,
    get_executed_plan,
    sample_folder,
    settings,
    collect_tuples,
)
from wanderlake.operators import graph, reshape, tabs
from wanderlake.operators.lookups import Lookups
from wanderlake.operators.pages import parse_pages
from wanderlake.operators.ranking import top_per_group
from wanderlake.operators.skew import salted_join
from wanderlake.operators.spelling import join_within_one_edit
from wanderlake.plans import extraction, reports, timelines
from wanderlake.session import session_settings, ensure_parallelism
from wanderlake.sources.archive import add_to_archive
from wanderlake.sources.landed import read_landed


@pytest.fixture
def sample() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(autouse=True)
def whole_plan_text(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def columns_read(plan: str) -> str:
    return " ".join(re.findall(r"ReadSchema: (\S+)", plan))


def test_top_cities_uses_top_k_and_pruned_scans_without_python_udfs(spark, sample):
    plan = get_executed_plan(reports.top_cities(spark, sample))
    assert "TakeOrderedAndProject" in plan and "GreaterThanOrEqual(city_rank,1)" in plan
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)
    assert not re.search("url|attribute_value|latitude", columns_read(plan))


def test_review_watermarks_do_not_read_review_text(spark, sample):
    assert "description" not in columns_read(
        get_executed_plan(timelines.review_high_water(spark, sample))
    )


def test_attribute_dictionary_reads_only_names(spark, sample):
    plan = get_executed_plan(
        reshape.explode_attribute_names(read_landed(spark, sample, "city_records"))
    )
    assert not re.search("description|months|reviews", columns_read(plan))


def test_pages_are_parsed_in_single_python_pass(spark, sample):
    assert (
        get_executed_plan(extraction.extract_related_cities(spark, sample)).count(
            "MapInArrow"
        )
        == 1
    )


def test_html_with_enough_splits_is_never_shuffled(spark, sample):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        pages = ensure_parallelism(read_landed(spark, sample, "city_pages"))
        assert "Exchange" not in get_executed_plan(parse_pages(pages, [tabs.PHOTOS]))


def test_archive_writes_few_files_per_day_and_splits_skewed_day(
    spark, many_partitions, tmp_path
):
    pages = spark.range(4_000).selectExpr(
        "id AS page_id",
        "'/' AS url",
        "'<p>' AS html",
        "200 AS status_code",
        "make_timestamp_ntz(2024, 6, if(id < 2000, 30, 1 + id % 20), 0, 0, 0) AS fetched_at",
    )
    add_to_archive(pages, str(tmp_path / "archive"))
    n_files = Counter(file.parent.name for file in tmp_path.glob("archive/*/*.parquet"))
    assert 2 <= n_files.pop("fetch_date=2024-06-30") <= 4
    assert list(n_files.values()) == [1] * 20


def test_shortest_path_traverses_each_tree_edge_once(spark, monkeypatch):
    expand_frontier, edge_counts = graph._along, []

    def expand_frontier_spy(edges, frontier):
        candidates = expand_frontier(edges, frontier)
        edge_counts.append(candidates.count())
        return candidates

    monkeypatch.setattr(graph, "_along", expand_frontier_spy)
    tree = spark.range(2, 32).selectExpr(
        "id div 2 AS source", "id AS target", "1 AS length"
    )
    costs = graph.shortest_path_costs(
        tree, spark.range(1, 2).selectExpr("id AS node", "0 AS cost")
    )
    assert_same_rows(costs, [(node, node.bit_length() - 1) for node in range(1, 32)])
    assert edge_counts == [2, 4, 8, 16, 0]


def test_top_k_is_applied_before_shuffle(spark):
    df = spark.range(100).withColumn("key", col("id") % 3)
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(top_per_group(df, ["key"], ["id"], 5)),
    )


def test_city_enrichment_splits_skewed_partition(spark, sample):
    lookups = Lookups.read(spark, sample).materialized("cities")
    df = spark.range(90_000).selectExpr(
        "id", "if(id % 3 < 2, 'Hot', string(id)) AS city"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_executed_plan(lookups.add_city_fields(df))


def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, many_partitions):
    df = spark.range(6_000).selectExpr("if(id % 2 = 0, 0, id % 400) AS key", "id")
    lookup = df.groupBy("key").agg(count("*").alias("n_rows")).filter("key < 300")
    for how in ("left_anti", "inner", "left"):
        joined = salted_join(df, lookup, ["key"], ["id"], how)
        assert_same_rows(joined, collect_tuples(df.join(lookup, "key", how)))
    key_partitions = joined.select("key", spark_partition_id().alias("task")).collect()
    assert len({row.task for row in key_partitions if row.key == 0}) >= 3


def test_salted_join_distributes_duplicate_rows(spark, many_partitions):
    df = spark.range(0, 6_000, 1, 8).selectExpr("if(id % 2 = 0, 0, id) AS key")
    lookup = df.groupBy("key").agg(count("*").alias("n_rows"))
    joined = salted_join(df, lookup, ["key"], ["key"]).select("*", spark_partition_id())
    counts = Counter(
        partition
        for key, n_rows, partition in joined.collect()
        if (key, n_rows) == (0, 3_000)
    )
    assert counts.total() == 3_000 and max(counts.values()) <= 1_500


def test_fuzzy_join_does_not_broadcast_variants_of_small_table(spark):
    left, right = (
        spark.range(30).selectExpr(f"concat('town ', id) AS {side}") for side in "ab"
    )
    plan = get_executed_plan(join_within_one_edit(left, col("a"), right, col("b")))
    assert re.findall(r"(\w+Join) \[pattern", plan) == ["SortMergeJoin"]


def test_overlapping_session_settings_restore_original_value(spark):
    key = "spark.sql.requireAllClusterKeysForCoPartition"
    with ExitStack() as outer_context:
        outer_context.enter_context(session_settings(spark, {key: "false"}))
        with session_settings(spark, {key: "false"}):
            outer_context.close()
            assert spark.conf.get(key) == "false"
    assert spark.conf.get(key) == "true"
