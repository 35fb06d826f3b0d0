"""Test the generic operators on inputs where one group spans many partitions."""

import random
from itertools import accumulate, product

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, least, lit, when

from tests.support import (
    DEFAULT_TIMESTAMP,
    assert_same_rows,
    get_executed_plan,
    june,
    collect_tuples,
)
from wanderlake.operators.merge import Stamp, build_change_set, assign_ids
from wanderlake.operators.ranking import (
    range_partition,
    with_position,
    with_preceding_aggregates,
)
from wanderlake.operators.skyline import find_skyline_candidates, skyline
from wanderlake.operators.spelling import join_within_one_edit


def test_upsert_respects_version_columns_and_preserves_audit_columns(spark):
    keys = ["absent", "same", "changed", "cleared", "late", "unclocked", "mentioned"]
    stored = spark.createDataFrame(
        [
            (n, k, "old", None if k == "unclocked" else 5, DEFAULT_TIMESTAMP, None)
            for n, k in enumerate(keys)
        ],
        "id long, key string, value string, seen int, "
        "created_on timestamp_ntz, updated_on timestamp_ntz",
    )
    incoming = spark.createDataFrame(
        [
            ("same", "old", 6),
            ("changed", "new", 5),
            ("cleared", None, 6),
            ("late", "new", 4),
            ("unclocked", "new", 1),
            ("mentioned", "new", None),
            ("fresh", None, None),
        ],
        "key string, value string, seen int",
    )
    now = june(30)
    merged = build_change_set(
        stored, incoming, ["key"], Stamp(now, 100), {"seen": ["value"]}
    )
    assert_same_rows(
        merged.withColumn("id", least("id", lit(101))).drop("old"),
        [
            (1, "same", "old", 6, DEFAULT_TIMESTAMP, None, "confirmed"),
            (2, "changed", "new", 5, DEFAULT_TIMESTAMP, now, "updated"),
            (3, "cleared", None, 6, DEFAULT_TIMESTAMP, now, "updated"),
            (4, "late", "old", 5, DEFAULT_TIMESTAMP, None, "unchanged"),
            (5, "unclocked", "new", 1, DEFAULT_TIMESTAMP, now, "updated"),
            (6, "mentioned", "old", 5, DEFAULT_TIMESTAMP, None, "unchanged"),
            (101, "fresh", None, None, now, None, "inserted"),
        ],
    )


def test_upsert_preserves_stored_rows_with_duplicate_keys(spark):
    schema = "id long, key string, created_on timestamp_ntz"
    stored = spark.createDataFrame(
        [(1, "a", DEFAULT_TIMESTAMP), (2, "a", DEFAULT_TIMESTAMP)], schema
    )
    merged = build_change_set(
        stored, stored.select("key").distinct(), ["key"], Stamp(june(30), 2)
    )
    assert_same_rows(merged.drop("action", "old"), collect_tuples(stored))


def test_new_ids_are_unique_and_independent_of_partitioning(spark):
    keys = spark.range(300_000).toDF("key")
    stamp = Stamp(june(30), 7)
    baseline, repartitioned = (
        assign_ids(keys.repartition(n), ["key"], stamp) for n in (1, 5)
    )
    assert baseline.exceptAll(repartitioned).isEmpty()
    assert collect_tuples(baseline.agg(count_distinct("id"), F.min("id") > 7)) == [
        (300_000, True)
    ]


def test_range_partition_splits_hot_key(spark, many_partitions):
    df = spark.range(4000).withColumn(
        "key", when(col("id") < 3000, 0).otherwise(col("id"))
    )
    sizes = range_partition(df, ["key", "id"]).groupBy("slice").count()
    assert sizes.agg(F.max("count")).first()[0] < 1000


def test_positions_are_consecutive_across_partitions(spark, many_partitions):
    numbered, n_rows = with_position(spark.range(1000), [desc("id")])
    assert n_rows == 1000
    assert_same_rows(numbered, [(n, 1000 - n) for n in range(1000)])


def test_running_aggregates_continue_across_partitions(spark, many_partitions):
    rng = random.Random(5)
    rows = [
        (rng.choice("abbbbbbc"), n, rng.choice([None, rng.randrange(999)]))
        for n in range(400)
    ]
    expected = []
    for key, time, value in rows:
        preceding = [v for k, t, v in rows if k == key and t < time and v is not None]
        expected.append(
            (
                key,
                time,
                value,
                *(f(preceding) if preceding else None for f in (max, min, sum)),
            )
        )
    aggregates = {f.__name__: (f, "value") for f in (F.max, F.min, F.sum)}
    df = spark.createDataFrame(rows, "key string, time int, value int")
    assert_same_rows(
        with_preceding_aggregates(df, ["key"], ["time"], aggregates), expected
    )


def test_skyline_on_anticorrelated_points(spark, many_partitions):
    rng = random.Random(6)
    gains = [(rng.randrange(30), rng.randrange(30)) for _ in range(900)]
    rows = [(a + b + rng.randrange(6), a, b) for a, b in gains] + [(0, 0, 0)] * 50
    expected = [
        p
        for p in rows
        if not any(
            q != p and q[0] <= p[0] and q[1] >= p[1] and q[2] >= p[2] for q in rows
        )
    ]
    df = spark.createDataFrame(rows, "cost int, a int, b int")
    assert_same_rows(skyline(df, "cost", ("a", "b")), expected)


def test_skyline_prefilter_prunes_most_dominated_rows(spark, many_partitions):
    df = spark.range(200_000).selectExpr(
        "rand(1) AS cost", "rand(2) AS a", "rand(3) AS b"
    )
    candidates = find_skyline_candidates(df, "cost", ("a", "b"))
    plan = get_executed_plan(candidates)
    assert "BroadcastHashJoin" in plan and "Arrow" not in plan
    assert candidates.count() < 5_000


def test_skyline_handles_constant_dimension_and_empty_input(spark):
    df = spark.createDataFrame(
        [(1, 5, 1), (2, 5, 2), (3, 5, 2)], "cost int, a int, b int"
    )
    assert_same_rows(skyline(df, "cost", ("a", "b")), [(1, 5, 1), (2, 5, 2)])
    assert_same_rows(skyline(df.limit(0), "cost", ("a", "b")), [])


def test_every_pair_within_one_edit_is_found_once(spark):
    def levenshtein(a, b):
        row = list(range(len(b) + 1))
        for char_a in a:
            costs = [
                min(row[j] + (char_a != char_b), row[j + 1] + 1)
                for j, char_b in enumerate(b)
            ]
            row = list(
                accumulate(
                    costs, lambda prev, cost: min(prev + 1, cost), initial=row[0] + 1
                )
            )
        return row[-1]

    texts = ["".join(chars) for n in range(5) for chars in product("aж😀", repeat=n)]
    left = spark.createDataFrame([(text,) for text in [*texts, None]], "a string")
    pairs = join_within_one_edit(left, col("a"), left.toDF("b"), col("b"))
    assert_same_rows(
        pairs,
        [(a, b, n) for a in texts for b in texts if (n := levenshtein(a, b)) <= 1],
    )
