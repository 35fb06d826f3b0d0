"""Compare hard negative mining with a brute-force scoring of every anchor against every row."""

from itertools import zip_longest
from math import floor, isfinite

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.samples import sample_rows, table, with_conflicting_columns
from tests.support import assert_same_rows, collect_tuples
from wanderlake.llm import queries, shared_lists
from wanderlake.llm.corpus import read_table
from wanderlake.llm.negatives import MiningRule, Tiling, mine_hard_negatives
from wanderlake.llm.vectors import quantise

COLUMNS = {"vec_id": pa.int64(), "label": pa.int32(), "vector": pa.list_(pa.int64())}


def brute_force_negatives(rows, anchor_step: int, rule: MiningRule = MiningRule()):
    for anchor_id, anchor_label, anchor_vector in rows:
        if anchor_id % anchor_step:
            continue
        scored = sorted(
            (
                -sum(a * b for a, b in zip_longest(anchor_vector, vector, fillvalue=0)),
                vec_id,
                label,
            )
            for vec_id, label, vector in rows
            if vec_id != anchor_id
        )
        positives = [
            (vec_id, -s) for s, vec_id, label in scored if label == anchor_label
        ]
        for positive_id, positive_score in positives[: rule.n_positives]:
            low, high = (
                rule.least_percent * positive_score,
                rule.most_percent * positive_score,
            )
            band = [
                (n, -s)
                for s, n, label in scored
                if label != anchor_label and low <= -100 * s <= high
            ]
            for rank, (negative_id, negative_score) in enumerate(
                band[: rule.n_negatives], 1
            ):
                yield anchor_id, positive_id, rank, negative_id, positive_score, negative_score


def read_valid_embeddings(data_dir: str) -> list[tuple]:
    return [
        (vec_id, label, [floor(256 * x) for x in vector])
        for vec_id, label, vector in sample_rows(
            data_dir, "embeddings", "vec_id", "label", "embedding"
        )
        if None not in (label, vector)
        and all(x is not None and isfinite(x) for x in vector)
    ]


def test_matches_brute_force_on_sample_embeddings(spark, data_dir):
    expected = list(brute_force_negatives(read_valid_embeddings(data_dir), 50))
    assert len(expected) > 100
    assert_same_rows(
        queries.mine_embeddings(read_table(spark, data_dir, "embeddings")), expected
    )


def test_handles_ties_skew_and_edge_cases_across_tiles(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (400, 5)) * rng.integers(1, 4, (400, 1))
    vectors[::3] = vectors[0]
    rows = [
        (n - 20, int(rng.integers(3)), vector)
        for n, vector in enumerate(vectors.tolist())
    ]
    rows += [(1000, 0, []), (1004, 1, [0] * 5), (1008, 7, [1] * 5), (1012, 2, [1] * 9)]
    rows += [
        (1016, 8, [9, 0]),
        (1017, 8, [-9, 0]),
        (1020, 0, [2**30 + 1]),
        (1021, 0, [2**30 - 1]),
    ]
    rows += [(1022, 1, [2**29 + 3])]
    invalid_rows = [
        (None, 0, [1]),
        (2000, None, [1]),
        (2004, 0, None),
        (2008, 0, [1, None]),
    ]
    input_df = with_conflicting_columns(
        table(spark, [*rows, *rows[:50], (1012, 5, [1]), *invalid_rows], **COLUMNS)
    )
    rule = MiningRule(4, 2, 30, 100)
    tiling = Tiling(rows=40, cluster_size=8)
    negatives_df = mine_hard_negatives(input_df, col("vec_id") % 4 == 0, rule, tiling)
    assert_same_rows(negatives_df, brute_force_negatives(rows, 4, rule))


def test_returns_no_rows_for_empty_table_or_no_anchors(spark):
    for rows in ([], [(1, 0, [1])]):
        assert mine_hard_negatives(
            table(spark, rows, **COLUMNS), col("vec_id") < 0
        ).isEmpty()


def test_only_finite_embeddings_are_quantised(spark):
    embeddings = [[0.5, -0.001], [float("nan")], [float("-inf")], [1.0, None], None, []]
    df = spark.createDataFrame(
        [(vector,) for vector in embeddings], "embedding array<float>"
    )
    expected = [[128, -1], None, None, None, None, []]
    assert [
        vector for (vector,) in collect_tuples(df.select(quantise("embedding", 256)))
    ] == expected


@pytest.mark.parametrize("spread, most_scored", [(20, 0.1), (2_000, 1.0)])
def test_search_prunes_clustered_data_without_losing_recall(
    monkeypatch, spread, most_scored
):
    rng = np.random.default_rng(2)
    n_scored = []
    original_scores_of = shared_lists.scores_of
    centres = rng.normal(0, 300, (20, 12))[rng.integers(20, size=30_000)]
    vectors = (centres + rng.normal(0, spread, centres.shape)).astype(np.int64)
    points = shared_lists.Points(
        np.arange(30_000), rng.integers(2, size=30_000), vectors
    )
    anchors = shared_lists.Points(*(column[:600] for column in points))

    def scores_of_spy(left, right):
        n_scored.append(len(left) * len(right))
        return original_scores_of(left, right)

    monkeypatch.setattr(shared_lists, "scores_of", scores_of_spy)
    bands = shared_lists.ScoreBands(
        np.arange(600), np.full(600, -(2**60)), np.full(600, 2**60)
    )
    clusters = shared_lists.cluster_directions(anchors.vectors, 25)
    results = np.hstack(
        list(shared_lists.search(anchors, clusters, bands, points, 3, False))
    )
    for anchor in range(0, 600, 7):
        candidates = np.flatnonzero(points.labels != anchors.labels[anchor])
        top_ids = candidates[
            np.argsort(-vectors[candidates] @ vectors[anchor], kind="stable")[:3]
        ]
        assert results[2, results[0] == anchor].tolist() == top_ids.tolist()
    assert sum(n_scored) <= most_scored * 600 * 30_000
