"""Approximate nearest neighbour search over a hierarchy of cells with a bounded mean size.

Level 0 holds the vectors, and each higher level holds pivots hash-sampled from the level below.
Each member of a level is assigned to the cell of its nearest pivot. A query starts at the top-level
pivots and probes the cells of the nearest ones to find the nearest members one level down, so the
cost per query grows with the number of levels, which is logarithmic. The number of cells to probe
at each level is calibrated against the exact neighbours of a sample.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wanderlake.learning.vectors import (
    find_nearest,
    sum_over_batches,
    to_matrix,
    with_computed_columns,
)
from wanderlake.operators.ranking import top_per_group
from wanderlake.sources.scratch import empty_frame, materialize

# Upper bound on the mean cell size, and roughly on the number of top-level pivots.
CELL_SIZE = 1_000
# Oversized cells are split into blocks of about this many members and this many queries.
BLOCK_SIZE = 20_000

_NEIGHBOUR_SCHEMA = "id bigint, neighbour bigint, distance double"
_NEIGHBOUR_ORDER = ["distance", "neighbour"]


def _uniform_hash(seed: int) -> Column:
    """Hash `id` to a deterministic, uniformly distributed value between 0 and 1."""
    return xxhash64(lit(seed), "id") / 2.0**64 + 0.5


def _sample(df: DataFrame, n_rows: int, n: int) -> pa.Table:
    """Deterministically sample `n` of about `n_rows` rows, prefiltering to limit task output."""
    prefiltered = df.select("id", "vector").filter(
        _uniform_hash(seed=2) <= (2 * n + 50) / n_rows
    )
    return prefiltered.orderBy(_uniform_hash(seed=2)).limit(n).toArrow()


def _exact_neighbours(queries: np.ndarray, df: DataFrame, k: int) -> np.ndarray:
    """Return up to `k` nearest vectors in `df` for each of a few queries, nearest first."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            nearest, distances = find_nearest(queries, to_matrix(batch["vector"]), k)
            query_ids = np.repeat(np.arange(len(queries)), nearest.shape[1])
            vectors = batch["vector"].take(nearest.ravel())
            yield pa.record_batch(
                {"point": query_ids, "distance": distances.ravel(), "vector": vectors}
            )

    schema = "point bigint, distance double, vector array<double>"
    candidates = df.select("vector").mapInArrow(search, schema)
    top_k = top_per_group(candidates, ["point"], ["distance", "vector"], k).toArrow()
    ordered = top_k.sort_by([("point", "ascending"), ("position", "ascending")])
    return to_matrix(ordered["vector"]).reshape(len(queries), -1, queries.shape[1])


def _estimate_n_probes(
    members: DataFrame, pivots: DataFrame, queries: np.ndarray, k: int, recall: float
) -> int:
    """Estimate how many cells `queries` must probe to reach `recall` on the `k` nearest members."""
    ground_truth = _exact_neighbours(queries, members, k)
    nearest_pivots = _exact_neighbours(np.concatenate(ground_truth), pivots, 1).reshape(
        ground_truth.shape
    )
    radii = np.linalg.norm(nearest_pivots - queries[:, None], axis=2)

    def count_within_radii(points: np.ndarray) -> np.ndarray:
        distances = (
            np.sort(np.linalg.norm(points - query, axis=1)) for query in queries
        )
        return np.array(
            [row.searchsorted(limits, "right") for row, limits in zip(distances, radii)]
        )

    pivot_ranks = sum_over_batches(pivots, radii.shape, count_within_radii)
    # Exclude the nearest member, as it may be the query itself, which is always found.
    return (
        math.ceil(np.quantile(pivot_ranks[:, 1:], recall))
        if pivot_ranks.shape[1] > 1
        else 1
    )


def _search_cells(
    assigned: DataFrame, level: int, k: int, block_size: int
) -> DataFrame:
    """Find each vector's `k` nearest members of `level` in each block of the `cells` it probes."""
    members = assigned.filter(col("level") >= level).selectExpr(
        "id", "vector", "cells[0] AS cell"
    )
    probes = assigned.selectExpr("id", "vector", "explode(cells) AS cell")
    roles = members.selectExpr("cell", "true AS is_member").union(
        probes.selectExpr("cell", "false")
    )
    n_blocks = roles.groupBy("cell").agg(
        expr(f"count_if(is_member) div {block_size} + 1 AS n_member"),
        expr(f"count_if(NOT is_member) div {block_size} + 1 AS n_searcher"),
    )
    n_blocks = materialize(n_blocks, "cell-blocks")

    def group_by_block(df: DataFrame, side: str, other_side: str) -> GroupedData:
        """Hash each row to one block of `side` and replicate it for every block of `other_side`."""
        block = f"pmod(xxhash64(id), n_{side})"
        other_blocks = f"explode(sequence(0L, n_{other_side} - 1))"
        replicated = df.join(n_blocks, "cell").selectExpr(
            "id", "vector", "cell", block, other_blocks
        )
        renamed = replicated.toDF("id", "vector", "cell", side, other_side)
        return renamed.groupBy("cell", "member", "searcher")

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        ids = np.zeros(0, np.int64)
        neighbours = np.zeros(0, np.int64)
        distances = np.zeros(0)
        if len(queries) and len(candidates):
            points = to_matrix(queries["vector"])
            candidate_points = to_matrix(candidates["vector"])
            nearest, distances = find_nearest(points, candidate_points, k)
            ids = np.repeat(queries["id"].to_numpy(), nearest.shape[1])
            neighbours = candidates["id"].to_numpy()[nearest.ravel()]
        return pa.table(
            {"id": ids, "neighbour": neighbours, "distance": distances.ravel()}
        )

    query_blocks = group_by_block(probes, "searcher", "member")
    return query_blocks.cogroup(
        group_by_block(members, "member", "searcher")
    ).applyInArrow(search, _NEIGHBOUR_SCHEMA)


def _search_levels(
    vectors: DataFrame, top_level: pa.Table, beam_widths: list[int], block_size: int
) -> DataFrame:
    """Beam search for level 0 candidates, keeping the `beam_widths[n]` nearest at level n."""
    pivots = to_matrix(top_level["vector"])
    pivot_ids = top_level["id"].to_numpy()
    n_probes = beam_widths[-1]

    def find_top_level_cells(points: np.ndarray) -> tuple[np.ndarray]:
        return (pivot_ids[find_nearest(points, pivots, n_probes)[0]],)

    assigned = materialize(
        with_computed_columns(vectors, "cells array<bigint>", find_top_level_cells),
        "cells",
    )
    sorted_cells = sort_array(collect_list(struct(*_NEIGHBOUR_ORDER)))[
        "neighbour"
    ].alias("cells")
    for level in range(len(beam_widths) - 2, 0, -1):
        candidates = _search_cells(assigned, level, beam_widths[level], block_size)
        beam = top_per_group(candidates, ["id"], _NEIGHBOUR_ORDER, beam_widths[level])
        assigned = materialize(
            vectors.join(beam.groupBy("id").agg(sorted_cells), "id"), "cells"
        )
    return _search_cells(assigned, 0, beam_widths[0], block_size)


def _fallback_distances(vectors: DataFrame, fallbacks: pa.Table) -> DataFrame:
    """Compute each vector's distance to a few fallbacks, in case its cells yield too few results."""
    fallback_points = to_matrix(fallbacks["vector"])
    ids = fallbacks["id"].to_numpy()

    def compute_distances(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        nearest, distances = find_nearest(points, fallback_points, len(fallback_points))
        return ids[nearest], distances

    scored = with_computed_columns(
        vectors, "neighbour array<bigint>, distance array<double>", compute_distances
    )
    return scored.select("id", inline(arrays_zip("neighbour", "distance")))


def approximate_neighbours(
    vectors: DataFrame,
    k: int,
    recall: float = 0.97,
    cell_size: int = CELL_SIZE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find `k` approximate nearest neighbours for each `id` with a `vector`, excluding itself.

    Each result has a `neighbour`, its exact `distance` and its `position`. `recall` (below 1) is
    the target fraction of results among the true `k` nearest. `vectors` is read repeatedly.
    """
    # Keep at most k + 1 duplicates of each vector, since no query needs more.
    members = materialize(top_per_group(vectors, ["vector"], ["id"], k + 1), "members")
    sample_hash = when(col("position") == 1, _uniform_hash(seed=1))
    n_distinct, min_hash = members.agg(count(sample_hash), F.min(sample_hash)).first()
    if not n_distinct:
        return empty_frame(vectors.sparkSession, f"{_NEIGHBOUR_SCHEMA}, position int")

    # Levels shrink by a constant factor. The lowest hash is always sampled, so no level is empty.
    n_levels = max(2, math.ceil(math.log(n_distinct, cell_size)))
    fractions = [
        max(n_distinct ** (-n / n_levels), min_hash) for n in range(1, n_levels)
    ]
    members = members.withColumn(
        "level", sum(when(sample_hash <= f, 1).otherwise(0) for f in fractions)
    )
    levels = [members.filter(col("level") >= n) for n in range(n_levels)]

    level_recall = recall ** (1 / (n_levels - 1))
    # Size the sample so that three standard errors of measured recall equal the allowed miss rate.
    n_samples = math.ceil(9 * level_recall / (1 - level_recall))
    sample = _sample(members, n_distinct, max(n_samples, k + 1))
    beam_widths = [k + 1]
    queries = to_matrix(sample["vector"])
    for lower, upper in pairwise(levels):
        beam_widths.append(
            _estimate_n_probes(lower, upper, queries, beam_widths[-1], level_recall)
        )

    with_levels = vectors.select("id", "vector").join(
        members.select("id", "level"), "id", "left"
    )
    candidates = _search_levels(
        with_levels, levels[-1].toArrow().sort_by("id"), beam_widths, block_size
    )
    pairs = candidates.union(_fallback_distances(vectors, sample[: k + 1])).filter(
        "id <> neighbour"
    )

    # A fallback may also be found in its cell, so keep 2 * k rows to get k distinct neighbours.
    top_pairs = top_per_group(pairs, ["id"], _NEIGHBOUR_ORDER, 2 * k)
    deduplicated = top_pairs.groupBy("id", "neighbour").agg(
        F.min("distance").alias("distance")
    )
    return top_per_group(deduplicated, ["id"], _NEIGHBOUR_ORDER, k)
