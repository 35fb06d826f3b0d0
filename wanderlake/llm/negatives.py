"""Hard-negative mining: find rows with another label that score close to an anchor's positives.

Anchors are sorted by direction, partitioned into panels and clustered within each panel. All rows
are hash-partitioned into blocks by ID, so hot labels or vectors cannot cause skew. Each task
searches one block for one panel using `shared_lists`, and Spark merges the top-k results per
anchor. Positives are found first because their scores define the score bands for negatives.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from wanderlake.llm import shared_lists
from wanderlake.llm.steps import save
from wanderlake.llm.vectors import is_complete, to_matrix
from wanderlake.operators.ranking import first_per_group, top_per_group, with_position

_CANDIDATE_COLUMNS = ("anchor_id", "band", "score", "vec_id")


@dataclass(frozen=True)
class MiningRule:
    """Selection criteria for positives and negatives.

    A negative must score between `least_percent` and `most_percent` of its positive's score.
    """

    n_positives: int = 5
    n_negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95


@dataclass(frozen=True)
class Tiling:
    """Partitioning settings, which affect performance but never the result.

    A panel or block has about `rows` vectors, or fewer if they would exceed `components`. Each pass
    replicates all rows to `panels_per_pass` panels, then frees its shuffle data to limit disk use.
    """

    rows: int = 1 << 15
    components: int = 1 << 22
    cluster_size: int = 64
    panels_per_pass: int = 2


def mine_hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    rule: MiningRule = MiningRule(),
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Return (`anchor_id`, `positive_id`, `negative_id`) triplets with a `rank` and both scores.

    `df` has an integer `vec_id`, `label` and `vector`, which `is_anchor` may reference. Rows are
    ranked by descending inner product with the anchor, then by ascending ID. An anchor's positives
    are the top-ranked other rows with the same label. Each positive's negatives are the top-ranked
    rows with a different label in the rule's score band, which is empty if the positive scores
    below zero. The search is exact. Scores beyond 62 bits raise an error instead of overflowing.

    Rows with a null ID, label, vector or component are dropped, and other columns are ignored.
    Rows are deduplicated by ID, keeping the smallest (label, vector). Shorter vectors, including
    empty ones, are zero-padded. Empty input and anchors without positives or negatives produce
    no rows.
    """
    valid_df = df.select(
        *(col(name).cast("bigint") for name in ("vec_id", "label")),
        col("vector").cast("array<bigint>"),
    )
    valid_df = valid_df.dropna().filter(is_complete("vector"))
    points = save(first_per_group(valid_df, ["vec_id"], ["label", "vector"]), "vectors")
    grid = _Grid(points, points.filter(is_anchor), tiling)

    # Fetch one extra result because an anchor may appear in its own top-k.
    full_range = array(
        _score_band(lit(0), lit(shared_lists.NO_SCORE + 1), lit(1 << 62))
    )
    positive_candidates = grid.search(
        grid.anchors.withColumn("bands", full_range), rule.n_positives + 1, True
    )
    positives = _first(
        positive_candidates.filter("vec_id <> anchor_id"), rule.n_positives
    ).selectExpr(
        "anchor_id",
        "position AS band",
        "vec_id AS positive_id",
        "score AS positive_score",
    )
    positives = save(positives, "positives")

    one_percent = col("positive_score").cast("decimal(20, 0)") * expr("0.01")
    low = ceil(one_percent * rule.least_percent)
    high = floor(one_percent * rule.most_percent)
    bands = collect_list(_score_band(col("band"), low, high)).alias("bands")
    anchor_bands = positives.groupBy(col("anchor_id").alias("vec_id")).agg(bands)
    negative_candidates = grid.search(
        grid.anchors.join(anchor_bands, "vec_id"), rule.n_negatives, False
    )
    triplets = _first(negative_candidates, rule.n_negatives).join(
        positives, ["anchor_id", "band"]
    )
    return triplets.selectExpr(
        *("anchor_id", "positive_id", "position AS rank", "vec_id AS negative_id"),
        *("positive_score", "score AS negative_score"),
    )


def _score_band(band_id: Column, low: Column, high: Column) -> Column:
    return struct(band_id, low, high).cast(
        "struct<number bigint, low bigint, high bigint>"
    )


def _first(candidates: DataFrame, k: int) -> DataFrame:
    return top_per_group(
        candidates, ["anchor_id", "band"], [desc("score"), "vec_id"], k
    )


def _points(table: pa.Table, n_dims: int) -> shared_lists.Points:
    vectors = to_matrix(table["vector"].combine_chunks(), n_dims)
    return shared_lists.Points(
        table["vec_id"].to_numpy(), table["label"].to_numpy(), vectors
    )


class _Grid:
    """Tiled search that pairs each panel of clustered `anchors` with each block of points."""

    def __init__(self, points: DataFrame, anchors: DataFrame, tiling: Tiling):
        n_points, n_dims = points.selectExpr(
            "count(*)", "greatest(max(size(vector)), 1)"
        ).first()
        tile_size = max(1, min(tiling.rows, tiling.components // n_dims))
        orthant = array_join(transform("vector", lambda x: (x >= 0).cast("int")), "")
        ranked_anchors, n_anchors = with_position(
            anchors.withColumn("sign", orthant), ["sign", "vec_id"]
        )

        def cluster_panel(panel: pa.Table) -> pa.Table:
            panel = panel.sort_by("vec_id")
            vectors = _points(panel, n_dims).vectors
            clusters = shared_lists.cluster_directions(vectors, tiling.cluster_size)
            return panel.append_column("cluster", pa.array(clusters))

        panels = ranked_anchors.selectExpr(
            *points.columns, f"int((position - 1) div {tile_size}) AS panel"
        )
        schema = f"{panels.schema.toDDL()}, cluster bigint"
        self.anchors = save(
            panels.groupBy("panel").applyInArrow(cluster_panel, schema), "anchors"
        )

        n_panels = max(1, math.ceil(n_anchors / tile_size))
        per_pass = tiling.panels_per_pass
        self._passes = [
            range(n_panels)[i : i + per_pass] for i in range(0, n_panels, per_pass)
        ]
        n_cores = points.sparkSession.sparkContext.defaultParallelism
        self._n_blocks = max(
            math.ceil(n_points / tile_size), n_cores // len(self._passes[0]), 1
        )
        self._points, self._width = points, n_dims

    def search(self, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top `k` points in each of the score `bands` of every anchor in `queries`."""
        n_dims = self._width

        def search_tile(panel: pa.Table, block: pa.Table) -> pa.Table:
            results = [np.empty((len(_CANDIDATE_COLUMNS), 0), np.int64)]
            if len(panel) and len(block):
                anchors = _points(panel, n_dims)
                band_lists = panel["bands"].combine_chunks()
                band_ids, lows, highs = (
                    field.to_numpy() for field in band_lists.flatten().flatten()
                )
                bands = shared_lists.ScoreBands(
                    band_lists.value_parent_indices().to_numpy(), lows, highs
                )
                search_args = (
                    anchors,
                    panel["cluster"].to_numpy(),
                    bands,
                    _points(block, n_dims),
                )
                for band, scores, ids in shared_lists.search(
                    *search_args, k, same_label
                ):
                    results.append(
                        [anchors.ids[bands.anchors[band]], band_ids[band], scores, ids]
                    )
            return pa.table(list(np.hstack(results)), _CANDIDATE_COLUMNS)

        def explode_range(values: range) -> Column:
            return explode(sequence(lit(values[0]), lit(values[-1])))

        def search_panels(panels: range) -> DataFrame:
            block_id = pmod(xxhash64("vec_id"), lit(self._n_blocks)).cast("int")
            left = queries.filter(col("panel").between(panels[0], panels[-1]))
            left = left.withColumn("block", explode_range(range(self._n_blocks)))
            right = self._points.withColumn("block", block_id).withColumn(
                "panel", explode_range(panels)
            )
            tiles = left.groupBy("panel", "block").cogroup(
                right.groupBy("panel", "block")
            )
            candidates = tiles.applyInArrow(
                search_tile, ", ".join(f"{name} bigint" for name in _CANDIDATE_COLUMNS)
            )
            return save(_first(candidates, k).drop("position"), "nearest")

        return reduce(DataFrame.union, map(search_panels, self._passes))
