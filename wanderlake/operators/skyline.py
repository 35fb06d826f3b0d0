"""Exact 3D skyline (Pareto frontier), without an all-pairs comparison or a single-task merge."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    struct,
    width_bucket,
    zeroifnull,
)

from wanderlake.sources.scratch import materialize

_POINTS_PER_STEP = 512
_COARSE_STRIPS = 128


def _prune_within_strips(
    points_df: DataFrame, primary_col: str, secondary_col: str, cost_col: str
) -> DataFrame:
    """Range-partition by descending gains and drop points dominated within their partition."""

    def sweep_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The running 2D Pareto frontier, ascending in both gain and cost.
        frontier_gains = frontier_costs = np.array([np.inf])
        for batch in batches:
            for start in range(0, len(batch), _POINTS_PER_STEP):
                chunk = batch.slice(start, _POINTS_PER_STEP)
                gains, costs = (
                    np.array(chunk[name], float) for name in (secondary_col, cost_col)
                )
                candidate_idx = np.flatnonzero(
                    frontier_costs[frontier_gains.searchsorted(gains)] > costs
                )
                gains = gains[candidate_idx]
                costs = costs[candidate_idx]
                dominates = np.triu(
                    (gains[:, None] >= gains) & (costs[:, None] <= costs), 1
                )
                yield chunk.take(candidate_idx[~dominates.any(axis=0)])

                frontier_gains = np.append(frontier_gains, gains)
                frontier_costs = np.append(frontier_costs, costs)
                sort_idx = np.lexsort((-frontier_costs, frontier_gains))
                frontier_gains = frontier_gains[sort_idx]
                frontier_costs = frontier_costs[sort_idx]
                suffix_min_costs = np.minimum.accumulate(frontier_costs[::-1])[::-1]
                on_frontier = np.append(
                    frontier_costs[:-1] < suffix_min_costs[1:], True
                )
                frontier_gains = frontier_gains[on_frontier]
                frontier_costs = frontier_costs[on_frontier]

    order_by = [desc(primary_col), desc(secondary_col)]
    sorted_df = points_df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.mapInArrow(sweep_partition, points_df.schema)


def _min_dominating_costs(
    points_df: DataFrame, cost_col: str, max_column_index: int
) -> DataFrame:
    """Return each grid cell's `rival`: the minimum cost in cells with lower `row` and `column`."""
    cell_keys = ["row", "column"]
    column_indices = explode(sequence(lit(0), lit(max_column_index)))
    grid_df = (
        points_df.select("row")
        .distinct()
        .select("row", column_indices.alias("column"), lit(None))
    )
    cells_df = (
        points_df.select(*cell_keys, cost_col)
        .union(grid_df)
        .groupBy(cell_keys)
        .agg(F.min(cost_col).alias("rival"))
    )
    for partition_col, order_col in (cell_keys, cell_keys[::-1]):
        window = Window.partitionBy(partition_col).orderBy(order_col)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        cells_df = cells_df.withColumn("rival", F.min("rival").over(preceding_window))
    return cells_df


def _drop_dominated(
    points_df: DataFrame, min_costs_df: DataFrame, cost_col: str
) -> DataFrame:
    non_dominated_df = points_df.join(min_costs_df, ["row", "column"]).filter(
        f"rival IS NULL OR {cost_col} < rival"
    )
    return non_dominated_df.drop("row", "column", "rival")


def find_skyline_candidates(
    df: DataFrame, cost_col: str, gain_cols: tuple[str, str]
) -> DataFrame:
    """Return the cost and gains of rows not dominated by a better cell of a coarse grid.

    The grid has a fixed size, so it is broadcast and rows are pruned during the scan.
    """
    ranges = df.agg(
        *(struct(F.max(gain_col), F.min(gain_col)) for gain_col in gain_cols)
    ).first()
    grid_row, grid_column = (
        zeroifnull(
            width_bucket(gain_col, lit(max_gain), lit(min_gain), lit(_COARSE_STRIPS))
        )
        for gain_col, (max_gain, min_gain) in zip(gain_cols, ranges)
    )
    points_df = df.select(
        cost_col, *gain_cols, grid_row.alias("row"), grid_column.alias("column")
    )
    return _drop_dominated(
        points_df,
        broadcast(_min_dominating_costs(points_df, cost_col, _COARSE_STRIPS + 1)),
        cost_col,
    )


def skyline(df: DataFrame, cost_col: str, gain_cols: tuple[str, str]) -> DataFrame:
    """Return the non-dominated rows, minimizing `cost_col` and maximizing both `gain_cols`.

    A row is dominated if another is no worse in all three columns and better in at least one.

    The output of `find_skyline_candidates` is range-partitioned on each gain to form a grid. A
    dominating point lies either in the same grid row or column, where a sweep finds it, or in a
    cell that is better in both gains, where only the cell's minimum cost matters.
    """
    first_gain, second_gain = gain_cols
    df = materialize(df, "skyline-rows")
    points_df = (
        find_skyline_candidates(df, cost_col, gain_cols)
        .groupBy(first_gain, second_gain)
        .agg(F.min(cost_col).alias(cost_col))
    )
    points_df = _prune_within_strips(
        points_df, first_gain, second_gain, cost_col
    ).withColumn("row", spark_partition_id())
    points_df = _prune_within_strips(
        materialize(points_df, "skyline-strips"), second_gain, first_gain, cost_col
    )
    points_df = materialize(
        points_df.withColumn("column", spark_partition_id()), "skyline-grid"
    )

    min_costs_df = _min_dominating_costs(
        points_df, cost_col, points_df.agg(F.max("column")).first()[0] or 0
    )
    return df.join(
        _drop_dominated(points_df, min_costs_df, cost_col),
        [cost_col, first_gain, second_gain],
        "left_semi",
    )
