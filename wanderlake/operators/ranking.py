"""Skew-resistant top-k, row numbers and running aggregates that spread large groups over tasks."""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    from_json,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from wanderlake.sources.scratch import materialize

Order = Sequence[Column | str]

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_BITS = (1 << 33) - 1

# Functions that merge the aggregate of preceding partitions with the partition-local aggregate.
_COMBINERS = {F.max: greatest, F.min: least, F.sum: lambda a, b: coalesce(a + b, a, b)}


def _extreme_per_group(
    agg_name: str, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
):
    value_cols = [column for column in df.columns if column not in keys]
    # Structs require sort-based aggregation; a leading hash avoids most key comparisons.
    grouped = df.groupBy(expr(f"xxhash64({', '.join(keys)})"), *keys)
    fields_sql = ", ".join(dict.fromkeys([*order_by, *value_cols]))
    aggregated_df = grouped.agg(expr(f"{agg_name}(struct({fields_sql})) AS chosen"))
    return aggregated_df.select(*keys, *(f"chosen.{column}" for column in value_cols))


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group by `order_by`, using map-side aggregation."""
    return _extreme_per_group("min", df, keys, order_by)


def last_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group by `order_by`, using map-side aggregation."""
    return _extreme_per_group("max", df, keys, order_by)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with their row number as `position`.

    For `k` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000), Spark also applies the
    limit before the shuffle, so even a very large group shuffles only `k` rows from each task.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)


def range_partition(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition and sort, adding the partition ID `slice` and 0-based index `slice_row`.

    Partitions are evenly sized, so a hot group spans several. Their boundaries are sampled, so
    the result is materialized to give every consumer the same partitioning.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    index_cols = {
        "slice": spark_partition_id(),
        "slice_row": monotonically_increasing_id().bitwiseAND(_ROW_BITS),
    }
    return materialize(sorted_df.withColumns(index_cols), "slices")


def get_boundary_groups(partitioned_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Broadcast the leading row's keys for each partition after the first.

    Only these groups can span partitions.
    """
    return broadcast(partitioned_df.filter("slice > 0 AND slice_row = 0").select(*keys))


def with_position(df: DataFrame, order_by: Order) -> tuple[DataFrame, int]:
    """Return `df` with a global row number as `position`, and the total row count."""
    partitioned_df = range_partition(df, order_by)
    sizes = dict(partitioned_df.groupBy("slice").count().collect())
    offsets = list(
        accumulate((sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1)
    )
    offset = from_json(lit(str(offsets)), "array<bigint>")[col("slice")]
    numbered_df = partitioned_df.withColumn("position", offset + col("slice_row"))
    return numbered_df.drop("slice", "slice_row"), sum(sizes.values())


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    aggregates: Mapping[str, tuple[Callable[[str], Column], str]],
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group (null for the first row).

    `aggregates` maps an output column to (`F.max`, `F.min` or `F.sum`, input column). `keys` must
    be non-null. Windows are evaluated within range partitions. Only a partition's first group can
    start in an earlier one, so the carry-over is at most one row per partition and is broadcast.
    """
    partitioned_df = range_partition(df, [*keys, *order_by])
    local_keys = ["slice", *keys]
    frame_bounds = (Window.unboundedPreceding, -1)
    carry_window = Window.partitionBy(*keys).orderBy("slice").rowsBetween(*frame_bounds)
    local_window = (
        Window.partitionBy(*local_keys).orderBy("slice_row").rowsBetween(*frame_bounds)
    )

    partial_aggs, carry_cols, result_cols = [], {}, {}
    for name, (agg_func, column) in aggregates.items():
        partial_aggs.append(agg_func(column).alias(name))
        carry_cols[f"{name}_carried"] = agg_func(name).over(carry_window)
        local_agg = agg_func(column).over(local_window)
        result_cols[name] = _COMBINERS[agg_func](col(f"{name}_carried"), local_agg)
    carry_df = (
        partitioned_df.join(
            get_boundary_groups(partitioned_df, keys), list(keys), "left_semi"
        )
        .groupBy(*local_keys)
        .agg(*partial_aggs)
        .withColumns({**carry_cols, "n_earlier": count("*").over(carry_window)})
        .filter(col("n_earlier") > 0)
        .select(*local_keys, *carry_cols)
    )
    joined_df = partitioned_df.join(broadcast(carry_df), local_keys, "left")
    return joined_df.withColumns(result_cols).select(*df.columns, *result_cols)
