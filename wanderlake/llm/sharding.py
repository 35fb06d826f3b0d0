"""Size-balanced sharding by minimax contiguous partitioning.

Groups of identical texts are sorted by digest, which also shuffles the corpus deterministically,
and split into contiguous runs that minimise the size of the largest shard. Each oversized group is
assigned its own shard, numbered first, and the remaining groups are partitioned without it.

The groups' cumulative sizes stay in a distributed table. The search starts from evenly spaced
boundaries and assumes it can split anywhere within a range that has unfetched boundaries, which
gives a lower bound on the capacity. It then fetches the boundaries around its split points and
repeats. Once every split is on a real boundary, the lower bound is feasible and therefore optimal.
"""

import json
import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence
from itertools import accumulate, count, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    desc,
    from_json,
    get,
    inline,
    lit,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    when,
    zeroifnull,
)

from wanderlake.llm.corpus import text_or_empty, row_struct
from wanderlake.llm.steps import save
from wanderlake.operators.ranking import with_position, with_preceding_aggregates


class Boundary(NamedTuple):
    """A split point between two groups, identified by the cumulative totals before it."""

    n_groups: int
    n_rows: int
    size: int


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    row_overhead: int = 0,
    boundaries_per_step: int = 50_000,
    columns: Sequence[Column | str] = (),
    interleaved: bool = False,
) -> DataFrame:
    """Add each row's `size`, zero-based `shard` and zero-based `slot` within that shard.

    A row's size is the UTF-8 length of its text plus `row_overhead`. Identical texts share a shard,
    with null treated as empty; a text or group larger than an even share gets its own shard. Within
    a group, slots are ordered by `doc_id`, nulls first, and each duplicate row gets its own slot.
    Shards are empty only if there are fewer groups than shards, and the empty ones come last.
    `boundaries_per_step` limits how many boundaries the search fetches at a time and does not
    affect the capacity. Empty input returns no rows.

    To build a manifest, pass the `columns` to return instead of the full row: texts are then read
    once and never shuffled. With `interleaved`, each shard's slots are permuted so that rows from
    the same group, such as a document's epochs, are spread far apart.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    sized_df = docs.drop("size", "shard", "slot").select(
        struct(*columns).alias("row") if columns else row_struct(),
        unhex(sha2(text_or_empty(), 256)).alias("digest"),
        "doc_id",
        (octet_length(text_or_empty()).cast("bigint") + row_overhead).alias("size"),
    )
    # Break ties by input partition id so that duplicate rows can be split across sort ranges.
    sized_df = sized_df.withColumn("origin", spark_partition_id())
    if columns:
        sized_df = save(sized_df, "sizes")
    ordered_df, n_rows = with_position(sized_df, ["digest", "doc_id", "origin"])
    starts, shards = zip(
        *_compute_shard_runs(
            _compute_boundaries(ordered_df), n_shards, boundaries_per_step
        )
    )
    lengths, offsets = [0] * n_shards, []
    for shard, (start, stop) in zip(shards, pairwise([*starts, n_rows])):
        offsets.append(lengths[shard] - start)
        lengths[shard] += stop - start

    index, run = col("position") - 1, col("run")
    assigned_df = ordered_df.withColumn(
        "run", _binary_search_floor(_bigint_array_literal(starts), len(starts), index)
    )
    shard = _bigint_array_literal(shards)[run].cast("int")
    slot = index + _bigint_array_literal(offsets)[run]
    if interleaved:
        stride = _bigint_array_literal(map(_coprime_stride, lengths))[shard]
        length = _bigint_array_literal(lengths)[shard]
        slot = (slot.cast("decimal(18)") * stride % length).cast("bigint")
    return assigned_df.select("row.*", "size", shard.alias("shard"), slot.alias("slot"))


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet files partitioned by `shard`, with rows sorted by `slot`."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)


def _bigint_array_literal(values: Iterable[int]) -> Column:
    return from_json(lit(json.dumps(list(values))), "array<bigint>")


def _coprime_stride(n_slots: int) -> int:
    """Return a stride that visits every slot, near the golden section to spread steps evenly."""
    return next(
        n for n in count(round(n_slots * (3 - 5**0.5) / 2)) if math.gcd(n, n_slots) == 1
    )


def _compute_boundaries(df: DataFrame) -> DataFrame:
    """Return the `Boundary` after each group, along with the group's `own_size`."""
    groups_df = df.groupBy("digest").agg(
        F.count("*").alias("n_rows"), F.sum("size").alias("size")
    )
    groups_df = groups_df.withColumns({"n_groups": lit(1), "corpus": lit(0)})
    aggregates = {f"{name}_before": (F.sum, name) for name in Boundary._fields}
    cumulative_df = with_preceding_aggregates(
        groups_df, ["corpus"], ["digest"], aggregates
    )
    end_exprs = (
        f"{name} + zeroifnull({name}_before) AS {name}" for name in Boundary._fields
    )
    return save(cumulative_df.selectExpr(*end_exprs, "size AS own_size"), "boundaries")


def _compute_shard_runs(
    boundaries_df: DataFrame, n_shards: int, fetch_size: int
) -> list[tuple[int, int]]:
    """Split the sorted rows into contiguous runs and return (start row offset, shard) for each."""
    capacity, boundaries = _find_min_capacity(boundaries_df, n_shards, fetch_size)
    oversized = [(a, b) for a, b in pairwise(boundaries) if b.size - a.size > capacity]
    if len(oversized) in (0, n_shards):
        capacity = max([capacity, *(b.size - a.size for a, b in oversized)])
        starts = _choose_balanced_starts(boundaries, n_shards, capacity)
        return [(start.n_rows, shard) for shard, start in enumerate(starts)]

    remaining_runs = _compute_shard_runs(
        _exclude_groups(boundaries_df, oversized), n_shards - len(oversized), fetch_size
    )
    runs = [(start, shard + len(oversized)) for start, shard in remaining_runs]
    for shard, (a, b) in enumerate(oversized):
        before = [run for run in runs if run[0] <= a.n_rows]
        after = [
            (start + b.n_rows - a.n_rows, run_shard)
            for start, run_shard in runs[len(before) :]
        ]
        runs = [*before, (a.n_rows, shard), (b.n_rows, before[-1][1]), *after]
    return runs


def _exclude_groups(
    boundaries_df: DataFrame, groups: list[tuple[Boundary, Boundary]]
) -> DataFrame:
    """Recompute the boundaries without `groups`, each given as a (start, end) boundary pair."""
    ends = _bigint_array_literal([0, *(end.n_groups for _, end in groups)])
    n_excluded = _binary_search_floor(ends, len(groups) + 1, col("n_groups"))
    adjusted_totals = {
        name: col(name)
        - _bigint_array_literal(accumulate([0, *(b[n] - a[n] for a, b in groups)]))[
            n_excluded
        ]
        for n, name in enumerate(Boundary._fields)
    }
    return save(
        boundaries_df.filter(col("n_groups") != ends[n_excluded]).withColumns(
            adjusted_totals
        ),
        "boundaries",
    )


def _find_min_capacity(
    boundaries_df: DataFrame, n_shards: int, fetch_size: int
) -> tuple[int, list[Boundary]]:
    """Return the minimum feasible capacity (oversized groups exempt) and the fetched boundaries."""
    totals = boundaries_df.agg(
        *(zeroifnull(F.max(name)) for name in Boundary._fields)
    ).first()
    boundaries = sorted({Boundary(0, 0, 0), Boundary(*totals)})
    if totals[0]:
        boundaries = _fetch_boundaries(
            boundaries_df, boundaries, {(0, totals[0])}, max(fetch_size, 2 * n_shards)
        )
        # At most `n_shards` groups can get their own shard, and the search needs all of them.
        largest_groups = (
            boundaries_df.orderBy(desc("own_size"), "n_groups")
            .limit(n_shards)
            .collect()
        )
        boundaries = _fetch_boundaries(
            boundaries_df,
            boundaries,
            {(row.n_groups - 1, row.n_groups) for row in largest_groups},
            1,
        )
    while True:
        sizes = [boundary.size for boundary in boundaries]
        capacity = bisect_left(
            range(sizes[-1]),
            True,
            key=lambda candidate: _fill(boundaries, sizes, n_shards, candidate)[0],
        )
        _, unfetched_ranges = _fill(boundaries, sizes, n_shards, capacity)
        if not unfetched_ranges:
            return capacity, boundaries
        boundaries = _fetch_boundaries(
            boundaries_df,
            boundaries,
            unfetched_ranges,
            max(2, fetch_size // (2 * len(unfetched_ranges))),
        )


def _fill(
    boundaries: list[Boundary], sizes: list[int], n_shards: int, capacity: int
) -> tuple[bool, set[tuple[int, int]]]:
    """Pack shards greedily. Return whether all groups fit and which unfetched ranges were split."""
    packed_size, unfetched_ranges = 0, set()
    for _ in range(n_shards):
        next_idx = bisect_right(sizes, packed_size + capacity)
        if next_idx == len(boundaries):
            return True, unfetched_ranges
        before = boundaries[next_idx - 1]
        after = boundaries[next_idx]
        if after.n_groups - before.n_groups == 1:
            packed_size = before.size if before.size > packed_size else after.size
        else:
            packed_size += capacity
            unfetched_ranges.add((before.n_groups, after.n_groups))
    return False, unfetched_ranges


def _fetch_boundaries(
    boundaries_df: DataFrame,
    boundaries: list[Boundary],
    ranges: set[tuple[int, int]],
    n_per_side: int,
) -> list[Boundary]:
    """Add `n_per_side` evenly spaced boundaries on both sides of each range's start, spanning it."""
    strides = [
        {"first": first, "stride": -((first - last) // n_per_side)}
        for first, last in ranges
    ]
    strides_array = from_json(
        lit(json.dumps(strides)), "array<struct<first bigint, stride bigint>>"
    )
    sequence_expr = f"sequence(first - {n_per_side} * stride, first + {n_per_side} * stride, stride)"
    keys_df = boundaries_df.sparkSession.range(0, 1, 1, 1).select(inline(strides_array))
    keys_df = broadcast(keys_df.selectExpr(f"explode({sequence_expr}) AS n_groups"))
    fetched_rows = (
        boundaries_df.join(keys_df, "n_groups", "left_semi").drop("own_size").collect()
    )
    return sorted({*boundaries, *(Boundary(*row) for row in fetched_rows)})


def _choose_balanced_starts(
    boundaries: list[Boundary], n_shards: int, capacity: int
) -> list[Boundary]:
    """Return each shard's start, choosing the split closest to an even share within `capacity`.

    Plain greedy packing would leave the last shards underfilled or even empty.
    """
    sizes = [boundary.size for boundary in boundaries]
    last = len(boundaries) - 1
    earliest_starts = [last]
    for _ in range(1, n_shards):
        earliest_starts.append(
            bisect_left(sizes, sizes[earliest_starts[-1]] - capacity)
        )

    starts = [0]
    for n_remaining in range(n_shards - 1, 0, -1):
        start = starts[-1]
        low = max(earliest_starts[n_remaining], min(start + 1, last))
        high = max(
            low,
            min(bisect_right(sizes, sizes[start] + capacity) - 1, last - n_remaining),
        )
        target = sizes[start] + (sizes[last] - sizes[start]) / (n_remaining + 1)
        upper = bisect_left(sizes, target, low, high)
        starts.append(
            min(max(upper - 1, low), upper, key=lambda idx: abs(sizes[idx] - target))
        )
    return [boundaries[start] for start in starts]


def _binary_search_floor(sorted_array: Column, length: int, value: Column) -> Column:
    """Return the index of the last element that is at most `value`, using binary search."""
    steps = lit([1 << bit for bit in reversed(range(length.bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return when(get(sorted_array, index + step) <= value, index + step).otherwise(
            index
        )

    return aggregate(steps, lit(0), advance)
