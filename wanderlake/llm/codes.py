"""Vector compression by product quantisation, with exact integer k-means over Hilbert blocks.

Vectors are split into subvectors, one per subspace (`part`). Each subspace is sorted along a Hilbert
curve once and stored in flat blocks with their bounding box and sum. A k-means iteration scans the
blocks once: distances to the bounding box prune the centroids that cannot be nearest to any point
in it. A block with a single candidate contributes its precomputed sum, with no per-point work.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wanderlake.llm.corpus import row_struct
from wanderlake.llm.hilbert import hilbert_keys
from wanderlake.llm.steps import save
from wanderlake.llm.vectors import select_exact_dtype, is_complete, to_matrix

_BITS_PER_AXIS = 6

# Caps the block size for wide subvectors, as Parquet readers load thousands of blocks per batch.
_COMPONENTS_PER_BLOCK = 1 << 12


class CompressedVectors(NamedTuple):
    """The encoded `rows` and their `codebooks`, indexed by subspace, centroid and dimension."""

    rows: DataFrame
    codebooks: np.ndarray

    def decode(self, codes: list[int]) -> np.ndarray:
        """Reconstruct the approximate vector from a row's `codes`."""
        return self.codebooks[range(len(codes)), codes].ravel()


class _Block(NamedTuple):
    part: int
    numbers: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    total: np.ndarray


class _SubvectorFormat(NamedTuple):
    """The subvector shape, component value range, and dtypes for storage and exact arithmetic."""

    n_parts: int
    width: int
    least: int
    greatest: int
    stored: np.dtype
    exact: type


def compress_vectors(
    df: DataFrame, n_parts: int, n_centroids: int = 256, n_iterations: int = 4, block_size: int = 128
) -> CompressedVectors:
    """Quantise each row's integer `vector`, adding `codes` (one per subvector) and `error`.

    Codebooks are initialised from the `n_centroids` rows with the lowest `vec_id`, or from all rows
    if there are fewer. Null ids sort last, and ties are broken by vector. Each iteration assigns
    subvectors to their nearest centroid (the first on a tie) and moves each used centroid to the
    floor of its cluster mean. `error` is the squared reconstruction error. `block_size` affects only
    performance. Each iteration collects only per-centroid counts and sums to the driver.

    Rows with a null vector or component are dropped. Duplicate rows all count and get the same
    codes. Vectors, even empty ones, are zero-padded to the maximum length, rounded up to a multiple
    of `n_parts`. Distances over 62 bits raise an error. Empty input yields no rows or centroids.
    """
    if min(n_parts, n_centroids, block_size) < 1:
        raise ValueError("n_parts, n_entries and block_size must be at least 1")
    valid_rows = save(_with_row_ids(df.drop("codes", "error")), "rows")
    vectors = valid_rows.selectExpr("number", "row.vec_id", "CAST(row.vector AS array<bigint>) AS vector")
    form = _infer_format(valid_rows, n_parts)
    seed_rows = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(n_centroids).toArrow()
    seeds = to_matrix(seed_rows["vector"].combine_chunks(), n_parts * form.width)
    codebooks = seeds.reshape(len(seeds), n_parts, form.width).swapaxes(0, 1)

    blocks = save(_build_blocks(vectors.drop("vec_id"), form, block_size), "blocks")
    for _ in range(n_iterations):
        codebooks = _update_codebooks(blocks, form, codebooks)

    schema = "number bigint, part bigint, entry bigint, error bigint"
    assignments = blocks.mapInArrow(partial(_assign_codes, form, codebooks), schema)
    part_codes = (F.max(F.when(F.col("part") == part, F.col("entry"))) for part in range(n_parts))
    codes = F.array(*part_codes).cast("array<int>")
    encoded = assignments.groupBy("number").agg(codes.alias("codes"), F.sum("error").alias("error"))
    return CompressedVectors(valid_rows.join(encoded, "number").select("row.*", "codes", "error"), codebooks)


def prune_codebook_entries(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the indices of centroids that may be nearest to a point in the bounding box.

    A centroid is pruned if its minimum distance to the box exceeds another's maximum distance.
    """
    below, above = low - centroids, centroids - high
    min_distances = np.square(np.maximum(np.maximum(below, above), 0)).sum(axis=1)
    max_distances = np.square(np.minimum(below, above)).sum(axis=1)
    return np.flatnonzero(min_distances <= max_distances.min())


def _with_row_ids(df: DataFrame) -> DataFrame:
    """Keep rows with a complete vector, adding a unique `number` and the vector's length and range."""
    # The filter cannot be pushed below the id assignment, where it would recompute each vector.
    indexed = df.select(row_struct(), F.monotonically_increasing_id().alias("number"))
    return indexed.where(is_complete("row.vector")).select(
        "*",
        F.size("row.vector").alias("length"),
        F.array_min("row.vector").alias("low"),
        F.array_max("row.vector").alias("high"),
    )


def _infer_format(df: DataFrame, n_parts: int) -> _SubvectorFormat:
    max_length, min_value, max_value = df.selectExpr(
        "greatest(max(length), 1)", "bigint(least(min(low), 0))", "bigint(greatest(max(high), 0))"
    ).first()
    width, span = -(-max_length // n_parts), max_value - min_value
    storage_dtype, exact_dtype = np.min_scalar_type(-span - 1), select_exact_dtype(3 * width * span**2)
    return _SubvectorFormat(n_parts, width, min_value, max_value, storage_dtype, exact_dtype)


def _pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialise each matrix row as one binary value."""
    row_type, data = pa.binary(matrix.shape[1] * matrix.itemsize), pa.py_buffer(matrix.tobytes())
    return pa.Array.from_buffers(row_type, len(matrix), [None, data]).cast(pa.binary())


def _build_blocks(vectors: DataFrame, form: _SubvectorFormat, block_size: int) -> DataFrame:
    """Sort subvectors in Hilbert order and pack them into blocks.

    Row ids break ties, so a heavily duplicated vector spans several partitions to avoid skew.
    """
    max_points = max(1, min(block_size, _COMPONENTS_PER_BLOCK // form.width))
    cell_size = ((form.greatest - form.least) >> _BITS_PER_AXIS) + 1
    part_dtype = np.min_scalar_type(form.n_parts).newbyteorder(">")

    def split_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = to_matrix(batch["vector"], form.n_parts * form.width).reshape(-1, form.width)
            part_ids = np.arange(len(points)) % form.n_parts
            curve_keys = hilbert_keys((points - form.least) // cell_size, _BITS_PER_AXIS)
            # Spark sorts fastest by the leading bytes of one column, so prefix the key with the part id.
            sort_keys = np.hstack([part_ids.astype(part_dtype)[:, None].view(np.uint8), curve_keys])
            yield pa.record_batch(
                {
                    "part": part_ids,
                    "key": _pack_rows(sort_keys),
                    "number": batch["number"].to_numpy().repeat(form.n_parts),
                    "point": _pack_rows(points.astype(form.stored)),
                }
            )

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            part_ids, row_ids, blocks = batch["part"].to_numpy(), batch["number"].to_numpy(), []
            points = np.frombuffer(b"".join(batch["point"].to_numpy(False)), form.stored)
            points = points.reshape(-1, form.width)
            starts = np.flatnonzero((np.arange(len(part_ids)) - part_ids.searchsorted(part_ids)) % max_points == 0)
            for start, stop in zip(starts, [*starts[1:], len(part_ids)]):
                block_points = points[start:stop]
                summary = np.stack([block_points.min(0), block_points.max(0), block_points.sum(0, np.int64)])
                arrays = row_ids[start:stop], block_points, summary
                blocks.append((part_ids[start], *(values.tobytes() for values in arrays)))
            yield pa.record_batch(list(zip(*blocks)), ["part", "numbers", "points", "summary"])

    sort_cols = ["key", "number"]
    subvectors = vectors.mapInArrow(split_vectors, "part bigint, key binary, number bigint, point binary")
    ordered = subvectors.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols).drop("key")
    return ordered.mapInArrow(pack_blocks, "part bigint, numbers binary, points binary, summary binary")


def _unpack_blocks(batch: pa.RecordBatch, form: _SubvectorFormat) -> Iterator[_Block]:
    for part, row_ids, points, summary in zip(*batch.to_pydict().values()):
        yield _Block(
            part,
            np.frombuffer(row_ids, np.int64),
            np.frombuffer(points, form.stored).reshape(-1, form.width),
            *np.frombuffer(summary, np.int64).reshape(-1, form.width),
        )


def _find_nearest_entries(points: np.ndarray, centroids: np.ndarray, dtype: type) -> np.ndarray:
    """Return the index of each point's nearest centroid, choosing the first on a tie.

    The point's squared norm is omitted because it is the same for every centroid.
    """
    centroids = centroids.astype(dtype)
    return (np.square(centroids).sum(axis=1) + points.astype(dtype) @ (-2 * centroids.T)).argmin(axis=1)


def _update_codebooks(blocks: DataFrame, form: _SubvectorFormat, codebooks: np.ndarray) -> np.ndarray:
    """Run one k-means iteration and return the updated codebooks."""
    shape = (*codebooks.shape[:2], 1 + form.width)

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_totals = np.zeros(shape, np.int64)
        for block in (block for batch in batches for block in _unpack_blocks(batch, form)):
            centroids, sums = codebooks[block.part], partition_totals[block.part]
            candidates = prune_codebook_entries(block.low, block.high, centroids)
            if len(candidates) == 1:
                sums[candidates[0]] += len(block.points), *block.total
            else:
                codes = candidates[_find_nearest_entries(block.points, centroids[candidates], form.exact)]
                np.add.at(sums, codes, np.column_stack([np.ones_like(codes), block.points]))
        indices = np.flatnonzero(partition_totals)
        yield pa.record_batch({"cell": indices, "value": partition_totals.ravel()[indices]})

    aggregated = blocks.mapInArrow(aggregate_partition, "cell bigint, value bigint").groupBy("cell").sum("value")
    indices, values = (column.to_numpy() for column in aggregated.toArrow().columns)
    totals = np.zeros(shape, np.int64)
    totals.flat[indices] = values
    counts, sums = totals[..., :1], totals[..., 1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)


def _assign_codes(
    form: _SubvectorFormat, codebooks: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def encode_block(block: _Block) -> list[np.ndarray]:
        centroids = codebooks[block.part]
        candidates = prune_codebook_entries(block.low, block.high, centroids)
        codes = candidates[_find_nearest_entries(block.points, centroids[candidates], form.exact)]
        errors = np.square(block.points - centroids[codes]).sum(axis=1)
        return [block.numbers, np.full(len(codes), block.part), codes, errors]

    for batch in filter(len, batches):
        columns = np.hstack([encode_block(block) for block in _unpack_blocks(batch, form)])
        yield pa.record_batch(list(columns), ["number", "part", "entry", "error"])
