"""Helpers for processing a fixed-length `vector` column with NumPy, one Arrow batch at a time."""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Pickle these helpers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix. Nulls become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_arrow(values: np.ndarray) -> pa.Array:
    """Convert a NumPy vector to an Arrow array, or a matrix to a list array."""
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())


def find_nearest(
    points: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indexes and distances of up to `k` nearest `candidates` per point, nearest first."""
    k = min(k, len(candidates))
    squared_norms = np.square(candidates).sum(axis=1)
    block_size = max(1, 2_000_000 // len(candidates))
    indexes, distances = [], []
    for start in range(0, len(points), block_size):
        block = points[start : start + block_size]
        top_k = np.argpartition(
            squared_norms - 2 * block @ candidates.T, k - 1, axis=1
        )[:, :k]
        exact_distances = np.linalg.norm(candidates[top_k] - block[:, None], axis=2)
        order = np.lexsort((top_k, exact_distances), axis=1)
        indexes.append(np.take_along_axis(top_k, order, axis=1))
        distances.append(np.take_along_axis(exact_distances, order, axis=1))
    return np.concatenate(indexes), np.concatenate(distances)


def with_computed_columns(
    df: DataFrame, schema: str, compute: Callable[[np.ndarray], tuple[np.ndarray, ...]]
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to each batch's matrix of vectors."""
    new_fields = StructType.fromDDL(schema)
    names = [*df.columns, *new_fields.names]

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            results = map(to_arrow, compute(to_matrix(batch["vector"])))
            yield pa.record_batch([*batch.columns, *results], names)

    return df.mapInArrow(append_columns, StructType([*df.schema, *new_fields]))


def sum_over_batches(
    df: DataFrame, shape: tuple[int, ...], statistic: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Compute a `statistic` of the given `shape` for each batch of vectors and sum the results."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in filter(len, batches):
            total += statistic(to_matrix(batch["vector"]))
        yield pa.record_batch(
            [np.arange(total.size), total.ravel()], ["index", "value"]
        )

    partial_sums = df.select("vector").mapInArrow(
        sum_partition, "index bigint, value double"
    )
    result = np.zeros(shape)
    for index, value in partial_sums.groupBy("index").agg(F.sum("value")).collect():
        result.flat[index] = value
    return result
