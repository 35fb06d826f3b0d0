"""Quantise embeddings to integer vectors, so sums and products are exact and order-independent."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, forall, transform, when


def quantise(embedding_column: str, scale: int) -> Column:
    """Map each component x to floor(`scale` * x). Return null if any is null or non-finite."""
    is_finite = forall(embedding_column, lambda x: F.abs(x) < float("inf"))
    return when(
        is_finite,
        transform(embedding_column, lambda x: floor(scale * x.cast("double"))),
    )


def is_complete(vector_column: str) -> Column:
    """Check that the vector and all of its components are non-null."""
    return forall(vector_column, lambda x: x.isNotNull())


def to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Stack integer vectors as the rows of a matrix, zero-padding each to `width`."""
    matrix = np.zeros((len(vectors), width), np.int64)
    has_value = np.arange(width) < vectors.value_lengths().to_numpy()[:, None]
    matrix[has_value] = vectors.flatten().to_numpy()
    return matrix


def select_exact_dtype(max_value: float) -> type:
    """Return the fastest dtype in which integer arithmetic up to `max_value` is exact."""
    if max_value >= 2**62:
        raise OverflowError(
            "the vectors are too long for 64-bit arithmetic; use a smaller scale"
        )
    return np.float64 if max_value < 2**52 else np.int64
