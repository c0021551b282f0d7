"""Validation and double-precision L2 normalisation of embedding vectors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.llm.columns import let


def is_valid_vector(vector: str) -> Column:
    """Check that a vector is non-null, non-zero and has no null or non-finite components."""
    is_finite = F.forall(
        vector, lambda value: F.abs(value.cast("double")) < float("inf")
    )
    return (is_finite & F.exists(vector, lambda value: value != 0)).eqNullSafe(True)


def dot(left: Column | str, right: Column | str) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def unit_vector(vector: Column | str) -> Column:
    """Normalise a vector to unit length. A zero vector yields an array of nulls."""

    def divide(values: Column | str, divisor: Column) -> Column:
        return let(
            divisor,
            lambda denom: F.transform(
                values, lambda value: F.try_divide(value.cast("double"), denom)
            ),
        )

    scaled = divide(vector, F.greatest(F.array_max(vector), -F.array_min(vector)))
    return let(scaled, lambda values: divide(values, F.sqrt(dot(values, values))))


def to_unit_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert valid, non-zero vectors of equal dimension to a matrix with L2-normalised rows."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
    # Scale first to avoid overflow or underflow when squaring the components.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's indices and ``to_unit_matrix`` result."""
    dimensions = pc.list_value_length(vectors).to_numpy()
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        yield indices, to_unit_matrix(vectors.take(indices))
