"""Vector columns as numpy matrices, and their exact integer form."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Components are scaled by this before they are rounded down.
STEPS = 64
# Larger components have no integer form: sums of their squares wouldn't fit into a long.
LARGEST = float(1 << 21)


def has_integers(vector: Column) -> Column:
    """Whether every component of a vector is there, finite and below ``LARGEST`` in size."""
    fits = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < LARGEST), F.lit(False)))
    return F.coalesce(fits, F.lit(False))


def integer_vector(vector: Column) -> Column:
    """``floor(64 * x)`` of every component ``x``, taken as a double."""
    return F.transform(vector.cast("array<double>"), lambda x: F.floor(x * F.lit(float(STEPS))).cast("int"))


def int_matrix(vectors: pa.Array) -> np.ndarray:
    """Arrow lists of equal length as a matrix of 64-bit integers."""
    if not len(vectors):
        return np.zeros((0, 0), np.int64)
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(vectors), -1)
