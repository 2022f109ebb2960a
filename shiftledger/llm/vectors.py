"""Tables of vectors: which rows can be used, and their vectors as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(rows: DataFrame, vector: str = "vector") -> DataFrame:
    """Drop rows whose vector is null or empty, holds nulls, NaN or infinities, or has another length than most.

    Where two lengths are equally frequent, the greater one stays.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = rows.where((F.size(vector) > 0) & finite)
    usual = whole.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return whole.where(F.size(vector) == (usual["size"] if usual else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of vectors of one length as a matrix with a row for each."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), len(values) // max(1, len(column)))
