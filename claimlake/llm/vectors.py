"""Reading columns of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sound_vectors(vectors: DataFrame, id_column: str, vector_column: str, *kept: str) -> tuple[DataFrame, int, int]:
    """(id, vector) and the kept columns of all rows whose vector can be compared; the vectors' length and number.

    Vectors that are NULL or empty, or that hold NULL or a non-finite component, are left out.
    So are those of another length than most (of equally common lengths, the greater one
    counts). The length is 0 if no vector is left."""
    sound = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.where((F.size(vector_column) > 0) & sound).select(
        F.col(id_column).alias("id"), F.col(vector_column).alias("vector"), *kept
    )
    lengths = rows.groupBy(F.size("vector").alias("length")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    length, count = most or (0, 0)
    return rows.where(F.size("vector") == length), length, count


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """One row per vector of the column."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, length)
