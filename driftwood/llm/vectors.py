"""Columns of vectors: which are usable, of one length, and as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """True for a vector, possibly empty, without null, NaN or infinite entries."""
    sound = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    return F.coalesce(sound, F.lit(False))


def even_lengths(df: DataFrame, vector: str, counted: str = "true") -> tuple[DataFrame, int, int]:
    """``df`` with zeros after the end of shorter vectors, the length of the longest, and the number of ``counted`` rows."""
    size = F.size(vector)
    shortest, longest, rows = df.agg(F.min(size), F.max(size), F.count_if(F.expr(counted))).first()
    if shortest != longest:
        zero = F.lit(0).cast(df.schema[vector].dataType.elementType)
        df = df.withColumn(vector, F.concat(vector, F.array_repeat(zero, F.lit(longest) - size)))
    return df, longest or 0, rows


def matrix(column: pa.Array, dtype: type) -> np.ndarray:
    """Vectors of one length, without nulls, as the rows of a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.astype(dtype, copy=False).reshape(len(column), -1) if len(column) else np.zeros((0, 0), dtype)
