"""Keep a caller's columns out of the way of those that an operator adds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with all columns but ``used`` under names that no operator uses, and the columns that undo it."""
    names = {c: c if c in used else f"column {k}" for k, c in enumerate(docs.columns)}
    return docs.withColumnsRenamed(names), [F.col(f"`{new}`").alias(old) for old, new in names.items()]
