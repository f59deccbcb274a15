"""Numeric column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: Column | str) -> Column:
    """A Column from a name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def discount_amount(price: Column | str, discount: Column | str) -> Column:
    """``price * discount`` as a 64-bit integer; there is no division by 100."""
    return as_col(price).cast("long") * as_col(discount).cast("long")


def percent_improvement(base: Column | str, new: Column | str) -> Column:
    """``100 * (base - new) / base``, null when ``base`` is 0 or null."""
    b, n = as_col(base), as_col(new)
    return F.try_divide(F.lit(100.0) * (b - n), b)


def exact_money_sum(amount: Column | str) -> Column:
    """Sum money exactly as ``decimal(18,2)`` and return a double.

    Summing decimals makes the result independent of how rows are partitioned,
    which a sum of doubles is not.
    """
    return F.sum(as_col(amount).cast("decimal(18,2)")).cast("double")


def computed_once(c: Column) -> Column:
    """Evaluate a costly expression once per row.

    The optimizer inlines a projected expression into every later filter or projection that
    reads it, so a parse referenced twice would run twice. It never inlines a
    non-deterministic expression; guarding ``c`` with an always-true partition test makes
    it one, so ``c`` is computed in one projection and read from there.
    """
    return F.when(F.spark_partition_id() >= 0, c)
