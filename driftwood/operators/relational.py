"""Relational building blocks: filters, joins, ranking and one-row-per-key reductions.

All of them are plain DataFrame expressions, so Catalyst pushes filters into the scan,
prunes columns and runs aggregations as partial (map-side) plus final hash aggregates.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``rows``: the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """Any ``n`` rows of ``df``; pass ``order_by`` for a repeatable choice."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def sort_rows(df: DataFrame, keys: Sequence[tuple[str, str]]) -> DataFrame:
    """Sort a whole result on several keys, each ``("col", "asc"|"desc")``; nulls go last."""
    order = [F.col(c).desc_nulls_last() if d == "desc" else F.col(c).asc_nulls_last() for c, d in keys]
    return df.orderBy(*order)


def top_k(df: DataFrame, by: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in the order ``by``; planned as a distributed TakeOrderedAndProject."""
    return df.orderBy(*by).limit(k)


def count_top_k(df: DataFrame, key: str, k: int = 10, count_name: str = "count") -> DataFrame:
    """The ``k`` commonest values of ``key`` with their counts; ties go to the smaller key, null last."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return top_k(counts, [F.col(count_name).desc(), F.col(key).asc_nulls_last()], k)


def ranked(df: DataFrame, by: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """Top ``k`` rows numbered 1..k in the order ``by``.

    The numbering window runs after the limit, so it sees at most ``k`` rows.
    """
    top = top_k(df, by, k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*by)).cast("int"))


def filter_ranges(df: DataFrame, equal: Mapping[str, object] | None = None,
                  between: Mapping[str, tuple[object, object]] | None = None,
                  below: Mapping[str, object] | None = None) -> DataFrame:
    """AND of equalities, inclusive ranges and strict upper bounds."""
    conds: list[Column] = []
    conds += [F.col(c) == F.lit(v) for c, v in (equal or {}).items()]
    conds += [F.col(c).between(lo, hi) for c, (lo, hi) in (between or {}).items()]
    conds += [F.col(c) < F.lit(v) for c, v in (below or {}).items()]
    return df.where(reduce(lambda a, b: a & b, conds)) if conds else df


def filter_members(df: DataFrame, allowed: Mapping[str, Iterable[object]]) -> DataFrame:
    """AND, across columns, of membership in a set of allowed values."""
    conds = [F.col(c).isin(list(vals)) for c, vals in allowed.items()]
    return df.where(reduce(lambda a, b: a & b, conds)) if conds else df


def union_batches(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def join_dimension(fact: DataFrame, dim: DataFrame, on: Column | str | Sequence[str],
                   replicate: bool = False) -> DataFrame:
    """Inner-join a fact to one dimension; ``replicate`` broadcasts a dimension of known small size."""
    return fact.join(F.broadcast(dim) if replicate else dim, on, "inner")


def dealt_out(dim: DataFrame) -> DataFrame:
    """``dim`` with its rows spread evenly, for the smaller side of a join whose key may be hot.

    A side that was just grouped by the join key is already placed by it, and adaptive
    execution splits a hot key only where the join itself has placed both sides. The extra
    exchange moves the smaller side alone.
    """
    return dim.hint("rebalance")


def latest_by_key(df: DataFrame, key: Sequence[str], order: Sequence[str],
                  keep: Sequence[str]) -> DataFrame:
    """One row per ``key``: the ``keep`` columns of the row greatest in ``order`` then ``keep``.

    ``max`` over a struct compares field by field, with null lowest, so ties in ``order``
    fall to the greatest kept values. It is a partial aggregate: each task reduces its
    rows before the shuffle, so a key holding a large share of rows costs no more than
    one row per task.
    """
    fields = list(order) + [c for c in keep if c not in order]
    best = F.max(F.struct(*[F.col(c).alias(f"f{i}") for i, c in enumerate(fields)])).alias("_best")
    out = df.groupBy(*key).agg(best)
    return out.select(*key, *[F.col(f"_best.f{fields.index(c)}").alias(c) for c in keep])


def map_to_columns(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Turn entries of a map column into string columns named by their keys; an absent key gives null."""
    return df.select(*[F.col(column)[k].alias(k) for k in keys])


def explode_items(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """One row per element of an array column; null and empty arrays give no rows."""
    others = [c for c in df.columns if c != column]
    return df.select(*others, F.explode(column).alias(name or column))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Convert columns to the given types; text that does not convert becomes null."""
    return df.select(*[F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])


def pairs_within(members: DataFrame, group: str, member: str, block: int = 1000) -> DataFrame:
    """``(group, a, b)`` for every two members of a group, each pair once with a < b.

    ``members`` has distinct rows without nulls. The members of a large group are cut into parts of
    about ``block``, and every two parts are joined under a key of their own, so that no task has to
    make more than about ``block`` squared pairs of one group.
    """
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > block)
    parts = F.coalesce(F.ceil(F.col("_n") / block), F.lit(1))
    dealt = members.join(sizes, group, "left").select(
        F.col(group), F.col(member), F.sequence(F.lit(0).cast("bigint"), parts - 1).alias("_parts"),
        F.pmod(F.xxhash64(member), parts).alias("_own"))
    left = dealt.select(group, F.col(member).alias("a"), F.col("_own").alias("_i"), F.explode("_parts").alias("_j"))
    right = dealt.select(group, F.col(member).alias("b"), F.explode("_parts").alias("_i"), F.col("_own").alias("_j"))
    return left.join(right, [group, "_i", "_j"]).where(F.col("a") < F.col("b")).select(group, "a", "b")
