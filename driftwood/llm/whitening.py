"""Whiten vectors by their principal components, found by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a tall matrix X. Each step multiplies X by a direction v and
the result u by X transposed; both products are taken in one pass over the rows, and only sums as
long as a vector leave the tasks. The long vectors u are never stored: each is X times a short
vector that the driver keeps, and so are all inner products between them. Every new u and v is made
orthogonal to all earlier ones. The steps turn X into a small matrix with two diagonals, whose singular
values and vectors give those of X.

One pass finds one direction, and all are needed to tell components of equal variance apart: there are
as many passes as a vector has entries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.vectors import even_lengths, is_finite, matrix
from driftwood.session import cut_lineage, read_table

COMPONENTS = 32

#: Variances below this share of the largest are rounding noise; nothing can be scaled by them.
_NOISE = 1e-12


class Components(NamedTuple):
    """Principal components of ``n`` vectors: the unit rows of ``directions``, by falling ``variance``."""

    n: int
    mean: np.ndarray
    directions: np.ndarray
    variance: np.ndarray
    total_variance: float

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ (self.directions / np.sqrt(self.variance)[:, None]).T


def _summed(rows: DataFrame, of: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum over all rows of ``of`` their vectors: ``width`` numbers, added up in each task before they are sent."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width)
        for batch in batches:
            total += of(matrix(batch.column(0), np.float64))
        yield pa.record_batch([pa.array(np.arange(width)), pa.array(total)], ["k", "total"])

    out = np.zeros(width)
    for row in rows.mapInArrow(sums, "k long, total double").groupBy("k").agg(F.sum("total").alias("total")).collect():
        out[row["k"]] = row["total"]
    return out


def bidiagonalise(product: Callable[[np.ndarray], tuple[np.ndarray, float]], width: int) -> tuple[np.ndarray, np.ndarray]:
    """``(V, B)`` with X = U B V', where B has two diagonals and V orthonormal columns.

    ``product(p)`` gives X'Xp and the squared length of Xp.
    """
    rng = np.random.default_rng(0)
    v = np.zeros((width, 0))  # right directions
    p, w = np.zeros((width, 0)), np.zeros((width, 0))  # left directions: u = Xp, and w = X'u
    b = np.zeros((width, width))
    scale, following, link = 0.0, np.zeros(width), 0.0
    for k in range(width):
        if link <= 1e-13 * scale:  # these directions are closed under X: go on with another one
            following, link = rng.normal(size=width), 0.0
            for _ in range(3):
                following -= v @ (v.T @ following)
                following /= np.linalg.norm(following)
        v = np.column_stack([v, following])
        if k:
            b[k - 1, k] = link
        short = following.copy()
        for _ in range(2):
            short -= p @ (w.T @ short)
        back, square = product(short)
        length = np.sqrt(max(square, 0))
        scale = max(scale, length)
        if length <= 1e-13 * scale or not scale:
            link = 0.0
            p, w = np.column_stack([p, np.zeros(width)]), np.column_stack([w, np.zeros(width)])
            continue
        b[k, k] = length
        p, w = np.column_stack([p, short / length]), np.column_stack([w, back / length])
        following = w[:, k] - v @ (v.T @ w[:, k])
        following -= v @ (v.T @ following)
        link = np.linalg.norm(following)
        following = following / link if link else following
    return v, b


def principal_components(rows: DataFrame, vector: str, size: int = COMPONENTS) -> Components:
    """At most ``size`` components of a column of finite vectors of one length; fewer if fewer have any variance."""
    rows = rows.select(vector)
    width, n = (rows.agg(F.max(F.size(vector)), F.count(F.lit(1))).first())
    width = width or 0
    if not width:
        return Components(n, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    # A first mean takes out a large common offset, so that the second one is exact to the last digits.
    rough = _summed(rows, lambda x: x.sum(axis=0), width) / n
    mean = rough + _summed(rows, lambda x: (x - rough).sum(axis=0), width) / n

    def product(p: np.ndarray) -> tuple[np.ndarray, float]:
        def both(x: np.ndarray) -> np.ndarray:
            x = x - mean
            y = x @ p
            return np.r_[y @ x, y @ y]
        sums = _summed(rows, both, width + 1)
        return sums[:-1] / n, sums[-1] / n

    v, b = bidiagonalise(product, width)
    _, values, right = np.linalg.svd(b)
    variance = values**2
    kept = min(size, int((variance > _NOISE * variance[0]).sum()))
    return Components(n, mean, (v @ right[:kept].T).T, variance[:kept], float(variance.sum()))


def identity_error(rows: DataFrame, vector: str, components: Components) -> float:
    """How far the covariance of the whitened vectors is from the identity, in its worst entry."""
    size = len(components.variance)
    if not size:
        return 0.0

    def products(x: np.ndarray) -> np.ndarray:
        white = components.whitened(x)
        return np.r_[white.sum(axis=0), (white.T @ white).ravel()]

    sums = _summed(rows.select(vector), products, size + size * size) / components.n
    covariance = sums[size:].reshape(size, size) - np.outer(sums[:size], sums[:size])
    return float(np.abs(covariance - np.eye(size)).max())


def whiten(rows: DataFrame, vector: str, components: Components) -> DataFrame:
    """``rows`` with ``whitened``: the vector's place along each component, in standard deviations.

    A column of that name is replaced.
    """
    rows = rows.drop("whitened")
    at = rows.columns.index(vector)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white = components.whitened(matrix(batch.column(at), np.float64))
            ends = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
            yield batch.append_column("whitened", pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel())))

    return rows.mapInArrow(projected, rows.select("*", F.lit(None).cast("array<double>").alias("whitened")).schema)


def whitened_embeddings(spark: SparkSession, root: str, size: int = COMPONENTS) -> DataFrame:
    """Every embedding along the main components of all, in steps of 1/64 and with equal variances.

    Vectors that are null or hold null or non-finite entries are left out; shorter ones count as followed by
    zeros. Returns a row per vector and component: ``vec_id``, ``component`` from 1, ``n`` (vectors),
    ``deviation`` (squared distance from the mean times n squared; null beyond 64 bits), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error`` (of the whole result).
    """
    vectors = read_table(spark, root, "embeddings").where(is_finite("embedding")).select("vec_id", "embedding")
    vectors, width, _ = even_lengths(vectors, "embedding")
    steps = F.transform("embedding", lambda c: (F.floor(64 * c.cast("double")) + 1_000_000).cast("long"))
    rows = cut_lineage(vectors.select("vec_id", steps.alias("steps")))
    found = principal_components(rows, "steps", size)
    n = F.lit(found.n).cast("long")
    sums = rows.select(F.posexplode("steps")).groupBy("pos").agg(F.sum("col").alias("sum")).collect()
    total = F.array(*[F.lit(r["sum"]).cast("long") for r in sorted(sums, key=lambda r: r["pos"])]).cast("array<long>")
    distance = F.zip_with("steps", total, lambda x, s: F.try_subtract(F.try_multiply(n, x), s))
    deviation = F.aggregate(distance, F.lit(0).cast("long"), lambda done, d: F.try_add(done, F.try_multiply(d, d)))
    white = whiten(rows.withColumn("deviation", deviation), "steps", found)
    explained = F.array(*[F.lit(float(e)) for e in found.variance / (found.total_variance or 1)]).cast("array<double>")
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("k", "whitened")).select(
        "vec_id", (F.col("k") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
        F.get(explained, F.col("k")).alias("explained"), F.lit(identity_error(rows, "steps", found)).alias("identity_error"))
