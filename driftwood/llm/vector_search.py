"""Nearest vectors by a block matrix join.

Queries and vectors are laid out on a grid: each row of cells holds a part of the vectors, each
column a part of the queries, and a cell compares its two parts. A cell keeps its queries in
memory, the vectors stream past. Vectors are rounded to 8-bit codes; the product of two tiles of
codes gives all inner products of the tile up to an error whose bound follows from what rounding took
away. Only pairs that can still enter a query's heap are computed again, in double precision, from the
original vectors. Rounding loses no neighbour, so the result is exact.

Each query is compared with each vector: time grows with the product of their numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.heaps import Heaps, merge_heaps
from driftwood.llm.vectors import even_lengths, is_finite, matrix
from driftwood.session import read_table

NEIGHBOURS = 20

#: Numbers in the queries of a cell at most, and in the product of two tiles.
CELL_NUMBERS = 8 << 20
TILE_NUMBERS = 1 << 20

#: Vectors of a tile at most.
TILE_VECTORS = 1 << 13

#: Products of so many 8-bit codes add up exactly in single precision.
_EXACT = (1 << 24) // 127**2


class Codes:
    """Vectors as 8-bit codes times a scale, with the length of each and of what rounding took away."""

    def __init__(self, vectors: np.ndarray):
        self.scale = np.maximum(np.abs(vectors).max(axis=1, initial=0) / 127, np.finfo(np.float64).tiny)
        self.codes = np.rint(vectors / self.scale[:, None]).astype(np.int8)
        self.length = np.sqrt((vectors * vectors).sum(axis=1))
        rest = vectors - self.codes * self.scale[:, None]
        self.rest = np.sqrt((rest * rest).sum(axis=1))

    def products(self, other: Codes, rows: slice) -> tuple[np.ndarray, np.ndarray]:
        """Inner products of ``rows`` of these vectors with all others, and how far each may be off."""
        total = np.zeros((len(self.codes[rows]), len(other.codes)))
        for k in range(0, self.codes.shape[1], _EXACT):
            part = slice(k, k + _EXACT)
            total += self.codes[rows, part].astype(np.float32) @ other.codes[:, part].astype(np.float32).T
        total *= self.scale[rows, None]
        total *= other.scale
        # |xy - x'y'| <= |x - x'||y| + |x'||y - y'|, and |x'| <= |x| + |x - x'|; a little more for rounding.
        length, rest = self.length[rows], self.rest[rows]
        factors = np.stack([rest * (1 + 1e-9) + 1e-12 * length, (length + rest) * (1 + 1e-9)], axis=1)
        return total, factors @ np.stack([other.length, other.rest])


def _search_cell(ids: np.ndarray, queries: np.ndarray, parts: Iterator[tuple[np.ndarray, np.ndarray]],
                 size: int) -> list[tuple[slice, Heaps]]:
    """The ``size`` nearest to each query among the vectors that ``parts`` hand over with their ids.

    The queries of a tile have heaps of their own, since adding to heaps sorts all of their entries.
    """
    step, known = max(1, TILE_NUMBERS // TILE_VECTORS), Codes(queries)
    tiles = [(slice(low, low + step), Heaps(len(ids[low:low + step]), size, np.float64)) for low in range(0, len(ids), step)]
    for other_ids, others in parts:
        codes = Codes(others)
        for rows, heaps in tiles:
            product, error = known.products(codes, rows)
            product[ids[rows, None] == other_ids] = -np.inf
            bar = np.maximum(heaps.root, np.finfo(np.float64).min)
            if len(others) > size and np.isneginf(heaps.root).any():
                bar = np.maximum(bar, np.partition(product - error, -size, axis=1)[:, -size])
            product += error
            row, col = np.divmod(np.flatnonzero(product >= bar[:, None]), len(others))
            heaps.add(row, (queries[rows][row] * others[col]).sum(axis=1), other_ids[col])
    return tiles


def nearest(vectors: DataFrame, queries: DataFrame, size: int = NEIGHBOURS) -> DataFrame:
    """The ``size`` rows of ``vectors(vec_id, embedding)`` with the largest inner product for each of ``queries``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product in double
    precision; equal scores go by ascending ``vec_id``. Rows with the id of the query are left
    out. Null and zero vectors, those with null or non-finite entries and rows without an id take
    no part. Shorter vectors count as followed by zeros. A query without partners has no row;
    queries with the same id share one ranking.
    """
    def usable(df: DataFrame, asked: bool) -> DataFrame:
        sound = F.col("vec_id").isNotNull() & is_finite("embedding") & F.exists("embedding", lambda c: c != 0)
        return df.where(sound).select(F.lit(asked).alias("asked"), F.col("vec_id").cast("long"), "embedding")

    both, width, asked = even_lengths(usable(queries, True).unionByName(usable(vectors, False)), "embedding", "asked")
    columns = max(1, -(-asked * width // CELL_NUMBERS))
    spark = vectors.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = -(-tasks // columns)

    def part(n: int) -> F.Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    cells = F.when(F.col("asked"), F.transform(F.sequence(F.lit(0), F.lit(rows - 1)), lambda k: k * columns + part(columns))) \
        .otherwise(F.transform(F.sequence(F.lit(0), F.lit(columns - 1)), lambda k: part(rows) * columns + k))
    dealt = both.select("*", F.explode(cells).alias("cell")).repartitionById(rows * columns, "cell").drop("cell")

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One cell: its queries come first."""
        asked, rest = [], []
        for batch in batches:
            n = batch.column(0).true_count
            if n:
                asked.append((batch.column(1)[:n].to_numpy(), matrix(batch.column(2)[:n], np.float64)))
            if n < len(batch):
                rest = [batch.slice(n)]
                break
        if not asked or not rest:
            return
        ids, known = (np.concatenate(x) for x in zip(*asked))
        parts = (b.slice(k, TILE_VECTORS) for b in chain(rest, batches) for k in range(0, len(b), TILE_VECTORS))
        others = ((b.column(1).to_numpy(), matrix(b.column(2), np.float64)) for b in parts)
        for rows, found in _search_cell(ids, known, others, size):
            yield pa.record_batch([pa.array(ids[rows][found.key]), pa.array(found.id), pa.array(found.score)], ["query_id", "vec_id", "score"])

    found = dealt.sortWithinPartitions(F.desc("asked")).mapInArrow(searched, "query_id long, vec_id long, score double")
    return merge_heaps(found, "query_id", "vec_id", size).select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The twenty nearest vectors to every twentieth one, by inner product."""
    vectors = read_table(spark, root, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
