"""Bounded heaps of many keys at once, filled by numpy and merged by Spark."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class Heaps:
    """The ``size`` best ``(score, id)`` of each of ``n`` keys; of equal scores the smaller id is better."""

    def __init__(self, n: int, size: int, dtype: type):
        self.size = size
        self.key, self.score, self.id = np.zeros(0, np.int64), np.zeros(0, dtype), np.zeros(0, np.int64)
        #: The score that another entry of a key has to reach: its worst one, once its heap is full.
        self.root = np.full(n, -np.inf)

    def add(self, key: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Offer entries; each heap keeps its best."""
        if not len(key):
            return
        key, score, ids = np.r_[self.key, key], np.r_[self.score, score], np.r_[self.id, ids]
        order = np.lexsort((ids, -score, key))
        key = key[order]
        place = np.arange(len(key)) - np.searchsorted(key, key)
        kept = place < self.size
        self.key, self.score, self.id = key[kept], score[order][kept], ids[order][kept]
        full = place[kept] == self.size - 1
        self.root[self.key[full]] = self.score[full]


def merge_heaps(entries: DataFrame, key: str, entry_id: str, size: int) -> DataFrame:
    """The ``size`` best entries of each ``key`` over the heaps of all tasks, with their ``rank`` from 1.

    ``entries`` has a ``score``; a task hands over ``size`` entries of a key at most.
    """
    best = Window.partitionBy(key).orderBy(F.col("score").desc(), F.col(entry_id))
    return entries.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size)
