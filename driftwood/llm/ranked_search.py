"""Rank all documents for a set of items, with the index built over the items.

The items are few and the documents many, so the search runs in reverse: an inverted index
over the items' terms is broadcast, and every document's term counts stream through it. Each
task keeps a bounded heap of the best documents per item; the heaps are merged at the end.

The documents are read twice, without a shuffle: once for the number of documents, their
length and how many hold each term, then to score them.

The index takes at most 12 bytes for a byte of item text. Items are therefore taken in groups
of at most ``GROUP_BYTES`` of text, each with a search of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.heaps import Heaps, merge_heaps
from driftwood.llm.textblocks import span_hashes, text_blocks, words_of
from driftwood.session import read_table

BEST = 10
GROUP_BYTES = 4 << 20

#: Text of documents, and cells of the score table of documents and items, that are worked on at once.
BLOCK_BYTES = 1 << 20
CELLS = 1 << 20


class TermIndex:
    """The distinct terms of items, by hash, and for each the items that hold it."""

    def __init__(self, items: pa.RecordBatch):
        """``items`` has an id, as text, and a text; rows with the same id are one item."""
        numbers: dict[str | None, int] = {}
        row = np.array([numbers.setdefault(i, len(numbers)) for i in items.column(0).to_pylist()], np.int64)
        self.ids = list(numbers)
        pairs = [np.zeros(0, np.dtype([("term", np.uint64), ("item", np.int32)]))]
        texts = pa.record_batch([items.column(1), pa.array(row)], ["text", "row"])
        for block in text_blocks(iter([texts])):
            data, text, start, end = words_of(block)
            found = np.empty(len(text), pairs[0].dtype)
            found["term"], found["item"] = span_hashes(data, start, end), block.rows.column(1).to_numpy()[text]
            pairs.append(np.unique(found))
        held = np.unique(np.concatenate(pairs))
        self.terms, first = np.unique(held["term"], return_index=True)
        self.first, self.items = np.r_[first, len(held)].astype(np.int32), held["item"].copy()

    def counts(self, data: np.ndarray, text: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
        """``(text, term, count)`` for every term of the index in every text, by text."""
        if not len(self.terms) or not len(text):
            return (np.zeros(0, np.int64),) * 3
        hashes = span_hashes(data, start, end)
        term = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        met = self.terms[term] == hashes
        keys, n = np.unique(text[met] * len(self.terms) + term[met], return_counts=True)
        return keys // len(self.terms), keys % len(self.terms), n


class Scores:
    """What the score needs of the whole corpus: weights of the index's terms, and the mean length of a document."""

    def __init__(self, docs: int, words: int, holding: np.ndarray):
        self.docs, self.words = docs, words
        self.weight = np.array([math.floor(1000 * math.log((2 * docs + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)

    def parts(self, length: np.ndarray, term: np.ndarray, count: np.ndarray) -> np.ndarray:
        """What each term adds to the score of its document, of ``length`` terms."""
        norm = 10 + (90 * length * self.docs) // self.words
        return self.weight[term] * ((1_000_000_000 * count) // (1000 * count + 8 * norm))


def _corpus_counts(docs: DataFrame, shared) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and how many documents hold each term of the index."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: TermIndex = shared.value
        filled = total = 0
        holding = np.zeros(len(index.terms), np.int64)
        for block in text_blocks(batches, max_bytes=BLOCK_BYTES):
            data, text, start, end = words_of(block)
            filled, total = filled + len(np.unique(text)), total + len(text)
            holding += np.bincount(index.counts(data, text, start, end)[1], minlength=len(holding))
        term = np.r_[-2, -1, np.flatnonzero(holding)]
        yield pa.record_batch([pa.array(term), pa.array(np.r_[filled, total, holding[holding > 0]])], ["term", "n"])

    sums = docs.select("text").mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = {r["term"]: r["n"] for r in sums.collect()}
    holding = np.array([found.get(k, 0) for k in range(len(shared.value.terms))], np.int64)
    return found.get(-2, 0), found.get(-1, 0), holding


def _search(docs: DataFrame, items: pa.RecordBatch, size: int) -> DataFrame:
    """The heaps of every task for one group of items: ``(item, doc, score)``, the item as its place in the index."""
    context = docs.sparkSession.sparkContext
    index = TermIndex(items)
    shared = context.broadcast(index)
    scores = context.broadcast(Scores(*_corpus_counts(docs, shared)))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, scoring = shared.value, scores.value
        heaps = Heaps(len(index.ids), size, np.int64)
        held = np.diff(index.first)
        for block in text_blocks(batches, max_bytes=BLOCK_BYTES):
            data, text, start, end = words_of(block)
            ids = block.rows.column(1).to_numpy(zero_copy_only=False)
            length = np.bincount(text, minlength=len(ids))
            doc, term, count = index.counts(data, text, start, end)
            part = scoring.parts(length[doc], term, count)
            step = max(1, CELLS // max(1, len(index.ids)))
            for low in range(0, len(ids), step):
                a, b = np.searchsorted(doc, (low, low + step))
                fan = held[term[a:b]]
                # Every posting of every term: the n-th one of a term stands n places after its first.
                place = np.arange(fan.sum()) + np.repeat(index.first[term[a:b]] - np.r_[0, np.cumsum(fan)[:-1]], fan)
                cell = np.repeat((doc[a:b] - low) * len(index.ids), fan) + index.items[place]
                rows = min(step, len(ids) - low)
                # Sums of whole numbers below 2**53 are exact in double precision.
                table = np.bincount(cell, np.repeat(part[a:b], fan), rows * len(index.ids)).reshape(rows, -1)
                bar = np.maximum(heaps.root, 1)
                if rows > size:
                    bar = np.maximum(bar, np.partition(table, rows - size, axis=0)[rows - size])
                row, item = np.nonzero(table >= bar)
                heaps.add(item, table[row, item].astype(np.int64), ids[low + row])
        yield pa.record_batch([pa.array([index.ids[k] for k in heaps.key.tolist()], pa.string()), pa.array(heaps.id),
                               pa.array(heaps.score)], ["item_id", "doc_id", "score"])

    known = docs.where(F.col("doc_id").isNotNull()).select("text", F.col("doc_id").cast("long"))
    return known.mapInArrow(searched, "item_id string, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, size: int = BEST, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """The ``size`` best documents of ``docs(doc_id, text)`` for each of ``items(item_id, text)``.

    Terms are runs of ASCII letters, digits and characters beyond ASCII; only A-Z are lower-cased. A
    term weighs more the fewer documents hold it, and counts less the longer its document is and
    the more often it has already occurred there; the score is the sum over the item's distinct
    terms. Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal scores go by
    ascending ``doc_id``. Only scores above 0 are ranked, so items without terms have no rows.

    Null texts have no terms. Item rows with the same id are one item. Documents without an id
    count in the statistics but are not ranked. Terms are compared by 64-bit hashes.
    """
    groups = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // group_bytes) or 1
    kind = items.schema["item_id"].dataType
    found = None
    for k in range(groups):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == k)
        rows = part.select(F.col("item_id").cast("string"), "text").toArrow().combine_chunks().to_batches()
        empty = pa.record_batch([pa.array([], pa.string())] * 2, ["item_id", "text"])
        heaps = _search(docs, rows[0] if rows else empty, size)
        found = heaps if found is None else found.unionByName(heaps)
    return merge_heaps(found, "item_id", "doc_id", size).select(
        F.col("item_id").cast(kind), F.col("rank").cast("int"), "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that share most of their wording with each benchmark item."""
    return rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


#: The same ranking, over the tables ``documents`` and ``benchmark``.
BENCHMARK_NEIGHBOURS_SQL = r"""
WITH d AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents),
i AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                     '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
n AS (SELECT doc_id, COUNT(*) AS n FROM d GROUP BY 1),
c AS (SELECT COUNT(*) AS docs, CAST(SUM(n) AS BIGINT) AS words FROM n),
tf AS (SELECT doc_id, term, COUNT(*) AS tf FROM d GROUP BY 1, 2),
w AS (SELECT term, CAST(floor(1000 * ln((2 * docs + 2) / (2 * COUNT(*) + 1))) AS BIGINT) AS w
      FROM tf, c GROUP BY term, docs),
s AS (
  SELECT item_id, doc_id, CAST(SUM(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // words)))) AS BIGINT) AS score
  FROM i JOIN tf USING (term) JOIN w USING (term) JOIN n USING (doc_id), c GROUP BY 1, 2)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INT) AS rank, doc_id, score
FROM s WHERE score > 0
QUALIFY rank <= 10
"""
