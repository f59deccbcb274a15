"""Find and remove benchmark passages in training documents.

Benchmark texts and documents are cut into words, lower-cased, without punctuation. Every
window of consecutive benchmark words goes into a hash set that is broadcast; each task
hashes all windows of its documents, looks them up, and verifies every hit word by word.

A word takes 20 bytes in the set and at least 2 in the text, so the set is at most 11 times as large as the
text it is built from. Blocks of the benchmark have at most ``block_bytes`` of text, which bounds a broadcast to
88 MB; a larger benchmark is handled by further passes over the documents, each adding the hits of one block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.columns import set_aside
from driftwood.llm.textblocks import runs, span_hashes, text_blocks, window_hashes, words_of
from driftwood.session import cut_lineage, read_table

WINDOW_WORDS = 10
BLOCK_BYTES = 8 << 20

#: Documents that consist of benchmark words to at least this share are dropped whole.
DROP_FROM = 0.5

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

RUNS = "array<struct<first:long,last:long,start:long,end:long>>"


class WindowSet:
    """Windows of benchmark texts by length: sorted hashes, with the words and the item of each."""

    def __init__(self, items: pa.RecordBatch, length: int):
        self.ids = items.column(0).cast(pa.string()).to_pylist()
        found: dict[int, list[tuple]] = {}
        for block in text_blocks(iter([items.append_column("_row", pa.array(range(len(items))))]), max_bytes=1 << 40):
            data, doc, start, end = words_of(block)
            self.text = data.tobytes()
            hashes = span_hashes(data, start, end)
            count = np.bincount(doc, minlength=len(items))
            for size in np.unique(np.minimum(count[count > 0], length)):
                fits = (count == size) if size < length else (count >= length)
                keys = window_hashes(hashes, int(size))
                at = np.flatnonzero((doc[:len(keys)] == doc[size - 1:]) & fits[doc[:len(keys)]])
                order = np.argsort(keys[at], kind="stable")
                at = at[order]
                found[int(size)] = keys[at], doc[at].astype(np.int32), start[at].astype(np.int32), end[at + size - 1].astype(np.int32)
        self.windows = found

    def hits(self, data: np.ndarray, doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``(first word, words, item)`` of every window of the documents that the set holds."""
        raw, hashes = data.tobytes(), span_hashes(data, start, end)
        for size, (known, items, low, high) in self.windows.items():
            keys = window_hashes(hashes, size)
            at = np.flatnonzero(doc[:len(keys)] == doc[size - 1:]) if len(keys) else np.zeros(0, np.int64)
            first = np.searchsorted(known, keys[at])
            met = known[np.minimum(first, len(known) - 1)] == keys[at]
            for i, k in zip(at[met].tolist(), first[met].tolist()):
                words, key = _WORD.findall(raw, start[i], end[i + size - 1]), known[k]
                while k < len(known) and known[k] == key:
                    if _WORD.findall(self.text, low[k], high[k]) == words:
                        yield i, size, int(items[k])
                    k += 1


def mark_benchmark(docs: DataFrame, benchmark: DataFrame, length: int = WINDOW_WORDS,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs``, with all their columns, and what they share with ``benchmark(item_id, text)``.

    Adds ``_words`` (number of words), ``_runs`` (maximal runs of hit words, as word
    numbers ``first`` to ``last`` and byte offsets ``start`` to ``end``, ends exclusive) and
    ``_items`` (ids, as text, of the items with a window in the document). An item of fewer
    words than ``length`` is one window; one without words has none. Null texts have no
    words. Items without an id mark words but are not listed. Columns of these names are replaced.
    """
    spark, docs = docs.sparkSession, docs.drop("_words", "_runs", "_items")
    out = docs.select("*", F.lit(0).cast("long").alias("_words"), F.array().cast(RUNS).alias("_runs"),
                      F.array().cast("array<string>").alias("_items"))
    schema = out.schema
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // block_bytes) or 1
    own = len(docs.columns)

    def search(shared) -> object:
        def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known: WindowSet = shared.value
            for block in text_blocks(batches):
                data, doc, start, end = words_of(block)
                n = len(block.offsets) - 1
                edge, items = np.zeros(len(doc) + 1, np.int64), {}
                for i, words, item in known.hits(data, doc, start, end):
                    edge[i] += 1
                    edge[i + words] -= 1
                    if known.ids[item] is not None:
                        items.setdefault(int(doc[i]), set()).add(known.ids[item])
                    items.setdefault(int(doc[i]), set())
                inside, first_word = np.cumsum(edge[:-1]) > 0, np.searchsorted(doc, np.arange(n + 1))
                spans, names = block.rows.column(own + 1).to_pylist(), block.rows.column(own + 2).to_pylist()
                for d, new in items.items():
                    a, b = first_word[d], first_word[d + 1]
                    hit, base = inside[a:b].copy(), block.offsets[d]
                    for r in spans[d]:
                        hit[r["first"]:r["last"]] = True
                    low, high = runs(hit, np.array([0, b - a]))
                    spans[d] = [dict(first=f, last=e, start=start[a + f] - base, end=end[a + e - 1] - base)
                                for f, e in zip(low.tolist(), high.tolist())]
                    names[d] = sorted(new.union(names[d]))
                kinds = [block.rows.schema.field(own + k).type for k in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [*block.rows.columns[:own], pa.array(np.diff(first_word)), pa.array(spans, kinds[0]),
                     pa.array(names, kinds[1])], block.rows.schema.names)
        return marked

    for k in range(passes):
        part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k
        items = benchmark.where(part).select("item_id", "text").toArrow().combine_chunks().to_batches()
        rows = items[0] if items else pa.record_batch([pa.array([], pa.string())] * 2, ["item_id", "text"])
        out = out.mapInArrow(search(spark.sparkContext.broadcast(WindowSet(rows, length))), schema)
        if k + 1 < passes:
            out = cut_lineage(out)
    return out


def hit_words():
    """The number of words in ``_runs``."""
    return F.aggregate("_runs", F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"])


def remove_benchmark(docs: DataFrame, benchmark: DataFrame, length: int = WINDOW_WORDS,
                     drop_from: float = DROP_FROM) -> DataFrame:
    """``docs`` without benchmark passages: hit words are cut out, mostly hit documents dropped.

    Other columns stay as they are. A run of hit words goes with the punctuation inside it.
    """
    docs, as_given = set_aside(docs, "text")
    marked = mark_benchmark(docs, benchmark, length)
    kept = marked.where((F.size("_runs") == 0) | (hit_words() < drop_from * F.col("_words")))
    raw = F.encode("text", "utf-8")
    cut = F.aggregate(
        "_runs", F.struct(F.lit(0).cast("long").alias("at"), F.lit(b"").alias("kept")),
        lambda done, r: F.struct(r["end"].alias("at"), F.concat(done["kept"], F.substring(
            raw, (done["at"] + 1).cast("int"), (r["start"] - done["at"]).cast("int"))).alias("kept")),
        lambda done: F.concat(done["kept"], F.substring(raw, (done["at"] + 1).cast("int"), F.octet_length("text"))))
    text = F.when(F.size("_runs") > 0, F.decode(cut, "utf-8")).otherwise(F.col("text"))
    return kept.withColumn("text", text).select(*as_given)


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in the benchmark, in windows of ten words.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside an occurring window),
    ``n_items`` (items with occurring windows), ``items_sha256`` (digest of their ids,
    sorted as text and joined by commas) and ``contaminated``.
    """
    marked = mark_benchmark(read_table(spark, root, "documents").select("doc_id", "text"),
                            read_table(spark, root, "benchmark"))
    return marked.select("doc_id", F.col("_words").alias("n_words"), hit_words().alias("n_hit"),
                         F.size("_items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("_items", ","), 256).alias("items_sha256"),
                         (F.size("_runs") > 0).alias("contaminated"))
