"""Pack documents into training sequences of bounded length, in order and with little padding.

The token streams of the documents follow each other. Sequences are windows of that stream,
cut after documents, after sentences or, in long stretches without either, at regular
steps. Dynamic programming picks the cuts that minimise padding plus a penalty for each cut
inside a document or a sentence. The cheapest predecessor of a cut is the minimum over a
sliding window, which a monotone queue yields in constant time.

Every block of documents is packed by itself, so tasks need nothing from each other; only
the last sequence of a block is left short.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.textblocks import text_blocks
from driftwood.llm.tokens import encoder, tokenizer_path
from driftwood.session import read_table

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 1

#: What a cut costs, in tokens of padding: inside a document after a sentence, and inside a sentence.
SENTENCE_COST = 8
BROKEN_SENTENCE_COST = 64

PACK_BYTES = 8 << 20


def best_cuts(ends: list[int], costs: list[int], size: int) -> list[int]:
    """The ends of the windows of at most ``size`` tokens with the least padding and cost.

    ``ends`` are the allowed cuts, ascending and at most ``size`` apart, the last one being
    the end of the stream; ``costs`` are their penalties.
    """
    position, cost, before = [0, *ends], [0, *costs], [0] * (len(ends) + 1)
    # Padding of a window from i to j is size - (position[j] - position[i]).
    value = [0] * len(position)
    queue = deque([0])
    for j in range(1, len(position)):
        end = position[j]
        while position[queue[0]] < end - size:
            queue.popleft()
        i = queue[0]
        before[j] = i
        value[j] = total = value[i] + size + cost[j]
        while queue and value[queue[-1]] >= total:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(position) - 1
    while j:
        cuts.append(position[j])
        j = before[j]
    return cuts[::-1]


def allowed_cuts(ids: np.ndarray, doc_ends: np.ndarray, sentence_end: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the stream may be cut, and the cost of each place."""
    cost = np.full(len(ids) + 1, -1, np.int64)
    cost[1:][sentence_end[ids]] = SENTENCE_COST
    cost[doc_ends] = 0
    cost[0] = 0
    at = np.flatnonzero(cost >= 0)
    step = max(size // 8, 1)
    wide = np.flatnonzero(np.diff(at) > step)
    more = [np.arange(at[k] + step, at[k + 1], step) for k in wide]
    if more:
        cost[np.concatenate(more)] = BROKEN_SENTENCE_COST
        at = np.flatnonzero(cost >= 0)
    return at[1:], cost[at[1:]]


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_OF_TEXT) -> DataFrame:
    """The token ids of ``docs(doc_id, text)``, each document closed by ``end_id``, cut into pieces of sequences.

    Returns per piece ``doc_id``, ``start`` (ids of the document before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (place in the sequence) and ``ids``, the ids
    as little-endian unsigned 32-bit numbers. Null texts count as empty and give one piece.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = encoder(tokenizer)
        sentence_end = np.array([t.rstrip("\u2581").endswith((".", "!", "?", "\u010a", "\n", ".</w>", "!</w>", "?</w>"))
                                 for t in code.vocabulary] + [False] * (end_id + 1))
        sequence = TaskContext.get().partitionId() << 32
        for block in text_blocks(batches, max_bytes=PACK_BYTES):
            plain, offsets = code.encode(block)
            n = len(offsets) - 1
            doc_ends = offsets[1:] + np.arange(1, n + 1)
            ids = np.full(doc_ends[-1], end_id, "<u4")
            inside = np.ones(len(ids), bool)
            inside[doc_ends - 1] = False
            ids[inside] = plain
            ends, costs = allowed_cuts(ids, doc_ends, sentence_end, size)
            windows = np.array(best_cuts(ends.tolist(), costs.tolist(), size))
            last = np.union1d(windows, doc_ends)
            first = np.r_[0, last[:-1]]
            doc, window = np.searchsorted(doc_ends, first, "right"), np.searchsorted(windows, first, "right")
            doc_start, window_start = np.r_[0, doc_ends[:-1]], np.r_[0, windows[:-1]]
            pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(last), [
                None, pa.py_buffer(np.r_[0, last].astype(np.int64) * 4), pa.py_buffer(ids)]).cast(pa.binary())
            yield pa.record_batch([
                block.rows.column(0).take(pa.array(doc)), pa.array(first - doc_start[doc]), pa.array(last - first),
                pa.array((doc_ends - doc_start)[doc]), pa.array(sequence + window), pa.array(first - window_start[window]),
                pieces], ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            sequence += len(windows)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        packed, f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens; the ids of a piece are given by their checksum."""
    pieces = pack_documents(read_table(spark, root, "documents"), tokenizer or tokenizer_path("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
