"""Arrow text columns as numpy byte arrays, words and rolling hashes.

A block is a run of rows whose texts lie one after the other in a single byte array, so
that features of thousands of documents are computed by a few array operations. Blocks are
bounded in bytes (a single longer text makes a block of its own), which bounds the memory
of a task whatever the batch or partition holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)

#: Space and the control characters tab to carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, *range(9, 14)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Words are made of ASCII letters and digits and of all characters beyond ASCII.
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


class Block(NamedTuple):
    """Rows of a batch, their bytes and the n + 1 offsets of their texts in them."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray


def in_training(doc_id: str = "doc_id") -> Column:
    """True for three quarters of the ids, chosen by checksum; models learn from these alone."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 != 2, F.lit(False))


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut Arrow batches into blocks of at most ``max_bytes`` of text; null texts count as empty."""
    for batch in batches:
        texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)), "").cast(pa.large_string())
        _, ends, data = texts.buffers()
        n = len(texts)
        if not n:
            continue
        offsets = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + n + 1]
        raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        first = 0
        while first < n:
            last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
            last = min(n, max(last, first + 1))
            yield Block(batch.slice(first, last - first), raw[offsets[first]:offsets[last]],
                        offsets[first:last + 1] - offsets[first])
            first = last


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes; a run never crosses from one text to the next."""
    n = len(inside)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | cut[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | cut[1:-1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def words_of(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes with A-Z in lower case, and the text and byte span of every word."""
    data = _LOWER[block.data]
    start, end = runs(_IN_WORD[data], block.offsets)
    return data, np.searchsorted(block.offsets, start, "right") - 1, start, end


def lines(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(document, start, end)`` of every line; a text of k line feeds has k + 1 lines."""
    feeds = np.flatnonzero(block.data == 10)
    starts = np.concatenate([block.offsets[:-1], feeds + 1])
    ends = np.concatenate([feeds, block.offsets[1:]])
    owner = np.searchsorted(block.offsets, feeds, "right") - 1
    n = len(block.offsets) - 1
    by_start = np.lexsort((starts, np.concatenate([np.arange(n), owner])))
    by_end = np.lexsort((ends, np.concatenate([owner, np.arange(n)])))
    return np.concatenate([np.arange(n), owner])[by_start], starts[by_start], ends[by_end]


_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the rolling-hash base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 1 << 16)
        tables = []
        for base in (_BASE, _BASE_INVERSE):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers = tuple(tables)
    return _powers[0][:n], _powers[1][:n]


def text_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any span follows."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers(len(data) + 1)[0][:-1], out=total[1:])
    return total


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, the same wherever the bytes stand."""
    total, down = text_sums(data), powers(len(data) + 1)[1]
    return mixed((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive word hashes, in order."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * np.uint64(_BASE) + words[k:k + n]
    return mixed(total)
