"""Remove passages that repeat an earlier document, with a family of sorted suffix arrays.

A passage repeats if a string of ``LENGTH`` bytes of it also stands in a document with a
smaller id. Documents are gathered in blocks. Each block contributes a sparse suffix array:
of the windows of ``LENGTH`` bytes, consecutive ones that share their smallest k-gram (by
hash) are one entry, a suffix that starts at that k-gram with what all these windows cover.
Where two documents share a passage they have the same entries inside it, so about one
position in fourteen is enough to find every match.

Entries are ordered by hash instead of alphabetically, which still puts equal ones side by
side and deals them evenly to shards. In each shard the arrays of the blocks join a family
of levels: a new array merges with levels of its size, so levels grow geometrically and
copies collapse on the way. Then every array is scanned against the merged levels. An entry
that an earlier document has too is repeated as a whole. If others share only its k-gram, as
at the ends of a passage, its single windows are compared in a second round of the same kind.

Texts are stored once, compressed, in buckets by block. Later rounds join the answers to
them without moving the texts again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.textblocks import mixed, powers, runs, text_blocks, text_sums
from driftwood.session import cut_lineage, read_table, scratch_dir

LENGTH = 50
GRAM = 24

BLOCK_BYTES = 4 << 20
#: Bytes of text whose entries one shard receives, on average.
SHARD_BYTES = 24 << 20
#: Low bits of an entry's key that tell entries with the same k-gram apart.
_OWN_BITS = np.uint64(30)

_REPEATED, _UNCLEAR = 1, 2
_NO_ID = np.iinfo(np.int64).max


class Entries(NamedTuple):
    """Sorted keys with a checksum and the smallest document id of each."""

    key: np.ndarray
    check: np.ndarray
    doc: np.ndarray

    def packed(self) -> bytes:
        planes = [np.ascontiguousarray(c.view(np.uint8).reshape(len(c), -1).T).tobytes() for c in self]
        return zstandard.compress(len(self.key).to_bytes(8, "little") + b"".join(planes), 1)

    @classmethod
    def unpacked(cls, raw: bytes) -> Entries:
        data = np.frombuffer(zstandard.decompress(raw), np.uint8)
        n, at, out = int(data[:8].view(np.int64)[0]), 8, []
        for kind in (np.uint64, np.uint32, np.int64):
            width = np.dtype(kind).itemsize
            out.append(np.ascontiguousarray(data[at:at + n * width].reshape(width, n).T).view(kind).ravel())
            at += n * width
        return cls(*out)


def distinct_entries(key: np.ndarray, check: np.ndarray, doc: np.ndarray) -> tuple[Entries, np.ndarray]:
    """One entry per key and checksum with its smallest document, and each row's place among them."""
    order = np.lexsort((check, key))
    key, check = key[order], check[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (check[1:] != check[:-1])
    first = np.flatnonzero(new)
    place = np.empty(len(key), np.int64)
    place[order] = np.cumsum(new) - 1
    least = np.minimum.reduceat(doc[order], first) if len(first) else doc[:0]
    return Entries(key[first], check[first], least), place


class Levels:
    """Sorted arrays of geometrically growing size; adding one merges those it has caught up with."""

    def __init__(self) -> None:
        self.levels: list[Entries] = []

    def add(self, new: Entries) -> None:
        while self.levels and len(self.levels[-1].key) <= 2 * len(new.key):
            new = self._merged(self.levels.pop(), new)
        self.levels.append(new)

    def compact(self) -> Entries:
        while len(self.levels) > 1:
            self.levels.append(self._merged(self.levels.pop(), self.levels.pop()))
        return self.levels[0]

    @staticmethod
    def _merged(a: Entries, b: Entries) -> Entries:
        key, check, doc = (np.concatenate(x) for x in zip(a, b))
        order = np.argsort(key, kind="stable")
        key, check, doc = key[order], check[order], doc[order]
        close = np.flatnonzero(key[1:] == key[:-1])
        if (check[close] != check[close + 1]).any():
            return distinct_entries(key, check, doc)[0]
        first = np.ones(len(key), bool)
        first[close + 1] = False
        first = np.flatnonzero(first)
        return Entries(key[first], check[first], np.minimum.reduceat(doc, first) if len(first) else doc)


def scan(level: Entries, array: Entries, grams: bool) -> np.ndarray:
    """What the level says of each entry: repeated from an earlier document, or unclear.

    With ``grams``, an entry that is not repeated itself is unclear if another one shares its k-gram.
    """
    at = np.searchsorted(level.key, array.key)
    while (off := level.check[at] != array.check).any():
        at[off] += 1
    out = np.where(level.doc[at] < array.doc, _REPEATED, 0).astype(np.uint8)
    if grams:
        gram = level.key >> _OWN_BITS
        shared = np.zeros(len(gram) + 1, bool)
        shared[1:-1] = gram[1:] == gram[:-1]
        shared = shared[1:] | shared[:-1]
        out[(out == 0) & shared[at]] = _UNCLEAR
    return out


class Suffixes:
    """The entries of a block: windows ``first`` to ``last`` share a smallest k-gram."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, ids: np.ndarray):
        self.data, self.offsets, self.total = data, offsets, text_sums(data)
        self.down = powers(len(data) + 1)[1]
        n = len(data) - LENGTH + 1
        if n <= 0:
            self.first = self.last = np.zeros(0, np.int64)
            gram = np.zeros(0, np.uint64)
        else:
            grams = mixed((self.total[GRAM:] - self.total[:-GRAM]) * self.down[:len(data) - GRAM + 1])
            # The place in the low half breaks ties to the left and tells where the minimum stands.
            least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
            span, width = 1, LENGTH - GRAM + 1
            while 2 * span <= width:
                least = np.minimum(least[:-span], least[span:])
                span *= 2
            if span < width:
                least = np.minimum(least[:span - width], least[width - span:])
            at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
            crossing = np.zeros(len(data) + 1, np.int64)
            np.add.at(crossing, np.maximum(offsets[1:-1] - LENGTH + 1, 0), 1)
            np.add.at(crossing, offsets[1:-1], -1)
            inside = np.cumsum(crossing[:n]) == 0
            change = np.ones(n + 1, bool)
            change[1:-1] = (at[1:] != at[:-1]) | (inside[1:] != inside[:-1])
            self.first, self.last = np.flatnonzero(change[:-1] & inside), np.flatnonzero(change[1:] & inside)
            gram = grams[at[self.first]]
        self.doc = ids[np.searchsorted(offsets, self.first, "right") - 1]
        whole = self.hashes(self.first, self.last + LENGTH)
        self.shard = gram & np.uint64(0xFFFFFF)
        self.key = (gram >> _OWN_BITS << _OWN_BITS) | (whole >> np.uint64(34))
        self.check = whole.astype(np.uint32)

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.total[end] - self.total[start]) * self.down[start] + (end - start).astype(np.uint64))

    def windows(self, chosen: np.ndarray) -> np.ndarray:
        """Starts of all windows of the chosen entries."""
        low, size = self.first[chosen], (self.last - self.first)[chosen] + 1
        at = np.cumsum(size) - size
        return np.arange(size.sum()) + np.repeat(low - at, size)


class _Round:
    """One exchange of a block with the shards: what it sends, and how it reads the answers."""

    def __init__(self, key: np.ndarray, check: np.ndarray, shard: np.ndarray, doc: np.ndarray, shards: int):
        # The shard leads the order, so that each shard's entries are one slice.
        shard = (shard % np.uint64(shards)).astype(np.int64)
        self.doc, self.entries, self.place = doc, [], np.empty(len(key), np.int64)
        order = np.argsort(shard, kind="stable")
        edges = np.searchsorted(shard[order], np.arange(shards + 1))
        done = 0
        for s in np.flatnonzero(np.diff(edges)):
            rows = order[edges[s]:edges[s + 1]]
            found, place = distinct_entries(key[rows], check[rows], doc[rows])
            self.entries.append((int(s), done, found))
            self.place[rows] = done + place
            done += len(found.key)
        self.size = done

    def answers(self, replies: list[dict]) -> np.ndarray:
        """For each row: repeated from an earlier document (in this block or another), or unclear."""
        flags, least = np.zeros(self.size, np.uint8), np.zeros(self.size, np.int64)
        by_shard = {r["shard"]: r["flags"] for r in replies}
        for s, first, found in self.entries:
            flags[first:first + len(found.key)] = np.frombuffer(zstandard.decompress(by_shard[s]), np.uint8)
            least[first:first + len(found.key)] = found.doc
        return np.where(self.doc > least[self.place], _REPEATED, flags[self.place])


def _store_blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    """Compressed texts in a table bucketed by block, and the number of bytes they have."""
    spark = docs.sparkSession

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for block in text_blocks(batches, max_bytes=BLOCK_BYTES):
            yield pa.record_batch([
                pa.array([number]), pa.array([block.rows.column(0).to_pylist()], pa.list_(pa.int64())),
                pa.array([block.offsets.tolist()], pa.list_(pa.int64())),
                pa.array([zstandard.compress(block.data, 3)], pa.binary())], ["block", "ids", "offsets", "data"])
            number += 1

    blocks = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        gathered, "block long, ids array<long>, offsets array<long>, data binary")
    buckets = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    name = f"text_blocks_{uuid.uuid4().hex[:12]}"
    (blocks.write.format("parquet").option("path", scratch_dir(spark, "text-blocks") + "/table")
     .option("compression", "none").bucketBy(buckets, "block").sortBy("block").saveAsTable(name))
    stored = spark.table(name)
    return stored, stored.agg(F.sum(F.element_at("offsets", -1))).first()[0] or 0


def _suffixes(row: dict) -> Suffixes:
    ids = np.array([_NO_ID if i is None else i for i in row["ids"]], np.int64)
    return Suffixes(np.frombuffer(zstandard.decompress(row["data"]), np.uint8), np.array(row["offsets"]), ids)


def _by_suffix(suffixes: Suffixes, shards: int) -> _Round:
    return _Round(suffixes.key, suffixes.check, suffixes.shard, suffixes.doc, shards)


def _by_window(suffixes: Suffixes, unclear: np.ndarray, shards: int) -> tuple[np.ndarray, _Round]:
    start = suffixes.windows(unclear)
    key = suffixes.hashes(start, start + LENGTH)
    doc = np.repeat(suffixes.doc[unclear], (suffixes.last - suffixes.first)[unclear] + 1)
    # Over very many windows 64 bits are not enough; a second hash, of the first half, makes chance matches rare.
    check = suffixes.hashes(start, start + LENGTH // 2).astype(np.uint32)
    return start, _Round(key, check, key & np.uint64(0xFFFFFF), doc, shards)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(len(batch)):
            yield batch.slice(k, 1).to_pylist()[0]


def _exchange(blocks: DataFrame, send: Callable[[dict], _Round], shards: int, grams: bool) -> DataFrame:
    """Send each block's entries to the shards; ``(block, replies)`` with the shards' answers."""

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            entries = send(row).entries
            yield pa.record_batch([pa.array([row["block"]] * len(entries), pa.int64()),
                                   pa.array([s for s, _, _ in entries], pa.int32()),
                                   pa.array([e.packed() for _, _, e in entries], pa.binary())], ["block", "shard", "entries"])

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def answer(shard: int, arrays: list[tuple[int, bytes]]) -> pa.RecordBatch:
            family = Levels()
            for _, raw in arrays:
                family.add(Entries.unpacked(raw))
            level = family.compact()
            flags = [zstandard.compress(scan(level, Entries.unpacked(raw), grams).tobytes(), 1) for _, raw in arrays]
            return pa.record_batch([pa.array([b for b, _ in arrays], pa.int64()), pa.array([shard] * len(arrays), pa.int32()),
                                    pa.array(flags, pa.binary())], ["block", "shard", "flags"])

        current, arrays = None, []
        for batch in batches:
            for block, shard, raw in zip(*(c.to_pylist() for c in batch.columns)):
                if shard != current and arrays:
                    yield answer(current, arrays)
                    arrays = []
                current = shard
                arrays.append((block, raw))
        if arrays:
            yield answer(current, arrays)

    dealt = (blocks.mapInArrow(sent, "block long, shard int, entries binary")
             .repartition(shards, "shard").sortWithinPartitions("shard"))
    replies = dealt.mapInArrow(answered, "block long, shard int, flags binary")
    return cut_lineage(replies.groupBy("block").agg(F.collect_list(F.struct("shard", "flags")).alias("replies")))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` without what repeats documents with smaller ids.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (removed runs of UTF-8 bytes, ends exclusive)
    and ``kept`` (the remaining bytes). Ids are whole numbers. A document never repeats
    itself or another with the same id; one without an id counts as later than all others.
    Null texts count as empty.
    """
    blocks, size = _store_blocks(docs)
    shards = max(1, size // SHARD_BYTES)
    first = _exchange(blocks, lambda row: _by_suffix(_suffixes(row), shards), shards, True)

    def windows(row: dict) -> _Round:
        suffixes = _suffixes(row)
        flags = _by_suffix(suffixes, shards).answers(row["replies"] or [])
        return _by_window(suffixes, np.flatnonzero(flags == _UNCLEAR), shards)[1]

    known = blocks.join(first, "block", "left")
    second = _exchange(known, windows, shards, False)

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            suffixes = _suffixes(row)
            data, offsets = suffixes.data, suffixes.offsets
            flags = _by_suffix(suffixes, shards).answers(row["replies"] or [])
            start, single = _by_window(suffixes, np.flatnonzero(flags == _UNCLEAR), shards)
            start = start[single.answers(row["more"] or []) == _REPEATED]
            whole = flags == _REPEATED
            edge = np.zeros(len(data) + 1, np.int64)
            np.add.at(edge, np.r_[suffixes.first[whole], start], 1)
            np.add.at(edge, np.r_[suffixes.last[whole], start] + LENGTH, -1)
            gone = np.cumsum(edge[:-1]) > 0
            low, high = runs(gone, offsets)
            at = np.searchsorted(low, offsets)
            base = offsets[np.searchsorted(offsets, low, "right") - 1]
            spans = pa.ListArray.from_arrays(at.astype(np.int32), pa.StructArray.from_arrays(
                [pa.array(low - base), pa.array(high - base)], ["start", "end"]))
            left = np.r_[0, np.cumsum(~gone)][offsets]
            kept = pa.BinaryArray.from_buffers(pa.binary(), len(offsets) - 1, [
                None, pa.py_buffer(left.astype(np.int32)), pa.py_buffer(data[~gone])])
            yield pa.record_batch([pa.array(row["ids"], pa.int64()), pa.array(np.diff(offsets)), spans, kept],
                                  ["doc_id", "n_bytes", "spans", "kept"])

    answered = known.join(second.withColumnRenamed("replies", "more"), "block", "left")
    return answered.mapInArrow(cleaned, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")


def unrepeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier document has.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the digest of the remaining bytes.
    """
    left = remove_repeats(read_table(spark, root, "documents"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
