"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A document's fingerprint has 64 bits; each is the majority of that bit over the hashes of
the document's word shingles. Fingerprints are cut into segments. If two differ in at most
``distance`` bits, then in some segment they differ in few: every fingerprint therefore
looks up, for each segment, the small Hamming ball around its own value in the table of
segment values, and the complete distance of what it meets is verified.

Only distinct fingerprints take part, so exact copies cost one row each. A segment value
shared by very many fingerprints is dealt out as a grid of blocks to many tasks. Each block
reports a spanning forest of its links, not all pairs; this loses no connection.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.columns import set_aside
from driftwood.llm.components import connected_components
from driftwood.llm.textblocks import text_blocks
from driftwood.session import cut_lineage, read_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

#: Fingerprints with one segment value that a task compares at most on either side.
BLOCK_ROWS = 8192

#: Bytes of text whose shingles are hashed at once; their hashes take some fifty times as much memory.
TEXT_BYTES = 1 << 20

#: Fingerprints from which larger balls cost less than chance meetings.
MANY = 100_000_000


def fingerprint(texts: list[bytes], words_each: int = SHINGLE_WORDS) -> np.ndarray:
    """The 64-bit fingerprints of UTF-8 texts; a text without words has 0."""
    digest, hashes, count = xxhash.xxh64_intdigest, [], []
    for text in texts:
        words = text.lower().split()
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        if len(words) > words_each:
            starts = np.concatenate([[0], ends[:-words_each] + 1]).tolist()
            hashes += [digest(joined[a:b], SEED) for a, b in zip(starts, ends[words_each - 1:].tolist())]
            count.append(len(starts))
        elif words:
            hashes.append(digest(joined, SEED))
            count.append(1)
        else:
            count.append(0)
    out, count = np.zeros(len(texts), np.uint64), np.array(count, np.int64)
    filled = np.flatnonzero(count)
    if len(filled):
        flags = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        first = np.cumsum(count[filled]) - count[filled]
        ones = np.add.reduceat(flags, first, axis=0, dtype=np.int32)
        majority = (2 * ones > count[filled, None]).astype(np.uint8)
        out[filled] = np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel()
    return out


def add_fingerprint(docs: DataFrame, words_each: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` of every document; the fingerprint is a signed 64-bit number."""

    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, max_bytes=TEXT_BYTES):
            raw = block.data.tobytes()
            marks = fingerprint([raw[a:b] for a, b in zip(block.offsets[:-1], block.offsets[1:])], words_each)
            yield pa.record_batch([block.rows.column(0), pa.array(marks.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(computed, f"doc_id {kind}, fingerprint long")


def segments(distance: int, parts: int) -> list[tuple[int, int, int]]:
    """``(first bit, bits, radius)`` of each segment.

    With ``distance = parts * q + r``, the first ``r + 1`` segments need radius q and the
    others q - 1: if all of them were further apart, the sum would exceed ``distance``.
    """
    q, r = divmod(distance, parts)
    edges = [64 * k // parts for k in range(parts + 1)]
    return [(a, b - a, q if k <= r else q - 1) for k, (a, b) in enumerate(zip(edges, edges[1:])) if k <= r or q > 0]


def _value(first: int, bits: int) -> Column:
    return F.shiftrightunsigned("fingerprint", first).bitwiseAND(F.lit((1 << bits) - 1))


def _ball(number: int, first: int, bits: int, radius: int) -> Column:
    """Lookup keys of a fingerprint in one segment: values up to ``radius`` bits from its own.

    Of two values, only the larger looks up the other.
    """
    own = _value(first, bits)
    flips = [sum(1 << b for b in chosen) for r in range(radius + 1) for chosen in combinations(range(bits), r)]
    near = F.transform(F.lit(flips).cast("array<long>"), lambda mask: mask.bitwiseXOR(own))
    return F.transform(F.filter(near, lambda value: value <= own),
                       lambda value: F.struct((F.lit(number << 40) + value).alias("key"), F.lit(True).alias("probe")))


def _forest(table: np.ndarray, probes: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is within ``distance`` across two sets, each node reached once."""
    while len(table) and len(probes):
        edge, table = table[:1], table[1:]
        while len(edge) and len(probes):
            reached = []
            for node in edge:
                close = np.bitwise_count(probes ^ node) <= distance
                if close.any():
                    reached.append(probes[close])
                    yield np.full(len(reached[-1]), node), reached[-1]
                    probes = probes[~close]
            edge = []
            for node in np.concatenate(reached) if reached else ():
                close = np.bitwise_count(table ^ node) <= distance
                if close.any():
                    edge.append(table[close])
                    yield np.full(len(edge[-1]), node), edge[-1]
                    table = table[~close]
            edge = np.concatenate(edge) if edge else []


def _meet(key: np.ndarray, probe: np.ndarray, mark: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links among rows sorted by key, then table entries before probes."""
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    last = np.r_[first[1:], len(key)]
    total = np.r_[0, np.cumsum(probe)]
    probes = total[last] - total[first]
    entries = last - first - probes
    pairs = probes * entries
    few = np.flatnonzero((pairs > 0) & (pairs <= 64))
    if len(few):
        each = pairs[few]
        k = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        of = np.repeat(few, each)
        a, b = mark[first[of] + k // probes[of]], mark[first[of] + entries[of] + k % probes[of]]
        close = (np.bitwise_count(a ^ b) <= distance) & (a != b)
        yield a[close], b[close]
    for g in np.flatnonzero(pairs > 64):
        middle = first[g] + entries[g]
        yield from _forest(mark[first[g]:middle], mark[middle:last[g]], distance)


def link_fingerprints(distinct: DataFrame, distance: int = MAX_DISTANCE, parts: int | None = None,
                      block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect all of ``distinct(fingerprint)`` within ``distance`` bits.

    ``parts`` is the number of segments: fewer parts mean larger balls but rarer chance
    meetings. Unless given it is 3 up to ``MANY`` fingerprints, and 2 beyond.
    """
    parts = parts or (3 if distinct.count() <= MANY else 2)
    cuts = segments(distance, parts)
    keys = [F.lit(s << 40) + _value(first, bits) for s, (first, bits, _) in enumerate(cuts)]
    entries = F.array(*[F.struct(key.alias("key"), F.lit(False).alias("probe")) for key in keys])
    balls = [_ball(s, *cut) for s, cut in enumerate(cuts)]
    rows = distinct.select("fingerprint", F.explode(F.concat(entries, *balls)).alias("_at")).select(
        "fingerprint", "_at.key", "_at.probe")

    # Keys that many fingerprints share, or look up from a shared value, are split into a grid.
    crowded = (distinct.select(F.explode(F.array(*keys)).alias("key"), "fingerprint")
               .groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("fingerprint").alias("fingerprint"))
               .where(F.col("n") > block_rows))
    crowded = cut_lineage(crowded)
    if crowded.limit(1).count():
        around = [F.when(F.col("key").between(s << 40, (s << 40) + (1 << n) - 1), ball)
                  for s, ((_, n, _), ball) in enumerate(zip(cuts, balls))]
        splits = (crowded.select("n", F.explode(F.coalesce(*around)).alias("_at")).groupBy("_at.key")
                  .agg(F.ceil(F.max("n") / block_rows).cast("int").alias("side")))
        own = F.pmod(F.xxhash64("fingerprint"), F.col("side")).cast("int")
        cells = F.transform(F.sequence(F.lit(0), F.col("side") - 1),
                            lambda k: F.when(F.col("probe"), k * F.col("side") + own).otherwise(own * F.col("side") + k))
        rows = rows.join(splits, "key", "left").select(
            "fingerprint", "key", "probe", F.explode(F.when(F.col("side") > 1, cells).otherwise(F.array(F.lit(0)))).alias("cell"))
    else:
        rows = rows.withColumn("cell", F.lit(0))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def answer(key: np.ndarray, probe: np.ndarray, mark: np.ndarray) -> pa.RecordBatch:
            found = list(_meet(key, probe, mark, distance)) if len(key) else []
            a, b = (np.concatenate([f[k] for f in found]) if found else np.zeros(0, np.uint64) for k in (0, 1))
            return pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        kept = np.zeros(0, np.int64), np.zeros(0, bool), np.zeros(0, np.uint64)
        for batch in batches:
            new = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False), \
                batch.column(2).to_numpy().view(np.uint64)
            key, probe, mark = (np.concatenate(x) for x in zip(kept, new))
            end = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])[-1] if len(key) else 0
            yield answer(key[:end], probe[:end], mark[:end])
            kept = key[end:], probe[end:], mark[end:]
        yield answer(*kept)

    # One number names the key and the cell, so that rows of a cell are neighbours.
    placed = rows.select(F.xxhash64("key", "cell").alias("at"), "probe", "fingerprint")
    return placed.repartition("at").sortWithinPartitions("at", "probe").mapInArrow(linked, "a long, b long")


def near_duplicate_groups(docs: DataFrame, words_each: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``(doc_id, fingerprint, component_id, component)`` of each row of ``docs(doc_id, text)``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest id that can be reached over links. Null texts have no
    words and share fingerprint 0. Rows without an id link others but cannot name a group. Where texts of
    several groups share an id, only ``component``, a fingerprint of the group, tells the groups apart.
    """
    marked = cut_lineage(add_fingerprint(docs, words_each))
    distinct = cut_lineage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("_first")))
    roots = connected_components(link_fingerprints(distinct.select("fingerprint"), distance))
    linked = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint")
    names = linked.groupBy("component").agg(F.min("_first").alias("_name"))
    named = distinct.join(linked.join(names, "component").select("fingerprint", "component", "_name"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("_name", "_first").alias("component_id"), F.coalesce("component", "fingerprint").alias("component"))
    # Stored first, so that the join has an exchange of its own on both sides and can split a
    # fingerprint that very many documents share.
    return marked.join(cut_lineage(named), "fingerprint").select("doc_id", "fingerprint", "component_id", "component")


def keep_one_of_each(docs: DataFrame, words_each: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates: the one with the smallest id.

    All columns are kept. Where different texts share an id, each is kept or dropped by its own group.
    Rows without an id cannot be chosen by it; one of each different text among them stays.
    """
    docs, as_given = set_aside(docs, "doc_id", "text")
    groups = cut_lineage(near_duplicate_groups(docs, words_each, distance).where(F.col("doc_id").isNotNull()))
    ids = cut_lineage(groups.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("rows"), F.bool_or(F.col("doc_id") == F.col("component_id")).alias("first")))
    kept = docs.join(ids.where("first AND rows = 1").select("doc_id"), "doc_id", "left_semi")
    shared = ids.where("first AND rows > 1").select("doc_id")
    if shared.limit(1).count():
        firsts = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id", "fingerprint", "component").distinct()
        rows = docs.join(shared, "doc_id", "left_semi").withColumn("words", F.coalesce("text", F.lit("")))
        marks = add_fingerprint(rows.select(F.col("words").alias("doc_id"), F.col("words").alias("text")).distinct(), words_each)
        marked = rows.join(marks.withColumnRenamed("doc_id", "words"), "words").join(firsts, ["doc_id", "fingerprint"])
        kept = kept.unionByName(marked.dropDuplicates(["component"]).select(*docs.columns))
    nameless = docs.where(F.col("doc_id").isNull())
    if nameless.limit(1).count():
        kept = kept.unionByName(nameless.dropDuplicates(["text"]))
    return kept.select(*as_given)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document; the fingerprint is 16 hexadecimal digits."""
    groups = near_duplicate_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
