"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its evidence is a linear function of features of the line and
of the lines before and after it (letter case, symbols, digits, word repetition, length,
earlier copies of the line), and neighbouring labels influence each other through learned
transition weights. The forward-backward algorithm gives each line's probability of being
good given the whole document; a document's quality is the mean of these probabilities,
weighted by line length.

Labels exist per document, so in training every line of a document carries the document's
label. The model has few weights and is fitted on a bounded sample: at most ``sample_docs``
labelled documents, of each at most ``sample_lines`` consecutive lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.columns import set_aside
from driftwood.llm.textblocks import IS_SPACE, Block, in_training, lines, runs, span_hashes, text_blocks
from driftwood.session import read_table

KEEP_FROM = 0.7

#: Labelled documents, and consecutive lines of each, that the model is fitted on at most.
SAMPLE_DOCS = 4000
SAMPLE_LINES = 48

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_CLASSES = {name: np.isin(np.arange(256), np.frombuffer(chars, np.uint8)) for name, chars in {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "symbol": b"#*$%&|<>", "shout": b"!?",
    "stop": b".,;:"}.items()}
N_OWN = 12
N_FEATURES = 3 * N_OWN + 1


def line_features(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(features, document, weight)`` of every line of a block, in order."""
    data, offsets = block.data, block.offsets
    doc, start, end = lines(block)
    size = (end - start).astype(np.float64)

    def count(flags: np.ndarray, low: np.ndarray = start, high: np.ndarray = end) -> np.ndarray:
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return (total[high] - total[low]).astype(np.float64)

    letters = np.maximum(count(_LETTERS[data]), 1)
    word_start, word_end = runs(~IS_SPACE[data], offsets)
    hashes = span_hashes(data, word_start, word_end)
    first, last = np.searchsorted(word_start, start), np.searchsorted(word_start, end)
    n_words = (last - first).astype(np.float64)
    same = np.zeros(len(hashes), bool)
    same[1:] = hashes[1:] == hashes[:-1]
    twice = np.zeros(len(hashes), bool)
    twice[2:] = hashes[2:] == hashes[:-2]
    # Words are compared within their line only: what stands before it may be another document.
    same[first[n_words > 0]] = twice[first[n_words > 0]] = twice[first[n_words > 1] + 1] = False
    per_word = np.maximum(n_words, 1)

    filled = n_words > 0
    copies = np.zeros(len(doc), bool)
    keys = span_hashes(data, start, end) ^ (doc.astype(np.uint64) * np.uint64(0xBF58476D1CE4E5B9))
    order = np.argsort(keys, kind="stable")
    copies[order[1:]] = keys[order[1:]] == keys[order[:-1]]

    own = np.stack([
        np.log1p(size) / 5, ~filled, count(_CLASSES["upper"][data]) / letters,
        count(_CLASSES["digit"][data]) / np.maximum(size, 1), np.minimum(count(_CLASSES["symbol"][data]) / per_word, 4),
        np.minimum(count(_CLASSES["shout"][data]) / per_word, 4), np.minimum(count(_CLASSES["stop"][data]) / per_word, 4),
        count(same, first, last) / per_word, count(twice, first, last) / per_word,
        np.log1p(letters / per_word) / 3, copies & filled, np.log1p(n_words) / 5], axis=1).astype(np.float32)
    before, after = np.zeros_like(own), np.zeros_like(own)
    joined = doc[1:] == doc[:-1]
    before[1:][joined] = own[:-1][joined]
    after[:-1][joined] = own[1:][joined]
    return np.concatenate([own, before, after, np.ones((len(own), 1), np.float32)], axis=1), doc, np.maximum(size, 1)


class LineField:
    """A two-label chain: ``weights`` give a line's log odds of good, ``links[a, b]`` the bond from a to b."""

    def __init__(self, weights: np.ndarray | None = None, links: np.ndarray | None = None):
        self.weights = np.zeros(N_FEATURES) if weights is None else weights
        self.links = np.zeros((2, 2)) if links is None else links

    def marginals(self, features: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probability of good, and of each pair of labels with the line before.

        All chains advance together, one position at a time, from both ends. Messages are
        kept as log odds.
        """
        n = len(doc)
        own = features @ self.weights
        first = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]]) if n else np.zeros(0, np.int64)
        length = np.diff(np.r_[first, n])
        longest = np.argsort(-length, kind="stable")
        first, length = first[longest], length[longest]
        (bb, bg), (gb, gg) = self.links
        forward, backward = own.copy(), np.zeros(n)
        steps = int(length[0]) if n else 0
        for t in range(1, steps):
            at = first[:np.searchsorted(-length, -t, "left")] + t
            r = forward[at - 1]
            forward[at] += np.logaddexp(bg, gg + r) - np.logaddexp(bb, gb + r)
        for t in range(steps - 2, -1, -1):
            at = first[:np.searchsorted(-length, -(t + 1), "left")] + t
            r = own[at + 1] + backward[at + 1]
            backward[at] = np.logaddexp(gb, gg + r) - np.logaddexp(bb, bg + r)
        inner = np.ones(n, bool)
        inner[first] = False
        at = np.flatnonzero(inner)
        left, right = forward[at - 1], own[at] + backward[at]
        logits = np.stack([np.full(len(at), bb), bg + right, gb + left, gg + left + right], axis=1)
        logits -= logits.max(axis=1, keepdims=True) if len(at) else 0
        pairs = np.exp(logits)
        pairs /= pairs.sum(axis=1, keepdims=True)
        return 1 / (1 + np.exp(-np.clip(forward + backward, -60, 60))), pairs

    def fit(self, features: np.ndarray, doc: np.ndarray, good: np.ndarray, steps: int = 150,
            rate: float = 0.15, decay: float = 2e-3) -> LineField:
        """Ascend the conditional likelihood of the line labels ``good`` (0 or 1), with Adam and weight decay."""
        if not len(doc):
            return self
        n_docs = int((doc[1:] != doc[:-1]).sum()) + 1
        inner = np.flatnonzero(doc[1:] == doc[:-1]) + 1
        seen = np.bincount(2 * good[inner - 1] + good[inner], minlength=4)
        values = np.concatenate([self.weights, self.links.ravel()])
        mean, spread = np.zeros_like(values), np.zeros_like(values)
        for k in range(1, steps + 1):
            self.weights, self.links = values[:-4], values[-4:].reshape(2, 2)
            chance, pairs = self.marginals(features, doc)
            gradient = np.concatenate([features.T @ (good - chance), seen - pairs.sum(axis=0)]) / n_docs - decay * values
            mean = 0.9 * mean + 0.1 * gradient
            spread = 0.99 * spread + 0.01 * gradient ** 2
            values = values + rate * (mean / (1 - 0.9 ** k)) / (np.sqrt(spread / (1 - 0.99 ** k)) + 1e-8)
        self.weights, self.links = values[:-4], values[-4:].reshape(2, 2)
        return self

    def scores(self, block: Block) -> np.ndarray:
        """The length-weighted mean probability of good over the lines of each document of a block."""
        features, doc, weight = line_features(block)
        chance, _ = self.marginals(features, doc)
        n = len(block.offsets) - 1
        return np.bincount(doc, chance * weight, n) / np.bincount(doc, weight, n)


def fit_quality(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS,
                sample_lines: int = SAMPLE_LINES) -> LineField:
    """Fit the field on documents ``(doc_id, text)`` labelled by ``labels(doc_id, quality)``.

    Only documents of the training part are used (:func:`in_training`). Documents with
    contradicting labels, or none, are left out; without any labelled document every score
    is 0.5.
    """
    known = (labels.where(in_training() & F.col("quality").isin(0, 1)).groupBy("doc_id")
             .agg(F.min("quality").alias("good"), F.max("quality").alias("_most"))
             .where("good = _most").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs).select("doc_id", "good"))
    chosen = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "good")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            features, doc, _ = line_features(block)
            good = block.rows.column(1).to_numpy(zero_copy_only=False)
            count = np.bincount(doc, minlength=len(good))
            first = np.cumsum(count) - count
            skip = np.where(count > sample_lines, block.offsets[1:] % np.maximum(count - sample_lines, 1), 0)
            rows = [features[f + s:f + min(c, s + sample_lines)].astype("<f4").tobytes()
                    for f, c, s in zip(first, count, skip)]
            yield pa.record_batch([pa.array(rows, pa.binary()), pa.array(good, pa.int32())], ["features", "good"])

    rows = chosen.mapInArrow(gather, "features binary, good int").collect()
    parts = [np.frombuffer(r.features, "<f4").reshape(-1, N_FEATURES) for r in rows]
    if not parts:
        return LineField()
    count = [len(p) for p in parts]
    return LineField().fit(np.concatenate(parts).astype(np.float64), np.repeat(np.arange(len(parts)), count),
                           np.repeat([r.good for r in rows], count))


def score_quality(docs: DataFrame, field: LineField) -> DataFrame:
    """The rows of ``docs``, with all their columns, and a last column ``_quality`` from 0 to 1.

    Null and empty texts are scored as one empty line. A column of that name is replaced.
    """
    docs = docs.drop("_quality")
    schema = docs.select("*", F.lit(0.0).alias("_quality")).schema

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            columns = [*block.rows.columns, pa.array(field.scores(block))]
            yield pa.RecordBatch.from_arrays(columns, [*block.rows.schema.names, "_quality"])

    return docs.mapInArrow(scored, schema)


def keep_good(docs: DataFrame, sample: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """The rows of ``docs`` whose quality is at least ``keep_from``, by a field fitted on ``sample`` and ``labels``."""
    docs, as_given = set_aside(docs, "text")
    return score_quality(docs, fit_quality(sample, labels)).where(F.col("_quality") >= keep_from).select(*as_given)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's quality; keep those that score at least 0.7.

    Returns ``doc_id``, ``held_out`` (true for ids the model never learns from), ``score``
    and ``predicted`` (1 to keep).
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    field = fit_quality(docs, read_table(spark, root, "labels"))
    return score_quality(docs, field).select(
        "doc_id", (~in_training()).alias("held_out"), F.col("_quality").alias("score"),
        (F.col("_quality") >= KEEP_FROM).cast("int").alias("predicted"))
