"""Language identification in two steps: the family first, then the language within it.

Linear support vector machines work on the frequencies of hashed letter trigrams. One
machine per family decides between families. Within a family, one machine for each pair of its
closely related languages is trained on the texts of these two alone; their margins are added up.

The machines are fitted on a bounded sample of every language: about ``sample_per_language``
texts of each, fewer where that would exceed ``max_sample`` in all, but at least one.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator, Mapping
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.textblocks import Block, in_training, text_blocks
from driftwood.session import read_table

SAMPLE_PER_LANGUAGE = 400
MAX_SAMPLE = 40_000
UNDETERMINED = "und"

#: Language families by ISO 639-1 code; a language not listed forms a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl no nb nn sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr tt uz",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "dravidian": "kn ml ta te",
    "semitic": "am ar he mt",
    "austronesian": "id jv mg ms su tl",
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

_BUCKETS = 4096
#: Letters are lower-cased; every other ASCII character stands for a word border.
_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[:128] = 32
_FOLDED[65:91] = _FOLDED[97:123] = np.arange(97, 123)


def trigram_buckets(block: Block) -> np.ndarray:
    """A bucket from 1 for the trigram that starts at each byte; 0 where a text ends too soon."""
    codes = _FOLDED[block.data]
    out = np.zeros(len(codes), np.int64)
    if len(codes) > 2:
        mix = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77)
               + codes[2:] * np.uint32(0xC2B2AE3D))
        mix ^= mix >> np.uint32(15)
        out[:-2] = 1 + (mix * np.uint32(0x2C1B3C6D) >> np.uint32(8)) % np.uint32(_BUCKETS - 1)
    for back in (1, 2):
        ends = block.offsets[1:] - back
        out[ends[ends >= block.offsets[:-1]]] = 0
    return out


def fit_machines(x: np.ndarray, side: np.ndarray, steps: int = 200, rate: float = 0.05,
                 decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and biases of linear machines with squared hinge loss, one per column of ``side``.

    ``side`` is 1 or -1, or 0 where a machine does not use the row.
    """
    x = np.concatenate([x, np.ones((len(x), 1), x.dtype)], axis=1)
    w = np.zeros((x.shape[1], side.shape[1]), np.float32)
    mean, spread = np.zeros_like(w), np.zeros_like(w)
    share = 1 / np.maximum((side != 0).sum(axis=0), 1)
    for k in range(1, steps + 1):
        slack = np.maximum(0, 1 - side * (x @ w)) * side
        gradient = x.T @ (slack * share).astype(np.float32) - decay * w
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient ** 2
        w = w + rate * (mean / (1 - 0.9 ** k)) / (np.sqrt(spread / (1 - 0.99 ** k)) + 1e-8)
    return w[:-1], w[-1]


class LanguageTree:
    """Machines for families and, within each, for languages."""

    SCALE = 30.0

    def __init__(self, families: Mapping[str, str] | None = None):
        self.family_of = _FAMILY_OF if families is None else families
        self.languages: list[str] = []

    def fit(self, frequencies: np.ndarray, languages: list[str]) -> LanguageTree:
        self.languages = sorted(set(languages))
        names = sorted({self.family_of.get(x, x) for x in self.languages})
        self.member = np.array([names.index(self.family_of.get(x, x)) for x in self.languages], int)
        if not self.languages:
            return self
        truth = np.array([self.languages.index(x) for x in languages])
        x = frequencies * np.float32(self.SCALE)
        side = np.where(self.member[truth][:, None] == np.arange(len(names)), 1, -1).astype(np.float32)
        self.families = fit_machines(x, side)
        self.pairs = {}
        for a, b in combinations(range(len(self.languages)), 2):
            if self.member[a] == self.member[b]:
                rows = (truth == a) | (truth == b)
                self.pairs[a, b] = fit_machines(x[rows], np.where(truth[rows] == a, 1, -1).astype(np.float32)[:, None])
        return self

    def _margins(self, buckets: np.ndarray, sizes: np.ndarray, weights: np.ndarray, bias: float) -> np.ndarray:
        """One machine's margin for each text, given the buckets of all texts and their numbers."""
        column = weights.astype(np.float64)
        column[0] = 0
        total = np.concatenate([[0.0], np.cumsum(column[buckets])])
        ends = np.cumsum(sizes)
        return self.SCALE * (total[ends] - total[ends - sizes]) / np.maximum(sizes - 2, 1) + bias

    def predict(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Index of each text's language, and the chance given to it."""
        buckets, sizes = trigram_buckets(block), np.diff(block.offsets)
        weights, biases = self.families
        margins = np.stack([self._margins(buckets, sizes, weights[:, k], bias) for k, bias in enumerate(biases)], axis=1)
        family = margins.argmax(axis=1)
        inside = np.where(self.member == family[:, None], 0.0, -np.inf)
        for k in np.unique(family):
            texts, rivals = family == k, max((self.member == k).sum() - 1, 1)
            own = buckets[np.repeat(texts, sizes)]
            for (a, b), (weights, biases) in self.pairs.items():
                if self.member[a] == k:
                    margin = self._margins(own, sizes[texts], weights[:, 0], biases[0]) / rivals
                    inside[texts, a] += margin
                    inside[texts, b] -= margin
        best = inside.argmax(axis=1)

        def chance(values: np.ndarray) -> np.ndarray:
            return 1 / np.exp(3 * (values - values.max(axis=1, keepdims=True))).sum(axis=1)

        return best, chance(margins) * chance(inside)


def fit_languages(docs: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE,
                  max_sample: int = MAX_SAMPLE) -> LanguageTree:
    """Fit the machines on the training part of ``docs(doc_id, text, lang)`` where ``lang`` is known."""
    known = docs.where(in_training() & F.col("lang").isNotNull())
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    counts = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first")).collect()
    each = min(sample_per_language, max_sample / max(len(counts), 1))
    below = docs.sparkSession.createDataFrame([(r.lang, max(each / r.n * (1 << 20), r.first + 1.0)) for r in counts],
                                              "lang string, _below double")
    drawn = known.join(F.broadcast(below), "lang").where(place < F.col("_below"))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            buckets = trigram_buckets(block)
            rows = []
            for a, b in zip(block.offsets[:-1], block.offsets[1:]):
                counted = np.bincount(buckets[a:b], minlength=_BUCKETS).astype(np.float32)
                counted[0] = 0
                rows.append((counted / max(b - a - 2, 1)).astype("<f2").tobytes())
            yield pa.record_batch([pa.array(rows, pa.binary()), block.rows.column(1)], ["frequencies", "lang"])

    rows = drawn.select("text", "lang").mapInArrow(gather, "frequencies binary, lang string").collect()
    x = np.stack([np.frombuffer(r.frequencies, "<f2") for r in rows]) if rows else np.zeros((0, _BUCKETS))
    return LanguageTree().fit(x.astype(np.float32), [r.lang for r in rows])


def add_language(docs: DataFrame, tree: LanguageTree) -> DataFrame:
    """The rows of ``docs``, with all their columns, and last ``_lang`` and ``_chance``.

    A text that is null or has no letter, and any text when nothing was learned, is ``und``
    with chance 0. Columns of these names are replaced.
    """
    docs = docs.drop("_lang", "_chance")
    if not tree.languages:
        return docs.select("*", F.lit(UNDETERMINED).alias("_lang"), F.lit(0.0).alias("_chance"))
    schema = copy.deepcopy(docs.schema).add("_lang", "string").add("_chance", "double")
    names = pa.array(tree.languages, pa.string())

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            best, chance = tree.predict(block)
            yield pa.RecordBatch.from_arrays([*block.rows.columns, names.take(pa.array(best)), pa.array(chance)],
                                             [*block.rows.schema.names, "_lang", "_chance"])

    written = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.mapInArrow(predicted, schema).withColumns({
        "_lang": F.when(written, F.col("_lang")).otherwise(UNDETERMINED),
        "_chance": F.when(written, F.col("_chance")).otherwise(0.0)})


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labelled three quarters of them.

    Returns ``doc_id``, ``held_out`` (true for ids never learned from), ``lang_pred`` and
    ``score``, the chance given to the prediction.
    """
    docs = read_table(spark, root, "documents")
    tree = fit_languages(docs.select("doc_id", "text", "lang"))
    return add_language(docs.select("doc_id", "text"), tree).select(
        "doc_id", (~in_training()).alias("held_out"), F.col("_lang").alias("lang_pred"), F.col("_chance").alias("score"))
