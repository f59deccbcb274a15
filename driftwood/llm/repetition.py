"""Quality rules on repetition: how much of a text lies in repeated word runs and lines.

Words are hashed by a rolling hash over the UTF-8 bytes and runs of n words by a second one
over the word hashes, for several n. A text is dropped when too many of its characters lie
in runs or lines that occurred earlier in the same text. All counts are computed for
thousands of texts at once with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.textblocks import IS_SPACE, Block, lines, mixed, runs, span_hashes, text_blocks, window_hashes
from driftwood.session import read_table

#: Largest share of a text's word characters that may lie in repeats of runs of n words.
MAX_RUN_SHARE = {5: 0.25, 6: 0.24, 7: 0.23, 8: 0.22, 9: 0.21, 10: 0.20}
#: Largest share of characters, and of lines, that may lie in repeated lines. One or two
#: repeated lines, such as a header that returns as a footer, are never too many.
MAX_LINE_CHARS = 0.20
MAX_LINES = 0.30
FREE_LINES = 2

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_LENGTH = 8

SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "line_share double, line_char_share double, run_shares map<int,double>")

_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: does it occur more than once, and did it occur before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    later = np.zeros(len(keys), bool)
    later[order[1:]] = same
    any_ = later.copy()
    any_[order[:-1]] |= same
    return any_, later


def _covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a run of ``length`` words from one of ``starts``."""
    edge = np.zeros(n + 1, np.int64)
    edge[starts] += 1
    edge[starts + length] -= 1
    return np.cumsum(edge[:-1]) > 0


def repetition(block: Block, lengths: Mapping[int, float] | tuple[int, ...]) -> dict[str, np.ndarray]:
    """Counts and shares of every text of a block; ``runs`` has a column for each length."""
    data, offsets = block.data, block.offsets
    n = len(offsets) - 1
    start, end = runs(~IS_SPACE[data], offsets)
    doc = np.searchsorted(offsets, start, "right") - 1
    salt = mixed(np.arange(n, dtype=np.uint64))
    chars = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=chars[1:])
    size = chars[end] - chars[start]
    words, symbols = np.bincount(doc, minlength=n), np.zeros(len(data) + 1, np.int64)
    np.cumsum(_IS_SYMBOL[data], out=symbols[1:])
    all_chars = np.bincount(doc, size, n)

    hashes = span_hashes(data, start, end)
    shares, repeat_words, near = np.zeros((n, len(lengths))), np.zeros(n, np.int64), None
    for k, length in enumerate(sorted(lengths)):
        keys = window_hashes(hashes, length)
        at = np.flatnonzero(doc[:len(keys)] == doc[length - 1:]) if len(keys) else np.zeros(0, np.int64)
        if near is not None:  # a longer run can only repeat where a shorter one does
            at = at[near[at]]
        repeated, later = _repeats(keys[at] ^ salt[doc[at]])
        near = np.zeros(len(doc) + 1, bool)
        near[at[repeated]] = True
        inside = _covered(at[later], length, len(doc))
        shares[:, k] = np.bincount(doc[inside], size[inside], n) / np.maximum(all_chars, 1)
        if length == REPEAT_LENGTH:
            repeat_words = np.bincount(doc[_covered(at[repeated], length, len(doc))], minlength=n)

    owner, low, high = lines(block)
    filled = np.searchsorted(start, high) > np.searchsorted(start, low)
    owner, low, high = owner[filled], low[filled], high[filled]
    _, later = _repeats(span_hashes(data, low, high) ^ salt[owner])
    length = chars[high] - chars[low]
    return {
        "n_words": words, "word_chars": all_chars.astype(np.int64),
        "n_symbols": symbols[offsets[1:]] - symbols[offsets[:-1]],
        "n_dup_lines": np.bincount(owner[later], minlength=n), "n_repeat_words": repeat_words,
        "line_share": np.bincount(owner[later], minlength=n) / np.maximum(np.bincount(owner, minlength=n), 1),
        "line_char_share": np.bincount(owner[later], length[later], n) / np.maximum(np.bincount(owner, length, n), 1),
        "runs": shares}


def measure_repetition(docs: DataFrame, lengths: tuple[int, ...] = tuple(MAX_RUN_SHARE)) -> DataFrame:
    """``doc_id`` and the repetition measures of each text of ``docs(doc_id, text)``; null has no words.

    ``n_repeat_words`` counts the words in runs of 8 that occur twice or more, the first
    occurrence included; it is 0 unless 8 is among ``lengths``. ``run_shares`` maps each
    length to the share of word characters in runs that occurred before.
    """
    ordered = sorted(lengths)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            found = repetition(block, tuple(ordered))
            shares, n = found.pop("runs"), len(block.offsets) - 1
            maps = pa.MapArray.from_arrays(np.arange(n + 1, dtype=np.int32) * len(ordered),
                                           pa.array(np.tile(np.array(ordered, np.int32), n)), pa.array(shares.ravel()))
            yield pa.RecordBatch.from_arrays([block.rows.column(0), *map(pa.array, found.values()), maps],
                                             ["doc_id", *found, "run_shares"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(measured, f"doc_id {kind}, {SCHEMA}")


def repetition_rules(spark: SparkSession, root: str) -> DataFrame:
    """Count words, symbols and repeats of every document and say which documents pass the rules.

    ``base_failed`` marks texts under 20 words or with over 30 % of their words in repeated
    runs of 8; ``kept`` also asks for the limits on repeated runs and lines.
    """
    measures = measure_repetition(read_table(spark, root, "documents"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    clean = ((F.col("n_dup_lines") <= FREE_LINES)
             | (F.col("line_share") <= MAX_LINES) & (F.col("line_char_share") <= MAX_LINE_CHARS))
    for length, most in MAX_RUN_SHARE.items():
        clean &= F.col("run_shares")[length] <= most
    return measures.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           failed.alias("base_failed"), (~failed & clean).alias("kept"),
                           "line_share", "line_char_share", "run_shares")
