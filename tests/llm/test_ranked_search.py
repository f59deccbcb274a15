"""Ranked search against a term-by-term reference and against SQL."""

import math
import re
from collections import Counter

import pyarrow as pa
import pytest

from driftwood.llm import ranked_search
from tests.oracle import assert_same_rows

_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return _TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(docs, items, size):
    held = {}
    for item, text in items:
        held.setdefault(item, set()).update(terms(text))
    counts = [(doc, Counter(terms(text))) for doc, text in docs]
    counts = [(doc, c) for doc, c in counts if c]
    total, df = sum(c.total() for _, c in counts), Counter(t for _, c in counts for t in c)
    found = []
    for item, wanted in held.items():
        scores = []
        for doc, c in counts:
            norm = 10 + 90 * c.total() * len(counts) // total
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * norm))
                        for t in wanted if c[t])
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        found += [(item, k, doc, -score) for k, (score, doc) in enumerate(sorted(scores)[:size], 1)]
    return found


DOCS = [(1, "red fox, red hen"), (2, "Red Fox"), (3, None), (4, ""), (5, "-- !!"), (6, "red fox"), (7, "ÄRGER ärger É"),
        (8, "red " * 50_000 + "owl"), (9, "hen" * 3), (None, "owl owl owl"), (10, "owl"), (11, "owl"), (12, "owl"), (13, "ärger")]
ITEMS = [("a", "fox red red"), ("b", None), ("c", "..."), ("d", "Owl"), ("d", "hen"), (None, "ärger"), ("e", "absent")]


@pytest.mark.parametrize("group_bytes", [1 << 20, 4])
def test_ranks_equal_a_term_by_term_search(spark, monkeypatch, group_bytes):
    monkeypatch.setattr(ranked_search, "CELLS", 12)
    docs = spark.createDataFrame([(*r, "x", 1.5) for r in DOCS], "doc_id int, text string, score string, item_id double").repartition(3)
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    got = ranked_search.rank_documents(docs, items, 3, group_bytes)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in got.collect()} == set(brute_force(DOCS, ITEMS, 3))


def test_empty_tables_rank_nothing(spark):
    docs, items = spark.createDataFrame(DOCS, "doc_id int, text string"), spark.createDataFrame(ITEMS, "item_id string, text string")
    assert ranked_search.rank_documents(docs.limit(0), items).count() == 0
    assert ranked_search.rank_documents(docs, items.limit(0)).count() == 0
    assert ranked_search.rank_documents(docs.where("text = ''"), items).count() == 0


def test_benchmark_neighbours_equal_sql(spark, sf0001, sf001):
    for root in (sf0001, sf001):
        assert assert_same_rows(ranked_search.benchmark_neighbours(spark, root), root, ranked_search.BENCHMARK_NEIGHBOURS_SQL) > 0


def test_the_index_stays_within_its_bound():
    text = " ".join(format(k, "x") for k in range(200_000))
    index = ranked_search.TermIndex(pa.record_batch([pa.array(["a", "b"]), pa.array([text, text[::-1]])], ["item_id", "text"]))
    assert index.terms.nbytes + index.first.nbytes + index.items.nbytes <= 12 * 2 * len(text)
