"""Token counts and packing against the tokenizer's own library, on made-up texts."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from driftwood.llm import packing, token_counts
from driftwood.llm.tokens import tokenizer_path


def odd_texts():
    rng = random.Random(1)
    made = ["".join(rng.choice(" \n\t a'b1.<|é\x1c\x85\xa0　🙂") for _ in range(rng.randint(0, 40))) for _ in range(2000)]
    return [None, "", " ", "  a  b ", "a <|endoftext|> b<|endoftext|>c", "don't  we'll", *made, "word " * 9000, "x" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(odd_texts())), "doc_id long, text string").repartition(3)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_equal_the_library_and_are_cached(spark, docs, tmp_path, name):
    path, texts = tokenizer_path(name), [t or "" for t in odd_texts()]
    known = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    for _ in range(2):
        rows = token_counts.count_tokens(docs, path, str(tmp_path / "cache")).collect()
        assert sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in rows) == [
            (i, len(t.encode()), known[i]) for i, t in enumerate(texts)]
    assert spark.read.parquet(str(tmp_path / "cache")).count() == len(set(texts))


def test_sequences_hold_every_token_once(spark, docs):
    path = tokenizer_path("byte_bpe_50k.json")
    ids = [e.ids + [1] for e in Tokenizer.from_file(path).encode_batch([t or "" for t in odd_texts()], add_special_tokens=False)]
    rows = packing.pack_documents(docs, path, size=256).collect()
    back, used = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        piece = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == len(back.setdefault(r.doc_id, [])) and r.length == len(piece) and r.doc_tokens == len(ids[r.doc_id])
        back[r.doc_id] += piece
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert [back[i] for i in range(len(ids))] == ids
    for places in used.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert sum(map(len, ids)) / (256 * len(used)) > 0.9
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_cuts_cost_the_least():
    rng = random.Random(3)
    for _ in range(50):
        ends = np.cumsum([rng.randint(1, 9) for _ in range(9)]).tolist()
        costs = [rng.choice([0, 2, 5]) for _ in ends]

        def cost(cuts):
            low, total = 0, 0
            for c in cuts:
                if c - low > 12:
                    return None
                total, low = total + 12 - (c - low) + costs[ends.index(c)], c
            return total

        every = [[e for k, e in enumerate(ends[:-1]) if m >> k & 1] + ends[-1:] for m in range(2 ** 8)]
        assert cost(packing.best_cuts(ends, costs, 12)) == min(c for x in every if (c := cost(x)) is not None)
