"""What the registered text queries return, column by column, against plain Python over the same rows.

The texts are made up, among them empty, missing, repeated and very long ones; so are the addresses and numbers.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from driftwood.llm import (decontamination, language, licenses, line_quality, near_duplicates, packing, personal_data, ranked_search,
                           repeated_passages, repetition, token_counts)
from tests.llm.test_duplicates import groups_of
from tests.llm.test_personal_data import PLAIN, passes
from tests.llm.test_text_models import counted

BENCH = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi"


def texts():
    rng = random.Random(11)
    words = ["river", "Stone", "überall", "写真", "and", "the", "of", "mail me@site.test", "call +1 (555) 010-9999", "10.0.0.300", "10.0.0.3", "#1",
             "4111 1111 1111 1111", "\n", "Licensed under the MIT License."]
    made = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 60))) for _ in range(60)]
    return made + [None, "", "", " \n ", "one", made[0], made[0], f"before {BENCH.upper()} after", f"{BENCH[11:]} x", "short, ITEM!",
                   " ".join(rng.choice(words) for _ in range(20_000)), made[1] + " " + made[2] + " " + made[1]]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("texts"))
    docs = [(3 * k, t, None if k % 7 == 0 else ("en", "de")[k % 2], "web", len(t or "")) for k, t in enumerate(texts())]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(5, BENCH), (12, "short item"), (40, None), (41, "!?")], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([(3 * k, k % 2, 0) for k in range(0, 60, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{root}/{name}.parquet").limit(0).write.parquet(f"{root}/empty/{name}.parquet")
    return root


def rows(query, spark, root):
    return {r[0]: tuple(r)[1:] for r in query(spark, root).collect()}


def by_id(answer):
    return {3 * k: answer(t or "") for k, t in enumerate(texts())}


def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def held_out(doc):
    return zlib.crc32(str(doc).encode()) % 4 == 2


def test_scores_and_languages_are_given_for_every_document(spark, tables):
    quality, spoken = rows(line_quality.document_quality, spark, tables), rows(language.document_language, spark, tables)
    assert set(quality) == set(spoken) == set(by_id(len))
    for doc, text in by_id(str).items():
        held, score, predicted = quality[doc]
        assert held == held_out(doc) == spoken[doc][0] and 0 <= score <= 1 and predicted == (score >= 0.7)
        assert spoken[doc][1] in (("en", "de") if any(c.isalpha() for c in text) else ("und",)) and 0 <= spoken[doc][2] <= 1


def test_token_counts(spark, tables):
    known = tokenizer()

    def answer(text):
        n = len(known.encode(text, add_special_tokens=False).ids)
        return len(text.encode()), n, n > 512

    want = by_id(answer)
    assert rows(token_counts.document_tokens, spark, tables) == want


def test_personal_data(spark, tables):
    def answer(text):
        found = [(kind, m.start(), m.end()) for kind, p in PLAIN.items() for m in re.finditer(p, text) if passes(kind, m[0])]
        places = ",".join(f"{k}:{a}:{b}" for k, a, b in found)
        return (*(sum(k == kind for k, _, _ in found) for kind in PLAIN), hashlib.sha256(places.encode()).hexdigest())

    got = rows(personal_data.personal_data, spark, tables)
    assert {doc: r[:5] for doc, r in got.items()} == by_id(answer)
    assert all(hashlib.sha256(",".join(s for s in r[5].split(",") if not s.startswith("term:")).encode()).hexdigest() == r[4] for r in got.values())


def test_packed_pieces(spark, tables):
    known, pieces, filled = tokenizer(), {}, {}
    for r in packing.packed_documents(spark, tables).collect():
        pieces.setdefault(r.doc_id, []).append((r.start, r.length, r.ids_crc32, r.doc_tokens))
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc, text in by_id(str).items():
        ids, at = np.array([*known.encode(text, add_special_tokens=False).ids, 1], "<u4"), 0
        for start, length, crc, total in sorted(pieces.pop(doc)):
            assert (start, total, crc) == (at, len(ids), zlib.crc32(ids[at:at + length].tobytes()))
            at += length
        assert at == len(ids)
    assert not pieces
    for parts in filled.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_benchmark_overlap(spark, tables):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    low = lambda text: "".join(c.lower() if c.isascii() else c for c in text)
    items = {5: word.findall(BENCH), 12: ["short", "item"]}

    def answer(text):
        words, hit, met = word.findall(low(text)), set(), set()
        for item, wanted in items.items():
            n = min(10, len(wanted))
            windows = {tuple(wanted[k:k + n]) for k in range(len(wanted) - n + 1)}
            for k in range(len(words) - n + 1):
                if tuple(words[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    met.add(str(item))
        return len(words), len(hit), len(met), hashlib.sha256(",".join(sorted(met)).encode()).hexdigest(), bool(hit)

    want = by_id(answer)
    assert rows(decontamination.benchmark_overlap, spark, tables) == want and sum(r[-1] for r in want.values()) == 3


def test_near_duplicates(spark, tables):
    def mark(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 4]).encode(), 42) for k in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0

    marks = by_id(mark)
    groups = groups_of(list(marks.values()), 4)
    assert rows(near_duplicates.near_duplicates, spark, tables) == {
        doc: (format(m, "016x"), 3 * groups.index(g)) for (doc, m), g in zip(marks.items(), groups)}


def test_repeated_passages(spark, tables):
    first, want = set(), {}
    for doc, text in by_id(str).items():
        raw, gone = text.encode(), np.zeros(len(text.encode()) + 1, np.int64)
        own = [raw[p:p + 50] for p in range(len(raw) - 49)]
        for p, part in enumerate(own):
            if part in first:
                gone[p] += 1
                gone[p + 50] -= 1
        first.update(own)
        inside = np.cumsum(gone)[:-1] > 0
        kept = np.frombuffer(raw, np.uint8)[~inside].tobytes()
        want[doc] = (len(raw), int(inside.sum()), int((np.diff(np.r_[0, inside.astype(int)]) > 0).sum()), hashlib.sha256(kept).hexdigest())
    assert rows(repeated_passages.unrepeated_documents, spark, tables) == want


def test_repetition_rules(spark, tables):
    got = rows(repetition.repetition_rules, spark, tables)
    for doc, text in by_id(str).items():
        n_words, chars, symbols, lines, repeated = counted(text)
        failed = n_words < 20 or 100 * repeated > 30 * n_words
        assert got[doc][:6] == (n_words, chars, symbols, lines, repeated, failed) and not (failed and got[doc][6])


def test_licence_notices(spark, tables):
    found = Counter(r.doc_id for r in licenses.license_notices(spark, tables).collect())
    assert found == {doc: n for doc, n in by_id(lambda text: text.count("Licensed under the MIT License.")).items() if n}


@pytest.mark.parametrize("query", [
    line_quality.document_quality, licenses.license_notices, language.document_language, token_counts.document_tokens, personal_data.personal_data,
    packing.packed_documents, decontamination.benchmark_overlap, near_duplicates.near_duplicates, repeated_passages.unrepeated_documents,
    repetition.repetition_rules, ranked_search.benchmark_neighbours])
def test_empty_tables_give_no_rows(spark, tables, query):
    assert query(spark, f"{tables}/empty").count() == 0


CLASHING = ["_quality", "_words", "_runs", "_items", "_key", "_entities", "_terms", "_spans", "row", "component", "fingerprint", "words", "_lang"]


def test_operators_leave_columns_of_any_name_alone(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(20)
    docs = docs.select("*", *[docs.doc_id.alias(c) for c in CLASHING])
    bench, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("benchmark", "labels"))
    for kept in (line_quality.keep_good(docs, docs, labels, 0), near_duplicates.keep_one_of_each(docs),
                 decontamination.remove_benchmark(docs, bench), personal_data.remove_personal_data(docs)):
        found = kept.collect()
        assert kept.columns == docs.columns and found and all(r[c] == r.doc_id for r in found for c in CLASHING)


def test_a_score_does_not_depend_on_the_documents_before(spark):
    field = line_quality.LineField(np.random.default_rng(1).normal(size=line_quality.N_FEATURES), np.eye(2))
    some = [(1, "same same"), (2, "same day\nday again"), (3, "again"), (4, ""), (5, "again and again")]
    scores = [{r.doc_id: r._quality for r in line_quality.score_quality(spark.createDataFrame(o, "doc_id long, text string").coalesce(1), field).collect()}
              for o in (some, some[::-1], some[2:] + some[:2])]
    assert all(scores[0] == pytest.approx(s, abs=1e-12) for s in scores[1:])


def test_different_texts_of_one_id_are_kept_by_their_own_groups(spark):
    one, two = (" ".join(f"{c}{k}" for k in range(60)) for c in "ab")
    docs = spark.createDataFrame([(3, one), (5, one), (5, two), (5, two), (7, two), (9, "a b"), (9, "c d")], "doc_id long, text string")
    kept = sorted(tuple(r) for r in near_duplicates.keep_one_of_each(docs).collect())
    assert kept == [(3, one), (5, two), (9, "a b"), (9, "c d")]


def test_the_wording_that_saves_most_names_the_licence():
    """Both wordings fit the text; the longer one explains more of it."""
    short, long = "Licensed under the Sample License.", "Licensed under the Sample License, as set out in the terms that came with this work."
    for order in ({"A": short, "B": long}, {"B": long, "A": short}):
        found = licenses.Notices(order).find(f"Some prose first. {long} More prose.".encode())
        assert [n[2] for n in found] == ["B"]


def test_without_savings_there_are_no_notices(monkeypatch):
    known = licenses.Notices(licenses.TEMPLATES)
    text = b"Licensed under the MIT License."
    assert known.find(text)
    monkeypatch.setattr(licenses.Wording, "saved", lambda self, block, alone: 0)
    assert not known.find(text)
