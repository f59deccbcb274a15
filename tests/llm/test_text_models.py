"""Quality, language, repetition and licence operators on small made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from driftwood.llm import language, licenses, line_quality, repetition
from driftwood.llm.textblocks import in_training, span_hashes, text_blocks

WORDS = {"en": "the of and that with this from which have when", "de": "der und die das mit nicht auch eine werden sich",
         "fr": "les des une que dans pour est avec sur pas"}
CLASHING = "doc_id long, text string, lang string, score double, _x int"


def prose(rng, lang="en", lines=4):
    return "\n".join(" ".join(rng.choice(WORDS[lang].split()) for _ in range(12)).capitalize() + "." for _ in range(lines))


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(7)
    rows = [(i, prose(rng, ("en", "de", "fr")[i % 3]) if i % 4 else "BUY!! NOW!! " * 30, ("en", "de", "fr")[i % 3], 0.5, i)
            for i in range(400)]
    return spark.createDataFrame(rows, CLASHING)


def test_quality_tells_held_out_documents_apart(spark, corpus):
    labels = corpus.selectExpr("doc_id", "int(doc_id % 4 > 0) quality")
    field = line_quality.fit_quality(corpus, labels)
    scored = line_quality.score_quality(corpus, field).where(~in_training()).collect()
    assert scored and all((r._quality >= 0.7) == (r.doc_id % 4 > 0) for r in scored)
    kept = line_quality.keep_good(corpus, corpus, labels)
    assert kept.columns == corpus.columns and kept.where("doc_id % 4 = 0").count() == 0


def test_chain_marginals_equal_enumeration():
    rng = np.random.default_rng(3)
    field = line_quality.LineField(rng.normal(size=line_quality.N_FEATURES), rng.normal(size=(2, 2)))
    features, doc = rng.normal(size=(9, line_quality.N_FEATURES)), np.array([0, 0, 0, 0, 1, 2, 2, 2, 2])
    got, pairs = field.marginals(features, doc)
    want = []
    for d in range(3):
        own = features[doc == d] @ field.weights
        n, total, good = len(own), 0.0, np.zeros(len(own))
        for k in range(2 ** n):
            y = [k >> t & 1 for t in range(n)]
            p = np.exp(np.dot(own, y) + sum(field.links[a, b] for a, b in zip(y, y[1:])))
            total, good = total + p, good + p * np.array(y)
        want += list(good / total)
    assert np.allclose(got, want) and np.allclose(pairs.sum(axis=1), 1)


def test_models_without_anything_to_learn(spark):
    odd = spark.createDataFrame([(1, None, None, 0.1, 1), (None, "", "en", 0.1, 1), (1, "123 !", "en", 0.1, 1)], CLASHING)
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r._quality for r in line_quality.score_quality(odd, line_quality.fit_quality(odd, none)).collect()} == {0.5}
    tree = language.fit_languages(odd.limit(0))
    assert {r._lang for r in language.add_language(odd, tree).collect()} == {"und"}
    assert line_quality.score_quality(odd.limit(0), line_quality.LineField()).count() == 0


def test_language_of_held_out_documents(spark, corpus):
    rows = corpus.where("doc_id % 4 > 0")
    found = language.add_language(rows, language.fit_languages(rows)).where(~in_training()).collect()
    assert found and all(r._lang == r.lang and 0 <= r._chance <= 1 for r in found)
    odd = rows.limit(1).selectExpr("doc_id", "'1234 ?!' text", "lang", "score", "_x")
    assert language.add_language(odd, language.fit_languages(rows)).first()._lang == "und"


def counted(text, n=8):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    grams = [tuple(words[k:k + n]) for k in range(len(words) - n + 1)]
    often, inside = Counter(grams), set()
    for k, g in enumerate(grams):
        inside.update(range(k, k + n) if often[g] > 1 else ())
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))


def test_repetition_counts_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t", "a", "é é\x0bb # <x>", "x y\nx y\n x y\n\nx y"]
    texts += ["".join(rng.choice(["a ", "b ", "é\n", "cc ", "| "]) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in repetition.measure_repetition(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counted(texts[r.doc_id])


def test_blocks_and_hashes_do_not_depend_on_batches():
    texts = pa.array(["ab cd", None, "", "xx ab cd", "é" * 50])
    batch = pa.record_batch([texts], ["text"]).slice(1)
    small = list(text_blocks(iter([batch]), max_bytes=8))
    assert [t for b in small for t in b.rows.column(0).to_pylist()] == texts.to_pylist()[1:]
    data = np.frombuffer(b"ab cd xx ab cd", np.uint8)
    one, two = span_hashes(data, np.array([0, 9]), np.array([5, 14]))
    assert one == two


def test_licences_are_told_apart_by_wording(spark):
    docs = spark.createDataFrame([
        (1, "Some prose.\nLicensed under the Apache License, Version 2.0.\nMore prose."), (2, "Licensed under CC BY-NC 4.0."),
        (3, "This work is licensed under the GNU General Public License, version 3."), (4, "A driving licence is needed."),
        (5, None), (6, ""), (7, "This work is licensed under the GNU General Public License, version 2.")], "doc_id long, text string")
    found = {r.doc_id: (r.license, r.start, r.end) for r in licenses.find_licenses(docs).collect()}
    assert found == {1: ("Apache-2.0", 12, 59), 2: ("CC-BY-NC-4.0", 0, 28), 3: ("GPL-3.0", 0, 70), 7: ("GPL-2.0", 0, 70)}


def test_licence_notices_inside_long_lines():
    notices = licenses.Notices(licenses.TEMPLATES)
    for name, text in licenses.TEMPLATES.items():
        for wording in text.split("\n"):
            for size in (0, 3, 100, 3000):
                before, after = prose(random.Random(size), lines=size).replace("\n", " "), " and with that which have."
                found = notices.find(f"{before} {wording}{after}".encode())
                assert [(n[0], n[2], n[4]) for n in found] == [(len(before) + 1, name, 1)], (wording, size)


def test_every_one_of_neighbouring_licence_notices_is_found(spark):
    text = "Released under the MIT License.\nLicensed under the Apache License, Version 2.0.\nLicensed under CC BY 4.0. Licensed under CC BY 4.0."
    found = licenses.find_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [(r.license, text[r.start:r.end]) for r in found] == [
        ("MIT", "Released under the MIT License."), ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
        ("CC-BY-4.0", "Licensed under CC BY 4.0."), ("CC-BY-4.0", "Licensed under CC BY 4.0.")]


def test_licences_that_share_their_wording_are_told_apart():
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
    third = """3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
    end = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE"""
    gnu = "This {} is licensed under the GNU {}General Public License, version {}."
    texts = {bsd + end: "BSD-2-Clause", bsd + third + end: "BSD-3-Clause", gnu.format("library", "", 3): "GPL-3.0",
             gnu.format("work", "Affero ", 3): "AGPL-3.0", gnu.format("work", "Lesser ", 2.1): "LGPL-2.1",
             "This is free and unencumbered software released into the public domain.": "Unlicense"}
    notices = licenses.Notices(licenses.TEMPLATES)
    assert {text: [n[2] for n in notices.find(text.encode())] for text in texts} == {text: [name] for text, name in texts.items()}


def test_no_language_is_left_out_of_the_sample(spark):
    rows = [(i, f"{chr(0x4E00 + i % 130) * 20} text", f"x{i % 130:03}") for i in range(130 * 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert len(language.fit_languages(docs).languages) == 130
    assert len(language.fit_languages(docs, max_sample=130).languages) == 130


def test_each_pair_of_related_languages_has_its_own_machine():
    rng = random.Random(8)
    words = {"cs": "ale jsem který není", "pl": "ale jest który nie", "sk": "ale som ktorý nie", "sl": "ampak sem kateri ni"}
    texts = [(" ".join(rng.choice(words[x].split()) for _ in range(9)), x) for x in sorted(words) * 60]
    block = next(text_blocks(iter([pa.record_batch([pa.array([t for t, _ in texts])], ["text"])])))
    buckets = language.trigram_buckets(block)
    counts = np.stack([np.bincount(buckets[a:b], minlength=4096) / (b - a - 2) for a, b in zip(block.offsets, block.offsets[1:])])
    counts[:, 0] = 0
    tree = language.LanguageTree().fit(counts[:120].astype(np.float32), [x for _, x in texts[:120]])
    assert len(tree.pairs) == 6
    best, chance = tree.predict(block)
    assert [tree.languages[k] for k in best[120:]] == [x for _, x in texts[120:]] and ((0 < chance) & (chance <= 1)).all()
