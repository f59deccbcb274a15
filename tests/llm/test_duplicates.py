"""Near-duplicates, repeated passages and benchmark passages against brute force, on made-up texts."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from driftwood.llm import decontamination, near_duplicates, repeated_passages
from driftwood.llm.components import connected_components


def groups_of(marks, distance):
    group = list(range(len(marks)))
    for i, a in enumerate(marks):
        for j in range(i):
            if (int(a) ^ int(marks[j])).bit_count() <= distance and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_links_connect_all_close_fingerprints_also_in_crowded_segments(spark):
    rng = random.Random(2)
    marks = {rng.getrandbits(64) for _ in range(60)}
    centre = rng.getrandbits(64)
    marks |= {centre ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 5))) & (1 << 64) - 1 for _ in range(150)}
    marks = np.array(sorted(marks), np.uint64)
    rows = spark.createDataFrame([(int(m),) for m in marks.view(np.int64)], "fingerprint long")
    for distance, parts, block_rows in ((4, 3, 8192), (4, 3, 10), (4, 2, 25), (3, 4, 7)):
        links = near_duplicates.link_fingerprints(rows, distance, parts, block_rows)
        found = {r.node: r.component for r in connected_components(links).collect()}
        want = groups_of(marks, distance)
        signed = marks.view(np.int64).tolist()
        got = [found.get(m, m) for m in signed]
        assert all((got[i] == got[j]) == (want[i] == want[j]) for i in range(len(marks)) for j in range(i))


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "One two  THREE\tfour five É six"
    words = text.lower().replace("é", "É").split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 4]).encode(), 42) for k in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    got = near_duplicates.fingerprint([text.encode(), b"", b" a B"])
    assert got.tolist() == [want, 0, xxhash.xxh64_intdigest(b"a b", 42)]


def test_one_document_of_each_group_stays(spark):
    same = " ".join(f"w{k}" for k in range(50))
    docs = spark.createDataFrame([(3, same, 1), (2, same, 2), (2, same, 2), (9, "other words stand here today", 3), (5, None, 4),
                                  (4, "", 5), (None, same, 6), (None, same, 7)], "doc_id long, text string, fingerprint int")
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [
        (0, same), (2, same), (4, ""), (9, "other words stand here today")]
    assert near_duplicates.keep_one_of_each(docs.limit(0)).count() == 0


def test_passages_of_earlier_documents_go(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 2000)
    rng = random.Random(4)
    bits = ["".join(rng.choice("ab é") for _ in range(rng.randint(20, 90))) for _ in range(12)]
    rows = [(rng.randint(0, 60), "".join(rng.choice(bits)[rng.randint(0, 9):] for _ in range(rng.randint(0, 4)))) for _ in range(80)]
    rows += [(None, bits[0] * 2), (7, None), (61, "x" * 300), (62, "x" * 49), (63, "x" * 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    n, order = repeated_passages.LENGTH, lambda i: 10 ** 9 if i is None else i
    first = {}
    for i, text in rows:
        raw = (text or "").encode()
        for p in range(len(raw) - n + 1):
            first[raw[p:p + n]] = min(order(i), first.get(raw[p:p + n], 10 ** 9))
    want = []
    for i, text in rows:
        raw, gone = (text or "").encode(), set()
        for p in range(len(raw) - n + 1):
            gone.update(range(p, p + n) if first[raw[p:p + n]] < order(i) else ())
        want.append((order(i), len(raw), bytes(b for k, b in enumerate(raw) if k not in gone)))
    got = [(order(r.doc_id), r.n_bytes, bytes(r.kept)) for r in repeated_passages.remove_repeats(docs).collect()]
    assert sorted(got) == sorted(want) and sum(len(w[2]) for w in want) < sum(w[1] for w in want)
    assert repeated_passages.remove_repeats(docs.limit(0)).count() == 0


def test_benchmark_words_are_marked_in_one_pass_or_several(spark):
    item = "Alpha beta gamma delta, epsilon zeta eta theta iota kappa lambda mu"
    bench = spark.createDataFrame([(10, item), (9, "short item"), (8, None), (7, "..."), (None, "nameless thing here"), (9, "short item")],
                                  "item_id long, text string")
    docs = spark.createDataFrame([
        (1, f"Before it. {item.upper()}! After it come several more words of the document itself, and then still more.", "a"),
        (2, "a SHORT, item", "b"), (3, None, "c"), (4, "", "d"), (5, "beta gamma delta", "e"), (6, "nameless thing here", "f"),
        (1, item, "g")], "doc_id long, text string, _extra string")
    results = []
    for size in (1 << 20, 30):
        marked = decontamination.mark_benchmark(docs, bench, block_bytes=size).withColumn("hit", decontamination.hit_words())
        results.append(sorted((r._extra, r._words, r.hit, r._items) for r in marked.collect()))
    assert results[0] == results[1] == [("a", 28, 12, ["10"]), ("b", 3, 2, ["9"]), ("c", 0, 0, []), ("d", 0, 0, []), ("e", 3, 0, []),
                                        ("f", 3, 3, []), ("g", 12, 12, ["10"])]
    clean = {r._extra: r.text for r in decontamination.remove_benchmark(docs, bench).collect()}
    assert clean == {"a": "Before it. ! After it come several more words of the document itself, and then still more.", "c": None, "d": "",
                     "e": "beta gamma delta"}
    assert decontamination.mark_benchmark(docs, bench.limit(0)).where("size(_runs) > 0").count() == 0


def test_fingerprints_are_made_a_megabyte_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "fingerprint", lambda texts, words: np.full(len(texts), sum(map(len, texts)), np.uint64))
    docs = spark.range(300, numPartitions=1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 2000).alias("text"))
    assert near_duplicates.add_fingerprint(docs).agg(F.max("fingerprint")).first()[0] <= 1 << 20
