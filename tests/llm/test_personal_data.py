"""Personal-data detection against plain regular expressions; all identifiers are made up for the tests."""

import random
import re

from driftwood.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "card":
        total = sum(sum(map(int, str(int(d) * (1 + k % 2)))) for k, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return {"email": True, "phone": 9 <= len(digits) <= 15,
            "ip": kind == "ip" and all(int(p) <= 255 for p in found.split("."))}[kind]


def test_identifiers_equal_the_plain_patterns(spark):
    rng = random.Random(6)
    bits = ["a@b.c", "_d@e.f", "1.2.3.4", ".5", "300.1.1.1", "+1 (555) 010-9999", "4111 1111 1111 1111", "4111-1111-1111-1112", " ", "é", "🙂",
            "@", ".", "-", "+", "12", "000.0255.1.1", "x"]
    texts = [None, "", "9 " * 20000, "a" * 30000] + ["".join(rng.choice(bits) for _ in range(rng.randint(1, 12))) for _ in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in personal_data.mark_personal_data(docs).select("doc_id", "_entities").collect():
        want = [(kind, m.start(), m.end(), m[0]) for kind, pattern in PLAIN.items()
                for m in re.finditer(pattern, texts[r.doc_id] or "") if passes(kind, m[0])]
        assert [tuple(s) for s in r._entities] == want, texts[r.doc_id]


def test_only_revealing_terms_are_masked(spark):
    rows = [(k, f"Today number{'abcdefgh'[k]} wrote captain Zanzibar zed@mail.test about item", k) for k in range(5)]
    rows += [(10 + k, f"The captain spoke about something else, {'long' * k} again.", k) for k in range(60)]
    rows += [(99, None, 0), (100, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _terms_seen int")
    clean = {r.doc_id: r.text for r in personal_data.remove_personal_data(docs).collect()}
    assert clean[0] == "[term] numbera [term] captain [term] [email] about [term]"
    assert all(clean[i] == text for i, text, _ in rows if i >= 10)
    assert personal_data.remove_personal_data(docs).columns == docs.columns
    assert personal_data.remove_personal_data(docs.limit(0)).count() == 0


def test_revealing_terms_are_masked_wherever_they_stand(spark):
    far = "and then a great many other things were said by everyone there " * 3
    rows = [(k, f"Item {'abcd'[k] * 5} from Zanzibar zed@mail.test {far} ZANZIBAR again.") for k in range(4)]
    rows += [(9, "Here Zanzibar stands alone, Zanzibars does not.")]
    rows += [(10 + k, f"From item to item, {far} again {'long' * k}") for k in range(2000)]
    clean = {r.doc_id: r.text for r in personal_data.remove_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[9] == "Here [term] stands alone, Zanzibars does not."
    assert clean[0] == f"Item aaaaa from [term] [email] {far} [term] again."
    assert all(clean[i] == text for i, text in rows if i >= 10)
