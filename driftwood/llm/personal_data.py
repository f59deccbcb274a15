"""Personal data in texts: direct identifiers by pattern, revealing terms by information theory.

E-mail addresses, IP addresses, payment cards and phone numbers are found by pattern and
checked. They are the protected entities. A word next to an entity can give it away just as
well: if p(e) is the share of documents with the entity, p(t) with the term and p(e, t)
with the term in the same paragraph as the entity, then the term discloses

    log(p(e, t) / (p(e) p(t))) / -log p(e)

of the entity's information, 1 when it never occurs elsewhere. Terms that disclose at least
``threshold``, seen with the entity in ``support`` different texts or more, are treated as
personal data wherever they stand, in documents without the entity too. All counts are taken
over all documents.

Documents are numbered and stored once with their identifiers. Terms are looked for only beside entities that
have the support; when there are none, no text is searched for words. Everything is built-in column expressions. Positions count characters (code points) from 0,
ends exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.columns import set_aside
from driftwood.session import cut_lineage, read_table

#: Possessive forms of the patterns: they match the same text but never backtrack, and a
#: match can only start where a run of its first characters starts or the last match ended.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
_TERM = r"[\p{L}\p{M}]++"

THRESHOLD = 0.95
SUPPORT = 3

#: Terms, or texts with their revealing terms, that are sent to every task at most; more are joined by shuffle.
MAX_BROADCAST = 500_000

_SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def match_spans(text: Column, pattern: str, kind: str, wanted: Callable[[Column], Column] | None = None) -> Column:
    """The matches of a pattern in a text, or the ``wanted`` ones, as an array of kind, start, end and value."""
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("found"))

    def add(done: Column, pair: Column) -> Column:
        low = done["at"] + F.char_length(pair["gap"])
        high = low + F.char_length(pair["hit"])
        span = F.struct(F.lit(kind).alias("kind"), low.alias("start"), high.alias("end"), pair["hit"].alias("value"))
        found = F.concat(done["found"], F.array(span))
        if wanted:
            found = F.when(wanted(pair["hit"]), found).otherwise(done["found"])
        return F.when(pair["hit"].isNull(), done).otherwise(F.struct(high.alias("at"), found.alias("found")))

    return F.when(text.rlike(pattern), F.aggregate(pairs, start, add, lambda done: done["found"])).otherwise(
        F.array().cast(_SPANS))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Every second digit from the right is doubled; the digit sums must add up to a multiple of ten."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, k: F.when(k % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(each, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


_CHECKS = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$"),
    "card": lambda v: F.char_length(_digits(v)).between(13, 19) & _luhn(_digits(v)),
    "phone": lambda v: F.char_length(_digits(v)).between(9, 15),
}


def identifiers(text: Column, kind: str) -> Column:
    """The checked matches of one kind of identifier in a text."""
    return match_spans(text, PATTERNS[kind], kind, _CHECKS[kind])


def _words(text: Column) -> Column:
    """The different terms of a text, in lower case."""
    return F.array_distinct(F.transform(F.array_distinct(F.regexp_extract_all(text, F.lit(_TERM), F.lit(0))), F.lower))


def _without(text: Column, entities: Column) -> Column:
    """The text with line feeds in place of identifiers, so that every other character keeps its place."""
    values = F.array_distinct(F.transform(entities, lambda e: e["value"]))
    return F.aggregate(values, text, lambda left, v: F.replace(left, v, F.repeat(F.lit("\n"), F.char_length(v))))


def _beside(text: Column, entities: Column, value: Column) -> Column:
    """The terms of all paragraphs that hold ``value``; what belongs to an identifier is no term."""
    paragraphs = F.filter(F.split(text, "\n"), lambda p: F.contains(p, value))
    return _words(_without(F.array_join(paragraphs, "\n"), entities))


def revealing_terms(found: DataFrame, threshold: float = THRESHOLD, support: int = SUPPORT) -> DataFrame | None:
    """``(row, revealing)``: the revealing terms of each text that has any, wherever they stand in it.

    ``found`` is stored, with a ``row`` number, the ``text`` and its identifiers, ``_entities``. None if no
    term can be revealing.
    """
    same = F.struct(F.octet_length("text"), F.xxhash64("text"), F.crc32("text")).alias("same")  # copies of a text
    named = found.where(F.size("_entities") > 0).select("row", same, F.explode(F.array_distinct(F.transform(
        "_entities", lambda e: e["value"]))).alias("entity"))

    def counted(rows: DataFrame, *by: str) -> DataFrame:
        """Documents and different texts per group; copies of a text are added up first."""
        return (rows.groupBy(*by, "same").agg(F.count(F.lit(1)).alias("n")).groupBy(*by)
                .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("texts")).where(F.col("texts") >= support).drop("texts"))

    entities = cut_lineage(counted(named, "entity").withColumnRenamed("n", "with_entity"))
    if not entities.limit(1).count():
        return None
    total = found.count()

    def telling(rows: DataFrame) -> DataFrame:
        """Pairs whose term discloses enough, given documents with the entity, the term (``with_term``) and both."""
        information = -F.log(F.col("with_entity") / total)
        shared = F.log(F.col("both") * float(total) / (F.col("with_entity") * F.greatest("with_term", "both")))
        return rows.where((information > 0) & (shared >= (threshold - 1e-9) * information))

    returning = named.join(entities.select("entity"), "entity").select("row", "same", "entity")
    near = cut_lineage(returning.join(found.select("row", "text", "_entities"), "row").select(
        "row", "same", "entity", F.explode(_beside(F.col("text"), F.col("_entities"), F.col("entity"))).alias("term")))
    together = counted(near, "entity", "term").withColumnRenamed("n", "both").join(entities, "entity")
    # A term stands in at least as many documents as it stands beside entities in. Common
    # words fail by that alone, and their documents need not be counted.
    beside = near.select("row", "term").distinct().groupBy("term").agg(F.count(F.lit(1)).alias("with_term"))
    possible = cut_lineage(telling(together.join(beside, "term")).drop("with_term"))
    terms = possible.select("term").distinct()
    n_terms = terms.count()
    if not n_terms:
        return None

    def said(wanted: DataFrame) -> DataFrame:
        """Each of the wanted terms in each text."""
        wanted = F.broadcast(wanted) if n_terms <= MAX_BROADCAST else wanted
        return found.select("row", F.explode(_words(F.col("text"))).alias("term")).join(wanted, "term")

    frequency = said(terms).groupBy("term").agg(F.count(F.lit(1)).alias("with_term"))
    revealing = cut_lineage(telling(possible.join(frequency, "term")).select("term").distinct())
    return cut_lineage(said(revealing).groupBy("row").agg(F.collect_set("term").alias("revealing")))


def _places(text: Column, terms: Column, entities: Column) -> Column:
    """Spans of every occurrence of the given terms in a text; parts of entities are left out."""
    return match_spans(_without(text, entities), _TERM, "term", lambda word: F.array_contains(terms, F.lower(word)))


def mark_personal_data(docs: DataFrame, threshold: float = THRESHOLD, support: int = SUPPORT) -> DataFrame:
    """``docs`` with ``_entities`` and ``_terms``, the spans of identifiers and of revealing terms.

    Columns of these names are replaced.
    """
    docs, as_given = set_aside(docs.drop("_entities", "_terms"), "text")
    text = F.coalesce("text", F.lit(""))
    found = cut_lineage(docs.select("*", F.monotonically_increasing_id().alias("row"), F.concat(
        *[identifiers(text, kind) for kind in PATTERNS]).alias("_entities")))
    terms = revealing_terms(found, threshold, support)
    if terms is None:
        return found.select(*as_given, "_entities", F.array().cast(_SPANS).alias("_terms"))
    places = F.when(F.col("revealing").isNotNull(), _places(text, F.col("revealing"), F.col("_entities")))
    terms = F.broadcast(terms) if terms.count() <= MAX_BROADCAST // 10 else terms
    return found.join(terms, "row", "left").select(
        *as_given, "_entities", F.coalesce(places, F.array().cast(_SPANS)).alias("_terms"))


def remove_personal_data(docs: DataFrame, threshold: float = THRESHOLD, support: int = SUPPORT) -> DataFrame:
    """``docs`` with every identifier replaced by its kind, as in ``[email]``, and revealing terms by ``[term]``.

    Other columns, null texts and texts without findings stay as they are.
    """
    docs, as_given = set_aside(docs, "text")
    text = F.coalesce("text", F.lit(""))
    spans = F.array_sort(F.transform(F.concat("_entities", "_terms"),
                                     lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def cut(done: Column, s: Column) -> Column:
        """Of overlapping findings the first is named; the others only lengthen what is removed."""
        fresh = s["start"] >= done["at"]
        return F.struct(F.greatest(s["end"], done["at"]).alias("at"), F.when(fresh, F.concat(
            done["kept"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit("["), s["kind"], F.lit("]")))
            .otherwise(done["kept"]).alias("kept"))

    cleaned = F.aggregate("_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("kept")), cut,
                          lambda done: F.concat(done["kept"], F.substring(text, done["at"] + 1, F.char_length(text))))
    marked = mark_personal_data(docs, threshold, support).withColumn("_spans", spans)
    return marked.withColumn("text", F.when(F.size("_spans") > 0, cleaned).otherwise(F.col("text"))).select(*as_given)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: identifiers per kind, and the places of all findings.

    ``base_sha256`` is the digest of the identifiers' places, ``spans`` lists these and the
    revealing terms, each as ``kind:start:end``, joined by commas.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("_entities", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return mark_personal_data(docs).select(
        "doc_id", *[number(kind) for kind in PATTERNS],
        F.sha2(written(F.col("_entities")), 256).alias("base_sha256"), written(F.concat("_entities", "_terms")).alias("spans"))
