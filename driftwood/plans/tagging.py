"""Part-of-speech tagging of titles with Penn Treebank tags, as a Spark job.

The tagger is a lexicon learned from labelled tokens (each token's most frequent tag)
backed by rules for unseen tokens: numbers, punctuation, capitalisation and suffixes.
Learning is one aggregation over the labels; tagging is a join of title tokens to the
lexicon, which the planner broadcasts when it is small and shuffles otherwise. A title's
first word is also looked up in lower case, so a capitalised function word at the start
of a title is not taken for a proper noun.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.operators.relational import dealt_out

#: White space as Java's ``\s`` defines it: space, tab, newline, vertical tab, form feed, return.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"


#: English closed-class words and common irregular past forms with their Penn Treebank tags,
#: used for lower-case words the learned lexicon has not seen.
CLOSED_CLASS = {
    "DT": "a an the this that these those every each no some any all another either neither",
    "IN": ("in on at by for with from near over after before under about into of to through across behind "
           "without during against between beyond around despite since until upon within outside inside"),
    "CC": "and but or nor yet",
    "PRP": "i you he she it we they me him her us them",
    "RB": "not never again always here there today now soon also still just",
    "VBD": ("found broke lost built won saw made took gave left sold held ran came went got heard kept told "
            "wrote sang began brought bought fell felt met paid said sent stood threw drew"),
}


def _closed_class_map() -> Column:
    pairs = []
    for tag, words in CLOSED_CLASS.items():
        for w in words.split():
            pairs += [F.lit(w), F.lit(tag)]
    return F.create_map(*pairs)


def split_whitespace(c: Column) -> Column:
    """Split at every run of white space; leading or trailing white space gives an empty end token."""
    return F.split(c, WHITESPACE_RUN, -1)


def title_tokens(posts: DataFrame, id_col: str = "post_id", text_col: str = "title") -> DataFrame:
    """``(post_id, position, token)`` for every non-empty white-space token of every title."""
    filled = F.filter(split_whitespace(F.col(text_col)), lambda token: token != "")
    return posts.select(F.col(id_col).alias("post_id"), F.posexplode(filled).alias("position", "token"))


def learn_lexicon(labels: DataFrame) -> DataFrame:
    """``(token, tag)``: each labelled token's most frequent tag; ties go to the greatest tag."""
    counts = labels.groupBy("token", "tag").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("token").agg(F.max(F.struct("n", "tag")).alias("b"))
    return best.select("token", F.col("b.tag").alias("tag"))


def rule_tag(token: Column) -> Column:
    """Tag of a token the lexicon has not seen."""
    lower_tail = F.lower(token)
    capitalised = token.rlike(r"^[A-ZÀ-Þ]")
    return (F.when(token.rlike(r"^[0-9][0-9.,:/-]*$"), F.lit("CD"))
            .when(token.rlike(r"^[^\p{L}\p{N}]+$"), F.lit("."))
            .when(capitalised & lower_tail.rlike(r"(ians|ers|ists|ites)$"), F.lit("NNPS"))
            .when(capitalised, F.lit("NNP"))
            .when(lower_tail.rlike(r"ly$"), F.lit("RB"))
            .when(lower_tail.rlike(r"ed$"), F.lit("VBD"))
            .when(lower_tail.rlike(r"ing$"), F.lit("NN"))
            .when(lower_tail.rlike(r"(ous|ful|ive|al|ic|ish|less|able)$"), F.lit("JJ"))
            .when(lower_tail.rlike(r"[^s]s$"), F.lit("NNS"))
            .otherwise(F.lit("NN")))


def tag_tokens(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``tag`` to ``(post_id, position, token)`` rows; a very common token is split over several tasks."""
    lexicon = dealt_out(lexicon)
    exact = lexicon.select(F.col("token").alias("_t"), F.col("tag").alias("_exact"))
    lowered = (lexicon.where(F.col("token") == F.lower("token"))
               .select(F.col("token").alias("_l"), F.col("tag").alias("_lower")))
    joined = (tokens.join(exact, F.col("token") == F.col("_t"), "left")
              .join(lowered, (F.col("position") == 0) & (F.lower("token") == F.col("_l")), "left"))
    closed = F.when((F.col("token") == F.lower("token")) | (F.col("position") == 0),
                    F.try_element_at(_closed_class_map(), F.lower("token")))
    tag = F.coalesce(F.col("_exact"), F.col("_lower"), closed, rule_tag(F.col("token")))
    return joined.select("post_id", "position", "token", tag.alias("tag"))


def tag_titles(titles: DataFrame, labels: DataFrame) -> DataFrame:
    """Tag every word of every title, learning the lexicon from ``labels``."""
    return tag_tokens(title_tokens(titles), learn_lexicon(labels))
