"""Prepare the documents of a corpus for training, stage by stage.

Low-quality documents go, one of each group of near-duplicates stays, benchmark passages
are cut out, personal data is masked, and what is left is packed into token sequences. Each
stage reads the whole result of the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftwood.llm.decontamination import remove_benchmark
from driftwood.llm.line_quality import keep_good
from driftwood.llm.near_duplicates import keep_one_of_each
from driftwood.llm.packing import pack_documents
from driftwood.llm.personal_data import remove_personal_data
from driftwood.llm.tokens import tokenizer_path
from driftwood.session import read_table, scratch_dir


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that a classifier trained on the labelled ones finds good."""
    return keep_good(docs, read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return keep_one_of_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts; drop documents that are mostly benchmark."""
    return remove_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask addresses, card and phone numbers, and the words that would reveal them."""
    return remove_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the texts into sequences of at most 2048 tokens."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontaminate", decontaminate),
    ("personal_data", personal_data),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; results between them are written as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        path = f"{scratch_dir(spark, f'corpus-{name}')}/documents"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
