"""Token counts through a digest cache.

Counts are stored by the digest of the text and the digest of the tokenizer file. A run
joins its texts to the stored counts, encodes each distinct missing text once, appends the
new counts to the cache and answers from it. Copies of a text, in one run or in later ones,
are never encoded again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.textblocks import text_blocks
from driftwood.llm.tokens import encoder, tokenizer_digest, tokenizer_path
from driftwood.session import cut_lineage, read_table, scratch_dir

TOKEN_LIMIT = 512
CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


def cached_counts(spark: SparkSession, cache: str, tokenizer: str) -> DataFrame:
    """``(digest, n_tokens)`` stored for one tokenizer; starts the cache if there is none.

    Runs that append at the same time may store a count twice; it is returned once.
    """
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("ignore").parquet(cache)
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == tokenizer)
    return stored.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` of each row of ``docs(doc_id, text)``; null counts as empty.

    ``tokenizer`` is the path of a tokenizer file that every executor can read, ``cache`` a
    folder in shared storage.
    """
    spark, version = docs.sparkSession, tokenizer_digest(tokenizer)
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))
    missing = (texts.join(cached_counts(spark, cache, version), "digest", "left_anti")
               .groupBy("digest").agg(F.first("text").alias("text")))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            _, offsets = encoder(tokenizer).encode(block)
            yield pa.record_batch([pa.array([version] * (len(offsets) - 1), pa.string()),
                                   block.rows.column("digest"), pa.array(offsets[1:] - offsets[:-1])],
                                  ["tokenizer", "digest", "n_tokens"])

    missing.mapInArrow(encoded, CACHE_SCHEMA).write.mode("append").parquet(cache)
    # Stored first, so that the join can split a text that very many documents share.
    counts = cut_lineage(cached_counts(spark, cache, version))
    return (texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest").join(counts, "digest")
           .select("doc_id", "n_bytes", "n_tokens"))


def document_tokens(spark: SparkSession, root: str, cache: str | None = None, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it has over 512 tokens.

    ``cache`` names a cache to use again; by default this run starts its own.
    """
    counts = count_tokens(read_table(spark, root, "documents"), tokenizer or tokenizer_path("byte_bpe_50k.json"),
                          cache or scratch_dir(spark, "token-counts") + "/cache")
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
