"""Token counts of texts, remembered between runs.

A cache table holds one count per digest of a text and digest of a tokenizer
file. Texts are looked up there by digest; only distinct texts that it lacks are
encoded, once each, and their counts are appended to it. A corpus that grew by a
few documents so costs the encoding of these few.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text import stored, text_slices
from ledgerflow.session import new_work_dir
from ledgerflow.sources.tables import matching_paths

#: Tokens that a training sequence holds.
LIMIT = 4096
CACHE = "content binary, n_tokens long, tokenizer string"


@lru_cache(maxsize=2)
def token_counter(path: str):
    """A function from a list of texts to their token counts, made once in each Python worker."""
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def tokenizer_version(path: str) -> str:
    """Digest of a tokenizer's file: another vocabulary or setting has counts of its own."""
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def cached_counts(spark: SparkSession, cache_path: str, version: str) -> DataFrame:
    """``content`` and ``n_tokens`` of a cache for one tokenizer; each content once."""
    if not matching_paths(spark, cache_path):
        return spark.createDataFrame([], "content binary, n_tokens long")
    cache = spark.read.schema(CACHE).parquet(cache_path).where(F.col("tokenizer") == version)
    # Runs at the same time may have added the same text.
    return cache.select("content", "n_tokens").distinct()


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str, limit: int = LIMIT) -> DataFrame:
    """Tokens of each whole ``text``; one row per input row.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` (without marks for
    begin and end) and ``over_limit``. Null text is empty and has no tokens. Rows
    may share a ``doc_id`` or lack one; further columns are left out, and an empty
    table gives no rows. Every executor reads ``tokenizer_path``, a ``.model`` or
    ``.json`` file; ``cache_path`` is a folder that need not exist.
    """
    spark, version = docs.sparkSession, tokenizer_version(tokenizer_path)
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("content"))
    rows = stored(texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "content"), "text-digests")

    distinct = rows.groupBy("content").agg(F.min("doc_id").alias("first_id"))
    found = stored(distinct.join(cached_counts(spark, cache_path, version), "content", "left"), "cached-counts")
    counts, missing = found.where("n_tokens IS NOT NULL").select("content", "n_tokens"), found.where("n_tokens IS NULL")
    if not missing.isEmpty():

        def encode(batches):
            count = token_counter(tokenizer_path)
            for batch in text_slices(batches):
                numbers = pa.array(count(batch.column("text").to_pylist()), pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column("content"), numbers], ["content", "n_tokens"])

        # Copies of a text are told apart by their ids, so that one task needn't read them all.
        first = missing.select(F.col("content").alias("missing"), "first_id")
        chosen = texts.join(first, F.expr("content = missing AND doc_id <=> first_id"), "left_semi")
        new = chosen.select("content", "text").mapInArrow(encode, "content binary, n_tokens long").distinct()
        new = stored(new, "new-counts")
        new.withColumn("tokenizer", F.lit(version)).write.mode("append").partitionBy("tokenizer").parquet(cache_path)
        counts = counts.union(new)
    over = F.col("n_tokens") > limit
    return rows.join(counts, "content").select("doc_id", "n_bytes", "n_tokens", over.alias("over_limit"))


def document_token_counts(spark: SparkSession, folder: str, cache_path: str | None = None) -> DataFrame:
    """Token counts of a folder's ``documents``; without a ``cache_path`` nothing is remembered from earlier runs."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(docs, tokenizer, cache_path or os.path.join(new_work_dir(spark, "token-counts"), "cache"))
