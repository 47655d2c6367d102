"""Exact duplicates through an extendible-hash index on shared files.

The first bits of a text's 64-bit hash address a directory of buckets. While
any bucket holds too much text, the directory doubles and that bucket splits.
Each bucket, a range of hash values, is owned by one task. There, texts whose
hashes collide are chained and told apart by their bytes. The index it writes
has one entry per distinct text; documents find theirs by digest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text import A_TO_Z, chosen_by_id, stored, text_slices

#: Address bits the directory can grow to: at most 65,536 buckets.
MAX_DEPTH = 16
#: Stands for a missing ``doc_id``, so that any other is kept before it.
SMALLEST = np.iinfo(np.int64).min
#: Distinct text a bucket may hold before it splits.
BUCKET_BYTES = 16 << 20


def directory(held: dict[int, int], capacity: int, max_depth: int = MAX_DEPTH) -> list[int]:
    """The bucket number of every ``max_depth``-bit address, buckets split until none is overfull.

    ``held`` has the bytes behind each address. Buckets number upwards by address.
    """
    at_depth = {max_depth: held}
    for d in range(max_depth - 1, -1, -1):
        at_depth[d] = {}
        for address, size in at_depth[d + 1].items():
            at_depth[d][address >> 1] = at_depth[d].get(address >> 1, 0) + size
    # (address, depth) of each bucket; a doubled directory points to unsplit buckets twice.
    depth, buckets = 0, [(0, 0)]
    while depth < max_depth and any(at_depth[d].get(a, 0) > capacity for a, d in buckets):
        depth += 1
        buckets = [
            part
            for a, d in buckets
            for part in ([(2 * a, d + 1), (2 * a + 1, d + 1)] if at_depth[d].get(a, 0) > capacity else [(a, d)])
        ]
    return [n for n, (_, d) in enumerate(buckets) for _ in range(1 << (max_depth - d))]


def to_owners(buckets: np.ndarray):
    """Addresses rows to their buckets.

    Equal texts of a batch are merged first, so that many copies reach their owner as few rows.
    """

    def address(batches):
        for batch in text_slices(batches):
            coded = batch.column("text").dictionary_encode()
            codes, ids = coded.indices.to_numpy(), pc.fill_null(batch.column("doc_id"), SMALLEST).to_numpy()
            keep, keys = np.full(len(coded.dictionary), SMALLEST), np.zeros(len(coded.dictionary), np.int64)
            np.maximum.at(keep, codes, ids)
            keys[codes] = batch.column("key").to_numpy()
            bucket = buckets[(keys.view(np.uint64) >> np.uint64(64 - MAX_DEPTH)).astype(np.int64)]
            columns = [pa.array(bucket), pa.array(keys), coded.dictionary, pa.array(keep), pa.array(np.bincount(codes))]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "key", "text", "doc_id", "copies"])

    return address


def exact_groups(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES, key=F.xxhash64) -> DataFrame:
    """Groups of documents whose texts are equal after lower-casing A-Z, null being empty.

    One row per input row: ``doc_id``, ``keep_id`` (the group's largest
    ``doc_id``), ``group_size``, ``kept`` and ``text_sha256``. Rows that share a
    ``doc_id`` all keep their row. An empty table gives no rows; further columns
    are left out. ``key`` hashes a text column to 64 bits.
    """
    spark = docs.sparkSession
    text = F.translate(F.coalesce("text", F.lit("")), A_TO_Z, A_TO_Z.lower())
    texts = docs.select("doc_id", text.alias("text"))
    address = F.shiftrightunsigned("key", 64 - MAX_DEPTH).cast("int")
    entries = stored(
        texts.select(
            "doc_id",
            key("text").alias("key"),
            F.sha2("text", 256).alias("text_sha256"),
            F.octet_length("text").alias("n_bytes"),
        ),
        "exact-entries",
    )
    sizes = entries.groupBy("key", "text_sha256").agg(F.max("n_bytes").alias("n_bytes"))
    held = sizes.groupBy(address.alias("address")).agg(F.sum("n_bytes").alias("held")).collect()
    buckets = np.array(directory({row.address: row.held for row in held}, bucket_bytes), np.int32)

    owned = texts.select(key("text").alias("key"), "text", "doc_id").mapInArrow(
        to_owners(buckets), "bucket int, key long, text string, doc_id long, copies long"
    )
    index = (
        owned.repartition(int(buckets[-1]) + 1, "bucket")
        .groupBy("bucket", "key", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    return (
        entries.select("doc_id", "text_sha256")
        .join(stored(index, "exact-index"), "text_sha256")
        .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents without copies: of equal texts, the row with the largest ``doc_id`` stays.

    A row without an id stays if no row with the same text has one, and only one of these.
    """

    def choose(docs: DataFrame) -> DataFrame:
        kept = exact_groups(docs).where("kept").select("doc_id").distinct()
        return docs.join(kept, "doc_id", "left_semi").select(docs.columns)

    return chosen_by_id(docs, choose, SMALLEST + 1)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder with its group of equal texts."""
    return exact_groups(spark.read.parquet(f"{folder}/documents.parquet"))
