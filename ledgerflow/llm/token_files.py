"""Token ids of documents in Parquet list columns, for selective reads by trainers.

Files hold documents in ascending ``doc_id`` order. Ids are dictionary-encoded,
the ascending columns beside them delta-encoded; row groups are small and pages
carry an index, so a reader can fetch some documents' ids, or only their
lengths, without the rest.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.text import text_slices
from ledgerflow.llm.tokens import WordTokenizer
from ledgerflow.session import new_work_dir

FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#ids.list.element": "true",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
}
FILE_SCHEMA = "doc_id long, part_start long, n_tokens long, ids array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Write one row per document: its ids with ``end_id`` behind them.

    ``part_start`` counts the ids of earlier documents in the same ``part``, a
    range of ids written by one task. A null text is empty and has only the end
    id; rows with the same ``doc_id`` follow each other; other columns are left
    out. An empty table gives files without rows.
    """

    def encode(batches):
        tokenizer, before = WordTokenizer(tokenizer_path), 0
        for batch in text_slices(batches):
            ids, offsets = tokenizer.encode(batch.column("text"), end_id)
            columns = [
                batch.column("doc_id"),
                pa.array(before + offsets[:-1]),
                pa.array(np.diff(offsets)),
                pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.view(np.int32))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part_start", "n_tokens", "ids"])
            before += int(offsets[-1])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    encoded = ordered.mapInArrow(encode, FILE_SCHEMA).select(F.spark_partition_id().alias("part"), "*")
    encoded.write.options(**FILE_OPTIONS).parquet(path)


def read_token_spans(spark: SparkSession, path: str) -> DataFrame:
    """Each document's place in the whole run of ids, and the checksum of its ids as stored."""
    files = spark.read.schema("part int, " + FILE_SCHEMA).parquet(path)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("held"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"))

    def checksums(batches):
        for batch in batches:
            lists = batch.column("ids")
            ids, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
            found = [zlib.crc32(ids[a:b]) for a, b in zip(offsets, offsets[1:])]
            kept = [batch.column(name) for name in ("part", "doc_id", "part_start", "n_tokens")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(found, pa.int64())], ["part", "doc_id", "part_start", "n_tokens", "ids_crc32"]
            )

    summed = files.select("part", "doc_id", "part_start", "n_tokens", "ids").mapInArrow(
        checksums, "part int, doc_id long, part_start long, n_tokens long, ids_crc32 long"
    )
    return summed.join(parts, "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of a folder's ``documents`` and describe each document from the files."""
    path = os.path.join(new_work_dir(spark, "token-files"), "ids")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    return read_token_spans(spark, path)
