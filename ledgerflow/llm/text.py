"""Words and shingles of Arrow text columns, computed with array operations.

Words are runs of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``).
UTF-8 never uses those bytes inside a character, so cutting bytes is safe.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import new_work_dir

SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Text handled at once by a task; bounds the arrays made from it.
SLICE_BYTES = 4 << 20

A_TO_Z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Spark's setting that removes shuffle files as soon as the query that wrote them ends.
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    Later stages start from the written files, so a lost executor costs no
    recomputation of what came before, and what was shuffled for the table can go
    once it is written.
    """
    spark = df.sparkSession
    path, before = os.path.join(new_work_dir(spark, purpose), "table"), spark.conf.get(REMOVE_SHUFFLES, "false")
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def chosen_by_id(docs: DataFrame, choose: Callable[[DataFrame], DataFrame], first: int) -> DataFrame:
    """``choose(docs)``, which takes rows by their ``doc_id``; rows without one count as documents of their own.

    They are numbered upwards from ``first`` for the choice and have no id again after it.
    """
    missing = F.col("doc_id").isNull()
    if not docs.where(missing).count():
        return choose(docs)
    # Longer than any column's name, so that no column has it.
    mark = max(docs.columns, key=len) + "_"
    own = F.lit(first) + F.monotonically_increasing_id()
    numbered = stored(docs.withColumns({mark: missing, "doc_id": F.coalesce("doc_id", own)}), "numbered")
    return choose(numbered).withColumn("doc_id", F.when(~F.col(mark), F.col("doc_id"))).select(docs.columns)


def text_slices(batches, column: str = "text", limit: int = SLICE_BYTES):
    """Cut record batches so that each holds at most ``limit`` bytes of text, or one row.

    Python workers outlive their tasks, so memory that Arrow holds in reserve is given back at the end.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < len(sizes):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop
    pa.default_memory_pool().release_unused()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column in a row, and the offsets of its rows in them; null is empty."""
    column = pc.fill_null(column, "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return held, offsets - offsets[0]


def distinct_pieces(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Cut bytes at ``starts``; the number of each piece's distinct value, and these values."""
    ends = np.append(starts, len(data)).astype(np.int32)
    pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    coded = pieces.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary.to_pylist()


def word_codes(column: pa.Array, between: np.ndarray = SPACE) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Words of all rows as numbers of distinct lower-cased (A-Z) words; row offsets into them.

    ``between`` tells for each byte whether it separates words. A word may have several numbers.
    """
    data, offsets = text_bytes(column)
    data = LOWER[data]
    space = between[data]
    data[space] = 32
    first = ~space
    first[1:] &= space[:-1]
    heads = offsets[:-1][np.diff(offsets) > 0]
    first[heads] = ~space[heads]
    starts = np.flatnonzero(first)
    codes, pieces = distinct_pieces(data, starts)
    return codes, [piece.rstrip(b" ") for piece in pieces], np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that each input bit affects all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(column: pa.Array, width: int = 5) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each row's word shingles.

    A row with fewer than ``width`` words has its whole sequence as its one
    shingle; a row without words has none.
    """
    codes, words, offsets = word_codes(column)
    of_word = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))[codes]
    counts = np.diff(offsets)
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    ends = np.cumsum(made)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(offsets[:-1] - ends + made, made)
    length = np.repeat(np.minimum(counts, width), made)
    value = length.astype(np.uint64)
    for j in range(width):
        inside = j < length
        value[inside] = mix(value[inside] * np.uint64(0x9E3779B97F4A7C15) + of_word[at[inside] + j])
    return [np.unique(part) for part in np.split(value, ends[:-1])] if len(ends) else []
