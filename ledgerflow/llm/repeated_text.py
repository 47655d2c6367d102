"""Removal of long byte strings that occur more than once in a corpus.

Every window of ``length`` bytes is represented by one short gram in it, the
one with the smallest hash, so equal windows are represented by equal grams at
the same place. Only neighbourhoods of grams that occur again are looked at:
those whose whole surroundings are equal are repeated as they are; the others
meet, gram by gram, in a hash-compared suffix sort of their windows. A gram with
very many surroundings is sorted in parts that have more than the gram in common.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.suffixes import PrefixHashes, repeated_windows
from ledgerflow.llm.text import mix, stored, text_bytes, text_slices

#: Bytes of a gram, as a share of the window.
GRAM_SHARE = 6
#: Text whose windows a task cuts or sorts at once: about a hundred bytes of arrays stand for each of its bytes.
BLOCK_BYTES = 1 << 20
#: Different surroundings of one gram that a task sorts, about 300 MB with its arrays; more are sorted in parts.
CROWD = 10_000
#: Neighbouring windows that stay together in such a part.
PART_WINDOWS = 16

STRETCHES = "gram long, context binary, doc_id long, start long, windows long, lead long"
TEXTS = "gram long, doc_id long, start long, windows long, lead long, text binary"
TEXTS_ARROW = pa.schema([*((c, pa.int64()) for c in ("gram", "doc_id", "start", "windows", "lead")), ("text", pa.binary())])


def window_grams(data: np.ndarray, offsets: np.ndarray, length: int):
    """Stretches of windows that one gram represents: their row, first and last start, and gram."""
    gram = max(1, length // GRAM_SHARE)
    hashes = mix(PrefixHashes(data).all(gram))
    reach = length - gram + 1
    if len(hashes) < reach:
        return (np.zeros(0, np.int64),) * 4 + (hashes,)
    # Positions in the low bits make the leftmost of equal hashes the smallest.
    low = np.uint64((1 << 32) - 1)
    keyed = np.full(-(-len(hashes) // reach) * reach, np.iinfo(np.uint64).max, np.uint64)
    keyed[: len(hashes)] = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    blocks = keyed.reshape(-1, reach)
    onward = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(hashes) - reach + 1
    chosen = (np.minimum(back[:count], onward[reach - 1 : reach - 1 + count]) & low).astype(np.int64)

    sizes = np.maximum(np.diff(offsets) - length + 1, 0)
    row = np.repeat(np.arange(len(sizes)), sizes)
    start = np.arange(len(row)) + np.repeat(offsets[:-1] - np.cumsum(sizes) + sizes, sizes)
    place = chosen[start]
    new = np.ones(len(row), bool)
    new[1:] = (place[1:] != place[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(row)) - 1
    return row[first], start[first], start[last[: len(first)]], place[first], hashes


def stretches(docs: DataFrame, length: int) -> DataFrame:
    """All windows of all documents, in stretches with a common gram.

    ``lead`` is the gram's distance from the first window's start, ``context``
    a cryptographic digest of all bytes of the stretch's windows: no two
    different texts with the same one are known or can be made.
    """

    def cut(batches):
        for batch in text_slices(batches, limit=BLOCK_BYTES):
            data, offsets = text_bytes(batch.column("text"))
            row, first, last, place, hashes = window_grams(data, offsets, length)
            raw = memoryview(np.ascontiguousarray(data))
            spans = zip(first.tolist(), (last + length).tolist())
            digests = [hashlib.blake2b(raw[a:b], digest_size=16).digest() for a, b in spans]
            columns = [
                hashes[place].view(np.int64),
                pa.array(digests, pa.binary()),
                batch.column("doc_id").take(pa.array(row)),
                first - offsets[row],
                last - first + 1,
                place - first,
            ]
            columns = [c if isinstance(c, pa.Array) else pa.array(c) for c in columns]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in STRETCHES.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(cut, STRETCHES)


def with_text(wanted: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """Stretches with the bytes of their windows as ``text``."""
    by_doc = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("gram", "start", "windows", "lead")).alias("parts"))

    def cut(batches):
        for batch in text_slices(batches):
            rows = zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "parts")), strict=True)
            found = []
            for doc_id, text, parts in rows:
                raw = text.encode()
                for part in parts:
                    held = raw[part["start"] : part["start"] + part["windows"] + length - 1]
                    found.append(part | {"doc_id": doc_id, "text": held})
            yield pa.RecordBatch.from_pylist(found, schema=TEXTS_ARROW)

    return docs.select("doc_id", "text").join(by_doc, "doc_id").mapInArrow(cut, TEXTS)


def in_parts(contexts: DataFrame, length: int, width: int) -> DataFrame:
    """The same windows in stretches of at most ``width``, with all that their windows share as ``gram``.

    Equal windows have their gram at equal distances. Windows whose distances lie
    in one band of ``width`` share all bytes but a few at both ends: the digest of
    these bytes brings equal windows together and parts most others.
    """

    def cut(batches):
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                raw, lead, first = row["text"], row["lead"], 0
                while first < row["windows"]:
                    band = (lead - first) // width
                    stop = min(row["windows"], lead - band * width + 1)
                    shared = raw[lead - band * width : lead - band * width - width + 1 + length]
                    part = {"gram": xxhash.xxh3_64_intdigest(shared, band) - (1 << 63), "doc_id": row["doc_id"]}
                    place = {"start": row["start"] + first, "windows": stop - first, "lead": lead - first}
                    found.append(part | place | {"text": raw[first : stop + length - 1]})
                    first = stop
            yield pa.RecordBatch.from_pylist(found, schema=TEXTS_ARROW)

    return contexts.select(TEXTS_ARROW.names).mapInArrow(cut, TEXTS)


def sorted_windows(contexts: DataFrame, length: int) -> DataFrame:
    """Runs of repeated windows (``doc_id``, ``start``, ``windows``), grams in one task each."""

    def blocks(batches):
        held, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if size >= BLOCK_BYTES and row["gram"] != held[-1]["gram"]:
                    yield held
                    held, size = [], 0
                held.append(row)
                size += len(row["text"])
        if held:
            yield held

    def sort(batches):
        for rows in blocks(batches):
            data = np.frombuffer(b"".join(row["text"] for row in rows), np.uint8)
            gram, windows, lead = (np.array([row[c] for row in rows]) for c in ("gram", "windows", "lead"))
            begins = np.cumsum(windows + length - 1) - windows - length + 1
            of = np.repeat(np.arange(len(rows)), windows)
            inner = np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows)
            # Equal windows have equal grams at equal distances.
            _, group = np.unique(gram, return_inverse=True)
            group = group[of] * length + lead[of] - inner
            again = repeated_windows(data, begins[of] + inner, group, length)
            edge = np.diff(np.concatenate([[0], again, [0]]).astype(np.int8))
            inside = np.flatnonzero(np.diff(of)) + 1
            yield runs(rows, of, inner, again, edge, inside)

    def runs(rows, of, inner, again, edge, inside):
        new = edge[:-1] == 1
        new[inside] |= again[inside]
        at = np.flatnonzero(new)
        counts = np.add.reduceat(again.astype(np.int64), at) if len(at) else at
        columns = [[rows[i]["doc_id"] for i in of[at]], [rows[i]["start"] + int(k) for i, k in zip(of[at], inner[at])]]
        return pa.RecordBatch.from_arrays(
            [*(pa.array(c, pa.int64()) for c in columns), pa.array(counts)], ["doc_id", "start", "windows"]
        )

    together = contexts.repartition("gram").sortWithinPartitions("gram")
    return together.mapInArrow(sort, "doc_id long, start long, windows long")


def equal_windows(contexts: DataFrame, length: int) -> DataFrame:
    """The same for parts with very many members still: what their windows share is nearly all they have.

    Cut to single windows, a part would hold equal ones only and leave nothing to sort, so Spark groups their bytes.
    """
    windows = in_parts(contexts, length, 1)
    again = stored(windows.groupBy("text").agg(F.count("*").alias("n")).where("n > 1").select("text"), "equal-windows")
    return windows.join(again, "text").select("doc_id", "start", "windows")


def by_crowd(contexts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored surroundings whose gram has up to ``CROWD`` of them, and the others."""
    crowded = contexts.groupBy("gram").agg(F.count("*").alias("n")).where(F.col("n") > CROWD).select("gram")
    # Each of these grams stands for over CROWD stored rows, so they are few beside the input.
    crowded = stored(crowded, "crowded-grams")
    return contexts.join(crowded, "gram", "left_anti"), contexts.join(crowded, "gram", "left_semi")


def repeated_stretches(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``start``, ``windows``: windows whose bytes start anywhere else as well."""
    found = stored(stretches(docs, length), "stretches")
    # Read from files, both sides of a join are shuffled for it, and Spark can split a frequent gram.
    grams = stored(found.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram"), "grams")
    found = stored(found.join(grams, "gram"), "repeated-grams")
    contexts = found.groupBy("gram", "context").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "start", "windows", "lead")).alias("one")
    )
    contexts = stored(contexts, "contexts")
    equal = found.join(contexts.where("copies > 1").select("gram", "context"), ["gram", "context"])

    kinds = contexts.groupBy("gram").agg(F.count("*").alias("kinds"), F.min("copies").alias("fewest"))
    kinds = stored(kinds.where("kinds > 1 AND fewest = 1").select("gram"), "unclear-grams")
    unclear = contexts.join(kinds, "gram").select("gram", "one.*")
    few, many = by_crowd(stored(with_text(unclear, docs, length), "context-texts"))
    parts, large_parts = by_crowd(stored(in_parts(many, length, PART_WINDOWS), "context-parts"))
    found = equal.select("doc_id", "start", "windows")
    for more in (sorted_windows(few, length), sorted_windows(parts, length), equal_windows(large_parts, length)):
        found = found.union(more)
    return found


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Texts without the bytes covered by any ``length``-byte string that also starts elsewhere.

    One row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs), ``kept_sha256`` of the remaining bytes and ``kept``,
    these bytes (a cut may split a character). All copies are removed, the first
    included, and strings never cross documents. Null is empty. ``doc_id`` names
    a text: rows that share one should be whole repeats, which are copies of each
    other. Further columns are left out, and an empty table gives no rows.
    """

    def remove(batches):
        for batch in text_slices(batches):
            found = []
            for doc_id, text, parts in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "parts")), strict=True):
                raw, kept, end, removed, spans = (text or "").encode(), [], 0, 0, 0
                for part in sorted(parts or [], key=lambda part: part["start"]):
                    start, stop = part["start"], part["start"] + part["windows"] + length - 1
                    if start > end or not spans:
                        kept.append(raw[end:start])
                        spans, end = spans + 1, start
                    removed, end = removed + max(0, stop - end), max(end, stop)
                kept = b"".join([*kept, raw[end:]])
                found.append((doc_id, len(raw), removed, spans, hashlib.sha256(kept).hexdigest(), kept))
            columns = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    numbers = [(name, pa.int64()) for name in ("doc_id", "n_bytes", "n_removed", "n_spans")]
    schema = pa.schema([*numbers, ("kept_sha256", pa.string()), ("kept", pa.binary())])
    repeats = repeated_stretches(docs, length).groupBy("doc_id")
    repeats = repeats.agg(F.collect_list(F.struct("start", "windows")).alias("parts"))
    texts = docs.select("doc_id", "text").join(repeats, "doc_id", "left")
    return texts.mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What a folder's ``documents`` keep without their repeated strings of 400 bytes; ``kept_text`` is it as valid text."""
    found = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.withColumn("kept_text", F.make_valid_utf8(F.col("kept").cast("string"))).drop("kept")
