"""Fingerprints of documents that tell versions apart by their differing paragraphs.

A fingerprint is an invertible Bloom lookup sketch of the digests of a text's
paragraphs (long ones in parts). Subtracting two sketches cancels what the texts
share. Cells that then hold one digest give it away, and taking it out of its
other cells uncovers the next. If digests remain entangled, the two texts are
sketched again with more cells.
"""

from __future__ import annotations

import base64
import hashlib
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text import mix

#: Up to 32 characters and the line or sentence end behind them.
PART = re.compile(r"[^\n.!?]{1,32}[\n.!?]*|[\n.!?]+")
#: Cells of a fingerprint in each of its three tables; differences of up to about twice as many parts are recovered.
CELLS = 8
ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
#: Text compared at once by a task, in characters.
SLICE = 1 << 20


def part_digests(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit digests of all parts of each text, repeats told apart, and offsets of the texts in them."""
    parts = [PART.findall(text) for text in texts]
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    digests = np.fromiter((xxhash.xxh3_64_intdigest(p) for found in parts for p in found), np.uint64, sizes.sum())
    row = np.repeat(np.arange(len(texts)), sizes)
    order = np.lexsort((digests, row))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(row[order]) != 0) | (digests[order][1:] != digests[order][:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return mix(digests[order] + (np.arange(len(order)) - first).astype(np.uint64)), np.append(0, np.cumsum(sizes))


class Sketches:
    """One sketch per row: in each cell the number, sum and checksum of the digests put there."""

    def __init__(self, rows: int, cells: int):
        self.cells = cells
        self.count, self.total, self.check = (np.zeros(rows * 3 * cells, kind) for kind in (np.int64, np.uint64, np.uint64))

    def put(self, row: np.ndarray, digests: np.ndarray, sign: np.ndarray) -> None:
        signed = sign.astype(np.uint64)
        for table, odd in enumerate(ODD):
            cell = (row * 3 + table) * self.cells + (mix(digests * odd) % np.uint64(self.cells)).astype(np.int64)
            np.add.at(self.count, cell, sign)
            np.add.at(self.total, cell, digests * signed)
            np.add.at(self.check, cell, mix(digests) * signed)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Take out all digests that can be told: their rows, digests and signs."""
        found = []
        while True:
            at = np.flatnonzero(np.abs(self.count) == 1)
            sign = self.count[at]
            digests = self.total[at] * sign.astype(np.uint64)
            pure = mix(digests) * sign.astype(np.uint64) == self.check[at]
            at, sign, digests = at[pure], sign[pure], digests[pure]
            if not len(at):
                break
            rows = at // (3 * self.cells)
            order = np.lexsort((digests, rows))
            rows, digests, sign = rows[order], digests[order], sign[order]
            new = np.append(True, (np.diff(rows) != 0) | (digests[1:] != digests[:-1]))
            found.append((rows[new], digests[new], sign[new]))
            self.put(rows[new], digests[new], -sign[new])
        return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3

    def entangled(self) -> np.ndarray:
        """Whether a row still holds digests."""
        return (self.count != 0).reshape(-1, 3 * self.cells).any(axis=1) | (self.total != 0).reshape(-1, 3 * self.cells).any(axis=1)

    def texts(self) -> list[str]:
        """Each row's sketch as text."""
        kinds = [("count", "<i4"), ("total", "<u8"), ("check", "<u8")]
        cells = np.zeros(len(self.count), kinds)
        for name, _ in kinds:
            cells[name] = getattr(self, name)
        raw, size = cells.tobytes(), 3 * self.cells * cells.itemsize
        return [base64.b64encode(raw[a : a + size]).decode() for a in range(0, len(raw), size)]


def fingerprints(digests: np.ndarray, offsets: np.ndarray) -> list[str]:
    sketches = Sketches(len(offsets) - 1, CELLS)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    sketches.put(row, digests, np.ones(len(row), np.int64))
    return sketches.texts()


def taken(offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the digests of ``rows``, and which of these rows each belongs to."""
    sizes = offsets[rows + 1] - offsets[rows]
    own = np.repeat(np.arange(len(rows)), sizes)
    return np.arange(len(own)) + np.repeat(offsets[rows] - np.cumsum(sizes) + sizes, sizes), own


def differences(digests: np.ndarray, offsets: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many parts differ between texts a and b, pair by pair, recovered from their sketches."""
    differing, open_, cells = np.zeros(len(a), np.int64), np.arange(len(a)), CELLS
    while len(open_):
        sketches = Sketches(len(open_), cells)
        for side, sign in ((a, 1), (b, -1)):
            place, own = taken(offsets, side[open_])
            sketches.put(own, digests[place], np.full(len(own), sign))
        rows = sketches.peel()[0]
        again = sketches.entangled()
        differing[open_] = np.bincount(rows, minlength=len(open_))
        open_, cells = open_[again], cells * 4
    return differing


def likeness(digests: np.ndarray, offsets: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of both texts' parts that have a counterpart in the other; 1 for two empty texts."""
    both = np.diff(offsets)[a] + np.diff(offsets)[b]
    return 1 - differences(digests, offsets, a, b) / np.maximum(both, 1)


def with_followers(docs: DataFrame, parts: int) -> DataFrame:
    """Documents dealt to ranges of ids, descending, each range with the document that follows it.

    The first document of a range follows the range above; the very first one
    follows the last. ``follower`` marks these copies.
    """
    cuts = docs.agg(F.percentile_approx("doc_id", [n / parts for n in range(1, parts)] or [0.5], 1000)).first()[0] or []
    part = F.size(F.filter(F.lit(sorted(set(cuts)) or [0]), lambda cut: cut < F.col("doc_id")))
    tops = sorted(tuple(row) for row in docs.groupBy(part.alias("part")).agg(F.max("doc_id")).collect())
    target = F.lit(None).cast("int")
    if tops:
        follows = dict(zip((top for _, top in tops), [p for p, _ in tops[1:]] + [tops[0][0]], strict=True))
        pairs = [x for top, p in follows.items() for x in (F.lit(top).cast("long"), F.lit(p))]
        target = F.create_map(*pairs)[F.col("doc_id")]
    places = F.array(F.struct(part.alias("part"), F.lit(False).alias("follower")), F.struct(target.alias("part"), F.lit(True).alias("follower")))
    dealt = docs.select("doc_id", "text", F.explode(places).alias("place")).select("doc_id", "text", "place.*")
    return dealt.where("part IS NOT NULL")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, an edited version of it, and their likeness.

    The edit replaces the last third of a text's characters by the first as many
    of the next document's, by descending ``doc_id``; the last document is
    followed by the first. One row per input row: ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next`` (likeness to the next document's fingerprint). Null is
    empty; rows that share a ``doc_id`` follow each other; ids are not null.
    Further columns are left out, and an empty table gives no rows.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(run):
        texts = [text for _, text, _ in run] + [after for _, _, after in run]
        edited = [t[: len(t) - len(t) // 3] + after[: len(t) // 3] for _, t, after in run]
        digests, offsets = part_digests(texts + edited)
        own = np.arange(len(run))
        prints = fingerprints(digests, offsets)
        columns = [
            [doc_id for doc_id, _, _ in run],
            [len(text) for _, text, _ in run],
            [hashlib.sha256(text.encode()).hexdigest() for text in edited],
            prints[: len(run)],
            prints[2 * len(run) :],
            likeness(digests, offsets, own, own + 2 * len(run)),
            likeness(digests, offsets, own, own + len(run)),
        ]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in schema.split(", ")])

    def fingerprint(batches):
        before, run, size = None, [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("part", "follower", "doc_id", "text")), strict=True):
                if before and before[0] == row[0] and not before[1]:
                    run.append((before[2], before[3] or "", row[3] or ""))
                    size += len(run[-1][1]) + len(run[-1][2])
                    if size > SLICE:
                        yield compare(run)
                        run, size = [], 0
                before = row
        if run:
            yield compare(run)

    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    dealt = with_followers(docs.select("doc_id", "text"), parts).repartition(parts, "part")
    ordered = dealt.sortWithinPartitions("part", "follower", F.desc("doc_id"), "text")
    return ordered.select("part", "follower", "doc_id", "text").mapInArrow(fingerprint, schema)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of a folder's ``documents`` and of edited versions of them."""
    return edited_fingerprints(spark.read.parquet(f"{folder}/documents.parquet"))
