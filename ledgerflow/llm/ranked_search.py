"""Ranked search: the documents that answer each item of a query set best.

A document's score grows with how often it holds an item's terms, less so the
longer it is, and rare terms weigh more. Length enters through one whole number,
``m``. The index puts documents of equal ``m`` together in strata, with each term's
postings ordered by how often it occurs: an occurrence count is worth the same
throughout a stratum, so that it is computed once there. The largest count of each
term bounds what a stratum can offer an item. Tasks visit the strata that offer
most first and skip those that can't reach an item's best documents so far.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.text import stored, text_slices, word_codes

#: Terms are runs of ASCII letters and digits and of all other characters beyond ASCII.
TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
BETWEEN = np.array([not TERM.match(bytes([b])) for b in range(256)])
#: Text of the items searched for at once; more are searched in turn.
ITEM_BYTES = 1 << 20
#: Stands for a missing ``doc_id``, which comes last among equals.
LAST = np.iinfo(np.int64).max
COUNTED = "doc_id long, n long, terms binary, counts binary"


class Items:
    """Part of a query set: its ids and, as numbers, the terms of each item."""

    def __init__(self) -> None:
        self.ids: list = []
        self.numbers: dict[bytes, int] = {}
        self.terms: list[np.ndarray] = []
        self.size = 0

    def add(self, item_id, text: str) -> None:
        terms = {t.lower() for t in TERM.findall(text.encode())}
        if terms:
            self.ids.append(item_id)
            self.terms.append(np.array(sorted(self.numbers.setdefault(t, len(self.numbers)) for t in terms)))
            self.size += len(text)


def item_parts(items: DataFrame) -> Iterator[Items]:
    """The items in parts of limited text; repeated rows count once, those without a term are left out."""
    part = Items()
    for row in items.select("item_id", "text").where("text IS NOT NULL").distinct().toLocalIterator():
        part.add(row["item_id"], row["text"])
        if part.size >= ITEM_BYTES:
            yield part
            part = Items()
    if part.ids:
        yield part


def counted_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document with a term: all its terms ``n``, and those in ``numbers`` with their occurrences (32-bit arrays)."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches):
        known = shared.value
        for batch in text_slices(batches):
            codes, words, offsets = word_codes(batch.column("text"), BETWEEN)
            number = np.fromiter((known.get(w, -1) for w in words), np.int64, len(words))[codes]
            rows = np.repeat(np.arange(len(batch)), np.diff(offsets))
            asked = number >= 0
            held, times = np.unique(rows[asked] * len(known) + number[asked], return_counts=True)
            ends = np.searchsorted(held, np.arange(len(batch) + 1) * len(known))
            terms, times = (held % len(known)).astype(np.int32), times.astype(np.int32)
            columns = [
                batch.column("doc_id"),
                pa.array(np.diff(offsets)),
                pa.array([terms[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()),
                pa.array([times[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(count, COUNTED).where("n > 0")


def integers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).astype(np.int64)


def documents_with(counted: DataFrame, size: int) -> np.ndarray:
    """In how many documents each of ``size`` terms occurs."""

    def count(batches):
        total = np.zeros(size, np.int64)
        for batch in text_slices(batches, "terms"):
            total += np.bincount(integers(batch.column("terms")), minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "documents"])

    found = np.zeros(size, np.int64)
    parts = counted.select("terms").mapInArrow(count, "term long, documents long")
    for row in parts.groupBy("term").agg(F.sum("documents").alias("documents")).collect():
        found[row["term"]] = row["documents"]
    return found


class Stratum:
    """Documents of equal ``m``: postings by term and, within a term, by occurrences."""

    def __init__(self, m: int, ids: np.ndarray, rows: np.ndarray, terms: np.ndarray, times: np.ndarray, weights: np.ndarray):
        self.ids = ids
        order = np.lexsort((times, terms))
        terms, self.rows = terms[order], rows[order]
        kinds, kind = np.unique(times[order], return_inverse=True)
        impacts = 1_000_000_000 * kinds // (1000 * kinds + 20 * m)
        self.values = weights[terms] * impacts[kind]
        self.terms, starts = np.unique(terms, return_index=True)
        self.starts = np.append(starts, len(terms))

    def bounds(self, joined: np.ndarray, begins: np.ndarray, size: int) -> np.ndarray:
        """At least the best score for each item; their terms, of ``size`` different ones, are ``joined``."""
        best = np.zeros(size, np.int64)
        # A term is worth most where it is most frequent: in its last posting.
        best[self.terms] = self.values[self.starts[1:] - 1]
        return np.add.reduceat(best[joined], begins)

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """Each document's score for an item. Sums stay below 2**53, where doubles are exact."""
        held = np.flatnonzero(np.isin(self.terms, terms, assume_unique=True))
        begins, sizes = self.starts[held], self.starts[held + 1] - self.starts[held]
        at = np.arange(sizes.sum()) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)
        return np.bincount(self.rows[at], self.values[at], len(self.ids)).astype(np.int64)


def strata(batch: pa.RecordBatch, weights: np.ndarray) -> list[Stratum]:
    """The strata of documents in order of ``m``."""
    m, ids = batch.column("m").to_numpy(), pc.fill_null(batch.column("doc_id"), LAST).to_numpy()
    terms, times = integers(batch.column("terms")), integers(batch.column("counts"))
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(batch.column("terms")).to_numpy() // 4)])
    edges = [0, *(np.flatnonzero(np.diff(m)) + 1), len(m)]
    found = []
    for a, b in zip(edges, edges[1:]):
        rows, held = np.repeat(np.arange(b - a), np.diff(ends[a : b + 1])), slice(ends[a], ends[b])
        found.append(Stratum(int(m[a]), ids[a:b], rows, terms[held], times[held], weights))
    return found


def best_documents(index: DataFrame, items: Items, weights: np.ndarray, top: int) -> DataFrame:
    """``item`` (its number), ``item_id``, ``doc_id`` and ``score``: every task's ``top`` documents for each item."""
    shared = index.sparkSession.sparkContext.broadcast((items.ids, items.terms, weights))

    def search(batches):
        item_ids, item_terms, weights = shared.value
        joined = np.concatenate(item_terms)
        begins = np.cumsum([0, *map(len, item_terms[:-1])])
        # Scores and ids of each item's best documents, and the score that another one needs.
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(item_ids)
        needed = np.ones(len(item_ids), np.int64)
        for batch in text_slices(batches, "terms"):
            offers = [(s.bounds(joined, begins, len(weights)), s) for s in strata(batch, weights)]
            for bounds, stratum in sorted(offers, key=lambda offer: -offer[0].sum()):
                for k in np.flatnonzero(bounds >= needed):
                    found = stratum.scores(item_terms[k])
                    enough = np.flatnonzero(found >= needed[k])
                    if not len(enough):
                        continue
                    scores, ids = np.append(best[k][0], found[enough]), np.append(best[k][1], stratum.ids[enough])
                    order = np.lexsort((ids, -scores))[:top]
                    best[k] = scores[order], ids[order]
                    if len(order) == top:
                        needed[k] = scores[order[-1]]
        number = np.repeat(np.arange(len(best)), [len(ids) for _, ids in best])
        scores, ids = (np.concatenate([b[side] for b in best]) for side in (0, 1))
        columns = [
            pa.array(number),
            pa.array([item_ids[k] for k in number], pa.int64()),
            pa.array(ids, mask=ids == LAST),
            pa.array(scores),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["item", "item_id", "doc_id", "score"])

    return index.mapInArrow(search, "item long, item_id long, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` documents for each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; further
    columns are left out. Only documents with a term of the item count. Equal
    scores rank by ``doc_id``, those without one last. Null texts have no terms; items
    without terms and an empty table on either side give no rows. Rows of
    ``docs`` that share a ``doc_id`` rank each for itself; rows of ``items`` that are
    equal count once.
    """
    spark = docs.sparkSession
    results = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for part in item_parts(items):
        counted = stored(counted_terms(docs, part.numbers), "counted-terms")
        documents, length = counted.agg(F.count("*"), F.sum("n")).first()
        if not documents:
            return results
        held = documents_with(counted, len(part.numbers))
        weights = np.array([int(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in held])
        m = F.expr(f"50 + (50 * n * {documents}) div {length}")
        index = counted.select("doc_id", m.alias("m"), "terms", "counts")
        # A length that many documents share spans several tasks.
        index = index.repartitionByRange("m", "doc_id").sortWithinPartitions("m")
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = best_documents(index, part, weights, top).withColumn("rank", F.row_number().over(order))
        results = results.union(ranked.where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score"))
    return results


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents of a folder that match each ``benchmark`` item best."""
    read = spark.read.parquet
    return search_documents(read(f"{folder}/documents.parquet"), read(f"{folder}/benchmark.parquet"))
