"""Packing of tokenized examples into training sequences of bounded size.

Vector bin packing: a sequence has limits on tokens, segments (examples in it)
and loss-bearing tokens. The next example is the one that fits all three and
whose needs point most in the direction of the room left (largest dot product,
each dimension counted as a share of its limit).
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm.text import text_slices
from ledgerflow.llm.tokens import WordTokenizer

#: Examples that a task holds at once to choose from.
POOL = 512
PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long"
)
PLACES = "example_id long, sequence_id long, offset long, n_tokens long"


class Sequences:
    """Fills one sequence after another from a pool of examples.

    With ``cut``, an example may be cut to close the gap that no whole one fits
    (its loss-bearing tokens are then taken to be all of its tokens).
    """

    def __init__(self, limits: tuple[int, int, int], cut: bool = False):
        self.limits = np.array(limits, float)
        self.cut = cut
        self.needs = np.zeros((0, 3))
        self.held: list = []

    def add(self, needs: tuple[int, int, int], example) -> None:
        self.held.append((needs, example))

    def next(self, tokens: int | None = None) -> list:
        """The examples of the next sequence, as (example, tokens taken); at most ``tokens``."""
        if len(self.needs) < len(self.held):
            new = np.array([needs for needs, _ in self.held[len(self.needs) :]], float)
            self.needs = np.concatenate([self.needs, new])
        room, chosen = self.limits.copy(), []
        room[0] = min(room[0], tokens or room[0])
        while self.held and room.min() > 0:
            fits = (self.needs <= room).all(axis=1)
            score = np.where(fits, self.needs @ (room / self.limits**2), -1)
            best = int(score.argmax())
            taken = self.needs[best].copy()
            if score[best] < 0:
                if not self.cut:
                    break
                taken[[0, 2]] = min(room[0], room[2])
            chosen.append((self.held[best][1], int(taken[0])))
            room -= taken
            if taken[0] < self.needs[best, 0]:
                self.needs[best, [0, 2]] -= taken[0]
            else:
                self.needs[best], self.held[best] = self.needs[-1], self.held[-1]
                self.needs = self.needs[:-1]
                self.held.pop()
        return chosen

    def tokens_left(self) -> int:
        """Tokens of all examples in the pool."""
        return int(self.needs[:, 0].sum()) + sum(needs[0] for needs, _ in self.held[len(self.needs) :])


def first_sequence_id() -> int:
    """Ids of different tasks' sequences never meet; a task run again uses the same."""
    return TaskContext.get().partitionId() << 33


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, limits=(4096, 4096, 4096)) -> DataFrame:
    """Cut tokenized documents into pieces that fill sequences; one row per piece.

    Every id, the document's ``end_id`` included, lies in exactly one piece.
    Full sequences hold exactly ``limits[0]`` tokens; what a task has left at its
    end fills sequences whose lengths are powers of two, so nothing needs padding
    (a segment limit below a sequence's number of documents can leave room).
    Null text is empty and brings its end id only; rows with the same ``doc_id``
    are packed each; further columns are left out.
    """
    longest = min(limits[0], limits[2])

    def pack(batches):
        tokenizer, pool = WordTokenizer(tokenizer_path), Sequences(limits, cut=True)
        sequence, rows = first_sequence_id(), []

        def close(chosen):
            nonlocal sequence
            offset = 0
            for document, length in chosen:
                doc_id, ids, start, total = document
                rows.append((doc_id, start, length, zlib.crc32(ids[:length]), total, sequence, offset))
                document[1], document[2] = ids[length:], start + length
                offset += length
            sequence += 1

        def out():
            columns = zip(*rows, strict=True)
            batch = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)
            rows.clear()
            return batch

        names = [column.split()[0] for column in PIECES.split(", ")]
        for batch in text_slices(batches):
            ids, offsets = tokenizer.encode(batch.column("text"), end_id)
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), offsets, offsets[1:]):
                document = [doc_id, ids[a:b].copy(), 0, int(b - a)]
                while len(document[1]) >= longest:
                    close([(document, longest)])
                if left := len(document[1]):
                    pool.add((left, 1, left), document)
                while len(pool.held) >= POOL:
                    close(pool.next())
            if rows:
                yield out()
        while pool.held:
            chosen = pool.next(None if pool.tokens_left() >= longest else 1 << (pool.tokens_left().bit_length() - 1))
            close(chosen)
        if rows:
            yield out()

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)


def pack_examples(examples: DataFrame, limits: tuple[int, int, int]) -> DataFrame:
    """Place whole instruction examples in sequences; one row per example.

    ``examples`` has ``example_id``, ``n_tokens``, ``n_segments`` and ``n_loss``
    (loss-bearing tokens); null counts as 0. An example over a limit by itself
    gets a sequence of its own, so that its reader can cut it.
    """

    def pack(batches):
        pool, sequence = Sequences(limits), first_sequence_id()

        def placed(chosen):
            nonlocal sequence
            offsets = np.cumsum([0, *(n for _, n in chosen)])
            rows = [(e, sequence, int(o), n) for (e, n), o in zip(chosen, offsets)]
            sequence += 1
            return pa.RecordBatch.from_pylist(
                [dict(zip(("example_id", "sequence_id", "offset", "n_tokens"), row, strict=True)) for row in rows],
                schema=pa.schema([(c, pa.int64()) for c in ("example_id", "sequence_id", "offset", "n_tokens")]),
            )

        for batch in batches:
            for row in batch.to_pylist():
                needs = tuple(row[c] or 0 for c in ("n_tokens", "n_segments", "n_loss"))
                if any(need > limit for need, limit in zip(needs, limits, strict=True)):
                    yield placed([(row["example_id"], needs[0])])
                else:
                    pool.add(needs, row["example_id"])
                while len(pool.held) >= POOL:
                    yield placed(pool.next())
        while pool.held:
            yield placed(pool.next())

    return examples.select("example_id", "n_tokens", "n_segments", "n_loss").mapInArrow(pack, PLACES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack a folder's ``documents`` into sequences of 4096 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
