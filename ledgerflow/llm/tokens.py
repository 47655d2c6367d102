"""Token ids of text columns from a public tokenizer file.

The tokenizer splits text at white space and between letters and punctuation
before it merges anything, so equal pieces always get equal ids. Each batch is
cut there, its distinct pieces are encoded once, and the ids are put back in
order: the ids are those of encoding every whole text.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa

from ledgerflow.llm.text import LOWER, SPACE, distinct_pieces, text_bytes

LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
STOP = np.isin(np.arange(256), list(b".,;:!?"))
#: Words of lower-case letters up to U+00FF. They pass the tokenizer's first steps as they are,
#: but that each byte of theirs stands as one character (``BYTE_CHARACTERS``).
PLAIN = re.compile(rb" *((?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+) *")
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARACTERS = {b: b if b in _SHOWN else 256 + sum(x not in _SHOWN for x in range(b)) for b in range(256)}
#: Pieces whose ids a task remembers between batches; those of the batch at hand always stay.
REMEMBERED = 100_000


@lru_cache(maxsize=2)
def shared_tokenizer(path: str):
    """The tokenizer of a file, made once in each Python worker.

    Every tokenizer leaves a cache behind in each thread that encoded with it, even when it is gone itself.
    """
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class WordTokenizer:
    """Encodes Arrow text columns with a tokenizer that treats white-space-separated words alone.

    A task makes its own, so that the ids it remembers go when the task ends.
    """

    def __init__(self, path: str):
        self.tokenizer = shared_tokenizer(path)
        self.known: dict[bytes, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _learn(self, pieces: list[bytes]) -> None:
        """Encode pieces; their ids join ``ids``, those of piece n between ``ends`` n and n + 1."""
        merge, ids, ends = self.tokenizer.model.tokenize, [], []
        for piece in pieces:
            if word := PLAIN.fullmatch(piece):
                text = word[1].decode("latin-1")
                ids += [t.id for t in merge(text if text.isascii() else text.translate(BYTE_CHARACTERS))]
            else:
                # One by one: a batch would be encoded in many threads, each with a cache of its own.
                ids += self.tokenizer.encode(piece.decode(), add_special_tokens=False).ids
            ends.append(len(ids))
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces)), strict=True))
        self.ids = np.concatenate([self.ids, np.array(ids, np.uint32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.array(ends, np.int64)])

    def _keep(self, pieces: list[bytes]) -> None:
        """Forget all but these pieces, which are known."""
        numbers = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        sizes = self.ends[numbers + 1] - self.ends[numbers]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        self.ids = self.ids[np.arange(ends[-1]) + np.repeat(self.ends[numbers] - ends[:-1], sizes)]
        self.known, self.ends = dict(zip(pieces, range(len(pieces)), strict=True)), ends

    def _numbers(self, pieces: list[bytes]) -> np.ndarray:
        new = [p for p in pieces if p not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self._keep([p for p in pieces if p in self.known])
        self._learn(new)
        return np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows in a row, each row's followed by ``end_id``, and row offsets into them."""
        data, offsets = text_bytes(column)
        # The tokenizer lowers letters too, but knows its special marks only as written.
        data = data.copy() if b"<|" in data.tobytes() else LOWER[data]
        space = SPACE[data]
        data[space] = 32
        cut = np.zeros(len(data), bool)
        letter, stop = LETTER[data], STOP[data]
        cut[1:] = space[1:] & ~space[:-1] | letter[1:] & stop[:-1] | stop[1:] & letter[:-1]
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(cut)
        codes, pieces = distinct_pieces(data, starts)
        numbers = self._numbers(pieces)
        begins, sizes = self.ends[numbers], self.ends[numbers + 1] - self.ends[numbers]
        # One end mark behind the pieces of each row.
        rows = np.searchsorted(starts, offsets)
        codes = np.insert(codes, rows[1:], len(pieces))
        begins, sizes = np.append(begins, len(self.ids)), np.append(sizes, 1)
        lengths = sizes[codes]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1]) + np.repeat(begins[codes] - ends + lengths, lengths)
        row_ends = ends[rows[1:] + np.arange(len(rows) - 1)]
        return np.append(self.ids, np.uint32(end_id))[at], np.concatenate([[0], row_ends])

